"""Queries that apply each corpus operator to a whole ``documents`` table.

Each takes the session and the folder of the Parquet tables.  Tokenizer files
come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import class_ngrams, decontamination, fill_in_middle, jaccard_join, language_id, personal_data, quality_classifier, quality_rules, sentence_pieces, token_alignment, token_counts, token_files, toxicity
from tidewater.llm.batches import fold_bucket
from tidewater.session import read_table, scratch_path

TOKEN_LIMIT = 512
#: Probability from which a text is called toxic.
TOXIC_FROM = 0.7
#: The id that closes each document in token files.
DOCUMENT_END = 1


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def sentence_piece_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Piece ids of every document and the text they decode to, as digests that two runs can compare."""
    model = tokenizer_file("piece_bpe_32k.model")
    coded = sentence_pieces.decode(sentence_pieces.encode(read_table(spark, base_dir, "documents"), model), model)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _digest(F.concat_ws(" ", F.col("ids").cast("array<string>"))).alias("ids_sha256"),
        _digest(F.col("decoded")).alias("decoded_sha256"),
    )


def _span_list(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count_kind(kind: str) -> Column:
    return F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("long")


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where documents hold personal data: counts by kind, and all spans as kind:start:end."""
    field = personal_data.train_personal_data(personal_data.example_table(spark))
    found = personal_data.find_personal_data(read_table(spark, base_dir, "documents"), field)
    counts = [_count_kind(kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, _digest(_span_list("exact")).alias("base_sha256"), _span_list("spans").alias("spans"), F.size("spans").cast("long").alias("n_spans"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document; a fifth of the documents is held out from training."""
    docs = read_table(spark, base_dir, "documents")
    held_out = fold_bucket("doc_id", 5) == 0
    model = language_id.fit_languages(docs.where(~held_out))
    return language_id.predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def rule_based_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts behind the quality rules, the rules that each document breaks, and whether it is kept."""
    judged = quality_rules.judge_quality(read_table(spark, base_dir, "documents"))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (F.size("failed") == 0)).alias("kept"),
        "failed",
    )


def quality_model_and_statistics(spark: SparkSession, docs: DataFrame, base_dir: str) -> tuple[quality_classifier.QualityModel, DataFrame]:
    """Statistics of ``docs``, stored once, and a model of the ``labels`` table without its held-out third."""
    path = scratch_path(spark, "document-statistics")
    quality_classifier.document_statistics(docs).write.parquet(path)
    stats = spark.read.parquet(path)
    labels = read_table(spark, base_dir, "labels").where(fold_bucket("doc_id", 3) != 1).select("doc_id", F.col("quality").alias("label"))
    return quality_classifier.fit_quality(stats.join(labels, "doc_id")), stats


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The probability that a document is of good quality; a third of the labels is held out from training."""
    model, stats = quality_model_and_statistics(spark, read_table(spark, base_dir, "documents"), base_dir)
    scored = quality_classifier.score_quality(stats, model)
    return scored.select("doc_id", (fold_bucket("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size and token count of every document, and whether it exceeds ``TOKEN_LIMIT`` tokens."""
    cache = scratch_path(spark, "token-counts")
    counted = token_counts.count_tokens(read_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), cache)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def near_duplicate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their five-word shingles."""
    return jaccard_join.near_duplicates(read_table(spark, base_dir, "documents"))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that stand in passages of the ``benchmark`` table; a twentieth makes it contaminated."""
    found = decontamination.benchmark_hits(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, hit: n + hit["end"] - hit["start"])
    found = found.select("doc_id", "n_words", n_hit.alias("n_hit"), "items")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _digest(F.array_join("items", ",")).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )


def token_file_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the documents as token files, read these back, and list where each document stands with a checksum."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"), path, DOCUMENT_END)
    return token_files.token_file_checksums(spark, path).withColumnRenamed("id", "doc_id")


def document_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probabilities of every document by a class-based model; a fifth of the documents is held out from training."""
    docs = read_table(spark, base_dir, "documents")
    held_out = fold_bucket("doc_id", 5) == 1
    model = class_ngrams.fit_class_model(docs.where(~F.coalesce(held_out, F.lit(False))))
    scored = class_ngrams.score_texts(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), F.col("unigram_score").alias("base_score"), "score")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The probability that a document is toxic; a third of the labels is held out from training."""
    docs = read_table(spark, base_dir, "documents")
    labels = read_table(spark, base_dir, "labels").where(fold_bucket("doc_id", 3) != 1).select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.fit_toxicity(docs, labels)
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", (fold_bucket("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "n_toxic")


def fill_in_middle_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each document is cut and rearranged, with digests of the example and of the text restored from it."""
    examples = fill_in_middle.restore_texts(fill_in_middle.fill_in_middle(read_table(spark, base_dir, "documents")))
    return examples.select(
        "doc_id",
        F.col("n_tokens").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        _digest(F.col("example")).alias("output_sha256"),
        _digest(F.col("restored")).alias("restored_sha256"),
    )


def tokenizer_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common their links are in all documents."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    found = token_alignment.link_strengths(token_alignment.align_tokens(read_table(spark, base_dir, "documents"), *files, digests=True))
    return found.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))

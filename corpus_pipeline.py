"""Prepare a corpus for training: filter, deduplicate, decontaminate, mask and encode.

``run`` applies the stages to the ``documents`` table of a folder.  Each stage
reads what the one before has written, so a lost executor costs one stage's
tasks.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import decontamination, jaccard_join, personal_data, quality_classifier, queries, sentence_pieces
from tidewater.session import read_table, scratch_path


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not in ``rejected``; those without an id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on the ``labels`` table, finds more likely bad than good."""
    model, stats = queries.quality_model_and_statistics(spark, docs, sf_dir)
    return _without(docs, quality_classifier.score_quality(stats, model).where("score < 0.5"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one of each repeated row."""
    groups = jaccard_join.near_duplicates(docs)
    return _without(docs, groups.where("doc_id <> component_id")).dropDuplicates(["doc_id", "text"])


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the ``benchmark`` table."""
    found = decontamination.benchmark_hits(docs, read_table(spark, sf_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, hit: n + hit["end"] - hit["start"])
    return _without(docs, found.where((F.size("hits") > 0) & (20 * n_hit >= F.col("n_words"))))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and credentials by their kind."""
    return personal_data.mask_personal_data(docs, personal_data.train_personal_data(personal_data.example_table(spark)))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text: ``doc_id``, ``ids`` and ``n_tokens``."""
    coded = sentence_pieces.encode(docs, queries.tokenizer_file("piece_bpe_32k.model"))
    return coded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each one's result to the shared scratch folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus-stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

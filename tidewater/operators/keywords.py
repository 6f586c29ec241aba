"""Keywords of documents: words that are frequent in a document and rare in the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import tokens
from tidewater.operators.hashtags import top_of_each
from tidewater.session import scratch_path

#: Words whose document counts travel with the tasks at most.
COMMON_WORDS = 100_000


def least_common_count(doc_counts: DataFrame, limit: int, count: str = "docs") -> int:
    """The lowest power of two that at most ``limit`` rows of ``doc_counts`` reach."""
    by_size = doc_counts.groupBy(F.length(F.bin(count)).alias("bits")).agg(F.count("*").alias("rows"))
    least, total = 1 << 62, 0
    for size in by_size.orderBy(F.desc("bits")).collect():
        total += size["rows"]
        if total > limit:
            break
        least = 1 << (size["bits"] - 1)
    return least


def words_of_each(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    """``(id_col, token, n)``: occurrences of each token in each text, counted where the text is read.

    A text's equal tokens stand together once sorted, so no words are exchanged.
    Only where an id repeats are the counts of its rows added up.
    """
    ordered = docs.select(id_col, F.sort_array(tokens(text)).alias("tokens"))
    last = F.transform("tokens", lambda t, i: F.when(~t.eqNullSafe(F.get("tokens", i + 1)), F.struct(t.alias("token"), (i + 1).alias("end"))))
    runs = ordered.select(id_col, F.array_compact(last).alias("runs"))
    counted = F.transform(
        "runs", lambda run, i: F.struct(run["token"].alias("token"), (run["end"] - F.coalesce(F.get("runs", i - 1)["end"], F.lit(0))).cast("bigint").alias("n"))
    )
    words = runs.select(id_col, F.inline(counted))
    if docs.groupBy(id_col).count().where("count > 1").isEmpty():
        return words
    return words.groupBy(id_col, "token").agg(F.sum("n").alias("n"))


def document_keywords(docs: DataFrame, n: int = 10, id_col: str = "doc_id", text: str = "text", common: int = COMMON_WORDS) -> DataFrame:
    """``(id_col, rank, token, n, docs, score)``: the ``n`` tokens of each document with the highest score, ties by token.

    The score is the token's occurrences in the document times
    ``ln((N + 1) / (docs + 1))`` for N documents of which ``docs`` hold the token.
    Texts with the same id count as one; a text without tokens has no row.

    Word counts meet document counts in two joins.  The most common words, which
    most documents hold, are few and are broadcast; every other word stands in
    too few documents to overload a task.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "document-words")
    words_of_each(docs, id_col, text).write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    words.groupBy("token").agg(F.count("*").alias("docs")).write.parquet(f"{path}/documents")
    held = spark.read.parquet(f"{path}/documents")

    least = least_common_count(held, common)
    frequent = F.broadcast(held.where(F.col("docs") >= least))
    rare = words.join(frequent, "token", "left_anti").join(held.where(F.col("docs") < least), "token")
    counted = words.join(frequent, "token").unionByName(rare)
    scored = counted.withColumn("score", F.col("n") * F.ln(F.lit(docs.count() + 1) / (F.col("docs") + 1)))
    return top_of_each(scored, id_col, [F.desc("score"), F.asc("token")], n).select(id_col, "rank", "token", "n", "docs", "score")

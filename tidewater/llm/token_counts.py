"""Token counts of whole texts, kept in a cache of content digests.

A text's count never changes for one version of a tokenizer.  Counts are stored
in a Parquet table under the digests of the content and of the tokenizer file;
a run joins its texts to that table and encodes each missing text once, however
often it occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.batches import keyed_texts, map_batches, slices
from tidewater.llm.chunk_encoder import ENCODED_BYTES, encoder
from tidewater.session import scratch_path

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens bigint"


def stored_counts(spark: SparkSession, cache_path: str) -> DataFrame:
    """The cache table at ``cache_path``; empty where nothing is stored yet."""
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def _count(definition: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", ENCODED_BYTES):
            _, lengths = encoder(definition).encode(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([part.column("digest"), pa.array(lengths)], ["digest", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every whole text: ``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens``, one row per input row.

    The tokenizers library counts, without begin, end or added tokens and
    without truncation; special strings inside a text count as it treats them.
    New counts are appended to ``cache_path``, which later runs reuse.  A null
    text counts as empty, rows with a null or repeated id keep their own counts,
    and other columns are ignored.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_path).read_bytes()
    version = hashlib.sha256(definition).hexdigest()
    texts = keyed_texts(docs, id_col, text_col).withColumn("digest", F.unhex(F.sha2("text", 256)))

    # The digests are small; written once, they save reading the texts again.
    keyed_path = scratch_path(spark, "text-digests")
    texts.select("id", "digest", F.octet_length("text").cast("long").alias("n_bytes")).write.parquet(keyed_path)
    keyed = spark.read.parquet(keyed_path)

    known = stored_counts(spark, cache_path).where(F.col("tokenizer") == version).select("digest", "n_tokens")
    misses = keyed.groupBy("digest").agg(F.min("id").alias("first_id")).join(known, "digest", "left_anti")
    chosen = texts.alias("t").join(
        misses.alias("m"), F.col("t.id").eqNullSafe(F.col("m.first_id")) & (F.col("t.digest") == F.col("m.digest"))
    ).select("t.digest", "t.text")
    counted = map_batches(chosen, _count(definition), "digest binary, n_tokens bigint")
    counted.dropDuplicates(["digest"]).select("digest", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache_path)

    counts = stored_counts(spark, cache_path).where(F.col("tokenizer") == version)
    counts = counts.groupBy("digest").agg(F.first("n_tokens").alias("n_tokens"))  # two runs may store the same text
    return keyed.join(counts, "digest").select(F.col("id").alias(id_col), "n_bytes", "n_tokens")

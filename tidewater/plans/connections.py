"""Reproducible samples of raw connection records (``connection_lines``:
``conn_id, line``); lines are never parsed.

Each record's random number comes from a seeded hash of ``conn_id``, so a
sample depends only on the input and the seed, not on partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import sampling
from tidewater.operators.stats import stage_counts
from tidewater.plans.common import table
from tidewater.session import checkpoint_root
from tidewater.sources.lines import read_lines

FRACTION = 0.1
FRACTION_SEED = 1234
EXACT_N = 100
EXACT_SEED = 20
ID = ["conn_id"]


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "connection_lines").select("conn_id", "line")


def connections_sample_fraction(spark: SparkSession, base_dir: str) -> DataFrame:
    """About 10% of the records, each kept independently (seed 1234)."""
    return sampling.sample_fraction(_records(spark, base_dir), FRACTION, FRACTION_SEED, ID)


def connections_sample_fraction_replace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record repeated a Poisson(0.1) number of times (seed 1234)."""
    return sampling.sample_fraction(_records(spark, base_dir), FRACTION, FRACTION_SEED, ID, replace=True)


def connections_sample_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exactly min(100, N) distinct records, uniformly at random (seed 20)."""
    return sampling.sample_exact(_records(spark, base_dir), EXACT_N, EXACT_SEED, ID)


def connections_sample_exact_replace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exactly 100 records drawn uniformly with replacement (seed 20)."""
    return sampling.sample_exact_with_replacement(_records(spark, base_dir), EXACT_N, EXACT_SEED, ID)


@dataclass
class SamplingJobResult:
    """Stage counts, the checkpointed fraction sample and the exact sample's lines."""

    counts: DataFrame
    fraction_sample: DataFrame
    exact_lines: list[str]


def run_connection_sampling(spark: SparkSession, records: DataFrame, id_cols: list[str] | None = None) -> SamplingJobResult:
    """Sample 10% (kept for further work, checkpointed) and exactly 100 records,
    with the row counts before and after."""
    checkpoint_root(spark)
    ids = id_cols or ID
    fraction = sampling.sample_fraction(records, FRACTION, FRACTION_SEED, ids).checkpoint(eager=True)
    exact = sampling.sample_exact(records, EXACT_N, EXACT_SEED, ids)
    lines = [r["line"] for r in exact.select("line").collect()]
    counts = stage_counts(all=records, fraction=fraction, exact=exact)
    return SamplingJobResult(counts, fraction, lines)


def connection_sampling_from_path(spark: SparkSession, path: str) -> SamplingJobResult:
    """The sampling job over a Parquet table of ``(conn_id, line)`` or over plain
    or gzip text files, whose records are identified by file name and line number."""
    if path.rstrip("/").endswith(".parquet"):
        return run_connection_sampling(spark, spark.read.parquet(path).select("conn_id", "line"))
    lines = read_lines(spark, path, line_numbers=True)
    return run_connection_sampling(spark, lines, id_cols=["file_name", "line_no"])


def connection_sampling_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(stage, n)`` for all records, the 10% sample and the exact sample."""
    return run_connection_sampling(spark, _records(spark, base_dir)).counts

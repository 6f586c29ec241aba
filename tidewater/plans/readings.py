"""Global statistics over integer readings (``readings``: ``reading_id, taken_at, x``).

Nulls are skipped.  Every statistic is built from mergeable partial results
(sum, count, sums of squares), so the answer does not depend on order or
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import stats
from tidewater.plans.common import table


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "readings")


def readings_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(total, n, mean)`` of x."""
    return stats.mean_of(_readings(spark, base_dir), "x")


def readings_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(n, mean, stdev, max, min)`` of x, population deviation."""
    return stats.summary_stats(_readings(spark, base_dir), "x")


def scaled_mean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(total, n, mean)`` of 10 times x, in 64-bit integers."""
    scaled = stats.derive_measure(_readings(spark, base_dir), "x", scale=10)
    return stats.mean_of(scaled, "measure")


def squared_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(n, mean, stdev, max, min)`` of x squared in double precision."""
    squared = stats.derive_measure(_readings(spark, base_dir), "x", power=2)
    return stats.summary_stats(squared, "measure")


# Reference SQL (DuckDB) over the same tables, used by the tests.
READINGS_MEAN_SQL = """
SELECT CAST(sum(x) AS BIGINT) AS total, CAST(count(x) AS BIGINT) AS n, CAST(sum(x) AS DOUBLE) / nullif(count(x), 0) AS mean FROM readings
"""

READINGS_SUMMARY_SQL = """
SELECT CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_pop(x) AS stdev, CAST(max(x) AS DOUBLE) AS max, CAST(min(x) AS DOUBLE) AS min FROM readings
"""

SCALED_MEAN_SQL = """
SELECT CAST(sum(10 * CAST(x AS BIGINT)) AS BIGINT) AS total, CAST(count(x) AS BIGINT) AS n,
       CAST(sum(10 * CAST(x AS BIGINT)) AS DOUBLE) / nullif(count(x), 0) AS mean FROM readings
"""

SQUARED_STATS_SQL = """
WITH s AS (SELECT CAST(x AS DOUBLE) * CAST(x AS DOUBLE) AS v FROM readings)
SELECT CAST(count(v) AS BIGINT) AS n, avg(v) AS mean, stddev_pop(v) AS stdev, max(v) AS max, min(v) AS min FROM s
"""

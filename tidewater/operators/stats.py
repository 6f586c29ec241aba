"""Row counts per stage, per-key totals and one-pass summary statistics.

Each aggregate is algebraic (sum, count, sum of squares), so Spark computes it
partially in every task and merges one small buffer per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def derive_measure(df: DataFrame, col: str, scale: float | int = 1, power: int = 1, name: str = "measure") -> DataFrame:
    """Add ``name = scale * col ** power``.

    An integer scale with power 1 keeps 64-bit integer arithmetic (no wrap:
    ANSI mode fails on overflow); a power above 1 (a positive integer) is
    computed in double by repeated multiplication.
    """
    if power < 1:
        raise ValueError("power must be a positive integer")
    x = F.col(col)
    if power == 1 and isinstance(scale, int):
        value = x.cast("bigint") * F.lit(scale).cast("bigint")
    else:
        d = x.cast("double")
        value = d
        for _ in range(power - 1):
            value = value * d
        value = value * float(scale)
    return df.withColumn(name, value)


def stage_counts(**frames: DataFrame) -> DataFrame:
    """``(stage, n)``: the row count of each named frame, in argument order."""
    parts = [f.agg(F.count("*").alias("n")).select(F.lit(name).alias("stage"), "n") for name, f in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sum_by_key(df: DataFrame, key: str | list[str], value: str, total: str = "total") -> DataFrame:
    """``(key..., total)``: the 64-bit sum of ``value`` per key (ANSI mode fails on overflow)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.sum(F.col(value).cast("bigint")).alias(total))


def mean_of(df: DataFrame, col: str | Column) -> DataFrame:
    """One row ``(total bigint, n bigint, mean double)``; nulls skipped, mean null on no rows."""
    x = F.col(col) if isinstance(col, str) else col
    agg = df.agg(F.sum(x.cast("bigint")).alias("total"), F.count(x).alias("n"))
    return agg.select("total", "n", F.try_divide(F.col("total").cast("double"), F.col("n").cast("double")).alias("mean"))


def summary_stats(df: DataFrame, col: str | Column, by: list[str] | None = None, extremes: str = "double") -> DataFrame:
    """``(by..., n, mean, stdev, max, min)`` with the population standard deviation.

    ``max`` and ``min`` are taken from the values as they are and then cast to
    the type ``extremes``, so 64-bit integers can stay exact.
    """
    value = F.col(col) if isinstance(col, str) else col
    x = value.cast("double")
    aggs = [
        F.count(x).alias("n"),
        F.avg(x).alias("mean"),
        F.stddev_pop(x).alias("stdev"),
        F.max(value).cast(extremes).alias("max"),
        F.min(value).cast(extremes).alias("min"),
    ]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)

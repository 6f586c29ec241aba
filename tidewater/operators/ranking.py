"""Top-N operators over (key, value) pairs.

Two meanings of "top N" exist:

* distinct values (``top_distinct_values``, ``top_distinct_totals``): the N
  largest distinct values, each reported with the greatest key holding it;
* rows (``top_n``, ``bottom_n``): the first N rows by value, ties broken by
  ascending key, so equal values each take a place.

Every result carries ``rank``, 1 being the best.  Top-N is planned as a
per-partition top-N followed by a merge, never as a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.ordering import top_ranked, with_global_rank
from tidewater.operators.stats import sum_by_key


def _ordered(df: DataFrame, rank: str, cols: list[str]) -> DataFrame:
    return df.select(F.col(rank).cast("int").alias("rank"), *cols)


def top_distinct_values(df: DataFrame, key: str = "key", value: str = "value", n: int = 10) -> DataFrame:
    """``(rank, key, value)``: the n largest distinct values, greatest key for each."""
    per_value = df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.max(key).alias(key))
    top = top_ranked(per_value, [F.col(value).desc()], n)
    return _ordered(top, "rank", [key, value])


def top_distinct_totals(df: DataFrame, key: str = "key", value: str = "value", n: int = 10) -> DataFrame:
    """``(rank, key, total)``: totals per key, then the n largest distinct totals."""
    totals = sum_by_key(df, key, value)
    return top_distinct_values(totals, key, "total", n)


def top_n(df: DataFrame, key: str = "key", value: str = "value", n: int = 10, sum_keys: bool = True, ascending: bool = False, total: str = "total") -> DataFrame:
    """``(rank, key, total)``: the first n rows by value (descending unless
    ``ascending``), ties by ascending key.  ``sum_keys=False`` ranks the rows as
    given, for inputs whose keys are already unique."""
    rows = sum_by_key(df, key, value, total) if sum_keys else df.withColumnRenamed(value, total)
    direction = F.col(total).asc() if ascending else F.col(total).desc()
    top = top_ranked(rows.filter(F.col(total).isNotNull()), [direction, F.col(key).asc()], n)
    return _ordered(top, "rank", [key, total])


def bottom_n(df: DataFrame, key: str = "key", value: str = "value", n: int = 10, sum_keys: bool = True) -> DataFrame:
    """``(rank, key, total)``: the n smallest rows, ties by ascending key."""
    return top_n(df, key, value, n, sum_keys, ascending=True)


def sort_by_count(df: DataFrame, key: str = "key", value: str = "n") -> DataFrame:
    """``(rank, value, key)`` for every row, by value descending then key ascending.

    The rank is computed from a range-partitioned sort, not a single-task window.
    """
    order: list[Column] = [F.col(value).desc(), F.col(key).asc()]
    ranked = with_global_rank(df.select(value, key), order)
    return ranked.select(F.col("rank").cast("int").alias("rank"), value, key)


def first_n(df: DataFrame, n: int, order_by: list[str | Column], rank: str = "rank") -> DataFrame:
    """The first n rows in an explicit order, with a 1-based ``rank`` column first."""
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    top = top_ranked(df, order, n, rank)
    return top.select(F.col(rank).cast("int").alias(rank), *df.columns)

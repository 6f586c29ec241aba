"""Reproducible samples.

Every row gets a uniform number in [0, 1) from a seeded 64-bit hash of its
unique id columns, so the same input and seed give the same sample however the
data is partitioned or ordered:

* ``sample_fraction`` keeps a row when its number is below the fraction
  (Bernoulli), or, with replacement, repeats it a Poisson-distributed number of
  times found by inverting the Poisson distribution function at that number;
* ``sample_exact`` takes the n rows with the smallest numbers, a uniform subset
  of exactly min(n, rows) rows (per-partition top-n, then a merge);
* ``sample_exact_with_replacement`` draws n positions in the hash order and
  finds their rows through a histogram of the numbers, so only the few hash
  buckets that hold a drawn position are ever ranked.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TWO_53 = float(1 << 53)
# Rows per hash bucket aimed for when locating drawn positions.
ROWS_PER_BUCKET = 4096
# Upper bound on hash buckets, which bounds the histogram read by the driver.
MAX_BUCKETS = 1 << 20


def seeded_uniform(seed: int, id_cols: Sequence[str | Column]) -> Column:
    """A number in [0, 1) from a seeded hash of the id columns (53 random bits)."""
    cols = [F.col(c) if isinstance(c, str) else c for c in id_cols]
    if not cols:
        raise ValueError("at least one id column is needed for a reproducible sample")
    return F.pmod(F.xxhash64(F.lit(int(seed)), *cols), F.lit(1 << 53)).cast("double") / _TWO_53


def poisson_thresholds(mean: float) -> list[float]:
    """Cumulative Poisson probabilities P(K <= k), k = 0, 1, ..., while they still grow below 1 in double."""
    if mean < 0:
        raise ValueError("the mean must not be negative")
    thresholds, term, cdf, k = [], math.exp(-mean), 0.0, 0
    while True:
        nxt = cdf + term
        if nxt >= 1.0 or (nxt == cdf and k > mean):
            break
        if nxt > cdf:
            thresholds.append(nxt)
        cdf = nxt
        k += 1
        term *= mean / k
    return thresholds


def sample_fraction(df: DataFrame, fraction: float = 0.1, seed: int = 1234, id_cols: Sequence[str] | None = None, replace: bool = False) -> DataFrame:
    """Bernoulli sample of about ``fraction`` of the rows, or a Poisson one with replacement.

    Without ``id_cols`` Spark's own sampler is used, whose rows depend on the
    partitioning.
    """
    if fraction < 0 or (not replace and fraction > 1):
        raise ValueError("fraction must lie in [0, 1] without replacement and be >= 0 with it")
    if not id_cols:
        return df.sample(withReplacement=replace, fraction=fraction, seed=seed)
    u = seeded_uniform(seed, id_cols)
    if not replace:
        return df.filter(u < F.lit(fraction))
    copies = sum((F.when(u >= F.lit(t), 1).otherwise(0) for t in poisson_thresholds(fraction)), F.lit(0))
    repeated = df.withColumn("_copies", copies).filter(F.col("_copies") > 0)
    return repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_copies", "_copy")


def sample_exact(df: DataFrame, n: int = 100, seed: int = 20, id_cols: Sequence[str] | None = None) -> DataFrame:
    """A uniform sample of exactly min(n, rows) rows without replacement."""
    if n < 0:
        raise ValueError("n must not be negative")
    if not id_cols:
        return df.orderBy(F.rand(seed)).limit(n)
    u = seeded_uniform(seed, id_cols)
    ordered = df.withColumn("_u", u).orderBy("_u", *id_cols).limit(n)
    return ordered.drop("_u")


def sample_exact_with_replacement(df: DataFrame, n: int = 100, seed: int = 20, id_cols: Sequence[str] | None = None) -> DataFrame:
    """Exactly n rows drawn uniformly and independently with replacement.

    Rows are ordered by (hash number, id), and each draw is a row of its own with a
    seeded position in that order.  A histogram of hash buckets (bounded by
    ``MAX_BUCKETS``) tells its bucket and its place there, and only the rows of the
    drawn buckets are ranked.
    """
    if not id_cols:
        raise ValueError("id_cols are required for an exact sample with replacement")
    if n < 0:
        raise ValueError("n must not be negative")
    spark = df.sparkSession
    u = seeded_uniform(seed, id_cols)
    total = df.count()
    if total == 0:
        if n:
            raise ValueError("cannot draw rows from an empty table")
        return df.limit(0)
    buckets = max(1, min(MAX_BUCKETS, total // ROWS_PER_BUCKET))
    keyed = df.withColumn("_u", u).withColumn("_b", F.floor(F.col("_u") * buckets).cast("int"))
    sizes = keyed.groupBy("_b").count().orderBy("_b").toPandas()
    numbers, starts = sizes["_b"].to_numpy(), (sizes["count"].cumsum() - sizes["count"]).to_numpy()

    def locate(batches):
        for batch in batches:
            bucket = starts.searchsorted(batch["_at"], "right") - 1
            yield batch[["_draw"]].assign(_b=numbers[bucket], _r=batch["_at"] - starts[bucket] + 1)

    positions = spark.range(n).withColumnRenamed("id", "_draw")
    positions = positions.withColumn("_at", F.least(F.floor(seeded_uniform(seed, [F.lit("draw"), "_draw"]) * total), F.lit(total - 1)))
    draws = positions.mapInPandas(locate, "_draw bigint, _b int, _r int")
    in_bucket = Window.partitionBy("_b").orderBy("_u", *id_cols)
    drawn = keyed.join(draws.select("_b").distinct(), "_b", "left_semi")
    picked = drawn.withColumn("_r", F.row_number().over(in_bucket)).join(draws, ["_b", "_r"])
    return picked.orderBy("_draw").drop("_b", "_r", "_u", "_draw")

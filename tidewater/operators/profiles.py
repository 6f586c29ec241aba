"""Time-of-day traffic profiles.

A profile holds, per key, the mean value of the records in each slot of the day
(24 hourly slots, or 2 half-day slots, ...).  It is one aggregation with one
conditional average per slot, so each task combines its records before the
shuffle and a heavy key costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.vectors import array_sum


def hour_slot(hour: str | Column, buckets: int = 24) -> Column:
    """Slot of an hour of day (0-23) when the day is cut into ``buckets`` equal slots."""
    if buckets <= 0 or 24 % buckets:
        raise ValueError("buckets must divide 24")
    h = F.col(hour) if isinstance(hour, str) else hour
    return F.floor(h * buckets / 24).cast("int")


def bucket_by_hour(df: DataFrame, hour: str = "hour", buckets: int = 24, name: str = "bucket") -> DataFrame:
    """Add the time-of-day slot ``name`` of an hour-of-day column."""
    return df.withColumn(name, hour_slot(hour, buckets))


def bucket_profile(df: DataFrame, keys: list[str], slot: str, value: str, buckets: int = 24, features: str = "features") -> DataFrame:
    """``(keys..., features)``: per key, the mean ``value`` of the records in each
    slot (the divisor is the number of records), 0.0 for an empty slot."""
    s, v = F.col(slot), F.col(value)
    means = [F.coalesce(F.avg(F.when(s == i, v)), F.lit(0.0)) for i in range(buckets)]
    return df.groupBy(*keys).agg(F.array(*means).alias(features))


def complete_profiles(df: DataFrame, features: str = "features") -> DataFrame:
    """Profiles whose entries are all strictly positive."""
    return df.filter(F.forall(F.col(features), lambda x: x > 0))


def normalize_profiles(df: DataFrame, features: str = "features") -> DataFrame:
    """Divide each profile by its sum, keeping the shape and dropping the volume."""
    total = array_sum(F.col(features))
    return df.withColumn(features, F.transform(F.col(features), lambda x: F.try_divide(x, total)))

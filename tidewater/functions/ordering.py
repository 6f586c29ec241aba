"""Ranks and row numbers without funnelling all rows through one task.

``row_number()`` over a window with no partition moves every row into a single
task.  ``with_global_rank`` instead sorts with a range-partitioned shuffle,
checkpoints the sorted rows once, counts rows per partition (a result as small
as the number of partitions) and adds each row's offset within its partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root

_PART = "_tw_part"
_LOCAL = "_tw_local"


def with_global_rank(df: DataFrame, order: Sequence[Column | str], rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row in ``order``.

    The order should be total (ties fully broken) for the rank to be unique.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.withColumn(_PART, F.spark_partition_id()).withColumn(
        _LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33)
    )
    counts = dict(tagged.groupBy(_PART).count().collect())
    offsets, running = [], 0
    for part in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(part, 0)
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets] or [F.lit(0)]).cast("array<bigint>"), F.col(_PART) + 1)
    return tagged.withColumn(rank_col, (offset + F.col(_LOCAL) + 1).cast("long")).drop(_PART, _LOCAL)


def top_ranked(df: DataFrame, order: Sequence[Column | str], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``rank_col``.

    Planned as a per-partition top-n followed by a merge of at most n rows per
    partition (``TakeOrderedAndProject``); the rank is numbered over those n rows.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))

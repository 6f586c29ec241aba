"""Centroid reports: a heading line, then one line per cluster in cluster order
with the center's values separated by single spaces."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.lines import write_lines


def centroid_report_lines(centers: Sequence[Sequence[float]], heading: str | None = None) -> list[str]:
    """The report as text lines; values use Python's shortest round-trip form."""
    dims = len(centers[0]) if centers else 0
    head = heading if heading is not None else f"centroids k={len(centers)} dims={dims}"
    return [head] + [" ".join(repr(float(v)) for v in c) for c in centers]


def write_centroids(spark: SparkSession, centers: Sequence[Sequence[float]], path: str, heading: str | None = None, replace: bool = False) -> None:
    """Write the report as one part file in the folder ``path`` (replaced only
    with ``replace``).  The report has K + 1 lines, bounded by the number of
    clusters."""
    lines = centroid_report_lines(centers, heading)
    df = spark.createDataFrame(list(enumerate(lines)), "pos int, line string")
    write_lines(df.repartition(1).sortWithinPartitions("pos"), path, replace=replace)


def read_centroid_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report back as ``(cluster, center array<double>)``."""
    raw = spark.read.text(path).select(F.col("value").alias("line"))
    # One part file: the order of rows is the order of lines.
    numbered = raw.withColumn("pos", F.monotonically_increasing_id())
    body = numbered.filter(F.col("pos") > 0)
    return body.select(
        (F.col("pos") - 1).cast("int").alias("cluster"),
        F.transform(F.split("line", " "), lambda s: s.cast("double")).alias("center"),
    )

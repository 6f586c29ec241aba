"""Hourly page-traffic dumps: ``project title views bytes`` lines in files named
``pagecounts-YYYYMMDD-HHMMSS[.gz]``.

A line is valid when, with leading and trailing spaces removed, it splits at
runs of spaces into exactly four fields and the last two are ASCII digits that
fit a signed 64-bit integer.  Only the space character separates fields.  The
dump time comes from the file name and is read as UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.numbers import UNSIGNED_INTEGER, int64_or_null
from tidewater.sources.lines import read_lines

# The dump time in a file name: pagecounts-YYYYMMDD-HHMMSS.
FILE_TIME_STAMP = r"pagecounts-(\d{8}-\d{6})"


def read_pagecount_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Raw dump lines ``(file_name, line)`` from a file, folder or glob, plain or gzip."""
    return read_lines(spark, path)


def parse_pagecounts(lines: DataFrame, line: str = "line", file_name: str = "file_name") -> DataFrame:
    """Add ``valid``, ``ts``, ``hour``, ``project``, ``title``, ``views`` and ``bytes``.

    ``hour`` is the UTC hour of day written in the file name.  Field columns are
    null on invalid lines.  The line is split once and the time stamp extracted
    once, in a projection of their own, so later expressions reuse them.
    """
    cut = lines.select(
        "*",
        F.split(F.trim(F.col(line)), " +", -1).alias("_fields"),
        F.regexp_extract(F.col(file_name), FILE_TIME_STAMP, 1).alias("_stamp"),
    )
    fields, stamp = F.col("_fields"), F.col("_stamp")
    four = F.size(fields) == 4
    views = F.when(four, int64_or_null(F.get(fields, 2), UNSIGNED_INTEGER))
    size = F.when(four, int64_or_null(F.get(fields, 3), UNSIGNED_INTEGER))
    typed = cut.select("*", views.alias("_views"), size.alias("_bytes"))
    valid = (F.col("_views").isNotNull() & F.col("_bytes").isNotNull()).alias("valid")

    def digits(start: int, length: int):
        return F.substr(stamp, F.lit(start), F.lit(length)).cast("int")

    has_time = stamp != ""
    ts = F.when(
        has_time,
        F.try_make_timestamp(digits(1, 4), digits(5, 2), digits(7, 2), digits(10, 2), digits(12, 2), digits(14, 2).cast("decimal(8,6)"), F.lit("UTC")),
    )
    ok = F.col("_views").isNotNull() & F.col("_bytes").isNotNull()
    return typed.select(
        *lines.columns,
        valid,
        ts.alias("ts"),
        F.when(has_time, digits(10, 2)).alias("hour"),
        F.when(ok, F.get(fields, 0)).alias("project"),
        F.when(ok, F.get(fields, 1)).alias("title"),
        F.col("_views").alias("views"),
        F.col("_bytes").alias("bytes"),
    )


def load_pagecounts(lines: DataFrame) -> DataFrame:
    """Valid dump lines as ``(file_name, ts, hour, project, title, views, bytes)``."""
    return parse_pagecounts(lines).filter("valid").select("file_name", "ts", "hour", "project", "title", "views", "bytes")


def read_pagecounts(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Valid lines of the dump files at ``path`` (folder or glob, plain or gzip)
    as ``(file_name, ts, project, title, views, bytes)``."""
    return load_pagecounts(read_pagecount_files(spark, path)).drop("hour")


def pagecount_rejects(lines: DataFrame) -> DataFrame:
    """Dump lines without four well-formed fields, unchanged."""
    return parse_pagecounts(lines).filter(~F.col("valid")).select(*lines.columns)

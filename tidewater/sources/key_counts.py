"""``key,count`` text files, as written by a word-count job.

A line is valid when it holds a comma and the text after its *last* comma is an
optional minus sign and ASCII digits that fit a signed 64-bit integer.  The key
is the exact text before that comma, so keys may be empty or hold commas
(``x,,7`` is key ``x,`` with 7).  Invalid lines are skipped, set aside or, in
strict mode, fail the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.numbers import int64_or_null
from tidewater.sources.lines import read_lines, write_lines


def key_and_value(line: Column) -> tuple[Column, Column]:
    """``(key, value)`` expressions of a ``key,count`` line; both null when invalid."""
    value_text = F.substring_index(line, ",", -1)
    value = F.when(F.instr(line, ",") > 0, int64_or_null(value_text))
    key = F.when(value.isNotNull(), line.substr(F.lit(1), F.length(line) - F.length(value_text) - 1))
    return key, value


def parse_key_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``key`` and ``value`` to every row; both are null for an invalid line."""
    key, value = key_and_value(F.col(line))
    return lines.withColumn("key", key).withColumn("value", value)


def load_key_counts(lines: DataFrame, line: str = "line", strict: bool = False) -> DataFrame:
    """The valid lines as rows with ``key`` and ``value`` (bigint).

    With ``strict`` an invalid line fails the job with its file name and line
    number instead of being skipped.
    """
    parsed = parse_key_counts(lines, line)
    if strict:
        where = [c for c in ("file_name", "line_no") if c in lines.columns]
        message = F.concat_ws(":", F.lit("invalid key,count line"), *[F.col(c).cast("string") for c in where])
        # A filter runs for every row, also when nothing reads the value.
        return parsed.filter(F.when(F.col("value").isNull(), F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))
    return parsed.filter(F.col("value").isNotNull())


def read_key_counts(spark: SparkSession, path: str | list[str], on_error: str = "fail") -> DataFrame:
    """Load ``key,count`` text files (plain or gzip) as ``(file_name, line_no, key, value)``.

    ``on_error="fail"`` stops at the first invalid line; ``"drop"`` skips invalid lines.
    """
    if on_error not in ("fail", "drop"):
        raise ValueError("on_error must be 'fail' or 'drop'")
    lines = read_lines(spark, path, line_numbers=True)
    return load_key_counts(lines, strict=on_error == "fail").select("file_name", "line_no", "key", "value")


def key_count_rejects(lines: DataFrame, line: str = "line") -> DataFrame:
    """The lines that cannot be loaded, unchanged."""
    key, value = key_and_value(F.col(line))
    return lines.filter(value.isNull())


def key_count_line(key: Column, value: Column, style: str = "plain") -> Column:
    """Format a pair as ``key,n`` (plain) or ``(key,n)`` (tuple)."""
    body = F.concat(key, F.lit(","), value.cast("string"))
    if style == "plain":
        return body
    if style == "tuple":
        return F.concat(F.lit("("), body, F.lit(")"))
    raise ValueError(f"unknown style {style!r}; use 'plain' or 'tuple'")


def write_key_counts(df: DataFrame, path: str, key: str = "key", value: str = "value", style: str = "plain", single_file: bool = False, replace: bool = False) -> None:
    """Save pairs as text lines in the folder ``path`` (replaced only with ``replace``)."""
    write_lines(df.select(key_count_line(F.col(key), F.col(value), style).alias("line")), path, single_file=single_file, replace=replace)

"""Helpers shared by the named queries: reading line tables and scratch folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import read_table
from tidewater.sources.lines import read_lines


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a Parquet line table, or of the text files at ``path``.

    A path ending in ``.parquet`` is read as a table of ``(file_name, line_no,
    line)``; any other path is read as plain or gzip text files with file names
    and line numbers.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return read_lines(spark, path, line_numbers=True)


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def read_texts(spark: SparkSession, path: str, text_col: str = "text") -> DataFrame:
    """Texts to count words in: the ``text_col`` column of a Parquet table, or
    one row per line of plain or gzip text files."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select(F.col(text_col).alias("text"))
    return read_lines(spark, path).select(F.col("line").alias("text"))

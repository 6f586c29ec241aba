"""CSV feature matrices: a header line, then ``id,v1,...,vn`` rows, often gzip.

The header is line 1 of the file first by name.  Every line equal to it ignoring
case is a header copy and is dropped wherever it appears.  Another line is valid
when it has as many comma-separated fields as the header and every field after
the first is, blanks trimmed, a finite decimal number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.numbers import finite_doubles_or_null
from tidewater.sources.lines import read_lines


def read_matrix_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Raw matrix lines ``(file_name, line_no, line)`` from files of a folder or glob."""
    return read_lines(spark, path, line_numbers=True)


def matrix_header(lines: DataFrame) -> str:
    """Line 1 of the file that comes first by name (one value reaches the driver)."""
    row = lines.filter(F.col("line_no") == 1).agg(F.min_by("line", "file_name").alias("h")).first()
    if row is None or row["h"] is None:
        raise ValueError("the feature matrix has no header line")
    return row["h"]


def drop_header(lines: DataFrame, header: str | None = None, line: str = "line") -> DataFrame:
    """Remove every line equal to the header, ignoring case, wherever it appears.

    Without ``header`` it is line 1 of the file first by name.
    """
    if header is None:
        header = matrix_header(lines)
    return lines.filter(F.lower(F.col(line)) != F.lower(F.lit(header)))


def parse_feature_matrix(lines: DataFrame, header: str | None = None) -> DataFrame:
    """Add ``status`` ('header', 'valid' or 'invalid'), ``id`` and ``features``."""
    if header is None:
        header = matrix_header(lines)
    n_fields = len(header.split(","))
    line = F.col("line")
    fields = F.split(line, ",", -1)
    is_header = F.lower(line) == F.lower(F.lit(header))
    features = F.when(F.size(fields) == n_fields, finite_doubles_or_null(F.slice(fields, 2, n_fields - 1)))
    status = F.when(is_header, "header").when(features.isNotNull(), "valid").otherwise("invalid")
    return lines.select(
        "*",
        status.alias("status"),
        F.when(status == "valid", F.get(fields, 0)).alias("id"),
        F.when(status == "valid", features).alias("features"),
    )


def load_feature_matrix(lines: DataFrame, header: str | None = None) -> DataFrame:
    """Valid rows as ``(file_name, line_no, id, features array<double>)``."""
    parsed = parse_feature_matrix(lines, header)
    return parsed.filter(F.col("status") == "valid").select("file_name", "line_no", "id", "features")


def read_feature_matrix(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Valid rows of the CSV files at ``path`` (folder or glob, plain or gzip) as
    ``(file_name, line_no, id, features)``."""
    return load_feature_matrix(read_matrix_files(spark, path))


def feature_matrix_rejects(lines: DataFrame, header: str | None = None) -> DataFrame:
    """Lines that are neither a header copy nor a valid row, unchanged."""
    parsed = parse_feature_matrix(lines, header)
    return parsed.filter(F.col("status") == "invalid").select(*lines.columns)

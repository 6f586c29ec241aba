"""Line-oriented text files: reading with file names and line numbers, and writing.

``spark.read.text`` reads plain or gzip files from a file, folder or glob.  Line
numbers are not part of Spark's text source, so ``read_lines`` derives them
without sorting: the rows of one file split arrive in file order inside one
task, so a line's number is the number of lines in earlier splits of its file
plus its position in its own split.  Only the per-split counts (one row per
split) are combined on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root

# Above this many file splits the split offsets are joined with a shuffle
# instead of being broadcast.
MAX_BROADCAST_SPLITS = 200_000


def read_lines(spark: SparkSession, path: str | list[str], line_numbers: bool = False) -> DataFrame:
    """One row per line: ``(file_name, line)``, plus ``line_no`` (1-based) if asked.

    ``file_name`` is the full path of the file.  Line terminators are LF, CR LF
    or CR, as in Hadoop's line reader.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("value").alias("line"),
    )
    if not line_numbers:
        return raw.drop("_split")
    tagged = raw.withColumn("_id", F.monotonically_increasing_id())
    splits = tagged.groupBy("file_name", "_split").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    checkpoint_root(spark)
    splits = splits.checkpoint()  # or the join would read all lines again for it
    if splits.count() <= MAX_BROADCAST_SPLITS:
        splits = F.broadcast(splits)
    numbered = tagged.join(splits, ["file_name", "_split"])
    line_no = F.col("_offset") + F.col("_id") - F.col("_first") + 1
    return numbered.select("file_name", line_no.alias("line_no"), "line")


def write_mode(replace: bool) -> str:
    """Save mode of every writer: an existing folder is an error unless the
    caller asks to replace it."""
    return "overwrite" if replace else "errorifexists"


def write_lines(df: DataFrame, path: str, line: str = "line", single_file: bool = False, compression: str | None = None, replace: bool = False) -> None:
    """Write one text line per row to the folder ``path``.

    An existing folder is an error unless ``replace`` is set, in which case it
    is replaced.  ``single_file`` shuffles the finished lines into one
    partition so that one part file is written; the work before the write
    stays parallel.
    """
    out = df.select(F.col(line).cast("string").alias("value"))
    if single_file:
        out = out.repartition(1)
    writer = out.write.mode(write_mode(replace))
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def read_written_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read back lines written by ``write_lines`` as ``(line)``."""
    return spark.read.text(path).select(F.col("value").alias("line"))

"""Trending hashtags over a post stream.

The same transforms serve batch and streaming frames:

* ``windowed_tag_counts`` counts tags per tumbling (or sliding) window of a
  timestamp column, with a watermark so that a stream keeps state only for
  windows that can still change;
* ``trending_tags`` keeps the top n tags of each window (a per-window group limit);
* ``trend_report`` renders each window as a heading and ``(count,tag)`` lines.

``run_windowed_counts`` appends each closed window once to a Parquet folder;
the file sink's commit log makes that exactly-once across restarts from the
checkpoint.  ``run_trending`` ranks the windows closed in each micro-batch and
writes every window (ranked rows in Parquet, the report as text) to a place of
its own, so replaying a window replaces what was there.

A watermark keeps the newest windows open until later posts arrive.  For a
stream that ends, ``with_end`` and ``mark_end`` close them.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tidewater.operators.text import extract_hashtags

WINDOW = "5 minutes"
# Arrival-time windows: a redelivered post carries its first arrival time and
# reaches the stream up to ten minutes later, so state is kept fifteen minutes.
ARRIVAL_DELAY = "15 minutes"
TOP_TAGS = 25
# Creation-time windows accept a post that arrives at most this long after they close.
WINDOW_SECONDS = 300
ALLOWANCE_SECONDS = 60
RANKED_SCHEMA = "window_start timestamp, window_end timestamp, rank int, tag string, n bigint"
# Micro-batch interval of the long-running jobs.
MICRO_BATCH = "5 seconds"


def post_stream(spark: SparkSession, path: str, schema=None, max_files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    """Parquet files of ``path`` as a stream of posts, oldest files first.

    Without ``schema`` it is taken from the files present now.
    """
    if schema is None:
        batch = spark.read.option("pathGlobFilter", glob) if glob else spark.read
        schema = batch.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def with_end(posts: DataFrame, folder: str) -> DataFrame:
    """A stream of posts that ends once ``mark_end`` has written to ``folder``.

    Read the posts of a finite stream in one micro-batch, or mark the end after
    the last one: what is read after the mark counts as late.
    """
    ends = posts.sparkSession.readStream.schema(posts.schema).parquet(f"{folder}/end*")
    return posts.unionByName(ends)


def mark_end(spark: SparkSession, schema: StructType, folder: str) -> None:
    """End a stream made by ``with_end``: a row later than any post and without a hashtag lets every window close."""
    values = {"timestamp": "9999-01-01 00:00:00", "string": "end"}
    row = [F.lit(values.get(field.dataType.typeName())).cast(field.dataType).alias(field.name) for field in schema]
    spark.range(1).select(*row).write.parquet(f"{folder}/end")


def is_late(created: str = "created_at", received: str = "received_at", size: int = WINDOW_SECONDS, allowance: int = ALLOWANCE_SECONDS) -> Column:
    """Whether a post arrived more than ``allowance`` seconds after its creation-time window closed."""
    micros = F.unix_micros(created)
    closes = micros - F.pmod(micros, F.lit(size * 1_000_000)) + size * 1_000_000
    return F.unix_micros(received) > closes + allowance * 1_000_000


def windowed_tag_counts(posts: DataFrame, ts: str = "received_at", size: str = WINDOW, slide: str | None = None, delay: str | None = ARRIVAL_DELAY, text: str = "text") -> DataFrame:
    """``(window_start, window_end, tag, n)``: hashtag occurrences per window.

    Windows are half-open and aligned to the epoch.  With a ``slide`` shorter than
    their ``size`` they overlap; size must then be a multiple of slide.  Each tag
    is counted once, in a pane as long as the slide, and a window adds up its
    panes.  ``delay`` sets the watermark on ``ts`` (None for none).
    """
    source = posts.withWatermark(ts, delay) if delay else posts
    tags = extract_hashtags(source.select(ts, text), text=text, keep=[ts], position=None)
    counts = tags.groupBy(F.window(ts, slide or size).alias("w"), "tag").agg(F.count("*").alias("n"))
    if slide and pd.Timedelta(slide) != pd.Timedelta(size):
        if pd.Timedelta(size) % pd.Timedelta(slide):
            raise ValueError(f"a window of {size} cannot be put together from panes of {slide}")
        counts = counts.groupBy(F.window(F.window_time("w"), size, slide).alias("w"), "tag").agg(F.sum("n").alias("n"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "tag", "n")


def trending_tags(counts: DataFrame, n: int = TOP_TAGS) -> DataFrame:
    """``(window_start, window_end, rank, tag, n)``: the n most frequent tags of each window,
    ties by tag in code-point order."""
    w = Window.partitionBy("window_start").orderBy(F.col("n").desc(), F.col("tag").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int"), "tag", "n")


def trend_report(ranked: DataFrame, n: int = TOP_TAGS) -> DataFrame:
    """``(window_start, window_end, line_no, line)``: per window, line 1 is the
    heading ``Top <n> hashtags:`` and line r + 1 is ``(count,tag)`` for rank r."""
    body = ranked.select(
        "window_start", "window_end", (F.col("rank") + 1).alias("line_no"),
        F.concat(F.lit("("), F.col("n").cast("string"), F.lit(","), F.col("tag"), F.lit(")")).alias("line"),
    )
    heads = ranked.filter(F.col("rank") == 1).select("window_start", "window_end", F.lit(1).alias("line_no"), F.lit(f"Top {n} hashtags:").alias("line"))
    return heads.unionByName(body)


def start_with_trigger(writer: DataStreamWriter, trigger: str, *path: str) -> StreamingQuery:
    """Start a stream: ``"availableNow"`` processes what is there and stops; any
    other trigger is a processing-time interval such as ``"5 seconds"``."""
    if trigger == "availableNow":
        return writer.trigger(availableNow=True).start(*path)
    return writer.trigger(processingTime=trigger).start(*path)


def run_windowed_counts(counts: DataFrame, output: str, checkpoint: str, trigger: str = MICRO_BATCH) -> StreamingQuery:
    """Append every closed window's counts to Parquet files in ``output``."""
    writer = counts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return start_with_trigger(writer, trigger, output)


def _write_by_window(rows: DataFrame, order: str, columns: list[str], form: str, path: str) -> None:
    """Write each window's rows, sorted by ``order``, to ``path/window=<start>``, in seconds since 1970; other windows stay."""
    placed = rows.withColumn("window", F.unix_seconds("window_start")).repartition("window").sortWithinPartitions("window", order)
    writer = placed.select("window", *columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("window").format(form).save(path)


def write_trend_reports(ranked: DataFrame, path: str, n: int = TOP_TAGS, echo: bool = True) -> None:
    """Write each ranked window's report as text to its own folder ``window=<start>`` in ``path``:
    the heading, then ``(count,tag)`` lines in rank order.

    A window that was there is replaced, all others stay.  With ``echo`` the
    reports are also printed, in time order; each has at most n + 1 lines.
    """
    lines = trend_report(ranked, n)
    _write_by_window(lines, "line_no", ["line"], "text", path)
    if echo:
        for row in lines.orderBy("window_start", "line_no").select("line").toLocalIterator():
            print(row["line"])


def run_trending(counts: DataFrame, output: str, checkpoint: str, n: int = TOP_TAGS, trigger: str = MICRO_BATCH, echo: bool = True) -> StreamingQuery:
    """Rank the windows closed in each micro-batch and write each to its own folders under
    ``output``: the rows to ``ranked/`` (Parquet), the report to ``report/`` (text).

    A replay, whether of a failed micro-batch or of the whole stream with a new
    checkpoint, leaves one copy of each window.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        ranked = trending_tags(batch, n).persist()
        try:
            # The first batch writes even without a closed window, so that the output can be read.
            if batch_id == 0 or not ranked.isEmpty():
                _write_by_window(ranked, "rank", ranked.columns, "parquet", f"{output}/ranked")
                write_trend_reports(ranked, f"{output}/report", n, echo)
        finally:
            ranked.unpersist()

    writer = counts.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return start_with_trigger(writer, trigger)


def read_ranked(spark: SparkSession, output: str) -> DataFrame:
    """Ranked rows written by ``run_trending`` under ``output``."""
    return spark.read.schema(RANKED_SCHEMA).parquet(f"{output}/ranked").drop("window")


def run_tracked_posts(tracked: DataFrame, output: str, checkpoint: str, trigger: str = MICRO_BATCH) -> StreamingQuery:
    """Append tracked posts to Parquet files in ``output``; the checkpoint makes
    a restart add no row twice."""
    writer = tracked.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return start_with_trigger(writer, trigger, output)

"""An archive of a post stream: each post once, in a folder for its day of creation.

Posts may be delivered again at any time, so no watermark bounds how long a copy
can be recognised.  Instead, each micro-batch is compared with what the archive
holds for the days that the batch touches; all other days are left unread.

A micro-batch writes to folders of its own, ``posts/day=<day>/part=<query>-<batch>``,
and ignores them when it looks for copies.  If it is repeated after a failure, it
replaces what it had written.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tidewater.functions.time import utc_day
from tidewater.session import read_if_present
from tidewater.streaming.trending import MICRO_BATCH, start_with_trigger

PARTS_SCHEMA = "received bigint, archived bigint, part string"


def read_archive(spark: SparkSession, output: str, schema: StructType) -> DataFrame:
    """The archived posts under ``output`` with their ``day``; ``schema`` is that of the posts."""
    return _stored(spark, output, schema).drop("part")


def _stored(spark: SparkSession, output: str, schema: StructType) -> DataFrame:
    columns = [*schema, StructField("day", DateType()), StructField("part", StringType())]
    return read_if_present(spark, f"{output}/posts", StructType(columns))


def dropped_copies(spark: SparkSession, output: str) -> int:
    """How many copies the archive has left out since it began."""
    parts = read_if_present(spark, f"{output}/parts", PARTS_SCHEMA)
    return parts.agg(F.coalesce(F.sum(F.col("received") - F.col("archived")), F.lit(0))).first()[0]


def _replace(rows: DataFrame, by: list[str], path: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def archive_batch(posts: DataFrame, output: str, part: str, post_id: str = "post_id", ts: str = "created_at") -> None:
    """Add the posts that the archive does not hold yet, as ``part``; a part that is there is replaced."""
    spark = posts.sparkSession
    dated = posts.withColumn("day", utc_day(ts))
    days = [r["day"] for r in dated.select("day").distinct().collect()]
    stored = _stored(spark, output, posts.schema).where(F.col("day").isin(days) & (F.col("part") != part))
    fresh = dated.dropDuplicates([post_id]).join(stored.select("day", post_id), ["day", post_id], "left_anti")
    # Rebalancing keeps a day's rows in few files and still splits a day that is too large for one task.
    placed = fresh.select(*posts.columns, "day", F.lit(part).alias("part")).hint("rebalance", "day")
    _replace(placed, ["day", "part"], f"{output}/posts")
    archived = _stored(spark, output, posts.schema).where(F.col("day").isin(days) & (F.col("part") == part)).count()
    _replace(spark.createDataFrame([(posts.count(), archived, part)], PARTS_SCHEMA), ["part"], f"{output}/parts")


def run_post_archive(posts: DataFrame, output: str, checkpoint: str, trigger: str = MICRO_BATCH) -> StreamingQuery:
    """Archive a stream of posts under ``output``.

    Rows with the same ``post_id`` are copies of one post, with the same creation
    time.  A restart from ``checkpoint`` goes on where the stream stopped; reading
    the same posts again, also with a new checkpoint, changes nothing.  Only one
    stream may write to an archive at a time.
    """
    spark = posts.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The checkpoint's own id tells its batches from those of an earlier checkpoint.
        query = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        archive_batch(batch, output, f"{query}-{batch_id}")

    return start_with_trigger(posts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch), trigger)

"""Queries that read the ``posts`` table as a stream.

Each reads the whole table in one micro-batch, whether it is one file or a
folder of them, so that no post is late because of the order of files; then it
marks the end of the stream, which closes every window.  For posts that keep
arriving, use the functions of ``tidewater.streaming`` with a fixed checkpoint.
"""

from __future__ import annotations

import contextlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.plans.posts import POST_TOKENS_CTE, TRACKED_COLUMNS
from tidewater.session import read_table, scratch_path
from tidewater.streaming import archive, trending
from tidewater.streaming.tracking import track_posts, tracked_term_list

ONCE = "availableNow"


def _post_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    # The pattern matches only the table itself, whether it is one file or a folder of them.
    return trending.post_stream(spark, f"{base_dir}/posts.parque[t]")


@contextlib.contextmanager
def _state_per_slot(spark: SparkSession):
    """Keep a query's state in one partition per task slot; a checkpoint fixes their number at its first run."""
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def tracked_posts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts that mention a tracked term, appended to a Parquet folder by a restartable stream."""
    terms = tracked_term_list(read_table(spark, base_dir, "tracked_terms"))
    work = scratch_path(spark, "tracked-posts-stream")
    tracked = track_posts(_post_stream(spark, base_dir), terms).select(*TRACKED_COLUMNS)
    trending.run_tracked_posts(tracked, f"{work}/data", f"{work}/checkpoint", trigger=ONCE).awaitTermination()
    return spark.read.parquet(f"{work}/data")


def _write_counts(posts: DataFrame, work: str, **window: str) -> None:
    with _state_per_slot(posts.sparkSession):
        counts = trending.windowed_tag_counts(trending.with_end(posts, work), **window)
        trending.run_windowed_counts(counts, f"{work}/out", f"{work}/checkpoint", trigger=ONCE).awaitTermination()


def windowed_tag_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(window_start, window_end, tag, n)``: hashtag counts per 5-minute arrival-time window."""
    work = scratch_path(spark, "windowed-tag-counts")
    posts = _post_stream(spark, base_dir)
    trending.mark_end(spark, posts.schema, work)
    _write_counts(posts, work)
    return spark.read.parquet(f"{work}/out")


def stream_restart_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same counts from two runs: one stops after the earlier half of the posts,
    the next restarts from its checkpoint when the later half has arrived."""
    work = scratch_path(spark, "restart-recovery")
    posts = read_table(spark, base_dir, "posts").select("received_at", "text")
    arrival = F.unix_micros("received_at")
    middle = posts.select(F.percentile_approx(arrival, 0.5)).first()[0] or 0
    stream = spark.readStream.schema(posts.schema).parquet(f"{work}/posts/*")
    posts.where(arrival <= middle).write.parquet(f"{work}/posts/earlier")
    _write_counts(stream, work)
    posts.where(arrival > middle).write.parquet(f"{work}/posts/later")
    trending.mark_end(spark, posts.schema, work)
    _write_counts(stream, work)
    return spark.read.parquet(f"{work}/out")


def trending_hashtags_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(window_start, window_end, rank, tag, n)``: top 25 hashtags per 5-minute arrival-time
    window among posts that mention a tracked term, with a printed report per window."""
    terms = tracked_term_list(read_table(spark, base_dir, "tracked_terms"))
    work = scratch_path(spark, "trending-hashtags")
    posts = track_posts(_post_stream(spark, base_dir), terms)
    trending.mark_end(spark, posts.schema, work)
    with _state_per_slot(spark):
        counts = trending.windowed_tag_counts(trending.with_end(posts, work))
        trending.run_trending(counts, f"{work}/out", f"{work}/checkpoint", trigger=ONCE).awaitTermination()
    return trending.read_ranked(spark, f"{work}/out")


def last_hour_hashtags_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(window_start, window_end, rank, tag, n)``: every five minutes, the 25 most used hashtags of the last hour."""
    work = scratch_path(spark, "last-hour-hashtags")
    posts = _post_stream(spark, base_dir)
    trending.mark_end(spark, posts.schema, work)
    _write_counts(posts, work, size="60 minutes", slide="5 minutes")
    return trending.trending_tags(spark.read.parquet(f"{work}/out"))


def post_archive_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every post once with its UTC ``day`` of creation, archived by day; the number of dropped copies is printed."""
    work = scratch_path(spark, "post-archive")
    posts = _post_stream(spark, base_dir)
    archive.run_post_archive(posts, f"{work}/archive", f"{work}/checkpoint", trigger=ONCE).awaitTermination()
    print(f"{archive.dropped_copies(spark, f'{work}/archive')} copies dropped")
    return archive.read_archive(spark, f"{work}/archive", posts.schema)


@dataclass
class EventTimeTrends:
    """Ranked hashtags of creation-time windows, and how many posts came too late to count."""

    ranked: DataFrame
    late_posts: int


def run_event_time_trends(posts: DataFrame, output: str, trigger: str = trending.MICRO_BATCH) -> list[StreamingQuery]:
    """Count hashtags in 5-minute creation-time windows, without posts that arrive more than a minute after their window closes.

    Two streams start: one writes the counts of closed windows, the other the
    late posts.  Both keep their checkpoints under ``output``, so a later call
    with the same folder goes on where they stopped.
    """
    columns = posts.select("created_at", "received_at", "text")
    with _state_per_slot(posts.sparkSession):
        counts = trending.windowed_tag_counts(columns.where(~trending.is_late()), ts="created_at")
        return [
            trending.run_windowed_counts(counts, f"{output}/counts", f"{output}/counts-checkpoint", trigger),
            trending.run_tracked_posts(columns.where(trending.is_late()), f"{output}/late", f"{output}/late-checkpoint", trigger),
        ]


def read_event_time_trends(spark: SparkSession, output: str) -> EventTimeTrends:
    """What the streams of ``run_event_time_trends`` have written so far, over all their runs."""
    late = spark.read.parquet(f"{output}/late").count()
    return EventTimeTrends(trending.trending_tags(spark.read.parquet(f"{output}/counts")), late)


def event_time_trends(spark: SparkSession, base_dir: str) -> EventTimeTrends:
    """Trends of the whole posts table by creation time, and its number of late posts."""
    work = scratch_path(spark, "event-time-trends")
    posts = _post_stream(spark, base_dir)
    trending.mark_end(spark, posts.schema, work)
    for query in run_event_time_trends(trending.with_end(posts, work), f"{work}/out", trigger=ONCE):
        query.awaitTermination()
    return read_event_time_trends(spark, f"{work}/out")


def trending_tags_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(window_start, window_end, rank, tag, n)`` of ``event_time_trends``; the number of late posts is printed."""
    trends = event_time_trends(spark, base_dir)
    print(f"{trends.late_posts} late posts dropped")
    return trends.ranked


# Reference SQL (DuckDB): hashtag counts per 5-minute arrival-time window over all posts.
WINDOWED_TAG_COUNTS_SQL = r"""
WITH toks AS (
  SELECT received_at, list_filter(regexp_split_to_array(text, '[ \r\n]+'), lambda x: x <> '') AS t FROM posts
), occ AS (
  SELECT received_at, unnest(t) AS token FROM toks
)
SELECT to_timestamp(floor(epoch(received_at) / 300) * 300) AS window_start,
       to_timestamp(floor(epoch(received_at) / 300) * 300 + 300) AS window_end,
       lower(substr(token, 2)) AS tag, CAST(count(*) AS BIGINT) AS n
FROM occ WHERE starts_with(token, '#') GROUP BY 1, 2, 3
"""

TRENDING_TAGS_EVENT_TIME_SQL = POST_TOKENS_CTE + """, c AS (
  SELECT to_timestamp(floor(epoch(created_at) / 300) * 300) AS window_start, lower(substr(token, 2)) AS tag, count(*) AS n
  FROM occ
  WHERE starts_with(token, '#')
    AND epoch_us(received_at) <= epoch_us(to_timestamp(floor(epoch(created_at) / 300) * 300 + 300)) + 60000000
  GROUP BY 1, 2
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, CAST(rank AS INTEGER) AS rank, tag, CAST(n AS BIGINT) AS n FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, tag) AS rank FROM c
) WHERE rank <= 25
"""

LAST_HOUR_HASHTAGS_SQL = POST_TOKENS_CTE + """, c AS (
  SELECT (floor(epoch(received_at) / 300) - slot) * 300 AS start, lower(substr(token, 2)) AS tag, count(*) AS n
  FROM occ, range(12) r(slot) WHERE starts_with(token, '#') GROUP BY 1, 2
)
SELECT to_timestamp(start) AS window_start, to_timestamp(start + 3600) AS window_end, CAST(rank AS INTEGER) AS rank, tag, CAST(n AS BIGINT) AS n FROM (
  SELECT *, row_number() OVER (PARTITION BY start ORDER BY n DESC, tag) AS rank FROM c
) WHERE rank <= 25
"""

POST_ARCHIVE_SQL = """
SELECT DISTINCT post_id, created_at, received_at, user_id, handle, lang, text, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day FROM posts
"""

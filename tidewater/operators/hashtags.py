"""Hashtags that go together, and hashtags on the rise.

Both rank tags within groups (a tag's partners, an hour's tags).  The limit on
each group is applied in every task before rows are exchanged, so a tag or an
hour that fills most of the input sends a few rows per task, not all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.text import hashtag, tokens
from tidewater.functions.time import HOUR_SECONDS, utc_hour
from tidewater.operators.text import extract_hashtags


def top_of_each(df: DataFrame, group: str, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, with their 1-based ``rank``."""
    ranked = df.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.where(F.col("rank") <= n).withColumn("rank", F.col("rank").cast("int"))


def related_hashtags(posts: DataFrame, n: int = 10, post_id: str = "post_id", text: str = "text") -> DataFrame:
    """``(tag, rank, related, posts)``: for each tag the ``n`` others that share the most posts with it, ties by tag.

    Rows with the same ``post_id`` are copies of one post, and a tag counts once
    per post.  A tag that no other accompanies has no row.
    """
    found = F.array_sort(F.array_distinct(F.array_compact(F.transform(tokens(text), hashtag))))
    tagged = posts.select(F.col(post_id).alias("post_id"), found.alias("tags")).where(F.size("tags") > 1).dropDuplicates(["post_id"])
    # Each pair once, its smaller tag first; both directions are made from the finished counts.
    first = tagged.select("tags", F.posexplode("tags").alias("at", "low"))
    pairs = first.select("low", F.explode(F.slice("tags", F.col("at") + 2, F.size("tags"))).alias("high"))
    counts = pairs.groupBy("low", "high").agg(F.count("*").alias("posts"))
    ends = F.array(F.struct(F.col("low").alias("tag"), F.col("high").alias("related")), F.struct(F.col("high").alias("tag"), F.col("low").alias("related")))
    both = counts.select(F.explode(ends).alias("pair"), "posts").select("pair.*", "posts")
    return top_of_each(both, "tag", [F.desc("posts"), F.asc("related")], n).select("tag", "rank", "related", "posts")


def rising_hashtags(posts: DataFrame, n: int = 25, ts: str = "created_at", text: str = "text") -> DataFrame:
    """``(hour, rank, tag, n, n_before, growth)``: for each UTC hour the ``n`` tags whose use grew most over the hour before.

    Every occurrence counts.  An hour without a tag counts as 0 for it, also when
    it has no posts at all.  Ties are broken by tag, and tags that did not grow are left out.
    """
    tags = extract_hashtags(posts.select(ts, text), text=text, keep=[ts], position=None)
    counts = tags.groupBy(utc_hour(ts).alias("hour"), "tag").agg(F.count("*").alias("n"))
    # A count belongs to its own hour and, as the count before, to the next one.
    following = F.timestamp_seconds(F.unix_seconds("hour") + HOUR_SECONDS)
    none = F.lit(0).cast("bigint")
    uses = F.array(
        F.struct("hour", F.col("n"), none.alias("n_before")),
        F.struct(following.alias("hour"), none.alias("n"), F.col("n").alias("n_before")),
    )
    spread = counts.select("tag", F.explode(uses).alias("use")).select("tag", "use.*")
    compared = spread.groupBy("hour", "tag").agg(F.sum("n").alias("n"), F.sum("n_before").alias("n_before"))
    grown = compared.withColumn("growth", F.col("n") - F.col("n_before")).where("growth > 0")
    return top_of_each(grown, "hour", [F.desc("growth"), F.asc("tag")], n).select("hour", "rank", "tag", "n", "n_before", "growth")

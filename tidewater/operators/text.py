"""Token, word-count, mention and hashtag operators.

Counting is ``groupBy(token).count()``: Spark combines counts inside each task
before the shuffle, so a very frequent token (``the``) costs one row per task,
not one per occurrence.  Filters on tokens are placed before the aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import hashtag, line_reader_tokens, tokens


def token_array(text: str | Column, keep_empty: bool = False) -> Column:
    """The token array of a text under the default or the line-reader rule."""
    return line_reader_tokens(text) if keep_empty else tokens(text)


def tokenize(df: DataFrame, text: str = "text", keep_empty: bool = False, token: str = "token", position: str | None = "position", keep: list[str] | None = None) -> DataFrame:
    """One row per token occurrence, with its 1-based ``position`` among the text's tokens.

    ``keep`` lists the input columns carried along (default: all but ``text``).
    """
    carried = keep if keep is not None else [c for c in df.columns if c != text]
    if position is None:
        return df.select(*carried, F.explode(token_array(text, keep_empty)).alias(token))
    exploded = df.select(*carried, F.posexplode(token_array(text, keep_empty)).alias("_pos", token))
    return exploded.select(*carried, (F.col("_pos") + 1).cast("int").alias(position), token)


def word_count(df: DataFrame, text: str = "text", keep_empty: bool = False, by: list[str] | None = None) -> DataFrame:
    """``(by..., token, n)``: occurrences of each token, case-sensitive."""
    keys = list(by or [])
    toks = tokenize(df, text, keep_empty, position=None, keep=keys)
    return toks.groupBy(*keys, "token").agg(F.count("*").alias("n"))


def mention_counts(df: DataFrame, text: str = "text", marker: str = "@") -> DataFrame:
    """``(token, n)`` for tokens containing ``marker`` anywhere."""
    toks = tokenize(df, text, position=None, keep=[])
    return toks.filter(F.col("token").contains(marker)).groupBy("token").agg(F.count("*").alias("n"))


def frequent_words(df: DataFrame, text: str = "text", above: int = 20) -> DataFrame:
    """``(token, n)`` for tokens seen strictly more than ``above`` times."""
    return word_count(df, text).filter(F.col("n") > above)


def extract_hashtags(df: DataFrame, text: str = "text", keep: list[str] | None = None, position: str | None = "position") -> DataFrame:
    """One row per hashtag occurrence with its lower-cased ``tag`` (and token position)."""
    toks = tokenize(df, text, position=position, keep=keep)
    tagged = toks.withColumn("tag", hashtag(F.col("token")))
    cols = [c for c in toks.columns if c != "token"]
    return tagged.filter(F.col("tag").isNotNull()).select(*cols, "tag")


def hashtag_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """``(tag, n)``: occurrences of each hashtag, case folded."""
    tags = extract_hashtags(df, text, keep=[], position=None)
    return tags.groupBy("tag").agg(F.count("*").alias("n"))


def word_count_stages(df: DataFrame, text: str = "text", marker: str = "@", above: int = 20) -> DataFrame:
    """``(stage, n)`` row counts of a word count: posts, tokens, distinct tokens,
    distinct mention tokens and frequent words.

    The counts of tokens come from one aggregation over the word counts, and the
    row count from the scan, in one plan.
    """
    counts = word_count(df, text)
    by_token = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"),
        F.count("*").alias("distinct_tokens"),
        F.count_if(F.col("token").contains(marker)).alias("mention_tokens"),
        F.count_if(F.col("n") > above).alias("frequent_words"),
    )
    posts = df.agg(F.count("*").alias("n")).select(F.lit("posts").alias("stage"), "n")
    stacked = by_token.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(s).alias("stage"), F.col(s).cast("long").alias("n")) for s in ("tokens", "distinct_tokens", "mention_tokens", "frequent_words")]
            )
        ).alias("s")
    ).select("s.stage", "s.n")
    return posts.unionByName(stacked)

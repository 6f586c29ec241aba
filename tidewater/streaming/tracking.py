"""Keyword tracking: keep posts that mention any tracked term.

A post matches when its text, lower-cased, contains a term, lower-cased, as a
substring; terms are used as stored (inner spaces included) and no accent or
Unicode normalization is applied; an empty term matches every post with a text.
The term list may have any length, is read once and travels with the plan, so
the same filter runs in batch and streaming plans without a join:

* up to ``REGEX_TERMS`` terms become one regular expression of the quoted
  terms joined by ``|``, run on the lower-cased post inside the JVM;
* longer lists would make that expression cost time proportional to the number
  of terms for every character, so an Aho-Corasick automaton in an
  Arrow-batched UDF finds any term in one pass over the lower-cased post.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.time import utc_day

# Term lists up to this size are matched with one regular expression.
REGEX_TERMS = 100


def tracked_term_list(terms: DataFrame, term: str = "term") -> list[str]:
    """Distinct tracked terms, lower-cased."""
    rows = terms.select(F.lower(F.col(term)).alias("t")).filter("t IS NOT NULL").distinct().collect()
    return sorted(r["t"] for r in rows)


def terms_pattern(terms: Sequence[str]) -> str:
    """One Java regular expression matching any of the (lower-cased) terms literally."""
    return "|".join(re.escape(t) for t in terms)


def _automaton_matcher(terms: list[str], every: bool = False):
    """A self-contained batch function: does each lower-cased text hold a term, or, with ``every``, which ones?

    A task builds the automaton with its first batch.
    """
    built = []

    def contains_any(texts: pd.Series) -> pd.Series:
        if not built:
            import ahocorasick

            built.append(ahocorasick.Automaton())
            for i, term in enumerate(terms):
                built[0].add_word(term, i)
            built[0].make_automaton()
        automaton = built[0]

        def hit(text) -> bool:
            if text is None or text != text:
                return False
            for _ in automaton.iter(text):
                return True
            return False

        if every:
            return texts.map(lambda text: None if text is None or text != text else sorted({terms[i] for _, i in automaton.iter(text)}))
        return texts.map(hit).astype(bool)

    return contains_any


def matches_any(text_col: str, terms: Sequence[str]):
    """Column: the lower-cased text contains at least one of the lower-cased terms."""
    if not terms:
        return F.lit(False)
    if "" in terms:
        return F.col(text_col).isNotNull()
    if len(terms) <= REGEX_TERMS:
        return F.coalesce(F.lower(F.col(text_col)).rlike(terms_pattern(terms)), F.lit(False))
    matcher = F.pandas_udf(_automaton_matcher(list(terms)), "boolean")
    return F.coalesce(matcher(F.lower(F.col(text_col))), F.lit(False))


def track_posts(posts: DataFrame, terms: Sequence[str], text: str = "text") -> DataFrame:
    """Posts whose text mentions any term; works on batch and streaming frames."""
    return posts.filter(matches_any(text, terms))


def terms_in(text_col: str, terms: Sequence[str]) -> Column:
    """Column: every lower-cased term that the lower-cased text contains, also inside or across another; null for a null text."""
    text = F.lower(F.col(text_col))
    named = sorted(set(terms) - {""})
    always = F.array(*map(F.lit, set(terms) & {""})).cast("array<string>")
    if len(named) > REGEX_TERMS:
        found = F.pandas_udf(_automaton_matcher(named, every=True), "array<string>")(text)
    else:
        found = F.array_compact(F.array(*(F.when(F.contains(text, F.lit(t)), F.lit(t)) for t in named)).cast("array<string>"))
    return F.when(text.isNotNull(), F.concat(always, found))


def term_report(posts: DataFrame, terms: DataFrame, term: str = "term") -> DataFrame:
    """``(term, day, posts, authors)``: how many posts of each UTC day mention a term, and by how many accounts.

    There is a row for every term and every day with a post, with zeros where
    nobody mentions it.  Rows with the same ``post_id`` are copies of one post; a
    post counts once for each term in it.
    """
    stored = sorted({r[0] for r in terms.select(term).where(F.col(term).isNotNull()).collect()})
    lowered = {r["term"]: r["low"] for r in terms.sparkSession.createDataFrame([(t,) for t in stored], "term string").select("term", F.lower("term").alias("low")).collect()}
    dated = posts.select("post_id", "user_id", utc_day("created_at").alias("day"), "text")
    found = dated.select("post_id", "user_id", "day", terms_in("text", list(lowered.values())).alias("found")).where(F.size("found") > 0)
    mentions = found.dropDuplicates(["post_id"]).select("user_id", "day", F.explode("found").alias("low"))
    counts = mentions.groupBy("low", "day").agg(F.count("*").alias("posts"), F.count_distinct("user_id").alias("authors"))

    names = F.array(*(F.struct(F.lit(t).alias("term"), F.lit(low).alias("low")) for t, low in lowered.items()))
    grid = dated.select("day").distinct().select("day", F.explode(names.cast("array<struct<term:string,low:string>>")).alias("t")).select("day", "t.*")
    none = F.lit(0).cast("bigint")
    return grid.join(counts, ["low", "day"], "left").select("term", "day", F.coalesce("posts", none).alias("posts"), F.coalesce("authors", none).alias("authors"))

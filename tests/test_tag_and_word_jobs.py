"""Jobs over posts, documents and dumps on small rows made up here, against plain Python versions."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import math
import random

import pytest
from pyspark.errors import PySparkException

from tidewater.operators import keywords
from tidewater.operators.hashtags import related_hashtags, rising_hashtags
from tidewater.plans import key_counts, traffic
from tidewater.sources import versions
from tidewater.streaming import tracking

DAY = dt.datetime(2026, 3, 2)
POSTS = "post_id bigint, created_at timestamp, user_id bigint, text string"


def tags_of(text: str | None) -> list[str]:
    return [t[1:].lower() for t in (text or "").split(" ") if t.startswith("#")]


def made_up_posts() -> list[tuple]:
    """Posts of six hours, the fourth empty; #all stands in every other post, and some posts are delivered twice."""
    draw = random.Random(4)
    rows = []
    for n in range(400):
        hour = draw.choice([0, 1, 2, 4, 5])
        words = [draw.choice(["#a", "#B", "#b", "#c,", "#", "##a", "x#a", "word", ""]) for _ in range(draw.randint(0, 6))]
        rows.append((n, DAY + dt.timedelta(hours=hour, minutes=draw.randrange(60)), n % 7, " ".join([*words, *["#all"] * (n % 2)])))
    return [*rows, *rows[::9], (1000, DAY, 1, None), (1001, DAY, 1, "")]


def test_related_hashtags_with_one_tag_in_half_of_the_posts(spark):
    rows = made_up_posts()
    counts = collections.Counter(pair for tags in {r[0]: frozenset(tags_of(r[3])) for r in rows}.values() for pair in itertools.permutations(tags, 2))
    expected = []
    for tag in {a for a, _ in counts}:
        own = sorted(((-n, b) for (a, b), n in counts.items() if a == tag))[:3]
        expected += [(tag, rank, b, -n) for rank, (n, b) in enumerate(own, 1)]
    found = related_hashtags(spark.createDataFrame(rows, POSTS), n=3)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_groups_are_limited_before_rows_are_exchanged(spark, capsys):
    related_hashtags(spark.createDataFrame(made_up_posts(), POSTS)).explain("formatted")
    plan = capsys.readouterr().out
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_rising_hashtags_across_an_hour_without_posts(spark):
    rows = made_up_posts()
    counts = collections.Counter((r[1].hour, tag) for r in rows for tag in tags_of(r[3]))
    expected = []
    for hour in range(6):
        grown = sorted((counts[hour - 1, tag] - n, tag, n) for (h, tag), n in counts.items() if h == hour and n > counts[hour - 1, tag])
        expected += [(DAY + dt.timedelta(hours=hour), rank, tag, n, n + less, -less) for rank, (less, tag, n) in enumerate(grown[:4], 1)]
    found = rising_hashtags(spark.createDataFrame(rows, POSTS), n=4)
    assert sorted(map(tuple, found.collect())) == expected
    assert {r[0].hour for r in expected} == {0, 1, 2, 4, 5}


@pytest.mark.parametrize("longest_expression", [100, 0])
def test_term_report_with_terms_inside_others(spark, monkeypatch, longest_expression):
    monkeypatch.setattr(tracking, "REGEX_TERMS", longest_expression)
    terms = ["night market", "Market", "ark", "ARK", "tea", "never"]
    draw = random.Random(6)
    rows = [(n, DAY + dt.timedelta(days=draw.randrange(3)), n % 5, draw.choice(["The NIGHT MARKET market", "arktea", "steak", None, "mark et"])) for n in range(80)]
    rows += rows[:20]
    expected = []
    for term, day in itertools.product(terms, {r[1] for r in rows}):
        own = {r[0]: r[2] for r in rows if r[1] == day and r[3] and term.lower() in r[3].lower()}
        expected.append((term, day.date(), len(own), len(set(own.values()))))
    found = tracking.term_report(spark.createDataFrame(rows, POSTS), spark.createDataFrame([(t,) for t in terms], "term string"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


@pytest.mark.parametrize("common", [0, 2, 1000])
def test_keywords_do_not_depend_on_how_words_are_joined(spark, common):
    draw = random.Random(8)
    texts = {n: " ".join(["the", *(draw.choice("abcdefgh") for _ in range(draw.randint(0, 30)))]) for n in range(40)} | {50: None, 51: "", 52: "the"}
    docs = collections.Counter(token for text in texts.values() for token in set((text or "").split()))
    expected = {}
    for key, text in texts.items():
        own = collections.Counter((text or "").split())
        scored = sorted((-n * math.log((len(texts) + 1) / (docs[t] + 1)), t, n) for t, n in own.items())
        expected |= {(key, rank): (t, n, docs[t]) for rank, (_, t, n) in enumerate(scored[:3], 1)}
    found = keywords.document_keywords(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"), n=3, common=common).collect()
    assert {(r["doc_id"], r["rank"]): (r["token"], r["n"], r["docs"]) for r in found} == expected


def test_words_of_texts_are_counted_where_they_are_read(spark):
    texts = [(1, "b a\nb"), (2, None), (3, ""), (4, " a  B a a"), (None, "é")]
    words = keywords.words_of_each(spark.createDataFrame(texts, "doc_id bigint, text string"), "doc_id", "text")
    assert sorted(map(tuple, words.collect()), key=str) == sorted([(1, "a", 1), (1, "b", 2), (4, "B", 1), (4, "a", 3), (None, "é", 1)], key=str)
    assert "Exchange" not in words._jdf.queryExecution().executedPlan().toString()


def test_words_of_repeated_ids_are_added_up(spark):
    texts = [(1, "a b"), (1, "a"), (2, "a"), (None, "a"), (None, "a a")]
    words = keywords.words_of_each(spark.createDataFrame(texts, "doc_id bigint, text string"), "doc_id", "text")
    assert sorted(map(tuple, words.collect()), key=str) == sorted([(1, "a", 2), (1, "b", 1), (2, "a", 1), (None, "a", 3)], key=str)


def test_saved_counts_grow_and_survive_a_failed_update(spark, tmp_dir):
    lines = spark.createDataFrame([("a,2",), ("a,3",), ("x,,7",), ("broken",), (",1",)], "line string")
    texts = spark.createDataFrame([("a b\nb",), (None,)], "text string")
    update = key_counts.update_saved_counts(lines, texts, tmp_dir)
    assert sorted(map(tuple, update.counts.collect())) == [("", 1, 0, 1), ("a", 5, 1, 6), ("b", 0, 2, 2), ("x,", 7, 0, 7)]
    assert [r["line"] for r in spark.read.parquet(f"{update.folder}/invalid").collect()] == ["broken"]
    saved = sorted(r["line"] for r in key_counts.saved_count_lines(spark, tmp_dir).collect())
    assert saved == [",1", "a,6", "b,2", "x,,7"]

    failing = texts.selectExpr("CASE WHEN text IS NULL THEN raise_error('lost source') ELSE text END AS text")
    with pytest.raises(PySparkException):
        key_counts.update_saved_counts(key_counts.saved_count_lines(spark, tmp_dir), failing, tmp_dir)
    assert sorted(r["line"] for r in key_counts.saved_count_lines(spark, tmp_dir).collect()) == saved
    assert versions.current_folder(spark, tmp_dir) == update.folder

    again = key_counts.update_saved_counts(key_counts.saved_count_lines(spark, tmp_dir), texts, tmp_dir)
    assert {r["key"]: r["total"] for r in again.counts.collect()} == {"": 1, "a": 7, "b": 4, "x,": 7}


def test_daily_pageviews_replace_only_the_days_they_read(spark, tmp_dir):
    def load(*rows):
        traffic.run_daily_pageviews(spark.createDataFrame(rows, "file_name string, line string"), tmp_dir)
        return sorted(map(tuple, traffic.read_daily_pageviews(spark, tmp_dir).collect()))

    first, second = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    found = load(
        ("pagecounts-20260302-000000.gz", "en A 3 10"),
        ("pagecounts-20260302-000000.gz", "en A 3 10"),
        ("pagecounts-20260302-230001.gz", " en  A 1 5 "),
        ("pagecounts-20260303-000000.gz", "en A 9 9"),
        ("pagecounts-20260303-000000.gz", "en A - 9"),
        ("other.gz", "en A 1 1"),
    )
    assert found == [(first, "en", "A", 7, 25, 2), (second, "en", "A", 9, 9, 1)]
    found = load(("pagecounts-20260303-000000.gz", "en B 1 1"))
    assert found == [(first, "en", "A", 7, 25, 2), (second, "en", "B", 1, 1, 1)]
    invalid = spark.read.parquet(f"{tmp_dir}/invalid").select("file_name", "line").collect()
    assert sorted(map(tuple, invalid)) == [("other.gz", "en A 1 1"), ("pagecounts-20260303-000000.gz", "en A - 9")]

"""Tokens, word counts, mentions and hashtags on small rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewater.functions.text import text_lines
from tidewater.operators import text


def _posts(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "post_id int, text string")


def _tokens(spark, texts, keep_empty=False):
    rows = text.tokenize(_posts(spark, texts), keep_empty=keep_empty, keep=["post_id"]).orderBy("post_id", "position").collect()
    return [(r.post_id, r.position, r.token) for r in rows]


def test_default_tokens_drop_empty_pieces_and_keep_tabs(spark):
    got = _tokens(spark, [" a  b  ", "", "   ", "a\tb", None, "x\r\ny\rz\n"])
    assert got == [(0, 1, "a"), (0, 2, "b"), (3, 1, "a\tb"), (5, 1, "x"), (5, 2, "y"), (5, 3, "z")]


def test_line_reader_tokens_keep_leading_and_inner_empty_tokens(spark):
    got = _tokens(spark, [" a  b  ", "", "   ", "a\tb", None, "p\n\nq\n"], keep_empty=True)
    assert got == [
        (0, 1, ""), (0, 2, "a"), (0, 3, ""), (0, 4, "b"),
        (1, 1, ""),
        (3, 1, "a\tb"),
        (5, 1, "p"), (5, 2, ""), (5, 3, "q"),
    ]


def test_text_lines_final_terminator_adds_no_line(spark):
    df = spark.createDataFrame([("a\r\nb\rc\n",), ("",), ("\n\n",), (None,)], "t string")
    rows = df.select(text_lines(F.col("t")).alias("l")).collect()
    assert [r.l for r in rows] == [["a", "b", "c"], [], ["", ""], None]


def test_word_count_threshold_is_strict(spark):
    texts = ["w20"] * 20 + ["w21"] * 21
    got = {r.token: r.n for r in text.frequent_words(_posts(spark, texts), above=20).collect()}
    assert got == {"w21": 21}


def test_mentions_contain_the_marker_anywhere(spark):
    got = {r.token: r.n for r in text.mention_counts(_posts(spark, ["@kim a@example.org @kim: x", "＠wide"])).collect()}
    assert got == {"@kim": 1, "a@example.org": 1, "@kim:": 1}


def test_hashtags_keep_punctuation_and_fold_case(spark):
    tags = text.extract_hashtags(_posts(spark, ["#Red #red #Blue, # x#y ##z ＃full"]), keep=["post_id"])
    got = [(r.position, r.tag) for r in tags.orderBy("position").collect()]
    assert got == [(1, "red"), (2, "red"), (3, "blue,"), (4, ""), (6, "#z")]


def test_stage_counts(spark):
    df = _posts(spark, ["a a @b", "a", None])
    got = {r.stage: r.n for r in text.word_count_stages(df, above=2).collect()}
    assert got == {"posts": 3, "tokens": 4, "distinct_tokens": 2, "mention_tokens": 1, "frequent_words": 1}


def test_word_count_does_not_depend_on_partitioning(spark):
    texts = [f"w{i % 7} w{i % 3} #t{i % 5}" for i in range(300)]
    df = _posts(spark, texts)
    one = sorted(text.word_count(df.repartition(1)).collect())
    many = sorted(text.word_count(df.repartition(13)).collect())
    assert one == many

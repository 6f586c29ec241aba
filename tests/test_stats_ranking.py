"""Statistics and top-N operators on hand-computed cases."""

from __future__ import annotations

import pytest

from tidewater.operators import ranking, stats

PAIRS = [("a", 5), ("b", 9), ("c", 9), ("d", 7), ("a", 6), ("e", 1)]


@pytest.fixture()
def pairs(spark):
    return spark.createDataFrame(PAIRS, "key string, value bigint")


def _rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("rank").collect()]


def test_top_distinct_values_keeps_greatest_key(pairs):
    assert _rows(ranking.top_distinct_values(pairs, n=3), "rank", "key", "value") == [(1, "c", 9), (2, "d", 7), (3, "a", 6)]


def test_top_distinct_totals(pairs):
    assert _rows(ranking.top_distinct_totals(pairs, n=3), "rank", "key", "total") == [(1, "a", 11), (2, "c", 9), (3, "d", 7)]


def test_top_n_ties_by_key(pairs):
    assert _rows(ranking.top_n(pairs, n=3), "rank", "key", "total") == [(1, "a", 11), (2, "b", 9), (3, "c", 9)]


def test_bottom_n(pairs):
    assert _rows(ranking.bottom_n(pairs, n=3), "rank", "key", "total") == [(1, "e", 1), (2, "d", 7), (3, "b", 9)]


def test_sort_by_count_ranks_every_row(spark):
    df = spark.createDataFrame([(f"t{i}", i % 4) for i in range(50)], "tag string, n bigint").repartition(7)
    got = ranking.sort_by_count(df, key="tag", value="n").orderBy("rank").collect()
    expected = sorted([(f"t{i}", i % 4) for i in range(50)], key=lambda p: (-p[1], p[0]))
    assert [r.rank for r in got] == list(range(1, 51))
    assert [(r.tag, r.n) for r in got] == expected


def test_first_n(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b"), (1, "z")], "t int, v string")
    got = ranking.first_n(df, 3, ["t", "v"]).collect()
    assert [(r.rank, r.t, r.v) for r in got] == [(1, 1, "a"), (2, 1, "z"), (3, 2, "b")]


def test_mean_of_scaled_values(spark):
    df = stats.derive_measure(spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "x int"), "x", scale=10)
    row = stats.mean_of(df, "measure").first()
    assert (row.total, row.n, row.mean) == (100, 4, 25.0)


def test_summary_of_squares_uses_population_deviation(spark):
    df = stats.derive_measure(spark.createDataFrame([(1,), (2,), (3,), (4,)], "x int"), "x", power=2)
    row = stats.summary_stats(df, "measure").first()
    assert row.n == 4 and row.mean == 7.5 and row.max == 16.0 and row.min == 1.0
    assert row.stdev == pytest.approx(5.678908, abs=1e-6)


def test_empty_input_gives_null_mean(spark):
    df = spark.createDataFrame([(None,)], "x int")
    assert stats.mean_of(df, "x").first().mean is None
    row = stats.summary_stats(df, "x").first()
    assert row.n == 0 and row.mean is None and row.stdev is None


def test_stage_counts_in_argument_order(spark):
    a = spark.range(5)
    got = [(r.stage, r.n) for r in stats.stage_counts(all=a, some=a.filter("id < 2")).collect()]
    assert sorted(got) == [("all", 5), ("some", 2)]

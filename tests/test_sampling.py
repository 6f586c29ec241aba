"""Samples: sizes, independence from partitioning, and exact replacement draws."""

from __future__ import annotations

import math

import pytest

from tidewater.operators import sampling


@pytest.fixture()
def records(spark):
    # Made-up records: 20,000 rows, 30% of them an identical "flood" line.
    rows = [(i, "flood." if i % 10 < 3 else f"r{i}.") for i in range(20000)]
    return spark.createDataFrame(rows, "conn_id bigint, line string")


def test_fraction_sample_size_and_share(records):
    s = sampling.sample_fraction(records, 0.1, 1234, ["conn_id"]).collect()
    n = len(s)
    assert abs(n - 2000) <= 5 * math.sqrt(20000 * 0.09) + 1
    share = sum(r.line == "flood." for r in s) / n
    assert abs(share - 0.3) <= 5 * math.sqrt(0.3 * 0.7 / n)
    assert len({r.conn_id for r in s}) == n


def test_samples_do_not_depend_on_partitioning(records):
    a = sorted(r.conn_id for r in sampling.sample_fraction(records.repartition(1), 0.1, 1234, ["conn_id"]).collect())
    b = sorted(r.conn_id for r in sampling.sample_fraction(records.repartition(9), 0.1, 1234, ["conn_id"]).collect())
    assert a == b
    c = sorted(r.conn_id for r in sampling.sample_exact(records.repartition(3), 100, 20, ["conn_id"]).collect())
    d = sorted(r.conn_id for r in sampling.sample_exact(records.repartition(11), 100, 20, ["conn_id"]).collect())
    assert c == d and len(c) == 100 and len(set(c)) == 100


def test_exact_sample_of_small_table_takes_all(spark):
    df = spark.createDataFrame([(i, "x") for i in range(7)], "conn_id bigint, line string")
    assert sampling.sample_exact(df, 100, 20, ["conn_id"]).count() == 7


def test_poisson_sample_with_replacement(records):
    s = sampling.sample_fraction(records, 0.1, 1234, ["conn_id"], replace=True).collect()
    assert abs(len(s) - 2000) <= 5 * math.sqrt(0.1 * 20000) + 1
    lines = {r.conn_id: r.line for r in records.collect()}
    assert all(lines[r.conn_id] == r.line for r in s)


def test_poisson_thresholds():
    t = sampling.poisson_thresholds(0.1)
    assert t[0] == pytest.approx(math.exp(-0.1))
    assert all(a < b for a, b in zip(t, t[1:])) and t[-1] < 1.0


def test_exact_sample_with_replacement(records):
    a = sampling.sample_exact_with_replacement(records, 100, 20, ["conn_id"]).collect()
    b = sampling.sample_exact_with_replacement(records.repartition(7), 100, 20, ["conn_id"]).collect()
    assert len(a) == 100 and [r.conn_id for r in a] == [r.conn_id for r in b]
    lines = {r.conn_id: r.line for r in records.collect()}
    assert all(lines[r.conn_id] == r.line for r in a)


def test_exact_sample_with_replacement_is_uniform(spark):
    df = spark.createDataFrame([(i, str(i)) for i in range(10)], "conn_id bigint, line string")
    rows = sampling.sample_exact_with_replacement(df, 5000, 3, ["conn_id"]).collect()
    counts = [0] * 10
    for r in rows:
        counts[r.conn_id] += 1
    assert all(abs(c - 500) < 5 * math.sqrt(5000 * 0.1 * 0.9) for c in counts)


def test_more_draws_than_rows_need_no_list_of_draws(spark, monkeypatch):
    monkeypatch.setattr(spark, "createDataFrame", None)
    drawn = sampling.sample_exact_with_replacement(spark.range(1000).withColumnRenamed("id", "conn_id"), 2_000_000, 3, ["conn_id"])
    counts = [r["count"] for r in drawn.groupBy("conn_id").count().collect()]
    assert sum(counts) == 2_000_000 and len(counts) == 1000
    assert all(abs(c - 2000) < 6 * math.sqrt(2000) for c in counts)

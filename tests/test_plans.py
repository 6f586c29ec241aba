"""Physical plans: pruned scans, pushed filters, partial aggregation, top-N
without a global sort, no shuffle to assign clusters, no Python in text plans."""

from __future__ import annotations

import contextlib
import io

import pytest

from tidewater.plans import key_counts, posts, readings, traffic


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def tree(text: str) -> str:
    return text.split("\n\n(1)")[0]


@pytest.mark.parametrize(
    "query",
    [posts.post_word_counts, posts.hashtag_totals, posts.tracked_posts, traffic.hourly_profiles_24, key_counts.key_totals, readings.readings_summary],
    ids=lambda q: q.__name__,
)
def test_no_python_in_jvm_plans(spark, sf001, query):
    text = plan(query(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_scan_reads_only_needed_columns(spark, sf001):
    assert "ReadSchema: struct<x:int>" in plan(readings.readings_mean(spark, sf001))
    assert "ReadSchema: struct<text:string>" in plan(posts.post_mention_counts(spark, sf001))


def test_partial_aggregation_before_the_shuffle(spark, sf001):
    lines = tree(plan(posts.post_mention_counts(spark, sf001))).splitlines()
    kinds = [line.strip("+- *").split(" (")[0] for line in lines if "(" in line]
    assert kinds[kinds.index("Exchange") + 1] == "HashAggregate"
    assert kinds.index("Filter") > kinds.index("Exchange")


def test_top_n_is_take_ordered(spark, sf001):
    text = tree(plan(posts.frequent_words_top10(spark, sf001)))
    assert "TakeOrderedAndProject" in text and "Sort" not in text


def test_per_group_limit_before_the_shuffle(spark, sf001):
    text = tree(plan(posts.trending_tags_per_window(spark, sf001)))
    assert text.count("WindowGroupLimit") == 2


def test_lloyd_step_shuffles_only_per_partition_sums(spark):
    from tidewater.operators.clustering import cluster_partials

    pts = spark.createDataFrame([(1, [0.0, 1.0]), (2, [5.0, 5.0])], "id int, features array<double>")
    text = tree(plan(cluster_partials(pts, [[0.0, 0.0], [5.0, 5.0]])))
    lines = [line.strip("+- *").split(" (")[0] for line in text.splitlines() if "(" in line]
    assert "MapInArrow" in lines and "ArrowEvalPython" not in lines
    assert lines.index("Exchange") < lines.index("MapInArrow")

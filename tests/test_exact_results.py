"""Results that must not change with rounding, unused columns or the number of rounds."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from tidewater.operators.clustering import lloyd_kmeans
from tidewater.operators.stats import summary_stats
from tidewater.plans.posts import run_word_count_job
from tidewater.plans.traffic import traffic_profile_clusters
from tidewater.sources.key_counts import load_key_counts


def test_extremes_of_large_integers_stay_exact(spark):
    rows = spark.createDataFrame([("a", 2**53 + 1), ("a", 2**53 - 1)], "k string, v long")
    found = summary_stats(rows, "v", by=["k"], extremes="bigint").first()
    assert (found["max"], found["min"]) == (2**53 + 1, 2**53 - 1)


def test_strict_load_fails_even_when_only_counted(spark):
    lines = spark.createDataFrame([("good,1",), ("bad",)], "line string")
    assert load_key_counts(lines).count() == 1
    with pytest.raises(PySparkException, match="invalid key,count line"):
        load_key_counts(lines, strict=True).count()


def test_word_counts_saved_as_tuples(spark, tmp_dir):
    docs = spark.createDataFrame([("a a a b (c, (c,",)], "text string")
    result = run_word_count_job(docs, f"{tmp_dir}/counts", above=1, style="tuple")
    assert sorted(map(tuple, result.frequent.collect())) == [("(c,", 2), ("a", 3)]
    assert sorted(r["value"] for r in spark.read.text(f"{tmp_dir}/counts").collect()) == ["((c,,2)", "(a,3)"]


def test_clustering_runs_until_the_shift_is_small(spark):
    points = spark.createDataFrame([([float(n)],) for n in range(40)], "features array<double>")
    assert lloyd_kmeans(points, [[0.0], [1.0]], tol=0.0).converged


def test_profile_clusters_of_enough_pages(spark, tmp_dir):
    """Made-up dumps in which 110 pages have views in every hour."""
    lines = [(f"pagecounts-20260302-{hour:02d}0000.gz", f"en page{page} {1 + (page * hour) % 7} 10") for hour in range(24) for page in range(110)]
    spark.createDataFrame(lines, "file_name string, line string").write.parquet(f"{tmp_dir}/pagecount_lines.parquet")
    found = traffic_profile_clusters(spark, tmp_dir).collect()
    assert len(found) == 100 and sum(r["n"] for r in found) == 110

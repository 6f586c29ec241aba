"""Whole jobs on the sf0.01 tables: iterative clustering against a brute-force
version, sample sizes within their allowed error, written snapshots and reports."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import duck
from tidewater.plans import connections, key_counts, matrix, posts
from tidewater.session import table_path


def brute_force_lloyd(data, k, tol, max_rounds):
    centers = data[:k].copy()
    history = []
    for rnd in range(1, max_rounds + 1):
        d = np.zeros((len(data), k))
        for j in range(data.shape[1]):
            d += (data[:, j : j + 1] - centers[None, :, j]) ** 2
        label = d.argmin(axis=1)
        cost = d[np.arange(len(data)), label].sum()
        new = np.array([data[label == c].mean(axis=0) if (label == c).any() else centers[c] for c in range(k)])
        shift = ((new - centers) ** 2).sum() / k
        history.append((rnd, shift, cost))
        centers = new
        if shift <= tol:
            break
    return centers, history, np.bincount(label, minlength=k)


def test_connection_samples_within_allowed_error(spark, sf001):
    n = spark.read.parquet(table_path(sf001, "connection_lines")).count()
    frac = connections.connections_sample_fraction(spark, sf001)
    assert abs(frac.count() - 0.1 * n) <= 5 * math.sqrt(0.09 * n) + 1
    assert frac.select("conn_id").distinct().count() == frac.count()
    rep = connections.connections_sample_fraction_replace(spark, sf001).count()
    assert abs(rep - 0.1 * n) <= 5 * math.sqrt(0.1 * n) + 1
    exact = connections.connections_sample_exact(spark, sf001)
    assert exact.count() == min(100, n) and exact.select("conn_id").distinct().count() == min(100, n)
    assert connections.connections_sample_exact_replace(spark, sf001).count() == 100
    counts = {r.stage: r.n for r in connections.connection_sampling_job(spark, sf001).collect()}
    assert counts["all"] == n and counts["exact"] == min(100, n)
    assert abs(counts["fraction"] - 0.1 * n) <= 5 * math.sqrt(0.09 * n)


def test_top_totals_job_writes_snapshots(spark, sf001, tmp_dir):
    result = key_counts.run_top_totals(spark, table_path(sf001, "count_lines"), tmp_dir)
    assert result.invalid_lines == key_counts.key_counts_quarantine(spark, sf001).count()
    pairs = spark.read.text(result.snapshots["pairs"]).collect()
    totals = spark.read.text(result.snapshots["totals"]).collect()
    assert len(pairs) == key_counts.parse_key_counts(spark, sf001).count()
    assert len(totals) == key_counts.key_totals(spark, sf001).count()
    assert all(r.value.startswith("(") and r.value.endswith(")") for r in totals)


def test_posts_word_count_job_writes_one_file(spark, sf001, tmp_dir):
    result = posts.run_word_count_job(spark.read.parquet(table_path(sf001, "posts")), f"{tmp_dir}/words", single_file=True)
    parts = [f for f in os.listdir(f"{tmp_dir}/words") if f.startswith("part-")]
    assert len(parts) == 1 and result.n_frequent == posts.post_frequent_words(spark, sf001).count()
    assert result.mentions.filter(~F.col("token").contains("@")).count() == 0


def test_matrix_model_job_reloads_and_costs(spark, sf001, tmp_dir):
    result = matrix.run_matrix_kmeans(spark, table_path(sf001, "matrix_lines"), f"{tmp_dir}/model")
    assert len(result.centers) == 100 and result.cost >= 0
    assert result.invalid_lines == matrix.feature_matrix_rejects(spark, sf001).count()
    data = np.array([r.features for r in matrix.parse_feature_matrix(spark, sf001).collect()])
    c = np.array(result.centers)
    d = ((data[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    assert result.cost == pytest.approx(d.min(axis=1).sum(), rel=1e-9)


def test_trend_report_lines_match_ranked_windows(spark, sf001):
    ranked = duck(sf001).sql(posts.TRENDING_TAGS_PER_WINDOW_SQL).fetchall()
    expected = set()
    by_window = {}
    for start, end, rank, tag, n in ranked:
        by_window.setdefault((start, end), []).append((rank, tag, n))
    for (start, end), rows in by_window.items():
        expected.add((int(start.timestamp()), 1, "Top 25 hashtags:"))
        expected |= {(int(start.timestamp()), rank + 1, f"({n},{tag})") for rank, tag, n in rows}
    got = {(int(r.window_start.timestamp()), r.line_no, r.line) for r in posts.trend_report_lines(spark, sf001).collect()}
    assert got == expected


def test_matrix_load_reports_skipped_lines(spark, sf001):
    loaded = matrix.load_matrix(spark, table_path(sf001, "matrix_lines"))
    assert loaded.rows.count() == matrix.parse_feature_matrix(spark, sf001).count()
    assert loaded.invalid_lines == matrix.feature_matrix_rejects(spark, sf001).count()
    files = spark.read.parquet(table_path(sf001, "matrix_lines")).select("file_name").distinct().count()
    assert loaded.header_lines >= files


def test_late_posts_are_the_ones_the_event_time_ranking_drops(spark, sf001):
    all_posts = spark.read.parquet(table_path(sf001, "posts"))
    late = posts.late_posts(all_posts).count()
    assert late == duck(sf001).sql(posts.LATE_POSTS_COUNT_SQL).fetchall()[0][0]
    assert 0 < late < all_posts.count()

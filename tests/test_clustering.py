"""k-means steps on hand-computed cases and against a brute-force version."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tidewater.operators import clustering


def _points(spark, vectors):
    rows = [("f", i + 1, f"k{i}", [float(v) for v in vec]) for i, vec in enumerate(vectors)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, key string, features array<double>")


def test_converging_case(spark):
    pts = _points(spark, [(0, 0), (10, 0), (0, 2), (10, 2)])
    centers = clustering.seed_first(pts, 2)
    run = clustering.lloyd_kmeans(pts, centers, tol=1e-6, max_iter=10)
    assert run.centers == [[0.0, 1.0], [10.0, 1.0]]
    assert [h[1] for h in run.history] == [1.0, 0.0]
    assert run.converged
    assert clustering.clustering_cost(pts, run.centers).first().wssse == 4.0


def test_tie_goes_to_lowest_cluster_and_empty_cluster_stays(spark):
    pts = _points(spark, [(1, 0), (1, 2)])
    centers = [[0.0, 0.0], [2.0, 0.0]]
    assigned = clustering.assign_clusters(pts, centers).collect()
    assert [r.cluster for r in assigned] == [0, 0]
    step = clustering.update_centers(pts, centers)
    assert step.centers == [[1.0, 1.0], [2.0, 0.0]]
    assert step.sizes == [2, 0]
    assert clustering.center_shift(centers, step.centers) == 1.0


def test_too_few_points_is_rejected(spark):
    pts = _points(spark, [(0, 0), (1, 1), (2, 2)])
    with pytest.raises(ValueError):
        clustering.seed_first(pts, 5)
    with pytest.raises(ValueError):
        clustering.lloyd_kmeans(pts, [[0.0, 0.0]] * 5)


def test_ragged_and_non_finite_vectors_are_rejected(spark):
    ragged = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0])], "id int, features array<double>")
    with pytest.raises(ValueError, match="ragged"):
        clustering.validate_points(ragged, 1)
    bad = spark.createDataFrame([(1, [1.0, float("nan")]), (2, [1.0, 2.0])], "id int, features array<double>")
    with pytest.raises(ValueError, match="NaN"):
        clustering.validate_points(bad, 1)


def test_lloyd_matches_brute_force_and_cost_never_rises(spark):
    rng = np.random.default_rng(7)
    data = np.concatenate([rng.normal(c, 0.5, size=(40, 3)) for c in (0.0, 4.0, 9.0)])
    pts = _points(spark, data.tolist()).repartition(5)
    centers = data[:6].tolist()
    run = clustering.lloyd_kmeans(pts, centers, tol=0.0, max_iter=8)
    c = np.array(centers)
    costs = []
    for _ in range(run.rounds):
        d = ((data[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        lab = d.argmin(axis=1)
        costs.append(d.min(axis=1).sum())
        c = np.array([data[lab == j].mean(axis=0) if (lab == j).any() else c[j] for j in range(len(c))])
    assert np.allclose(np.array(run.centers), c, atol=1e-9)
    assert np.allclose([h[2] for h in run.history], costs)
    assert all(b <= a + 1e-9 for a, b in zip(costs, costs[1:]))


def test_cluster_sizes_include_empty_clusters(spark):
    pts = _points(spark, [(0, 0), (0, 0), (5, 5)])
    sizes = {r.cluster: r.n for r in clustering.cluster_sizes(pts, [[0.0, 0.0], [0.0, 0.0], [5.0, 5.0]]).collect()}
    assert sizes == {0: 2, 1: 0, 2: 1}


def test_cluster_examples_take_first_members_in_order(spark):
    pts = _points(spark, [(0, 0)] * 12 + [(9, 9)])
    ex = clustering.cluster_examples(clustering.assign_clusters(pts, [[0.0, 0.0], [9.0, 9.0]]), n=10)
    rows = ex.orderBy("cluster", "position").collect()
    assert [(r.cluster, r.position, r.line_no) for r in rows] == [(0, i, i) for i in range(1, 11)] + [(1, 1, 13)]


def test_seed_sample_is_reproducible_and_distinct_rows(spark):
    pts = _points(spark, [(i, i) for i in range(30)])
    a = clustering.seed_sample(pts, 5, seed=42)
    b = clustering.seed_sample(pts.repartition(4), 5, seed=42)
    assert a == b and len({tuple(c) for c in a}) == 5


def test_library_model_round_trip_scores_the_same(spark, tmp_dir):
    rng = np.random.default_rng(3)
    data = np.concatenate([rng.normal(c, 0.3, size=(30, 2)) for c in (0.0, 5.0, 10.0)])
    pts = _points(spark, data.tolist())
    model = clustering.fit_kmeans(pts, k=3, max_iter=20, seed=1)
    before = {r.line_no: r.cluster for r in clustering.score_with_model(model, pts).collect()}
    clustering.save_model(model, f"{tmp_dir}/model")
    again = clustering.load_model(f"{tmp_dir}/model")
    after = {r.line_no: r.cluster for r in clustering.score_with_model(again, pts).collect()}
    assert before == after
    cost = clustering.clustering_cost(pts, clustering.model_centers(again)).first().wssse
    assert cost < 3 * 90 * 0.3 ** 2 * 2 * 2


def test_library_fit_rejects_too_few_distinct_points(spark):
    pts = _points(spark, [(0, 0)] * 5 + [(1, 1)] * 5)
    with pytest.raises(ValueError, match="distinct"):
        clustering.fit_kmeans(pts, k=3, max_iter=5)


def test_centers_round_trip(spark, tmp_dir):
    centers = [[0.1, 1 / 3], [2.5e-9, -4.0]]
    clustering.save_centers(spark, centers, f"{tmp_dir}/centers")
    assert clustering.load_centers(spark, f"{tmp_dir}/centers") == centers


def test_partition_sums_step_equals_grouped_means(spark):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(500, 4))
    pts = _points(spark, data.tolist()).repartition(6)
    centers = data[:5].tolist() + [[50.0, 50.0, 50.0, 50.0]]
    step = clustering.update_centers(pts, centers)
    assigned = clustering.assign_clusters(pts, centers)
    means = {r.cluster: (r.n, r.center) for r in clustering.vector_mean(assigned, "cluster").collect()}
    for i, c in enumerate(step.centers):
        if i in means:
            assert step.sizes[i] == means[i][0]
            assert np.allclose(c, means[i][1], rtol=1e-12, atol=1e-12)
        else:
            assert step.sizes[i] == 0 and c == centers[i]
    cost = assigned.agg({"dist2": "sum"}).first()[0]
    assert step.cost == pytest.approx(cost, rel=1e-12)

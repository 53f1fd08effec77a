"""K-means and bisecting k-means on small, well-separated point sets."""

from __future__ import annotations

import math

import pytest
from clustra.operators import centroids

POINTS = [
    (0, [0.0, 0.0, 0.0, 0.0]),
    (1, [2.0, 0.0, 0.0, 0.0]),
    (2, [1.0, 3.0, 0.0, 0.0]),
    (3, [10.0, 10.0, 10.0, 10.0]),
    (4, [12.0, 10.0, 10.0, 10.0]),
    (5, [11.0, 13.0, 10.0, 10.0]),
]


@pytest.fixture()
def points(spark):
    return spark.createDataFrame(POINTS, "id long, features array<double>").repartition(1)


def test_two_means_centers_and_cost(points):
    fit = centroids.kmeans_fit(points, k=2, max_iter=20, seed=1)
    assert sorted(fit.centers) == [[1.0, 1.0, 0.0, 0.0], [11.0, 11.0, 10.0, 10.0]]
    cost = centroids.total_cost(centroids.assign_nearest(points, fit.centers)).first()
    assert cost["n_points"] == 6
    assert math.isclose(cost["cost"], 16.0, rel_tol=1e-9)


def test_probe_point_joins_the_low_cluster(points, spark):
    fit = centroids.kmeans_fit(points, k=2, max_iter=20, seed=1)
    probe = spark.createDataFrame([(99, [1.0, 1.0, 1.0, 1.0])], "id long, features array<double>")
    cluster = centroids.assign_nearest(probe, fit.centers).first()["cluster"]
    assert fit.centers[cluster] == [1.0, 1.0, 0.0, 0.0]


def test_nearest_center_ties_go_to_lower_index(spark):
    df = spark.createDataFrame([(0, [0.0, 0.0])], "id long, features array<double>")
    out = centroids.assign_nearest(df, [[1.0, 0.0], [-1.0, 0.0]]).first()
    assert out["cluster"] == 0 and out["distance"] == 1.0


def test_score_points_tolerates_bad_arrays(spark):
    # Made-up query rows: a good one, then null, short, NaN and infinite arrays.
    rows = [
        (1, [0.0, 0.0, 0.0, 0.0]),
        (2, None),
        (3, [1.0, 2.0, 3.0]),
        (4, [1.0, float("nan"), 0.0, 0.0]),
        (5, [1.0, float("inf"), 0.0, 0.0]),
        (6, [1.0, None, 0.0, 0.0]),
    ]
    df = spark.createDataFrame(rows, "id long, features array<double>")
    out = {r["id"]: r for r in centroids.score_points(df, [[0.0] * 4, [5.0] * 4]).collect()}
    assert out[1]["cluster"] == 0 and out[1]["distance"] == 0.0
    for i in (2, 3, 4, 5, 6):
        assert out[i]["cluster"] is None and out[i]["distance"] is None


def test_bisecting_with_more_leaves_than_points(points):
    fit = centroids.bisecting_fit(points, k=10, seed=1)
    assert len(fit.centers) == 6
    assigned = centroids.assign_by_tree(points, fit)
    assert math.isclose(centroids.total_cost(assigned).first()["cost"], 0.0, abs_tol=1e-12)


def test_bisecting_tree_assignment_matches_training_sizes(spark):
    rows = [(i, [float(i % 7), float((i * 3) % 11), float(i % 5), 0.0]) for i in range(60)]
    df = spark.createDataFrame(rows, "id long, features array<double>")
    fit = centroids.bisecting_fit(df, k=4, seed=1)
    sizes = centroids.assign_by_tree(df, fit).groupBy("cluster").count().collect()
    assert sum(r["count"] for r in sizes) == 60
    assert {r["cluster"] for r in sizes} <= set(range(len(fit.centers)))


def test_saved_model_scores_the_same(points, scratch):
    fit = centroids.kmeans_fit(points, k=2, seed=1)
    path = centroids.save_model(fit, f"{scratch}/model")
    assert centroids.load_kmeans(path).centers == fit.centers


def test_one_dimensional_values(spark):
    df = spark.createDataFrame([(1, 0.09), (2, 0.45), (3, 5.56), (4, 7.62)], "id long, value double")
    out = {r["id"]: r["cluster"] for r in centroids.cluster_values(df, k=2, seed=0).collect()}
    assert out[1] == out[2] and out[3] == out[4] and out[1] != out[3]


def test_far_points(spark):
    rows = [(i, [0.0, 0.0, 0.0, float(i % 2)]) for i in range(40)] + [(99, [0.0, 0.0, 0.0, 30.0])]
    df = spark.createDataFrame(rows, "id long, features array<double>")
    far = centroids.far_points(centroids.assign_nearest(df, [[0.0, 0.0, 0.0, 0.5]]))
    assert [r["id"] for r in far.collect()] == [99]
    assert far.first()["ratio"] > 3


def test_cost_by_k_never_exceeds_grand_mean_cost(points):
    table = centroids.cost_by_k(points, [2, 3], seed=1).orderBy("k").collect()
    assert [r["k"] for r in table] == [2, 3]
    assert table[0]["cost"] <= 16.0 + 1e-9
    assert all(r["clusters"] <= r["k"] and r["smallest"] >= 1 for r in table)
    assert table[1]["cost"] <= table[0]["cost"] + 1e-9

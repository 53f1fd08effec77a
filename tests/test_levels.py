"""Best levels against a trial of all divisions, and k-means for many k against its laws."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clustra.operators import centroids
from clustra.operators.levels import value_levels
from clustra.operators.many_kmeans import fit_every_k
from clustra.plans import graph, points


def least_cost(values, k):
    values, distinct = sorted(values), sorted(set(values))
    best = float("inf")
    for cuts in combinations(distinct[1:], min(k, len(distinct)) - 1):
        groups = np.split(np.array(values), np.searchsorted(values, cuts))
        best = min(best, sum(((g - g.mean()) ** 2).sum() for g in groups))
    return best


@pytest.mark.parametrize("bins", [4, 8192])
def test_levels_cost_least(spark, bins):
    """Also with so few bins that they are divided again and again."""
    rng = random.Random(bins)
    for _ in range(3):
        values = [round(rng.choice([1e6, 1e6 + 3, 1e6 + 20]) + rng.gauss(0, 1), rng.choice([0, 2])) for _ in range(40)]
        rows = spark.createDataFrame([(v,) for v in values] + [(None,), (float("nan"),), (float("inf"),)], "value double")
        for r in value_levels(rows, 4, bins=bins).collect():
            assert r.cost == pytest.approx(least_cost(values, r.k), rel=1e-9, abs=1e-9)
            own = np.searchsorted(r.lows, values, "right") - 1
            assert np.bincount(own).tolist() == r.sizes and r.lows[0] == min(values)


def test_levels_of_few_and_no_values(spark):
    few = value_levels(spark.createDataFrame([(0.1,), (0.3,), (0.3,)], "value double"), 4).collect()
    assert [(r.k, r.lows, r.sizes) for r in few[1:]] == [(k, [0.1, 0.3], [1, 2]) for k in (2, 3, 4)]
    assert [r.cost for r in few[1:]] == [0.0, 0.0, 0.0]
    none = value_levels(spark.createDataFrame([], "value double"), 2).collect()
    assert [tuple(r) for r in none] == [(1, 0.0, [], []), (2, 0.0, [], [])]


def test_levels_are_never_worse_than_kmeans(spark, tiny):
    levels = {r.k: r for r in graph.node_value_levels(spark, tiny).collect()}
    assert sorted(levels) == list(range(1, 11))
    assert all(levels[k].cost <= levels[k - 1].cost for k in range(2, 11))
    found = graph.node_value_clusters(spark, tiny).groupBy("cluster").agg(F.var_pop("value") * F.count("*")).collect()
    assert levels[5].cost <= sum(cost for _, cost in found) * (1 + 1e-9)


def test_every_k_is_fitted_together(spark):
    blobs = [(0.0, 0.0), (50.0, 0.0), (0.0, 50.0), (50.0, 50.0)]
    rng = random.Random(3)
    data = [[x + rng.gauss(0, 1), y + rng.gauss(0, 1)] for x, y in blobs for _ in range(100)]
    df = spark.createDataFrame([(p,) for p in data], "features array<double>")
    fits = fit_every_k(df, [1, 2, 4, 6])
    for fit in fits:
        apart = ((np.array(data)[:, None] - np.array(fit.centers)) ** 2).sum(axis=2)
        assert fit.cost == pytest.approx(apart.min(axis=1).sum()) and sum(fit.sizes) == 400
    assert np.allclose(fits[0].centers[0], np.mean(data, axis=0))
    assert {tuple(np.round(c, -1)) for c in fits[2].centers} == set(blobs) and sorted(fits[2].sizes) == [100] * 4
    again = fit_every_k(df.repartition(3), [4])[0]
    assert np.allclose(sorted(again.centers), sorted(fits[2].centers))


def test_every_k_with_few_points(spark):
    same = spark.createDataFrame([([1.0],)] * 5 + [([2.0],)], "features array<double>")
    assert [(f.k, len(f.centers), f.cost) for f in fit_every_k(same, [2, 3])] == [(2, 2, 0.0), (3, 2, 0.0)]
    assert centroids.cost_by_k(same.limit(0), [2]).collect()[0][:3] == (2, 0.0, 0)


def test_split_tree_adds_up(spark, tiny):
    tree = {r.node: r for r in points.bisecting_tree(spark, tiny).collect()}
    leaves = {r.cluster: r for r in points.bisecting_centers(spark, tiny).collect()}
    own = {r.leaf: r for r in tree.values() if r.leaf is not None}
    assert len(tree) == 2 * len(leaves) - 1
    assert {c: (r.center, r.size) for c, r in own.items()} == {c: (r.center, r["size"]) for c, r in leaves.items()}
    assert sum(r.cost for r in own.values()) == pytest.approx(points.bisecting_cost(spark, tiny).first().cost)
    (root,) = [r for r in tree.values() if r.parent is None]
    assert root.size == points.parse_points(spark, tiny).count()
    for node in tree.values():
        below = [r for r in tree.values() if r.parent == node.node]
        assert len(below) == (0 if node.leaf is not None else 2)
        if below:
            assert sum(r.size for r in below) == node.size and sum(r.cost for r in below) <= node.cost * 1.001
            assert node.height == pytest.approx(max(np.linalg.norm(np.subtract(node.center, r.center)) for r in below))
        else:
            assert node.height == 0

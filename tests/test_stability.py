"""Agreement of refits, with planted groups that hold and groups that do not."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from clustra.operators import centroids
from clustra.operators.stability import Method, adjusted_rand, poisson_count, refit_agreement


def test_adjusted_rand_matches_pair_counts():
    rng = random.Random(1)
    for _ in range(50):
        labels = [(rng.randrange(3), rng.randrange(rng.choice([1, 3]))) for _ in range(rng.randint(2, 30))]
        pairs = list(combinations(labels, 2))
        a, b = (sum(x[i] == y[i] for x, y in pairs) for i in (0, 1))
        both = sum(x == y for x, y in pairs)
        chance = a * b / len(pairs)
        wanted = 1.0 if (a + b) / 2 == chance else (both - chance) / ((a + b) / 2 - chance)
        assert adjusted_rand(Counter(labels)) == pytest.approx(wanted)
    assert adjusted_rand({(0, 5): 3, (1, 2): 4}) == 1.0 and adjusted_rand({}) == 1.0


def test_poisson_counts(spark):
    drawn = spark.range(40_000).select(poisson_count("id", F.lit(1)).alias("n"), poisson_count("id", F.lit(2)).alias("m"))
    mean, variance, both = drawn.agg(F.avg("n"), F.var_pop("n"), F.corr("n", "m")).first()
    assert abs(mean - 1) < 0.03 and abs(variance - 1) < 0.05 and abs(both) < 0.03


def test_planted_groups_hold_and_others_do_not(spark, scratch):
    rng = random.Random(2)
    apart = [[rng.gauss(60 * (i % 2), 1), rng.gauss(0, 1)] for i in range(400)]
    even = [[rng.random(), rng.random()] for _ in range(400)]
    found = {}
    for name, data, k in (("apart", apart, 2), ("even", even, 7)):
        points = spark.createDataFrame(list(enumerate(data)), "id long, features array<double>").repartition(2)
        method = Method(
            lambda drawn, weight: centroids.kmeans_fit(drawn, k=k, weight=weight),
            lambda rows, fit: centroids.assign_nearest(rows, fit.centers),
        )
        rows = refit_agreement(
            points, ["id"], {"kmeans": method}, {"kmeans": centroids.kmeans_fit(points, k=k)}, f"{scratch}/{name}", rounds=3
        ).collect()
        assert all(abs(r.drawn / 400 - 0.632) < 2.5 / 20 and r.clusters == k for r in rows) and len(rows) == 3
        labels = spark.read.parquet(f"{scratch}/{name}/round=2").groupBy("kmeans_base", "kmeans_refit").count().collect()
        assert adjusted_rand({(a, b): n for a, b, n in labels}) == pytest.approx(rows[1].agreement)
        found[name] = [r.agreement for r in rows]
    assert min(found["apart"]) == 1.0 and sum(found["even"]) / 3 < 0.9

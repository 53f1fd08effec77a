"""Parts of a graph by strength, settled power iteration and strict normalization."""

from __future__ import annotations

import math
import random

import pytest

from clustra.operators import graph
from clustra.operators.components import parts_by_strength
from clustra.plans import graph as plans

EDGE_SCHEMA = "src long, dst long, weight double, recorded_at timestamp"
AFFINITY_SCHEMA = "a long, b long, affinity double"


def _parts(vertices, pairs):
    """Part sizes by plain search, to compare with."""
    around = {v: set() for v in vertices}
    for a, b in pairs:
        around[a].add(b)
        around[b].add(a)
    sizes, seen = [], set()
    for start in vertices:
        stack, size = [start], 0
        while stack:
            v = stack.pop()
            if v not in seen:
                seen.add(v)
                size += 1
                stack.extend(around[v])
        if size:
            sizes.append(size)
    return sizes


def test_parts_match_plain_search(spark):
    rng = random.Random(3)
    pairs = {tuple(sorted(rng.sample(range(40), 2))): rng.choice([0.0, 0.1, 0.25, 0.5, 0.7, 2.0]) for _ in range(60)}
    links = spark.createDataFrame([(a, b, s) for (a, b), s in pairs.items()], "a long, b long, strength double")
    vertices = sorted({v for pair in pairs for v in pair})
    got = {r["threshold"]: tuple(r)[1:] for r in parts_by_strength(links, [0.0, 0.1, 0.5, 0.9]).collect()}
    for t, found in got.items():
        kept = [pair for pair, s in pairs.items() if s > t]
        sizes = _parts(vertices, kept)
        assert found == (len(kept), len(sizes), max(sizes), sizes.count(1))
    assert len(got) == 4


def test_no_links_no_parts(spark):
    empty = spark.createDataFrame([], "a long, b long, strength double")
    assert [tuple(r) for r in parts_by_strength(empty, [0.5]).collect()] == [(0.5, 0, 0, 0, 0)]


def test_power_iteration_settles(spark):
    aff = spark.createDataFrame(
        [(a, b, 1.0 + (a * b) % 3) for a in range(5) for b in range(a + 1, 5)], AFFINITY_SCHEMA
    )
    rows = graph.settled_power_iteration(aff, tolerance=1e-3, fixed_steps=2).collect()
    fixed = {r["vertex"]: r["value"] for r in graph.power_iteration(aff, steps=2).collect()}
    assert rows[0]["converged"] and rows[0]["change"] < 1e-3 and 1 < rows[0]["steps"] < 20
    assert math.isclose(sum(r["value"] for r in rows), 1.0)
    assert all(math.isclose(r["value_fixed"], fixed[r["vertex"]]) for r in rows)
    assert all(abs(r["value"] - 0.2) < 0.01 for r in rows)


def test_power_iteration_that_alternates_or_has_nothing_to_do(spark):
    star = spark.createDataFrame([(0, 1, 1.0), (0, 2, 1.0), (0, 3, 1.0)], AFFINITY_SCHEMA)
    rows = graph.settled_power_iteration(star, max_steps=4, fixed_steps=2).collect()
    assert {(r["steps"], r["converged"]) for r in rows} == {(4, False)} and rows[0]["change"] > 0.1
    zero = spark.createDataFrame([(0, 1, 0.0)], AFFINITY_SCHEMA)
    assert {tuple(r)[1:] for r in graph.settled_power_iteration(zero).collect()} == {(0.0, 0.0, 0, 0.0, True)}


def test_strict_normalization(spark, scratch):
    clean = [(1, 2, 0.5, None), (1, 3, -0.0, None), (2, 1, float("nan"), None), (3, 1, None, None), (1, 2, 0.5, None)]
    spark.createDataFrame(clean, EDGE_SCHEMA).write.parquet(f"{scratch}/clean/similarities.parquet")
    assert tuple(plans.graph_normalize_strict(spark, f"{scratch}/clean").first()) == (False, None, None, None, 3)
    spark.createDataFrame([*clean, (7, 8, -0.25, None)], EDGE_SCHEMA).write.parquet(f"{scratch}/bad/similarities.parquet")
    assert tuple(plans.graph_normalize_strict(spark, f"{scratch}/bad").first()) == (True, 7, 8, -0.25, 0)
    with pytest.raises(graph.NegativeWeightError, match="from 7 to 8 .* -0.25"):
        graph.require_no_negative_weight(spark.read.parquet(f"{scratch}/bad/similarities.parquet"))


def test_groups_are_compared_month_by_month(spark, tiny):
    from clustra.plans import graph as plans

    rows = plans.graph_drift_job(spark, tiny).collect()
    assert [r.period for r in rows] == ["2026-09", "2026-10", "2026-11"]
    assert (rows[0].entered, rows[0].left, rows[0].agreement) == (None, None, None)
    for before, now in zip(rows, rows[1:]):
        assert now.vertices - now.entered + now.left == before.vertices and now.agreement <= 1

"""Similarity graphs: validation, normalization, affinities, power iteration, PIC."""

from __future__ import annotations

import math

import numpy as np
import pytest

from clustra.operators import graph

EDGES = [
    (1, 2, 1.0, 0.25),
    (1, 3, 3.0, 0.75),
    (2, 3, 0.0, 0.0),
    (3, 1, 0.00005, 0.5),
    (4, 4, 2.0, 0.5),
    (4, 5, 1.0, 0.25),
    (4, 5, 1.0, 0.25),
    (6, 1, float("nan"), float("nan")),
    (6, 2, 2.0, 1.0),
]


def edges_df(spark, rows):
    return spark.createDataFrame(
        [(s, d, w, i) for i, (s, d, w, *_) in enumerate(rows)],
        "src long, dst long, weight double, recorded_at long",
    )


def test_normalization(spark):
    kept = graph.validate_edges(edges_df(spark, EDGES)).kept
    got = sorted(
        (r["src"], r["dst"], r["recorded_at"], r["norm_weight"]) for r in graph.normalize_edges(kept, hot=[4]).collect()
    )
    want = sorted((s, d, i, n) for i, (s, d, w, n) in enumerate(EDGES))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:3] == w[:3]
        assert (math.isnan(g[3]) and math.isnan(w[3])) or math.isclose(g[3], w[3], rel_tol=1e-12)


def test_rejected_rows_and_degrees(spark):
    # Made-up rows with a negative and a null weight next to usable ones.
    rows = [(1, 2, 0.5), (1, 2, -0.1), (2, 3, None), (3, 1, float("nan")), (1, 2, 0.5)]
    df = spark.createDataFrame(rows, "src long, dst long, weight double")
    checked = graph.validate_edges(df)
    problems = sorted(r["problem"] for r in checked.rejected.collect())
    assert problems == ["negative_weight", "null_weight"]
    deg = {r["vertex"]: (r["out_degree"], r["out_edges"]) for r in graph.out_degrees(checked.kept).collect()}
    assert deg == {1: (0.5, 1), 2: (0.0, 0), 3: (0.0, 1)}
    sums = {r["src"]: r for r in graph.row_sums(checked.kept).collect()}
    assert sums[1]["row_sum"] == 1.0 and not sums[1]["floored"]
    assert sums[3]["floored"] and sums[3]["row_sum"] == 0.0


def test_affinity_is_undirected_and_skips_self_loops(spark):
    rows = [(1, 2, 0.5), (2, 1, 0.25), (3, 3, 1.0), (2, 3, 0.0), (1, 2, float("nan")), (1, 3, -1.0)]
    aff = graph.affinities(spark.createDataFrame(rows, "src long, dst long, weight double"))
    assert sorted(tuple(r) for r in aff.collect()) == [(1, 2, 0.75, 2), (2, 3, 0.0, 1)]


def _cliques(spark):
    rows = []
    for group in ([0, 1, 2], [3, 4, 5, 6, 7]):
        rows += [(a, b, 1.0) for i, a in enumerate(group) for b in group[i + 1:]]
    rows.append((2, 3, 0.01))
    return graph.affinities(spark.createDataFrame(rows, "src long, dst long, weight double"))


def test_power_iteration_matches_numpy(spark):
    aff = _cliques(spark)
    got = {r["vertex"]: r["value"] for r in graph.power_iteration(aff, steps=20).collect()}
    n = 8
    a = np.zeros((n, n))
    for r in aff.collect():
        a[r["a"], r["b"]] = a[r["b"], r["a"]] = r["affinity"]
    d = a.sum(axis=1)
    w = a / np.maximum(d, 1e-4)[:, None]
    v = d / d.sum()
    for _ in range(20):
        v = w @ v
        v = v / np.abs(v).sum()
    for i in range(n):
        assert math.isclose(got[i], v[i], rel_tol=1e-9)


def test_pic_recovers_two_cliques(spark):
    assigned = {r["vertex"]: r["cluster"] for r in graph.pic_assign(_cliques(spark), k=2).collect()}
    groups = {frozenset(v for v, c in assigned.items() if c == k) for k in set(assigned.values())}
    assert groups == {frozenset([0, 1, 2]), frozenset([3, 4, 5, 6, 7])}


def test_member_lists_are_in_numeric_order(spark):
    rows = [(v, 0) for v in (10, 9, -3, 2**40 + 1, 100)] + [(7, 1)]
    df = spark.createDataFrame(rows, "vertex long, cluster int")
    got = {r["cluster"]: (r["n_members"], r["members"]) for r in graph.member_lists(df).collect()}
    assert got[0] == (5, f"-3,9,10,100,{2**40 + 1}") and got[1] == (1, "7")


@pytest.mark.parametrize("spread", [1, 2**45])
def test_member_blocks_are_bounded(spark, spread):
    df = spark.range(1000).selectExpr(f"(id - 500) * {spread} as vertex", "cast(id % 3 as int) as cluster")
    blocks = graph.member_blocks(df, 50).collect()
    assert max(b["n_members"] for b in blocks) <= 50 and len(blocks) <= 1000 / 50 + 3
    lists = {r["cluster"]: r["members"] for r in graph.member_lists(df, 50).collect()}
    assert lists == {c: ",".join(str((i - 500) * spread) for i in range(c, 1000, 3)) for c in range(3)}


def test_cluster_quality(spark):
    aff = _cliques(spark)
    assigned = spark.createDataFrame([(v, 0 if v < 3 else 1) for v in range(8)], "vertex long, cluster int")
    q = {r["cluster"]: r for r in graph.cluster_quality(assigned, aff).collect()}
    assert q[0]["internal"] == 3.0 and q[1]["internal"] == 10.0
    assert math.isclose(q[0]["cut"], 0.01) and math.isclose(q[0]["conductance"], 0.01 / 6.01)


@pytest.mark.parametrize("hot", [[], [1, 2]])
def test_split_join_matches_plain_join(spark, hot):
    from clustra.operators.skew import split_join

    big = spark.createDataFrame([(k % 5, i) for i, k in enumerate(range(200))] + [(None, -1)], "k long, i long")
    small = spark.createDataFrame([(k, k * 10) for k in range(4)], "k long, v long")
    for how in ("inner", "left"):
        got = sorted(map(repr, split_join(big, small, "k", hot, how=how).select("k", "i", "v").collect()))
        want = sorted(map(repr, big.join(small, "k", how).select("k", "i", "v").collect()))
        assert got == want


def test_hot_keys_are_bounded_and_find_the_hub(spark):
    from clustra.operators.skew import hot_keys

    # A hub holding a third of the rows, a few warm keys, and a long tail of singletons.
    rows = [(0,)] * 300 + [(k,) for k in range(1, 6) for _ in range(20)] + [(k,) for k in range(100, 600)]
    df = spark.createDataFrame(rows, "k long")
    hot = hot_keys(df, "k", max_keys=50)
    assert hot[0] == 0 and len(hot) <= 50
    assert set(hot) == {0, 1, 2, 3, 4, 5}
    weighted = spark.createDataFrame([(1, 5.0), (2, 1.0), (3, 94.0)], "k long, w double")
    assert hot_keys(weighted, "k", max_keys=4, weight="w") == [3]  # bar: 100 / 4 = 25


def exchanges_above_cached(df):
    """Shuffles between each cached table that a plan reads and the join or group above it."""
    found, path = [], []
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        text = line.lstrip(" :+-*()0123456789")
        depth = len(line) - len(line.lstrip(" :+-"))
        path = [(d, t) for d, t in path if d < depth] + [(depth, text)]
        if text.startswith("InMemoryTableScan"):
            near = []
            for _, above in reversed(path[:-1]):
                if "Join" in above or "CoGroup" in above or "Aggregate" in above:
                    break
                near.append(above)
            found.append(sum("Exchange" in above for above in near))
        if text.startswith("InMemoryRelation"):
            path.append((depth, "Aggregate"))  # below it is how the cached table was made
    return found


def test_steps_shuffle_the_vector_only(spark):
    matrix = spark.range(400).selectExpr("id % 20 as u", "id % 19 as v", "1.0D as w")
    vector = spark.range(20).selectExpr("id as v", "0.5D as x")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        dealt = graph.DealtMatrix.deal(matrix, [3])
        terms = dealt.terms(vector)
        assert exchanges_above_cached(terms) == [0, 0]
        assert terms.count() == 400
        dealt.close()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)

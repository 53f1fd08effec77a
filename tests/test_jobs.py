"""End-to-end reports whose output depends on a fit: the laws they must satisfy."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from clustra.plans import graph, points


def test_kmeans_job_laws(spark, tiny):
    rows = points.kmeans_job(spark, tiny).collect()
    n_valid = points.parse_points(spark, tiny).count()
    assert len(rows) == 2 and sum(r["n_points"] for r in rows) == n_valid
    assert sum(r["probe"] for r in rows) == 1
    cost = points.kmeans_cost(spark, tiny).first()
    assert math.isclose(sum(r["cost"] for r in rows), cost["cost"], rel_tol=1e-9)
    assert cost["n_points"] == n_valid


def test_kmeans_assign_and_far_points_agree(spark, tiny):
    assigned = points.kmeans_assign(spark, tiny)
    total = assigned.agg(F.sum(F.col("distance") ** 2)).first()[0]
    assert math.isclose(total, points.kmeans_cost(spark, tiny).first()["cost"], rel_tol=1e-9)
    far = points.kmeans_far_points(spark, tiny).collect()
    assert all(r["ratio"] > 3 for r in far)


def test_bisecting_laws(spark, tiny):
    centers = points.bisecting_centers(spark, tiny).collect()
    assert 1 <= len(centers) <= 10 and all(r["size"] >= 1 for r in centers)
    cost = points.bisecting_cost(spark, tiny).first()
    assert cost["nearest_cost"] <= cost["cost"] + 1e-9
    mismatch = points.bisecting_leaf_mismatch(spark, tiny).collect()
    assert all(r["nearest_distance"] < r["leaf_distance"] for r in mismatch)
    gap = sum(r["leaf_distance"] ** 2 - r["nearest_distance"] ** 2 for r in mismatch)
    assert math.isclose(gap, cost["cost"] - cost["nearest_cost"], rel_tol=1e-6, abs_tol=1e-9)


def test_gmm_laws(spark, tiny):
    comps = points.gmm_components(spark, tiny).collect()
    assert math.isclose(sum(r["weight"] for r in comps), 1.0, rel_tol=1e-9)
    for r in comps:
        cov = np.array(r["cov"])
        assert np.allclose(cov, cov.T) and np.linalg.eigvalsh(cov).min() > -1e-9
    soft = points.gmm_soft_assign(spark, tiny).collect()
    assert all(math.isclose(sum(r["probability"]), 1.0, rel_tol=1e-9) for r in soft)
    hard = {(r["file"], r["line_no"]): r["cluster"] for r in points.gmm_assign(spark, tiny).collect()}
    for r in soft:
        p = r["probability"]
        assert hard[(r["file"], r["line_no"])] == (0 if p[0] >= p[1] else 1)
    scored = points.gmm_score_queries(spark, tiny)
    assert scored.count() == spark.read.parquet(f"{tiny}/query_points.parquet").count()


def test_pic_members_partition_assignments(spark, tiny):
    assigned = {r["vertex"]: r["cluster"] for r in graph.pic_assignments(spark, tiny).collect()}
    members = graph.pic_members(spark, tiny).collect()
    listed = {}
    for r in members:
        ids = [int(x) for x in r["members"].split(",")]
        assert ids == sorted(ids) and len(ids) == r["n_members"]
        listed.update({v: r["cluster"] for v in ids})
    assert listed == assigned and len(members) <= 5
    sizes = graph.pic_cluster_sizes(spark, tiny).collect()
    total = graph.pic_affinity(spark, tiny).agg(F.sum("affinity")).first()[0]
    assert math.isclose(sum(r["internal"] for r in sizes) + sum(r["cut"] for r in sizes) / 2, total, rel_tol=1e-9)


def test_node_value_clusters_are_intervals(spark, tiny):
    rows = sorted((r["value"], r["cluster"]) for r in graph.node_value_clusters(spark, tiny).collect())
    changes = sum(1 for a, b in zip(rows, rows[1:]) if a[1] != b[1])
    assert len({c for _, c in rows}) <= 5 and changes <= 4


def test_loose_topic_reports(spark, tiny):
    from clustra.plans import text, topics

    ll = topics.lda_log_likelihood(spark, tiny).first()
    vocab_tokens = text.vocabulary_loose(spark, tiny).agg(F.sum("n")).first()[0]
    assert ll["tokens"] == vocab_tokens and ll["log_likelihood"] < 0
    lp = topics.lda_log_perplexity(spark, tiny).first()["log_perplexity"]
    assert math.isclose(lp, -ll["log_likelihood"] / ll["tokens"], rel_tol=1e-9)
    mixes = topics.lda_doc_topics(spark, tiny).collect()
    assert len(mixes) == text.documents(spark, tiny, ["doc_id"]).count()
    for r in mixes:
        s = sum(r["topic_distribution"])
        assert len(r["topic_distribution"]) == 6 and (s == 0 or math.isclose(s, 1.0, rel_tol=1e-6))
    dominant = topics.doc_dominant_topic(spark, tiny).collect()
    assert all(1 / 6 - 1e-12 <= r["share"] <= 1 for r in dominant)
    counts = topics.topic_doc_counts(spark, tiny).agg(F.sum("docs")).first()[0]
    assert counts == len(dominant)
    top = topics.topic_top_docs(spark, tiny).orderBy("topic", "rank").collect()
    for t in range(6):
        shares = [r["share"] for r in top if r["topic"] == t]
        assert shares == sorted(shares, reverse=True) and len(shares) <= 10
    job = topics.lda_loose_job(spark, tiny).collect()
    assert len(job) == 36
    for t in range(6):
        w = [r["weight"] for r in sorted(job, key=lambda r: r["rank"]) if r["topic"] == t]
        assert w == sorted(w, reverse=True) and all(0 < x < 1 for x in w)

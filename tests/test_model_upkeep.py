"""Jobs that keep models current and compare them: daily centers, labelings, new documents, resumed topics."""

from __future__ import annotations

import itertools
import math
from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from clustra.operators import centroids, topics
from clustra.plans import points, text
from clustra.plans import topics as topic_plans


def _silhouette(x, labels):
    d = ((x[:, None] - x[None]) ** 2).sum(axis=2)
    scores = []
    for i, own in enumerate(labels):
        mates = (labels == own) & (np.arange(len(x)) != i)
        if not mates.any():
            scores.append(0.0)
            continue
        a = d[i, mates].mean()
        b = min(d[i, labels == other].mean() for other in set(labels) - {own})
        scores.append((b - a) / max(a, b) if max(a, b) else 0.0)
    return float(np.mean(scores))


def test_labeling_quality_matches_all_pairs(spark):
    rng = np.random.default_rng(5)
    x = np.vstack([rng.normal(m, 1.0, (20, 3)) for m in (0.0, 4.0)] + [np.full((1, 3), 90.0), np.zeros((2, 3))])
    labels = np.array([0] * 20 + [1] * 20 + [2] + [0, 1])
    rows = [(p.tolist(), int(c), 0) for p, c in zip(x, labels)]
    labeled = spark.createDataFrame(rows, "features array<double>, label int, same int")
    clusters, largest, silhouette = centroids.labeling_quality(labeled, "label")
    assert (clusters, largest) == (3, 21) and silhouette == pytest.approx(_silhouette(x, labels), abs=1e-6)
    assert centroids.labeling_quality(labeled, "same") == (1, 43, None)


def test_centers_move_by_their_new_points(spark):
    start = [centroids.RunningCenter([0.0, 0.0], 3, 3, 1.0), centroids.RunningCenter([10.0, 0.0], 5, 5, 1.0)]
    new = spark.createDataFrame([([4.0, 0.0],), ([5.0, 0.0],)], "features array<double>")
    first, second = centroids.update_centers(start, new)
    assert first == centroids.RunningCenter([9.0 / 5, 0.0], 5, 2, 41.0)  # the tie at 5 goes to the lower cluster
    assert second == centroids.RunningCenter([10.0, 0.0], 5, 0, 0.0)


def test_daily_update_counts_every_usable_point(spark, odd):
    rows = points.kmeans_daily_update_job(spark, odd).orderBy("period", "cluster").collect()
    for cluster in (0, 1):
        of_cluster = [r for r in rows if r["cluster"] == cluster]
        days = [r for r in of_cluster if r["period"] != "start"]
        start = next(r for r in of_cluster if r["period"] == "start")
        assert start["total"] == start["n_points"]
        totals = itertools.accumulate([start["total"]] + [r["n_points"] for r in days])
        assert [start["total"]] + [r["total"] for r in days] == list(totals)
    seen = spark.read.parquet(f"{odd}/query_points.parquet").distinct().collect()
    usable = [
        r for r in seen
        if r["features"] and len(r["features"]) == 4 and all(v is not None and math.isfinite(v) for v in r["features"])
    ]
    assert sum(r["n_points"] for r in rows if r["period"] != "start") == len(usable)


def test_methods_are_compared_on_all_points(spark, tiny):
    rows = {r["method"]: r for r in points.compare_methods_job(spark, tiny).collect()}
    assert set(rows) == {"kmeans", "bisecting", "gmm"} and all(-1 <= r["silhouette"] <= 1 for r in rows.values())
    sizes = points.kmeans_assign(spark, tiny).groupBy("cluster").count()
    assert rows["kmeans"]["largest"] == sizes.agg(F.max("count")).first()[0]


def test_new_documents_against_earlier_ones(spark, tiny):
    rows = {r["period"]: r for r in topic_plans.lda_new_docs_job(spark, tiny).collect()}
    docs = text.documents(spark, tiny, ["doc_id", "loaded_at"])
    assert sum(r["documents"] for r in rows.values()) == docs.count()
    cut = int(datetime(2026, 11, 2, tzinfo=timezone.utc).timestamp())
    assert rows["earlier"]["documents"] == docs.filter(F.unix_seconds("loaded_at") < cut).count()
    assert rows["earlier"]["unseen"] == 0
    for period, r in rows.items():
        assert r["known"] + r["unseen"] <= r["tokens"] and r["log_perplexity"] > 0
        assert period == "earlier" or datetime.fromisoformat(period).weekday() == 0


def test_nearest_topics(spark):
    schema = "term_id int, t0 double, t1 double"
    mine = spark.createDataFrame([(0, 0.9, 0.2), (1, 0.1, 0.8)], schema)
    other = spark.createDataFrame([(0, 0.3, 1.0), (1, 0.7, 0.0)], schema)
    (first, a), (second, b) = topics.nearest_topics(mine, other, 2)
    assert (first, second) == (1, 0) and math.isclose(a, 0.9) and math.isclose(b, 0.9)

"""Laws that the fitted reports must keep, checked against the tables they are fitted on."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from clustra.plans import graph, points, text, topics


def density(v: np.ndarray, component) -> float:
    """Log of a component's weight times its density at ``v``."""
    cov, apart = np.array(component["cov"]), v - np.array(component["mean"])
    log_size = np.linalg.slogdet(cov)[1] + len(v) * math.log(2 * math.pi)
    return math.log(component["weight"]) - 0.5 * (log_size + apart @ np.linalg.solve(cov, apart))


def test_bisecting_job_counts_what_its_assignment_gives(spark, tiny):
    leaves = {r["cluster"]: r for r in points.bisecting_job(spark, tiny).collect()}
    found = defaultdict(list)
    for r in points.bisecting_assign(spark, tiny).collect():
        found[r["cluster"]].append(r["distance"] ** 2)
    assert sum(map(len, found.values())) == points.parse_points(spark, tiny).count()
    assert {c: len(d) for c, d in found.items()} == {c: r["n_points"] for c, r in leaves.items()}
    for cluster, squares in found.items():
        assert leaves[cluster]["cost"] == pytest.approx(sum(squares), rel=1e-9, abs=1e-9)


def test_mixture_job_is_a_converged_fit(spark, tiny):
    components = points.gmm_job(spark, tiny).collect()
    valid = np.array([r["features"] for r in points.parse_points(spark, tiny).collect()])
    assert sum(r["n_points"] for r in components) == len(valid)
    assert sum(r["probe_probability"] for r in components) == pytest.approx(1)
    logs = np.array([[density(v, c) for c in components] for v in valid])
    shares = np.exp(logs - np.logaddexp.reduce(logs, axis=1)[:, None]).mean(axis=0)
    assert [r["weight"] for r in components] == pytest.approx(shares.tolist(), rel=1e-3)
    seeds = points.gmm_best_of_seeds(spark, tiny).collect()
    assert sorted(r["seed"] for r in seeds) == [1, 2, 3, 4, 5] and all(1 <= r["iterations"] <= 200 for r in seeds)
    best = [r for r in seeds if r["chosen"]]
    assert len(best) == 1 and best[0]["log_likelihood"] == max(r["log_likelihood"] for r in seeds)
    own = next(r for r in seeds if r["seed"] == 1)
    assert own["log_likelihood"] == pytest.approx(np.logaddexp.reduce(logs, axis=1).sum(), rel=1e-6)


def test_flat_memberships_lie_far_from_every_component(spark, tiny):
    components = points.gmm_components(spark, tiny).collect()
    rows = points.flat_membership_queries(spark, tiny).collect()
    assert len({r["query_id"] for r in rows}) == len(rows)
    for r in rows:
        largest = max(density(np.array(r["features"]), c) for c in components)
        assert r["max_log_density"] < -690 and r["max_log_density"] == pytest.approx(largest, rel=1e-6)


def check_ranked(rows, id_column: str, n_topics: int, per_topic: int) -> None:
    by_topic = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["topic"], r["rank"])):
        by_topic[r["topic"]].append(r)
    assert sorted(by_topic) == list(range(n_topics))
    for ranked in by_topic.values():
        weights = [r["weight"] for r in ranked]
        assert [r["rank"] for r in ranked] == list(range(1, per_topic + 1))
        assert weights == sorted(weights, reverse=True) and 0 < weights[-1] and weights[0] < 1
        assert len({r[id_column] for r in ranked}) == per_topic


def test_strict_topics_agree_in_all_reports(spark, tiny):
    job = topics.lda_strict_job(spark, tiny).collect()
    check_ranked(job, "term_id", 2, 5)
    size = text.vocabulary_strict(spark, tiny).count()
    for r in topics.lda_topics(spark, tiny).collect():
        own = sorted((j for j in job if j["topic"] == r["topic"]), key=lambda j: j["rank"])
        assert r["term_ids"] == [j["term_id"] for j in own] and max(r["term_ids"]) < size
        assert r["weights"] == pytest.approx([j["weight"] for j in own]) and sum(r["weights"]) <= 1
    likelihood = [topics.lda_training_log_likelihood(spark, tiny).first()[0] for _ in range(2)]
    assert likelihood[0] == likelihood[1] < 0 and math.isfinite(likelihood[0])
    assert math.isfinite(topics.lda_log_prior(spark, tiny).first()[0])


def test_topics_of_sparse_lines(spark, tiny):
    check_ranked(topics.libsvm_lda_job(spark, tiny).collect(), "term_index", 6, 6)


def test_edge_groups_hold_every_linked_vertex_once(spark, tiny):
    linked = {v for r in graph.parse_edges(spark, tiny).collect() if r["src"] != r["dst"] for v in (r["src"], r["dst"])}
    groups = [[int(v) for v in r["members"].split(",")] for r in graph.pic_job(spark, tiny).collect()]
    assert len(groups) <= 5 and all(g and g == sorted(g) for g in groups)
    assert sorted(v for g in groups for v in g) == sorted(linked)

"""LDA on a corpus with two disjoint vocabularies: the topic invariants hold."""

from __future__ import annotations

import math
import tempfile

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from clustra.functions.tokens import strict_tokens
from clustra.operators import topics, vocabulary
from clustra.operators.inference import digamma, log_gamma, score_documents, topics_bound, write_topics

GROUP_A = ["apple", "banana", "cherry", "grape", "lemon", "mango"]
GROUP_B = ["anvil", "bolts", "chisel", "drill", "hammer", "wrench"]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(60):
        words = GROUP_A if i % 2 == 0 else GROUP_B
        rows.append((i, " ".join(rng.choice(words, size=30))))
    rows.append((60, ""))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    toks = docs.select("doc_id", strict_tokens(F.col("text")).alias("tokens"))
    counts = vocabulary.term_counts(toks)
    vocab = vocabulary.build_vocabulary(counts, drop_top=0)
    tf = vocabulary.doc_term_counts(toks, vocab)
    folder = tempfile.mkdtemp(prefix="topics-")
    vocabulary.write_vectors(vocabulary.count_vectors(toks, tf, vocab.count()), f"{folder}/vectors")
    vectors = vocabulary.read_vectors(spark, f"{folder}/vectors")
    model = topics.lda_fit(vectors, k=2, max_iter=30, seed=1024)
    return model, vectors, vocab, write_topics(spark, model, f"{folder}/model")


def scored(bow, table, hot=()):
    tf = vocabulary.vector_entries(bow.select("doc_id", vector_parts("features")).select("doc_id", "v.*"))
    return score_documents(bow, tf, table, list(hot))


def vector_parts(column):
    """An ML vector column as a struct of its indices and values."""
    dense = F.transform(vector_to_array(column), lambda x, i: F.struct(i.alias("i"), x.alias("x")))
    used = F.filter(dense, lambda e: e["x"] != 0)
    return F.struct(used["i"].alias("indices"), used["x"].alias("values")).alias("v")


def test_topics_describe_and_sum_to_one(corpus):
    model, _, vocab, table = corpus
    described = sorted(topics.describe_topics(table, 5).collect())
    theirs = model.describeTopics(5).collect()
    assert [r["term_ids"] for r in described] == [r["termIndices"] for r in theirs]
    assert np.allclose([r["weights"] for r in described], [r["termWeights"] for r in theirs])
    assert len(described) == 2
    for row in described:
        assert row["weights"] == sorted(row["weights"], reverse=True)
        assert all(0 < w < 1 for w in row["weights"])
    assert np.allclose(table.weights().agg(F.sum("t0"), F.sum("t1")).first(), 1.0)
    words = {r["term_id"]: r["term"] for r in vocab.collect()}
    tops = [{words[i] for i in row["term_ids"]} for row in described]
    assert any(t <= set(GROUP_A) for t in tops) and any(t <= set(GROUP_B) for t in tops)


def test_topic_mix_and_scores(corpus):
    model, bow, _, table = corpus
    scores = scored(bow, table).cache()
    mixes = {r["doc_id"]: r["topic_distribution"] for r in scores.collect()}
    assert mixes[60] == [0.0, 0.0]
    for doc, mix in mixes.items():
        if doc != 60:
            assert math.isclose(sum(mix), 1.0, rel_tol=1e-6)
    assert np.argmax(mixes[0]) != np.argmax(mixes[1])
    theirs = {r["doc_id"]: r["topicDistribution"] for r in model.transform(bow).collect()}
    assert all(np.allclose(mixes[doc], theirs[doc], atol=1e-3) for doc in mixes)
    ll = scores.agg(F.sum("bound")).first()[0] + topics_bound(table)
    assert math.isclose(ll, model.logLikelihood(bow), rel_tol=1e-5)
    assert math.isfinite(model.trainingLogLikelihood()) and math.isfinite(model.logPrior())
    dominant = topics.dominant_topic(scores).collect()
    assert len(dominant) == 60 and all(r["share"] >= 0.5 for r in dominant)


def test_scores_do_not_depend_on_grouping(spark, corpus):
    _, bow, _, table = corpus
    many = bow.crossJoin(spark.range(12).withColumnRenamed("id", "copy")).select(
        (F.col("doc_id") * 12 + F.col("copy")).alias("doc_id"), "features"
    )
    alone = {r["doc_id"]: r for r in scored(bow, table).collect()}
    for r in scored(many.coalesce(1), table, hot=[0, 3]).collect():
        assert np.allclose(r["topic_distribution"], alone[r["doc_id"] // 12]["topic_distribution"], atol=1e-7)
        assert math.isclose(r["bound"], alone[r["doc_id"] // 12]["bound"], rel_tol=1e-7, abs_tol=1e-7)


def test_gamma_functions():
    x = np.array([1e-3, 0.1, 1.0, 2.5, 40.0, 1e6])
    assert np.allclose(log_gamma(x), [math.lgamma(v) for v in x], rtol=1e-10, atol=1e-10)
    assert np.isclose(digamma(np.array(1.0)), -0.5772156649015329)
    assert np.allclose(digamma(x + 1), digamma(x) + 1 / x)


def test_inference_settles_in_few_steps(monkeypatch):
    from clustra.operators import inference

    rng = np.random.default_rng(3)
    sizes = np.array([1, 40, 400, 5])
    counts, doc = rng.integers(1, 9, sizes.sum()).astype(float), np.repeat(np.arange(4), sizes)
    log_beta = np.log(rng.dirichlet(np.full(6, 5.0), sizes.sum()) / 1000)
    calls = []
    monkeypatch.setattr(inference, "digamma", lambda x: calls.append(len(x)) or digamma(x))
    gamma, _ = inference.infer_documents(counts, log_beta, sizes, 1.1)
    assert len(calls) < 150  # step by step it would take thousands
    theta = np.exp(digamma(gamma))[doc]
    shares = np.exp(log_beta) * theta
    shares *= (counts / shares.sum(axis=1))[:, None]
    again = 1.1 + np.array([shares[doc == d].sum(axis=0) for d in range(4)])
    assert np.allclose(gamma, again, atol=1e-5)
    alone, _ = inference.infer_documents(counts[1:41], log_beta[1:41], sizes[1:2], 1.1)
    assert np.allclose(gamma[1], alone[0], atol=1e-5)


def test_naming_and_rows(spark):
    vocab = spark.createDataFrame([(0, "alpha", 5), (1, "beta", 3), (2, "gamma", 1)], "term_id int, term string, n long")
    tops = spark.createDataFrame([(0, [2, 0], [0.6, 0.4]), (1, [1], [1.0])], "topic int, term_ids array<int>, weights array<double>")
    named = {r["topic"]: (r["terms"], r["weights"]) for r in topics.name_topic_terms(tops, vocab).collect()}
    assert named == {0: (["gamma", "alpha"], [0.6, 0.4]), 1: (["beta"], [1.0])}
    rows = sorted(tuple(r) for r in topics.topic_term_rows(tops, vocab).collect())
    assert rows == [(0, 1, 2, "gamma", 0.6), (0, 2, 0, "alpha", 0.4), (1, 1, 1, "beta", 1.0)]


def test_top_documents(spark):
    mixes = spark.createDataFrame(
        [(i, [i / 20.0, 1 - i / 20.0]) for i in range(21)], "doc_id long, topic_distribution array<double>"
    ).repartition(4)
    top = topics.top_documents(mixes, 2, 3).collect()
    got = sorted((r["topic"], r["rank"], r["doc_id"]) for r in top)
    assert got == [(0, 1, 20), (0, 2, 19), (0, 3, 18), (1, 1, 0), (1, 2, 1), (1, 3, 2)]


def test_resumed_fit_equals_uninterrupted_fit(spark, scratch):
    from clustra.operators import em_topics

    rows = [(d, t, float(2 + (d + t) % 3)) for d in range(40) for t in range(8) if (d < 20) == (t < 4)]
    edges = spark.createDataFrame(rows, "doc_id long, term_id int, n double")
    whole = em_topics.fit(edges, 8, f"{scratch}/whole", k=2, max_iter=12, checkpoint_interval=5, alpha=1.5)
    with pytest.raises(em_topics.Interrupted):
        em_topics.fit(edges, 8, f"{scratch}/split", k=2, max_iter=12, checkpoint_interval=5, alpha=1.5, stop_after=7)
    resumed = em_topics.resume(spark, f"{scratch}/split")
    assert resumed.resumed_from == 5
    a = {(r["term_id"], r["topic"]): r["weight"] for r in whole.topic_term_weights().collect()}
    b = {(r["term_id"], r["topic"]): r["weight"] for r in resumed.topic_term_weights().collect()}
    assert a.keys() == b.keys()
    assert all(math.isclose(a[key], b[key], rel_tol=1e-9) for key in a)
    for j in range(2):
        assert math.isclose(sum(v for (t, topic), v in a.items() if topic == j), 1.0, rel_tol=1e-9)
    tops = {r["topic"]: set(r["term_ids"]) for r in resumed.top_terms(4).collect()}
    assert {frozenset(v) for v in tops.values()} == {frozenset(range(4)), frozenset(range(4, 8))}


def test_em_steps_shuffle_counts_only(spark, scratch):
    from clustra.operators import em_topics
    from test_graph import exchanges_above_cached

    edges = spark.range(300).selectExpr("id % 30 as doc_id", "cast(id % 11 as int) as term_id", "1.0D as n").distinct()
    docs, terms = em_topics._write_state(em_topics._initial_state(edges, 2, 1), f"{scratch}/iter=0")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        dealt = em_topics.DealtEdges.deal(edges)
        shares = em_topics._shares(dealt, docs, terms, dict(k=2, alpha=2.0, eta=1.1, vocab_size=11))
        above = exchanges_above_cached(shares)
        assert above[0] == 0 and len(above) >= 2  # the edges stay; the places meet the counts, which then travel
        kept = shares.groupBy("kind").agg(F.sum(F.col("t0") + F.col("t1"))).collect()
        assert all(math.isclose(total, edges.count()) for _, total in kept) and len(kept) == 2
        dealt.close()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_em_states_between_resume_points_go(spark, scratch):
    import os

    from clustra.operators import em_topics

    edges = spark.range(60).selectExpr("id % 10 as doc_id", "cast(id % 7 as int) as term_id", "1.0D as n").distinct()
    em_topics.fit(edges, 7, f"{scratch}/fit", k=2, max_iter=7, checkpoint_interval=3)
    assert sorted(d for d in os.listdir(f"{scratch}/fit") if d.startswith("iter")) == ["iter=0", "iter=3", "iter=6", "iter=7"]


def test_coherence_counts_shared_documents(spark):
    docs = spark.createDataFrame([(d, t) for d, ts in enumerate([[0, 1], [0, 1, 2], [0], [2, 3], [3]]) for t in ts], "doc_id long, term_id int")
    tops = spark.createDataFrame([(0, [0, 1, 2]), (1, [3, 0])], "topic int, term_ids array<int>")
    wanted = [3 / 3, 2 / 3, 2 / 2, 1 / 2]  # (documents with both + 1) / documents with the first
    assert math.isclose(topics.coherence(tops, docs), sum(map(math.log, wanted)) / 4)
    assert topics.coherence(tops.limit(0), docs) is None


def test_em_fit_measures_its_own_parameters(spark, scratch):
    from clustra.operators import em_topics

    n = np.array([[(3 * d + t * t) % 4 for t in range(6)] for d in range(9)], float)
    rows = [(d, t, float(n[d, t])) for d in range(9) for t in range(6) if n[d, t]]
    edges = spark.createDataFrame(rows, "doc_id long, term_id int, n double")
    model = em_topics.fit(edges, 6, f"{scratch}/fit", k=2, max_iter=3, alpha=1.5)
    docs = np.array([r[1:] for r in sorted(model.docs.select("doc_id", "t0", "t1").collect())]) + 0.5
    terms = np.array([r[1:] for r in sorted(model.terms.select("term_id", "t0", "t1").collect())]) + 0.1
    mixes, weights = docs / docs.sum(axis=1, keepdims=True), terms / terms.sum(axis=0)
    known = n[n.sum(axis=1) > 0]
    assert math.isclose(model.log_likelihood, (known * np.log(mixes @ weights.T)).sum(), rel_tol=1e-9)
    assert math.isclose(model.log_prior(), 0.1 * np.log(weights).sum() + 0.5 * np.log(mixes).sum(), rel_tol=1e-6)
    assert math.isclose(sum(model.topic_table().totals), n.sum(), rel_tol=1e-9)


def test_iterations_run_together_equal_single_ones(spark, scratch):
    from clustra.operators import em_topics

    rows = [(d, 3 * t, float(1 + (d * t) % 4)) for d in range(50) for t in range(40) if (d + t) % 3]
    edges = spark.createDataFrame(rows, "doc_id long, term_id int, n double")
    settings = dict(k=3, alpha=1.5, eta=1.1, vocab_size=120)
    first = em_topics._write_state(em_topics._initial_state(edges, 3, 1), f"{scratch}/iter=0")
    dealt = em_topics.DealtEdges.deal(edges)
    together = em_topics._advance(dealt, *first, settings, None, 3).collect()
    for i in range(3):
        first = em_topics._write_state(em_topics._advance(dealt, *first, settings, None, 1), f"{scratch}/iter={i + 1}")
    dealt.close()
    single = {(kind, r[0]): r[1:] for kind, table in zip(("doc", "term"), first) for r in table.collect()}
    assert len(together) == len(single) == 90
    assert all(np.allclose(r[2:], single[r[0], r[1]], rtol=1e-9) for r in together)


def test_spread_keys_fill_every_partition(spark):
    from clustra.session import spread_keys

    for n in (1, 7, 200):
        keys = spark.createDataFrame([(key,) for key in spread_keys(spark, n)], "key int")
        sizes = keys.repartition(n, "key").groupBy(F.spark_partition_id()).count().collect()
        assert len(sizes) == n and {r["count"] for r in sizes} == {1}

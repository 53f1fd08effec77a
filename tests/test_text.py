"""Tokenizing, vocabularies and count vectors on a small hand-made corpus."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clustra.functions.tokens import loose_tokens, strict_tokens, tokenize
from clustra.operators import vocabulary
from clustra.operators.corpus import number_documents
from clustra.operators.numbering import number_rows

DOCS = [
    (0, "Spark spark DATA and data"),
    (1, "the graph  graph, of nodes"),
    (2, "Über data 2017 line break"),
    (3, "a of"),
    (4, ""),
    (5, None),
]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame(DOCS, "doc_id long, text string")


def tokens_of(df, fn):
    return {r["doc_id"]: r["t"] for r in df.select("doc_id", fn(F.col("text")).alias("t")).collect()}


def test_tokenize_keeps_order_repeats_and_punctuation(docs):
    got = tokens_of(docs, tokenize)
    assert got[0] == ["spark", "spark", "data", "and", "data"]
    assert got[1] == ["the", "graph", "graph,", "of", "nodes"]
    assert got[4] == [] and got[5] == []


def test_presets(docs):
    loose = tokens_of(docs, loose_tokens)
    strict = tokens_of(docs, strict_tokens)
    assert loose[1] == ["the", "graph", "graph,", "nodes"]
    assert strict[1] == ["graph", "nodes"]
    assert strict[2] == ["über", "data", "line", "break"]
    assert loose[3] == [] and strict[3] == []


def test_unicode_lowercasing_and_letter_test(spark):
    # Made-up words exercising special case mappings and non-letters inside tokens.
    text = "\u0130STANBUL \u039f\u0394\u039f\u03a3 tab\there no\u00a0break caf\u00e9 \u03a3\u0391\u03a3"
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    final_sigma_word = "\u03bf\u03b4\u03bf\u03c2"
    assert tokens_of(df, tokenize)[1] == [
        "i\u0307stanbul", final_sigma_word, "tab\there", "no\u00a0break", "caf\u00e9", "\u03c3\u03b1\u03c2"
    ]
    assert tokens_of(df, strict_tokens)[1] == [final_sigma_word, "caf\u00e9"]


def test_vocabulary_drops_top_terms_and_numbers_the_rest(spark, docs):
    toks = docs.select("doc_id", strict_tokens(F.col("text")).alias("tokens"))
    counts = vocabulary.term_counts(toks)
    assert {r["term"]: r["n"] for r in counts.collect()} == {
        "spark": 2, "data": 3, "graph": 1, "nodes": 1, "über": 1, "line": 1, "break": 1
    }
    vocab = vocabulary.build_vocabulary(counts, drop_top=1)
    assert [(r["term_id"], r["term"]) for r in vocab.orderBy("term_id").collect()] == [
        (0, "spark"), (1, "break"), (2, "graph"), (3, "line"), (4, "nodes"), (5, "über")
    ]
    tf = vocabulary.doc_term_counts(toks, vocab, hot=["data", "spark"])
    bow = {r["doc_id"]: r for r in vocabulary.count_vectors(toks, tf, 6).collect()}
    assert bow[0]["indices"] == [0] and bow[0]["values"] == [2.0]
    assert bow[1]["indices"] == [2, 4] and bow[1]["values"] == [1.0, 1.0]
    assert bow[3]["indices"] == [] and bow[5]["values"] == []
    assert all(r["size"] == 6 for r in bow.values())


def test_empty_vocabulary_fails_clearly(spark, docs):
    toks = docs.select("doc_id", strict_tokens(F.col("text")).alias("tokens"))
    with pytest.raises(vocabulary.EmptyVocabularyError, match="empty"):
        vocabulary.build_vocabulary(vocabulary.term_counts(toks), drop_top=20)


def test_stored_vectors(spark, scratch):
    rows = [(1, 5, [0, 3], [1.0, 2.0]), (2, 5, [], [])]
    df = spark.createDataFrame(rows, "doc_id int, size int, indices array<int>, values array<double>")
    vocabulary.write_vectors(df, f"{scratch}/vectors")
    vecs = [r["features"] for r in vocabulary.read_vectors(spark, f"{scratch}/vectors").orderBy("doc_id").collect()]
    assert sorted(map(tuple, vocabulary.read_counts(spark, f"{scratch}/vectors").collect())) == rows
    assert vecs[0].size == 5 and list(vecs[0].indices) == [0, 3] and list(vecs[0].values) == [1.0, 2.0]
    assert vecs[1].numNonzeros() == 0


def test_number_rows_is_consecutive_in_order(spark):
    rows = [(f"t{i % 37}", (i * 7919) % 101) for i in range(500)]
    df = spark.createDataFrame(rows, "term string, n long").distinct().repartition(7)
    got = number_rows(df, [F.col("n").desc(), F.col("term").asc()], "rank", start=1).collect()
    want = sorted({(t, n) for t, n in rows}, key=lambda r: (-r[1], r[0]))
    assert sorted((r["rank"], r["term"], r["n"]) for r in got) == [(i + 1, t, n) for i, (t, n) in enumerate(want)]


def test_document_numbers_follow_file_and_line(spark):
    rows = [(10, "b.txt", 1), (11, "a.txt", 2), (12, "a.txt", 1), (13, "a.txt", 1)]
    df = spark.createDataFrame(rows, "doc_id long, file string, line_no long")
    got = {r["doc_id"]: r["seq"] for r in number_documents(df).collect()}
    assert got == {12: 0, 13: 1, 11: 2, 10: 3}

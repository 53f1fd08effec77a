"""The corpus pipeline on clean tables, on tables with nulls and repeats, and on an empty table."""

from __future__ import annotations

import pytest

import corpus_pipeline


@pytest.mark.parametrize("scale", ["tiny", "odd"])
def test_stages_hand_documents_on(spark, request, scale, scratch):
    tables_dir = request.getfixturevalue(scale)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    columns, ids = docs.columns, {r[0] for r in docs.select("doc_id").collect()}
    for at, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{scratch}/{at}")
        docs = spark.read.parquet(f"{scratch}/{at}")
        now = {r[0] for r in docs.select("doc_id").collect()}
        assert now and now <= ids
        ids = now
        if at < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
    assert {"sequence_id", "offset"} <= set(docs.columns)


def test_long_documents_keep_their_own_words(spark, tiny):
    shared = "\n".join(f"Shared line {'abcdefghij'[i % 10] * (1 + i // 10)} of both of these documents" for i in range(100))
    own = " ".join(f"own{'abcdefghij'[i % 10] * (1 + i // 10)}" for i in range(60))
    rows = [(1, shared), (2, f"{shared}\n{own}"), (3, f"{shared}\n{own[:40]}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_repeated_lines(spark, docs, tiny).collect()}
    assert got == {1: shared, 2: own}


def test_empty_table_passes_through(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tiny)
        assert docs.isEmpty()

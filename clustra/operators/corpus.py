"""Corpus-level operators: document identity, numbering and per-file profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustra.functions.tokens import corpus_of, preset_tokens
from clustra.operators.numbering import number_rows


def distinct_documents(doc_lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``doc_id``; rows loaded twice are copies and count once.

    Rows sharing a doc_id are copies, so ``distinct`` over the needed columns (doc_id
    among them) gives one row per document as a hash aggregation — combined map-side,
    so a document loaded many times never lands whole in one task — and only the
    needed columns are read.
    """
    cols = columns or doc_lines.columns
    if "doc_id" not in cols:
        cols = ["doc_id", *cols]
    return doc_lines.select(*cols).distinct()


def with_tokens(docs: DataFrame, preset: str, text: str = "text") -> DataFrame:
    """Add ``tokens`` of the given preset (an empty array for null or blank text)."""
    return docs.withColumn("tokens", preset_tokens(F.col(text), preset))


def number_documents(docs: DataFrame) -> DataFrame:
    """Consecutive 0-based ``seq`` in (file, line_no, doc_id) order."""
    return number_rows(
        docs.select("doc_id", "file", "line_no"),
        [F.col("file").asc(), F.col("line_no").asc(), F.col("doc_id").asc()],
        "seq",
        start=0,
    ).select("doc_id", "seq")


def file_profile(docs: DataFrame, preset: str = "loose") -> DataFrame:
    """Per file: documents, empty documents, tokens, distinct terms, load-time range.

    Distinct terms come from a (file, term) aggregation followed by a per-file count,
    so a large file is spread over many tasks before its single summary row is built.
    """
    tokens = with_tokens(docs, preset)
    per_doc = tokens.groupBy("file").agg(
        F.count("*").alias("docs"),
        F.sum(F.when(F.size("tokens") == 0, 1).otherwise(0)).alias("empty_docs"),
        F.sum(F.size("tokens")).alias("tokens"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )
    terms = (
        tokens.select("file", F.explode("tokens").alias("term"))
        .groupBy("file", "term")
        .agg(F.lit(1).alias("one"))
        .groupBy("file")
        .agg(F.count("*").alias("distinct_terms"))
    )
    return per_doc.join(terms, "file", "left").select(
        "file",
        corpus_of(F.col("file")).alias("corpus"),
        F.col("docs").cast("bigint"),
        F.col("empty_docs").cast("bigint"),
        F.col("tokens").cast("bigint"),
        F.coalesce("distinct_terms", F.lit(0)).cast("bigint").alias("distinct_terms"),
        "first_loaded",
        "last_loaded",
    )

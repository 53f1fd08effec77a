"""From tokens to vocabularies and bags of words.

The vocabulary never visits the driver: counts are a grouped aggregation, the
ranking is a distributed sort with consecutive numbering, and the per-document
counts are joined to the vocabulary by term. The few very frequent terms (a bounded
list) are joined against a broadcast slice of the vocabulary so that a term used in
every document does not become one task's entire workload.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clustra.operators.numbering import number_rows
from clustra.operators.skew import DEFAULT_MAX_HOT_KEYS, hot_keys, split_join


class EmptyVocabularyError(ValueError):
    """Raised when no term survives the frequent-term cut."""


def term_counts(tokens: DataFrame) -> DataFrame:
    """Occurrences of every term over all documents: (term, n)."""
    return (
        tokens.select(F.explode("tokens").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("n"))
    )


def remove_terms(counts: DataFrame, stop_terms: DataFrame, term: str = "term") -> DataFrame:
    """Drop terms equal (exactly, case-sensitively) to any non-null stop term."""
    stops = stop_terms.select(F.col(term).alias("term")).filter(F.col("term").isNotNull()).distinct()
    return counts.join(stops, "term", "left_anti")


def rank_terms(counts: DataFrame) -> DataFrame:
    """Add a 1-based ``rank``: by n descending, then term ascending by code point."""
    return number_rows(counts, [F.col("n").desc(), F.col("term").asc()], "rank", start=1)


def top_terms(counts: DataFrame, n: int) -> DataFrame:
    """The ``n`` most frequent terms with their rank (a distributed top-k)."""
    rows = counts.orderBy(F.col("n").desc(), F.col("term").asc()).limit(n).collect()
    spark = counts.sparkSession
    return spark.createDataFrame(
        [(i + 1, r["term"], int(r["n"])) for i, r in enumerate(rows)],
        "rank int, term string, n bigint",
    )


def build_vocabulary(counts: DataFrame, drop_top: int) -> DataFrame:
    """All terms but the ``drop_top`` most frequent, numbered 0.. in rank order.

    Raises ``EmptyVocabularyError`` when nothing survives the cut.
    """
    ranked = rank_terms(counts)
    vocab = ranked.filter(F.col("rank") > drop_top).select(
        (F.col("rank") - drop_top - 1).cast("int").alias("term_id"), "term", "n"
    )
    if vocab.isEmpty():
        raise EmptyVocabularyError(
            f"the vocabulary is empty: the corpus has no more than {drop_top} distinct terms"
        )
    return vocab


def frequent_terms(counts: DataFrame, max_keys: int = DEFAULT_MAX_HOT_KEYS) -> list[str]:
    """Terms holding at least 1/max_keys of all occurrences (at most ``max_keys``)."""
    return hot_keys(counts, "term", max_keys=max_keys, weight="n")


def doc_term_counts(tokens: DataFrame, vocab: DataFrame, hot: list[str] | None = None) -> DataFrame:
    """(doc_id, term_id, tf): raw counts of vocabulary terms per document."""
    pairs = (
        tokens.select("doc_id", F.explode("tokens").alias("term"))
        .groupBy("doc_id", "term")
        .agg(F.count("*").cast("double").alias("tf"))
    )
    joined = split_join(pairs, vocab.select("term", "term_id"), "term", hot or [])
    return joined.select("doc_id", "term_id", "tf")


def count_vectors(docs: DataFrame, tf: DataFrame, size: int) -> DataFrame:
    """One sparse vector per document as (doc_id, size, indices, values).

    Every document of ``docs`` is kept; one without a vocabulary term gets empty arrays.
    """
    entries = tf.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("term_id", "tf"))).alias("entries")
    )
    return docs.select("doc_id").join(entries, "doc_id", "left").select(
        "doc_id",
        F.lit(size).cast("int").alias("size"),
        F.coalesce(F.col("entries.term_id"), F.array().cast("array<int>")).alias("indices"),
        F.coalesce(F.col("entries.tf"), F.array().cast("array<double>")).alias("values"),
    )


def write_vectors(bow: DataFrame, path: str) -> None:
    """Store (.., size, indices, values) rows with the three as one column ``features``.

    The column has the layout in which Spark stores ML vectors, so ``read_vectors`` gets
    vectors and ``read_counts`` plain columns, neither with a conversion.
    """
    layout = F.struct(
        F.lit(0).cast("tinyint").alias("type"), F.col("size").cast("int").alias("size"), "indices", "values"
    )
    bow.withColumn("features", layout).drop("size", "indices", "values").write.parquet(path)


def read_vectors(spark: SparkSession, path: str) -> DataFrame:
    """What ``write_vectors`` stored, with ``features`` as ML sparse vectors."""
    stored = spark.read.parquet(path).schema
    fields = [T.StructField(f.name, VectorUDT() if f.name == "features" else f.dataType) for f in stored]
    return spark.read.schema(T.StructType(fields)).parquet(path)


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """What ``write_vectors`` stored, with the columns size, indices and values."""
    stored = spark.read.parquet(path)
    return stored.select(*[c for c in stored.columns if c != "features"], "features.size", "features.indices", "features.values")


def vector_entries(bow: DataFrame) -> DataFrame:
    """(doc_id, term_id, tf): one row per non-zero count of (doc_id, .., indices, values) rows."""
    pairs = F.explode(F.arrays_zip(F.col("indices").alias("term_id"), F.col("values").alias("tf")))
    return bow.select("doc_id", pairs.alias("e")).select("doc_id", "e.term_id", "e.tf")


def coverage(tokens: DataFrame, vocab: DataFrame, dropped: list[str], hot: list[str] | None = None) -> DataFrame:
    """Per document: tokens, tokens in the vocabulary, tokens of dropped terms,
    and distinct vocabulary terms."""
    pairs = (
        tokens.select("doc_id", F.explode("tokens").alias("term"))
        .groupBy("doc_id", "term")
        .agg(F.count("*").alias("c"))
    )
    flagged = split_join(pairs, vocab.select("term", "term_id"), "term", hot or [], how="left")
    per_doc = flagged.groupBy("doc_id").agg(
        F.sum(F.when(F.col("term_id").isNotNull(), F.col("c")).otherwise(0)).alias("in_vocab"),
        F.sum(F.when(F.col("term").isin(dropped), F.col("c")).otherwise(0)).alias("dropped"),
        F.count("term_id").alias("distinct_in_vocab"),
    )
    return tokens.select("doc_id", F.size("tokens").cast("bigint").alias("tokens")).join(
        per_doc, "doc_id", "left"
    ).select(
        "doc_id",
        "tokens",
        F.coalesce("in_vocab", F.lit(0)).cast("bigint").alias("in_vocab"),
        F.coalesce("dropped", F.lit(0)).cast("bigint").alias("dropped"),
        F.coalesce("distinct_in_vocab", F.lit(0)).cast("bigint").alias("distinct_in_vocab"),
    )

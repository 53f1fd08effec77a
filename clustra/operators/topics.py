"""LDA topic models over sparse count vectors, and the tables that describe them.

Fitting is MLlib's expectation-maximization LDA (a distributed document-term graph,
checkpointed every few iterations to the shared checkpoint folder). The optimizer
name is given in lower case so that PySpark returns the distributed model, which
carries the training likelihood and the log prior.

Topic tables are (topic, term_ids, weights) rows, k of them; naming their terms is a
join with the vocabulary in which the k x n topic rows are the broadcast side.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.ml.clustering import LDA, DistributedLDAModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from clustra.functions.vectors import argmax
from clustra.operators.inference import TopicTable
from clustra.session import ensure_checkpoint_dir, spread_for_fit

TOPIC_CONCENTRATION = 1.1


def default_doc_concentration(k: int) -> float:
    """The automatic EM document concentration: 50 / k + 1."""
    return 50.0 / k + 1.0


def lda_fit(
    bow: DataFrame,
    k: int,
    max_iter: int = 50,
    seed: int = 1024,
    checkpoint_interval: int = 5,
    doc_concentration: float | None = None,
    topic_concentration: float = TOPIC_CONCENTRATION,
) -> DistributedLDAModel:
    """EM LDA on a table with a ``features`` sparse-vector column."""
    ensure_checkpoint_dir(bow.sparkSession)
    alpha = doc_concentration if doc_concentration is not None else default_doc_concentration(k)
    data = spread_for_fit(bow.select("features")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = LDA(
            k=k,
            maxIter=max_iter,
            seed=seed,
            optimizer="em",
            checkpointInterval=checkpoint_interval,
            docConcentration=[float(alpha)],
            topicConcentration=float(topic_concentration),
            featuresCol="features",
            keepLastCheckpoint=True,
        ).fit(data)
    finally:
        data.unpersist()
    return model


def describe_topics(topics: TopicTable, max_terms: int) -> DataFrame:
    """(topic, term_ids, weights): the heaviest ``max_terms`` terms of every topic (ties: lower id)."""
    pairs = F.posexplode(F.array(*topics.columns)).alias("topic", "weight")
    order = Window.partitionBy("topic").orderBy(F.col("weight").desc(), F.col("term_id").asc())
    ranked = topics.weights().select("term_id", pairs).withColumn("rank", F.row_number().over(order))
    return (
        ranked.filter(F.col("rank") <= max_terms)
        .groupBy("topic")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "term_id", "weight"))).alias("r"))
        .select("topic", F.col("r.term_id").alias("term_ids"), F.col("r.weight").alias("weights"))
    )


def coherence(described: DataFrame, doc_terms: DataFrame) -> float | None:
    """How often the top terms of a topic stand in the same documents: a mean over all pairs of them.

    ``described`` holds (topic, term_ids) with the heaviest term first, ``doc_terms`` one row
    (doc_id, term_id) per document and term. A pair gives the log of (documents with both
    + 1) / (documents with the heavier term). None without pairs.
    """
    tops = [r["term_ids"] for r in described.select("term_ids").collect()]
    pairs = [pair for terms in tops for pair in combinations(terms, 2)]
    if not pairs:
        return None
    spark, wanted = doc_terms.sparkSession, sorted({term for pair in pairs for term in pair})
    held = doc_terms.filter(F.col("term_id").isin(wanted)).select("doc_id", "term_id")
    first = dict(held.groupBy("term_id").count().collect())
    # A few pairs for each topic, whatever the corpus: only documents with both terms are counted.
    asked = spark.createDataFrame(sorted(set(pairs)), "term_id int, other int")
    with_other = held.join(F.broadcast(asked), "term_id").select("doc_id", "term_id", F.col("other"))
    others = held.withColumnRenamed("term_id", "other")
    both = {(a, b): n for a, b, n in with_other.join(others, ["doc_id", "other"]).groupBy("term_id", "other").count().collect()}
    return sum(math.log((both.get((a, b), 0) + 1) / first[a]) for a, b in pairs) / len(pairs)


def nearest_topics(weights: DataFrame, others: DataFrame, k: int) -> list[tuple[int, float]]:
    """For each topic of ``weights``, the topic of ``others`` that overlaps it most, and the overlap.

    Both are (term_id, t0 ..) tables over one vocabulary. The overlap of two topics is the
    sum over all terms of the smaller of the term's two weights; ties go to the lower topic.
    """
    renamed = others.select("term_id", *[F.col(f"t{j}").alias(f"o{j}") for j in range(k)])
    sums = [F.sum(F.least(f"t{i}", f"o{j}")) for i in range(k) for j in range(k)]
    overlaps = weights.join(renamed, "term_id").agg(*sums).first()
    rows = [overlaps[i * k : (i + 1) * k] for i in range(k)]
    return [(row.index(max(row)), max(row)) for row in rows]


def topic_term_rows(topics: DataFrame, vocab: DataFrame) -> DataFrame:
    """(topic, rank, term_id, term, weight): one row per listed term, rank 1-based."""
    rows = topics.select(
        "topic",
        F.posexplode(F.arrays_zip(F.col("term_ids").alias("term_id"), F.col("weights").alias("weight"))),
    ).select(
        "topic",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("col.term_id").alias("term_id"),
        F.col("col.weight").alias("weight"),
    )
    named = F.broadcast(rows).join(vocab.select("term_id", "term"), "term_id", "left")
    return named.select("topic", "rank", "term_id", "term", "weight")


def name_topic_terms(topics: DataFrame, vocab: DataFrame) -> DataFrame:
    """(topic, terms, weights): the topics' term ids replaced by their words, in order."""
    rows = topic_term_rows(topics, vocab)
    return (
        rows.groupBy("topic")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "term", "weight"))).alias("r"))
        .select("topic", F.col("r.term").alias("terms"), F.col("r.weight").alias("weights"))
    )


def dominant_topic(mixes: DataFrame) -> DataFrame:
    """(doc_id, topic, share): the largest entry of each non-zero mix (ties: lower topic)."""
    return mixes.filter(F.exists("topic_distribution", lambda x: x > 0)).select(
        "doc_id",
        argmax(F.col("topic_distribution")).alias("topic"),
        F.array_max("topic_distribution").alias("share"),
    )


def top_documents(mixes: DataFrame, k: int, per_topic: int) -> DataFrame:
    """(topic, rank, doc_id, share): the ``per_topic`` documents with the largest share.

    Spark keeps only the best rows of each task before it ranks a topic's documents.
    """
    order = Window.partitionBy("topic").orderBy(F.col("share").desc(), F.col("doc_id").asc())
    shares = mixes.select("doc_id", F.posexplode("topic_distribution").alias("topic", "share"))
    ranked = shares.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= per_topic)
    return ranked.select(F.col("topic").cast("int"), F.col("rank").cast("int"), "doc_id", "share")

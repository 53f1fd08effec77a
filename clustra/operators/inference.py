"""Topic mixes and likelihood bounds of documents under a fitted LDA model.

The model is a table of term rows (term_id, t0 .. t{k-1}: expected counts of the term in
each topic) and stays one: a document's terms meet their rows in a join, and the
variational inference of Hoffman, Blei and Bach (2010) then runs on each document alone,
many at a time in NumPy. Only sums over the vocabulary, k of them, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import DistributedLDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustra.operators.skew import split_join

TOLERANCE = 1e-7  # mean change of a document's topic counts at which its inference ends
MAX_STEPS = 2000
MAX_JUMPS = 100
DOCUMENTS_AT_ONCE = 256


@dataclass
class TopicTable:
    """Term counts per topic, their sums, and the Dirichlet priors of a fitted model."""

    terms: DataFrame
    totals: list[float]
    vocab_size: int
    alpha: float
    eta: float

    @property
    def columns(self) -> list[str]:
        return [f"t{j}" for j in range(len(self.totals))]

    def weights(self) -> DataFrame:
        """(term_id, t0 ..): the probability of every term in each topic."""
        return self.terms.select("term_id", *[(F.col(c) / n).alias(c) for c, n in zip(self.columns, self.totals)])


def write_topics(spark: SparkSession, model: DistributedLDAModel, path: str) -> TopicTable:
    """Save a fitted model, which the executors write in parts, and return its table."""
    model.write().save(path)
    return read_topics(spark, path)


def read_topics(spark: SparkSession, path: str) -> TopicTable:
    """The topic table of a saved model. MLlib stores term ``i`` as vertex ``-(i + 1)``."""
    settings = spark.read.json(f"{path}/oldModel/metadata").first()
    counts = vector_to_array("topicWeights")
    terms = spark.read.parquet(f"{path}/oldModel/data/topicCounts").filter("id < 0").select(
        (-F.col("id") - 1).cast("int").alias("term_id"), *[counts[j].alias(f"t{j}") for j in range(settings["k"])]
    )
    totals = terms.agg(*[F.sum(f"t{j}") for j in range(settings["k"])]).first()
    return TopicTable(
        terms, list(totals), settings["vocabSize"], settings["docConcentration"][0], settings["topicConcentration"]
    )


def digamma(x: np.ndarray) -> np.ndarray:
    """Derivative of the log gamma function for positive ``x``, to about 1e-11."""
    shift = sum(1 / (x + i) for i in range(8))
    y = x + 8
    z = 1 / (y * y)
    return np.log(y) - 0.5 / y - z * (1 / 12 - z * (1 / 120 - z * (1 / 252 - z / 240))) - shift


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Log of the gamma function for positive ``x``, to about 1e-11."""
    shift = sum(np.log(x + i) for i in range(8))
    y = x + 8
    z = 1 / (y * y)
    series = (1 / 12 - z * (1 / 360 - z * (1 / 1260 - z / 1680))) / y
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + series - shift


def _settled_counts(counts: np.ndarray, beta: np.ndarray, sizes: np.ndarray, alpha: float) -> np.ndarray:
    """Topic counts of documents at which another step of inference changes nothing.

    Two steps tell where a document's counts are heading, so the next step starts further
    along that way (squared extrapolation). A document that has settled costs nothing more.
    """
    starts = np.cumsum(sizes) - sizes
    gamma = alpha + np.repeat(np.add.reduceat(counts, starts)[:, None] / beta.shape[1], beta.shape[1], axis=1)
    settled, open_docs = np.empty_like(gamma), np.arange(len(sizes))

    def step(gamma: np.ndarray) -> np.ndarray:
        theta = np.exp(digamma(gamma) - digamma(gamma.sum(axis=1, keepdims=True)))
        chance = np.einsum("ij,ij->i", beta, np.repeat(theta, sizes, axis=0))
        share = counts / np.maximum(chance, 1e-300)
        return alpha + theta * np.add.reduceat(beta * share[:, None], starts)

    for turn in range(MAX_STEPS // 2):
        first = step(gamma)
        moving = np.abs(first - gamma).mean(axis=1) >= TOLERANCE
        if not moving.all():
            settled[open_docs[~moving]] = first[~moving]
            if not moving.any():
                return settled
            of_moving = np.repeat(moving, sizes)
            counts, beta, sizes = counts[of_moving], beta[of_moving], sizes[moving]
            starts = np.cumsum(sizes) - sizes
            open_docs, gamma, first = open_docs[moving], gamma[moving], first[moving]
        second = step(first)
        if turn < MAX_JUMPS:
            change, bend = first - gamma, second - 2 * first + gamma
            far = np.sqrt((change**2).sum(axis=1) / np.maximum((bend**2).sum(axis=1), 1e-300))
            far = np.maximum(far, 1)[:, None]
            jump = gamma + 2 * far * change + far**2 * bend
            second = np.where((jump >= alpha).all(axis=1, keepdims=True), jump, second)
        gamma = second
    settled[open_docs] = gamma
    return settled


def infer_documents(counts: np.ndarray, log_beta: np.ndarray, sizes: np.ndarray, alpha: float) -> tuple[np.ndarray, np.ndarray]:
    """Topic counts and likelihood bound of documents whose ``sizes`` terms lie one after another."""
    k = log_beta.shape[1]
    starts = np.cumsum(sizes) - sizes
    doc = np.repeat(np.arange(len(sizes)), sizes)
    gamma = _settled_counts(counts, np.exp(log_beta), sizes, alpha)
    total = gamma.sum(axis=1)
    log_theta = digamma(gamma) - digamma(total)[:, None]
    joint = log_theta[doc] + log_beta
    top = joint.max(axis=1)
    words = np.add.reduceat(counts * (top + np.log(np.exp(joint - top[:, None]).sum(axis=1))), starts)
    prior, whole = log_gamma(np.array([alpha, k * alpha]))
    mix = ((alpha - gamma) * log_theta + log_gamma(gamma) - prior).sum(axis=1) + whole - log_gamma(total)
    return gamma, words + mix


def _score_batches(
    batches: Iterator[pa.RecordBatch], totals: list[float], alpha: float
) -> Iterator[pa.RecordBatch]:
    log_totals = digamma(np.array(totals))
    for batch in batches:
        for start in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
            part = batch.slice(start, DOCUMENTS_AT_ONCE)
            entries = part.column("entries")
            flat = entries.flatten()
            weights = np.column_stack([flat.field(f"t{j}").to_numpy() for j in range(len(totals))])
            sizes = entries.value_lengths().to_numpy()
            gamma, bound = infer_documents(flat.field("tf").to_numpy(), digamma(weights) - log_totals, sizes, alpha)
            mix = gamma / gamma.sum(axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(list(mix)), pa.array(bound)], ["doc_id", "topic_distribution", "bound"]
            )


def score_documents(docs: DataFrame, tf: DataFrame, topics: TopicTable, hot: list[int]) -> DataFrame:
    """(doc_id, topic_distribution, bound) for every row of ``docs``.

    ``tf`` holds (doc_id, term_id, tf); ``hot`` lists the ids of very frequent terms.
    ``bound`` is the document's part of the lower bound on the log likelihood. A
    document without a vocabulary term gets a mix of zeros and the bound 0.
    """
    known = split_join(tf, topics.terms, "term_id", hot)
    entries = known.groupBy("doc_id").agg(F.collect_list(F.struct("tf", *topics.columns)).alias("entries"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = entries.mapInArrow(
        partial(_score_batches, totals=topics.totals, alpha=topics.alpha),
        f"doc_id {id_type}, topic_distribution array<double>, bound double",
    )
    zeros = F.array(*[F.lit(0.0) for _ in topics.totals])
    return docs.select("doc_id").join(scored, "doc_id", "left").select(
        "doc_id",
        F.coalesce("topic_distribution", zeros).alias("topic_distribution"),
        F.coalesce("bound", F.lit(0.0)).alias("bound"),
    )


def _topic_bounds(batches: Iterator[pa.RecordBatch], totals: list[float], eta: float) -> Iterator[pa.RecordBatch]:
    log_totals = digamma(np.array(totals))
    for batch in batches:
        counts = np.column_stack([batch.column(f"t{j}").to_numpy() for j in range(len(totals))])
        part = (eta - counts) * (digamma(counts) - log_totals) + log_gamma(counts) - log_gamma(np.array(eta))
        yield pa.RecordBatch.from_arrays([pa.array([part.sum()])], ["bound"])


def topics_bound(topics: TopicTable) -> float:
    """The topics' own part of the lower bound on a corpus's log likelihood."""
    parts = topics.terms.mapInArrow(partial(_topic_bounds, totals=topics.totals, eta=topics.eta), "bound double")
    whole = log_gamma(np.array(topics.eta * topics.vocab_size)) - log_gamma(np.array(topics.totals))
    return float(parts.agg(F.sum("bound")).first()[0] + whole.sum())

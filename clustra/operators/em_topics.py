"""Resumable EM topic models: LDA fitted with DataFrame joins and aggregations.

MLlib's EM LDA keeps its state inside a GraphX graph, so a fit that stops half way
must start again, and every count of every document is an edge object that each
iteration visits. Here the same maximum-a-posteriori EM updates are written as Spark
jobs over three tables, and the state is stored in the shared checkpoint folder:

* ``edges`` (doc_id, term_id, n): the corpus, one row per non-zero count;
* ``docs``  (doc_id, t0 .. t{k-1}): expected topic counts per document;
* ``terms`` (term_id, t0 .. t{k-1}): expected topic counts per term.

One iteration computes, for every edge, responsibilities proportional to
``(N_wk + eta - 1) (N_dk + alpha - 1) / (N_k + W (eta - 1))``, normalizes them over
topics, and sums ``n`` times them per document and per term.

The edges are dealt once into parts of whole documents and stay there in memory over all
iterations, each part packed into a few arrays. What travels are counts: each term's go to the parts that have the term, and
every part returns its documents' new counts and its share of the terms'.

The iterations between two resume points are one Spark job, in which counts travel packed
as well: every part is also the home of some terms, where the parts' shares of them are
summed and sent back. At a resume point both count tables come out of one aggregation keyed
by (kind, id) and are stored together under ``iter=<n>``. Resume points are the multiples of
the checkpoint interval and the last iteration. ``resume`` continues from the latest one and
produces the same model as an uninterrupted fit.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clustra.operators.inference import TopicTable
from clustra.session import keep_dealt, spread_keys, write_table

EDGES_PER_PART = 8_000_000
EDGES_AT_ONCE = 300_000
PACKED = "part int, doc_ids binary, term_ids binary, starts binary, terms binary, n binary"
SHARES = "home int, part int, term_ids binary, counts binary"
SUMS = "part int, home int, counts binary"


class Interrupted(RuntimeError):
    """Raised when a fit is stopped on purpose before its last iteration."""


@dataclass
class EmTopicModel:
    k: int
    alpha: float
    eta: float
    iterations: int
    vocab_size: int
    docs: DataFrame
    terms: DataFrame
    log_likelihood: float
    resumed_from: int | None = None

    def topic_table(self) -> TopicTable:
        """The fitted term counts as a table under which documents can be scored."""
        totals = _totals(self.terms, self.k)
        return TopicTable(self.terms, totals, self.vocab_size, self.alpha, self.eta)

    def log_prior(self) -> float:
        """Log probability of the topics and of the documents' mixes under their Dirichlet priors."""
        totals, cols = _totals(self.terms, self.k), _topic_cols(self.k)
        prior, size = self.eta - 1.0, self.vocab_size
        of_topics = sum(F.log((F.col(c) + prior) / (n + size * prior)) for c, n in zip(cols, totals))
        smoothed = [F.col(c) + (self.alpha - 1.0) for c in cols]
        of_mixes = sum(F.log(c / sum(smoothed)) for c in smoothed)
        terms, docs = (t.agg(F.sum(x)).first()[0] or 0.0 for t, x in ((self.terms, of_topics), (self.docs, of_mixes)))
        return prior * terms + (self.alpha - 1.0) * docs

    def weights(self) -> DataFrame:
        """(term_id, t0 ..): the MAP probability of every term in each topic."""
        totals = _totals(self.terms, self.k)
        prior = self.eta - 1.0
        return self.terms.select(
            "term_id",
            *[((F.col(f"t{j}") + prior) / (n + self.vocab_size * prior)).alias(f"t{j}") for j, n in enumerate(totals)],
        )

    def topic_term_weights(self) -> DataFrame:
        """(term_id, topic, weight): the MAP topic-term probabilities."""
        topics = F.posexplode(F.array(*_topic_cols(self.k))).alias("topic", "weight")
        return self.weights().select("term_id", topics)

    def top_terms(self, n: int) -> DataFrame:
        """(topic, term_ids, weights): the ``n`` heaviest terms per topic (ties: lower id)."""
        weights = self.topic_term_weights()
        rows = []
        for j in range(self.k):
            top = (
                weights.filter(F.col("topic") == j)
                .orderBy(F.col("weight").desc(), F.col("term_id").asc())
                .limit(n)
                .collect()
            )
            rows.append((j, [int(r["term_id"]) for r in top], [float(r["weight"]) for r in top]))
        return self.docs.sparkSession.createDataFrame(rows, "topic int, term_ids array<int>, weights array<double>")


def _topic_cols(k: int) -> list[str]:
    return [f"t{j}" for j in range(k)]


def _totals(terms: DataFrame, k: int) -> list[float]:
    return [n or 0.0 for n in terms.agg(*[F.sum(c) for c in _topic_cols(k)]).first()]


def _both_sums(shares: DataFrame, k: int) -> DataFrame:
    """Per-document and per-term topic sums in one aggregation: (kind, id, t0..)."""
    cols = _topic_cols(k)
    both = shares.select(
        F.explode(
            F.array(
                F.struct(F.lit("doc").alias("kind"), F.col("doc_id").alias("id"), *[F.col(c) for c in cols]),
                F.struct(F.lit("term").alias("kind"), F.col("term_id").cast("long").alias("id"), *[F.col(c) for c in cols]),
            )
        ).alias("s")
    ).select("s.*")
    return both.groupBy("kind", "id").agg(*[F.sum(c).alias(c) for c in cols])


def _write_state(state: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Store one iteration's counts, partitioned by kind, and read the two tables back."""
    state.write.mode("overwrite").partitionBy("kind").parquet(path)
    return _read_state(state.sparkSession, path, state.schema)


def _read_state(spark: SparkSession, path: str, schema: StructType | None = None) -> tuple[DataFrame, DataFrame]:
    state = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    cols = [c for c in state.columns if c.startswith("t")]
    docs = state.filter(F.col("kind") == "doc").select(F.col("id").alias("doc_id"), *cols)
    terms = state.filter(F.col("kind") == "term").select(F.col("id").cast("int").alias("term_id"), *cols)
    return docs, terms


def _initial_state(edges: DataFrame, k: int, seed: int) -> DataFrame:
    raw = [
        (F.abs(F.xxhash64("doc_id", "term_id", F.lit(j), F.lit(seed))) % F.lit(1 << 30)).cast("double") + F.lit(1.0)
        for j in range(k)
    ]
    total = raw[0]
    for r in raw[1:]:
        total = total + r
    shares = edges.select("doc_id", "term_id", *[(F.col("n") * r / total).alias(f"t{j}") for j, r in enumerate(raw)])
    return _both_sums(shares, k)


def _pack(edges: pd.DataFrame) -> pd.DataFrame:
    """One part's edges as a row of arrays, document by document, with ids replaced by their places."""
    edges = edges.sort_values("doc_id", kind="stable")
    doc_ids, starts = np.unique(edges["doc_id"].to_numpy(), return_index=True)
    term_ids, terms = np.unique(edges["term_id"].to_numpy(), return_inverse=True)
    arrays = [doc_ids, term_ids.astype(np.int64), starts.astype(np.int64), terms.astype(np.int32), edges["n"].to_numpy(float)]
    return pd.DataFrame([[edges["part"].iloc[0], *[a.tobytes() for a in arrays]]], columns=["part", "doc_ids", "term_ids", "starts", "terms", "n"])


@dataclass
class DealtEdges:
    """The corpus in packed parts of whole documents, and which parts have which term; both stay in memory."""

    edges: DataFrame
    keys: list[int]
    places: DataFrame

    @classmethod
    def deal(cls, edges: DataFrame) -> DealtEdges:
        # A part is worked on as a whole, so it holds about EDGES_PER_PART edges however large the corpus is.
        # More parts than needed would only have more terms in common, whose counts travel to each.
        spark = edges.sparkSession
        keys = spread_keys(spark, max(spark.sparkContext.defaultParallelism, edges.count() // EDGES_PER_PART))
        placed = edges.withColumn("part", _part("doc_id", keys))
        packed = keep_dealt(placed.groupBy("part").applyInPandas(_pack, PACKED), "part", len(keys))
        return cls(packed, keys, keep_dealt(placed.select("term_id", "part").distinct(), "term_id"))

    def close(self) -> None:
        self.places.unpersist()
        self.edges.unpersist()


def _part(doc_id: str, keys: list[int]) -> Column:
    return F.element_at(F.lit(keys), (F.pmod(F.xxhash64(doc_id), F.lit(len(keys))) + 1).cast("int"))


@dataclass
class PartCounts:
    """One part's edges, the smoothed topic counts of its documents and terms, and the terms' sums over the vocabulary."""

    doc_ids: np.ndarray
    term_ids: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    n: np.ndarray
    of_docs: np.ndarray
    of_terms: np.ndarray
    scale: np.ndarray

    @staticmethod
    def arrays(packed: pd.DataFrame) -> dict[str, np.ndarray]:
        row, types = packed.iloc[0], dict(doc_ids=np.int64, term_ids=np.int64, starts=np.int64, terms=np.int32, n=float)
        return {name: np.frombuffer(row[name], kind) for name, kind in types.items()}

    @classmethod
    def read(cls, packed: pd.DataFrame, counts: pd.DataFrame, settings: dict, scale: np.ndarray) -> PartCounts:
        """From rows (is_doc, id, t0 ..)."""
        arrays = cls.arrays(packed)
        is_doc, ids = counts["is_doc"].to_numpy(bool), counts["id"].to_numpy()
        values = counts[_topic_cols(settings["k"])].to_numpy()
        sides = []
        for own, rows, prior in (("doc_ids", is_doc, "alpha"), ("term_ids", ~is_doc, "eta")):
            smoothed = np.empty((len(arrays[own]), settings["k"]))
            smoothed[np.searchsorted(arrays[own], ids[rows])] = values[rows] + (settings[prior] - 1.0)
            sides.append(smoothed)
        return cls(**arrays, of_docs=sides[0], of_terms=sides[1], scale=scale)

    @classmethod
    def receive(cls, packed: pd.DataFrame, sums: pd.DataFrame, settings: dict, homes: int) -> PartCounts:
        """From what the homes of the part's terms have sent, and the part's own counts of documents (home -1)."""
        arrays, k = cls.arrays(packed), settings["k"]
        home_of = arrays["term_ids"] % homes
        of_terms = np.empty((len(home_of), k))
        for home, counts in zip(sums["home"], sums["counts"]):
            values = np.frombuffer(counts).reshape(-1, k)
            if home < 0:
                of_docs = values + (settings["alpha"] - 1.0)
            else:
                of_terms[home_of == home] = values[:-1] + (settings["eta"] - 1.0)
                totals = values[-1]
        return cls(**arrays, of_docs=of_docs, of_terms=of_terms, scale=_smoothed(totals, settings))

    def pieces(self) -> Iterator[tuple[slice, slice]]:
        """Documents, and their edges, that are worked on together: few enough for the processor's cache."""
        ends, first = np.append(self.starts[1:], len(self.n)), 0
        while first < len(ends):
            last = max(first + 1, int(np.searchsorted(ends, self.starts[first] + EDGES_AT_ONCE, "right")))
            yield slice(first, last), slice(self.starts[first], ends[last - 1])
            first = last

    def chances(self, of_docs: np.ndarray) -> Iterator[tuple]:
        """Piece by piece: its documents, edges and terms, both sides' values per topic and edge, and the sum of their products."""
        of_docs, of_terms = np.ascontiguousarray(of_docs.T), np.ascontiguousarray((self.of_terms / self.scale).T)
        for docs, edges in self.pieces():
            terms = self.terms[edges].astype(np.intp)
            sizes = np.diff(self.starts[docs], append=edges.stop)
            of_doc, of_term = [np.repeat(x[docs], sizes) for x in of_docs], [x[terms] for x in of_terms]
            yield docs, edges, terms, of_doc, of_term, sum(x * y for x, y in zip(of_doc, of_term))

    def expect(self) -> tuple[np.ndarray, np.ndarray]:
        """New topic counts of the documents, and the part's share of those of its terms."""
        new_docs, new_terms = np.empty(self.of_docs.shape[::-1]), np.zeros(self.of_terms.shape[::-1])
        for docs, edges, terms, of_doc, of_term, chance in self.chances(self.of_docs):
            # A topic's share of an edge is a product of document and term, so each side is summed without the other's factor.
            share, starts = self.n[edges] / chance, self.starts[docs] - edges.start
            for j in range(len(new_docs)):
                new_docs[j, docs] = np.add.reduceat(share * of_term[j], starts)
                new_terms[j] += np.bincount(terms, share * of_doc[j], len(self.of_terms))
        return new_docs.T * self.of_docs, new_terms.T * (self.of_terms / self.scale)


def _with_counts(dealt: DealtEdges, docs: DataFrame, terms: DataFrame, k: int):
    """Every part together with the counts (is_doc, id, t0 ..) of its documents and terms."""
    cols = _topic_cols(k)
    of_terms = dealt.places.join(terms, "term_id").select("part", F.lit(False).alias("is_doc"), F.col("term_id").cast("long").alias("id"), *cols)
    of_docs = docs.select(_part("doc_id", dealt.keys).alias("part"), F.lit(True).alias("is_doc"), F.col("doc_id").alias("id"), *cols)
    return dealt.edges.groupBy("part").cogroup(of_docs.unionByName(of_terms).groupBy("part"))


def _smoothed(totals: np.ndarray, settings: dict) -> np.ndarray:
    return totals + settings["vocab_size"] * (settings["eta"] - 1.0)


def _scale(terms: DataFrame, settings: dict, totals: list[float] | None = None) -> np.ndarray:
    return _smoothed(np.array(totals or _totals(terms, settings["k"])), settings)


def _rows(part: PartCounts, cols: list[str]) -> pd.DataFrame:
    """A part's new counts as rows (is_doc, id, t0 ..)."""
    new = pd.DataFrame(np.concatenate(part.expect()), columns=cols)
    new.insert(0, "id", np.concatenate([part.doc_ids, part.term_ids]))
    new.insert(0, "is_doc", np.arange(len(new)) < len(part.doc_ids))
    return new


def _to_homes(part: PartCounts, key: int, keys: list[int]) -> pd.DataFrame:
    """A part's new counts packed for the homes of its terms, each with the part's sums over all terms as last line.

    The counts of its documents go to the part itself.
    """
    new_docs, new_terms = part.expect()
    home_of, totals = part.term_ids % len(keys), new_terms.sum(axis=0)
    rows = [(key, key, None, new_docs.tobytes())]
    for i, home in enumerate(keys):
        own = home_of == i
        rows.append((home, key, part.term_ids[own].tobytes(), np.vstack([new_terms[own], totals]).tobytes()))
    return pd.DataFrame(rows, columns=["home", "part", "term_ids", "counts"])


def _sum_at_homes(shares: DataFrame, keys: list[int], k: int) -> DataFrame:
    """Sum the parts' shares of every term at its home, and send each part the sums of the terms that it has."""

    def add(received: pd.DataFrame) -> pd.DataFrame:
        of_docs = received["term_ids"].isna()
        own = received[of_docs].assign(home=-1)[["part", "home", "counts"]]
        # In one order, so that sums do not depend on what arrived first.
        received = received[~of_docs].sort_values("part")
        ids = [np.frombuffer(x, np.int64) for x in received["term_ids"]]
        counts = [np.frombuffer(x).reshape(-1, k) for x in received["counts"]]
        distinct, places = np.unique(np.concatenate(ids), return_inverse=True)
        places = np.split(places, np.cumsum([len(x) for x in ids])[:-1])
        sums, totals = np.zeros((len(distinct), k)), sum(x[-1] for x in counts)
        for place, x in zip(places, counts):
            sums[place] += x[:-1]
        replies = [np.vstack([sums[place], totals]).tobytes() for place in places]
        home = keys.index(received["home"].iloc[0])
        return pd.concat([own, pd.DataFrame({"part": received["part"], "home": home, "counts": replies})])

    return shares.repartition(len(keys), "home").groupBy("home").applyInPandas(add, SUMS)


def _shares(
    dealt: DealtEdges, docs: DataFrame, terms: DataFrame, settings: dict, totals: list[float] | None = None, steps: int = 1
) -> DataFrame:
    """(kind, id, t0 ..): every part's counts of its documents and terms after ``steps`` iterations, terms not yet summed.

    ``totals`` are the sums of ``terms``, if known.
    """
    cols, scale, keys = _topic_cols(settings["k"]), _scale(terms, settings, totals), dealt.keys
    schema = ", ".join(["is_doc boolean, id long", *[f"{c} double" for c in cols]])

    def from_rows(packed: pd.DataFrame, counts: pd.DataFrame) -> PartCounts:
        return PartCounts.read(packed, counts, settings, scale)

    def from_homes(packed: pd.DataFrame, sums: pd.DataFrame) -> PartCounts:
        return PartCounts.receive(packed, sums, settings, len(keys))

    def sender(read: Callable) -> Callable:
        return lambda packed, counts: _to_homes(read(packed, counts), int(packed["part"].iloc[0]), keys)

    counts, read = _with_counts(dealt, docs, terms, settings["k"]), from_rows
    for _ in range(steps - 1):
        sums = _sum_at_homes(counts.applyInPandas(sender(read), SHARES), keys, settings["k"])
        counts, read = dealt.edges.groupBy("part").cogroup(sums.groupBy("part")), from_homes
    new = counts.applyInPandas(lambda packed, counts: _rows(read(packed, counts), cols), schema)
    return new.select(F.when(F.col("is_doc"), "doc").otherwise("term").alias("kind"), "id", *cols)


def _log_likelihood(dealt: DealtEdges, docs: DataFrame, terms: DataFrame, settings: dict) -> float:
    """Log likelihood of the corpus under the fitted topics and the documents' fitted mixes."""
    scale = _scale(terms, settings)

    def measure(packed: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        part = PartCounts.read(packed, counts, settings, scale)
        mixes = part.of_docs / part.of_docs.sum(axis=1, keepdims=True)
        return pd.DataFrame({"x": [sum(part.n[edges] @ np.log(chance) for _, edges, *_, chance in part.chances(mixes))]})

    parts = _with_counts(dealt, docs, terms, settings["k"]).applyInPandas(measure, "x double")
    return parts.agg(F.sum("x")).first()[0] or 0.0


def _advance(
    dealt: DealtEdges, docs: DataFrame, terms: DataFrame, settings: dict, totals: list[float] | None, steps: int
) -> DataFrame:
    """(kind, id, t0 ..): the counts after ``steps`` iterations."""
    cols = _topic_cols(settings["k"])
    return _shares(dealt, docs, terms, settings, totals, steps).groupBy("kind", "id").agg(*[F.sum(c).alias(c) for c in cols])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    hpath, fs = _fs(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def _read_text(spark: SparkSession, path: str) -> str | None:
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(spark.sparkContext._jvm.java.io.InputStreamReader(stream))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def fit(
    edges: DataFrame,
    vocab_size: int,
    state_dir: str,
    k: int,
    max_iter: int = 50,
    seed: int = 1024,
    checkpoint_interval: int = 5,
    alpha: float | None = None,
    eta: float = 1.1,
    stop_after: int | None = None,
) -> EmTopicModel:
    """Fit from scratch, storing state under ``state_dir``.

    ``stop_after`` stops the fit after that many iterations by raising ``Interrupted``
    (after the state of that iteration is written), to rehearse a failure.
    """
    spark = edges.sparkSession
    alpha = alpha if alpha is not None else 50.0 / k + 1.0
    edges = write_table(edges.select("doc_id", "term_id", F.col("n").cast("double")), f"{state_dir}/edges")
    settings = dict(k=k, max_iter=max_iter, seed=seed, checkpoint_interval=checkpoint_interval,
                    alpha=alpha, eta=eta, vocab_size=vocab_size)
    _write_text(spark, f"{state_dir}/settings.json", json.dumps(settings))
    docs, terms = _write_state(_initial_state(edges, k, seed), f"{state_dir}/iter=0")
    _write_text(spark, f"{state_dir}/latest", "0")
    return _run(spark, state_dir, edges, docs, terms, 0, settings, stop_after)


def resume(spark: SparkSession, state_dir: str, stop_after: int | None = None) -> EmTopicModel:
    """Continue a fit from its latest resume point and finish the remaining iterations."""
    settings = json.loads(_read_text(spark, f"{state_dir}/settings.json"))
    start = int(_read_text(spark, f"{state_dir}/latest") or 0)
    edges = spark.read.parquet(f"{state_dir}/edges")
    docs, terms = _read_state(spark, f"{state_dir}/iter={start}")
    model = _run(spark, state_dir, edges, docs, terms, start, settings, stop_after)
    model.resumed_from = start
    return model


def _run(spark, state_dir, edges, docs, terms, start, settings, stop_after) -> EmTopicModel:
    k, max_iter, interval = settings["k"], settings["max_iter"], settings["checkpoint_interval"]
    of_terms = [F.sum(F.when(F.col("kind") == "term", F.col(c))).alias(c) for c in _topic_cols(k)]
    totals, it = None, start
    with closing(DealtEdges.deal(edges)) as dealt:
        while it < max_iter:
            until = min(it - it % interval + interval, max_iter)
            if stop_after is not None and it < stop_after:
                until = min(until, stop_after)
            sums = Observation()
            state = _advance(dealt, docs, terms, settings, totals, until - it).observe(sums, *of_terms)
            it = until
            docs, terms = _write_state(state, f"{state_dir}/iter={it}")
            totals = [sums.get[c] or 0.0 for c in _topic_cols(k)]
            if it % interval == 0 or it == max_iter:
                _write_text(spark, f"{state_dir}/latest", str(it))
            if stop_after is not None and it >= stop_after and it < max_iter:
                raise Interrupted(f"stopped after iteration {it}")
        likelihood = _log_likelihood(dealt, docs, terms, settings)
    return EmTopicModel(k, settings["alpha"], settings["eta"], max_iter, settings["vocab_size"], docs, terms, likelihood)

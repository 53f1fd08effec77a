"""Exact search for the vectors with the largest inner products.

Candidates are dealt into shards and queries into blocks, both of bounded size. Each pair
of a shard and a block is one task: it builds a ball tree over the shard and searches it
by branch and bound. A node can be skipped for a query when the largest inner product
that its ball allows is below the query's current k-th score. Those k-th scores are
shared: every query starts with the k-th score it reaches on a small sample of all
candidates, so the first nodes of every shard are already tested against a good bound.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clustra.session import work_dir, write_table

LEAF = 128
LOWEST = np.iinfo(np.int64).min


def grid_vectors(vectors: DataFrame, column: str, scale: int) -> DataFrame:
    """``floor(scale * x)`` of every component; rows with a null or non-finite part are left out."""
    x = F.col(column)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    # A null or non-finite component makes the test null or false; both drop the row.
    return vectors.filter(x.isNotNull() & F.coalesce(finite, F.lit(False))).withColumn(
        column, F.transform(x, lambda v: F.floor(F.lit(float(scale)) * v.cast("double")).cast("long"))
    )


def _matrix(rows: pd.Series) -> np.ndarray:
    """Rows as exact numbers: doubles where every sum of products fits them, else 64-bit integers."""
    whole = np.stack(rows.to_numpy()).astype(np.int64) if len(rows) else np.zeros((0, 0), np.int64)
    largest = float(np.abs(whole).max(initial=0))
    return whole.astype(float) if largest * largest * max(1, whole.shape[1]) < 2**52 else whole


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    if a.dtype != b.dtype:
        a, b = a.astype(np.int64), b.astype(np.int64)
    return (a @ b.T).astype(np.int64)


def up_to(n: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))


class BallTree:
    """Halves a set of vectors along their widest component until ``LEAF`` are left."""

    def __init__(self, points: np.ndarray, rows: np.ndarray | None = None):
        self.rows = np.arange(len(points)) if rows is None else rows
        own = points[self.rows].astype(float)
        self.center = own.mean(axis=0)
        self.radius = float(np.sqrt(((own - self.center) ** 2).sum(axis=1).max()))
        self.children: list[BallTree] = []
        if len(self.rows) > LEAF and self.radius > 0:
            order = np.argsort(own[:, own.var(axis=0).argmax()], kind="stable")
            half = len(order) // 2
            self.children = [BallTree(points, self.rows[part]) for part in (order[:half], order[half:])]


class Best:
    """The ``k`` best candidates of each query so far: highest score, then smallest id."""

    def __init__(self, queries: int, k: int, floor: np.ndarray):
        self.score = np.full((queries, k), LOWEST)
        self.id = np.zeros((queries, k), np.int64)
        self.floor = floor.copy()  # no candidate below this score can be among the best

    def offer(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """``scores``: one row for each of ``queries``, one column for each of ``ids``; LOWEST: not a candidate."""
        row, column = np.nonzero((scores >= self.floor[queries][:, None]) & (scores > LOWEST))
        if not len(row):
            return
        k, touched = self.score.shape[1], np.unique(row)
        held = self.score[queries[touched]]
        at, _ = np.nonzero(held > LOWEST)
        q = np.concatenate([row, touched[at]])
        s = np.concatenate([scores[row, column], held[held > LOWEST]])
        i = np.concatenate([ids[column], self.id[queries[touched]][held > LOWEST]])
        order = np.lexsort((i, -s, q))
        q, s, i = q[order], s[order], i[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        keep = rank < k
        self.score[queries[q[keep]], rank[keep]] = s[keep]
        self.id[queries[q[keep]], rank[keep]] = i[keep]
        changed = queries[touched]
        self.floor[changed] = np.maximum(self.floor[changed], self.score[changed, k - 1])


def search(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, points: np.ndarray, k: int, floor: np.ndarray
) -> Best:
    """Branch and bound for a block of queries over the ball tree of ``points``."""
    best, norm = Best(len(queries), k, floor), np.sqrt((queries.astype(float) ** 2).sum(axis=1))

    def bound(node: BallTree, active: np.ndarray) -> np.ndarray:
        exact = queries[active].astype(float) @ node.center + norm[active] * node.radius
        return exact + 1e-9 * (1 + np.abs(exact) + norm[active] * node.radius)  # rounding must not cost a result

    def visit(node: BallTree, active: np.ndarray) -> None:
        active = active[bound(node, active) >= best.floor[active]]
        if not len(active):
            return
        if not node.children:
            scores = _products(queries[active], points[node.rows])
            scores[query_ids[active][:, None] == ids[node.rows][None, :]] = LOWEST
            best.offer(active, scores, ids[node.rows])
            return
        left, right = node.children
        first = bound(left, active) >= bound(right, active)
        # Each query goes to its more promising child first.
        for child, part in ((left, active[first]), (right, active[~first]), (right, active[first]), (left, active[~first])):
            if len(part):
                visit(child, part)

    if len(points) and len(queries):
        visit(BallTree(points), np.arange(len(queries)))
    return best


def top_inner_products(
    vectors: DataFrame,
    is_query: str,
    k: int = 20,
    scale: int = 64,
    shard_rows: int = 8_192,
    block_rows: int = 4_096,
    sample_rows: int = 2_048,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Each query's ``k`` highest scores: (query_id, rank from 1, vec_id, score).

    Queries are the rows that satisfy the SQL condition ``is_query``; candidates are all
    rows but those with the query's own id. A score is the integer inner product of both
    vectors' components after ``floor(scale * x)``; ties go to the smaller id. Fewer
    candidates than ``k`` give as many rows. Vectors that are null or hold a null or
    non-finite component take no part, nor do rows without an id; only vectors of equal
    length are compared. Of rows with one id, only that with the smallest vector counts. Other
    columns are ignored.
    """
    spark = vectors.sparkSession
    chosen = vectors.filter(F.col(vec_id).isNotNull()).select(
        F.col(vec_id).cast("long").alias("id"), F.col(embedding).alias("v"), F.expr(is_query).alias("asks")
    )
    # A row that is there twice would take two places among the best.
    single = grid_vectors(chosen, "v", scale).groupBy("id").agg(F.min("v").alias("v"), F.bool_or("asks").alias("asks"))
    points = write_table(single.withColumn("size", F.size("v")), work_dir(spark, "grid_vectors"))
    n, asked = points.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = max(1, math.ceil(n / shard_rows)), max(1, math.ceil(asked / block_rows))

    # A fixed number of vectors, whatever the table's size.
    rate = min(1.0, 1.2 * sample_rows / max(1, n))
    sampled = points.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < rate * (1 << 30)).limit(sample_rows).toPandas()
    samples = {size: (part["id"].to_numpy(), _matrix(part["v"])) for size, part in sampled.groupby("size")}

    @F.pandas_udf("long")
    def reached(ids: pd.Series, size: pd.Series, v: pd.Series) -> pd.Series:
        """The k-th score of each query on the sample."""
        floor = pd.Series(LOWEST, ids.index)
        for length, (others, matrix) in samples.items():
            mine = (size == length).to_numpy()
            if len(others) > k and mine.any():
                scores = _products(_matrix(v[mine]), matrix)
                scores[ids[mine].to_numpy()[:, None] == others[None, :]] = LOWEST
                floor[mine] = np.partition(scores, -k, axis=1)[:, -k]
        return floor

    queries = points.filter("asks").select(
        "id", "size", "v", reached("id", "size", "v").alias("floor"),
        F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"),
        F.explode(up_to(shards)).alias("shard"),
    )
    candidates = points.select(
        "id", "size", "v",
        F.pmod(F.xxhash64("id", F.lit(1)), F.lit(shards)).alias("shard"),
        F.explode(up_to(blocks)).alias("block"),
    )

    def pair(block: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if block.empty or shard.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        asking = block["id"].to_numpy()
        best = search(
            asking, _matrix(block["v"]), shard["id"].to_numpy(), _matrix(shard["v"]), k, block["floor"].to_numpy()
        )
        q, at = np.nonzero(best.score > LOWEST)
        return pd.DataFrame({"query_id": asking[q], "vec_id": best.id[q, at], "score": best.score[q, at]})

    cell = ["size", "shard", "block"]
    found = (
        queries.groupBy(cell)
        .cogroup(candidates.groupBy(cell))
        .applyInPandas(pair, "query_id long, vec_id long, score long")
    )
    # At most k rows of each shard meet here.
    order = F.struct((-F.col("score")).alias("least"), "vec_id")
    ranked = found.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(order)), 1, k).alias("best"))
    return ranked.select("query_id", F.posexplode("best").alias("at", "hit")).select(
        "query_id",
        (F.col("at") + 1).alias("rank"),
        F.col("hit.vec_id").alias("vec_id"),
        (-F.col("hit.least")).alias("score"),
    )

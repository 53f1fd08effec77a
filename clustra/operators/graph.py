"""Similarity graphs: validation, degrees, normalization, affinities, power iteration.

Edges are (src, dst, weight) rows. The graph is skewed by nature — a hub vertex can
be an endpoint of a large share of all edges — so:

* per-vertex sums are grouped aggregations (combined map-side, never one hub task);
* joins keyed by a vertex go through ``split_join``: the few hot vertices (a list
  bounded by construction) are served from a broadcast slice, the rest by shuffle;
* the power iteration writes each step's vector to reliable storage, so its lineage
  stays one step long and a lost executor costs at most one step.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import count, islice

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from clustra.operators.centroids import cluster_values
from clustra.operators.numbering import number_rows
from clustra.operators.skew import hot_keys, split_join
from clustra.session import keep_dealt, work_dir, write_table

DEGREE_FLOOR = 1e-4
MEMBERS_PER_BLOCK = 100_000
ISSUES = [
    "repeated_row",
    "self_loop",
    "null_weight",
    "nan_weight",
    "negative_weight",
    "zero_weight",
    "parallel",
    "both_directions",
]


@dataclass
class ValidatedEdges:
    kept: DataFrame
    rejected: DataFrame


class NegativeWeightError(ValueError):
    """Raised in strict mode for an edge with a weight below 0."""

    def __init__(self, src: int, dst: int, weight: float) -> None:
        super().__init__(f"the edge from {src} to {dst} has the negative weight {weight}")
        self.src, self.dst, self.weight = src, dst, weight


def require_no_negative_weight(edges: DataFrame) -> None:
    """Raise ``NegativeWeightError`` for one of the edges with a weight below 0, if there is any."""
    for row in edges.filter(F.col("weight") < 0).select("src", "dst", "weight").take(1):
        raise NegativeWeightError(*row)


def usable_weight(weight: Column) -> Column:
    """True for a weight that counts toward a degree: above 0 and not NaN."""
    return (weight > 0) & ~F.isnan(weight)


def check_edges(edges: DataFrame) -> DataFrame:
    """Distinct edge rows with ``problem``, which is null for edges that a graph job may use.

    Rejected: a null weight (``null_weight``) or one below 0 (``negative_weight``).
    NaN, zero, self-loops and parallel edges are kept.
    """
    distinct = edges.dropDuplicates()
    problem = F.when(F.col("weight").isNull(), "null_weight").when(
        F.col("weight") < 0, "negative_weight"
    )
    return distinct.withColumn("problem", problem)


def split_checked(tagged: DataFrame) -> ValidatedEdges:
    kept = tagged.filter(F.col("problem").isNull()).drop("problem")
    rejected = tagged.filter(F.col("problem").isNotNull())
    return ValidatedEdges(kept, rejected)


def validate_edges(edges: DataFrame) -> ValidatedEdges:
    """Kept edges and rejected rows, not written anywhere."""
    return split_checked(check_edges(edges))


def write_checked(tagged: DataFrame, path: str) -> ValidatedEdges:
    """Store checked edges in one pass, kept and rejected rows apart, and read both back."""
    tagged.withColumn("rejected", F.col("problem").isNotNull()).write.partitionBy("rejected").parquet(path)
    return split_checked(tagged.sparkSession.read.parquet(path).drop("rejected"))


def out_degrees(kept: DataFrame) -> DataFrame:
    """(vertex, out_degree, out_edges) for every endpoint; a pure sink gets zeros."""
    w = F.col("weight")
    contributions = kept.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("src").alias("vertex"),
                    F.when(usable_weight(w), w).otherwise(0.0).alias("w"),
                    F.lit(1).alias("e"),
                ),
                F.struct(F.col("dst").alias("vertex"), F.lit(0.0).alias("w"), F.lit(0).alias("e")),
            )
        ).alias("c")
    )
    return contributions.groupBy(F.col("c.vertex").alias("vertex")).agg(
        F.sum("c.w").alias("out_degree"), F.sum("c.e").cast("bigint").alias("out_edges")
    )


def source_degrees(kept: DataFrame) -> DataFrame:
    """(src, out_degree, edges, weight_sum) per source vertex of kept edges."""
    w = F.col("weight")
    return kept.groupBy("src").agg(
        F.sum(F.when(usable_weight(w), w).otherwise(0.0)).alias("out_degree"),
        F.count("*").alias("edges"),
        F.sum(F.when(~F.isnan(w), w).otherwise(0.0)).alias("weight_sum"),
    )


def hot_sources(kept: DataFrame) -> list:
    """Source vertices holding a large share of the edges (a bounded list)."""
    return hot_keys(kept, "src")


def normalize_edges(kept: DataFrame, floor: float = DEGREE_FLOOR, hot: list | None = None) -> DataFrame:
    """Every kept edge with ``norm_weight = weight / max(out_degree(src), floor)``."""
    degrees = source_degrees(kept).select("src", "out_degree")
    joined = split_join(kept, degrees, "src", hot if hot is not None else hot_sources(kept))
    return joined.withColumn(
        "norm_weight", F.col("weight") / F.greatest(F.col("out_degree"), F.lit(floor))
    ).drop("out_degree")


def row_sums(kept: DataFrame, floor: float = DEGREE_FLOOR) -> DataFrame:
    """Per source: degree, whether the floor applied, sum of normalized weights, edges.

    Dividing every weight of a source by the same number is the same as dividing the
    source's weight sum once, so this needs one aggregation and no join.
    """
    per_src = source_degrees(kept)
    denom = F.greatest(F.col("out_degree"), F.lit(floor))
    return per_src.select(
        "src",
        "out_degree",
        (F.col("out_degree") < F.lit(floor)).alias("floored"),
        (F.col("weight_sum") / denom).alias("row_sum"),
        F.col("edges").cast("bigint").alias("edges"),
    )


def affinities(edges: DataFrame) -> DataFrame:
    """(a, b, affinity, rows): undirected pairs a < b with summed usable weights.

    Rows repeated in full count once; null, NaN and negative weights and self-loops
    are left out; zero weights stay.
    """
    w = F.col("weight")
    usable = edges.dropDuplicates().filter(
        w.isNotNull() & ~F.isnan(w) & (w >= 0) & (F.col("src") != F.col("dst"))
    )
    return usable.groupBy(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    ).agg(F.sum("weight").alias("affinity"), F.count("*").alias("rows"))


def symmetric(aff: DataFrame) -> DataFrame:
    """Both directions of every pair: (u, v, w)."""
    return aff.select(
        F.explode(
            F.array(
                F.struct(F.col("a").alias("u"), F.col("b").alias("v"), F.col("affinity").alias("w")),
                F.struct(F.col("b").alias("u"), F.col("a").alias("v"), F.col("affinity").alias("w")),
            )
        ).alias("e")
    ).select("e.u", "e.v", "e.w")


def vertex_strength(aff: DataFrame) -> DataFrame:
    """(vertex, strength, partners): summed affinity and number of pairs per vertex."""
    return symmetric(aff).groupBy(F.col("u").alias("vertex")).agg(
        F.sum("w").alias("strength"), F.count("*").alias("partners")
    )


@dataclass
class DealtMatrix:
    """A sparse matrix (u, v, w), kept in memory the way that a product with a vector needs it.

    Columns of hot vertices, a bounded list, lie where they were; a product joins them to a
    broadcast of their few vector entries. All others are dealt by column once, so that a
    product shuffles the vector to them and never the matrix.
    """

    hot: list
    hot_columns: DataFrame
    others: DataFrame

    @classmethod
    def deal(cls, matrix: DataFrame, hot: list) -> DealtMatrix:
        is_hot = F.col("v").isin(hot)
        return cls(hot, matrix.filter(is_hot).persist(StorageLevel.MEMORY_AND_DISK), keep_dealt(matrix.filter(~is_hot), "v"))

    def terms(self, vector: DataFrame) -> DataFrame:
        """(v, x): the addends of the product with a vector (v, x), by row of the matrix."""
        is_hot = F.col("v").isin(self.hot)
        joined = self.others.join(vector.filter(~is_hot), "v")
        if self.hot:
            joined = joined.unionByName(self.hot_columns.join(F.broadcast(vector.filter(is_hot)), "v"))
        return joined.select(F.col("u").alias("v"), (F.col("w") * F.col("x")).alias("x"))

    def close(self) -> None:
        self.hot_columns.unpersist()
        self.others.unpersist()


def power_steps(aff: DataFrame, floor: float = DEGREE_FLOOR) -> Iterator[DataFrame]:
    """The vectors of degree-started power iteration, from the start vector on, without end.

    W(u, v) = A(u, v) / max(d(u), floor); v0 = d / sum(d); each step multiplies by W
    and rescales to a unit 1-norm. Every vector is a table (v, x, before) of the vertex,
    its value and its value one step earlier.

    W is written once and dealt by column. Each step's vector is written to the shared
    checkpoint folder, so plans stay one step deep and a lost executor costs at most one
    step and its part of the matrix, which is read again.
    """
    spark = aff.sparkSession
    base = work_dir(spark, "power_iteration")
    sym = symmetric(aff)
    degree = write_table(sym.groupBy("u").agg(F.sum("w").alias("d")), f"{base}/degree")
    hot = hot_keys(sym, "v")  # the pair list is symmetric: hot rows and hot columns agree
    weights = split_join(sym, degree, "u", hot).select(
        "u", "v", (F.col("w") / F.greatest(F.col("d"), F.lit(floor))).alias("w")
    )
    total = degree.agg(F.sum("d")).first()[0] or 1.0
    vector = degree.select(F.col("u").alias("v"), (F.col("d") / total).alias("x"), F.lit(0.0).alias("before"))
    with closing(DealtMatrix.deal(write_table(weights, f"{base}/matrix"), hot)) as matrix:
        for step in count(1):
            yield vector
            current = vector.select("v", "x")
            terms = matrix.terms(current).withColumn("before", F.lit(0.0))
            terms = terms.unionByName(current.select("v", F.lit(0.0).alias("x"), F.col("x").alias("before")))
            norm = Observation()
            product = terms.groupBy("v").agg(F.sum("x").alias("x"), F.sum("before").alias("before"))
            path = f"{base}/step={step}"
            product.observe(norm, F.sum("x").alias("norm")).write.parquet(path)
            written = spark.read.schema(product.schema).parquet(path)
            vector = written.withColumn("x", F.col("x") / F.lit(norm.get["norm"] or 1.0))


def power_iteration(aff: DataFrame, steps: int = 20, floor: float = DEGREE_FLOOR) -> DataFrame:
    """(vertex, value) after exactly ``steps`` steps of power iteration, without early stop."""
    with closing(power_steps(aff, floor)) as vectors:
        vector = next(islice(vectors, steps, None))
    return vector.select(F.col("v").alias("vertex"), F.col("x").alias("value"))


def settled_power_iteration(
    aff: DataFrame, tolerance: float = 1e-5, max_steps: int = 1000, fixed_steps: int = 20
) -> DataFrame:
    """Power iteration run until its values settle, beside the values after a fixed number of steps.

    Ends after the first step that changes the values by less than ``tolerance`` in sum, or
    after ``max_steps``. Returns (vertex, value, value_fixed, steps, change, converged).
    Without a positive affinity there is nothing to iterate: all numbers are 0.
    """
    if aff.filter("affinity > 0").isEmpty():
        vertices = vertex_strength(aff).select("vertex", F.lit(0.0).alias("value"), F.lit(0.0).alias("value_fixed"))
        return vertices.select("*", F.lit(0).alias("steps"), F.lit(0.0).alias("change"), F.lit(True).alias("converged"))
    settled = fixed = None
    with closing(power_steps(aff)) as vectors:
        for step, vector in enumerate(vectors):
            if step == fixed_steps:
                fixed = vector
            if settled is None and step > 0:
                change = vector.agg(F.sum(F.abs(F.col("x") - F.col("before")))).first()[0]
                if change < tolerance or step == max_steps:
                    settled, steps, last_change = vector, step, change
            if settled is not None and fixed is not None:
                break
    both = settled.select("v", "x").join(fixed.select("v", F.col("x").alias("value_fixed")), "v")
    return both.select(
        F.col("v").alias("vertex"), F.col("x").alias("value"), "value_fixed", F.lit(steps).alias("steps"),
        F.lit(last_change).alias("change"), F.lit(last_change < tolerance).alias("converged"),
    )


def pic_assign(aff: DataFrame, k: int = 5, max_iter: int = 20) -> DataFrame:
    """(vertex, cluster): k-means on the values that degree-started power iteration gives the vertices.

    A unit 1-norm makes values smaller the more vertices there are, and k-means stops once its
    centers move by little; so the values are first brought to a mean of 1.
    """
    vector = power_iteration(aff, steps=max_iter)
    scaled = vector.withColumn("value", F.col("value") * F.lit(float(vector.count())))
    return cluster_values(scaled, k=k, seed=0, max_iter=20).select("vertex", "cluster")


def member_blocks(assignments: DataFrame, block_size: int = MEMBERS_PER_BLOCK) -> DataFrame:
    """(cluster, block, n_members, members): each cluster's ids in ascending order, in consecutive blocks.

    The vertices are numbered by cluster and id, and every ``block_size`` numbers are a
    block, so no block has more members, whatever the ids are. ``members`` is decimal text
    joined by commas.
    """
    numbered = number_rows(assignments.select("cluster", "vertex"), [F.col("cluster"), F.col("vertex")], "place")
    ids = F.transform(F.sort_array(F.collect_list("vertex")), lambda v: v.cast("string"))
    return numbered.groupBy("cluster", F.floor(F.col("place") / block_size).alias("block")).agg(
        F.count("*").alias("n_members"), F.array_join(ids, ",").alias("members")
    )


def member_lists(assignments: DataFrame, block_size: int = MEMBERS_PER_BLOCK) -> DataFrame:
    """(cluster, n_members, members): ids as decimal text in numeric order, comma-joined.

    Blocks of bounded size are sorted and formatted in many tasks; only a cluster's final
    string is put together in one place. Where that would be too long, ``member_blocks`` is
    the form to use.
    """
    blocks = F.sort_array(F.collect_list(F.struct("block", "members")))
    return member_blocks(assignments, block_size).groupBy("cluster").agg(
        F.sum("n_members").cast("bigint").alias("n_members"),
        F.array_join(F.transform(blocks, lambda b: b["members"]), ",").alias("members"),
    )


def cluster_quality(assignments: DataFrame, aff: DataFrame) -> DataFrame:
    """Per cluster: vertices, internal affinity, cut affinity and conductance."""
    hot = hot_keys(symmetric(aff), "u")
    left = split_join(aff, assignments.withColumnRenamed("vertex", "a").withColumnRenamed("cluster", "ca"), "a", hot)
    both = split_join(
        left, assignments.withColumnRenamed("vertex", "b").withColumnRenamed("cluster", "cb"), "b", hot
    )
    same = F.col("ca") == F.col("cb")
    shares = both.select(
        F.explode(
            F.array(
                F.struct(F.col("ca").alias("cluster"), F.when(same, F.col("affinity")).otherwise(0.0).alias("internal"),
                         F.when(same, 0.0).otherwise(F.col("affinity")).alias("cut")),
                F.struct(F.col("cb").alias("cluster"), F.lit(0.0).alias("internal"),
                         F.when(same, 0.0).otherwise(F.col("affinity")).alias("cut")),
            )
        ).alias("s")
    ).groupBy(F.col("s.cluster").alias("cluster")).agg(
        F.sum("s.internal").alias("internal"), F.sum("s.cut").alias("cut")
    )
    sizes = assignments.groupBy("cluster").agg(F.count("*").alias("vertices"))
    denom = F.lit(2.0) * F.col("internal") + F.col("cut")
    return sizes.join(shares, "cluster", "left").select(
        "cluster",
        F.col("vertices").cast("bigint"),
        F.coalesce("internal", F.lit(0.0)).alias("internal"),
        F.coalesce("cut", F.lit(0.0)).alias("cut"),
        F.when(F.coalesce(denom, F.lit(0.0)) != 0, F.col("cut") / denom).alias("conductance"),
    )


def input_report(edges: DataFrame) -> DataFrame:
    """(issue, rows): how many rows carry each defect that graph jobs must handle."""
    w = F.col("weight")
    raw = edges.agg(
        F.count("*").alias("total"),
        F.sum(F.when(F.col("src") == F.col("dst"), 1).otherwise(0)).alias("self_loop"),
        F.sum(F.when(w.isNull(), 1).otherwise(0)).alias("null_weight"),
        F.sum(F.when(F.isnan(w), 1).otherwise(0)).alias("nan_weight"),
        F.sum(F.when(w < 0, 1).otherwise(0)).alias("negative_weight"),
        F.sum(F.when(w == 0, 1).otherwise(0)).alias("zero_weight"),
    )
    distinct = edges.dropDuplicates()
    per_pair = distinct.groupBy("src", "dst").agg(F.count("*").alias("n"))
    reverse = per_pair.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    both = (
        per_pair.filter(F.col("src") < F.col("dst"))
        .join(reverse, ["src", "dst"], "left_semi")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("both_directions"))
    )
    pairs = per_pair.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("distinct_rows"), F.count("*").alias("pairs")
    )
    r = raw.first()
    p = pairs.first()
    b = both.first()
    counts = {
        "repeated_row": r["total"] - p["distinct_rows"],
        "self_loop": r["self_loop"] or 0,
        "null_weight": r["null_weight"] or 0,
        "nan_weight": r["nan_weight"] or 0,
        "negative_weight": r["negative_weight"] or 0,
        "zero_weight": r["zero_weight"] or 0,
        "parallel": p["distinct_rows"] - p["pairs"],
        "both_directions": b["both_directions"] or 0,
    }
    return edges.sparkSession.createDataFrame(
        [(issue, int(counts[issue])) for issue in ISSUES], "issue string, rows bigint"
    )

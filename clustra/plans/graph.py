"""Reports and jobs over similarity graphs.

Typed edges come from the ``similarities`` table; text exports of edges come from
``edge_lines`` and are parsed first. Power iteration grouping works on undirected
affinities: repeated rows count once, unusable weights and self-loops are left out,
and the weights of a pair add up over both directions.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustra.operators import graph
from clustra.operators.centroids import cluster_values
from clustra.operators.components import parts_by_strength
from clustra.operators.levels import value_levels
from clustra.operators.stability import adjusted_rand
from clustra.plans.shared import memoized
from clustra.session import read_table, work_dir, write_table
from clustra.sources.lines import Parsed, parse_edge_lines, write_parsed

PIC = dict(k=5, max_iter=20)
OCTOBER, NOVEMBER = (int(datetime(2026, month, 1, tzinfo=timezone.utc).timestamp()) for month in (10, 11))
# Name, first second and end of the periods whose groups are compared.
PERIODS = [("2026-09", None, OCTOBER), ("2026-10", OCTOBER, NOVEMBER), ("2026-11", NOVEMBER, None)]


def _similarities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "similarities")


def _affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    def build() -> DataFrame:
        aff = graph.affinities(_similarities(spark, tables_dir))
        return write_table(aff, work_dir(spark, "affinity"))

    return memoized(spark, ("affinity", tables_dir), build)


def _assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    def build() -> DataFrame:
        assigned = graph.pic_assign(_affinity(spark, tables_dir), **PIC)
        return write_table(assigned, work_dir(spark, "pic_assignments"))

    return memoized(spark, ("pic", tables_dir), build)


def _checked(spark: SparkSession, tables_dir: str) -> graph.ValidatedEdges:
    """The distinct similarities, written once: kept edges and the quarantine of rejected rows."""

    def build() -> graph.ValidatedEdges:
        return graph.write_checked(graph.check_edges(_similarities(spark, tables_dir)), work_dir(spark, "similarities"))

    return memoized(spark, ("similarities", tables_dir), build)


def validate_similarities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct similarity rows no graph job may use: null or negative weights."""
    return _checked(spark, tables_dir).rejected.select("src", "dst", "weight", "recorded_at", "problem")


def weighted_out_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive outgoing weight sum and edge count of every endpoint."""
    return graph.out_degrees(_checked(spark, tables_dir).kept)


def normalized_row_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source of the normalized graph: degree, floor flag, normalized sum, edges."""
    return graph.row_sums(_checked(spark, tables_dir).kept)


def graph_normalize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine unusable rows, then write every edge with its normalized weight."""
    checked = _checked(spark, tables_dir)
    normalized = graph.normalize_edges(checked.kept)
    return write_table(
        normalized.select("src", "dst", "weight", "recorded_at", "norm_weight"), work_dir(spark, "normalized_edges")
    )


def graph_normalize_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalize unless a weight is negative: then nothing is written, and one such edge is named.

    One row: whether the job stopped, the edge that stopped it, and the edges written.
    """
    schema = "stopped boolean, src bigint, dst bigint, weight double, written bigint"
    try:
        graph.require_no_negative_weight(_similarities(spark, tables_dir))
    except graph.NegativeWeightError as found:
        return spark.createDataFrame([(True, found.src, found.dst, found.weight, 0)], schema)
    written = graph_normalize_job(spark, tables_dir).count()
    return spark.createDataFrame([(False, None, None, None, written)], schema)


def pic_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undirected affinity of every vertex pair, as power iteration sees it."""
    return _affinity(spark, tables_dir)


def pic_power_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-vertex value after 20 degree-started power-iteration steps."""
    return graph.power_iteration(_affinity(spark, tables_dir), steps=20)


def pic_power_vector_converged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-vertex value once power iteration has settled, beside the value after 20 steps."""
    settled = graph.settled_power_iteration(_affinity(spark, tables_dir), fixed_steps=20)
    return settled.withColumnRenamed("value_fixed", "value_20")


def graph_parts_by_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Into how many unconnected parts the typed graph falls when weaker affinities are cut.

    Shows whether groups can be told apart by strength alone before power iteration is run.
    """
    links = _affinity(spark, tables_dir).select("a", "b", F.round("affinity", 6).alias("strength"))
    found = parts_by_strength(links, [i / 10 for i in range(10)])
    return found.withColumn("threshold", F.col("threshold").cast("decimal(2,1)"))


def pic_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five groups of the typed graph's vertices by power iteration."""
    return _assignments(spark, tables_dir)


def pic_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cluster with its member ids as one comma-separated list."""
    return graph.member_lists(_assignments(spark, tables_dir))


def pic_cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cluster: members, internal affinity, cut affinity and conductance."""
    return graph.cluster_quality(_assignments(spark, tables_dir), _affinity(spark, tables_dir))


def graph_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the typed graph's groups of one month still hold in the next.

    Groups the rows of each period by themselves and writes the assignments. One row per
    period: vertices, those that entered and left since the period before, and the adjusted
    Rand index of both groupings over the vertices in common. A low one says that old
    assignments are of no use any more.
    """
    out_dir = work_dir(spark, "graph_drift_job")
    seconds, rows, before = F.unix_seconds("recorded_at"), [], None
    for name, begin, end in PERIODS:
        within = (seconds >= begin if begin else F.lit(True)) & (seconds < end if end else F.lit(True))
        edges = _similarities(spark, tables_dir).filter(within)
        aff = write_table(graph.affinities(edges), f"{out_dir}/affinity/{name}")
        positive = not aff.filter("affinity > 0").isEmpty()
        found = graph.pic_assign(aff, **PIC) if positive else graph.vertex_strength(aff).select("vertex", F.lit(0).alias("cluster"))
        now = write_table(found, f"{out_dir}/assignments/{name}")
        vertices, entered, left, agreement = now.count(), None, None, None
        if before is not None:
            both = now.join(before.withColumnRenamed("cluster", "earlier"), "vertex").groupBy("earlier", "cluster").count()
            pairs = {(a, b): n for a, b, n in both.collect()}
            common = sum(pairs.values())
            entered, left = vertices - common, rows[-1][1] - common
            agreement = adjusted_rand(pairs) if common > 1 else None
        rows.append((name, vertices, entered, left, agreement))
        before = now
    return spark.createDataFrame(rows, "period string, vertices bigint, entered bigint, left bigint, agreement double")


def top_hubs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty vertices with the largest total affinity."""
    strength = graph.vertex_strength(_affinity(spark, tables_dir))
    rows = strength.orderBy(F.col("strength").desc(), F.col("vertex").asc()).limit(20).collect()
    return spark.createDataFrame(
        [(i + 1, r["vertex"], float(r["strength"]), int(r["partners"])) for i, r in enumerate(rows)],
        "rank int, vertex bigint, strength double, partners bigint",
    )


def similarity_input_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the defects in the typed similarity table."""
    return graph.input_report(_similarities(spark, tables_dir))


def _edge_lines(spark: SparkSession, tables_dir: str) -> Parsed:
    """The edge lines, parsed and written once: valid edges and the quarantine of all others."""

    def build() -> Parsed:
        return write_parsed(parse_edge_lines(read_table(spark, tables_dir, "edge_lines")), work_dir(spark, "edges"))

    return memoized(spark, ("edges", tables_dir), build)


def parse_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid exported similarity lines as typed directed edges."""
    return _edge_lines(spark, tables_dir).valid


def edge_line_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported similarity lines that are not valid edges, with the first reason."""
    return _edge_lines(spark, tables_dir).errors


def pic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse exported edges, cluster with power iteration, list each cluster's members."""
    out_dir = work_dir(spark, "pic_job")
    edges = _edge_lines(spark, tables_dir).valid.select("src", "dst", "weight")
    aff = write_table(graph.affinities(edges), f"{out_dir}/affinity")
    assigned = write_table(graph.pic_assign(aff, **PIC), f"{out_dir}/assignments")
    return graph.member_lists(assigned).select("cluster", "members")


def _node_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Rows sharing a node_id are copies: a distinct over the used columns keeps one.
    return read_table(spark, tables_dir, "node_values").select("node_id", "value").distinct()


def node_value_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best division of the vertex values into one to ten levels, and what each costs.

    Shows how many levels the values have, and how far ``node_value_clusters`` is from the best.
    """
    return value_levels(_node_values(spark, tables_dir), max_k=10)


def node_value_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices grouped by their scalar value with one-dimensional 5-means (seed 0)."""
    values = _node_values(spark, tables_dir)
    usable = values.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    return cluster_values(usable, k=5, seed=0, max_iter=20).select("node_id", "value", "cluster")

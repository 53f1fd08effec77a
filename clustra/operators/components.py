"""Connected components of a graph given as pairs of linked ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustra.operators.skew import hot_keys, split_join
from clustra.session import work_dir, write_table


def _large_star(pairs: DataFrame) -> DataFrame:
    """Every vertex points its larger neighbours to the smallest vertex around it."""
    both = pairs.unionByName(pairs.select(F.col("low").alias("high"), F.col("high").alias("low")))
    around = both.withColumnsRenamed({"high": "vertex", "low": "other"})
    smallest = around.groupBy("vertex").agg(F.least("vertex", F.min("other")).alias("to"))
    return (
        around.join(smallest, "vertex")
        .filter(F.col("other") > F.col("vertex"))
        .select(F.col("other").alias("high"), F.col("to").alias("low"))
        .distinct()
    )


def _small_star(pairs: DataFrame) -> DataFrame:
    """Every vertex points itself and its smaller neighbours to the smallest of them."""
    smallest = pairs.groupBy("high").agg(F.min("low").alias("to"))
    moved = pairs.join(smallest, "high").filter(F.col("low") != F.col("to"))
    return (
        moved.select(F.col("low").alias("high"), F.col("to").alias("low"))
        .unionByName(smallest.select("high", F.col("to").alias("low")))
        .distinct()
    )


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(vertex, root) for every linked vertex but the roots; a root is its component's smallest id.

    Alternates two steps that re-link neighbours to smaller ids until every component is
    a star around its root; the number of rounds grows with the logarithm of a
    component's size, not with its diameter. Every round is written to the shared
    checkpoint folder, so a lost executor costs one round at most. Links that repeat,
    join a vertex to itself or hold a null change nothing.
    """
    base = work_dir(links.sparkSession, "components")
    pairs = (
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") != F.col("low")))
        .distinct()
    )

    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())

    pairs = write_table(pairs, f"{base}/0")
    before, step = state(pairs), 0
    while before[0]:
        step += 1
        pairs = write_table(_small_star(_large_star(pairs)), f"{base}/{step}")
        after = state(pairs)
        if after == before:
            break
        before = after
    return pairs.select(F.col("high").alias("vertex"), F.col("low").alias("root"))


def _in_parts(links: DataFrame, roots: DataFrame) -> DataFrame:
    """Links between parts: both ends replaced by their roots, the strongest link of each pair kept."""
    for end in ("a", "b"):
        named = roots.select(F.col("vertex").alias(end), "root")
        joined = split_join(links, named, end, hot_keys(links, end), how="left")
        links = joined.withColumn(end, F.coalesce("root", end)).drop("root")
    pair = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return links.filter(F.col("a") != F.col("b")).groupBy(*pair).agg(F.max("strength").alias("strength"))


def parts_by_strength(links: DataFrame, thresholds: list[float]) -> DataFrame:
    """How a graph of (a, b, strength) pairs falls apart when weak links are cut.

    One row per threshold, with only the links above it kept: (threshold, pairs, parts,
    largest, singles). Works from the highest threshold down: parts that are joined stay
    joined, so each step has only the links between the parts of the step before.
    """
    spark = links.sparkSession
    base = work_dir(spark, "parts_by_strength")
    links = write_table(links.select("a", "b", "strength"), f"{base}/links")
    kept = links.agg(*[F.count_if(F.col("strength") > t).alias(str(t)) for t in thresholds]).first()
    vertices = links.select(F.explode(F.array("a", "b")).alias("part")).distinct()
    parts = write_table(vertices.withColumn("size", F.lit(1).cast("bigint")), f"{base}/parts")
    rows = []
    for t in sorted(thresholds, reverse=True):
        roots = connected_components(links.filter(F.col("strength") > t), "a", "b")
        joined = parts.join(roots, F.col("part") == F.col("vertex"), "left")
        parts = joined.groupBy(F.coalesce("root", "part").alias("part")).agg(F.sum("size").alias("size"))
        parts = write_table(parts, f"{base}/parts_above_{t}")
        links = write_table(_in_parts(links.filter(F.col("strength") <= t), roots), f"{base}/links_up_to_{t}")
        found = parts.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0)), F.count_if(F.col("size") == 1)).first()
        rows.append((t, kept[str(t)], *found))
    return spark.createDataFrame(rows, "threshold double, pairs bigint, parts bigint, largest bigint, singles bigint")

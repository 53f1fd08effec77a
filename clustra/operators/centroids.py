"""K-means and bisecting k-means over point tables.

Fitting is MLlib's distributed k-means (parallel k-means++ start) and bisecting
k-means. Everything after the fit — assignment, distances, cost, outliers — is a
projection with the centers inlined as literals, so it runs in generated code with
no UDF and no join. Centers are model-sized: k rows of d numbers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import BisectingKMeans, BisectingKMeansModel, KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustra.functions.vectors import all_squared_distances, has_length_finite, nearest_center, squared_distance
from clustra.operators.many_kmeans import fit_every_k
from clustra.session import spread_for_fit

VECTOR_COL = "_vector"


@dataclass
class CenterModel:
    """Fitted centers plus the MLlib model that produced them."""

    centers: list[list[float]]
    model: KMeansModel | BisectingKMeansModel | None = None
    iterations: int | None = None

    def centers_df(self, spark: SparkSession) -> DataFrame:
        """(cluster, center): one row per center, numbered in model order."""
        rows = [(i, [float(x) for x in c]) for i, c in enumerate(self.centers)]
        return spark.createDataFrame(rows, "cluster int, center array<double>")


def _with_vector(points: DataFrame, features: str, weight: str | None) -> DataFrame:
    cached = points.storageLevel.useMemory or points.storageLevel.useDisk
    spread = points if cached else spread_for_fit(points)
    return spread.select(array_to_vector(F.col(features)).alias(VECTOR_COL), *([weight] if weight else []))


def kmeans_fit(
    points: DataFrame,
    k: int = 2,
    max_iter: int = 20,
    seed: int = 1,
    features: str = "features",
    init_mode: str = "k-means||",
    weight: str | None = None,
) -> CenterModel:
    """Euclidean k-means; the parsed points stay persisted for the whole fit.

    When ``points`` is not cached, MLlib persists its own copy of the vectors for the
    duration of the fit (cheaper than caching the DataFrame); a caller that fits
    several models on the same points persists them once and shares them. A point counts
    as often as its ``weight`` says.
    """
    data = _with_vector(points, features, weight)
    settings = {"weightCol": weight} if weight else {}
    model = KMeans(k=k, maxIter=max_iter, seed=seed, initMode=init_mode, featuresCol=VECTOR_COL, **settings).fit(data)
    centers = [[float(x) for x in c] for c in model.clusterCenters()]
    return CenterModel(centers, model, model.summary.numIter if model.hasSummary else None)


def bisecting_fit(
    points: DataFrame,
    k: int = 10,
    seed: int = 1,
    max_iter: int = 20,
    min_divisible: float = 1.0,
    features: str = "features",
    weight: str | None = None,
) -> CenterModel:
    """Top-down bisecting k-means with at most ``k`` leaves (fewer is a valid outcome).

    MLlib persists the vectors for the duration of the fit. A point counts as often as its
    ``weight`` says.
    """
    data = _with_vector(points, features, weight)
    settings = {"weightCol": weight} if weight else {}
    model = BisectingKMeans(
        k=k, seed=seed, maxIter=max_iter, minDivisibleClusterSize=min_divisible, featuresCol=VECTOR_COL, **settings
    ).fit(data)
    centers = [[float(x) for x in c] for c in model.clusterCenters()]
    return CenterModel(centers, model)


def assign_nearest(points: DataFrame, centers: Sequence[Sequence[float]], features: str = "features") -> DataFrame:
    """Add ``cluster`` (nearest center, ties to the lower index) and ``distance``."""
    cluster, d2 = nearest_center(F.col(features), centers)
    return points.withColumn("cluster", cluster).withColumn("distance", F.sqrt(d2))


def score_points(
    points: DataFrame, centers: Sequence[Sequence[float]], features: str = "features"
) -> DataFrame:
    """Like ``assign_nearest`` but tolerant: unscorable feature arrays get null results.

    A row is scorable when its array has exactly the centers' dimension and only
    finite, non-null entries.
    """
    dim = len(centers[0])
    ok = has_length_finite(F.col(features), dim)
    cluster, d2 = nearest_center(F.col(features), centers)
    return points.withColumn("cluster", F.when(ok, cluster)).withColumn(
        "distance", F.when(ok, F.sqrt(d2))
    )


def assign_by_tree(points: DataFrame, model: CenterModel, features: str = "features") -> DataFrame:
    """Bisecting assignment: descend the split tree, taking the nearer child each time.

    The leaf reached may differ from the nearest leaf center; MLlib's tree walk is the
    definition used by the fit, so it is used here as well.
    """
    out = model.model.setPredictionCol("_leaf").transform(
        points.withColumn(VECTOR_COL, array_to_vector(F.col(features)))
    )
    centers = model.centers
    d2 = F.try_element_at(all_squared_distances(F.col(features), centers), (F.col("_leaf") + 1).cast("int"))
    return (
        out.drop(VECTOR_COL)
        .withColumn("cluster", F.col("_leaf").cast("int"))
        .withColumn("distance", F.sqrt(d2))
        .drop("_leaf")
    )


def split_tree(points: DataFrame, model: CenterModel, path: str, features: str = "features") -> DataFrame:
    """The splits behind a bisecting fit: one row per node, from the root to the leaves.

    (node, parent, leaf, center, size, cost, height): ``leaf`` is the leaf's cluster number,
    null for a node that was split; ``size`` and ``cost`` are of the points that come by on
    their way down the tree, by their distance to the node's center; ``height`` is the
    larger distance to a child's center. The model is saved under ``path``, which is where
    its inner nodes can be read.
    """
    spark = points.sparkSession
    saved = spark.read.parquet(f"{save_model(model, path)}/data/data")
    nodes = {
        r["index"]: r for r in saved.select("index", vector_to_array("center").alias("center"), "children").collect()
    }
    parents = {child: node for node, r in nodes.items() for child in r["children"]}
    costs = [F.sum(squared_distance(F.col(features), r["center"])) for r in nodes.values()]
    by_leaf = assign_by_tree(points, model, features).groupBy("cluster").agg(F.count("*").alias("n"), F.array(*costs).alias("costs"))
    size, cost = dict.fromkeys(nodes, 0), dict.fromkeys(nodes, 0.0)
    place = {node: i for i, node in enumerate(nodes)}
    for row in by_leaf.collect():
        node = row["cluster"]
        while node is not None:
            size[node] += row["n"]
            cost[node] += row["costs"][place[node]]
            node = parents.get(node)
    rows = []
    for node, r in nodes.items():
        height = max((math.dist(r["center"], nodes[child]["center"]) for child in r["children"]), default=0.0)
        leaf = None if r["children"] else node
        rows.append((node, parents.get(node), leaf, r["center"], size[node], cost[node], height))
    schema = "node int, parent int, leaf int, center array<double>, size bigint, cost double, height double"
    return spark.createDataFrame(rows, schema)


def cluster_stats(assigned: DataFrame) -> DataFrame:
    """Per cluster: number of points and summed squared distance (the cluster's cost)."""
    return assigned.groupBy("cluster").agg(
        F.count("*").alias("n_points"), F.sum(F.col("distance") * F.col("distance")).alias("cost")
    )


def total_cost(assigned: DataFrame) -> DataFrame:
    """One row: summed squared distance and number of points."""
    return assigned.agg(
        F.coalesce(F.sum(F.col("distance") * F.col("distance")), F.lit(0.0)).alias("cost"),
        F.count("*").alias("n_points"),
    )


def far_points(assigned: DataFrame, factor: float = 3.0) -> DataFrame:
    """Points farther than ``factor`` times their cluster's root-mean-square distance.

    The per-cluster RMS is a grouped aggregate with k rows; it is joined back by
    broadcast because its size is bounded by the number of centers.
    """
    rms = assigned.groupBy("cluster").agg(
        F.sqrt(F.avg(F.col("distance") * F.col("distance"))).alias("rms")
    )
    return (
        assigned.join(F.broadcast(rms), "cluster")
        .filter(F.col("distance") > F.lit(factor) * F.col("rms"))
        .withColumn("ratio", F.col("distance") / F.col("rms"))
    )


def cost_by_k(
    points: DataFrame,
    ks: Sequence[int],
    max_iter: int = 20,
    seed: int = 1,
    features: str = "features",
) -> DataFrame:
    """Fit k-means for every k together; report cost, number of centers and smallest cluster."""
    fits = fit_every_k(points, ks, max_iter=max_iter, seed=seed, features=features)
    rows = [(fit.k, fit.cost, len(fit.centers), min(fit.sizes, default=0)) for fit in fits]
    return points.sparkSession.createDataFrame(rows, "k int, cost double, clusters int, smallest bigint")


def labeling_quality(labeled: DataFrame, label: str, features: str = "features") -> tuple[int, int, float | None]:
    """Clusters, points in the largest, and mean silhouette (squared Euclidean) of a labeling.

    The silhouette is None where all points have the same label.
    """
    sizes = labeled.groupBy(label).count()
    clusters, largest = sizes.agg(F.count("*"), F.coalesce(F.max("count"), F.lit(0))).first()
    if clusters < 2:
        return clusters, largest, None
    vectors = labeled.select(array_to_vector(F.col(features)).alias(VECTOR_COL), label)
    return clusters, largest, ClusteringEvaluator(featuresCol=VECTOR_COL, predictionCol=label).evaluate(vectors)


@dataclass
class RunningCenter:
    """A center with the points it stands for, and those of the latest update alone."""

    center: list[float]
    total: int
    n_points: int
    cost: float


def update_centers(current: list[RunningCenter], points: DataFrame, features: str = "features") -> list[RunningCenter]:
    """Move every center to the mean of its old points and those of ``points`` nearest to it.

    ``n_points`` and ``cost`` count the new points alone, by their distance to the old centers.
    """
    centers = [c.center for c in current]
    cluster, d2 = nearest_center(F.col(features), centers)
    sums = [F.sum(F.col(features)[i]) for i in range(len(centers[0]))]
    found = points.groupBy(cluster.alias("cluster")).agg(F.count("*").alias("n"), F.sum(d2).alias("cost"), F.array(*sums).alias("sums"))
    updated = [RunningCenter(c.center, c.total, 0, 0.0) for c in current]
    for row in found.collect():
        old = current[row["cluster"]]
        total = old.total + row["n"]
        center = [(old.total * x + s) / total for x, s in zip(old.center, row["sums"])]
        updated[row["cluster"]] = RunningCenter(center, total, row["n"], row["cost"])
    return updated


def save_model(model: CenterModel, path: str) -> str:
    """Store a fitted model so that a later job can use it."""
    model.model.write().overwrite().save(path)
    return path


def load_kmeans(path: str, spark: SparkSession | None = None) -> CenterModel:
    """Load a k-means model saved by ``save_model``, in the given session or else the active one."""
    reader = KMeansModel.read()
    model = (reader.session(spark) if spark else reader).load(path)
    return CenterModel([[float(x) for x in c] for c in model.clusterCenters()], model)


def cluster_values(
    values: DataFrame, k: int = 5, seed: int = 0, max_iter: int = 20, value: str = "value"
) -> DataFrame:
    """One-dimensional k-means on a scalar column, keeping every other column."""
    as_array = values.withColumn("_point", F.array(F.col(value).cast("double")))
    fit = kmeans_fit(as_array, k=k, max_iter=max_iter, seed=seed, features="_point")
    cluster, _ = nearest_center(F.col("_point"), fit.centers)
    return as_array.withColumn("cluster", cluster).drop("_point")

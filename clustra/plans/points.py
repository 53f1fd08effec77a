"""Reports over exported point lines: parsing, k-means, bisecting k-means, mixtures.

Each public function takes a Spark session and the folder holding the input tables
and returns a DataFrame. The jobs (``*_job``) also write their tables — centers,
components, memberships, quarantined lines — to a fresh folder under the shared
checkpoint root.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clustra.functions.vectors import has_length_finite
from clustra.operators import centroids, mixture
from clustra.operators.merge import latest_per_key
from clustra.operators.neighbours import neighbour_graph
from clustra.operators.numbering import number_rows
from clustra.operators.stability import Method, refit_agreement
from clustra.plans.shared import memoized
from clustra.session import read_table, work_dir, write_table
from clustra.sources.lines import Parsed, parse_point_lines, write_parsed

KMEANS = dict(k=2, max_iter=20, seed=1)
BISECTING = dict(k=10, seed=1, min_divisible=1.0)
MIXTURE = dict(k=2, tol=1e-4, max_iter=200, seed=1)
KMEANS_PROBE = [1.0, 1.0, 1.0, 1.0]
MIXTURE_PROBE = [8.1, 7.1, 9.1, 228.0]


def _parsed(spark: SparkSession, tables_dir: str) -> Parsed:
    """The point lines, parsed and written once: valid points and the quarantine of all others."""

    def build() -> Parsed:
        return write_parsed(parse_point_lines(read_table(spark, tables_dir, "point_lines")), work_dir(spark, "points"))

    return memoized(spark, ("points", tables_dir), build)


def utc_day(time: Column) -> Column:
    """The UTC date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).valid


def _kmeans(spark: SparkSession, tables_dir: str) -> centroids.CenterModel:
    return memoized(
        spark,
        ("kmeans", tables_dir),
        lambda: centroids.kmeans_fit(_points(spark, tables_dir), **KMEANS),
    )


def _bisecting(spark: SparkSession, tables_dir: str) -> centroids.CenterModel:
    return memoized(
        spark,
        ("bisecting", tables_dir),
        lambda: centroids.bisecting_fit(_points(spark, tables_dir), **BISECTING),
    )


def _mixture(spark: SparkSession, tables_dir: str) -> mixture.MixtureModel:
    return memoized(
        spark,
        ("mixture", tables_dir),
        lambda: mixture.gmm_fit(_points(spark, tables_dir), **MIXTURE),
    )


# ---- parsing -----------------------------------------------------------------


def parse_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid exported points: (file, line_no, features) with four finite doubles."""
    return _points(spark, tables_dir)


def point_line_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported point lines that do not parse, with the first reason each fails."""
    return _parsed(spark, tables_dir).errors


def point_graph_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The graph that links every exported point to its ten nearest, for grouping by power iteration.

    It finds groups that are not round. Also written are the points with their numbers
    (``points``) and the graph as lines ``src dst weight`` (``lines``), which the edge
    parser reads.
    """
    base = work_dir(spark, "point_graph_job")
    numbered = write_table(number_rows(_points(spark, tables_dir), [F.col("file"), F.col("line_no")], "number"), f"{base}/points")
    graph = write_table(neighbour_graph(numbered), f"{base}/graph")
    graph.select(F.concat_ws(" ", "src", "dst", "weight").alias("line")).write.text(f"{base}/lines")
    return graph


# ---- k-means -------------------------------------------------------------------


def kmeans_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centers of the 2-means fit on the exported points."""
    return _kmeans(spark, tables_dir).centers_df(spark)


def kmeans_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest 2-means center and distance for every exported point."""
    assigned = centroids.assign_nearest(_points(spark, tables_dir), _kmeans(spark, tables_dir).centers)
    return write_table(assigned.select("file", "line_no", "cluster", "distance"), work_dir(spark, "kmeans_assign"))


def kmeans_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within-cluster sum of squares of the 2-means fit, and the number of points."""
    assigned = centroids.assign_nearest(_points(spark, tables_dir), _kmeans(spark, tables_dir).centers)
    return centroids.total_cost(assigned)


def kmeans_far_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points more than three times their cluster's RMS distance from its center."""
    assigned = centroids.assign_nearest(_points(spark, tables_dir), _kmeans(spark, tables_dir).centers)
    return centroids.far_points(assigned).select("file", "line_no", "cluster", "distance", "ratio")


def kmeans_cost_by_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost, number of centers and smallest cluster for k-means fits with k = 2..10."""
    return centroids.cost_by_k(_points(spark, tables_dir), range(2, 11), max_iter=20, seed=1)


def _scorable_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "query_points")


def kmeans_score_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every query row scored against the 2-means centers; unscorable rows get nulls."""
    scored = centroids.score_points(_scorable_queries(spark, tables_dir), _kmeans(spark, tables_dir).centers)
    return scored.select("query_id", "asked_at", "cluster", "distance")


def kmeans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse, fit 2-means and report per cluster: center, size, cost, probe membership."""
    return run_kmeans_job(spark, read_table(spark, tables_dir, "point_lines"), **KMEANS)


def run_kmeans_job(
    spark: SparkSession, point_lines: DataFrame, k: int = 2, max_iter: int = 20, seed: int = 1,
    out_dir: str | None = None,
) -> DataFrame:
    """The k-means job on any (file, line_no, line) table.

    Writes the parsed lines (valid points and the quarantine of bad lines, under
    ``lines/ok=true`` and ``lines/ok=false``) and the centers table; returns one row per
    cluster with center, n_points, cost and whether it is nearest the probe point.
    """
    out_dir = out_dir or work_dir(spark, "kmeans_job")
    parsed = write_parsed(parse_point_lines(point_lines), f"{out_dir}/lines")
    fit = centroids.kmeans_fit(parsed.valid, k=k, max_iter=max_iter, seed=seed)
    centers = write_table(fit.centers_df(spark), f"{out_dir}/centers")
    stats = centroids.cluster_stats(centroids.assign_nearest(parsed.valid, fit.centers))
    probe, _ = centroids.nearest_center(F.array(*[F.lit(x) for x in KMEANS_PROBE]), fit.centers)
    return (
        centers.join(stats, "cluster", "left")
        .select(
            "cluster",
            "center",
            F.coalesce("n_points", F.lit(0)).cast("bigint").alias("n_points"),
            F.coalesce("cost", F.lit(0.0)).alias("cost"),
            (F.col("cluster") == probe).alias("probe"),
        )
    )


def kmeans_model_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save 2-means in one session, load it in another, score latest queries."""
    path = work_dir(spark, "kmeans_model")
    fit = centroids.kmeans_fit(_points(spark, tables_dir), **KMEANS)
    centroids.save_model(fit, path)
    second = spark.newSession()
    loaded = centroids.load_kmeans(path, second)
    if loaded.centers != fit.centers:
        raise RuntimeError("loaded k-means centers differ from the saved ones")
    queries = read_table(second, tables_dir, "query_points")
    latest = latest_per_key(queries, "query_id", "asked_at", "features")
    return centroids.score_points(latest, loaded.centers).select("query_id", "cluster", "distance")


def kmeans_daily_update_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the 2-means centers current with each day's query points, without a refit.

    The centers move once per UTC day. One row per period (``start``, then every day with
    usable points) and cluster shows the new points and how far they lay from the centers
    before that day: a rising cost calls for a refit.
    """
    out_dir = work_dir(spark, "kmeans_daily_update_job")
    centers = _kmeans(spark, tables_dir).centers
    fitted = centroids.cluster_stats(centroids.assign_nearest(_points(spark, tables_dir), centers))
    stats = {r["cluster"]: r for r in fitted.collect()}
    current = []
    for i, center in enumerate(centers):
        n, cost = (stats[i]["n_points"], stats[i]["cost"]) if i in stats else (0, 0.0)
        current.append(centroids.RunningCenter(center, n, n, cost))
    periods = [("start", current)]
    queries = _scorable_queries(spark, tables_dir).distinct()
    usable = queries.filter(has_length_finite(F.col("features"), len(centers[0])) & F.col("asked_at").isNotNull())
    # Stored by day, so that each day's update reads its own folder only.
    usable.withColumn("day", utc_day(F.col("asked_at"))).write.partitionBy("day").parquet(f"{out_dir}/points")
    by_day = spark.read.schema(usable.select("features").schema.add("day", "date")).parquet(f"{out_dir}/points")
    for (day,) in by_day.select("day").distinct().orderBy("day").collect():
        current = centroids.update_centers(current, by_day.filter(F.col("day") == F.lit(day)))
        periods.append((day.isoformat(), current))
    rows = [(p, i, c.n_points, c.cost, c.center, c.total) for p, cs in periods for i, c in enumerate(cs)]
    schema = "period string, cluster int, n_points bigint, cost double, center array<double>, total bigint"
    return write_table(spark.createDataFrame(rows, schema), f"{out_dir}/centers")


# ---- bisecting k-means --------------------------------------------------------------


def _bisecting_assigned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return centroids.assign_by_tree(_points(spark, tables_dir), _bisecting(spark, tables_dir))


def bisecting_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaf centers of bisecting k-means (at most ten leaves) with training sizes."""
    fit = _bisecting(spark, tables_dir)
    sizes = _bisecting_assigned(spark, tables_dir).groupBy("cluster").agg(F.count("*").alias("size"))
    return fit.centers_df(spark).join(sizes, "cluster", "left").select(
        "cluster", "center", F.coalesce("size", F.lit(0)).cast("bigint").alias("size")
    )


def bisecting_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which group was split into which on the way to the leaves, and what each split gains."""
    fit = _bisecting(spark, tables_dir)
    return centroids.split_tree(_points(spark, tables_dir), fit, work_dir(spark, "bisecting_tree"))


def bisecting_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaf reached by each point when descending the bisecting split tree."""
    return _bisecting_assigned(spark, tables_dir).select("file", "line_no", "cluster", "distance")


def _bisecting_both(spark: SparkSession, tables_dir: str) -> DataFrame:
    fit = _bisecting(spark, tables_dir)
    tree = _bisecting_assigned(spark, tables_dir)
    nearest, d2 = centroids.nearest_center(F.col("features"), fit.centers)
    return tree.withColumn("nearest", nearest).withColumn("nearest_distance", F.sqrt(d2))


def bisecting_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of the tree assignment next to the cost of nearest-leaf assignment."""
    both = _bisecting_both(spark, tables_dir)
    return both.agg(
        F.coalesce(F.sum(F.col("distance") ** 2), F.lit(0.0)).alias("cost"),
        F.coalesce(F.sum(F.col("nearest_distance") ** 2), F.lit(0.0)).alias("nearest_cost"),
    )


def bisecting_leaf_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points whose tree leaf is not their nearest leaf center, with both distances."""
    both = _bisecting_both(spark, tables_dir)
    return both.filter(F.col("cluster") != F.col("nearest")).select(
        "file",
        "line_no",
        F.col("cluster").alias("leaf"),
        "nearest",
        F.col("distance").alias("leaf_distance"),
        "nearest_distance",
    )


def bisecting_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse, fit bisecting k-means (up to 10 leaves), report leaf center, size and cost."""
    out_dir = work_dir(spark, "bisecting_job")
    parsed = _parsed(spark, tables_dir)
    fit = centroids.bisecting_fit(parsed.valid, **BISECTING)
    centers = write_table(fit.centers_df(spark), f"{out_dir}/centers")
    stats = centroids.cluster_stats(centroids.assign_by_tree(parsed.valid, fit))
    return centers.join(stats, "cluster", "left").select(
        "cluster",
        "center",
        F.coalesce("n_points", F.lit(0)).cast("bigint").alias("n_points"),
        F.coalesce("cost", F.lit(0.0)).alias("cost"),
    )


# ---- Gaussian mixture -----------------------------------------------------------------


def gmm_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight, mean and covariance of each component of the two-component mixture."""
    return _mixture(spark, tables_dir).components_df(spark)


def _soft(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mixture.soft_assign(_points(spark, tables_dir), _mixture(spark, tables_dir))


def gmm_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most probable mixture component of every exported point."""
    assigned = _soft(spark, tables_dir).select("file", "line_no", "cluster")
    return write_table(assigned, work_dir(spark, "gmm_assign"))


def gmm_soft_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Membership probabilities of every exported point."""
    memberships = _soft(spark, tables_dir).select("file", "line_no", "probability")
    return write_table(memberships, work_dir(spark, "gmm_soft_assign"))


def gmm_score_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every query row scored with the mixture; unscorable rows get nulls."""
    scored = mixture.soft_assign(_scorable_queries(spark, tables_dir), _mixture(spark, tables_dir))
    return scored.select("query_id", "asked_at", "cluster", "probability")


def gmm_best_of_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mixture fits for seeds 1..5 with log-likelihood and iterations; the best is chosen."""
    params = {k: v for k, v in MIXTURE.items() if k != "seed"}
    table, _ = mixture.best_of_seeds(_points(spark, tables_dir), [1, 2, 3, 4, 5], **params)
    return table


def gmm_component_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance between the two components of the mixture fits for seeds 1..5; flags fits with close means."""
    settings = {k: v for k, v in MIXTURE.items() if k not in ("k", "seed")}
    return mixture.overlap_by_seed(_points(spark, tables_dir), [1, 2, 3, 4, 5], **settings)


def flat_membership_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query points whose every weighted component density underflows."""
    flat = mixture.flat_memberships(_scorable_queries(spark, tables_dir), _mixture(spark, tables_dir))
    first = flat.groupBy("query_id").agg(
        F.min(F.struct("asked_at", "features", "max_log_density")).alias("first")
    )
    return first.select("query_id", "first.features", "first.max_log_density")


def gmm_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse, fit the mixture, write components and memberships, report sizes and probe."""
    out_dir = work_dir(spark, "gmm_job")
    parsed = _parsed(spark, tables_dir)
    fit = mixture.gmm_fit(parsed.valid, **MIXTURE)
    components = write_table(fit.components_df(spark), f"{out_dir}/components")
    soft = mixture.soft_assign(parsed.valid, fit)
    memberships = write_table(
        soft.select("file", "line_no", "probability", "cluster"), f"{out_dir}/memberships"
    )
    sizes = memberships.groupBy("cluster").agg(F.count("*").alias("n_points"))
    probe = fit.probabilities_numpy(np.asarray([MIXTURE_PROBE]))[0]
    probe_df = spark.createDataFrame(
        [(i, float(p)) for i, p in enumerate(probe)], "cluster int, probe_probability double"
    )
    return (
        components.join(sizes, "cluster", "left")
        .join(probe_df, "cluster")
        .select(
            "cluster", "weight", "mean", "cov",
            F.coalesce("n_points", F.lit(0)).cast("bigint").alias("n_points"),
            "probe_probability",
        )
    )


def compare_methods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label every point by all three methods, write the labels, and compare them by silhouette."""
    labeled = centroids.assign_nearest(_points(spark, tables_dir), _kmeans(spark, tables_dir).centers)
    labeled = labeled.withColumnRenamed("cluster", "kmeans").drop("distance")
    labeled = centroids.assign_by_tree(labeled, _bisecting(spark, tables_dir))
    labeled = labeled.withColumnRenamed("cluster", "bisecting").drop("distance")
    labeled = mixture.soft_assign(labeled, _mixture(spark, tables_dir)).withColumnRenamed("cluster", "gmm")
    labels = write_table(labeled.drop("probability"), work_dir(spark, "compare_methods_job"))
    rows = [(method, *centroids.labeling_quality(labels, method)) for method in ("kmeans", "bisecting", "gmm")]
    return spark.createDataFrame(rows, "method string, clusters int, largest bigint, silhouette double")


def group_stability_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each method finds its groups again when it is refitted on resampled points.

    Ten rounds for k-means, bisecting k-means and the mixture, all on the same draws. Groups
    with a low agreement are an accident of the data at hand and nothing to build on.
    """
    methods = {
        "kmeans": Method(
            lambda drawn, weight: centroids.kmeans_fit(drawn, weight=weight, **KMEANS),
            lambda rows, fit: centroids.assign_nearest(rows, fit.centers),
        ),
        "bisecting": Method(
            lambda drawn, weight: centroids.bisecting_fit(drawn, weight=weight, **BISECTING), centroids.assign_by_tree
        ),
        "gmm": Method(lambda drawn, weight: mixture.gmm_fit(drawn, weight=weight, **MIXTURE), mixture.soft_assign),
    }
    models = {"kmeans": _kmeans(spark, tables_dir), "bisecting": _bisecting(spark, tables_dir), "gmm": _mixture(spark, tables_dir)}
    return refit_agreement(
        _points(spark, tables_dir), ["file", "line_no"], methods, models, work_dir(spark, "group_stability_job")
    )

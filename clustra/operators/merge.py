"""Keep the newest version of every key, and merge batches into a keyed table.

The choice of the surviving row is an aggregate (the minimum of a struct whose first
field is the negated timestamp), not a window: it is combined map-side, so a key that
repeats millions of times never lands whole in one task, and because the minimum is
associative, commutative and idempotent, merging batches in any order — or merging
a batch twice — gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _rank_struct(df: DataFrame, time_col: str, tie_col: str) -> F.Column:
    rest = [c for c in df.columns if c not in (time_col, tie_col)]
    return F.struct(
        (-F.unix_micros(F.col(time_col))).alias("_neg_time"),
        F.col(tie_col).alias("_tie"),
        *[F.col(c) for c in rest],
        F.col(time_col).alias("_time"),
    )


def latest_per_key(df: DataFrame, key: str, time_col: str, tie_col: str) -> DataFrame:
    """One row per ``key``: the latest ``time_col``; among equals, the smallest ``tie_col``.

    Arrays compare element by element (nulls first), so "smallest features" means the
    feature array that sorts first.
    """
    rest = [c for c in df.columns if c not in (key, time_col, tie_col)]
    best = df.groupBy(key).agg(F.min(_rank_struct(df.drop(key), time_col, tie_col)).alias("_best"))
    return best.select(
        key,
        F.col("_best._time").alias(time_col),
        F.col("_best._tie").alias(tie_col),
        *[F.col(f"_best.{c}").alias(c) for c in rest],
    ).select(*df.columns)


def upsert_batches(
    batches: DataFrame, table_dir: str, batch: str, key: str, time_col: str, tie_col: str
) -> DataFrame:
    """Merge rows into a keyed table, in which every batch has a partition of its own.

    ``batch`` names the column that tells the batches apart. Each partition holds the
    newest row of every key in that batch, and a merge writes the partitions of its own
    batches only: merging a batch again replaces its partition, and no merge touches the
    rows of other batches. Returns ``read_latest``, the newest row per key over all of them.
    """
    newest = latest_per_key(batches.withColumn("_key", F.struct(batch, key)), "_key", time_col, tie_col)
    newest.drop("_key").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        batch
    ).parquet(table_dir)
    return read_latest(batches.sparkSession, table_dir, batch, key, time_col, tie_col)


def read_latest(
    spark: SparkSession, table_dir: str, batch: str, key: str, time_col: str, tie_col: str
) -> DataFrame:
    """One row per key: the newest among all merged batches."""
    return latest_per_key(spark.read.parquet(table_dir).drop(batch), key, time_col, tie_col)

"""Session helpers: where jobs keep durable intermediate data, and how tables are read.

Iterative fits and multi-step jobs cut their lineage by writing to reliable storage.
The place for that is the shared folder named by the session setting
``spark.checkpoint.dir``. Where it is not set, a folder under the session's warehouse
serves, which all executors reach as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs."""
    root = spark.conf.get(CHECKPOINT_SETTING, None) or f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` and MLlib checkpointing have a reliable folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark) + "/rdd")
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of one job."""
    return "/".join([checkpoint_root(spark), "clustra", *parts, uuid.uuid4().hex])


def cut_lineage(df: DataFrame, cache: bool = False) -> DataFrame:
    """Materialize ``df`` to reliable storage so later stages do not replay its plan.

    Writing a checkpoint runs the plan twice (a count, then the checkpoint files).
    With ``cache`` the rows are kept while the checkpoint is written so that an
    expensive plan — a global sort, a full scan — runs once; cheap plans skip it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    if not cache:
        return df.checkpoint(eager=True)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return a reader over what was written."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def has_table(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to this folder to its end."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done)


def shuffle_partitions(spark: SparkSession) -> int:
    """Into how many partitions this session shuffles, to deal data once in the way that later joins want it."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread_keys(spark: SparkSession, n: int) -> list[int]:
    """``n`` keys of which every one falls into a partition of its own when rows are dealt by them into ``n`` partitions."""
    # Of this many numbers, some fall into every partition.
    numbers = spark.range(n * (20 + n.bit_length())).select(F.col("id").cast("int").alias("key"))
    found = numbers.groupBy(F.pmod(F.hash("key"), F.lit(n)).alias("place")).agg(F.min("key").alias("key"))
    return [r["key"] for r in found.orderBy("place").collect()]


def keep_dealt(df: DataFrame, column: str, partitions: int | None = None) -> DataFrame:
    """Deal rows by a column and keep them so, for joins and groups by that column that come again and again.

    Rows that do not fit in memory go to disk. The table is filled at once, as only then do
    later plans know how it is dealt and leave it in place.
    """
    dealt = df.repartition(partitions or shuffle_partitions(df.sparkSession), column).persist(StorageLevel.MEMORY_AND_DISK)
    dealt.count()
    return dealt


def spread_for_fit(df: DataFrame) -> DataFrame:
    """The input of an iterative fit in at least as many partitions as there are cores.

    Small inputs often come in a handful of partitions, which would leave most cores idle
    in every iteration. An input that has enough partitions keeps them all.
    """
    cores = max(1, df.sparkSession.sparkContext.defaultParallelism)
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def folder_state(spark: SparkSession, folder: str) -> tuple:
    """Names, sizes and modification times of what a folder holds; changes when a table is rewritten."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    listed = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return tuple(sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in listed))

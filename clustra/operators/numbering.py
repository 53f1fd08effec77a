"""Consecutive numbering in a total order, without funnelling rows through one task.

``row_number()`` over a window with no partition key runs in a single task. Here the
rows are sorted with Spark's range-partitioned sort instead; each task numbers its
own sorted slice, and a table with one row per task (tiny by construction) supplies
the running offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clustra.session import cut_lineage

_ROW_BITS = 33


def number_rows(df: DataFrame, order: list[Column], name: str, start: int = 0) -> DataFrame:
    """Add ``name``: ``start, start + 1, ...`` following ``order`` (which must be total)."""
    ordered = cut_lineage(df.orderBy(*order).withColumn("_row", F.monotonically_increasing_id()), cache=True)
    task = F.shiftright("_row", _ROW_BITS)
    sizes = ordered.groupBy(task.alias("_task")).agg(F.count("*").alias("_n"))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = ordered.join(F.broadcast(offsets), task == F.col("_task")).withColumn(
        name,
        F.col("_offset") + (F.col("_row") - F.shiftleft(F.col("_task"), _ROW_BITS)) + F.lit(start),
    )
    return numbered.drop("_row", "_task", "_offset")

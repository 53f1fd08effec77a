"""Joins and lookups that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task, so a hub vertex or a very common
term would make one task do a third of the work. ``hot_keys`` finds the keys that are
frequent enough to matter; there can be at most ``max_keys`` of them, which bounds the
slice of the lookup side that ``split_join`` broadcasts. Rows with a hot key are joined
in place against that broadcast slice; all other rows take an ordinary shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_HOT_KEYS = 1000


def hot_keys(
    df: DataFrame,
    key: str,
    max_keys: int = DEFAULT_MAX_HOT_KEYS,
    weight: str | None = None,
) -> list:
    """Keys holding at least ``1 / max_keys`` of all rows (or of the summed ``weight``).

    No more than ``max_keys`` keys can pass that bar, so the list is small by proof,
    not by hope. One scan finds the total and one partially aggregated pass the keys.
    """
    keyed = df.filter(F.col(key).isNotNull())
    total = keyed.count() if weight is None else (keyed.agg(F.sum(weight)).first()[0] or 0)
    if total == 0:
        return []
    measure = F.count("*") if weight is None else F.sum(weight)
    bar = total / max_keys
    rows = (
        keyed.groupBy(key)
        .agg(measure.alias("_n"))
        .filter(F.col("_n") >= F.lit(bar))
        .orderBy(F.desc("_n"))
        .limit(max_keys)
        .collect()
    )
    return [r[key] for r in rows]


def split_join(
    big: DataFrame,
    small: DataFrame,
    on: str,
    hot: list,
    how: str = "inner",
    small_on: str | None = None,
) -> DataFrame:
    """Join ``big`` to ``small`` (at most one ``small`` row per key is typical) on a key.

    ``hot`` keys (a bounded list, see ``hot_keys``) are served from a broadcast copy of
    their ``small`` rows; the rest use a shuffle join. ``how`` is ``inner`` or ``left``.
    """
    small_on = small_on or on
    if small_on != on:
        small = small.withColumnRenamed(small_on, on)
    if not hot:
        return big.join(small, on, how)
    is_hot = F.col(on).isin(hot)
    hot_part = big.filter(is_hot).join(F.broadcast(small.filter(is_hot)), on, how)
    cold_part = big.filter(~is_hot | F.col(on).isNull()).join(small.filter(~is_hot), on, how)
    return hot_part.unionByName(cold_part)

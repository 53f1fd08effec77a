"""The best division of numbers into levels, for one to many levels at once.

In one dimension the groups with the least squared distance to their means are intervals,
and dynamic programming finds them. It runs over bins of neighbouring values, of which
only a bounded number reach the driver. Wherever a division begins a group, the bins on
both sides are divided again and the search repeated, until every group begins between two
single values.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustra.operators.numbering import number_rows

BINS = 8_192
# Each bin that is divided again falls into up to two to this power.
FINER = 6


def best_divisions(count: np.ndarray, total: np.ndarray, squares: np.ndarray, k: int) -> list[np.ndarray]:
    """For 1 to ``k`` groups, the bins at which the groups of the cheapest division begin.

    Bins are in ascending order and given by the number, sum and sum of squares of their
    values. There are never more groups than bins.
    """
    n, s, q = (np.r_[0.0, np.cumsum(x)] for x in (count, total, squares))

    def cost(first: np.ndarray, end: int) -> np.ndarray:
        return q[end] - q[first] - (s[end] - s[first]) ** 2 / (n[end] - n[first])

    size = len(count)
    best = np.array([0.0, *[cost(np.array([0]), end)[0] for end in range(1, size + 1)]])
    starts, divisions = [np.zeros(size + 1, int)], [np.array([0])]
    for groups in range(2, min(k, size) + 1):
        found, start = np.full(size + 1, np.inf), np.zeros(size + 1, int)
        # The last group never begins earlier for a later end, so each end halves the search of the others.
        spans = [(groups, size, groups - 1, size - 1)]
        while spans:
            low, high, least, most = spans.pop()
            if low > high:
                continue
            end = (low + high) // 2
            first = np.arange(least, min(most, end - 1) + 1)
            costs = best[first] + cost(first, end)
            at = int(costs.argmin())
            found[end], start[end] = costs[at], first[at]
            spans += [(low, end - 1, least, first[at]), (end + 1, high, first[at], most)]
        best = found
        starts.append(start)
        begins, end = [], size
        for layer in reversed(starts):
            end = layer[end]
            begins.append(end)
        divisions.append(np.array(begins[::-1]))
    return divisions


def _bins(ranked: DataFrame, shift: int, center: float) -> pd.DataFrame:
    off = F.col("value") - center
    binned = ranked.groupBy(F.shiftright("place", shift).alias("bin")).agg(
        F.min("value").alias("low"), F.max("value").alias("high"), F.sum("n").alias("n"),
        F.sum(F.col("n") * off).alias("total"), F.sum(F.col("n") * off * off).alias("squares"),
    )
    return binned.withColumn("shift", F.lit(shift)).toPandas()


def value_levels(values: DataFrame, max_k: int = 10, value: str = "value", bins: int = BINS) -> DataFrame:
    """(k, cost, lows, sizes): for each k up to ``max_k`` the division of all values into at most k groups that costs least.

    ``cost`` sums the squared distances of the values to their group's mean; ``lows`` and
    ``sizes`` hold each group's smallest value and number of values, in ascending order.
    Null, NaN and infinite values are left out. Without values, cost is 0 and the lists are empty.
    """
    spark, schema = values.sparkSession, "k int, cost double, lows array<double>, sizes array<bigint>"
    number = F.col(value).cast("double")
    usable = values.filter(number.isNotNull() & ~F.isnan(number) & (F.abs(number) < float("inf")))
    distinct = usable.groupBy((number + 0.0).alias("value")).agg(F.count("*").alias("n"))
    ranked = number_rows(distinct, [F.col("value")], "place")
    amount, center = ranked.agg(F.count("*"), F.sum(F.col("n") * F.col("value")) / F.sum("n")).first()
    if not amount:
        return spark.createDataFrame([(k, 0.0, [], []) for k in range(1, max_k + 1)], schema)
    shift = max(0, (amount - 1) // bins).bit_length()
    found = _bins(ranked, shift, center)
    while True:
        found = found.sort_values("low", ignore_index=True)
        divisions = best_divisions(*[found[c].to_numpy(float) for c in ("n", "total", "squares")], max_k)
        edges = np.unique(np.concatenate(divisions))
        near = np.union1d(edges, edges - 1)
        coarse = found.iloc[near[near >= 0]]
        coarse = coarse[coarse["shift"] > 0]
        if coarse.empty:
            break
        parts = [found.drop(coarse.index)]
        for width, wide in coarse.groupby("shift"):
            inside = ranked.filter(F.shiftright("place", int(width)).isin(wide["bin"].tolist()))
            parts.append(_bins(inside, max(0, int(width) - FINER), center))
        found = pd.concat(parts)

    levels = []
    for begins in divisions:
        sums = {c: np.add.reduceat(found[c].to_numpy(), begins) for c in ("n", "total")}
        lows, highs = found["low"].to_numpy()[begins], found["high"].to_numpy()[np.r_[begins[1:], len(found)] - 1]
        levels.append((lows, sums["n"], np.where(lows == highs, lows, center + sums["total"] / sums["n"])))
    # The cost once more from the values themselves, as differences of large sums are inexact.
    costs = []
    for lows, _, means in levels:
        own = F.size(F.filter(F.array(*map(F.lit, lows.tolist())), lambda low: low <= F.col("value")))
        costs.append(F.sum(F.col("n") * (F.col("value") - F.get(F.array(*map(F.lit, means.tolist())), own - 1)) ** 2))
    costs = ranked.agg(*costs).first()
    rows = []
    for k in range(1, max_k + 1):
        at = min(k, len(levels)) - 1
        rows.append((k, costs[at], levels[at][0].tolist(), [int(n) for n in levels[at][1]]))
    return spark.createDataFrame(rows, schema)

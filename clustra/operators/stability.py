"""Do groups come back when a model is fitted on other draws of the same points?

Each round draws every point a random number of times (Poisson with mean 1, which is a
bootstrap that needs no exchange between tasks), refits, and labels all points anew. The
adjusted Rand index then compares the labels with those of the model fitted on all points:
1 for the same groups, about 0 for groups that agree no more than chance would have it.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from clustra.session import spread_for_fit, write_table


@dataclass
class Method:
    """``fit(points, weight)`` gives a model, and ``label(points, model)`` adds ``cluster``."""

    fit: Callable[[DataFrame, str], Any]
    label: Callable[[DataFrame, Any], DataFrame]


def poisson_count(*identity: Column | str) -> Column:
    """A draw from the Poisson distribution with mean 1 that depends on the given values alone."""
    chance = F.pmod(F.xxhash64(*identity), F.lit(1 << 53)) / float(1 << 53)
    below, share = 0.0, math.exp(-1)
    count = F.lit(0)
    for n in range(1, 18):
        below += share
        share /= n
        count = count + F.when(chance >= below, 1).otherwise(0)
    return count


def adjusted_rand(pairs: dict[tuple, int]) -> float:
    """Adjusted Rand index of two labelings, given how many points have each pair of labels."""

    def together(position: int | None) -> int:
        sizes: dict = {}
        for labels, n in pairs.items():
            key = labels if position is None else labels[position]
            sizes[key] = sizes.get(key, 0) + n
        return sum(n * (n - 1) // 2 for n in sizes.values())

    points = sum(pairs.values())
    both, first, second, every = together(None), together(0), together(1), points * (points - 1) // 2
    if both == first == second:
        return 1.0
    by_chance = first * second / every
    return (both - by_chance) / ((first + second) / 2 - by_chance)


def _labeled(points: DataFrame, methods: dict[str, Method], models: dict[str, Any], suffix: str) -> DataFrame:
    for name, method in methods.items():
        label = f"{name}_{suffix}"
        points = method.label(points, models[name]).withColumnRenamed("cluster", label).select(*points.columns, label)
    return points


def refit_agreement(
    points: DataFrame, identity: list[str], methods: dict[str, Method], models: dict[str, Any], path: str, rounds: int = 10
) -> DataFrame:
    """(method, round, drawn, clusters, agreement) for every method in every round.

    ``models`` are the methods' fits on all ``points``, which the columns ``identity`` tell
    apart. ``drawn`` counts the points drawn at least once, ``clusters`` the refit's groups
    with a point. Every point's labels by the first fits and by each round's are written
    under ``path``.
    """
    features = [c for c in points.columns if c not in identity]
    points = spread_for_fit(_labeled(points, methods, models, "base")).persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    try:
        for number in range(1, rounds + 1):
            counted = points.withColumn("drawn", poisson_count(*identity, F.lit(number)))
            drawn = counted.filter("drawn > 0").select(*features, "drawn").persist(StorageLevel.MEMORY_AND_DISK)
            # The methods' many small jobs fill the cores better side by side.
            with ThreadPoolExecutor(len(methods)) as pool:
                fits = {
                    name: pool.submit(inheritable_thread_target(points.sparkSession)(method.fit), drawn, "drawn")
                    for name, method in methods.items()
                }
                refits = {name: fit.result() for name, fit in fits.items()}
            drawn.unpersist()
            labels = write_table(
                _labeled(counted, methods, refits, "refit").drop(*features), f"{path}/round={number}"
            )
            total = labels.filter("drawn > 0").count()
            for name in methods:
                pairs = labels.groupBy(f"{name}_base", f"{name}_refit").count().collect()
                agreement = adjusted_rand({(a, b): n for a, b, n in pairs})
                rows.append((name, number, total, len({b for _, b, _ in pairs}), agreement))
    finally:
        points.unpersist()
    return points.sparkSession.createDataFrame(rows, "method string, round int, drawn bigint, clusters int, agreement double")

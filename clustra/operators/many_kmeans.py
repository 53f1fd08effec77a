"""K-means for many numbers of clusters in shared passes over the points.

All fits start from one set of candidate centers, drawn as in parallel k-means++: in a few
passes, points are drawn with odds that grow with their squared distance to the candidates
so far. Each candidate counts for the points nearest to it, and a small k-means++ among
the candidates picks the first centers of every k. Then each pass over the points moves the
centers of all fits that have not settled yet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from clustra.session import spread_for_fit

DRAWS = 2  # passes that draw candidates, each about twice the largest k
SETTLED = 1e-4  # distance below which a center counts as unmoved


@dataclass
class KFit:
    """Centers of one fit, and the points and cost of each, by nearest center."""

    k: int
    centers: list[list[float]]
    sizes: list[int] = field(default_factory=list)
    costs: list[float] = field(default_factory=list)
    iterations: int = 0

    @property
    def cost(self) -> float:
        return float(sum(self.costs))


def _matrix(points: pa.RecordBatch) -> np.ndarray:
    return points["x"].flatten().to_numpy(zero_copy_only=False).reshape(len(points), -1)


def _nearest(points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest center of every point, ties to the lower one, and the squared distance to it."""
    best, distance = np.zeros(len(points), int), np.full(len(points), np.inf)
    for i, center in enumerate(centers):
        d2 = ((points - center) ** 2).sum(axis=1)
        nearer = d2 < distance
        best[nearer], distance[nearer] = i, d2[nearer]
    return best, distance


def _pass(points: DataFrame, fits: list[list[list[float]]]) -> list[list[tuple]]:
    """For each list of centers, the (number, cost, coordinate sums) of the points nearest to each, in one pass."""
    # As data and not as literals in the plan, which would be compiled anew for every step.
    centers = [np.array(fit, float) for fit in fits]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(own), 2 + own.shape[1])) for own in centers]
        for batch in batches:
            x = _matrix(batch)
            for own, total in zip(centers, totals):
                best, d2 = _nearest(x, own)
                for j, column in enumerate([None, d2, *x.T]):
                    total[:, j] += np.bincount(best, column, len(own))
        keys = [(i, c) for i, own in enumerate(centers) for c in range(len(own))]
        yield pa.RecordBatch.from_pylist([
            {"fit": i, "cluster": c, "n": int(totals[i][c, 0]), "cost": totals[i][c, 1], "sums": totals[i][c, 2:].tolist()}
            for i, c in keys
        ])

    parts = points.select("x").mapInArrow(sums, "fit long, cluster long, n long, cost double, sums array<double>")
    dim = centers[0].shape[1]
    whole = parts.groupBy("fit", "cluster").agg(F.sum("n"), F.sum("cost"), F.array(*[F.sum(F.col("sums")[i]) for i in range(dim)]))
    found = {(i, c): tuple(rest) for i, c, *rest in whole.collect()}
    return [[found[i, c] for c in range(len(own))] for i, own in enumerate(centers)]


def _draw(points: DataFrame, found: list[list[float]], odds: float, *key: int) -> list[list[float]]:
    """Different points, drawn with ``odds`` times their squared distance to the candidates found so far."""
    centers = np.array(found, float)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, d2 = _nearest(_matrix(batch), centers)
            yield batch.select(["x"]).filter(pa.array(batch["chance"].to_numpy() < odds * d2))

    # By hash: the draw does not depend on how the points are dealt over tasks.
    chance = F.pmod(F.xxhash64("x", *map(F.lit, key)), F.lit(1 << 40)) / float(1 << 40)
    return sorted(r["x"] for r in points.select("x", chance.alias("chance")).mapInArrow(draw, "x array<double>").distinct().collect())


def _candidates(points: DataFrame, k: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Candidate centers and the number of points nearest to each."""
    first = points.agg(F.min_by("x", F.xxhash64("x", F.lit(seed)))).first()[0]
    if first is None:
        return np.empty((0, 0)), np.empty(0)
    found = [first]
    for draw in range(DRAWS):
        total = sum(cost for _, cost, _ in _pass(points, [found])[0])
        if total:
            found += _draw(points, found, 2 * k / total, seed, draw)
    counts = np.array([n for n, _, _ in _pass(points, [found])[0]], float)
    return np.array(found, float)[counts > 0], counts[counts > 0]


def _first_centers(candidates: np.ndarray, weights: np.ndarray, k: int, seed: int) -> list[list[float]]:
    """``k`` centers for weighted candidates: k-means++ and a few steps of k-means."""
    rng = np.random.default_rng(seed)
    chosen = [int(rng.choice(len(candidates), p=weights / weights.sum()))]
    while len(chosen) < k:
        odds = weights * ((candidates[:, None] - candidates[chosen]) ** 2).sum(axis=2).min(axis=1)
        if not odds.sum():
            break  # fewer different points than clusters
        chosen.append(int(rng.choice(len(candidates), p=odds / odds.sum())))
    centers = candidates[chosen]
    for _ in range(30):
        own = ((candidates[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
        for i in np.unique(own):
            centers[i] = np.average(candidates[own == i], axis=0, weights=weights[own == i])
    return centers.tolist()


def fit_every_k(
    points: DataFrame, ks: Sequence[int], max_iter: int = 20, seed: int = 1, features: str = "features"
) -> list[KFit]:
    """One k-means fit for every number of clusters in ``ks``, in that order.

    Every step of all fits together reads the points once, from memory where they fit in. A
    fit has fewer centers than its k where there are fewer different points.
    """
    points = spread_for_fit(points.select(F.col(features).alias("x"))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        candidates, weights = _candidates(points, max(ks), seed)
        if not len(candidates):
            return [KFit(k, []) for k in ks]
        fits = [KFit(k, _first_centers(candidates, weights, k, seed)) for k in ks]
        moving = list(fits)
        for _ in range(max_iter):
            still = []
            for fit, own in zip(moving, _pass(points, [fit.centers for fit in moving])):
                old = fit.centers
                fit.centers = [[x / n for x in sums] if n else center for center, (n, _, sums) in zip(old, own)]
                fit.iterations += 1
                if max(map(math.dist, old, fit.centers)) > SETTLED:
                    still.append(fit)
            moving = still
            if not moving:
                break
        for fit, own in zip(fits, _pass(points, [fit.centers for fit in fits])):
            fit.sizes, fit.costs = [n for n, _, _ in own], [cost for _, cost, _ in own]
        return fits
    finally:
        points.unpersist()

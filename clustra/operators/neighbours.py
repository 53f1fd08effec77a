"""The exact nearest-neighbour graph of points in a few dimensions.

Space is cut into boxes that hold about as many different places each. A place first
looks for neighbours in its own box; the distance it reaches there tells which other boxes
can hold nearer ones, and only these are searched as well. Points at one place have the
same neighbours but for themselves, so a place is searched once, however many points
lie on it, and stands for its lowest-numbered points only.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clustra.operators.skew import hot_keys, split_join
from clustra.session import work_dir, write_table

# Sampled places for each box, and the most boxes; beyond that, boxes grow with the points.
SAMPLE_PER_BOX = 32
MOST_BOXES = 16_384
# Squared distances are compared after rounding to so many decimals.
DECIMALS = 9


class Boxes:
    """Boxes that fill all space, cut at the medians of a sample."""

    def __init__(self, sample: np.ndarray, count: int):
        self.count = 0
        self.root = self._cut(sample, count)

    def _cut(self, sample: np.ndarray, count: int):
        """A box's number, or (dimension, place of the cut, boxes below, boxes from there on)."""
        if count > 1 and len(sample) > 1:
            dim = int((sample.max(axis=0) - sample.min(axis=0)).argmax())
            at = float(np.median(sample[:, dim]))
            below = sample[:, dim] < at
            if below.any():
                return dim, at, self._cut(sample[below], count // 2), self._cut(sample[~below], count - count // 2)
        self.count += 1
        return self.count - 1

    def within(self, points: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row of ``points``, box) for the row's own box and all others at most ``reach`` (squared) away."""
        rows, boxes = [np.zeros(0, int)], [np.zeros(0, int)]
        waiting = [(self.root, np.arange(len(points)), np.zeros(points.shape), np.ones(len(points), bool))]
        while waiting:
            node, active, gaps, own = waiting.pop()
            if isinstance(node, int):
                rows.append(active)
                boxes.append(np.full(len(active), node))
                continue
            dim, at, *sides = node
            x = points[active, dim]
            for side, inside in zip(sides, (x < at, x >= at)):
                gap = gaps.copy()
                gap[~inside, dim] = np.abs(x - at)[~inside]
                mine = own & inside
                near = mine | ((gap**2).sum(axis=1) <= reach[active])
                if near.any():
                    waiting.append((side, active[near], gap[near], mine[near]))
        return np.concatenate(rows), np.concatenate(boxes)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Of all rows of ``a`` to all rows of ``b``, rounded."""
    total = np.zeros((len(a), len(b)))
    with np.errstate(over="ignore"):
        for x, y in zip(a.T, b.T):
            total += (x[:, None] - y[None, :]) ** 2
    # Larger numbers have no further decimals to round.
    small = total < 2**53 / 10**DECIMALS
    return np.where(small, np.round(np.where(small, total, 0), DECIMALS), total)


def nearest(places: np.ndarray, reach: np.ndarray, others: np.ndarray, numbers: np.ndarray, most: int):
    """(row of ``places``, squared distance, number) of the ``most`` nearest points within ``reach``, ties to lower numbers."""
    found = []
    step = max(1, 4_000_000 // max(1, len(others)))
    for begin in range(0, len(places), step):
        apart = squared_distances(places[begin : begin + step], others)
        limit = reach[begin : begin + step]
        if len(others) > most:
            limit = np.minimum(limit, np.partition(apart, most - 1, axis=1)[:, most - 1])
        row, column = np.nonzero(apart <= limit[:, None])
        distance, number = apart[row, column], numbers[column]
        order = np.lexsort((number, distance, row))
        row, distance, number = row[order], distance[order], number[order]
        keep = np.arange(len(row)) - np.searchsorted(row, row) < most
        found.append((row[keep] + begin, distance[keep], number[keep]))
    return tuple(np.concatenate(part) for part in zip(*found))


def _rows(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(float)


def neighbour_lists(places: DataFrame, most: int, box_places: int) -> DataFrame:
    """(place, near): the ``most`` points nearest to each place, as (apart, number), nearest first.

    ``places`` has ``place``, ``x`` (its coordinates) and ``numbers`` (the points there).
    """
    spark, base = places.sparkSession, work_dir(places.sparkSession, "neighbours")
    total = places.count()
    count = min(MOST_BOXES, math.ceil(total / box_places))
    share = min(1.0, count * SAMPLE_PER_BOX / max(1, total))
    picked = places.filter(F.pmod(F.xxhash64("place"), F.lit(1 << 30)) < share * (1 << 30)) if count > 1 else places.limit(0)
    sample = picked.select("x").limit(2 * count * SAMPLE_PER_BOX).toPandas()["x"]
    boxes = Boxes(_rows(sample) if len(sample) else np.zeros((0, 1)), count)

    @F.pandas_udf("int")
    def own_box(x: pd.Series) -> pd.Series:
        row, box = boxes.within(_rows(x), np.full(len(x), -1.0))
        return pd.Series(box[np.argsort(row)])

    @F.pandas_udf("array<int>")
    def other_boxes(x: pd.Series, own: pd.Series, reach: pd.Series) -> pd.Series:
        slack = reach.to_numpy() * (1 + 1e-9) + 1e-8  # for the rounding of distances
        row, box = boxes.within(_rows(x), slack)
        away = box != own.to_numpy()[row]
        row, box = row[away], box[away]
        order = np.argsort(row, kind="stable")
        return pd.Series(np.split(box[order], np.searchsorted(row[order], np.arange(1, len(x)))), dtype=object)

    def search(asking: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or there.empty:
            return pd.DataFrame({"place": [], "near": []}, dtype=object)
        many = there["numbers"].map(len).to_numpy()
        others, numbers = np.repeat(_rows(there["x"]), many, axis=0), np.concatenate(there["numbers"].to_numpy())
        row, apart, number = nearest(_rows(asking["x"]), asking["reach"].to_numpy(), others, numbers, most)
        hits = [{"apart": a, "number": n} for a, n in zip(apart.tolist(), number.tolist())]
        cuts = np.searchsorted(row, np.arange(len(asking) + 1)).tolist()
        return pd.DataFrame({"place": asking["place"], "near": [hits[a:b] for a, b in zip(cuts, cuts[1:])]})

    schema = "place string, near array<struct<apart: double, number: long>>"
    boxed = write_table(places.withColumn("box", own_box("x")), f"{base}/boxed")
    first = boxed.groupBy("box").applyInPandas(lambda there: search(there.assign(reach=np.inf), there), schema)
    first = write_table(first, f"{base}/own")
    if boxes.count == 1:
        return first
    reach = F.when(F.size("near") < most, F.lit(float("inf"))).otherwise(F.element_at("near", -1)["apart"])
    visits = boxed.join(first, "place").select("place", "x", reach.alias("reach"), "box")
    visits = visits.select("place", "x", "reach", F.explode(other_boxes("x", "box", "reach")).alias("box"))
    visits = write_table(visits, f"{base}/visits")
    second = visits.groupBy("box").cogroup(boxed.groupBy("box")).applyInPandas(search, schema)
    # A place gets at most ``most`` points from each box within its reach.
    merged = first.unionByName(second).groupBy("place").agg(F.flatten(F.collect_list("near")).alias("near"))
    return write_table(merged.select("place", F.slice(F.sort_array("near"), 1, most).alias("near")), f"{base}/lists")


def neighbour_graph(
    points: DataFrame, k: int = 10, number: str = "number", features: str = "features", box_places: int = 4_096
) -> DataFrame:
    """(src, dst, weight, mutual): each pair of points of which one is among the other's ``k`` nearest.

    ``points`` has a distinct ``number`` and equally long, finite ``features`` in every row.
    Distances are compared as squares rounded to 9 decimals; ties go to the lower number.
    Points with equal features are neighbours at distance 0. ``src`` is the lower
    number, ``weight`` is 1 / (1 + distance), and ``mutual`` tells whether each is among the
    other's nearest. With ``k`` points or fewer all pairs are there. No points, no rows.
    """
    x = F.transform(features, lambda v: v + F.lit(0.0))  # -0.0 is where 0.0 is
    placed = points.select(F.col(number).alias("number"), x.alias("x")).withColumn("place", F.col("x").cast("string"))
    placed = write_table(placed, work_dir(points.sparkSession, "placed_points"))
    # Nobody needs more of the points at one place: k, and one that may be the asking point itself.
    lowest = placed.withColumn("_at", F.row_number().over(Window.partitionBy("place").orderBy("number"))).filter(
        F.col("_at") <= k + 1
    )
    places = lowest.groupBy("place", "x").agg(F.collect_list("number").alias("numbers"))
    lists = neighbour_lists(write_table(places, work_dir(points.sparkSession, "places")), k + 1, box_places)
    own = split_join(placed.select("place", "number"), lists, "place", hot_keys(placed, "place"))
    near = F.slice(F.filter("near", lambda hit: hit["number"] != F.col("number")), 1, k)
    links = own.select("number", F.explode(near).alias("hit")).select(
        F.least("number", "hit.number").alias("src"), F.greatest("number", "hit.number").alias("dst"), "hit.apart"
    )
    return links.groupBy("src", "dst").agg(F.min("apart").alias("apart"), F.count("*").alias("n")).select(
        "src", "dst", (1 / (1 + F.sqrt("apart"))).alias("weight"), (F.col("n") == 2).alias("mutual")
    )

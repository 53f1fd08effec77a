"""The nearest-neighbour graph equals a comparison of all pairs."""

from __future__ import annotations

import math
import random

import pytest

from clustra.operators.neighbours import neighbour_graph


def all_pairs(points: dict[int, tuple], k: int) -> dict:
    links = {}
    for a, x in points.items():
        apart = sorted((round(sum((p - q) ** 2 for p, q in zip(x, y)), 9), b) for b, y in points.items() if b != a)
        for d, b in apart[:k]:
            links.setdefault((min(a, b), max(a, b)), []).append(d)
    return {pair: (1 / (1 + math.sqrt(d[0])), len(d) == 2) for pair, d in links.items()}


@pytest.mark.parametrize("count", [0, 1, 2, 4, 400])
def test_graph_equals_all_pairs(spark, count):
    rng = random.Random(count)
    # A grid has many ties, a third of the points share one place, a few lie far away.
    points = {
        n: (1.0, -0.0) if n % 3 == 0 else (rng.gauss(0, 1e3), 5.0) if n % 50 == 1 else (float(rng.randrange(12)), rng.randrange(8) / 4)
        for n in range(count)
    }
    rows = spark.createDataFrame([(n, list(x), "x") for n, x in points.items()], "number long, features array<double>, place string")
    found = neighbour_graph(rows, k=3, box_places=16).collect()
    expected = all_pairs(points, 3)
    assert len(found) == len(expected)
    for row in found:
        weight, mutual = expected[row.src, row.dst]
        assert row.weight == pytest.approx(weight, rel=1e-12) and row.mutual == mutual

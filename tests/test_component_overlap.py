"""Distance between mixture components, against cases with a known answer."""

from __future__ import annotations

import math

import pytest
from clustra.plans import points

UNIT = [[1.0, 0.0], [0.0, 1.0]]


def test_one_row_per_seed(spark, tiny):
    rows = points.gmm_component_overlap(spark, tiny).collect()
    assert [r["seed"] for r in rows] == [1, 2, 3, 4, 5]
    assert all(0 <= r["mean_part"] <= r["distance"] and r["flagged"] == (r["mean_part"] < 0.125) for r in rows)

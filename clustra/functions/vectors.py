"""Column expressions over dense vectors held as ``array<double>``.

Fitted models are small (a handful of centers or components), so their parameters
are inlined as literals: scoring a point is then a plain projection that runs inside
generated code, with no join, broadcast or Python in the hot path.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Machine epsilon for doubles; MLlib adds it to every weighted component density
# before normalizing mixture memberships, and floors degrees with it.
DOUBLE_EPSILON = float(np.finfo(float).eps)


def squared_distance(features: Column, center: Sequence[float]) -> Column:
    """Squared Euclidean distance between an array column and a fixed point."""
    terms = [(F.try_element_at(features, F.lit(i + 1)) - F.lit(float(c))) ** 2 for i, c in enumerate(center)]
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total


def nearest_center(features: Column, centers: Sequence[Sequence[float]]) -> tuple[Column, Column]:
    """(index, squared distance) of the nearest center; ties go to the lower index."""
    dists = F.array(*[squared_distance(features, c) for c in centers])
    best = F.array_min(dists)
    return (F.array_position(dists, best) - 1).cast("int"), best


def all_squared_distances(features: Column, centers: Sequence[Sequence[float]]) -> Column:
    """Array of squared distances from a point to every center, in center order."""
    return F.array(*[squared_distance(features, c) for c in centers])


def has_length_finite(features: Column, dim: int) -> Column:
    """True when an array column holds exactly ``dim`` non-null finite numbers."""
    ok = F.forall(
        features,
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))),
    )
    return F.coalesce(features.isNotNull() & (F.size(features) == dim) & ok, F.lit(False))


class GaussianComponent:
    """Log-density of one multivariate normal, with a pseudo-inverse for singular covariances.

    The covariance is factored as ``U diag(d) U'``; eigenvalues below a relative
    tolerance count as zero, both in the inverse and in the (pseudo-)determinant.
    """

    def __init__(self, mean: Sequence[float], cov: Sequence[Sequence[float]]):
        self.mean = np.asarray(mean, dtype=float)
        cov = np.asarray(cov, dtype=float)
        d, u = np.linalg.eigh(cov)
        tol = DOUBLE_EPSILON * float(np.max(d)) * len(d)
        keep = d > tol
        inv_sqrt = np.where(keep, 1.0 / np.sqrt(np.where(keep, d, 1.0)), 0.0)
        self.root_inv = (np.diag(inv_sqrt) @ u.T)
        log_pdet = float(np.sum(np.log(d[keep])))
        self.log_norm = -0.5 * (len(self.mean) * math.log(2 * math.pi) + log_pdet)

    def log_density_numpy(self, x: np.ndarray) -> np.ndarray:
        z = (np.atleast_2d(x) - self.mean) @ self.root_inv.T
        return self.log_norm - 0.5 * np.sum(z * z, axis=1)

    def log_density(self, features: Column) -> Column:
        centered = [F.try_element_at(features, F.lit(i + 1)) - F.lit(float(m)) for i, m in enumerate(self.mean)]
        quad = None
        for row in self.root_inv:
            z = None
            for coef, c in zip(row, centered):
                if coef == 0.0:
                    continue
                term = c * F.lit(float(coef))
                z = term if z is None else z + term
            if z is None:
                continue
            quad = z * z if quad is None else quad + z * z
        quad = F.lit(0.0) if quad is None else quad
        return F.lit(self.log_norm) - F.lit(0.5) * quad


def mixture_log_weighted(
    features: Column, weights: Sequence[float], components: Sequence[GaussianComponent]
) -> list[Column]:
    """``log(weight_j) + log density_j(x)``, one column per component."""
    return [F.lit(math.log(w)) + comp.log_density(features) for w, comp in zip(weights, components)]


def mixture_memberships(log_weighted: Sequence[Column]) -> Column:
    """Membership probabilities: weight times density plus machine epsilon, normalized.

    When every density underflows, all terms equal epsilon and memberships are flat.
    """
    raw = [F.exp(lw) + F.lit(DOUBLE_EPSILON) for lw in log_weighted]
    total = sum(raw[1:], raw[0])
    return F.array(*[x / total for x in raw])


def argmax(values: Column) -> Column:
    """0-based index of the largest entry; ties go to the lower index."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def log_sum_exp(values: Sequence[Column]) -> Column:
    """``log(sum(exp(v)))`` over the columns, computed stably."""
    top = F.array_max(F.array(*values))
    shares = [F.exp(v - top) for v in values]
    return top + F.log(sum(shares[1:], shares[0]))

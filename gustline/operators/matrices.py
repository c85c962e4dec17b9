"""Dense linear algebra run by each task on one bounded tile of hourly time series.

Tiles are in long format, with the columns `member`, `hour` and `value`.
"""

import io
import sys
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EPSILON = 1e-12


class Moments(NamedTuple):
    """Sufficient statistics for each (left, right) member pair over their overlapping hours.

    The six statistics are the count, both sums, both sums of squares and the sum of products. The
    left and right member sets are either identical or disjoint.
    """

    left_ids: np.ndarray
    right_ids: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, left: pd.DataFrame, right: pd.DataFrame) -> Self:
        left_ids = np.unique(left["member"])
        right_ids = np.unique(right["member"])
        hours = np.intersect1d(left["hour"], right["hour"])
        (x, has_x), (y, has_y) = _to_dense_matrices(
            left, left_ids, hours
        ), _to_dense_matrices(right, right_ids, hours)
        factors = [
            (has_x, has_y),
            (x, has_y),
            (has_x, y),
            (x * x, has_y),
            (has_x, y * y),
            (x, y),
        ]
        return cls(left_ids, right_ids, np.stack([lhs @ rhs.T for lhs, rhs in factors]))

    @classmethod
    def unpack(cls, payload: bytes) -> Self:
        return cls(**np.load(io.BytesIO(payload)))

    def pack(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **self._asdict())
        return buffer.getvalue()

    def plus(self, other: Self) -> Self:
        """Merge the moments of two time ranges, which may have different members."""
        left_ids = np.union1d(self.left_ids, other.left_ids)
        right_ids = np.union1d(self.right_ids, other.right_ids)
        sums = np.zeros((len(self.sums), len(left_ids), len(right_ids)))
        for moments in (self, other):
            row_indices = left_ids.searchsorted(moments.left_ids)[:, None]
            sums[
                :, row_indices, right_ids.searchsorted(moments.right_ids)
            ] += moments.sums
        return self._make((left_ids, right_ids, sums))


def link_correlated(
    moments: Moments, min_shared_hours: int, threshold: float
) -> pd.DataFrame:
    """Build the correlation graph between the left and right members.

    Returns each member's degree (`links`) and the smallest id in its connected component (`root`).
    """
    left_ids, right_ids, (count, sum_x, sum_y, sum_xx, sum_yy, sum_xy) = moments
    scaled_var_x = count * sum_xx - sum_x**2
    scaled_var_y = count * sum_yy - sum_y**2
    has_variance = (scaled_var_x > _EPSILON * count * sum_xx) & (
        scaled_var_y > _EPSILON * count * sum_yy
    )
    is_correlated = count * sum_xy - sum_x * sum_y >= threshold * np.sqrt(
        np.abs(scaled_var_x * scaled_var_y)
    )

    members = np.union1d(left_ids, right_ids)
    adjacency = np.zeros((len(members), len(members)), dtype=bool)
    pair_indices = np.ix_(
        members.searchsorted(left_ids), members.searchsorted(right_ids)
    )
    adjacency[pair_indices] = (count >= min_shared_hours) & has_variance & is_correlated
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)
    roots = members[_component_roots(adjacency)]
    return pd.DataFrame(
        {"member": members, "links": adjacency.sum(axis=1), "root": roots}
    )


def fit_fixed_effects(tile: pd.DataFrame) -> pd.DataFrame:
    """Fit value = level(member) + effect(hour) by least squares and return each member's `level`."""
    members = np.unique(tile["member"])
    hours = np.unique(tile["hour"])
    values, observed_mask = _to_dense_matrices(tile, members, hours)
    counts = observed_mask.sum(axis=1)
    weights = observed_mask / observed_mask.sum(axis=0)
    means = values.sum(axis=1) / counts

    # Eliminating the hour effects reduces the normal equations to a graph Laplacian system.
    laplacian = np.diag(counts) - weights @ observed_mask.T
    residual = values.sum(axis=1) - weights @ values.sum(axis=0) - laplacian @ means
    # Excluding the null space preserves the weighted mean of each connected component.
    scale = counts**-0.5
    eigenvalues, eigenvectors = np.linalg.eigh(laplacian * np.outer(scale, scale))
    is_nonzero = eigenvalues > _EPSILON
    coefficients = (
        eigenvectors[:, is_nonzero].T @ (residual * scale) / eigenvalues[is_nonzero]
    )
    levels = means + eigenvectors[:, is_nonzero] @ coefficients * scale
    return pd.DataFrame({"member": members, "level": levels})


def _to_dense_matrices(
    tile: pd.DataFrame, members: np.ndarray, hours: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pivot a tile into member-by-hour value and mask matrices, both 0 where data is missing."""
    tile = tile[tile["hour"].isin(hours)]
    indices = members.searchsorted(tile["member"]), hours.searchsorted(tile["hour"])
    values, observed_mask = np.zeros((2, len(members), len(hours)))
    values[indices], observed_mask[indices] = tile["value"], 1.0
    return values, observed_mask


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots

"""Mergeable pairwise second moments of two sets of series with missing values, computed per task."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd

# A centred sum of squares below this fraction of the raw sum indicates catastrophic cancellation.
_ILL_CONDITIONED_THRESHOLD = 1e-4


@dataclass(frozen=True)
class PairMoments:
    """Statistics for each ``(row, column)`` pair of series over pairwise-complete observations.

    ``layers`` stacks six matrices: the count, the two means, the two sums of squared deviations
    (M2), and the sum of products of deviations (co-moment). M2 is exactly zero for a series that
    is constant over a pair's observations.
    """

    rows: list[str]
    columns: list[str]
    layers: np.ndarray

    @classmethod
    def empty(cls) -> Self:
        """Return an instance with no series."""
        return cls([], [], np.zeros((6, 0, 0)))

    @classmethod
    def of(cls, left: pd.DataFrame, right: pd.DataFrame) -> Self:
        """Compute the moments between the columns of two DataFrames, aligned on their index."""
        left, right = left.align(right, join="inner", axis=0)
        has_x = left.notna().to_numpy(float)
        has_y = right.notna().to_numpy(float)
        x = left.to_numpy(float, na_value=0.0)
        y = right.to_numpy(float, na_value=0.0)
        count = has_x.T @ has_y
        mean_x = x.T @ has_y / np.maximum(count, 1)
        mean_y = has_x.T @ y / np.maximum(count, 1)
        sum_sq_x = (x * x).T @ has_y
        sum_sq_y = has_x.T @ (y * y)
        m2_x = sum_sq_x - count * mean_x**2
        m2_y = sum_sq_y - count * mean_y**2
        comoment = x.T @ y - count * mean_x * mean_y
        layers = np.stack([count, mean_x, mean_y, m2_x, m2_y, comoment])

        ill_conditioned = m2_x < _ILL_CONDITIONED_THRESHOLD * sum_sq_x
        ill_conditioned |= m2_y < _ILL_CONDITIONED_THRESHOLD * sum_sq_y
        ill_conditioned &= count > 1
        for row in np.flatnonzero(ill_conditioned.any(axis=1)):
            col_mask = ill_conditioned[row]
            valid_mask = has_x[:, [row]] * has_y[:, col_mask]
            layers[1:, row, col_mask] = _compute_stable_moments(
                x[:, [row]], y[:, col_mask], valid_mask
            )
        return cls(list(left.columns), list(right.columns), layers)

    @classmethod
    def from_bytes(cls, rows: list[str], columns: list[str], data: bytes) -> Self:
        """Deserialise moments written by ``to_bytes``."""
        return cls(
            rows, columns, np.frombuffer(data).reshape(6, len(rows), len(columns))
        )

    def to_bytes(self) -> bytes:
        """Serialise the matrices to bytes."""
        return self.layers.tobytes()

    @property
    def counts(self) -> np.ndarray:
        """The number of shared observations for each pair."""
        return self.layers[0]

    def transposed(self) -> Self:
        """Return the moments with rows and columns swapped."""
        layers = self.layers[[0, 2, 1, 4, 3, 5]].transpose(0, 2, 1)
        return type(self)(self.columns, self.rows, layers)

    def merged(self, other: Self) -> Self:
        """Return the combined moments with sorted labels (Chan-Golub-LeVeque parallel update)."""
        rows = sorted({*self.rows, *other.rows})
        columns = sorted({*self.columns, *other.columns})
        left = self._placed(rows, columns)
        right = other._placed(rows, columns)
        combined = left + right
        weight = right[0] / np.maximum(combined[0], 1)
        delta_x, delta_y = right[1:3] - left[1:3]
        combined[1:3] = left[1:3] + weight * np.stack([delta_x, delta_y])
        combined[3:] += (
            left[0] * weight * np.stack([delta_x**2, delta_y**2, delta_x * delta_y])
        )
        return type(self)(rows, columns, combined)

    def correlations(self, min_count: int) -> np.ndarray:
        """Return Pearson correlations; NaN for too few points, constant series or self-pairs."""
        count, _, _, m2_x, m2_y, comoment = self.layers
        is_distinct = np.array(self.rows, dtype=object)[:, None] != np.array(
            self.columns, dtype=object
        )
        is_defined = is_distinct & (count >= min_count) & (m2_x > 0) & (m2_y > 0)
        denominator = np.sqrt(np.where(is_defined, m2_x * m2_y, np.nan))
        return np.clip(comoment / denominator, -1.0, 1.0)

    def _placed(self, rows: list[str], columns: list[str]) -> np.ndarray:
        """Reindex the layers to a superset of labels, filling missing pairs with zeros."""
        reindexed = np.zeros((6, len(rows), len(columns)))
        row_indices = pd.Index(rows, dtype=object).get_indexer(self.rows)
        column_indices = pd.Index(columns, dtype=object).get_indexer(self.columns)
        reindexed[:, row_indices[:, None], column_indices] = self.layers
        return reindexed


def _compute_stable_moments(
    x: np.ndarray, y: np.ndarray, valid_mask: np.ndarray
) -> np.ndarray:
    """Compute means, M2 and co-moments of column pairs over the observations in ``valid_mask``.

    Values are shifted by each pair's first shared observation to avoid catastrophic cancellation.
    """
    values = np.stack(np.broadcast_arrays(x, y))
    shift = np.take_along_axis(values, valid_mask.argmax(axis=0)[None, None], axis=1)
    mean = ((values - shift) * valid_mask).sum(axis=1, keepdims=True) / valid_mask.sum(
        axis=0
    )
    dx, dy = (values - shift - mean) * valid_mask
    return np.vstack(
        [(shift + mean)[:, 0], np.stack([dx * dx, dy * dy, dx * dy]).sum(axis=1)]
    )

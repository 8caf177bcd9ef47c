"""Sparse logistic regression with a penalty on score differences between paired inputs."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from jobtide.llm.batches import lengths_to_offsets, concat_ranges

L2_PENALTY = 0.05
MAX_SWEEPS = 100
TOLERANCE = 1e-3


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix with `height` rows. Each of its `columns` holds the row indices and values of its nonzeros."""

    height: int
    columns: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, matrix: "SparseMatrix | np.ndarray") -> "SparseMatrix":
        if isinstance(matrix, cls):
            return matrix
        return cls(
            len(matrix),
            [(np.flatnonzero(column), column[column != 0]) for column in matrix.T],
        )

    @classmethod
    def from_cells(
        cls,
        height: int,
        column_sizes: np.ndarray,
        chunks: Iterable[tuple[np.ndarray, ...]],
    ) -> "SparseMatrix":
        """Build a matrix with the given `column_sizes`, reading one (rows, columns, int8 values) chunk at a time."""
        offsets = lengths_to_offsets(column_sizes)
        all_rows = np.empty(offsets[-1], np.int32)
        all_values = np.empty(offsets[-1], np.int8)
        write_offsets = offsets[:-1].copy()
        for rows, columns, values in chunks:
            order = np.argsort(columns, kind="stable")
            column_counts = np.bincount(columns, minlength=len(column_sizes))
            positions = concat_ranges(write_offsets, column_counts)
            all_rows[positions], all_values[positions] = rows[order], values[order]
            write_offsets += column_counts
        return cls(
            height,
            [
                (all_rows[span], all_values[span])
                for span in map(slice, offsets, offsets[1:])
            ],
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_paired_logistic(
    counts: SparseMatrix | np.ndarray,
    labels: np.ndarray,
    differences: SparseMatrix | np.ndarray,
    pair_penalty: float,
    l1_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit weights w >= 0 and a bias that minimise log loss + pair_penalty * |differences @ w|^2 + l1_penalty * sum(w).

    Uses coordinate descent with Newton steps clipped to [-1, 1] (Genkin, Lewis and Madigan, 2007). A small L2
    penalty spreads weight across identical features. The bias is weakly regularised towards -1, so it is well
    defined even with no examples.
    """
    counts = SparseMatrix.of(counts)
    differences = SparseMatrix.of(differences)
    weights = np.zeros(len(counts.columns))
    bias = -1.0
    logits = np.full(counts.height, bias)
    logit_diffs = np.zeros(differences.height)
    for _ in range(MAX_SWEEPS):
        previous_params = np.append(weights, bias)
        for feature, columns in enumerate(zip(counts.columns, differences.columns)):
            (rows, values), (pair_rows, deltas) = map(_upcast_column, columns)
            probs = sigmoid(logits[rows])
            gradient = (
                values @ (probs - labels[rows])
                + 2 * pair_penalty * deltas @ logit_diffs[pair_rows]
            )
            curvature = (
                values**2 @ (probs * (1 - probs)) + 2 * pair_penalty * deltas @ deltas
            )
            step = _newton_step(
                gradient + l1_penalty + L2_PENALTY * weights[feature],
                curvature + L2_PENALTY,
            )
            step = max(step, -weights[feature])
            weights[feature] += step
            logits[rows] += step * values
            logit_diffs[pair_rows] += step * deltas
        probs = sigmoid(logits)
        step = _newton_step(
            (probs - labels).sum() + L2_PENALTY * (bias + 1),
            probs @ (1 - probs) + L2_PENALTY,
        )
        bias, logits = bias + step, logits + step
        if np.abs(np.append(weights, bias) - previous_params).max() < TOLERANCE:
            break
    return weights, float(bias)


def _upcast_column(
    column: tuple[np.ndarray, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    rows, values = column
    return rows.astype(np.intp), values.astype(float)


def _newton_step(gradient: float, curvature: float) -> float:
    return min(1.0, max(-1.0, -gradient / curvature))

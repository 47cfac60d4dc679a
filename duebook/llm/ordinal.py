"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features.

    P(grade > grades[k] | x) = sigmoid(weights . x - thresholds[k])

The thresholds are in ascending order and share one weight vector. An elastic-net penalty keeps most
weights at zero, so the solver runs coordinate descent over a working set of features only.
"""

from typing import NamedTuple

import numpy as np

from duebook.llm.arrays import find_runs, argsort_rows

# Limits on the features added to the working set per pass and on the size of each parameter update.
_MAX_NEW_FEATURES = 128
_MAX_STEP_SIZE = 1.0

_MAX_PASSES = 200
_SWEEPS_PER_PASS = 4
_TOLERANCE = 1e-3


class SparseRows(NamedTuple):
    """A sparse matrix in row-major order."""

    features: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    def rows_of(self, entries: np.ndarray) -> np.ndarray:
        """Map indices of stored entries to their row indices."""
        return np.cumsum(self.sizes).searchsorted(entries, "right")


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class OrdinalModel(NamedTuple):
    """A fitted model: the training grades, the thresholds between them and the nonzero feature weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def exceedance(self, rows: SparseRows) -> np.ndarray:
        """Return the probability that each row's grade exceeds each threshold."""
        has_weight = np.zeros(int(self.features.max(initial=0)) + 2, bool)
        has_weight[self.features] = True
        entries = np.flatnonzero(has_weight.take(rows.features, mode="clip"))
        terms = (
            rows.values[entries]
            * self.weights[self.features.searchsorted(rows.features[entries])]
        )
        scores = np.bincount(rows.rows_of(entries), terms, len(rows.sizes))
        return _sigmoid(scores[:, None] - self.thresholds)


def fit_ordinal(
    rows: SparseRows, labels: np.ndarray, l1: float, l2: float
) -> OrdinalModel:
    """Maximise the penalised likelihood with coordinate-wise Newton steps.

    With fewer than two grades, return a constant model that predicts the only grade, or 0 if there is none.
    """
    grades, levels, counts = np.unique(labels, return_inverse=True, return_counts=True)
    if len(grades) < 2:
        return OrdinalModel(
            np.append(grades, 0)[:1], np.zeros(0), np.zeros(0, np.int64), np.zeros(0)
        )
    cum_counts = np.cumsum(counts)[:-1]
    solver = _OrdinalSolver(
        rows, levels, np.log(cum_counts / (len(labels) - cum_counts)), l1, l2
    )
    for _ in range(_MAX_PASSES):
        columns = solver.working_set()
        prev_loss = solver.loss()
        for _ in range(_SWEEPS_PER_PASS):
            solver.sweep(columns)
        if abs(prev_loss - solver.loss()) <= _TOLERANCE * prev_loss:
            break
    features = np.flatnonzero(solver.weights)
    return OrdinalModel(grades, solver.cuts[1:-1], features, solver.weights[features])


class _OrdinalSolver:
    """Coordinate descent solver. Level ``k`` is the interval between ``cuts[k]`` and ``cuts[k + 1]``."""

    def __init__(
        self,
        rows: SparseRows,
        levels: np.ndarray,
        thresholds: np.ndarray,
        l1: float,
        l2: float,
    ):
        self._rows = rows
        self._levels = levels
        self._l1 = l1
        self._l2 = l2
        self._spread = np.sqrt(self._per_feature(np.square(rows.values)) + 1)
        self._scores = np.zeros(len(levels))
        self.cuts = np.concatenate([[-np.inf], thresholds, [np.inf]])
        self.weights = np.zeros(len(self._spread))

    def loss(self) -> float:
        lower, upper = self._cumulative(slice(None))
        penalty = (
            self._l1 * np.abs(self.weights).sum()
            + self._l2 * (self.weights @ self.weights) / 2
        )
        return penalty - np.log(np.maximum(upper - lower, 1e-12)).sum()

    def working_set(self) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Return (feature, rows, values) for active features and the top KKT violators, largest violation first."""
        lower, upper = self._cumulative(slice(None))
        gradients = (
            np.repeat((1 - lower - upper).astype(np.float32), self._rows.sizes)
            * self._rows.values
        )
        violation = (np.abs(self._per_feature(gradients)) - self._l1) / self._spread
        candidates = np.flatnonzero((violation > 0) & (self.weights == 0))
        is_selected = self.weights != 0
        is_selected[
            candidates[
                np.argsort(-violation[candidates], kind="stable")[:_MAX_NEW_FEATURES]
            ]
        ] = True
        entries = np.flatnonzero(is_selected[self._rows.features])
        entries = entries[argsort_rows(self._rows.features[entries])]
        starts, _ = find_runs(self._rows.features[entries])
        columns = [
            (
                self._rows.features[indices[0]],
                self._rows.rows_of(indices),
                self._rows.values[indices].astype(float),
            )
            for indices in np.split(entries, starts)[1:]
        ]
        return sorted(columns, key=lambda column: -violation[column[0]])

    def sweep(self, columns: list[tuple[int, np.ndarray, np.ndarray]]) -> None:
        for feature, rows, values in columns:
            lower, upper = self._cumulative(rows)
            weight = self.weights[feature]
            gradient = values @ (1 - lower - upper) + self._l2 * weight
            hessian = (
                np.square(values) @ (lower * (1 - lower) + upper * (1 - upper))
                + self._l2
            )
            newton_weight = weight - gradient / hessian
            target = np.sign(newton_weight) * max(
                abs(newton_weight) - self._l1 / hessian, 0
            )
            step = min(max(target - weight, -_MAX_STEP_SIZE), _MAX_STEP_SIZE)
            self.weights[feature] += step
            self._scores[rows] += step * values
        for cut_index in range(1, len(self.cuts) - 1):
            self._move_cut(cut_index)

    def _per_feature(self, entry_values: np.ndarray) -> np.ndarray:
        totals = np.zeros(
            int(self._rows.features.max(initial=0)) + 1, entry_values.dtype
        )
        np.add.at(totals, self._rows.features, entry_values)
        return totals

    def _cumulative(self, rows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return P(level < k) and P(level <= k), where k is each row's observed level."""
        levels = self._levels[rows]
        scores = self._scores[rows]
        return _sigmoid(self.cuts[levels] - scores), _sigmoid(
            self.cuts[levels + 1] - scores
        )

    def _move_cut(self, cut_index: int) -> None:
        rows = np.flatnonzero(
            (self._levels == cut_index - 1) | (self._levels == cut_index)
        )
        lower, upper = self._cumulative(rows)
        sign = np.where(self._levels[rows] == cut_index, -1, 1)
        cdf_at_cut = np.where(sign > 0, upper, lower)
        gradients = (
            sign * cdf_at_cut * (1 - cdf_at_cut) / np.maximum(upper - lower, 1e-12)
        )
        step = gradients.sum() / max(
            (gradients * (gradients - 1 + 2 * cdf_at_cut)).sum(), 1e-12
        )
        # Clip the step to half the gap to each adjacent threshold so the thresholds stay ordered.
        max_decrease, max_increase = np.minimum(
            np.diff(self.cuts[cut_index - 1 : cut_index + 2]) / 2, _MAX_STEP_SIZE
        )
        self.cuts[cut_index] += np.clip(step, -max_decrease, max_increase)

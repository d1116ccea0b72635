"""Logistic regression on sparse rows, for training sets that fit in one process."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

PART_VALUES = 1 << 18


def sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class SparseRows:
    """Rows of (feature, value) pairs: row i owns positions bounds[i] to bounds[i + 1]."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[np.ndarray, np.ndarray]]) -> SparseRows:
        lengths = [len(f) for f, _ in rows]
        join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        return cls(join([f for f, _ in rows], np.int64), join([v for _, v in rows], np.float64), np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def _parts(self) -> Iterator[tuple[slice, slice]]:
        """Rows, and their positions, in parts of about PART_VALUES values, so that intermediate results stay small."""
        row = 0
        while row < len(self):
            stop = max(row + 1, int(np.searchsorted(self.bounds, self.bounds[row] + PART_VALUES, "right")) - 1)
            yield slice(row, stop), slice(self.bounds[row], self.bounds[stop])
            row = stop

    def dot(self, weights: np.ndarray) -> np.ndarray:
        result = np.zeros(len(self))
        for rows, part in self._parts():
            total = np.concatenate(([0.0], np.cumsum(weights[self.features[part]] * self.values[part])))
            result[rows] = np.diff(total[self.bounds[rows.start:rows.stop + 1] - part.start])
        return result

    def transposed_dot(self, per_row: np.ndarray, size: int) -> np.ndarray:
        result = np.zeros(size)
        for rows, part in self._parts():
            lengths = np.diff(self.bounds[rows.start:rows.stop + 1])
            result += np.bincount(self.features[part], self.values[part] * np.repeat(per_row[rows], lengths), size)
        return result


def fit_logistic(rows: SparseRows, targets: np.ndarray, size: int, steps: int = 60, rate: float = 0.3,
                 ridge: float = 1e-4, lasso: float = 0.0) -> tuple[np.ndarray, float]:
    """Weights and intercept for targets between 0 and 1, by full-batch Adam steps; lasso keeps weights exactly 0."""
    share = float(np.clip(targets.mean(), 1e-3, 1 - 1e-3))
    weights, intercept = np.zeros(size), float(np.log(share / (1 - share)))
    slope, square = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        error = (sigmoid(rows.dot(weights) + intercept) - targets) / len(rows)
        gradient = np.append(rows.transposed_dot(error, size) + ridge * weights, error.sum())
        slope += 0.1 * (gradient - slope)
        square += 0.01 * (gradient**2 - square)
        scale = rate / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        change = scale * slope / (1 - 0.9**step)
        weights -= change[:-1]
        intercept -= change[-1] * 0.3
        if lasso:
            weights = np.sign(weights) * np.maximum(np.abs(weights) - lasso * np.minimum(scale[:-1], 1e4), 0)
    return weights, intercept


def fit_platt(scores: np.ndarray, targets: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift that turn raw scores into probabilities on rows the model has not seen (Newton steps).

    Targets are smoothed by the class sizes, so separable scores still get finite probabilities.
    """
    good = targets.sum()
    smooth = np.where(targets > 0.5, (good + 1) / (good + 2), 1 / (len(targets) - good + 2))
    a, b = 1.0, 0.0
    for _ in range(steps):
        p = sigmoid(a * scores + b)
        w = p * (1 - p) + 1e-9
        g = np.array([((p - smooth) * scores).sum() + 1e-3 * (a - 1), (p - smooth).sum()])
        h = np.array([[(w * scores**2).sum() + 1e-3, (w * scores).sum()], [(w * scores).sum(), w.sum() + 1e-6]])
        step = np.clip(np.linalg.solve(h, g), -2, 2)
        a, b = a - step[0], b - step[1]
    return max(a, 1e-3), b

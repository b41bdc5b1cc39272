"""Sparse linear classifiers, fitted on the driver from a bounded sample of rows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame


ENTRIES_AT_A_TIME = 1 << 20


@dataclass
class Sample:
    """Rows of a sparse matrix: entry i is values[i] in row rows[i] and column columns[i]."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    size: int

    @classmethod
    def collect(cls, frame: DataFrame) -> tuple[Sample, np.ndarray]:
        """From a frame of target, columns (array<int>) and entries (array<float>); also the targets."""
        found = frame.select("target", "columns", "entries").toArrow().combine_chunks()
        targets = found["target"].to_numpy()
        lengths = pc.list_value_length(found["columns"]).to_numpy()
        # 32-bit copies of the entries alone, so that the table can be let go
        columns, values = (pc.list_flatten(found[name]).to_numpy().copy() for name in ("columns", "entries"))
        return cls(np.repeat(np.arange(len(found), dtype=np.int32), lengths), columns, values, len(found)), targets

    def _runs(self) -> Iterator[slice]:
        """The entries, so many at a time that 64-bit products of them take little room."""
        return (slice(start, start + ENTRIES_AT_A_TIME) for start in range(0, len(self.rows), ENTRIES_AT_A_TIME))

    def times(self, weights: np.ndarray) -> np.ndarray:
        return sum((np.bincount(self.rows[run], self.values[run] * weights[self.columns[run]], self.size) for run in self._runs()), np.zeros(self.size))

    def transposed_times(self, by_row: np.ndarray, width: int) -> np.ndarray:
        return sum((np.bincount(self.columns[run], self.values[run] * by_row[self.rows[run]], width) for run in self._runs()), np.zeros(width))

    def take(self, chosen: np.ndarray) -> Sample:
        """The rows that a boolean mask marks."""
        entries, place = chosen[self.rows], (np.cumsum(chosen) - 1).astype(np.int32)
        return Sample(place[self.rows[entries]], self.columns[entries], self.values[entries], int(chosen.sum()))


def fit(sample: Sample, positive: np.ndarray, width: int, loss: str, l1: float = 0.0, l2: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Weights that separate positive rows (score above 0) from the others.

    loss: "hinge" (squared; a linear support vector machine) or "logistic" (the
    score is then a log-odds). Accelerated proximal gradient descent from zero,
    so the same rows give the same weights.
    """
    if not sample.size:
        return np.zeros(width)
    signs = np.where(positive, 1.0, -1.0)
    weights = ahead = np.zeros(width)
    probe = np.ones(width)
    for _ in range(12):
        probe /= np.linalg.norm(probe) or 1
        probe = sample.transposed_times(sample.times(probe), width)
    step = 1 / (np.linalg.norm(probe) / sample.size * (2 if loss == "hinge" else 0.25) * 1.1 + l2)
    pace = 1.0
    for _ in range(steps):
        margins = signs * sample.times(ahead)
        slope = -2 * np.maximum(0, 1 - margins) if loss == "hinge" else -1 / (1 + np.exp(np.minimum(margins, 50)))
        moved = ahead - step * (sample.transposed_times(signs * slope, width) / sample.size + l2 * ahead)
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * l1, 0)
        following = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = moved + (pace - 1) / following * (moved - weights)
        weights, pace = moved, following
    return weights

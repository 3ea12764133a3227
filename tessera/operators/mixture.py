"""Gaussian mixtures with full covariances, fitted by expectation-maximization on distributed rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Added to each variance, so that a component on few or equal rows keeps a density.
RIDGE = 1e-6
#: Points from which the first components are guessed.
FIRST_POINTS = 1000


@dataclass(frozen=True)
class Mixture:
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def log_parts(self, x: np.ndarray) -> np.ndarray:
        """Log of weight times density: one row per point, one column per component.

        Sums run over whole columns in a fixed order, so equal points get equal values wherever they stand.
        """
        n, d = x.shape
        out = np.empty((n, len(self.weights)))
        for k, (weight, mean, covariance) in enumerate(zip(self.weights, self.means, self.covariances)):
            root = np.linalg.cholesky(covariance)
            inverse = np.linalg.inv(root)
            distance = np.zeros(n)
            for i in range(d):
                part = np.zeros(n)
                for j in range(i + 1):
                    part += inverse[i, j] * (x[:, j] - mean[j])
                distance += part * part
            with np.errstate(divide="ignore"):
                out[:, k] = np.log(weight) - 0.5 * (distance + d * np.log(2 * np.pi)) - np.log(np.diag(root)).sum()
        return out

    def probabilities(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Membership probabilities and log density of each point."""
        parts = self.log_parts(x)
        top = parts.max(axis=1)
        shares = np.exp(parts - top[:, None])
        total = np.zeros(len(x))
        for column in shares.T:
            total += column
        return shares / total[:, None], top + np.log(total)


def _points(column: pa.Array, d: int) -> np.ndarray:
    return np.asarray(column.flatten(), float).reshape(-1, d)


def improve(rows: DataFrame, mixture: Mixture, column: str) -> tuple[Mixture, float]:
    """One round: the components estimated from the memberships under ``mixture``, and the mean log density before.

    Each task sends one row per sum, so the driver gets as many rows as the mixture has parameters.
    """
    k, d = mixture.means.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(2 + k + k * d + k * d * d)
        for batch in batches:
            x = _points(batch.column(0), d)
            shares, density = mixture.probabilities(x)
            sums += np.concatenate(([len(x), density.sum()], shares.sum(axis=0), (shares.T @ x).ravel(), np.einsum("nk,ni,nj->kij", shares, x, x).ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], names=["at", "value"])

    sums = np.zeros(2 + k + k * d + k * d * d)
    for row in rows.select(column).mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).collect():
        sums[row["at"]] = row["value"]
    n, density, counts = sums[0], sums[1], sums[2:2 + k]
    held = np.maximum(counts, 1e-300)[:, None]
    means = sums[2 + k:2 + k + k * d].reshape(k, d) / held
    spread = sums[2 + k + k * d:].reshape(k, d, d) / held[:, :, None] - means[:, :, None] * means[:, None, :]
    spread = (spread + spread.transpose(0, 2, 1)) / 2 + RIDGE * np.eye(d)
    return Mixture(counts / n, means, spread), density / n


def first_guess(rows: DataFrame, column: str, k: int) -> Mixture:
    """Where to start: ``k`` cluster means of ``FIRST_POINTS`` different points, those with the least hashes.

    Only the start depends on these points; every round then reads all rows.
    """
    points = np.array([r[0] for r in rows.select(column).distinct().orderBy(F.xxhash64(column), column).limit(FIRST_POINTS).collect()], float)
    means = points[:1]
    while len(means) < k:  # the point farthest from all means so far
        distance = ((points[:, None] - means) ** 2).sum(axis=2).min(axis=1)
        means = np.append(means, points[[distance.argmax()]], axis=0)
    for _ in range(20):
        nearest = ((points[:, None] - means) ** 2).sum(axis=2).argmin(axis=1)
        means = np.array([points[nearest == c].mean(axis=0) if (nearest == c).any() else means[c] for c in range(k)])
    whole, _ = improve(rows, Mixture(np.ones(1), means[:1], np.eye(means.shape[1])[None]), column)
    return Mixture(np.full(k, 1 / k), means, np.repeat(whole.covariances / k, k, axis=0))


def fit_mixture(rows: DataFrame, column: str, k: int, tolerance: float = 5e-4) -> Mixture | None:
    """The mixture of ``k`` normal distributions at which a round gains less than ``tolerance`` in mean log density.

    ``column`` is an array of doubles without nulls.  None if there are no rows.
    """
    if rows.isEmpty():
        return None
    mixture, before = first_guess(rows, column, k), -np.inf
    while True:
        better, density = improve(rows, mixture, column)
        if density - before < tolerance:
            return mixture
        mixture, before = better, density


def memberships(rows: DataFrame, column: str, mixture: Mixture, name: str = "probs") -> DataFrame:
    """The rows with the membership probabilities of their point."""
    d = mixture.means.shape[1]
    others: Sequence[str] = rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares, _ = mixture.probabilities(_points(batch.column(others.index(column)), d))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, shares.size + 1, shares.shape[1]), pa.int32()), pa.array(shares.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*others, name])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(run, f"{kinds}, `{name}` array<double>")

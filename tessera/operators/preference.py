"""A monotone Choquet preference model with class limits, learned from products that experts have classed."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keeps weights finite where a criterion separates the classes completely.
RIDGE = 1e-6


def choquet_terms(criteria: Sequence[str]) -> list[tuple[str, ...]]:
    """The terms of the model: each criterion, and for each pair the lesser and the greater value.

    With weights of 0 or more, any sum of them is a Choquet integral that never falls when a value rises.
    Weight on a lesser value rewards products good at both, on a greater value those good at one.
    """
    pairs = list(combinations(criteria, 2))
    return [(c,) for c in criteria] + [("min", *p) for p in pairs] + [("max", *p) for p in pairs]


def term_values(terms: Sequence[tuple[str, ...]], utility: dict[str, Column]) -> Column:
    join = {"min": F.least, "max": F.greatest}
    return F.array(*[utility[t[0]] if len(t) == 1 else join[t[0]](utility[t[1]], utility[t[2]]) for t in terms])


def _sums(rows: DataFrame, weights: np.ndarray, limits: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, int]:
    """Loss, gradient and curvature over all rows (array ``x``, int ``y``): every limit is a logistic question of its own."""
    n_w, n = len(weights), len(weights) + len(limits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss, slope, curve, count = 0.0, np.zeros(n), np.zeros((n, n)), 0
        for batch in batches:
            x = np.asarray(batch.column(0).flatten(), float).reshape(-1, n_w)
            y, score = batch.column(1).to_numpy(), x @ weights
            count += len(x)
            for k, limit in enumerate(limits):
                above, z = y > k, score - limit
                loss += np.logaddexp(0, np.where(above, -z, z)).sum()
                p = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
                full = np.zeros((len(x), n))
                full[:, :n_w], full[:, n_w + k] = x, -1
                slope += full.T @ (p - above)
                curve += (full * (p * (1 - p))[:, None]).T @ full
        values = np.concatenate(([loss, count], slope, curve.ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], names=["at", "value"])

    values = np.zeros(2 + n + n * n)
    for r in rows.select("x", "y").mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).collect():
        values[r["at"]] = r["value"]
    return values[0], values[2:2 + n], values[2 + n:].reshape(n, n), int(values[1])


def _bounded_step(slope: np.ndarray, curve: np.ndarray, at: np.ndarray, n_w: int) -> np.ndarray:
    """The least point of the quadratic model at which no weight is below 0.

    Weights at their bound stay out of the equations until the slope there asks for them again.
    """
    weight = np.arange(len(at)) < n_w
    held, step = weight & (at <= 0), np.zeros(len(at))
    while True:
        free, goal = ~held, step.copy()
        goal[free] = np.linalg.solve(curve[np.ix_(free, free)], -(slope[free] + curve[np.ix_(free, held)] @ step[held]))
        below = free & weight & (at + goal < 0)
        if below.any():
            reach = ((at + step)[below] / (step - goal)[below]).min()
            step = step + reach * (goal - step)
            hit = below & (at + step <= 1e-12)
            step[hit], held = -at[hit], held | hit
            continue
        step = goal
        pull = np.where(held, slope + curve @ step, 0.0)
        if pull.min() >= -1e-9 * np.abs(slope).max():
            return step
        held[pull.argmin()] = False


def fit_preferences(rows: DataFrame, n_terms: int, classes: int, tolerance: float = 1e-7) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the terms (0 or more, summing to 1) and the ``classes`` - 1 ascending limits between the classes.

    Newton steps under the bounds go on until one gains less than ``tolerance`` a row; each sums over all rows once.
    """
    at = np.concatenate((np.ones(n_terms), np.linspace(-1, 1, classes - 1) + n_terms / 2))
    loss, slope, curve, n = _sums(rows, at[:n_terms], at[n_terms:])
    if not n:
        raise ValueError("no classed products to learn from")
    while True:
        slope, curve = slope + RIDGE * n * at, curve + RIDGE * n * np.eye(len(at))
        step = _bounded_step(slope, curve, at, n_terms)
        while True:
            new = at + step
            found = _sums(rows, new[:n_terms], new[n_terms:])
            total = lambda value, point: value + RIDGE * n * (point @ point) / 2
            gain = total(loss, at) - total(found[0], new)
            if gain >= 0 or np.abs(step).max() < 1e-9:
                break
            step = step / 2
        at, (loss, slope, curve, _) = new, found
        if gain < tolerance * n:
            size = at[:n_terms].sum() or 1.0
            return at[:n_terms] / size, np.sort(at[n_terms:]) / size

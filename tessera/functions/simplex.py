"""A small dense two-phase simplex for linear programs with few constraints.

Used inside executor tasks for efficiency analysis, where each program has one
row per input and output measure and one column per peer unit.
"""

from __future__ import annotations

import numpy as np

_EPS = 1e-10


def _pivot(t: np.ndarray, r: int, c: int) -> None:
    t[r] /= t[r, c]
    col = t[:, c].copy()
    col[r] = 0.0
    t -= np.outer(col, t[r])


def _run(t: np.ndarray, basis: list[int], allowed: np.ndarray) -> bool:
    """Minimize with Bland's rule; the last row holds reduced costs. False if unbounded."""
    while True:  # the rule never visits a basis twice, so this ends
        reduced = np.where(allowed, t[-1, :-1], 0.0)
        entering = np.flatnonzero(reduced < -_EPS)
        if entering.size == 0:
            return True
        c = int(entering[0])
        col = t[:-1, c]
        pos = col > _EPS
        if not pos.any():
            return False
        ratios = np.full(col.shape, np.inf)
        ratios[pos] = t[:-1, -1][pos] / col[pos]
        best = ratios.min()
        ties = np.flatnonzero(ratios <= best + 1e-12)
        r = int(min(ties, key=lambda i: basis[i]))
        _pivot(t, r, c)
        basis[r] = c


def minimize(c: np.ndarray, a_eq: np.ndarray, b_eq: np.ndarray
             ) -> tuple[float, np.ndarray, np.ndarray] | None:
    """Minimize ``c @ x`` subject to ``a_eq @ x = b_eq`` and ``x >= 0``.

    Returns (objective, x, duals) with one dual value per constraint row, or
    None when infeasible or unbounded.
    """
    a = np.array(a_eq, dtype=float)
    b = np.array(b_eq, dtype=float)
    neg = b < 0
    a[neg] *= -1
    b[neg] *= -1
    m, n = a.shape
    t = np.zeros((m + 1, n + m + 1))
    t[:m, :n] = a
    t[:m, n:n + m] = np.eye(m)
    t[:m, -1] = b
    t[-1, n:n + m] = 1.0
    t[-1] -= t[:m].sum(axis=0)
    t[-1, n:n + m] = 0.0
    basis = list(range(n, n + m))
    allowed = np.ones(n + m, dtype=bool)
    _run(t, basis, allowed)
    if -t[-1, -1] > 1e-8 * max(1.0, float(np.abs(b).max(initial=0.0))):
        return None
    for r, var in enumerate(basis):
        if var >= n:
            nz = np.flatnonzero(np.abs(t[r, :n]) > 1e-9)
            if nz.size:
                _pivot(t, r, int(nz[0]))
                basis[r] = int(nz[0])
    allowed = np.zeros(n + m, dtype=bool)
    allowed[:n] = True
    t[-1] = 0.0
    t[-1, :n] = c
    for r, var in enumerate(basis):
        if var < n and c[var] != 0.0:
            t[-1] -= c[var] * t[r]
    if not _run(t, basis, allowed):
        return None
    x = np.zeros(n)
    for r, var in enumerate(basis):
        if var < n:
            x[var] = t[r, -1]
    duals = -t[-1, n:n + m].copy()
    duals[neg] *= -1
    return float(c @ x), x, duals

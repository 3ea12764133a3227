import numpy as np
import pytest

from tessera.operators.mixture import Mixture, RIDGE, fit_mixture, first_guess, improve, memberships
from tessera.plans import ranking as plans


def table(spark, points):
    return spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(points)], "id long, x array<double>").repartition(5)


def reference_round(points, m):
    """One round with plain formulas."""
    density = np.array([w * np.exp(-0.5 * np.einsum("ni,ij,nj->n", points - c, np.linalg.inv(s), points - c)) / np.sqrt(np.linalg.det(2 * np.pi * s))
                        for w, c, s in zip(m.weights, m.means, m.covariances)]).T
    share = density / density.sum(axis=1, keepdims=True)
    n = share.sum(axis=0)
    means = share.T @ points / n[:, None]
    spread = [(share[:, k, None] * (points - means[k])).T @ (points - means[k]) / n[k] + RIDGE * np.eye(points.shape[1]) for k in range(len(n))]
    return Mixture(n / len(points), means, np.array(spread)), np.log(density.sum(axis=1)).mean()


def test_rounds_equal_plain_formulas_and_never_lose(spark):
    pick = np.random.default_rng(2)
    points = np.concatenate([pick.normal(size=(300, 2)) * s + c for s, c in [(0.3, (0, 0)), (1.0, (5, 1)), (0.5, (-3, 4))]])
    rows = table(spark, points).cache()
    model, last = first_guess(rows, "x", 3), -np.inf
    for _ in range(12):
        want, density = reference_round(points, model)
        model, got = improve(rows, model, "x")
        assert got == pytest.approx(density) and got > last - 1e-9
        assert np.allclose(model.means, want.means) and np.allclose(model.covariances, want.covariances) and np.allclose(model.weights, want.weights)
        last = got


def test_groups_and_memberships(spark):
    pick = np.random.default_rng(5)
    points = np.repeat(np.concatenate([pick.normal(size=(60, 3)) + 9 * k for k in range(2)]), 2, axis=0)
    rows = table(spark, points)
    got = {r.id: r.probs for r in memberships(rows, "x", fit_mixture(rows, "x", 2)).collect()}
    assert all(sum(p) == pytest.approx(1) for p in got.values()) and all(got[k] == got[k + 1] for k in range(0, 240, 2))
    assert len({np.argmax(got[k]) for k in range(120)}) == 1 and np.argmax(got[0]) != np.argmax(got[239])
    same = table(spark, np.ones((5, 2)))
    assert sum(memberships(same, "x", fit_mixture(same, "x", 3)).first().probs) == pytest.approx(1)
    assert fit_mixture(rows.limit(0), "x", 2) is None


def test_product_groups(spark, sf001):
    rows = plans.product_groups(spark, sf001).collect()
    assert len({r.alt_id for r in rows}) == len(rows) > 0
    for r in rows:
        assert r.group == int(np.argmax(r.probs)) and len(r.probs) == 8 and sum(r.probs) == pytest.approx(1)

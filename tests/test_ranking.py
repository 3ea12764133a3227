import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.functions.simplex import minimize
from tessera.operators import frontiers
from tessera.plans import ranking as plans
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["promethee_flows", "promethee_partial_order", "hasse_edges", "electre_credibility",
                                  "additive_utility", "choquet_score", "utility_shapley", "efficiency_distribution"])
def test_ranking_jobs_match_sql(spark, sf001, duck, name):
    assert_same(getattr(plans, name)(spark, sf001), duck, getattr(plans, name.upper() + "_SQL"), rel=1e-6)


def test_net_flows_sum_to_zero_per_segment(spark, sf001):
    sums = plans.promethee_flows(spark, sf001).groupBy("segment").agg(F.sum("phi_net").alias("s")).collect()
    assert all(abs(r["s"]) < 1e-6 for r in sums)


def test_pareto_fronts_brute_force(spark, sf001):
    fr = {r["alt_id"]: r["front"] for r in plans.pareto_fronts(spark, sf001).collect()}
    alts = plans._alts(spark, sf001).toPandas()
    for _, seg in alts.groupby("segment"):
        pts = {r.alt_id: np.array([r.cost, r.power, -r.performance, -r.rating]) for r in seg.itertuples()}

        def dom(a, b):
            return bool((pts[a] <= pts[b]).all() and (pts[a] < pts[b]).any())
        for a in pts:
            for b in pts:
                if dom(a, b):
                    assert fr[a] < fr[b]
            if fr[a] > 0:
                assert any(dom(b, a) and fr[b] == fr[a] - 1 for b in pts)


def test_simplex_small_program():
    # minimize x + y with x + 2y = 4, 3x + y = 6 -> x = 1.6, y = 1.2
    obj, x, _ = minimize(np.array([1.0, 1.0]), np.array([[1.0, 2.0], [3.0, 1.0]]), np.array([4.0, 6.0]))
    assert abs(obj - 2.8) < 1e-9 and np.allclose(x, [1.6, 1.2])
    assert minimize(np.array([1.0]), np.array([[1.0], [1.0]]), np.array([1.0, 2.0])) is None


def test_dea_properties(spark, sf001):
    rows = plans.dea_scores(spark, sf001).collect()
    assert rows
    for r in rows:
        assert 0 < r["efficiency"] <= 1 + 1e-9
        if r["super_efficiency"] is not None and r["efficiency"] < 1 - 1e-7:
            assert abs(r["super_efficiency"] - r["efficiency"]) < 1e-6
        assert r["cross_efficiency"] <= r["efficiency"] + 1e-6
    single = plans.efficiency_distribution(spark, sf001).count()
    assert single == len(rows)


def test_rank_svm_recovers_utility_directions(spark, sf001):
    w = {r["criterion"]: r["weight"] for r in plans.rank_svm_weights(spark, sf001).collect()}
    assert w["cost"] < 0 and w["power"] < 0 and w["performance"] > 0 and w["rating"] > 0


def test_efficiency_of_a_large_segment(spark):
    """Scores do not depend on the order of rows, and 20,000 units take seconds, not hours."""
    rng = np.random.default_rng(5)
    x, y = rng.lognormal(size=(2, 20000, 2))
    units = pd.DataFrame({"alt_id": range(20000), "segment": "s", "cost": x[:, 0], "power": x[:, 1], "performance": y[:, 0], "rating": y[:, 1]})
    got = [frontiers.dea(spark.createDataFrame(u), ["cost", "power"], ["performance", "rating"]).toPandas().set_index("alt_id").sort_index()
           for u in (units, units.sample(frac=1, random_state=1))]
    assert np.allclose(got[0]["cross_efficiency"], got[1]["cross_efficiency"], atol=1e-9)
    best = got[0].index[got[0]["efficiency"] > 1 - 1e-9].to_numpy()
    for u in (0, 1, int(best[0])):
        peers = np.append(best[best != u], u) if u not in best else best
        a = np.zeros((4, 5 + len(peers)))
        a[:2, 0], a[:2, 1:-4], a[2:, 1:-4] = -x[u], x[peers].T, y[peers].T
        a[:, -4:] = np.diag([1.0, 1.0, -1.0, -1.0])
        least = minimize(np.eye(a.shape[1])[0], a, np.concatenate([np.zeros(2), y[u]]))[0]
        row = got[0].loc[u]
        assert abs(row["efficiency"] - least) < 1e-9
        mix = {p["peer_id"]: p["weight"] for p in row["peers"]}
        made = sum(w * np.concatenate([x[p], y[p]]) for p, w in mix.items())
        assert (made[:2] <= least * x[u] * (1 + 1e-9)).all() and (made[2:] >= y[u] * (1 - 1e-9)).all()


def test_segments_scored_together_keep_their_own_scores(spark):
    """One step scores many segments, and rows of one segment never meet those of another."""
    rng = np.random.default_rng(3)
    x, y = rng.integers(1, 30, size=(2, 300, 2)).astype(float)
    owner = np.sort(rng.integers(0, 40, 300))
    rays, of, bounding = frontiers._weight_sets(x, y, owner, 41)  # the last one has no units
    for g in range(41):
        own = np.flatnonzero(owner == g)
        alone, _, bound = frontiers._weight_sets(x[own], y[own], np.zeros(len(own), dtype=int), 1)
        assert np.allclose(rays[of == g], alone) and set(bounding[owner[bounding] == g]) == set(own[bound])


def test_frames_are_cut_between_groups():
    rows = pd.DataFrame({"g": [None, None, "a", "b", "b", "b", "b", "c", "d", "d"], "n": range(10)})
    for size in (1, 2, 3, 4, 10):
        got = list(frontiers._whole_groups((rows[i:i + size] for i in range(0, 10, size)), "g"))
        assert pd.concat(got)["n"].tolist() == list(range(10))
        groups = [set(f["g"].fillna("")) for f in got]
        assert sum(map(len, groups)) == 5


def test_search_without_a_unit_stays_near_it(monkeypatch):
    """Super-efficiency looks at weights near the unit left out, so its work grows with the units on the frontier, not their square."""
    n = 80
    angle = np.linspace(0.1, 1.4, n)
    x, y = np.ones((n, 2)), np.column_stack([np.cos(angle), np.sin(angle)])
    owner = np.zeros(n, dtype=int)
    rays, _, bounding = frontiers._weight_sets(x, y, owner, 1)
    assert len(bounding) == n
    found, search = [], frontiers._weight_sets
    monkeypatch.setattr(frontiers, "_weight_sets", lambda *a: found.append(search(*a)) or found[-1])
    best = frontiers._super_scores(x, y, owner, 1, bounding, np.ones(n))
    assert sum(len(r) for r, _, _ in found) < 12 * n
    for u, score in zip(bounding, best):
        others = np.delete(np.arange(n), u)
        alone = search(x[others], y[others], owner[others], 1)[0]
        assert abs(score - frontiers._scores(alone, x[[u]], y[[u]]).max()) < 1e-9

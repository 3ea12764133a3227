from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from tessera.operators.boosting import boosted_table, combinations, shapley_table
from tessera.plans import offer_models as plans


def test_every_tree_is_scaled(spark):
    cells = spark.createDataFrame([(0.0, "a", 3, 1.0), (1.0, "a", 1, 5.0), (0.0, "b", 0, None)], "x double, c string, n long, y double")
    got = {(r["x"], r["c"]): r["prediction"] for r in boosted_table(cells, ["x"], ["c"], rounds=2, rate=0.1).collect()}
    # Mean 2; the distance to each value shrinks by a tenth per tree.
    assert abs(got[0.0, "a"] - (1 + 1 * 0.81)) < 1e-9 and abs(got[1.0, "a"] - (5 - 3 * 0.81)) < 1e-9
    assert (0.0, "b") in got
    none = boosted_table(cells.where("n = 0"), ["x"], ["c"]).collect()
    assert [r["prediction"] for r in none] == [None]


def test_contributions_equal_all_orders(spark):
    rng = np.random.default_rng(5)
    rows = [(int(a), int(b), int(c)) for a, b, c in rng.integers(0, 3, (20, 3))]
    table = {(a, b, c): float(rng.normal()) for a in range(3) for b in range(3) for c in range(3)}
    d = spark.createDataFrame(rows, "a int, b int, c int")
    model = combinations(d, ["a", "b", "c"]).join(
        spark.createDataFrame([(*k, v) for k, v in table.items()], "a int, b int, c int, prediction double"), ["a", "b", "c"])
    got = {(r["a"], r["b"], r["c"], r["feature"]): r["contribution"] for r in shapley_table(model, d, ["a", "b", "c"]).collect()}

    def worth(x, chosen):
        return np.mean([table[tuple(x[i] if i in chosen else r[i] for i in range(3))] for r in rows])

    assert len(got) == 3 * len(set(rows))
    for x in set(rows):
        for i, name in enumerate("abc"):
            want = np.mean([worth(x, o[:o.index(i) + 1]) - worth(x, o[:o.index(i)]) for o in permutations(range(3))])
            assert abs(got[(*x, name)] - want) < 1e-9


def test_salary_contributions_sum_to_the_prediction(spark, sf001):
    d = plans.salary_explanations(spark, sf001).cache()
    sums = d.groupBy(*plans.KEY).agg(F.sum("contribution").alias("s"), F.first("prediction").alias("p"), F.count(F.lit(1)).alias("n"))
    rows = sums.collect()
    mean = np.mean([r["p"] for r in rows])
    assert rows and all(r["n"] == 4 and abs(r["s"] - (r["p"] - mean)) < 1e-6 for r in rows)

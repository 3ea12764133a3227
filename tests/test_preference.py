import numpy as np
from pyspark.sql import functions as F

from tessera.operators.preference import fit_preferences
from tessera.plans import ranking as plans
from tessera.sources.tables import read_table


def test_weights_and_limits_are_found_again(spark):
    """Classes made from known weights, with some noise."""
    pick = np.random.default_rng(4)
    x, weights, limits = pick.random((4000, 4)), np.array([0.6, 0.3, 0.1, 0.0]), np.array([0.35, 0.6])
    y = ((x @ weights + pick.logistic(scale=0.02, size=4000))[:, None] > limits).sum(axis=1)
    rows = spark.createDataFrame([(a.tolist(), int(b)) for a, b in zip(x, y)], "x array<double>, y int")
    got, ends = fit_preferences(rows, 4, 3)
    assert np.allclose(got, weights, atol=0.03) and np.allclose(ends, limits, atol=0.03) and (got >= 0).all()


def test_model_is_monotone_and_beats_the_commonest_class(spark, sf001):
    rows = plans.preference_model_fit(spark, sf001).collect()
    weights = [r.value for r in rows if r.kind == "weight"]
    limits = [r.value for r in rows if r.kind == "limit"]
    assert min(weights) >= 0 and abs(sum(weights) - 1) < 1e-9 and limits == sorted(limits) and len(limits) == 3
    given = read_table(spark, sf001, "class_assignments").where("assigned_class is not null")
    commonest = given.groupBy("assigned_class").count().agg(F.max("count")).first()[0] / given.count()
    assert rows[0].accuracy > commonest + 0.1

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.models import rbf_landmark_features
from tessera.plans import offer_models as plans
from tests.conftest import data_root


@pytest.fixture(scope="module")
def made_offers(spark, tmp_path_factory):
    """Offers made up for these tests: 200 offers in two monthly files, pay and size growing with seniority."""
    root = str(tmp_path_factory.mktemp("offers"))
    i = F.col("id")
    level = F.element_at(F.array(*map(F.lit, plans.LEVELS)), (i % 4 + 1).cast("int"))
    pay = 4000.0 + 5000 * (i % 4) + 7 * (i % 50)
    spark.range(200).select(
        i.alias("offer_id"), F.format_string("2024%02d_offers.csv", i % 2 + 1).alias("source_file"), F.lit("Made Up Ltd").alias("company"),
        F.element_at(F.array(F.lit("Dunmere"), F.lit("Remote")), (i % 2 + 1).cast("int")).alias("location"), F.lit("go").alias("technology"),
        level.alias("seniority"), (10.0 + 3 * (i % 40)).alias("company_size"), pay.alias("salary_b2b_min"), (pay + 2000).alias("salary_b2b_max"),
        F.lit(None).cast("double").alias("salary_employment_min"), F.lit(None).cast("double").alias("salary_employment_max"),
    ).write.parquet(f"{root}/job_offers.parquet")
    return root


def _acc(df, a, b):
    return df.agg(F.avg((F.col(a) == F.col(b)).cast("double"))).first()[0]


def test_seniority_trees_quality(spark, sf001):
    d = plans.seniority_trees(spark, sf001).cache()
    test = d.where("split = 'test'")
    base = test.groupBy("seniority").count().agg(F.max("count")).first()[0] / test.count()
    for c in ["tree_pred", "forest_pred"]:
        acc = _acc(test, c, "seniority")
        assert acc >= 0.65 and acc > base, (c, acc, base)
    imp = plans.seniority_tree_importances(spark, sf001).groupBy("model").agg(F.sum("importance").alias("s")).collect()
    assert all(abs(r["s"] - 1) < 1e-9 for r in imp)


def test_salary_boosting_quality(spark):
    d = plans.salary_boosting(spark, os.path.join(data_root(), "sf0.1")).where("split = 'test'")
    r = d.agg(F.avg((F.col("prediction") - F.col("log_salary")) ** 2).alias("mse"), F.var_pop("log_salary").alias("v")).first()
    assert 1 - r["mse"] / r["v"] >= 0.6


def test_senior_svm_quality(spark, sf001):
    d = plans.senior_svm(spark, sf001).where("split = 'test'")
    assert _acc(d, "linear_pred", "target") >= 0.8
    assert _acc(d, "rbf_pred", "target") >= 0.8


def test_mlp_quality_and_probs(spark, sf001):
    d = plans.seniority_mlp(spark, sf001).cache()
    lv = plans._level_rows(spark, sf001).select(*plans.KEY, "seniority")
    t = d.where("split = 'test'").join(lv, plans.KEY)
    assert _acc(t, "predicted", "seniority") >= 0.6
    assert all(abs(sum(r["probs"]) - 1) < 1e-6 for r in d.select("probs").collect())


def test_oversample_balances_classes(spark, sf001):
    d = plans.trainee_oversample(spark, sf001).cache()
    c = {r["seniority"]: r["count"] for r in d.groupBy("seniority").count().collect()}
    assert c["trainee"] == c["junior"]


def test_regression_and_search(spark, sf001):
    d = plans.salary_regression(spark, sf001).cache()
    frac = d.select("offer_id", "split").distinct().agg(F.avg((F.col("split") == "test").cast("double"))).first()[0]
    assert 0.15 <= frac <= 0.25
    t = d.where("split = 'test' and salary > 0")
    r = t.agg(F.avg((F.log("prediction") - F.log("salary")) ** 2).alias("mse"), F.var_pop(F.log("salary")).alias("v")).first()
    assert 1 - r["mse"] / r["v"] >= 0.6
    s = plans.salary_model_search(spark, sf001).collect()
    assert len(s) == 10 and sum(r["best"] for r in s) == 1


def test_ensemble_laws_and_importance(spark, sf001):
    e = plans.seniority_ensemble(spark, sf001).cache()
    lv = plans._level_rows(spark, sf001).select(*plans.KEY, "seniority")
    t = e.where("split = 'test'").join(lv, plans.KEY)
    members = plans.seniority_trees(spark, sf001).where("split = 'test'")
    best = max(_acc(members, "tree_pred", "seniority"), _acc(members, "forest_pred", "seniority"))
    assert _acc(t, "stacked", "seniority") >= best - 0.02 - 0.05
    imp = plans.permutation_importance(spark, sf001).collect()
    assert len(imp) == 4 and all(r["repeats"] == 10 for r in imp)


def test_ensemble_reads_offers_once_and_keeps_every_row(spark, made_offers):
    e = plans.seniority_ensemble(spark, made_offers)
    assert not e.inputFiles()  # encoded offers are stored, not made again for each fold and member
    assert e.count() == e.select(plans.KEY).distinct().count() == 200
    assert {r["split"] for r in e.select("split").distinct().collect()} == {"train", "test"}


def test_senior_svm_fits_on_stored_rows(spark, made_offers):
    assert not plans._svm_rows(spark, made_offers).inputFiles()
    d = plans.senior_svm(spark, made_offers, landmarks=20)
    assert d.count() == 200 and _acc(d, "rbf_pred", "target") >= 0.9


def test_rbf_similarities(spark):
    rows = spark.createDataFrame([([0.0, 1.0],), ([2.0, -1.0],)], "z array<double>")
    marks = spark.createDataFrame([([0.0, 1.0],), ([1.0, 1.0],), ([0.0, -1.0],)], "lm array<double>")
    got = [r["s"].toArray() for r in rbf_landmark_features(rows, marks, 0.5, "z", "s").collect()]
    assert np.allclose(got, np.exp([[0.0, -0.5, -2.0], [-4.0, -2.5, -2.0]]))


def test_mlp_fits_on_stored_rows(spark, made_offers):
    assert not plans._level_rows(spark, made_offers).inputFiles()
    assert plans.seniority_mlp(spark, made_offers).count() == 200

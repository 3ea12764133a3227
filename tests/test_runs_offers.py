import pytest
from pyspark.sql import functions as F

from tessera.plans import offers, runs
from tessera.session import cut_lineage
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["run_curves", "best_per_run", "running_evaluations", "steps_to_target",
                                  "improvement_rate", "binned_curves"])
def test_run_log_jobs_match_sql(spark, sf001, duck, name):
    assert_same(getattr(runs, name)(spark, sf001), duck, getattr(runs, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["job_offers_ingest", "salary_impute_error", "offers_profile", "technology_counts",
                                  "salary_by_seniority", "salary_histogram", "salary_correlations", "salary_pivot"])
def test_offer_jobs_match_sql(spark, sf001, duck, name):
    assert_same(getattr(offers, name)(spark, sf001), duck, getattr(offers, name.upper() + "_SQL"))


def test_split_is_stratified_seeded_and_offer_wise(spark, sf001):
    rows = offers.offers(spark, sf001)
    a = offers.split_offers(rows).cache()
    assert a.groupBy("offer_id").agg(F.count_distinct("split").alias("k")).where("k > 1").count() == 0
    first = rows.groupBy("offer_id").agg(F.min_by("seniority", F.struct("year", "month")).alias("s"))
    per = (a.select("offer_id", "split").distinct().join(first, "offer_id")
           .groupBy("s").agg(F.count("*").alias("n"), F.count_if(F.col("split") == "test").alias("t")).collect())
    for r in per:
        assert r["t"] == int(0.2 * r["n"] + 0.5)
    b = offers.split_offers(rows)
    assert sorted(a.collect()) == sorted(b.collect())


def test_split_never_gathers_the_offers_themselves(spark):
    rows = cut_lineage(spark.range(100).select(F.col("id").alias("offer_id"), F.lit(2024).alias("year"), F.lit(1).alias("month"), F.lit("mid").alias("seniority")))
    split = offers.split_offers(rows)
    joins = [line for line in split._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line]
    assert "SortMergeJoin [offer_id" in joins[0]  # the last step, which joins each offer to its side
    assert split.count() == 100 and split.where("split = 'test'").count() == 20


def test_encoding_fitted_on_train(spark, sf001):
    enc = offers.offers_impute_encode(spark, sf001).collect()
    widths = {len(r["tech_onehot"]) for r in enc}
    assert len(widths) == 1
    for r in enc:
        assert r["company_size_filled"] is not None and r["seniority_filled"] is not None
        assert sum(r["tech_onehot"]) == (0 if r["tech_index"] is None else 1)
        if r["tech_index"] is not None:
            assert r["tech_onehot"][r["tech_index"]] == 1

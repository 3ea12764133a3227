import os

from pyspark.sql import functions as F

from tessera.operators.labelling import gold_label, score_curves
from tessera.plans import spam as plans
from tessera.plans.messages import _messages
from tessera.sources.tables import read_table
from tests.conftest import data_root


def test_spam_classifier_quality(spark, sf001):
    d = plans.spam_classifier(spark, sf001).join(_messages(spark, sf001).select("msg_id", "label"), "msg_id")
    t = d.where("split = 'test'").withColumn("g", (F.col("label") == "spam").cast("int"))
    acc = t.agg(F.avg(((F.col("p_spam") >= 0.5).cast("int") == F.col("g")).cast("double"))).first()[0]
    assert acc >= 0.85
    pdf = t.select("p_spam", "g").toPandas()
    pos, neg = pdf[pdf.g == 1].p_spam.to_numpy(), pdf[pdf.g == 0].p_spam.to_numpy()
    auc = ((pos[:, None] > neg[None, :]).mean() + 0.5 * (pos[:, None] == neg[None, :]).mean())
    assert auc >= 0.9
    frac = d.where("label is not null").agg(F.avg((F.col("split") == "train").cast("double"))).first()[0]
    assert 0.75 <= frac <= 0.85


def test_uncertainty_and_committee(spark, sf001):
    u = plans.uncertainty_sample(spark, sf001).collect()
    assert {r["strategy"] for r in u} == {"least_confident", "margin", "entropy"}
    assert all(max(r["rank"] for r in u if r["strategy"] == s) == 100 for s in ("margin",))
    c = plans.committee_sample(spark, sf001).collect()
    assert len(c) == 100 and [r["rank"] for r in c] == list(range(1, 101))
    acc = plans.committee_member_accuracy(spark, sf001).collect()
    assert all(r["accuracy"] >= 0.8 for r in acc), acc


def test_augment_laws(spark, sf001):
    d = plans.augment_messages(spark, sf001).cache()
    orig = _messages(spark, sf001).select("msg_id", F.col("text").alias("t0"), F.col("label").alias("l0"))
    j = d.join(orig, "msg_id")
    assert j.where("copy = 0 and text <> t0").count() == 0
    assert j.where("not (label <=> l0)").count() == 0
    assert d.groupBy("msg_id").count().where("count <> 3").count() == 0
    again = plans.augment_messages(spark, sf001)
    assert sorted(again.collect()) == sorted(d.collect())


def test_active_learning_and_behaviour(spark, sf001):
    curve = plans.active_learning_curve(spark, sf001, rounds=2, batch=20, start=40).collect()
    assert len(curve) == 6
    b = {r["test"]: r for r in plans.behaviour_tests(spark, sf001).collect()}
    assert set(b) == {"template", "invariance", "directional"}


def test_rules_teach_a_classifier(spark):
    d = plans.rule_taught_classifier(spark, os.path.join(data_root(), "sf0.1")).cache()
    gold = read_table(spark, os.path.join(data_root(), "sf0.1"), "messages").select("msg_id", "text", gold_label(F.col("label")).alias("gold"))
    test = d.where("split = 'test'").join(gold, "msg_id")
    right = test.agg(F.avg(((F.col("p_spam") >= 0.5).cast("int") == F.col("gold")).cast("double"))).first()[0]
    area = score_curves(test, "p_spam", "gold").first()["auc"]
    assert right >= 0.8 and area >= 0.88, (right, area)
    same = d.join(gold, "msg_id").groupBy("text").agg((F.max("p_spam") - F.min("p_spam")).alias("gap"))
    assert same.agg(F.max("gap")).first()[0] < 1e-12


def test_committee_tasks_stay_small_when_one_file_holds_all(spark, sf001):
    d = plans._committee_rows(spark, sf001, rows=100)
    sizes = [r["count"] for r in d.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == plans.split_messages(spark, sf001).count() and max(sizes) < 200
    d.unpersist()

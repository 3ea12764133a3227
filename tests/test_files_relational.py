import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.functions.scans import time_bucket
from tessera.operators.relational import asof_join, lookup, select_columns, union_all
from tessera.plans import offers
from tessera.sources.files import file_manifest, read_delimited, read_many
from tests.oracle import assert_same


def test_delimited_with_preamble_and_nulls(spark):
    d = tempfile.mkdtemp(prefix="csv-")
    # made-up decision table: a direction line sits above the header
    with open(os.path.join(d, "alts.csv"), "w") as f:
        f.write("cost;gain;gain\nname;cost;perf\nA;10;NA\nB;20;5\n")
    df = read_delimited(spark, d, sep=";", schema="name string, cost double, perf double", null_value="NA",
                        skip_lines=1)
    assert sorted(df.collect()) == sorted([("A", 10.0, None), ("B", 20.0, 5.0)])


def test_read_many_takes_fields_from_file_names(spark):
    d = tempfile.mkdtemp(prefix="many-")
    for ym in ["202101", "202102"]:
        with open(os.path.join(d, f"{ym}_offers.csv"), "w") as f:
            f.write("offer_id,company\n1,x\n")
    df = read_many(spark, os.path.join(d, "*_offers.csv"), header="true",
                   path_fields={"year": r"^(\d{4})", "month": r"^\d{4}(\d{2})"})
    assert sorted((r["year"], r["month"]) for r in df.collect()) == [("2021", "01"), ("2021", "02")]
    man = file_manifest(spark, d).collect()
    assert len(man) == 2 and all(r["label"] == os.path.basename(d) for r in man)


def test_asof_join_and_lookup(spark):
    ev = spark.createDataFrame([("a", "2024-01-01 00:00:05", 1), ("a", "2024-01-01 00:00:01", 2), ("b", "2024-01-01 00:00:09", 3)],
                               "k string, t string, id int").withColumn("t", F.to_timestamp("t"))
    up = spark.createDataFrame([("a", "2024-01-01 00:00:02", 10), ("a", "2024-01-01 00:00:05", 11)],
                               "k string, t string, v int").withColumn("t", F.to_timestamp("t"))
    got = {r["id"]: r["v"] for r in asof_join(ev, up, "k", ["t"], "v", time_bucket("t", 2)).collect()}
    assert got == {1: 11}
    dim = spark.createDataFrame([("a", 1)], "k string, c int")
    assert {r["k"]: r["c"] for r in lookup(ev, dim, "k", "c", -1).collect()} == {"a": 1, "b": -1}
    assert union_all(ev.select("k"), up.select("k", "v")).count() == 5


def test_columns_by_name_and_type(spark):
    df = spark.createDataFrame([(1, 2.0, "x", 3.0, [1])], "id long, `pay.min` double, pay_text string, size double, pays array<int>")
    assert select_columns(df, "^pay").columns == ["pay.min", "pay_text", "pays"]
    assert select_columns(df, types=["double"]).columns == ["pay.min", "size"]
    assert select_columns(df, "^pay", ["double", "array"]).first() == (2.0, [1])
    assert select_columns(df, "^pay", drop=True).columns == ["id", "size"] and select_columns(df, "none").columns == []


@pytest.mark.parametrize("job, sql", [(offers.salary_gaps, offers.SALARY_GAPS_SQL), (offers.lasting_offers, offers.LASTING_OFFERS_SQL),
                                      ])
def test_jobs_match_sql(spark, sf001, duck, job, sql):
    assert_same(job(spark, sf001), duck, sql)

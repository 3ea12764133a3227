"""Jobs checked against brute force over small tables; all rows are made up for the test."""

import datetime as dt
import json

import pytest

from tessera.functions.graph import connected_components
from tessera.functions.text import bigrams
from tessera.plans import access, battles, eventlog, messages, offers
from tests.oracle import assert_same


@pytest.mark.parametrize("module, name", [(offers, "offer_turnover")])
def test_jobs_match_sql(spark, sf001, duck, module, name):
    assert_same(getattr(module, name)(spark, sf001), duck, getattr(module, name.upper() + "_SQL"))


def test_factions_meet_from_both_sides(spark, tmp_path):
    def payload(a, d, winner, units=(3, 5), **more):
        return json.dumps({"location": None, "attack_faction": a, "defend_faction": d, "attack_number_of_units": units[0], "defend_number_of_units": units[1],
                           "winner": winner, "ets": "2024-01-01 00:00:00.000", "its": "2024-01-01 00:00:01.000"} | more)
    rows = [payload("x", "y", 1), payload("y", "x", 1, (7, 9)), payload("x", "y", 0), payload("x", "x", 1), "{", payload("z", "x", 7)]
    spark.createDataFrame(list(enumerate(rows)), "seq long, payload string").write.parquet(str(tmp_path / "battles.parquet"))
    got = {(r.faction, r.opponent): tuple(r)[2:] for r in battles.faction_head_to_head(spark, str(tmp_path)).collect()}
    assert got == {("x", "y"): (3, 1, 1, 6.0, 6.0), ("y", "x"): (3, 1, 1, 6.0, 6.0), ("z", "x"): (1, 0, 1, None, None), ("x", "z"): (1, 0, 1, None, None)}


def test_pages_before_errors(spark, tmp_path):
    line = '{} - - [{:02d}/Feb/2024:{:02d}:00:00 +0000] "GET {} HTTP/1.1" {} 5'
    rows = [("192.0.2.1", 1, 1, "/b", 200), ("192.0.2.1", 1, 1, "/a", 304), ("192.0.2.1", 3, 1, "/x", 404), ("192.0.2.1", 3, 1, "/late", 200),
            ("192.0.2.2", 1, 0, "/x", 500), ("192.0.2.1", 4, 2, "/x", 404), ("192.0.2.1", 4, 3, "/x", 404)]
    spark.createDataFrame([(line.format(*r),) for r in rows], "line string").write.parquet(str(tmp_path / "access_log.parquet"))
    got = {tuple(r) for r in access.error_entry_pages(spark, str(tmp_path)).collect()}
    assert got == {("/a", "/x", 1, 1), (None, "/x", 1, 1), ("/late", "/x", 2, 1)}


def test_feature_jobs_keep_their_laws(spark, sf0001):
    rows = offers.offer_interactions(spark, sf0001).collect()
    assert len(rows) == offers.job_offers_ingest(spark, sf0001).count()
    for r in rows:
        codes = r.features[1:7]
        assert r.features[0] == 1 and r.features[7:] == [a * b for k, a in enumerate(codes) for b in codes[k + 1:]]
    assert {r.features[6] for r in rows} == set(range(len({r.month for r in rows})))
    counted = messages.bag_of_clusters(spark, sf0001).groupBy("msg_id").sum("n").collect()
    assert dict(map(tuple, counted)) == dict(map(tuple, messages.tokenize_messages(spark, sf0001).groupBy("msg_id").count().collect()))


def test_event_documents(spark, tmp_path):
    good = ('<log xmlns="urn:x"><string key="concept:name" value="default"/><trace><string key="claim_type" value="lost &amp; found"/></trace><trace>'
            '<string key="concept:name" value="c1"/><string key="concept:name" value="c2"/><event><string key="concept:name" value=" open "/>'
            '<date key="time:timestamp" value="2024-03-01T10:00:00.5+02:00"/><float key="cost" value="x"/></event><!-- note --><event/></trace></log>')
    files = [("a", good), ("b", good[:-9]), ("c", None), ("d", ""), ("e", good)]
    spark.createDataFrame(files, "file_name string, content string").write.parquet(str(tmp_path / "log_files.parquet"))
    got = sorted(eventlog.event_log_import(spark, str(tmp_path)).collect(), key=lambda r: (r.file_name, r.event_no))
    assert [(r.file_name, r.trace_no, r.event_no) for r in got] == [("a", 2, 1), ("a", 2, 2), ("e", 2, 1), ("e", 2, 2)]
    assert (got[0].case_id, got[0].activity, got[0].cost, got[1].activity) == ("c1", " open ", None, None)
    assert got[0].ts.replace(tzinfo=None) in (dt.datetime(2024, 3, 1, 8, 0, 0, 500000), dt.datetime.fromtimestamp(dt.datetime(2024, 3, 1, 8, 0, 0, 500000, dt.timezone.utc).timestamp()))


def test_bigrams_of_short_texts(spark):
    rows = spark.createDataFrame([([],), (["a"],), (["a", "b"],), (["a", "b", "c"],)], "t array<string>")
    assert [r[0] for r in rows.select(bigrams(rows.t)).collect()] == [[], [], ["a b"], ["a b", "b c"]]


def test_components_of_a_long_chain(spark):
    n = 600
    vertices = spark.range(n + 5)
    edges = spark.range(n - 1).selectExpr("id as src", "id + 1 as dst")
    labels = dict(map(tuple, connected_components(vertices, edges).collect()))
    assert labels == {k: 0 if k < n else k for k in range(n + 5)}

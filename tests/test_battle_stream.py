import os

from pyspark.sql import functions as F

from tessera.plans import battles as plans
from tessera.sources.tables import read_table
from tessera.streaming.battles import CLOSING_BATTLE, battle_stream, start_followed_by_next
from tessera.streaming.closing import closable, run_to_end


def _matches(rows):
    return sorted((r["location"], r["a_seq"], r["b_seq"]) for r in rows.collect())


def test_stream_equals_batch_after_a_restart(spark, sf001, tmp_path):
    raw = read_table(spark, sf001, "battles")
    folder, out, closing, ckpt = (str(tmp_path / x) for x in ("in", "out", "closing", "checkpoint"))
    half = raw.agg(F.expr("percentile(seq, 0.5)")).first()[0]
    raw.where(F.col("seq") <= half).coalesce(1).write.parquet(os.path.join(folder, "p0"))
    events = closable(battle_stream(spark, folder + "/p*"), closing)
    start = lambda: start_followed_by_next(events, out, ckpt)
    start().awaitTermination()
    raw.where(F.col("seq") > half).coalesce(1).write.parquet(os.path.join(folder, "p1"))
    run_to_end(spark, start, closing, CLOSING_BATTLE, "seq long, payload string")
    got = _matches(spark.read.parquet(out))
    assert got and got == _matches(plans.followed_by_next(spark, sf001))


def test_registered_job_loses_no_match(spark, sf0001):
    assert _matches(plans.battle_patterns_stream(spark, sf0001)) == _matches(plans.followed_by_next(spark, sf0001))

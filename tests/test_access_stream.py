import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from tessera.operators.alerts import alert_requests
from tessera.plans import access
from tessera.sources.access_log import parse_access_log
from tessera.streaming.access import _alert_step, line_stream, start_alert_stream
from tests.oracle import rows_of_spark


def _line(ip, minute, second, path="/a"):
    return f'{ip} - - [01/Mar/2024:10:{minute:02d}:{second:02d} +0000] "GET {path} HTTP/1.1" 200 10'


def test_stream_equals_batch_across_restart(spark):
    # Made-up log lines: one address bursts past the limit in one window.
    first = [_line("10.0.0.1", 1, s) for s in range(0, 40, 3)] + [_line("10.0.0.2", 2, 1)]
    second = [_line("10.0.0.1", 5, s) for s in range(0, 10)] + ["garbage line"]
    flush = [_line("10.0.0.9", 59, 0).replace("10:59", "23:59")]
    folder = tempfile.mkdtemp(prefix="alerts-in-")
    out = tempfile.mkdtemp(prefix="alerts-out-")
    ckpt = tempfile.mkdtemp(prefix="alerts-ckpt-")
    def add(i, lines):
        spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1).write.parquet(
            os.path.join(folder, f"part{i}"))

    add(0, first)
    add(1, second)
    start_alert_stream(line_stream(spark, folder + "/part*"), out, ckpt, delay="1 hour").awaitTermination()
    add(2, flush)
    start_alert_stream(line_stream(spark, folder + "/part*"), out, ckpt, delay="1 hour").awaitTermination()
    got = rows_of_spark(spark.read.parquet(out))
    batch_lines = spark.createDataFrame([(x,) for x in first + second + flush], "line string")
    want = alert_requests(parse_access_log(batch_lines, keep=["line"])).select(
        "ip", "ts", "method", "endpoint", F.col("alert_count").cast("bigint"))
    assert got == rows_of_spark(want)
    assert len(got) > 0


def test_job_writes_every_alert_of_the_log(spark, sf0001):
    got = rows_of_spark(access.access_alerts_stream(spark, sf0001))
    assert got and got == rows_of_spark(access.access_alerts(spark, sf0001))


class _State:
    """The state of one address, kept in memory."""

    exists, get, timeout, watermark = False, None, None, 0

    def update(self, value):
        self.exists, self.get = True, value

    def getCurrentWatermarkMs(self):
        return self.watermark

    def setTimeoutTimestamp(self, ms):
        self.timeout = ms


def test_requests_wait_in_state_without_data_frames(monkeypatch):
    # Made-up requests: two of the same moment, out of order, and one more after the watermark.
    batch = pd.DataFrame({"ts": pd.to_datetime([7, 5, 5, 9], unit="s"), "line": ["d", "c", "b", "e"], "method": "GET", "endpoint": ["/d", "/c", "/b", "/e"]})
    state, step = _State(), _alert_step(600, 1)
    none = batch.iloc[:0]
    with monkeypatch.context() as m:
        m.setattr(pd, "DataFrame", None)
        m.setattr(pd, "concat", None)
        assert list(step(("10.0.0.1",), iter([batch]), state)) == [] and state.timeout == 5001
    state.watermark = 8000
    (out,) = step(("10.0.0.1",), iter([none]), state)
    assert out["endpoint"].tolist() == ["/c", "/d"] and out["alert_count"].tolist() == [2, 3] and state.timeout == 9001
    assert state.get == (0, 3, 3, [9_000_000], ["e"], ["GET"], ["/e"])

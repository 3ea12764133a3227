"""Continuous access-log alerts with one keyed state function per address.

Counting per window and then joining the stream back to its own updating
count is not expressible as chained built-in stateful operators, so a single
``applyInPandasWithState`` step does both.  Rows are buffered in state until
the watermark passes them, then processed in (ts, line) order, which makes the
stream agree with the batch job for every row that is not later than the
watermark delay.  State per address is the current window, its count, the
latest over-limit count and the rows still waiting for the watermark.  Most
addresses have few rows, so these are handled as plain lists: building data
frames for each address would cost more than the rows themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tessera.sources.access_log import parse_access_log

#: Ends a finite run; its address has no other request.
CLOSING_LINE = '0.0.0.0 - - [01/Jan/2200:00:00:00 +0000] "GET / HTTP/1.1" 200 0'
OUTPUT_SCHEMA = "ip string, ts timestamp, method string, endpoint string, alert_count long"
STATE_SCHEMA = ("win long, cnt long, alert long, buf_ts array<long>, buf_line array<string>, "
                "buf_method array<string>, buf_endpoint array<string>")


def line_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema("line string").option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _alert_step(size_s: int, limit: int):
    size_us = size_s * 1_000_000

    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (ip,) = key
        win, cnt, alert, *buffered = state.get if state.exists else (None, 0, None, [], [], [], [])
        rows = list(zip(*buffered))
        for pdf in batches:
            if len(pdf):
                us = pdf["ts"].to_numpy("datetime64[us]").astype("int64")
                rows += zip(us.tolist(), pdf["line"].tolist(), pdf["method"].tolist(), pdf["endpoint"].tolist())
        watermark_us = state.getCurrentWatermarkMs() * 1000
        ready = sorted(r for r in rows if r[0] <= watermark_us)
        waiting = [r for r in rows if r[0] > watermark_us]
        out_ts, out_method, out_endpoint, out_alert = [], [], [], []
        for us, _, method, endpoint in ready:
            w = us - us % size_us
            if w != win:
                win, cnt = w, 0
            cnt += 1
            if cnt > limit:
                alert = cnt
            if alert is not None:
                out_ts.append(us); out_method.append(method); out_endpoint.append(endpoint)
                out_alert.append(alert)
        state.update((win, cnt, alert, *([r[i] for r in waiting] for i in range(4))))
        if waiting:
            state.setTimeoutTimestamp(min(r[0] for r in waiting) // 1000 + 1)
        if out_ts:
            yield pd.DataFrame({"ip": ip, "ts": pd.to_datetime(out_ts, unit="us"), "method": out_method,
                                "endpoint": out_endpoint, "alert_count": out_alert})

    return step


def start_alert_stream(lines: DataFrame, out: str, checkpoint: str, delay: str = "2 days",
                       size_s: int = 600, limit: int = 10, available_now: bool = True) -> StreamingQuery:
    """Parse a stream of log lines, drop bad ones and append alerts to a parquet folder."""
    requests = parse_access_log(lines, keep=["line"]).select("ip", "ts", "line", "method", "endpoint")
    alerts = (requests.withWatermark("ts", delay).groupBy("ip")
              .applyInPandasWithState(_alert_step(size_s, limit), OUTPUT_SCHEMA, STATE_SCHEMA, "append",
                                      GroupStateTimeout.EventTimeTimeout))
    writer = (alerts.writeStream.format("parquet").option("path", out)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

"""Jobs over web-server access log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scans import chunked_running, time_bucket
from tessera.operators import alerts
from tessera.session import ensure_utc, scratch_path
from tessera.sources.access_log import REQUEST_COLS, parse_access_log as parse
from tessera.sources.tables import read_table, stream_table
from tessera.streaming import access as stream
from tessera.streaming.closing import closable, run_to_end


def _requests(spark: SparkSession, data_dir: str, keep=None) -> DataFrame:
    ensure_utc(spark)
    return parse(read_table(spark, data_dir, "access_log"), keep=keep)


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return _requests(spark, data_dir).select(*REQUEST_COLS)


def hot_ip_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.hot_keys(_requests(spark, data_dir))


def hot_ip_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.latest_hot_window(alerts.hot_keys(_requests(spark, data_dir)))


def access_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact alert rows over the whole log, ordered by (ts, line)."""
    d = alerts.alert_requests(_requests(spark, data_dir, keep=["line"]))
    return d.select("ip", "ts", "method", "endpoint", F.col("alert_count").cast("bigint"))


def access_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert stream over the stored log to its end and read the folder that it writes."""
    ensure_utc(spark)
    out = scratch_path(spark, "access-alerts")
    lines = closable(stream_table(spark, data_dir, "access_log", "line string"), f"{out}/closing")
    run_to_end(spark, lambda: stream.start_alert_stream(lines, f"{out}/alerts", f"{out}/checkpoint"), f"{out}/closing",
               (stream.CLOSING_LINE,), "line string")
    return spark.read.schema(stream.OUTPUT_SCHEMA).parquet(f"{out}/alerts")


_REQ_SQL = r"""
WITH m AS (
  SELECT line, regexp_extract(line, '^(\S+) (\S+) (\S+) \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{1,2}:\d{2}:\d{2} [+-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+)',
         ['ip', 'client', 'usr', 'tm', 'method', 'endpoint', 'protocol', 'status', 'size']) AS g
  FROM access_log
  WHERE regexp_matches(line, '^(\S+) (\S+) (\S+) \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{1,2}:\d{2}:\d{2} [+-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+)')
), r AS (
  SELECT line, g.ip, g.client, g.usr AS "user", CAST(try_strptime(g.tm, '%d/%b/%Y:%-H:%M:%S %z') AS TIMESTAMP) AS ts,
         g.method, g.endpoint, g.protocol, CAST(g.status AS INTEGER) AS status, TRY_CAST(g.size AS BIGINT) AS size
  FROM m
), req AS (SELECT * FROM r WHERE ts IS NOT NULL AND size IS NOT NULL)"""

PARSE_ACCESS_LOG_SQL = _REQ_SQL + """
SELECT ip, client, "user", ts, method, endpoint, protocol, status, size FROM req
"""

HOT_IP_WINDOWS_SQL = _REQ_SQL + """
SELECT ip, make_timestamp(CAST(floor(epoch_us(ts) / 600000000) AS BIGINT) * 600000000) AS window_start,
       make_timestamp(CAST(floor(epoch_us(ts) / 600000000) AS BIGINT) * 600000000 + 600000000) AS window_end,
       count(*) AS requests
FROM req GROUP BY ALL HAVING count(*) > 10
"""

HOT_IP_LATEST_SQL = _REQ_SQL + """
, hw AS (
  SELECT ip, make_timestamp(CAST(floor(epoch_us(ts) / 600000000) AS BIGINT) * 600000000) AS window_start, count(*) AS requests
  FROM req GROUP BY ALL HAVING count(*) > 10
)
SELECT ip, max(window_start) AS window_start, arg_max(requests, window_start) AS requests FROM hw GROUP BY ip
"""

ACCESS_ALERTS_SQL = _REQ_SQL + """
, c AS (
  SELECT *, row_number() OVER (PARTITION BY ip, CAST(floor(epoch_us(ts) / 600000000) AS BIGINT) ORDER BY ts, line) AS rc FROM req
), a AS (
  SELECT *, last(CASE WHEN rc > 10 THEN rc END IGNORE NULLS) OVER (PARTITION BY ip ORDER BY ts, line, rc
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS alert_count FROM c
)
SELECT ip, ts, method, endpoint, alert_count FROM a WHERE alert_count IS NOT NULL
"""


def error_entry_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For failed requests, the page that the same address had fetched last before."""
    requests = _requests(spark, data_dir).select("ip", "ts", "endpoint", (F.col("status") >= 400).alias("failed"))
    # One row per moment with fetches; failures of the same moment come first, so they see earlier ones only.
    fetched = requests.where(~F.col("failed")).groupBy("ip", "ts").agg(F.min("endpoint").alias("page")).select(
        "ip", "ts", F.lit(1).alias("kind"), "page", F.lit(None).cast("string").alias("endpoint"))
    failed = requests.where("failed").select("ip", "ts", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("page"), "endpoint")
    rows = chunked_running(fetched.unionByName(failed), ["ip"], ["ts", "kind"], time_bucket("ts", 86400), F.col("page"), "last", "from_endpoint")
    return rows.where("kind = 0").groupBy("from_endpoint", "endpoint").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("ip").alias("addresses"))

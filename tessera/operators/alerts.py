"""Request-rate alerts: hot keys in tumbling windows and the requests of hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.scans import chunked_running, time_bucket
from tessera.operators.prices import epoch_window_start


def hot_keys(requests: DataFrame, key: str = "ip", time: str = "ts", size_s: int = 600,
             limit: int = 10) -> DataFrame:
    """Keys with more than ``limit`` rows in an epoch-aligned tumbling window."""
    size_us = size_s * 1_000_000
    return (requests.withColumn("window_start", epoch_window_start(time, size_us))
            .groupBy(key, "window_start").agg(F.count(F.lit(1)).alias("requests"))
            .where(F.col("requests") > limit)
            .withColumn("window_end", F.col("window_start") + F.make_dt_interval(secs=F.lit(float(size_s))))
            .select(key, "window_start", "window_end", "requests"))


def latest_hot_window(hot: DataFrame, key: str = "ip") -> DataFrame:
    """The most recent over-limit window per key (a changelog reduced to its newest value)."""
    return (hot.groupBy(key).agg(F.max_by(F.struct("window_start", "requests"), "window_start").alias("h"))
            .select(key, "h.window_start", "h.requests"))


def alert_requests(requests: DataFrame, key: str = "ip", time: str = "ts", tie: str = "line",
                   size_s: int = 600, limit: int = 10, chunk_s: float = 86_400.0) -> DataFrame:
    """Requests of a key from its first over-limit request on, with the latest over-limit count.

    The running count is per (key, window), which bounds every window task.  The
    never-clearing flag is a running last-non-null per key, chunked by day so a
    key that sends a third of the traffic is still split across tasks.
    """
    d = requests.withColumn("_w", epoch_window_start(time, size_s * 1_000_000))
    w = Window.partitionBy(key, "_w").orderBy(time, tie).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("running_count", F.count(F.lit(1)).over(w))
    d = chunked_running(d, [key], [time, tie, "running_count"], time_bucket(time, chunk_s),
                        F.when(F.col("running_count") > limit, F.col("running_count")), "last", "alert_count")
    return d.where(F.col("alert_count").isNotNull()).drop("_w")

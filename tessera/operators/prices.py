"""Price-bar and price-alert aggregates over typed ticks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_US = 86_400_000_000


def epoch_window_start(ts: str | Column, size_us: int) -> Column:
    """Start of the tumbling window of ``size_us`` microseconds aligned to 1970-01-01 UTC."""
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(size_us)))


def enrich_with_symbols(ticks_df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Stream-static inner join on the exact stock text; unknown stocks disappear.

    The symbol listing does not grow with the data, so Spark's size-checked
    broadcast (AQE) applies; no hint is forced.
    """
    names = symbols.select(F.col("symbol").alias("stock"), F.col("security_name").alias("company_name"))
    return ticks_df.join(names, "stock", "inner")


def bar_partials(ticks_df: DataFrame, size_days: int = 30) -> DataFrame:
    """Mergeable per-window partial bars: sum and count of close, min low, max high, volume."""
    return (ticks_df
            .withColumn("window_start", epoch_window_start("ts", size_days * DAY_US))
            .groupBy("window_start", "stock", "company_name")
            .agg(F.sum("close").alias("sum_close"), F.count("close").alias("n_close"),
                 F.min("low").alias("min_low"), F.max("high").alias("max_high"),
                 F.sum("volume").alias("total_volume")))


def merge_bar_partials(parts: DataFrame) -> DataFrame:
    return (parts.groupBy("window_start", "stock", "company_name")
            .agg(F.sum("sum_close").alias("sum_close"), F.sum("n_close").alias("n_close"),
                 F.min("min_low").alias("min_low"), F.max("max_high").alias("max_high"),
                 F.sum("total_volume").alias("total_volume")))


def finish_bars(parts: DataFrame, size_days: int = 30) -> DataFrame:
    return parts.select(
        "window_start",
        (F.col("window_start") + F.make_interval(days=F.lit(size_days))).alias("window_end"),
        "stock", "company_name",
        (F.col("sum_close") / F.col("n_close")).alias("avg_close"),
        "min_low", "max_high", F.col("total_volume").cast("bigint").alias("total_volume"))


def window_bars(ticks_df: DataFrame, size_days: int = 30) -> DataFrame:
    """Tumbling ``size_days`` bars per stock: mean close, min low, max high, total volume."""
    return finish_bars(bar_partials(ticks_df, size_days), size_days)


def range_partials(ticks_df: DataFrame, days: int = 7) -> DataFrame:
    """min low / max high per sliding window of ``days`` days stepping one day.

    Each tick is copied into its ``days`` windows; the aggregate combines map-side,
    so a heavily traded stock does not skew the shuffle.
    """
    us = F.unix_micros("ts")
    day_start = us - F.pmod(us, F.lit(DAY_US))
    return (ticks_df
            .withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
            .withColumn("window_start", F.timestamp_micros(day_start - F.col("_k") * F.lit(DAY_US)))
            .groupBy("window_start", "stock", "company_name")
            .agg(F.min("low").alias("min_low"), F.max("high").alias("max_high")))


def range_anomalies(parts: DataFrame, days: int = 7, pct: float = 40.0) -> DataFrame:
    """Windows where ``max_high / min_low >= 1 + pct/100``; ``min_low <= 0`` never qualifies."""
    ratio = F.col("max_high") / F.col("min_low")
    return (parts.where((F.col("min_low") > 0) & (ratio >= F.lit(1 + pct / 100.0)))
            .select("window_start",
                    (F.col("window_start") + F.make_interval(days=F.lit(days))).alias("window_end"),
                    "stock", "company_name", "min_low", "max_high", ratio.alias("high_to_low")))


def alert_messages(alerts: DataFrame) -> DataFrame:
    """Key ``stock,window_start`` and the row as a JSON value, as a message sink expects."""
    key = F.concat_ws(",", F.col("stock"), F.date_format("window_start", "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    return alerts.select(key.alias("key"), F.to_json(F.struct("*")).alias("value"))


def latest_per_key(ticks_df: DataFrame, key: str = "stock") -> DataFrame:
    """Newest tick per stock (greatest ts, then greatest msg_id); an algebraic max_by."""
    best = F.max_by(F.struct("msg_id", "ts", "close"), F.struct("ts", "msg_id"))
    return ticks_df.groupBy(key).agg(best.alias("t")).select(key, "t.msg_id", "t.ts", "t.close")


def running_counts(ticks_df: DataFrame, key: str = "stock") -> DataFrame:
    """Ticks per stock with rank = 1 + stocks with more ticks.

    The rank comes from the histogram of distinct counts, joined back.
    """
    from tessera.functions.ranking import rank_by_count
    counts = ticks_df.groupBy(key).agg(F.count(F.lit(1)).alias("ticks"))
    return rank_by_count(counts, "ticks").select(key, "ticks", "rank")


def nth_per_window(ticks_df: DataFrame, n: int = 3, days: int = 7) -> DataFrame:
    """The tick with the n-th highest turnover (close * volume) per ``days``-day batch."""
    w = Window.partitionBy("batch_start").orderBy(F.col("turnover").desc(), F.col("msg_id").asc())
    return (ticks_df
            .withColumn("batch_start", epoch_window_start("ts", days * DAY_US))
            .withColumn("turnover", F.col("close") * F.col("volume"))
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == n)
            .select("batch_start", "msg_id", "stock", "ts", "turnover"))


def unlisted_ticks(ticks_df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Per stock text with no exact symbol match: tick count and first/last ts.

    Aggregates first, so the anti join sees one row per stock text.
    """
    per_stock = ticks_df.groupBy("stock").agg(F.count(F.lit(1)).alias("ticks"),
                                              F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    listed = symbols.select(F.col("symbol").alias("stock"))
    return per_stock.join(listed, "stock", "left_anti")


def never_traded(symbols: DataFrame, ticks_df: DataFrame) -> DataFrame:
    traded = ticks_df.select(F.col("stock").alias("symbol")).distinct()
    return (symbols.where(F.col("symbol").isNotNull()).join(traded, "symbol", "left_anti")
            .groupBy("symbol").agg(F.first("security_name").alias("security_name")))

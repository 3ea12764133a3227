"""Stream jobs over price messages: 30-day bars, sliding range alerts, running counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.ranking import rank_by_count
from tessera.operators.prices import (alert_messages, bar_partials, finish_bars, merge_bar_partials,
                                      range_anomalies, range_partials)
from tessera.sources.prices import PRICE_LINE_SCHEMA, ticks
from tessera.streaming.windowed_state import WindowStateWriter, read_window_table


def price_line_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Price messages as a stream with a fixed schema (a file stand-in for a topic)."""
    reader = spark.readStream.schema(PRICE_LINE_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_price_bars(stream: DataFrame, symbols: DataFrame, out: str, checkpoint: str,
                     size_days: int = 30, delay_days: float = 1.0, available_now: bool = True,
                     processing_time: str | None = None) -> StreamingQuery:
    """Upsert 30-day bars per listed stock into the versioned table at ``out``."""
    handler = WindowStateWriter(out, symbols, lambda t: bar_partials(t, size_days), merge_bar_partials,
                                window_days=size_days, delay_days=delay_days)
    return _start(stream, handler, checkpoint, available_now, processing_time)


def read_price_bars(spark: SparkSession, out: str, size_days: int = 30) -> DataFrame:
    return finish_bars(read_window_table(spark, out), size_days)


def _merge_ranges(parts: DataFrame) -> DataFrame:
    return (parts.groupBy("window_start", "stock", "company_name")
            .agg(F.min("min_low").alias("min_low"), F.max("max_high").alias("max_high")))


def start_range_alerts(stream: DataFrame, symbols: DataFrame, out: str, checkpoint: str,
                       days: int = 7, pct: float = 40.0, delay_days: float = 1.0,
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Sliding-window range alerts, each published as a keyed JSON message under ``out/messages``."""

    def publish(touched_state: DataFrame, spark: SparkSession, epoch: int) -> None:
        alerts = range_anomalies(touched_state.drop("is_closed"), days, pct)
        alert_messages(alerts).write.mode("overwrite").json(f"{out.rstrip('/')}/messages/epoch={epoch}")

    handler = WindowStateWriter(f"{out.rstrip('/')}/windows", symbols, lambda t: range_partials(t, days),
                                _merge_ranges, window_days=days, delay_days=delay_days, publish=publish)
    return _start(stream, handler, checkpoint, available_now, processing_time)


def read_range_alerts(spark: SparkSession, out: str, days: int = 7, pct: float = 40.0) -> DataFrame:
    return range_anomalies(read_window_table(spark, f"{out.rstrip('/')}/windows"), days, pct)


def start_running_counts(stream: DataFrame, out: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Complete-mode running tick counts per stock, rewritten after every batch."""
    counts = ticks(stream).groupBy("stock").agg(F.count(F.lit(1)).alias("ticks"))

    def rewrite(batch: DataFrame, epoch: int) -> None:
        """Write the whole table anew under its own epoch; a repeated epoch replaces itself."""
        batch.persist()  # ranking reads it twice
        rank_by_count(batch, "ticks").write.mode("overwrite").parquet(f"{out.rstrip('/')}/epoch={epoch}")
        batch.unpersist()

    writer = (counts.writeStream.outputMode("complete").foreachBatch(rewrite)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_running_counts(spark: SparkSession, out: str) -> DataFrame:
    """The table of the last complete micro-batch: stock, ticks, rank."""
    rows = spark.read.schema("stock string, ticks long, rank int, epoch long").parquet(out)
    last = rows.agg(F.max("epoch")).first()[0]
    return rows.where(F.col("epoch") == F.lit(last)).select("stock", "ticks", "rank")

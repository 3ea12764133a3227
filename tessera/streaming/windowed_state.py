"""Exactly-once window state for tick streams, kept as versioned tables.

Spark's watermark drops rows per micro-batch, not per row, so it cannot express
"late means more than one day before the greatest date of all earlier ticks".
This writer keeps that rule exact: each micro-batch reads the previous
version's window state and clock, drops late ticks with a parallel running
maximum seeded by the clock, merges its partial aggregates and writes a new
version under ``epoch=<batch id>``.  A replayed batch id overwrites its own
version, so a restart neither loses nor double-counts rows.  Windows whose end
lies before ``max ts - delay`` can no longer change; they are written once with
``is_closed`` and leave the open state, which keeps state bounded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.prices import drop_late_ticks, ticks


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


class WindowStateWriter:
    """``foreachBatch`` handler merging keyed window partials into versioned state."""

    def __init__(self, out: str, symbols: DataFrame,
                 make_partials: Callable[[DataFrame], DataFrame],
                 merge: Callable[[DataFrame], DataFrame],
                 window_days: int, delay_days: float = 1.0,
                 publish: Callable[[DataFrame, DataFrame, int], None] | None = None):
        self.out = out.rstrip("/")
        self.symbols = symbols
        self.make_partials = make_partials
        self.merge = merge
        self.window_days = window_days
        self.delay_days = delay_days
        self.publish = publish

    def _previous_epoch(self, spark: SparkSession, epoch: int) -> int | None:
        clock = _read_or_none(spark, f"{self.out}/clock")
        if clock is None:
            return None
        return clock.where(F.col("epoch") < epoch).agg(F.max("epoch")).first()[0]

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        prev = self._previous_epoch(spark, epoch)
        prior_max = None
        open_state = None
        if prev is not None:
            prior_max = (spark.read.parquet(f"{self.out}/clock").where(F.col("epoch") == prev)
                         .first()["max_ts"])
            open_state = (spark.read.parquet(f"{self.out}/state").where(F.col("epoch") == prev)
                          .where(~F.col("is_closed")).drop("epoch", "is_closed"))
        typed = ticks(batch).persist()
        batch_max = typed.agg(F.max("ts")).first()[0]
        seed = F.lit(prior_max).cast("timestamp") if prior_max is not None else None
        accepted = drop_late_ticks(typed, self.delay_days, prior_max=seed)
        named = accepted.join(
            self.symbols.select(F.col("symbol").alias("stock"), F.col("security_name").alias("company_name")),
            "stock")
        parts = self.make_partials(named)
        merged = self.merge(parts if open_state is None else open_state.unionByName(parts))
        maxima = [m for m in (prior_max, batch_max) if m is not None]
        new_max = max(maxima) if maxima else None
        if new_max is not None:
            cutoff = F.lit(new_max).cast("timestamp") - F.make_dt_interval(secs=F.lit(self.delay_days * 86400.0))
            window_end = F.col("window_start") + F.make_interval(days=F.lit(self.window_days))
            merged = merged.withColumn("is_closed", window_end <= cutoff)
        else:
            merged = merged.withColumn("is_closed", F.lit(False))
        merged.write.mode("overwrite").parquet(f"{self.out}/state/epoch={epoch}")
        if self.publish is not None:
            state = spark.read.parquet(f"{self.out}/state/epoch={epoch}")
            touched = parts.select("window_start", "stock").distinct()
            self.publish(state.join(touched, ["window_start", "stock"], "left_semi"), spark, epoch)
        (spark.createDataFrame([(new_max,)], "max_ts timestamp")
         .write.mode("overwrite").parquet(f"{self.out}/clock/epoch={epoch}"))
        typed.unpersist()


def read_window_table(spark: SparkSession, out: str) -> DataFrame:
    """Current table: every closed window plus the open windows of the last version."""
    out = out.rstrip("/")
    last = spark.read.parquet(f"{out}/clock").agg(F.max("epoch")).first()[0]
    state = spark.read.parquet(f"{out}/state")
    # A version without its clock was cut off between the two writes and will be written again.
    whole = state.where(F.col("epoch") <= last)
    return whole.where(F.col("is_closed") | (F.col("epoch") == last)).drop("epoch", "is_closed")

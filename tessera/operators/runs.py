"""Roll-ups of evolutionary run logs: one row per (config, run, gen)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def run_curves(log: DataFrame) -> DataFrame:
    g = log.groupBy("config", "gen").agg(F.count(F.lit(1)).alias("runs"), F.avg("max").alias("mean_max"),
                                         F.stddev_samp("max").alias("std_max"))
    return (g.withColumn("band_low", F.col("mean_max") - F.col("std_max") / 2)
            .withColumn("band_high", F.col("mean_max") + F.col("std_max") / 2))


def best_per_run(log: DataFrame) -> DataFrame:
    best = log.groupBy("config", "run").agg(F.max("max").alias("best"))
    return best.groupBy("config").agg(
        F.count(F.lit(1)).alias("runs"), F.avg("best").alias("mean_best"), F.stddev_samp("best").alias("std_best"),
        F.min("best").alias("min_best"), F.percentile("best", 0.5).alias("median_best"), F.max("best").alias("max_best"))


def running_evaluations(log: DataFrame) -> DataFrame:
    w = Window.partitionBy("run").orderBy("gen").rowsBetween(Window.unboundedPreceding, 0)
    return log.select("run", "gen", F.sum("nevals").over(w).cast("bigint").alias("cum_evals"))


def steps_to_target(log: DataFrame) -> DataFrame:
    best = log.groupBy("run").agg(F.max("max").alias("best"))
    target = best.agg(F.min("best").alias("_t"))
    hit = log.crossJoin(F.broadcast(target)).where(F.col("max") >= F.col("_t"))
    return hit.groupBy("run", "config").agg((F.min("gen") + 1).cast("int").alias("steps"))


def improvement_rate(log: DataFrame) -> DataFrame:
    here = log.select("config", "run", "gen", F.greatest(F.col("max"), F.lit(0.0)).alias("before"))
    nxt = log.select("run", (F.col("gen") - 1).alias("gen"), F.greatest(F.col("max"), F.lit(0.0)).alias("after"))
    steps = here.join(nxt, ["run", "gen"])
    return steps.groupBy("config").agg(
        F.count(F.lit(1)).alias("steps"), (100.0 * F.avg((F.col("after") > F.col("before")).cast("double"))).alias("pct"))


def binned_curves(log: DataFrame, k: int = 4) -> DataFrame:
    bounds = log.groupBy("config").agg(F.min("avg").alias("_lo"), F.max("avg").alias("_hi"))
    raw = F.ceil(F.lit(k) * (F.col("avg") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))
    binned = log.join(bounds, "config").withColumn(
        "bin", F.when(F.col("_hi") == F.col("_lo"), 1).otherwise(F.greatest(raw, F.lit(1))).cast("int"))
    return binned.groupBy("config", "bin", "gen").agg(
        F.count(F.lit(1)).alias("n"), F.avg("max").alias("mean_max"), F.stddev_samp("max").alias("std_max"))

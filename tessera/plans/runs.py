"""Jobs over the evolutionary run log (exact repeated rows collapse first)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import runs
from tessera.sources.tables import read_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_log").dropDuplicates()


def run_curves(spark, data_dir):
    return runs.run_curves(_log(spark, data_dir))


def best_per_run(spark, data_dir):
    return runs.best_per_run(_log(spark, data_dir))


def running_evaluations(spark, data_dir):
    return runs.running_evaluations(_log(spark, data_dir))


def steps_to_target(spark, data_dir):
    return runs.steps_to_target(_log(spark, data_dir))


def improvement_rate(spark, data_dir):
    return runs.improvement_rate(_log(spark, data_dir))


def binned_curves(spark, data_dir):
    return runs.binned_curves(_log(spark, data_dir))


_LOG_SQL = "WITH l AS (SELECT DISTINCT * FROM run_log)"

RUN_CURVES_SQL = _LOG_SQL + """
SELECT config, gen, count(*) AS runs, avg(max) AS mean_max, stddev_samp(max) AS std_max,
       avg(max) - stddev_samp(max) / 2 AS band_low, avg(max) + stddev_samp(max) / 2 AS band_high
FROM l GROUP BY config, gen
"""

BEST_PER_RUN_SQL = _LOG_SQL + """
, b AS (SELECT config, run, max(max) AS best FROM l GROUP BY ALL)
SELECT config, count(*) AS runs, avg(best) AS mean_best, stddev_samp(best) AS std_best, min(best) AS min_best,
       quantile_cont(best, 0.5) AS median_best, max(best) AS max_best FROM b GROUP BY config
"""

RUNNING_EVALUATIONS_SQL = _LOG_SQL + """
SELECT run, gen, sum(nevals) OVER (PARTITION BY run ORDER BY gen) AS cum_evals FROM l
"""

STEPS_TO_TARGET_SQL = _LOG_SQL + """
, t AS (SELECT min(best) AS target FROM (SELECT run, max(max) AS best FROM l GROUP BY run))
SELECT run, config, CAST(min(gen) + 1 AS INTEGER) AS steps FROM l, t WHERE max >= target GROUP BY run, config
"""

IMPROVEMENT_RATE_SQL = _LOG_SQL + """
SELECT a.config, count(*) AS steps, 100.0 * avg(CASE WHEN greatest(b.max, 0) > greatest(a.max, 0) THEN 1.0 ELSE 0.0 END) AS pct
FROM l a JOIN l b ON a.run = b.run AND b.gen = a.gen + 1 GROUP BY a.config
"""

BINNED_CURVES_SQL = _LOG_SQL + """
, b AS (SELECT config, min(avg) AS lo, max(avg) AS hi FROM l GROUP BY config),
x AS (SELECT l.*, CAST(CASE WHEN hi = lo THEN 1 ELSE greatest(ceil(4 * (avg - lo) / (hi - lo)), 1) END AS INTEGER) AS bin
      FROM l JOIN b USING (config))
SELECT config, bin, gen, count(*) AS n, avg(max) AS mean_max, stddev_samp(max) AS std_max FROM x GROUP BY ALL
"""

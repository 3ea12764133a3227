"""Table sinks: validated rows to one table, rejected rows with their reason to a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_validated(df: DataFrame, good_path: str, quarantine_path: str, status: str = "status",
                    good_cols: list[str] | None = None, raw_cols: list[str] | None = None,
                    fmt: str = "parquet") -> None:
    """Write ``status = 'ok'`` rows to ``good_path`` and the rest to ``quarantine_path``.

    The input is cached once so the two writes do not recompute the parse.
    """
    cached = df.persist()
    try:
        good = cached.where(F.col(status) == "ok")
        bad = cached.where(F.col(status) != "ok")
        (good.select(*good_cols) if good_cols else good).write.mode("overwrite").format(fmt).save(good_path)
        (bad.select(*raw_cols, status) if raw_cols else bad).write.mode("overwrite").format(fmt).save(quarantine_path)
    finally:
        cached.unpersist()


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)

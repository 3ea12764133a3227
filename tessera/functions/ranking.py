"""Ranks over large tables without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_by_count(df: DataFrame, value: str, name: str = "rank", by: Sequence[str] = ()) -> DataFrame:
    """``1 + number of rows (within ``by``) with a greater ``value````.

    The window runs over the distinct values with their multiplicities, which
    is far smaller than the table, and the ranks are joined back.
    """
    by = list(by)
    hist = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_m"))
    above = Window.partitionBy(*by).orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(*by, value, (F.coalesce(F.sum("_m").over(above), F.lit(0)) + 1).cast("int").alias(name))
    return df.join(ranks, [*by, value])

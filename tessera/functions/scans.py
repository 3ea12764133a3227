"""Ordered scans that stay parallel when one key holds a large share of the rows.

A plain ``Window.partitionBy(key).orderBy(...)`` puts every row of a key into one
task.  The helpers here split each key's sequence into chunks (a bucket column
that is monotone in the order, e.g. a time bucket), run the window inside each
(key, chunk), and carry the state of earlier chunks in from a small per-chunk
summary table.  The result equals the single-window result exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CHUNK = "_chunk"


def time_bucket(col: str | Column, seconds: float) -> Column:
    """Bucket number of a timestamp: floor(epoch microseconds / size)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(F.unix_micros(c) / F.lit(int(seconds * 1_000_000))).cast("long")


def _ordered(order: Sequence[str], descending: bool) -> list[Column]:
    return [F.col(c).desc() if descending else F.col(c).asc() for c in order]


def _join_chunks(d: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    return d.join(summary, [*keys, _CHUNK], "left")


def chunked_index(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                  name: str = "idx") -> DataFrame:
    """1-based position of each row within its keys under a unique ``order``.

    ``bucket`` must be non-decreasing in ``order`` within a key; keys must not be null.
    """
    keys = list(keys)
    d = df.withColumn(_CHUNK, bucket)
    local = F.row_number().over(Window.partitionBy(*keys, _CHUNK).orderBy(*_ordered(order, False)))
    counts = d.groupBy(*keys, _CHUNK).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, _CHUNK, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (_join_chunks(d.withColumn("_local", local), offsets, keys)
            .withColumn(name, (F.col("_local") + F.col("_off")).cast("long"))
            .drop("_local", "_off", _CHUNK))


def chunked_running(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                    value: Column, how: str, name: str, inclusive: bool = True,
                    descending: bool = False) -> DataFrame:
    """Running ``sum``/``max``/``min``/``last`` (last non-null) of ``value`` per key.

    With ``inclusive=False`` the current row is left out.  With ``descending=True``
    the scan runs from the end, so ``last`` gives the nearest later non-null value.
    """
    keys = list(keys)
    d = df.withColumn(_CHUNK, bucket).withColumn("_v", value)
    upper = 0 if inclusive else -1
    inner = (Window.partitionBy(*keys, _CHUNK).orderBy(*_ordered(order, descending))
             .rowsBetween(Window.unboundedPreceding, upper))
    chunk_order = F.col(_CHUNK).desc() if descending else F.col(_CHUNK).asc()
    outer = Window.partitionBy(*keys).orderBy(chunk_order).rowsBetween(Window.unboundedPreceding, -1)
    if how == "sum":
        local, summary, carry = F.sum("_v").over(inner), F.sum("_v"), F.sum("_s").over(outer)
    elif how == "max":
        local, summary, carry = F.max("_v").over(inner), F.max("_v"), F.max("_s").over(outer)
    elif how == "min":
        local, summary, carry = F.min("_v").over(inner), F.min("_v"), F.min("_s").over(outer)
    elif how == "last":
        local = F.last("_v", ignorenulls=True).over(inner)
        pos = F.struct(*[F.col(c) for c in order])
        summary = (F.min_by if descending else F.max_by)("_v", F.when(F.col("_v").isNotNull(), pos))
        carry = F.last("_s", ignorenulls=True).over(outer)
    else:
        raise ValueError(f"unknown running aggregate {how!r}")
    chunks = d.groupBy(*keys, _CHUNK).agg(summary.alias("_s"))
    carried = chunks.select(*keys, _CHUNK, carry.alias("_c"))
    out = _join_chunks(d.withColumn("_l", local), carried, keys)
    if how == "sum":
        combined = F.coalesce(F.col("_l"), F.lit(0)) + F.coalesce(F.col("_c"), F.lit(0))
    elif how == "max":
        combined = F.greatest("_l", "_c")
    elif how == "min":
        combined = F.least("_l", "_c")
    else:
        combined = F.coalesce("_l", "_c")
    return out.withColumn(name, combined).drop("_v", "_l", "_c", _CHUNK)


def shifted(df: DataFrame, keys: Sequence[str], idx: str, offset: int, cols: Sequence[str],
            prefix: str) -> DataFrame:
    """Attach the columns of the row ``offset`` positions away within the same keys.

    An equi-join on (keys, index) spreads even a single hot key across all tasks,
    unlike ``lead``/``lag`` over a key-partitioned window.
    """
    other = df.select(*[F.col(k) for k in keys], (F.col(idx) - F.lit(offset)).alias(idx),
                      *[F.col(c).alias(f"{prefix}{c}") for c in cols])
    return df.join(other, [*keys, idx], "left")

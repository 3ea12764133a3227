"""Joins and set operations whose semantics need more than one built-in call."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.scans import chunked_running


def select_columns(df: DataFrame, pattern: str | None = None, types: Sequence[str] | None = None, drop: bool = False) -> DataFrame:
    """Columns whose name holds a match of ``pattern`` and whose type is one of ``types`` (``double``, ``array`` ...).

    A condition that is None always holds.  With ``drop`` these columns go and the others stay.
    """
    def wanted(field) -> bool:
        return (pattern is None or re.search(pattern, field.name) is not None) and (types is None or field.dataType.typeName() in types)

    return df.select(*[F.col(f"`{f.name.replace('`', '``')}`") for f in df.schema.fields if wanted(f) != drop])


def lookup(df: DataFrame, dim: DataFrame, on: str, value: str, default) -> DataFrame:
    """Left lookup of ``value`` in ``dim`` with a fallback when the key is missing."""
    return df.join(dim.select(on, F.col(value).alias("_v")), on, "left").withColumn(
        value, F.coalesce(F.col("_v"), F.lit(default))).drop("_v")


def asof_join(events: DataFrame, updates: DataFrame, key: str, order: Sequence[str], value: str,
              bucket: Column) -> DataFrame:
    """Each event with the latest update value of its key at or before it; events with none are dropped.

    Both sides are unioned and scanned once in order with a chunked running
    last-non-null, so a key with most of the traffic is still split over tasks.
    Updates sort before events with the same order values.
    """
    u = updates.select(key, *order, F.col(value).alias("_val"), F.lit(0).alias("_side"))
    e = events.withColumn("_val", F.lit(None).cast(updates.schema[value].dataType)).withColumn("_side", F.lit(1))
    both = e.unionByName(u, allowMissingColumns=True)
    scanned = chunked_running(both, [key], [*order, "_side"], bucket, F.col("_val"), "last", value)
    return scanned.where((F.col("_side") == 1) & F.col(value).isNotNull()).drop("_val", "_side")


def union_all(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Append tables by column name, keeping duplicates; missing columns become null."""
    out = first
    for o in others:
        out = out.unionByName(o, allowMissingColumns=True)
    return out


def intersect_keys(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    return a.select(*keys).intersect(b.select(*keys))


def except_keys(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    return a.select(*keys).subtract(b.select(*keys))

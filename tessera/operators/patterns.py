"""Event-pattern matching over ordered event tables.

Each operator takes a key (``by``), a unique order (column names), boolean
flag columns for the pattern letters, and a ``bucket`` column monotone in the
order that splits a key's sequence into chunks.  Scans run per (key, chunk)
with carried state (see :mod:`tessera.functions.scans`), and positional steps
are equi-joins on a dense per-key index, so one busy key stays parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.scans import chunked_index, chunked_running, shifted


def _pos(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def followed_by_all(df: DataFrame, by: str, order: Sequence[str], a: Column, b: Column, time: str,
                    within_s: float, ident: str = "seq") -> DataFrame:
    """``every A -> every B`` within ``within_s`` seconds of A: one row per (a, b) pair.

    A time-bucket equi-join: each A meets only B rows of its own and the next
    bucket, so the pair count is bounded by the rows inside the time limit.
    """
    width = int(within_s * 1_000_000)
    tagged = df.withColumn("_pos", _pos(order)).withColumn("_t", F.unix_micros(time))
    left = (tagged.where(a).select(by, F.col(ident).alias("a_id"), F.col("_pos").alias("a_pos"),
                                    F.col("_t").alias("a_t"))
            .withColumn("_b", F.explode(F.array(F.floor(F.col("a_t") / width), F.floor(F.col("a_t") / width) + 1))))
    right = tagged.where(b).select(by, F.col(ident).alias("b_id"), F.col("_pos").alias("b_pos"),
                                   F.col("_t").alias("b_t"), F.floor(F.col("_t") / width).alias("_b"))
    pairs = left.join(right, [by, "_b"]).where(
        (F.col("b_pos") > F.col("a_pos")) & (F.col("b_t") - F.col("a_t") <= width))
    return pairs.select(by, "a_id", "b_id")


def next_flagged(df: DataFrame, by: str, order: Sequence[str], bucket: Column, flag: Column,
                 value: Column, name: str) -> DataFrame:
    """Attach ``value`` of the first strictly later row of the same key where ``flag`` holds."""
    return chunked_running(df, [by], order, bucket, F.when(flag, value), "last", name,
                           inclusive=False, descending=True)


def followed_by_next(df: DataFrame, by: str, order: Sequence[str], bucket: Column, a: Column, b: Column,
                     ident: str = "seq") -> DataFrame:
    """``every A -> B``: each A with the first later B of its key (a B may serve many A)."""
    d = next_flagged(df, by, order, bucket, b, F.struct(_pos(order).alias("p"), F.col(ident).alias("id")), "_nb")
    return d.where(a & F.col("_nb").isNotNull()).select(
        by, F.col(ident).alias("a_id"), F.col("_nb.id").alias("b_id"), _pos(order).alias("a_pos"))


def followed_by_disjoint(df: DataFrame, by: str, order: Sequence[str], bucket: Column, a: Column, b: Column,
                         ident: str = "seq") -> DataFrame:
    """``every (A -> B)``: wait for A, then the next B, emit, restart (A and B exclusive).

    Equals the earliest A among those whose next B is the same B.
    """
    nxt = followed_by_next(df, by, order, bucket, a, b, ident)
    return nxt.groupBy(by, "b_id").agg(F.min_by("a_id", "a_pos").alias("a_id")).select(by, "a_id", "b_id")


def first_followed_by_all(df: DataFrame, by: str, order: Sequence[str], a: Column, b: Column,
                          ident: str = "seq") -> DataFrame:
    """``A -> every B``: the first A of each key with every later B."""
    tagged = df.withColumn("_pos", _pos(order))
    first = tagged.where(a).groupBy(by).agg(F.min_by(F.col(ident), "_pos").alias("a_id"),
                                            F.min("_pos").alias("a_pos"))
    bs = tagged.where(b).select(by, F.col(ident).alias("b_id"), F.col("_pos").alias("b_pos"))
    return first.join(bs, by).where(F.col("b_pos") > F.col("a_pos")).select(by, "a_id", "b_id")


def followed_by_unless(df: DataFrame, by: str, order: Sequence[str], bucket: Column, a: Column, stop: Column,
                       ident: str = "seq") -> DataFrame:
    """Each A with the next A of its key, unless a ``stop`` row lies strictly between."""
    val = F.struct(_pos(order).alias("p"), F.col(ident).alias("id"))
    d = next_flagged(df, by, order, bucket, a, val, "_na")
    d = next_flagged(d, by, order, bucket, stop, val, "_ns")
    keep = a & F.col("_na").isNotNull() & (F.col("_ns").isNull() | (F.col("_ns.p") > F.col("_na.p")))
    return d.where(keep).select(by, F.col(ident).alias("a_id"), F.col("_na.id").alias("b_id"))


def repeat_until(df: DataFrame, order: Sequence[str], bucket: Column, p: Column, stop: Column,
                 min_count: int, emit: str, ident: str = "seq") -> DataFrame:
    """At least ``min_count`` ``p`` rows closed by a ``stop`` row; segments do not overlap.

    Segment = number of stop rows before a row.  Emits the terminator id and
    the ``emit`` column of the first ``min_count`` p rows of each closed segment.
    """
    d = df.withColumn("_p", F.when(p, 1).otherwise(0)).withColumn("_s", F.when(stop, 1).otherwise(0))
    d = chunked_running(d, [], order, bucket, F.col("_s"), "sum", "_seg", inclusive=False)
    d = chunked_running(d, [], order, bucket, F.col("_p"), "sum", "_pi", inclusive=True)
    hits = d.where(F.col("_p") == 1)
    start = hits.groupBy("_seg").agg(F.min("_pi").alias("_p0"))
    firsts = (hits.join(start, "_seg").withColumn("_k", F.col("_pi") - F.col("_p0") + 1)
              .where(F.col("_k") <= min_count)
              .groupBy("_seg").agg(F.array_sort(F.collect_list(F.struct("_k", F.col(emit).alias("v")))).alias("_f"))
              .where(F.size("_f") == min_count))
    ends = d.where(F.col("_s") == 1).select("_seg", F.col(ident).alias("end_id"))
    return ends.join(firsts, "_seg").select("end_id", *[F.col("_f")[i]["v"].alias(f"{emit}{i + 1}")
                                                        for i in range(min_count)])


def role_sequence(df: DataFrame, order: Sequence[str], bucket: Column, first: str, second: str) -> DataFrame:
    """One row per (entity, event) with role 'A' (first side), 'D' (second) or 'B' (both), indexed per entity."""
    both = F.array(F.struct(F.col(first).alias("entity"), F.lit("B").alias("role")))
    apart = F.array(F.struct(F.col(first).alias("entity"), F.lit("A").alias("role")),
                    F.struct(F.col(second).alias("entity"), F.lit("D").alias("role")))
    roles = (df.withColumn("_bk", bucket)
             .withColumn("_e", F.explode(F.when(F.col(first) == F.col(second), both).otherwise(apart)))
             .select(*df.columns, "_bk", F.col("_e.entity").alias("entity"), F.col("_e.role").alias("role")))
    return chunked_index(roles.where(F.col("entity").isNotNull()), ["entity"], order, F.col("_bk"), "_idx").drop("_bk")


def correlated_sequence(df: DataFrame, order: Sequence[str], bucket: Column, first: str, second: str,
                        steps: Sequence[str], emit: str, ident: str = "seq") -> DataFrame:
    """An entity in ``first`` role at e1, then the next events of that entity in roles ``steps``.

    ``steps`` lists the required roles ('A' or 'D') of the following events in
    order; an event with the entity on both sides breaks the match.
    """
    seq = role_sequence(df, order, bucket, first, second)
    d = seq
    for i in range(1, len(steps) + 1):
        d = shifted(d, ["entity"], "_idx", i, ["role", emit], f"_x{i}_")
    cond = F.col("role").isin("A", "B")
    for i, r in enumerate(steps, start=1):
        cond = cond & (F.col(f"_x{i}_role") == r)
    last = len(steps)
    return d.where(cond).select(F.col(ident).alias("first_id"), F.col(emit).alias(f"{emit}_first"),
                                F.col(f"_x{last}_{emit}").alias(f"{emit}_last"), F.col("entity"))


def monotone_runs(df: DataFrame, by: str, order: Sequence[str], bucket: Column, cond: Column, value: str,
                  min_len: int, emit: str, ident: str = "seq") -> DataFrame:
    """Maximal runs per key of consecutive rows meeting ``cond`` with ``value`` strictly falling.

    A row that fails ``cond`` or does not fall ends the run; a qualifying row
    that does not fall starts a new one.  Emits runs of at least ``min_len``.
    """
    d = df.withColumn("_ok", cond)
    d = chunked_index(d, [by], order, bucket, "_idx")
    d = shifted(d, [by], "_idx", -1, ["_ok", value], "_p1")
    d = shifted(d, [by], "_idx", -2, ["_ok", value], "_p2")
    cont = F.col("_ok") & F.coalesce(F.col("_p1_ok"), F.lit(False)) & (F.col(value) < F.col(f"_p1{value}"))
    prev_cont = (F.coalesce(F.col("_p1_ok"), F.lit(False)) & F.coalesce(F.col("_p2_ok"), F.lit(False))
                 & (F.col(f"_p1{value}") < F.col(f"_p2{value}")))
    d = (d.withColumn("_cont", F.coalesce(cont, F.lit(False)))
         .withColumn("_start", F.col("_ok") & ~F.col("_cont"))
         .withColumn("_second", F.col("_cont") & ~F.coalesce(prev_cont, F.lit(False))))
    d = chunked_running(d.where(F.col("_ok")), [by], order, bucket, F.col("_start").cast("int"), "sum", "_run")
    return (d.groupBy(by, "_run").agg(
        F.min_by(F.col(ident), "_idx").alias("first_id"),
        F.min_by(F.col(emit), "_idx").alias(f"{emit}1"),
        F.max(F.when(F.col("_second"), F.col(emit))).alias(f"{emit}2"),
        F.max_by(F.col(emit), "_idx").alias(f"{emit}3"),
        F.count(F.lit(1)).cast("int").alias("run_length"))
        .where(F.col("run_length") >= min_len).drop("_run"))

"""Mixing sources to target weights by entropy balancing: tilted document rates, rounded into copies."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.scans import chunked_running
from tessera.llm.workspace import Workspace, documents

WEIGHTS = (5, 2, 1)
#: No source, and so no document, is taken more often than this.
MAX_COPIES = 3
#: Starting points tried when rates are rounded; the one nearest the target is kept.
PHASES = 32
#: Newton steps end once every source is this near its target.
TOLERANCE = 1e-9
#: Fractions of a copy are summed as whole numbers of this part, so that reruns agree to the bit.
_PART = 1 << 20


def document_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """doc_id, source and size: the runs of characters other than ASCII white space in the text (null: none)."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.array([len(text.as_py().split()) for text in batch.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), sizes], names=["doc_id", "source", "size"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, source string, size long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """source, source_size and target of each source (one row per source in ``sizes``).

    Sources in code-point order, null last, take ``weights`` in turn as shares of the total
    size.  A source is held at ``max_copies`` times its size, and what it leaves goes to the
    others by weight until none is above.  With sources in ascending order of size per weight
    the held ones come first, so one running sum finds them all.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))  # one row per source
    w = F.element_at(F.array(*[F.lit(float(x)) for x in weights]), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    limit = F.col("source_size") * float(max_copies)
    ranked = sizes.withColumn("w", w).withColumn("limit", limit).withColumn("r", F.col("limit") / F.col("w"))
    by_room = Window.orderBy("r", F.col("source").isNull(), "source")
    before, everything = by_room.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("w").over(everything) - F.coalesce(F.sum("w").over(before), F.lit(0.0))
    ranked = ranked.withColumn("level", left / open_weight).withColumn("held", F.col("r") <= F.col("level"))
    level = F.min(F.when(~F.col("held"), F.struct("r", "level"))).over(everything)["level"]
    return ranked.select("source", "source_size", F.when(F.col("held"), F.col("limit")).otherwise(level * F.col("w")).alias("target"))


def balance(cells: DataFrame, targets: DataFrame, space: Workspace, max_copies: int = MAX_COPIES, max_steps: int = 60) -> DataFrame:
    """Rates of least relative entropy that meet the token constraint of every source.

    ``cells`` has source, prior (rate before balancing) and size (tokens).  The dual has one
    multiplier per source; the rate of a document is its prior tilted by the exponential of that
    multiplier, held at ``max_copies``.  Each Newton step is a grouped sum over the cells and a
    join with the table of multipliers, so neither documents nor sources pass the driver; one
    number, the worst relative error, decides when to stop.
    """
    rate = F.least(F.col("prior") * F.exp("tilt"), F.lit(float(max_copies)))
    state = space.save(targets.select("source", "target", F.lit(0.0).alias("tilt")), "tilt0")
    for step in range(max_steps):
        moved = cells.join(state, cells["source"].eqNullSafe(state["source"])).select(
            state["source"], "target", "tilt", (F.col("size") * rate).alias("m"), (rate < max_copies).alias("free"))
        sums = moved.groupBy("source", "target", "tilt").agg(
            F.sum("m").alias("m"), F.sum(F.when(F.col("free"), F.col("m")).otherwise(0.0)).alias("slope"))
        gap = F.col("target") - F.col("m")
        # Far from the root a full step may overshoot, so the multiplier moves by 1 at most.
        change = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), gap / F.col("slope")))
        state = space.save(sums.select("source", "target", (F.col("tilt") + F.when(F.col("slope") > 0, change).otherwise(
            F.when(gap < 0, F.lit(-1.0)).otherwise(0.0))).alias("tilt"), (F.abs(gap) / F.greatest("target", F.lit(1.0))).alias("error")), f"tilt{step + 1}")
        if (state.agg(F.max("error")).first()[0] or 0.0) <= TOLERANCE:
            break
    else:
        raise ValueError(f"no balance after {max_steps} steps")
    return cells.join(state, cells["source"].eqNullSafe(state["source"])).select(cells["source"], "prior", rate.alias("rate"))


def round_to_copies(rated: DataFrame, targets: DataFrame, space: Workspace, max_copies: int = MAX_COPIES) -> DataFrame:
    """Whole copies near the rate of each document, with the words of each source near its target.

    Every document gets the whole part of its rate.  The fractions are summed along the documents
    of a source in order of size, and a document gets one copy more where the sum passes a whole
    number, so that sizes are drawn evenly.  Of ``PHASES`` starting points the one nearest the
    target is kept.  A source is summed in many chunks, however large it is.
    """
    spread = F.shiftrightunsigned(F.xxhash64("doc_id"), 1)
    rows = rated.select(
        "*", F.coalesce(F.concat(F.lit("s"), "source"), F.lit("")).alias("key"), F.floor("rate").cast("long").alias("whole"),
        F.floor(F.log2(F.col("size") + 1.0) * 8).cast("long").alias("band"), spread.alias("spread"))
    rows = rows.withColumn("part", F.floor((F.col("rate") - F.col("whole")) * _PART).cast("long"))
    summed = space.save(chunked_running(
        rows, ["key"], ["band", "spread", "doc_id"], F.col("band") * 64 + F.shiftright("spread", 57), F.col("part"), "sum", "upto"), "summed")

    def extra(phase):
        after = F.col("upto") + phase
        return F.floor(after / _PART).cast("long") - F.floor((after - F.col("part")) / _PART).cast("long")

    starts = [_PART * k // PHASES for k in range(PHASES)]
    totals = summed.groupBy("source").agg(*[F.sum(F.col("size") * (F.col("whole") + extra(F.lit(k)))).alias(f"t{k}") for k in starts])
    best = totals.join(targets, totals["source"].eqNullSafe(targets["source"])).select(
        totals["source"].alias("_s"), "source_size", "target",
        F.array_min(F.array(*[F.struct(F.abs(F.col(f"t{k}") - F.col("target")).alias("off"), F.lit(k).alias("at"), F.col(f"t{k}").alias("words"))
                              for k in starts])).alias("best"))
    drawn = space.save(summed.join(best, F.col("source").eqNullSafe(F.col("_s"))).select(
        "doc_id", "source", "size", "source_size", "target", "rate", (F.col("whole") + extra(F.col("best.at"))).alias("copies"),
        (F.col("target") - F.col("best.words")).alias("gap")), "drawn")
    # One document of each source gains or loses a copy where that brings the source nearer still.
    step = F.when(F.col("gap") > 0, 1).otherwise(-1)
    can = F.col("copies").between(F.when(F.col("gap") > 0, 0).otherwise(1), F.when(F.col("gap") > 0, max_copies - 1).otherwise(max_copies))
    left = F.abs(F.col("gap") - step * F.col("size"))
    change = drawn.where(can & (left < F.abs("gap"))).groupBy("source").agg(F.min(F.struct(left.alias("left"), "doc_id")).alias("m")).select(
        F.col("source").alias("_s"), F.col("m.doc_id").alias("_changed"))
    copies = F.col("copies") + F.when(F.col("doc_id") == F.col("_changed"), step).otherwise(0)
    return drawn.join(change, F.col("source").eqNullSafe(F.col("_s")), "left").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"), copies.cast("long").alias("copies"), "source", "rate")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """doc_id, size, source_size, target (words of its source), taken (words the mix takes), copies, source, rate.

    Null and empty texts have size 0 and take nothing; a null source is a source of its own.
    Repeated rows are mixed each on its own, extra columns are ignored, and an empty table gives
    an empty result.  Reruns agree.
    """
    space = Workspace(docs.sparkSession, "mix")
    sizes = space.save(document_sizes(docs, id_col, text_col, source_col), "sizes")
    cells = space.save(sizes.groupBy("source").agg(F.sum("size").alias("size")).withColumn("prior", F.lit(1.0)), "cells")
    targets = space.save(source_targets(cells.select("source", F.col("size").alias("source_size")), weights, max_copies), "targets")
    rates = balance(cells, targets, space, max_copies).select(F.col("source").alias("_s"), "rate")
    rated = sizes.join(rates, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    return round_to_copies(rated, targets, space, max_copies)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the mix of sources takes each document, in words."""
    return mix_sources(documents(spark, data_dir)).drop("source")


def repeat_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, from not at all to three times.

    Each row is mixed on its own, also where ids are null or repeated.  Null, empty and blank texts
    have no words and are repeated at the rate of their source.  An empty table stays empty.
    """
    rows, key = Workspace(docs.sparkSession, "mixed").numbered(docs)
    copies = mix_sources(rows, id_col=key).where("copies > 0").select(
        F.col("doc_id").alias(key), F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias(f"{key}_")).select(key)
    return rows.join(copies, key).select(*docs.columns)

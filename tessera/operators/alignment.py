"""Alignment of traces with a discovered net, and quality figures of the net."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.scans import chunked_running

START, END = "<start>", "<end>"


@dataclass(frozen=True)
class Net:
    """A Petri net: transitions (label or None, places they take from, places they put to) and two markings."""

    transitions: tuple[tuple[str | None, tuple, tuple], ...]
    initial: tuple
    final: tuple


def state_net(steps: Iterable[tuple[str, str]]) -> Net:
    """The net of a directly-follows model: one place for each state, one transition for each step."""
    return Net(tuple((None if b == END else b, (a,), (b,)) for a, b in sorted(steps)), (START,), (END,))


def alignment_cost(trace: Iterable[str], net: Net) -> int | None:
    """Least number of moves in the trace alone or in the net alone that align the trace with a full run of the net.

    Exact: a shortest path over pairs of trace position and marking.  Moves in both and silent moves
    of the net are free.  None if the net cannot reach its final marking.
    """
    trace = list(trace)
    first, goal = (0, tuple(sorted(net.initial))), (len(trace), tuple(sorted(net.final)))
    best, queue = {first: 0}, deque([(0, first)])
    by_place: dict = {}
    for t in net.transitions:
        by_place.setdefault(t[1][0] if t[1] else None, []).append(t)
    while queue:
        cost, state = queue.popleft()
        if cost > best[state]:
            continue
        if state == goal:
            return cost
        at, marking = state
        moves = [(1, (at + 1, marking))] if at < len(trace) else []
        for label, take, put in (t for place in {None, *marking} for t in by_place.get(place, ())):
            left = list(marking)
            try:
                for place in take:
                    left.remove(place)
            except ValueError:
                continue
            after = tuple(sorted([*left, *put]))
            moves.append((int(label is not None), (at, after)))
            if at < len(trace) and trace[at] == label:
                moves.append((0, (at + 1, after)))
        for step, new in moves:
            if cost + step < best.get(new, 1 << 60):
                best[new] = cost + step
                (queue.append if step else queue.appendleft)((cost + step, new))
    return None


def common_variants(case_variants: DataFrame, coverage: float) -> DataFrame:
    """The commonest variants (``variant``, ``cases``) that together hold more than ``coverage`` of all cases.

    Equally common variants come in the order of a hash, which also splits them among tasks.
    """
    counts = case_variants.groupBy("variant").agg(F.count(F.lit(1)).alias("cases"))
    counts = counts.withColumn("turn", F.shiftrightunsigned(F.xxhash64("variant"), 1)).withColumn("all", F.lit(0)).withColumn("rare", -F.col("cases"))
    ranked = chunked_running(counts, ["all"], ["rare", "turn", "variant"], F.col("rare") * 64 + F.shiftright("turn", 57), F.col("cases"), "sum",
                             "before", inclusive=False)
    total = counts.agg((F.sum("cases") * coverage).alias("enough"))
    return ranked.join(F.broadcast(total), F.col("before") <= F.col("enough")).select("variant", "cases")


def steps_of(variants: DataFrame) -> DataFrame:
    """Every step (a, b) of every variant, from start to end, with the other columns of ``variants``."""
    whole = F.concat(F.array(F.lit(START)), "variant", F.array(F.lit(END)))
    others = [c for c in variants.columns if c != "variant"]
    pairs = F.arrays_zip(F.slice(whole, 1, F.size("variant") + 1).alias("a"), F.slice(whole, 2, F.size("variant") + 1).alias("b"))
    return variants.select(*others, F.explode(pairs).alias("step")).select(*others, "step.a", "step.b")


def discover_steps(variants: DataFrame) -> list[tuple[str, str]]:
    """All different steps of the variants; their number is bounded by the activities in use."""
    return [(r["a"], r["b"]) for r in steps_of(variants.select("variant")).distinct().collect()]


def align_cases(case_variants: DataFrame, net: Net) -> DataFrame:
    """``alignment_cost`` and ``fitness`` of each case: 1 - cost / (length of the trace + shortest run of the net).

    Each different variant is aligned once.  An empty trace that the net allows has fitness 1.
    """
    shortest = alignment_cost([], net)
    if shortest is None:
        raise ValueError("the net cannot reach its final marking")

    def run(batches):
        for pdf in batches:
            yield pd.DataFrame({"variant": pdf["variant"], "alignment_cost": [alignment_cost(v, net) for v in pdf["variant"]]})

    costs = case_variants.select("variant").distinct().mapInPandas(run, "variant array<string>, alignment_cost long")
    worst = F.size("variant") + F.lit(shortest)
    return case_variants.join(costs, "variant").withColumn("fitness", F.when(worst == 0, 1.0).otherwise(1 - F.col("alignment_cost") / worst))


def precision(case_variants: DataFrame, steps: Iterable[tuple[str, str]]) -> DataFrame:
    """One row, ``precision``: 1 - the share of steps that the model allows after a prefix of the log but the log never takes there."""
    follow: dict[str, set[str]] = {}
    for a, b in steps:
        follow.setdefault(a, set()).add(b)
    model = case_variants.sparkSession.createDataFrame([(a, sorted(b)) for a, b in follow.items()], "last string, allowed array<string>")
    whole = F.concat(F.array(F.lit(START)), "variant", F.array(F.lit(END)))
    at = case_variants.groupBy("variant").agg(F.count(F.lit(1)).alias("cases")).select(
        "cases", whole.alias("v"), F.explode(F.sequence(F.lit(1), F.size("variant") + 1)).alias("i"))
    prefixes = at.select("cases", F.xxhash64(F.slice("v", F.lit(1), F.col("i"))).alias("prefix"), F.element_at("v", F.col("i")).alias("last"),
                         F.element_at("v", F.col("i") + 1).alias("next"))
    seen = prefixes.groupBy("prefix", "last").agg(F.sum("cases").alias("n"), F.collect_set("next").alias("seen"))
    known = seen.join(F.broadcast(model), "last", "left").withColumn("allowed", F.coalesce("allowed", F.array().cast("array<string>")))
    unused = F.sum(F.col("n") * F.size(F.array_except("allowed", "seen")))
    return known.agg((1 - unused / F.sum(F.col("n") * F.size(F.array_union("allowed", "seen")))).alias("precision"))


def conformance(case_variants: DataFrame, coverage: float = 0.8) -> DataFrame:
    """case_id, alignment_cost, fitness, log_fitness and precision of every case against the net of the commonest variants."""
    steps = discover_steps(common_variants(case_variants, coverage))
    cases = align_cases(case_variants, state_net(steps))
    whole = cases.agg(F.avg("fitness").alias("log_fitness")).crossJoin(precision(case_variants, steps))  # one row each
    return cases.crossJoin(F.broadcast(whole)).select("case_id", "alignment_cost", "fitness", "log_fitness", "precision")


def scorecard(case_variants: DataFrame, coverage: float) -> DataFrame:
    """One row about the net of the commonest variants, measured on all cases.

    generalization is 1 - the mean of 1 / sqrt(uses of a step), simplicity falls with the steps for each state.
    """
    taken = common_variants(case_variants, coverage)
    steps = discover_steps(taken)
    states = len({x for step in steps for x in step})
    model = case_variants.sparkSession.createDataFrame(steps, "a string, b string")
    uses = steps_of(case_variants.select("variant")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).join(F.broadcast(model), ["a", "b"])
    figures = (align_cases(case_variants, state_net(steps)).agg(F.avg("fitness").alias("fitness")).crossJoin(precision(case_variants, steps))
               .crossJoin(uses.agg((1 - F.avg(1 / F.sqrt("n"))).alias("generalization"))).crossJoin(taken.agg(F.count(F.lit(1)).alias("variants"))))
    size = len(steps)
    return figures.select(F.lit(float(coverage)).alias("coverage"), "variants", F.lit(size).cast("long").alias("steps"), F.lit(states).cast("long").alias("states"),
                          "fitness", "precision", "generalization", F.lit(1 / (1 + max(0.0, 4 * size / (size + states) - 2))).alias("simplicity"))

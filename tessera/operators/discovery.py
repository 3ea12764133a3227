"""Process discovery and replay.

Spark reduces the log to activity-sized relations (directly-follows pairs,
length-two loop triangles, start and end activities) and to distinct variants
with counts.  Discovery then works on those relations, whose size is bounded
by the activity vocabulary rather than the log; replay runs once per distinct
variant inside ``mapInPandas`` and is joined back to the cases.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def log_relations(events: DataFrame, exclude: Iterable[str] = ()) -> dict:
    """Directly-follows pairs, a-b-a triangles, starts, ends over complete events by (ts, event_index).

    Activities in ``exclude`` are deleted from the traces first (new adjacencies appear).
    """
    d = events.where(F.col("lifecycle") == "complete")
    excluded = list(exclude)
    if excluded:
        d = d.where(~F.col("activity").isin(excluded))
    w = Window.partitionBy("case_id").orderBy("ts", "event_index")
    d = (d.withColumn("_n1", F.lead("activity", 1).over(w)).withColumn("_n2", F.lead("activity", 2).over(w))
         .withColumn("_p1", F.lag("activity", 1).over(w)))
    follows = {(r["activity"], r["_n1"]) for r in d.where(F.col("_n1").isNotNull()).select("activity", "_n1").distinct().collect()}
    tri = {(r["activity"], r["_n1"]) for r in d.where(F.col("_n2") == F.col("activity"))
           .select("activity", "_n1").distinct().collect()}
    starts = {r["activity"] for r in d.where(F.col("_p1").isNull()).select("activity").distinct().collect()}
    ends = {r["activity"] for r in d.where(F.col("_n1").isNull()).select("activity").distinct().collect()}
    acts = {r["activity"] for r in d.select("activity").distinct().collect()}
    return {"follows": follows, "triangles": tri, "starts": starts, "ends": ends, "activities": acts}


def one_loops(rel: dict) -> set[str]:
    return {a for a in rel["activities"] if (a, a) in rel["follows"]}


def alpha_places(rel: dict, plus: bool = False, reduced: dict | None = None) -> list[tuple[frozenset, frozenset]]:
    """Maximal (A, B) place sets of the alpha algorithm.

    With ``plus``, loops of length two are told apart from parallelism by a-b-a
    triangles, and loops of length one are mined on ``reduced`` (the relations of
    the log with those activities deleted) and added back on the place joining
    their predecessors and successors.
    """
    loops1 = one_loops(rel) if plus else set()
    base = reduced if (plus and loops1 and reduced is not None) else rel
    follows, acts = set(base["follows"]), set(base["activities"])
    core = acts - loops1
    follows = {(a, b) for a, b in follows if a in core and b in core}
    diamond = {(a, b) for a, b in base["triangles"] if (b, a) in base["triangles"]} if plus else set()

    def causal(a, b):
        return (a, b) in follows and ((b, a) not in follows or (a, b) in diamond)

    def unrelated(a, b):
        return (a, b) not in follows and (b, a) not in follows

    seeds = {(frozenset([a]), frozenset([b])) for a in core for b in core
             if causal(a, b) and unrelated(a, a) and unrelated(b, b)}

    def ok(A, B):
        return (all(causal(a, b) for a in A for b in B) and all(unrelated(x, y) for x in A for y in A)
                and all(unrelated(x, y) for x in B for y in B))

    pairs = set(seeds)
    frontier = set(seeds)
    while frontier:
        new = set()
        for A, B in frontier:
            for A2, B2 in seeds:
                cand = (A | A2, B | B2)
                if cand not in pairs and ok(*cand):
                    new.add(cand)
        pairs |= new
        frontier = new
    maximal = [p for p in pairs if not any(p != q and p[0] <= q[0] and p[1] <= q[1] for q in pairs)]
    places = [(frozenset(), frozenset(base["starts"] - loops1 or base["starts"]))] + sorted(
        maximal, key=lambda p: (sorted(p[0]), sorted(p[1]))) + [(frozenset(base["ends"] - loops1 or base["ends"]), frozenset())]
    for t in sorted(loops1):
        pre = {a for a, b in rel["follows"] if b == t and a != t}
        post = {b for a, b in rel["follows"] if a == t and b != t}
        for i, (A, B) in enumerate(places):
            if (A & pre or (not A and t in rel["starts"])) and (B & post or (not B and t in rel["ends"])):
                places[i] = (A | {t}, B | {t})
                break
    return places


def places_table(spark, places: list, method: str) -> DataFrame:
    rows = [(method, i, sorted(A), sorted(B)) for i, (A, B) in enumerate(places)]
    return spark.createDataFrame(rows, "method string, place int, inputs array<string>, outputs array<string>")


def replay_variant(trace: Iterable[str], places: list) -> tuple[int, int, int, int, dict[str, list[int]]]:
    """Token replay of one trace: produced, consumed, missing and remaining tokens, and for each transition how often
    it fired and how often it lacked a token; place 0 is the source, -1 the sink."""
    pre = {}
    post = {}
    for i, (A, B) in enumerate(places):
        for t in B:
            pre.setdefault(t, []).append(i)
        for t in A:
            post.setdefault(t, []).append(i)
    marking = [0] * len(places)
    marking[0] = 1
    produced, consumed, missing, fired = 1, 0, 0, {}
    for t in trace:
        lacking = missing
        for q in pre.get(t, []):
            if marking[q] == 0:
                missing += 1
                marking[q] += 1
            marking[q] -= 1
            consumed += 1
        for q in post.get(t, []):
            marking[q] += 1
            produced += 1
        count_of = fired.setdefault(t, [0, 0])
        count_of[0] += 1
        count_of[1] += missing > lacking
    sink = len(places) - 1
    if marking[sink] == 0:
        missing += 1
        marking[sink] += 1
    marking[sink] -= 1
    consumed += 1
    return produced, consumed, missing, sum(marking), fired


def token_replay(case_variants: DataFrame, places: list) -> DataFrame:
    """Per case fitness 0.5(1 - missing/consumed) + 0.5(1 - remaining/produced), and how often each transition fired
    and how often it was forced for lack of a token.  Each variant is replayed once."""
    distinct = case_variants.select("variant").distinct()

    def run(batches):
        for pdf in batches:
            res = [replay_variant(v, places) for v in pdf["variant"]]
            yield pd.DataFrame({"variant": pdf["variant"], "produced": [r[0] for r in res],
                                "consumed": [r[1] for r in res], "missing": [r[2] for r in res],
                                "remaining": [r[3] for r in res],
                                "transitions": [[{"transition": t, "fired": n, "forced": m} for t, (n, m) in sorted(r[4].items())] for r in res]})

    scored = distinct.mapInPandas(run, "variant array<string>, produced long, consumed long, missing long, remaining long, "
                                      "transitions array<struct<transition: string, fired: long, forced: long>>")
    fit = 0.5 * (1 - F.col("missing") / F.col("consumed")) + 0.5 * (1 - F.col("remaining") / F.col("produced"))
    return case_variants.join(scored, "variant").withColumn("fitness", fit)


def _groups(nodes: Iterable[str], linked: Callable[[str, str], bool]) -> list[set[str]]:
    """Connected groups of nodes, in order of their least member."""
    left, out = sorted(nodes), []
    while left:
        group, stack = set(), [left[0]]
        while stack:
            x = stack.pop()
            if x not in group:
                group.add(x)
                stack += [y for y in left if y not in group and (linked(x, y) or linked(y, x))]
        out.append(group)
        left = [x for x in left if x not in group]
    return out


def _reachable(nodes: set[str], edges: set[tuple[str, str]]) -> dict[str, set[str]]:
    out = {}
    for a in nodes:
        seen, stack = set(), [a]
        while stack:
            x = stack.pop()
            new = {y for z, y in edges if z == x} - seen
            seen |= new
            stack += new
        out[a] = seen
    return out


def _sequence(nodes: set[str], edges: set[tuple[str, str]]) -> list[set[str]]:
    """Parts that follow each other: groups joined by mutual or missing reachability, first part first."""
    reach = _reachable(nodes, edges)
    parts = _groups(nodes, lambda a, b: (b in reach[a]) == (a in reach[b]))
    rank = {id(p): sum(any(b in reach[a] for a in q for b in p) for q in parts if q is not p) for p in parts}
    return sorted(parts, key=lambda p: rank[id(p)])


def _redo_parts(nodes: set[str], edges: set[tuple[str, str]], starts: set[str], ends: set[str]) -> list[set[str]]:
    """Groups entered only from end activities and left only to start activities."""
    inner = {(a, b) for a, b in edges if a not in starts | ends and b not in starts | ends}
    groups = _groups(nodes - starts - ends, lambda a, b: (a, b) in inner)
    return [g for g in groups if all(a in ends for a, b in edges if b in g and a not in g) and all(b in starts for a, b in edges if a in g and b not in g)]


def inductive_tree(log: dict, project: Callable[[set[str]], dict]) -> list[tuple[int, int | None, str, str | None]]:
    """Block-structured process tree from directly-follows graphs.

    ``log`` has edges, starts, ends and activities.  Exclusive choice, sequence, parallel and loop
    cuts are tried in that order; a loop over all activities is the last resort.  A part of a
    sequence that an edge jumps over is a choice with a silent step.  Under a parallel cut the
    graph of each part comes from ``project(activities)``, the relations of the log without the
    others and its number of cases, as the others stand between the steps of a part.  Rows are
    (node, parent, operator, label); the first child of a loop is its body, the others redo it.
    """
    ids, rows = count(), []

    def add(parent: int | None, operator: str, label: str | None = None) -> int:
        rows.append((next(ids), parent, operator, label))
        return rows[-1][0]

    def build(nodes: set[str], edges: set[tuple[str, str]], starts: set[str], ends: set[str], parent: int | None, skipped: bool = False) -> None:
        if skipped:
            parent = add(parent, "xor")
            add(parent, "tau")
        edges = {(a, b) for a, b in edges if a in nodes and b in nodes}
        if len(nodes) == 1:
            (name,) = nodes
            loop = add(parent, "loop") if (name, name) in edges else parent
            add(loop, "activity", name)
            if loop != parent:
                add(loop, "tau")
            return

        def part(p: set[str], scope: set[tuple[str, str]], node: int, skip: bool = False) -> None:
            first = {b for a, b in scope if b in p and a not in p} | starts & p
            last = {a for a, b in scope if a in p and b not in p} | ends & p
            build(p, scope, first, last, node, skip)

        choice = _groups(nodes, lambda a, b: (a, b) in edges)
        if len(choice) > 1:
            node = add(parent, "xor")
            for p in choice:
                part(p, edges, node)
            return
        steps = _sequence(nodes, edges)
        if len(steps) > 1:
            node, at = add(parent, "seq"), {x: k for k, p in enumerate(steps) for x in p}
            jumps = [(at[a], at[b]) for a, b in edges] + [(-1, at[x]) for x in starts] + [(at[x], len(steps)) for x in ends]
            for k, p in enumerate(steps):
                part(p, edges, node, any(i < k < j for i, j in jumps))
            return
        parallel = _groups(nodes, lambda a, b: not ((a, b) in edges and (b, a) in edges))
        if len(parallel) > 1 and all(p & starts and p & ends for p in parallel):
            node, cases = add(parent, "and"), project(nodes)["cases"]
            for p in parallel:
                own = project(p)
                build(p, own["follows"], own["starts"], own["ends"], node, own["cases"] < cases)
            return
        redo = _redo_parts(nodes, edges, starts, ends)
        again = {(a, b) for a, b in edges if a in ends and b in starts}
        body = nodes - set().union(*redo)
        inside = {(a, b) for a, b in edges if a in body and b in body} - again
        if redo or again and len(_groups(body, lambda a, b: (a, b) in inside)) + len(_sequence(body, inside)) > 2:
            node = add(parent, "loop")
            build(body, inside, starts, ends, node)
            for p in redo:
                part(p, edges, node)
            if again:
                add(node, "tau")
            return
        node = add(parent, "loop")
        add(node, "tau")
        for name in sorted(nodes):
            add(node, "activity", name)

    build(set(log["activities"]), set(log["edges"]), set(log["starts"]), set(log["ends"]), None)
    return rows


def transition_frequencies(replayed: DataFrame) -> DataFrame:
    """transition, fired, forced and cases over a whole replayed log."""
    rows = replayed.select(F.explode("transitions").alias("t")).select("t.*")
    return rows.groupBy("transition").agg(F.sum("fired").alias("fired"), F.sum("forced").alias("forced"), F.count(F.lit(1)).alias("cases"))

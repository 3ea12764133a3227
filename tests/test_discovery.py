from functools import cache

import pytest
from pyspark.sql import functions as F

from tessera.operators.discovery import alpha_places, inductive_tree, replay_variant, token_replay, transition_frequencies
from tessera.plans import eventlog, ranking


def _rel(traces, drop=()):
    traces = [[a for a in t if a not in drop] for t in traces]
    follows = {(a, b) for t in traces for a, b in zip(t, t[1:])}
    tri = {(a, b) for t in traces for a, b, c in zip(t, t[1:], t[2:]) if a == c}
    return {"follows": follows, "triangles": tri, "starts": {t[0] for t in traces}, "ends": {t[-1] for t in traces},
            "activities": {a for t in traces for a in t}}


def test_alpha_on_textbook_log_and_perfect_fitness():
    traces = [list("abcd"), list("acbd"), list("aed")]
    places = alpha_places(_rel(traces))
    inner = {(tuple(sorted(a)), tuple(sorted(b))) for a, b in places[1:-1]}
    assert inner == {(("a",), ("b", "e")), (("a",), ("c", "e")), (("b", "e"), ("d",)), (("c", "e"), ("d",))}
    for t in traces:
        produced, consumed, missing, remaining, _ = replay_variant(t, places)
        assert missing == 0 and remaining == 0 and produced == consumed


def test_alpha_plus_handles_short_loops():
    traces = [list("abcd"), list("abbcd"), list("abbbcd")]
    rel = _rel(traces)
    loops = {a for a in rel["activities"] if (a, a) in rel["follows"]}
    places = alpha_places(rel, plus=True, reduced=_rel(traces, loops))
    for t in traces:
        _, _, missing, remaining, _ = replay_variant(t, places)
        assert missing == 0 and remaining == 0, (t, places)
    # a loop of length two is causal both ways, not parallel
    two = alpha_places(_rel([list("abcd"), list("abcbcd")]), plus=True)
    arcs = {(a, b) for A, B in two for a in A for b in B}
    assert ("b", "c") in arcs and ("c", "b") in arcs
    assert ("c", "b") not in {(a, b) for A, B in alpha_places(_rel([list("abcd"), list("abcbcd")])) for a in A for b in B}


def _tree(traces):
    def project(activities):
        own = [t for t in ([a for a in t if a in activities] for t in traces) if t]
        return _rel(own) | {"cases": len(own)}
    rel = _rel(traces)
    return inductive_tree({"edges": rel["follows"], "starts": rel["starts"], "ends": rel["ends"], "activities": rel["activities"]}, project)


def _fits(rows, trace):
    """Whether the tree can produce the trace: for each node, the ways to split what is left."""
    below = {r[0]: [c for c in rows if c[1] == r[0]] for r in rows}

    @cache
    def run(node, t):
        children, kind = below[node], rows[node][2]
        if kind == "tau":
            return not t
        if kind == "activity":
            return t == rows[node][3]
        if kind == "xor":
            return any(run(c[0], t) for c in children)
        if kind == "seq":
            ends = {0}
            for c in children:
                ends = {j for i in ends for j in range(i, len(t) + 1) if run(c[0], t[i:j])}
            return len(t) in ends
        if kind == "and":
            return all(run(c[0], "".join(x for x in t if x in names(c[0]))) for c in children)
        done, new = set(), {j for j in range(len(t) + 1) if run(children[0][0], t[:j])}
        while new - done:
            done |= new
            redone = {k for j in done for k in range(j, len(t) + 1) for c in children[1:] if run(c[0], t[j:k])}
            new = {k for j in redone for k in range(j, len(t) + 1) if run(children[0][0], t[j:k])}
        return len(t) in done

    def names(node):
        return {rows[node][3]} if rows[node][2] == "activity" else set().union(*(names(c[0]) for c in below[node]))

    return run(0, "".join(trace))


@pytest.mark.parametrize("log", [["cba"], ["a", "aba"], ["abc", "ac"], ["zxyw", "zyxw", "zw"], ["cab", "cabdab"], ["abab", "ab"], ["ba", "c"],
                                 ["dcba", "dbca", "da", "dcbxcba"], ["sabt", "sbat", "st", "sat"]])
def test_every_trace_fits_the_tree(log):
    rows = _tree([list(t) for t in log])
    assert all(_fits(rows, t) for t in log), rows
    assert sorted(r[3] for r in rows if r[2] == "activity") == sorted(set("".join(log)))


def test_tree_keeps_order_loops_and_skips():
    assert [r[3] for r in _tree([list("cba")]) if r[2] == "activity"] == list("cba")
    assert [r[2:] for r in _tree([list("a"), list("aba")])] == [("loop", None), ("activity", "a"), ("activity", "b")]
    rows = _tree([list("abc"), list("ac")])
    assert not _fits(rows, "acb") and not _fits(rows, "ab") and [r[2] for r in rows] == ["seq", "activity", "xor", "tau", "activity", "activity"]


def test_inductive_tree_shapes():
    rows = _tree([list("abcd"), list("acbd"), list("aed")])
    ops = [r[2] for r in rows]
    assert ops[0] == "seq" and "and" in ops and "xor" in ops
    assert sorted(r[3] for r in rows if r[2] == "activity") == list("abcde")


def test_replay_on_event_log(spark, sf001):
    fit = eventlog.token_replay_fitness(spark, sf001)
    r = fit.agg(F.min("fitness"), F.max("fitness"), F.count("*")).first()
    assert 0 <= r[0] <= r[1] <= 1 and r[2] > 0
    tree = eventlog.inductive_discovery(spark, sf001).collect()
    assert tree
    dp = eventlog.decision_point_tree(spark, sf001)
    acc = dp.agg(F.avg((F.col("branch") == F.col("predicted")).cast("double"))).first()[0]
    top = dp.groupBy("branch").count().agg(F.max("count")).first()[0] / dp.count()
    assert acc >= top and acc >= 0.75


def test_distillation_orders(spark, sf001):
    d = ranking.electre_consensus_rank(spark, sf001).cache()
    assert d.where("descending < 1 or ascending < 1").count() == 0
    assert d.groupBy("segment").agg(F.min("rank").alias("m")).where("m <> 1").count() == 0


def test_replay_counts_transitions(spark):
    places = alpha_places(_rel([list("abcd"), list("acbd")]))
    logs = spark.createDataFrame([(1, list("abcd")), (2, list("abbd")), (3, list("abcd"))], "case_id int, variant array<string>")
    replayed = token_replay(logs, places)
    got = {r.transition: (r.fired, r.forced, r.cases) for r in transition_frequencies(replayed).collect()}
    assert got == {"a": (3, 0, 3), "b": (4, 1, 3), "c": (2, 0, 2), "d": (3, 1, 3)}

import math
from collections import Counter
from itertools import product

import pytest

from tessera.operators.alignment import END, START, Net, alignment_cost, common_variants, conformance, scorecard, state_net
from tessera.plans import eventlog

CHOICE = state_net([(START, "a"), ("a", "b"), ("a", "c"), ("b", "d"), ("c", "d"), ("b", "b"), ("d", END)])
#: a, then b and c in either order or neither, then d.
PARALLEL = Net((("a", (0,), (1, 2)), ("b", (1,), (3,)), ("c", (2,), (4,)), ("d", (3, 4), (5,)), (None, (1, 2), (3, 4))), (0,), (5,))


def runs(net, longest):
    """All label sequences of full runs with up to ``longest`` labels."""
    found, seen, todo = set(), set(), [((), tuple(sorted(net.initial)))]
    while todo:
        word, marking = todo.pop()
        if (word, marking) in seen or len(word) > longest:
            continue
        seen.add((word, marking))
        if marking == tuple(sorted(net.final)):
            found.add(word)
        for label, take, put in net.transitions:
            if not Counter(take) - Counter(marking):
                left = Counter(marking) - Counter(take) + Counter(put)
                todo.append((word if label is None else (*word, label), tuple(sorted(left.elements()))))
    return found


def moves(a, b):
    """Deletions and insertions that turn one sequence into the other."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(row[j] if x == y else 1 + min(row[j + 1], new[j]))
        row = new
    return row[-1]


@pytest.mark.parametrize("net", [CHOICE, PARALLEL])
def test_costs_equal_the_nearest_run(net):
    words = runs(net, 9)
    for length in range(5):
        for trace in product("abcdx", repeat=length):
            assert alignment_cost(trace, net) == min(moves(trace, w) for w in words), trace


def test_a_net_without_an_end_has_no_alignment():
    assert alignment_cost("a", state_net([(START, "a"), ("a", "a")])) is None


def cases(spark, variants):
    rows = [(f"{v}{k}", list(v)) for v, n in variants.items() for k in range(n)]
    return spark.createDataFrame(rows, "case_id string, variant array<string>")


def test_rare_steps_stay_out_only_with_their_variants(spark):
    log = cases(spark, {"abd": 60, "acd": 25, "abbd": 10, "ad": 5})
    assert {"".join(r.variant): r.cases for r in common_variants(log, 0.8).collect()} == {"abd": 60, "acd": 25}
    assert common_variants(log, 0.85).count() == 3 and common_variants(log, 1.0).count() == 4
    rows = conformance(log, 0.8).collect()
    cost = {r.case_id[:-1].rstrip("0123456789"): r.alignment_cost for r in rows}
    assert cost == {"abd": 0, "acd": 0, "abbd": 1, "ad": 1} and len(rows) == 100
    assert rows[0].log_fitness == pytest.approx((85 + 10 * (1 - 1 / 7) + 5 * (1 - 1 / 5)) / 100)
    # Allowed but unused: b or c after "a" are both used; d after "abb" is used; nothing is left over but b, c after no prefix.
    assert 0 < rows[0].precision <= 1


def test_scorecard_figures(spark):
    log = cases(spark, {"ab": 9, "a": 1})
    r = scorecard(log, 0.8).first()
    assert (r.coverage, r.variants, r.steps, r.states, r.fitness) == (0.8, 1, 3, 4, pytest.approx((9 + 1 - 1 / 3) / 10))
    assert r.generalization == pytest.approx(1 - (1 / math.sqrt(10) + 2 / math.sqrt(9)) / 3)
    assert r.simplicity == 1.0 and 0 < r.precision <= 1


def test_models_of_the_event_log(spark, sf0001):
    less, more = sorted(eventlog.process_model_scorecard(spark, sf0001).collect())
    assert (less.coverage, more.coverage) == (0.8, 0.9) and less.variants < more.variants and less.steps <= more.steps
    for r in (less, more):
        assert all(0 <= x <= 1 for x in (r.fitness, r.precision, r.generalization, r.simplicity))
    assert more.fitness >= less.fitness
    assert eventlog.alignment_conformance(spark, sf0001).first().log_fitness == pytest.approx(less.fitness)

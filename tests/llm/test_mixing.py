import pytest

from tessera.llm.mixing import mix_sources, repeat_documents
from tests.llm.rows import odd_texts, prose, table


def targets(sizes, weights=(5, 2, 1)):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    total, held = sum(sizes.values()), set()
    while True:
        left, w = total - sum(3 * sizes[s] for s in held), sum(weight[s] for s in order if s not in held)
        new = {s for s in order if s not in held and left * weight[s] / w > 3 * sizes[s]}
        if not new:
            return {s: 3.0 * sizes[s] if s in held else left * weight[s] / w for s in order}
        held |= new


def test_sources_come_near_their_targets(spark):
    sources = ["b"] * 60 + ["a"] * 3 + [None] * 20 + ["ä"] * 30 + ["c"] * 5
    texts = [prose(k, 20 + 7 * (k % 40)) for k in range(len(sources) - 5)] + odd_texts()[:5]
    rows = mix_sources(table(spark, texts, sources)).collect()
    assert len(rows) == len(texts)
    sizes = {s: sum(r["size"] for r in rows if r.source == s) for s in set(sources)}
    want = targets(sizes)
    for s in sizes:
        own = [r for r in rows if r.source == s]
        assert own[0].source_size == sizes[s] and own[0].target == pytest.approx(want[s])
        assert abs(sum(r.taken for r in own) - want[s]) <= max(20, 0.02 * want[s])
        assert all(0 <= r.copies <= 3 and r.taken == r.copies * r["size"] for r in own)
    again = mix_sources(table(spark, texts, sources)).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in rows)


def test_copies_and_empty_tables(spark):
    docs = table(spark, [prose(k, 50) for k in range(12)], ["a"] * 2 + ["b"] * 10)
    taken = {r.doc_id: r.copies for r in mix_sources(docs).collect()}
    mixed = repeat_documents(docs)
    assert mixed.schema == docs.schema and mixed.count() == sum(taken.values())
    assert mix_sources(docs.limit(0)).count() == 0
    assert mix_sources(table(spark, [None, ""])).count() == 2

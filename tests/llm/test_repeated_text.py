import hashlib
import random

import pytest

from tessera.llm.repeated_text import remove_repeats
from tests.llm.rows import odd_texts, prose, table


def brute(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = {}
    for d, b in enumerate(data):
        for k in range(len(b) - length + 1):
            seen.setdefault(b[k:k + length], []).append((d, k))
    out = {}
    for d, b in enumerate(data):
        gone = set()
        for k in range(len(b) - length + 1):
            if len(seen[b[k:k + length]]) > 1:
                gone.update(range(k, k + length))
        if gone:
            out[d] = (len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(bytes(c for k, c in enumerate(b) if k not in gone)).hexdigest())
    return out


@pytest.mark.parametrize("length, gram", [(200, 40), (30, 7)])
def test_removed_bytes_equal_brute_force(spark, length, gram):
    passage = prose(11, 45)
    texts = odd_texts() + [prose(20 + k, 25 + k) + passage[k:] + prose(30 + k, 30) for k in range(8)] + ["ab" * 300, "q" + "ab" * 150, passage, passage[:203]]
    got = {r.doc_id: (r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in remove_repeats(table(spark, texts), length=length, gram=gram).collect()}
    assert {k: v for k, v in got.items() if v[0]} == brute(texts, length)


def test_short_periods_at_the_ends_of_texts(spark):
    pick = random.Random(5)
    texts = []
    for _ in range(60):
        units = ["".join(pick.choices("abcdefgh ", k=pick.randint(1, 30))) for _ in range(pick.randint(1, 5))]
        texts.append("".join(unit * pick.randint(1, 300 // len(unit)) for unit in units))
    got = {r.doc_id: (r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in remove_repeats(table(spark, texts)).collect()}
    assert {k: v for k, v in got.items() if v[0]} == brute(texts, 200)


def test_empty_table(spark):
    assert remove_repeats(table(spark, ["a"]).limit(0)).count() == 0

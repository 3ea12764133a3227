import hashlib
import re

import pytest

from tessera.llm.piece_table import PieceTable, fill_in_middle, rearranged, restore_documents, restored
from tests.llm.rows import odd_texts, prose, table

SPACE = "[\x20\x09-\x0D]"
TOKEN = re.compile(f"{SPACE}*[^\x20\x09-\x0D]+|{SPACE}+")


def brute(text, doc_id):
    """The same document by string slicing."""
    h = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[k:k + 8], 16) for k in (0, 8, 16, 24))
    units = TOKEN.findall(text)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "spm" if h4 % 100 < 80 else "psm"
    return n, form, len(p), len(m), f"<S>{s}<P>{p}<M>{m}" if form == "spm" else f"<P>{p}<S>{s}<M>{m}"


def test_rows_equal_string_slicing_and_restore(spark):
    texts = odd_texts() + [f" {prose(k, 5 + k)} \n" for k in range(60)] + ["a <P> b", "<S", "x<S<M", "    ü"] * 8
    docs = table(spark, texts)
    rows = fill_in_middle(docs)
    got = {r.doc_id: r for r in rows.collect()}
    back = {r.doc_id: r.text for r in restore_documents(rows).collect()}
    forms = set()
    for k, text in enumerate(texts):
        r, want = got[k], brute(text or "", k)
        forms.add(r.form)
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == want, k
        assert r.output_sha256 == hashlib.sha256(want[4].encode()).hexdigest()
        assert back[k] == (text or "")
    assert forms == {"plain", "psm", "spm"} and len(got) == len(texts)


def test_repeated_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (7, "a b"), (7, "c d")], "doc_id long, text string")
    rows = fill_in_middle(docs).collect()
    assert len(rows) == 4 and rows[0] == rows[1] and rows[0].output == brute("a b c", None)[4]
    assert restore_documents(fill_in_middle(docs.limit(0))).count() == 0


@pytest.mark.parametrize("places", [[0, 0], [0, 9], [3, 4], [9, 9]])
def test_cuts_and_permutations_are_undone(places):
    whole = PieceTable.of(b"some text").cut(places)
    assert len(whole.pieces) == 3 and whole.text() == b"some text"
    turned = whole.arranged((2, 0, 1))
    assert turned.restored((2, 0, 1)) == whole and turned.sha256() == hashlib.sha256(turned.text()).hexdigest()


def test_a_long_text_of_one_word():
    text = b"a" * 5_000_000 + b" end"
    n, form, prefix, middle, pieces = rearranged(text, 1, rate=100)
    assert n == 2 and restored(pieces.text(), form).text() == text

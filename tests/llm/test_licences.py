from itertools import combinations

from tessera.llm.licences import PHRASES, TEMPLATES, scan_licences
from tests.llm.rows import odd_texts, prose, table


def test_phrases_and_notices(spark):
    texts = odd_texts() + ["Released under the MIT\n(License). mit-license!", "MIT Licenses, a license of MIT", f"{prose(1, 30)} GNU General Public License, version 3.",
                           f"/* {TEMPLATES[5][2]} */ {prose(2, 30)}", "Licensed under CC BY-NC 4.0.", "a permission slip for the garden"]
    rows = {r.doc_id: r for r in scan_licences(table(spark, texts)).collect()}
    n = len(odd_texts())
    assert len(rows) == len(texts)
    assert all((rows[k].n_base, rows[k].labels, rows[k].first_word, rows[k].score) == (0, "", None, 0.0) for k in range(n))
    assert (rows[0].n_words, rows[4].n_words) == (0, 7)
    assert (rows[n].n_base, rows[n].first_word, rows[n].last_word, rows[n].base_labels) == (2, 3, 5, "mit")
    assert (rows[n + 1].n_base, rows[n + 1].labels) == (0, "")
    assert (rows[n + 2].first_word, rows[n + 2].base_labels, rows[n + 2].labels) == (31, "gpl", "gpl")
    assert [rows[n + k].labels for k in (3, 4, 5)] == ["bsd", "cc-by-nc", ""]
    assert all(0 <= r.score <= 1 for r in rows.values()) and rows[n + 3].score > 0.6
    assert scan_licences(table(spark, texts).limit(0)).count() == 0 and len(PHRASES) == 3


def test_every_notice_of_a_file_is_found(spark):
    pairs = list(combinations(TEMPLATES, 2))
    scattered = " stone ".join(sorted({w for _, _, text in TEMPLATES for w in text.split()}))
    texts = [f"{prose(k, 20)} {a[2]}. {prose(k + 1, 20)} {b[2]}. {scattered}" for k, (a, b) in enumerate(pairs)] + [prose(k, 30) for k in range(100)]
    rows = {r.doc_id: r.labels.split(",") for r in scan_licences(table(spark, texts)).collect()}
    assert [(a[0], b[0]) for k, (a, b) in enumerate(pairs) if not {a[0], b[0]} <= set(rows[k])] == []

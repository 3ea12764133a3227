from collections import Counter

from tessera.llm.line_quality import clean_lines, failed_rule, keep_clean
from tests.llm.rows import odd_texts, prose, table


def brute(text):
    text = text or ""
    space = " \t\n\x0b\x0c\r"
    words = "".join(" " if c in space else c for c in text).split(" ")
    words = [w for w in words if w]
    grams = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
    inside = {k + j for k in range(len(words) - 7) if grams[tuple(words[k:k + 8])] > 1 for j in range(8)}
    lines, dup = set(), 0
    for line in text.split("\n"):
        if line.strip(space):
            dup += line in lines
            lines.add(line)
    failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), dup, len(inside), failed


def test_figures_equal_brute_force(spark):
    line = prose(5, 12)
    texts = odd_texts() + [f"{line}\n{prose(6, 90)}\n{line}\n\n{line} ", "# a | b <c> 100%"]
    got = {r.doc_id: r for r in clean_lines(table(spark, texts)).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        r = got[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == brute(text), k
        assert not (r.kept and r.base_failed)


def test_rules_and_cleaning(spark):
    rule = lambda line: failed_rule(line.encode(), line.encode().split())
    assert rule("Home | News | Sport | About us") == "navigation"
    assert rule("Please enable JavaScript to go on") == "boilerplate"
    assert rule("BUY!!! NOW!!! CHEAP### $$$") == "punctuation"
    assert rule("The river runs past the old bridge, and the garden is green.") is None
    good = prose(3, 80)
    texts = [f"Home | News | Sport | About us\n{good}", "A | B | C | D | E\n" * 30 + "one two three four five.", good, None]
    docs = table(spark, texts)
    kept = {r.doc_id: r for r in keep_clean(docs).collect()}
    assert set(kept) == {0, 2} and kept[0].text == good and kept[0].n_chars == len(good) and kept[0].fp == "f"
    assert keep_clean(docs).schema == docs.schema
    assert clean_lines(docs.limit(0)).count() == 0

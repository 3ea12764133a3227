import hashlib
import math
import re
import zlib
from collections import Counter

from tessera.llm.importance import LINE_WORDS, distinct_lines, resample
from tests.llm.rows import odd_texts, prose, table

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    """Buckets of all words and word pairs of the whole text, without lines."""
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [zlib.crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def brute(texts, target):
    s, t = Counter(), Counter()
    for text in texts:
        s.update(features(text)[1])
    for text in target:
        t.update(features(text)[1])
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total_s + 10000) / ((s[b] + 1) * (total_t + 10000))))
    rows = []
    for k, text in enumerate(texts):
        words, own = features(text)
        weight = sum(map(gain, own)) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{k}".encode()).hexdigest()[:8], 16)
        rows.append([k, len(words), len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))])
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(able[:25 * len(able) // 100])}
    return {r[0]: (*r[1:], rank.get(r[0])) for r in rows}


def test_rows_equal_brute_force_over_whole_texts(spark):
    line = prose(5, 12)
    texts = odd_texts() + [f"{line}\n{prose(k, 30 + k % 9)}\n\n--\n{line}\nx" for k in range(90)] + ["One,\nTWO\r\nthree\n" * 20, "a b " * (LINE_WORDS + 7)]
    target = [prose(k, 40) for k in range(20)] + [None, ""]
    got = resample(table(spark, texts), table(spark, target))
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == brute(texts, target)


def test_lines_are_counted_once(spark):
    rows = {(bytes(r.line).decode(), r.joint): r.n for r in distinct_lines(table(spark, ["Red, blue!\nGreen"] * 7 + ["green red\n\n blue?"])).collect()}
    assert rows == {("red blue", False): 7, ("green", False): 7, ("blue green", True): 7, ("green red", False): 1, ("blue", False): 1, ("red blue", True): 1}


def test_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, prose(1, 30)), (1, prose(1, 30)), (None, prose(2, 30)), (None, None)], "doc_id long, text string")
    rows = resample(docs, table(spark, ["red"]), share=50).collect()
    assert len(rows) == 4 and sorted(r.rank for r in rows if r.rank) == [1]
    assert resample(docs.limit(0), table(spark, ["red"])).count() == 0
    assert resample(docs, table(spark, ["red"]).limit(0)).count() == 4

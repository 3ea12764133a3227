"""Benchmark decontamination: windows as long as a benchmark item, found by fingerprint and checked by shingles."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.workspace import as_text, documents

SHINGLE = 5
SIMILARITY = 0.8
#: Fingerprints this near are candidates; windows of similarity 0.8 rarely differ in more bits.
RADIUS = 20
BLOCKS = 8
#: Items that one pass over the corpus compares at most; more items take more passes.
ITEMS_PER_PASS = 5000
_SEPARATED = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_FILTER_BITS = 22
_STEPS = np.array([pow(0x9E3779B97F4A7C15, k + 1, 2**64) for k in range(64)], dtype=np.uint64)
_ORDER = np.arange(64, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def shingle_hashes(text: str, shingle: int) -> np.ndarray:
    """One identifier for each run of ``shingle`` words; fewer words count as one run.

    Words are in lower case; ASCII characters other than letters and digits separate them.
    Identifiers hold within one process only.
    """
    words = text.lower().encode().translate(_SEPARATED).split()
    if not words:
        return np.zeros(0, np.uint64)
    h = _mixed(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64))
    n = max(1, len(h) - shingle + 1)
    total = np.zeros(n, np.uint64)
    for k in range(min(shingle, len(h))):
        total += h[k:k + n] * _STEPS[k]
    return _mixed(total)


def simhashes(shingles: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """Fingerprint of every window of ``size`` shingles: the sign of the weighted vote on each bit."""
    votes = np.where((shingles[:, None] >> _ORDER) & np.uint64(1), weights[:, None], -weights[:, None])
    sums = np.vstack([np.zeros((1, 64)), np.cumsum(votes, axis=0)])
    ones = sums[size:] - sums[:-size] > 0
    return np.packbits(ones, axis=1, bitorder="little").view(np.uint64).ravel()


class Items:
    """Benchmark items of one pass: shingles, weights, fingerprints and the index of fingerprint blocks."""

    def __init__(self, items: list[tuple], shingle: int, radius: int):
        self.shingle, self.radius = shingle, radius
        held = [(key, s) for key, s in ((key, shingle_hashes(text or "", shingle)) for key, text in items) if len(s)]
        self.keys, self.shingles = [k for k, _ in held], [s for _, s in held]
        frequency = Counter(x for s in self.shingles for x in set(s.tolist()))
        self.weight = {x: 1.0 + float(np.log(len(held) / n)) for x, n in frequency.items()}
        #: A shingle of no item weighs as much as the rarest.
        self.rare = 1.0 + float(np.log(max(1, len(held))))
        self.known = np.array(sorted(self.weight), np.uint64)
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[(self.known >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True
        self.sizes = np.array([len(s) for s in self.shingles], np.int64)
        self.fps = np.array([simhashes(s, self.weights(s), len(s))[0] for s in self.shingles], np.uint64)
        self.counts = [Counter(s.tolist()) for s in self.shingles]
        self.totals = [sum(self.weight[x] * n for x, n in c.items()) for c in self.counts]

    def weights(self, shingles: np.ndarray) -> np.ndarray:
        return np.array([self.weight.get(x, self.rare) for x in shingles.tolist()])

    @cache
    def blocks(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Items of ``size`` shingles, and for each block and value the items whose block is near enough.

        Within ``radius`` bits at least one of the blocks differs in at most radius // BLOCKS bits.
        """
        own = np.flatnonzero(self.sizes == size)
        parts = self.fps[own].view(np.uint8).reshape(len(own), BLOCKS)
        values = np.arange(256, dtype=np.uint8)
        near = np.bitwise_count(values[None, :, None] ^ parts.T[:, None, :]) <= self.radius // BLOCKS
        return own, near

    @cache
    def needed(self, least: float) -> list[tuple[int, int]]:
        """For each item size, the fewest shingles of an item that any window of that similarity holds."""
        fewest: dict[int, int] = {}
        for size, total, counts in zip(self.sizes.tolist(), self.totals, self.counts):
            n = int(np.ceil(least * total / max(self.weight[x] for x in counts) - 1e-9))
            fewest[size] = min(fewest.get(size, n), n)
        return sorted(fewest.items())

    def similarity(self, item: int, window: np.ndarray) -> float:
        """Weighted Jaccard similarity of the shingles, repeats included."""
        other, mine = Counter(window.tolist()), self.counts[item]
        both = sum(self.weight[x] * min(n, mine[x]) for x, n in other.items() if x in mine)
        return both / (self.totals[item] + sum(self.weight.get(x, self.rare) * n for x, n in other.items()) - both)

    def passages(self, text: str, least: float) -> list[tuple[int, int, int, float]]:
        """Best window (item, first word, shingles, similarity) of each item that the text holds.

        A text shorter than an item is one window.
        """
        shingles = shingle_hashes(text, self.shingle)
        maybe = np.flatnonzero(self.filter[(shingles >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
        hits = maybe[self.known[np.searchsorted(self.known[:-1], shingles[maybe])] == shingles[maybe]] if len(maybe) else maybe
        best: dict[int, tuple[float, int, int]] = {}
        if not len(hits):
            return []
        # A window needs so many shingles of items to reach the similarity; only stretches that have them are looked at.
        for size, few in self.needed(least):
            if len(hits) < few:
                continue
            spans = hits[few - 1:] - hits[:len(hits) - few + 1] < size
            tight = np.flatnonzero(spans)
            for group in np.split(tight, np.flatnonzero(np.diff(hits[tight]) > size) + 1):
                if not len(group):
                    continue
                a, b = max(0, hits[group[0] + few - 1] - size + 1), min(len(shingles), hits[group[-1]] + size)
                part = shingles[a:b]
                width = min(size, len(part))  # less only where the whole text is shorter than the item
                own, near = self.blocks(size)
                fps = simhashes(part, self.weights(part), width)
                values = fps.view(np.uint8).reshape(len(fps), BLOCKS)
                found = np.zeros((len(fps), len(own)), bool)
                for k in range(BLOCKS):
                    found |= near[k][values[:, k]]
                at, which = np.nonzero(found)
                close = np.bitwise_count(fps[at] ^ self.fps[own[which]]) <= self.radius
                for start, item in zip(at[close].tolist(), own[which[close]].tolist()):
                    s = self.similarity(item, part[start:start + width])
                    if s >= least and s > best.get(item, (0.0,))[0]:
                        best[item] = (s, a + start, width)
        return [(item, start, size, s) for item, (s, start, size) in sorted(best.items())]


def _passes(items: DataFrame) -> Iterator[list[tuple]]:
    """The benchmark's (id, text) rows in groups of ``ITEMS_PER_PASS``; one empty group if there are none."""
    rows, first = items.toLocalIterator(), True
    while (held := [tuple(row) for row in islice(rows, ITEMS_PER_PASS)]) or first:
        yield held
        first = False


def find_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text: str = "text", shingle: int = SHINGLE, least: float = SIMILARITY, radius: int = RADIUS) -> DataFrame:
    """doc_id, item_id, first_word, n_words and similarity of every benchmark passage in the documents.

    A passage is a window with as many words as the item, or the whole text where that is shorter,
    and a weighted shingle similarity of at least ``least``; the best window counts.  Documents without passages have no row.  Null and
    empty texts hold nothing, null and empty items match nothing, items of equal text are all
    reported, and extra columns are ignored.  The benchmark is read in passes of
    ``ITEMS_PER_PASS`` items, so what a task holds does not grow with it.
    """
    rows, items = as_text(docs, id_col, text_col), benchmark.select(item_col, item_text)
    schema = (f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, item_id {items.schema[item_col].dataType.simpleString()}, "
              "first_word long, n_words long, similarity double")

    def one_pass(held: list[tuple]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = Items(held, shingle, radius)
            for batch in batches:
                found = [(doc, *p) for doc, text in zip(batch.column(0), batch.column(1)) for p in index.passages(text.as_py(), least)]
                yield pa.RecordBatch.from_pylist(
                    [{"doc_id": doc.as_py(), "item_id": index.keys[item], "first_word": start, "n_words": size + shingle - 1, "similarity": s}
                     for doc, item, start, size, s in found], schema=out)

        return rows.mapInArrow(run, schema)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    out = to_arrow_schema(_parse_datatype_string(schema))
    result = None
    for held in _passes(items):
        found = one_pass(held)
        result = found if result is None else result.unionByName(found)
    return result


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return find_items(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, otherwise unchanged.

    Each row is judged by its own text, so null and repeated ids do not matter, and no row is
    moved.  Null and empty texts stay; an empty table stays empty.
    """
    at = docs.columns.index("text")

    def clean(rows: DataFrame, held: list[tuple]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = Items(held, SHINGLE, RADIUS)
            for batch in batches:
                yield batch.filter(pa.array([not index.passages(text.as_py() or "", SIMILARITY) for text in batch.column(at)], pa.bool_()))

        return rows.mapInArrow(run, docs.schema)

    for held in _passes(benchmark.select("item_id", "text")):
        docs = clean(docs, held)
    return docs

"""Removal of byte strings that occur more than once, by refining buckets of text positions.

As in suffix sorting by bucket pointers, positions start in buckets of their first ``GRAM``
bytes, and a bucket is refined by the bucket identifiers found at later offsets until its
members share ``length`` bytes.  Identifiers are hashes, so any task computes the same one for
the same bytes and no global table of pointers is kept.  Only positions that can matter take
part: every string of ``length`` bytes is filed under the least identifier among its grams,
neighbouring strings share that gram and travel as one run, and buckets of a single run are
dropped at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.workspace import Workspace, as_bytes, documents

LENGTH = 200
GRAM = 80
#: Neighbouring string starts that are settled together where a repeat begins or ends.
BLOCK = 16
#: Positions handled at once, which bounds memory on very long texts.
PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BYTE = np.random.Generator(np.random.PCG64(11)).integers(0, 2**64, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, PIECE + 4096)
_DOWN = _powers(pow(_BASE, -1, 2**64), PIECE + 4096)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class Buckets:
    """Bucket identifiers of the positions of one piece of text."""

    def __init__(self, piece: np.ndarray):
        self.sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE[piece] * _UP[:len(piece)], out=self.sums[1:])

    def grams(self, size: int) -> np.ndarray:
        """Initial buckets: one identifier for the ``size`` bytes at each position."""
        n = len(self.sums) - size
        return _mixed((self.sums[size:] - self.sums[:n]) * _DOWN[:n])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One identifier for each of the given byte ranges."""
        return _mixed((self.sums[ends] - self.sums[starts]) * _DOWN[starts])


def refined(ids: np.ndarray, offset: int) -> np.ndarray:
    """Buckets after sorting by the identifier ``offset`` positions later, as new identifiers."""
    n = len(ids) - offset
    return _mixed(ids[:n] * np.uint64(3) + (ids[offset:] ^ (ids[offset:] >> np.uint64(31))) * np.uint64(_BASE))


def string_buckets(grams: np.ndarray, gram: int, length: int) -> np.ndarray:
    """Refine gram buckets to depth ``length``; each step uses the identifiers of the step before."""
    depth = gram
    while depth < length:
        step = min(depth, length - depth)
        grams, depth = refined(grams, step), depth + step
    return grams


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _pieces(text: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    for start in range(0, len(text) - length + 1, PIECE):
        yield start, text[start:start + PIECE + length - 1]


def text_runs(text: np.ndarray, length: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of string starts filed under one gram: gram, first and last start, identifier of all their bytes,
    and whether the gram comes again inside the run, so that strings of one run may be equal."""
    for shift, piece in _pieces(text, length):
        buckets = Buckets(piece)
        grams = buckets.grams(gram)
        least = _least(grams, length - gram + 1)
        new = np.flatnonzero(least[1:] != least[:-1]) + 1
        first = np.concatenate(([0], new))
        last = np.concatenate((new, [len(least)])) - 1
        leaves = np.flatnonzero((grams[:len(least) - 1] == least[:-1]) & (least[1:] == least[:-1]))
        again = np.zeros(len(first), bool)
        again[np.searchsorted(first, leaves, "right") - 1] = True
        yield least[first], first + shift, last + shift, buckets.spans(first, last + length), again


def _runs(rows: DataFrame, length: int, gram: int) -> DataFrame:
    kind = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, owner = [], []
            for k, text in enumerate(batch.column(1)):
                for part in text_runs(np.frombuffer(text.as_buffer(), np.uint8), length, gram):
                    found.append(part)
                    owner.append(np.full(len(part[0]), k))
            if found:
                g, a, b, h, again = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(g.view(np.int64)), batch.column(0).take(pa.array(np.concatenate(owner))), pa.array(a),
                     pa.array(b), pa.array(h.view(np.int64)), pa.array(again)],
                    names=["gram", "doc_id", "a", "b", "bytes", "again"])

    return rows.mapInArrow(run, f"gram long, doc_id {kind}, a long, b long, bytes long, again boolean")


def _asked(texts: DataFrame, schema: str, find) -> DataFrame:
    """Rows that ``find(data, run)`` makes of each run in doubt: columns, of which the third is the place in the text."""
    kind = texts.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, owner = [], []
            for k, (text, runs) in enumerate(zip(batch.column(1), batch.column(2))):
                data = Located(np.frombuffer(text.as_buffer(), np.uint8))
                for r in runs.as_py():
                    if r["ask"]:
                        found.append(find(data, r))
                        owner.append(np.full(len(found[-1][0]), k))
            if found:
                columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.concatenate(owner))), *columns],
                                                 names=["doc_id", *(f.split()[0] for f in schema.split(", "))])

    return texts.mapInArrow(run, f"doc_id {kind}, {schema}")


class Located:
    """Bucket identifiers around any place of one text, computed piece by piece."""

    def __init__(self, data: np.ndarray):
        self.data, self.piece = data, None

    def around(self, a: int, b: int, gram: int) -> tuple[int, Buckets, np.ndarray]:
        """Start, buckets and gram identifiers of a piece that holds the bytes ``a`` to ``b``."""
        if self.piece is None or not (self.piece[0] <= a and b <= self.piece[1]):
            end = min(len(self.data), max(b, a + PIECE // 2))
            buckets = Buckets(self.data[a:end]) if len(self.data) > PIECE else Buckets(self.data)
            a, end = (a, end) if len(self.data) > PIECE else (0, len(self.data))
            self.piece = (a, end, buckets, buckets.grams(gram))
        return self.piece[0], self.piece[2], self.piece[3]


def run_blocks(data: Located, r: dict, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Blocks of at most ``BLOCK`` neighbouring string starts, aligned to the gram they are filed under.

    ``core`` names the bytes that all strings of the block share, ``bytes`` all that they cover.  ``place``
    is where the block would start in a text without end: blocks that the text cuts to the same range differ in it.
    """
    reach, n = length - gram, len(data.data)
    left, right = max(0, r["a"] - BLOCK), min(n, r["b"] + BLOCK + length)
    base, buckets, grams = data.around(left, right, gram)
    own = np.flatnonzero(grams[r["a"] - base:r["b"] + reach + 1 - base].view(np.int64) == r["gram"]) + r["a"]
    at = np.arange(r["a"], r["b"] + 1)
    home = own[np.searchsorted(own, at)] - reach
    low = np.unique(home + (at - home) // BLOCK * BLOCK)
    high = low + BLOCK - 1
    core = buckets.spans(high - base, low + length - base)
    first, last = np.maximum(low, 0), np.minimum(high, n - length)
    whole = buckets.spans(first - base, last + length - base) + ((first - low) * BLOCK + (high - last)).astype(np.uint64)
    return (np.full(len(low), r["gram"]), core.view(np.int64), first, last, whole.view(np.int64), np.full(len(low), r["open"]), low)


def block_strings(data: Located, r: dict, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """The fully refined bucket of every string start in a block, and a second identifier of the same bytes."""
    base, buckets, grams = data.around(r["a"], r["b"] + length, gram)
    at = np.arange(r["a"], r["b"] + 1)
    ids = string_buckets(grams[r["a"] - base:r["b"] + length - gram + 1 - base], gram, length)
    return (ids.view(np.int64), buckets.spans(at - base, at + length - base).view(np.int64), at, np.full(len(at), r["open"]))


def _settled(rows: DataFrame, group: list[str], space: Workspace, name: str) -> DataFrame:
    """Mark ranges whose whole ``bytes`` occur elsewhere as full, and choose which must be looked at string by string.

    The ranges of one group may share strings.  While one of them is open, one of each kind is asked.
    Counts are not needed: a kind occurs again if its first and last places differ, so a range that
    was found twice does no harm and no hot group is ever gathered.
    """
    by, place = [*group, "bytes"], F.struct("doc_id", "place")
    kinds = rows.groupBy(*by).agg(F.min(place).alias("first"), F.max(place).alias("last"), F.max("open").alias("any_open"),
                                  F.max("again").alias("again"))
    single = F.col("first") == F.col("last")
    doubt = (kinds.groupBy(*group).agg(F.max(single & F.col("any_open")).alias("doubt"), F.min("first").alias("f"),
                                       F.max("last").alias("l"), F.max("again").alias("again"))
             .select(*group, (F.col("doubt") & ((F.col("f") != F.col("l")) | F.col("again"))).alias("doubt")))
    kinds = space.save(kinds.drop("again", "any_open").join(doubt, group).where(~single | F.col("doubt")), name)
    return rows.join(kinds, by).select(
        "doc_id", "gram", "a", "b", (~single & F.col("open")).alias("full"), (single & F.col("open")).alias("open"),
        (F.col("doubt") & (F.col("first") == place)).alias("ask")).where("full or ask")


def _by_doc(marks: DataFrame) -> DataFrame:
    return marks.groupBy("doc_id").agg(F.collect_list(F.struct("gram", "a", "b", "full", "open", "ask")).alias("runs"))


def _cut(rows: DataFrame, length: int) -> DataFrame:
    kind = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, spans, kept = [], [], []
            for text, runs, more in zip(batch.column(1), batch.column(2), batch.column(3)):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                edge = np.zeros(len(data) + 1, np.int64)
                for r in runs.as_py():
                    if r["full"]:
                        edge[r["a"]] += 1
                        edge[r["b"] + length] -= 1
                for r in more.as_py() or ():
                    edge[r["a"]] += 1
                    edge[r["b"] + length] -= 1
                gone = np.cumsum(edge[:-1]) > 0
                removed.append(int(gone.sum()))
                spans.append(int(np.count_nonzero(np.diff(np.concatenate(([False], gone)).astype(np.int8)) == 1)))
                kept.append(data[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_removed", "n_spans", "kept"])

    return rows.mapInArrow(run, f"doc_id {kind}, n_removed long, n_spans long, kept binary")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                   gram: int = GRAM) -> DataFrame:
    """doc_id, n_removed, n_spans and the bytes kept, of every document that has a repeated string.

    A byte goes when a string of ``length`` bytes that covers it also starts anywhere else, in
    the same document or another.  Documents without such bytes, null and short texts among
    them, have no row.  Ids must be unique; extra columns are ignored.
    """
    space = Workspace(docs.sparkSession, "repeats")
    rows = as_bytes(docs, id_col, text_col)
    runs = _runs(rows.where(F.octet_length("text") >= length), length, gram)
    shared = runs.groupBy("gram").agg(F.sum(F.when(F.col("again"), 2).otherwise(1)).alias("n")).where("n > 1")
    live = space.save(runs.join(shared, "gram", "left_semi"), "live")

    texts = space.save(rows.join(_by_doc(_settled(live.withColumn("open", F.lit(True)).withColumn("place", F.col("a")), ["gram"], space, "run_kinds")),
                                 "doc_id"), "texts", compression="zstd")

    blocks = space.save(_asked(texts, "gram long, core long, a long, b long, bytes long, open boolean, place long",
                               lambda data, r: run_blocks(data, r, length, gram)), "blocks")
    marks = space.save(_settled(blocks.withColumn("again", F.lit(False)), ["gram", "core"], space, "block_kinds"), "block_marks")
    doubtful = texts.select("doc_id", "text").join(_by_doc(marks.where("ask")), "doc_id")
    strings = space.save(_asked(doubtful, "x long, y long, a long, open boolean",
                                lambda data, r: block_strings(data, r, length, gram)), "strings")
    place = F.struct("doc_id", "a")
    twice = strings.groupBy("x", "y").agg(F.min(place).alias("f"), F.max(place).alias("l")).where("f <> l")
    single = strings.where("open").join(twice, ["x", "y"], "left_semi").select("doc_id", "a", F.col("a").alias("b"))
    more = (marks.where("full").select("doc_id", "a", "b").unionByName(single)
            .groupBy("doc_id").agg(F.collect_list(F.struct("a", "b")).alias("more")))
    return _cut(texts.join(more, "doc_id", "left"), length)


def repeated_strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, bytes and spans removed as repeats of 200 bytes or more, and the digest of the rest."""
    docs = documents(spark, data_dir)
    cut = remove_repeats(docs).select("doc_id", "n_removed", "n_spans", F.sha2("kept", 256).alias("cut_sha256"))
    whole = as_bytes(docs).select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha256"))
    none = F.lit(0).cast("long")
    return whole.join(cut, "doc_id", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", none).alias("n_removed"), F.coalesce("n_spans", none).alias("n_spans"),
        F.coalesce("cut_sha256", "sha256").alias("kept_sha256"))

"""Near-duplicate documents by 64-bit similarity fingerprints and tables of distances to reference fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.graph import connected_components
from tessera.llm.workspace import Workspace, as_bytes, documents

SHINGLE = 4
MAX_BITS = 4
SEED = 42
#: Reference fingerprints of the distance tables: fixed, spread by an odd multiplier.
REFERENCES = np.array([(k + 1) * 0x9E3779B97F4A7C15 % 2**64 for k in range(12)], dtype=np.uint64)
#: Buckets up to this size are compared by shifting the sorted rows; larger ones are walked.
SMALL_BUCKET = 24
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_PLACES = np.arange(8) * 256


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """Bit by bit majority of the XXH64 values of all word shingles, ASCII letters in lower case.

    A text of fewer words than a shingle counts as one shingle; without words the result is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    n = max(1, len(words) - shingle + 1)
    lasts = ends[-n:] - 1
    digest = xxhash.xxh64_digest
    values = b"".join([digest(line[a:b], SEED) for a, b in zip(starts[:n].tolist(), lasts.tolist())])
    places = np.frombuffer(values, np.uint8).reshape(n, 8) + _PLACES
    ones = np.einsum("kv,vb->kb", np.bincount(places.ravel(), minlength=2048).reshape(8, 256), _BITS).ravel()
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """doc_id and its fingerprint as a signed long with the same 64 bits."""
    rows = as_bytes(docs, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fp"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fp long")


def bucket_masks(blocks: int, whole: int) -> list[int]:
    """Bit masks of every choice of ``whole`` among ``blocks`` nearly equal blocks of the 64 bits."""
    edges = [64 * k // blocks for k in range(blocks + 1)]
    own = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(own, whole)]


def _walk(fps: np.ndarray, table: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """A spanning forest of the links in one bucket, not all of its pairs.

    Each reached row is compared only with rows that nothing has reached yet, and of these
    only with the ones whose distances to all references differ by at most ``max_bits``.
    """
    links, waiting, queue = [], np.arange(len(fps)), []
    while len(waiting) or queue:
        if not queue:
            queue, waiting = [int(waiting[0])], waiting[1:]
        at = queue.pop()
        near = waiting[np.abs(table[waiting, 0] - table[at, 0]) <= max_bits]
        near = near[(np.abs(table[near] - table[at]) <= max_bits).all(axis=1)]
        near = near[np.bitwise_count(fps[near] ^ fps[at]) <= max_bits]
        if len(near):
            links += [(at, k) for k in near.tolist()]
            queue += near.tolist()
            waiting = np.setdiff1d(waiting, near, assume_unique=True)
    return links


def bucket_links(keys: np.ndarray, fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs that link the fingerprints of each bucket; ``keys`` must be sorted."""
    table = np.bitwise_count(fps[:, None] ^ REFERENCES).astype(np.int16)
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(starts, len(keys)))
    small = np.repeat(sizes <= SMALL_BUCKET, sizes)
    left, right = [], []
    for shift in range(1, min(SMALL_BUCKET, len(keys))):
        a = np.flatnonzero((keys[shift:] == keys[:-shift]) & small[shift:])
        if not len(a):
            break
        a = a[(np.abs(table[a] - table[a + shift]) <= max_bits).all(axis=1)]
        a = a[np.bitwise_count(fps[a] ^ fps[a + shift]) <= max_bits]
        left.append(a)
        right.append(a + shift)
    for start, size in zip(starts[sizes > SMALL_BUCKET].tolist(), sizes[sizes > SMALL_BUCKET].tolist()):
        links = np.array(_walk(fps[start:start + size], table[start:start + size], max_bits), np.int64).reshape(-1, 2)
        left.append(start + links[:, 0])
        right.append(start + links[:, 1])
    none = [np.zeros(0, np.int64)]
    return np.concatenate(left or none), np.concatenate(right or none)


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS, blocks: int | None = None) -> DataFrame:
    """Links (src, dst) that join all fingerprints within ``max_bits`` of each other into the right groups.

    ``distinct`` has one row (fp, id) per fingerprint.  Of ``max_bits + 2`` blocks at least two
    are equal in every linked pair, so each row goes to one bucket for each choice of two blocks.
    Within a bucket the reference distances discard pairs before the bits are compared.  More
    ``blocks`` leave more of them equal, which keeps buckets small on very large tables.
    """
    blocks = blocks or max_bits + 2
    masks = bucket_masks(blocks, blocks - max_bits)
    buckets = F.explode(F.array(*[F.struct(F.lit(k).alias("t"), F.col("fp").bitwiseAND(
        F.lit(m - 2**64 if m >= 2**63 else m)).alias("v")) for k, m in enumerate(masks)])).alias("b")
    rows = distinct.select("fp", "id", buckets).select(F.xxhash64("b.t", "b.v").alias("key"), "fp", "id")
    kind = distinct.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None

        def links(table: pa.Table) -> pa.RecordBatch:
            keys, fps = table.column("key").to_numpy(), table.column("fp").to_numpy().view(np.uint64)
            a, b = bucket_links(keys, fps, max_bits)
            ids = table.column("id").combine_chunks()
            return pa.RecordBatch.from_arrays([ids.take(pa.array(a)), ids.take(pa.array(b))], names=["src", "dst"])

        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held is not None else table
            keys = held.column("key").to_numpy()
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last bucket may go on
            if whole:
                yield links(held.slice(0, whole))
                held = held.slice(whole)
        if held is not None and held.num_rows:
            yield links(held)

    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(run, f"src {kind}, dst {kind}")


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                   max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the least doc_id reachable over links.

    Two documents link when their fingerprints differ in at most ``max_bits`` bits.  Equal
    fingerprints are one row of the search, so thousands of copies cost as much as one.  Null,
    empty and blank texts have fingerprint zero and link like any other; extra columns are
    ignored; an empty table gives an empty result.
    """
    space = Workspace(docs.sparkSession, "fingerprints")
    marked = space.save(fingerprints(docs, id_col, text_col, shingle), "documents")
    distinct = space.save(marked.groupBy("fp").agg(F.min("doc_id").alias("id")), "distinct")
    groups = connected_components(distinct.select("id"), fingerprint_links(distinct, max_bits))
    named = distinct.join(groups, "id").select("fp", F.col("label").alias("component_id"))
    return marked.join(named, "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return link_documents(documents(spark, data_dir))


def keep_first(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, the first in the order of the table.

    Rows are told apart by place, not by id: of repeated rows one stays, and a row without an id is
    kept or dropped like any other.  Null, empty and blank texts are one group.  An empty table stays empty.
    """
    rows, key = Workspace(docs.sparkSession, "first").numbered(docs)
    stay = link_documents(rows, key).where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias(key))
    return rows.join(stay, key, "left_semi").select(*docs.columns)

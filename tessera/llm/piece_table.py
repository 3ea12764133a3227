"""Fill-in-the-middle texts by a piece table.

A document is a list of descriptors over two buffers that never change: its own UTF-8 text and
the sentinels.  Cutting splits descriptors, an arrangement permutes them, and the inverse
permutation restores the document.  Text is only copied when a result is written out; digests
are fed one descriptor after the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.workspace import as_bytes, documents, slices

#: Marks of prefix, suffix and middle.
SENTINELS = ("<P>", "<S>", "<M>")
SEED = 42
#: Of 100 documents so many are rearranged, and of 100 rearranged ones so many start with the suffix.
RATE, SUFFIX_FIRST = 50, 80
#: Where the parts of the marked document, prefix, middle, suffix, each behind its sentinel, go in each form.
ORDERS = {"psm": (0, 1, 4, 5, 2, 3), "spm": (4, 5, 0, 1, 2, 3)}
_WHITE = np.isin(np.arange(256), [32, *range(9, 14)])


@dataclass(frozen=True)
class PieceTable:
    """Descriptors (buffer, start, end) over immutable buffers."""

    buffers: tuple[bytes, ...]
    pieces: tuple[tuple[int, int, int], ...]

    @classmethod
    def of(cls, text: bytes, marks: bytes = b"") -> "PieceTable":
        return cls((text, marks), ((0, 0, len(text)),))

    def cut(self, places: Sequence[int]) -> "PieceTable":
        """Split descriptors at ascending places of the text that they spell; empty pieces are kept."""
        out, at, left = [], 0, list(places)
        for buffer, start, end in self.pieces:
            while left and left[0] <= at + end - start:
                middle = start + left.pop(0) - at
                out.append((buffer, start, middle))
                at, start = at + middle - start, middle
            out.append((buffer, start, end))
            at += end - start
        return PieceTable(self.buffers, tuple(out))

    def arranged(self, order: Sequence[int]) -> "PieceTable":
        return PieceTable(self.buffers, tuple(self.pieces[k] for k in order))

    def restored(self, order: Sequence[int]) -> "PieceTable":
        """Undo ``arranged(order)``."""
        return self.arranged(np.argsort(order).tolist())

    def stream(self) -> Iterator[memoryview]:
        views = [memoryview(b) for b in self.buffers]
        return (views[buffer][start:end] for buffer, start, end in self.pieces)

    def text(self) -> bytes:
        return b"".join(self.stream())

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for part in self.stream():
            digest.update(part)
        return digest.hexdigest()


def token_ends(text: bytes) -> np.ndarray:
    """Where each token ends: a word with the white space before it, or white space at the end of the text."""
    white = _WHITE[np.frombuffer(text, np.uint8)]
    return np.flatnonzero(np.append(~white[:-1] & white[1:], True)) + 1 if len(white) else np.zeros(0, np.int64)


def _characters(text: memoryview) -> int:
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def rearranged(text: bytes, doc_id: object, seed: int = SEED, rate: int = RATE, suffix_first: int = SUFFIX_FIRST,
               sentinels: Sequence[str] = SENTINELS) -> tuple[int, str, int | None, int | None, PieceTable]:
    """Tokens, form, characters of prefix and middle, and the piece table of one document."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, chance, order = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    ends, marks = token_ends(text), [s.encode() for s in sentinels]
    n = len(ends)
    if not text or chance % 100 >= rate or any(m in text for m in marks):
        return n, "plain", None, None, PieceTable.of(text)
    form = "spm" if order % 100 < suffix_first else "psm"
    low, high = sorted((first % (n + 1), second % (n + 1)))
    places = [int(ends[k - 1]) if k else 0 for k in (low, high)]
    prefix, middle, suffix = PieceTable.of(text).cut(places).pieces
    at = np.cumsum([0, *map(len, marks)]).tolist()
    p, s, m = ((1, a, b) for a, b in zip(at, at[1:]))
    table = PieceTable((text, b"".join(marks)), (p, prefix, m, middle, s, suffix)).arranged(ORDERS[form])
    return n, form, *(_characters(memoryview(text)[a:b]) for _, a, b in (prefix, middle)), table


def restored(output: bytes, form: str, sentinels: Sequence[str] = SENTINELS) -> PieceTable:
    """The piece table of the document that was rearranged into ``output``."""
    if form == "plain":
        return PieceTable.of(output)
    marks = dict(zip((0, 4, 2), (s.encode() for s in sentinels)))
    places = []
    for part in ORDERS[form][::2]:
        start = output.index(marks[part], places[-1] if places else 0)
        places += [start, start + len(marks[part])]
    whole = PieceTable.of(output).cut(places[1:]).restored(ORDERS[form])
    return PieceTable(whole.buffers, whole.pieces[1::2])


def fill_in_middle(docs: DataFrame, seed: int = SEED, rate: int = RATE, suffix_first: int = SUFFIX_FIRST,
                   sentinels: Sequence[str] = SENTINELS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n (tokens), form, prefix_chars, middle_chars, output and output_sha256 of every row.

    The form is ``plain`` (text as it is), ``psm`` or ``spm``, drawn from a digest of seed and
    id, so reruns agree.  Null and empty texts, and texts that hold a sentinel, stay plain.  Rows
    that repeat an id are each handled alone and a null id counts as an empty one; extra columns
    are ignored; an empty table gives an empty result.
    """
    rows = as_bytes(docs, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch)):
            made = [rearranged(text.as_py(), doc, seed, rate, suffix_first, sentinels)
                    for doc, text in zip(part.column(0).to_pylist(), part.column(1))]
            n, form, prefix, middle, tables = zip(*made)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()),
                 pa.array([t.text() for t in tables], pa.binary()), pa.array([t.sha256() for t in tables])],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    made = rows.mapInArrow(run, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output binary, output_sha256 string")
    return made.withColumn("output", F.col("output").cast("string"))


def restore_documents(rows: DataFrame, sentinels: Sequence[str] = SENTINELS) -> DataFrame:
    """Rows of ``fill_in_middle`` with the original text, rebuilt from ``output`` and ``form`` alone, in place of ``output``."""
    others = [c for c in rows.columns if c not in ("output", "form")]
    given = rows.select(*others, "form", F.col("output").cast("binary").alias("output"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, len(others) + 1)):
            texts = [restored(output.as_py(), form, sentinels).text() for form, output in zip(part.column(len(others)).to_pylist(), part.column(len(others) + 1))]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.binary())], names=[*others, "form", "text"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in given.schema.fields[:-1])
    return given.mapInArrow(run, f"{kinds}, text binary").withColumn("text", F.col("text").cast("string"))


def document_infills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cut and digests of every document: of its rearranged text, and of the text restored from that."""
    rows = restore_documents(fill_in_middle(documents(spark, data_dir)))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", F.sha2("text", 256).alias("restored_sha256"))

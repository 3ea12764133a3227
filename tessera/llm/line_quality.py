"""Line-first cleaning: judge every line, drop the failing ones, then judge what is left of the document."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.workspace import as_bytes, documents

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: A document goes when its failing lines hold more than this share of its words.
MAX_LOST = 0.5
#: Not characters of a word, or not the first byte of a character.
_NOT_COUNTED = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))
_SENTENCE_MARK = re.compile(rb"[.,;:!?]|\xe2\x80\xa6|\xe3\x80\x82|\xef\xbc\x8c")
_SEPARATOR = re.compile(r"\s(?:\||>|»|•|·|/)\s".encode())
#: Phrases of page furniture; they fail a short line only.
_BOILERPLATE = re.compile(
    rb"all rights reserved|privacy policy|cookie policy|terms of (?:use|service)|we use cookies|accept cookies|"
    rb"enable javascript|sign in|log in|sign up|subscribe to|newsletter|click here|read more|back to top|"
    rb"share this|skip to content|lorem ipsum", re.IGNORECASE)
_MULTIPLIERS = np.array([pow(0x9E3779B97F4A7C15, k + 1, 2**64) for k in range(WINDOW)], dtype=np.uint64)

SCHEMA = ("doc_id {id}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, n_lines long, n_lines_removed long, n_words_removed long")


def failed_rule(line: bytes, words: list[bytes]) -> str | None:
    """Name of the first rule that a line with words breaks, or None.

    navigation: separators between items of at most three words on average.
    boilerplate: page furniture in a line of at most 12 words.
    punctuation: marks and symbols make up over a tenth of the word characters, or at
    least 20 words stand without any sentence mark.
    """
    n = len(words)
    breaks = len(_SEPARATOR.findall(line))
    if breaks >= 3 and n - breaks <= 3 * (breaks + 1):
        return "navigation"
    if n <= 12 and _BOILERPLATE.search(line):
        return "boilerplate"
    marks = len(line) - len(line.translate(None, SYMBOLS + b"!?=_~^\\{}"))
    if n >= 3 and 10 * marks > sum(map(len, words)):
        return "punctuation"
    if n >= 20 and not _SENTENCE_MARK.search(line):
        return "punctuation"
    return None


def repeated_words(words: list[bytes]) -> int:
    """Words inside 8-word windows that occur at least twice in the text, each word once."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    ids = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        part = (h[k:k + n] ^ (h[k:k + n] >> np.uint64(29))) * _MULTIPLIERS[k]
        ids += part ^ (part >> np.uint64(32))
    order = np.sort(ids)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(ids, twice))
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edge)))


def judge(text: bytes) -> tuple[tuple, list[bytes]]:
    """Figures of one text, in the order of the schema without the id, and the lines that stay."""
    seen: set[bytes] = set()
    left, words, n_dup, n_bad, lost = [], [], 0, 0, 0
    lines = text.split(b"\n")
    for line in lines:
        own = line.split()
        if not own:
            left.append(line)
            continue
        words += own
        n_dup += line in seen
        seen.add(line)
        if failed_rule(line, own):
            n_bad += 1
            lost += len(own)
        else:
            left.append(line)
    n = len(words)
    chars = len(text.translate(None, _NOT_COUNTED))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    repeats = repeated_words(words)
    failed = n < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * n
    return (n, chars, symbols, n_dup, repeats, failed, not failed and lost <= MAX_LOST * n, len(lines), n_bad, lost), left


def clean_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_text: bool = False) -> DataFrame:
    """One row of figures and a verdict for each document; ``with_text`` adds ``clean_text``.

    Words are runs of characters other than ASCII white space.  A null or empty text has no
    words and is rejected as too short.  Repeated rows are judged alike, extra columns are
    ignored, and an empty table gives an empty result.  ``kept`` is false for texts under 20
    words, for texts with over 30% of their words in repeated 8-word windows, and for texts
    whose failing lines hold over half of the words.
    """
    rows = as_bytes(docs, id_col, text_col)
    schema = SCHEMA.format(id=rows.schema["doc_id"].dataType.simpleString()) + (", clean_text string" if with_text else "")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(text.as_py()) for text in batch.column(1)]
            columns = [*map(list, zip(*(figures for figures, _ in found)))] if found else [[] for _ in range(10)]
            arrays = [batch.column(0)] + [pa.array(c, pa.bool_() if k in (5, 6) else pa.int64()) for k, c in enumerate(columns)]
            if with_text:
                arrays.append(pa.array([b"\n".join(left).decode("utf-8", "replace") for _, left in found], pa.string()))
            yield pa.RecordBatch.from_arrays(arrays, names=[f.split()[0] for f in schema.split(", ")])

    return rows.mapInArrow(run, schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    return clean_lines(documents(spark, data_dir))


def keep_clean(docs: DataFrame, text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """The documents that pass, without their failing lines and otherwise unchanged.

    ``length_col``, where present, follows the text that is left.
    """
    at, names = docs.columns.index(text_col), docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, texts = [], []
            for k, text in enumerate(batch.column(at)):
                figures, left = judge((text.as_py() or "").encode())
                if figures[6]:
                    keep.append(k)
                    texts.append(b"\n".join(left).decode())
            kept = batch.take(pa.array(keep, pa.int64()))
            arrays = kept.columns
            arrays[at] = pa.array(texts, arrays[at].type)
            if length_col in names:
                own = names.index(length_col)
                arrays[own] = pa.array(list(map(len, texts)), pa.int64()).cast(arrays[own].type)
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return docs.mapInArrow(run, docs.schema)

"""Shared parts of the two span taggers: token chains of a text, training rows, and the joined form of spans."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.random_fields import BEGIN, INSIDE, OUTSIDE, TOKEN, ChainModel
from tessera.llm.workspace import as_text

#: Documents whose texts give training rows, and the most rows (chains) taken from them.
TRAINING_DOCUMENTS = 3000
TRAINING_CHAINS = 4000
Span = tuple[int, int, int]
Token = tuple[int, int, str]


def joined(spans: list[Span], kinds: list[str]) -> str:
    """``kind:start:end`` by start, then kind; ``spans`` are (start, place of the kind, end)."""
    return ",".join(f"{kinds[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def chains(text: str, candidate: re.Pattern, plain: Callable[[str, str], bool]) -> Iterator[tuple[list[Token], int, int]]:
    """Runs of tokens that may hold a span: tokens of the neighbourhood, and where the run starts and ends in them.

    A token for which ``plain(token, token before)`` holds is outside any span, so runs between
    such tokens can be decoded on their own; only runs around a match of ``candidate`` matter.
    """
    done = 0
    for match in candidate.finditer(text):
        if match.start() < done:
            continue
        left, right = match.start(), match.end()
        while left > 0 and not text[left - 1].isspace():
            left -= 1
        around = max(0, left - 60)
        while around > 0 and not text[around - 1].isspace():
            around -= 1
        reach = 80
        while True:
            tokens = [(m.start(), m.end(), m.group()) for m in TOKEN.finditer(text, around, min(len(text), right + reach))]
            first = next(k for k, t in enumerate(tokens) if t[1] > match.start())
            start = first
            while start > 0 and tokens[start - 1][0] >= done and not plain(tokens[start - 1][2], tokens[start - 2][2] if start > 1 else ""):
                start -= 1
            end = first
            while end < len(tokens) and (end == first or not plain(tokens[end][2], tokens[end - 1][2])):
                end += 1
            if end + 2 < len(tokens) or right + reach >= len(text):
                break
            reach *= 4  # the run, or what follows it, goes on beyond the tokens read so far
        done = tokens[end - 1][1]
        yield tokens, start, end


def chain_labels(tokens: list[Token], spans: list[tuple[int, int]]) -> list[int]:
    """Begin, inside or outside for each token, from known spans."""
    labels, last = [], None
    for start, end, _ in tokens:
        own = next((s for s in spans if s[0] < end and start < s[1]), None)
        labels.append(OUTSIDE if own is None else INSIDE if own == last else BEGIN)
        last = own
    return labels


def labelled_spans(labels: list[int], tokens: list[Token]) -> list[tuple[int, int]]:
    """Start and end of each run of a begin and the insides after it."""
    out: list[tuple[int, int]] = []
    for label, (start, end, _) in zip(labels, tokens):
        if label == BEGIN or label == INSIDE and not out:
            out.append((start, end))
        elif label == INSIDE:
            out[-1] = (out[-1][0], end)
    return out


def train(docs: DataFrame, examples: Callable[[str], list], more: list, id_col: str, text_col: str) -> ChainModel:
    """Fit a chain model on a bounded sample of the corpus, labelled by rules, and on ``more`` labelled chains.

    The sample is the same for the same ids: the documents with the least hashes.
    """
    rows = as_text(docs, id_col, text_col)
    chosen = rows.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [json.dumps(e) for text in batch.column(1) for e in examples(text.as_py())]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["chain"])

    sample = rows.join(F.broadcast(chosen), "doc_id", "left_semi").mapInArrow(run, "chain string")
    taken = sample.orderBy(F.xxhash64("chain"), "chain").limit(TRAINING_CHAINS).toPandas()["chain"]
    return ChainModel().fit([tuple(json.loads(c)) for c in taken] + more)

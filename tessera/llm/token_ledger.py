"""Token totals kept up to date by signed changes, committed in batches that count once."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.token_files import WordEncoder
from tessera.llm.workspace import documents, slices
from tessera.session import cut_lineage, scratch_path

GROUPS = ["source", "lang", "tokenizer"]
#: Tokenizer files in TOKENIZER_DIR whose ids are counted.
TOKENIZERS = ("word_bpe_49k", "byte_bpe_50k")
#: White space and the word after it.  Unlike Python, tokenizers do not take the separators 1C to 1F for white space.
_PIECE = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")


class TokenLedger:
    """Additive totals of documents and tokens by source, language and tokenizer version.

    ``commit`` sums the changes of a batch and appends the sums under the batch's name.  A batch
    that is committed again, after a failure or by two writers at once, counts once: of several
    whole commits of one name only the first by id is read, and half-written ones not at all.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def commit(self, batch: str, changes: DataFrame) -> None:
        """``changes``: source, lang, tokenizer, change (insert, delete or revise), n_tokens and, where revised, old_n_tokens.

        Null counts are 0; null sources and languages are groups of their own.
        """
        sign = F.when(F.col("change") == "insert", 1).when(F.col("change") == "delete", -1).when(F.col("change") == "revise", 0).otherwise(
            F.raise_error(F.concat(F.lit("unknown change "), F.coalesce("change", F.lit("null")))))
        new, old = F.coalesce("n_tokens", F.lit(0)), F.coalesce("old_n_tokens", F.lit(0))
        tokens = F.when(F.col("change") == "revise", new - old).otherwise(sign * new)
        sums = cut_lineage(changes.groupBy(*GROUPS).agg(F.sum(sign).cast("long").alias("documents"), F.sum(tokens).cast("long").alias("tokens")))
        (sums.withColumn("batch", F.lit(batch)).withColumn("commit", F.lit(os.urandom(8).hex())).withColumn("n_rows", F.lit(sums.count()))
         .write.mode("append").parquet(self.path))

    def totals(self) -> DataFrame:
        """source, lang, tokenizer, documents and tokens over all committed batches."""
        rows = self.spark.read.parquet(self.path)
        whole = rows.groupBy("batch", "commit", "n_rows").agg(F.count(F.lit(1)).alias("n")).where("n = n_rows")
        first = whole.groupBy("batch").agg(F.min("commit").alias("commit"))
        return (rows.join(first, ["batch", "commit"], "left_semi").groupBy(*GROUPS)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0 or tokens <> 0"))


class WordCounter:
    """Ids per text of a tokenizer that treats white-space separated words one by one."""

    def __init__(self, path: str):
        self.encoder = WordEncoder.of(path)
        self.width = np.dtype(self.encoder.kind).itemsize

    def counts(self, texts: list[str]) -> list[int]:
        return [len(ids) // self.width - 1 for ids in self.encoder.encode(pa.array(texts, pa.string()))]  # without the end id


class PieceCounter:
    """Ids per text of a byte-level tokenizer that keeps white space.

    No token of such a tokenizer goes on from a word into the white space after it, so a text
    has as many ids as its pieces, each a word with the white space before it.  Pieces are
    counted once and remembered, and the memory is emptied when full.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.merges, self.known = self.model.model, {}
        self.marks = dict(zip(",.", self._counts([",", "."])))

    def _counts(self, pieces: list[str]) -> list[int]:
        return [len(e.ids) for e in self.model.encode_batch_fast(pieces, add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> None:
        """Count new pieces.  A space and ASCII letters are one run for the merge model, which writes the space as \u0120."""
        rest = []
        for piece in pieces:
            stem = piece[:-1] if piece[-1] in ",." else piece
            if stem[:1] != " " or not stem[1:].isalpha() or not stem.isascii():
                rest.append(piece)
                continue
            n = self.known.get(stem)
            if n is None:
                n = self.known[stem] = len(self.merges.tokenize("\u0120" + stem[1:]))
            self.known[piece] = n + self.marks[piece[-1]] if piece[-1] in ",." else n
        self.known.update(zip(rest, self._counts(rest)))

    def counts(self, texts: list[str]) -> list[int]:
        return list(map(self._count, texts))

    def _count(self, text: str) -> int:
        pieces = _PIECE.findall(text)
        try:
            return sum([self.known[p] for p in pieces])
        except KeyError:
            if len(self.known) > REMEMBERED:
                self.known.clear()
            self._learn([p for p in set(pieces) if p not in self.known])
            return sum([self.known[p] for p in pieces])


#: Pieces whose number of ids a worker remembers.
REMEMBERED = 700_000
#: Bytes of text that are counted together.
GROUP_BYTES = 8 << 20
_COUNTERS = {"word_bpe_49k": WordCounter, "byte_bpe_50k": PieceCounter}
_ready: dict[str, WordCounter | PieceCounter] = {}


def counter(folder: str, tokenizer: str) -> WordCounter | PieceCounter:
    """The counter of this worker process for a tokenizer file."""
    path = os.path.join(folder, f"{tokenizer}.json")
    if path not in _ready:
        _ready[path] = _COUNTERS[tokenizer](path)
    return _ready[path]


def text_counts(docs: DataFrame, folder: str | None = None, tokenizers: Sequence[str] = TOKENIZERS) -> DataFrame:
    """doc_id, source, lang and, for each tokenizer, its number of ids for the whole text and (``fresh_``) for the text
    without the lines that it has had before.  ``folder`` holds the tokenizer files and defaults to TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    rows = docs.select("doc_id", "source", "lang", F.coalesce("text", F.lit("")).alias("text"))
    names = [f"{kind}{t}" for t in tokenizers for kind in ("", "fresh_")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = [counter(folder, t) for t in tokenizers]
        for part in (p for batch in batches for p in slices(batch, 3, GROUP_BYTES)):
            texts, shorter = part.column(3).to_pylist(), {}
            for k, text in enumerate(texts):
                lines = text.split("\n")
                fresh = dict.fromkeys(lines)
                if len(fresh) < len(lines):
                    shorter[k] = "\n".join(fresh)
            columns = []
            for c in counters:
                whole = np.array(c.counts(texts), np.int64)
                left = whole.copy()
                left[list(shorter)] = c.counts(list(shorter.values()))
                columns += [pa.array(whole), pa.array(left)]
            yield pa.RecordBatch.from_arrays([*part.columns[:3], *columns], names=["doc_id", "source", "lang", *names])

    kinds = [f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:3]]
    return rows.mapInArrow(run, ", ".join([*kinds, *(f"{n} long" for n in names)]))


def corpus_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals after four batches: all documents come in, a second tokenizer counts them, documents labelled
    toxic are taken down, and counts are revised where lines repeat."""
    counts = cut_lineage(text_counts(documents(spark, data_dir)))
    toxic = spark.read.parquet(f"{data_dir}/labels.parquet").where("toxic = 1").select("doc_id").distinct()
    ledger = TokenLedger(spark, scratch_path(spark, "ledger"))

    def change(rows: DataFrame, kind: str, tokenizer: str, count: str | None = None) -> DataFrame:
        return rows.select("source", "lang", F.lit(tokenizer).alias("tokenizer"), F.lit(kind).alias("change"),
                           F.col(count or tokenizer).alias("n_tokens"), F.col(tokenizer).alias("old_n_tokens"))

    first, second = TOKENIZERS
    ledger.commit("load", change(counts, "insert", first))
    ledger.commit("second tokenizer", change(counts, "insert", second))
    gone, left = counts.join(toxic, "doc_id", "left_semi"), counts.join(toxic, "doc_id", "left_anti")
    ledger.commit("takedown", change(gone, "delete", first).unionByName(change(gone, "delete", second)))
    ledger.commit("repeated lines", change(left, "revise", first, f"fresh_{first}").unionByName(change(left, "revise", second, f"fresh_{second}"))
                  .where("n_tokens <> old_n_tokens"))
    return ledger.totals()

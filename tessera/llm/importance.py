"""Resampling towards a target distribution by hashed n-gram importance weights.

Corpora repeat lines: headers, footers, quotes, whole copies.  Texts are therefore cut into
lines, the features of each distinct line are counted once and multiplied by how often the line
occurs, and the word pairs that reach over a line end are added on their own.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.workspace import Workspace, as_bytes, documents, slices

BUCKETS = 10_000
SEED = 7
#: Share of the eligible documents that is drawn, in percent, and the least words of an eligible one.
SHARE, LEAST_WORDS = 25, 20
#: A line of more words is cut, like a text at its lines.
LINE_WORDS = 4096
#: Lower-cases A-Z, keeps digits, letters, line ends and all bytes beyond ASCII, and blanks the rest.
_CLEAN = bytes(c + 32 if 65 <= c <= 90 else c if c == 10 or 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def lines_and_joints(text: bytes) -> tuple[list[bytes], list[bytes], int]:
    """Lines of words with one space between, the word pairs across their ends, and the number of words."""
    lines, joints, count, last = [], [], 0, b""
    for line in text.translate(_CLEAN).split(b"\n"):
        words = line.split()
        count += len(words)
        for k in range(0, len(words), LINE_WORDS):
            own = words[k:k + LINE_WORDS]
            if last:
                joints.append(last + b" " + own[0])
            lines.append(b" ".join(own))
            last = own[-1]
    return lines, joints, count


def line_features(lines: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs of the lines, line by line, and how many each line has.

    The checksum of a pair continues that of its first word, so no pair is ever spelled out.
    """
    codes, sizes = [], []
    for line in lines:
        words = line.split(b" ")
        single = list(map(crc32, words))
        codes += single
        codes += map(crc32, words[1:], map(crc32, repeat(b" "), single))
        sizes.append(2 * len(words) - 1)
    return np.array(codes, np.int64) % buckets, np.array(sizes, np.int64)


def joint_features(joints: list[bytes], buckets: int) -> np.ndarray:
    return np.fromiter(map(crc32, joints), np.int64, len(joints)) % buckets


def distinct_lines(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Each different line and joint (a word pair across a line end) with the number of times it occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch)):
            lines, joints = [], []
            for text in part.column(1):
                own, across, _ = lines_and_joints(text.as_py())
                lines += own
                joints += across
            yield pa.RecordBatch.from_arrays([pa.array(lines + joints, pa.binary()), pa.array([False] * len(lines) + [True] * len(joints), pa.bool_())],
                                             names=["line", "joint"])

    rows = as_bytes(docs, text_col, text_col)
    return rows.mapInArrow(run, "line binary, joint boolean").groupBy("line", "joint").agg(F.count(F.lit(1)).alias("n"))


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS, text_col: str = "text") -> np.ndarray:
    """Features of all texts by bucket.  One row per bucket reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for part in (p for batch in batches for p in slices(batch, 0)):
            joint, times = part.column(1).to_numpy(zero_copy_only=False), part.column(2).to_numpy()
            texts = np.array(part.column(0).to_pylist() + [None], object)[:-1]
            codes, sizes = line_features(texts[~joint].tolist(), buckets)
            np.add.at(total, codes, np.repeat(times[~joint], sizes))
            np.add.at(total, joint_features(texts[joint].tolist(), buckets), times[joint])
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in distinct_lines(docs, text_col).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much likelier the target has each bucket than the corpus: thousandths of the natural logarithm, rounded down."""
    size, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (all_corpus + size) / ((s + 1.0) * (all_target + size))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def chance(doc_id: object, seed: int = SEED) -> int:
    """Gumbel noise in thousandths, fixed by seed and id: adding it to log weights draws without replacement."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def document_weights(docs: DataFrame, gains: np.ndarray, seed: int = SEED, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_words, n_features, weight (mean gain of its features, rounded down) and score of every row."""
    rows, buckets = as_bytes(docs, id_col, text_col), len(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch)):
            texts = [lines_and_joints(text.as_py()) for text in part.column(1)]
            at = {line: k for k, line in enumerate(dict.fromkeys(line for lines, _, _ in texts for line in lines))}
            codes, sizes = line_features(list(at), buckets)
            sums = np.add.reduceat(gains[codes], np.cumsum(sizes) - sizes).tolist() if at else []
            ids, words, features, weights, scores = part.column(0).to_pylist(), [], [], [], []
            for doc, (lines, joints, n) in zip(ids, texts):
                total = sum(sums[at[line]] for line in lines) + int(gains[joint_features(joints, buckets)].sum())
                words.append(n)
                features.append(max(0, 2 * n - 1))
                weights.append(total // features[-1] if n else 0)
                scores.append(weights[-1] + chance(doc, seed))
            yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c, pa.int64()) for c in (words, features, weights, scores))],
                                             names=["doc_id", "n_words", "n_features", "weight", "score"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_words long, n_features long, weight long, score long")


def resample(docs: DataFrame, target: DataFrame, share: int = SHARE, least_words: int = LEAST_WORDS, buckets: int = BUCKETS, seed: int = SEED,
             id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text") -> DataFrame:
    """doc_id, n_words, n_features, weight, score and rank of every row; rank is null where it is not drawn.

    Of the rows with ``least_words`` words or more, ``share`` percent with the highest scores are
    drawn, ties to the smaller id.  Null and empty texts have no features, weight 0 and no rank.
    Rows that repeat an id are ranked each on its own, a null id comes before others in ties,
    extra columns are ignored, and an empty table gives an empty result.  An empty target makes
    rare features count for more.
    """
    space = Workspace(docs.sparkSession, "importance")
    gains = bucket_gains(bucket_counts(docs, buckets, text_col), bucket_counts(target, buckets, target_text_col))
    scored = space.save(document_weights(docs, gains, seed, id_col, text_col), "scored")
    # Sorted by ranges: a row's rank is its place in its range plus the rows of the ranges before.
    order = [F.col("score").desc(), F.col("doc_id").asc(), F.col("weight").asc(), F.col("n_words").asc()]
    able = scored.where(F.col("n_words") >= least_words)
    place = F.monotonically_increasing_id()
    ranges = space.save(able.repartitionByRange(*order).sortWithinPartitions(*order).select("*", place.alias("place")), "ranges")
    part = F.shiftright("place", 33)
    sizes = ranges.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    offsets = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy()).alias("all"))
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    ranked = ranges.withColumn("part", part).join(offsets, "part").select(
        *scored.columns, F.when(rank <= F.floor(F.col("all") * share / 100), rank).alias("rank"))
    return ranked.unionByName(scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long")))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and rank of every document in a draw that resembles the benchmark."""
    rows = resample(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return rows.select("doc_id", "n_features", "weight", "score", "rank")

"""Token-id files: texts become ids, ids become blocks of a range asymmetric numeral system.

All blocks share one static frequency table.  A block interleaves many lanes, each a coder of
its own, so numpy advances all lanes at once.  Blocks are independent, carry a checksum, and
hold checkpoints of the lanes from which decoding can start in the middle.  The container is
Parquet: one row per block, written through Spark's committer, so a lost executor leaves no
half file and any store that Spark reaches will do.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.workspace import Workspace, as_text, documents, slices

END_ID = 2
#: log2 of the frequency total; each id that occurs gets at least one part.
SCALE = 18
#: A block is closed once it holds so many ids; documents are never split.
BLOCK_IDS = 1 << 20
MAX_LANES = 2048
#: Steps between two checkpoints of a block.
STEPS = 256
#: Bytes of text whose different words are encoded together.
GROUP_BYTES = 8 << 20
_LOW = np.uint64(1 << 31)
_HALF = np.uint64(32)
_SCALE = np.uint64(SCALE)


def id_kind(vocabulary: int) -> str:
    """The narrowest unsigned integers that hold all ids; narrow ids halve what is written and shuffled."""
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


class WordEncoder:
    """Ids of whole texts from a tokenizer that treats white-space separated words one by one.

    The different words of a group of texts are encoded once, and numpy spells the texts out.
    Where the tokenizer marks word ends by a suffix and numbers its merges in order, a merge table
    by rank gives the same ids for words of Latin letters, digits and ASCII marks, all in one call:
    there the suffix is a byte of its own.  Other words go to the tokenizer.
    """

    _ready: dict[str, "WordEncoder"] = {}
    SUFFIX, END, BETWEEN = "</w>", "\x00", "\x01"
    #: Words that no normalization but lower case changes.
    PLAIN = "^[!-;=-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]+$"
    #: Plain words of one piece, or of two with a mark at the end.
    SIMPLE = "^[^!-`{-~]+[,.]?$"
    LONGEST = 200

    def __init__(self, path: str, end_id: int = END_ID):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.kind = id_kind(self.model.get_vocab_size())
        self.end = np.array([end_id], self.kind).tobytes()
        self.table, self.pieces = self._merge_table()

    @classmethod
    def of(cls, path: str, end_id: int = END_ID) -> "WordEncoder":
        """The encoder of this worker process."""
        key = f"{path}:{end_id}"
        if key not in cls._ready:
            cls._ready[key] = cls(path, end_id)
        return cls._ready[key]

    def _merge_table(self):
        """The merge table by rank and the pattern of pieces, or neither where this tokenizer works otherwise."""
        import tiktoken
        from tokenizers import pre_tokenizers

        made = json.loads(self.model.to_str())
        steps = [s.get("type") for s in (made.get("normalizer") or {}).get("normalizers", [])]
        split = [s["pattern"]["Regex"] for s in (made.get("pre_tokenizer") or {}).get("pretokenizers", []) if s["type"] == "Split" and s["invert"]]
        model = made["model"]
        vocabulary, merges = model.get("vocab"), ["".join(m if isinstance(m, list) else m.split(" ")) for m in model.get("merges", [])]
        first = len(vocabulary) - len(merges)
        if (steps != ["NFC", "Replace", "Lowercase"] or len(split) != 1 or model.get("end_of_word_suffix") != self.SUFFIX
                or any(vocabulary[m] != first + k for k, m in enumerate(merges))):
            return None, None
        # One character for each first byte that text can have, and with them all other bytes.
        letters = "".join(map(chr, [*range(0x800), *range(0x800, 0xD800, 0x800), *range(0xE000, 0x10000, 0x800), *range(0x10000, 0x110000, 0x10000)]))
        names = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(letters)[0][0]
        byte, ranks = dict(zip(names, letters.encode())), {}
        for token, rank in vocabulary.items():
            stem = token.removesuffix(self.SUFFIX) or token
            if all(c in byte for c in stem):
                ranks[bytes(byte[c] for c in stem) + (b"" if stem == token else self.END.encode())] = rank
        table = tiktoken.Encoding("words", pat_str="[^\\x00\\x01]+\\x00|\\x01", mergeable_ranks=ranks, special_tokens={})
        return table, f"({split[0]})"

    def _marked(self, words: pa.StringArray) -> str:
        """The words as one text, with a mark behind each piece and one between words."""
        simple = pc.match_substring_regex(words, self.SIMPLE)
        marked = words.filter(simple)
        for mark in ",.":
            marked = pc.replace_substring(marked, mark, self.END + mark)
        marked = pc.binary_join_element_wise(marked, "", self.END)
        other = pc.replace_substring_regex(words.filter(pc.invert(simple)), self.pieces, "\\1" + self.END)
        all_marked = pc.replace_with_mask(pc.replace_with_mask(words, simple, marked), pc.invert(simple), other)
        return self.BETWEEN.join(all_marked.to_numpy(zero_copy_only=False)) + self.BETWEEN

    def _words(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each word has."""
        short = np.zeros(len(words), bool)
        if self.table:
            short = pc.and_(pc.match_substring_regex(words, self.PLAIN), pc.less_equal(pc.binary_length(words), self.LONGEST)).to_numpy(zero_copy_only=False)
        plain, sizes = np.flatnonzero(short), np.zeros(len(words), np.int64)
        parts = [np.zeros(0, self.kind)] * 2
        if len(plain):
            ids = np.array(self.table.encode_ordinary(self._marked(pc.utf8_lower(words.take(pa.array(plain))))), self.kind)
            ends = np.flatnonzero(ids == self.table.encode_single_token(self.BETWEEN))
            sizes[plain] = np.diff(ends, prepend=-1) - 1
            parts[0] = np.delete(ids, ends)
        rest = np.flatnonzero(~short)
        if len(rest):
            found = [e.ids for e in self.model.encode_batch_fast(words.take(pa.array(rest)).to_pylist(), add_special_tokens=False)]
            sizes[rest] = [len(f) for f in found]
            parts[1] = np.array([i for f in found for i in f], self.kind)
        out = np.empty(sizes.sum(), self.kind)
        which = np.repeat(short, sizes)
        out[which], out[~which] = parts
        return out, sizes

    def encode(self, texts: pa.StringArray) -> list[bytes]:
        """Ids of each text with the end id, as little-endian unsigned integers of the encoder's kind."""
        parts = pc.ascii_split_whitespace(texts)
        words = parts.flatten().dictionary_encode()
        every, sizes = self._words(words.dictionary)
        at, width = words.indices.to_numpy(), every.dtype.itemsize
        lengths = sizes[at]
        ends = np.append(0, np.cumsum(lengths))
        spelled = every[np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[at] - ends[:-1], lengths)].tobytes()
        cuts = (ends[np.append(0, np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False)))] * width).tolist()
        return [spelled[a:b] + self.end for a, b in zip(cuts, cuts[1:])]


def frequency_table(ids: np.ndarray, counts: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """Whole parts out of ``2 ** scale`` for each id, near its share and at least 1 where it occurs."""
    table = np.zeros(int(ids.max()) + 1 if len(ids) else 1, np.int64)
    if not len(ids):
        table[0] = 1 << scale
        return table
    total = 1 << scale
    if len(ids) > total:
        raise ValueError(f"{len(ids)} different ids need a scale above {scale}")
    parts = np.maximum(1, np.floor(counts / counts.sum() * (total - len(ids)))).astype(np.int64)
    parts[np.argmax(parts)] += total - parts.sum()
    table[ids] = parts
    return table


class Coder:
    """Encodes and decodes id blocks with one shared frequency table."""

    def __init__(self, table: np.ndarray):
        self.freq = table.astype(np.uint64)
        self.start = np.concatenate(([0], np.cumsum(table)[:-1])).astype(np.uint64)
        self.width = np.repeat(self.freq, table)
        self.inside = np.arange(table.sum(), dtype=np.uint64) - np.repeat(self.start, table)
        self.owner = np.repeat(np.arange(len(table), dtype=np.uint16 if len(table) <= 1 << 16 else np.uint32), table)

    def encode(self, ids: np.ndarray) -> tuple[int, bytes, bytes]:
        """Lanes, payload and checkpoints of one block.

        Lane k holds every ids[k::lanes].  The payload is the stream of 32-bit words.  Each
        checkpoint is the place in that stream and the state of every lane.
        """
        lanes = int(min(MAX_LANES, max(1, 2 ** (len(ids) // 64).bit_length() // 2)))
        steps = -(-len(ids) // lanes)
        ids, state = ids.astype(np.int64), np.full(lanes, _LOW)
        words, marks, written = [], [], 0
        for step in range(steps - 1, -1, -1):
            own = ids[step * lanes:(step + 1) * lanes]
            x, f = state[:len(own)], self.freq[own]
            over = np.flatnonzero(x >= f << np.uint64(63 - SCALE))
            if len(over):
                full = x[over]
                words.append(full.astype("<u4"))
                written += len(over)
                x[over] = full >> _HALF
            turn = x // f
            state[:len(own)] = (turn << _SCALE) + (x - turn * f) + self.start[own]
            if step % STEPS == 0:
                marks.append((written, state.copy()))
        payload = b"".join(w.tobytes() for w in reversed(words))
        places = b"".join(np.array([written - at], "<u8").tobytes() + s.astype("<u8").tobytes() for at, s in reversed(marks))
        return lanes, payload, places

    def decode(self, n: int, lanes: int, payload: bytes, places: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
        """Ids ``first`` to ``last`` of a block of ``n``, starting from the nearest checkpoint."""
        last = n if last is None else last
        if first >= last:
            return np.zeros(0, np.uint32)
        words = np.frombuffer(payload, "<u4")
        mark = first // lanes // STEPS
        saved = np.frombuffer(places, "<u8").reshape(-1, lanes + 1)[mark]
        at, state = int(saved[0]), saved[1:].astype(np.uint64)
        begin, low = mark * STEPS, np.uint64((1 << SCALE) - 1)
        out = np.empty(min(n, -(-last // lanes) * lanes) - begin * lanes, np.uint32)
        for step in range(begin, -(-last // lanes)):
            size = min(lanes, n - step * lanes)
            x = state[:size]
            slot = (x & low).view(np.int64)
            ids = self.owner[slot]
            out[(step - begin) * lanes:(step - begin) * lanes + size] = ids
            x = self.width[slot] * (x >> _SCALE) + self.inside[slot]
            under = np.flatnonzero(x < _LOW)
            if len(under):
                x[under] = (x[under] << _HALF) | words[at:at + len(under)]
                at += len(under)
            state[:size] = x
        return out[first - begin * lanes:last - begin * lanes]


BLOCK_SCHEMA = ("part long, block long, doc_ids array<{id}>, lengths array<long>, n_ids long, lanes long, payload binary, "
                "checkpoints binary, crc long")


def encode_texts(docs: DataFrame, tokenizer: str, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and its ids as little-endian unsigned integers (see ``id_kind``), the end id last."""
    rows = as_text(docs, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.of(tokenizer, end_id)
        for batch in batches:
            for part in slices(batch, size=GROUP_BYTES):
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(encoder.encode(part.column(1)), pa.binary())], names=["doc_id", "ids"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary")


def count_ids(encoded: DataFrame, kind: str) -> np.ndarray:
    """The shared frequency table from all ids.  One row per id of the vocabulary reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                own = np.bincount(np.frombuffer(ids.as_buffer(), kind), minlength=len(total))
                own[:len(total)] += total
                total = own
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["id", "n"])

    found = encoded.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).orderBy("id").toPandas()
    return frequency_table(found["id"].to_numpy(np.int64), found["n"].to_numpy(np.float64))


def write_blocks(encoded: DataFrame, table: np.ndarray, kind: str, partitions: int | None = None) -> DataFrame:
    """Blocks of ids in ascending order of doc_id: by ``part``, then ``block``."""
    id_name, width = encoded.schema["doc_id"].dataType.simpleString(), np.dtype(kind).itemsize
    names = [f.split()[0] for f in BLOCK_SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part = Coder(table), TaskContext.get().partitionId()
        docs, held, size, block, id_type = [], [], 0, 0, None

        def flush() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), kind).astype("<u4")
            lanes, payload, places = coder.encode(ids)
            row = [part, block, docs, [len(h) // width for h in held], len(ids), lanes, payload, places, zlib.crc32(ids.tobytes())]
            kinds = [pa.int64(), pa.int64(), pa.list_(id_type), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names=names)

        for batch in batches:
            id_type = batch.column(0).type
            for doc, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                docs.append(doc)
                held.append(ids.as_py())
                size += len(held[-1]) // width
                if size >= BLOCK_IDS:
                    yield flush()
                    docs, held, size, block = [], [], 0, block + 1
        if held:
            yield flush()

    ordered = encoded.repartitionByRange(*([partitions] if partitions else []), "doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(run, BLOCK_SCHEMA.format(id=id_name))


def read_blocks(blocks: DataFrame, table: np.ndarray) -> DataFrame:
    """part, block, doc_id, at (ids before it in its block), n_tokens and ids_crc32 of each document, decoded and checked."""
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(table)
        for batch in batches:
            for row in batch.to_pylist():
                ids = coder.decode(row["n_ids"], row["lanes"], row["payload"], row["checkpoints"]).astype("<u4")
                if zlib.crc32(ids.tobytes()) != row["crc"]:
                    raise ValueError(f"block {row['block']} of part {row['part']} is damaged")
                ends = np.cumsum(row["lengths"])
                crcs = [zlib.crc32(ids[b - n:b].tobytes()) for b, n in zip(ends.tolist(), row["lengths"])]
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * n), pa.array([row["block"]] * n), pa.array(row["doc_ids"], batch.column(2).type.value_type),
                     pa.array(ends - row["lengths"]), pa.array(row["lengths"], pa.int64()), pa.array(crcs, pa.int64())],
                    names=["part", "block", "doc_id", "at", "n_tokens", "ids_crc32"])

    return blocks.mapInArrow(run, f"part long, block long, doc_id {kind}, at long, n_tokens long, ids_crc32 long")


def token_index(docs: DataFrame, tokenizer: str | None = None, end_id: int = END_ID, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Write all documents as token blocks, read them back, and return where each document lies.

    Columns: doc_id, start (ids of all documents before it), n_tokens (with the end id) and
    ids_crc32.  ``tokenizer`` defaults to word_bpe_49k.json in TOKENIZER_DIR.  A null or empty
    text is its end id alone; repeated rows each have a place of their own; an empty table
    gives an empty result; extra columns are ignored.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    space = Workspace(docs.sparkSession, "tokens")
    encoded = space.save(encode_texts(docs, tokenizer, end_id, id_col, text_col), "ids", compression="zstd")
    kind = WordEncoder.of(tokenizer, end_id).kind
    table = count_ids(encoded, kind)
    blocks = space.save(write_blocks(encoded, table, kind), "blocks", compression="uncompressed")
    space.drop("ids")
    sizes = blocks.groupBy("part", "block").agg(F.sum("n_ids").alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    inside = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    base = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    offsets = sizes.select("part", "block", F.coalesce(F.sum("n").over(inside), F.lit(0)).alias("skip")).join(base, "part")
    return read_blocks(blocks, table).join(F.broadcast(offsets), ["part", "block"]).select(
        "doc_id", (F.col("base") + F.col("skip") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the token files."""
    return token_index(documents(spark, data_dir))

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tessera.llm.token_files import Coder, WordEncoder, frequency_table, token_index
from tests.llm.rows import odd_texts, table


@pytest.mark.parametrize("n", [1, 2, 63, 64, 5000, 700_001])
def test_blocks_round_trip_and_decode_from_the_middle(n):
    ids = (np.random.default_rng(n).zipf(1.4, n) % 40_000).astype(np.uint32)
    values, counts = np.unique(ids, return_counts=True)
    coder = Coder(frequency_table(values, counts.astype(float)))
    lanes, payload, places = coder.encode(ids)
    assert (coder.decode(n, lanes, payload, places) == ids).all()
    for first in {0, n // 3, n - 1}:
        assert (coder.decode(n, lanes, payload, places, first, min(n, first + 500)) == ids[first:first + 500]).all()


def test_index_equals_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = odd_texts() + ["It's <|endoftext|> été, ΑΣ. İx STOP.", "3.14,15 a,b. .,"]
    got = {r.doc_id: r for r in token_index(table(spark, texts), path).collect()}
    model, start = Tokenizer.from_file(path), 0
    for k, text in enumerate(texts):
        ids = np.array(model.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert (got[k].start, got[k].n_tokens, got[k].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes())), k
        start += len(ids)


def test_empty_table(spark):
    assert token_index(table(spark, ["a"]).limit(0)).count() == 0


def test_merge_table_spells_words_like_the_tokenizer():
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert encoder.table
    pick = random.Random(1)
    made = ["".join(pick.choices("aaeeiinnrstlouhdc'.,-1é\u00fc\u0153ßXY", k=pick.randint(1, 14))) for _ in range(30_000)]
    stems = [t.removesuffix("</w>") for t in encoder.model.get_vocab() if t.isascii() and "<|" not in t]
    for words in (made, stems):
        want = [e.ids for e in encoder.model.encode_batch_fast(words, add_special_tokens=False)]
        assert [np.frombuffer(ids, encoder.kind)[:-1].tolist() for ids in encoder.encode(pa.array(words))] == want

import os

import pytest
from tokenizers import Tokenizer

from tessera.llm.token_ledger import TOKENIZERS, TokenLedger, text_counts
from tests.llm.rows import odd_texts, table

SCHEMA = "source string, lang string, tokenizer string, change string, n_tokens long, old_n_tokens long"


def test_batches_count_once_and_changes_add_up(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path / "ledger"))
    load = spark.createDataFrame([("a", "en", "v1", "insert", 10, None), ("a", "en", "v1", "insert", 5, None), (None, None, "v1", "insert", None, None),
                                  ("b", "de", "v1", "insert", 7, None)], SCHEMA)
    ledger.commit("1", load)
    ledger.commit("1", load)
    ledger.commit("2", spark.createDataFrame([("a", "en", "v1", "delete", 5, None), ("a", "en", "v1", "revise", 12, 10), ("b", "de", "v1", "delete", 7, None)], SCHEMA))
    ledger.commit("3", load.limit(0))
    assert {(r.source, r.lang, r.tokenizer, r.documents, r.tokens) for r in ledger.totals().collect()} == {("a", "en", "v1", 1, 12), (None, None, "v1", 1, 0)}
    with pytest.raises(Exception, match="unknown change"):
        ledger.commit("4", spark.createDataFrame([("a", "en", "v1", "moved", 5, None)], SCHEMA))


def test_counts_equal_the_tokenizers(spark):
    texts = odd_texts() + ["a b.\na b.\nc", "--", "It's  <|endoftext|> \n\n été,\tΑΣ. İx\xa0\xa0  STOP. \x1c x \n", " 3.14,15 a,b. ., Word, word.  "]
    rows = {r.doc_id: r for r in text_counts(table(spark, texts)).collect()}
    for name in TOKENIZERS:
        model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json"))
        for k, text in enumerate(texts):
            fresh = "\n".join(dict.fromkeys((text or "").split("\n")))
            want = [len(model.encode(t, add_special_tokens=False).ids) for t in (text or "", fresh)]
            assert [rows[k][name], rows[k][f"fresh_{name}"]] == want, (name, k)

import pytest

from tessera.llm.benchmark_windows import drop_contaminated
from tessera.llm.fingerprint_links import keep_first
from tessera.llm.line_quality import keep_clean
from tessera.llm.mixing import repeat_documents
from tests.llm.rows import SCHEMA, prose


@pytest.fixture
def rows(spark):
    """Made-up documents: rows repeated with their id, ids that are null, and an id that two texts share."""
    own = [(1, prose(1, 300)), (1, prose(1, 300)), (None, prose(2, 300)), (None, prose(3, 300)), (4, prose(4, 300)), (4, prose(5, 300)),
           (6, None), (None, "")]
    return spark.createDataFrame([(k, t, "en", "a", len(t or ""), "w", "f", "r", "c") for k, t in own], SCHEMA)


def test_null_and_repeated_ids_pass_through_all_stages(spark, rows):
    item = " ".join(prose(3, 300, marks=True).split()[50:90])
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    first = keep_first(rows)
    assert first.schema == rows.schema
    texts = [prose(k, 300) for k in range(1, 6)]
    assert sorted(r.text or "" for r in first.collect()) == sorted([*texts, ""])
    left = drop_contaminated(rows, benchmark)
    assert left.count() == 7 and prose(3, 300) not in {r.text for r in left.collect()}
    mixed = [r.text or "" for r in repeat_documents(rows).collect()]  # one source, so it keeps exactly its own rows
    assert sorted(mixed) == sorted([*texts, texts[0], "", ""])


def test_stages_keep_empty_tables(spark, rows):
    none, benchmark = rows.limit(0), spark.createDataFrame([], "item_id long, text string")
    for stage in (keep_clean, keep_first, lambda d: drop_contaminated(d, benchmark), repeat_documents):
        assert stage(none).count() == 0 and stage(none).columns == none.columns
    assert drop_contaminated(rows, benchmark).count() == rows.count()

from tessera.llm.benchmark_windows import drop_contaminated, find_items
from tests.llm.rows import odd_texts, prose, table


def test_passages_are_found_and_clean_documents_left(spark):
    items = [(k, prose(100 + k, 30 + k, marks=False)) for k in range(12)] + [(50, None), (51, ""), (52, items_copy := prose(100, 30, marks=False))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = items[3][1].split()
    edited = " ".join(words[:2] + ["other"] + words[3:])  # one word near the start: similarity stays above 0.8
    broken = " ".join(w if k % 4 else "other" for k, w in enumerate(words))
    texts = odd_texts() + [f"{prose(200, 90)} {items[5][1].upper()}, {prose(201, 70)}", edited, f"{prose(202, 40)} {broken}", items_copy]
    got = {(r.doc_id, r.item_id): r for r in find_items(table(spark, texts), benchmark).collect()}
    n = len(odd_texts())
    assert set(got) == {(n, 5), (n + 1, 3), (n + 3, 0), (n + 3, 52)}
    assert got[n, 5].similarity == 1.0 and got[n, 5].first_word == 90 and got[n, 5].n_words == 35
    assert 0.8 <= got[n + 1, 3].similarity < 1
    left = drop_contaminated(table(spark, texts), benchmark)
    assert left.count() == len(texts) - 3
    assert find_items(table(spark, texts), benchmark.limit(0)).count() == find_items(table(spark, texts).limit(0), benchmark).count() == 0


def test_a_text_shorter_than_the_item_is_compared_whole(spark):
    items = [(k, prose(300 + k, 50, marks=False)) for k in range(8)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = table(spark, [" ".join(text.split()[:45]) for _, text in items] + [" ".join(items[0][1].split()[:25])])
    got = find_items(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word, r.n_words) for r in got) == [(k, k, 0, 45) for k in range(8)]
    assert all(0.8 <= r.similarity < 1 for r in got)
    assert [r.doc_id for r in drop_contaminated(docs, benchmark).collect()] == [8]

import numpy as np
import xxhash

from tessera.llm.fingerprint_links import bucket_masks, fingerprint, fingerprint_links, keep_first, link_documents
from tests.llm.rows import odd_texts, prose, table


def brute_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text).replace("\n", " ").replace("\t", " ").split(" ") if w]
    if not words:
        return 0
    values = [xxhash.xxh64(" ".join(words[k:k + 4]).encode(), 42).intdigest() for k in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))


def components(fps, bits):
    label = list(range(len(fps)))
    for _ in fps:
        for a in range(len(fps)):
            for b in range(a):
                if bin(fps[a] ^ fps[b]).count("1") <= bits:
                    label[a] = label[b] = min(label[a], label[b])
    return label


def test_groups_equal_brute_force(spark):
    base = prose(7, 300).split()
    texts = odd_texts() + [" ".join(base)] + [" ".join(base[:k * 40] + ["changed"] + base[k * 40 + 1:]) for k in range(7)]
    got = {r.doc_id: r for r in link_documents(table(spark, texts)).collect()}
    fps = [brute_fingerprint(t or "") for t in texts]
    assert [fingerprint((t or "").encode()) for t in texts] == fps
    assert [got[k].fingerprint for k in range(len(texts))] == [f"{f:016x}" for f in fps]
    assert [got[k].component_id for k in range(len(texts))] == components(fps, 4)


def test_links_join_every_near_pair_of_a_dense_bucket(spark):
    pick = np.random.default_rng(3)
    centre = int(pick.integers(0, 2**63))
    near = {centre ^ sum(1 << int(b) for b in pick.choice(64, pick.integers(0, 7), replace=False)) for _ in range(150)}
    far = {int(x) for x in pick.integers(0, 2**63, 50)}
    fps = sorted(near | far)
    rows = spark.createDataFrame([(f - 2**64 if f >= 2**63 else f, k) for k, f in enumerate(fps)], "fp long, id long")
    label = list(range(len(fps)))
    links = [(r.src, r.dst) for r in fingerprint_links(rows).collect()]
    assert all(bin(fps[a] ^ fps[b]).count("1") <= 4 for a, b in links)
    for _ in fps:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert label == components(fps, 4)
    assert len(bucket_masks(6, 2)) == 15


def test_one_of_each_group_stays(spark):
    docs = table(spark, [prose(1, 50), prose(1, 50), prose(2, 50)])
    assert sorted(r.doc_id for r in keep_first(docs).collect()) == [0, 2]
    assert keep_first(docs).schema == docs.schema
    assert link_documents(docs.limit(0)).count() == 0

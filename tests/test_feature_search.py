"""Image search by descriptors and the comparison of text features, against SQL and brute force."""

import hashlib
import math
from collections import Counter, defaultdict
from statistics import mean, pstdev

import pytest
from tessera.plans import messages


def accuracy(features, gold):
    """Accuracy in each fold, every model counted from scratch."""
    out = []
    for fold in sorted({m % 10 for m in gold}):
        rest = [m for m in gold if m % 10 != fold]
        count, share = defaultdict(Counter), Counter(gold[m] for m in rest)
        for m in rest:
            count[gold[m]].update(features[m])
        known = set(count["spam"]) | set(count["ham"])
        right = []
        for m in (m for m in gold if m % 10 == fold):
            score = {c: math.log(share[c]) + sum(n * math.log((count[c][t] + 1) / (count[c].total() + len(known)))
                                                 for t, n in features[m].items() if t in known) for c in ("spam", "ham")}
            right.append(gold[m] == ("spam" if score["spam"] > score["ham"] + 1e-9 else "ham"))
        out.append(mean(right))
    return mean(out), pstdev(out)


def test_text_features_equal_brute_force(spark, sf0001):
    gold = {r.msg_id: r.label for r in spark.read.parquet(f"{sf0001}/messages.parquet").collect() if r.label}
    cluster = {r.word: r.cluster for r in spark.read.parquet(f"{sf0001}/word_clusters.parquet").collect()}
    tokens = defaultdict(Counter)
    for r in messages.tokenize_messages(spark, sf0001).collect():
        tokens[r.msg_id][r.token] += 1
    sets = {"tokens": tokens, "clusters": defaultdict(Counter)} | {f"hash_{b}": defaultdict(Counter) for b in messages.BUCKETS}
    for m, own in tokens.items():
        for token, n in own.items():
            sets["clusters"][m][cluster.get(token, "UNK")] += n
            h = int(hashlib.md5(token.encode()).hexdigest()[:8], 16)
            for b in messages.BUCKETS:
                sets[f"hash_{b}"][m][h % b] += -n if h % 2 else n
        for b in messages.BUCKETS:
            sets[f"hash_{b}"][m] = Counter({k: abs(v) for k, v in sets[f"hash_{b}"][m].items() if v})
    got = {r.features: r for r in messages.text_feature_comparison(spark, sf0001).collect()}
    assert set(got) == set(sets)
    for name, features in sets.items():
        assert got[name]["size"] == len({t for m in gold for t in features[m]}), name
        assert (got[name].mean_accuracy, got[name].std_accuracy) == pytest.approx(accuracy(features, gold)), name

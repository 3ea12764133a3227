import pytest

from tessera.plans import messages as plans
from tests.oracle import assert_same

NAMES = ["apply_rules", "label_buckets", "majority_vote", "weak_label_report", "slice_metrics", "vote_score_curves",
         "rule_summary", "top_words", "message_search", "ngram_features", "hash_features", "count_bayes_spam"]


@pytest.mark.parametrize("name", NAMES)
def test_message_jobs_match_sql(spark, sf001, duck, name):
    assert_same(getattr(plans, name)(spark, sf001), duck, getattr(plans, name.upper() + "_SQL"))


def test_tag_terms_whole_words_and_offsets(spark):
    from pyspark.sql import functions as F
    from tessera.functions.text import with_match_spans
    # made-up comments for the test, one with an emoji before the match
    rows = [(1, "Check Out my channel! subscribed? SUBSCRIBE"), (2, "😀 subscribe now"), (3, "mychannel checkout")]
    df = spark.createDataFrame(rows, "msg_id long, text string")
    pattern = "(?iu)(?<![\\p{L}\\p{Nd}])(?:check\\ out|subscribe|free\\ gift\\ card|my\\ channel)(?![\\p{L}\\p{Nd}])"
    got = sorted((r.msg_id, r.s.start, r.s.end, r.s.text.lower()) for r in
                 with_match_spans(df, "text", pattern).select("msg_id", F.explode("spans").alias("s")).collect())
    want = []
    for i, t in rows:
        import re
        for m in re.finditer(r"(?<![^\W_])(check out|subscribe|free gift card|my channel)(?![^\W_])", t, re.I):
            want.append((i, m.start(), m.end(), m.group(0).lower()))
    assert got == sorted(want)

"""Jobs over short messages: rule votes, weak labels, text search, tokens and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import contains_ci, starts_with_ci, strip_ws, with_match_spans, ws_tokens
from tessera.operators import labelling, text
from tessera.session import cut_lineage
from tessera.sources.tables import read_table

#: Numbers of buckets for which hashed features are compared with words.
BUCKETS = [3, 10, 20, 40, 60, 100, 300, 500, 1000, 3000, 10000, 30000, 100000]
TERMS = ["check out", "subscribe", "free gift card", "my channel"]


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "messages")


def voted(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _messages(spark, data_dir)
    return m.select("msg_id", "text", "label", labelling.rule_votes(F.col("text")).alias("votes"),
                    labelling.gold_label(F.col("label")).alias("gold"))


def apply_rules(spark, data_dir):
    return voted(spark, data_dir).select("msg_id", "votes")


def rule_summary(spark, data_dir):
    return labelling.rule_summary(voted(spark, data_dir)).select(
        "rule", "polarity", "coverage", "overlaps", "conflicts", "correct", "incorrect", "accuracy")


def label_buckets(spark, data_dir):
    v = voted(spark, data_dir)
    return v.groupBy(F.col("votes")[0].alias("vote_keyword"), F.col("votes")[4].alias("vote_short")).agg(
        F.count(F.lit(1)).alias("messages"))


def majority_vote(spark, data_dir):
    return labelling.majority_vote(voted(spark, data_dir)).select("msg_id", "label", "spam_votes", "ham_votes")


def _weak_vs_gold(spark, data_dir):
    mv = labelling.majority_vote(voted(spark, data_dir))
    return mv.where(F.col("label").isin(0, 1) & F.col("gold").isNotNull())


def weak_label_report(spark, data_dir):
    return labelling.binary_report(_weak_vs_gold(spark, data_dir), "label", "gold")


def vote_score_curves(spark, data_dir):
    allv = voted(spark, data_dir).where(F.col("gold").isNotNull())
    spam = F.size(F.filter("votes", lambda x: x == 1))
    ham = F.size(F.filter("votes", lambda x: x == 0))
    return labelling.score_curves(allv.withColumn("score", spam - ham), "score", "gold")


def slice_metrics(spark, data_dir):
    d = _weak_vs_gold(spark, data_dir)
    slices = F.array(
        F.lit("all"), F.when(F.size(ws_tokens(F.col("text"))) < 5, F.lit("short")),
        F.when(contains_ci(F.col("text"), "http"), F.lit("has_link")),
        F.when(F.col("text").rlike(r"\$[0-9]"), F.lit("has_money")))
    ex = d.select("label", "gold", F.explode(F.filter(slices, lambda s: s.isNotNull())).alias("slice"))
    tp = F.count_if((F.col("label") == 1) & (F.col("gold") == 1))
    fp = F.count_if((F.col("label") == 1) & (F.col("gold") == 0))
    fn = F.count_if((F.col("label") == 0) & (F.col("gold") == 1))
    return ex.groupBy("slice").agg(F.count(F.lit(1)).alias("n"),
                                   F.when(2 * tp + fp + fn > 0, 2 * tp / (2 * tp + fp + fn)).alias("f1"))


def tag_terms(spark, data_dir):
    pattern = "(?iu)(?<![\\p{L}\\p{Nd}])(?:" + "|".join(t.replace(" ", "\\ ") for t in TERMS) + ")(?![\\p{L}\\p{Nd}])"
    m = _messages(spark, data_dir)
    spans = with_match_spans(m.select("msg_id", "text"), "text", pattern).select("msg_id", F.explode("spans").alias("s"))
    return spans.select("msg_id", F.col("s.start").cast("int").alias("start"), F.col("s.end").cast("int").alias("end"),
                        F.lower(F.col("s.text")).alias("term"))


def tokenize_messages(spark, data_dir):
    return text.token_table(_messages(spark, data_dir), "msg_id", "text")


def top_words(spark, data_dir):
    return text.top_tokens(_messages(spark, data_dir), "text", 20)


def message_search(spark, data_dir, term: str = "channel"):
    m = _messages(spark, data_dir)
    return m.where(contains_ci(F.col("text"), term)).select(
        "msg_id", starts_with_ci(strip_ws(F.col("text")), term).alias("starts_with"))


def ngram_features(spark, data_dir):
    return text.frequent_bigrams(_messages(spark, data_dir), "msg_id", "text", 5)


def hash_features(spark, data_dir):
    return text.hashed_counts(_messages(spark, data_dir), "msg_id", "text", 1024)


def count_bayes_spam(spark, data_dir):
    """Multinomial naive Bayes with add-one smoothing, trained on all labelled messages.

    The per-token log-likelihood table is vocabulary-sized; messages join it by
    token and sum, with class priors from a one-row aggregate.
    """
    m = _messages(spark, data_dir).withColumn("gold", labelling.gold_label(F.col("label")))
    toks = m.select("msg_id", "gold", F.explode(ws_tokens(F.lower(F.col("text")))).alias("t"))
    train = toks.where(F.col("gold").isNotNull())
    per = train.groupBy("t").agg(F.count_if(F.col("gold") == 1).alias("cs"), F.count_if(F.col("gold") == 0).alias("ch"))
    totals = per.agg(F.sum("cs").alias("ts"), F.sum("ch").alias("th"), F.count(F.lit(1)).alias("v"))
    priors = m.where(F.col("gold").isNotNull()).agg(F.avg(F.col("gold").cast("double")).alias("ps"))
    like = per.crossJoin(F.broadcast(totals)).select(
        "t", (F.log(F.col("cs") + 1) - F.log(F.col("ts") + F.col("v"))).alias("ls"),
        (F.log(F.col("ch") + 1) - F.log(F.col("th") + F.col("v"))).alias("lh"))
    sums = toks.join(like, "t").groupBy("msg_id").agg(F.sum("ls").alias("ls"), F.sum("lh").alias("lh"))
    d = m.select("msg_id").join(sums, "msg_id", "left").crossJoin(F.broadcast(priors))
    ls = F.log("ps") + F.coalesce(F.col("ls"), F.lit(0.0))
    lh = F.log(1 - F.col("ps")) + F.coalesce(F.col("lh"), F.lit(0.0))
    return d.select("msg_id", (1 / (1 + F.exp(lh - ls))).alias("p_spam"))


def label_model(spark, data_dir):
    return labelling.dawid_skene(voted(spark, data_dir)).select("msg_id", "votes", "p_spam")


_VOTES_SQL = r"""
WITH t AS (
  SELECT msg_id, text, label, CASE label WHEN 'spam' THEN 1 WHEN 'ham' THEN 0 END AS gold,
         list_filter(regexp_split_to_array(text, '\s+'), lambda x: x <> '') AS toks FROM messages
), u AS (
  SELECT *, len(toks) AS n,
         len(list_filter(toks, lambda x: regexp_matches(x, '[[:alpha:]]') AND NOT regexp_matches(x, '[[:lower:]]'))) AS up FROM t
), v AS (
  SELECT msg_id, text, label, gold, [
    CASE WHEN contains(lower(text), 'subscribe') OR contains(lower(text), 'check out') THEN 1 ELSE -1 END,
    CASE WHEN contains(lower(text), 'http://') OR contains(lower(text), 'https://') THEN 1 ELSE -1 END,
    CASE WHEN regexp_matches(text, '\$[0-9]') THEN 1 ELSE -1 END,
    CASE WHEN n > 0 AND up > 0.1 * n THEN 1 ELSE -1 END,
    CASE WHEN n < 10 AND up = 0 THEN 0 ELSE -1 END,
    CASE WHEN contains(text, ':)') OR contains(text, ':D') OR contains(text, ';)') OR contains(text, '<3') THEN 0 ELSE -1 END
  ]::INTEGER[] AS votes FROM u
), mv AS (
  SELECT *, len(list_filter(votes, lambda x: x = 1)) AS spam_votes, len(list_filter(votes, lambda x: x = 0)) AS ham_votes FROM v
)"""

APPLY_RULES_SQL = _VOTES_SQL + "\nSELECT msg_id, votes FROM v\n"

LABEL_BUCKETS_SQL = _VOTES_SQL + "\nSELECT votes[1] AS vote_keyword, votes[5] AS vote_short, count(*) AS messages FROM v GROUP BY ALL\n"

MAJORITY_VOTE_SQL = _VOTES_SQL + """
SELECT msg_id, CASE WHEN spam_votes > ham_votes THEN 1 WHEN ham_votes > spam_votes THEN 0 ELSE -1 END AS label,
       spam_votes, ham_votes FROM mv WHERE spam_votes + ham_votes > 0
"""

WEAK_LABEL_REPORT_SQL = _VOTES_SQL + """
, p AS (SELECT CASE WHEN spam_votes > ham_votes THEN 1 ELSE 0 END AS pred, gold FROM mv
        WHERE spam_votes <> ham_votes AND gold IS NOT NULL),
c AS (SELECT count(*) FILTER (WHERE pred = 1 AND gold = 1) AS tp, count(*) FILTER (WHERE pred = 1 AND gold = 0) AS fp,
             count(*) FILTER (WHERE pred = 0 AND gold = 0) AS tn, count(*) FILTER (WHERE pred = 0 AND gold = 1) AS fn FROM p)
SELECT tp, fp, tn, fn, (tp + tn) / (tp + fp + tn + fn) AS accuracy, 2 * tp / (2 * tp + fp + fn) AS f1,
       sqrt(tp / (tp + fn) * tn / (tn + fp)) AS gmean, greatest(tp + fn, tn + fp) / (tp + fp + tn + fn) AS baseline FROM c
"""

SLICE_METRICS_SQL = _VOTES_SQL + r"""
, p AS (SELECT CASE WHEN spam_votes > ham_votes THEN 1 ELSE 0 END AS pred, gold, text FROM mv
        WHERE spam_votes <> ham_votes AND gold IS NOT NULL),
s AS (
  SELECT 'all' AS slice, pred, gold FROM p
  UNION ALL SELECT 'short', pred, gold FROM p WHERE len(list_filter(regexp_split_to_array(text, '\s+'), lambda x: x <> '')) < 5
  UNION ALL SELECT 'has_link', pred, gold FROM p WHERE contains(lower(text), 'http')
  UNION ALL SELECT 'has_money', pred, gold FROM p WHERE regexp_matches(text, '\$[0-9]')
)
SELECT slice, count(*) AS n,
  CASE WHEN 2 * count(*) FILTER (WHERE pred = 1 AND gold = 1) + count(*) FILTER (WHERE pred <> gold) > 0
       THEN 2 * count(*) FILTER (WHERE pred = 1 AND gold = 1)
            / (2 * count(*) FILTER (WHERE pred = 1 AND gold = 1) + count(*) FILTER (WHERE pred <> gold)) END AS f1
FROM s GROUP BY slice
"""

VOTE_SCORE_CURVES_SQL = _VOTES_SQL + """
, s AS (SELECT spam_votes - ham_votes AS score, gold FROM mv WHERE gold IS NOT NULL),
pairs AS (SELECT avg(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS auc
          FROM s a JOIN s b ON a.gold = 1 AND b.gold = 0),
th AS (SELECT DISTINCT score AS t FROM s),
pts AS (SELECT t, count(*) FILTER (WHERE gold = 1 AND score >= t) / (SELECT count(*) FROM s WHERE gold = 1) AS recall,
               count(*) FILTER (WHERE gold = 1 AND score >= t) / count(*) FILTER (WHERE score >= t) AS precision
        FROM th, s GROUP BY t),
o AS (SELECT *, coalesce(lag(recall) OVER (ORDER BY t DESC), 0) AS pr,
             coalesce(lag(precision) OVER (ORDER BY t DESC), first(precision) OVER (ORDER BY t DESC)) AS pp FROM pts)
SELECT (SELECT count(*) FROM s) AS n, (SELECT auc FROM pairs) AS auc, sum((recall - pr) * (precision + pp) / 2) AS pr_auc FROM o
"""

RULE_SUMMARY_SQL = _VOTES_SQL + """
, r AS (SELECT msg_id, gold, votes, unnest(range(1, 7)) AS i FROM v),
x AS (
  SELECT i, gold, votes[i] AS vv,
         len(list_filter(range(1, 7), lambda j: j <> i AND votes[j] <> -1)) > 0 AS other,
         len(list_filter(range(1, 7), lambda j: j <> i AND votes[j] <> -1 AND votes[j] <> votes[i])) > 0 AS clash FROM r
)
SELECT (['keyword', 'link', 'money', 'caps', 'short', 'emoticon'])[i] AS rule,
       list_sort(list_distinct(list(vv) FILTER (WHERE vv <> -1)))::INTEGER[] AS polarity,
       avg(CASE WHEN vv <> -1 THEN 1.0 ELSE 0.0 END) AS coverage,
       avg(CASE WHEN vv <> -1 AND other THEN 1.0 ELSE 0.0 END) AS overlaps,
       avg(CASE WHEN vv <> -1 AND clash THEN 1.0 ELSE 0.0 END) AS conflicts,
       count(*) FILTER (WHERE vv <> -1 AND gold IS NOT NULL AND vv = gold) AS correct,
       count(*) FILTER (WHERE vv <> -1 AND gold IS NOT NULL AND vv <> gold) AS incorrect,
       CASE WHEN count(*) FILTER (WHERE vv <> -1 AND gold IS NOT NULL) > 0 THEN
         count(*) FILTER (WHERE vv <> -1 AND gold IS NOT NULL AND vv = gold) / count(*) FILTER (WHERE vv <> -1 AND gold IS NOT NULL) END AS accuracy
FROM x GROUP BY i
"""

TOP_WORDS_SQL = r"""
WITH t AS (SELECT unnest(regexp_split_to_array(text, '\s+')) AS token FROM messages),
c AS (SELECT token, count(*) AS n FROM t WHERE token <> '' GROUP BY token)
SELECT token, n, CAST(row_number() OVER (ORDER BY n DESC, token) AS INTEGER) AS rank FROM c ORDER BY n DESC, token LIMIT 20
"""

MESSAGE_SEARCH_SQL = """
SELECT msg_id, starts_with(lower(trim(text)), 'channel') AS starts_with FROM messages WHERE contains(lower(text), 'channel')
"""

NGRAM_FEATURES_SQL = r"""
WITH t AS (SELECT msg_id, list_filter(regexp_split_to_array(lower(text), '\s+'), lambda x: x <> '') AS toks FROM messages),
b AS (SELECT DISTINCT msg_id, toks[i] || ' ' || toks[i + 1] AS ngram FROM (SELECT msg_id, toks, unnest(range(1, len(toks))) AS i FROM t)),
k AS (SELECT ngram FROM b GROUP BY ngram HAVING count(*) >= 5)
SELECT msg_id, ngram FROM b WHERE ngram IN (SELECT ngram FROM k)
"""

HASH_FEATURES_SQL = r"""
WITH t AS (SELECT msg_id, unnest(list_filter(regexp_split_to_array(lower(text), '\s+'), lambda x: x <> '')) AS tok FROM messages),
h AS (SELECT msg_id, ('0x' || substr(md5(tok), 1, 8))::UBIGINT AS h FROM t)
SELECT msg_id, CAST(h % 1024 AS INTEGER) AS bucket, abs(sum(CASE WHEN h % 2 = 0 THEN 1 ELSE -1 END))::DOUBLE AS value
FROM h GROUP BY ALL HAVING abs(sum(CASE WHEN h % 2 = 0 THEN 1 ELSE -1 END)) > 0
"""

COUNT_BAYES_SPAM_SQL = r"""
WITH m AS (SELECT msg_id, CASE label WHEN 'spam' THEN 1 WHEN 'ham' THEN 0 END AS gold, text FROM messages),
t AS (SELECT msg_id, gold, unnest(list_filter(regexp_split_to_array(lower(text), '\s+'), lambda x: x <> '')) AS tok FROM m),
per AS (SELECT tok, count(*) FILTER (WHERE gold = 1) AS cs, count(*) FILTER (WHERE gold = 0) AS ch FROM t WHERE gold IS NOT NULL GROUP BY tok),
tot AS (SELECT sum(cs) AS ts, sum(ch) AS th, count(*) AS v FROM per),
pr AS (SELECT avg(gold) AS ps FROM m WHERE gold IS NOT NULL),
l AS (SELECT tok, ln(cs + 1) - ln(ts + v) AS ls, ln(ch + 1) - ln(th + v) AS lh FROM per, tot),
s AS (SELECT msg_id, sum(ls) AS ls, sum(lh) AS lh FROM t JOIN l USING (tok) GROUP BY msg_id)
SELECT m.msg_id, 1 / (1 + exp((ln(1 - ps) + coalesce(s.lh, 0)) - (ln(ps) + coalesce(s.ls, 0)))) AS p_spam
FROM m LEFT JOIN s USING (msg_id), pr
"""


def bag_of_clusters(spark, data_dir):
    """Tokens of each message counted by word cluster; tokens without a cluster count as UNK."""
    clusters = read_table(spark, data_dir, "word_clusters").select(F.col("word").alias("token"), "cluster")
    return (tokenize_messages(spark, data_dir).join(clusters, "token", "left")
            .groupBy("msg_id", F.coalesce("cluster", F.lit("UNK")).alias("cluster")).agg(F.count(F.lit(1)).alias("n")))


def text_feature_comparison(spark, data_dir):
    """Accuracy of a spam classifier on words, on word clusters and on words hashed into few or many buckets."""
    items = _messages(spark, data_dir).select("msg_id", labelling.gold_label(F.col("label")).alias("gold"), F.pmod("msg_id", F.lit(10)).alias("fold")).where(
        "gold is not null and fold is not null")
    clusters = (read_table(spark, data_dir, "word_clusters").groupBy(F.col("word").alias("token"))
                .agg(F.collect_list(F.coalesce("cluster", F.lit("UNK"))).alias("clusters")))
    counts = (tokenize_messages(spark, data_dir).join(items, "msg_id", "left_semi").groupBy("msg_id", "token").agg(F.count(F.lit(1)).alias("n"))
              .join(clusters, "token", "left").withColumn("clusters", F.coalesce("clusters", F.array(F.lit("UNK")))))
    values = text.feature_sets(cut_lineage(counts), "msg_id", {"tokens": F.array("token"), "clusters": F.col("clusters")}, BUCKETS)
    return labelling.bayes_fold_accuracy(items, values, "msg_id")

"""Weak supervision: rule votes, their summary, majority labels and a Dawid-Skene label model."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import contains_ci, is_upper_token, ws_tokens
from tessera.session import cut_lineage

SPAM, HAM, ABSTAIN = 1, 0, -1
RULES = ["keyword", "link", "money", "caps", "short", "emoticon"]


def rule_votes(text: Column) -> Column:
    """The six rule votes in order: keyword, link, money, caps, short, emoticon."""
    low = F.lower(text)
    toks = ws_tokens(text)
    n = F.size(toks)
    upper = F.size(F.filter(toks, is_upper_token))
    keyword = F.when(low.contains("subscribe") | low.contains("check out"), SPAM)
    link = F.when(contains_ci(text, "http://") | contains_ci(text, "https://"), SPAM)
    money = F.when(text.rlike(r"\$[0-9]"), SPAM)
    caps = F.when((n > 0) & (upper > F.lit(0.1) * n), SPAM)
    short = F.when((n < 10) & (upper == 0), HAM)
    emoticon = F.when(text.contains(":)") | text.contains(":D") | text.contains(";)") | text.contains("<3"), HAM)
    return F.array(*[F.coalesce(v, F.lit(ABSTAIN)).cast("int") for v in [keyword, link, money, caps, short, emoticon]])


def gold_label(label: Column) -> Column:
    return F.when(label == "spam", 1).when(label == "ham", 0)


def rule_summary(voted: DataFrame, votes: str = "votes", gold: str = "gold") -> DataFrame:
    """Per rule: polarity, coverage, overlaps, conflicts and accuracy against gold where known."""
    k = len(RULES)
    v = F.col(votes)
    idx = F.sequence(F.lit(0), F.lit(k - 1))

    def other_votes(i):
        return F.exists(idx, lambda j: (j != i) & (v[j] != ABSTAIN))

    def other_disagrees(i):
        return F.exists(idx, lambda j: (j != i) & (v[j] != ABSTAIN) & (v[j] != v[i]))

    per_rule = F.explode(F.array(*[F.struct(
        F.lit(i).alias("i"), F.lit(RULES[i]).alias("rule"), v[i].alias("v"),
        other_votes(i).alias("other"), other_disagrees(i).alias("clash")) for i in range(k)]))
    d = voted.select(F.col(gold).alias("_g"), per_rule.alias("r")).select("_g", "r.*")
    on = F.col("v") != ABSTAIN
    agg = d.groupBy("i", "rule").agg(
        F.array_sort(F.collect_set(F.when(on, F.col("v")))).alias("polarity"),
        F.avg(on.cast("double")).alias("coverage"),
        F.avg((on & F.col("other")).cast("double")).alias("overlaps"),
        F.avg((on & F.col("clash")).cast("double")).alias("conflicts"),
        F.count_if(on & F.col("_g").isNotNull() & (F.col("v") == F.col("_g"))).alias("correct"),
        F.count_if(on & F.col("_g").isNotNull() & (F.col("v") != F.col("_g"))).alias("incorrect"))
    acc = F.when(F.col("correct") + F.col("incorrect") > 0,
                 F.col("correct") / (F.col("correct") + F.col("incorrect")))
    return agg.withColumn("accuracy", acc).drop("i")


def majority_vote(voted: DataFrame, votes: str = "votes") -> DataFrame:
    spam = F.size(F.filter(F.col(votes), lambda v: v == SPAM))
    ham = F.size(F.filter(F.col(votes), lambda v: v == HAM))
    d = voted.withColumn("spam_votes", spam.cast("int")).withColumn("ham_votes", ham.cast("int"))
    label = F.when(F.col("spam_votes") > F.col("ham_votes"), SPAM).when(F.col("ham_votes") > F.col("spam_votes"), HAM) \
        .otherwise(ABSTAIN)
    return d.where(F.col("spam_votes") + F.col("ham_votes") > 0).withColumn("label", label.cast("int"))


def binary_report(pairs: DataFrame, pred: str, gold: str) -> DataFrame:
    """Confusion counts, accuracy, F1, geometric mean of recalls and majority-class baseline."""
    c = pairs.agg(F.count_if((F.col(pred) == 1) & (F.col(gold) == 1)).alias("tp"),
                  F.count_if((F.col(pred) == 1) & (F.col(gold) == 0)).alias("fp"),
                  F.count_if((F.col(pred) == 0) & (F.col(gold) == 0)).alias("tn"),
                  F.count_if((F.col(pred) == 0) & (F.col(gold) == 1)).alias("fn"))
    tp, fp, tn, fn = (F.col(x) for x in ["tp", "fp", "tn", "fn"])
    n = tp + fp + tn + fn
    f1 = F.when(2 * tp + fp + fn > 0, 2 * tp / (2 * tp + fp + fn))
    gmean = F.when((tp + fn > 0) & (tn + fp > 0), F.sqrt((tp / (tp + fn)) * (tn / (tn + fp))))
    return c.select("tp", "fp", "tn", "fn", (F.when(n > 0, (tp + tn) / n)).alias("accuracy"), f1.alias("f1"),
                    gmean.alias("gmean"), F.when(n > 0, F.greatest(tp + fn, tn + fp) / n).alias("baseline"))


def score_curves(scored: DataFrame, score: str, gold: str) -> DataFrame:
    """ROC area (ties count half) and trapezoid precision-recall area over distinct scores.

    Works on the per-score histogram, which has one row per distinct score.
    """
    h = scored.groupBy(score).agg(F.count_if(F.col(gold) == 1).alias("pos"), F.count_if(F.col(gold) == 0).alias("neg"))
    below = Window.orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    above = Window.orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, 0)
    h = (h.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
         .withColumn("tp", F.sum("pos").over(above)).withColumn("fp", F.sum("neg").over(above)))
    tot = h.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    h = h.crossJoin(tot)
    order = Window.orderBy(F.col(score).desc())
    h = (h.withColumn("recall", F.col("tp") / F.col("P")).withColumn("precision", F.col("tp") / (F.col("tp") + F.col("fp")))
         .withColumn("_pr", F.lag("recall").over(order)).withColumn("_pp", F.lag("precision").over(order)))
    first_p = F.first("precision").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    h = h.withColumn("_pp", F.coalesce(F.col("_pp"), first_p)).withColumn("_pr", F.coalesce(F.col("_pr"), F.lit(0.0)))
    return h.agg(
        F.first(F.col("P") + F.col("N")).alias("n"),
        (F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))) / (F.first("P") * F.first("N"))).alias("auc"),
        F.sum((F.col("recall") - F.col("_pr")) * (F.col("precision") + F.col("_pp")) / 2).alias("pr_auc"))


def dawid_skene(voted: DataFrame, votes: str = "votes", tolerance: float = 1e-9) -> DataFrame:
    """Rule reliabilities and P(spam) per vote pattern by Dawid-Skene EM, without gold labels.

    EM runs on the distinct vote patterns with their counts: at most 3^6 rows
    whatever the corpus size, so that small table is solved with NumPy on the
    driver and joined back (broadcast).
    """
    spark = voted.sparkSession
    pats = voted.groupBy(votes).agg(F.count(F.lit(1)).alias("n")).collect()
    V = np.array([list(r[votes]) for r in pats], dtype=int)
    w = np.array([r["n"] for r in pats], dtype=float)
    k = V.shape[1]
    spam = (V == SPAM).sum(1)
    ham = (V == HAM).sum(1)
    q = np.where(spam + ham > 0, (spam + 0.5) / (spam + ham + 1.0), 0.5)
    moved = np.inf
    while moved > tolerance:  # each round raises the likelihood, so the probabilities settle
        prior = (w * q).sum() / w.sum()
        conf = np.zeros((2, k, 3))
        for c, resp in ((1, q), (0, 1 - q)):
            for j in range(k):
                for o, val in enumerate((HAM, SPAM, ABSTAIN)):
                    conf[c, j, o] = (w * resp * (V[:, j] == val)).sum() + 1.0
                conf[c, j] /= conf[c, j].sum()
        idx = np.where(V == HAM, 0, np.where(V == SPAM, 1, 2))
        ls = np.log(prior) + np.log(conf[1, np.arange(k), idx]).sum(1)
        lh = np.log(1 - prior) + np.log(conf[0, np.arange(k), idx]).sum(1)
        new = 1.0 / (1.0 + np.exp(lh - ls))
        moved, q = np.abs(new - q).max(), new
    table = spark.createDataFrame([(list(map(int, v)), float(p)) for v, p in zip(V, q)], f"{votes} array<int>, p_spam double")
    return voted.join(F.broadcast(table), votes)


def bayes_fold_accuracy(items: DataFrame, values: DataFrame, ident: str) -> DataFrame:
    """Cross-validated accuracy of multinomial naive Bayes (add-one smoothing) for several feature sets at once.

    ``items`` has id, gold (1 or 0) and fold; ``values`` has features (name of the set), id,
    feature and value > 0.  The model of a fold is all counts less those of the fold, so counts are
    taken once, not once per fold.  Returns features, size, mean_accuracy and std_accuracy.

    There are far more values than ids, so they are neither stored nor sent: ``values`` is read twice, and the
    weights of sets with up to 100,000 features go to where the values are.
    """
    rows = values.join(items, ident)
    per = rows.groupBy("features", "feature", "fold").agg(
        F.sum(F.when(F.col("gold") == 1, F.col("value")).otherwise(0.0)).alias("s"), F.sum(F.when(F.col("gold") == 0, F.col("value")).otherwise(0.0)).alias("h"))
    same = Window.partitionBy("features", "feature")  # at most one row per fold
    per = cut_lineage(per.select("*", (F.sum("s").over(same) - F.col("s")).alias("s_left"), (F.sum("h").over(same) - F.col("h")).alias("h_left"),
                                 (F.min("fold").over(same) == F.col("fold")).alias("first")))
    every = Window.partitionBy("features")
    sums = per.groupBy("features", "fold").agg(F.sum("s").alias("s"), F.sum("h").alias("h"), F.count_if("first").alias("new"),
                                               F.count_if(F.col("s_left") + F.col("h_left") == 0).alias("only_here"))
    totals = sums.select("features", "fold", (F.sum("s").over(every) - F.col("s")).alias("s_all"), (F.sum("h").over(every) - F.col("h")).alias("h_all"),
                         F.sum("new").over(every).alias("size"), (F.sum("new").over(every) - F.col("only_here")).alias("v"))
    chance = lambda side: F.log((F.col(f"{side}_left") + 1) / (F.col(f"{side}_all") + F.col("v")))
    model = per.where("s_left + h_left > 0").join(totals, ["features", "fold"]).select(
        "features", "fold", "feature", (chance("s") - chance("h")).alias("weight"))
    weights = model.groupBy("features", "feature").agg(F.map_from_entries(F.collect_list(F.struct("fold", "weight"))).alias("weights"))
    sizes = totals.groupBy("features").agg(F.max("size").alias("size"))
    few = F.col("features").isin([r["features"] for r in sizes.where(F.col("size") <= 100_000).collect()])

    def scored(known: DataFrame, own: Column) -> DataFrame:
        score = F.sum(F.col("value") * F.col("weights")[F.col("fold")]).alias("score")
        return rows.where(own).join(known, ["features", "feature"]).groupBy("features", ident, "fold", "gold").agg(score)

    scores = scored(F.broadcast(weights.where(few)), few).unionByName(scored(weights.where(~few), ~few)).where("score is not null")
    # Items without a known feature are judged by the class shares alone.
    bare = items.crossJoin(F.broadcast(sizes.select("features"))).select("features", ident, "fold", "gold", F.lit(0.0).alias("score"))
    shares = items.groupBy("fold").agg(F.count_if(F.col("gold") == 1).alias("s"), F.count_if(F.col("gold") == 0).alias("h"))
    whole = Window.partitionBy()  # one row per fold
    shares = shares.select("fold", (F.sum("s").over(whole) - F.col("s")).alias("s"), (F.sum("h").over(whole) - F.col("h")).alias("h"))
    prior = F.when(F.col("s") == 0, float("-inf")).when(F.col("h") == 0, float("inf")).otherwise(F.log(F.col("s") / F.col("h")))
    judged = (scores.unionByName(bare).groupBy("features", ident, "fold", "gold").agg(F.sum("score").alias("score"))
              .join(F.broadcast(shares.select("fold", prior.alias("prior"))), "fold")
              .withColumn("right", ((F.col("score") + F.col("prior") > 1e-9).cast("int") == F.col("gold")).cast("double")))
    folds = judged.groupBy("features", "fold").agg(F.avg("right").alias("accuracy"))
    return folds.groupBy("features").agg(F.avg("accuracy").alias("mean_accuracy"), F.stddev_pop("accuracy").alias("std_accuracy")).join(
        sizes, "features").select("features", "size", "mean_accuracy", "std_accuracy")

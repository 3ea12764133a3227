"""Text classifiers over messages: training, uncertainty and committee picks, active learning,
behaviour tests and augmented copies."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IDF
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import ws_tokens
from tessera.operators.labelling import ABSTAIN, dawid_skene, gold_label, rule_votes
from tessera.operators.models import hash_fraction
from tessera.session import cut_lineage, in_even_tasks
from tessera.sources.tables import read_table

SEED = 11
FEATURES = 1 << 16


def split_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled messages: 80% 'train' and 20% 'test' by a hash of msg_id; unlabelled: 'pool'."""
    m = read_table(spark, data_dir, "messages").withColumn("gold", gold_label(F.col("label")))
    split = (F.when(F.col("gold").isNull(), "pool")
             .when(hash_fraction(["msg_id"], SEED) < 0.8, "train").otherwise("test"))
    return m.withColumn("split", split).withColumn("tokens", ws_tokens(F.lower(F.col("text"))))


def _text_model(train: DataFrame, kind: str = "lr", features: int = FEATURES, weight: str = ""):
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=features)
    if kind == "lr":
        stages = [tf, IDF(inputCol="tf", outputCol="features"),
                  LogisticRegression(labelCol="gold_d", maxIter=100, regParam=0.01, weightCol=weight)]
    elif kind == "nb":
        stages = [HashingTF(inputCol="tokens", outputCol="features", numFeatures=features),
                  NaiveBayes(labelCol="gold_d", modelType="multinomial", smoothing=1.0)]
    else:
        stages = [HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 12, binary=True),
                  DecisionTreeClassifier(labelCol="gold_d", maxDepth=12, seed=SEED)]
    return Pipeline(stages=stages).fit(train.withColumn("gold_d", F.col("gold").cast("double")))


def _p_spam(model, df: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array
    return model.transform(df).withColumn("p_spam", vector_to_array("probability")[1])


def _scored(spark, data_dir):
    d = split_messages(spark, data_dir).cache()
    model = _text_model(d.where(F.col("split") == "train"))
    return _p_spam(model, d)


def spam_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF over lower-cased white-space tokens and logistic regression, fitted on 'train'."""
    return _scored(spark, data_dir).select("msg_id", "split", "p_spam")


def rule_taught_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """A spam classifier that learns from labelling rules alone; messages with gold labels are its 'test' side.

    The rules' votes are combined into a spam probability by their estimated reliabilities.  Each
    'train' message counts as spam with this probability and as ham with the rest.  Without any
    'train' message every p_spam is 0.5.
    """
    m = read_table(spark, data_dir, "messages").select("msg_id", rule_votes(F.col("text")).alias("votes"), gold_label(F.col("label")).alias("gold"),
                                                       ws_tokens(F.lower(F.col("text"))).alias("tokens"))
    voted = F.exists("votes", lambda v: v != ABSTAIN)
    d = cut_lineage(m.withColumn("split", F.when(F.col("gold").isNotNull(), "test").when(voted, "train").otherwise("rest")).drop("gold"))
    train = d.where("split = 'train'")
    if train.isEmpty():
        return d.select("msg_id", "split", F.lit(0.5).alias("p_spam"))
    sides = F.inline(F.array(F.struct(F.lit(1).alias("gold"), F.col("p_spam").alias("weight")),
                             F.struct(F.lit(0).alias("gold"), (1 - F.col("p_spam")).alias("weight"))))
    taught = cut_lineage(dawid_skene(train).select("tokens", sides))
    return _p_spam(_text_model(taught, weight="weight"), d).select("msg_id", "split", "p_spam")


def uncertainty_scores(p: Column) -> dict[str, Column]:
    ent = -(F.when(p > 0, p * F.log(p)).otherwise(0.0) + F.when(p < 1, (1 - p) * F.log(1 - p)).otherwise(0.0))
    return {"least_confident": 1 - F.greatest(p, 1 - p), "margin": -F.abs(2 * p - 1), "entropy": ent}


def uncertainty_sample(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    pool = _scored(spark, data_dir).where(F.col("split") == "pool").select("msg_id", "p_spam").cache()
    out = None
    for name, score in uncertainty_scores(F.col("p_spam")).items():
        top = (pool.withColumn("score", score).orderBy(F.col("score").desc(), F.col("msg_id").asc()).limit(k)
               .withColumn("rank", F.row_number().over(Window.orderBy(F.col("score").desc(), F.col("msg_id").asc())).cast("int"))
               .select(F.lit(name).alias("strategy"), "rank", "msg_id", "p_spam", "score"))
        out = top if out is None else out.unionByName(top)
    return out


def _committee_rows(spark: SparkSession, data_dir: str, rows: int = 40_000) -> DataFrame:
    """Messages in tasks of bounded size: the tree holds all of its 4,096 features of each row, 16 KB in place of a short text."""
    return in_even_tasks(split_messages(spark, data_dir).select("msg_id", "split", "gold", "tokens"), rows, "msg_id").cache()


def committee_sample(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Vote entropy of three different classifiers on pool messages; consensus is the mean probability."""
    d = _committee_rows(spark, data_dir)
    train = d.where(F.col("split") == "train")
    members = [_text_model(train, kind) for kind in ("lr", "nb", "tree")]
    pool = d.where(F.col("split") == "pool")
    probs = None
    for i, m in enumerate(members):
        p = _p_spam(m, pool).select("msg_id", F.col("p_spam").alias(f"p{i}"))
        probs = p if probs is None else probs.join(p, "msg_id")
    votes = sum((F.col(f"p{i}") >= 0.5).cast("int") for i in range(3))
    ent = F.lit(0.0)
    for v in (votes, 3 - votes):
        ent = ent - F.when(v > 0, (v / 3.0) * F.log(v / 3.0)).otherwise(0.0)
    s = probs.select("msg_id", ent.alias("vote_entropy"), ((F.col("p0") + F.col("p1") + F.col("p2")) / 3).alias("p_spam"))
    order = [F.col("vote_entropy").desc(), F.abs(F.col("p_spam") - 0.5).asc(), F.col("msg_id").asc()]
    return (s.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "msg_id", "vote_entropy", "p_spam"))


def committee_member_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _committee_rows(spark, data_dir)
    train, test = d.where(F.col("split") == "train"), d.where(F.col("split") == "test")
    rows = []
    for kind in ("lr", "nb", "tree"):
        p = _p_spam(_text_model(train, kind), test)
        rows.append((kind, p.agg(F.avg(((F.col("p_spam") >= 0.5).cast("int") == F.col("gold")).cast("double"))).first()[0]))
    return spark.createDataFrame(rows, "member string, accuracy double")


def active_learning_curve(spark: SparkSession, data_dir: str, rounds: int = 6, batch: int = 50,
                          start: int = 50) -> DataFrame:
    """Uncertainty picks versus random picks from the training side, scored on 'test' after each fit.

    The labelled set starts from the ``start`` lowest-hash training messages; each
    round fits, scores the remaining pool, moves ``batch`` picks into the labelled
    set (gold labels stand in for an annotator) and records test accuracy.
    """
    d = split_messages(spark, data_dir)
    train = cut_lineage(d.where(F.col("split") == "train").withColumn("_h", hash_fraction(["msg_id"], SEED + 3)))
    test = cut_lineage(d.where(F.col("split") == "test"))
    seed_ids = train.orderBy("_h", "msg_id").limit(start).select("msg_id")
    rows = []
    for strategy in ("uncertainty", "random"):
        labelled = cut_lineage(seed_ids)
        for r in range(rounds + 1):
            lab = train.join(labelled, "msg_id", "left_semi")
            model = _text_model(lab)
            acc = _p_spam(model, test).agg(
                F.avg(((F.col("p_spam") >= 0.5).cast("int") == F.col("gold")).cast("double"))).first()[0]
            rows.append((strategy, r, lab.count(), float(acc)))
            if r == rounds:
                break
            pool = train.join(labelled, "msg_id", "left_anti")
            if strategy == "uncertainty":
                picks = _p_spam(model, pool).orderBy(F.abs(F.col("p_spam") - 0.5).asc(), "msg_id").limit(batch)
            else:
                picks = pool.orderBy("_h", "msg_id").limit(batch)
            labelled = cut_lineage(labelled.unionByName(picks.select("msg_id")))
    return spark.createDataFrame(rows, "strategy string, round int, labelled bigint, test_accuracy double")


# made-up phrases used to build templated and perturbed test cases
SPAM_TEMPLATES = ["check out my channel {}", "subscribe to my channel for more {}", "free gift card for {} fans"]
HAM_TEMPLATES = ["i love this {}", "this {} brings back memories", "the {} is beautiful"]
SPAM_SUFFIX = " check out my channel http://promo.example.test"


def behaviour_tests(spark: SparkSession, data_dir: str, least_count: int = 5) -> DataFrame:
    """Failure rates on templated cases, label-keeping edits and label-flipping edits.

    The lexicon is every word that ham training messages have at least
    ``least_count`` times; invariance edits add a word without meaning; directional
    edits append a promotion to messages predicted ham, which must turn them to spam.
    """
    d = split_messages(spark, data_dir).cache()
    model = _text_model(d.where(F.col("split") == "train"))
    ham_words = (d.where((F.col("split") == "train") & (F.col("gold") == 0))
                 .select(F.explode("tokens").alias("w")).where(F.col("w").rlike(r"^\p{L}+$"))
                 .groupBy("w").count().where(F.col("count") >= least_count))
    tmpl = spark.createDataFrame([(t, 1) for t in SPAM_TEMPLATES] + [(t, 0) for t in HAM_TEMPLATES],
                                 "template string, expect int")
    cases = tmpl.crossJoin(ham_words).select(F.expr("replace(template, '{}', w)").alias("text"), "expect")
    cases = cases.withColumn("tokens", ws_tokens(F.col("text")))
    mft = _p_spam(model, cases).select(F.lit("template").alias("test"),
                                       ((F.col("p_spam") >= 0.5).cast("int") != F.col("expect")).alias("failed"))
    test = d.where(F.col("split") == "test").select("msg_id", "text", "gold")
    base = _p_spam(model, test.withColumn("tokens", ws_tokens(F.lower(F.col("text"))))).select(
        "msg_id", F.col("p_spam").alias("p0"))
    inv_text = F.concat(F.col("text"), F.lit(" hmm"))
    inv = _p_spam(model, test.withColumn("tokens", ws_tokens(F.lower(inv_text)))).join(base, "msg_id").select(
        F.lit("invariance").alias("test"), ((F.col("p_spam") >= 0.5) != (F.col("p0") >= 0.5)).alias("failed"))
    ham = test.where(F.col("gold") == 0)
    dirv = _p_spam(model, ham.withColumn("tokens", ws_tokens(F.lower(F.concat("text", F.lit(SPAM_SUFFIX)))))).join(
        base, "msg_id").select(F.lit("directional").alias("test"), (F.col("p_spam") < 0.5).alias("failed"), "p0").where("p0 < 0.5").drop("p0")
    allc = mft.unionByName(inv).unionByName(dirv)
    return allc.groupBy("test").agg(F.count(F.lit(1)).alias("cases"), F.count_if("failed").alias("failures"),
                                    F.avg(F.col("failed").cast("double")).alias("failure_rate"))


# neighbouring keys on a QWERTY keyboard, for typo edits
KEYBOARD = {
    "a": "qwsz", "b": "vghn", "c": "xdfv", "d": "serfcx", "e": "wsdr", "f": "drtgvc", "g": "ftyhbv", "h": "gyujnb",
    "i": "ujko", "j": "huikmn", "k": "jiolm", "l": "kop", "m": "njk", "n": "bhjm", "o": "iklp", "p": "ol",
    "q": "wa", "r": "edft", "s": "awedxz", "t": "rfgy", "u": "yhji", "v": "cfgb", "w": "qase", "x": "zsdc",
    "y": "tghu", "z": "asx",
}
# word -> replacement used by the synonym edit
SYNONYMS = {
    "great": "awesome", "love": "adore", "song": "track", "beautiful": "lovely", "music": "tunes", "amazing": "stunning",
    "good": "fine", "best": "finest", "sad": "unhappy", "happy": "glad", "really": "truly", "night": "evening",
    "friend": "buddy", "listen": "hear", "wow": "whoa", "free": "gratis", "video": "clip", "channel": "page",
}


def _edit(text: str, rng: np.random.Generator) -> str:
    """One random edit among those that change the text; a text that none can change stays."""
    words = text.split(" ")
    own = [i for i, w in enumerate(words) if w]

    def swap_letters(w: str) -> list[str]:
        return [w[:j] + w[j + 1] + w[j] + w[j + 2:] for j in range(len(w) - 1) if w[j] != w[j + 1]]

    def drop_letter(w: str) -> list[str]:
        return [w[:j] + w[j + 1:] for j in range(len(w))] if len(w) > 1 else []

    def typo(w: str) -> list[str]:
        return [w[:j] + c + w[j + 1:] for j, old in enumerate(w) for c in KEYBOARD.get(old.lower(), "")]

    def synonym(w: str) -> list[str]:
        return [SYNONYMS[w.lower()]] if w.lower() in SYNONYMS else []

    for kind in rng.permutation(5).tolist():
        if kind == 4:
            pairs = [(a, b) for a, b in zip(own, own[1:]) if words[a] != words[b]]
            if pairs:
                a, b = pairs[int(rng.integers(len(pairs)))]
                words[a], words[b] = words[b], words[a]
                return " ".join(words)
            continue
        change = (swap_letters, drop_letter, typo, synonym)[kind]
        for at in rng.permutation(len(own)).tolist():
            ways = change(words[own[at]])
            if ways:
                words[own[at]] = ways[int(rng.integers(len(ways)))]
                return " ".join(words)
    return text


def _augment_batch(msg_id: pd.Series, copy: pd.Series, text: pd.Series) -> pd.Series:
    out = []
    for i, c, t in zip(msg_id, copy, text):
        if c == 0 or t is None:
            out.append(t)
            continue
        rng = np.random.default_rng([SEED, int(i), int(c)])
        once = _edit(t, rng)
        twice = _edit(once, rng)
        while twice == t and once != t:  # the second edit undid the first
            twice = _edit(once, rng) if len(once) > 3 else once
        out.append(twice)
    return pd.Series(out)


def augment_messages(spark: SparkSession, data_dir: str, copies: int = 2) -> DataFrame:
    """Copy 0 is the text; copies 1..n apply two seeded random edits each (Arrow-batched UDF)."""
    m = read_table(spark, data_dir, "messages")
    d = m.select("msg_id", "text", "label", F.explode(F.sequence(F.lit(0), F.lit(copies))).alias("copy"))
    augment = F.pandas_udf(_augment_batch, "string")
    return d.select("msg_id", F.col("copy").cast("int"), augment("msg_id", "copy", "text").alias("text"), "label")


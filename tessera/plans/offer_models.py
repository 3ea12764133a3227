"""Models over job offers: seniority classifiers, salary regressors, rebalancing and explanations."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml.classification import (DecisionTreeClassifier, LinearSVC, LogisticRegression,
                                       MultilayerPerceptronClassifier, RandomForestClassifier)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.scans import chunked_index
from tessera.operators.boosting import boosted_table, combinations, shapley_table, step_index
from tessera.operators.models import assemble, bins_for, hash_fraction, probabilities, rbf_landmark_features
from tessera.operators.vectors import knn_join
from tessera.plans.offers import LEVELS, encoded_offers, offers, seniority_level
from tessera.session import cut_lineage, scratch_path, side_by_side

KEY = ["offer_id", "year", "month"]
SEED = 17


def _level_rows(spark, data_dir) -> DataFrame:
    """Offers of known seniority with the features of the classifiers, encoded once for all that are fitted on them."""
    d = encoded_offers(spark, data_dir).where(F.col("seniority").isin(LEVELS))
    return cut_lineage(d.select(*KEY, "split", "seniority", "salary", "company_size_filled", "location", seniority_level().cast("double").alias("y"),
                                F.coalesce(F.col("tech_index"), F.lit(-1)).cast("double").alias("tech_ix")))


_TREE_NUM = ["salary", "company_size_filled", "tech_ix"]


def _level_name(col: str) -> F.Column:
    return F.element_at(F.array(*[F.lit(x) for x in LEVELS]), F.col(col).cast("int") + 1)


def _tree_models(d: DataFrame):
    train = d.where(F.col("split") == "train")
    coded, feats = assemble(d, _TREE_NUM, ["location"], train)
    feats = feats.cache()
    tr = feats.where(F.col("split") == "train")
    tree = DecisionTreeClassifier(labelCol="y", maxDepth=10, maxBins=bins_for(coded, 512), seed=SEED).fit(tr)
    forest = RandomForestClassifier(labelCol="y", numTrees=20, maxDepth=10, maxBins=bins_for(coded, 512), seed=SEED).fit(tr)
    return feats, tree, forest


def seniority_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision tree and random forest on salary, size, technology and location; importances sum to 1."""
    feats, tree, forest = _tree_models(_level_rows(spark, data_dir))
    t = tree.transform(feats).select(*KEY, "split", "seniority", F.col("prediction").alias("tp"), "features")
    out = forest.transform(t).select(*KEY, "split", "seniority", _level_name("tp").alias("tree_pred"),
                                     _level_name("prediction").alias("forest_pred"))
    return out


def seniority_tree_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    _, tree, forest = _tree_models(_level_rows(spark, data_dir))
    names = [*_TREE_NUM, "location"]
    rows = [(m, n, float(v)) for m, model in (("tree", tree), ("forest", forest))
            for n, v in zip(names, model.featureImportances.toArray())]
    return spark.createDataFrame(rows, "model string, feature string, importance double")


def _mlp(d: DataFrame):
    train = d.where(F.col("split") == "train")
    _, feats = assemble(d, _TREE_NUM, ["location"], train, scale=True)
    feats = feats.cache()
    n_in = len(feats.select("features").first()[0])
    model = MultilayerPerceptronClassifier(labelCol="y", layers=[n_in, 16, 4], maxIter=80, seed=SEED).fit(
        feats.where(F.col("split") == "train"))
    return feats, model


def seniority_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    feats, model = _mlp(_level_rows(spark, data_dir))
    return model.transform(feats).select(*KEY, "split", _level_name("prediction").alias("predicted"),
                                         probabilities().alias("probs"))


def _fit_members(feats: DataFrame, bins: int) -> dict:
    """The tree, forest and network of the ensemble, fitted side by side: each step of one is too small to fill a cluster."""
    members = {
        "tree": DecisionTreeClassifier(featuresCol="_raw", maxDepth=10, maxBins=bins, seed=SEED),
        "forest": RandomForestClassifier(featuresCol="_raw", numTrees=20, maxDepth=10, maxBins=bins, seed=SEED),
        "mlp": MultilayerPerceptronClassifier(layers=[len(_TREE_NUM) + 1, 16, 4], maxIter=80, seed=SEED),
    }
    fits = [m.setLabelCol("y").setPredictionCol(f"h_{name}").setProbabilityCol("_p").setRawPredictionCol("_r") for name, m in members.items()]
    return dict(zip(members, side_by_side(feats.sparkSession, lambda m: m.fit(feats), fits)))


def _member_scores(d: DataFrame, train: Column, score: Column) -> DataFrame:
    """Level probabilities (p_) and likeliest level (h_) by each member for the rows to score, after learning from ``train``."""
    coded, feats = assemble(d.where(train | score), _TREE_NUM, ["location"], d.where(train), scale=True)
    feats = feats.cache()
    out = feats.where(score)
    for name, model in _fit_members(feats.where(train), bins_for(coded, 512)).items():
        out = model.transform(out).withColumn(f"p_{name}", probabilities("_p")).drop("_p", "_r")
    # the steps of later fits would carry the models along
    return cut_lineage(out.drop("_raw", "features", "location_ix"))


def seniority_ensemble(spark: SparkSession, data_dir: str, folds: int = 2) -> DataFrame:
    """Hard vote (ties to the forest), soft vote, and a logistic model stacked on out-of-fold probabilities."""
    d = _level_rows(spark, data_dir).withColumn("_fold", F.floor(hash_fraction(["offer_id"], SEED + 1) * folds))
    train, fold = F.col("split") == "train", F.col("_fold")
    sides = [(train, F.lit(True)), *[(train & (fold != k), train & (fold == k)) for k in range(folds)]]
    full, *parts = side_by_side(spark, lambda s: _member_scores(d, *s), sides)
    oof = reduce(DataFrame.unionByName, parts)
    feat = F.concat("p_tree", "p_forest", "p_mlp")
    stack_train = oof.withColumn("features", array_to_vector(feat))
    lr = LogisticRegression(labelCol="y", maxIter=200, regParam=0.01).fit(stack_train)
    scored = lr.transform(full.withColumn("features", array_to_vector(feat)))
    votes = F.array("h_tree", "h_forest", "h_mlp")
    counts = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda c: F.size(F.filter(votes, lambda v: v == c)))
    top = F.array_max(counts)
    hard = F.when(F.element_at(counts, F.col("h_forest").cast("int") + 1) == top, F.col("h_forest")).otherwise(
        F.array_position(counts, top) - 1)
    mean_p = F.zip_with(F.zip_with("p_tree", "p_forest", lambda a, b: a + b), "p_mlp", lambda a, b: (a + b) / 3)
    soft = F.array_position(mean_p, F.array_max(mean_p)) - 1
    return (scored.withColumn("_hard", hard.cast("double")).withColumn("_soft", soft.cast("double"))
            .select(*KEY, "split", _level_name("_hard").alias("hard"), _level_name("_soft").alias("soft"),
                    _level_name("prediction").alias("stacked")))


#: Features of the boosted salary model, as named in its explanations.
SALARY_FEATURES = ["company_size_filled", "seniority_filled", "tech_index", "location"]


def _boost_rows(spark, data_dir) -> DataFrame:
    """Offers with a salary, split; the company size is the number of the 31 training quantiles that it reaches."""
    d = encoded_offers(spark, data_dir).where(F.col("salary") > 0)
    d = cut_lineage(d.select(*KEY, "split", F.log("salary").alias("log_salary"), "company_size_filled", "seniority_filled",
                             F.coalesce("tech_index", F.lit(-1)).alias("tech_index"), "location"))
    steps = d.where("split = 'train'").approxQuantile("company_size_filled", [i / 32 for i in range(1, 32)], 0.001)
    size = step_index(F.col("company_size_filled"), sorted(set(steps))) if steps else F.lit(0.0)
    return d.withColumn("company_size_filled", size).fillna("", SALARY_FEATURES)


def _boosted(d: DataFrame, cells: DataFrame) -> DataFrame:
    """Predicted log salary of each of the cells (combinations of features), learned from 'train' (100 rounds, rate 0.1)."""
    known = d.where("split = 'train'").groupBy(*SALARY_FEATURES).agg(F.count(F.lit(1)).alias("n"), F.avg("log_salary").alias("y"))
    cells = cut_lineage(cells.join(known, SALARY_FEATURES, "left").fillna(0, ["n"]))
    return boosted_table(cells, SALARY_FEATURES[:1], SALARY_FEATURES[1:], seed=SEED)


def salary_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log salary by boosted trees on company size, seniority, technology and location."""
    d = _boost_rows(spark, data_dir)
    model = _boosted(d, d.select(*SALARY_FEATURES).distinct())
    return d.join(model, SALARY_FEATURES).select(*KEY, "split", "log_salary", "prediction")


def salary_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each attribute of a 'test' offer raises or lowers its predicted log salary (exact Shapley values).

    The mean absolute contribution of each feature is written as a table beside the other results.
    """
    d = _boost_rows(spark, data_dir)
    model = cut_lineage(_boosted(d, combinations(d, SALARY_FEATURES)))
    test = d.where("split = 'test'")
    parts = shapley_table(model, test, SALARY_FEATURES)
    out = cut_lineage(test.join(model, SALARY_FEATURES).join(parts, SALARY_FEATURES).select(*KEY, "feature", "prediction", "contribution"))
    out.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("mean_contribution")).write.parquet(
        scratch_path(spark, "salary-contributions"))
    return out


def permutation_importance(spark: SparkSession, data_dir: str, repeats: int = 10, buckets: int = 16) -> DataFrame:
    """Mean drop in test R^2 of the boosted model when one feature column is shuffled.

    A shuffle re-pairs rows inside hash buckets: each row takes the column value
    of the row holding the same rank under a second seeded hash order.  All
    (feature, repeat) copies are scored together in one job.
    """
    d = _boost_rows(spark, data_dir)
    model = _boosted(d, combinations(d, SALARY_FEATURES))
    test = d.where("split = 'test'")
    ids = [F.col(k) for k in KEY]
    tags = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.lit(r).alias("repeat"))
                              for c in SALARY_FEATURES for r in range(repeats)]))
    t = test.select("*", tags)
    tag = [F.lit(SEED), F.col("feature"), F.col("repeat")]
    t = t.withColumn("_b", F.pmod(F.xxhash64(*tag, F.lit("bucket"), *ids), F.lit(buckets)))
    part = ["feature", "repeat", "_b"]
    a = t.withColumn("_r", F.row_number().over(Window.partitionBy(*part).orderBy(F.xxhash64(*tag, F.lit("a"), *ids), *KEY)))
    v = t.select(*part, F.row_number().over(Window.partitionBy(*part).orderBy(F.xxhash64(*tag, F.lit("b"), *ids), *KEY)).alias("_r"),
                 F.struct(*SALARY_FEATURES).alias("_v"))
    shuffled = a.join(v, [*part, "_r"])
    for c in SALARY_FEATURES:
        shuffled = shuffled.withColumn(c, F.when(F.col("feature") == c, F.col(f"_v.{c}")).otherwise(F.col(c)))
    base = test.select(F.lit("").alias("feature"), F.lit(-1).alias("repeat"), "log_salary", *SALARY_FEATURES)
    scored = base.unionByName(shuffled.select(*base.columns)).join(model, SALARY_FEATURES)
    r2 = 1 - F.avg((F.col("prediction") - F.col("log_salary")) ** 2) / F.var_pop("log_salary")
    scores = cut_lineage(scored.groupBy("feature", "repeat").agg(r2.alias("r2")))
    whole = scores.where("repeat = -1").select(F.col("r2").alias("whole"))
    drop = F.col("whole") - F.col("r2")
    return scores.where("repeat >= 0").crossJoin(F.broadcast(whole)).groupBy("feature").agg(
        F.avg(drop).alias("mean_r2_drop"), F.stddev_samp(drop).alias("std_r2_drop"), F.count(F.lit(1)).alias("repeats"))


def _svm_rows(spark, data_dir) -> DataFrame:
    d = encoded_offers(spark, data_dir).where(F.col("seniority").isNotNull() & (F.col("salary") > 0))
    return d.withColumn("target", (F.col("seniority") == "senior").cast("int")).withColumn(
        "_x", F.concat(F.array(F.log("salary"), F.col("company_size_filled")), F.col("tech_onehot").cast("array<double>")))


def senior_svm(spark: SparkSession, data_dir: str, landmarks: int = 100) -> DataFrame:
    """Linear SVM, and a linear SVM on RBF similarities to 100 training landmarks (Nystroem-style map)."""
    d = _svm_rows(spark, data_dir)
    train = d.where(F.col("split") == "train")
    dim = len(train.select("_x").first()[0])
    st = train.agg(F.array(*[F.avg(F.col("_x")[i]) for i in range(dim)]).alias("m"),
                   F.array(*[F.stddev_pop(F.col("_x")[i]) for i in range(dim)]).alias("s"))
    scaled = F.transform("_x", lambda x, i: F.when(F.col("s")[i] > 0, (x - F.col("m")[i]) / F.col("s")[i]).otherwise(0.0))
    z = cut_lineage(d.crossJoin(F.broadcast(st)).select(*KEY, "split", "target", scaled.alias("z")))
    z = z.select("*", array_to_vector("z").alias("features"), F.col("target").cast("double").alias("label"))
    tr = z.where(F.col("split") == "train")
    linear = LinearSVC(maxIter=50, regParam=0.001).fit(tr)
    picks = tr.withColumn("_h", hash_fraction(KEY, SEED)).orderBy("_h", *KEY).limit(landmarks).select(F.col("z").alias("lm"))
    rz = rbf_landmark_features(z, picks, 1.0 / dim, "z", "rbf")
    rbf = LinearSVC(featuresCol="rbf", maxIter=50, regParam=0.001).fit(rz.where(F.col("split") == "train"))
    out = rbf.transform(linear.transform(rz).withColumnRenamed("prediction", "_lin").drop("rawPrediction"))
    return out.select(*KEY, "split", "target", F.col("_lin").cast("int").alias("linear_pred"),
                      F.col("prediction").cast("int").alias("rbf_pred"))


def trainee_oversample(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """SMOTE for trainee offers in (z log salary, z log(1 + size)) until trainees equal juniors.

    Synthetic row j takes base trainee j mod n (by seeded hash order), one of the
    base's k nearest trainees chosen by hash, and a hash-seeded u in [0, 1).
    """
    d = encoded_offers(spark, data_dir).where((F.col("split") == "train") & F.col("seniority").isin("trainee", "junior"))
    d = d.where(F.col("salary") > 0).withColumn("a", F.log("salary")).withColumn("b", F.log1p("company_size_filled"))
    st = d.agg(F.avg("a").alias("ma"), F.stddev_pop("a").alias("sa"), F.avg("b").alias("mb"), F.stddev_pop("b").alias("sb"))
    d = d.crossJoin(F.broadcast(st)).select(
        *KEY, "seniority", ((F.col("a") - F.col("ma")) / F.col("sa")).alias("z_salary"),
        ((F.col("b") - F.col("mb")) / F.col("sb")).alias("z_size")).cache()
    counts = {r["seniority"]: r["n"] for r in d.groupBy("seniority").agg(F.count(F.lit(1)).alias("n")).collect()}
    orig = d.select(*KEY, F.lit(False).alias("synthetic"), "seniority", "z_salary", "z_size")
    need = counts.get("junior", 0) - counts.get("trainee", 0)
    n_t = counts.get("trainee", 0)
    if need <= 0 or n_t < 2:
        return orig
    tr = d.where(F.col("seniority") == "trainee").withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in KEY]))
    tr = chunked_index(tr, [], ["_h", *KEY], F.shiftright("_h", 54), "_i").withColumn("_i", F.col("_i") - 1)
    tr = tr.withColumn("vec_id", F.col("_i")).withColumn("v", F.array("z_salary", "z_size")).cache()
    nb = cut_lineage(knn_join(tr.select("vec_id", "v"), k))
    n_nb = nb.groupBy("vec_id").agg(F.count(F.lit(1)).alias("_m"))
    syn = spark.range(need).withColumnRenamed("id", "j").withColumn("vec_id", F.col("j") % n_t)
    syn = syn.join(n_nb, "vec_id").withColumn("rank", (F.pmod(F.xxhash64(F.lit(seed), "j"), F.col("_m")) + 1).cast("int"))
    syn = syn.join(nb.select("vec_id", "rank", "neighbour_id"), ["vec_id", "rank"])
    base = tr.select("vec_id", F.col("z_salary").alias("xa"), F.col("z_size").alias("xb"))
    other = tr.select(F.col("vec_id").alias("neighbour_id"), F.col("z_salary").alias("ya"), F.col("z_size").alias("yb"))
    u = F.pmod(F.xxhash64(F.lit(seed + 1), "j"), F.lit(1_000_003)).cast("double") / F.lit(1_000_003.0)
    syn = syn.join(base, "vec_id").join(other, "neighbour_id").withColumn("u", u)
    new = syn.select(*[F.lit(None).cast(t).alias(c) for c, t in zip(KEY, ["bigint", "int", "int"])],
                     F.lit(True).alias("synthetic"), F.lit("trainee").alias("seniority"),
                     (F.col("xa") + F.col("u") * (F.col("ya") - F.col("xa"))).alias("z_salary"),
                     (F.col("xb") + F.col("u") * (F.col("yb") - F.col("xb"))).alias("z_size"))
    return orig.unionByName(new)


def _regression_rows(spark, data_dir) -> DataFrame:
    d = offers(spark, data_dir)
    d = d.withColumn("split", F.when(hash_fraction(["offer_id"], SEED) < 0.2, "test").otherwise("train"))
    return (d.withColumn("log_size", F.log1p(F.coalesce(F.col("company_size").cast("double"), F.lit(0.0))))
            .withColumn("size_missing", F.col("company_size").isNull().cast("double"))
            .withColumn("month_index", (12 * F.col("year") + F.col("month")).cast("double"))
            .withColumn("seniority_c", F.coalesce("seniority", F.lit("unknown"))))


_REG_NUM = ["log_size", "size_missing", "month_index"]
_REG_CAT = ["seniority_c", "technology", "location"]


def _reg_features(d: DataFrame):
    from pyspark.ml.feature import OneHotEncoder
    train = d.where((F.col("split") == "train") & (F.col("salary") > 0))
    _, feats = assemble(d, _REG_NUM, _REG_CAT, train)
    enc = OneHotEncoder(inputCols=[f"{c}_ix" for c in _REG_CAT], outputCols=[f"{c}_oh" for c in _REG_CAT],
                        handleInvalid="keep").fit(feats.where(F.col("split") == "train"))
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    va = VectorAssembler(inputCols=_REG_NUM, outputCol="_num")
    x = va.transform(enc.transform(feats).drop("features"))
    sc = StandardScaler(inputCol="_num", outputCol="_nums", withMean=True, withStd=True).fit(x.where(F.col("split") == "train"))
    x = sc.transform(x)
    x = VectorAssembler(inputCols=["_nums", *[f"{c}_oh" for c in _REG_CAT]], outputCol="features").transform(x)
    return x.withColumn("log_salary", F.when(F.col("salary") > 0, F.log("salary")))


def salary_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net linear model of log salary on one-hot seniority, technology, location and scaled size/month."""
    x = _reg_features(_regression_rows(spark, data_dir)).cache()
    model = LinearRegression(labelCol="log_salary", regParam=0.001, elasticNetParam=0.0).fit(
        x.where((F.col("split") == "train") & F.col("log_salary").isNotNull()))
    return model.transform(x).select(*KEY, "split", "salary", F.exp("prediction").alias("prediction"))


def salary_model_search(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Five-fold search over penalty strength and elastic-net mix; folds by offer_id hash."""
    x = _reg_features(_regression_rows(spark, data_dir))
    x = x.where((F.col("split") == "train") & F.col("log_salary").isNotNull()).withColumn(
        "_fold", F.floor(hash_fraction(["offer_id"], SEED + 7) * folds).cast("int")).cache()
    rows = []
    for reg in [0.001, 0.01, 0.1, 1.0, 10.0]:
        for mix in [0.0, 0.5]:
            errs = []
            for k in range(folds):
                m = LinearRegression(labelCol="log_salary", regParam=reg, elasticNetParam=mix, maxIter=100).fit(
                    x.where(F.col("_fold") != k))
                p = m.transform(x.where(F.col("_fold") == k))
                errs.append(float(np.sqrt(p.agg(F.avg((F.col("prediction") - F.col("log_salary")) ** 2)).first()[0])))
            rows.append((reg, mix, float(np.mean(errs)), float(np.std(errs, ddof=1))))
    best = min(rows, key=lambda r: (r[2], r[0], r[1]))
    return spark.createDataFrame([(*r, r == best) for r in rows],
                                 "reg double, mix double, mean_rmse double, std_rmse double, best boolean")

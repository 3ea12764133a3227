"""Gradient-boosted regression trees over a few discrete features, and what each feature adds to a prediction.

Squared loss needs only the number of rows and their mean target in each combination of feature
values.  The rows are therefore read once, and the rounds run on a table of combinations whose size
the vocabularies bound, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import factorial

from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.models import assemble, bins_for
from tessera.session import cut_lineage


def step_index(value: Column, steps: Sequence[float]) -> Column:
    """How many of the thresholds a number has reached."""
    return F.size(F.filter(F.array(*[F.lit(float(s)) for s in steps]), lambda s: s <= value)).cast("double")


def combinations(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Every combination of the values that each feature has somewhere in the rows."""
    grid = rows.agg(*[F.collect_set(f).alias(f) for f in features])
    for f in features:
        grid = grid.withColumn(f, F.explode(f))
    return grid


#: Combinations that one task takes in a round.
CELLS_PER_TASK = 50_000


def boosted_table(cells: DataFrame, numeric: Sequence[str], categorical: Sequence[str], rounds: int = 100,
                  rate: float = 0.1, depth: int = 2, seed: int = 0) -> DataFrame:
    """Prediction of the boosted trees for each combination of feature values.

    ``cells`` has one row per combination with ``n``, its number of training rows, and ``y``, their
    mean target; combinations without training rows (n = 0) are predicted only.  The model starts
    from the mean target.  Every tree, the first included, is fitted to what is left of the target
    and scaled by ``rate``.  Without any training row there is no prediction (null).
    """
    features = [*numeric, *categorical]
    mean, count = cells.agg(F.sum(F.col("n") * F.col("y")) / F.sum("n"), F.count(F.lit(1))).first()
    if mean is None:
        return cells.select(*features, F.lit(None).cast("double").alias("prediction"))
    coded, x = assemble(cells, numeric, categorical, cells.where("n > 0"))
    x = x.select(*features, "features", F.col("n").cast("double").alias("n"), "y", F.lit(mean).alias("prediction"))
    x = cut_lineage(x.repartition(1 + count // CELLS_PER_TASK))
    learner = DecisionTreeRegressor(labelCol="rest", weightCol="n", predictionCol="step", maxDepth=depth, maxBins=bins_for(coded),
                                    seed=seed)
    for done in range(1, rounds + 1):
        tree = learner.fit(x.where("n > 0").withColumn("rest", F.col("y") - F.col("prediction")))
        x = tree.transform(x).withColumn("prediction", F.col("prediction") + rate * F.col("step")).drop("step")
        if done % 10 == 0:
            x = cut_lineage(x)
    return x.select(*features, "prediction")


def shapley_table(model: DataFrame, rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Exact Shapley values of a model that is given as a table of predictions.

    ``model`` has a prediction for every combination of the values in ``rows``.  The worth of a set
    of features is the mean prediction over all rows after these features are set to the explained
    values.  It is a sum over the table, weighted by how often the rows have the other values, so
    the work grows with the table and not with pairs of rows.  Returns one row per distinct
    combination in ``rows`` and feature: the features, feature and contribution.
    """
    k = len(features)
    masks = F.explode(F.array(*[F.lit(m) for m in range(1 << k)])).alias("mask")

    def values(chosen: bool) -> Column:
        """Values of the features inside (or outside) the set; the rest are blank."""
        return F.array(*[F.when((F.col("mask").bitwiseAND(F.lit(1 << i)) != 0) == F.lit(chosen), F.col(f).cast("string")).otherwise("")
                         for i, f in enumerate(features)])

    seen = cut_lineage(rows.groupBy(*features).agg(F.count(F.lit(1)).alias("m")))
    others = seen.select("*", masks).groupBy("mask", values(False).alias("other")).agg(F.sum("m").alias("m"))
    share = others.withColumn("share", F.col("m") / F.lit(max(seen.agg(F.sum("m")).first()[0] or 1, 1))).drop("m")
    worth = (model.select("*", masks).withColumn("other", values(False)).join(share, ["mask", "other"])
             .groupBy("mask", values(True).alias("own")).agg(F.sum(F.col("prediction") * F.col("share")).alias("worth")))
    weight = [factorial(s) * factorial(k - 1 - s) / factorial(k) for s in range(k)]

    def part(i: int, mask: int) -> float:
        size = bin(mask).count("1")
        return weight[size - 1] if mask >> i & 1 else -weight[size]

    parts = F.array(*[F.array(*[F.lit(part(i, m)) for m in range(1 << k)]) for i in range(k)])
    each = seen.select(*features, masks).withColumn("own", values(True)).join(worth, ["mask", "own"])
    sums = each.groupBy(*features).agg(*[F.sum(F.col("worth") * parts[i][F.col("mask")]).alias(f"_{i}") for i in range(k)])
    named = F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"_{i}").alias("contribution")) for i, f in enumerate(features)]))
    return sums.select(*features, named)

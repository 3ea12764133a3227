"""Model fitting and scoring helpers on MLlib: features, splits by id hash, metrics.

Everything is fitted on training rows only; scaling statistics, encoders and
landmarks are learned there and applied to every row.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_fraction(cols: Sequence[str], seed: int) -> Column:
    """A uniform number in [0, 1) from the ids and a seed: same input, same value."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1_000_003)).cast("double") / F.lit(1_000_003.0)


def assemble(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], train: DataFrame,
             scale: bool = False, out: str = "features"):
    """Index categories (unseen kept as an extra index), assemble and optionally standardize.

    Returns (fitted pipeline model, transformed df).
    """
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep", stringOrderType="alphabetAsc")
              for c in categorical]
    cols = [*numeric, *[f"{c}_ix" for c in categorical]]
    stages.append(VectorAssembler(inputCols=cols, outputCol="_raw" if scale else out, handleInvalid="keep"))
    if scale:
        stages.append(StandardScaler(inputCol="_raw", outputCol=out, withMean=True, withStd=True))
    model = Pipeline(stages=stages).fit(train)
    return model, model.transform(df)


def bins_for(model, least: int = 32) -> int:
    """Bins that a tree needs so that no category of an :func:`assemble` model is too many."""
    return max([least, *(len(labels) + 2 for s in model.stages if hasattr(s, "labelsArray") for labels in s.labelsArray)])


def probabilities(col: str = "probability") -> Column:
    return vector_to_array(F.col(col))


def accuracy(df: DataFrame, pred: str, label: str) -> float:
    return df.agg(F.avg((F.col(pred) == F.col(label)).cast("double"))).first()[0]


def regression_quality(df: DataFrame, pred: str, label: str) -> dict:
    r = df.agg(F.avg((F.col(pred) - F.col(label)) ** 2).alias("mse"), F.var_pop(label).alias("var"),
               F.count(F.lit(1)).alias("n")).first()
    return {"mse": r["mse"], "r2": 1 - r["mse"] / r["var"] if r["var"] else None, "n": r["n"]}


def rbf_landmark_features(df: DataFrame, landmarks: DataFrame, gamma: float, vec: str, out: str) -> DataFrame:
    """Similarity exp(-gamma * |x - l|^2) to each landmark row.

    ``landmarks`` holds a fixed, small number of rows with an array column ``lm``; they travel with the function.
    """
    points = np.array([r["lm"] for r in landmarks.select("lm").collect()])

    @F.pandas_udf("array<double>")
    def similarities(rows: pd.Series) -> pd.Series:
        x = np.stack(rows.to_numpy()) if len(rows) else np.zeros((0, points.shape[1]))
        square = np.zeros((len(x), len(points)))
        for i in range(points.shape[1]):
            square += (x[:, i, None] - points[None, :, i]) ** 2
        return pd.Series(list(np.exp(-gamma * square)))

    return df.withColumn(out, array_to_vector(similarities(vec)))

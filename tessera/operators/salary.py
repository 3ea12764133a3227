"""Descriptive statistics, splits and encodings for tables of offers (or any rows)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.scans import chunked_index


def profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: count, missing, mean, sample std, min, exact quartiles (linear), max.

    Columns are unpivoted into (column_name, value) so every column's
    statistics come from one parallel grouped aggregate.
    """
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
                                          for c in cols])).alias("x")).select("x.*")
    q = F.percentile("v", [0.25, 0.5, 0.75])
    return (long.groupBy("column_name").agg(
        F.count("v").alias("count"), F.count_if(F.col("v").isNull()).alias("missing"), F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"), F.min("v").alias("min"), q.alias("_q"), F.max("v").alias("max"))
        .select("column_name", "count", "missing", "mean", "std", "min", F.col("_q")[0].alias("q25"),
                F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "max"))


def value_counts(df: DataFrame, col: str, count_name: str = "offers") -> DataFrame:
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    total = df.agg(F.count(F.lit(1)).alias("_all"))
    return counts.crossJoin(F.broadcast(total)).withColumn(
        "pct", 100.0 * F.col(count_name) / F.col("_all")).drop("_all")


def group_summary(df: DataFrame, by: str, value: str) -> DataFrame:
    q = F.percentile(value, [0.25, 0.5, 0.75])
    return (df.groupBy(by).agg(F.count(value).alias("n"), F.avg(value).alias("mean"),
                               F.stddev_samp(value).alias("std"), F.min(value).alias("min"), q.alias("_q"),
                               F.max(value).alias("max"))
            .select(by, "n", "mean", "std", "min", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75"), "max"))


def histogram(df: DataFrame, value: str, bins: int = 20) -> DataFrame:
    """Equal-width bins 1..bins over [min, max]; the maximum falls in the last bin; empty bins kept."""
    spark = df.sparkSession
    bounds = df.agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    binned = df.crossJoin(F.broadcast(bounds)).withColumn(
        "bin", F.when(F.col("_hi") == F.col("_lo"), 1)
        .otherwise(F.least(F.floor((F.col(value) - F.col("_lo")) / width) + 1, F.lit(bins))).cast("int"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(bounds))
    return (grid.join(counts, "bin", "left").select(
        "bin", (F.col("_lo") + (F.col("bin") - 1) * width).alias("lower"), (F.col("_lo") + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).alias("n")))


def pairwise_correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for each unordered pair (a < b by name) over rows where both are non-null."""
    names = sorted(cols)
    aggs, pairs = [], []
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa, xb = F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double"))
            tag = f"{a}__{b}"
            aggs += [F.count_if(both).alias(f"n_{tag}"),
                     F.when((F.var_pop(xa) > 0) & (F.var_pop(xb) > 0), F.corr(xa, xb)).alias(f"r_{tag}")]
            pairs.append((a, b, tag))
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"n_{t}").alias("n"),
                                        F.col(f"r_{t}").alias("r")) for a, b, t in pairs]))
    return wide.select(rows.alias("x")).select("x.*")


def size_band(size: Column) -> Column:
    return (F.when((size >= 1) & (size <= 10), "s1").when((size >= 11) & (size <= 50), "s2")
            .when((size >= 51) & (size <= 200), "s3").when((size >= 201) & (size <= 1000), "s4")
            .when(size > 1000, "s5"))


def stratified_split(rows: DataFrame, ident: str, first_order: Sequence[str], stratum: str,
                     test_fraction: float, seed: int, bucket_bits: int = 14) -> DataFrame:
    """Seeded split of ids within strata; all rows of an id share a side.

    An id's stratum is ``stratum`` on its first row by ``first_order``.  Each
    stratum sends round(fraction * ids) ids (half up) with the smallest
    ``xxhash64(seed, id)`` to 'test'.  The per-stratum rank is computed in hash
    buckets, so a stratum holding most ids still spreads over tasks.
    """
    ids = rows.groupBy(ident).agg(F.min_by(F.col(stratum), F.struct(*first_order)).alias("_stratum"))
    ids = ids.withColumn("_h", F.xxhash64(F.lit(seed), F.col(ident)))
    sizes = ids.groupBy("_stratum").agg(F.floor(F.count(F.lit(1)) * F.lit(test_fraction) + 0.5).alias("_k"))
    ranked = chunked_index(ids.withColumn("_sk", F.coalesce(F.col("_stratum").cast("string"), F.lit("\u0000null"))),
                           ["_sk"], ["_h", ident], F.shiftright("_h", 64 - bucket_bits), "_r")
    sides = (ranked.join(sizes, ranked["_stratum"].eqNullSafe(sizes["_stratum"]))
             .select(ident, F.when(F.col("_r") <= F.col("_k"), "test").otherwise("train").alias("split")))
    # rows that compress well look small enough to be sent whole to every executor
    return rows.join(sides.hint("merge"), ident)


def fit_impute_encode(train: DataFrame, size_col: str, category_col: str, code_col: str) -> dict[str, DataFrame]:
    """Statistics fitted on training rows: mean size, modal category (ties: least), sorted code list."""
    mean = train.agg(F.avg(size_col).alias("_size_mean"))
    mode = (train.where(F.col(category_col).isNotNull()).groupBy(category_col).agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.min_by(F.col(category_col), F.struct(-F.col("_n"), F.col(category_col))).alias("_mode")))
    codes = train.select(code_col).where(F.col(code_col).isNotNull()).distinct()
    codes = codes.withColumn("_idx", (F.row_number().over(Window.orderBy(code_col)) - 1).cast("int"))
    return {"scalars": mean.crossJoin(mode).crossJoin(codes.agg(F.count(F.lit(1)).alias("_n_codes"))),
            "codes": codes}


def apply_impute_encode(rows: DataFrame, fitted: dict[str, DataFrame], size_col: str, category_col: str,
                        code_col: str) -> DataFrame:
    """Fill size and category, add the 0-based code index (null if unseen) and its one-hot array.

    The code table is vocabulary-sized and the scalars one row, so both broadcast.
    """
    d = rows.crossJoin(F.broadcast(fitted["scalars"])).join(F.broadcast(fitted["codes"]), code_col, "left")
    onehot = F.transform(F.sequence(F.lit(0), F.col("_n_codes") - 1),
                         lambda i: F.when(i == F.col("_idx"), 1).otherwise(0))
    return (d.withColumn(f"{size_col}_filled", F.coalesce(F.col(size_col).cast("double"), F.col("_size_mean")))
            .withColumn(f"{category_col}_filled", F.coalesce(F.col(category_col), F.col("_mode")))
            .withColumn("tech_index", F.col("_idx"))
            .withColumn("tech_onehot", F.when(F.col("_n_codes") > 0, onehot).otherwise(F.array().cast("array<int>")))
            .drop("_size_mean", "_mode", "_n_codes", "_idx"))

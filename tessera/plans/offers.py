"""Jobs over stacked monthly job-offer files: ingest, statistics, split and encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import salary as ops
from tessera.operators.relational import intersect_keys, select_columns
from tessera.session import cut_lineage, scratch_path
from tessera.sources.job_offers import contract_ratio, ingest_offers, with_midpoints
from tessera.sources.sinks import write_table
from tessera.sources.tables import read_table

SPLIT_SEED = 20240101
LEVELS = ["trainee", "junior", "mid", "senior"]
NUMERIC = ["company_size", "salary_b2b_min", "salary_b2b_max", "salary_employment_min", "salary_employment_max"]


def offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_offers(read_table(spark, data_dir, "job_offers"))


def job_offers_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned offers as a table partitioned by year and read it back."""
    out = scratch_path(spark, "offers")
    write_table(offers(spark, data_dir), out, partition_by=["year"])
    return spark.read.parquet(out).select("offer_id", "year", "month", "company", "location", "technology",
                                          "seniority", "company_size", "salary")


def salary_impute_error(spark: SparkSession, data_dir: str) -> DataFrame:
    d = with_midpoints(read_table(spark, data_dir, "job_offers"))
    d = d.crossJoin(F.broadcast(contract_ratio(d)))
    both = d.where(F.col("b2b_mid").isNotNull() & F.col("emp_mid").isNotNull() & (F.col("emp_mid") > 0))
    err = F.col("emp_mid") * F.col("ratio") - F.col("b2b_mid")
    stats = both.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse"),
                     F.sum(err * err).alias("_sse"), F.var_pop("b2b_mid").alias("_var"))
    return stats.select("n", "mae", "mse", (1 - F.col("_sse") / (F.col("_var") * F.col("n"))).alias("r2"))


def offers_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.profile(read_table(spark, data_dir, "job_offers"), NUMERIC)


def technology_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.value_counts(offers(spark, data_dir), "technology", "offers")


def salary_by_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.group_summary(offers(spark, data_dir), "seniority", "salary")


def salary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.histogram(offers(spark, data_dir), "salary", 20)


def seniority_level():
    return (F.when(F.col("seniority") == "trainee", 0).when(F.col("seniority") == "junior", 1)
            .when(F.col("seniority") == "mid", 2).when(F.col("seniority") == "senior", 3))


def salary_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    d = offers(spark, data_dir).select("salary", "company_size", seniority_level().alias("seniority_level"),
                                       (12 * F.col("year") + F.col("month")).alias("month_index"))
    return ops.pairwise_correlations(d, ["salary", "company_size", "seniority_level", "month_index"])


def salary_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    d = offers(spark, data_dir).where(F.col("seniority").isin(LEVELS) & F.col("company_size").isNotNull())
    d = d.withColumn("band", ops.size_band(F.col("company_size")))
    bands = ["s1", "s2", "s3", "s4", "s5"]
    means = d.groupBy("seniority").pivot("band", bands).agg(F.avg("salary"))
    share = d.groupBy("seniority").agg(F.avg((F.col("band") == "s5").cast("double")).alias("offers_share_s5"))
    return (means.join(share, "seniority").withColumn("level", seniority_level().cast("int"))
            .select("seniority", "level", *bands, "offers_share_s5"))


def split_offers(rows: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    return ops.stratified_split(rows, "offer_id", ["year", "month"], "seniority", 0.2, seed)


def offers_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_offers(offers(spark, data_dir)).select("offer_id", "year", "month", "split")


def encoded_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split offers with size and seniority imputed and technology encoded, fitted on 'train'.

    Split and statistics read the rows many times, so both steps are written once.
    """
    rows = cut_lineage(split_offers(cut_lineage(offers(spark, data_dir))))
    fitted = ops.fit_impute_encode(rows.where(F.col("split") == "train"), "company_size", "seniority", "technology")
    return ops.apply_impute_encode(rows, fitted, "company_size", "seniority", "technology")


def offers_impute_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoded_offers(spark, data_dir).select("offer_id", "year", "month", "company_size_filled",
                                                  "seniority_filled", "tech_index", "tech_onehot")


def salary_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each salary column of each monthly file is empty or zero: which part of the salaries a file leaves out."""
    rows = read_table(spark, data_dir, "job_offers").distinct()
    names = select_columns(rows, "^salary_", ["double"]).columns
    long = rows.unpivot(["source_file"], names, "column_name", "value")
    stated = F.count(F.when(F.col("value") > 0, 1))
    return long.groupBy("source_file", "column_name").agg(F.count(F.lit(1)).alias("offers"), (F.count(F.lit(1)) - stated).alias("missing"))


def lasting_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers with a salary in both halves of a year: openings that stay hard to fill."""
    rows = offers(spark, data_dir)
    return intersect_keys(rows.where("month <= 6"), rows.where("month > 6"), ["offer_id", "year"])


_OFFERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM job_offers),
m AS (
  SELECT *, CAST(substr(source_file, 1, 4) AS INTEGER) AS year, CAST(substr(source_file, 5, 2) AS INTEGER) AS month,
         lower(trim(location, ' ')) AS loc,
         CASE WHEN salary_b2b_min IS NOT NULL AND salary_b2b_max IS NOT NULL THEN (salary_b2b_min + salary_b2b_max) / 2 END AS b2b_mid,
         CASE WHEN salary_employment_min IS NOT NULL AND salary_employment_max IS NOT NULL
              THEN (salary_employment_min + salary_employment_max) / 2 END AS emp_mid
  FROM d
), r AS (SELECT avg(b2b_mid / emp_mid) FILTER (WHERE b2b_mid IS NOT NULL AND emp_mid > 0) AS ratio FROM m),
o AS (
  SELECT offer_id, year, month, company, loc AS location, technology, seniority, company_size,
         coalesce(b2b_mid, emp_mid * ratio) AS salary FROM m, r WHERE coalesce(b2b_mid, emp_mid * ratio) IS NOT NULL
)"""

JOB_OFFERS_INGEST_SQL = _OFFERS_SQL + "\nSELECT * FROM o\n"

SALARY_IMPUTE_ERROR_SQL = _OFFERS_SQL + """
, e AS (SELECT emp_mid * ratio AS pred, b2b_mid AS act FROM m, r WHERE b2b_mid IS NOT NULL AND emp_mid > 0)
SELECT count(*) AS n, avg(abs(pred - act)) AS mae, avg((pred - act) ^ 2) AS mse,
       1 - sum((pred - act) ^ 2) / sum((act - (SELECT avg(act) FROM e)) ^ 2) AS r2 FROM e
"""

OFFERS_PROFILE_SQL = """
WITH l AS (
  SELECT 'company_size' AS column_name, CAST(company_size AS DOUBLE) AS v FROM job_offers
  UNION ALL SELECT 'salary_b2b_min', salary_b2b_min FROM job_offers
  UNION ALL SELECT 'salary_b2b_max', salary_b2b_max FROM job_offers
  UNION ALL SELECT 'salary_employment_min', salary_employment_min FROM job_offers
  UNION ALL SELECT 'salary_employment_max', salary_employment_max FROM job_offers
)
SELECT column_name, count(v) AS count, count(*) - count(v) AS missing, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       max(v) AS max FROM l GROUP BY column_name
"""

SALARY_GAPS_SQL = """
WITH d AS (SELECT DISTINCT * FROM job_offers),
l AS (UNPIVOT (SELECT source_file, coalesce(salary_b2b_min, 0) AS salary_b2b_min, coalesce(salary_b2b_max, 0) AS salary_b2b_max,
                      coalesce(salary_employment_min, 0) AS salary_employment_min, coalesce(salary_employment_max, 0) AS salary_employment_max FROM d)
      ON COLUMNS('^salary_') INTO NAME column_name VALUE v)
SELECT source_file, column_name, count(*) AS offers, count(*) FILTER (WHERE v <= 0) AS missing FROM l GROUP BY ALL
"""

LASTING_OFFERS_SQL = _OFFERS_SQL + """
SELECT offer_id, year FROM o GROUP BY ALL HAVING min(month) <= 6 AND max(month) > 6
"""

TECHNOLOGY_COUNTS_SQL = _OFFERS_SQL + """
SELECT technology, count(*) AS offers, 100.0 * count(*) / (SELECT count(*) FROM o) AS pct FROM o GROUP BY technology
"""

SALARY_BY_SENIORITY_SQL = _OFFERS_SQL + """
SELECT seniority, count(salary) AS n, avg(salary) AS mean, stddev_samp(salary) AS std, min(salary) AS min,
       quantile_cont(salary, 0.25) AS q25, quantile_cont(salary, 0.5) AS q50, quantile_cont(salary, 0.75) AS q75,
       max(salary) AS max FROM o GROUP BY seniority
"""

SALARY_HISTOGRAM_SQL = _OFFERS_SQL + """
, b AS (SELECT min(salary) AS lo, max(salary) AS hi, (max(salary) - min(salary)) / 20 AS w FROM o),
x AS (SELECT CAST(CASE WHEN hi = lo THEN 1 ELSE least(floor((salary - lo) / w) + 1, 20) END AS INTEGER) AS bin FROM o, b),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 21))
SELECT g.bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper,
       (SELECT count(*) FROM x WHERE x.bin = g.bin) AS n FROM g, b
"""

SALARY_CORRELATIONS_SQL = _OFFERS_SQL + """
, v AS (SELECT salary, CAST(company_size AS DOUBLE) AS company_size,
               CASE seniority WHEN 'trainee' THEN 0 WHEN 'junior' THEN 1 WHEN 'mid' THEN 2 WHEN 'senior' THEN 3 END AS seniority_level,
               12 * year + month AS month_index FROM o),
p AS (
  SELECT 'company_size' AS a, 'month_index' AS b, company_size AS x, month_index AS y FROM v
  UNION ALL SELECT 'company_size', 'salary', company_size, salary FROM v
  UNION ALL SELECT 'company_size', 'seniority_level', company_size, seniority_level FROM v
  UNION ALL SELECT 'month_index', 'salary', month_index, salary FROM v
  UNION ALL SELECT 'month_index', 'seniority_level', month_index, seniority_level FROM v
  UNION ALL SELECT 'salary', 'seniority_level', salary, seniority_level FROM v
)
SELECT a, b, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n,
       CASE WHEN var_pop(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) > 0
             AND var_pop(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) > 0
            THEN corr(y, x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) END AS r
FROM p GROUP BY a, b
"""

SALARY_PIVOT_SQL = _OFFERS_SQL + """
, s AS (SELECT seniority, salary, CASE WHEN company_size BETWEEN 1 AND 10 THEN 's1' WHEN company_size BETWEEN 11 AND 50 THEN 's2'
          WHEN company_size BETWEEN 51 AND 200 THEN 's3' WHEN company_size BETWEEN 201 AND 1000 THEN 's4'
          WHEN company_size > 1000 THEN 's5' END AS band
        FROM o WHERE seniority IN ('trainee', 'junior', 'mid', 'senior') AND company_size IS NOT NULL)
SELECT seniority, CAST(CASE seniority WHEN 'trainee' THEN 0 WHEN 'junior' THEN 1 WHEN 'mid' THEN 2 ELSE 3 END AS INTEGER) AS level,
       avg(salary) FILTER (WHERE band = 's1') AS s1, avg(salary) FILTER (WHERE band = 's2') AS s2,
       avg(salary) FILTER (WHERE band = 's3') AS s3, avg(salary) FILTER (WHERE band = 's4') AS s4,
       avg(salary) FILTER (WHERE band = 's5') AS s5, avg(CASE WHEN band = 's5' THEN 1.0 ELSE 0.0 END) AS offers_share_s5
FROM s GROUP BY seniority
"""


def offer_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month with files: offers that stayed from the month before, returned, are new, or have gone."""
    seen = read_table(spark, data_dir, "job_offers").select("offer_id", F.substring("source_file", 1, 6).alias("_m")).distinct()
    months = seen.groupBy("_m").agg(F.count(F.lit(1)).alias("offers")).withColumn("_k", F.row_number().over(Window.orderBy("_m")))
    last = F.lag("_k").over(Window.partitionBy("offer_id").orderBy("_k"))
    came = seen.join(months, "_m").withColumn("_last", last).groupBy("_m", "_k", "offers").agg(
        F.count_if(F.col("_last") == F.col("_k") - 1).alias("stayed"), F.count_if(F.col("_last") < F.col("_k") - 1).alias("returned"),
        F.count_if(F.col("_last").isNull()).alias("new"))
    before = F.lag("offers").over(Window.orderBy("_k"))  # one row per month
    return came.select(F.substring("_m", 1, 4).try_cast("int").alias("year"), F.substring("_m", 5, 2).try_cast("int").alias("month"), "offers", "stayed",
                       "returned", "new", F.coalesce(before - F.col("stayed"), F.lit(0)).alias("gone"))


OFFER_TURNOVER_SQL = """
WITH o AS (SELECT DISTINCT offer_id, left(source_file, 6) AS m FROM job_offers),
k AS (SELECT m, row_number() OVER (ORDER BY m) AS k FROM (SELECT DISTINCT m FROM o)),
x AS (SELECT offer_id, k FROM o JOIN k USING (m))
SELECT left(kk.m, 4)::INT AS year, substr(kk.m, 5, 2)::INT AS month,
       (SELECT count(*) FROM x WHERE x.k = kk.k) AS offers,
       (SELECT count(*) FROM x WHERE x.k = kk.k AND offer_id IN (SELECT offer_id FROM x y WHERE y.k = kk.k - 1)) AS stayed,
       (SELECT count(*) FROM x WHERE x.k = kk.k AND offer_id NOT IN (SELECT offer_id FROM x y WHERE y.k = kk.k - 1)
          AND offer_id IN (SELECT offer_id FROM x y WHERE y.k < kk.k - 1)) AS returned,
       (SELECT count(*) FROM x WHERE x.k = kk.k AND offer_id NOT IN (SELECT offer_id FROM x y WHERE y.k < kk.k)) AS new,
       (SELECT count(*) FROM x WHERE x.k = kk.k - 1 AND offer_id NOT IN (SELECT offer_id FROM x y WHERE y.k = kk.k)) AS gone
FROM k kk
"""


def offer_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A constant, the codes of six attributes and their 15 pairwise products, for models of interactions."""
    names = ["location", "technology", "seniority", "company_size", "year", "month"]
    rows = ingest_offers(read_table(spark, data_dir, "job_offers"))
    coded = rows
    for name in names:  # each code table has one row per value of the attribute
        order = Window.orderBy(F.col(name).isNull(), name)
        codes = rows.select(name).distinct().select(F.col(name).alias("_v"), (F.row_number().over(order) - 1).cast("long").alias(f"_{name}"))
        coded = coded.join(codes, F.col(name).eqNullSafe(F.col("_v"))).drop("_v")
    own = [F.col(f"_{n}") for n in names]
    products = [a * b for k, a in enumerate(own) for b in own[k + 1:]]
    return coded.select("offer_id", "year", "month", F.array(F.lit(1).cast("long"), *own, *products).alias("features"))

"""Monthly job-offer files stacked into one table, with a derived monthly salary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OFFER_COLS = ["offer_id", "year", "month", "company", "location", "technology", "seniority", "company_size", "salary"]


def _mid(lo: str, hi: str):
    return F.when(F.col(lo).isNotNull() & F.col(hi).isNotNull(), (F.col(lo) + F.col(hi)) / 2)


def with_midpoints(raw: DataFrame) -> DataFrame:
    """Distinct rows with year and month from the ``yyyyMM`` file name and both salary midpoints."""
    return (raw.dropDuplicates()
            .withColumn("year", F.substring("source_file", 1, 4).try_cast("int"))
            .withColumn("month", F.substring("source_file", 5, 2).try_cast("int"))
            .withColumn("location", F.lower(F.trim(F.col("location"))))
            .withColumn("b2b_mid", _mid("salary_b2b_min", "salary_b2b_max"))
            .withColumn("emp_mid", _mid("salary_employment_min", "salary_employment_max")))


def contract_ratio(offers: DataFrame) -> DataFrame:
    """One row: mean of b2b_mid / emp_mid over rows with both midpoints and emp_mid > 0."""
    both = F.col("b2b_mid").isNotNull() & F.col("emp_mid").isNotNull() & (F.col("emp_mid") > 0)
    return offers.agg(F.avg(F.when(both, F.col("b2b_mid") / F.col("emp_mid"))).alias("ratio"))


def ingest_offers(raw: DataFrame) -> DataFrame:
    """One salary per offer and month: the b2b midpoint, else the employment midpoint times the ratio."""
    d = with_midpoints(raw)
    d = d.crossJoin(F.broadcast(contract_ratio(d)))
    salary = F.coalesce(F.col("b2b_mid"), F.col("emp_mid") * F.col("ratio"))
    return d.withColumn("salary", salary).where(F.col("salary").isNotNull()).select(*OFFER_COLS)

"""From raw documents to token files: clean, deduplicate, decontaminate, mix and encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.benchmark_windows import drop_contaminated
from tessera.llm.fingerprint_links import keep_first
from tessera.llm.line_quality import keep_clean
from tessera.llm.mixing import repeat_documents
from tessera.llm.token_files import token_index
from tessera.llm.workspace import Workspace, documents


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Failing lines go, and documents that the rules reject."""
    return keep_clean(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group stays."""
    return keep_first(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a passage of the benchmark go."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents are repeated or left out until every source has its share of words."""
    return repeat_documents(docs)


def token_output(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of the mix, and where each document lies in them."""
    return token_index(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("token output", token_output),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again before the next."""
    docs, space = documents(spark, data_dir), Workspace(spark, "pipeline")
    for name, stage in STAGES:
        docs = space.save(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs

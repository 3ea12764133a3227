"""Parquet table loader: one file or folder per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | str) -> DataFrame:
    """The stored rows of a table as a stream.

    The path is a pattern: Spark takes a plain stream path for a folder, and the table may be a single file.
    """
    return spark.readStream.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]")

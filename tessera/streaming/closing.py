"""Ending a stream that holds rows back until its watermark has passed them.

A finite run would leave its last rows waiting.  A closable stream also reads a folder of its own;
one closing row there, with a time far ahead, moves the watermark past everything that waits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def closable(stream: DataFrame, folder: str) -> DataFrame:
    """The rows of ``stream`` and the closing row that ``folder`` may get."""
    spark = stream.sparkSession
    spark.createDataFrame([], stream.schema).write.mode("append").parquet(folder)
    return stream.unionByName(spark.readStream.schema(stream.schema).parquet(folder))


def run_to_end(spark: SparkSession, start: Callable[[], StreamingQuery], folder: str, row: tuple, schema: str) -> None:
    """Run a closable stream over all that is there, close it, and run it again for the rows that waited.

    Rows that arrive later count as late, so a closed stream is not to be continued.
    """
    start().awaitTermination()
    spark.createDataFrame([row], schema).write.mode("append").parquet(folder)
    start().awaitTermination()

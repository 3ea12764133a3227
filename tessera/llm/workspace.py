"""Tables that a job writes for itself in the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import scratch_path

#: Bytes of text that a task handles at once, so that memory does not grow with the rows of a batch.
SLICE_BYTES = 4 << 20


class Workspace:
    """A new folder of one run.  Saved tables cut lineage and survive lost executors."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.root = spark, scratch_path(spark, name)
        self._made: set[str] = set()

    def save(self, df: DataFrame, table: str, **options: str) -> DataFrame:
        path = f"{self.root}/{table}"
        df.write.options(**options).parquet(path)
        self._made.add(table)
        return self.spark.read.schema(df.schema).parquet(path)

    def numbered(self, rows: DataFrame, table: str = "numbered") -> tuple[DataFrame, str]:
        """The rows with a number of their own, and its column's name, which clashes with no other.

        Ids may be null or repeated; these numbers are not.  They are saved, so retries agree.
        """
        key = "_" * (1 + max(map(len, rows.columns)))
        return self.save(rows.withColumn(key, F.monotonically_increasing_id()), table), key

    def drop(self, table: str) -> None:
        """Delete a table that this workspace saved."""
        if table in self._made:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{table}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self._made.remove(table)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def as_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only id and UTF-8 bytes of the text (null text: empty), so tasks never carry other columns."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))


def as_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only id and text (null text: empty)."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def slices(batch: pa.RecordBatch, column: int = 1, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """A batch in parts of about ``size`` bytes in the given column, each of one row at least."""
    ends = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + size, "right")))
        yield batch.slice(start, end - start)
        start = end

"""Event logs flattened to one row per event: clean, deduplicate and order within cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CLEAN_COLS = ["case_id", "event_index", "position", "activity", "ts", "resource", "lifecycle", "result",
              "amount", "channel", "applicant_type"]


def clean_event_log(raw: DataFrame) -> DataFrame:
    """Distinct events with a time; activity trimmed and lower-cased; ``position`` 1.. by (ts, event_index).

    The position window is per case; cases are process instances of bounded length.
    """
    d = (raw.where(F.col("ts").isNotNull()).dropDuplicates()
         .withColumn("activity", F.lower(F.trim(F.col("activity")))))
    w = Window.partitionBy("case_id").orderBy("ts", "event_index")
    return d.withColumn("position", F.row_number().over(w).cast("int")).select(*CLEAN_COLS)

"""Web-server access log lines in common log format, with trailing text allowed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE_PATTERN = (r'^(\S+) (\S+) (\S+) \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{1,2}:\d{2}:\d{2} [+-]\d{4})\] '
                r'"(\S+) (\S+) (\S+)" (\d{3}) (\d+)')
TIME_FORMAT = "dd/MMM/yyyy:H:mm:ss Z"
REQUEST_COLS = ["ip", "client", "user", "ts", "method", "endpoint", "protocol", "status", "size"]


def parse_access_log(df: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Typed request rows; lines that do not match (including size '-') are dropped.

    The time is converted to UTC with its own offset.  ``keep`` carries extra
    input columns (for example the raw line) along.
    """
    text = F.col(line)
    groups = {name: F.regexp_extract(text, LINE_PATTERN, i + 1) for i, name in enumerate(
        ["ip", "client", "user", "time", "method", "endpoint", "protocol", "status", "size"])}
    parsed = df.where(text.rlike(LINE_PATTERN)).select(
        *(keep or []),
        groups["ip"].alias("ip"), groups["client"].alias("client"), groups["user"].alias("user"),
        F.try_to_timestamp(groups["time"], F.lit(TIME_FORMAT)).alias("ts"),
        groups["method"].alias("method"), groups["endpoint"].alias("endpoint"),
        groups["protocol"].alias("protocol"), groups["status"].cast("int").alias("status"),
        groups["size"].try_cast("bigint").alias("size"))
    # one-row generator: the filter below stays above the regex extraction
    return parsed.select(F.inline(F.array(F.struct(*[F.col(c) for c in parsed.columns])))).where(
        F.col("ts").isNotNull() & F.col("size").isNotNull())

"""File sources: delimited text, stacked monthly files, JSON, XES event logs, file manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_delimited(spark: SparkSession, path: str, sep: str = ",", header: bool = True,
                   schema: StructType | str | None = None, null_value: str | None = None,
                   skip_lines: int = 0) -> DataFrame:
    """Comma, semicolon or tab files with a header or supplied names, and an optional preamble.

    With ``skip_lines`` the first lines of each file (for example a direction line
    above the header) are dropped before CSV parsing, so ``schema`` is required.
    """
    if skip_lines == 0:
        reader = spark.read.option("sep", sep).option("header", str(header).lower())
        if null_value is not None:
            reader = reader.option("nullValue", null_value)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.csv(path)
    if schema is None:
        raise ValueError("a schema is needed when preamble lines are skipped")
    ddl = schema if isinstance(schema, str) else schema.simpleString()[len("struct<"):-1].replace(":", " ")
    lines = spark.read.text(path).select(F.col("value"), F.col("_metadata.file_path").alias("_f"),
                                         F.monotonically_increasing_id().alias("_i"))
    from pyspark.sql import Window
    numbered = lines.withColumn("_n", F.row_number().over(Window.partitionBy("_f").orderBy("_i")))
    drop = skip_lines + (1 if header else 0)
    opts = {"sep": sep}
    if null_value is not None:
        opts["nullValue"] = null_value
    body = numbered.where(F.col("_n") > drop)
    return body.select(F.from_csv("value", ddl, opts).alias("r")).select("r.*")


def read_many(spark: SparkSession, pattern: str, fmt: str = "csv", path_fields: dict[str, str] | None = None,
              **options) -> DataFrame:
    """Read all files matching a glob as one table; ``path_fields`` maps a column to a regex group on the file name."""
    df = spark.read.format(fmt).options(**options).load(pattern).withColumn("source_file", F.col("_metadata.file_name"))
    for name, regex in (path_fields or {}).items():
        df = df.withColumn(name, F.regexp_extract("source_file", regex, 1))
    return df


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None,
              multiline: bool = False) -> DataFrame:
    """JSON lines, or one nested document per file with ``multiline``."""
    reader = spark.read.option("multiLine", str(multiline).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


XES_TRACE_SCHEMA = (
    "string array<struct<_key:string,_value:string>>, "
    "event array<struct<string:array<struct<_key:string,_value:string>>, date:array<struct<_key:string,_value:string>>, "
    "int:array<struct<_key:string,_value:string>>, float:array<struct<_key:string,_value:string>>>>")


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """An XES file (plain or gzip) to one row per event with trace attributes attached.

    Each ``trace`` element is a row of the built-in XML source; its events are
    exploded with their position, and typed attributes become string maps.
    """
    traces = (spark.read.format("xml").option("rowTag", "trace").option("valueTag", "_text")
              .schema(XES_TRACE_SCHEMA).load(path))

    def as_map(col):
        return F.map_from_entries(F.transform(F.coalesce(col, F.array()), lambda kv: F.struct(kv["_key"], kv["_value"])))

    t = traces.select(as_map(F.col("string")).alias("trace_attrs"), F.posexplode("event").alias("seq", "e"))
    attrs = F.map_concat(as_map(F.col("e.string")), as_map(F.col("e.date")), as_map(F.col("e.int")), as_map(F.col("e.float")))
    ev = t.select(F.col("trace_attrs")["concept:name"].alias("case_id"), "seq", attrs.alias("attrs"), "trace_attrs")
    return ev.select("case_id", F.col("seq").cast("int"), F.col("attrs")["concept:name"].alias("activity"),
                     F.to_timestamp(F.col("attrs")["time:timestamp"]).alias("ts"),
                     F.col("attrs")["org:resource"].alias("resource"),
                     F.col("attrs")["lifecycle:transition"].alias("lifecycle"), "attrs", "trace_attrs")


def file_manifest(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """One (path, label) row per file under ``root``; the label is the parent folder name."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
             .load(root).select("path", "length"))
    return files.withColumn("label", F.element_at(F.split("path", "/"), -2))

"""Battle result payloads: JSON objects decoded with exact type checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_TEXT = ["attack_faction", "defend_faction"]
_INTS = {"attack_number_of_units": "attack_units", "defend_number_of_units": "defend_units", "winner": "winner"}
_TIMES = ["ets", "its"]
_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _type(v: Column, name: str) -> Column:
    return F.schema_of_variant(_field(v, name))


def decode_battles(df: DataFrame, payload: str = "payload", filled: tuple[str, ...] = ("ok",), keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed battle rows plus ``status``: bad_json, missing_field, bad_winner or ok.

    A field that is absent, null or of the wrong JSON type (text for the names and
    times, integer for the counts and winner, a parsable time) is missing.
    ``location`` may be null.  Typed fields are filled on rows whose status is in ``filled``.
    ``keep`` carries input columns along.

    The payload is parsed once into a variant column and each field's type and
    value are separate columns.  The decoded row leaves through a one-row
    generator (``inline``), so later filters on decoded fields stay above it
    instead of being pushed down and re-parsing the text once per reference.
    """
    v = F.col("_v")
    parsed = df.select("seq", *keep, F.try_parse_json(F.col(payload)).alias("_v"))
    names = ["location", *_TEXT, *_INTS, *_TIMES]
    typed = parsed.select("seq", *keep, F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False)).alias("_obj"),
                          *[F.schema_of_variant(F.variant_get(v, f"$.{n}", "variant")).alias(f"_t_{n}") for n in names],
                          *[F.try_variant_get(v, f"$.{n}", "string").alias(f"_s_{n}") for n in ["location", *_TEXT, *_TIMES]],
                          *[F.try_variant_get(v, f"$.{n}", "int").alias(f"_i_{n}") for n in _INTS])
    text = {n: F.when(F.col(f"_t_{n}") == "STRING", F.col(f"_s_{n}")) for n in _TEXT}
    ints = {out: F.when(F.col(f"_t_{n}").isin(_INTEGER_TYPES), F.col(f"_i_{n}")) for n, out in _INTS.items()}
    times = {n: F.when(F.col(f"_t_{n}") == "STRING", F.try_to_timestamp(F.col(f"_s_{n}"), F.lit(_TS_FORMAT)))
             for n in _TIMES}
    fields = typed.select("seq", *keep, "_obj", F.when(F.col("_t_location") == "STRING", F.col("_s_location")).alias("location"),
                          *[e.alias(n) for n, e in {**text, **ints, **times}.items()])
    present = F.lit(True)
    for n in [*text, *ints, *times]:
        present = present & F.col(n).isNotNull()
    status = (F.when(~F.col("_obj"), "bad_json").when(~present, "missing_field")
              .when(~F.col("winner").isin(1, 2), "bad_winner").otherwise("ok"))
    out = fields.withColumn("status", status)
    ok = F.col("status").isin(*filled)
    cols = ["location", *text, *ints, *times]
    row = F.struct(F.col("seq"), *[F.when(ok, F.col(n)).alias(n) for n in cols], F.col("status"), *[F.col(c) for c in keep])
    return out.select(F.inline(F.array(row)))


def battles(df: DataFrame) -> DataFrame:
    """The ok rows of :func:`decode_battles`."""
    return decode_battles(df).where(F.col("status") == "ok").drop("status")

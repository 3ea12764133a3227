"""Event-log documents (XES) held as text in a table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENT_SCHEMA = ("file_name string, trace_no int, event_no int, case_id string, claim_type string, activity string, ts timestamp, "
                "resource string, lifecycle string, cost double, readable boolean")


def _values(element: ElementTree.Element) -> dict[str, str | None]:
    """key and value of the direct children; of a repeated key the first counts."""
    out: dict[str, str | None] = {}
    for child in element:
        if child.get("key") is not None:
            out.setdefault(child.get("key"), child.get("value"))
    return out


def _time(text: str | None) -> dt.datetime | None:
    try:
        when = dt.datetime.fromisoformat(text.strip())
    except (AttributeError, ValueError):
        return None
    return when.replace(tzinfo=when.tzinfo or dt.timezone.utc).astimezone(dt.timezone.utc).replace(tzinfo=None)


def _number(text: str | None) -> float | None:
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def document_events(content: str | None) -> list[tuple] | None:
    """One tuple per event of a document, or None if it is not well-formed XML."""
    try:
        root = ElementTree.fromstring(content or "")
    except (ElementTree.ParseError, ValueError):
        return None
    named = lambda element, name: [e for e in element if isinstance(e.tag, str) and e.tag.rpartition("}")[2] == name]
    traces = [e for e in root.iter() if isinstance(e.tag, str) and e.tag.rpartition("}")[2] == "trace"]
    out = []
    for t, trace in enumerate(traces, 1):
        case = _values(trace)
        for k, event in enumerate(named(trace, "event"), 1):
            v = _values(event)
            out.append((t, k, case.get("concept:name"), case.get("claim_type"), v.get("concept:name"), _time(v.get("time:timestamp")),
                        v.get("org:resource"), v.get("lifecycle:transition"), _number(v.get("cost"))))
    return out


def parse_documents(files: DataFrame, name: str = "file_name", content: str = "content") -> DataFrame:
    """One row per event with its case's attributes; an unreadable document is one row with ``readable`` false."""
    columns = [field.split()[0] for field in EVENT_SCHEMA.split(", ")]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for file, text in zip(frame["file_name"], frame["content"]):
                events = document_events(text)
                rows = [(file, *[None] * 9, False)] if events is None else [(file, *e, True) for e in events]
                out = pd.DataFrame(rows, columns=columns)
                yield out.astype({"trace_no": "Int32", "event_no": "Int32", "ts": "datetime64[us]", "cost": "float64"})

    return files.select(F.col(name).alias("file_name"), F.col(content).alias("content")).mapInPandas(run, EVENT_SCHEMA)

"""Building small export tables inside tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

EXPORT_DDL = "line_no bigint, batch_no int, exported_at timestamp, source string, raw_json string"
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def lines(spark: SparkSession, docs, source: str, start_line: int = 1) -> DataFrame:
    """Export lines from documents (dicts are serialised, strings kept as given).

    Each entry is a document or a tuple ``(document, exported_at offset in
    hours[, source])``; line numbers count up from ``start_line``.
    """
    rows = []
    for i, entry in enumerate(docs):
        doc, hours, src = entry, i, source
        if isinstance(entry, tuple):
            doc, hours = entry[0], entry[1]
            src = entry[2] if len(entry) > 2 else source
        text = doc if isinstance(doc, str) else json.dumps(doc)
        at = T0 + dt.timedelta(hours=hours)
        rows.append((start_line + i, (at - T0).days, at, src, text))
    return spark.createDataFrame(rows, EXPORT_DDL)


def oid(h: str) -> dict:
    return {"$oid": h}


def date(v) -> dict:
    return {"$date": v}


def collect_sorted(df: DataFrame, *keys: str) -> list[dict]:
    rows = [r.asDict(recursive=True) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple((r[k] is None, r[k]) for k in keys))


def aggregated_columns(df: DataFrame) -> str:
    """The aggregation steps of the optimised plan as text, which name every column they move."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return "\n".join(line for line in plan.split("\n") if "Aggregate [" in line)


def planned_size(df: DataFrame) -> int:
    """The bytes that Spark expects of a table when it chooses how to join it."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def physical_plan(df: DataFrame) -> str:
    """The steps that Spark runs, as text."""
    return df._jdf.queryExecution().executedPlan().toString()

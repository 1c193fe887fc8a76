"""Which fields exported documents really contain, against the fixed schema."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType, VariantType

from docflat.config import Collection
from docflat.functions.schemas import FORM_DDL, SUBMISSION_DDL, compact


def declared_paths(ddl: str) -> set[str]:
    """Every path that a schema declares; an array's elements have its path and ``[]``."""
    found = set()

    def add(path: str, kind) -> None:
        found.add(path)
        if isinstance(kind, ArrayType):
            add(f"{path}[]", kind.elementType)
        elif isinstance(kind, StructType):
            for f in kind:
                add(f"{path}.{f.name}", f.dataType)
        elif isinstance(kind, VariantType):  # ids and dates that come in several forms
            found.add(f"{path}.$numberLong" if path.endswith("$date") else f"{path}.$oid" if path.endswith("_id") else path)

    for f in StructType.fromDDL(compact(ddl)):
        add(f.name, f.dataType)
    return found


def _fields(text: str | None) -> list[str]:
    """Paths and types in a JSON text, each once, as ``type path``."""
    found = set()
    try:
        waiting = [("", json.loads(text or "null", strict=False, parse_float=lambda _: 0.5))]
    except ValueError:
        return []
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            kind = "object"
            waiting += [(f"{path}.{k}" if path else k, v) for k, v in value.items()]
        elif isinstance(value, list):
            kind = "array"
            waiting += [(f"{path}[]", v) for v in value]
        else:
            kinds = {str: "string", bool: "boolean", int: "integer", float: "decimal"}
            kind = "null" if value is None else kinds[type(value)]
        found.add(f"{kind} {path}")
    return sorted(found - {"object "})  # the document itself


def fields(text: Column) -> Column:
    """The paths and types of a JSON text as an array of ``type path``."""

    @F.arrow_udf("array<string>")
    def listed(texts: pa.Array) -> pa.Array:
        return pa.array((_fields(t.as_py()) for t in texts), pa.list_(pa.string()))

    return listed(text)


def schema_drift(found: DataFrame, collection: Collection) -> DataFrame:
    """Every path and type that documents hold, and whether the fixed schema declares the path.

    ``found`` has the ``doc_id``, ``exported_at`` and :func:`fields` of every valid
    line, computed once. Most documents have one of few sets of fields, so sets are
    counted before they are taken apart.
    """
    times = found.groupBy("fields").agg(F.min("exported_at").alias("first"), F.max("exported_at").alias("last"))
    times = times.select(F.explode("fields").alias("field"), "first", "last").groupBy("field").agg(
        F.min("first").alias("first_exported_at"), F.max("last").alias("last_exported_at")
    )
    sets = found.groupBy("doc_id").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_set("fields")))).alias("fields"))
    counts = sets.groupBy("fields").agg(F.count("*").alias("n")).select(F.explode("fields").alias("field"), "n")
    counts = counts.groupBy("field").agg(F.sum("n").alias("documents"))
    known = sorted(declared_paths(FORM_DDL if collection.code == "f" else SUBMISSION_DDL))
    rows = counts.join(times, "field").select(
        F.lit(collection.name).alias("collection"), F.expr("substring(field, instr(field, ' ') + 1)").alias("path"), F.substring_index("field", " ", 1).alias("json_type"),
        "documents", "first_exported_at", "last_exported_at",
    )
    return rows.withColumn("in_schema", F.col("path").isin(known))

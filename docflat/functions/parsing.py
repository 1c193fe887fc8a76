"""Parsing documents so that one odd array element never costs the others.

Spark's JSON reader gives up a whole array of objects when one element is not
an object. Lines it reads cleanly, nearly all, keep that fast parse. A line it
flags is read again level by level: arrays of objects come out as texts first,
and each element is then parsed alone; one that is no object has null fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from docflat.functions.columns import once
from docflat.functions.schemas import CORRUPT_COLUMN, compact, with_corrupt_column


def _is_objects(kind) -> bool:
    return isinstance(kind, ArrayType) and isinstance(kind.elementType, StructType)


def _by_element(text: Column, kind: StructType) -> Column:
    """One JSON object read with every array of objects parsed element by element."""
    shallow = StructType([StructField(f.name, ArrayType(StringType()) if _is_objects(f.dataType) else f.dataType) for f in kind])
    if shallow == kind:
        return F.from_json(text, kind)

    def field(row: Column, f: StructField) -> Column:
        value = row.getField(f.name)
        if _is_objects(f.dataType):
            value = F.transform(value, lambda element: _by_element(element, f.dataType.elementType))
        return value.alias(f.name)

    return once(F.from_json(text, shallow), lambda row: F.when(row.isNotNull(), F.struct(*(field(row, f) for f in kind))))


def typed_document(text: Column | str, ddl: str, flagged: bool = False, careful: bool = True) -> Column:
    """A document's text as the struct that ``ddl`` declares, keeping every good array element.

    With ``flagged`` the result is a struct of that ``doc`` and ``mistyped``, which
    tells whether some value has another type than declared or the text is malformed.
    Where only that and the document's own fields count, pass ``careful`` false: arrays
    with an odd element are then null, and Spark has far less to plan.
    """
    text = F.col(text) if isinstance(text, str) else text
    parsed = F.from_json(text, with_corrupt_column(ddl), {"columnNameOfCorruptRecord": CORRUPT_COLUMN})
    by_element = _by_element(text, StructType.fromDDL(compact(ddl))) if careful else None

    def typed(doc: Column) -> Column:
        clean = doc.getField(CORRUPT_COLUMN).isNull()
        value = doc.dropFields(CORRUPT_COLUMN)
        if careful:
            value = F.when(clean, value).otherwise(by_element)
        return F.struct(value.alias("doc"), (~clean).alias("mistyped")) if flagged else value

    return once(parsed, typed)


def parsed_once(lines: DataFrame, parsed: Column, name: str, *others: Column) -> DataFrame:
    """Add a parsed column that later filters cannot duplicate.

    The optimizer pushes a filter below the projection that computes its
    inputs, repeating the expression in the filter. For a JSON parse that
    means parsing every document twice or more; produced by a generator
    instead, the parse stays a single evaluation and filters on it stay above. Named
    columns in ``others`` are added in the same way: whatever reads a whole text and is used more than once.

    Spark takes a generator's rows to be as large as the rows it reads. The parse has a
    column of its own below the generator, so those are wide already. Otherwise
    documents, and all that is read from them, would count as far smaller than they
    are, and joins would send whole tables through the driver as broadcasts.
    """
    held = lines.select("*", F.array(F.struct(parsed.alias(name), *others)).alias("_parsed"))
    return held.select(*lines.columns, F.inline_outer("_parsed"))


def with_document(lines: DataFrame, ddl: str) -> DataFrame:
    """Lines with their typed document ``doc``: as a document store holds it, or parsed from ``raw_json``."""
    return lines if "doc" in lines.columns else parsed_once(lines, typed_document("raw_json", ddl), "doc")


def one_object(text: Column | str) -> Column:
    """True when a text is one JSON object and nothing follows it."""
    text = F.col(text) if isinstance(text, str) else text
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(alone & F.ltrim(text).startswith("{"), F.lit(False))

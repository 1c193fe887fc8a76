"""Column expressions shared by every table: all built-in, JVM-side functions.

Nothing here evaluates Python per row; each helper returns a ``Column`` that
stays inside whole-stage code generation where Spark supports it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer part of a number written as text: optional spaces, optional sign,
# digits, an optional fraction, optional spaces ("2.5" gives 2, " 3 " gives 3).
ORDER_PATTERN = r"^\s*([+-]?\d+)(\.\d+)?\s*$"

# A plain decimal number after trimming: optional sign, digits, optional
# fraction. Thousands separators and words such as "NA" do not parse.
NUMBER_PATTERN = r"^[+-]?\d+(\.\d+)?$"

# The largest epoch milliseconds that Spark's microseconds can hold.
_MAX_MILLIS = 9223372036854775

_INTEGER_VARIANTS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """An expression over a value that is computed once per row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def oid(c: Column | str) -> Column:
    """The hex text inside an ``{"$oid": ...}`` wrapper; null stays null."""
    return col_of(c).getField("$oid")


def doc_id(wrapper: Column | str) -> Column:
    """A document's own id: the ``$oid`` text when it is a JSON string, else null."""
    v = col_of(wrapper).getField("$oid")
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def variant_oid(v: Column | str) -> Column:
    """An id that is either ``{"$oid": text}`` or a plain string, read as variant."""
    v = col_of(v)
    kind = F.schema_of_variant(v)
    return (
        F.when(kind == "STRING", F.try_variant_get(v, "$", "string"))
        .when(kind.startswith("OBJECT"), doc_id(F.struct(F.try_variant_get(v, "$['$oid']", "variant").alias("$oid"))))
    )


def _millis_to_instant(ms: Column) -> Column:
    return F.when(ms.between(-_MAX_MILLIS, _MAX_MILLIS), F.timestamp_millis(ms))


def iso_instant(text: Column) -> Column:
    """ISO-8601 text to an instant; text without an offset is read as UTC."""
    date_only = text.rlike(r"^\s*\d{4}-\d{2}-\d{2}\s*$")
    has_offset = text.rlike(r"\d{2}:\d{2}(:\d{2}(\.\d+)?)?\s*(Z|z|[+-]\d{2}(:?\d{2})?)\s*$")
    normalised = (
        F.when(date_only, F.concat(F.trim(text), F.lit("T00:00:00Z")))
        .when(has_offset, text)
        .otherwise(F.concat(F.trim(text), F.lit("Z")))
    )
    # Spark would read a time alone as today's.
    return F.when(text.rlike(r"^\s*\d{4,}-\d{1,2}-\d{1,2}"), normalised.try_cast("timestamp"))


def date_value(wrapper: Column | str) -> Column:
    """Instant held by an Extended JSON ``{"$date": ...}`` wrapper.

    A JSON integer or ``{"$numberLong": text}`` is epoch milliseconds, a
    string is ISO-8601 (no offset means UTC); any other payload is null.
    The payload's kind and text are used many times, so they are read once.
    """
    v = col_of(wrapper).getField("$date")
    as_long = F.try_variant_get(v, "$", "bigint")
    number_long = F.try_variant_get(v, "$['$numberLong']", "string")

    def instant(payload: Column) -> Column:
        kind = payload.getField("kind")
        return (
            F.when(kind == "STRING", iso_instant(payload.getField("text")))
            .when(kind.isin(*_INTEGER_VARIANTS), _millis_to_instant(as_long))
            .when(
                kind.startswith("OBJECT"),
                _millis_to_instant(F.regexp_extract(number_long, r"^\s*(-?\d{1,19})\s*$", 1).try_cast("bigint")),
            )
        )

    # Beside a generator Spark drops aliases inside expressions, so the fields are named by literals.
    payload = F.named_struct(F.lit("kind"), F.schema_of_variant(v), F.lit("text"), F.try_variant_get(v, "$", "string"))
    return once(payload, instant)


def order_int(text: Column | str) -> Column:
    """Integer part of an order written as text, else null ("2.5" gives 2)."""
    return F.regexp_extract(col_of(text), ORDER_PATTERN, 1).try_cast("int")


def stripped(text: Column | str) -> Column:
    """Text without white space around it: blanks, tabs and line breaks."""
    return F.regexp_replace(col_of(text), r"^\s+|\s+$", "")


def parse_number(text: Column | str) -> Column:
    """A trimmed decimal number as double, null when the text is not one."""
    t = stripped(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def normalise_value(text: Column | str) -> Column:
    """Answer text compared without surrounding white space or case."""
    return F.lower(stripped(text))


def non_blank(text: Column | str) -> Column:
    """True when a value has something besides white space."""
    c = col_of(text)
    return c.isNotNull() & c.rlike(r"\S")


def clean_label(c: Column | str) -> Column:
    """A collection label as compared: trimmed and lower-cased."""
    return F.lower(F.trim(col_of(c)))

"""Unnesting nested arrays into child tables.

A child table walks an array path from the document down, carrying the keys
of every ancestor and a 0-based position per level, then projects the
element's fields. *Inner* levels drop a parent whose array is null or empty;
*outer* levels keep one placeholder row with a null position instead.

Each level is one ``select`` with a generator, so the whole path stays a
single narrow stage: no shuffle, no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unnest(
    df: DataFrame,
    array: Column | str,
    pos: str,
    element: str,
    keep: Sequence[str | Column] = (),
    outer: bool = False,
) -> DataFrame:
    """One row per element of ``array`` with its position and the kept columns.

    Inner unnesting is written as an outer generator plus a non-null position
    filter: the result is the same, and the optimizer then keeps a single
    evaluation of an array that comes straight from ``from_json``.
    """
    arr = F.col(array) if isinstance(array, str) else array
    generated = df.select(*keep, F.posexplode_outer(arr).alias(pos, element))
    return generated if outer else generated.where(F.col(pos).isNotNull())


def unnest_inner(df, array, pos, element, keep=()):
    """Elements of an array; parents with a null or empty array give no row."""
    return unnest(df, array, pos, element, keep, outer=False)


def unnest_outer(df, array, pos, element, keep=()):
    """Elements of an array; a null or empty array gives one placeholder row."""
    return unnest(df, array, pos, element, keep, outer=True)


def fields(struct_col: str, names: Sequence[str], renames: dict[str, str] | None = None) -> list[Column]:
    """Project struct fields as top-level columns, optionally renamed."""
    renames = renames or {}
    return [F.col(struct_col).getField(n).alias(renames.get(n, n)) for n in names]


def any_present(*cols: str) -> Column:
    """True when at least one of the columns is non-null."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNotNull()
    return cond

"""Helpers that several operators of this package use."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, StringType

from docflat.config import fresh_dir, work_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """The frame computed once and kept in the shared checkpoint folder."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The frame written once as a table in the shared work folder and read back."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def joined_digests(df: DataFrame, key: str, text: str, separator: str) -> DataFrame:
    """SHA-256, as lowercase hex, of each key's texts in order with a separator between them.

    A key's rows must lie together and in order, as ``repartition(key)`` and
    ``sortWithinPartitions(key, ...)`` leave them. They pass through one task and are never gathered.
    """
    kind, between = df.schema[key].dataType, separator.encode()
    schema = pa.schema([(key, to_arrow_type(kind)), ("sha256", pa.string())])

    def run(batches):
        current, digest = None, None
        for batch in batches:
            done = []
            for value, part in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                if digest and value == current:
                    digest.update(between)
                else:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = value, hashlib.sha256()
                digest.update(part.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], f.type) for i, f in enumerate(schema)], schema=schema)
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([current], schema[0].type), pa.array([digest.hexdigest()])], schema=schema)

    return df.select(key, text).mapInArrow(run, f"`{key}` {kind.simpleString()}, sha256 string")


def rekeyed(df: DataFrame, *keys: str) -> DataFrame:
    """The frame with the same keys as newly computed values.

    A frame that was just grouped by its keys would be joined as it lies, and
    every row of a hot key on the other side would go to one task. With computed
    keys Spark deals out both sides, and adaptive execution can split hot keys.
    """
    def same(field) -> Column:
        column = F.col(field.name)
        if isinstance(field.dataType, StringType):
            return F.concat(column, F.lit(""))
        if isinstance(field.dataType, BinaryType):
            return F.concat(column, F.lit(b""))
        return column.bitwiseXOR(F.lit(0).cast(field.dataType))

    return df.withColumns({k: same(df.schema[k]) for k in keys})


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """An expression over a value that is computed once per row.

    Catalyst may write an expression out wherever it is used, also inside a
    lambda that runs for every element; a lambda's own variable stays a value.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


#: Elements that :func:`running` works on at once.
RUN = 256


def running(items: Column, start: Column, nothing: Column, step: Callable[[Column, Column], Column]) -> Column:
    """What ``step`` gives out for each element of an array, carrying a state along.

    ``step(state, element)`` returns a struct of the next ``state`` and an array
    ``out``; ``nothing`` is an empty array of that type. A plain aggregate would copy
    all it has given out at every element; here that happens within blocks, so
    the time grows in proportion to the array.
    """
    def carried(first: Column, parts: Column, empty: Column, use: Callable[[Column, Column], Column]) -> Column:
        return F.aggregate(parts, F.struct(first.alias("state"), empty.alias("out")), lambda a, x: with_value(
            use(a["state"], x), lambda r: F.struct(r["state"].alias("state"), F.concat(a["out"], r["out"]).alias("out"))
        ))

    def blocks(elements: Column) -> Column:
        def block(state: Column, number: Column) -> Column:
            done = carried(state, F.slice(elements, number * RUN + 1, F.lit(RUN)), nothing, step)
            return with_value(done, lambda r: F.struct(r["state"].alias("state"), F.array(r["out"]).alias("out")))

        numbers = F.sequence(F.lit(0), F.floor((F.size(elements) - 1) / RUN).cast("int"))
        return F.flatten(carried(start, numbers, F.slice(F.array(nothing), 2, 1), block)["out"])

    return with_value(items, lambda elements: F.when(F.size(elements) > 0, blocks(elements)).otherwise(nothing))


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``edges`` has two long columns ``a`` and ``b`` in any order; the result has
    ``node`` and ``root`` for every node with a link to another one. In each
    round all nodes first hand their larger neighbours, then their smaller ones,
    to the smallest neighbour, until only stars around the roots are left. No
    node's neighbours are gathered, and the rounds grow with the logarithm of
    the longest chain.
    """
    def oriented(df: DataFrame) -> DataFrame:
        """Each link once, from the larger to the smaller node."""
        return df.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    current = checkpointed(oriented(edges))
    before = state(current)
    while before[0]:
        both = current.union(current.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(rekeyed(smallest, "a"), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = checkpointed(oriented(larger))
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(rekeyed(smallest, "a"), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        current = checkpointed(oriented(smaller.union(smallest)))
        after = state(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)

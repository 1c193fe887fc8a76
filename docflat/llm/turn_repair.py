"""Repair of conversations whose turns are damaged.

A sound conversation is empty, or an optional system turn followed by pairs of a
user's and an assistant's turn. Turns are kept, deleted, given the other role or
inserted so that this holds at the least cost. Branch and bound finds the edits:
prefixes of edits are explored depth first on an explicit stack, and one is given
up when its cost and the least that the remaining turns can cost reach the best
repair found, or when an earlier prefix came to the same point as cheaply.

Only a short code per turn is gathered to search a conversation; its texts pass
through a task one after the other, however long the conversation is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

# What an edit costs. A turn that ends in the middle costs 1 more unless it is deleted.
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1

# Points of the pattern: at the start, after the system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
# The one point that an inserted turn, or one with a new role, leads to.
MADE = (USER, USER, ASSISTANT, USER)
COMPLETE = (START, ASSISTANT)

# A turn's code: its role's initial (x: no known one), in upper case where the text is cut off, or d where it must go.
MUST_GO = "d"

WHITE = r"\x20\x09-\x0D"
# Two initials of neighbouring turns that may follow each other.
LEGAL = {"su", "ua", "au"}


def _bounds(codes: str) -> list[int]:
    """The least cost of the turns from each place on, whatever point the ones before it lead to."""
    least = [0, INSERT * 2, INSERT, 0]
    bounds = [0]
    for code in reversed(codes):
        costs = []
        for at in range(4):
            cost = DELETE + least[at]
            if code != MUST_GO:
                cut = TRUNCATED * code.isupper()
                cost = min(cost, REROLE + cut + least[MADE[at]])
                if code.lower() in FOLLOWS[at]:
                    cost = min(cost, cut + least[FOLLOWS[at][code.lower()]])
            costs.append(cost)
        least = [min(costs[at], INSERT + costs[MADE[at]], 2 * INSERT + costs[MADE[MADE[at]]]) for at in range(4)]
        bounds.append(min(least))
    return bounds[::-1]


def cheapest_edits(codes: str) -> tuple[int, str]:
    """The least cost of a repair and its edits' initials, the first in ASCII order of equally cheap ones.

    Edits are tried in ASCII order, so of two prefixes that lead to the same point at
    the same cost the earlier one wins, and each point's table entry is just a cost.
    """
    n, bounds = len(codes), _bounds(codes)
    # Any point is one insertion from the start at most, so a repair this cheap exists.
    best, audit = bounds[0] + INSERT + 1, ""
    reached = [best] * (4 * (n + 1))
    path = bytearray()
    stack = [(0, START, 0, 0, 0)]  # turns done, point, cost, edits before, last edit
    while stack:
        done, at, cost, length, edit = stack.pop()
        if cost + bounds[done] >= best or cost >= reached[4 * done + at]:
            continue
        reached[4 * done + at] = cost
        del path[max(0, length - 1) :]
        if length:
            path.append(edit)
        if done == n and at in COMPLETE:
            best, audit = cost, path.decode()
            continue
        branches = [(done, MADE[at], cost + INSERT, length + 1, ord("I"))]
        if done < n:
            code = codes[done]
            branches.insert(0, (done + 1, at, cost + DELETE, length + 1, ord("D")))
            if code != MUST_GO:
                cut = TRUNCATED * code.isupper()
                if code.lower() in FOLLOWS[at]:
                    branches.append((done + 1, FOLLOWS[at][code.lower()], cost + cut, length + 1, ord("K")))
                branches.append((done + 1, MADE[at], cost + REROLE + cut, length + 1, ord("R")))
        stack += reversed(branches)
    return best, audit


@lru_cache(maxsize=100_000)
def _short(codes: str) -> tuple[int, str]:
    """Short conversations often have the same faults."""
    return cheapest_edits(codes)


def _repair(codes: pa.Array, keys: pa.Array) -> pa.Array:
    """Faults and repair of each conversation from its turns' codes and content keys."""
    found = []
    for i, text in enumerate(codes.to_pylist()):
        roles, faults = text[::2], text[1::2]
        first = np.zeros(len(roles), bool)
        first[np.unique(keys[i].values.to_numpy(), return_index=True)[1]] = True
        faults = "".join(f if f == "b" or new else "d" for f, new in zip(faults, first))
        turns = "".join(MUST_GO if f in "bd" else r.upper() if f == "t" else r for r, f in zip(roles, faults))
        cost, audit = (_short if len(turns) <= 32 else cheapest_edits)(turns)
        illegal = sum(a + b not in LEGAL for a, b in zip(roles, roles[1:]))
        found.append((faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit))
    names = ["blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    kinds = [pa.int64()] * 5 + [pa.string()]
    columns = list(zip(*found)) or [[]] * 6
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _turns(df: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The columns in use, with a key of each turn's role and text that also orders turns of one number."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    rows = df.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    return rows.withColumn("key", F.xxhash64("role", "text"))


def find_repairs(
    df: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Faults and the cheapest repair of every conversation.

    Returns ``id_col`` and the longs ``gaps`` (numbers missing between the first and
    last turn), ``blank`` (turns without text), ``duplicate`` (role and text of an
    earlier turn), ``truncated`` (no ``.``, ``!`` or ``?`` at the end), ``illegal``
    (neighbours whose roles can't follow each other), ``cost``, and ``audit``: the
    initials of the edits Delete, Insert, Keep and Rerole in order. A turn counts
    under its first fault only; blank and duplicate ones must be deleted.

    Turns go by number, those without one first; rows that share a number go by a hash
    of their content. A null role or text counts as empty, a repeated row as a duplicate,
    and rows without an id as one conversation. A very long conversation costs time in
    proportion to its turns. No rows give no rows.
    """
    initial = F.substring("role", 1, 1)
    fault = (
        F.when(~F.col("text").rlike(f"[^{WHITE}]"), "b").when(~F.col("text").rlike(rf"[.!?][{WHITE}]*\z"), "t").otherwise("k")
    )
    code = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("x"), fault)
    rows = _turns(df, id_col, turn_col, role_col, text_col).select("id", F.struct("turn", "key", code.alias("code")).alias("turn"))
    gathered = rows.groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    numbers = F.filter(F.col("turns.turn"), lambda t: t.isNotNull())
    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))

    @F.arrow_udf("struct<blank: bigint, duplicate: bigint, truncated: bigint, illegal: bigint, cost: bigint, audit: string>")
    def repair(codes: pa.Array, keys: pa.Array) -> pa.Array:
        return _repair(codes, keys)

    repairs = repair(F.array_join("turns.code", ""), F.col("turns.key"))
    found = gathered.select("id", F.coalesce(gaps, F.lit(0)).cast("bigint").alias("gaps"), repairs.alias("found"))
    return found.select(F.col("id").alias(id_col), "gaps", "found.*")


def _edited(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's edits, which come first, to its turns as they pass."""
    audit, conversation, step, position, last = "", None, 0, 0, ""
    made: list[tuple] = []

    def add(role: str, text: str, edit: str) -> None:
        nonlocal position, last
        made.append((conversation, position, role, text, edit))
        position, last = position + 1, role[:1]

    def insert() -> None:
        nonlocal step
        while audit[step : step + 1] == "I":
            add("assistant" if last == "u" else "user", "", "insert")
            step += 1

    for batch in batches:
        for id_, edits, role, text in zip(*(batch[c].to_pylist() for c in ("id", "audit", "role", "text"))):
            if edits is not None:
                insert()
                audit, conversation, step, position, last = edits, id_, 0, 0, ""
                continue
            insert()
            if audit[step] == "K":
                add(role, text, "keep")
            elif audit[step] == "R":
                add("assistant" if last == "u" else "user", text, "rerole")
            step += 1
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(list(zip(*made)) or [[]] * 5, schema)], schema=schema)
        made.clear()
    insert()
    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(list(zip(*made)) or [[]] * 5, schema)], schema=schema)


def repaired_turns(
    df: DataFrame, repairs: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """The turns of every conversation after its repair.

    ``repairs`` is what :func:`find_repairs` returns for the same rows. Returns
    ``id_col``, ``position`` (from 0), ``role``, ``text`` and ``edit`` (keep, rerole or
    insert). A conversation's turns lie together and in order.
    """
    rows = _turns(df, id_col, turn_col, role_col, text_col).withColumn("audit", F.lit(None).cast("string"))
    edits = repairs.select(F.col(id_col).alias("id"), "audit")
    both = rows.unionByName(edits, allowMissingColumns=True).repartition("id")
    both = both.sortWithinPartitions("id", F.col("audit").isNull(), "turn", "key").select("id", "audit", "role", "text")
    kind = both.schema["id"].dataType
    schema = pa.schema([("id", to_arrow_type(kind)), ("position", pa.int64()), *((c, pa.string()) for c in ("role", "text", "edit"))])
    turns = both.mapInArrow(lambda b: _edited(b, schema), f"id {kind.simpleString()}, position bigint, role string, text string, edit string")
    return turns.withColumnRenamed("id", id_col)

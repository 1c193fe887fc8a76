"""The trie of all prefixes that conversations share.

Identical conversations are collapsed into one weighted sequence first, with a list
of the conversations that end there. Sequences that are a proper prefix of another
one drop out as leaves by an anti-join, and every node of the trie is an aggregate
over the weighted sequences that run through it.

Turns are compared by a digest of their role and text, so texts never move. A
conversation's turns pass through a task one after the other and are never gathered.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from docflat.llm.shared import rekeyed, stored

ROOT = hashlib.md5(b"").digest()


class PrefixTrie(NamedTuple):
    """``nodes`` has a row per node, ``ends`` one per conversation with the ``node`` it ends in."""

    nodes: DataFrame
    ends: DataFrame


def _paths(turns: DataFrame) -> DataFrame:
    """Every prefix of every conversation, the empty one included.

    ``turns`` has ``id, turn, key, chars``, a conversation's rows together and in
    order; a null key is no turn and only names a conversation. ``before`` counts the characters before a node's last turn.
    """
    kind = turns.schema["id"].dataType
    columns = ["id", "node", "above", "depth", "before", "chars", "last"]
    kinds = [to_arrow_type(kind), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]

    def run(batches):
        rows: list[list] = []
        current, chain, before, started = None, None, 0, False

        def flush(keep: int) -> pa.RecordBatch:
            done = rows[: len(rows) - keep]
            del rows[: len(done)]
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in done], k) for i, k in enumerate(kinds)], names=columns)

        for batch in batches:
            for id_, key, chars in zip(*(batch[c].to_pylist() for c in ("id", "key", "chars"))):
                if not started or id_ != current:
                    current, chain, before, started = id_, hashlib.md5(), 0, True
                    rows.append([id_, ROOT, None, 0, 0, 0, True])
                if key is not None:
                    rows[-1][6] = False
                    chain.update(key)
                    rows.append([id_, chain.digest(), rows[-1][1], rows[-1][3] + 1, before, chars, True])
                    before += chars
            yield flush(keep=1)  # the next batch may go on with the last conversation
        yield flush(keep=0)

    return turns.mapInArrow(run, f"id {kind.simpleString()}, node binary, above binary, depth bigint, before bigint, chars bigint, last boolean")


def prefix_trie(
    df: DataFrame, ids: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
    text_col: str = "text",
) -> PrefixTrie:
    """The trie over all conversations; ``ids`` names more of them, which may have no turns.

    Columns of ``nodes``: ``node`` and ``above``, keys of the node and the one above it
    (null for the root); ``id_col``, the smallest id of its members, the conversations
    that begin with it; ``depth``; the parent's ``parent_<id_col>``; ``n_convs``,
    its members; ``n_children``; ``n_leaves``, nodes without children from here on down; and
    ``saved_chars``: characters that need not be read again when every prefix is read
    once, over all nodes from here on down.

    Turns go by number, null first; rows that share a number go by a digest of their
    content. A null role or text counts as empty, repeated rows as turns of their own, and
    rows without an id as nothing. Empty tables give no nodes.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    key = F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    turns = df.select(
        F.col(id_col).alias("id"), F.col(turn_col).cast("bigint").alias("turn"), key.alias("key"), F.char_length(text).cast("bigint").alias("chars")
    )
    if ids is not None:
        turns = turns.unionByName(ids.select(F.col(id_col).alias("id")), allowMissingColumns=True)
    turns = turns.where("id IS NOT NULL").repartition("id").sortWithinPartitions("id", "turn", "key").select("id", "key", "chars")
    paths = stored(_paths(turns), "conversation-paths")

    # Whole conversations that are equal count as one sequence, under their smallest id.
    ends = paths.where("last").select("id", "node", (F.col("before") + F.col("chars")).alias("total"))
    sequences = ends.groupBy("node").agg(F.count("*").alias("weight"), F.min("id").alias("id"), F.max("total").alias("total"))
    leaves = sequences.join(paths.where("NOT last").select("node").distinct(), "node", "left_anti").select("id", F.lit(1).alias("leaf"))
    sequences = sequences.drop("node").join(leaves, "id", "left")
    prefixes = paths.drop("last").join(sequences, "id")

    nodes = prefixes.groupBy("node").agg(
        F.min("id").alias("id"), F.max("above").alias("above"), F.max("depth").alias("depth"), F.max("before").alias("before"),
        F.sum("weight").alias("n_convs"), F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"),
        F.sum(F.col("weight") * (F.col("total") - F.col("before"))).alias("read"),
    )
    nodes = stored(nodes, "conversation-nodes")
    # Each node's text is read once: with the sequence of its smallest id, which owns the end of its own path.
    owned = nodes.groupBy("id").agg(F.min("before").alias("owned_from"))
    once = prefixes.select("id", "node", "before", "total").join(owned, "id").groupBy("node").agg(
        F.sum(F.col("total") - F.greatest("before", "owned_from")).alias("once")
    )
    children = nodes.where("above IS NOT NULL").groupBy(F.col("above").alias("node")).agg(F.count("*").alias("n_children"))
    parents = rekeyed(nodes.select(F.col("node").alias("above"), F.col("id").alias("parent")), "above")
    found = nodes.join(once, "node", "left").join(children, "node", "left").join(parents, "above", "left").select(
        "node", "above", F.col("id").alias(id_col), "depth", F.col("parent").alias(f"parent_{id_col}"), "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"), F.col("n_leaves").cast("bigint").alias("n_leaves"),
        (F.col("read") - F.coalesce("once", F.lit(0))).alias("saved_chars"),
    )
    return PrefixTrie(found, ends.select(F.col("id").alias(id_col), "node"))

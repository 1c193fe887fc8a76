"""Benchmark items inside training documents, by size-partitioned MinHash containment.

Items are short and documents can be very long, so the share of an item's word
shingles that a document holds is searched, not their resemblance. Items are
partitioned by their number of shingles. The size of a partition sets how many
minimum hashes its items keep: one more than the shingles that a document may
lack, so that a document with enough of an item always holds one of its minima.
Documents that hold a minimum are checked against the item's shingles themselves.
All work uses Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docflat.llm.shared import checkpointed, with_value

#: Items of more shingles keep this many minima; a document that holds 0.8 of such
#: an item lacks them all with a probability of 0.2 to this power.
MOST_MINIMA = 64
#: Items with no more text than this are sent to all tasks; others are joined by a shuffle.
SENT_BYTES = 4_000_000


def words(text: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _runs(words: Column, length: int, use: Callable[..., Column]) -> Column:
    """The distinct values of a function of each run of ``length`` words; of the whole if it is shorter."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - length, F.lit(0)))
    return F.array_distinct(F.transform(starts, lambda i: use(*(F.get(words, i + k) for k in range(length)))))


def _prepared(items: DataFrame, item_col: str, text_col: str, length: int, share: float) -> DataFrame:
    """Every item with its distinct shingles and the minima that its size partition sets."""
    parts = with_value(words(F.col(text_col)), lambda w: F.when(F.size(w) > 0, F.struct(
        _runs(w, length, lambda *run: F.concat_ws(" ", *run)).alias("shingles"), F.array_sort(_runs(w, length, F.xxhash64)).alias("hashes")
    )))
    named = items.select(F.col(item_col), parts.alias("_parts")).where("_parts IS NOT NULL")
    # Partitions hold sizes from one power of two up to the next.
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size("_parts.shingles"))) + 1) - 1
    minima = F.least(F.floor(largest * (1 - share) + 1e-9) + 1, F.lit(MOST_MINIMA)).cast("int")
    return named.select(item_col, F.col("_parts.shingles").alias("_shingles"), F.slice("_parts.hashes", F.lit(1), minima).alias("_minima"))


def find_contained(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    length: int = 5,
    share: float = 0.8,
) -> DataFrame:
    """Documents that hold at least ``share`` of an item's distinct shingles.

    Returns one row per document and item: ``id_col``, ``item_col`` and
    ``containment``. Words are compared in lower case without punctuation. An
    item shorter than a shingle counts as one, and is searched as a run of its own
    words; items and documents without words match nothing. Rows that repeat are
    each reported. Documents are hashed once, however many items there are, and only
    hashes are compared until a document is known to hold one of an item's minima.
    """
    prepared = _prepared(items, item_col, item_text_col, length, share).withColumnRenamed(item_col, "_item")
    size = F.size(words(F.col(item_text_col)))
    amount, short = items.agg(F.sum(F.octet_length(item_text_col)), F.collect_set(F.when((size > 0) & (size < length), size))).first()
    sent = F.broadcast if (amount or 0) <= SENT_BYTES else lambda small: small
    key = F.xxhash64(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")))
    held = with_value(words(F.col(text_col)), lambda w: F.when(F.size(w) > 0, F.array_distinct(
        F.concat(*(_runs(w, n, F.xxhash64) for n in [*sorted(short), length]))
    ) if short else _runs(w, length, F.xxhash64)))
    # An outer step keeps Spark from adding a null check that hashes every text twice.
    hashes = docs.select(key.alias("_key"), F.explode_outer(held).alias("_hash"))
    met = hashes.join(sent(prepared.select("_item", F.explode("_minima").alias("_hash"))), "_hash")
    candidates = checkpointed(met.select("_key", "_item").distinct())
    texts = docs.select(F.col(id_col).alias("_id"), key.alias("_key"), F.col(text_col).alias("_text"))
    # The candidates are the small side: the texts are dealt out once and never sorted.
    spaced = F.concat(F.lit(" "), F.array_join(words(F.col("_text")), " "), F.lit(" "))
    texts = texts.join(candidates.hint("shuffle_hash"), "_key")
    checked = texts.join(sent(prepared.select("_item", "_shingles")), "_item")
    inside = with_value(spaced, lambda t: F.size(F.filter("_shingles", lambda s: F.contains(t, F.concat(F.lit(" "), s, F.lit(" "))))))
    found = checked.select(F.col("_id").alias(id_col), F.col("_item").alias(item_col), (inside / F.size("_shingles")).alias("containment"))
    return found.where(F.col("containment") >= share)

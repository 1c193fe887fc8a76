"""Repeated passages, found as runs of consecutive sentences and removed after their first copy.

Long sentences are cut into parts at places that their own words set. A run goes
on until it has enough words to say more than a common phrase, and fewer are
enough where it holds several whole sentences. Equal runs have equal hashes
wherever they stand, so one global grouping finds each run's first place, and
parts that a later copy covers are cut from their documents.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docflat.config import fresh_dir
from docflat.llm.shared import checkpointed, rekeyed

#: A run has at least this many whole sentences and words,
LEAST_SENTENCES = 2
LEAST_WORDS = 20
#: or this many words wherever it starts and ends.
LEAST_INSIDE = 30
#: A sentence of more words is cut into parts, none of which has more.
LONG_SENTENCE = 16
#: One word in so many ends a part of a long sentence, as commas do; a power of two.
PART_WORDS = 8
#: Bits of the filter that spares runs without a copy the shuffles,
FILTER_BITS = 1 << 26
#: and how many of them each repeated run needs for the filter to be worth it.
BITS_EACH = 8

# Sentences end at line breaks and after closing punctuation that white space follows.
SENTENCE_ENDS = re.compile(r"(?<=[.!?…])\s+|\s*\n\s*|(?<=[。！？])")
WORDS = re.compile(r"\s*\S+\s*")
# Run hashes are polynomials of the word hashes in this odd number, modulo 2^64.
BASE = 0x9E3779B97F4A7C15


def sentences(text: str) -> list[str]:
    """The sentences with the space after them, so that joined they are the text."""
    ends = [m.end() for m in SENTENCE_ENDS.finditer(text)]
    parts = [text[a:b] for a, b in zip([0, *ends], [*ends, len(text)])]
    return [p for p in parts if p]


@lru_cache(maxsize=200_000)
def _word_hash(word: str) -> int:
    """A hash that PART_WORDS divides if the word ends a part of a long sentence."""
    value = xxhash.xxh3_64_intdigest(word)
    return value - value % PART_WORDS if word.endswith((",", ";", ":", "，", "；")) else value


def _bounds(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, and the word numbers at which parts and sentences begin and end.

    Whether a word ends a part depends on the word alone, so a passage inside a
    long sentence is cut alike whatever stands around it. Where no such word
    comes, a part ends after LONG_SENTENCE words.
    """
    words, counts = [], []
    for sentence in sentences(text.lower()):
        own = sentence.split()
        if own:
            words += own
            counts.append(len(own))
    hashes = np.fromiter(map(_word_hash, words), np.uint64, len(words))
    whole = np.append(0, np.cumsum(counts, dtype=np.int64))
    ends = (hashes % np.uint64(PART_WORDS) == 0) & np.repeat(np.array(counts, np.int64) > LONG_SENTENCE, counts)
    ends[whole[1:] - 1] = True
    begins = np.append(0, np.flatnonzero(ends) + 1)
    inside = np.arange(len(words)) - np.repeat(begins[:-1], np.diff(begins))
    ends |= inside % LONG_SENTENCE == LONG_SENTENCE - 1
    return hashes, np.append(0, np.flatnonzero(ends) + 1), whole


def parts(text: str) -> list[str]:
    """The sentences, long ones in parts, with the space after them, so that joined they are the text."""
    words: list[str] = []
    blank = ""
    for sentence in sentences(text):
        own = WORDS.findall(sentence)
        if own:
            own[0], blank = blank + own[0], ""
            words += own
        elif words:
            words[-1] += sentence
        else:
            blank += sentence
    if not words:
        return [text] if text else []
    places = _bounds(text)[1].tolist()
    return ["".join(words[a:b]) for a, b in zip(places, places[1:])]


def runs(
    text: str, least_sentences: int = LEAST_SENTENCES, least_words: int = LEAST_WORDS, least_inside: int = LEAST_INSIDE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First part, number of parts and hash of each shortest run that is long enough.

    From every part one run starts and at every part one ends, so that the last
    parts of a repeated passage are covered like its first ones.
    """
    hashes, total, whole = _bounds(text)
    places, never = np.arange(len(total)), len(total)
    # Where the next whole sentences end, and where the last ones before begin.
    bounds = np.searchsorted(total, whole)
    later = np.append(bounds, [never] * (least_sentences + 1))[np.searchsorted(bounds, places) + least_sentences]
    earlier = np.append([-1] * least_sentences, bounds)[np.searchsorted(bounds, places, "right") - 1]
    ends = np.maximum(np.searchsorted(total, total + least_words), later)
    ends = np.minimum(ends, np.searchsorted(total, total + least_inside))
    starts = np.minimum(np.searchsorted(total, total - least_words, "right") - 1, earlier)
    starts = np.maximum(starts, np.searchsorted(total, total - least_inside, "right") - 1)
    forward, back = ends < never, starts >= 0
    pairs = np.unique(np.append(places[forward] * never + ends[forward], starts[back] * never + places[back]))
    start, end = pairs // never, pairs % never
    powers = np.cumprod(np.append(np.uint64(1), np.full(len(hashes), BASE, np.uint64)))
    inverse = np.cumprod(np.append(np.uint64(1), np.full(len(hashes), pow(BASE, -1, 1 << 64), np.uint64)))
    sums = np.append(np.uint64(0), np.cumsum(hashes * powers[:-1]))
    values = (sums[total[end]] - sums[total[start]]) * inverse[total[start]]
    values = (values ^ (values >> np.uint64(32))) * np.uint64(BASE)
    return start, end - start, (values ^ (values >> np.uint64(29))).view(np.int64)


def _all_runs(df: DataFrame, least_sentences: int, least_words: int, least_inside: int) -> DataFrame:
    """Every run of every row, named by the row's id and key."""

    def run(batches):
        for batch in batches:
            found = [runs(text.as_py() or "", least_sentences, least_words, least_inside) for text in batch.column("_text")]
            if not found:
                continue
            at = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
            arrays = [batch.column("_id").take(at), batch.column("_key").take(at)]
            arrays += [pa.array(np.concatenate(c).astype(t)) for c, t in zip(zip(*found), (np.int32, np.int32, np.int64))]
            yield pa.RecordBatch.from_arrays(arrays, names=["id", "key", "start", "length", "run"])

    kind = df.schema["_id"].dataType.simpleString()
    return df.mapInArrow(run, f"id {kind}, key bigint, start int, length int, run bigint")


def _with_copies(found: DataFrame) -> DataFrame:
    """The runs that occur more than once, and few others.

    Only hashes are shuffled to count them. Those that repeat set bits of a
    filter of fixed size. If there are too many for it, a join finds their runs.
    """
    repeated = checkpointed(found.groupBy("run").count().where("count > 1").select("run"))
    if repeated.count() * BITS_EACH > FILTER_BITS:
        return found.join(rekeyed(repeated, "run"), "run", "left_semi").select(found.columns)
    bit = F.pmod("run", F.lit(FILTER_BITS))
    rows = repeated.groupBy(F.shiftright(bit, 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(bit, F.lit(64)).cast("int"))).alias("bits")
    ).toArrow()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    shared = found.sparkSession.sparkContext.broadcast(table)

    def passing(batches):
        for batch in batches:
            at = batch.column("run").to_numpy() % FILTER_BITS
            yield batch.filter(pa.array(shared.value[at >> 6] >> (at & 63) & 1 == 1))

    return found.mapInArrow(passing, found.schema)


def _without(text: Column, removed: Column) -> Column:
    @F.arrow_udf("string")
    def cut(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        kept = []
        for text, gone in zip(texts, numbers):
            text, gone = text.as_py(), gone.as_py()
            if gone:
                gone = set(gone)
                text = "".join(s for i, s in enumerate(parts(text)) if i not in gone)
            kept.append(text)
        return pa.array(kept, pa.string())

    return cut(text, removed)


def remove_repeated(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    least_sentences: int = LEAST_SENTENCES,
    least_words: int = LEAST_WORDS,
    least_inside: int = LEAST_INSIDE,
) -> DataFrame:
    """The same rows without the parts that a non-first copy of a repeated run covers.

    The first copy is the one with the smallest id, then the earliest place.
    Adds ``n_removed`` (sentences cut, or parts of long ones) and ``first_ids``
    (up to all documents that keep the first copies). Words are compared in lower
    case and white space does not count. Null and empty texts stay as they are; rows that repeat an id
    and text are copies of which all places but the first are cut.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.xxhash64(F.col(id_col), text)
    texts = df.select(F.col(id_col).alias("_id"), key.alias("_key"), text.alias("_text"))
    spark = df.sparkSession
    every, copied = fresh_dir(spark, "passage-runs"), fresh_dir(spark, "copied-runs")
    _all_runs(texts, least_sentences, least_words, least_inside).write.parquet(every)
    _with_copies(spark.read.parquet(every)).write.parquet(copied)
    # Runs without a copy would take up the disk while the texts are dealt out.
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(every)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    found = spark.read.parquet(copied)
    place = F.struct("id", "key", "start")
    firsts = found.groupBy("run").agg(F.min(place).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    later = found.join(rekeyed(firsts, "run"), "run").where(place != F.col("first"))
    covered = later.select("key", F.col("first.id").alias("first"), F.explode(F.sequence("start", F.expr("start + length - 1"))).alias("n"))
    gone = covered.groupBy("key").agg(F.collect_set("n").alias("_gone"), F.array_sort(F.collect_set("first")).alias("first_ids"))
    # Longer than any column's name, so that no column of the caller is lost.
    own_key, own_gone = (name.ljust(1 + max(map(len, df.columns)), "_") for name in ("_key", "_gone"))
    joined = df.drop("n_removed", "first_ids").withColumn(own_key, key).join(
        gone.withColumnsRenamed({"key": own_key, "_gone": own_gone}).hint("shuffle_hash"), own_key, "left"
    )
    return joined.withColumns({
        text_col: _without(F.col(text_col), F.col(own_gone)), "n_removed": F.coalesce(F.size(own_gone), F.lit(0)),
        "first_ids": F.coalesce("first_ids", F.array()),
    }).drop(own_key, own_gone)

"""Near-duplicate texts by SimHash fingerprints and Golay-code keys.

A fingerprint of 64 bits is cut into three segments. When two fingerprints
differ in at most two bits, the three pairings of segments below always hold
one whose first segment is equal and whose second differs in at most one bit.
The second segment is decoded with the perfect binary Golay code: words of 23
bits lie within three bits of exactly one of 4096 codewords. Segments with an
even number of ones take every codeword within four bits, the others only the
nearest; two segments that differ in one bit then always share a codeword. The
equal segment and the codeword's index make a key of 33 or 34 bits, and only
fingerprints with a common key are compared.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docflat.llm.shared import checkpointed, connected_components, rekeyed

SEED = 42

#: Shift and width of the three segments, and (equal, decoded) pairings of them.
SEGMENTS = ((42, 22), (21, 21), (0, 21))
PAIRINGS = ((2, 0), (1, 2), (0, 1))
MAX_DISTANCE = 2

#: Generator polynomial of the binary Golay code: x^11+x^10+x^6+x^5+x^4+x^2+1.
GOLAY = 0b110001110101

#: Keys of more fingerprints than this link them through common neighbours
#: instead of pairs; the links found are the same.
CROWDED = 50

_CHUNK = 1 << 16


def fingerprint_of(text: str, shingle: int = 3) -> int:
    """The fingerprint of one text as an unsigned number; 0 if it has no words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles, n = iter([b" ".join(words)]), 1
    else:
        shingles, n = map(b" ".join, zip(*(words[i:] for i in range(shingle)))), len(words) - shingle + 1
    hashes, counts = map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.zeros(64, np.int64)
    for at in range(0, n, _CHUNK):
        part = np.fromiter(hashes, np.dtype("<u8"), min(_CHUNK, n - at))
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of a text column as a long (the 64 bits, signed); null counts as empty."""

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint_of(t.as_py() or "", shingle) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return fingerprints(text)


@lru_cache(maxsize=1)
def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Check bits by message, and the error of at most three bits by syndrome."""
    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GOLAY << (bit - 11)
        return word

    errors = np.zeros(2048, np.int64)
    for weight in range(4):
        for bits in combinations(range(23), weight):
            error = sum(1 << b for b in bits)
            errors[remainder(error)] = error
    return np.array([remainder(m << 11) for m in range(4096)]), errors


def nearest_codeword(words: np.ndarray) -> np.ndarray:
    """Index (0 to 4095) of the Golay codeword nearest to each 23-bit word."""
    checks, errors = _golay_tables()
    return (words ^ errors[checks[words >> 11] ^ (words & 2047)]) >> 11


def golay_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and keys: fingerprints at most two bits apart have a key in common."""
    values, at, keys = fingerprints.view(np.uint64), [], []
    segments = [((values >> np.uint64(s)) & np.uint64((1 << w) - 1)).astype(np.int64) for s, w in SEGMENTS]
    rows = np.arange(len(values))
    for k, (equal, decoded) in enumerate(PAIRINGS):
        word, prefix = segments[decoded], (k << 22 | segments[equal]) << 12
        even = np.flatnonzero(np.bitwise_count(word) % 2 == 0)
        at.append(rows)
        keys.append(prefix | nearest_codeword(word))
        for bit in range(SEGMENTS[decoded][1]):
            at.append(even)
            keys.append(prefix[even] | nearest_codeword(word[even] ^ (1 << bit)))
    found = np.unique(np.stack([np.concatenate(at), np.concatenate(keys)]), axis=1)
    return found[0], found[1]


def _exploded(fingerprints: DataFrame, keys) -> DataFrame:
    """Rows (fp, key) for each key that a function on arrays of fingerprints gives."""

    def run(batches):
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            at, found = keys(values)
            yield pa.RecordBatch.from_arrays([pa.array(values[at]), pa.array(found)], names=["fp", "key"])

    return fingerprints.select("fp").mapInArrow(run, "fp bigint, key bigint")


def _within_one_bit(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and all words that equal a fingerprint but for one bit at most."""
    flips = np.append(np.uint64(1) << np.arange(64, dtype=np.uint64), np.uint64(0))
    near = fingerprints.view(np.uint64)[:, None] ^ flips
    return np.repeat(np.arange(len(fingerprints)), 65), near.ravel().view(np.int64)


def links(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (fp) at most two bits apart.

    Keys shared by a few fingerprints are joined and each pair is checked. For
    crowded keys, every fingerprint names the 65 words within one bit of it: two
    fingerprints name a common word exactly if they differ in two bits or fewer,
    so each word links its up to 65 fingerprints to the smallest of them.
    """
    keyed = checkpointed(_exploded(fingerprints, golay_keys))
    sizes = checkpointed(keyed.groupBy("key").count().where("count > 1"))
    few = keyed.join(sizes.where(F.col("count") <= CROWDED).select("key"), "key")
    pairs = few.select("key", F.col("fp").alias("a")).join(few.select("key", F.col("fp").alias("b")), "key").where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE)
    )
    many = keyed.join(sizes.where(F.col("count") > CROWDED).select("key"), "key").select("fp").distinct()
    words = _exploded(many, _within_one_bit).groupBy("key").agg(F.min("fp").alias("a"), F.collect_list("fp").alias("fps"))
    stars = words.where(F.size("fps") > 1).select("a", F.explode("fps").alias("b"))
    return pairs.select("a", "b").union(stars.where("a != b"))


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """Fingerprint and component of every row.

    Returns ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id that links of at most two differing bits reach. Texts are
    lower-cased in A-Z and cut into words at ASCII white space; texts with fewer
    words than ``shingle`` hash as a whole, and texts without words (null ones
    too) have fingerprint zero. Equal fingerprints are compared once. Rows with
    a null id take part in links; an id is null if its whole component has none.
    """
    marked = checkpointed(df.select(F.col(id_col), fingerprint(F.col(text_col), shingle).alias("fp")))
    distinct = checkpointed(marked.groupBy("fp").agg(F.min(id_col).alias("first")))
    roots = connected_components(links(distinct)).withColumnRenamed("node", "fp")
    rooted = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    components = rooted.select("fp", "root").join(rekeyed(smallest, "root"), "root").select("fp", "component_id")
    return marked.join(rekeyed(components, "fp"), "fp").select(
        id_col, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )

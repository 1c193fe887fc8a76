"""Near-duplicate vectors by spherical-cap filters.

Filter directions form a random product code: the turned unit vector is cut
into blocks, each block has random codewords, and a direction is one codeword
per block. A vector passes the filters whose direction it exceeds by a common
threshold. List decoding finds nearly all without visiting the directions: it
combines the best codewords of every block. Vectors that pass a
common filter are compared in double precision.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docflat.llm.shared import checkpointed, connected_components, rekeyed

BLOCKS = 3
#: Filters that an average vector passes; more raise the recall and the work.
PASSED = 48
#: Codewords of a block that list decoding combines.
LISTED = 14
#: Vectors of one filter that are compared at once; larger groups are split.
TOGETHER = 512


class ProductCode:
    """Random filter directions for vectors of one length."""

    def __init__(self, dims: int, codewords: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.turn = np.linalg.qr(rng.standard_normal((dims, dims)))[0]
        self.cuts = [dims * i // BLOCKS for i in range(BLOCKS + 1)]
        self.codewords = codewords
        self.blocks = []
        for start, end in zip(self.cuts, self.cuts[1:]):
            words = rng.standard_normal((codewords, max(1, end - start)))
            self.blocks.append(words / np.linalg.norm(words, axis=1, keepdims=True))
        sample = rng.standard_normal((1000, dims))
        sums = self._sums(sample / np.linalg.norm(sample, axis=1, keepdims=True))[0]
        #: The threshold at which random vectors pass PASSED filters on average.
        self.threshold = np.sort(sums, axis=None)[-min(sums.size, PASSED * len(sample))]

    def _sums(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores and numbers of the directions made of each block's best codewords."""
        turned, sums, numbers = units @ self.turn, np.zeros((len(units), 1)), np.zeros((len(units), 1), np.int64)
        for words, start, end in zip(self.blocks, self.cuts, self.cuts[1:]):
            scores = turned[:, start:end] @ words[:, : end - start].T
            listed = min(LISTED, self.codewords)
            best = np.argpartition(-scores, listed - 1, axis=1)[:, :listed]
            sums = (sums[:, :, None] + np.take_along_axis(scores, best, 1)[:, None, :]).reshape(len(units), -1)
            numbers = (numbers[:, :, None] * self.codewords + best[:, None, :]).reshape(len(units), -1)
        return sums, numbers

    def passed(self, units: np.ndarray) -> list[np.ndarray]:
        """Sorted numbers of the filters each unit vector passes.

        Vectors whose weight lies unevenly over the blocks exceed few directions;
        they keep at least half of the average number, their best ones.
        """
        sums, numbers = self._sums(units)
        least = np.partition(sums, -min(PASSED // 2, sums.shape[1]), axis=1)[:, -min(PASSED // 2, sums.shape[1])]
        chosen = sums >= np.minimum(self.threshold, least)[:, None]
        return [np.sort(n[c]) for n, c in zip(numbers, chosen)]


@lru_cache(maxsize=8)
def _code(dims: int, codewords: int) -> ProductCode:
    return ProductCode(dims, codewords)


def filters(vector: Column, codewords: int) -> Column:
    """The numbers of the filters that each array<double> vector passes."""

    @F.arrow_udf("array<bigint>")
    def passed(vectors: pa.Array) -> pa.Array:
        lengths, flat = np.diff(vectors.offsets.to_numpy()), vectors.flatten().to_numpy()
        found, starts = [None] * len(lengths), np.append(0, np.cumsum(lengths))
        for dims in np.unique(lengths):
            rows = np.flatnonzero(lengths == dims)
            for part in np.array_split(rows, len(rows) // 500 + 1):
                units = flat[starts[part][:, None] + np.arange(dims)]
                units = units / np.linalg.norm(units, axis=1, keepdims=True)
                for row, numbers in zip(part, _code(int(dims), codewords).passed(units)):
                    found[row] = numbers + (int(dims) << 44)  # each length has filters of its own
        return pa.array(found, pa.list_(pa.int64()))

    return passed(vector)


def _rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of an array column, and where each row's begin and end."""
    return column.flatten().to_numpy(), np.append(0, np.cumsum(np.diff(column.offsets.to_numpy())))


def _compare(
    units: np.ndarray, weights: np.ndarray, parts: np.ndarray | None, passed: np.ndarray, passing: np.ndarray, least_cosine: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the vectors of one filter and one pair of parts: the linked ones, their links, their smallest linked ones.

    Two vectors often pass several common filters; their link counts only where
    the common filter with the lowest number is compared. ``passed`` are the lower
    filters that the vectors numbered in ``passing`` pass.
    """
    linked = units @ units.T >= least_cosine
    np.fill_diagonal(linked, False)
    if parts is not None:
        linked &= parts[:, None] != parts[None, :]
    if len(passed) and linked.any():
        known, numbers = np.unique(passed, return_inverse=True)
        passes = np.zeros((len(units), len(known)), np.float32)
        passes[passing, numbers] = 1
        linked &= passes @ passes.T == 0
    rows = np.flatnonzero(linked.any(axis=1))
    linked = linked[np.ix_(rows, rows)]
    roots = np.arange(len(rows))
    while len(rows):
        near = np.minimum(roots, np.where(linked, roots[None, :], len(rows)).min(axis=1))
        if (near == roots).all():
            break
        roots = near
    return rows, linked @ weights[rows], rows[roots]


def _compared(members: DataFrame, least_cosine: float) -> DataFrame:
    """Links and a connected other vector, for each vector in each compared group."""

    def compare(batch: pa.RecordBatch, keys: np.ndarray, cuts: list[int]) -> pa.RecordBatch:
        """The results of whole groups, which lie between the cuts."""
        ids, weights, parts = (batch.column(c).to_numpy() for c in ("id", "weight", "part"))
        (values, places), (filters, bounds) = _rows(batch.column("vector")), _rows(batch.column("filters"))
        found = []
        for start, end in zip(cuts, cuts[1:]):
            number, first, second = keys[:, start]
            units = values[places[start] : places[end]].reshape(end - start, -1)
            units = units / np.linalg.norm(units, axis=1, keepdims=True)
            passed = filters[bounds[start] : bounds[end]]
            passing = np.repeat(np.arange(end - start), np.diff(bounds[start : end + 1]))
            lower = passed < number
            rows, links, roots = _compare(
                units, weights[start:end], None if first == second else parts[start:end], passed[lower], passing[lower], least_cosine
            )
            found.append((ids[start + rows], links, ids[start + roots]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["id", "links", "root"])

    def run(batches):
        rest = None
        for batch in batches:
            if not len(batch):
                continue
            batch = pa.concat_batches([rest, batch]) if rest else batch
            keys = np.stack([batch.column(c).to_numpy() for c in ("number", "first", "second")])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist()]
            if len(cuts) > 1:
                yield compare(batch, keys, cuts)
            # The last group may go on in the next batch.
            rest = batch.slice(cuts[-1])
        if rest:
            yield compare(rest, np.stack([rest.column(c).to_numpy() for c in ("number", "first", "second")]), [0, len(rest)])

    return members.mapInArrow(run, "id bigint, links bigint, root bigint")


def near_duplicates(
    df: DataFrame, least_cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Links and component of every vector.

    Returns ``id_col``, ``n_links`` (other vectors found at ``least_cosine`` or
    more), ``component_id`` (the smallest id that links reach, itself included)
    and ``kept`` (whether that is the row itself). Vectors that are null, empty,
    all zero or hold null or non-finite values link with nothing; vectors of
    different lengths never link. Equal vectors are compared as one and count as
    linked, also if they repeat an id.
    """
    vector = F.col("_vector")
    usable = F.exists(vector, lambda x: x != 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    )
    rows = df.select(F.col(id_col).alias("_id"), F.col(vector_col).cast("array<double>").alias("_vector"))
    rows = checkpointed(rows.withColumn("_class", F.when(usable, F.sha2(F.to_json(F.array(vector)).cast("binary"), 256))))
    classes = rows.where("_class IS NOT NULL").groupBy("_class").agg(
        F.min("_id").alias("first"), F.count("*").alias("weight"), F.any_value("_vector").alias("vector")
    )
    known = checkpointed(classes.withColumn("id", F.xxhash64("_class")))
    codewords = max(16, round((PASSED * 20 * known.count()) ** (1 / BLOCKS)))
    vectors = checkpointed(known.select("id", "weight", "vector", filters(F.col("vector"), codewords).alias("filters")))
    passed = vectors.select("id", F.explode("filters").alias("number"))
    # Close vectors pass the same filters. Of filters with equal members the lowest compares them all.
    shared = passed.groupBy("number").agg(
        F.count("*").alias("count"), F.bit_xor("id").alias("set"), F.bit_xor(F.xxhash64("id")).alias("check")
    ).where("count > 1").groupBy("count", "set", "check").agg(F.min("number").alias("number"))
    shared = shared.select("number", F.ceil(F.col("count") / TOGETHER).cast("int").alias("parts"))
    members = passed.join(rekeyed(shared, "number"), "number").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "id", "number", "part", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second")
    )
    groups = members.join(vectors, "id").repartition("number", "first", "second").sortWithinPartitions("number", "first", "second")
    compared = checkpointed(_compared(groups, least_cosine))
    counts = compared.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(compared.select(F.col("id").alias("a"), F.col("root").alias("b")))
    results = known.select("_class", "id", "first", "weight").join(counts, "id", "left").join(
        roots.withColumnRenamed("node", "id"), "id", "left"
    ).withColumn("root", F.coalesce("root", "id"))
    smallest = results.groupBy("root").agg(F.min("first").alias("component_id"))
    results = results.join(rekeyed(smallest, "root"), "root").select(
        "_class", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), "component_id"
    )
    named = rows.select("_id", "_class").join(rekeyed(results, "_class"), "_class", "left").select(
        F.col("_id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "_id").alias("component_id"),
    )
    return named.withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))

"""The vectors with the largest inner products with given ones, exactly.

Vectors are met in order of falling length. Once a query's k best scores are known,
the product of two lengths (Cauchy-Schwarz) shows that no later vector can matter,
or which ones still might. Those are turned by the singular vectors of a sample, so
that few coordinates hold most of the length; their partial sum plus the product of
the lengths of what is left bounds the score from above and rules out most. Only
the rest are multiplied out.

Queries and vectors are dealt into groups, and each pair of groups is searched on
its own, holding one group of queries and a batch of vectors in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docflat.llm.shared import stored

#: Vectors that the rotation is fitted on, about; any rotation gives the same results.
SAMPLE = 4096
#: Queries and vectors of a group, about.
QUERIES, VECTORS = 2048, 16384
#: Vectors compared at once; the first ones set each query's threshold.
STEP = 512
#: The share of a vector's coordinates in each partial sum.
PARTS = (0.25, 0.5)
#: Products below this are exact in double precision.
EXACT = 2.0**53


def scaled(vector: Column, scale: int) -> Column:
    """The components times ``scale``, rounded down; null if one is missing or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    """Lists of integers as rows, filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy()
    if (lengths == dims).all():
        return flat.reshape(-1, dims)
    rows = np.zeros((len(lengths), dims), np.int64)
    rows[np.arange(dims) < lengths[:, None]] = flat
    return rows


class BestScores:
    """The best ``k`` scores so far of each query in a group."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, turn: np.ndarray, k: int):
        self.ids, self.vectors, self.turn, self.k = ids, vectors, turn, k
        self.cuts = [int(np.ceil(part * len(turn))) for part in PARTS]
        self.lengths, self.turned, self.rests = self._measure(vectors)
        self.known = np.zeros((len(ids), k), bool)
        self.scores = np.zeros((len(ids), k), np.int64)
        self.found = np.zeros((len(ids), k), np.int64)

    def _measure(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Lengths, turned vectors, and the lengths of what each partial sum leaves out."""
        turned = vectors @ self.turn
        return np.linalg.norm(turned, axis=1), turned, [np.linalg.norm(turned[:, cut:], axis=1) for cut in self.cuts]

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare with more vectors, none longer than those before."""
        lengths, turned, rests = self._measure(vectors)
        longest = lengths.max(initial=0)
        full = self.known[:, -1]
        # Rounding never rules a vector out.
        least = np.where(full, self.scores[:, -1] - 1e-9 * self.lengths * longest - 1e-9, -np.inf)
        rows = np.flatnonzero(self.lengths * longest >= least)
        columns = np.arange(len(ids))
        open_ = None
        if full.all():
            for cut, own, other in zip(self.cuts, self.rests, rests):
                if not len(rows) or not len(columns):
                    return
                open_ = self.turned[rows, :cut] @ turned[columns, :cut].T + own[rows, None] * other[None, columns] >= least[rows, None]
                more, still = open_.any(axis=1), open_.any(axis=0)
                rows, columns, open_ = rows[more], columns[still], open_[np.ix_(more, still)]
        if not len(rows) or not len(columns):
            return
        if open_ is not None and 8 * np.count_nonzero(open_) < open_.size:
            at, to = np.nonzero(open_)
            scores = np.einsum("ij,ij->i", self.vectors[rows[at]], vectors[columns[to]])
        else:
            kind = float if self.lengths[rows].max() * longest < EXACT else np.int64
            every = (self.vectors[rows].astype(kind) @ vectors[columns].astype(kind).T).astype(np.int64)
            # One more than k, as the query itself may be among them.
            enough = np.partition(every, -self.k - 1, axis=1)[:, -self.k - 1, None] if len(columns) > self.k else every.min(axis=1)[:, None]
            at, to = np.nonzero(every >= enough)
            scores = every[at, to]
        at, to = rows[at], ids[columns[to]]
        worst, last = self.scores[at, -1], self.found[at, -1]
        better = (self.ids[at] != to) & (~full[at] | (scores > worst) | ((scores == worst) & (to < last)))
        self._merge(at[better], to[better], scores[better])

    def _merge(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        touched = np.unique(rows)
        old = self.known[touched]
        rows = np.concatenate([rows, np.broadcast_to(touched[:, None], old.shape)[old]])
        ids, scores = np.concatenate([ids, self.found[touched][old]]), np.concatenate([scores, self.scores[touched][old]])
        order = np.lexsort((ids, ~scores, rows))
        rows, ids, scores = rows[order], ids[order], scores[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        kept = rank < self.k
        place = rows[kept], rank[kept]
        self.known[place], self.scores[place], self.found[place] = True, scores[kept], ids[kept]


def _search(batches: Iterator[pa.RecordBatch], turn: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """Best scores of every pair of groups; its queries come first, then its vectors by falling length."""
    dims, key, best, asked = len(turn), None, None, []

    def finish() -> pa.RecordBatch:
        rows, ranks = np.nonzero(best.known) if best else (np.zeros(0, int), np.zeros(0, int))
        columns = [best.ids[rows], best.found[rows, ranks], best.scores[rows, ranks]] if best else [np.zeros(0, np.int64)] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "id", "score"])

    for batch in batches:
        groups, stripes = batch["group"].to_numpy(), batch["stripe"].to_numpy()
        asking = batch["asking"].to_numpy(zero_copy_only=False)
        ids, vectors = batch["id"].to_numpy(), _matrix(batch["vector"], dims)
        edges = np.flatnonzero((np.diff(groups) != 0) | (np.diff(stripes) != 0) | (np.diff(asking.astype(int)) != 0)) + 1
        for start, end in zip([0, *edges], [*edges, len(ids)]):
            if start == end:
                continue
            if key != (key := (groups[start], stripes[start])):
                yield finish()
                best, asked = None, []
            if asking[start]:
                asked.append((ids[start:end], vectors[start:end]))
                continue
            if not asked and best is None:
                continue  # a group that no query fell into
            if best is None:
                best = BestScores(*map(np.concatenate, zip(*asked)), turn, k)
            for at in range(start, end, STEP):
                best.add(ids[at : min(end, at + STEP)], vectors[at : min(end, at + STEP)])
    yield finish()


def largest_products(
    df: DataFrame, asking: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` other vectors with the largest inner products, for each vector where ``asking`` holds.

    Vectors are compared as integers: each component times ``scale``, rounded down.
    Returns ``query_id``, ``rank`` (from 1), ``id_col`` and ``score``; equal scores go to
    the smaller id, and a query with fewer than ``k`` others gets them all.

    Vectors that are null or hold null or non-finite components take no part, nor do
    rows without an id. Of rows that repeat an id, one counts: the one whose vector
    sorts first. Shorter vectors count as filled up with zeros. Scores must fit
    into 64 bits. Without queries or vectors there are no rows.
    """
    rows = df.select(F.col(id_col).cast("bigint").alias("id"), asking.alias("asking"), scaled(F.col(vector_col), scale).alias("vector"))
    rows = rows.where("id IS NOT NULL AND vector IS NOT NULL").groupBy("id").agg(
        F.min("vector").alias("vector"), F.coalesce(F.bool_or("asking"), F.lit(False)).alias("asking")
    )
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    rows = stored(rows.withColumn("length", length), "inner-products")
    count, queries, dims = rows.agg(F.count("*"), F.count_if("asking"), F.max(F.size("vector"))).first()
    dims = max(dims or 1, 1)
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(max(count, 1))) < SAMPLE).select("vector").limit(2 * SAMPLE).toArrow()
    sampled = np.vstack([np.zeros((1, dims)), *(_matrix(c, dims) for c in sample["vector"].chunks)])
    turn = np.linalg.svd(sampled.T @ sampled)[0]

    groups, stripes = -(-queries // QUERIES) or 1, -(-count // VECTORS) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    asked = rows.where("asking").withColumn("group", dealt(groups, 1)).withColumn("stripe", every(stripes))
    others = rows.withColumn("asking", F.lit(False)).withColumn("stripe", dealt(stripes, 2)).withColumn("group", every(groups))
    pairs = asked.unionByName(others).repartition("group", "stripe").sortWithinPartitions("group", "stripe", F.desc("asking"), F.desc("length"), "id")
    found = pairs.drop("length").mapInArrow(lambda b: _search(b, turn, k), "query_id bigint, id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")

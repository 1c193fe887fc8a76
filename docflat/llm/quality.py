"""Text quality by a factorisation machine over hashed words and structure.

A text's features are its words, hashed to a fixed number of places, and numbers
on its structure and length. The model weighs each feature and, through vectors
of low rank, each pair of features. The pairs are summed in linear time: half of
the square of the summed vectors less the sum of their squares.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Places for hashed words, and rank of the pairwise weights.
PLACES = 2048
RANK = 8
#: Labelled texts that the model is fitted on, at most this many of each label.
SAMPLE = 1500

_LETTERS = [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]


def structure(text: str, raw: bytes, counts: Counter) -> list[float]:
    """Shares and lengths between 0 and about 1 that tell prose from other text."""
    bytes_seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    size, words = max(1, len(raw)), max(1, counts.total())
    letters = max(1, bytes_seen[_LETTERS].sum())
    lines = text.split("\n")
    digits, blanks = bytes_seen[0x30:0x3A].sum(), bytes_seen[[9, 10, 13, 32]].sum()
    plain = bytes_seen[[0x21, 0x22, 0x27, 0x28, 0x29, 0x2C, 0x2D, 0x2E, 0x3A, 0x3B, 0x3F]].sum()
    return [
        letters / size,
        bytes_seen[0x41:0x5B].sum() / letters,
        digits / size,
        plain / size,
        4 * max(0, size - letters - digits - blanks - plain) / size,
        bytes_seen[0x21] / words,
        min(1.0, len(raw) / words / 20),
        len(counts) / words,
        max(counts.values(), default=0) / words,
        len(set(lines)) / len(lines),
        min(1.0, len(lines) / words * 5),
        np.log1p(len(text)) / 12,
    ]


STATISTICS = 12


def features(text: str | None) -> np.ndarray:
    """Hashed words of unit length in all, then the structure; zeros if there is no text."""
    text = text or ""
    counts = Counter(text.split())
    found = np.zeros(PLACES + STATISTICS, np.float32)
    if counts:
        raw = text.encode("utf-8", "replace")
        places = np.fromiter((zlib.crc32(w.lower().encode("utf-8", "replace")) % PLACES for w in counts), np.int64, len(counts))
        words = np.bincount(places, np.fromiter(counts.values(), np.float64, len(counts)), PLACES)
        found[:PLACES] = words / np.linalg.norm(words)
        found[PLACES:] = structure(text, raw, counts)
    return found


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def raw(self, x: np.ndarray) -> np.ndarray:
        pairs = ((x @ self.vectors) ** 2 - (x**2) @ (self.vectors**2)).sum(axis=1) / 2
        return self.bias + x @ self.weights + pairs

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(x), -30, 30)))

    @classmethod
    def fitted(cls, x: np.ndarray, y: np.ndarray, rounds: int = 60, rate: float = 0.02, decay: float = 1e-4) -> FactorisationMachine:
        """Fit by logistic loss with Adam steps over shuffled batches; labels weigh alike.

        Without rows the score is 0.5 everywhere.
        """
        rng = np.random.default_rng(11)
        model = cls(0.0, np.zeros(x.shape[1], np.float32), rng.normal(0, 0.02, (x.shape[1], RANK)).astype(np.float32))
        share = np.bincount(y, minlength=2) / max(1, len(y))
        importance = np.where(y == 1, 0.5 / max(share[1], 1e-9), 0.5 / max(share[0], 1e-9))
        moments = [[0.0, 0.0] for _ in range(3)]
        step = 0
        for _ in range(rounds):
            for rows in np.array_split(rng.permutation(len(y)), max(1, len(y) // 256)):
                if not len(rows):
                    continue
                step += 1
                part = x[rows]
                error = ((model.score(part) - y[rows]) * importance[rows] / len(rows)).astype(np.float32)
                summed = part @ model.vectors
                slopes = (
                    error.sum(), part.T @ error + decay * model.weights,
                    part.T @ (error[:, None] * summed) - ((part**2).T @ error)[:, None] * model.vectors + decay * model.vectors,
                )
                changes = []
                for moment, slope in zip(moments, slopes):
                    moment[0] = 0.9 * moment[0] + 0.1 * slope
                    moment[1] = 0.999 * moment[1] + 0.001 * slope**2
                    changes.append(rate * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.999**step)) + 1e-8))
                model.bias, model.weights, model.vectors = (
                    model.bias - float(changes[0]), (model.weights - changes[1]).astype(np.float32), (model.vectors - changes[2]).astype(np.float32)
                )
        return model


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> FactorisationMachine:
    """A model fitted on a bounded sample of the labelled texts.

    Of each label, the texts whose ids have the smallest hashes are taken. Their
    features are computed on the cluster and gathered: at most 2 * SAMPLE rows
    of a fixed length. Labels other than 0 and 1 are left out.
    """
    order = [F.xxhash64(id_col), F.col(id_col)]
    named = labels.select(F.col(id_col), F.col(label_col).cast("int").alias("_label"))
    zero, one = (named.where(F.col("_label") == y).orderBy(*order).limit(SAMPLE) for y in (0, 1))

    @F.arrow_udf("array<float>")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py()) for t in texts], pa.list_(pa.float32()))

    rows = docs.select(id_col, text_col).join(F.broadcast(zero.union(one)), id_col)
    table = rows.select(id_col, "_label", found(F.col(text_col)).alias("_x")).toArrow().sort_by([(id_col, "ascending")])
    x = table["_x"].combine_chunks().flatten().to_numpy().reshape(-1, PLACES + STATISTICS)
    return FactorisationMachine.fitted(x, table["_label"].to_numpy().astype(np.int64))


def quality_score(text: Column, model: FactorisationMachine) -> Column:
    """A double column from 0 to 1, higher for better texts; null counts as empty text."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        for start in range(0, len(texts), 256):
            scores.append(model.score(np.stack([features(t.as_py()) for t in texts[start : start + 256]])))
        return pa.array(np.concatenate(scores).astype(np.float64))

    return score(text)

"""Largest inner products against all products."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from docflat.llm import inner_products

SCHEMA = "vec_id long, embedding array<double>, score double, stripe string"


def by_hand(rows: list[tuple], k: int, asking) -> list[tuple]:
    vectors = {i: np.floor(np.array(v) * 256).astype(object) for i, v in rows}
    best = []
    for q in filter(asking, vectors):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        best += [(q, rank, i, -int(s)) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(best)


@pytest.mark.parametrize("groups", [(2048, 16384), (7, 60)])
def test_results_equal_all_products(spark, monkeypatch, groups):
    monkeypatch.setattr(inner_products, "QUERIES", groups[0])
    monkeypatch.setattr(inner_products, "VECTORS", groups[1])
    monkeypatch.setattr(inner_products, "STEP", 16)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((8, 12)) * rng.uniform(0.1, 3, (8, 1)) * np.linspace(1, 0.05, 12)
    rows = [(i, (centres[i % 8] + rng.standard_normal(12) * 0.1).tolist()) for i in range(400)]
    rows += [(i, rows[3][1]) for i in range(400, 480)] + [(500, [0.0] * 12), (501, [0.5, -1.0])]  # equal ones, none, a short one
    df = spark.createDataFrame([(i, v, 0.5, "theirs") for i, v in rows], SCHEMA).repartition(4)
    found = inner_products.largest_products(df, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == by_hand(rows, 5, lambda i: i % 5 == 0)


def test_odd_rows(spark):
    odd = [
        (0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, None), (3, [float("nan"), 1.0]), (4, [None, 1.0]),
        (5, [float("inf"), 1.0]), (6, [2.0, 9.0]), (None, [5.0, 5.0]), (7, [3e5, 1e6]), (8, [2e5, -1e6]),
    ]
    df = spark.createDataFrame([(i, v, 0.5, "theirs") for i, v in odd], SCHEMA)
    found = inner_products.largest_products(df, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 7, 3 * 10**5 * 256 * 256), (0, 2, 8, 2 * 10**5 * 256 * 256), (0, 3, 1, 2 * 256 * 256), (0, 4, 6, 2 * 256 * 256)]
    assert inner_products.largest_products(df, F.lit(False)).count() == 0
    assert inner_products.largest_products(df.limit(0), F.lit(True)).count() == 0

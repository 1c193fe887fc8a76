"""Small tables with odd rows, and the tokenizer folder."""

from __future__ import annotations

import os

import pytest

PROSE = "The river ran high after the storm and the old bridge was closed for repairs until the water fell."

# Invented rows: null, empty and blank texts, copies, repeated ids, and texts in other scripts.
ODD_TEXTS = [
    (0, None), (1, ""), (2, " \n\t "), (3, PROSE), (4, PROSE), (4, PROSE), (5, PROSE.upper()), (6, "one two"),
    (7, "Größe, naïve façade — 東京 ½ ² 😀"), (8, "x" * 3000), (9, "a <|endoftext|> b"), (None, "no id"), (10, PROSE + " Then it rained again."),
]


@pytest.fixture(scope="session")
def odd(spark):
    """Odd rows with extra columns whose names the operators use too."""
    rows = [(i, text, "src", "mine", 7, 0.5) for i, text in ODD_TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, root string, n_tokens int, score double").repartition(3)


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]

"""BPE encoding against the tokenizer library, and the token-count cache."""

from __future__ import annotations

import hashlib
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docflat.llm import bpe, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, WORDS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "word_bpe_49k.json")
library, own = Tokenizer.from_file(BYTES), bpe.ByteBpe(BYTES)
word_library, counter = Tokenizer.from_file(WORDS), token_counts.TokenCounter(WORDS)
texts = st.text(st.characters(exclude_categories=["Cs"])) | st.lists(
    st.sampled_from(["the", " ", "\n", "'s", "'LL", "é", "²", "<|endoftext|>", "\x85", "\x1c", "T̈", "1", "!?", "a" * 300])
).map("".join)


@settings(max_examples=400, deadline=None)
@given(texts)
def test_ids_and_text_equal_the_library(text):
    ids = library.encode(text, add_special_tokens=False).ids
    assert own.encode(text) == ids
    assert own.decode(ids) == library.decode(ids, skip_special_tokens=False) == text


@settings(max_examples=400, deadline=None)
@given(texts)
def test_counts_equal_the_library(text):
    assert counter.count(text) == len(word_library.encode(text, add_special_tokens=False))


def test_both_ways_to_merge_agree():
    for word in (b"abab" * 60, b"thethe" * 30, bytes(range(256))):
        parts = [own.byte_ids[b] for b in word]
        assert own._merge_queued(list(parts)) == own._merge_scanning(list(parts))


def test_digests_of_odd_rows(odd):
    found = bpe.with_token_digests(odd, BYTES).collect()
    assert len(found) == odd.count()
    for row in found:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.n_tokens == len(ids) and row.root == "mine"
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()
    assert bpe.with_token_digests(odd.limit(0), BYTES).count() == 0


def test_ids_round_trip_through_columns(odd):
    ids = odd.withColumn("ids", bpe.token_ids(F.col("text"), BYTES)).withColumn("back", bpe.decoded_text(F.col("ids"), BYTES))
    assert all(r.back == (r.text or "") for r in ids.collect())


def test_cache_encodes_only_new_content(spark, odd, tmp_path):
    cache = str(tmp_path / "counts")
    expected = sorted((len((r.text or "").encode()), len(word_library.encode(r.text or "", add_special_tokens=False))) for r in odd.collect())
    for _ in range(2):
        found = token_counts.with_token_counts(odd, WORDS, cache).collect()
        assert sorted((r.n_bytes, r.n_tokens) for r in found) == expected
        stored = spark.read.parquet(cache)
        assert stored.count() == stored.select("content").distinct().count()
    before = stored.count()
    more = odd.limit(1).withColumn("text", F.lit("something new"))
    assert token_counts.with_token_counts(more, WORDS, cache).first().n_tokens == 2
    assert spark.read.parquet(cache).count() == before + 1
    assert token_counts.with_token_counts(odd.limit(0), WORDS, cache).count() == 0

"""Token counts of a corpus, kept in a cache that later runs reuse.

The cache is a Parquet folder with one row per tokenizer version and distinct
content, both named by digests. A run joins its texts to the cache by digest,
encodes one copy of each text that is missing, and appends the new counts. A
run that is repeated after a failure may append a count twice, which readers
of the cache ignore.
"""

from __future__ import annotations

import hashlib
import json
import re
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docflat.llm.shared import checkpointed, rekeyed

CACHE_SCHEMA = "tokenizer binary, content binary, n_tokens bigint"

#: Words whose token count a worker process remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000


class TokenCounter:
    """Counts tokens as the tokenizer's own library does, without added special tokens."""

    def __init__(self, path: str):
        self._counts: dict[str, int] = {}
        self._words = None
        if path.endswith(".model"):
            import sentencepiece

            pieces = sentencepiece.SentencePieceProcessor(model_file=path)
            self._whole = lambda text: len(pieces.encode(text, num_threads=1))
            return
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._whole = lambda text: len(self._tokenizer.encode(text, add_special_tokens=False))
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        added = spec.get("added_tokens") or []
        steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
        plain = all(not any(t[k] for k in ("normalized", "lstrip", "rstrip", "single_word")) for t in added)
        if plain and steps[0].get("behavior") == "Removed" and steps[0].get("invert") and not spec.get("post_processor"):
            # Every match of the pattern is encoded alone, so counts can be kept by word.
            self._words = regex.compile(steps[0]["pattern"]["Regex"])
            self._added = re.compile("|".join(re.escape(t["content"]) for t in added) or r"(?!)")

    def count(self, text: str) -> int:
        if not self._words:
            return self._whole(text) if text else 0
        parts = self._added.split(text)
        total, known = len(parts) - 1, self._counts
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for part in filter(None, parts):
            words = self._words.findall(self._tokenizer.normalizer.normalize_str(part))
            if new := [*set(words).difference(known)]:
                encoded = self._tokenizer.encode_batch_fast(new, add_special_tokens=False)
                known.update(zip(new, map(len, encoded)))
            total += sum(map(known.__getitem__, words))
        return total


@lru_cache(maxsize=4)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def encoded_length(text: Column, tokenizer: str) -> Column:
    """A long column with each text's number of tokens (null: 0)."""

    @F.arrow_udf("bigint")
    def lengths(texts: pa.Array) -> pa.Array:
        counter = _counter(tokenizer)
        return pa.array((counter.count(t.as_py() or "") for t in texts), pa.int64())

    return lengths(text)


def content_digest(text: Column) -> Column:
    """SHA-256 of a text after changes that no word tokenizer can see.

    Runs of white space count as one blank, and in pure ASCII texts without
    ``<|`` capital letters count as small ones. Use it only for tokenizers that
    drop white space and case; others take the digest of the text itself.
    """
    spaced = F.regexp_replace(text, "[ \\t\\n\\r\\f]+", " ")
    ascii_only = (F.octet_length(text) == F.char_length(text)) & ~F.contains(text, F.lit("<|"))
    return F.unhex(F.sha2(F.when(ascii_only, F.lower(spaced)).otherwise(spaced).cast("binary"), 256))


def tokenizer_digest(path: str) -> bytes:
    """SHA-256 of a tokenizer's file: a changed vocabulary never meets old counts."""
    return hashlib.sha256(Path(path).read_bytes()).digest()


def ignores_case_and_space(path: str) -> bool:
    """Whether the tokenizer's own normalizer lower-cases and its words drop white space."""
    if path.endswith(".model"):
        return False
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    kinds = [n["type"] for n in (spec.get("normalizer") or {}).get("normalizers", [])]
    return "Lowercase" in kinds and _counter(path)._words is not None


def with_token_counts(
    df: DataFrame, tokenizer: str, cache: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` to every row, through the cache.

    ``cache`` is a folder on storage that the whole cluster shares; it is made
    if missing. Misses are encoded and appended before this function returns.
    The text column is dropped, so the result moves only small columns. A null
    text counts as empty; repeated rows each get their count; other columns
    stay, and existing columns named like the new ones are replaced.
    """
    spark = df.sparkSession
    version = tokenizer_digest(tokenizer)
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = content_digest(text) if ignores_case_and_space(tokenizer) else F.unhex(F.sha2(text.cast("binary"), 256))
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("ignore").parquet(cache)

    def stored() -> DataFrame:
        rows = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == F.lit(version))
        return rows.groupBy(F.col("content").alias("_content")).agg(F.max("n_tokens").alias("n_tokens"))

    key = F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("_key")
    kept = df.withColumns({"_key": key, "n_bytes": F.octet_length(text).cast("bigint"), "_content": digest})
    kept = checkpointed(kept.drop(text_col, "n_tokens"))
    missing = kept.groupBy("_content").agg(F.min("_key").alias("_key")).join(stored(), "_content", "left_anti")
    texts = df.select(key, digest.alias("_content"), text.alias("_text"))
    # The ids are the small side: the texts are dealt out once and never sorted.
    encoded = texts.join(missing.hint("shuffle_hash"), ["_key", "_content"]).select(
        F.lit(version).alias("tokenizer"), F.col("_content").alias("content"),
        encoded_length(F.col("_text"), tokenizer).alias("n_tokens"),
    )
    encoded.write.mode("append").parquet(cache)
    return kept.join(rekeyed(stored(), "_content"), "_content", "left").drop("_content", "_key")

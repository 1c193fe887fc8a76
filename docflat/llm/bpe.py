"""Byte-level BPE encoding and decoding of text columns.

A text is cut into words by the tokenizer's split pattern. Each word starts as
one part per byte, next to an array with the merge rank of every two adjacent
parts. The lowest rank is merged by deleting the boundary between its parts,
and only the two neighbouring ranks are looked up again, until no pair is left
that the vocabulary can merge. Words repeat, so every worker keeps the ids of
the words it met in a bounded dictionary.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The split pattern of byte-level BPE vocabularies.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The same pattern with the letters, numbers and white space below U+0250 spelled
# out, which the faster standard module can run on texts without other characters.
_L, _N, _S = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼½¾", "\t-\r \x85\xa0"
LATIN_WORDS = rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_L}]+| ?[{_N}]+| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+"

#: Scanning a word's rank array for its minimum takes time in the square of its
#: length; words above this many bytes go through a heap with the same result.
SHORT_WORD_BYTES = 200

#: Words remembered per worker process; the dictionary starts afresh beyond it.
REMEMBERED_WORDS = 400_000

_PART_BITS = 24
_PART_MASK = (1 << _PART_BITS) - 1
_NO_MERGE = 1 << 62


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in byte order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


class _Remembered(dict):
    """Ids by word, computed when a word is first asked for."""

    def __init__(self, encode_word: Callable[[bytes], tuple[int, ...]]):
        super().__init__()
        self._encode_word = encode_word

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self[word] = self._encode_word(word.encode())
        return ids


class ByteBpe:
    """Encoder and decoder for a byte-level BPE vocabulary in tokenizer JSON."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        alphabet = byte_alphabet()
        byte_of = {c: b for b, c in alphabet.items()}
        self.byte_ids = [vocab[alphabet[b]] for b in range(256)]
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            key = vocab[left] << _PART_BITS | vocab[right]
            self.merges[key] = rank << _PART_BITS | vocab[left + right]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
        self.bytes_of = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in vocab.items():
            if token not in self.special:
                self.bytes_of[i] = bytes(byte_of[c] for c in token)
        for content, i in self.special.items():
            self.bytes_of[i] = content.encode()
        self._special = re.compile("|".join(map(re.escape, self.special))) if self.special else None
        self._words, self._latin_words = regex.compile(WORDS), re.compile(LATIN_WORDS)
        self._beyond_latin = re.compile("[^\0-\u024f]")
        self._known = _Remembered(self.encode_word)

    def encode(self, text: str) -> list[int]:
        """Ids of a text; a special token's string in it becomes that token."""
        if not self._special or not any(s in text for s in self.special):
            return self._encode_plain(text)
        ids, at = [], 0
        for found in self._special.finditer(text):
            ids += self._encode_plain(text[at : found.start()])
            ids.append(self.special[found[0]])
            at = found.end()
        return ids + self._encode_plain(text[at:])

    def decode(self, ids: Iterable[int]) -> str:
        """Text of the ids; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")

    def _encode_plain(self, text: str) -> list[int]:
        pattern = self._words if self._beyond_latin.search(text) else self._latin_words
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        return list(chain.from_iterable(map(self._known.__getitem__, pattern.findall(text))))

    def encode_word(self, word: bytes) -> tuple[int, ...]:
        parts = [self.byte_ids[b] for b in word]
        return self._merge_scanning(parts) if len(parts) <= SHORT_WORD_BYTES else self._merge_queued(parts)

    def _merge_scanning(self, parts: list[int]) -> tuple[int, ...]:
        rank_of = self.merges.get
        ranks = [rank_of(a << _PART_BITS | b, _NO_MERGE) for a, b in zip(parts, parts[1:])]
        while ranks:
            lowest = min(ranks)
            if lowest == _NO_MERGE:
                break
            i = ranks.index(lowest)
            parts[i] = lowest & _PART_MASK
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank_of(parts[i - 1] << _PART_BITS | parts[i], _NO_MERGE)
            if i < len(ranks):
                ranks[i] = rank_of(parts[i] << _PART_BITS | parts[i + 1], _NO_MERGE)
        return tuple(parts)

    def _merge_queued(self, parts: list[int]) -> tuple[int, ...]:
        """The same merges for a very long word: a heap of ranks over linked parts."""
        end = len(parts)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        queue: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < end:
                a, b = parts[i], parts[after[i]]
                if (merge := self.merges.get(a << _PART_BITS | b)) is not None:
                    heapq.heappush(queue, (merge, i, a, b))

        for i in range(end - 1):
            offer(i)
        while queue:
            merge, i, a, b = heapq.heappop(queue)
            if parts[i] != a or after[i] >= end or parts[after[i]] != b:
                continue
            gone = after[i]
            parts[i], parts[gone] = merge & _PART_MASK, -1
            after[i] = after[gone]
            if after[i] < end:
                before[after[i]] = i
            offer(i)
            offer(before[i])
        return tuple(p for p in parts if p >= 0)


@lru_cache(maxsize=4)
def _tokenizer(path: str) -> tuple[ByteBpe, list[str]]:
    bpe = ByteBpe(path)
    return bpe, list(map(str, range(len(bpe.bytes_of))))


def token_ids(text: Column, tokenizer: str) -> Column:
    """An array<int> column with the token ids of each text.

    ``tokenizer`` is the path of a byte-level BPE tokenizer JSON file that every
    executor can open. A null or empty text has an empty array; repeated rows
    have equal arrays.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        bpe, _ = _tokenizer(tokenizer)
        return pa.array((bpe.encode(t.as_py() or "") for t in texts), pa.list_(pa.int32()))

    return encode(text)


def decoded_text(ids: Column, tokenizer: str) -> Column:
    """A string column with the text of each array of token ids (null: empty)."""

    @F.arrow_udf("string")
    def decode(arrays: pa.Array) -> pa.Array:
        bpe, _ = _tokenizer(tokenizer)
        return pa.array((bpe.decode(a.as_py() or ()) for a in arrays), pa.string())

    return decode(ids)


def with_token_digests(df: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """Encode and decode every text, keeping the token count and two digests.

    Adds ``n_tokens`` (long), ``ids_sha256`` (SHA-256 in hex of the decimal ids
    joined by commas) and ``decoded_sha256`` (of the decoded text in UTF-8), so
    that a corpus can be checked without moving its ids. Null counts as empty
    text. Columns of these names are replaced; all others stay.
    """
    names = ("n_tokens", "ids_sha256", "decoded_sha256")

    @F.arrow_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pa.Array) -> pa.Array:
        bpe, decimal = _tokenizer(tokenizer)
        counts, of_ids, of_text = [], [], []
        for text in texts:
            ids = bpe.encode(text.as_py() or "")
            counts.append(len(ids))
            of_ids.append(hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
            of_text.append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())], list(names))

    found = df.withColumn("_digests", digests(F.col(text_col)))
    return found.withColumns({n: F.col("_digests")[n] for n in names}).drop("_digests")

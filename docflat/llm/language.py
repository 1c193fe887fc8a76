"""Language of texts by cross-parsing against samples of each language.

A text is read as phrases, each the longest that occurs in a language's sample;
a suffix automaton of the sample follows every phrase letter by letter. The
language that needs the fewest phrases, weighed by the bits that name a place in
its sample, wins. Many texts are read in step, in blocks that start new phrases.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A language's sample: at most this many labelled texts, and none after those that reach this length together.
SAMPLE_TEXTS = 40
SAMPLE_CHARS = 30_000

_BLOCK = 512
_TOGETHER = 1_000_000
_SPACE, _UNSEEN, _PAD = 0, 1, 2


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Next state by symbol for every state, 0 being the start."""
    after: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text:
        new, at = len(after), last
        after.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and symbol not in after[at]:
            after[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = after[at][symbol]
            if length[target] != length[at] + 1:
                copy = len(after)
                after.append(dict(after[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and after[at].get(symbol) == target:
                    after[at][symbol] = copy
                    at = link[at]
                link[target] = copy
                target = copy
            link[new] = target
        last = new
    return after


def packed(after: list[dict[int, int]], symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """The transitions of all states in one array, and where each state's begin.

    A state's transition by a symbol lies that many places after the state's own
    begin, as (state << 32 | next state); the rows of different states interlock.
    So the size follows the transitions there are, however many symbols exist.
    """
    places = 2 * sum(map(len, after)) + symbols
    used, begins = bytearray(places + symbols), np.zeros(len(after), np.int32)
    table = np.full(places + symbols, -1, np.int64)
    for state in sorted((s for s, targets in enumerate(after) if len(targets) > 1), key=lambda s: -len(after[s])):
        targets = after[state]
        # Begins are spread by a hash of the state, and move on until all places are free.
        begin = state * 2_654_435_761 % places
        while any(used[begin + symbol] for symbol in targets):
            begin = (begin + 1) % places
        begins[state] = begin
        for symbol, target in targets.items():
            used[begin + symbol] = 1
            table[begin + symbol] = state << 32 | target
    single = [(state, *next(iter(targets.items()))) for state, targets in enumerate(after) if len(targets) == 1]
    if single:
        state, symbol, target = np.array(single, np.int64).T
        # Begins may not be negative, so these fill the free places after the first row of symbols.
        place = symbols + np.flatnonzero(np.frombuffer(used, np.uint8)[symbols:] == 0)[: len(single)]
        begins[state] = place - symbol
        table[place] = state << 32 | target
    return table, begins


class CrossParser:
    """Phrase counts of texts in several languages at once."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [language for language, _ in samples]
        letters = sorted({c for _, text in samples for c in text.lower() if c.isalpha()})
        self.symbol = np.fromiter((_UNSEEN if chr(c).isalpha() else _SPACE for c in range(0x110000)), np.int32, 0x110000)
        self.symbol[[ord(c) for c in letters]] = np.arange(3, 3 + len(letters))
        states: list[dict[int, int]] = []
        self.starts, self.bits = [], []
        #: The state after a phrase's first letter, by language and symbol.
        self.first = np.zeros((len(samples), 3 + len(letters)), np.int64)
        for number, (_, text) in enumerate(samples):
            own, start = self.symbols(text), len(states)
            after = suffix_automaton(own.tolist())
            # The start state gets no next ones, so that every letter after it begins a phrase.
            # A letter that the sample lacks is a phrase alone and leads back to it.
            self.first[number] = start
            self.first[number, list(after[0])] = [start + target for target in after[0].values()]
            states += [{}, *({symbol: start + target for symbol, target in targets.items()} for targets in after[1:])]
            self.starts.append(start)
            self.bits.append(np.log2(len(own) + 2))
        self.table, self.begins = packed(states, 3 + len(letters)) if samples else (None, None)

    def symbols(self, text: str) -> np.ndarray:
        """Small letters as symbols; everything between them is one blank."""
        found = self.symbol[np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)]
        blank = found == _SPACE
        return found[~(blank & np.append(True, blank[:-1]))] if len(found) else found

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Number of phrases by text and language."""
        blocks = np.array([-(-len(t) // _BLOCK) for t in texts])
        padded = np.full((blocks.sum(), _BLOCK), _PAD, np.int32)
        firsts = np.append(0, np.cumsum(blocks))
        for text, first in zip(texts, firsts):
            padded.reshape(-1)[first * _BLOCK : first * _BLOCK + len(text)] = text
        state = np.repeat(np.array(self.starts, np.int64)[:, None], len(padded), axis=1)
        ended = np.zeros(state.shape, np.int32)
        for column in np.ascontiguousarray(padded.T):
            found = self.table[self.begins[state] + column]
            # Where a phrase ends the next one starts with the same letter.
            new = (found >> 32 != state) & (column != _PAD)
            ended += new
            state = np.where(new, self.first[:, column], np.where(column != _PAD, found & 0xFFFFFFFF, state))
        return np.stack([ended[:, a:b].sum(axis=1) for a, b in zip(firsts, firsts[1:])])

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The likeliest language and a score from 0 to 1 for each text."""
        languages, scores, waiting, size = ["und"] * len(texts), [0.0] * len(texts), [], 0

        def finish() -> None:
            if waiting:
                rates = self.phrases([symbols for _, symbols in waiting]) * np.array(self.bits)
                weights = (rates / rates.min(axis=1, keepdims=True)) ** -8.0
                for (i, _), weight in zip(waiting, weights):
                    languages[i] = self.languages[int(weight.argmax())]
                    scores[i] = float(weight.max() / weight.sum())
                waiting.clear()

        for i, text in enumerate(texts):
            symbols = self.symbols(text or "")
            if (symbols != _SPACE).any() and self.languages:
                waiting.append((i, symbols))
                size += len(symbols)
            if size > _TOGETHER:
                finish()
                size = 0
        finish()
        return languages, scores


@lru_cache(maxsize=2)
def _parser(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    return CrossParser(samples)


def learn_samples(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> tuple[tuple[str, str], ...]:
    """A bounded sample of text for every language among the labelled rows.

    The rows are chosen by a hash of their id, so the same table gives the same
    samples. Texts are taken whole; those longer than SAMPLE_CHARS come last, the
    shortest first, for languages that have no others. Rows without an id, a
    language or text are left out.
    """
    usable = labelled.select(F.col(lang_col).alias("lang"), F.col(id_col).alias("_id"), F.col(text_col).alias("text")).dropna()
    usable = usable.withColumn("_digest", F.xxhash64("text"))
    sizes = usable.select("lang", "_id", "_digest", F.length("text").alias("_size"))
    order = Window.partitionBy("lang").orderBy(F.greatest("_size", F.lit(SAMPLE_CHARS)), F.xxhash64("_id"), "_id", "_digest")
    chosen = sizes.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= SAMPLE_TEXTS)
    before = F.coalesce(F.sum("_size").over(Window.partitionBy("lang").orderBy("_n").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    chosen = chosen.withColumn("_before", before).where(F.col("_before") < SAMPLE_CHARS)
    rows = usable.join(F.broadcast(chosen.select("lang", "_id", "_digest", "_n")), ["lang", "_id", "_digest"]).dropDuplicates(["lang", "_n"])
    texts: dict[str, str] = {}
    for row in sorted(rows.collect(), key=lambda r: (r.lang, r._n)):
        texts[row.lang] = (texts.get(row.lang, "") + " " + row.text).strip()
    return tuple(sorted((lang, text) for lang, text in texts.items() if any(map(str.isalpha, text))))


def identified(text: Column, samples: tuple[tuple[str, str], ...]) -> Column:
    """A struct column (lang, score) for each text.

    Texts that are null or hold no letter have the language ``und`` and score 0;
    so has every text if there are no samples. Ties go to the first language in
    alphabetical order.
    """

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        languages, scores = _parser(samples).predict(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return predict(text)

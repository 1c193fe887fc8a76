"""Near duplicates, repeated passages and benchmark items against brute force."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from docflat.llm import contamination, jobs, sentence_spans, simhash, vectors
from docflat.llm.shared import connected_components


def components(n: int, linked) -> list[int]:
    """Smallest reachable position, by repeated passes over a boolean matrix."""
    root = np.arange(n)
    while True:
        new = np.array([min(root[i], root[linked[i]].min(initial=i)) for i in range(n)])
        if (new == root).all():
            return root.tolist()
        root = new


def test_connected_components(spark):
    chain = [(i, i + 1) for i in range(0, 40)] + [(100, 90), (90, 95), (7, 7), (200, 201), (201, 200)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90, 200: 200, 201: 200}


def fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components_equal_all_pairs(spark, odd, root_tiny):
    docs = spark.read.parquet(os.path.join(root_tiny, "documents.parquet")).select("doc_id", "text")
    docs = docs.union(odd.where("doc_id IS NOT NULL").select(F.col("doc_id") + 1_000_000, "text"))
    rows = sorted(docs.collect(), key=lambda r: r.doc_id)
    prints = np.array([fingerprint(r.text or "") for r in rows], np.uint64)
    linked = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2
    expected = sorted((rows[i].doc_id, f"{prints[i]:016x}", rows[c].doc_id) for i, c in enumerate(components(len(rows), linked)))
    assert sorted(map(tuple, simhash.near_duplicates(docs).collect())) == expected
    assert simhash.near_duplicates(odd.limit(0)).count() == 0


def test_crowded_keys_link_the_same_fingerprints(spark, monkeypatch):
    rng = np.random.default_rng(5)
    base = int(rng.integers(2**62))
    prints = sorted({base} | {base ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 62, (150, 2))})
    frame = spark.createDataFrame([(p,) for p in prints], "fp long")
    linked = np.bitwise_count(np.array(prints)[:, None] ^ np.array(prints)[None, :]) <= 2
    for crowded in (2, 50, 10_000):
        monkeypatch.setattr(simhash, "CROWDED", crowded)
        found = {r.node: r.root for r in connected_components(simhash.links(frame)).collect()}
        assert [found.get(p, p) for p in prints] == [prints[c] for c in components(len(prints), linked)]


def test_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((60, 24))
    rows = [c + rng.standard_normal(24) * rng.choice([0.05, 0.12, 0.3]) for c in centres for _ in range(6)]
    rows += [rows[0], rows[0] * 3]
    units = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    # Made-up faulty vectors: they link with nothing.
    faulty = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [float("inf")] * 24, [1.0, 2.0]]
    data = [(i, v if v is None else list(map(lambda x: x if x is None else float(x), v))) for i, v in enumerate([*rows, *faulty])]
    found = sorted(vectors.near_duplicates(spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect())
    assert len(found) == len(data)
    links = np.array([r.n_links for r in found])
    assert (links[: len(rows)] <= linked.sum(axis=1)).all() and links.sum() >= 0.97 * linked.sum()
    assert all((r.n_links, r.component_id, r.kept) == (0, r.vec_id, True) for r in found[len(rows) :])
    assert found[0].n_links and found[len(rows) - 2].component_id == found[0].component_id


def test_split_groups_count_every_link_once(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = [(i, (np.ones(16) + rng.standard_normal(16) * 0.01).tolist()) for i in range(60)]
    monkeypatch.setattr(vectors, "TOGETHER", 7)
    found = vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(59, 0)}


def test_repeated_passages_stay_once(spark):
    passage = "A long notice that many pages carry word for word stands here. It goes on for a second sentence of many more words than one. "
    rows = [(1, "First page. " + passage + "Its own end."), (2, passage), (3, "Third page begins. " + passage.upper() + "And ends."), (4, None), (5, "")]
    rows += [(6, "Short. Words. Short. Words."), (7, "Short. Words."), (8, "Twice here. " + "Ten words that stand on one line of this page. " * 4)]
    found = {r.doc_id: r for r in sentence_spans.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].text == rows[0][1] and found[2].text == "" and found[2].first_ids == [1]
    assert found[3].text == "Third page begins. And ends." and found[3].n_removed == 2
    assert found[4].text is None and found[5].text == "" and found[6].n_removed == found[7].n_removed == 0
    assert found[8].text.startswith("Twice here. Ten words") and found[8].n_removed > 0
    for text in ("a. b! c?\n\nd  e.f", "", "...", "x\n"):
        assert "".join(sentence_spans.sentences(text)) == text


def test_a_join_finds_more_repeats_than_the_filter_holds(spark, monkeypatch):
    notice = "This notice stands on every page of the site. It has a second sentence that makes it long enough to be found again. "
    docs = spark.createDataFrame([(i, f"{notice}Page {i} ends.", f"k{i}") for i in range(5)], "doc_id long, text string, _key string")
    filtered = sorted(sentence_spans.remove_repeated(docs).collect())
    assert [(r.text, r._key) for r in filtered[1:]] == [(f"Page {i} ends.", f"k{i}") for i in range(1, 5)]
    monkeypatch.setattr(sentence_spans, "BITS_EACH", sentence_spans.FILTER_BITS + 1)
    assert sorted(sentence_spans.remove_repeated(docs).collect()) == filtered
    assert sentence_spans.remove_repeated(docs.limit(0)).count() == 0


def test_repeats_inside_long_sentences_are_cut(spark):
    rng = np.random.default_rng(3)
    words = lambda n: " ".join("".join(rng.choice(list("abcdefghij"), 6)) for _ in range(n))
    shared = words(60)
    rows = [(i, f"{words(25)} {shared} {words(25)}.") for i in range(20)]
    found = {r.doc_id: r for r in sentence_spans.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0].text == rows[0][1]
    for i, text in rows[1:]:
        own = set(text[:-1].split()) - set(shared.split())
        kept = set(found[i].text[:-1].split())
        assert own - kept == set() and len(kept & set(shared.split())) < 30
    for text in ("a. b! c?\n\nd  e.f", "", " \n", "。\n " + shared + "。\n x", rows[0][1]):
        assert "".join(sentence_spans.parts(text)) == text


def test_short_sentences_that_end_a_passage_are_cut(spark):
    passage = "The ferry leaves the northern pier at nine in the morning on most days. Tickets are sold on board by the crew. Bring cash. No dogs. "
    rows = [(1, passage + "One page ends here."), (2, passage + "Another page has its own last words.")]
    found = {r.doc_id: r.text for r in sentence_spans.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: "Another page has its own last words."}


def test_contained_items_equal_brute_force(spark, root_small, odd, monkeypatch):
    docs = spark.read.parquet(os.path.join(root_small, "documents.parquet")).select("doc_id", "text").union(odd.select("doc_id", "text"))
    items = spark.read.parquet(os.path.join(root_small, "benchmark.parquet")).select("item_id", "text")
    extra = [(900, None), (901, ""), (902, "One, two!"), (904, "Old bridge was closed"), (905, "storm"), (903, "the river ran high after the storm"), (903, "the river ran high after the storm and fell")]
    items = items.union(spark.createDataFrame(extra, items.schema))

    def shingles(text, lengths=(5,)):
        words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
        return {tuple(words[i : i + n]) for n in lengths for i in range(max(1, len(words) - n + 1))} if words else set()

    wanted = Counter()
    known = [(r.item_id, shingles(r.text)) for r in items.collect()]
    for row in docs.collect():
        held = shingles(row.text, range(1, 6))
        wanted.update((row.doc_id, item) for item, own in known if own and len(own & held) / len(own) >= 0.8)
    for sent in (contamination.SENT_BYTES, 0):
        monkeypatch.setattr(contamination, "SENT_BYTES", sent)
        assert Counter((r.doc_id, r.item_id) for r in contamination.find_contained(docs, items).collect()) == wanted
    assert contamination.find_contained(docs, items.limit(0)).count() == contamination.find_contained(docs.limit(0), items).count() == 0
    assert jobs.contaminated_documents(spark, root_small).count() > 0

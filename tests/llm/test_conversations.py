"""Repairs of conversations and their shared prefixes against brute force.

All conversations here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from docflat.llm import turn_repair
from docflat.llm.prefix_trie import prefix_trie
from docflat.llm.shared import joined_digests

TURNS = "conv_id long, turn long, role string, text string, audit string, node int"


def every_repair(codes: str, inserts: int) -> list[tuple[int, str]]:
    """Cost and edits of all repairs with at most so many insertions, by trying every edit at every place."""
    found = []

    def go(done: int, roles: str, cost: int, audit: str, left: int) -> None:
        if done == len(codes) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, audit))
        if left:
            for role in "ua":
                go(done, roles + role, cost + 2, audit + "I", left - 1)
        if done < len(codes):
            go(done + 1, roles, cost + 3, audit + "D", left)
            if codes[done] != "d":
                cut = codes[done].isupper()
                go(done + 1, roles + codes[done].lower(), cost + cut, audit + "K", left)
                for role in "ua":
                    go(done + 1, roles + role, cost + cut + 2, audit + "R", left)

    go(0, "", 0, "", inserts)
    return found


def test_edits_are_the_cheapest_and_first():
    for codes in map("".join, itertools.chain(*(itertools.product("suadUx", repeat=n) for n in range(4)))):
        assert turn_repair.cheapest_edits(codes) == min(every_repair(codes, 4)), codes
    for codes in ("uuaaS", "auxdua", "ssuUA"):
        assert turn_repair.cheapest_edits(codes) == min(every_repair(codes, 3)), codes


def test_a_very_long_conversation_is_repaired_quickly():
    codes = "".join(random.Random(3).choices("suadUAx", (1, 9, 9, 2, 1, 1, 1), k=100_000))
    cost, audit = turn_repair.cheapest_edits(codes)
    turns = iter(codes)
    paid = {"I": 2, "D": 3, "K": 0, "R": 2}
    assert cost == sum(paid[e] + (e != "I" and next(turns).isupper() and e != "D") for e in audit)
    assert next(turns, None) is None


@pytest.fixture(scope="module")
def turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),  # sound
        (2, 0, "user", "Why?"), (2, 3, "user", "Why?"), (2, 4, "assistant", "Because it is \n"),  # repeated, cut off, two numbers missing
        (3, None, None, None), (3, 5, "tool", "x."), (None, 0, "assistant", "No id."), (4, 1, "user", " \t"), (4, 1, "user", " \t"),
    ]
    return spark.createDataFrame([(*r, "theirs", 7) for r in rows], TURNS).repartition(3)


def test_faults_and_repaired_turns(turns):
    repairs = turn_repair.find_repairs(turns)
    found = {r.conv_id: tuple(r)[1:] for r in repairs.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 1, 1, 1, 4, "KDK"), 3: (0, 1, 0, 0, 1, 6, "DD"),
        None: (0, 0, 0, 0, 0, 2, "IK"), 4: (0, 2, 0, 0, 1, 6, "DD"),
    }
    repaired = turn_repair.repaired_turns(turns, repairs)
    texts = {}
    for r in repaired.collect():
        assert r.position == len(texts.setdefault(r.conv_id, []))
        texts[r.conv_id].append((r.role, r.text, r.edit))
    assert texts == {
        1: [("system", "Be kind.", "keep"), ("user", "Hi.", "keep"), ("assistant", "Hello!", "keep")],
        2: [("user", "Why?", "keep"), ("assistant", "Because it is \n", "keep")],
        None: [("user", "", "insert"), ("assistant", "No id.", "keep")],
    }
    assert turn_repair.find_repairs(turns.limit(0)).count() == 0
    assert turn_repair.repaired_turns(turns.limit(0), repairs.limit(0)).count() == 0


def trie_by_hand(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for id_, sequence in conversations.items():
        for depth in range(len(sequence) + 1):
            members.setdefault(tuple(sequence[:depth]), []).append(id_)
    nodes = set()
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        children = sum(1 for m in members if m and m[:-1] == node)
        parent = min(members[node[:-1]]) if node else None
        ends = ",".join(map(str, sorted(i for i in ids if len(conversations[i]) == len(node))))
        nodes.add((min(ids), len(node), parent, len(ids), children, len(leaves), saved, ends))
    return nodes


def test_trie_equals_brute_force(spark):
    chance = random.Random(11)
    pick = lambda: (chance.choice(("user", "assistant")), chance.choice(("", "a", "bb", "ça va")))
    conversations = {i: [pick() for _ in range(chance.randrange(5))] for i in range(120)}
    conversations |= {i: conversations[3] for i in range(200, 260)} | {300: [("user", "a")] * 40}
    rows = [(i, t, role, text, None, None) for i, sequence in conversations.items() for t, (role, text) in enumerate(sequence)]
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, TURNS).repartition(5), ids)
    ends: dict[bytes, list[int]] = {}
    for r in found.ends.collect():
        ends.setdefault(bytes(r.node), []).append(r.conv_id)
    got = [(*r[2:], ",".join(map(str, sorted(ends.get(bytes(r.node), []))))) for r in found.nodes.collect()]
    assert len(got) == len(set(got)) and set(got) == trie_by_hand(conversations)


def test_trie_of_odd_rows(turns):
    found = {(r.conv_id, r.depth): (r.n_convs, r.n_children, r.n_leaves) for r in prefix_trie(turns).nodes.collect()}
    assert found[1, 0] == (4, 4, 4) and found[4, 2] == (1, 0, 1) and len(found) == 11
    assert prefix_trie(turns.limit(0)).nodes.count() == 0


def test_joined_digests(spark):
    rows = spark.createDataFrame([(k, n, str(n)) for k in (1, 2, None) for n in range(4000)], "k long, n long, t string").repartition(7)
    found = joined_digests(rows.repartition("k").sortWithinPartitions("k", "n"), "k", "t", ", ").collect()
    assert {r.k: r.sha256 for r in found} == dict.fromkeys((1, 2, None), hashlib.sha256(", ".join(map(str, range(4000))).encode()).hexdigest())

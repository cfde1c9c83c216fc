"""The trie of conversations against one built in Python; all chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from starlathe.llm import prefix_trie as module
from starlathe.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def expected(convs: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for c in sorted(convs):
        for d in range(len(convs[c]) + 1):
            members[tuple(convs[c][:d])].append(c)
    children = defaultdict(int)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, own in members.items():
        words = len([w for w in node[-1][1].translate({i: " " for i in range(9, 14)}).split(" ") if w]) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(own) - 1) * words
    ends = lambda node: ",".join(str(c) for c in members[node] if len(convs[c]) == len(node))
    return sorted((own[0], len(node), members[node[:-1]][0] if node else None, len(own), children[node], leaves[node], saved[node],
                   hashlib.sha256(ends(node).encode()).hexdigest()) for node, own in members.items())


def conversations(rng: random.Random) -> dict[int, list[tuple[str, str]]]:
    say = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "hi", "a b", "a  b", "é\x0bx", "one two three"]))
    convs = {c: [say() for _ in range(rng.randrange(1, 6))] for c in range(-3, 150)}
    convs |= {c: [("user", "hello there"), ("assistant", "yes ?"), ("user", f"{c % 3}")] for c in range(1000, 1400)}  # very common
    convs |= {c: [("user", "u" * 40_000), *[say() for _ in range(300)]] for c in (2000, 2001)}
    convs[2002] = convs[2000]
    return convs


@pytest.mark.parametrize("limits", [{}, {"MOST_CELLS": 1, "HASHES": 1, "BLOCK": 64, "IDS_AT_ONCE": 7}, {"CELLS_EACH": 1, "BLOCK": 64}])
def test_equals_a_trie_in_python(spark, monkeypatch, limits):
    """The second case has a sketch so small that most single beginnings look shared; in the
    third some do, also after others of their conversation that do not."""
    for name, value in limits.items():
        monkeypatch.setattr(module, name, value)
    convs = conversations(random.Random(5))
    rows = [(c, i, role or None, text or None, "clash") for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    convs |= {c: [] for c in (7000, 7001)}
    empty = spark.createDataFrame([(7000,), (7001,)], "conv_id long")
    got = prefix_trie(spark.createDataFrame([*rows, (None, 0, "user", "lost", "")], SCHEMA).repartition(6), empty)
    assert sorted(map(tuple, got.collect())) == expected(convs)


def test_order_of_turns_and_empty_tables(spark):
    rows = [(1, None, "user", "first", ""), (1, -1, "b", "second", ""), (1, 5, "a", "fifth", ""), (1, 5, "a", "fifth", ""), (1, 5, "b", "a", ""),
            (2, 0, "user", "first", ""), (2, 1, "b", "second", ""), (2, 2, "a", "fifth", ""), (2, 3, "a", "fifth", "")]
    got = {(r.conv_id, r.depth): (r.n_convs, r.n_children) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(1, d): (2, 1) for d in range(5)} | {(1, 5): (1, 0)}
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(none).count() == 0
    only = prefix_trie(none, spark.createDataFrame([(3,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == expected({3: []})

"""Near-duplicate groups against a comparison of all pairs, on invented texts."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from starlathe.llm.components import connected_components
from starlathe.llm.near_duplicates import near_duplicates
from starlathe.llm.word_hashes import BY_MARKS, BY_SPACE, hash_runs, hash_words


def shingles(text: str | None) -> set:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").translate({i: " " for i in (9, 10, 11, 12, 13)}).split(" ")
    words = [w for w in words if w]
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def components(links: list[tuple[int, int]], ids: list[int]) -> dict[int, int]:
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        x, y = sorted((find(a), find(b)))
        root[y] = x
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("alike", [80, 85])
def test_groups_equal_those_of_all_pairs(spark, alike):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    texts = [None, "", " \n", "one two", "ONE two", "one  two three", "é É", "x " * 4000, "x " * 9, "a b c d e", "a b c d e f"]
    passage = [word() for _ in range(40)]
    for size, edits in ((60, 6), (60, 2), (3, 1), (2, 0)):
        base = [word() for _ in range(120)]
        for _ in range(size):  # edited copies, from light to heavy
            copy = list(base)
            for _ in range(rng.randrange(edits + 1)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(rng.choice([" ", "\n", "  "]).join(copy))
    texts += [" ".join(passage + [word() for _ in range(rng.randrange(5, 80))]) for _ in range(60)]
    order = list(range(len(texts)))
    rng.shuffle(order)
    rows = [(i, texts[k], i) for i, k in enumerate(order)]
    sets = {i: shingles(t) for i, t, _ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= alike * len(sets[a] | sets[b])]
    want = components(links, list(sets))
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id long").repartition(5)
    got = {r.doc_id: r for r in near_duplicates(docs, alike).collect()}
    assert {i: len(s) for i, s in sets.items()} == {i: r.n_shingles for i, r in got.items()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = [(4, "a b c d e f"), (4, "a b c d e f"), (None, "a b c d e f"), (9, "A B c d e f"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect()), key=str)
    assert got == [(4, 4, True), (4, 4, True), (9, 4, False), (None, None, True), (None, None, True)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(8)
    links = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1400)] + [(2000 + i, 2000 + (i + 1) % 50) for i in range(50)] + [(7, 7)]
    links = [(a, b) if rng.random() < 0.5 else (b, a) for a, b in links]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == components(links, sorted({i for x in links for i in x}))


def test_word_hashes_follow_the_words():
    texts = ["Ab ab", None, "AB", "", "é x", " x\té ", "b" * 300_000 + " ab", "a-b a b"]
    for values, split in ((BY_SPACE, [["ab", "ab"], [], ["ab"], [], ["é", "x"], ["x", "é"], ["b" * 300_000, "ab"], ["a-b", "a", "b"]]),
                          (BY_MARKS, [["ab", "ab"], [], ["ab"], [], ["é", "x"], ["x", "é"], ["b" * 300_000, "ab"], ["a", "b", "a", "b"]])):
        column, seen = pa.array(["skipped", *texts]).slice(1), {}
        for first, words, bounds in hash_words(column, values):
            for i in range(len(bounds) - 1):
                own = words[bounds[i]:bounds[i + 1]].tolist()
                assert len(own) == len(split[first + i])
                for word, value in zip(split[first + i], own):
                    assert seen.setdefault(word, value) == value
            runs, starts = hash_runs(words, bounds, 2)
            assert [b - a for a, b in zip(starts, starts[1:])] == [max(len(split[first + i]) - 1, 0) for i in range(len(bounds) - 1)]
            assert len(runs) == starts[-1]
        assert len(set(seen.values())) == len(seen)

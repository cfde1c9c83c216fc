"""Test items planted in invented texts, whole, edited and in part."""

from __future__ import annotations

import random

import numpy as np

from starlathe.llm.decontamination import align, find_leaks


def plain_score(item: list, text: list) -> int:
    """Smith-Waterman, cell by cell."""
    above, best = [0] * (len(text) + 1), 0
    for a in item:
        row = [0]
        for j, b in enumerate(text):
            row.append(max(0, above[j] + (2 if a == b else -1), above[j + 1] - 1, row[j] - 1))
        above, best = row, max(best, *row)
    return best


def test_alignment_equals_cell_by_cell():
    rng = np.random.default_rng(3)
    items, windows = rng.integers(2, 6, (200, 12)).astype(np.uint64), rng.integers(2, 6, (200, 30)).astype(np.uint64)
    items[:50, 8:], windows[:50, 20:] = 1, 0
    want = [plain_score([x for x in a if x > 1], [x for x in b if x]) for a, b in zip(items.tolist(), windows.tolist())]
    assert align(items, windows).tolist() == want


def test_copies_are_found_and_clean_texts_are_not(spark):
    rng = random.Random(12)
    common = ["the", "of", "and", "to", "in"]
    word = lambda: rng.choice(common) if rng.random() < 0.4 else "".join(rng.choice("abcdefgh") for _ in range(6))
    items = [[word() for _ in range(rng.randrange(15, 60))] for _ in range(40)]
    rows, want = [], {}
    for i in range(600):
        body, item = [word() for _ in range(rng.randrange(200))], rng.choice(items)
        at = rng.randrange(len(body) + 1)
        if i % 3 == 0:
            copy = list(item)
            for _ in range(len(item) // 8):  # changed, missing and added words
                k = rng.randrange(len(copy))
                copy[k:k + 1] = rng.choice([[word()], [], [copy[k], word()]])
            body[at:at] = copy
            want[i] = items.index(item)
        elif i % 3 == 1:
            body[at:at] = item[:len(item) // 4]
        text = rng.choice([" ", ", ", " | "]).join(body)
        rows.append((i, text.upper() if i % 2 else text, 0.5))
    rows += [(1000, None, 0.0), (1001, "", 0.0), (1002, " ".join(items[0]) * 2, 0.0), (1002, "Été " + " ".join(items[1]), 0.0)]
    benchmark = [(k, " ".join(x).capitalize() + ".") for k, x in enumerate(items)] + [(90, None), (91, "two words"), (92, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double").repartition(4)
    got = find_leaks(docs, spark.createDataFrame(benchmark, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {*want.items(), (1002, 0), (1002, 1)}
    assert max(r.score for r in got) == 1.0


def test_every_fourth_word_changed(spark):
    """Also where other copies with the same changes, and an exact one, stand beside it."""
    items = [[f"w{k}x{i}" for i in range(n)] for k, n in enumerate((12, 16, 20, 40, 58))]
    edited = [[f"other{i}" if i % 4 == 3 else word for i, word in enumerate(item)] for item in items]
    texts = [*edited, *[edited[-1]] * 20, items[-1]]
    docs = spark.createDataFrame([(i, "before it " + " ".join(t) + " after it") for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(items)], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()) == [(i, min(i, 4)) for i in range(len(texts))]


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([(1, "a b c d")], f"{x} long, text string") for x in ("doc_id", "item_id"))
    assert find_leaks(docs, items).count() == 1
    assert find_leaks(docs.limit(0), items).count() == 0 == find_leaks(docs, items.limit(0)).count()

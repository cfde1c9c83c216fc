"""The manifest against a plain tree built in Python, on invented rows."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from starlathe.llm import dataset_manifest as module
from starlathe.llm.dataset_manifest import dataset_manifest, row_hash

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, tree string"


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(leaves: list[str]) -> tuple[str, list[list[tuple[int, str]]]]:
    """The root over ``leaves`` and, for each, the siblings with their side."""
    place, proofs = list(range(len(leaves))), [[] for _ in leaves]
    while len(leaves) > 1:
        for proof, i in zip(proofs, place):
            proof.append((i % 2, leaves[i ^ 1]) if i ^ 1 < len(leaves) else (2, ""))
        leaves = [h(*leaves[i:i + 2]) for i in range(0, len(leaves), 2)]
        place = [i // 2 for i in place]
    return leaves[0], proofs


def expected(rows: list[tuple]) -> list[tuple]:
    by_lang: dict = {}
    for r in rows:
        by_lang.setdefault(r[2], []).append((r[0], h(*map(field, r[:5])), r))
    order = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in order:
        by_lang[lang].sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
        trees[lang] = climb([leaf for _, leaf, _ in by_lang[lang]])
    root, above = climb([trees[lang][0] for lang in order])
    out = []
    for lang, top in zip(order, above):
        for (doc_id, leaf, row), proof in zip(by_lang[lang], trees[lang][1]):
            changed = doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 0 and row[3] is not None
            folded = h(*map(field, (*row[:3], row[3] + 1, row[4]))) if changed else leaf
            for side, sibling in proof + top:
                folded = h(sibling, folded) if side == 1 else h(folded, sibling)
            out.append((doc_id, leaf, trees[lang][0], root, h(*[s for _, s in proof + top]), folded, not changed))
    return sorted(out, key=str)


@pytest.mark.parametrize("levels", [3, 12])
def test_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(module, "LEVELS", levels)
    rows = [(i, "web" if i % 3 else None, "en", i, f"text é {i}") for i in range(700)]
    rows += [(i, "", "de", None if i % 5 else i, None if i % 2 else "") for i in range(2000, 2257)]
    rows += [(9001, "x", None, 1, "one"), (9002, "x", "", 1, "row each"), (9003, "x", "=en", 1, "y"), (9004, "x", "top", 1, "z"), (9005, "x", "1/0/=en", 1, "z")]
    rows += [(None, "x", "fr", 3, "no id"), (5000, "x", "fr", 3, "twice"), (5000, "x", "fr", 3, "twice"), (5000, "x", "fr", 3, "other"), (-7, "x", "fr", 3, "below")]
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA).repartition(7)
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    got = dataset_manifest(docs, FIELDS, row_hash(*[changed if f == "n_chars" else F.col(f) for f in FIELDS]))
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows)


@pytest.mark.parametrize("n", [1, 2, 3, 5])
def test_few_rows_and_the_own_hash(spark, n):
    rows = [(i, "a", "en", 1, "t") for i in range(n)]
    got = dataset_manifest(spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA), FIELDS).collect()
    assert all(r.verified and r.folded_root == r.root for r in got) and len(got) == n
    assert {r.subroot for r in got} == {expected(rows)[0][2]}


def test_empty_table(spark):
    assert dataset_manifest(spark.createDataFrame([], SCHEMA), FIELDS).count() == 0

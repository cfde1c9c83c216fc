"""Removed bytes against a search for every 50-byte string, on invented texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from starlathe.llm.repeated_passages import _deal_stretch, _fetch, anchors, remove_repeated_passages


def plain(rows: list[tuple[int, str | None]]) -> dict[int, tuple]:
    texts, first = {i: (t or "").encode() for i, t in rows}, {}
    for i in sorted(texts):
        for at in range(len(texts[i]) - 49):
            first.setdefault(texts[i][at:at + 50], i)
    out = {}
    for i, text in texts.items():
        gone = [False] * len(text)
        for at in range(len(text) - 49):
            if first[text[at:at + 50]] < i:
                gone[at:at + 50] = [True] * 50
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g))
    return out


def test_bytes_removed_equal_a_plain_search(spark):
    rng = random.Random(14)
    word = lambda: rng.choice(["the", "of", "and", "é", "中"]) if rng.random() < 0.5 else "".join(rng.choice("abc") for _ in range(4))
    prose = lambda n: " ".join(word() for _ in range(n))
    passages = [prose(rng.randrange(8, 40)) for _ in range(12)] + ["a" * 70, "ab" * 40, "x" * 49, "y" * 50, "z" * 51]
    texts = [None, "", "short", "a" * 300, "ab" * 200, prose(3000)]
    for _ in range(300):
        parts = [rng.choice(passages) if rng.random() < 0.4 else prose(rng.randrange(12)) for _ in range(rng.randrange(8))]
        k = rng.randrange(4)
        texts.append("".join(p[k:] for p in parts))  # passages lose their first letters, so that edges differ
    texts += texts[50:80]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, marks string").repartition(6)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_passages(docs).collect()}
    assert got == plain(rows)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_passages(docs, wide_group=3).collect()}
    assert got == plain(rows)


def test_edges_of_one_group_are_dealt_out():
    """A passage in many texts, each time between other letters."""
    rng = random.Random(6)
    other = lambda: "".join(rng.choice("abcdefgh") for _ in range(34))
    texts = [other() + "0123456789abcdef" + other() for _ in range(500)]
    marks = [[{"gram": 7, "start": 0, "end": 84, "wide": True}]] * len(texts)
    kind = pa.list_(pa.struct({"gram": pa.int64(), "start": pa.int32(), "end": pa.int32(), "wide": pa.bool_()}))
    batch = pa.record_batch({"doc_id": pa.array(range(500), pa.int64()), "text": texts, "marks": pa.array(marks, kind)})
    keys = Counter(k for out in _fetch([batch]) for k in out.column("key").to_pylist())
    assert keys.total() == 500 * 35 and max(keys.values()) < 10


def test_different_surroundings_are_told_apart():
    data = np.random.default_rng(5).integers(0, 256, 6_000_000).astype(np.uint8)
    around = anchors(data, np.array([0, len(data)]))["around"]
    assert len(around) > 300_000 and len(np.unique(around)) == len(around)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = "0123456789" * 6
    docs = spark.createDataFrame([(2, text), (2, text), (None, text), (3, text), (1, None)], "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_removed) for r in remove_repeated_passages(docs).collect()), key=str)
    assert got == [(1, 0), (2, 0), (2, 0), (3, 60), (None, 0)]
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_anchors_are_dealt_out_evenly():
    data = np.random.default_rng(6).integers(97, 123, 2_000_000).astype(np.uint8)
    sizes = Counter()
    for out in _deal_stretch(data, np.arange(0, len(data) + 1, 2_000), np.arange(1_000), 20):
        sizes.update({out.column("bucket")[0].as_py(): len(out.column("more")[0].as_py())})
    assert len(sizes) == 20 and max(sizes.values()) < 1.1 * sizes.total() / 20


def test_texts_are_shuffled_once(spark, tmp_path):
    """Every text ends in its own letters after a passage that all share, so both joins have rows."""
    passage = "0123456789" * 6
    spark.createDataFrame([(i, f"{i:03}" * 9 + passage + f"{i:03}" * 9) for i in range(300)], "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        kept = remove_repeated_passages(spark.read.parquet(f"{tmp_path}/docs"))
        assert sum(r.n_removed >= 60 for r in kept.collect()) == 299
        kept._jdf.collectToPython()
        assert "ReusedExchange" in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)

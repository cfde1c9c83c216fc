"""Packing: every token once, no sequence too long, hardly any room left."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from starlathe.llm.encoding import tokenizer_path
from starlathe.llm.packing import fullest_combination, pack_documents, plan_sequences


def test_fullest_combination_equals_trying_them_all():
    rng = random.Random(3)
    for _ in range(300):
        items = [rng.randrange(1, 40) for _ in range(rng.randrange(8))]
        room = rng.randrange(60)
        best = max(sum(c) for k in range(len(items) + 1) for c in combinations(items, k) if sum(c) <= room)
        got = fullest_combination(dict(Counter(items)), room)
        assert sum(got) == best and not Counter(got) - Counter(items)


def test_plan_places_every_piece_without_gaps():
    rng = random.Random(5)
    for capacity, sizes in ((100, [rng.randrange(1, 101) for _ in range(3000)]), (10, [7] * 1000), (10, [5] * 7), (10, [])):
        counts, inside = Counter(sizes), defaultdict(list)
        for length, low, high, first, each, offset in plan_sequences(dict(counts), capacity):
            for number in range(low, high):
                inside[first + (number - low) // each].append((offset + (number - low) % each * length, length))
        placed = Counter(length for pieces in inside.values() for _, length in pieces)
        assert placed == counts
        for pieces in inside.values():
            at = 0
            for offset, length in sorted(pieces):
                assert offset == at
                at += length
            assert at <= capacity
        if capacity == 100:
            assert len(inside) <= 1.005 * sum(sizes) / capacity


def test_every_token_of_every_document_is_packed_once(spark):
    rng = random.Random(11)
    texts = [None, "", "   ", "word " * 900, *(" ".join(rng.choice(["one", "Two", "three,", "四"]) for _ in range(rng.randrange(120))) for _ in range(200))]
    rows = [(i // 2, t, "x") for i, t in enumerate(texts)]  # ids repeat
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(7)
    got = pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=1, capacity=128).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    want = []
    for doc_id, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        want += [(doc_id, i // 128, i, len(ids[i:i + 128]), zlib.crc32(np.array(ids[i:i + 128], "<u4").tobytes())) for i in range(0, len(ids), 128)]
    assert sorted(tuple(r)[:5] for r in got) == sorted(want)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(pieces))]
        assert ends[:-1] == sorted(offset for offset, _ in pieces) and ends[-1] <= 128
    assert len(sequences) <= -(-sum(r.length for r in got) // 128) + 1


def test_empty_table_has_no_sequences(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer_path("word_bpe_49k.json"), 1).count() == 0

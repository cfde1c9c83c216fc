"""Token files and token counts against the tokenizers library itself."""

from __future__ import annotations

import random
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from starlathe.llm.encoding import Encoder, tokenizer_path, words_with_space, words_without_space
from starlathe.llm.token_counts import PieceCounter, token_counts, unigram_vocabulary
from starlathe.llm.token_files import (bits_needed, ids_crc32, pack_ids, read_ids, scan_token_files, unpack_ids,
                                       write_token_files)

# Texts made up for the tests: odd spaces, other scripts, special token names, one very long word.
TEXTS = ["", " ", "a", "Plain words, twice.  Two spaces\n\nand  \n lines ", " lead", "tab\tand\x1cseparator \x1d x",
         "don't we'll  'tis", "café 中文 \U0001f600\U0001f600 é   x", "<|endoftext|> <|startoftext|>x", "x" * 5000, "nul\0 byte",
         "▁odd ▁▁ marks", "  nb  space", "1234567 12 3", " \n x", "A  B   C    D"]


def random_texts(n: int) -> list[str]:
    rng = random.Random(7)
    letters = "ab the,.'s\n  \té中12"
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(n)]


@pytest.mark.parametrize("name,cut", [("byte_bpe_50k.json", words_with_space), ("word_bpe_49k.json", words_without_space)])
def test_ids_by_word_equal_ids_of_whole_texts(name, cut):
    whole = Tokenizer.from_file(tokenizer_path(name))
    whole.encode_special_tokens = True
    texts = TEXTS + random_texts(3000)
    want = [whole.encode(t, add_special_tokens=False).ids for t in texts]
    got = [np.frombuffer(x, "<u4").tolist() for x in Encoder(tokenizer_path(name), cut).encode(pa.array(["skipped", *texts]).slice(1))]
    for text, a, b in zip(texts, got, want):
        assert a == b, repr(text)


@pytest.mark.parametrize("width", [1, 3, 8, 13, 16, 17, 31, 32])
def test_packing_round_trip_and_random_access(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1001, dtype=np.uint64).astype(np.uint32)
    packed = pack_ids(ids, width)
    assert len(packed) == (1001 * width + 7) // 8
    for start, count in ((0, 1001), (0, 0), (7, 9), (1000, 1), (333, 500)):
        assert unpack_ids(packed, width, start, count).tolist() == ids[start:start + count].tolist()
    assert bits_needed(1 << width) == width


def test_files_hold_every_document_in_order(spark):
    texts = [None, *TEXTS]
    rows = [(3 * i % 50, t, "extra") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, value string").repartition(5)
    path = f"{spark.conf.get('spark.checkpoint.dir')}/{uuid.uuid4().hex}"
    write_token_files(docs, path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    stream, want = [], []
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((doc_id, len(stream), len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        stream += ids
    got = scan_token_files(spark, path, ids_crc32, "long").collect()
    assert sorted(map(tuple, got)) == want
    assert read_ids(spark, path, 10, 5000).tolist() == stream[10:5010]


def test_empty_table_gives_empty_files(spark):
    path = f"{spark.conf.get('spark.checkpoint.dir')}/{uuid.uuid4().hex}"
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, tokenizer_path("byte_bpe_50k.json"), 2)
    assert scan_token_files(spark, path, ids_crc32, "long").count() == 0
    assert len(read_ids(spark, path, 0, 10)) == 0


def library_counts(vocabulary, texts, by_bytes):
    tokenizer = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=by_bytes))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return [len(tokenizer.encode(t).ids) if t else 0 for t in texts]


def test_counts_follow_the_library_through_ties_and_unknown_characters():
    # Equal scores everywhere: only the tie rule decides.
    ties = [("<unk>", 0.0), *((p, -1.0) for p in ("a", "b", "ab", "ba", "aba", "▁", "▁a", "t", "th", "he", "the"))]
    sums = [("<unk>", 0.0), *((p, s) for p, s in (("a", -0.1), ("b", -0.2), ("ab", -0.3), ("ba", -0.30000000000000004), ("▁", -0.7)))]
    texts = [t for t in TEXTS if t != ""] + random_texts(4000)
    for vocabulary in (ties, sums):
        counter = PieceCounter(vocabulary)
        assert [counter.text(t) for t in texts] == library_counts(vocabulary, texts, False)


def test_counts_with_a_full_vocabulary(spark):
    path = tokenizer_path("piece_bpe_32k.model")
    texts = [None, *TEXTS, *random_texts(500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 n_tokens")
    got = [r.n_tokens for r in token_counts(docs, path).orderBy("doc_id").collect()]
    assert got == library_counts(unigram_vocabulary(path), texts, True)
    assert token_counts(docs.limit(0), path).count() == 0

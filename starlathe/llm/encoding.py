"""Token ids of whole texts, with every distinct word encoded once per worker.

A tokenizer cuts a text into words before it looks for pieces, so the ids of a text are
the ids of its words in a row.  Workers keep the ids of the words they have met under the
words' hashes.  Texts stay in Arrow's buffers: words are found, hashed and looked up by a
few numpy operations a megabyte, and only words not met before become Python strings.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from starlathe.llm.word_hashes import groups_of_texts, hash_spans, utf8

#: Words a worker remembers before it starts again with an empty memory.
REMEMBERED_WORDS = 3_000_000
#: Longer words, in bytes, go by a cryptographic hash.
LONG_WORD = 256

_VALUES = np.arange(1, 257, dtype=np.uint64)
#: Bytes that can begin a character that is not white space; the first bytes of the wider
#: spaces (U+0085, U+00A0, U+1680, U+2000 and on, U+3000) are left out.
_BEGINS_WORD = np.array([b > 0x20 and b not in (0xC2, 0xE1, 0xE2, 0xE3) for b in range(256)])

Spans = tuple[np.ndarray, np.ndarray]


def words_with_space(data: np.ndarray, begins: np.ndarray) -> Spans:
    """Cut before each space that begins a word, and where texts begin.

    Tokenizers that join a word with the space before it never put a piece
    across such a cut.
    """
    cut = np.zeros(len(data) + 1, bool)
    cut[:-2] = (data[:-1] == 0x20) & _BEGINS_WORD[data[1:]]
    cut[begins[1:-1][begins[1:-1] > 0] - 1] = False  # a space that ends a text begins no word
    cut[begins] = True
    bounds = np.flatnonzero(cut)
    return bounds[:-1], bounds[1:]


def words_without_space(data: np.ndarray, begins: np.ndarray) -> Spans:
    """Cut at spaces and line breaks, for tokenizers that ignore white space."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data != 0x20) & (data != 0x0A)
    starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    starts[begins], ends[begins] = inside[begins + 1], inside[begins]  # a text never continues the word before it
    return np.flatnonzero(starts), np.flatnonzero(ends)


class Encoder:
    """Ids of texts as little-endian unsigned 32-bit bytes."""

    def __init__(self, tokenizer_file: str, cut: Callable[[np.ndarray, np.ndarray], Spans]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.cut = cut
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)  # hashes of known words, ascending
        self.places = np.zeros((0, 2), np.int64)  # where the ids of each word lie in ``ids``, and how many
        self.ids = np.zeros(0, np.uint32)

    def vocabulary_size(self) -> int:
        return self.tokenizer.get_vocab_size()

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text, in order; a null text has none."""
        data, begins = utf8(texts)
        for first, last in groups_of_texts(begins):
            own = begins[first:last + 1] - begins[first]
            ids, bounds = self._encode_group(data[begins[first]:begins[last]], own)
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                yield ids[a:b].tobytes()

    def _encode_group(self, data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of neighbouring texts end to end, and where those of each text begin."""
        if not len(data):
            return self.ids[:0], np.zeros_like(begins)
        starts, ends = self.cut(data, begins)
        hashes = hash_spans(_VALUES[data], starts, ends)
        for i in np.flatnonzero(ends - starts > LONG_WORD):
            hashes[i] = int.from_bytes(hashlib.blake2b(data[starts[i]:ends[i]], digest_size=8).digest(), "little")
        words, example, word_of = np.unique(hashes, return_index=True, return_inverse=True)
        self._learn(data, words, starts[example], ends[example])
        place, n = self.places[np.searchsorted(self.keys, words)][word_of].T
        after = np.cumsum(n)
        ids = self.ids[np.repeat(place - after + n, n) + np.arange(after[-1] if len(after) else 0)]
        return ids, np.r_[0, after][np.searchsorted(starts, begins)]

    def _learn(self, data: np.ndarray, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode those of ``words`` that are not known yet."""
        if len(self.keys) > REMEMBERED_WORDS:
            self._forget()
        at = np.searchsorted(self.keys, words)
        known = np.zeros(len(words), bool)
        known[at < len(self.keys)] = self.keys[at[at < len(self.keys)]] == words[at < len(self.keys)]
        new = np.flatnonzero(~known)
        raw = data.tobytes()
        texts = [raw[a:b].decode() for a, b in zip(starts[new].tolist(), ends[new].tolist())]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        n = np.array([len(x) for x in found], np.int64)
        places = np.stack([len(self.ids) + np.cumsum(n) - n, n], axis=1)
        self.keys, self.places = np.insert(self.keys, at[new], words[new]), np.insert(self.places, at[new], places, axis=0)
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, n.sum())])


@lru_cache(maxsize=4)
def encoder(tokenizer_file: str, cut: Callable[[np.ndarray, np.ndarray], Spans]) -> Encoder:
    """The worker's encoder for a tokenizer file; it outlives a task."""
    return Encoder(tokenizer_file, cut)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)

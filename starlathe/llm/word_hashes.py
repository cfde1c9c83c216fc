"""64-bit hashes of every word of many texts, a few numpy operations per byte.

Texts stay in Arrow's buffers as UTF-8; no Python string is made.  A word's hash
is a polynomial of its bytes, read off running sums over the whole buffer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed together; a longer text is hashed alone.
BYTES_AT_ONCE = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_SPACES = [0x20, *range(0x09, 0x0E)]


def _values(separators: np.ndarray) -> np.ndarray:
    """What each byte adds to a hash, with A-Z as a-z; 0 for separators."""
    values = np.arange(1, 257, dtype=np.uint64)
    values[65:91] = values[97:123]
    values[separators] = 0
    return values


#: Words are what stands between white space.
BY_SPACE = _values(np.array(_SPACES))
#: Words are runs of letters and digits; other ASCII characters separate.
BY_MARKS = _values(np.array([b for b in range(128) if not chr(b).isalnum()]))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    return tuple(np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, b, np.uint64)])
                 for b in (_BASE, pow(_BASE, -1, 1 << 64)))


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans of ``values`` from ``starts`` up to ``ends``, equal where their values are."""
    up, down = _powers(max(BYTES_AT_ONCE, 1 << int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], dtype=np.uint64, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of ``texts`` end to end and where each text begins, and the last one ends; null is empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = pc.fill_null(texts, b"")
    _, offsets, data = texts.buffers()
    begins = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), begins


def groups_of_texts(begins: np.ndarray, size: int = BYTES_AT_ONCE) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts with about ``size`` bytes each."""
    first, n = 0, len(begins) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(begins, begins[first] + size, "right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


def hash_words(texts: pa.Array, values: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For groups of neighbouring texts: the place of the first text, the hashes of all
    words, and where the words of each text begin (and those of the last one end)."""
    data, begins = utf8(texts)
    for first, last in groups_of_texts(begins):
        own = begins[first:last + 1] - begins[first]
        value = values[data[begins[first]:begins[last]]]
        inside = value > 0
        fresh, final = inside.copy(), inside.copy()
        fresh[1:] &= ~inside[:-1]
        final[:-1] &= ~inside[1:]
        cut = own[(own > 0) & (own < len(value))]  # a text never continues the word before it
        fresh[cut], final[cut - 1] = inside[cut], inside[cut - 1]
        starts, ends = np.flatnonzero(fresh), np.flatnonzero(final)
        yield first, hash_spans(value, starts, ends + 1), np.searchsorted(starts, own)


def hash_runs(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``n`` words in a row, and where those of each text begin."""
    if len(words) < n:
        return words[:0], np.zeros_like(bounds)
    runs = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        runs = runs * np.uint64(0xC2B2AE3D27D4EB4F) + words[k:len(runs) + k]
    counts = np.maximum(np.diff(bounds) - n + 1, 0)
    whole = np.zeros(len(words) + 1, np.int32)  # drop the runs that reach into the next text
    np.add.at(whole, bounds[:-1], np.where(counts > 0, 1, 0))
    np.add.at(whole, bounds[:-1] + counts, np.where(counts > 0, -1, 0))
    return mix(runs[np.cumsum(whole)[:len(runs)] > 0]), np.r_[0, np.cumsum(counts)]

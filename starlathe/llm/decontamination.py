"""Find training texts that contain test items, copied, edited or partly reworded.

Any three neighbouring words of an item are a seed, also common ones: in an edited
copy they may be all that is left.  Where a seed occurs, the item may have been copied,
so it is aligned with the words around by the Smith-Waterman algorithm: equal words
count for the copy, changed, missing and added ones against it.  An item counts as
found when the best alignment has at least half the score of an exact copy.

The texts are never joined or shuffled: test items go to the texts, in blocks of a
fixed number, and each block reads the texts once.  Words are compared in lower case
and without punctuation.

Null and blank texts contain nothing.  Items of fewer than three words, and null
ones, are found nowhere.  Repeated items and rows are each reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.llm.arrow import map_batches, record_batch
from starlathe.llm.word_hashes import BY_MARKS, hash_runs, hash_words
from starlathe.sources.tables import Tables

#: Words in a seed.
SEED = 3
#: Part of the score of an exact copy from which an item counts as found.
FOUND = 0.5
#: Test items looked for in one pass.
ITEMS_AT_ONCE = 20_000
#: Windows aligned together.
WINDOWS_AT_ONCE = 2048

#: Score of an equal word, and cost of a changed, missing or added one.
EQUAL, OTHER = 2, 1

LEAKS = "doc_id long, item_id long, score double"


def _words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    return hash_words(pc.utf8_lower(texts.cast(pa.large_string())), BY_MARKS)


@dataclass
class Items:
    """A block of test items: their words, and where each seed stands."""

    ids: list
    words: np.ndarray
    bounds: np.ndarray
    seeds: np.ndarray  # sorted
    first: np.ndarray  # of each seed: its places are places[first[s]:first[s + 1]]
    places: np.ndarray  # in ``words``
    table: np.ndarray  # whether a seed may have these leading bits

    @classmethod
    def of(cls, ids: list, texts: pa.Array) -> Items:
        words, bounds = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        for _, own, begins in _words(texts):
            words.append(own)
            bounds.append(begins[1:] + bounds[-1][-1])
        words, bounds = np.concatenate(words), np.concatenate(bounds)
        runs, starts = hash_runs(words, bounds, SEED)
        item = np.repeat(np.arange(len(bounds) - 1), np.diff(starts))
        places = np.arange(len(runs)) - starts[item] + bounds[item]
        order = np.argsort(runs, kind="stable")
        seeds, first = np.unique(runs[order], return_index=True)
        table = np.zeros(1 << min(24, max(10, (16 * len(seeds)).bit_length())), bool)
        table[cls._slot(seeds, table)] = True
        return cls(ids, words, bounds, seeds, np.r_[first, len(runs)], places[order], table)

    @staticmethod
    def _slot(runs: np.ndarray, table: np.ndarray) -> np.ndarray:
        return (runs >> np.uint64(64 - len(table).bit_length() + 1)).astype(np.int64)

    def find(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``runs`` that hold a seed, and which one."""
        at = np.flatnonzero(self.table[self._slot(runs, self.table)])
        seed = np.minimum(np.searchsorted(self.seeds, runs[at]), len(self.seeds) - 1)
        hit = self.seeds[seed] == runs[at] if len(at) else np.zeros(0, bool)
        return at[hit], seed[hit]


def align(items: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """The best local alignment score of each row of ``items`` with the same row of
    ``windows``; 1 pads items and 0 pads windows."""
    slope = np.arange(windows.shape[1], dtype=np.int32) * OTHER
    row, best = np.zeros(windows.shape, np.int32), np.zeros(len(windows), np.int32)
    for i in range(items.shape[1]):
        step = np.where(windows == items[:, i:i + 1], EQUAL, -OTHER).astype(np.int32)
        step[:, 1:] += row[:, :-1]
        np.maximum(step, row - OTHER, out=step)
        np.maximum(step, 0, out=step)
        step += slope  # a run of added words costs as much as the slope between its ends
        np.maximum.accumulate(step, axis=1, out=step)
        row = step - slope
        np.maximum(best, row.max(axis=1), out=best)
    return best


def _candidates(items: Items, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Rows (text, item, window) in which an alignment through a seed would lie."""
    runs, starts = hash_runs(words, bounds, SEED)
    at, seed = items.find(runs)
    text = np.searchsorted(starts, at, "right") - 1
    word = at - starts[text] + bounds[text]
    n = items.first[seed + 1] - items.first[seed]
    which = np.repeat(np.arange(len(at)), n)
    place = items.places[np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n) + items.first[seed][which]]
    item = np.searchsorted(items.bounds, place, "right") - 1
    begin = word[which] - (place - items.bounds[item])  # where an exact copy would begin
    return np.unique(np.stack([text[which], item, begin // _slack(items, item)], axis=1), axis=0) if len(which) else np.zeros((0, 3), np.int64)


def _slack(items: Items, item: np.ndarray) -> np.ndarray:
    """Words by which a copy may be longer or shorter than the item."""
    return np.maximum((items.bounds[item + 1] - items.bounds[item]) // 4, 4)


def _scores(items: Items, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """Text, item and score of every item found in the texts."""
    found = _candidates(items, words, bounds)
    length = items.bounds[found[:, 1] + 1] - items.bounds[found[:, 1]]
    found, length = (x[np.argsort(length, kind="stable")] for x in (found, length))
    padded_items, padded = np.r_[items.words, np.uint64(1)], np.r_[words, np.uint64(0)]
    best: dict[tuple[int, int], float] = {}
    first = 0
    while first < len(found):
        last = min(first + max(1, min(WINDOWS_AT_ONCE, (1 << 22) // int(length[first]))), len(found))
        text, item, window = found[first:last].T
        size, slack = length[first:last], _slack(items, item)
        column = np.arange(size.max())
        own = padded_items[np.where(column < size[:, None], items.bounds[item][:, None] + column, -1)]
        column = np.arange((size + 3 * slack).max())
        place = ((window - 1) * slack)[:, None] + column
        inside = (place >= bounds[text][:, None]) & (place < bounds[text + 1][:, None])
        score = align(own, padded[np.where(inside, place, -1)]) / (EQUAL * size)
        for key, value in zip(zip(text.tolist(), item.tolist()), score.tolist()):
            if value >= FOUND and value > best.get(key, 0):
                best[key] = value
        first = last
    return ((text, item, value) for (text, item), value in best.items())


def _find_block(docs: DataFrame, items: Items) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column("doc_id").to_pylist(), []
            for first, words, bounds in _words(batch.column("text")):
                rows += [(ids[first + text], items.ids[item], score) for text, item, score in _scores(items, words, bounds)]
            yield record_batch(LEAKS, list(zip(*rows)) if rows else [[], [], []])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").transform(map_batches, find, LEAKS)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``score`` (up to 1, an exact copy) for every item of
    ``benchmark`` (item_id, text) found in a row of ``docs`` (doc_id, text)."""
    blocks = max(1, -(-benchmark.count() // ITEMS_AT_ONCE))
    found = []
    for block in range(blocks):
        own = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).selectExpr("cast(item_id as long) item_id", "text").toArrow()
        texts = pa.concat_arrays([pa.array([], pa.large_string()), *(c.cast(pa.large_string()) for c in own["text"].chunks)])
        items = Items.of(own["item_id"].to_pylist(), texts)
        if len(items.seeds):
            found.append(_find_block(docs, items))
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], LEAKS)


def benchmark_leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test items found in the documents, with how much of each was found."""
    tables = Tables(spark, tables_dir)
    return find_leaks(tables.documents, tables.benchmark)

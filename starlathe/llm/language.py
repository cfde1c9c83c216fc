"""Language identification of whole texts, with the spans of mixed ones.

Every word gets a score for each language from the three-letter groups in it.
Scripts narrow the choice first: a word in a script that only some of the known
languages use can only belong to those.  A Viterbi pass over the words then finds
the best row of languages, where each switch costs a penalty, so a foreign name
does not cut a sentence in two but a foreign passage stands out.

The model holds counts of letter groups in a fixed number of classes for each
language.  Its size depends on the number of languages, not on the texts.

Null texts and texts without a letter are ``und`` with score 0 and no spans.
Equal scores go to the language first in order.  With nothing to learn from,
every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.llm.arrow import map_batches, record_batch
from starlathe.sources.tables import Tables

#: Classes that three-letter groups fall into.
GROUPS = 1 << 16
#: What a switch of language costs, in units of log-probability.
SWITCH_PENALTY = 12.0
#: A language uses a script that holds at least this share of its letters.
SCRIPT_SHARE = 0.01
#: Characters scored together; a longer text is scored alone.
CHARACTERS_AT_ONCE = 1 << 21
UNKNOWN = "und"

#: First code points of scripts; what lies between two of them counts as one script.
SCRIPT_STARTS = np.array([
    0x0000,   # Latin
    0x0370,   # Greek
    0x0400,   # Cyrillic
    0x0530,   # Armenian
    0x0590,   # Hebrew
    0x0600,   # Arabic
    0x0780,   # Thaana and others
    0x0900,   # Devanagari
    0x0980,   # Bengali
    0x0A00,   # Gurmukhi
    0x0A80,   # Gujarati
    0x0B00,   # Oriya
    0x0B80,   # Tamil
    0x0C00,   # Telugu
    0x0C80,   # Kannada
    0x0D00,   # Malayalam
    0x0D80,   # Sinhala
    0x0E00,   # Thai
    0x0E80,   # Lao
    0x0F00,   # Tibetan
    0x1000,   # Burmese
    0x10A0,   # Georgian
    0x1100,   # Hangul letters
    0x1200,   # Ethiopic and others
    0x1E00,   # Latin with marks
    0x1F00,   # Greek with marks
    0x2000,   # signs
    0x3040,   # Kana
    0x3100,   # Han
    0xA000,   # Yi and others
    0xAC00,   # Hangul
    0xD7B0,   # the rest
])
#: The Latin and Greek blocks with marks belong to the scripts without.
SCRIPT_OF_BLOCK = np.array([0 if s == 0x1E00 else 1 if s == 0x1F00 else i for i, s in enumerate(SCRIPT_STARTS)])

COUNTS = "lang string, feature int, n long"
RESULT = "doc_id long, lang_pred string, score double, spans string"


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point, whether it is a letter, and its lower case."""
    points = [chr(i) for i in range(0x110000)]
    lower = (c.lower() for c in points)
    return (np.array([c.isalpha() for c in points]),
            np.array([ord(x) if len(x) == 1 else i for i, x in enumerate(lower)], np.uint32))


@dataclass
class Words:
    """The words (runs of letters) of several texts laid end to end."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray  # of every character: the class of the group that it is the middle of
    scripts: np.ndarray  # of every word


def find_words(texts: list[str]) -> tuple[Words, np.ndarray]:
    """The words, and the place where each text begins (and the last one ends)."""
    is_letter, lower = _letters()
    joined = "\n" + "\n".join(texts) + "\n"
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    begins = np.cumsum([1, *(len(t) + 1 for t in texts)])
    letter = is_letter[points]
    edges = np.diff(letter.astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1) + 1, np.flatnonzero(edges == -1) + 1
    small = np.where(letter, lower[points], 0).astype(np.uint64)
    mixed = (small[:-2] * np.uint64(0x9E3779B97F4A7C15) + small[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F)
             + small[2:] * np.uint64(0x165667B19E3779F9))
    features = np.zeros(len(points), np.int32)
    features[1:-1] = ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(48)).astype(np.int32)
    scripts = SCRIPT_OF_BLOCK[np.searchsorted(SCRIPT_STARTS, points[starts], "right") - 1]
    return Words(starts, ends, features, scripts), begins


def _groups_of_texts(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Neighbouring texts, as many as are scored together, and the place of the first."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        if held and size + len(text or "") > CHARACTERS_AT_ONCE:
            yield first, held
            first, held, size = i, [], 0
        held.append(text or "")
        size += len(text or "")
    if held:
        yield first, held


def count_features(docs: DataFrame) -> DataFrame:
    """How often each language of ``docs`` (text, lang) has each letter group and script."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column("text").to_pylist(), np.array(batch.column("lang").to_pylist(), object)
            for lang in dict.fromkeys(langs):
                own = [texts[i] for i in np.flatnonzero(langs == lang)]
                total = totals.setdefault(lang, np.zeros(GROUPS + len(SCRIPT_STARTS), np.int64))
                for _, group in _groups_of_texts(own):
                    words, _ = find_words(group)
                    inside = np.zeros(len(words.features) + 1, np.int8)
                    inside[words.starts], inside[words.ends] = 1, -1
                    used = words.features[np.cumsum(inside[:-1]) > 0]
                    total[:GROUPS] += np.bincount(used, minlength=GROUPS)
                    total[GROUPS:] += np.bincount(words.scripts, words.ends - words.starts, len(SCRIPT_STARTS)).astype(np.int64)
        for lang, total in totals.items():
            found = np.flatnonzero(total)
            yield record_batch(COUNTS, [[lang] * len(found), found.astype(np.int32), total[found]])

    known = docs.where("text is not null and lang is not null").select("text", "lang")
    return known.transform(map_batches, count, COUNTS).groupBy("lang", "feature").agg(F.sum("n").alias("n"))


@dataclass
class LanguageModel:
    """Log-probabilities of letter groups by language, and the scripts of each."""

    langs: list[str]
    scores: np.ndarray  # (GROUPS, languages)
    scripts: np.ndarray  # (scripts, languages): 0 where a language uses the script, else a prohibitive cost

    @classmethod
    def learn(cls, docs: DataFrame) -> LanguageModel:
        """Learn from ``docs`` (text, lang); at most GROUPS rows a language reach the driver."""
        counts = count_features(docs).toPandas()
        langs = sorted(counts["lang"].unique())
        table = np.zeros((GROUPS + len(SCRIPT_STARTS), len(langs)))
        table[counts["feature"], np.searchsorted(langs, counts["lang"])] = counts["n"]
        groups, scripts = table[:GROUPS] + 0.5, table[GROUPS:]
        uses = scripts >= SCRIPT_SHARE * scripts.sum(axis=0)
        uses |= ~uses.any(axis=1, keepdims=True)  # a script that no language uses rules none out
        return cls(langs, np.log(groups / groups.sum(axis=0)).astype(np.float32), np.where(uses, 0, -1e4).astype(np.float32))

    def word_scores(self, words: Words) -> np.ndarray:
        """Score of each word for each language."""
        sums = np.empty((len(words.starts), len(self.langs)), np.float32)
        inside = np.stack([words.starts, np.minimum(words.ends, len(words.features) - 1)], axis=1).ravel()
        for k in range(len(self.langs)):
            sums[:, k] = np.add.reduceat(self.scores[:, k][words.features], inside)[::2] if len(inside) else 0
        return sums + self.scripts[words.scripts]


def best_languages(scores: np.ndarray, counts: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language of each word on the best path through each text.

    ``scores`` holds the words of all texts in a row, ``counts`` how many each
    text has.  All texts advance by a word at a time, the longest ones last.
    """
    order = np.argsort(-counts, kind="stable")
    first, length = (np.cumsum(counts) - counts)[order], counts[order]
    steps = int(length[0]) if len(length) else 0
    active = np.searchsorted(-length, -np.arange(steps), "left")  # texts with more than t words
    came = np.empty(scores.shape, np.uint8 if scores.shape[1] < 256 else np.int32)
    own, path = np.arange(scores.shape[1]), np.zeros(len(scores), np.int64)
    total = np.zeros((len(counts), scores.shape[1]))
    for t in range(steps):
        now = total[:active[t]]
        at = first[:active[t]] + t
        top = now.argmax(axis=1)
        switched = now[np.arange(len(now)), top] - penalty
        came[at] = np.where(now >= switched[:, None], own, top[:, None])
        np.maximum(now, switched[:, None], out=now)
        now += scores[at]
    state = total.argmax(axis=1)
    for t in range(steps - 1, -1, -1):
        at = first[:active[t]] + t
        path[at] = state[:active[t]]
        state[:active[t]] = came[at, state[:active[t]]]
    return path


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``lang_pred``, ``score`` and ``spans`` of every row of ``docs`` (doc_id, text).

    ``score`` is the share of the text's letters in ``lang_pred``.  ``spans`` has
    "language:start:end" for each run of words in one language, in code points,
    joined by commas.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, group in _groups_of_texts(batch.column("text").to_pylist()):
                words, begins = find_words(group)
                bounds = np.searchsorted(words.starts, begins)
                langs = best_languages(model.word_scores(words), np.diff(bounds)) if model.langs else None
                for i in range(len(group)):
                    own = slice(bounds[i], bounds[i + 1])
                    found.append(_summary(model.langs, langs, words.starts[own] - begins[i], words.ends[own] - begins[i], own))
            yield record_batch(RESULT, [batch.column("doc_id"), *map(list, zip(*found))] if found else [[]] * 4)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").transform(map_batches, identify, RESULT)


def _summary(names: list[str], langs: np.ndarray, starts: np.ndarray, ends: np.ndarray, own: slice) -> tuple[str, float, str]:
    if not names or not len(starts):
        return UNKNOWN, 0.0, ""
    lang = langs[own]
    letters = np.bincount(lang, ends - starts, len(names))
    cuts = np.flatnonzero(np.diff(lang)) + 1
    spans = zip(lang[np.r_[0, cuts]], starts[np.r_[0, cuts]], ends[np.r_[cuts - 1, len(lang) - 1]])
    best = int(letters.argmax())
    return names[best], float(letters[best] / letters.sum()), ",".join(f"{names[k]}:{a}:{b}" for k, a, b in spans)


def held_out() -> Column:
    """A fixed quarter of all documents, kept from learning to measure what was learnt."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learnt from the labels of three quarters of them."""
    docs = Tables(spark, tables_dir).documents
    found = identify_languages(docs, LanguageModel.learn(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")

"""Token counts of texts under a unigram tokenizer, without making the tokens.

A unigram tokenizer cuts each word into the pieces with the highest sum of
scores.  An Aho-Corasick automaton lists every piece that occurs in a word, and
one pass over them keeps, for each place, the best score so far and how many
pieces it took.  Ties go to the longer last piece, sums are made from the left,
and characters without a piece cost a fixed penalty: the rules of the
``tokenizers`` library, so counts equal the lengths of its results.

Null and empty texts count 0.  Every row of the input gives one row.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starlathe.llm.arrow import map_batches, record_batch
from starlathe.llm.encoding import REMEMBERED_WORDS, tokenizer_path
from starlathe.sources.tables import Tables

#: Marks the start of a word in the vocabulary.
WORD_START = "▁"
#: What a character without a piece scores below the lowest piece.
UNKNOWN_PENALTY = 10.0

COUNTS = "doc_id long, n_tokens long"


def unigram_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """The pieces of a sentencepiece file, each scored as the log-probability
    that Zipf's law gives its rank."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_file=model_file)
    return [(pieces.id_to_piece(i), -math.log(i + 1)) for i in range(pieces.get_piece_size())]


class PieceCounter(dict):
    """Number of pieces by word (without its start mark); unseen words are counted on first use."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        import ahocorasick

        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        known = {piece for piece, _ in vocabulary}
        self.by_bytes = all(f"<0x{b:02X}>" in known for b in range(256))

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        count = self[word] = self.pieces(WORD_START + word)
        return count

    def text(self, text: str | None) -> int:
        if not text:
            return 0
        words = text.replace(WORD_START, " ").split(" ")
        return sum(map(self.__getitem__, words if words[0] else words[1:]))

    def pieces(self, word: str) -> int:
        """Pieces on the best path through ``word``."""
        best, count, single = [0.0], [0], True
        unknown_run = [False]
        for end, (length, score) in self.automaton.iter(word):
            while len(best) <= end + 1:  # the places before ``end`` have all their pieces
                if not single:
                    self._skip(word, best, count, unknown_run)
                best.append(-math.inf)
                count.append(0)
                unknown_run.append(False)
                single = False
            start = end + 1 - length
            single = single or length == 1
            if best[start] + score > best[-1]:
                best[-1], count[-1], unknown_run[-1] = best[start] + score, count[start] + 1, False
        while True:
            if not single:
                self._skip(word, best, count, unknown_run)
            if len(best) > len(word):
                return count[-1]
            best.append(-math.inf)
            count.append(0)
            unknown_run.append(False)
            single = False

    def _skip(self, word: str, best: list, count: list, unknown_run: list) -> None:
        """Consider the last character as unknown: its bytes are pieces, or a run of such is one."""
        if best[-2] + self.unknown > best[-1]:
            best[-1] = best[-2] + self.unknown
            more = len(word[len(best) - 2].encode()) if self.by_bytes else int(not unknown_run[-2])
            count[-1], unknown_run[-1] = count[-2] + more, True


@lru_cache(maxsize=2)
def _counter(model_file: str) -> PieceCounter:
    return PieceCounter(unigram_vocabulary(model_file))


def token_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row of ``docs`` (doc_id, text)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model_file)
        for batch in batches:
            yield record_batch(COUNTS, [batch.column("doc_id"), [counter.text(t) for t in batch.column("text").to_pylist()]])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").transform(map_batches, count, COUNTS)


def token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces in each document, to budget a collection before it is tokenized."""
    return token_counts(Tables(spark, tables_dir).documents, tokenizer_path("piece_bpe_32k.model"))

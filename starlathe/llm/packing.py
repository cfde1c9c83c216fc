"""Pack tokenized documents into as few fixed-size training sequences as possible.

Documents longer than a sequence are cut; every other document stays whole.
How many pieces there are of each length is a table with at most ``capacity``
rows, however large the collection, and that is all the plan needs.  The plan
fills one sequence after another by minimum bin slack: it takes the longest
length left and finds, by a subset-sum over bitsets, the lengths that fill the
rest of the sequence best.  A combination is used again for as long as its
lengths last, so planning takes as long for a billion documents as for a few.
Spark then numbers the pieces of each length and looks up their places.

A null or empty text is a document with only its end id.  Rows with equal or
null ``doc_id`` are packed like any other.  An empty table has no sequences.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlathe.llm.arrow import map_batches, record_batch
from starlathe.llm.encoding import encoder, tokenizer_path, words_without_space
from starlathe.session import job_dir
from starlathe.sources.tables import Tables

#: Tokens in a sequence.
CAPACITY = 4096

PIECES = "task int, number long, doc_id long, piece int, start long, length long, ids_crc32 long"
PLAN = "length long, from_number long, to_number long, first_sequence long, per_sequence long, first_offset long"


def fullest_combination(left: dict[int, int], room: int) -> list[int]:
    """Lengths out of ``left`` (length: how many) whose sum is the highest within ``room``."""
    reachable, steps = 1, []
    within = (1 << (room + 1)) - 1
    for length in sorted(left, reverse=True):
        copies, take = min(left[length], room // length), 1
        while copies > 0:  # 1, 2, 4, ... copies at once reach every number of copies
            take = min(take, copies)
            steps.append((reachable, length, take))
            reachable |= (reachable << (length * take)) & within
            copies, take = copies - take, take * 2
        if reachable >> room:
            break
    total, chosen = reachable.bit_length() - 1, []
    for before, length, take in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            chosen += [length] * take
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, ...]]:
    """Places for ``counts`` (length: number of pieces), as rows of ``PLAN``.

    The pieces of a length are numbered from 0.  Those from ``from_number`` up to
    ``to_number`` go to the sequences from ``first_sequence`` on, ``per_sequence``
    to each, side by side from ``first_offset``.
    """
    left, used, plan, sequence = {n: c for n, c in counts.items() if c > 0}, Counter(), [], 0
    while left:
        longest = max(left)
        left[longest] -= 1
        others = {n: c for n, c in left.items() if c > 0}
        left[longest] += 1
        combination = Counter([longest, *fullest_combination(others, capacity - longest)])
        times = min(left[n] // c for n, c in combination.items())
        offset = 0
        for length, each in sorted(combination.items(), reverse=True):
            plan.append((length, used[length], used[length] + each * times, sequence, each, offset))
            used[length] += each * times
            left[length] -= each * times
            offset += each * length
            if not left[length]:
                del left[length]
        sequence += times
    return plan


def cut_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every document, numbered by length within their task."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, seen = encoder(tokenizer_file, words_without_space), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode.encode(batch.column("text"))):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    length = len(own) // 4
                    rows.append((task, seen[length], doc_id, piece, at // 4, length, zlib.crc32(own)))
                    seen[length] += 1
            if rows:
                yield record_batch(PIECES, list(zip(*rows)))

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").transform(map_batches, cut, PIECES)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Pack ``docs`` (doc_id, text): one row per piece with its ``sequence_id`` and ``offset``."""
    spark = docs.sparkSession
    path = job_dir(spark, "pieces")
    cut_pieces(docs, tokenizer_file, end_id, capacity).write.parquet(path)
    pieces = spark.read.parquet(path)

    by_task = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    counts = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    # At most a few rows for each length that a sequence can hold.
    plan = F.broadcast(spark.createDataFrame(plan_sequences(counts, capacity), PLAN))

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = by_task.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    numbered = pieces.join(earlier, ["task", "length"]).withColumn("number", F.col("number") + F.col("earlier"))
    place = F.col("number") - F.col("from_number")
    return (numbered.join(plan, "length")
            .where((F.col("number") >= F.col("from_number")) & (F.col("number") < F.col("to_number")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("first_sequence") + F.floor(place / F.col("per_sequence"))).alias("sequence_id"),
                    (F.col("first_offset") + place % F.col("per_sequence") * F.col("length")).alias("offset")))


def packed_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document, or each piece of a long one, lies in the training sequences."""
    return pack_documents(Tables(spark, tables_dir).documents, tokenizer_path("word_bpe_49k.json"), end_id=1)

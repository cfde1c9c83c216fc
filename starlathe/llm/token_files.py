"""Files of bit-packed token ids.

Every id takes just the bits that the vocabulary needs.  A file holds blocks of
whole documents with the number of ids of each, so a reader unpacks any stretch
with a few numpy operations and without touching the rest.  Blocks are rows of
Parquet: Spark writes and commits them on any shared store, and a lost task is
simply written again.

Documents are in ascending ``doc_id`` order over all files.  A null text is an
empty document, which has only the end id.  Rows with equal or null ``doc_id``
are kept, null first, equal ones in order of their texts.  An empty table gives
files without blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlathe.llm.arrow import map_batches, record_batch
from starlathe.llm.encoding import encoder, tokenizer_path, words_with_space
from starlathe.session import job_dir
from starlathe.sources.tables import Tables

#: Ids after which a block is closed, at the end of a document.
BLOCK_IDS = 1 << 18

BLOCKS = ("part int, block int, first long, n_ids long, width int, doc_ids array<long>, "
          "counts array<long>, packed binary")


def bits_needed(vocabulary_size: int) -> int:
    """Bits that hold every id below ``vocabulary_size``."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """Ids below 2**width (width up to 32) in ``width`` bits each, lowest bits first."""
    groups = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    groups.ravel()[:len(ids)] = ids
    out = np.zeros((len(groups), width), np.uint8)
    for j in range(8):  # eight ids fill exactly ``width`` bytes
        byte, shift = divmod(j * width, 8)
        value = groups[:, j] << np.uint64(shift)
        for k in range((shift + width + 7) // 8):
            out[:, byte + k] |= (value >> np.uint64(8 * k)).astype(np.uint8)
    return out.tobytes()[:(len(ids) * width + 7) // 8]


def unpack_ids(packed: bytes, width: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from place ``start``, without unpacking those before."""
    first = start * width // 8
    last = ((start + count) * width + 7) // 8
    data = np.frombuffer(packed[first:last] + bytes(8), np.uint8)
    bit = np.arange(count, dtype=np.int64) * width + (start * width - first * 8)
    byte, value = bit >> 3, np.zeros(count, np.uint64)
    for k in range((width + 14) // 8):
        value |= data[byte + k].astype(np.uint64) << np.uint64(8 * k)
    return ((value >> (bit & 7).astype(np.uint64)) & np.uint64((1 << width) - 1)).astype(np.uint32)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text), add ``end_id`` to each and write them under ``path``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file, words_with_space)
        width = bits_needed(max(encode.vocabulary_size(), end_id + 1))
        end = np.array([end_id], "<u4").tobytes()
        part, block, first, held = TaskContext.get().partitionId(), 0, 0, 0
        doc_ids, ids = [], []

        def close() -> pa.RecordBatch:
            packed = pack_ids(np.frombuffer(b"".join(ids), "<u4"), width)
            counts = [len(x) // 4 for x in ids]
            return record_batch(BLOCKS, [[part], [block], [first], [held], [width], [doc_ids], [counts], [packed]])

        for batch in batches:
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), encode.encode(batch.column("text"))):
                doc_ids.append(doc_id)
                ids.append(found + end)
                held += len(ids[-1]) // 4
                if held >= BLOCK_IDS:
                    yield close()
                    block, first, held, doc_ids, ids = block + 1, first + held, 0, [], []
        if ids:
            yield close()

    spark = docs.sparkSession
    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.transform(map_batches, pack, BLOCKS).write.parquet(f"{path}/blocks")
    sizes = spark.read.parquet(f"{path}/blocks").groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    # One row for each task that wrote: small enough for one window and for every reader.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (sizes.select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("part_start"))
     .write.parquet(f"{path}/parts"))


def scan_token_files(spark: SparkSession, path: str, value: Callable[[np.ndarray], object],
                     value_type: str) -> DataFrame:
    """Read the files back: doc_id, ``start`` (ids of all documents before),
    n_tokens and ``value(ids)`` for each document."""
    schema = f"part int, doc_id long, first long, n_tokens long, value {value_type}"

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_ids(row["packed"], row["width"], 0, row["n_ids"])
                ends = np.cumsum(row["counts"])
                starts = ends - row["counts"]
                yield record_batch(schema, [[row["part"]] * len(ends), row["doc_ids"], (starts + row["first"]).tolist(),
                                      row["counts"], [value(ids[a:b]) for a, b in zip(starts, ends)]])

    found = spark.read.parquet(f"{path}/blocks").transform(map_batches, unpack, schema)
    return (found.join(F.broadcast(spark.read.parquet(f"{path}/parts")), "part")
            .select("doc_id", (F.col("part_start") + F.col("first")).alias("start"), "n_tokens", "value"))


def read_ids(spark: SparkSession, path: str, start: int, count: int) -> np.ndarray:
    """The ids at places ``start`` to ``start + count`` of the whole collection;
    only the blocks that hold them are read."""
    parts = F.broadcast(spark.read.parquet(f"{path}/parts"))
    begin = F.col("part_start") + F.col("first")
    rows = (spark.read.parquet(f"{path}/blocks").join(parts, "part")
            .where((begin < start + count) & (begin + F.col("n_ids") > start))
            .select(begin.alias("begin"), "n_ids", "width", "packed").orderBy("begin").collect())
    out = [np.zeros(0, np.uint32)]
    for row in rows:
        low, high = max(start - row.begin, 0), min(start + count - row.begin, row.n_ids)
        out.append(unpack_ids(bytes(row.packed), row.width, low, high - low))
    return np.concatenate(out)



def ids_crc32(ids: np.ndarray) -> int:
    """Checksum of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents as token files and report, from the files, where each
    document starts, how many ids it has and their checksum."""
    path = job_dir(spark, "token-files")
    write_token_files(Tables(spark, tables_dir).documents, path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return scan_token_files(spark, path, ids_crc32, "long").withColumnRenamed("value", "ids_crc32")

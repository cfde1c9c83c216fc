"""Groups of near-duplicate texts, by MinHash signatures and an exact check.

A text is its set of five-word shingles, and two texts are linked when their sets
are alike enough.  The work is kept off pairs as long as possible:

1. Texts with equal sets are one from the start, however many copies there are.
2. Each set gets a signature of MinHash coordinates and is posted under the value
   of every run of three of them.  Sets under one value may be alike.
3. Under each value, all sets are compared with only one: the set that shares most
   values with others, which in a group of edited copies is the text they stem from.
   Pairs whose signatures agree often enough are confirmed on the full sets.
4. What is connected now needs no further comparison.  Only sets under one value
   that are still apart are compared with each other, inside the join, which lets
   out no pair below the match threshold; these are confirmed as well.

So a group of thousands of copies costs a few comparisons a text, and no link
between texts of different groups is missed but for the error of the signatures,
under 1 in 10,000 at the required likeness.

Null and blank texts have no shingles and are linked with nothing.  A text of fewer
than five words is one shingle.  Rows that share a ``doc_id`` are one document for
links; rows without one stay by themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.llm.arrow import map_batches, record_batch
from starlathe.llm.components import connected_components
from starlathe.llm.word_hashes import BY_SPACE, hash_runs, hash_words, mix
from starlathe.session import job_dir
from starlathe.sources.tables import Tables

#: Words in a shingle.
SHINGLE = 5
#: Least likeness of linked texts: shared shingles, as a percentage of all shingles of both.
ALIKE_PERCENT = 80

#: Coordinates of a signature.
COORDINATES = 256
#: Coordinates that make one posting value, and the number of such values.
ROWS, BANDS = 3, 16
#: Texts compared with the same text in one task.
MEMBERS_AT_ONCE = 500

_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(0, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

SETS = "doc_id long, n_shingles long, set_low long, set_high long, bands array<long>, signature array<long>"
LINKS = "a long, b long"


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, as sorted hashes."""
    for _, words, bounds in hash_words(texts, BY_SPACE):
        runs, starts = hash_runs(words, bounds, SHINGLE)
        for i in range(len(bounds) - 1):
            if starts[i + 1] > starts[i]:
                yield np.unique(runs[starts[i]:starts[i + 1]])
            else:  # too short for a shingle: all its words are one
                own = words[bounds[i]:bounds[i + 1]]
                yield hash_runs(own, np.array([0, len(own)]), len(own))[0] if len(own) else own


def _signed(x: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(x).view(np.int64)


def sign_texts(docs: DataFrame) -> DataFrame:
    """Number of shingles, a 128-bit name of the set, posting values and the signature
    (a byte for each coordinate) of every row of ``docs`` (doc_id, text)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, low, high = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
            least = np.zeros((batch.num_rows, COORDINATES), np.uint64)
            for i, shingles in enumerate(shingle_sets(batch.column("text"))):
                sizes[i] = len(shingles)
                if len(shingles):
                    low[i], high[i] = _signed(np.array([shingles.sum(), mix(shingles).sum()]))
                    for at in range(0, len(shingles), 4096):
                        part = shingles[at:at + 4096]
                        lowest = (part[:, None] * _FACTORS).min(axis=0)
                        least[i] = np.minimum(least[i], lowest) if at else lowest
            spread = mix(least)
            bands = mix(spread[:, :ROWS * BANDS].reshape(-1, BANDS, ROWS) @ np.array([1, 3, 5], np.uint64) + np.arange(BANDS, dtype=np.uint64))
            bytes_ = (spread >> np.uint64(56)).astype(np.uint8)
            yield record_batch(SETS, [batch.column("doc_id"), sizes, low, high, list(_signed(bands)), list(bytes_.view(np.int64))])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").transform(map_batches, sign, SETS)


def matches(a: Column, b: Column) -> Column:
    """Coordinates on which two signatures agree: the bytes that are zero in their difference."""
    apart = F.lit(0)
    for i in range(COORDINATES // 8):
        bits = a[i].bitwiseXOR(b[i])
        for shift in (4, 2, 1):  # fold each byte into its lowest bit
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        apart = apart + F.bit_count(bits.bitwiseAND(0x0101010101010101))
    return F.lit(COORDINATES) - apart


def matches_needed(alike_percent: int) -> int:
    """Coordinates that must agree before a pair is confirmed: what texts just alike
    enough share on average, less four standard deviations."""
    p = alike_percent / 100
    return int(COORDINATES * p - 4 * (COORDINATES * p * (1 - p)) ** 0.5)


def confirm_links(pairs: DataFrame, docs: DataFrame, alike_percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose texts in ``docs`` are alike on their full sets.

    The text of each ``b`` is read once for every MEMBERS_AT_ONCE texts compared with it.
    """
    blocks = F.ceil(F.count(F.lit(1)) / MEMBERS_AT_ONCE).cast("int")
    centres = pairs.groupBy("b").agg(blocks.alias("blocks"))
    block = lambda key, n: F.pmod(F.xxhash64(key), n.cast("long")).cast("int")
    wanted = (pairs.join(centres, "b").select(F.col("a").alias("doc_id"), "b", block("a", F.col("blocks")).alias("block"), F.lit(1).alias("member"))
              .unionByName(centres.select(F.col("b").alias("doc_id"), "b", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(0).alias("member"))))
    # The wanted rows grow with the texts, so they are not for broadcasting at any size.
    texts = docs.selectExpr("cast(doc_id as long) doc_id", "text").join(wanted.hint("merge"), "doc_id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre: np.ndarray | None = None
        for batch in batches:
            linked = []
            for a, b, member, own in zip(batch.column("doc_id").to_pylist(), batch.column("b").to_pylist(),
                                         batch.column("member").to_pylist(), shingle_sets(batch.column("text"))):
                if not member:
                    centre = own
                    continue
                both = len(np.intersect1d(own, centre, assume_unique=True))
                if both and 100 * both >= alike_percent * (len(own) + len(centre) - both):
                    linked.append((a, b))
            yield record_batch(LINKS, list(zip(*linked)) if linked else [[], []])

    return texts.repartition("b", "block").sortWithinPartitions("b", "block", "member").transform(map_batches, compare, LINKS)


def near_duplicates(docs: DataFrame, alike_percent: int = ALIKE_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id reachable over
    links) and ``kept`` (whether that is the row's own) of every row of ``docs`` (doc_id, text)."""
    spark = docs.sparkSession
    path, enough = job_dir(spark, "near-duplicates"), matches_needed(alike_percent)

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    signed = stored(sign_texts(docs), "signed")
    same_set = ["set_low", "set_high", "n_shingles"]
    sets = stored(signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same_set).agg(
        F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("signature").alias("signature")), "sets")

    posts = sets.select("id", F.posexplode("bands").alias("band", "value"))
    shared = posts.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    posts = stored(posts.join(shared, "value"), "posts")
    weight = posts.groupBy("id").agg(F.sum("n").alias("weight"))
    centres = posts.join(weight, "id").groupBy("value").agg(F.max(F.struct("weight", -F.col("id"))).alias("top"))
    stars = (posts.join(centres.select("value", (-F.col("top")["col2"]).alias("centre")), "value")
             .where("id != centre").select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct())
    signatures = sets.select("id", "signature")
    agreeing = (stars.join(signatures.withColumnsRenamed({"id": "a", "signature": "sa"}), "a")
                .join(signatures.withColumnsRenamed({"id": "b", "signature": "sb"}), "b")
                .where(matches(F.col("sa"), F.col("sb")) >= enough).select("a", "b"))
    links = stored(confirm_links(stored(agreeing, "stars"), docs, alike_percent), "star-links")

    found = connected_components(links)
    placed = stored(posts.join(found, "id", "left").select("value", "band", "id", F.coalesce("component", "id").alias("component")), "placed")
    apart = placed.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_posts = placed.join(apart.select("value"), "value").join(sets.select("id", "signature", "bands"), "id")
    left, right = (open_posts.withColumnsRenamed({"id": x, "component": f"c{x}", "signature": f"s{x}", "bands": f"v{x}"}) for x in "ab")
    # A pair under several values counts under the first of them only.
    met = F.arrays_overlap(F.slice("va", 1, F.col("band")), F.slice("vb", 1, F.col("band")))
    rest = left.join(right.drop("band"), "value").where(
        (F.col("ca") < F.col("cb")) & (matches(F.col("sa"), F.col("sb")) >= enough) & ~met).select("a", "b")
    more = confirm_links(stored(rest.distinct().join(agreeing_pairs(spark, path), ["a", "b"], "left_anti"), "rest"), docs, alike_percent)

    final = connected_components(links.unionByName(more)).withColumnRenamed("component", "component_id")
    named = sets.select(*same_set, "id").join(final, "id", "left").select(*same_set, F.coalesce("component_id", "id").alias("component_id"))
    return (signed.select("doc_id", *same_set).join(named, same_set, "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def agreeing_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Pairs that were confirmed or refused before, from both sides."""
    pairs = spark.read.parquet(f"{path}/stars")
    return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which group of near-duplicates each document belongs to, and which one stays."""
    return near_duplicates(Tables(spark, tables_dir).documents, alike_percent=85)

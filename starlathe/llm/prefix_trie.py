"""The trie of conversations: which beginnings are shared, by how many, and what that saves.

A node is a distinct sequence of first turns.  Its digest is made of its parent's and the
last turn, so equal beginnings have equal digests wherever they occur.  Most beginnings
belong to one conversation only.  A count-min sketch of all digests finds these without a
shuffle: it never counts too few, so an estimate of one is a proof.  What follows such a
node is a single path, which is emitted where the conversation lies.  Only beginnings that
may be shared, and the first one after them, are shuffled and grouped exactly.

Sums over subtrees need no walk over the tree.  Every node is owned by its smallest member,
so a subtree is what its members own, from the node on.

Turns are in order of ``turn``, null first; turns with the same number follow by role,
first characters and digest.  Null role and text are empty.  Rows without ``conv_id`` are
left out.  Conversations without turns, given by their ids, are members of the root.
Without any conversation there are no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlathe.llm.arrow import map_batches, record_batch
from starlathe.llm.word_hashes import utf8
from starlathe.session import job_dir

#: Cells in which a digest is counted, and cells of the sketch for each digest.
HASHES, CELLS_EACH = 3, 12
#: Most cells of a sketch (a byte each in a task that counts, a bit in one that asks).
#: Beyond, more single beginnings look shared and travel; the result stays the same.
MOST_CELLS = 1 << 26
#: Cells that make one row of the stored sketch.
BLOCK = 1 << 16
#: Members of a node joined into one piece of text.
IDS_AT_ONCE = 50_000

PREFIXES = "conv_id long, depth long, prefix binary, parent binary, words long, ends boolean"
NO_MEMBERS = hashlib.sha256().hexdigest()


def turn_digests(turns: DataFrame) -> DataFrame:
    """conv_id, the order, the digest of role and text, and the words of every turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"), F.left(text, F.lit(32)).alias("start"),
        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))


def conversation_prefixes(turns: DataFrame) -> DataFrame:
    """All beginnings of every conversation, from the empty one on; ``ends`` marks the whole one."""
    ordered = (turn_digests(turns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "start", "digest")
               .select("conv_id", "digest", "words"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, node, depth, held = None, b"", 0, []
        for batch in batches:
            for conv_id, digest, words in zip(*[c.to_pylist() for c in batch.columns]):
                if conv_id != current:
                    if held:
                        held[-1] = (*held[-1][:5], True)
                    current, node, depth = conv_id, b"", 0
                    held.append((conv_id, 0, b"", None, 0, False))
                parent, node, depth = node, hashlib.blake2b(node + digest, digest_size=16).digest(), depth + 1
                held.append((conv_id, depth, node, parent, words, False))
            if len(held) > 1:  # whether the last one ends its conversation shows in the next batch
                yield record_batch(PREFIXES, list(zip(*held[:-1])))
                del held[:-1]
        if held:
            yield record_batch(PREFIXES, list(zip((*held[-1][:5], True))))

    return ordered.transform(map_batches, chain, PREFIXES)


def _cells(digests: pa.Array, size: int) -> np.ndarray:
    """The cells of a sketch with ``size`` cells in which each 16-byte digest is counted."""
    data, begins = utf8(digests)
    halves = data[begins[0]:begins[-1]].view("<u8").reshape(-1, 2)
    rows = np.arange(HASHES, dtype=np.uint64)
    return (halves[:, :1] + rows * halves[:, 1:]) % np.uint64(size // HASHES) + rows * np.uint64(size // HASHES)


def shared_cells(prefixes: DataFrame, size: int, path: str) -> np.ndarray:
    """A count-min sketch of the digests, as a bit for each cell: set where it counts two or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.uint8)
        for batch in batches:
            cells, n = np.unique(_cells(batch.column("prefix"), size), return_counts=True)
            counts[cells] = np.minimum(counts[cells] + n, 2)  # more than two need no telling apart
        blocks = counts.reshape(-1, BLOCK)
        used = np.flatnonzero(blocks.any(axis=1)).tolist()
        yield record_batch("block int, counts binary", [used, [blocks[i].tobytes() for i in used]])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(*[c.to_pylist() for c in batch.columns]):
                totals[block] = np.minimum(totals.get(block, 0) + np.frombuffer(counts, np.uint8), 2)
        yield record_batch("block int, shared binary", [list(totals), [np.packbits(t > 1).tobytes() for t in totals.values()]])

    (prefixes.where("depth > 0").select("prefix").transform(map_batches, count, "block int, counts binary")
     .repartition("block").transform(map_batches, add, "block int, shared binary").write.parquet(path))
    shared = np.zeros(size // 8, np.uint8)
    for row in prefixes.sparkSession.read.parquet(path).toLocalIterator():  # MOST_CELLS bits at most
        shared[row.block * BLOCK // 8:(row.block + 1) * BLOCK // 8] = np.frombuffer(row.shared, np.uint8)
    return shared


def screen_prefixes(prefixes: DataFrame, shared: np.ndarray) -> DataFrame:
    """Mark beginnings that have one member for sure (``single``) or whose parent has (``inner``)."""
    sketch = prefixes.sparkSession.sparkContext.broadcast(shared)
    schema = f"{PREFIXES}, single boolean, inner boolean"

    def single(digests: pa.Array) -> np.ndarray:
        cells = _cells(digests, len(sketch.value) * 8)
        return ~(sketch.value[cells >> np.uint64(3)] >> (7 - (cells & np.uint64(7))).astype(np.uint8) & 1).astype(bool).all(axis=1)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            depth = batch.column("depth").to_numpy()
            alone = np.zeros((2, len(depth)), bool)
            alone[0, depth > 0] = single(batch.column("prefix").filter(pa.array(depth > 0)))
            alone[1, depth > 1] = single(batch.column("parent").filter(pa.array(depth > 1)))
            yield record_batch(schema, [*batch.columns, pa.array(alone[0]), pa.array(alone[1])])

    return prefixes.transform(map_batches, ask, schema)


def hash_members(members: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ``conv_id`` of each ``prefix``, comma-joined.

    Ids are joined to long pieces everywhere first, so that the task that hashes the
    members of a very common conversation reads few rows and holds one piece at a time.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids = None, []
        piece = lambda: record_batch("prefix binary, first long, ids string", [[current], [ids[0]], [",".join(map(str, ids))]])
        for batch in batches:
            for prefix, conv_id in zip(*[c.to_pylist() for c in batch.columns]):
                if ids and (prefix != current or len(ids) == IDS_AT_ONCE):
                    yield piece()
                    ids = []
                current = prefix
                ids.append(conv_id)
        if ids:
            yield piece()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for prefix, _, ids in zip(*[c.to_pylist() for c in batch.columns]):
                if prefix == current:
                    state.update(b",")
                else:
                    if state:
                        done.append((current, state.hexdigest()))
                    current, state = prefix, hashlib.sha256()
                state.update(ids.encode())
            yield record_batch("prefix binary, ends_sha256 string", list(zip(*done)) if done else [[], []])
        if state:
            yield record_batch("prefix binary, ends_sha256 string", [[current], [state.hexdigest()]])

    return (members.select("prefix", "conv_id").repartitionByRange("prefix", "conv_id").sortWithinPartitions("prefix", "conv_id")
            .transform(map_batches, join, "prefix binary, first long, ids string")
            .repartition("prefix").sortWithinPartitions("prefix", "first").transform(map_batches, digest, "prefix binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, without_turns: DataFrame | None = None) -> DataFrame:
    """The trie over ``turns`` (conv_id, turn, role, text), and the ids in ``without_turns``.

    One row per node: its smallest member ``conv_id`` and its ``depth`` name it,
    ``parent_conv_id`` its parent; ``n_convs`` members, ``n_children`` and ``n_leaves``
    below it (itself, if childless); ``saved_tokens``, the words that need not be read
    again in its subtree if every shared turn is read once; ``ends_sha256`` of the members
    that end here.
    """
    spark = turns.sparkSession
    path = job_dir(spark, "trie")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    prefixes = conversation_prefixes(turns)
    if without_turns is not None:
        prefixes = prefixes.unionByName(without_turns.selectExpr(
            "cast(conv_id as long) conv_id", "0L depth", "X'' prefix", "cast(null as binary) parent", "0L words", "true ends"))
    prefixes = stored(prefixes, "prefixes")
    size = min(MOST_CELLS, 1 << int(prefixes.count() * CELLS_EACH).bit_length())
    size = -(-size // (BLOCK * HASHES)) * BLOCK * HASHES
    screened = stored(screen_prefixes(prefixes, shared_cells(prefixes, size, f"{path}/sketch")), "screened")

    # Nodes that may be shared, and the first one after them, by exact grouping.
    open_ = screened.where("NOT inner")
    nodes = stored(open_.groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.first("words").alias("words"), F.max(F.col("single") & ~F.col("ends")).cast("long").alias("goes_on")), "nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("prefix")).agg(F.count(F.lit(1)).alias("children"))
    earlier = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    nodes = stored(nodes.join(children, "prefix", "left").withColumns({
        "n_children": F.coalesce("children", F.lit(0)) + F.col("goes_on"), "saved": (F.col("n_convs") - 1) * F.col("words")})
        .withColumn("saved_before", F.coalesce(F.sum("saved").over(earlier), F.lit(0))), "counted")

    # What each conversation owns, summed over the members of every node.
    owned = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.max(F.col("children").isNull().cast("long")).alias("leaves"))
    below = (open_.where("NOT single").select("prefix", "conv_id").join(owned, "conv_id")
             .groupBy("prefix").agg(F.sum("saved").alias("saved_below"), F.sum("leaves").alias("leaves_below")))
    ends = hash_members(open_.where("ends AND NOT single"))
    parents = nodes.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    alone = F.when(F.col("n_convs") > 1, F.lit(None)).when(F.col("n_children") == 0, F.sha2(F.col("conv_id").cast("string"), 256))
    # The sketch may take a beginning for shared although an earlier one is not; its parent is then among the tails.
    parent = F.coalesce("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id"))).alias("parent_conv_id")
    exact = (nodes.join(parents, "parent", "left").join(below, "prefix", "left").join(ends, "prefix", "left").select(
        "conv_id", "depth", parent, "n_convs", "n_children", F.coalesce("leaves_below", F.lit(1)).alias("n_leaves"),
        F.coalesce(F.col("saved_below") - F.col("saved_before"), F.lit(0)).alias("saved_tokens"),
        F.coalesce("ends_sha256", alone, F.lit(NO_MEMBERS)).alias("ends_sha256")))
    last = F.col("ends").cast("long")
    tails = screened.where("inner").select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), F.lit(1).cast("long").alias("n_convs"), (1 - last).alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
        F.when(F.col("ends"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(NO_MEMBERS).alias("ends_sha256"))
    return exact.unionByName(tails)

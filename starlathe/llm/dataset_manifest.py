"""A Merkle manifest of a collection, and proofs that a row belongs to it.

Every row is a leaf: the SHA-256 of its fields.  The leaves of a language, in order of
``doc_id``, are the bottom of a tree in which every two neighbours become their common
hash, until one is left.  The roots of the languages are the leaves of one more tree,
whose root stands for the whole collection: it changes with any field of any row.

The tree is stored as rows that link to their parents.  To keep climbs short at any
size, a row links to its ancestor LEVELS levels up and has the siblings met on the way.
A recursive query then takes every leaf to the root, appending siblings and folding the
hash that a reader claims for the row.  The row is verified if this ends at the root.

Null fields have a mark of their own, so null and empty text differ.  Rows with equal or
null ``doc_id`` are leaves of their own, null first, equal ones in order of their hashes.
A language with one row has that leaf as its root.  An empty table has no leaves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlathe.llm.arrow import map_batches, record_batch
from starlathe.session import job_dir

#: Levels between a stored row and the ancestor it links to.
LEVELS = 12
#: The tree over the roots of all languages; those are named "=" and their code, or "" without one.
TOP = "top"

#: ``node`` names a row of the tree and ``up`` its parent.  ``path`` has an entry for each
#: level up to the parent: the side on which the sibling stands and its hash, or nothing
#: where a node has no sibling.  ``above`` is the parent's own hash, on its first row only;
#: ``claimed`` is set where it differs from the leaf.
NODES = ("tree string, node string, up string, up_place long, path array<binary>, above binary, "
         "doc_id long, leaf binary, claimed binary")
LEFT, RIGHT = b"<", b">"

_FOLD = """unhex(aggregate(path, lower(hex({start})), (d, s) -> sha2(CASE substring(s, 1, 1)
    WHEN X'3C' THEN concat(lower(hex(substring(s, 2))), d) WHEN X'3E' THEN concat(d, lower(hex(substring(s, 2)))) ELSE d END, 256)))"""
_SIBLINGS = "aggregate(path, {start}, (p, s) -> concat(p, substring(s, 2)))"

#: Takes every leaf to the root; each step appends the siblings up to the next stored ancestor.
CLIMB = f"""
WITH RECURSIVE climb (doc_id, tree, leaf, folded, proof, up) AS (
  SELECT doc_id, tree, leaf, {_FOLD.format(start="coalesce(claimed, leaf)")}, {_SIBLINGS.format(start="X''")}, up FROM {{leaves}}
  UNION ALL
  SELECT c.doc_id, c.tree, c.leaf, {_FOLD.format(start="c.folded")}, {_SIBLINGS.format(start="c.proof")}, n.up
  FROM climb c JOIN {{inner}} n ON c.up = n.node
)
SELECT doc_id, tree, leaf, folded, unhex(sha2(lower(hex(proof)), 256)) AS proof_hash FROM climb WHERE up IS NULL"""


def row_hash(*fields: Column) -> Column:
    """SHA-256 of the fields, each as its length in bytes, a colon and its text; null is "-"."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def climb_levels(hashes: list[bytes], levels: int) -> tuple[list[list[bytes]], list[bytes]]:
    """The siblings of each of ``hashes`` over some levels, and the hashes that are left."""
    paths, place = [[] for _ in hashes], list(range(len(hashes)))
    for _ in range(levels):
        for path, i in zip(paths, place):
            beside = i ^ 1
            path.append((LEFT if beside < i else RIGHT) + hashes[beside] if beside < len(hashes) else b"")
        hashes = [hashlib.sha256(b"".join(hashes[i:i + 2]).hex().encode()).digest() for i in range(0, len(hashes), 2)]
        place = [i // 2 for i in place]
    return paths, hashes


def number_leaves(leaves: DataFrame, order: list[str], path: str) -> DataFrame:
    """Give the rows of every ``tree`` consecutive places from 0, in ``order``."""
    (leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
     .withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}).write.parquet(path))
    rows = leaves.sparkSession.read.parquet(path)
    # A few rows for each partition: the leaves of a tree that lie before it.
    sizes = rows.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    before = F.sum("n").over(Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"))
    return rows.join(starts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _store_band(nodes: DataFrame, heights: DataFrame, band: int, path: str) -> None:
    """Store ``nodes`` (tree, node, place, leaf, doc_id, claimed) with links LEVELS levels up."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tree, nodes, rest = row["tree"], row["nodes"], row["height"] - band * LEVELS
                paths, left = climb_levels([x["leaf"] for x in nodes], min(rest, LEVELS))
                up = f"{band + 1}/{row['group']}/{tree}" if rest > LEVELS else None if tree == TOP else tree
                n, own = len(nodes), lambda name: [x[name] for x in nodes]
                yield record_batch(NODES, [[tree] * n, own("node"), [up] * n, [row["group"] if rest > LEVELS else None] * n, paths,
                                           left + [None] * (n - 1), own("doc_id"), own("leaf"), own("claimed")])

    groups = (nodes.groupBy("tree", F.expr(f"place div {1 << LEVELS}").alias("group"))  # at most 2**LEVELS nodes each
              .agg(F.sort_array(F.collect_list(F.struct("place", "node", "leaf", "doc_id", "claimed"))).alias("nodes")))
    groups.join(heights, "tree").transform(map_batches, link, NODES).write.parquet(f"{path}/band={band}")


def store_trees(leaves: DataFrame, order: list[str], path: str) -> DataFrame:
    """Build and store a tree over the rows (tree, node, leaf, doc_id, claimed) of every ``tree``; returns the roots."""
    spark = leaves.sparkSession
    nodes = number_leaves(leaves, order, f"{path}-leaves")
    heights = nodes.groupBy("tree").agg(F.max("place").alias("last")).select(
        "tree", F.when(F.col("last") == 0, 0).otherwise(F.length(F.bin("last"))).alias("height"))
    highest = heights.agg(F.max("height")).first()[0] or 0
    for band in range(max(-(-highest // LEVELS), 1)):
        _store_band(nodes, heights, band, path)
        nodes = spark.read.schema(NODES).parquet(f"{path}/band={band}").where("above IS NOT NULL AND up_place IS NOT NULL").select(
            "tree", F.col("up").alias("node"), F.col("up_place").alias("place"), F.col("above").alias("leaf"), "doc_id", "claimed")
    return spark.read.schema(f"{NODES}, band int").parquet(path).where("above IS NOT NULL AND up_place IS NULL").select(
        "tree", F.col("above").alias("root"))


def dataset_manifest(docs: DataFrame, fields: list[str], claimed: Column | None = None) -> DataFrame:
    """Store the manifest of ``docs`` (doc_id, lang, ``fields``) and verify every row.

    ``claimed`` is the row hash that a reader has; by default the row's own.  Returns
    ``doc_id``, its ``leaf``, the ``subroot`` of its language, the ``root``, the hash of the
    siblings on the way (``proof_sha256``), the ``folded_root`` that the claimed hash leads
    to, and ``verified``: whether that is the root.
    """
    spark = docs.sparkSession
    path = job_dir(spark, "manifest")
    leaf = row_hash(*[F.col(f) for f in fields])
    named = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),
                        F.lit(None).cast("string").alias("node"), F.unhex(leaf).alias("leaf"),
                        F.unhex(F.lit(None).cast("string") if claimed is None else claimed).alias("claimed"))
    named.withColumn("claimed", F.nullif("claimed", "leaf")).write.parquet(f"{path}/rows")
    subroots = store_trees(spark.read.parquet(f"{path}/rows"), ["doc_id", "leaf"], f"{path}/languages")
    tops = subroots.select(F.lit(TOP).alias("tree"), F.col("tree").alias("node"), F.col("root").alias("leaf"),
                           F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("binary").alias("claimed"))
    root = store_trees(tops, ["node"], f"{path}/top").first()

    languages = spark.read.schema(f"{NODES}, band int").parquet(f"{path}/languages")
    inner = languages.where("band > 0").drop("band").unionByName(spark.read.schema(f"{NODES}, band int").parquet(f"{path}/top").drop("band"))
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit, None)
    spark.conf.set(limit, "-1")  # the climb has a row for every leaf
    try:
        spark.sql(CLIMB, leaves=languages.where("band = 0"), inner=inner).write.parquet(f"{path}/proofs")
    finally:
        spark.conf.unset(limit) if before is None else spark.conf.set(limit, before)
    text = lambda name: F.lower(F.hex(name))
    return (spark.read.parquet(f"{path}/proofs").join(subroots.withColumnRenamed("root", "subroot"), "tree")
            .select("doc_id", text("leaf").alias("leaf"), text("subroot").alias("subroot"), F.lit(root and root["root"].hex()).alias("root"),
                    text("proof_hash").alias("proof_sha256"), text("folded").alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))

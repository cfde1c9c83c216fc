"""Remove passages that an earlier text already has, to the byte.

A byte goes when it lies in any 50-byte string that also starts in a text with a
smaller ``doc_id``.  Sorting the suffixes of a whole collection would find these
strings, but there is one suffix for each byte.  A sparse set of suffixes is enough:
of the 16-byte groups in a string, the one with the smallest hash is its anchor, so
equal strings have equal anchors, and one in about 18 suffixes begins with an anchor.

1. Anchored suffixes are dealt out by ranges of their leading bytes' hash and sorted
   in each range by group and by surroundings.  Equal surroundings make all strings
   around the later anchor repeats at once.
2. Groups with several surroundings may be the edges of passages.  A string that two of
   them share has half of its other bytes before the group or behind it, so a byte of hash
   for either side rules out most.  Only for the rest the text around the anchors is
   fetched, and its strings are sorted and compared one by one.  They meet by group, or
   each by its own hash where a group is at very many edges.
3. The marked bytes are cut from the texts.

What a task has seen before in its own texts it marks itself and does not send, so a
passage that a third of all texts contain weighs little.

Null texts are empty, and texts under 50 bytes stay whole.  Rows that repeat a
``doc_id`` must repeat its text; they do not make each other repeats.  Rows without
a ``doc_id`` stay whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.llm.arrow import map_batches, record_batch
from starlathe.llm.word_hashes import groups_of_texts, hash_spans, mix, utf8
from starlathe.session import job_dir
from starlathe.sources.tables import Tables

#: Bytes of a repeated string.
LENGTH = 50
#: Bytes of the group that anchors it.
GROUP = 16
_GROUPS = LENGTH - GROUP + 1
#: Bytes before the group or behind it that every string with this anchor has.
SIDE = (LENGTH - GROUP) // 2
#: Bytes of text searched for anchors together.
SEARCHED_AT_ONCE = 1 << 18
#: Bytes of text whose suffixes are dealt out together.
DEALT_AT_ONCE = 8 << 20
#: Ranges of suffixes for each of the session's shuffle partitions.  A range is sorted in
#: memory, and packed suffixes take more of it than rows of the same size on disk.
BUCKETS_PER_PARTITION = 4
#: Edges of one group from which its strings are dealt out one by one.
WIDE_GROUP = 10_000

_COLUMNS = {"gram": "<u8", "around": "<u8", "left": "u1", "right": "u1", "doc": "<i4", "start": "<i4", "more": "u1"}
#: Columns as they travel: of the group's hash what its range leaves open, and steps between ids.
_SENT = _COLUMNS | {"gram": "<u4", "doc": "<i8"}
SUFFIXES = "bucket int, known boolean, " + ", ".join(f"{c} binary" for c in _SENT)
MARKS = "doc_id long, start int, end int, gram long, wide boolean"
#: Text around an anchor by its group, or one string by its hash, without the text.
PIECES = "key long, known boolean, doc_id long, start int, piece binary"
KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def rolling_hashes(data: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` bytes from every place on."""
    places = np.arange(max(len(data) - n + 1, 0))
    return hash_spans(data.astype(np.uint64) + np.uint64(1), places, places + n)


def anchors(data: np.ndarray, begins: np.ndarray) -> dict[str, np.ndarray]:
    """The anchors of all strings in the texts that ``data`` holds end to end.

    ``start`` is where the first string with this anchor begins in its text, ``more``
    how many others follow, ``around`` a hash of all bytes that these strings cover,
    ``left`` and ``right`` short ones of the group with the bytes next to it.
    """
    least = rolling_hashes(data, GROUP)
    gram, place, width = least, np.arange(len(least), dtype=np.int32), 1
    while width < _GROUPS:
        step = min(width, _GROUPS - width)
        if len(least) <= step:
            return {c: np.zeros(0, t) for c, t in _COLUMNS.items()}
        first = least[:-step] <= least[step:]
        least, place = np.where(first, least[:-step], least[step:]), np.where(first, place[:-step], place[step:])
        width += step
    room = np.maximum(np.diff(begins) - LENGTH + 1, 0)
    doc = np.repeat(np.arange(len(room), dtype=np.int32), room)
    string = np.arange(len(doc)) + np.repeat(begins[:-1] - (np.cumsum(room) - room), room)
    anchor = place[string]
    low = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]]) if len(anchor) else np.zeros(0, np.int64)
    more = np.diff(np.r_[low, len(anchor)]) - 1
    at = anchor[low].astype(np.int64)
    covered, left, right = np.split(hash_spans(
        data.astype(np.uint64) + np.uint64(1), np.r_[string[low], np.maximum(at - SIDE, 0), at],
        np.r_[string[low] + more + LENGTH, at + GROUP, np.minimum(at + GROUP + SIDE, len(data))]), 3)
    return {"gram": gram[at], "around": covered, "left": (left >> np.uint64(56)).astype("u1"), "right": (right >> np.uint64(56)).astype("u1"), "doc": doc[low],
            "start": (string[low] - begins[doc[low]]).astype("<i4"), "more": more.astype("u1")}


def _sorted_runs(*keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The order by ``keys``, and for each leading part of them where each sorted row's run begins."""
    order = np.lexsort(keys[::-1])
    fresh, begins = np.zeros(len(order), bool), []
    fresh[:1] = True
    for key in keys[:-1]:
        key = key[order]
        fresh[1:] |= key[1:] != key[:-1]
        begins.append(np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0)))
    return order, begins


def _deal(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Anchored suffixes by bucket, a stretch of neighbouring texts at a time."""
    for batch in batches:
        data, begins = utf8(batch.column("text"))
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for low, high in groups_of_texts(begins, DEALT_AT_ONCE):
            yield from _deal_stretch(data[begins[low]:begins[high]], begins[low:high + 1] - begins[low], ids[low:high], buckets)


def _packed(values: np.ndarray) -> bytes:
    """First all first bytes, then all second ones and so on, so that small numbers compress well."""
    return values.view("u1").reshape(len(values), values.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(data, "u1").reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _deal_stretch(data: np.ndarray, begins: np.ndarray, ids: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """A row for each bucket, and others for what repeats a text of the same stretch."""
    groups = []
    for first, last in groups_of_texts(begins, SEARCHED_AT_ONCE):
        groups.append(anchors(data[begins[first]:begins[last]], begins[first:last + 1] - begins[first]))
        groups[-1]["doc"] = groups[-1]["doc"] + np.int32(first)
    found = {c: np.concatenate([g[c] for g in groups]) for c in _COLUMNS}
    doc = ids[found["doc"]]
    order, (_, same) = _sorted_runs(found["gram"], found["around"], doc)
    known = np.zeros(len(order), bool)
    known[order] = doc[order] > doc[order][same]
    # An anchor's hash is the smallest of many; only mixed again it is spread evenly.
    spread = mix(found["gram"])
    bucket = np.where(known, found["doc"] % buckets, (spread >> np.uint64(32)).astype(np.int64) * buckets >> 32)
    found |= {"gram": spread.astype("<u4"), "doc": doc}
    order = np.lexsort((doc, known, bucket))
    bucket, known = bucket[order], known[order]
    cuts = np.flatnonzero(np.r_[True, (bucket[1:] != bucket[:-1]) | (known[1:] != known[:-1]), True]) if len(bucket) else [0]
    for low, high in zip(cuts[:-1], cuts[1:]):
        own = order[low:high]
        values = {c: found[c][own] for c in (("doc", "start", "more") if known[low] else _SENT)}
        values["doc"] = np.diff(values["doc"], prepend=0)
        yield record_batch(SUFFIXES, [[int(bucket[low])], [bool(known[low])], *([_packed(values[c]) if c in values else b""] for c in _SENT)])


def _compare(batches: Iterator[pa.RecordBatch], wide_group: int) -> Iterator[pa.RecordBatch]:
    """Mark what is repeated with all its surroundings, and name the anchors at edges by their group."""
    parts: list[dict[str, np.ndarray]] = []
    for batch in batches:
        for row in batch.to_pylist():
            part = {c: _unpacked(row[c], t) for c, t in _SENT.items()}
            part["doc"] = np.cumsum(part["doc"])
            part["gram"] = part["gram"].astype(np.int64) + (row["bucket"] << 32)
            if row["known"]:
                yield _repeats(part["doc"], part["start"], part["more"])
            else:
                parts.append(part)
    if parts:
        rows = {c: np.concatenate([p.pop(c) for p in parts]) for c in _SENT}
        order, (group, same) = _sorted_runs(rows["gram"], rows["around"], rows["doc"])
        doc = rows["doc"][order]
        repeated = doc > doc[same]
        yield _repeats(*(rows[c][order[repeated]] for c in ("doc", "start", "more")))
        edge = order[_differ(doc, group, same) & ~repeated]
        rows = {c: values[edge] for c, values in rows.items()}
        shared = np.zeros(len(edge), bool)
        for side in ("left", "right"):
            order, (_, run, same) = _sorted_runs(rows["gram"], rows[side], rows["around"], rows["doc"])
            shared[order[_differ(rows["doc"][order], run, same)]] = True
        gram, start = rows["gram"][shared], rows["start"][shared]
        _, which, count = np.unique(gram, return_inverse=True, return_counts=True)
        yield record_batch(MARKS, [rows["doc"][shared], start, start + rows["more"][shared].astype(np.int32) + LENGTH, gram, count[which] >= wide_group])


def _differ(doc: np.ndarray, run: np.ndarray, same: np.ndarray) -> np.ndarray:
    """Whether a row's run has different surroundings in different texts; ``same`` is where equal ones begin."""
    other = np.zeros(len(doc), bool)
    other[run[(same != run) & (doc != doc[run])]] = True
    return other[run]


def _repeats(doc: np.ndarray, start: np.ndarray, more: np.ndarray) -> pa.RecordBatch:
    """Marks of repeated strings, ``more`` of them after the one at ``start``; those that touch become one."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], start[order] + more[order].astype(np.int32) + np.int32(LENGTH)
    apart = np.flatnonzero((doc[1:] != doc[:-1]) | (start[1:] > end[:-1]))
    first, last = (np.r_[0, apart + 1], np.r_[apart, len(doc) - 1]) if len(doc) else (apart, apart)
    return record_batch(MARKS, [doc[first], start[first], end[last], pa.nulls(len(first), pa.int64()), pa.nulls(len(first), pa.bool_())])


def _listed(marks: pa.ListArray) -> tuple[np.ndarray, np.ndarray | dict[str, np.ndarray]]:
    """The row of each mark, and the marks or their fields."""
    values = marks.flatten()  # a null list has none
    if pa.types.is_struct(values.type):
        fields = {f.name: values.field(i).to_numpy(zero_copy_only=False) for i, f in enumerate(values.type)}
    else:
        fields = values.to_numpy(zero_copy_only=False)
    count = pc.fill_null(pc.list_value_length(marks), 0).to_numpy()
    return np.repeat(np.arange(len(marks)), count), fields


def _strings(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The piece of each string in pieces of these lengths, and its place there."""
    room = np.maximum(lengths - LENGTH + 1, 0)
    piece = np.repeat(np.arange(len(room)), room)
    return piece, np.arange(len(piece)) - np.repeat(np.cumsum(room) - room, room)


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around the anchors at edges; for wide groups the hashes of their strings."""
    for batch in batches:
        data, begins = utf8(batch.column("text"))
        row, marks = _listed(batch.column("marks"))
        ids = batch.column("doc_id").to_numpy()[row]
        wide, starts, lengths = marks["wide"].astype(bool), begins[row] + marks["start"], marks["end"] - marks["start"]
        for first, last in groups_of_texts(begins):
            own = np.arange(*np.searchsorted(row, (first, last)))
            text = data[begins[first]:begins[last]]
            some, content = own[~wide[own]], text.tobytes()
            low = starts[some] - begins[first]
            yield record_batch(PIECES, [marks["gram"][some], np.zeros(len(some), bool), ids[some], marks["start"][some],
                                        [content[a:b] for a, b in zip(low.tolist(), (low + lengths[some]).tolist())]])
            some = own[wide[own]]
            if len(some):
                piece, inside = _strings(lengths[some])
                yield _deal_strings(rolling_hashes(text, LENGTH)[(starts[some] - begins[first])[piece] + inside], ids[some][piece],
                                    (marks["start"][some][piece] + inside).astype(np.int32))


def _deal_strings(string: np.ndarray, doc: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
    """Strings by their hash, and by text those that a smaller text among these has too."""
    order, (same,) = _sorted_runs(string, doc)
    string, doc, start = string[order], doc[order], start[order]
    known = doc > doc[same]
    return record_batch(PIECES, [np.where(known, doc, string.view(np.int64)), known, doc, start, pa.nulls(len(doc), pa.binary())])


def _compare_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark each string of the fetched pieces that a smaller text has too."""
    strings, docs, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
    for batch in batches:
        known, single = (x.to_numpy(zero_copy_only=False) for x in (batch.column("known"), batch.column("piece").is_null()))
        key, ids, places = (batch.column(c).to_numpy() for c in ("key", "doc_id", "start"))
        yield _repeats(ids[known], places[known], np.zeros(known.sum(), "u1"))
        single = single & ~known
        strings.append(key[single].view(np.uint64))
        docs.append(ids[single])
        starts.append(places[single])
        data, begins = utf8(batch.column("piece"))  # without text there are no strings
        for first, last in groups_of_texts(begins):
            own = begins[first:last + 1] - begins[first]
            piece, inside = _strings(np.diff(own))
            strings.append(rolling_hashes(data[begins[first]:begins[last]], LENGTH)[own[piece] + inside])
            docs.append(ids[first:last][piece])
            starts.append((places[first:last][piece] + inside).astype(np.int32))
    string, doc, start = map(np.concatenate, (strings, docs, starts))
    order, (same,) = _sorted_runs(string, doc)
    found = order[doc[order] > doc[order][same]]
    yield _repeats(doc[found], start[found], np.zeros(len(found), "u1"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts without their marked bytes."""
    for batch in batches:
        data, begins = utf8(batch.column("text"))
        row, marks = _listed(batch.column("marks"))
        length = np.diff(begins)
        low, high = (begins[row] + np.minimum(at, length[row]) for at in (marks >> 32, marks & 0xFFFFFFFF))
        for first, last in groups_of_texts(begins):
            text, own = data[begins[first]:begins[last]], slice(*np.searchsorted(row, (first, last)))
            begin = begins[first:last + 1] - begins[first]
            change = (np.bincount(low[own] - begins[first], minlength=len(text) + 1)
                      - np.bincount(high[own] - begins[first], minlength=len(text) + 1))
            gone = np.cumsum(change[:-1]) > 0
            fresh = gone.copy()
            fresh[1:] &= ~gone[:-1]
            fresh[begin[begin < len(text)]] = gone[begin[begin < len(text)]]
            removed, spans = (np.diff(np.r_[0, np.cumsum(x)][begin]) for x in (gone, fresh))
            ends = np.r_[0, np.cumsum(np.diff(begin) - removed)].astype(np.int32)
            kept = pa.Array.from_buffers(pa.binary(), last - first, [None, pa.py_buffer(ends), pa.py_buffer(text[~gone])])
            yield record_batch(KEPT, [batch.column("doc_id").slice(first, last - first), np.diff(begin), removed, spans, kept])


def remove_repeated_passages(docs: DataFrame, wide_group: int = WIDE_GROUP) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches) and the
    ``kept`` bytes of every row of ``docs`` (doc_id, text)."""
    spark = docs.sparkSession
    path = job_dir(spark, "repeats")
    # A cast that changes nothing would make the two shuffles of the texts look different.
    docs = docs.select("doc_id" if dict(docs.dtypes)["doc_id"] == "bigint" else F.col("doc_id").cast("long").alias("doc_id"), "text")
    buckets = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))

    (docs.where("doc_id is not null").transform(map_batches, lambda batches: _deal(batches, buckets), SUFFIXES)
     .repartitionById(buckets, "bucket").transform(map_batches, lambda batches: _compare(batches, wide_group), MARKS).write.parquet(f"{path}/marks"))
    marks = spark.read.parquet(f"{path}/marks")
    # Both joins deal the same rows out in the same way, so Spark shuffles the texts once.
    named = docs.where("doc_id is not null")
    edges = named.join(marks.where("gram is not null").groupBy("doc_id").agg(
        F.collect_list(F.struct("gram", "start", "end", "wide")).alias("marks")), "doc_id")
    found = edges.transform(map_batches, _fetch, PIECES).repartition("key").transform(map_batches, _compare_edges, MARKS)
    packed = F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")
    known = marks.where("gram is null").unionByName(found).groupBy("doc_id").agg(F.collect_list(packed).alias("marks"))
    nameless = docs.where("doc_id is null").withColumn("marks", F.lit(None).cast("array<long>"))
    return named.join(known, "doc_id", "left").unionByName(nameless).transform(map_batches, _cut, KEPT)


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of what is left."""
    kept = remove_repeated_passages(Tables(spark, tables_dir).documents)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

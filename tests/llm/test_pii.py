"""Personal data: fixed forms against plain patterns, and proposals judged on invented texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from starlathe.llm.pii import FIXED, SIGNS, estimate_labels, find_personal_data, propose_spans, redact, written_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text: str | None) -> str:
    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if passes(k, m.group()))


def test_fixed_forms_equal_plain_patterns(spark):
    rng = random.Random(9)
    # Made up for the test: addresses and numbers, whole and damaged.
    parts = ["a.b+c@d-e.fr", "x@y", "@", "é\U0001f600", " ", ".", "1.2.3.4", "256.1.1.1", "001.02.3.255", "4111 1111 1111 1111", "4111-1111-1111-1111",
             "4111111111111112", "+1 (555) 555-0100", "+49 30 ", "12", "-", "_", "\n", "word", "+", "7"]
    texts = [None, "", "a@b.c_d@e.f", "a" * 10_000 + " @", "1" * 10_000, "1 " * 10_000, "x@" + "a." * 50_000, "1.2.3.4.5.6.7.8.9", "+" + "1" * 10_000, "a@b.c@d.e"]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 14))) for _ in range(2500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.s for r in propose_spans(docs).select("doc_id", written_spans(F.col("fixed")).alias("s")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == plain_spans(text), (text or "")[:200]
    assert list(FIXED) == list(PATTERNS)


def test_labelers_agree_on_secrets_and_names(spark):
    rng = random.Random(1)
    code = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    rows, want = [], {}
    # Credentials and names made up for the test, among harmless codes and capitalised words.
    for i in range(400):
        before, value, kind = [('a word token = "', code(40), "secret"), ("text password=", code(18), "secret"), ("see part number-", "mk2-serie-77-b", None),
                               ("asked Dr ", "Maria Lopez", "name"), ("went home. ", "Big Trees", None), ("file /usr/", "share/lib64/python3/x", None)][i % 6]
        rows.append((i, f"{before}{value} and more"))
        want[i] = f"{kind}:{len(before)}:{len(before) + len(value)}" if kind else ""
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit(1)).drop("spans")
    got = find_personal_data(docs, ["doc_id", "text"]).select("doc_id", written_spans(F.col("spans")).alias("s"), redact(F.col("text"), F.col("spans")).alias("cut"))
    found = {r.doc_id: r for r in got.collect()}
    assert {i: found[i].s for i in want} == want
    assert found[0].cut == 'a word token = "<SECRET> and more' and found[2].cut == rows[2][1]


def test_redaction_joins_overlapping_spans(spark):
    spans = "array(struct('card' kind, 6 start, 10 end), struct('phone' kind, 2 start, 8 end), struct('ip' kind, 12 start, 13 end))"
    row = spark.range(1).select(redact(F.lit("ab3456789XYZ1é"), F.expr(spans)).alias("t"), redact(F.lit(""), F.expr("filter(" + spans + ", x -> false)")).alias("u")).first()
    assert row.t == "ab<PHONE>YZ<IP>é" and row.u == ""


def test_labels_are_recovered_from_votes_that_err():
    rng = np.random.default_rng(0)
    truth = rng.random(4000) < 0.3
    signs = np.zeros((4000, len(SIGNS)))
    names = list(SIGNS)
    for name, right in (("shape_for", 0.95), ("list_for", 0.9), ("context_for", 0.75)):
        signs[:, names.index(name)] = np.where(rng.random(4000) < right, truth, ~truth)
    kinds, inverse, counts = np.unique(signs, axis=0, return_inverse=True, return_counts=True)
    assert np.mean((estimate_labels(kinds, counts)[inverse.ravel()] > 0.5) == truth) > 0.93


def test_empty_table_and_empty_texts(spark):
    docs = spark.createDataFrame([(1, None), (1, None)], "doc_id long, text string")
    got = find_personal_data(docs, ["doc_id"]).select(F.sha2(written_spans(F.col("fixed")), 256).alias("h")).collect()
    assert [r.h for r in got] == [hashlib.sha256(b"").hexdigest()] * 2
    assert find_personal_data(docs.limit(0), ["doc_id"]).count() == 0

"""Files in several formats, written by hand, through one manifest."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os
import tempfile

import pytest

from starlathe.sources.staging import load_manifest, read_manifest


@pytest.fixture
def landing(spark):
    path = tempfile.mkdtemp(prefix="landing-", dir=spark.conf.get("spark.checkpoint.dir"))
    for folder in ("cities", "trips", "plays", "labels/kind=a b", "labels/kind=c"):
        os.makedirs(f"{path}/{folder}")
    with open(f"{path}/cities/a.txt", "w", encoding="latin-1", newline="") as out:
        out.write('name;founded;people\n Zürich ;00150101;"1"\n"a;b ""c""\r\nd\re";20230229;x\n  ;1501 01;\n"";15010101;2.5\n')
    with gzip.open(f"{path}/trips/a.csv.gz", "wt") as out:
        out.write("id\tname\n1\tabcdef\n2\tab\n")
    with open(f"{path}/plays/a.json", "w") as out:
        out.write('{"user": {"id": "u1"}, "ts": 1541121934796, "x": 1}\n{"user": {}, "ts": "late"}\nno json\n\n{"ts": 7.5, "user": {"id": 12}}\n')
    for kind, pairs in (("a b", {"1": " one ", "2": None}), ("c", {"1": ""})):
        with open(f"{path}/labels/kind={kind}/x.json", "w") as out:
            json.dump(pairs, out, indent=1)
    manifest = {
        "cities": {"path": f"{path}/cities", "format": "delimited", "schema": "name string, founded date, people int",
                   "options": {"sep": ";", "encoding": "ISO-8859-1"}, "dates": {"founded": "yyyyMMdd"}},
        "trips": {"path": f"{path}/trips", "format": "delimited", "schema": "id long, name string", "options": {"sep": "\t"}, "widths": {"name": 3}},
        "plays": {"path": f"{path}/plays", "format": "json", "schema": "user string, ts bigint", "fields": ["$.user.id", "$.ts"]},
        "by_name": {"path": f"{path}/plays", "format": "json", "schema": "x int"},
        "labels": {"path": f"{path}/labels", "format": "dictionary", "schema": "kind string, code string, label string"},
        "gone": {"path": f"{path}/gone", "ignore": True}}
    with open(f"{path}/manifest.json", "w") as out:
        json.dump(manifest, out, indent=2)
    return path


def test_every_format_loads_and_losses_are_counted(spark, landing):
    manifest = read_manifest(spark, f"{landing}/manifest.json")
    first = {(r.table_name, r.column_name): tuple(r)[2:] for r in load_manifest(spark, manifest, f"{landing}/out").collect()}
    again = {(r.table_name, r.column_name): tuple(r)[2:] for r in load_manifest(spark, manifest, f"{landing}/out").collect()}
    assert first == again == {
        ("cities", "name"): (4, 2, 0, 12), ("cities", "founded"): (4, 2, 2, None), ("cities", "people"): (4, 1, 2, None),
        ("trips", "id"): (2, 2, 0, None), ("trips", "name"): (2, 2, 0, 3),
        ("plays", "user"): (5, 2, 0, 2), ("plays", "ts"): (5, 1, 2, None), ("by_name", "x"): (5, 1, 0, None),
        ("labels", "kind"): (3, 3, 0, 3), ("labels", "code"): (3, 3, 0, 1), ("labels", "label"): (3, 1, 0, 5)}
    rows = lambda name: sorted((tuple(r) for r in spark.read.parquet(f"{landing}/out/{name}").collect()), key=str)
    assert rows("cities") == sorted([(" Zürich ", dt.date(15, 1, 1), 1), ('a;b "c"\r\nd\re', None, None), (None, None, None), (None, dt.date(1501, 1, 1), None)], key=str)
    assert rows("trips") == [(1, "abc"), (2, "ab")]
    assert rows("labels") == [("a b", "1", " one "), ("a b", "2", None), ("c", "1", None)]
    assert not os.path.exists(f"{landing}/out/gone")


def test_unknown_format(spark, landing):
    with pytest.raises(ValueError, match="unknown format"):
        load_manifest(spark, {"x": {"path": landing, "format": "sas", "schema": "a int"}}, f"{landing}/out")

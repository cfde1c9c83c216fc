"""Cleaning, grouping, file and scalar helpers on small invented rows (NULLs included)."""

from __future__ import annotations

import hashlib
import json
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlathe.functions.text import correct_tokens, hash_key, search_tokens
from starlathe.functions.time import day_offset_to_date, month_bounds, parse_date
from starlathe.sources import files


def test_scalar_helpers(spark):
    df = spark.createDataFrame([("Lo, London , ,x", ["a", "b,c"], "The Film of Films", 20570.0, "20160431", "2000-06-15")],
                               "t string, arr array<string>, title string, d double, ds string, day string")
    r = df.select(correct_tokens("t", {"Lo": "Louth", "x": ""}).alias("c"),
                  search_tokens("title").alias("s"),
                  hash_key(F.lit(12), F.lit("2018-11-01 00:00:00")).alias("h"),
                  day_offset_to_date("d").alias("dd"), parse_date("ds", "yyyyMMdd").alias("p"),
                  *month_bounds("day", -3)).first()
    assert r.c == "Louth, London"
    assert r.s == ["the", "film", "of", "films"]
    assert r.h == hashlib.md5(b"122018-11-01 00:00:00").hexdigest()
    assert str(r.dd) == "2016-04-26" and r.p is None
    assert str(r[-2]) == "2000-03-01" and str(r[-1]) == "2000-03-31"


def test_file_readers_round_trip(spark):
    work = tempfile.mkdtemp(prefix="files-", dir=spark.conf.get("spark.checkpoint.dir"))
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    os.makedirs(f"{work}/json/a")
    with open(f"{work}/json/a/one.json", "w") as fh:
        fh.write('{"id": 1, "name": "x"}\n{"id": 2, "name": "y", "extra": 5}\nnot json\n')
    good, bad = files.scan_with_rejects(spark, f"{work}/json", schema)
    assert sorted(r.id for r in good.collect()) == [1, 2]
    assert [r._corrupt_record for r in bad.collect()] == ["not json"]
    assert files.scan_json(spark, f"{work}/json", schema, glob="*.json").count() == 3
    os.makedirs(f"{work}/arr")
    with open(f"{work}/arr/a.json", "w") as fh:
        json.dump([{"id": 5, "name": "z"}, {"id": 6, "name": None}], fh)
    assert files.scan_json_array(spark, f"{work}/arr", schema).count() == 2
    df = spark.createDataFrame([(1, "a"), (2, "b")], schema)
    files.sink_json(df, f"{work}/out_json")
    assert files.scan_json(spark, f"{work}/out_json", schema).count() == 2
    files.sink_bucketed(df, "bucketed_people", 4, "id", "id", path=f"{work}/bucketed")
    assert spark.table("bucketed_people").count() == 2
    out = files.sql_over_views(spark, "SELECT count(*) AS n FROM people WHERE id > :lo", {"people": df}, {"lo": 1})
    assert out.first().n == 1


def test_table_helpers(spark):
    from starlathe.operators.quality import check_foreign_keys
    codes = spark.createDataFrame([(1, "one"), (2, "two")], "code int, label string")
    facts = spark.createDataFrame([(1, "a"), (3, "b"), (None, "c"), (2, None)], "code int, v string")
    fk = {r.column_name: (r.orphan_rows, r.orphan_keys)
          for r in check_foreign_keys(facts, {"code": (codes, "code")}).collect()}
    assert fk == {"code": (1, 1)}

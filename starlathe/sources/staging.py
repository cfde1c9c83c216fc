"""Loads driven by a manifest: every source it lists becomes a typed table.

A manifest is a JSON object with an entry for each table.  An entry names the ``path`` of
the files, their ``format`` and the ``schema`` to load them with::

    {"cities": {"path": "/landing/cities", "format": "delimited", "schema": "city string, founded date",
                "options": {"sep": ";", "encoding": "ISO-8859-1"}, "dates": {"founded": "yyyyMMdd"}},
     "plays": {"path": "/landing/plays", "format": "json", "schema": "user string, ts bigint",
               "fields": ["$.user.id", "$.ts"], "widths": {"user": 20}},
     "labels": {"path": "/landing/labels", "format": "dictionary", "schema": "dictionary string, code string, label string"},
     "old": {"path": "/landing/old", "ignore": true}}

``delimited`` files have a header and the columns in their order; gzip files are read as
they are.  ``json`` files hold one record a line, from which ``fields`` are taken in order,
or fields named like the columns where none are given.
``dictionary`` files hold one object of keys and values each and lie in a folder named
like ``dictionary=country``.

All formats are read as text first, so one rule converts them all: text that is empty or
only white space is missing, dates have exactly the digits of their format, and what does
not convert is counted and becomes NULL.  Other text stays as it is, unless ``widths``
cuts it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlathe.functions.text import strip_ws
from starlathe.functions.time import parse_date
from starlathe.sources.sinks import write_parquet

#: Quoted fields keep separators, spaces and line breaks; a quote within is doubled.
DELIMITED = {"header": True, "quote": '"', "escape": '"', "multiLine": True, "lineSep": "\n",
             "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

COUNTS = "table_name string, column_name string, row_count long, filled long, unconverted long, longest int"


def read_manifest(spark: SparkSession, path: str) -> dict[str, dict]:
    """The manifest stored at ``path``."""
    return json.loads(spark.read.text(path, wholetext=True).first()[0])


def schema_of(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


def read_as_text(spark: SparkSession, source: Mapping, names: list[str]) -> DataFrame:
    """The columns ``names`` of a source, all as text."""
    path, options = source["path"], source.get("options", {})
    if source["format"] == "delimited":
        return spark.read.schema(T.StructType([T.StructField(n, T.StringType()) for n in names])).options(**DELIMITED, **options).csv(path)
    if source["format"] == "json":
        fields = source.get("fields") or [f"$.{n}" for n in names]
        # Each line is parsed once, whatever the number of fields.
        lines = spark.read.option("lineSep", "\n").text(path).select(F.try_parse_json("value").alias("record"))
        return lines.select(*[F.try_variant_get("record", field, "string").alias(n) for n, field in zip(names, fields, strict=True)])
    if source["format"] == "dictionary":
        folder, key, value = names
        files = spark.read.schema(f"value string, `{folder}` string").text(path, wholetext=True)
        return files.select(folder, F.explode(F.from_json("value", "map<string, string>")).alias(key, value))
    raise ValueError(f"unknown format: {source['format']}")


def convert(text: Column, kind: T.DataType, date_format: str | None, width: int | None) -> Column:
    """Text as a value of ``kind``; NULL where it does not convert."""
    if isinstance(kind, T.StringType):
        return F.left(text, F.lit(width)) if width else text
    if date_format:
        return F.when(text.rlike(rf"^[0-9]{{{len(date_format)}}}\z"), parse_date(text, date_format))
    return text.try_cast(kind)


def load_source(spark: SparkSession, source: Mapping, path: str) -> list[tuple]:
    """Store one source as a typed table at ``path``; returns for each column the rows, the
    values filled and not converted, and the length of the longest text, counted on the way."""
    schema, dates, widths = schema_of(source["schema"]), source.get("dates", {}), source.get("widths", {})
    raw = read_as_text(spark, source, schema.names)
    raw = raw.select(*[F.when(strip_ws(n) != "", F.col(n)).alias(f"text_{i}") for i, n in enumerate(schema.names)])
    typed = raw.withColumns({f"value_{i}": convert(F.col(f"text_{i}"), f.dataType, dates.get(f.name), widths.get(f.name)) for i, f in enumerate(schema)})
    counts = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(schema):
        counts += [F.count(f"value_{i}").alias(f"filled_{i}"), F.count_if(F.col(f"text_{i}").isNotNull() & F.col(f"value_{i}").isNull()).alias(f"lost_{i}")]
        if isinstance(f.dataType, T.StringType):
            counts.append(F.max(F.length(f"value_{i}")).alias(f"longest_{i}"))
    seen = Observation(f"load-{uuid.uuid4().hex[:12]}")
    write_parquet(typed.observe(seen, *counts).select(*[F.col(f"value_{i}").alias(n) for i, n in enumerate(schema.names)]), path)
    found = seen.get
    return [(n, found["rows"], found[f"filled_{i}"], found[f"lost_{i}"], found.get(f"longest_{i}")) for i, n in enumerate(schema.names)]


def load_manifest(spark: SparkSession, manifest: Mapping[str, Mapping], out_dir: str) -> DataFrame:
    """Load every source of ``manifest`` that is not marked ``ignore`` into ``out_dir/name``.

    Running it again replaces the tables by equal ones.  Returns one row per table and
    column with the counts of :func:`load_source`.
    """
    rows = [(name, *counts) for name, source in manifest.items() if not source.get("ignore")
            for counts in load_source(spark, source, f"{out_dir}/{name}")]
    return spark.createDataFrame(rows, COUNTS)

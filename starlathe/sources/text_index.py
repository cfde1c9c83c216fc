"""A stored index from words to texts, for searches that need no scan of the texts.

The index has three tables under one folder.  ``texts`` numbers the distinct texts,
``words`` lists for every word the texts that hold it, and ``rows`` the rows of every text.
Words and rows are stored in order of their keys, so a search reads only the parts of the
files that hold its words, however large the collection is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.functions.text import search_tokens
from starlathe.sources.sinks import write_parquet

WORDS = "word string, text_id long"


def store_text_index(rows: DataFrame, text: str, path: str) -> None:
    """Index ``rows`` by the words of their column ``text``; rows without text are left out."""
    spark = rows.sparkSession
    rows = rows.filter(F.col(text).isNotNull())
    write_parquet(rows.select(text).distinct().withColumn("text_id", F.monotonically_increasing_id()), f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")
    words = texts.select(F.explode(search_tokens(text)).alias("word"), "text_id")
    write_parquet(words.repartitionByRange("word", "text_id").sortWithinPartitions("word", "text_id"), f"{path}/words")
    numbered = rows.join(texts, text)
    write_parquet(numbered.repartitionByRange("text_id", *rows.columns[:1]).sortWithinPartitions("text_id"), f"{path}/rows")


def search_text_index(spark: SparkSession, path: str, searches: Sequence[str]) -> DataFrame:
    """The rows whose text holds every word of a search, in any order, with the ``search``.

    Equal searches are answered once; a search without words finds nothing.
    """
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    words = {r.search: r.words for r in asked.select("search", search_tokens("search").alias("words")).collect()}
    wanted = spark.createDataFrame([(s, w, len(own)) for s, own in words.items() for w in own or ()], "search string, word string, needed int")
    every_word = sorted({w for own in words.values() for w in own or ()})
    found = (spark.read.schema(WORDS).parquet(f"{path}/words").filter(F.col("word").isin(every_word)).join(wanted, "word")
             .groupBy("search", "needed", "text_id").agg(F.count(F.lit(1)).alias("held")).filter("held = needed"))
    return spark.read.parquet(f"{path}/rows").join(found.select("search", "text_id"), "text_id").drop("text_id")

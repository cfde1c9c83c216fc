"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes what the one before it kept.  Its result is written to the shared
work folder and read back, so a lost executor costs a part of one stage at most.

Filters know documents by ``doc_id``.  Documents without one cannot be named, so they
pass the filters; their personal data is cut out and they are packed like all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.llm.decontamination import find_leaks
from starlathe.llm.encoding import tokenizer_path
from starlathe.llm.near_duplicates import near_duplicates
from starlathe.llm.packing import pack_documents
from starlathe.llm.pii import find_personal_data, redact
from starlathe.llm.quality import judge_quality
from starlathe.session import job_dir
from starlathe.sources.tables import Tables


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that keep the quality limits and are no outliers of their language and source."""
    return docs.join(judge_quality(docs).where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_test_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in which no benchmark item is found."""
    leaks = find_leaks(docs, Tables(spark, tables_dir).benchmark)
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def cut_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with a mark such as ``<EMAIL>`` in the place of personal data."""
    found = find_personal_data(docs, docs.columns).withColumn("text", redact(F.col("text"), F.col("spans")))
    length = F.coalesce(F.length("text").cast("long"), F.col("n_chars"))
    return found.withColumn("n_chars", length).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of each document in the training sequences."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_test_leaks),
    ("personal data", cut_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``; returns what the last one made."""
    path, docs = job_dir(spark, "corpus"), Tables(spark, tables_dir).documents
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs

"""Text of web pages and documents: markup stripping and keyword labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starlathe.functions.text import keyword_label, strip_tags
from starlathe.sources.tables import Tables

# Default lexicon of the document-labelling job: common function words of the
# four document languages, each labelled with its language.
DEFAULT_LEXICON = {
    "the": "en", "and": "en", "of": "en", "is": "en",
    "le": "fr", "la": "fr", "les": "fr", "des": "fr",
    "der": "de", "die": "de", "und": "de", "das": "de",
    "el": "es", "los": "es", "las": "es", "y": "es",
}


def page_text(pages: DataFrame) -> DataFrame:
    """Plain text of each page: the html with every markup tag removed."""
    return pages.select("page_id", strip_tags("html").alias("text"))


def doc_keyword_label(docs: DataFrame, lexicon: Mapping[str, str] = DEFAULT_LEXICON) -> DataFrame:
    """Label each document by the first of its words found in ``lexicon``."""
    return docs.select("doc_id", keyword_label("text", lexicon).alias("label"))


def page_text_strip_tags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain text of each page: the html with every markup tag removed."""
    return page_text(Tables(spark, tables_dir).pages)


def doc_keyword_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label each document by the first of its words found in ``lexicon``."""
    return doc_keyword_label(Tables(spark, tables_dir).documents)


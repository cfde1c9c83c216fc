"""Product reviews: searches, averages, exchange with databases and the load from yearly CSV files."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlathe.functions.text import from_brace_text, to_brace_text
from starlathe.session import job_dir
from starlathe.sources.sinks import write_parquet
from starlathe.sources.tables import PRODUCT_REVIEWS, Tables
from starlathe.sources.text_index import search_text_index, store_text_index


def review_search(reviews: DataFrame, customer: str, term: str, first_day: date, last_day: date) -> DataFrame:
    """One customer's reviews in a range of days whose product title contains ``term``."""
    hit = ((F.col("customer_id") == customer) & F.col("review_date").between(first_day, last_day)
           & F.contains("product_title", F.lit(term)))
    return reviews.filter(hit).dropDuplicates(["review_id"]).select(
        "review_id", "customer_id", "review_date", "review_rating", "product_id", "product_title")


def review_average(reviews: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Mean rating per product title over the reviews in a range of days."""
    return (reviews.filter(F.col("review_date").between(first_day, last_day))
            .dropDuplicates(["review_id"]).groupBy("product_title")
            .agg(F.avg("review_rating").alias("average_rating")))


def title_search(reviews: DataFrame, searches: Sequence[str], index_dir: str) -> DataFrame:
    """Store an index of the title words and answer all ``searches`` from it: one row for each
    search and review whose title holds every word of the search."""
    once = reviews.dropDuplicates(["review_id"]).select("review_id", "product_id", "product_title")
    store_text_index(once, "product_title", index_dir)
    return search_text_index(reviews.sparkSession, index_dir, searches).select("search", "review_id", "product_id", "product_title")


def similar_products_text(reviews: DataFrame) -> DataFrame:
    """The similar products of each review as brace text, and the list read back from it."""
    once = reviews.dropDuplicates(["review_id"]).select("review_id", to_brace_text("similar_product_ids").alias("similar_text"))
    return once.withColumn("read_back", from_brace_text("similar_text"))


#: How values are written so that they read back unchanged: everything quoted, quotes
#: doubled, spaces and line breaks kept.
CSV_OPTIONS = {"header": True, "quoteAll": True, "quote": '"', "escape": '"', "multiLine": True,
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "encoding": "UTF-8"}


def write_yearly_csv(reviews: DataFrame, path: str) -> None:
    """Lay the reviews out as CSV files by year, each review once; lists become JSON text."""
    writers = int(reviews.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    flat = reviews.dropDuplicates(["review_id"]).withColumn("similar_product_ids", F.to_json("similar_product_ids"))
    # Line breaks are written as escapes: readers may turn one kind into another.
    for c in _text_columns():
        flat = flat.withColumn(c, F.replace(F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")),
                                            F.lit("\r"), F.lit("\\r")))
    (flat.withColumn("year", F.year("review_date")).repartitionByRange(writers, "year", "review_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("year").options(**CSV_OPTIONS).csv(path))


def read_yearly_csv(spark: SparkSession, path: str) -> DataFrame:
    """The reviews from their CSV files, with declared types; empty text is NULL."""
    schema = T.StructType([T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.ArrayType) else f.dataType)
                           for f in PRODUCT_REVIEWS])
    rows = spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
    for c in _text_columns():
        # An escaped backslash hides behind a mark that no text holds while breaks come back.
        plain = F.replace(F.replace(F.replace(F.replace(c, F.lit("\\\\"), F.lit("\0")), F.lit("\\n"), F.lit("\n")),
                                    F.lit("\\r"), F.lit("\r")), F.lit("\0"), F.lit("\\"))
        rows = rows.withColumn(c, F.nullif(plain, F.lit("")))
    return rows.withColumn("similar_product_ids", F.from_json("similar_product_ids", "array<string>")) \
        .select(*PRODUCT_REVIEWS.names)


def _text_columns() -> list[str]:
    return [f.name for f in PRODUCT_REVIEWS if isinstance(f.dataType, T.StringType)]


def load_reviews(reviews: DataFrame, out_dir: str) -> DataFrame:
    """Reviews through yearly CSV files into a columnar table."""
    spark = reviews.sparkSession
    write_yearly_csv(reviews, f"{out_dir}/csv")
    write_parquet(read_yearly_csv(spark, f"{out_dir}/csv"), f"{out_dir}/reviews")
    return spark.read.schema(PRODUCT_REVIEWS).parquet(f"{out_dir}/reviews")


# ---------------------------------------------------------------- jobs over a folder

def review_search_job(spark: SparkSession, tables_dir: str, customer: str = "A1RIVERREADER1", term: str = "River",
                      first_day: date = date(1998, 1, 1), last_day: date = date(1998, 12, 31)) -> DataFrame:
    """One customer's reviews of a year whose product title contains a term."""
    return review_search(Tables(spark, tables_dir).product_reviews, customer, term, first_day, last_day)


def title_search_job(spark: SparkSession, tables_dir: str,
                     searches: Sequence[str] = ("long river", "mar LO", "Volume 5", "line second")) -> DataFrame:
    """Index the titles of all reviews and find those that hold every word of a search."""
    return title_search(Tables(spark, tables_dir).product_reviews, searches, job_dir(spark, "title_index"))


def similar_products_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The similar products of each review as brace text, such as {a,"b,c"}, and read back."""
    return similar_products_text(Tables(spark, tables_dir).product_reviews)


def review_average_job(spark: SparkSession, tables_dir: str, first_day: date = date(1995, 1, 1),
                       last_day: date = date(1998, 12, 31)) -> DataFrame:
    """Mean rating per product title over some years."""
    return review_average(Tables(spark, tables_dir).product_reviews, first_day, last_day)


def review_csv_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lay the reviews out as yearly CSV files and load those into a columnar table."""
    return load_reviews(Tables(spark, tables_dir).product_reviews, job_dir(spark, "reviews"))

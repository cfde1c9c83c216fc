"""Declared schemas of the raw inputs and a reader that applies them.

Reading with a declared schema (never inference) keeps every monthly or
daily file on the same types, lets Parquet skip columns a job does not use,
and tolerates files that carry extra columns: they are simply not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, I, L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SONG_RECORDS = _schema(
    ("song_id", S), ("num_songs", I), ("artist_id", S), ("artist_latitude", D),
    ("artist_longitude", D), ("artist_location", S), ("artist_name", S),
    ("title", S), ("duration", D), ("year", I))

LISTEN_LOG = _schema(
    ("artist", S), ("auth", S), ("firstName", S), ("gender", S), ("itemInSession", L),
    ("lastName", S), ("length", D), ("level", S), ("location", S), ("method", S),
    ("page", S), ("registration", D), ("sessionId", L), ("song", S), ("status", L),
    ("ts", L), ("userAgent", S), ("userId", S), ("source_file", S))

ARRIVAL_RECORDS = _schema(
    ("cicid", D), ("i94yr", D), ("i94mon", D), ("i94cit", D), ("i94res", D),
    ("i94port", S), ("arrdate", D), ("i94mode", D), ("i94addr", S), ("depdate", D),
    ("i94bir", D), ("i94visa", D), ("count", D), ("dtadfile", S), ("visapost", S),
    ("occup", S), ("entdepa", S), ("entdepd", S), ("entdepu", S), ("matflag", S),
    ("biryear", D), ("dtaddto", S), ("gender", S), ("insnum", S), ("airline", S),
    ("admnum", D), ("fltno", S), ("visatype", S), ("source_file", S))

CODE_LABELS = _schema(("dictionary", S), ("code", S), ("label", S))

AIRPORTS = _schema(
    ("ident", S), ("type", S), ("name", S), ("elevation_ft", D), ("continent", S),
    ("iso_country", S), ("iso_region", S), ("municipality", S), ("gps_code", S),
    ("iata_code", S), ("local_code", S), ("coordinates", S))

INTL_AIRPORTS = _schema(("location", S), ("airport", S), ("iata", S))

CITY_DEMOGRAPHICS = _schema(
    ("city", S), ("state", S), ("median_age", D), ("male_population", I),
    ("female_population", I), ("total_population", I), ("number_of_veterans", I),
    ("foreign_born", I), ("average_household_size", D), ("state_code", S),
    ("race", S), ("count", I))

ZIP_CODES = _schema(
    ("zip", I), ("lat", D), ("lng", D), ("city", S), ("state_id", S), ("state_name", S),
    ("population", I), ("density", D), ("county_fips", I), ("county_name", S))

TEMPERATURE_READINGS = _schema(
    ("dt", T.DateType()), ("average_temperature", D), ("average_temperature_uncertainty", D),
    ("city", S), ("country", S), ("latitude", S), ("longitude", S))

GAZETTEER = _schema(
    ("place_id", L), ("place_name", S), ("latitude", D), ("longitude", D),
    ("county", S), ("city", S), ("state", S), ("country", S))

BIKE_STATIONS = _schema(
    ("id", I), ("name", S), ("city", S), ("latitude", T.DecimalType(9, 6)),
    ("longitude", T.DecimalType(9, 6)), ("dpcapacity", I), ("online_date", T.TimestampNTZType()))

BIKE_TRIPS = _schema(
    ("trip_id", L), ("start_time", T.TimestampNTZType()), ("end_time", T.TimestampNTZType()),
    ("bikeid", I), ("tripduration", T.DecimalType(16, 2)), ("from_station_id", I),
    ("from_station_name", S), ("to_station_id", I), ("to_station_name", S),
    ("usertype", S), ("gender", S), ("birthyear", I))

REGION = _schema(("r_regionkey", I), ("r_name", S))
NATION = _schema(("n_nationkey", I), ("n_name", S), ("n_regionkey", I))
CUSTOMER = _schema(("c_custkey", L), ("c_name", S), ("c_nationkey", I), ("c_acctbal", D),
                   ("c_mktsegment", S))
SUPPLIER = _schema(("s_suppkey", L), ("s_name", S), ("s_nationkey", I), ("s_acctbal", D))
PART = _schema(("p_partkey", L), ("p_name", S), ("p_brand", S), ("p_type", S), ("p_size", I),
               ("p_retailprice", D))
ORDERS = _schema(("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S), ("o_totalprice", D),
                 ("o_orderdate", T.TimestampNTZType()), ("o_orderpriority", S))
LINEITEM = _schema(
    ("l_orderkey", L), ("l_partkey", L), ("l_suppkey", L), ("l_linenumber", I),
    ("l_quantity", D), ("l_extendedprice", D), ("l_discount", D), ("l_tax", D),
    ("l_returnflag", S), ("l_linestatus", S), ("l_shipdate", T.TimestampNTZType()))
PAGES = _schema(("page_id", L), ("url", S), ("html", S))
DOCUMENTS = _schema(("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L))
BENCHMARK = _schema(("item_id", L), ("text", S))
PRODUCT_REVIEWS = _schema(
    ("review_id", L), ("customer_id", S), ("review_date", T.DateType()), ("review_rating", I),
    ("review_votes", I), ("review_helpful_votes", I), ("product_id", S), ("product_title", S),
    ("product_sales_rank", L), ("product_group", S), ("product_category", S),
    ("product_subcategory", S), ("similar_product_ids", T.ArrayType(S)))
POST_ARCHIVE = _schema(
    ("post_id", L), ("in_reply_to_status_id", L), ("retweeted_status_id", L), ("timestamp", S),
    ("source", S), ("text", S), ("expanded_urls", S), ("rating_numerator", I),
    ("rating_denominator", I), ("name", S), ("doggo", S), ("floofer", S), ("pupper", S),
    ("puppo", S), ("retweet_count", L), ("favorite_count", L), ("lang", S), ("details", S))
IMAGE_PREDICTIONS = _schema(
    ("post_id", L), ("jpg_url", S), ("img_num", I),
    *((f"p{n}{part}", kind) for n in (1, 2, 3)
      for part, kind in (("", S), ("_conf", D), ("_dog", T.BooleanType()))))
LOG_LINES = _schema(("line_id", L), ("source_file", S), ("line", S))
LABELS = _schema(("doc_id", L), ("quality", I), ("toxic", I))
CONVERSATIONS = _schema(("conv_id", L), ("turn", L), ("role", S), ("text", S))

SCHEMAS: dict[str, T.StructType] = {
    "song_records": SONG_RECORDS, "listen_log": LISTEN_LOG,
    "arrival_records": ARRIVAL_RECORDS, "code_labels": CODE_LABELS, "airports": AIRPORTS,
    "intl_airports": INTL_AIRPORTS, "city_demographics": CITY_DEMOGRAPHICS,
    "zip_codes": ZIP_CODES, "temperature_readings": TEMPERATURE_READINGS,
    "gazetteer": GAZETTEER, "bike_stations": BIKE_STATIONS, "bike_trips": BIKE_TRIPS,
    "region": REGION, "nation": NATION, "customer": CUSTOMER, "supplier": SUPPLIER,
    "part": PART, "orders": ORDERS, "lineitem": LINEITEM, "pages": PAGES,
    "documents": DOCUMENTS, "labels": LABELS, "benchmark": BENCHMARK,
    "product_reviews": PRODUCT_REVIEWS, "post_archive": POST_ARCHIVE,
    "image_predictions": IMAGE_PREDICTIONS, "log_lines": LOG_LINES, "conversations": CONVERSATIONS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table from ``base_dir`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor for the input tables of one folder: ``Tables(spark, d).listen_log``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)

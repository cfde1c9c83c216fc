"""City demographics and temperatures for the arrivals warehouse.

City names in the demographics table are checked against the zip-code
cities; names that are not found are corrected to the most similar zip city
of the same state (LCS similarity score, threshold 80) and title-cased.
Candidate pairs are generated per state and only between names whose
lengths allow the threshold, so no state's full cross product is built.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.functions.similarity import similarity_score
from starlathe.functions.text import strip_ws, title_case
from starlathe.sources.tables import Tables

POPULATION_COLUMNS = ["city", "state_code", "median_age", "male_population",
                      "female_population", "total_population", "number_of_veterans",
                      "foreign_born", "average_household_size"]

# Race labels as they appear in the demographics table, and their output columns.
RACE_COLUMNS = {
    "White": "white",
    "Black or African-American": "black",
    "Hispanic or Latino": "hispanic",
    "Asian": "asian",
    "American Indian and Alaska Native": "native",
}


def processed_length(c: str):
    """Length of a name as the score sees it: lower-cased, non-word characters
    blanked, ends trimmed."""
    return F.length(strip_ws(F.regexp_replace(F.lower(F.col(c)), r"(?U)\W", " ")))


def correct_names(names: DataFrame, vocab: DataFrame, threshold: int = 80) -> DataFrame:
    """Best vocabulary match per (name, block) scoring at least ``threshold``.

    ``names`` has (name, block); ``vocab`` has (candidate, block).  Returns
    (name, block, match), match NULL when nothing qualifies; ties go to the
    smaller candidate.  A pair can only reach the threshold when
    200 * shorter / (shorter + longer) >= threshold - 0.5 (the common
    subsequence is at most the shorter name), so pairs outside that length
    window are never scored.
    """
    n = names.select("name", "block").distinct().withColumn("_ln", processed_length("name"))
    v = vocab.select("candidate", "block").distinct() \
        .withColumn("_lc", processed_length("candidate"))
    floor_score = F.lit(threshold - 0.5)
    # Lengths that can reach the threshold differ by at most the factor
    # (200 - t) / t; geometric length bands of that width put every such
    # pair in the same or a neighbouring band, so the band joins as a key.
    width = math.log((200.0 - (threshold - 0.5)) / (threshold - 0.5))

    def band(length_col: str):
        return F.floor(F.log(F.greatest(F.col(length_col), F.lit(1))) / F.lit(width)).cast("int")

    n = n.withColumn("_band", F.explode(F.array(*[band("_ln") + d for d in (-1, 0, 1)])))
    v = v.withColumn("_band", band("_lc"))
    pairs = n.join(v, ["block", "_band"]).filter(
        (F.col("_ln") > 0) & (F.col("_lc") > 0)
        & (F.lit(200.0) * F.least("_ln", "_lc") >= floor_score * (F.col("_ln") + F.col("_lc"))))
    scored = pairs.withColumn("_s", similarity_score(F.col("name"), F.col("candidate"))) \
        .filter(F.col("_s") >= threshold)
    best = scored.groupBy("name", "block").agg(
        F.min_by("candidate", F.struct((-F.col("_s")).alias("s"), F.col("candidate").alias("c")))
        .alias("match"))
    return names.select("name", "block").distinct().join(best, ["name", "block"], "left")


def demographics_population(demo: DataFrame, zips: DataFrame, threshold: int = 80) -> DataFrame:
    """City population rows with consistent totals and corrected, merged city names."""
    rows = demo.select(*POPULATION_COLUMNS).distinct().filter(
        F.coalesce((F.col("male_population") + F.col("female_population"))
                   == F.col("total_population"), F.lit(False)))
    zip_cities = zips.select(F.col("city").alias("_zc"), F.col("state_id").alias("block"))
    absent = rows.select(F.col("city").alias("name"), F.col("state_code").alias("block")) \
        .distinct().join(zip_cities.select(F.col("_zc").alias("name")).distinct(), "name", "left_anti")
    fixes = correct_names(absent, zip_cities.withColumnRenamed("_zc", "candidate"), threshold)
    fixes = fixes.select(F.col("name").alias("city"), F.col("block").alias("state_code"),
                         title_case(F.coalesce("match", "name")).alias("_fixed"))
    named = rows.join(fixes, ["city", "state_code"], "left") \
        .withColumn("city", F.coalesce("_fixed", "city")).drop("_fixed")
    return named.groupBy("city", "state_code").agg(
        F.avg("median_age").alias("median_age"),
        F.sum("male_population").cast("long").alias("male_population"),
        F.sum("female_population").cast("long").alias("female_population"),
        F.sum("total_population").cast("long").alias("total_population"),
        F.sum("number_of_veterans").cast("long").alias("number_of_veterans"),
        F.sum("foreign_born").cast("long").alias("foreign_born"),
        F.avg("average_household_size").alias("average_household_size"))


def demographics_race(demo: DataFrame) -> DataFrame:
    """One count column per race per city; races without rows show 0."""
    d = demo.distinct()
    return d.groupBy("city", "state_code").agg(*[
        F.coalesce(F.sum(F.when(F.col("race") == race, F.col("count"))), F.lit(0))
        .cast("long").alias(col) for race, col in RACE_COLUMNS.items()])


def dominant_group(demo: DataFrame) -> DataFrame:
    """Largest race group per city and whether men or women are more numerous."""
    d = demo.distinct()
    rec = F.struct("race", "count", "male_population", "female_population")
    top = F.min_by(rec, F.when(F.col("count").isNotNull(),
                               F.struct((-F.col("count")).alias("c"), F.col("race").alias("r"))))
    first = F.min_by(rec, F.col("race"))
    g = d.groupBy("city", "state_code").agg(top.alias("_top"), first.alias("_first"))
    chosen = F.coalesce(F.col("_top"), F.col("_first"))
    male, female = chosen["male_population"], chosen["female_population"]
    gender = (F.when(male.isNull() | female.isNull(), F.lit(None).cast("string"))
              .when(male > female, "male").when(male < female, "female").otherwise("equal"))
    return g.select("city", "state_code", F.col("_top.race").alias("race"),
                    F.col("_top.count").cast("long").alias("race_count"),
                    gender.alias("dominant_gender"))


# ---------------------------------------------------------------- temperatures

HOME_COUNTRY = "United States"


def clean_temperatures(temps: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """Home-country monthly city readings: present, three decimals (half to even),
    one row per city and month."""
    t = temps.filter((F.col("country") == country) & F.col("average_temperature").isNotNull())
    t = t.select("dt", "city", "latitude", "longitude",
                 F.bround("average_temperature", 3).alias("average_temperature"),
                 F.bround("average_temperature_uncertainty", 3)
                 .alias("average_temperature_uncertainty"))
    best = t.groupBy("dt", "city").agg(F.min(F.struct(
        "latitude", "longitude", "average_temperature", "average_temperature_uncertainty"))
        .alias("_b"))
    return best.select("dt", "city", "_b.latitude", "_b.longitude", "_b.average_temperature",
                       "_b.average_temperature_uncertainty")


def temperature_by_area(clean: DataFrame) -> DataFrame:
    """Minimum, mean and maximum monthly temperature per city."""
    return clean.groupBy("city").agg(
        F.count(F.lit(1)).alias("readings"), F.min("average_temperature").alias("min_temp"),
        F.avg("average_temperature").alias("avg_temp"), F.max("average_temperature").alias("max_temp"))


def temperature_trend(clean: DataFrame) -> DataFrame:
    """Least-squares slope of yearly mean temperature per city (degrees per year)."""
    yearly = clean.groupBy("city", F.year("dt").alias("year")) \
        .agg(F.avg("average_temperature").alias("t"))
    g = yearly.groupBy("city").agg(
        F.count(F.lit(1)).alias("years"), F.min("year").alias("first_year"),
        F.max("year").alias("last_year"), F.regr_slope("t", "year").alias("_slope"))
    return g.select("city", "years", "first_year", "last_year",
                    F.when(F.col("years") >= 2, F.col("_slope")).alias("slope"))


# ---------------------------------------------------------------- jobs over a folder

def demographics_population_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City population rows with consistent totals and corrected, merged city names."""
    t = Tables(spark, tables_dir)
    return demographics_population(t.city_demographics, t.zip_codes)


def demographics_race_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One count column per race per city; races without rows show 0."""
    return demographics_race(Tables(spark, tables_dir).city_demographics)


def dominant_group_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest race group per city and whether men or women are more numerous."""
    return dominant_group(Tables(spark, tables_dir).city_demographics)


def clean_temperatures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home-country monthly city readings: present, three decimals (half to even), one row per
    city and month."""
    return clean_temperatures(Tables(spark, tables_dir).temperature_readings)


def temperature_by_area_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum, mean and maximum monthly temperature per city."""
    return temperature_by_area(clean_temperatures(Tables(spark, tables_dir).temperature_readings))


def temperature_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares slope of yearly mean temperature per city (degrees per year)."""
    return temperature_trend(clean_temperatures(Tables(spark, tables_dir).temperature_readings))


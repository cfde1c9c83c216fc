"""What each state's visitors meet: who comes, how warm it is and who lives there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.plans.arrivals import clean_arrivals_frame
from starlathe.plans.demographics import RACE_COLUMNS, clean_temperatures, demographics_race
from starlathe.sources.tables import Tables


def state_temperatures(temperatures: DataFrame, zips: DataFrame) -> DataFrame:
    """Mean temperature over the readings of a state's cities; a city name that several
    states have counts for each of them, once."""
    places = zips.select("city", F.col("state_id").alias("state")).distinct()
    return temperatures.join(places, "city").groupBy("state").agg(F.avg("average_temperature").alias("mean_temperature"))


def largest_groups(race: DataFrame) -> DataFrame:
    """The largest population group of each state and its share of all; the higher the
    share, the less diverse the state."""
    names = sorted(RACE_COLUMNS.values())
    sums = race.groupBy(F.col("state_code").alias("state")).agg(*[F.sum(n).alias(n) for n in names])
    most, total = F.greatest(*names), sum((F.col(n) for n in names[1:]), F.col(names[0]))
    first = F.coalesce(*[F.when(F.col(n) == most, F.lit(n)) for n in names])  # ties go to the first name
    return sums.select("state", F.when(total > 0, first).alias("largest_race"), F.when(total > 0, most / total).alias("race_share"))


def state_visitor_profile(arrivals: DataFrame, zips: DataFrame, temperatures: DataFrame, race: DataFrame) -> DataFrame:
    """Arrivals, mean age and stay, mean temperature and largest population group of each
    state in which visitors land.  A value without data is NULL."""
    landed = arrivals.groupBy(F.col("landing_state").alias("state")).agg(
        F.count(F.lit(1)).alias("arrivals"), F.avg(F.when(F.col("age") != 0, F.col("age"))).alias("mean_age"),
        F.avg("DaysinUS").alias("mean_stay"))
    states = zips.select(F.col("state_id").alias("state"))
    return (landed.join(states, "state", "left_semi").join(state_temperatures(temperatures, zips), "state", "left")
            .join(largest_groups(race), "state", "left")
            .select("state", "arrivals", "mean_age", "mean_stay", "mean_temperature", "largest_race", "race_share"))


def state_visitor_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile each state visitors land in: arrivals, age, stay, temperature and population."""
    t = Tables(spark, tables_dir)
    return state_visitor_profile(clean_arrivals_frame(spark, tables_dir), t.zip_codes, clean_temperatures(t.temperature_readings),
                                 demographics_race(t.city_demographics))

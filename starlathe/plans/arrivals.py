"""Arrivals warehouse: dictionaries, cleaned arrival records, the arrivals
fact and the reports and audits over them.

Raw arrival records carry numeric codes (countries, mode, purpose), day
offsets since 1960-01-01 and digit-string dates.  Cleaning validates codes
against the cleaned dictionaries with semi joins (never collected IN lists),
decodes dates with built-in expressions and derives stay length and entry
or exit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlathe.functions.text import is_digits, strip_ws
from starlathe.functions.time import day_offset_to_date, parse_date
from starlathe.operators.quantiles import exact_quantiles
from starlathe.operators.rows import band_label, keep_first
from starlathe.sources.tables import Tables, table_path

# Labels of the coded arrival fields.
ARRIVAL_MODES = {1: "Air", 2: "Sea", 3: "Land"}
VISIT_PURPOSES = {1: "Business", 2: "Pleasure", 3: "Student"}

# Airport types kept as the main home-country airports.
MAIN_AIRPORT_TYPES = ["small_airport", "medium_airport", "large_airport"]

CLEAN_COLUMNS = [
    "cicid", "CoC", "CoR", "PoE", "landing_state", "age", "visa_issued_in", "occup",
    "biryear", "gender", "airline", "admnum", "fltno", "visatype", "arrival_mode",
    "visit_purpose", "arrival_dt", "departure_dt", "DaysinUS", "added_to_i94",
    "allowed_until", "entry_exit", "month"]

# The seven foreign keys of the arrivals fact and the dictionary each must resolve in.
FACT_KEYS = ["CoC", "CoR", "PoE", "landing_state", "visa_issued_in", "airline", "visatype"]


# ---------------------------------------------------------------- dictionaries

def dictionary_codes(code_labels: DataFrame, dictionary: str) -> DataFrame:
    """Trimmed codes of one dictionary (repeats possible; semi joins ignore them)."""
    return (code_labels.filter(F.col("dictionary") == dictionary)
            .select(strip_ws("code").alias("code")))


def clean_countries(code_labels: DataFrame) -> DataFrame:
    """Country dictionary: numeric codes with usable labels, one row per code."""
    phrase = " Air Sea, and Not Reported"
    c = (code_labels.filter(F.col("dictionary") == "country")
         .select(strip_ws("code").alias("code"), strip_ws("label").alias("label")))
    low = F.lower(F.col("label"))

    def has(word: str) -> Column:
        return F.coalesce(low.contains(word), F.lit(False))

    c = c.filter(is_digits("code") & ~has("invalid") & ~has("no country") & ~has("collapsed"))
    repaired = F.when(F.col("label").contains(phrase),
                      strip_ws(F.substring_index(F.col("label"), phrase, 1))
                      ).otherwise(F.col("label"))
    c = c.select(F.col("code").try_cast("int").alias("code"), repaired.alias("country"))
    return c.filter(F.col("code").isNotNull()).groupBy("code").agg(F.min("country").alias("country"))


def clean_ports(code_labels: DataFrame) -> DataFrame:
    """Port dictionary cut to home-country ports with city and two-letter state."""
    p = (code_labels.filter(F.col("dictionary") == "port")
         .select(strip_ws("code").alias("code"),
                 F.replace(strip_ws("label"), F.lit("#ARPT"), F.lit("")).alias("label")))
    low = F.lower(F.col("label"))
    p = p.filter(F.col("label").isNotNull() & ~low.contains("no port code")
                 & ~low.contains("collapsed") & F.col("label").contains(","))
    city = strip_ws(F.substring_index(F.col("label"), ",", 1))
    state = strip_ws(F.regexp_replace(F.substring_index(F.col("label"), ",", -1),
                                      r"\([^)]*\)", ""))
    p = p.select("code", city.alias("city"), state.alias("state")) \
        .filter(F.col("state").rlike(r"^[A-Z]{2}$"))
    return keep_first(p, ["code"], ["city", "state"])


def clean_airports(airports: DataFrame, intl_airports: DataFrame) -> DataFrame:
    """Main home-country airports that appear on the international list."""
    intl = intl_airports.filter(F.col("iata").isNotNull()).select(strip_ws("iata").alias("_iata"))
    a = airports.filter((F.col("iso_country") == "US") & F.col("type").isin(MAIN_AIRPORT_TYPES))
    a = a.withColumn("_iata", strip_ws("iata_code"))
    a = a.join(intl, "_iata", "left_semi")
    state = F.regexp_replace(F.col("iso_region"), r"^US-", "")
    return (a.select("ident", "type", "name", "elevation_ft", "municipality", "iata_code",
                     strip_ws(F.substring_index("coordinates", ",", -1)).try_cast("double")
                     .alias("latitude"),
                     strip_ws(F.substring_index("coordinates", ",", 1)).try_cast("double")
                     .alias("longitude"),
                     state.alias("state"))
            .filter(F.col("state").rlike(r"^[A-Z]{2}$")))


class Dictionaries:
    """The cleaned lookups that arrival cleaning and the fact checks use."""

    def __init__(self, code_labels: DataFrame, airports: DataFrame, intl_airports: DataFrame):
        self.code_labels = code_labels
        self.countries = clean_countries(code_labels)
        self.ports = clean_ports(code_labels)
        self.airports = clean_airports(airports, intl_airports)

    def codes(self, dictionary: str) -> DataFrame:
        return dictionary_codes(self.code_labels, dictionary)

    def valid_ports(self) -> DataFrame:
        """Ports whose state has a main international airport."""
        states = self.airports.select("state")
        return self.ports.join(states, "state", "left_semi").select("code")


# ---------------------------------------------------------------- cleaning

def clean_arrival_rows(raw: DataFrame, dicts: Dictionaries) -> DataFrame:
    """Validate, decode and derive the clean arrival columns (see module doc).

    Equal record ids count once; records failing a code check are dropped;
    NULL numbers become 0 before truncation; a departure before arrival
    drops the record.
    """
    r = raw.filter(F.col("matflag").isNotNull() & F.col("gender").isNotNull()
                 & F.col("i94mode").isin(1.0, 2.0, 3.0))
    r = r.withColumn("_visatype", strip_ws("visatype"))
    visatypes = dicts.codes("visatype").withColumnRenamed("code", "_visatype")
    r = r.join(visatypes, "_visatype", "left_semi")
    countries = dicts.countries.select(F.col("code").cast("double").alias("_c"))
    r = r.join(countries.withColumnRenamed("_c", "i94cit"), "i94cit", "left_semi")
    r = r.join(countries.withColumnRenamed("_c", "i94res"), "i94res", "left_semi")
    ports = dicts.valid_ports().withColumnRenamed("code", "i94port")
    r = r.join(ports, "i94port", "left_semi")
    # Rows with one record id are copies, so they are removed last, among the
    # rows and columns that remain.
    r = r.dropDuplicates(["cicid"])

    def num(c: str, t: str = "int") -> Column:
        return F.coalesce(F.col(c), F.lit(0.0)).cast(t)

    arrival = day_offset_to_date(num("arrdate"))
    departure = day_offset_to_date(num("depdate"))
    out = r.select(
        num("cicid", "bigint").alias("cicid"), num("i94cit").alias("CoC"),
        num("i94res").alias("CoR"), F.col("i94port").alias("PoE"),
        F.col("i94addr").alias("landing_state"), num("i94bir").alias("age"),
        F.col("visapost").alias("visa_issued_in"), "occup", num("biryear").alias("biryear"),
        F.when(F.col("gender") == "X", F.lit("O")).otherwise(F.col("gender")).alias("gender"),
        "airline", num("admnum", "bigint").alias("admnum"), "fltno", "visatype",
        _decode(num("i94mode"), ARRIVAL_MODES).alias("arrival_mode"),
        _decode(num("i94visa"), VISIT_PURPOSES).alias("visit_purpose"),
        arrival.alias("arrival_dt"), departure.alias("departure_dt"),
        parse_date("dtadfile", "yyyyMMdd").alias("added_to_i94"),
        parse_date("dtaddto", "MMddyyyy").alias("allowed_until"))
    out = out.filter(~F.coalesce(F.col("departure_dt") < F.col("arrival_dt"), F.lit(False)))
    out = out.withColumn("DaysinUS", F.datediff("departure_dt", "arrival_dt")) \
        .withColumn("entry_exit", F.when(F.col("departure_dt").isNull(), "entry")
                    .otherwise("exit")) \
        .withColumn("month", F.month("arrival_dt"))
    return out.select(*CLEAN_COLUMNS)


def _decode(code: Column, labels: dict[int, str]) -> Column:
    expr = None
    for k, v in labels.items():
        expr = (F.when(code == k, v) if expr is None else expr.when(code == k, v))
    return expr.otherwise(F.lit(None).cast("string"))


def fact_key_checks(clean: DataFrame, dicts: Dictionaries) -> DataFrame:
    """Add one boolean ``_ok_<key>`` column per fact key (NULL keys fail)."""
    refs = _key_refs(dicts)
    out = clean
    for key, ref in refs.items():
        flag = f"_ok_{key}"
        r = ref.distinct().withColumn(flag, F.lit(True))
        out = out.join(r, out[key] == r["_k"], "left").drop("_k") \
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    return out


def _key_refs(dicts: Dictionaries) -> dict[str, DataFrame]:
    """Per fact key, the column of codes it must match (named ``_k``)."""
    return {
        "CoC": dicts.countries.select(F.col("code").alias("_k")),
        "CoR": dicts.countries.select(F.col("code").alias("_k")),
        "PoE": dicts.ports.select(F.col("code").alias("_k")),
        "landing_state": dicts.codes("state").withColumnRenamed("code", "_k"),
        "visa_issued_in": dicts.codes("visapost").withColumnRenamed("code", "_k"),
        "airline": dicts.codes("airline").withColumnRenamed("code", "_k"),
        "visatype": dicts.codes("visatype").withColumnRenamed("code", "_k"),
    }


def fact_arrivals(clean: DataFrame, dicts: Dictionaries) -> DataFrame:
    """Clean arrivals whose seven dimension keys all resolve, without month.

    Each key is checked with a semi join (NULL keys never match), so the
    dictionaries need no dedup and no flag columns are carried.
    """
    out = clean
    for key, ref in _key_refs(dicts).items():
        out = out.join(ref, out[key] == ref["_k"], "left_semi")
    return out.select(*[c for c in CLEAN_COLUMNS if c != "month"])


def null_key_audit(clean: DataFrame, dicts: Dictionaries) -> DataFrame:
    """Per fact key: all clean rows and the rows whose key does not resolve."""
    checked = fact_key_checks(clean, dicts)
    agg = checked.agg(F.count(F.lit(1)).alias("total_rows"),
                      *[F.count_if(~F.col(f"_ok_{k}")).alias(k) for k in FACT_KEYS])
    stack = ", ".join(f"'{k}', `{k}`" for k in FACT_KEYS)
    return agg.selectExpr("total_rows", f"stack({len(FACT_KEYS)}, {stack}) as (key_name, unresolved_rows)") \
        .select("key_name", F.col("total_rows").cast("long"),
                F.col("unresolved_rows").cast("long"))


# ---------------------------------------------------------------- raw audits

ORPHAN_CHECKS = [("i94cit", "country"), ("i94res", "country"), ("i94port", "port"),
                 ("i94addr", "state"), ("visapost", "visapost"), ("airline", "airline"),
                 ("visatype", "visatype")]


def foreign_key_orphans(raw: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Raw codes absent from their dictionary, with how many records use each.

    Codes are counted per column first (a map-side partial aggregate), so
    only the distinct codes meet the dictionary.
    """
    def as_text(c: str) -> Column:
        if isinstance(raw.schema[c].dataType, T.DoubleType):
            return F.col(c).cast("bigint").cast("string")
        return F.col(c)

    pairs = ", ".join(f"'{c}', '{d}', `_{c}`" for c, d in ORPHAN_CHECKS)
    codes = raw.select(*[as_text(c).alias(f"_{c}") for c, _ in ORPHAN_CHECKS]) \
        .selectExpr(f"stack({len(ORPHAN_CHECKS)}, {pairs}) as (column_name, dictionary, code)") \
        .filter(F.col("code").isNotNull())
    counted = codes.groupBy("column_name", "dictionary", "code").agg(F.count(F.lit(1)).alias("rows"))
    dict_codes = code_labels.select("dictionary", strip_ws("code").alias("code")).distinct()
    return counted.join(dict_codes, ["dictionary", "code"], "left_anti") \
        .select("column_name", "code", "rows")


def schema_drift(raw: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Per file and column: the file's rows and how many fill the column, in one pass."""
    cols = [c for c in raw.columns if c != file_col]
    agg = raw.groupBy(file_col).agg(F.count(F.lit(1)).alias("_rows"),
                                    *[F.count(F.col(c)).alias(f"_f_{i}") for i, c in enumerate(cols)])
    stack = ", ".join(f"'{c}', `_f_{i}`" for i, c in enumerate(cols))
    return agg.selectExpr(file_col, "_rows", f"stack({len(cols)}, {stack}) as (column_name, filled)") \
        .select(F.col(file_col).alias("source_file"), "column_name",
                F.col("_rows").cast("long").alias("rows"), F.col("filled").cast("long"))


def profile_columns(raw: DataFrame) -> DataFrame:
    """Per column: stored type, non-NULL count and text length range, in one pass."""
    aggs, specs = [], []
    for i, f in enumerate(raw.schema.fields):
        is_text = isinstance(f.dataType, T.StringType)
        aggs.append(F.count(F.col(f.name)).alias(f"_n{i}"))
        if is_text:
            aggs.append(F.min(F.length(F.col(f.name))).alias(f"_lo{i}"))
            aggs.append(F.max(F.length(F.col(f.name))).alias(f"_hi{i}"))
        lo = f"`_lo{i}`" if is_text else "CAST(NULL AS INT)"
        hi = f"`_hi{i}`" if is_text else "CAST(NULL AS INT)"
        specs.append(f"'{f.name}', '{f.dataType.simpleString()}', `_n{i}`, {lo}, {hi}")
    stack = f"stack({len(specs)}, {', '.join(specs)}) as (column_name, data_type, non_null, min_length, max_length)"
    return raw.agg(*aggs).selectExpr(stack).select(
        "column_name", "data_type", F.col("non_null").cast("long"),
        F.col("min_length").cast("int"), F.col("max_length").cast("int"))


DESCRIBED_COLUMNS = ["i94bir", "biryear", "arrdate", "depdate", "admnum"]


def describe_numbers(raw: DataFrame, cols: Sequence[str] = DESCRIBED_COLUMNS) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per column.

    Quartiles are exact (linear between the closest ranks) but computed
    without holding a column's values in one task: see
    :func:`starlathe.operators.quantiles.exact_quantiles`.
    """
    stack = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in cols)
    long = raw.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, v)") \
        .filter(F.col("v").isNotNull())
    moments = long.groupBy("column_name").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"), F.min("v").alias("min"), F.max("v").alias("max"))
    quarts = exact_quantiles(long, "column_name", "v", [0.25, 0.5, 0.75])
    return moments.join(quarts, "column_name").select(
        "column_name", "count", "mean",
        F.when(F.col("count") >= 2, F.col("stddev")).alias("stddev"), "min",
        F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75"), "max")


def sample_records(raw: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """A repeatable uniform sample of ``n`` distinct records.

    Each distinct record gets a seeded 64-bit hash of its id; the ``n``
    smallest hashes are taken with a per-partition top-n, so only ``n`` rows
    per partition ever move.
    """
    if n <= 0:
        raise ValueError("n must be positive")
    recs = raw.dropDuplicates(["cicid"]).select("cicid", "i94port", "arrdate")
    h = F.xxhash64(F.lit(seed), F.col("cicid"))
    return recs.withColumn("_h", h).orderBy("_h", "cicid").limit(n).drop("_h")


# ---------------------------------------------------------------- reports

def _with_country(clean: DataFrame, dicts: Dictionaries, code_col: str, name: str) -> DataFrame:
    c = dicts.countries.select(F.col("code").alias("_code"), F.col("country").alias(name))
    return clean.join(c, clean[code_col] == c["_code"], "left").drop("_code")


def arrivals_by(clean: DataFrame, dicts: Dictionaries, by: str = "citizenship") -> DataFrame:
    """Arrival counts by citizenship, residence, landing state, purpose or month."""
    if by == "citizenship":
        df, g = _with_country(clean, dicts, "CoC", "_g"), F.col("_g")
    elif by == "residence":
        df, g = _with_country(clean, dicts, "CoR", "_g"), F.col("_g")
    elif by in ("landing_state", "visit_purpose"):
        df, g = clean, F.col(by)
    elif by == "month":
        df, g = clean, F.col("month").cast("string")
    else:
        raise ValueError(f"unknown grouping: {by}")
    return df.groupBy(g.alias("group_value")).agg(F.count(F.lit(1)).alias("arrivals"))


def age_bands(clean: DataFrame, dicts: Dictionaries,
              edges: Sequence[int] = (0, 18, 30, 40, 55, 70)) -> DataFrame:
    """Arrivals by citizenship country and age band."""
    df = _with_country(clean, dicts, "CoC", "country")
    return df.groupBy("country", band_label(F.col("age"), edges).alias("band")) \
        .agg(F.count(F.lit(1)).alias("arrivals"))


def stay_bands(clean: DataFrame, dicts: Dictionaries,
               edges: Sequence[int] = (0, 7, 30, 60, 100)) -> DataFrame:
    """Arrivals by visit purpose, citizenship country and stay-length band."""
    df = _with_country(clean, dicts, "CoC", "country")
    return df.groupBy("visit_purpose", "country",
                      band_label(F.col("DaysinUS"), edges).alias("band")) \
        .agg(F.count(F.lit(1)).alias("arrivals"))


def stay_quantiles_approx(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile stay per visit purpose."""
    s = clean.filter(F.col("DaysinUS").isNotNull())
    return s.groupBy("visit_purpose").agg(
        F.count(F.lit(1)).alias("stays"),
        F.percentile_approx("DaysinUS", [0.5, 0.9, 0.99], accuracy).alias("_q")) \
        .select("visit_purpose", "stays", *[F.col("_q")[i].cast("int").alias(n)
                                            for i, n in enumerate(["p50", "p90", "p99"])])


def overstays_by_country(clean: DataFrame, dicts: Dictionaries) -> DataFrame:
    """Departures after the date until which visitors were admitted, per citizenship country
    and visit purpose; leaving on that very day is in time."""
    known = _with_country(clean.filter(F.col("departure_dt").isNotNull() & F.col("allowed_until").isNotNull()), dicts, "CoC", "country")
    over = F.datediff("departure_dt", "allowed_until")
    return known.groupBy("country", "visit_purpose").agg(
        F.count(F.lit(1)).alias("departures"), F.count_if(over > 0).alias("overstayed"),
        F.avg(F.when(over > 0, over)).alias("mean_days_over"))


# ---------------------------------------------------------------- jobs over a folder

def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, Dictionaries]:
    t = Tables(spark, tables_dir)
    return t.arrival_records, Dictionaries(t.code_labels, t.airports, t.intl_airports)


def clean_arrivals_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, dicts = _inputs(spark, tables_dir)
    return clean_arrival_rows(raw, dicts)


def clean_countries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country dictionary: numeric codes with usable labels, one row per code."""
    return clean_countries(Tables(spark, tables_dir).code_labels)


def clean_ports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Port dictionary cut to home-country ports with city and two-letter state."""
    return clean_ports(Tables(spark, tables_dir).code_labels)


def clean_airports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main home-country airports that appear on the international list."""
    t = Tables(spark, tables_dir)
    return clean_airports(t.airports, t.intl_airports)


def fact_arrivals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean arrivals whose seven dimension keys all resolve, without month."""
    raw, dicts = _inputs(spark, tables_dir)
    return fact_arrivals(clean_arrival_rows(raw, dicts), dicts)


def arrivals_null_key_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fact key: all clean rows and the rows whose key does not resolve."""
    raw, dicts = _inputs(spark, tables_dir)
    return null_key_audit(clean_arrival_rows(raw, dicts), dicts)


def arrivals_foreign_key_orphans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw codes absent from their dictionary, with how many records use each."""
    t = Tables(spark, tables_dir)
    return foreign_key_orphans(t.arrival_records, t.code_labels)


def arrivals_schema_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and column: the file's rows and how many fill the column, in one pass."""
    # Read as the files are: a declared schema would hide a column that a month adds.
    raw = spark.read.option("mergeSchema", True).parquet(table_path(tables_dir, "arrival_records"))
    return schema_drift(raw)


def profile_arrival_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column: stored type, non-NULL count and text length range, in one pass."""
    return profile_columns(Tables(spark, tables_dir).arrival_records)


def describe_arrival_numbers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per column."""
    return describe_numbers(Tables(spark, tables_dir).arrival_records)


def sample_arrivals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable uniform sample of ``n`` distinct records."""
    return sample_records(Tables(spark, tables_dir).arrival_records)


def arrivals_by_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival counts by citizenship, residence, landing state, purpose or month."""
    raw, dicts = _inputs(spark, tables_dir)
    return arrivals_by(clean_arrival_rows(raw, dicts), dicts, "citizenship")


def overstays_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many visitors left after the date until which they were admitted."""
    raw, dicts = _inputs(spark, tables_dir)
    return overstays_by_country(clean_arrival_rows(raw, dicts), dicts)


def arrivals_age_bands_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals by citizenship country and age band."""
    raw, dicts = _inputs(spark, tables_dir)
    return age_bands(clean_arrival_rows(raw, dicts), dicts)


def stay_length_bands_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals by visit purpose, citizenship country and stay-length band."""
    raw, dicts = _inputs(spark, tables_dir)
    return stay_bands(clean_arrival_rows(raw, dicts), dicts)


def stay_quantiles_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile stay per visit purpose."""
    raw, dicts = _inputs(spark, tables_dir)
    return stay_quantiles_approx(clean_arrival_rows(raw, dicts))


"""Quality rules for texts: fixed limits and a robust search for outliers.

Fixed limits drop texts with very few words or made mostly of repeats.  Beyond
them, each text is a vector of transformed statistics, and a text is rejected
when it lies far from the bulk of its own language and source.  The bulk is
found by the minimum covariance determinant: starting from a centre of medians,
each step keeps the three quarters of the group nearest by Mahalanobis distance
and takes mean and covariance anew from them, so junk cannot pull the estimate
towards itself.

Everything is DataFrame expressions.  The sums of a step are made for each group
and band of distance before they are shuffled, so a source that holds a third of
all rows is no burden to any task, and a step reads only the stored statistics.

A null text counts as empty and fails the limits.  Null languages and sources
form groups of their own.  Groups too small for an estimate are judged with the
other small ones of their language, and by all texts where even those are too few.
Only where all texts together are too few is there no bulk to lie far from.  Repeated
rows are judged alike, each for itself.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.session import job_dir
from starlathe.sources.tables import Tables

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = "!?.,;:"

#: Fewest words of a text, and the highest share of its words inside repeated windows.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Words in a window.
WINDOW = 8

#: Share of a group taken as its bulk, and the number of concentration steps.
BULK = 0.75
STEPS = 4
#: Added to each variance: no statistic is taken to be steadier than this.
LEAST_VARIANCE = 0.02
#: Squared distance beyond which a text is rejected.
FAR = 120.0

FEATURES = ("f_word_length", "f_symbols", "f_upper", "f_marks", "f_variety")
#: Smallest group with an estimate of its own: its bulk has ten rows for each statistic,
#: so that distances of other rows come out a sixth too long on average.
MIN_GROUP = ceil(10 * len(FEATURES) / BULK)
PAIRS = [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def _later(values: Column, by: int) -> Column:
    """The array from its element ``by`` on."""
    return F.slice(values, by + 1, F.greatest(F.size(values) - by, F.lit(0)))


def with_text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and the
    outlier statistics to ``docs``, which must not have columns of these names."""
    body = F.coalesce(F.col(text), F.lit(""))
    spoken = F.filter(F.split(body, "\n"), lambda line: _without(line, SPACES) > 0)
    length = F.length(body)
    # Expressions used twice stand in a step of their own, so that each is computed once.
    out = docs.select(
        "*", F.array_remove(F.split(body, r"[\x20\x09-\x0D]+"), "").alias("_words"), spoken.alias("_lines"),
        _without(body, SPACES).cast("long").alias("word_chars"),
        (length - _without(body, SYMBOLS)).cast("long").alias("n_symbols"),
        (length - _without(body, UPPER)).alias("_upper"), (length - _without(body, MARKS)).alias("_marks"))
    out = out.select(
        "*", F.size("_words").cast("long").alias("n_words"), F.size(F.array_distinct("_words")).alias("_distinct"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hash1")).drop("_words", "_lines")
    for half in (1, 2, 4):  # a hash of two neighbouring windows is one of the window over both
        here = F.col(f"_hash{half}")
        both = F.zip_with(here, _later(here, half), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
        out = out.withColumn(f"_hash{2 * half}", F.slice(both, 1, F.greatest(F.size(here) - half, F.lit(0)))).drop(f"_hash{half}")
    places = F.arrays_zip(F.col("_hash8").alias("h"), F.sequence(F.lit(1), F.size("_hash8")).alias("p"))
    repeats = F.size(F.array_distinct("_hash8")) < F.size("_hash8")
    out = out.withColumn("_sorted", F.when(repeats, F.sort_array(places))).drop("_hash8")
    twins = F.zip_with("_sorted", _later(F.col("_sorted"), 1), lambda a, b: F.when(a["h"] == b["h"], F.array(a["p"], b["p"])))
    out = out.withColumn("_starts", F.sort_array(F.array_distinct(F.flatten(F.filter(twins, lambda x: x.isNotNull()))))).drop("_sorted")
    covered = F.zip_with("_starts", _later(F.col("_starts"), 1), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    repeated = F.coalesce(F.aggregate(covered, F.lit(0), lambda total, n: total + n), F.lit(0)).cast("long")

    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    share = lambda n: F.sqrt(n / chars)  # steadies the variance of a share
    return out.withColumn("n_repeat_words", repeated).drop("_starts").select(
        "*", F.log(chars / words).alias("f_word_length"), share(F.col("n_symbols")).alias("f_symbols"),
        share(F.col("_upper")).alias("f_upper"), share(F.col("_marks")).alias("f_marks"),
        (F.log(F.greatest("_distinct", F.lit(1)) + 1.0) / F.log(words + 1.0)).alias("f_variety")).drop("_upper", "_marks", "_distinct")


def fails_limits() -> Column:
    """Whether a text breaks the fixed limits."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _distance(centre: list[Column], whiten: list[Column]) -> Column:
    """Squared Mahalanobis distance: the length of the difference once it is whitened."""
    apart = [F.col(f) - c for f, c in zip(FEATURES, centre)]
    rows = [reduce(Column.__add__, (whiten[PAIRS.index((i, j))] * apart[j] for j in range(i + 1))) for i in range(len(FEATURES))]
    return reduce(Column.__add__, (r * r for r in rows))


def _whitening(estimate: DataFrame) -> DataFrame:
    """Replace the covariances ``v_i_j`` by ``w_i_j``, the inverse of their Cholesky factor."""
    for i, j in PAIRS:
        rest = [F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)]
        left = reduce(Column.__sub__, rest, F.col(f"v_{i}_{j}"))
        estimate = estimate.withColumn(f"l_{i}_{j}", F.sqrt(left) if i == j else left / F.col(f"l_{j}_{j}"))
    for i, j in PAIRS:
        if i == j:
            value = 1 / F.col(f"l_{i}_{i}")
        else:
            value = -reduce(Column.__add__, (F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}") for k in range(j, i))) / F.col(f"l_{i}_{i}")
        estimate = estimate.withColumn(f"w_{i}_{j}", value)
    return estimate.drop(*(f"{x}_{i}_{j}" for i, j in PAIRS for x in "vl"))


def _concentrate(judged: DataFrame) -> DataFrame:
    """Mean and covariance over the nearest part of each group of ``judged``.

    Sums are made by band of distance; the nearest bands that together hold the
    bulk are then added up, so no group is ever sorted.
    """
    n = len(FEATURES)
    band = F.floor(8 * F.log2(F.col("distance") + 1e-6)).alias("band")
    sums = judged.groupBy("group_lang", "group_source", band).agg(
        F.count(F.lit(1)).alias("n"), *(F.sum(F.col(FEATURES[i])).alias(f"s_{i}") for i in range(n)),
        *(F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])).alias(f"q_{i}_{j}") for i, j in PAIRS))
    keys = ["group_lang", "group_source"]
    whole = F.aggregate("bands", F.lit(0).cast("long"), lambda total, b: total + b["n"])
    bands = (sums.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("band", "n"))).alias("bands"))
             .select(*keys, "bands", whole.alias("rows")))
    # The last band needed: the first at which the running count reaches the bulk.
    last = F.aggregate("bands", F.struct(F.lit(0).cast("long").alias("n"), F.lit(None).cast("long").alias("band")),
                       lambda a, b: F.when(a["n"] >= BULK * F.col("rows"), a).otherwise(
                           F.struct((a["n"] + b["n"]).alias("n"), b["band"].alias("band"))))["band"]
    limits = bands.select(*(F.col(k).alias(f"_{k}") for k in keys), last.alias("last"))
    same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys))
    near = sums.join(limits, same & (F.col("band") <= F.col("last")))
    total = near.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in ["n", *(f"s_{i}" for i in range(n)), *(f"q_{i}_{j}" for i, j in PAIRS)]))
    mean = [F.col(f"s_{i}") / F.col("n") for i in range(n)]
    return _whitening(total.select(
        *keys, *(m.alias(f"m_{i}") for i, m in enumerate(mean)),
        *((F.greatest(F.col(f"q_{i}_{j}") / F.col("n") - mean[i] * mean[j], F.lit(0.0)) + LEAST_VARIANCE ** 2 if i == j
           else F.col(f"q_{i}_{j}") / F.col("n") - mean[i] * mean[j]).alias(f"v_{i}_{j}") for i, j in PAIRS)))


def _judge(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """Distance of each row from the estimate of its group; null without one."""
    keys = ["group_lang", "group_source"]
    renamed = estimate.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys))
    distance = _distance([F.col(f"m_{i}") for i in range(len(FEATURES))], [F.col(f"w_{i}_{j}") for i, j in PAIRS])
    return rows.join(renamed, same, "left").select(*rows.columns, distance.alias("distance"))


def robust_distances(rows: DataFrame, usable: Column) -> DataFrame:
    """Add ``distance`` to rows with ``lang``, ``source`` and the outlier statistics.

    Only ``usable`` rows take part in the estimates.  ``rows`` is read once for
    each step and should be a stored table.
    """
    spark = rows.sparkSession
    path = job_dir(spark, "estimates")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    sizes = stored(rows.where(usable).groupBy("lang", "source").agg(F.count(F.lit(1)).alias("size"))
                   .withColumnsRenamed({"lang": "_lang", "source": "_source"}), "sizes")
    pools = stored(sizes.where(F.col("size") < MIN_GROUP).groupBy(F.col("_lang").alias("_pool_lang"))
                   .agg(F.sum("size").alias("pool")), "pools")
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    enough = lambda size: F.coalesce(F.col(size), F.lit(0)) >= MIN_GROUP
    # A group without a source is one of small sources, and one without a language is all rows.
    grouped = rows.join(sizes, same, "left").join(pools, F.col("lang").eqNullSafe(F.col("_pool_lang")), "left").select(
        *rows.columns, F.when(enough("size") | enough("pool"), F.struct(F.col("lang").alias("name"))).alias("group_lang"),
        F.when(enough("size"), F.struct(F.col("source").alias("name"))).alias("group_source"))
    used = grouped.where(usable)
    if not grouped.where("group_lang is null").isEmpty():
        whole = used.select(*rows.columns, *(F.lit(None).cast(used.schema[k].dataType).alias(k) for k in ("group_lang", "group_source")))
        used = used.where("group_lang is not null").unionByName(whole)

    middle = used.groupBy("group_lang", "group_source").agg(
        F.count(F.lit(1)).alias("n"), *(F.percentile_approx(f, [0.25, 0.5, 0.75], 1000).alias(f"p_{i}") for i, f in enumerate(FEATURES)))
    spread = lambda i: (F.col(f"p_{i}")[2] - F.col(f"p_{i}")[0]) / 1.349 + LEAST_VARIANCE
    estimate = stored(middle.where(F.col("n") >= MIN_GROUP).select(
        "group_lang", "group_source", *(F.col(f"p_{i}")[1].alias(f"m_{i}") for i in range(len(FEATURES))),
        *((1 / spread(i) if i == j else F.lit(0.0)).alias(f"w_{i}_{j}") for i, j in PAIRS)), "medians")
    for step in range(STEPS):
        estimate = stored(_concentrate(_judge(used, estimate).where("distance is not null")), f"step{step}")
    return _judge(grouped, estimate).drop("group_lang", "group_source")


def judge_quality(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of every row of ``docs`` (doc_id, text, lang, source)."""
    spark = docs.sparkSession
    path = job_dir(spark, "text-statistics")
    with_text_statistics(docs.select("doc_id", "text", "lang", "source")).drop("text").write.parquet(path)
    judged = robust_distances(spark.read.parquet(path), ~fails_limits())
    near = F.coalesce(F.col("distance"), F.lit(0.0)) <= FAR
    return judged.withColumn("base_failed", fails_limits()).withColumn("kept", ~F.col("base_failed") & near)


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are fit for training, with the statistics that decide it."""
    return judge_quality(Tables(spark, tables_dir).documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")

"""Social posts: the archive, what a classifier saw in their pictures, and reports.

Only original posts count; replies and reposts are left out.  The archive writes
``None`` where it has no value, spreads one stage over four columns and keeps
author, hashtags and media as nested JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.functions.text import keyword_label, strip_tags
from starlathe.operators.rows import top_k
from starlathe.session import job_dir
from starlathe.sources.sinks import write_parquet
from starlathe.sources.tables import Tables

STAGES = ["doggo", "floofer", "pupper", "puppo"]

#: Words that tell the gender of the animal in a post.
GENDER_WORDS = {
    **dict.fromkeys(("he", "him", "hes", "handsome", "boy", "his", "himself", "male", "father"), "Male"),
    **dict.fromkeys(("she", "shes", "cute", "girl", "her", "herself", "female", "mother"), "Female"),
}

DETAILS = ("user struct<screen_name: string, followers_count: bigint, location: string, verified: boolean>, "
           "entities struct<hashtags: array<struct<text: string>>>, "
           "extended_entities struct<media: array<struct<media_url: string, type: string>>>")


def is_original() -> Column:
    return F.col("in_reply_to_status_id").isNull() & F.col("retweeted_status_id").isNull()


def no_placeholder(c: str) -> Column:
    """NULL for the archive's placeholder."""
    return F.when(F.col(c) != "None", F.col(c))


def sentence_case(c: Column) -> Column:
    """Underscores to spaces, first letter upper-case, the rest lower-case."""
    x = F.lower(F.replace(c, F.lit("_"), F.lit(" ")))
    return F.concat(F.upper(F.substring(x, 1, 1)), F.substring(x, 2, 1 << 30))


def clean_predictions(predictions: DataFrame, posts: DataFrame) -> DataFrame:
    """Pictures with at least one breed among the guesses, and how many there are.

    A picture that several posts outside the archive's originals share is a copy
    of unknown origin, so all of those rows go.
    """
    votes = sum((F.coalesce(F.col(f"p{n}_dog"), F.lit(False)).cast("int") for n in (2, 3)),
                F.coalesce(F.col("p1_dog"), F.lit(False)).cast("int"))
    originals = posts.filter(is_original()).select("post_id", F.lit(True).alias("_known")).distinct()
    p = predictions.withColumn("dog_votes", votes).filter(F.col("dog_votes") > 0) \
        .join(originals, "post_id", "left").withColumn("in_archive", F.col("_known").isNotNull())
    shared = p.groupBy("jpg_url").agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > 1)
    copies = p.filter(~F.col("in_archive")).join(shared, "jpg_url", "left_semi").select("post_id")
    return p.join(copies, "post_id", "left_anti").select(
        "post_id", "jpg_url",
        *(c for n in (1, 2, 3) for c in (sentence_case(F.col(f"p{n}")).alias(f"p{n}"), F.col(f"p{n}_conf"))),
        "dog_votes", "in_archive")


def clean_posts(posts: DataFrame) -> DataFrame:
    """Original posts with time, client, name, one stage and the gender that the text tells."""
    return posts.filter(is_original()).select(
        "post_id", F.try_to_timestamp(F.col("timestamp"), F.lit("yyyy-MM-dd HH:mm:ss Z")).cast("timestamp_ntz").alias("posted_at"),
        strip_tags("source").alias("client"), no_placeholder("name").alias("name"),
        F.coalesce(*map(no_placeholder, STAGES)).alias("stage"), keyword_label("text", GENDER_WORDS).alias("gender"))


def post_metrics(posts: DataFrame) -> DataFrame:
    """Reposts and likes of original posts."""
    return posts.filter(is_original()).select(
        "post_id", F.col("retweet_count").alias("reposts"), F.col("favorite_count").alias("likes"))


def posts_master(posts: DataFrame, predictions: DataFrame, out_dir: str) -> DataFrame:
    """Store cleaned posts, cleaned predictions and metrics, and join them to one row per
    original post."""
    spark = posts.sparkSession
    tables = {"posts": clean_posts(posts), "predictions": clean_predictions(predictions, posts),
              "metrics": post_metrics(posts)}
    for name, df in tables.items():
        write_parquet(df, f"{out_dir}/{name}")
    stored = {name: spark.read.parquet(f"{out_dir}/{name}") for name in tables}
    return (stored["posts"].join(stored["predictions"].select("post_id", F.col("p1").alias("label")), "post_id", "left")
            .join(stored["metrics"], "post_id"))


def post_details_columns(posts: DataFrame) -> DataFrame:
    """The nested JSON details of each post as plain columns."""
    # Text that is not one whole JSON value has no details at all.
    whole = F.when(F.try_parse_json("details").isNotNull(), F.col("details"))
    d = posts.select("post_id", F.from_json(whole, DETAILS).alias("d"))
    media = F.col("d.extended_entities.media")
    return d.select(
        "post_id", F.col("d.user.screen_name").alias("author_name"), F.col("d.user.followers_count").alias("author_followers"),
        F.col("d.user.location").alias("author_location"), F.col("d.user.verified").alias("author_verified"),
        F.coalesce(F.transform("d.entities.hashtags", lambda h: h["text"]), F.array().cast("array<string>")).alias("hashtags"),
        F.coalesce(F.array_size(media), F.lit(0)).alias("media_count"),
        F.try_element_at(media, F.lit(1))["media_url"].alias("first_media_url"),
        F.try_element_at(media, F.lit(1))["type"].alias("first_media_type"))


def engagement_by_stage(master: DataFrame) -> DataFrame:
    """Posts, reposts and likes per stage (posts without a stage are left out)."""
    return master.filter(F.col("stage").isNotNull()).groupBy("stage").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("reposts").alias("reposts"), F.sum("likes").alias("likes"))


def post_frequencies(master: DataFrame, by: str = "label", k: int = 25) -> DataFrame:
    """The k most frequent values of a post column (predicted label, posting client, ...),
    most frequent first, ties by value."""
    counts = master.filter(F.col(by).isNotNull()).groupBy(F.col(by).alias("value")) \
        .agg(F.count(F.lit(1)).alias("posts"))
    return top_k(counts, [F.col("posts").desc(), F.col("value").asc()], k) \
        .select("rank", "value", "posts").orderBy("rank")


def answered_posts(posts: DataFrame) -> DataFrame:
    """Posts that other posts of the archive answer, with the number of direct replies."""
    replies = (posts.filter(F.col("in_reply_to_status_id") != F.col("post_id"))
               .groupBy(F.col("in_reply_to_status_id").alias("post_id")).agg(F.count(F.lit(1)).alias("replies")))
    return posts.select("post_id", "text").join(replies, "post_id")


def most_liked_by_stage(posts: DataFrame) -> DataFrame:
    """The most liked original posts of each stage, all that tie; posts without a stage are a group too."""
    own = posts.filter(is_original() & F.col("favorite_count").isNotNull()).select(
        "post_id", F.coalesce(*map(no_placeholder, STAGES)).alias("stage"), "text",
        F.col("favorite_count").alias("likes"), F.col("retweet_count").alias("reposts"))
    most = own.groupBy(F.col("stage").alias("_stage")).agg(F.max("likes").alias("_most"))
    return own.join(most, F.col("stage").eqNullSafe(F.col("_stage")) & (F.col("likes") == F.col("_most"))).drop("_stage", "_most")


def joined_posts(t: Tables) -> DataFrame:
    """Clean original posts with label and metrics, without storing them."""
    labels = clean_predictions(t.image_predictions, t.post_archive).select("post_id", F.col("p1").alias("label"))
    return clean_posts(t.post_archive).join(labels, "post_id", "left").join(post_metrics(t.post_archive), "post_id")


# ---------------------------------------------------------------- jobs over a folder

def clean_predictions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pictures with at least one breed among the guesses, without copies of unknown origin."""
    t = Tables(spark, tables_dir)
    return clean_predictions(t.image_predictions, t.post_archive)


def clean_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Original posts with time, client, name, stage, gender, predicted label and metrics."""
    return joined_posts(Tables(spark, tables_dir))


def posts_master_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store cleaned posts, predictions and metrics as three tables; returns them joined."""
    t = Tables(spark, tables_dir)
    return posts_master(t.post_archive, t.image_predictions, job_dir(spark, "posts_master"))


def post_details_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author, hashtags and media of each post, taken from its nested JSON details."""
    return post_details_columns(Tables(spark, tables_dir).post_archive)


def answered_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts that other posts answer, with their number of replies."""
    return answered_posts(Tables(spark, tables_dir).post_archive)


def most_liked_by_stage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most liked original posts of each stage, with all that tie at the top."""
    return most_liked_by_stage(Tables(spark, tables_dir).post_archive)


def engagement_by_stage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts, reposts and likes per stage."""
    return engagement_by_stage(joined_posts(Tables(spark, tables_dir)))


def post_frequencies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent predicted labels of original posts."""
    return post_frequencies(joined_posts(Tables(spark, tables_dir)))

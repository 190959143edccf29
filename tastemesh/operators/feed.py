"""Process the rating feed: unvalidated new ratings, updates and withdrawals.

Rows with the same ``feed_id`` are duplicates, and a rating of 0 withdraws the user's rating.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemesh.functions.dates import SECONDS_PER_DAY, seconds_after, utc_date_of
from tastemesh.functions.ratings import HIGHEST_RATING, is_in_rating_range, is_half_star
from tastemesh.operators.history import latest_ratings
from tastemesh.sources.scratch import materialize

# Sort key for picking the latest record per user and movie. Historical ratings have no feed_id,
# so feed records take precedence on a timestamp tie.
PRECEDENCE = ("rated_epoch", "feed_id", "rating")


def is_complete() -> Column:
    """Whether the message has a non-null user, movie, rating and event time."""
    return (
        F.isnotnull("user_id")
        & F.isnotnull("movie_id")
        & F.isnotnull("rating")
        & F.isnotnull("rated_epoch")
    )


def is_valid_change() -> Column:
    """Whether the message is a valid rating or withdrawal."""
    return is_complete() & F.col("rating").between(0, HIGHEST_RATING)


def is_timely(max_delay: int = SECONDS_PER_DAY) -> Column:
    """Whether event time and ingestion time differ by at most ``max_delay`` seconds."""
    return F.abs(seconds_after("received_at", F.col("rated_epoch"))) <= max_delay


def is_valid_rating() -> Column:
    """Whether the message is a valid rating, excluding withdrawals."""
    return is_complete() & is_in_rating_range()


def invalid_messages(feed: DataFrame) -> DataFrame:
    """Return invalid messages, deduplicated by ``feed_id``, with the rejection ``reason``."""
    reason = F.when(is_complete(), "off_scale").otherwise("incomplete")
    return (
        feed.where(~is_valid_change())
        .dropDuplicates(["feed_id"])
        .withColumn("reason", reason)
    )


def latest_changes(feed: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Return the latest change per user and movie, including withdrawals. Supports streaming."""
    return (
        feed.where(is_valid_change())
        .groupBy("user_id", "movie_id", *extra_keys)
        .agg(F.max(F.struct(*PRECEDENCE)).alias("last"))
        .select("*", "last.*")
        .drop("last")
    )


def history_as_changes(ratings: DataFrame) -> DataFrame:
    """Return the latest historical ratings with the same columns as ``latest_changes``."""
    return latest_ratings(ratings).withColumn("feed_id", F.lit(None).cast("bigint"))


def filter_newer_changes(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Keep changes that have no existing rating or are newer than the existing one."""
    current_versions = existing.select(
        "user_id", "movie_id", F.struct(*PRECEDENCE).alias("standing")
    )
    matched_versions = current_versions.join(
        changes, ["user_id", "movie_id"], "left_semi"
    )
    return (
        changes.join(matched_versions, ["user_id", "movie_id"], "left")
        .where(F.isnull("standing") | (F.struct(*PRECEDENCE) > F.col("standing")))
        .drop("standing")
    )


def classify_messages(
    feed: DataFrame, movies: DataFrame, max_delay: int = SECONDS_PER_DAY
) -> DataFrame:
    """Assign each message a ``status`` and flag those arriving over ``max_delay`` seconds late."""
    is_withdrawal = F.col("rating") == 0
    status = (
        F.when(~is_complete(), "incomplete")
        .when(~(is_withdrawal | is_half_star()), "off_scale")
        .when(F.isnull("catalogued"), "unknown_movie")
        .when(is_withdrawal, "withdrawal")
        .otherwise("rating")
    )
    is_late = seconds_after("received_at", F.col("rated_epoch")) > max_delay
    catalog = movies.select("movie_id", F.lit(True).alias("catalogued"))
    return feed.join(catalog, "movie_id", "left").select(
        "feed_id",
        "user_id",
        "movie_id",
        "rating",
        "rated_epoch",
        utc_date_of("received_at").alias("received_date"),
        status.alias("status"),
        F.coalesce(is_late, F.lit(False)).alias("late"),
    )


def windowed_stats(
    ratings: DataFrame, window_hours: int, slide_hours: int
) -> DataFrame:
    """Count and average ratings per movie and sliding event-time window. Supports streaming."""
    rated_at = F.timestamp_seconds("rated_epoch")
    window = F.window(rated_at, f"{window_hours} hours", f"{slide_hours} hours")
    return (
        ratings.groupBy(window, "movie_id")
        .agg(F.count("*").alias("num_ratings"), F.avg("rating").alias("avg_rating"))
        .selectExpr(
            "window.start AS window_start", "movie_id", "num_ratings", "avg_rating"
        )
    )


def sittings(ratings: DataFrame, max_gap: int) -> DataFrame:
    """Sessionize each user's ratings, ending a session after a gap of over ``max_gap`` seconds.

    Ratings are first aggregated into time buckets too short to contain such a gap. The window then
    runs over a user's buckets, whose count is bounded by the time span rather than by activity.
    """
    bucketed_ratings = ratings.withColumn(
        "slot", F.floor(F.col("rated_epoch") / (max_gap + 1))
    )
    buckets = bucketed_ratings.groupBy("user_id", "slot").agg(
        F.min("rated_epoch").alias("start"), F.max("rated_epoch").alias("end")
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    is_same_session = F.col("start") - F.lag("end").over(user_window) <= max_gap
    buckets = buckets.withColumn(
        "opened", F.when(is_same_session, None).otherwise(F.col("start"))
    )
    buckets = buckets.select(
        "user_id", "slot", F.max("opened").over(user_window).alias("first_epoch")
    )
    return (
        bucketed_ratings.join(materialize(buckets), ["user_id", "slot"])
        .groupBy("user_id", "first_epoch")
        .agg(
            F.max("rated_epoch").alias("last_epoch"),
            F.count("*").alias("num_ratings"),
            F.count_distinct("movie_id").alias("num_movies"),
            F.avg("rating").alias("avg_rating"),
        )
    )

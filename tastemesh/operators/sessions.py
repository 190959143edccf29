"""Derive ratings from the slider and button events of browser sessions.

``seq`` defines the event order within a session, and rows with the same ``seq`` are duplicates.
The log may be heavily skewed towards one session, so these operators never join a session's answers
to all of its submits or sort a session in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.dates import utc_date_of
from tastemesh.functions.ratings import label_to_rating, rating_stddev
from tastemesh.operators.history import next_user_id
from tastemesh.operators.ordering import (
    expand_range,
    number_rows_per_group,
    previous_value,
    running_sum,
)
from tastemesh.sources.scratch import materialize


def latest_answers(answers: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest answer and its ``rating`` per session and movie. Supports streaming."""
    label = F.max_by("label", "seq")
    return answers.groupBy("session_id", "movie_id").agg(
        F.max("seq").alias("seq"),
        label.alias("label"),
        label_to_rating(label).alias("rating"),
        *extra_aggs,
    )


def drop_unrated_answers(ratings: DataFrame) -> DataFrame:
    """Drop unrated answers. When applied after ``latest_answers``, they retract earlier ratings."""
    return ratings.where(F.col("rating") > 0)


def assign_user_ids(sessions: DataFrame, ratings: DataFrame) -> DataFrame:
    """Assign each session a ``user_id`` greater than any in the rating history."""
    id_offset = ratings.agg(next_user_id()).scalar()
    return sessions.withColumn("user_id", id_offset + F.col("session_id"))


def submits(actions: DataFrame) -> DataFrame:
    """Return submit events deduplicated by session and ``seq``, keeping the earliest ``ts``."""
    submit_events = actions.where(F.col("kind") == "submit")
    return submit_events.groupBy("session_id", "seq").agg(F.min("ts").alias("ts"))


def submitted_ratings(answers: DataFrame, submit_events: DataFrame) -> DataFrame:
    """Return the ratings as of each submit: one row per session, ``submit_seq`` and movie.

    A session's submits are numbered in reverse order. Each answer is valid for a range of submit
    numbers, until the next answer for that movie supersedes it. The cost of expanding these ranges
    is linear in the output size.
    """
    timeline = submit_events.select(
        "session_id", "seq", F.lit(1).alias("is_submit")
    ).unionByName(
        answers.select(
            "session_id", "seq", F.lit(0).alias("is_submit"), "movie_id", _stars()
        ),
        allowMissingColumns=True,
    )
    desc_order = [F.desc("seq"), "is_submit"]
    timeline = materialize(
        running_sum(
            timeline.distinct(), ["session_id"], desc_order, F.col("is_submit"), "ahead"
        )
    )
    latest = (
        timeline.where((F.col("is_submit") == 0) & (F.col("ahead") > 0))
        .groupBy("session_id", "movie_id", "ahead")
        .agg(F.max_by("rating", "seq").alias("rating"))
    )
    ranges = previous_value(
        latest, ["session_id", "movie_id"], "ahead", "ahead", "taken_over"
    )
    range_start = F.coalesce("taken_over", F.lit(0)) + 1
    numbered_submits = timeline.where(F.col("is_submit") == 1).select(
        "session_id", F.col("ahead").alias("number"), F.col("seq").alias("submit_seq")
    )
    # Spark cannot estimate the size of the expanded ranges. The merge hint prevents a broadcast.
    return (
        expand_range(
            drop_unrated_answers(ranges), range_start, F.col("ahead"), "number"
        )
        .join(numbered_submits.hint("merge"), ["session_id", "number"])
        .select("session_id", "submit_seq", "movie_id", "rating")
    )


def submitted_lists(answers: DataFrame, submit_events: DataFrame) -> DataFrame:
    """Return one row per submit, with arrays of movie IDs and ratings sorted by movie ID."""
    rating_lists = (
        submitted_ratings(answers, submit_events)
        .groupBy("session_id", "submit_seq")
        .agg(
            F.sort_array(F.collect_list(F.struct("movie_id", "rating"))).alias("rated")
        )
    )
    return (
        submit_events.withColumnsRenamed({"seq": "submit_seq", "ts": "submitted_at"})
        .join(rating_lists, ["session_id", "submit_seq"], "left")
        .select(
            "session_id",
            "submit_seq",
            "submitted_at",
            F.coalesce("rated.movie_id", F.array()).alias("movie_ids"),
            F.coalesce("rated.rating", F.array()).alias("stars"),
        )
    )


def daily_funnel(answers: DataFrame, actions: DataFrame) -> DataFrame:
    """Count sessions with a refresh, a rating, a submit and an empty submit, by start date.

    Each answer changes its session's active rating count by at most one, so a running sum of
    these deltas gives the count at every submit.
    """
    is_rated = (_stars() > 0).cast("int").alias("is_rated")
    states = answers.select("session_id", "seq", "ts", "movie_id", is_rated).distinct()
    states = previous_value(
        states, ["session_id", "movie_id"], "seq", "is_rated", "was_rated"
    )
    delta = F.col("is_rated") - F.coalesce("was_rated", F.lit(0))
    deltas = states.select("session_id", "seq", "ts", delta.alias("change"))
    clicks = actions.distinct().withColumn("change", F.lit(0))
    timeline = clicks.unionByName(deltas, allowMissingColumns=True)
    order = ["seq", F.asc_nulls_last("kind")]
    is_submit = F.col("kind") == "submit"
    sessions = (
        running_sum(timeline, ["session_id"], order, F.col("change"), "held")
        .groupBy("session_id")
        .agg(
            utc_date_of(F.min("ts")).alias("start_date"),
            F.bool_or(F.col("kind") == "refresh").alias("refreshed"),
            (F.sum("change") > 0).alias("rated"),
            F.bool_or(is_submit).alias("submitted"),
            F.bool_or(is_submit & (F.col("held") == 0)).alias("submitted_empty"),
        )
    )
    steps = ("refreshed", "rated", "submitted", "submitted_empty")
    return sessions.groupBy("start_date").agg(
        F.count("*").alias("num_sessions"),
        *(F.count_if(step).alias(step) for step in steps),
    )


def shown_cards(answers: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the cards shown in each session, numbered by first appearance in ``card_no``."""
    shown = answers.groupBy("session_id", "movie_id").agg(F.min("seq").alias("seq"))
    matched = shown.join(cards, "movie_id", "left_semi")
    detail_cols = [name for name in cards.columns if name != "movie_id"]
    return (
        number_rows_per_group(matched, ["session_id"], ["seq"], "card_no")
        .join(cards, "movie_id")
        .select("session_id", "movie_id", F.col("card_no").cast("int"), *detail_cols)
    )


def movie_recognition(answers: DataFrame) -> DataFrame:
    """Count the sessions that rated each movie or marked it unseen, with rating mean and stddev."""
    valid_rating = F.when(F.col("rating") > 0, F.col("rating"))
    return (
        latest_answers(answers)
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("num_shown"),
            F.count(valid_rating).alias("num_rated"),
            F.count_if(F.col("rating") == 0).alias("num_unseen"),
            (F.count(valid_rating) / F.count("*")).alias("known_share"),
            F.avg(valid_rating).alias("avg_rating"),
            rating_stddev(valid_rating).alias("stddev_rating"),
        )
    )


def validate_submission_records(submissions: DataFrame) -> DataFrame:
    """Explode submissions into deduplicated records and add a validation ``status``."""
    rating = F.col("rating")
    status = (
        F.when(
            F.isnull("user_id") | F.isnull("movie_id") | rating.isNull(), "incomplete"
        )
        .when(rating == 0, "unseen")
        .when(~rating.isin(1.0, 2.0, 3.0, 4.0, 5.0), "off_scale")
        .otherwise("ok")
    )
    return (
        submissions.select(
            "submission_id", F.posexplode("records").alias("index", "record")
        )
        .select("submission_id", (F.col("index") + 1).alias("record_no"), "record.*")
        .dropDuplicates(["submission_id", "record_no"])
        .withColumn("status", status)
    )


def _stars() -> Column:
    return F.coalesce(label_to_rating("label"), F.lit(0.0)).alias("rating")

"""Streaming jobs that consume the rating feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh import defaults
from tastemesh.operators import feed, popularity
from tastemesh.operators.ordering import top_k
from tastemesh.plans.ingest import MOVIE_TOTALS
from tastemesh.sources.outputs import Output, Version
from tastemesh.sources.schemas import SCHEMAS
from tastemesh.sources.scratch import materialize
from tastemesh.sources.segments import TableSpec
from tastemesh.sources.tables import read_table, stream_table
from tastemesh.streaming.runner import deduplicate_messages, run_stream, upsert_stream

_MESSAGE = f"feed_id bigint, {SCHEMAS['ratings']}, received_date date, status string, late boolean"

LANDED = TableSpec("ratings", _MESSAGE)
QUARANTINED = TableSpec("quarantine", _MESSAGE)
LAST_WORDS = TableSpec(
    "current_ratings",
    "user_id bigint, movie_id bigint, feed_id bigint, rated_epoch bigint, rating double,"
    " withdrawn boolean",
    key=("user_id", "movie_id"),
)
POPULAR = TableSpec(
    "popular_movies",
    "movie_id bigint, title string, genres string, num_ratings bigint, num_new bigint,"
    " avg_rating double",
    key=("movie_id",),
)
TRENDING = TableSpec(
    "trending_movies",
    "window_start timestamp, rank int, movie_id bigint, num_ratings bigint, avg_rating double",
    key=("window_start",),
)
TIMELY_RATINGS = TableSpec("timely_ratings", SCHEMAS["ratings"], by="user_id")
SITTINGS = TableSpec(
    "sittings",
    "user_id bigint, first_epoch bigint, last_epoch bigint, num_ratings bigint, num_movies bigint,"
    " avg_rating double",
    key=("user_id", "first_epoch"),
    by="user_id",
)


def stream_feed_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Ingest the raw feed, deduplicating and validating messages and flagging late arrivals.

    Ratings and withdrawals are appended to ``ratings``, all other messages to ``quarantine``.
    Returns the union of both tables.
    """
    messages_df = stream_table(spark, source, "rating_feed", files_per_batch)
    movies_df = read_table(spark, source, "movies")
    sink = Output(spark, output)

    def ingest_batch(batch_df: DataFrame, version: Version) -> None:
        classified_df = feed.classify_messages(batch_df, movies_df)
        is_valid = classified_df.status.isin("rating", "withdrawal")
        sink.add(version, LANDED, classified_df.where(is_valid))
        sink.add(version, QUARANTINED, classified_df.where(~is_valid))

    run_stream(
        deduplicate_messages(messages_df, "feed_id"), sink, ingest_batch, poll_seconds
    )
    return sink.read(LANDED).unionByName(sink.read(QUARANTINED))


def stream_ratings_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert the latest rating for each user and movie, ordered by event time."""
    latest_df = feed.latest_changes(
        stream_table(spark, source, "rating_feed", files_per_batch)
    )
    is_withdrawn = F.col("rating") == 0
    rating_or_null = F.when(~is_withdrawn, F.col("rating"))
    latest_df = latest_df.withColumns(
        {"withdrawn": is_withdrawn, "rating": rating_or_null}
    )
    return upsert_stream(latest_df, Output(spark, output), LAST_WORDS, poll_seconds)


def stream_popular_movies(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    min_ratings: int = defaults.MIN_RATINGS,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert movies into the popular table once their rating count reaches ``min_ratings``.

    Historical ratings are read once, on the first run. Each batch writes only the affected movies.
    """
    messages_df = stream_table(spark, source, "rating_feed", files_per_batch)
    movies_df = read_table(spark, source, "movies")
    sink = Output(spark, output)

    def publish_totals(totals_df: DataFrame, version: Version) -> None:
        totals_df = sink.add(version, MOVIE_TOTALS, totals_df)
        popular_df = popularity.filter_min_ratings(totals_df, min_ratings)
        metric_cols = [
            "num_ratings",
            F.col("added").alias("num_new"),
            popularity.mean_of_totals(),
        ]
        enriched_df = movies_df.join(popular_df, "movie_id").select(
            "movie_id", "title", "genres", *metric_cols
        )
        sink.add(version, POPULAR, enriched_df)

    def update_totals(batch_df: DataFrame, version: Version) -> None:
        batch_totals_df = batch_df.groupBy("movie_id").agg(*popularity.rating_totals())
        publish_totals(
            popularity.add_to_totals(sink.read(MOVIE_TOTALS), batch_totals_df), version
        )

    if not sink.versions:
        with sink.publish() as initial_version:
            publish_totals(
                popularity.history_totals(read_table(spark, source, "ratings")),
                initial_version,
            )
    ratings_df = deduplicate_messages(
        messages_df.where(feed.is_valid_rating()), "feed_id"
    )
    run_stream(ratings_df, sink, update_totals, poll_seconds)
    return sink.read(POPULAR)


def stream_trending_movies(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    window_hours: int = 24,
    step_hours: int = 6,
    list_length: int = defaults.NUM_RECOMMENDATIONS,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Rank the most-rated movies in sliding event-time windows.

    Messages whose event and arrival times differ by over a day are dropped. Counts only increase,
    so a window's new top movies come from its previous top movies and those updated by the batch.
    """
    messages_df = stream_table(spark, source, "rating_feed", files_per_batch)
    stats_df = feed.windowed_stats(
        _get_on_time_ratings(messages_df), window_hours, step_hours
    )
    sink = Output(spark, output)

    def update_rankings(updates_df: DataFrame, version: Version) -> None:
        previous_top_df = (
            sink.read(TRENDING)
            .join(updates_df, "window_start", "left_semi")
            .drop("rank")
        )
        unchanged_df = previous_top_df.join(
            updates_df, ["window_start", "movie_id"], "left_anti"
        )
        candidates_df = unchanged_df.unionByName(updates_df)
        ranked_df = top_k(
            candidates_df, ["window_start"], popularity.popularity_order(), list_length
        )
        sink.add(version, TRENDING, ranked_df)

    run_stream(stats_df, sink, update_rankings, poll_seconds)
    return sink.read(TRENDING)


def stream_rating_sittings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    max_pause_seconds: int = 1800,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Sessionize each user's ratings, splitting on gaps longer than ``max_pause_seconds``.

    Messages whose event and arrival times differ by over a day are dropped. A session window would
    emit a session only after it closes. Instead, ratings are logged and each batch re-sessionizes
    its users from the earliest session it can affect. This keeps open sessions up to date and lets
    a late rating merge two sessions.
    """
    messages_df = stream_table(spark, source, "rating_feed", files_per_batch)
    sink = Output(spark, output)

    def sessionize_batch(batch_df: DataFrame, version: Version) -> None:
        batch_starts_df = batch_df.groupBy("user_id").agg(
            F.min("rated_epoch").alias("since")
        )
        is_affected = F.col("last_epoch") + max_pause_seconds >= F.col("since")
        existing_sessions_df = sink.read(SITTINGS, touching=batch_df)
        affected_sessions_df = materialize(
            existing_sessions_df.join(batch_starts_df, "user_id").where(is_affected)
        )
        cutoffs_df = batch_starts_df.union(
            affected_sessions_df.select("user_id", "first_epoch")
        )
        cutoffs_df = materialize(
            cutoffs_df.groupBy("user_id").agg(F.min("since").alias("since"))
        )
        history_df = sink.read(TIMELY_RATINGS, touching=batch_df)
        ratings_df = history_df.unionByName(sink.add(version, TIMELY_RATINGS, batch_df))
        recent_df = ratings_df.join(cutoffs_df, "user_id").where(
            F.col("rated_epoch") >= F.col("since")
        )
        sessions_df = feed.sittings(recent_df, max_pause_seconds)
        superseded_df = affected_sessions_df.join(
            sessions_df, list(SITTINGS.key), "left_anti"
        )
        sink.add(version, SITTINGS, sessions_df, removed=superseded_df)

    run_stream(_get_on_time_ratings(messages_df), sink, sessionize_batch, poll_seconds)
    return sink.read(SITTINGS)


def _get_on_time_ratings(messages_df: DataFrame) -> DataFrame:
    valid_df = messages_df.where(feed.is_valid_rating() & feed.is_timely())
    return deduplicate_messages(valid_df, "feed_id").drop("feed_id", "received_at")

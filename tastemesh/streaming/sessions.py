"""Streaming jobs for visitor sessions: slider ratings, submits and recommendation requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh import defaults
from tastemesh.operators import sessions
from tastemesh.operators.history import highest_ratings
from tastemesh.operators.neighbours import ServingIndex, as_targets
from tastemesh.operators.recommend import LIST_COLUMNS, recommend
from tastemesh.sources.outputs import Output, Version
from tastemesh.sources.schemas import SCHEMAS
from tastemesh.sources.scratch import materialize, releases_scratch
from tastemesh.sources.segments import TableSpec
from tastemesh.sources.tables import read_table, stream_table
from tastemesh.streaming.runner import deduplicate_messages, run_stream, upsert_stream

SESSION_RATINGS = TableSpec(
    "session_ratings",
    "session_id bigint, movie_id bigint, seq bigint, label string, rating double",
    key=("session_id", "movie_id"),
)
SESSION_EVENTS = TableSpec(
    "session_events", f"{SCHEMAS['answers']}, kind string", by="session_id"
)
SUBMITS = TableSpec(
    "submits",
    "session_id bigint, submit_seq bigint, submitted_at timestamp, movie_ids array<bigint>,"
    " stars array<double>",
    key=("session_id", "submit_seq"),
)
LISTS = TableSpec(
    "recommendations",
    "submission_id bigint, rank int, movie_id bigint, score double, support bigint, title string,"
    " batch bigint",
)


def stream_session_ratings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert the latest slider answer for each session and movie."""
    latest_df = sessions.latest_answers(
        stream_table(spark, source, "answers", files_per_batch)
    )
    return upsert_stream(
        latest_df, Output(spark, output), SESSION_RATINGS, poll_seconds
    )


def stream_submit_ratings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Record the ratings sent by each submit event, updating them when answers arrive late.

    A stream-stream join cannot retract rows invalidated by a late answer. Instead, both streams are
    logged, and each batch recomputes submits from the earliest new event in each affected session.
    """
    answers_df = stream_table(spark, source, "answers", files_per_batch)
    actions_df = stream_table(spark, source, "page_actions", files_per_batch)
    events_df = answers_df.unionByName(
        actions_df.where(actions_df.kind == "submit"), allowMissingColumns=True
    )
    sink = Output(spark, output)

    def recompute_submits(batch_df: DataFrame, version: Version) -> None:
        affected_sessions_df = materialize(
            batch_df.groupBy("session_id").agg(F.min("seq").alias("changed_from"))
        )
        history_df = sink.read(SESSION_EVENTS, touching=batch_df)
        event_log_df = history_df.unionByName(
            sink.add(version, SESSION_EVENTS, batch_df)
        )
        event_log_df = event_log_df.join(affected_sessions_df, "session_id")
        submits_df = sessions.submits(
            event_log_df.where(F.col("seq") >= F.col("changed_from"))
        )
        sink.add(
            version,
            SUBMITS,
            sessions.submitted_lists(event_log_df.where(F.isnull("kind")), submits_df),
        )

    run_stream(events_df, sink, recompute_submits, poll_seconds)
    return sink.read(SUBMITS)


@releases_scratch
def stream_recommend_submissions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    neighbours: int = defaults.NUM_NEIGHBOURS,
    list_length: int = defaults.NUM_RECOMMENDATIONS,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Generate recommendations exactly once for each incoming submission.

    Historical ratings are indexed at startup, and each batch reads only the buckets for its movies
    and neighbours. Stored recommendations also record the ``batch`` that produced them.
    """
    submissions_df = stream_table(spark, source, "submissions", files_per_batch)
    movies_df = read_table(spark, source, "movies")
    sink = Output(spark, output)
    index = ServingIndex(highest_ratings(read_table(spark, source, "ratings")))

    def recommend_batch(batch_df: DataFrame, version: Version) -> None:
        records_df = batch_df.select("submission_id", F.inline("records")).dropna(
            subset="movie_id"
        )
        targets_df = as_targets(
            highest_ratings(records_df, "submission_id"), "submission_id"
        )
        recommendations_df = recommend(
            index, targets_df, movies_df, neighbours, list_length, others_only=False
        )
        batch_col = F.lit(version.number).cast("bigint").alias("batch")
        recommendations_df = recommendations_df.select(
            *LIST_COLUMNS, "title", batch_col
        )
        sink.add(
            version,
            LISTS,
            recommendations_df.withColumnRenamed("target_id", "submission_id"),
        )

    run_stream(
        deduplicate_messages(submissions_df, "submission_id"),
        sink,
        recommend_batch,
        poll_seconds,
    )
    return sink.read(LISTS).drop("batch")

"""Visitor onboarding jobs: starter slates, slider answers and submitted ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh import defaults
from tastemesh.operators import catalog, genres, history, sessions, slates
from tastemesh.operators.ordering import number_rows_per_group
from tastemesh.operators.popularity import popular_catalog, popularity_order
from tastemesh.sources.outputs import Output
from tastemesh.sources.scratch import materialize, releases_scratch
from tastemesh.sources.tables import read_table, read_tables

_SLOT_COLUMNS = (
    "session_id",
    "seq",
    "slot",
    "genre",
    "movie_id",
    "title",
    "num_ratings",
)


def genre_candidates(
    spark: SparkSession, source: str, min_ratings: int = defaults.MIN_RATINGS
) -> DataFrame:
    """Return each genre's candidate movies for a slate slot, ranked by popularity."""
    ratings, movies = read_tables(spark, source, "ratings", "movies")
    popular = _materialize_popular(ratings, movies, min_ratings)
    candidates = genres.movies_mentioning(popular, genres.count_genres(movies))
    return number_rows_per_group(
        candidates, ["genre"], popularity_order(), "rank"
    ).select(
        "genre",
        F.col("rank").cast("int"),
        "movie_id",
        "title",
        "num_ratings",
        "avg_rating",
    )


@releases_scratch
def seed_movies_random(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    slate_size: int = defaults.SLATE_SIZE,
    min_ratings: int = defaults.MIN_RATINGS,
    more_than: int = defaults.FREQUENT_GENRE_MOVIES,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Build a slate per page load by sampling genres and one random popular movie from each.

    Only genres whose movie count exceeds ``more_than`` are sampled, and no title is repeated. Slots
    with no remaining candidates stay empty. Publishes ``slates`` with title, link and poster.
    """
    actions, ratings, movies = read_tables(
        spark, source, "page_actions", "ratings", "movies"
    )
    frequent_genres = genres.count_genres(movies).where(genres.is_frequent(more_than))
    popular = _materialize_popular(ratings, movies, min_ratings)
    slots = slates.random_slates(
        slates.page_loads(actions), frequent_genres, popular, slate_size, seed
    )
    return _publish_slates(slots.select(*_SLOT_COLUMNS), movies, Output(spark, output))


@releases_scratch
def seed_movies_top(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    slate_size: int = defaults.SLATE_SIZE,
    min_ratings: int = defaults.MIN_RATINGS,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Build a slate per page load by sampling genres and taking the most popular movie of each.

    Any genre may be sampled, and a slot whose genre has no popular movie stays empty. Publishes
    ``slates`` with title, link and poster.
    """
    actions, ratings, movies = read_tables(
        spark, source, "page_actions", "ratings", "movies"
    )
    all_genres = genres.count_genres(movies)
    popular = _materialize_popular(ratings, movies, min_ratings)
    slots = slates.top_slates(
        slates.page_loads(actions), all_genres, popular, slate_size, seed
    )
    slots = slots.select(*_SLOT_COLUMNS, "avg_rating")
    return _publish_slates(slots, movies, Output(spark, output))


def movie_cards(
    spark: SparkSession, source: str, default_poster: str = defaults.DEFAULT_POSTER
) -> DataFrame:
    """Reconstruct the movie cards shown in each session, in order of first appearance."""
    answers, movies = read_tables(spark, source, "answers", "movies")
    return sessions.shown_cards(answers, catalog.card_details(movies, default_poster))


def next_unshown_titles(
    spark: SparkSession,
    source: str,
    slate_size: int = defaults.SLATE_SIZE,
    min_ratings: int = defaults.MIN_RATINGS,
) -> DataFrame:
    """Select the next popular movies for each session, excluding titles already shown."""
    answers, ratings, movies = read_tables(
        spark, source, "answers", "ratings", "movies"
    )
    popular = popular_catalog(ratings, movies.select("movie_id", "title"), min_ratings)
    return slates.unshown_titles(answers, movies, popular, slate_size).drop(
        "avg_rating"
    )


def latest_session_ratings(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest slider answer and the number of answer events per session and movie."""
    num_answers = F.count_distinct("seq").alias("num_answers")
    return sessions.latest_answers(read_table(spark, source, "answers"), num_answers)


@releases_scratch
def submit_ratings(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Reconstruct the ratings sent by each submit event, assigning each session a new user id.

    Publishes ``submitted_ratings``. The history is read only to find the next available id.
    """
    answers, actions, ratings = read_tables(
        spark, source, "answers", "page_actions", "ratings"
    )
    submitted = sessions.submitted_ratings(answers, sessions.submits(actions))
    submitted = sessions.assign_user_ids(submitted, ratings).select(
        "session_id", "submit_seq", "movie_id", "user_id", "rating"
    )
    return Output(spark, output).replace("submitted_ratings", submitted)


def submission_records(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Explode submissions into rating records, each with a validation status.

    Publishes valid records as ``ratings``, and incomplete and off-scale ones as ``quarantine``.
    """
    records = materialize(
        sessions.validate_submission_records(read_table(spark, source, "submissions"))
    )
    with Output(spark, output).publish() as version:
        version.write(
            "ratings", history.rating_triples(records.where(records.status == "ok"))
        )
        version.write(
            "quarantine", records.where(records.status.isin("incomplete", "off_scale"))
        )
    return records


def session_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count sessions per day at each funnel stage, including those with an empty submission."""
    return sessions.daily_funnel(*read_tables(spark, source, "answers", "page_actions"))


def seed_movie_recognition(spark: SparkSession, source: str) -> DataFrame:
    """Compute each starter movie's recognition rate and rating spread to find informative ones."""
    answers, movies = read_tables(spark, source, "answers", "movies")
    titles = movies.select("movie_id", "title")
    return titles.join(sessions.movie_recognition(answers), "movie_id", "right")


def _materialize_popular(
    ratings: DataFrame, movies: DataFrame, min_ratings: int
) -> DataFrame:
    movie_metadata = movies.select("movie_id", "title", "genres")
    return materialize(popular_catalog(ratings, movie_metadata, min_ratings))


def _publish_slates(slots: DataFrame, movies: DataFrame, output: Output) -> DataFrame:
    cards = slots.join(catalog.card_details(movies).drop("title"), "movie_id")
    return output.replace("slates", cards).select(*slots.columns)

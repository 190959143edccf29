"""Reports on the rating history: data quality and movie, user and genre statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh import defaults
from tastemesh.operators import history, popularity, profiles
from tastemesh.sources.outputs import Output
from tastemesh.sources.tables import read_table, read_tables


def ratings_quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Return one row of data quality metrics, to review before relying on the rating history."""
    return history.quality_report(read_table(spark, source, "ratings"))


def popular_movies(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    min_ratings: int = defaults.MIN_RATINGS,
) -> DataFrame:
    """Publish the catalog movies that have at least ``min_ratings`` rating rows."""
    ratings, movies = read_tables(spark, source, "ratings", "movies")
    popular = popularity.popular_catalog(ratings, movies, min_ratings)
    return Output(spark, output).replace("popular_movies", popular)


def movie_rating_stats(spark: SparkSession, source: str) -> DataFrame:
    """Rank all rated movies by row count, then mean rating, and include distinct user counts."""
    num_users = F.count_distinct("user_id").alias("num_users")
    stats = popularity.movie_stats(read_table(spark, source, "ratings"), num_users)
    return popularity.rank_by_popularity(stats, "popularity_rank")


def damped_movie_ranking(
    spark: SparkSession, source: str, prior_weight: float = 50.0
) -> DataFrame:
    """Rank movies by Bayesian average, shrinking those with few raters towards the global mean."""
    ratings, movies = read_tables(spark, source, "ratings", "movies")
    return popularity.damped_ranking(
        history.highest_ratings(ratings), movies, prior_weight
    )


def popularity_history(
    spark: SparkSession, source: str, min_ratings: int = defaults.MIN_RATINGS
) -> DataFrame:
    """Compute each movie's cumulative rating count and mean by month.

    Flags the month in which the count first reaches ``min_ratings``.
    """
    return popularity.monthly_history(read_table(spark, source, "ratings"), min_ratings)


def approx_hit_movies(
    spark: SparkSession, source: str, min_share: float = 0.005
) -> DataFrame:
    """Find hot keys in the rating history: movies with at least ``min_share`` of all rows.

    The counts are exact because counting per movie takes a single scan, just as a sketch would.
    """
    return popularity.heavy_hitter_movies(
        read_table(spark, source, "ratings"), min_share
    )


def approx_activity_quantiles(
    spark: SparkSession,
    source: str,
    percentiles: tuple[int, ...] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of activity per user and per movie, to help choose thresholds."""
    return profiles.activity_quantiles(
        read_table(spark, source, "ratings"), percentiles
    )


def user_rating_profiles(
    spark: SparkSession,
    source: str,
    established_from: int = defaults.MIN_ESTABLISHED_MOVIES,
) -> DataFrame:
    """Return one row per user with rating counts, time range, mean and standard deviation."""
    return profiles.user_rating_stats(
        read_table(spark, source, "ratings"), established_from
    )


def user_genre_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate each user's ratings by genre, ranking genres by movie count, then mean rating."""
    ratings, movies = read_tables(spark, source, "ratings", "movies")
    return profiles.user_genre_stats(history.highest_ratings(ratings), movies)


def genre_yearly_trend(spark: SparkSession, source: str) -> DataFrame:
    """Report year-over-year rating activity by genre and release decade."""
    return profiles.genre_trends(*read_tables(spark, source, "ratings", "movies"))


def approx_genre_audience(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct users per genre with sketches, by year and for all time."""
    return profiles.genre_audience(*read_tables(spark, source, "ratings", "movies"))


def movie_top_tags(spark: SparkSession, source: str, num_tags: int = 5) -> DataFrame:
    """Return each movie's top tags, with the mean rating from the users who applied each tag."""
    return profiles.top_tags(
        *read_tables(spark, source, "movie_tags", "ratings"), num_tags
    )

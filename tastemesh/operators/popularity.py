"""Movie popularity statistics: rating counts and average ratings.

All operators aggregate by movie first, so hot keys are partially aggregated before any shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemesh import defaults
from tastemesh.functions.dates import utc_date
from tastemesh.functions.ratings import nan_to_null
from tastemesh.functions.scores import quantize_score
from tastemesh.operators.ordering import number_rows
from tastemesh.sources.scratch import materialize_and_measure


def popularity_order() -> list[Column]:
    """Return the sort keys: rating count and average rating descending, then movie ID ascending."""
    return [F.desc("num_ratings"), F.desc_nulls_last("avg_rating"), F.asc("movie_id")]


def rating_totals() -> list[Column]:
    """Return additive aggregates: row count, non-missing rating count and rating sum."""
    return [
        F.count("*").alias("num_ratings"),
        F.count(nan_to_null()).alias("num_known"),
        F.coalesce(F.sum(nan_to_null()), F.lit(0.0)).alias("total"),
    ]


def mean_of_totals() -> Column:
    """Compute the average rating from ``rating_totals``, or null if all ratings are missing."""
    return F.try_divide("total", "num_known").alias("avg_rating")


def movie_stats(ratings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the row count and average rating per movie. Missing ratings only affect the count."""
    return ratings.groupBy("movie_id").agg(
        F.count("*").alias("num_ratings"),
        *extra_aggs,
        F.avg(nan_to_null()).alias("avg_rating")
    )


def filter_min_ratings(
    stats: DataFrame, min_ratings: int = defaults.MIN_RATINGS
) -> DataFrame:
    """Keep movies with at least ``min_ratings`` ratings."""
    return stats.where(F.col("num_ratings") >= min_ratings)


def popular_catalog(
    ratings: DataFrame, movies: DataFrame, min_ratings: int = defaults.MIN_RATINGS
) -> DataFrame:
    """Return the catalog rows of popular movies, with ``avg_rating`` and ``num_ratings``."""
    stats = filter_min_ratings(movie_stats(ratings), min_ratings)
    return movies.join(
        stats.select("movie_id", "avg_rating", "num_ratings"), "movie_id"
    )


def rank_by_popularity(stats: DataFrame, rank_col: str) -> DataFrame:
    """Rank all movies by popularity, starting at 1, and return the materialized result."""
    ranked, _ = number_rows(stats, popularity_order(), rank_col)
    return ranked


def damped_ranking(
    cells: DataFrame, movies: DataFrame, prior_weight: float
) -> DataFrame:
    """Rank catalog movies by Bayesian average, weighting the global mean by ``prior_weight``."""
    totals, metrics = materialize_and_measure(
        cells.groupBy("movie_id").agg(*rating_totals()),
        mean=F.try_divide(F.sum("total"), F.sum("num_known")),
    )
    prior = F.lit(metrics["mean"]).cast("double") * prior_weight
    scored = movies.join(totals, "movie_id").select(
        "movie_id",
        "title",
        F.col("num_known").alias("num_raters"),
        mean_of_totals(),
        ((F.col("total") + prior) / (F.col("num_known") + prior_weight)).alias(
            "damped_rating"
        ),
        "imdb_score",
    )
    ranked, _ = number_rows(
        scored, [quantize_score("damped_rating").desc(), "movie_id"], "rank"
    )
    return ranked


def monthly_history(
    ratings: DataFrame, min_ratings: int = defaults.MIN_RATINGS
) -> DataFrame:
    """Compute each movie's cumulative rating count and average for every month it was rated."""
    month = F.trunc(utc_date(F.col("rated_epoch")), "month").alias("month_start")
    window = Window.partitionBy("movie_id").orderBy("month_start")
    cumulative = {
        name: F.sum(name).over(window) for name in ("num_ratings", "num_known", "total")
    }
    return (
        ratings.groupBy("movie_id", month)
        .agg(*rating_totals())
        .withColumn("added", F.col("num_ratings"))
        .withColumns(cumulative)
        .select(
            "movie_id",
            "month_start",
            "added",
            "num_ratings",
            mean_of_totals(),
            crossed_threshold(min_ratings).alias("became_popular"),
        )
    )


def add_to_totals(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Add incremental ``rating_totals`` to the stored totals, returning only updated movies.

    ``added`` counts the rows a movie has gained since the historical baseline.
    """
    matched = stored.join(updates, "movie_id", "left_semi")
    return (
        matched.unionByName(updates.withColumn("added", F.col("num_ratings")))
        .groupBy("movie_id")
        .agg(
            *(F.sum(name).alias(name) for name in stored.columns if name != "movie_id")
        )
    )


def history_totals(ratings: DataFrame) -> DataFrame:
    """Compute historical ``rating_totals`` per movie as the baseline for ``add_to_totals``."""
    return ratings.groupBy("movie_id").agg(
        *rating_totals(), F.lit(0).cast("bigint").alias("added")
    )


def crossed_threshold(min_ratings: int) -> Column:
    """Check whether the ``added`` ratings made ``num_ratings`` reach the threshold."""
    count = F.col("num_ratings")
    return (count - F.col("added") < min_ratings) & (count >= min_ratings)


def heavy_hitter_movies(ratings: DataFrame, min_share: float) -> DataFrame:
    """Return the movies that account for at least ``min_share`` of all rating rows."""
    counts = ratings.groupBy("movie_id").agg(F.count("*").alias("num_ratings"))
    counts, metrics = materialize_and_measure(counts, rows=F.sum("num_ratings"))
    counts = counts.withColumn("total_rows", F.lit(metrics["rows"]).cast("bigint"))
    return counts.where(F.col("num_ratings") / F.col("total_rows") >= min_share)

"""Cleaning, appending and data quality checks for the rating history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.ratings import is_in_rating_range, is_half_star, nan_to_null
from tastemesh.operators.vectors import pack_highest_ratings
from tastemesh.sources.scratch import materialize


def rating_triples(ratings: DataFrame) -> DataFrame:
    """Select the user, movie and rating columns, matching the schema of visitor ratings."""
    return ratings.select("user_id", "movie_id", "rating")


def distinct_users(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``user_id`` values."""
    return ratings.select("user_id").distinct()


def highest_ratings(
    ratings: DataFrame,
    owner: str = "user_id",
    packed: bool = False,
    num_rows: int | None = None,
) -> DataFrame:
    """Return the rating matrix cells: the highest in-range rating per ``owner`` and movie.

    The result is partitioned by ``owner``, so packing or counting by that key needs no further
    shuffle. Setting ``packed`` returns one row per owner, which is cheaper than packing afterwards.
    In that case, an estimated ``num_rows`` avoids counting the ratings.
    """
    if packed:
        return pack_highest_ratings(ratings, owner, num_rows=num_rows)
    partitioned = ratings.where(is_in_rating_range()).repartition(owner)
    return partitioned.groupBy(owner, "movie_id").agg(F.max("rating").alias("rating"))


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest in-range rating per user and movie, breaking ties by highest rating."""
    return (
        ratings.where(is_in_rating_range())
        .groupBy("user_id", "movie_id")
        .agg(F.max(F.struct("rated_epoch", "rating")).alias("latest"))
        .select("user_id", "movie_id", "latest.rating", "latest.rated_epoch")
    )


def rebalance_by_user(ratings: DataFrame) -> DataFrame:
    """Co-locate each user's rows before an aggregation whose output is much wider than a rating.

    Unlike a plain repartition, a rebalance lets Spark split skewed partitions.
    """
    return ratings.hint("rebalance", "user_id")


def filter_by_users(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Return all ratings by the given users."""
    return ratings.join(users, "user_id", "left_semi")


def filter_established_users(cells: DataFrame, min_movies: int) -> DataFrame:
    """Keep rows of users with at least ``min_movies`` movies, given one row per user and movie."""
    users = cells.groupBy("user_id").count().where(F.col("count") >= min_movies)
    return filter_by_users(cells, materialize(users.select("user_id")))


def next_user_id() -> Column:
    """Return an aggregate expression for the maximum ``user_id`` plus 1, or 0 if there is none."""
    return F.coalesce(F.max("user_id") + 1, F.lit(0))


def append_ratings(history: DataFrame, visitor_ratings: DataFrame) -> DataFrame:
    """Union historical and visitor ratings by column name, tagging each row with its ``origin``."""
    return history.select(F.lit("history").alias("origin"), "*").unionByName(
        visitor_ratings.select(F.lit("visitor").alias("origin"), "*"),
        allowMissingColumns=True,
    )


def impute_mean_rating(ratings: DataFrame) -> DataFrame:
    """Replace null and NaN ratings with the mean rating, and flag them as ``imputed``."""
    mean = ratings.agg(F.avg(nan_to_null())).scalar()
    return ratings.withColumns(
        {"rating": F.coalesce(nan_to_null(), mean), "imputed": nan_to_null().isNull()}
    )


def quality_report(ratings: DataFrame) -> DataFrame:
    """Return a one-row report of size, missing and invalid ratings, duplicates and next user id."""

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    def sum_or_zero(col_name: str) -> Column:
        return F.coalesce(F.sum(col_name), F.lit(0)).alias(col_name)

    pair_stats = (
        ratings.groupBy("user_id", "movie_id", "rating", "rated_epoch")
        .count()
        .groupBy("user_id", "movie_id")
        .agg(
            F.sum("count").alias("num_rows"),
            count_rows_where(F.isnull("rating")).alias("null_ratings"),
            count_rows_where(F.isnan("rating")).alias("nan_ratings"),
            count_rows_where(nan_to_null().isNotNull() & ~is_half_star()).alias(
                "off_scale"
            ),
            F.sum(F.col("count") - 1).alias("repeated_rows"),
        )
    )
    return pair_stats.agg(
        sum_or_zero("num_rows"),
        F.count_distinct("user_id").alias("num_users"),
        F.count_distinct("movie_id").alias("num_movies"),
        sum_or_zero("null_ratings"),
        sum_or_zero("nan_ratings"),
        (F.count_if(pair_stats.null_ratings + pair_stats.nan_ratings > 0) > 0).alias(
            "has_missing"
        ),
        sum_or_zero("off_scale"),
        sum_or_zero("repeated_rows"),
        F.count_if(pair_stats.num_rows > 1).alias("repeated_pairs"),
        next_user_id().alias("next_user_id"),
    )

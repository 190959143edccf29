"""Rating statistics by user, genre and tag."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemesh.functions.dates import utc_date
from tastemesh.functions.ratings import is_in_rating_range, rating_stddev
from tastemesh.functions.text import lower_case, distinct_genres, extract_release_year
from tastemesh.operators.genres import movie_genres
from tastemesh.operators.history import highest_ratings
from tastemesh.operators.joins import broadcast_if_small
from tastemesh.operators.ordering import top_k
from tastemesh.operators.tiles import choose_num_partitions
from tastemesh.sources.scratch import materialize_and_measure

# Target number of ratings per partition before exploding by genre.
PARTITION_ROWS = 500_000

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def user_rating_stats(ratings: DataFrame, established_threshold: int) -> DataFrame:
    """Compute each user's row count, time range and statistics over valid, deduplicated ratings."""
    cells = ratings.groupBy("user_id", "movie_id").agg(
        F.count("*").alias("rows"),
        F.min("rated_epoch").alias("first"),
        F.max("rated_epoch").alias("last"),
        F.max(F.when(is_in_rating_range(), F.col("rating"))).alias("rating"),
    )
    return cells.groupBy("user_id").agg(
        F.sum("rows").alias("num_rows"),
        F.min("first").alias("first_epoch"),
        F.max("last").alias("last_epoch"),
        F.count("rating").alias("num_movies"),
        F.avg("rating").alias("avg_rating"),
        rating_stddev("rating").alias("stddev_rating"),
        (F.count("rating") >= established_threshold).alias("established"),
    )


def user_genre_stats(cells: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute movie count, average rating, share of the user's movies and rank per user and genre.

    Every rating is also counted under a null genre, which gives the user's total without a second
    pass. The windows run over one row per user and genre. Ratings are repartitioned by user into
    bounded partitions before exploding by genre, so no further shuffle is needed.
    """
    cells, metrics = materialize_and_measure(cells, rows=F.count("*"))
    num_partitions = choose_num_partitions(
        cells.sparkSession, metrics["rows"], PARTITION_ROWS
    )
    genre_lookup = broadcast_if_small(
        movies.select("movie_id", distinct_genres().alias("named"))
    )
    genres = F.array_append(F.coalesce("named", F.array()), F.lit(None).cast("string"))
    user_window = Window.partitionBy("user_id")
    rank_window = user_window.orderBy(
        F.desc("num_movies"), F.desc("avg_rating"), "genre"
    )
    return (
        cells.repartition(num_partitions, "user_id")
        .join(genre_lookup, "movie_id", "left")
        .withColumn("genre", F.explode(genres))
        .groupBy("user_id", "genre")
        .agg(F.count("*").alias("num_movies"), F.avg("rating").alias("avg_rating"))
        .withColumn(
            "share", F.col("num_movies") / F.max("num_movies").over(user_window)
        )
        .where(F.isnotnull("genre"))
        .withColumn("rank", F.row_number().over(rank_window))
    )


def genre_trends(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute rating count, distinct users and average by genre, release decade and rating year."""
    decade = (extract_release_year() - extract_release_year() % 10).alias(
        "release_decade"
    )
    window = Window.partitionBy("genre", "release_decade").orderBy("rated_year")
    prev_year_count = F.coalesce(
        F.sum("num_ratings").over(window.rangeBetween(-1, -1)), F.lit(0)
    )
    return (
        ratings.where(is_in_rating_range())
        .withColumn("rated_year", _rated_year())
        .join(movie_genres(movies, decade), "movie_id")
        .groupBy("genre", "release_decade", "rated_year")
        .agg(
            F.count("*").alias("num_ratings"),
            F.count_distinct("user_id").alias("num_users"),
            F.avg("rating").alias("avg_rating"),
        )
        .withColumn("count_change", F.col("num_ratings") - prev_year_count)
    )


def genre_audience(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count rows and approximate distinct users per genre, by year and for ``period`` "all".

    Only the yearly HyperLogLog sketches are shuffled. Their union gives the all-time estimate.
    """
    return (
        ratings.withColumn("year", _rated_year())
        .join(movie_genres(movies), "movie_id")
        .groupBy("genre", "year")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("user_id", _SKETCH_BITS).alias("users"),
        )
        .withColumn(
            "period", F.explode(F.array(F.col("year").cast("string"), F.lit("all")))
        )
        .groupBy("genre", "period")
        .agg(
            F.sum("rows").alias("num_ratings"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("num_users"),
        )
    )


def activity_quantiles(ratings: DataFrame, percentiles: tuple[int, ...]) -> DataFrame:
    """Compute approximate percentiles of the row count per user and per movie."""
    user_counts, movie_counts = (
        ratings.groupBy(f"{entity}_id")
        .count()
        .select(F.lit(entity).alias("entity"), "count")
        for entity in ("user", "movie")
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        user_counts.unionByName(movie_counts)
        .groupBy("entity")
        .agg(
            F.count("*").alias("num_entities"),
            F.percentile_approx("count", probabilities, _QUANTILE_ACCURACY).alias(
                "values"
            ),
        )
        .select("*", F.posexplode("values").alias("index", "num_ratings"))
        .select(
            "entity",
            F.lit(list(percentiles))[F.col("index")].alias("percentile"),
            "num_entities",
            "num_ratings",
        )
    )


def top_tags(tags: DataFrame, ratings: DataFrame, n: int) -> DataFrame:
    """Return each movie's top ``n`` tags by user count, with those users' average rating of it."""
    normalized_tags = tags.select(
        "user_id", "movie_id", lower_case(F.trim("tag")).alias("tag")
    )
    tagger_ratings = highest_ratings(
        ratings.join(tags, ["user_id", "movie_id"], "left_semi")
    )
    tag_stats = (
        normalized_tags.where(F.col("tag") != "")
        .distinct()
        .join(tagger_ratings, ["user_id", "movie_id"], "left")
        .groupBy("movie_id", "tag")
        .agg(F.count("*").alias("num_users"), F.avg("rating").alias("avg_rating"))
    )
    ranked = top_k(tag_stats, ["movie_id"], [F.desc("num_users"), "tag"], n)
    return ranked.select("movie_id", "rank", "tag", "num_users", "avg_rating")


def _rated_year() -> Column:
    return F.year(utc_date(F.col("rated_epoch")))

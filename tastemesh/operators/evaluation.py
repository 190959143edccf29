"""Offline evaluation metrics for the neighbourhood recommenders."""

from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemesh.functions.draws import wins_with_chance
from tastemesh.functions.scores import quantize_score, rmse
from tastemesh.operators.neighbours import UserIndex
from tastemesh.operators.ordering import top_k
from tastemesh.operators.recommend import exclude_seen, neighbour_movie_scores
from tastemesh.sources.scratch import materialize


def compute_exposure(
    recommendations: DataFrame, pool: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return each catalog movie's recommendation counts, average rank and number of raters."""
    exposure = recommendations.groupBy("movie_id").agg(
        F.count("*").alias("times_listed"),
        F.count_if(F.col("rank") == 1).alias("times_first"),
        F.avg("rank").alias("avg_rank"),
    )
    rater_counts = pool.groupBy("movie_id").agg(F.count("*").alias("num_raters"))
    return (
        movies.select("movie_id")
        .join(exposure, "movie_id", "left")
        .join(rater_counts, "movie_id", "left")
        .fillna(0, ["times_listed", "times_first", "num_raters"])
    )


def evaluate_leave_one_out(
    index: UserIndex, targets: DataFrame, k: int, n: int
) -> DataFrame:
    """Hold out each target's highest rated movie and report where the recommender ranks it.

    The rank is one plus the number of movies ahead of it, counted directly from the scores.
    """
    top_rated = F.min(F.struct((-F.col("rating")).alias("order"), "movie_id", "rating"))
    holdout = materialize(
        targets.groupBy("target_id")
        .agg(top_rated.alias("favourite"), F.count("*").alias("movies"))
        .where(F.col("movies") > 1)
        .select("target_id", "favourite.movie_id", "favourite.rating")
    )
    train_ratings = materialize(
        exclude_seen(targets.join(holdout, "target_id", "left_semi"), holdout)
    )
    scores = neighbour_movie_scores(index, index.nearest(train_ratings, k))
    sort_key = F.struct((-quantize_score("score")).alias("order"), "movie_id")
    is_holdout = F.col("movie_id") == F.col("hidden_id")
    target_window = Window.partitionBy("target_id")
    holdout_sort_key = F.struct(
        (-quantize_score("predicted")).alias("order"), "hidden_id"
    )
    ranks = (
        exclude_seen(scores, train_ratings)
        .join(holdout.selectExpr("target_id", "movie_id AS hidden_id"), "target_id")
        .withColumn(
            "predicted", F.max(F.when(is_holdout, F.col("score"))).over(target_window)
        )
        .where(F.isnotnull("predicted"))
        .groupBy("target_id", "predicted")
        .agg(F.count_if(sort_key <= holdout_sort_key).cast("int").alias("rank"))
    )
    is_hit = F.coalesce(F.col("rank") <= n, F.lit(False))
    return holdout.join(ranks, "target_id", "left").withColumn("hit", is_hit)


def holdout_summary(results: DataFrame) -> DataFrame:
    """Compute hit rate, prediction coverage and RMSE from ``evaluate_leave_one_out`` results."""
    return results.agg(
        F.count("*").alias("num_visitors"),
        F.avg(F.col("hit").cast("int")).alias("hit_rate"),
        F.avg(F.isnotnull("predicted").cast("int")).alias("share_predicted"),
        rmse(F.col("predicted")).alias("rmse"),
    )


def neighbour_agreement(
    target_ids: DataFrame, cosine: DataFrame, pearson: DataFrame
) -> DataFrame:
    """Return both neighbour set sizes, their overlap and their Jaccard index per ``target_id``."""
    join_keys = ["target_id", "other_id"]
    all_neighbours = cosine.select(*join_keys, F.lit(True).alias("cosine")).join(
        pearson.select(*join_keys, F.lit(True).alias("pearson")), join_keys, "full"
    )
    num_common = F.count_if(F.col("cosine") & F.col("pearson"))
    return (
        target_ids.join(all_neighbours, "target_id", "left")
        .groupBy("target_id")
        .agg(
            F.count("cosine").alias("num_cosine"),
            F.count("pearson").alias("num_pearson"),
            num_common.alias("num_common"),
            F.try_divide(num_common, F.count("other_id")).alias("jaccard"),
        )
    )


def compare_pool_sizes(
    pool: DataFrame,
    targets: DataFrame,
    target_ids: DataFrame,
    sample_percents: tuple[int, ...],
    k: int,
    seed: int,
) -> DataFrame:
    """Compute each target's neighbour statistics for samples of the pool and for the full pool.

    The samples are nested, so each user is searched once, in the bucket of the smallest sample that
    contains them. A sample's neighbours are the top ``k`` across its buckets.
    """
    boundaries = sorted({*sample_percents, 100})
    index, bucket_results = UserIndex(pool), []
    for lower, upper in pairwise([0, *boundaries]):
        in_lower, in_upper = (
            wins_with_chance(percent / 100, seed, "user_id")
            for percent in (lower, upper)
        )
        bucket_neighbours = UserIndex(
            index.users.table.where(in_upper & ~in_lower)
        ).nearest(targets, k)
        bucket_results.append(
            bucket_neighbours.drop("rank").withColumn("ring", F.lit(upper))
        )
    pool_percent = F.explode(F.lit(boundaries)).alias("pool_percent")
    candidates = reduce(DataFrame.unionByName, bucket_results).select("*", pool_percent)
    candidates = candidates.where(F.col("ring") <= F.col("pool_percent"))
    group_keys = ["target_id", "pool_percent"]
    sort_order = [quantize_score("similarity").desc(), "other_id"]
    neighbours = materialize(top_k(candidates, group_keys, sort_order, k))

    full_pool_neighbours = neighbours.where(F.col("pool_percent") == 100).select(
        "target_id", "other_id", F.lit(True).alias("in_full")
    )
    neighbour_stats = (
        neighbours.join(full_pool_neighbours, ["target_id", "other_id"], "left")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("num_neighbours"),
            F.avg("similarity").alias("avg_similarity"),
            F.count("in_full").alias("num_in_full"),
        )
    )
    grouped_ratings = index.ratings_by_target(neighbours, "pool_percent").groupBy(
        *group_keys
    )
    return (
        target_ids.select("target_id", pool_percent)
        .join(neighbour_stats, group_keys, "left")
        .join(
            grouped_ratings.agg(F.count_distinct("movie_id").alias("num_candidates")),
            group_keys,
            "left",
        )
        .fillna(0, ["num_neighbours", "num_candidates", "num_in_full"])
        .select(
            *group_keys,
            "num_neighbours",
            "avg_similarity",
            "num_candidates",
            "num_in_full"
        )
    )

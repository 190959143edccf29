"""Non-personalised recommenders, used as baselines for the personalised ones.

All rows count, including duplicates. Missing ratings are imputed with the mean over the pool and
the current visitor. Only that mean distinguishes visitors, so each operator first prunes to the
candidates that could rank for any visitor and joins the visitors only to those.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.arrays import long_array
from tastemesh.functions.ratings import nan_to_null
from tastemesh.functions.scores import SCORE_SCALE
from tastemesh.operators.history import distinct_users
from tastemesh.operators.neighbours import exclude_self, top_k_neighbours
from tastemesh.operators.ordering import top_k
from tastemesh.operators.recommend import top_n_movies
from tastemesh.sources.scratch import materialize, materialize_and_measure


def value_neighbours(pool: DataFrame, visitors: DataFrame, k: int) -> DataFrame:
    """Return each visitor's ``k`` nearest users by mean cosine similarity of individual ratings.

    The cosine of two scalars is the product of their signs. The mean over all row pairs is thus the
    product of the two mean signs. If all ratings are positive, users tie and rank by lowest id.
    """
    fill_sign = F.signum("fill").cast("int")
    targets = _visitor_fill_values(pool, visitors).where(F.isnotnull("fill"))
    targets = targets.withColumn("own_sign", _imputed_mean("signs", fill_sign))
    # Visitors in the same sign group rank all users identically. There are at most nine groups.
    sign_group = F.struct(
        fill_sign.alias("fill"), F.signum("own_sign").cast("int").alias("direction")
    )
    targets, metrics = materialize_and_measure(
        targets.select("target_id", "own_sign", sign_group.alias("kind")),
        kinds=F.collect_set("kind"),
        weakest=F.min(F.nullif(F.abs("own_sign"), F.lit(0.0))),
    )
    sign_groups = F.array(*(F.struct(*map(F.lit, group)) for group in metrics["kinds"]))
    users = (
        pool.groupBy(F.col("user_id").alias("other_id"))
        .agg(*_row_totals())
        .withColumn(
            "kind",
            F.explode(sign_groups.cast("array<struct<fill: int, direction: int>>")),
        )
        .withColumn("sign", _imputed_mean("signs", F.col("kind.fill")))
        .withColumn("merit", F.col("sign") * F.col("kind.direction"))
    )
    users = top_k(users, ["kind", "merit"], ["other_id"], k + 1).drop("rank")
    # Scores within this margin can still tie after scaling by a visitor's mean sign and rounding.
    tie_margin = 2 / SCORE_SCALE / (metrics["weakest"] or 1)
    candidates = _prune_by_score_bounds(
        users, "kind", F.col("merit"), F.col("merit") + tie_margin, k + 1
    )
    # Adding zero turns -0.0 into 0.0.
    similarity = (F.col("own_sign") * F.col("sign") + 0.0).alias("similarity")
    pairs = targets.join(candidates, "kind").select(
        "target_id", "other_id", similarity, "num_rows"
    )
    return top_k_neighbours(exclude_self(pairs), k)


def lowest_id_recommendations(
    pool: DataFrame, visitors: DataFrame, k: int, n: int
) -> DataFrame:
    """Return each visitor's top ``n`` movies from the ``k`` other users with the lowest ids."""
    lowest_ids = [
        row.user_id for row in distinct_users(pool).orderBy("user_id").take(k + 1)
    ]
    id_array = long_array(lowest_ids)
    # Exclude the visitor's own id from the k + 1 lowest, or the last id if theirs is not present.
    visitor_position = F.array_position(id_array, F.col("target_id"))
    excluded_position = F.when(visitor_position > 0, visitor_position).otherwise(k + 1)
    targets, fill_bounds = materialize_and_measure(
        _visitor_fill_values(pool, visitors).select(
            "target_id", "fill", excluded_position.alias("left_out")
        ),
        lowest=F.min("fill"),
        highest=F.max("fill"),
    )
    movies = (
        pool.where(F.col("user_id").isin(lowest_ids))
        .withColumn("left_out", F.explode(F.sequence(F.lit(1), F.lit(k + 1))))
        .where(F.array_position(id_array, F.col("user_id")) != F.col("left_out"))
        .groupBy("left_out", "movie_id")
        .agg(*_row_totals())
    )
    # Movies with equal totals tie for every visitor, so only their lowest ids can reach the top n.
    tie_keys = ["left_out", "total", "num_missing", "num_rows"]
    movies = top_k(movies, tie_keys, ["movie_id"], n).drop("rank")
    min_score = _imputed_mean("total", F.lit(fill_bounds["lowest"] or 0.0))
    max_score = (
        _imputed_mean("total", F.lit(fill_bounds["highest"] or 0.0)) + 2 / SCORE_SCALE
    )
    scores = targets.join(
        _prune_by_score_bounds(movies, "left_out", min_score, max_score, n), "left_out"
    ).withColumns(
        {"score": _imputed_mean("total", F.col("fill")), "support": F.col("num_rows")}
    )
    return top_n_movies(scores, n)


def _row_totals() -> list[Column]:
    return [
        F.count("*").alias("num_rows"),
        F.count_if(nan_to_null().isNull()).alias("num_missing"),
        F.coalesce(F.sum(nan_to_null()), F.lit(0.0)).alias("total"),
        F.coalesce(F.sum(F.signum(nan_to_null())), F.lit(0.0)).alias("signs"),
    ]


def _imputed_mean(sum_col: str, fill_value: Column) -> Column:
    return (F.col(sum_col) + F.col("num_missing") * fill_value) / F.col("num_rows")


def _visitor_fill_values(pool: DataFrame, visitors: DataFrame) -> DataFrame:
    """Return each visitor's row totals and ``fill``, the mean used to impute missing ratings."""
    pool_totals = pool.agg(*_row_totals()).first()
    num_observed = (
        F.col("num_rows")
        - F.col("num_missing")
        + (pool_totals.num_rows - pool_totals.num_missing)
    )
    visitor_totals = visitors.groupBy(F.col("user_id").alias("target_id")).agg(
        *_row_totals()
    )
    return visitor_totals.withColumn(
        "fill", F.try_divide(F.col("total") + pool_totals.total, num_observed)
    )


def _prune_by_score_bounds(
    df: DataFrame, group_col: str, min_score: Column, max_score: Column, k: int
) -> DataFrame:
    """Keep rows whose ``max_score`` reaches the ``k``-th highest ``min_score`` in their group."""
    df = materialize(df)
    top_rows = top_k(df, [group_col], [min_score.desc()], k)
    thresholds = top_rows.groupBy(group_col).agg(F.min(min_score).alias("bar"))
    return materialize(
        df.join(thresholds, group_col).where(max_score >= F.col("bar")).drop("bar")
    )

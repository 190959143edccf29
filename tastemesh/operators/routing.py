"""Route candidate users to batches of targets, pruning users that cannot be neighbours.

Sort a target's movies from most to least rated. If a user's rarest shared movie is ``m``, their
score is bounded by assuming the maximum rating on ``m`` and all earlier movies. To meet the
target's similarity threshold (``floor``), their vector norm must not exceed a bound (``reach``).
A movie is essential if any user is within its bound, which is rare for popular movies. Targets are
batched by essential movie, so users are replicated only to the batches for movies they rated.
A popular movie's batches are split by ``reach``, which spreads the hot key and prunes high-norm
users from most of them.

With only a few batches, routing keys are skipped and each target goes to the shards within its
norm bound.
"""

import math
from collections.abc import Callable
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemesh.functions.arrays import array_of, long_array
from tastemesh.functions.ratings import HIGHEST_RATING
from tastemesh.functions.scores import SCORE_SCALE
from tastemesh.operators.ordering import running_sum
from tastemesh.operators.tiles import explode_partition_ids, hash_partition_id
from tastemesh.operators.vectors import explode_ratings, vector_norm
from tastemesh.sources.scratch import materialize, materialize_and_measure

# A target with more essential movies than this is routed once, under a catch-all key shared by all
# users. Keys are skipped below this many batches, since a user would be sent to as many anyway.
MOST_KEYS = 8


class Routes(NamedTuple):
    """Packed target and user vectors, replicated to each assigned ``tile``."""

    targets: DataFrame
    users: DataFrame
    num_tiles: int


def route_by_essential_movie(
    targets: DataFrame,
    users: DataFrame,
    get_rater_counts: Callable[[], DataFrame],
    batch_load: int,
    shard_rows: int,
) -> Routes:
    """Assign tiles so each target is co-located with every user that could meet its ``floor``.

    Targets need a ``load`` column. Users need ``length`` (vector norm) and ``shard``, with shards
    numbered by ascending norm. ``get_rater_counts`` returns a ``count`` per movie and is only
    called when routing by key.
    """
    rating_sum = F.aggregate("stars", F.lit(0.0), lambda acc, x: acc + x)
    # Materialize the norm bound, or Spark recomputes it for every shard it is compared with.
    targets = targets.withColumn("reach", _max_user_length(rating_sum))
    targets, metrics = materialize_and_measure(targets, load=F.sum("load"))
    if (metrics["load"] or 0) < MOST_KEYS * batch_load:
        return _route_by_length_bound(targets, users, batch_load)
    (min_norm,) = users.agg(F.min("length")).first()
    keys = materialize(_essential_keys(targets, get_rater_counts(), min_norm))
    cumulative = running_sum(
        keys, [], ["key", "reach", "target_id"], F.col("load"), "batch"
    )
    keys = materialize(
        cumulative.withColumn("batch", F.floor(F.col("batch") / batch_load))
    )
    batch_bounds = materialize(
        keys.groupBy("batch", "key").agg(F.max("reach").alias("reach"))
    )

    user_keys = F.transform(
        F.array_append("movies", F.lit(None)), lambda movie: F.xxhash64(movie)
    )
    candidates = materialize(
        users.select(
            "user_id", "length", "num_ratings", F.explode(user_keys).alias("key")
        )
        .join(batch_bounds, "key")
        .where(F.col("length") <= F.col("reach"))
        .select("batch", "user_id", "num_ratings")
        .distinct()
    )
    num_shards = F.col("shards")
    sizes = candidates.groupBy("batch").agg(
        F.ceil(F.sum("num_ratings") / shard_rows).alias("shards")
    )
    layout, metrics = materialize_and_measure(
        running_sum(sizes, [], ["batch"], num_shards, "end"), tiles=F.max("end")
    )

    tile = (F.col("end") - num_shards + F.col("shard")).alias("tile")
    batched = keys.select("batch", "target_id").distinct().join(layout, "batch")
    target_tiles = batched.withColumn(
        "shard", explode_partition_ids(num_shards)
    ).select("target_id", tile)
    sharded = candidates.join(layout, "batch").withColumn(
        "shard", hash_partition_id("user_id", num_shards)
    )
    return Routes(
        targets.join(target_tiles, "target_id"),
        users.join(sharded.select("user_id", tile), "user_id"),
        metrics["tiles"] or 1,
    )


def _route_by_length_bound(
    targets: DataFrame, users: DataFrame, batch_load: int
) -> Routes:
    """Allocate each shard one tile per batch of targets routed to it, without joining vectors.

    Only one norm and one load per shard are collected to the driver.
    """
    min_norms = dict(users.groupBy("shard").agg(F.min("length")).collect())
    shards = range(min(min_norms, default=0), max(min_norms, default=0) + 1)
    norms = (min_norms.get(shard, math.inf) for shard in reversed(shards))
    suffix_min_norms = array_of(f"'{norm}'" for norm in accumulate(norms, min))
    num_eligible_shards = F.size(
        F.filter(suffix_min_norms, lambda norm: norm <= F.col("reach"))
    )
    targets = targets.withColumn("reached", num_eligible_shards)

    load_by_count = dict(targets.groupBy("reached").agg(F.sum("load")).collect())
    loads = list(
        accumulate(load_by_count.get(count, 0) for count in range(len(shards), 0, -1))
    )
    batch_counts = [
        math.ceil(load / batch_load) if shard in min_norms else 0
        for shard, load in zip(shards, reversed(loads))
    ]
    num_batches, offset = (
        F.get(long_array(values), F.col("place").cast("int"))
        for values in (batch_counts, accumulate(batch_counts, initial=0))
    )
    target_shards = targets.where(F.col("reached") > 0).withColumn(
        "place", explode_partition_ids(F.col("reached"))
    )
    candidates = users.withColumn("place", F.col("shard") - shards.start).where(
        num_batches > 0
    )
    return Routes(
        target_shards.where(num_batches > 0).withColumn(
            "tile", offset + hash_partition_id("target_id", num_batches)
        ),
        candidates.withColumn(
            "tile", F.explode(F.sequence(offset, offset + num_batches - 1))
        ),
        sum(batch_counts) or 1,
    )


def _max_user_length(stars: Column) -> Column:
    """Return the largest user norm that can meet ``floor``, given the target's rating sum."""
    min_scaled_score = (F.col("floor") - 2 / SCORE_SCALE) * vector_norm(F.col("size"))
    return F.when(
        min_scaled_score > 0, HIGHEST_RATING * stars / min_scaled_score
    ).otherwise(float("inf"))


def _essential_keys(
    targets: DataFrame, rater_counts: DataFrame, min_norm: float | None
) -> DataFrame:
    window = Window.partitionBy("target_id")
    max_norm = _max_user_length(
        F.sum("rating").over(window.orderBy(F.desc("count"), "movie_id"))
    )
    key = F.xxhash64(F.when(F.count("*").over(window) <= MOST_KEYS, F.col("movie_id")))
    return (
        targets.select(
            "target_id", "load", "floor", "size", "total", "squares", explode_ratings()
        )
        .join(rater_counts, "movie_id")
        .withColumn("reach", max_norm)
        .where(F.col("reach") >= F.lit(min_norm))
        .withColumn("key", key)
        .groupBy("target_id", "load", "key")
        .agg(F.max("reach").alias("reach"))
    )

"""Score movie pairs from the users who rated both movies.

A self-join on user id would emit every pair of every user's movies, so this uses block matrix
multiplication instead. Each user shard is reduced to partial sums per tile of movie pairs, the sums
are tree-aggregated, and each tile is scored and filtered in the task that sums it. To limit skew, a
popular movie is spread across all shards, and a heavy user across one task per tile. The cost is
linear in the number of users.
"""

import math
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.kernels import co_ratings as kernel
from tastemesh.kernels.co_ratings import BlockGrid, PairSelection
from tastemesh.operators.ordering import expand_range, number_rows
from tastemesh.operators.tiles import (
    apply_to_tiles,
    group_by_tile,
    choose_num_partitions,
    hash_partition_id,
)
from tastemesh.sources.scratch import materialize, materialize_and_measure

# Movies per tile side, and ratings per user shard.
TILE_SIDE = 2048
SHARD_ROWS = 2_000_000

# Users with more movies than this are heavy users, whose ratings are split across tasks by tile.
HEAVY_USER_MOVIES = 4096

# Partial sums held in memory at once to score a tile, and merged sequentially by one task.
MAX_PARTIALS = 8
MERGE_FAN_IN = 32

# Above this movie count, use a minimum number of blocks so that scoring runs in parallel.
_SMALL_MOVIE_COUNT = 500
_MIN_BLOCKS = 3


def score_movie_pairs(
    ratings: DataFrame, movies: DataFrame, selection: PairSelection
) -> DataFrame:
    """Score pairs of ``movies``, which must include their moments, and return the selected pairs.

    ``ratings`` must be materialized, with one row per user and movie. A ``top`` selection applies
    per tile, so the caller must re-rank across tiles.
    """
    movies, num_movies = number_rows(movies, ["movie_id"], "number")
    movies = movies.withColumn("number", F.col("number") - 1)
    min_blocks = _MIN_BLOCKS if num_movies > _SMALL_MOVIE_COUNT else 1
    num_blocks = max(math.ceil(num_movies / TILE_SIDE), min_blocks)
    grid = BlockGrid(num_blocks, side=max(math.ceil(num_movies / num_blocks), 1))

    indexed_ratings = ratings.join(
        movies.select("movie_id", "number"), "movie_id", "left"
    )
    is_heavy_user = F.col("movies") > HEAVY_USER_MOVIES
    users, metrics = materialize_and_measure(
        indexed_ratings.groupBy("user_id").agg(F.count("number").alias("movies")),
        users=F.count("*"),
        ratings=F.sum("movies"),
        keen_ratings=F.sum(F.when(is_heavy_user, F.col("movies"))),
    )
    indexed_ratings = indexed_ratings.where(F.isnotnull("number")).select(
        "user_id", "number", "rating"
    )
    num_shards = choose_num_partitions(
        ratings.sparkSession, metrics["ratings"] or 0, SHARD_ROWS
    )
    if metrics["keen_ratings"]:
        heavy_users = materialize(users.where(is_heavy_user))
        num_heavy_shards = math.ceil(metrics["keen_ratings"] / SHARD_ROWS)
        partials = _sum_by_user_shard(
            indexed_ratings.join(heavy_users, "user_id", "left_anti"), num_shards, grid
        ).union(
            _sum_by_shard_and_tile(
                indexed_ratings.join(heavy_users, "user_id", "left_semi"),
                num_heavy_shards,
                grid,
            )
        )
    else:
        partials = _sum_by_user_shard(indexed_ratings, num_shards, grid)

    merged = _tree_merge_partials(partials, num_shards, grid)
    tile_movies = _replicate_to_tiles(movies, grid, "tile")
    score_tile = partial(
        kernel.score_tile, grid=grid, users=metrics["users"], selection=selection
    )
    return apply_to_tiles(
        merged,
        tile_movies,
        F.col("tile"),
        grid.num_tiles,
        score_tile,
        kernel.RESULT_SCHEMA,
    )


def _replicate_to_tiles(df: DataFrame, grid: BlockGrid, tile_col: str) -> DataFrame:
    """Replicate each row to every tile that includes its movie's block, derived from ``number``."""
    movie_block = F.col("number") % grid.blocks
    left = F.least(movie_block, "partner")
    right = F.greatest(movie_block, "partner")
    replicated = expand_range(df, F.lit(0), F.lit(grid.blocks - 1), "partner")
    return replicated.withColumn(
        tile_col, F.shiftright(right * (right + 1), 1) + left
    ).drop("partner")


def _sum_by_user_shard(
    ratings: DataFrame, num_shards: int, grid: BlockGrid
) -> DataFrame:
    sharded = ratings.withColumn("shard", hash_partition_id("user_id", num_shards))
    return _compute_partial_sums(sharded, F.col("shard"), num_shards, grid)


def _sum_by_shard_and_tile(
    ratings: DataFrame, num_shards: int, grid: BlockGrid
) -> DataFrame:
    sharded = ratings.withColumn("shard", hash_partition_id("user_id", num_shards))
    task_id = F.col("shard") * grid.num_tiles + F.col("only_tile")
    return _compute_partial_sums(
        _replicate_to_tiles(sharded, grid, "only_tile"),
        task_id,
        num_shards * grid.num_tiles,
        grid,
    )


def _compute_partial_sums(
    ratings: DataFrame, task_id: Column, num_tasks: int, grid: BlockGrid
) -> DataFrame:
    def aggregate_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return kernel.compute_partial_sums(batches, grid)

    return group_by_tile(ratings, task_id, num_tasks).applyInArrow(
        aggregate_shard, kernel.PARTIAL_SUMS_SCHEMA
    )


def _tree_merge_partials(
    partials: DataFrame, num_shards: int, grid: BlockGrid
) -> DataFrame:
    """Tree-aggregate partial sums until at most ``MAX_PARTIALS`` shards remain per tile."""

    def merge_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return kernel.merge_partials(batches, key[0].as_py(), key[1].as_py(), grid)

    while num_shards > MAX_PARTIALS:
        num_shards = math.ceil(num_shards / MERGE_FAN_IN)
        resharded = partials.withColumn("shard", F.col("shard") % num_shards)
        partials = resharded.groupBy("tile", "shard").applyInArrow(
            merge_group, kernel.PARTIAL_SUMS_SCHEMA
        )
    return partials

"""Linear algebra on DataFrames with one low-dimensional vector per row."""

import math
from collections.abc import Sequence
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.arrays import array_of
from tastemesh.kernels import factors as kernel
from tastemesh.operators.ordering import expand_range, top_k
from tastemesh.operators.tiles import (
    apply_to_tiles,
    choose_num_partitions,
    hash_partition_id,
)
from tastemesh.sources.scratch import materialize_and_measure

# Maximum number of movie vectors and target vectors per task.
BLOCK_MOVIES = 50_000
BATCH_TARGETS = 100_000

# Minimum number of targets that justifies a separate scoring task.
_FEWEST_TARGETS = 500


def gram_matrix(rows: DataFrame, vector: Column, size: int) -> np.ndarray:
    """Sum the vectors' outer products, collecting only the ``size`` x ``size`` result."""
    vectors = rows.select(vector.cast("array<double>").alias("vector"))
    partials = vectors.mapInArrow(kernel.partial_gram, "cell bigint, value double")
    gram = np.zeros(size * size)
    for index, value in partials.groupBy("cell").agg(F.sum("value")).collect():
        gram[index] = value
    return gram.reshape(size, size)


def times_matrix(vector: Column, matrix: np.ndarray) -> Column:
    """Multiply a row vector by a small matrix."""

    @F.arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        return kernel.multiply_by_matrix(vectors, matrix)

    return multiply(vector)


def fit_ridge_per_key(
    rows: DataFrame, keys: Sequence[str], penalties: list[float], shared: np.ndarray
) -> DataFrame:
    """Fit a ridge regression of ``y`` on vector ``x`` per key, with coefficients in ``solution``.

    Penalties are scaled by the key's row count, and ``shared`` is added to every key's Gram matrix.
    Rows with a null ``y`` are ignored, so a key with only such rows gets zero coefficients. The
    normal equations are plain sums, so skewed keys are partially aggregated before the shuffle.
    """
    indices = range(len(penalties))
    products = (
        f"sum(x[{i}] * x[{j}])" for i, j in combinations_with_replacement(indices, 2)
    )
    moments = (f"sum(x[{i}] * y)" for i in indices)

    @F.arrow_udf("array<float>")
    def solve(products: pa.Array, moments: pa.Array, counts: pa.Array) -> pa.Array:
        return kernel.solve_normal_equations(
            products, moments, counts, penalties, shared
        )

    zeros = F.array_repeat(F.lit(0.0), len(indices))
    zero_filled = rows.withColumns(
        {
            "counts": F.isnotnull("y"),
            "x": F.when(F.isnull("y"), zeros).otherwise(F.col("x")),
            "y": F.coalesce("y", F.lit(0.0)),
        }
    )
    equations = zero_filled.groupBy(*keys).agg(
        array_of(products).alias("products"),
        array_of(moments).alias("moments"),
        F.count_if("counts").alias("counts"),
    )
    return equations.select(
        *keys, solve("products", "moments", "counts").alias("solution")
    )


def top_n_by_dot_product(
    targets: DataFrame, num_targets: int, movies: DataFrame, n: int
) -> DataFrame:
    """Return the top ``n`` unseen movies per target, ranked by ``vector`` dot product.

    Each task multiplies a batch of targets by a block of movies and returns only its local top
    ``n``. Cost is linear in the number of targets. Scores are rounded to nine decimals. Movies in
    a target's ``seen`` array are excluded, and extra target columns pass through to the result.
    """
    movies = movies.select("movie_id", "vector")
    movies, metrics = materialize_and_measure(movies, movies=F.count("*"))
    num_blocks = max(math.ceil(metrics["movies"] / BLOCK_MOVIES), 1)
    num_batches = choose_num_partitions(
        targets.sparkSession, num_targets, BATCH_TARGETS, _FEWEST_TARGETS
    )
    block_id = hash_partition_id("movie_id", num_blocks).alias("block")

    batched = targets.withColumn("batch", hash_partition_id("target_id", num_batches))
    target_rows = expand_range(batched, F.lit(0), F.lit(num_blocks - 1), "block")
    movie_rows = expand_range(
        movies.select("*", block_id), F.lit(0), F.lit(num_batches - 1), "batch"
    )
    tile_id = F.col("block") * num_batches + F.col("batch")
    passthrough = targets.drop("target_id", "vector", "seen").schema
    score_tile = partial(kernel.best_movies, n=n, carried=passthrough.names)
    schema = (
        f"{kernel.TOP_MOVIES_SCHEMA}, {passthrough.toDDL()}"
        if passthrough.names
        else kernel.TOP_MOVIES_SCHEMA
    )
    top_movies = apply_to_tiles(
        target_rows, movie_rows, tile_id, num_blocks * num_batches, score_tile, schema
    )
    return (
        top_movies
        if num_blocks == 1
        else top_k(top_movies, ["target_id"], [F.desc("score"), "movie_id"], n)
    )

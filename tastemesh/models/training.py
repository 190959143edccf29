"""Train factor models with alternating least squares (ALS), using one code path at any scale.

Users are hash-partitioned into shards. In each iteration, a shard receives its movies' vectors,
solves for its users, and returns partial sums of each movie's normal equations. This avoids skew:
a popular movie is spread across all shards and yields one row from each. Ids are used directly as
64-bit integers.

Shards are partitioned once and cached, so an iteration shuffles only movie rows, never ratings.
"""

from collections.abc import Callable
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tastemesh.kernels.least_squares import (
    Objective,
    movie_sums,
    solve_movie_factors,
    solve_users,
)
from tastemesh.models.algebra import gram_matrix
from tastemesh.models.factors import FactorModel, FactorSettings
from tastemesh.operators.tiles import (
    group_by_tile,
    cached_by_tile,
    choose_num_partitions,
    hash_partition_id,
)
from tastemesh.operators.vectors import explode_ratings, pack_users
from tastemesh.sources.scratch import (
    IterationScratch,
    materialize,
    materialize_and_measure,
)

# Ratings per user shard, and partial-sum rows per aggregation task. Every shard returns a wide row
# per movie in every iteration, so shards are large and are unpacked in chunks.
SHARD_ROWS = 12_000_000
PART_ROWS = 100_000

_VECTOR_SCHEMA = "offset double, factors array<float>"
_SUMS_SCHEMA = "movie_id bigint, sums binary"


class Trainer:
    """Train models of any rank from flat or packed ratings, materialized once as ``users``."""

    def __init__(self, cells: DataFrame, settings: FactorSettings):
        self._spark = cells.sparkSession
        self._settings = settings
        self.users, metrics = materialize_and_measure(
            pack_users(cells).drop("squares"),
            rows=F.sum("num_ratings"),
            mean=F.sum("total") / F.sum("num_ratings"),
        )
        self._mean = 0.0 if settings.implicit else metrics["mean"] or 0.0
        self._shards = choose_num_partitions(
            self._spark, metrics["rows"] or 0, SHARD_ROWS
        )
        self.users = self.users.drop("total")
        self._shard = hash_partition_id("user_id", self._shards).alias("shard")
        shard_movies = self.users.select(
            self._shard, F.explode("movies").alias("movie_id")
        ).distinct()
        self._needs, metrics = materialize_and_measure(shard_movies, rows=F.count("*"))
        self._parts = choose_num_partitions(self._spark, metrics["rows"], PART_ROWS)

    @property
    def cells(self) -> DataFrame:
        """The materialized ratings, one row per user and movie."""
        return self.users.select("user_id", explode_ratings())

    def train(self, num_factors: int | None = None) -> FactorModel:
        """Train a model. ``num_factors`` defaults to the value in the settings."""
        settings = replace(
            self._settings, num_factors=num_factors or self._settings.num_factors
        )
        movie_factors = self._random_movies(settings)
        scratch = IterationScratch(self._spark)
        with cached_by_tile(self.users, self._shard, self._shards) as shards:
            for _ in range(settings.iterations):
                partial_sums = self._per_shard(
                    shards, movie_factors, settings, movie_sums, _SUMS_SCHEMA
                )
                with scratch.next():
                    movie_factors = materialize(
                        self._solve_movies(partial_sums, settings)
                    )
            schema = f"user_id bigint, {_VECTOR_SCHEMA}"
            user_factors = materialize(
                self._per_shard(shards, movie_factors, settings, solve_users, schema)
            )
        return FactorModel(settings, self._mean, user_factors, movie_factors)

    def _random_movies(self, settings: FactorSettings) -> DataFrame:
        factors = F.transform(
            F.sequence(F.lit(1), F.lit(settings.num_factors)),
            lambda index: F.xxhash64(F.lit(settings.seed), "movie_id", index) / 2.0**64,
        )
        movies = self._needs.select("movie_id").distinct()
        return movies.withColumns({"offset": F.lit(0.0), "factors": factors})

    def _per_shard(
        self,
        shards: GroupedData,
        movie_factors: DataFrame,
        settings: FactorSettings,
        kernel_fn: Callable,
        schema: str,
    ) -> DataFrame:
        objective = self._objective(settings)
        num_factors = settings.num_factors
        gram = np.zeros((num_factors, num_factors))
        if settings.implicit:
            gram = gram_matrix(movie_factors, F.col("factors"), num_factors)

        def process_shard(shard_users: pa.Table, shard_movies: pa.Table) -> pa.Table:
            return kernel_fn(shard_users, shard_movies, objective, gram)

        factors_by_shard = group_by_tile(
            self._needs.join(movie_factors, "movie_id"), F.col("shard"), self._shards
        )
        return shards.cogroup(factors_by_shard).applyInArrow(process_shard, schema)

    def _solve_movies(
        self, partial_sums: DataFrame, settings: FactorSettings
    ) -> DataFrame:
        objective = self._objective(settings)
        # Rows with a null movie_id hold sums shared by all movies, so every partition needs them.
        all_partitions = F.when(
            F.isnull("movie_id"), F.sequence(F.lit(0), F.lit(self._parts - 1))
        )
        movie_partition = F.array(hash_partition_id("movie_id", self._parts))
        partitioned = partial_sums.withColumn(
            "part", F.explode(all_partitions.otherwise(movie_partition))
        )
        return group_by_tile(partitioned, F.col("part"), self._parts).applyInArrow(
            lambda table: solve_movie_factors(table, objective),
            f"movie_id bigint, {_VECTOR_SCHEMA}",
        )

    def _objective(self, settings: FactorSettings) -> Objective:
        confidence = settings.confidence if settings.implicit else None
        num_factors = settings.num_factors
        penalty = settings.penalty
        damping = settings.damping
        return Objective(num_factors, self._mean, penalty, damping, confidence)

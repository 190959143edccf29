"""Pack rating vectors into one row per user or target, and run tiled nearest-neighbour search.

Each row has one entry per distinct movie, so its size is bounded by the catalog, not the history.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh.functions.ratings import is_in_rating_range
from tastemesh.kernels.neighbours import RESULT, nearest_in_tile
from tastemesh.kernels.packing import pack_highest
from tastemesh.operators.tiles import apply_to_tiles, choose_num_partitions
from tastemesh.sources.scratch import materialize_and_measure

# Average number of rating rows that one task sorts and packs, sized to fit in task memory.
PACKING_ROWS = 1_500_000

# Duplicate vectors are handled separately once they exceed this fraction of a table.
_MANY_COPIES = 0.08

# Setting the byte limit to its maximum value disables it.
_BATCHES_BY_ROWS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": 10_000,
    "spark.sql.execution.arrow.maxBytesPerBatch": 2**31 - 1,
}


@dataclass(frozen=True)
class Vectors:
    """A materialized table of packed vectors with a ``fingerprint`` column, and its statistics."""

    table: DataFrame
    count: int
    ratings: int
    has_many_copies: bool

    @classmethod
    def store(cls, rows: DataFrame) -> Self:
        hash_columns = ("movies", "stars", "total", "squares")
        hashes = (
            F.xxhash64(F.lit(salt), *hash_columns).alias(salt)
            for salt in ("low", "high")
        )
        table, metrics = materialize_and_measure(
            rows.withColumn("fingerprint", F.struct(*hashes)),
            count=F.count("*"),
            ratings=F.sum("num_ratings"),
            vectors=F.approx_count_distinct("fingerprint.low", 0.03),
        )
        has_many_duplicates = metrics["vectors"] < (1 - _MANY_COPIES) * metrics["count"]
        return cls(
            table, metrics["count"], metrics["ratings"] or 0, has_many_duplicates
        )


def pack_ratings(cells: DataFrame, owner: str, *aggregates: Column) -> DataFrame:
    """Group by ``owner`` into sorted ``movies``, ``stars``, ``num_ratings`` and any aggregates."""
    sorted_ratings = F.sort_array(F.collect_list(F.struct("movie_id", "rating"))).alias(
        "rated"
    )
    return (
        cells.groupBy(owner)
        .agg(sorted_ratings, F.count("*").alias("num_ratings"), *aggregates)
        .withColumns(
            {"movies": F.col("rated.movie_id"), "stars": F.col("rated.rating")}
        )
        .drop("rated")
    )


def pack_highest_ratings(
    ratings: DataFrame, owner: str, dated: bool = False, num_rows: int | None = None
) -> DataFrame:
    """Return one packed row per owner with their highest in-range rating for each movie.

    If ``dated``, each entry takes the timestamp of its first rating, and ``latest`` is the
    zero-based index of the owner's latest entry, with ties going to the higher movie id. The
    ratings are shuffled and sorted once, using enough partitions to avoid spilling. Sizing the
    partitions triggers a count unless ``num_rows`` provides an estimate.
    """
    num_partitions = choose_num_partitions(
        ratings.sparkSession, num_rows or ratings.count(), PACKING_ROWS
    )
    columns = [owner, F.col("movie_id").cast("bigint"), F.col("rating").cast("double")]
    schema = ratings.select(owner).schema.toDDL()
    schema += ", num_ratings bigint, movies array<bigint>, stars array<double>"
    if dated:
        columns.append(F.col("rated_epoch").cast("bigint"))
        schema += ", latest bigint"
    partitioned = (
        ratings.where(is_in_rating_range())
        .select(*columns)
        .repartition(num_partitions, owner)
    )
    kernel = partial(pack_highest, owner=owner)
    return partitioned.sortWithinPartitions(owner).mapInArrow(kernel, schema)


@contextmanager
def batching_by_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches by row count only, which is safe for unpacked ratings.

    With a byte limit, Spark checks the batch size after every row, which slows down packing.
    """
    previous_conf = {key: spark.conf.get(key, None) for key in _BATCHES_BY_ROWS}
    for key, value in _BATCHES_BY_ROWS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def pack_users(ratings: DataFrame) -> DataFrame:
    """Return one packed row per user with ``total`` and ``squares``. Input may be pre-packed."""
    users = ratings if "movies" in ratings.columns else pack_ratings(ratings, "user_id")
    total = F.aggregate("stars", F.lit(0.0), lambda acc, rating: acc + rating)
    sum_of_squares = F.aggregate(
        "stars", F.lit(0.0), lambda acc, rating: acc + rating * rating
    )
    sums = total.alias("total"), sum_of_squares.alias("squares")
    return users.select("user_id", "num_ratings", *sums, "movies", "stars")


def explode_ratings() -> Column:
    """Explode a packed vector into rows of ``movie_id`` and ``rating``."""
    return F.inline(F.arrays_zip("movies", "stars")).alias("movie_id", "rating")


def vector_norm(size: Column) -> Column:
    """Return the mean-centred L2 norm over ``size`` entries; the plain norm if ``total`` is 0."""
    return F.sqrt(
        F.greatest(
            F.col("squares") - F.col("total") * F.col("total") / size, F.lit(0.0)
        )
    )


def search_tiles(
    targets: DataFrame,
    users: DataFrame,
    tile: Column,
    num_tiles: int,
    k: int,
    others_only: bool,
) -> DataFrame:
    """Find each target's ``k`` nearest users per tile, with ``floor`` as the minimum similarity."""
    kernel = partial(nearest_in_tile, k=k, others_only=others_only)
    common_columns = ("movies", "stars", "total", "squares", tile.alias("tile"))
    target_batches = targets.select("target_id", "size", "floor", *common_columns)
    user_shards = users.select("user_id", *common_columns)
    return apply_to_tiles(
        target_batches, user_shards, F.col("tile"), num_tiles, kernel, RESULT
    )

"""Partitioning helpers that distribute tiles (numbered units of work) evenly across tasks."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tastemesh.sources.scratch import cached

# Above this many tiles, a task may process several tiles sequentially.
MAX_TASKS = 100_000


def choose_num_partitions(
    spark: SparkSession, rows: int, max_rows: int, fewest_rows: int = 10_000
) -> int:
    """Choose a partition count that respects ``max_rows`` and uses all cores given enough rows."""
    parallelism = min(spark.sparkContext.defaultParallelism, rows // fewest_rows)
    return max(math.ceil(rows / max_rows), parallelism, 1)


def hash_partition_id(key: str, num_partitions: Column | int) -> Column:
    """Hash a key to a zero-based partition ID."""
    return F.pmod(F.xxhash64(key), F.lit(num_partitions))


def explode_partition_ids(num_partitions: Column | int) -> Column:
    """Replicate each row once per zero-based partition ID."""
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions) - 1))


def group_by_tile(rows: DataFrame, tile: Column, num_tiles: int) -> GroupedData:
    """Group rows by tile ID, with one tile per task.

    Hash partitioning a small number of tile IDs would cause collisions and leave some tasks empty.
    """
    return _repartition_by_tile(rows, tile, num_tiles).groupBy("tile")


@contextmanager
def cached_by_tile(
    rows: DataFrame, tile: Column, num_tiles: int
) -> Iterator[GroupedData]:
    """Like ``group_by_tile``, but cache the rows so reads within the context share one shuffle."""
    with cached(
        _repartition_by_tile(rows, tile, num_tiles).sortWithinPartitions("tile")
    ) as partitioned:
        yield partitioned.groupBy("tile")


def apply_to_tiles(
    left: DataFrame,
    right: DataFrame,
    tile: Column,
    num_tiles: int,
    tile_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by tile and apply ``tile_fn`` to each pair of Arrow tables."""
    # Re-alias the columns to get new expression IDs, in case both sides share the same source.
    right = right.toDF(*right.columns)
    tiles = group_by_tile(left, tile, num_tiles).cogroup(
        group_by_tile(right, tile, num_tiles)
    )
    return tiles.applyInArrow(
        lambda left_rows, right_rows: tile_fn(left_rows, right_rows), schema
    )


def _repartition_by_tile(rows: DataFrame, tile: Column, num_tiles: int) -> DataFrame:
    if num_tiles > MAX_TASKS:
        return rows.withColumn("tile", tile.cast("bigint")).repartition(
            MAX_TASKS, "tile"
        )
    return rows.withColumn("tile", tile.cast("int")).repartitionById(num_tiles, "tile")

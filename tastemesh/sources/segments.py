"""Incremental tables, stored as a base segment plus change sets from later runs or batches.

Compaction is size-tiered: a segment is compacted only once the newer segments add up to its size.
Each row is therefore rewritten a logarithmic number of times, and small batches never rewrite a
large base. Large segments are bucketed so that a batch reads only the buckets it affects.
"""

from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemesh.sources import filesystem
from tastemesh.sources.buckets import (
    BUCKET_COLUMN,
    bucket_count,
    affected_buckets,
    write_buckets,
)
from tastemesh.sources.schemas import create_small_df

# Minimum number of segments per compaction, and maximum size of the resulting buckets.
FEWEST_MERGED = 8
BUCKET_BYTES = 64 << 20

REMOVED = "_removed"
_STAMPS = f", _version bigint, {REMOVED} boolean"


@dataclass(frozen=True)
class TableSpec:
    """Definition of an incremental table. Writes upsert on ``key``, or append if there is no key.

    ``by`` is the optional lookup column, used for bucketing.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    by: str | None = None

    @classmethod
    def of(cls, name: str, changes_df: DataFrame) -> Self:
        """Infer the table spec from a stored change set."""
        key = (
            changes_df.schema[REMOVED].metadata["key"]
            if REMOVED in changes_df.columns
            else ()
        )
        return cls(
            name, changes_df.drop("_version", REMOVED).schema.toDDL(), tuple(key)
        )

    def stamp(
        self, rows: DataFrame, removed: DataFrame | None, version: int
    ) -> DataFrame:
        """Build a versioned change set of upserts for ``rows`` and tombstones for ``removed``."""
        changes_df = rows.withColumn(REMOVED, F.lit(False))
        if removed is not None:
            tombstones_df = removed.select(*self.key, F.lit(True).alias(REMOVED))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        versioned_df = changes_df.withColumn("_version", F.lit(version).cast("bigint"))
        return versioned_df.withMetadata(REMOVED, {"key": self.key})


class Segment(NamedTuple):
    """A directory holding a table's writes from version ``since`` up to the next segment."""

    path: str
    since: int
    buckets: int
    is_base: bool


def read(
    spark: SparkSession,
    table: TableSpec,
    segments: list[Segment],
    touching: DataFrame | None = None,
) -> DataFrame:
    """Read consecutive segments as a snapshot if the first is the base, else as one change set."""
    max_buckets = max((segment.buckets for segment in segments), default=1)
    should_prune = touching is not None and max_buckets > 1
    bucket_ids = (
        affected_buckets(touching, table.by, max_buckets) if should_prune else []
    )

    def read_segment(segment: Segment) -> DataFrame:
        metadata_ddl = _STAMPS if table.key and not segment.is_base else ""
        df = spark.read.schema(
            f"{table.schema}{metadata_ddl}, {BUCKET_COLUMN} int"
        ).parquet(segment.path)
        if should_prune and segment.buckets > 1:
            df = df.where(
                F.col(BUCKET_COLUMN).isin(
                    {bucket % segment.buckets for bucket in bucket_ids}
                )
            )
        return df.drop(BUCKET_COLUMN)

    segment_dfs = [read_segment(segment) for segment in segments] or [
        create_small_df(spark, [], table.schema)
    ]
    if not table.key or len(segment_dfs) == 1:
        return reduce(DataFrame.union, segment_dfs)
    if not segments[0].is_base:
        return _latest(segment_dfs, table.key)
    base_df = segment_dfs[0]
    changes_df = _latest(segment_dfs[1:], table.key)
    unchanged_df = base_df.join(changes_df, list(table.key), "left_anti")
    return (
        changes_df.where(~F.col(REMOVED))
        .select(*base_df.columns)
        .unionByName(unchanged_df)
    )


def select_segments_to_compact(
    spark: SparkSession, table: TableSpec, segments: list[Segment]
) -> list[Segment]:
    """Return the newest segments if due for compaction, or the last one if it needs bucketing."""
    if len(segments) >= FEWEST_MERGED:
        sizes = [
            filesystem.size(spark.sparkContext, segment.path) for segment in segments
        ]
        for start in range(len(segments) - FEWEST_MERGED + 1):
            if sizes[start] <= sum(sizes[start + 1 :]):
                return segments[start:]
    return segments[-1:] if compute_num_buckets(spark, table, segments[-1:]) > 1 else []


def compute_num_buckets(
    spark: SparkSession, table: TableSpec, segments: list[Segment]
) -> int:
    """Return the number of buckets to use when compacting the given segments."""
    if table.by is None:
        return 1
    total_bytes = sum(
        filesystem.size(spark.sparkContext, segment.path) for segment in segments
    )
    return bucket_count(total_bytes, BUCKET_BYTES)


def merge(
    spark: SparkSession, table: TableSpec, segments: list[Segment], merged: Segment
) -> None:
    """Compact consecutive segments into a single segment that supersedes them."""
    df = read(spark, table, segments)
    if merged.buckets > 1:
        write_buckets(df, merged.path, table.by, merged.buckets)
    else:
        df.hint("rebalance").write.parquet(merged.path)


def _latest(change_sets: list[DataFrame], key: tuple[str, ...]) -> DataFrame:
    if len(change_sets) == 1:
        return change_sets[0]
    version_rank = F.rank().over(Window.partitionBy(*key).orderBy(F.desc("_version")))
    changes_df = reduce(DataFrame.union, change_sets)
    return (
        changes_df.withColumn("_age", version_rank)
        .where(F.col("_age") == 1)
        .drop("_age")
    )

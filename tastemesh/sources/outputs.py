"""Atomic publishing of a job's tables, so interruptions and reruns never expose partial output.

Each run or micro-batch writes its tables to a new version directory and then adds a commit
marker::

    <output>/00000001-<attempt>/<table>/part-*.parquet
    <output>/00000001-<attempt>/_COMMITTED

Readers see only committed versions, and nothing is ever overwritten or deleted. An output supports
a single writer at a time.
"""

import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh.sources import filesystem, segments
from tastemesh.sources.buckets import BUCKET_COLUMN
from tastemesh.sources.csv_files import read_csv, write_csv
from tastemesh.sources.scratch import application_scratch_path
from tastemesh.sources.segments import Segment, TableSpec

_COMMITTED = "_COMMITTED"


@dataclass
class Version:
    """A numbered version directory within an output."""

    number: int
    folder: str
    names: set[str] = field(default_factory=set)

    def path(self, name: str) -> str:
        """Return the path of a table or model in this version."""
        return f"{self.folder}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back."""
        df.write.parquet(self.claim(name))
        return df.sparkSession.read.schema(df.schema).parquet(self.path(name))

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write CSV files with headers and read them back. Empty strings are read as null."""
        write_csv(df, self.claim(name))
        return read_csv(df.sparkSession, self.path(name), df.schema)

    def write_model(self, name: str, model: MLWritable) -> None:
        """Save an MLlib model."""
        model.save(self.claim(name))

    def claim(self, name: str) -> str:
        """Register ``name`` in this version and return the path to write it to."""
        self.names.add(name)
        return self.path(name)


class Output:
    """A job's published tables. Without a location, they are deleted on application exit."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = location or application_scratch_path(spark)
        self.versions = list(self._committed_versions())

    def __contains__(self, name: str) -> bool:
        return any(name in version.names for version in self.versions)

    @property
    def last_number(self) -> int:
        """The latest committed version number, or -1 if there is none."""
        return self.versions[-1].number if self.versions else -1

    @contextmanager
    def publish(self, number: int | None = None) -> Iterator[Version]:
        """Open the next version and commit it atomically if the block exits without error."""
        number = self.last_number + 1 if number is None else number
        version = Version(
            number, f"{self.location}/{number:08d}-{uuid.uuid4().hex[:8]}"
        )
        yield version
        filesystem.touch(self.spark.sparkContext, f"{version.folder}/{_COMMITTED}")
        self.versions.append(version)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a version containing only this table and read the table back."""
        with self.publish() as version:
            return version.write(name, df)

    def current_path(self, name: str) -> str:
        """Return the current path of a model or table, raising if it spans multiple segments."""
        active_segments = self._published(name)
        if len(active_segments) > 1:
            raise ValueError(
                f"{name} has changes in other folders; read it with Output.current"
            )
        return active_segments[0].path

    def current(self, name: str) -> DataFrame:
        """Read the latest snapshot of a Parquet table, with all change sets applied."""
        active_segments = self._published(name)
        changes_dir = f"{name}.changes"
        change_paths = [
            version.path(changes_dir)
            for version in self.versions
            if changes_dir in version.names
        ]
        if not change_paths:
            return self.spark.read.parquet(active_segments[0].path).drop(BUCKET_COLUMN)
        return self.read(TableSpec.of(name, self.spark.read.parquet(change_paths[-1])))

    def read(self, table: TableSpec, touching: DataFrame | None = None) -> DataFrame:
        """Read the committed rows of an incremental table.

        If ``touching`` is given, buckets containing none of its ``table.by`` values may be pruned.
        """
        return segments.read(
            self.spark, table, _get_active_segments(self.versions, table.name), touching
        )

    def add(
        self,
        version: Version,
        table: TableSpec,
        df: DataFrame,
        removed: DataFrame | None = None,
    ) -> DataFrame:
        """Append rows to a table, or upsert them if it has a key, and return the written rows.

        ``removed`` contains the keys to delete, which must not also appear in ``df``.
        """
        if table.name not in self:
            written_df = version.write(table.name, df)
        elif not table.key:
            written_df = version.write(f"{table.name}.changes", df)
        else:
            changes_df = table.stamp(df, removed, version.number)
            written_df = version.write(f"{table.name}.changes", changes_df).where(
                ~F.col(segments.REMOVED)
            )
        active_segments = _get_active_segments([*self.versions, version], table.name)
        if to_compact := segments.select_segments_to_compact(
            self.spark, table, active_segments
        ):
            start_version = to_compact[0].since
            num_buckets = segments.compute_num_buckets(self.spark, table, to_compact)
            path = version.claim(f"{table.name}.since-{start_version}-in-{num_buckets}")
            segments.merge(
                self.spark,
                table,
                to_compact,
                Segment(path, start_version, num_buckets, to_compact[0].is_base),
            )
        return written_df.select(*df.columns)

    def _committed_versions(self) -> Iterator[Version]:
        names_by_folder = defaultdict(set)
        for path in filesystem.glob(
            self.spark.sparkContext, f"{self.location}/[0-9]*-*/*"
        ):
            folder, name = path.split("/")[-2:]
            names_by_folder[folder].add(name)
        for folder, names in sorted(names_by_folder.items()):
            if _COMMITTED in names:
                number = int(folder.partition("-")[0])
                yield Version(number, f"{self.location}/{folder}", names - {_COMMITTED})

    def _published(self, name: str) -> list[Segment]:
        if name not in self:
            raise FileNotFoundError(
                f"nothing named {name} is published in {self.location}"
            )
        return _get_active_segments(self.versions, name)


def _get_active_segments(versions: list[Version], name: str) -> list[Segment]:
    """Return the segments in a table's latest snapshot, oldest first."""
    active_segments = []
    for version in versions:
        for folder in sorted(version.names):
            if folder == name:
                active_segments = [
                    Segment(version.path(folder), version.number, 1, is_base=True)
                ]
            elif folder == f"{name}.changes":
                active_segments.append(
                    Segment(version.path(folder), version.number, 1, is_base=False)
                )
            elif folder.startswith(f"{name}.since-"):
                start_version, num_buckets = map(int, folder.split("-")[-3::2])
                active_segments = [
                    segment
                    for segment in active_segments
                    if segment.since < start_version
                ]
                active_segments.append(
                    Segment(
                        version.path(folder),
                        start_version,
                        num_buckets,
                        is_base=not active_segments,
                    )
                )
    return active_segments

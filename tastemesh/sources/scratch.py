"""Intermediate tables materialized in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs and has a known
size. The size lets Spark broadcast small tables and split skewed join partitions for large ones.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from typing import Any

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tastemesh.sources.filesystem import TemporaryFolder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def materialize(rows: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Compute a DataFrame once by writing it to scratch space and reading it back.

    The result is bound to ``read_session`` if given, otherwise to the session of ``rows``.
    """
    spark = read_session or rows.sparkSession
    path = scratch_path(spark)
    with releasing_shuffles(rows.sparkSession):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_measure(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and collect aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the block. Unlike ``materialize``, this preserves partitioning."""
    rows.persist()
    try:
        # Spark only uses a cached DataFrame's partitioning once the cache is populated.
        rows.count()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query in the block as soon as that query finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path accessible to all executors. It is deleted when its scope exits."""
    return f"{_current_folder(spark).path}/{uuid.uuid4().hex}"


def application_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path that is kept until application exit, regardless of scope."""
    folder = _application_folder(spark.sparkContext, _shared_folder(spark))
    return f"{folder.path}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block when it exits."""
    with _new_scope(spark) as folder:
        try:
            yield
        finally:
            folder.remove()


def releases_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run a job in its own scratch scope. Its result must read only inputs and published tables."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


class IterationScratch:
    """Scratch space for loops in which each iteration reads only the previous one's output."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._latest: TemporaryFolder | None = None

    @contextmanager
    def next(self) -> Iterator[None]:
        """Keep the tables created inside the block, then delete the previous iteration's."""
        with _new_scope(self._spark) as folder:
            yield
        if self._latest:
            self._latest.remove()
        self._latest = folder


@contextmanager
def _new_scope(spark: SparkSession) -> Iterator[TemporaryFolder]:
    folder = TemporaryFolder(spark.sparkContext, _current_folder(spark).path)
    token = _scope.set(folder)
    try:
        yield folder
    finally:
        _scope.reset(token)


def _current_folder(spark: SparkSession) -> TemporaryFolder:
    return _scope.get() or _application_folder(
        spark.sparkContext, _shared_folder(spark)
    )


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


@cache
def _application_folder(context: SparkContext, shared: str) -> TemporaryFolder:
    return TemporaryFolder(context, shared)

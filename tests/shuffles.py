"""Test helper for collecting Spark shuffle write metrics."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the block's shuffle write record count per stage."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    record_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield record_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # In long sessions Spark evicts skipped stages first. They wrote no shuffle records.
        with suppress(Py4JJavaError):
            record_counts.append(
                status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
            )

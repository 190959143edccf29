"""Helpers for writing streams to a versioned output with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tastemesh.sources.outputs import Output, Version
from tastemesh.sources.scratch import materialize, scratch_scope
from tastemesh.sources.segments import TableSpec

# Unless the session overrides these, keep state on disk and checkpoint only each batch's changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_messages(messages_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate messages by key with no watermark, assuming redeliveries are exact copies."""
    return messages_df.dropDuplicates([key])


def run_stream(
    stream_df: DataFrame,
    output: Output,
    process_batch: Callable[[DataFrame, Version], object],
    poll_seconds: int | None = None,
) -> None:
    """Call ``process_batch`` with each micro-batch's new or updated rows and a version to write to.

    Batch ``n`` becomes version ``n + 1``, reserving version 0 for initial state. Spark replays
    interrupted batches; replaying an already committed batch writes nothing to the output.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id + 1 < output.last_number:
            raise RuntimeError(
                f"{output.location} is ahead of this stream's recorded progress"
            )
        with scratch_scope(output.spark):
            # Stateful operators must run exactly once per batch, even if the batch is then skipped.
            materialized_df = materialize(batch_df, output.spark)
            if batch_id + 1 > output.last_number:
                with output.publish(batch_id + 1) as version:
                    process_batch(materialized_df, version)

    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output.location}/progress")
        .foreachBatch(commit_batch)
    )
    if poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    with _use_rocksdb_state_store(output.spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    stream_df: DataFrame,
    output: Output,
    table: TableSpec,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert a streaming aggregate into a keyed table and return the table."""
    run_stream(
        stream_df,
        output,
        lambda batch_df, version: output.add(version, table, batch_df),
        poll_seconds,
    )
    return output.read(table)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    unset_keys = [key for key in _STATE_STORE_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

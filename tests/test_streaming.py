"""Streaming jobs match the batch result despite out-of-order data, restarts and replays."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from time import sleep
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from tastemesh.cli import discover_jobs
from tastemesh.sources import filesystem, segments
from tastemesh.sources.outputs import Output
from tastemesh.streaming import feed
from tests.awkward import make_edge_case_tables
from tests.support import (
    SECONDS_PER_DAY,
    BASE_EPOCH,
    assert_same_table,
    to_micros,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from tests.test_against_sql import REFERENCE_QUERIES

STREAMING_TABLES = ("answers", "page_actions", "submissions", "rating_feed")
NUM_BATCHES = 3


def _write_batch(
    source_dir: Path, tables: dict[str, list[tuple]], batch_index: int
) -> None:
    write_tables(
        source_dir,
        **{name: tables[name][batch_index::NUM_BATCHES] for name in STREAMING_TABLES}
    )


@pytest.mark.parametrize(
    "name", [name for name in REFERENCE_QUERIES if name.startswith("stream_")]
)
def test_stream_is_exactly_once_with_failures_before_and_after_commit(
    spark, tmp_path, output, monkeypatch, name
):
    job = discover_jobs()[name]
    tables = make_edge_case_tables()
    commit = filesystem.touch
    source = write_tables(tmp_path, ratings=tables["ratings"], movies=tables["movies"])
    _write_batch(tmp_path, tables, 0)
    job(spark, source, output)
    for batch_index in range(1, NUM_BATCHES):
        _write_batch(tmp_path, tables, batch_index)

    def fail_before_commit(context, marker):
        raise InterruptedError

    def fail_after_commit(context, marker):
        commit(context, marker)
        raise InterruptedError

    for failing_commit in (fail_before_commit, fail_after_commit):
        monkeypatch.setattr(filesystem, "touch", failing_commit)
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            job(spark, source, output, files_per_batch=1)
    monkeypatch.undo()

    result = job(spark, source, output, files_per_batch=1)
    assert_same_table(result, run_sql(source, REFERENCE_QUERIES[name]))


def _make_feed_message(feed_id: int, offset_seconds: int) -> tuple:
    return (
        feed_id,
        1,
        feed_id,
        4.0,
        BASE_EPOCH + offset_seconds,
        to_micros(BASE_EPOCH + offset_seconds),
    )


def test_late_rating_merges_two_sessions_and_preserves_older_ones(
    spark, tmp_path, output
):
    first_batch = [
        _make_feed_message(1, -9000),
        _make_feed_message(2, 0),
        _make_feed_message(3, 3600),
        _make_feed_message(4, 5401),
    ]
    source = write_tables(tmp_path, rating_feed=first_batch)
    assert feed.stream_rating_sittings(spark, source, output).count() == 4
    write_tables(tmp_path, rating_feed=[_make_feed_message(5, 1800)])
    sessions = feed.stream_rating_sittings(spark, source, output)
    assert collect_sorted_rows(sessions, "first_epoch", "num_ratings") == [
        (BASE_EPOCH - 9000, 1),
        (BASE_EPOCH, 3),
        (BASE_EPOCH + 5401, 1),
    ]


def test_small_late_batch_reads_only_affected_buckets(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(segments, "BUCKET_BYTES", 4000)
    first_batch = [
        (user, user, 1, 4.0, BASE_EPOCH + user, to_micros(BASE_EPOCH))
        for user in range(1, 5000)
    ]
    source = write_tables(tmp_path, rating_feed=first_batch)
    feed.stream_rating_sittings(spark, source, output)
    for table in (feed.SITTINGS, feed.TIMELY_RATINGS):
        stored = Output(spark, output).read(table)
        user_bucket = Path(
            stored.where("user_id = 1").select("_metadata.file_path").first()[0]
        ).parent.name
        other_bucket_files = [
            file
            for file in stored.inputFiles()
            if Path(file).parent.name != user_bucket
        ]
        assert len(other_bucket_files) > 6
        for file in other_bucket_files:
            Path(urlparse(file).path).write_text("made unreadable for the test")

    write_tables(tmp_path, rating_feed=[_make_feed_message(0, -600)])
    feed.stream_rating_sittings(spark, source, output)
    user = spark.range(1, 2).toDF("user_id")
    sessions = (
        Output(spark, output).read(feed.SITTINGS, touching=user).join(user, "user_id")
    )
    assert collect_sorted_rows(sessions, "first_epoch", "num_ratings") == [
        (BASE_EPOCH - 600, 2)
    ]


def test_late_and_duplicate_messages_are_counted_once(spark, tmp_path, output):
    batches = [
        [_make_feed_message(1, 0), _make_feed_message(2, 10 * SECONDS_PER_DAY)],
        [
            _make_feed_message(1, 0),
            _make_feed_message(2, 10 * SECONDS_PER_DAY),
            _make_feed_message(3, 8 * SECONDS_PER_DAY),
            _make_feed_message(4, 6 * SECONDS_PER_DAY),
        ],
    ]
    for batch in batches:
        source = write_tables(tmp_path, rating_feed=batch)
        trending = feed.stream_trending_movies(spark, source, output)
    assert set(collect_sorted_rows(trending, "movie_id", "num_ratings")) == {
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
    }


def test_polling_stream_ingests_new_files_until_stopped(spark, tmp_path, output):
    source = write_tables(tmp_path, rating_feed=[_make_feed_message(1, 0)])
    with ThreadPoolExecutor() as executor:
        future = executor.submit(
            feed.stream_ratings_upsert, spark, source, output, poll_seconds=1
        )
        while not spark.streams.active and not future.done():
            sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            write_tables(tmp_path, rating_feed=[_make_feed_message(2, 0)])
            query.processAllAvailable()
            query.stop()
    assert collect_sorted_rows(future.result(), "feed_id") == [(1,), (2,)]
    assert list(Path(output, "progress", "state").rglob("*.changelog"))

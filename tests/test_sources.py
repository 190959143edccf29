"""Tests for table and CSV readers, scratch storage, and output publishing."""

from pathlib import Path
from tempfile import gettempdir
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tastemesh.plans.recommendations import recommend_cosine
from tastemesh.plans.reports import popular_movies
from tastemesh.sources import csv_files, scratch, segments
from tastemesh.sources.outputs import Output
from tastemesh.sources.schemas import SCHEMAS, SchemaError
from tastemesh.sources.segments import TableSpec
from tastemesh.sources.tables import ratings_from_records, read_table
from tests.support import collect_sorted_rows

KEY_VALUE_SCHEMA = "id bigint, value string"


def test_rejects_table_with_missing_or_mistyped_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"user_id": [1], "rating": ["5"]}), tmp_path / "visitors.parquet"
    )
    with pytest.raises(
        SchemaError, match="movie_id is missing; rating is string, not double"
    ):
        read_table(spark, str(tmp_path), "visitors")


def test_accepts_narrower_types_and_reordered_or_extra_columns(spark, tmp_path):
    columns = {
        "rating": pa.array([4.5], pa.float32()),
        "note": ["x"],
        "movie_id": pa.array([2], pa.int32()),
        "user_id": [1],
    }
    pq.write_table(pa.table(columns), tmp_path / "visitors.parquet")
    assert collect_sorted_rows(read_table(spark, str(tmp_path), "visitors")) == [
        (1, 2, 4.5)
    ]


def test_record_fields_are_resolved_by_name(spark):
    records = [{"rating": 4, "movieId": 7, "userId": 611}]
    assert collect_sorted_rows(ratings_from_records(spark, records)) == [(611, 7, 4.0)]


def test_catalog_csv_round_trip_is_lossless(spark, tmp_path):
    # Synthetic titles that each hit an edge case in some CSV dialect.
    titles = [
        "a,b",
        'say "hi"',
        '"',
        "back\\",
        '\\"',
        " pad ",
        "a\nb",
        "a\r\nb",
        "x\r",
        "#1",
        "霧🌙",
    ]
    movies = [
        (movie_id, title, "A|B", None, 0.1 + 0.2, title)
        for movie_id, title in enumerate(titles)
    ]
    catalog = spark.createDataFrame(movies, SCHEMAS["movies"])
    csv_files.write_csv(
        csv_files.with_csv_headers(catalog, "movies"), str(tmp_path / "movies")
    )
    assert (
        collect_sorted_rows(csv_files.scan_movies_csv(spark, str(tmp_path / "movies")))
        == movies
    )


def test_catalog_columns_are_resolved_by_header(spark, tmp_path):
    csv_text = 'genres,IMDB Score,x,movieId,title\r\nWar,N/A,1,5,"B, A"\r\n'
    (tmp_path / "movies.csv").write_text(csv_text)
    movies = csv_files.scan_movies_csv(spark, str(tmp_path))
    assert collect_sorted_rows(movies) == [(5, "B, A", "War", None, None, None)]


def test_rejects_catalog_without_movie_id_column(spark, tmp_path):
    (tmp_path / "movies.csv").write_text("id,title,genres\n1,A,War\n")
    with pytest.raises(SchemaError, match="movieId"):
        csv_files.scan_movies_csv(spark, str(tmp_path))


def test_rejects_ratings_csv_with_swapped_columns(spark, tmp_path):
    (tmp_path / "ratings.csv").write_text(
        "movieId,userId,rating,timestamp\n1,2,3.0,4\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        csv_files.scan_ratings_csv(spark, str(tmp_path)).collect()


def test_scratch_tables_use_shared_directory_and_are_deleted_on_scope_exit(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir", gettempdir())
    with scratch.scratch_scope(spark):
        table = scratch.materialize(spark.range(3))
        file = Path(urlparse(table.inputFiles()[0]).path)
        assert table.count() == 3
        assert file.is_relative_to(urlparse(shared_dir).path)
    assert not file.exists()


def test_rerun_overwrites_table_and_preserves_other_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    Output(spark, str(tmp_path)).replace("numbers", spark.range(5))
    Output(spark, str(tmp_path)).replace("numbers", spark.range(2))
    assert collect_sorted_rows(Output(spark, str(tmp_path)).current("numbers")) == [
        (0,),
        (1,),
    ]
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_interrupted_run_publishes_no_tables(spark, output):
    Output(spark, output).replace("first", spark.range(1))
    with pytest.raises(InterruptedError), Output(spark, output).publish() as version:
        version.write("first", spark.range(9))
        version.write("second", spark.range(9))
        raise InterruptedError
    assert Output(spark, output).current("first").count() == 1
    with pytest.raises(FileNotFoundError):
        Output(spark, output).current("second")


def test_compaction_preserves_upserts_and_appends(spark, output, monkeypatch):
    monkeypatch.setattr(segments, "FEWEST_MERGED", 3)
    keyed_spec = TableSpec("keyed", KEY_VALUE_SCHEMA, key=("id",))
    log_spec = TableSpec("log", KEY_VALUE_SCHEMA)
    batches = [
        [(1, "a"), (2, "a")],
        [(2, "b"), (2, "c"), (3, "b")],
        [(3, "d")],
        [(4, "e")],
        [(2, "f")],
    ]
    assert Output(spark, output).read(keyed_spec).isEmpty()
    expected = []
    for batch in batches:
        store = Output(spark, output)
        with store.publish() as version:
            store.add(
                version,
                keyed_spec,
                store.add(
                    version, log_spec, spark.createDataFrame(batch, KEY_VALUE_SCHEMA)
                ),
            )
        expected = [row for row in expected if row[0] not in dict(batch)] + batch
        assert (
            collect_sorted_rows(store.read(keyed_spec))
            == collect_sorted_rows(store.current("keyed"))
            == sorted(expected)
        )
    assert (
        collect_sorted_rows(store.read(log_spec))
        == collect_sorted_rows(store.current("log"))
        == sorted(sum(batches, []))
    )
    assert "keyed.since-0-in-1" in store.versions[2].names


def test_compacts_small_batches_without_rewriting_large_base(spark, output):
    keyed_spec = TableSpec("keyed", KEY_VALUE_SCHEMA, key=("id",))
    store = Output(spark, output)
    base = store.replace(
        "keyed", spark.range(20_000).selectExpr("id", "md5(string(id)) AS value")
    )
    for row_id in range(18):
        updates = spark.sql(f"SELECT {row_id}L AS id, 'new' AS value")
        with store.publish() as version:
            store.add(
                version,
                keyed_spec,
                updates,
                removed=updates.selectExpr("id + 100 AS id"),
            )
    table = store.read(keyed_spec)
    delta_files = set(table.inputFiles()) - set(base.inputFiles())
    assert set(base.inputFiles()) < set(table.inputFiles())
    assert len({Path(file).parent for file in delta_files}) < segments.FEWEST_MERGED
    assert (table.count(), table.where("value = 'new'").count()) == (20_000 - 18, 18)
    with pytest.raises(ValueError, match="changes in other folders"):
        store.current_path("keyed")


def test_scratch_is_cleaned_up_after_publishing_and_between_iterations(
    spark, small, output
):
    with scratch.scratch_scope(spark):
        scratch_dir = Path(urlparse(scratch.scratch_path(spark)).path).parent
        assert not recommend_cosine(spark, small, output).isEmpty()
        assert not list(scratch_dir.iterdir())
        iteration_scratch, state = scratch.IterationScratch(spark), spark.range(1)
        for _ in range(3):
            with iteration_scratch.next():
                state = scratch.materialize(state.selectExpr("id + 1 AS id"))
        assert (
            collect_sorted_rows(state) == [(3,)]
            and len(list(scratch_dir.iterdir())) == 1
        )


def test_reads_source_tables_from_csv(spark, tmp_path):
    (tmp_path / "ratings.csv").write_text(
        "userId,movieId,rating,timestamp\n1,5,2.0,0\n2,5,3.0,0\n"
    )
    with pytest.raises(SchemaError, match="movies: there is no such table"):
        popular_movies(spark, str(tmp_path))
    (tmp_path / "movies.csv").write_text("movieId,title,genres\n5,Fifth,War\n")
    popular = popular_movies(spark, str(tmp_path), min_ratings=2)
    assert collect_sorted_rows(popular, "title", "avg_rating") == [("Fifth", 2.5)]

"""Test that the CLI runs jobs with the given options and reports invalid input."""

import csv
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tastemesh import cli
from tests.support import run_sql


@pytest.fixture(autouse=True)
def running_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "session_builder", lambda name: spark.builder)


def test_every_job_has_help(capsys):
    for name in cli.discover_jobs():
        with pytest.raises(SystemExit) as exc_info:
            cli.main([name, "--help"])
        assert exc_info.value.code == 0 and "--source" in capsys.readouterr().out


def test_rerun_overwrites_csv_output(small, output, capsys):
    for list_length in (5, 2):
        job_args = ["--pool-share", "0.5", "--list-length", str(list_length)]
        cli.main(["recommend_cosine", "--source", small, "--output", output, *job_args])
        files = Path(capsys.readouterr().out.strip()).glob("*.csv")
        rows = [
            row
            for file in files
            for row in csv.DictReader(file.read_text().splitlines(True))
        ]
        assert max(int(row["rank"]) for row in rows) == list_length


def test_report_is_written_to_printed_path(spark, small, output, capsys):
    path_args = ["--source", small, "--output", output]
    cli.main(["approx_activity_quantiles", *path_args, "--percentiles", "100"])
    counts = run_sql(small, "SELECT count(*) AS n FROM ratings GROUP BY user_id")[
        "n"
    ].to_pylist()
    report_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert report_df.where("entity = 'user'").first().num_ratings == max(counts)


def test_schema_mismatch_exits_with_error_message(tmp_path, output, capsys):
    pq.write_table(pa.table({"movie_id": ["one"]}), tmp_path / "movies.parquet")
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["genre_counts", "--source", str(tmp_path), "--output", output])
    assert exc_info.value.code == 1
    assert "movie_id is string, not bigint" in capsys.readouterr().err

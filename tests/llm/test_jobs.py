"""Test jobs against their reference SQL, and the pipeline end to end, on the sample dataset."""

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from tastemesh import cli
from tastemesh.llm import jobs, jobs_sql
from tastemesh.llm.corpus import SCHEMAS, read_corpus
from tastemesh.sources.outputs import Output
from tastemesh.sources.schemas import create_small_df
from tastemesh.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.llm.test_decontamination import (
    read_benchmark_items,
    brute_force_contamination,
)
from tests.llm.test_near_duplicates import brute_force_duplicate_groups
from tests.llm.test_packing import PIECE_COLUMNS, count_sequences, expected_pieces
from tests.llm.test_spans import PII_PATTERNS, find_reference_spans
from tests.support import assert_same_table, collect_sorted_rows


@pytest.mark.parametrize(
    "name", ["archived_pages", "nearest_embeddings", "near_duplicate_groups"]
)
def test_job_matches_reference_sql(spark, small, name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE TABLE {table} AS FROM '{small}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(getattr(jobs_sql, name.upper())))
    assert_same_table(getattr(jobs, name)(spark, small), expected)


def test_cli_publishes_job_output(spark, small, output, monkeypatch):
    monkeypatch.setattr(cli, "session_builder", lambda name: spark.builder)
    cli.main(
        ["nearest_embeddings", "--source", small, "--output", output, "--k", "2"],
        [jobs],
    )
    assert set(
        collect_sorted_rows(Output(spark, output).current("nearest_embeddings"), "rank")
    ) == {(1,), (2,)}


def test_each_stage_consumes_previous_stage_output(
    spark, small, sample_texts, monkeypatch
):
    stage_outputs = []

    def capture_stage_output(df):
        stage_outputs.append(Output(spark).replace("stage", df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", capture_stage_output)
    packed_df = corpus_pipeline.run(spark, small)
    assert all(
        df.dtypes == read_corpus(spark, small, "documents").dtypes
        for df in stage_outputs[:4]
    )
    non_toxic, deduplicated, decontaminated, masked = (
        dict(collect_sorted_rows(df, "doc_id", "text")) for df in stage_outputs[:4]
    )

    assert (
        len(sample_texts)
        > len(non_toxic)
        > len(deduplicated)
        > len(decontaminated)
        == len(masked)
    )
    scores = collect_sorted_rows(jobs.toxicity_scores(spark, small))
    assert [*non_toxic] == [row[0] for row in scores if not row[-1]]
    assert [*deduplicated] == [
        row[0] for row in brute_force_duplicate_groups(non_toxic, 5) if row[-1]
    ]
    assert [*decontaminated] == [
        row[0]
        for row in brute_force_contamination(deduplicated, read_benchmark_items(small))
        if not row[-1]
    ]
    for doc_id, text in decontaminated.items():
        assert (masked[doc_id] != text) == bool(
            find_reference_spans(text, PII_PATTERNS)
        )
    assert not any(find_reference_spans(text, PII_PATTERNS) for text in masked.values())
    assert stage_outputs[3].where("n_chars != length(text)").isEmpty()
    assert collect_sorted_rows(packed_df, *PIECE_COLUMNS) == expected_pieces(
        list(masked.items()), 2048
    )
    count_sequences(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length"), 2048
    )


@pytest.mark.parametrize(
    "texts, kept", [([], set()), (EDGE_CASE_TEXTS, {0, 1, 2, 3, 4, 6, 7, 8, 9})]
)
def test_all_stages_handle_empty_and_edge_case_inputs(spark, small, texts, kept):
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    rows += [*rows[:4], *((None, *row[1:]) for row in rows[:4])]
    docs_df = with_conflicting_columns(
        create_small_df(spark, rows, SCHEMAS["documents"])
    )
    for name, stage in corpus_pipeline.STAGES:
        input_columns, docs_df = docs_df.columns, materialize(
            stage(spark, docs_df, small)
        )
        assert docs_df.columns == input_columns or name == "packing"
    assert {doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")} == kept

"""Verify that deterministic jobs match their DuckDB reference queries on sample and edge-case data."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from tastemesh.cli import discover_jobs
from tests.support import assert_same_table, run_sql, find_unscalable_operators

REFERENCE_QUERIES = {
    name: statement
    for name, job in discover_jobs().items()
    if find_spec(f"{job.__module__}_sql")
    and (
        statement := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    )
}


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_matches_reference_query_on_sample_data(spark, medium, name):
    expected = run_sql(medium, REFERENCE_QUERIES[name])
    assert expected.num_rows
    assert_same_table(discover_jobs()[name](spark, medium), expected)


@pytest.mark.usefixtures("many_partitions", "scalable_plans")
@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_matches_reference_query_on_edge_case_data(spark, awkward, name):
    expected = run_sql(awkward, REFERENCE_QUERIES[name])
    assert expected.num_rows
    result_df = discover_jobs()[name](spark, awkward)
    assert not find_unscalable_operators(result_df)
    assert_same_table(result_df, expected)

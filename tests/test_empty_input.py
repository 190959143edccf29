"""Test that every job succeeds when all source tables are empty."""

import pytest

from tastemesh.cli import discover_jobs
from tests.support import TABLE_SCHEMAS, find_unscalable_operators, write_tables

SUMMARY_ROW_COUNTS = {"ratings_quality_report": 1, "factor_model_selection": 3}


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, [])
    )


@pytest.mark.usefixtures("scalable_plans")
@pytest.mark.parametrize("name", discover_jobs())
def test_job_handles_empty_tables(spark, empty, name):
    result_df = discover_jobs()[name](spark, empty)
    assert not find_unscalable_operators(result_df)
    assert len(result_df.collect()) == SUMMARY_ROW_COUNTS.get(name, 0)

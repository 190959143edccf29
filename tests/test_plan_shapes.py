"""Check that job query plans contain no unscalable operators.

Jobs with a reference query are checked alongside their SQL comparison tests.
"""

import pytest

from tastemesh.cli import discover_jobs
from tests.support import find_unscalable_operators
from tests.test_against_sql import REFERENCE_QUERIES


@pytest.mark.parametrize(
    "query",
    [
        "SELECT * FROM range(9), range(9)",
        "SELECT row_number() OVER (ORDER BY id) FROM range(9)",
    ],
)
def test_detects_unscalable_operators(spark, query):
    assert find_unscalable_operators(spark.sql(query))


@pytest.mark.exhaustive
@pytest.mark.usefixtures("scalable_plans")
@pytest.mark.parametrize(
    "name", [name for name in discover_jobs() if name not in REFERENCE_QUERIES]
)
def test_no_cross_join_row_udf_or_global_window(spark, awkward, name):
    assert not find_unscalable_operators(discover_jobs()[name](spark, awkward))

"""Compare partitioned ranking and running totals with results from a single sorted list."""

from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from tastemesh.operators import ordering
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

_RANDOM = Random(1)
ROWS = [
    (_RANDOM.choice(["hot"] * 7 + ["a", "z", None]), step, _RANDOM.randint(-5, 5))
    for step in range(400)
]


def _group_sorted_rows() -> list[list[tuple]]:
    sorted_rows = sorted(ROWS, key=lambda row: str(row[0]))
    return [list(rows) for _, rows in groupby(sorted_rows, key=lambda row: row[0])]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, "key string, step int, amount int")


def test_running_sum_accumulates_hot_key_across_partitions(rows):
    totals_df = ordering.running_sum(rows, ["key"], ["step"], F.col("amount"), "total")
    expected = [
        (row[1], total)
        for group in _group_sorted_rows()
        for row, total in zip(group, accumulate(row[2] for row in group))
    ]
    assert collect_sorted_rows(totals_df, "step", "total") == sorted(expected)


def test_previous_value_crosses_partition_boundaries(rows):
    lagged_df = ordering.previous_value(rows, ["key"], "step", "amount", "before")
    expected = [
        (row[1], previous)
        for group in _group_sorted_rows()
        for row, previous in zip(group, [None, *(row[2] for row in group)])
    ]
    assert collect_sorted_rows(lagged_df, "step", "before") == sorted(expected)


def test_number_rows_assigns_global_row_numbers(rows):
    numbered_df, count = ordering.number_rows(rows, [F.desc("step")], "number")
    assert count == 400
    assert collect_sorted_rows(numbered_df, "step", "number") == [
        (step, 400 - step) for step in range(400)
    ]


def test_expand_range_handles_long_and_empty_ranges(spark):
    ranges_df = spark.createDataFrame(
        [(3, 10_000), (7, 7), (5, 4)], "low bigint, high bigint"
    )
    expanded_df = ordering.expand_range(ranges_df, F.col("low"), F.col("high"), "n")
    assert collect_sorted_rows(expanded_df, "low", "n") == [
        *((3, n) for n in range(3, 10_001)),
        (7, 7),
    ]


def test_first_unblocked_ranks_skips_blocked_ranks(spark):
    requests_df = spark.createDataFrame(
        [(1, 2), (2, 3), (3, 1)], "owner int, wanted int"
    )
    blocked_df = spark.createDataFrame(
        [(1, 1), (1, 2), (1, 4), (2, 90)], "owner int, place bigint"
    )
    unblocked_df = ordering.first_unblocked_ranks(
        requests_df, blocked_df, "owner", most=3
    )
    assert collect_sorted_rows(unblocked_df, "owner", "place") == [
        (1, 3),
        (1, 5),
        (2, 1),
        (2, 2),
        (2, 3),
        (3, 1),
    ]

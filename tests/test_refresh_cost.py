"""A backlog of several weeks shuffles the rating history once."""

from tastemesh.models.daily_factors import DailyFactors
from tastemesh.models.factors import FactorSettings
from tastemesh.sources.outputs import Output
from tastemesh.sources.tables import read_table
from tests.shuffles import shuffled_rows
from tests.support import (
    SECONDS_PER_DAY,
    BASE_EPOCH,
    to_micros,
    collect_sorted_rows,
    write_tables,
)


def test_multi_week_backfill_shuffles_history_once(spark, tmp_path, output):
    ratings = [
        (user, movie, 1.0 + movie % 5, 0) for user in range(99) for movie in range(40)
    ]
    epochs = [BASE_EPOCH + 7 * week * SECONDS_PER_DAY for week in range(3)]
    feed = [
        (week, week, 3, 4.0, epoch, to_micros(epoch))
        for week, epoch in enumerate(epochs)
    ]
    source = write_tables(tmp_path, ratings=ratings, rating_feed=feed)
    daily_factors = DailyFactors(Output(spark, output))
    daily_factors.start(
        read_table(spark, source, "ratings"), FactorSettings(2, iterations=1)
    )
    with shuffled_rows(spark) as shuffle_row_counts:
        daily_factors.catch_up(read_table(spark, source, "rating_feed"))
    assert collect_sorted_rows(daily_factors.report(), "num_ratings") == [(1,)] * 3
    assert sum(num_rows >= len(ratings) for num_rows in shuffle_row_counts) == 1

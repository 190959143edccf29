"""Genre profiles are computed in partitions of bounded size."""

from pyspark.sql import functions as F

from tastemesh.operators import profiles
from tastemesh.plans import reports, reports_sql
from tests.support import assert_same_table, run_sql


def test_partition_count_scales_with_rating_count(spark, awkward, monkeypatch):
    monkeypatch.setattr(profiles, "PARTITION_ROWS", 200)
    genre_profiles = reports.user_genre_profiles(spark, awkward)
    assert_same_table(genre_profiles, run_sql(awkward, reports_sql.USER_GENRE_PROFILES))
    partition_sizes = (
        genre_profiles.withColumn("task", F.spark_partition_id())
        .toPandas()
        .groupby("task")
        .size()
    )
    assert partition_sizes.max() < partition_sizes.sum() / 5

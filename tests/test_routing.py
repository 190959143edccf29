"""Later search rounds route each target only to its candidate shards, without joining vectors."""

from pyspark.sql import functions as F

from tastemesh.kernels import neighbours as kernel
from tastemesh.operators import neighbours, routing
from tastemesh.operators.routing import route_by_essential_movie
from tastemesh.plans import recommendations, recommendations_sql
from tests.shuffles import shuffled_rows
from tests.support import assert_same_table, collect_sorted_rows, run_sql


def test_routes_targets_to_candidate_shards_without_shuffling_users(spark):
    thresholds = spark.createDataFrame(
        [(1, 0.0), (2, 0.2), (3, 0.5), (4, 0.9)], ["target_id", "floor"]
    )
    vector_exprs = (
        "array(7L) AS movies",
        "array(2D) AS stars",
        "0D AS total",
        "4D AS squares",
    )
    targets = thresholds.selectExpr("*", "1D AS size", "10L AS load", *vector_exprs)
    users = spark.range(3000).selectExpr(
        "id AS user_id", "array(1, 2, 4)[id % 3] AS shard"
    )
    users = users.withColumn("length", F.col("shard") * 10.0)

    with shuffled_rows(spark) as shuffle_row_counts:
        routed_targets, routed_users, num_tiles = route_by_essential_movie(
            targets, users, None, 20, 1000
        )
        assert (num_tiles, routed_users.count()) == (4, 4000)
    assert sum(shuffle_row_counts) < 100
    grouped_pairs = (
        routed_targets.select("target_id", "tile")
        .join(routed_users, "tile")
        .groupBy("target_id", "shard")
    )
    expected = [(1, 1), (1, 2), (1, 4), (2, 1), (2, 2), (3, 1)]
    assert collect_sorted_rows(grouped_pairs.count()) == [
        (*pair, 1000) for pair in expected
    ]


def test_recommend_with_fallback_is_exact_with_shard_pruning(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 150)
    monkeypatch.setattr(neighbours, "BATCH_ROWS", 1000)
    monkeypatch.setattr(routing, "_essential_keys", None)
    monkeypatch.setattr(kernel, "_MANY_TARGETS", 1)
    monkeypatch.setattr(kernel, "_SUBSET_COST", 0.001)
    monkeypatch.setattr(kernel, "_LOOKUP_COST", 0)
    expected = run_sql(awkward, recommendations_sql.RECOMMEND_WITH_FALLBACK)
    assert_same_table(recommendations.recommend_with_fallback(spark, awkward), expected)

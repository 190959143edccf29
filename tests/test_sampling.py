"""User samples have the expected size, keep all of a user's ratings and ignore partitioning."""

from hashlib import md5

import pytest
from pyspark.sql import functions as F

from tastemesh.operators import sampling
from tests.support import collect_sorted_rows


def _ratings(spark, users: int):
    return spark.range(users * 3).select((F.col("id") % users).alias("user_id"))


def _users(sample) -> list[int]:
    counts = collect_sorted_rows(sample.groupBy("user_id").count())
    assert {count for _, count in counts} <= {3}
    return [user for user, _ in counts]


@pytest.mark.parametrize(
    ("users", "share", "drawn"),
    [(25, 0.1, 2), (35, 0.1, 4), (5, 0.1, 0), (9, 0, 0), (9, 1, 9)],
)
def test_exact_sample_size_rounds_half_to_even(spark, users, share, drawn):
    assert len(_users(sampling.exact_pool(_ratings(spark, users), share))) == drawn


def test_hash_prefix_narrowing_selects_lowest_hashes(spark, monkeypatch):
    monkeypatch.setattr(sampling, "MOST_SORTED", 3)
    users_by_hash = sorted(
        range(4000), key=lambda user: md5(f"7:{user}".encode()).hexdigest()
    )
    sample = sampling.exact_pool(_ratings(spark, 4000).repartition(5), 0.3, seed=7)
    assert _users(sample) == sorted(users_by_hash[:1200])


def test_bernoulli_sampling_selects_users_independently(spark):
    sampled_users = _users(sampling.bernoulli_pool(_ratings(spark, 10_000)))
    assert len(sampled_users) == pytest.approx(4000, abs=200)
    assert _users(sampling.bernoulli_pool(_ratings(spark, 100))) == [
        u for u in sampled_users if u < 100
    ]
    assert (
        _users(sampling.bernoulli_pool(_ratings(spark, 10_000), seed=1))
        != sampled_users
    )


@pytest.mark.parametrize("pool", [sampling.exact_pool, sampling.bernoulli_pool])
def test_rejects_sampling_fraction_above_one(spark, pool):
    with pytest.raises(ValueError, match="between 0 and 1"):
        pool(_ratings(spark, 1), 1.5)

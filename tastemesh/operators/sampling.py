"""Candidate pools: deterministic samples of users with their full rating history.

Both methods filter on a seeded hash of the user ID, so the ratings are not joined or shuffled.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh import defaults
from tastemesh.functions.draws import lottery_ticket, wins_with_chance
from tastemesh.operators.history import distinct_users
from tastemesh.sources.scratch import materialize_and_measure

# Hashes are bucketed by two more hex digits per pass, until at most this many remain to sort.
MOST_SORTED = 100_000
_DIGITS = 2


def bernoulli_pool(
    ratings: DataFrame,
    share: float = defaults.BERNOULLI_POOL_FRACTION,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Sample each user independently with probability ``share`` and return their ratings."""
    return ratings.where(wins_with_chance(share, seed, "user_id"))


def exact_pool(
    ratings: DataFrame,
    share: float = defaults.EXACT_POOL_FRACTION,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Sample an exact fraction (``share``) of the users and return their ratings.

    The sample size is rounded half to even, and the users with the smallest hashes are selected.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"a share lies between 0 and 1, got {share}")
    if share == 1:
        return ratings
    user_hash = lottery_ticket(seed, "user_id")
    hashes, metrics = materialize_and_measure(
        distinct_users(ratings).select(user_hash.alias("ticket")), users=F.count("*")
    )
    sample_size = round(Fraction(str(share)) * metrics["users"])
    if sample_size == 0:
        return ratings.limit(0)
    return ratings.where(
        user_hash <= _nth_smallest_hash(hashes, sample_size, metrics["users"])
    )


def _nth_smallest_hash(hashes: DataFrame, n: int, remaining: int) -> str:
    """Find the n-th smallest hash using radix selection to avoid a full sort."""
    prefix = ""
    while remaining > MOST_SORTED:
        next_prefix = F.substring("ticket", 1, len(prefix) + _DIGITS)
        buckets = (
            hashes.where(F.col("ticket").startswith(prefix))
            .groupBy(next_prefix)
            .count()
        )
        for prefix, remaining in sorted(buckets.collect()):
            if n <= remaining:
                break
            n -= remaining
    smallest = (
        hashes.where(F.col("ticket").startswith(prefix)).orderBy("ticket").limit(n)
    )
    return smallest.agg(F.max("ticket")).first()[0]

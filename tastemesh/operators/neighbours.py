"""Exact k-nearest-neighbour search over users, by cosine similarity or Pearson correlation.

Joining targets to users on movie would produce every pair that shares a popular movie. Instead,
each task searches one shard of users for one batch of targets, both of bounded size, and returns at
most ``k`` users per target, so the full set of pairs is never materialized.

Low-norm vectors make the closest matches, so a large pool is searched in growing waves, in order of
increasing norm. The first wave has about one task per core and covers every target. The k-th best
similarity so far then acts as a threshold, and in later waves ``routing`` prunes users who cannot
reach any target's threshold.

When there are many duplicate vectors, targets are deduplicated and the pool keeps only as many
copies as can appear in the top k. Visitors rate the same few starter movies, so their number of
distinct vectors grows sublinearly.
"""

import math
from functools import cached_property
from itertools import accumulate
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh import defaults
from tastemesh.functions.arrays import long_array
from tastemesh.functions.scores import quantize_score
from tastemesh.operators.ordering import top_k
from tastemesh.operators.routing import route_by_essential_movie
from tastemesh.operators.tiles import (
    choose_num_partitions,
    explode_partition_ids,
    hash_partition_id,
)
from tastemesh.operators.vectors import (
    Vectors,
    batching_by_rows,
    explode_ratings,
    pack_ratings,
    pack_users,
    search_tiles,
    vector_norm,
)
from tastemesh.sources.buckets import (
    BUCKET_COLUMN,
    bucket_count,
    affected_buckets,
    write_buckets,
)
from tastemesh.sources.scratch import (
    IterationScratch,
    materialize,
    materialize_and_measure,
    scratch_path,
)

Measure = Literal["cosine", "pearson"]

# Per-task limits: pool ratings per shard, and target ratings plus results per batch.
SHARD_ROWS = 2_000_000
BATCH_ROWS = 4_000_000

# Maximum number of ratings per bucket of a serving index.
BUCKET_ROWS = 2_000_000

# Average number of neighbour ratings per scoring task.
SCORING_ROWS = 2_000_000

# Each wave covers this many times as many shards as all previous waves combined.
_WAVE_GROWTH = 8

# Number of histogram bands for vector norms. Bands are a few percent apart, except for outliers.
_BANDS = 256

# Replicating a target to one more shard costs about as much as shuffling this many pool ratings.
_ROWS_PER_TARGET = 150


class UserIndex:
    """Reusable search index over a pool of users, materialized once as packed ``users``.

    ``pool`` holds one positive rating, up to the scale's maximum, per ``user_id`` and ``movie_id``.
    It may also be rows of another index's ``users``, which are reused without a shuffle.
    """

    def __init__(self, pool: DataFrame, measure: Measure = "cosine"):
        if measure not in get_args(Measure):
            raise ValueError(f"the measure is cosine or pearson, got {measure!r}")
        self._spark = pool.sparkSession
        self._centred = measure == "pearson"
        total = F.col("total") if self._centred else F.lit(0.0)
        with batching_by_rows(self._spark):
            self.users = Vectors.store(pack_users(pool).withColumn("total", total))
        self._size = max(self._raters[1], 1) if self._centred else 1

    def nearest(
        self,
        targets: DataFrame,
        k: int = defaults.NUM_NEIGHBOURS,
        others_only: bool = True,
    ) -> DataFrame:
        """Find the ``k`` users with the highest positive similarity to each target.

        ``targets`` holds one positive rating per ``target_id`` and ``movie_id``. Full vectors are
        compared, with 0 for unrated movies; for Pearson they span the movies of the pool and of
        that target. ``others_only`` excludes the user with the same id as the target.
        Returns ``target_id``, ``other_id``, ``similarity`` and ``rank``.
        """
        if k < 1:
            raise ValueError(f"at least one neighbour is needed, got {k}")
        packed = Vectors.store(self._pack_targets(targets))
        if not packed.has_many_copies:
            return self._search(packed, k, others_only)
        deduplicated = Vectors.store(_limit_duplicate_vectors(packed, "target_id", 1))
        matches = self._search(deduplicated, k + 1, others_only=False).drop("rank")
        all_matches = (
            matches.join(
                deduplicated.table.select("target_id", "fingerprint"), "target_id"
            )
            .drop("target_id")
            .join(packed.table.select("target_id", "fingerprint"), "fingerprint")
            .select(*matches.columns)
        )
        return top_k_neighbours(
            exclude_self(all_matches) if others_only else all_matches, k
        )

    def ratings_of(self, neighbours: DataFrame) -> DataFrame:
        """Expand ``neighbours`` to one row per rating of each ``other_id``."""
        return self._with_vectors(neighbours).select(
            *neighbours.columns, explode_ratings()
        )

    def ratings_by_target(self, neighbours: DataFrame, *carried: str) -> DataFrame:
        """Return ``target_id``, ``movie_id`` and ``rating`` for every rating of each neighbour.

        Vectors are shuffled packed and exploded in their target's partition, so grouping, joining
        and ranking by target need no further shuffle. The ``carried`` columns are passed through.
        """
        pairs = neighbours.select("target_id", "other_id", *carried)
        pairs, metrics = materialize_and_measure(pairs, rows=F.count("*"))
        estimated_rows = (
            metrics["rows"] * self.users.ratings // max(self.users.count, 1)
        )
        num_partitions = choose_num_partitions(
            self._spark, estimated_rows, SCORING_ROWS
        )
        partitioned = self._with_vectors(pairs).repartition(num_partitions, "target_id")
        return partitioned.select("target_id", *carried, explode_ratings())

    def count_shared_movies(
        self, neighbours: DataFrame, targets: DataFrame
    ) -> DataFrame:
        """Add ``shared_movies``: how many movies the target and the neighbour both rated."""
        target_movies = targets.groupBy("target_id").agg(
            F.collect_list("movie_id").alias("own")
        )
        num_shared = (
            F.size(F.array_intersect("own", "movies"))
            .cast("bigint")
            .alias("shared_movies")
        )
        joined = self._with_vectors(neighbours).join(target_movies, "target_id")
        return joined.select(*neighbours.columns, num_shared)

    def _with_vectors(self, neighbours: DataFrame) -> DataFrame:
        return neighbours.join(_as_candidates(self.users.table), "other_id")

    def _candidates(self, targets: Vectors) -> Vectors:
        return self.users

    def _search(self, targets: Vectors, k: int, others_only: bool) -> DataFrame:
        pool = self._candidates(targets)
        num_shards, num_batches = self._layout(pool, targets, k)
        shards_done = min(
            num_shards,
            math.ceil(self._spark.sparkContext.defaultParallelism / num_batches),
        )
        if shards_done < num_shards:
            # Searching without thresholds is expensive, so seed them from one shard in smaller batches.
            shards_done, num_batches = 1, num_batches * shards_done
        # Duplicate vectors tie for every target, so only their lowest ids can be neighbours.
        users = (
            _limit_duplicate_vectors(pool, "user_id", k + 1)
            if pool.has_many_copies
            else pool.table
        )
        shard = (
            hash_partition_id("user_id", num_shards)
            if shards_done == num_shards
            else self._by_length(pool, num_shards)
        )
        users = users.withColumns(
            {"shard": shard, "length": vector_norm(F.lit(self._size))}
        )

        first_wave = search_tiles(
            targets.table.withColumns(
                {
                    "floor": F.lit(0.0),
                    "batch": hash_partition_id("target_id", num_batches),
                    "shard": explode_partition_ids(shards_done),
                }
            ),
            users.where(F.col("shard") < shards_done).withColumn(
                "batch", explode_partition_ids(num_batches)
            ),
            F.col("shard") * num_batches + F.col("batch"),
            shards_done * num_batches,
            k,
            others_only,
        )
        neighbours = top_k_neighbours(first_wave, k)
        scratch = IterationScratch(self._spark)
        # Few users pass a threshold, so targets with few ratings reserve less space for results.
        # This reduces the number of batches, each of which receives a copy of the same users.
        result_budget = F.least(
            F.greatest("num_ratings", F.lit(math.ceil(k / 4))), F.lit(k)
        )
        targets_with_load = targets.table.withColumn(
            "load", F.col("num_ratings") + result_budget
        )
        while shards_done < num_shards:
            wave_users = users.where(
                F.col("shard").between(
                    shards_done, shards_done * (1 + _WAVE_GROWTH) - 1
                )
            )
            shards_done *= 1 + _WAVE_GROWTH
            with scratch.next():
                neighbours = materialize(neighbours)
                wave_targets = with_similarity_thresholds(
                    targets_with_load, neighbours, k
                )
                routed_targets, routed_users, num_tiles = route_by_essential_movie(
                    wave_targets,
                    wave_users,
                    lambda: self._raters[0],
                    BATCH_ROWS,
                    SHARD_ROWS,
                )
            matches = search_tiles(
                routed_targets, routed_users, F.col("tile"), num_tiles, k, others_only
            )
            neighbours = merge_top_k_neighbours(neighbours, matches, k)
        return neighbours

    def _moments(self) -> list[Column]:
        return [
            (F.sum("rating") if self._centred else F.lit(0.0)).alias("total"),
            F.sum(F.col("rating") * F.col("rating")).alias("squares"),
        ]

    def _pack_targets(self, targets: DataFrame) -> DataFrame:
        size = F.lit(self._size)
        if self._centred:
            targets = targets.join(self._raters[0], "movie_id", "left")
            size += F.count_if(F.isnull("count"))
        return pack_ratings(
            targets, "target_id", *self._moments(), (size * 1.0).alias("size")
        )

    def _layout(self, pool: Vectors, targets: Vectors, k: int) -> tuple[int, int]:
        """Choose shard and batch counts that bound task size, then raise them to use every core."""
        num_shards = max(math.ceil(pool.ratings / SHARD_ROWS), 1)
        num_batches = max(
            math.ceil((targets.ratings + k * targets.count) / BATCH_ROWS), 1
        )
        num_tasks = choose_num_partitions(
            self._spark, pool.ratings + targets.ratings, SHARD_ROWS + BATCH_ROWS
        )
        while 2 * num_shards * num_batches <= num_tasks:
            if (
                pool.ratings / num_shards
                > targets.count * _ROWS_PER_TARGET / num_batches
            ):
                num_shards *= 2
            else:
                num_batches *= 2
        return num_shards, num_batches

    def _by_length(self, pool: Vectors, num_shards: int) -> Column:
        """Assign users to shards by increasing norm, balancing the number of ratings per shard."""
        norm = F.greatest(vector_norm(F.lit(self._size)), F.lit(1.0))
        # Avoid logarithms: they are slow in Spark, and every wave evaluates a user's band many times.
        band = ((_BANDS - 1) * (1 - 1 / F.sqrt(F.sqrt(norm)))).cast("int")
        band_sizes = dict(pool.table.groupBy(band).agg(F.sum("num_ratings")).collect())
        offsets = long_array(
            accumulate((band_sizes.get(i, 0) for i in range(_BANDS)), initial=0)
        )
        # Hash users across their band's range of shards, so duplicate vectors do not cause skew.
        position = offsets[band] + F.pmod(
            F.xxhash64("user_id"), offsets[band + 1] - offsets[band]
        )
        return F.floor(position / math.ceil(pool.ratings / num_shards))

    @cached_property
    def _raters(self) -> tuple[DataFrame, int]:
        """The ``count`` of each movie's raters, and the number of movies."""
        by_movie = self.users.table.select(
            F.explode("movies").alias("movie_id")
        ).groupBy("movie_id")
        rater_counts, metrics = materialize_and_measure(
            by_movie.count(), movies=F.count("*")
        )
        return rater_counts, metrics["movies"]


class ServingIndex(UserIndex):
    """An index for many small searches, each of which reads only part of the pool.

    Ratings are stored twice: bucketed by movie, with each user's moments attached, and bucketed by
    user. A search reads the buckets of its targets' movies, then those of the resulting neighbours.
    """

    def __init__(self, pool: DataFrame, measure: Measure = "cosine"):
        super().__init__(pool, measure)
        self._buckets = bucket_count(self.users.ratings, BUCKET_ROWS)
        postings = self.users.table.select(
            "user_id", "total", "squares", explode_ratings()
        )
        self._by_movie, self._by_user = (
            write_buckets(df, scratch_path(self._spark), key, self._buckets)
            for df, key in (
                (postings, "movie_id"),
                (_as_candidates(self.users.table), "other_id"),
            )
        )

    def _candidates(self, targets: Vectors) -> Vectors:
        movies = targets.table.select(F.explode("movies").alias("movie_id")).distinct()
        moments = (F.max(name).alias(name) for name in ("total", "squares"))
        postings = self._look_up(movies, self._by_movie, "movie_id")
        return Vectors.store(pack_ratings(postings, "user_id", *moments))

    def _with_vectors(self, neighbours: DataFrame) -> DataFrame:
        return self._look_up(materialize(neighbours), self._by_user, "other_id")

    def _look_up(
        self, rows: DataFrame, bucketed_table: DataFrame, key: str
    ) -> DataFrame:
        bucket_filter = F.col(BUCKET_COLUMN).isin(
            affected_buckets(rows, key, self._buckets)
        )
        return rows.join(bucketed_table.where(bucket_filter).drop(BUCKET_COLUMN), key)


def as_targets(ratings: DataFrame, key: str = "user_id") -> DataFrame:
    """Convert ratings to the target schema, renaming ``key`` to ``target_id``."""
    return ratings.select(F.col(key).alias("target_id"), "movie_id", "rating")


def top_k_neighbours(
    similarities: DataFrame, k: int = defaults.NUM_NEIGHBOURS
) -> DataFrame:
    """Rank each target's ``k`` most similar neighbours, breaking ties by lowest id."""
    return top_k(
        similarities,
        ["target_id"],
        [quantize_score("similarity").desc(), "other_id"],
        k,
    )


def merge_top_k_neighbours(
    neighbours: DataFrame, new_matches: DataFrame, k: int
) -> DataFrame:
    """Merge new matches into the ranked neighbours, deduplicate, and keep the top ``k``."""
    combined = neighbours.drop("rank").unionByName(new_matches).repartition("target_id")
    pairs = combined.groupBy("target_id", "other_id")
    return top_k_neighbours(pairs.agg(F.max("similarity").alias("similarity")), k)


def with_similarity_thresholds(
    targets: DataFrame, neighbours: DataFrame, k: int
) -> DataFrame:
    """Add each target's ``floor``: the similarity of its k-th neighbour, or 0 if it has fewer."""
    thresholds = neighbours.where(F.col("rank") == k).selectExpr(
        "target_id", "similarity AS floor"
    )
    return targets.join(thresholds, "target_id", "left").fillna({"floor": 0.0})


def exclude_self(similarities: DataFrame) -> DataFrame:
    """Filter out self-matches."""
    return similarities.where(F.col("target_id") != F.col("other_id"))


def _as_candidates(users: DataFrame) -> DataFrame:
    return users.select(F.col("user_id").alias("other_id"), "movies", "stars")


def _limit_duplicate_vectors(vectors: Vectors, key: str, n: int) -> DataFrame:
    return top_k(vectors.table, ["fingerprint"], [key], n).drop("rank")

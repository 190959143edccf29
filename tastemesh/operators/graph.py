"""Iterative algorithms on the bipartite user-movie rating graph.

Ratings are partitioned by user once and cached, with at most one edge per user and movie. All state
is held on the movie vertices, and each iteration propagates it to the users and back. When the
state is small Spark broadcasts it, so only per-movie partial sums are shuffled. Each iteration is
materialized, so losing an executor never forces earlier iterations to be recomputed.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.operators.ordering import top_k
from tastemesh.operators.tiles import choose_num_partitions
from tastemesh.sources.scratch import (
    IterationScratch,
    materialize,
    materialize_and_measure,
)

# Target partition size, set explicitly because Spark does not resize cached partitions.
EDGES_PER_PARTITION = 5_000_000

# Iterative solvers raise an error if they have not converged after this many iterations.
MAX_ITERATIONS = 500


@dataclass(frozen=True)
class RatingGraph:
    """Bipartite graph with one edge per user and rated movie, partitioned by user."""

    edges: DataFrame

    def to_users(self, movies: DataFrame, *aggregates: Column) -> DataFrame:
        """Join the edges to ``movies`` and aggregate by user."""
        return self.edges.join(movies, "movie_id").groupBy("user_id").agg(*aggregates)

    def to_movies(self, users: DataFrame, *aggregates: Column) -> DataFrame:
        """Join the edges to ``users`` and aggregate by movie."""
        joined = self.edges.join(users.hint("shuffle_hash"), "user_id")
        return joined.groupBy("movie_id").agg(*aggregates)


@contextmanager
def rating_graph(cells: DataFrame) -> Iterator[RatingGraph]:
    """Yield a cached graph of the materialized rating matrix cells, unpersisting it on exit."""
    num_partitions = choose_num_partitions(
        cells.sparkSession, cells.count(), EDGES_PER_PARTITION
    )
    edges = cells.repartition(num_partitions, "user_id").persist()
    try:
        yield RatingGraph(edges)
    finally:
        edges.unpersist()


def union_entities(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Union users and movies into one table keyed by ``entity`` and ``entity_id``."""

    def with_entity_key(df: DataFrame, entity: str) -> DataFrame:
        renamed = df.withColumnRenamed(f"{entity}_id", "entity_id")
        return renamed.select(F.lit(entity).alias("entity"), "*")

    return with_entity_key(users, "user").unionByName(with_entity_key(movies, "movie"))


def compute_k_core(cells: DataFrame, min_degree: int) -> DataFrame:
    """Compute the k-core by repeatedly removing users and movies with degree below ``min_degree``.

    Returns each vertex's ``removed_round`` (null inside the core) and ``core_links`` (its degree in
    the core). Which vertices survive a round depends only on the other side's previous survivors,
    so only movie state is tracked and each iteration covers two rounds.
    """
    removed_round = F.col("removed_round")
    with rating_graph(cells) as graph:
        initial_removal = F.when(F.count("*") < min_degree, 1).alias("removed_round")
        movies = materialize(graph.edges.groupBy("movie_id").agg(initial_removal))
        scratch = IterationScratch(cells.sparkSession)
        for round_num in count(1, 2):
            with scratch.next():
                movies, metrics = materialize_and_measure(
                    _run_two_peel_rounds(
                        graph, movies.drop("core_links"), round_num, min_degree
                    ),
                    removals=F.count_if(removed_round > round_num),
                )
            if not metrics["removals"]:
                break
        users = materialize(
            _user_removal_rounds(graph, movies.drop("core_links"), min_degree)
        )
    core_degree = F.when(removed_round.isNull(), F.col("core_links")).otherwise(0)
    return union_entities(users, movies).withColumn("core_links", core_degree)


def compute_pagerank(
    cells: DataFrame, reset_prob: float, tolerance: float
) -> DataFrame:
    """Compute each movie's PageRank for a random walk between movies and their raters.

    The walk follows edges weighted by rating, or teleports to a random movie with probability
    ``reset_prob``. Visits divided by weighted degree are the solution of a symmetric linear system.
    Each score is accurate to within a relative ``tolerance``.
    """
    if not 0 < reset_prob <= 1:
        raise ValueError(
            f"the chance of a jump lies above 0 and up to 1, got {reset_prob}"
        )
    with rating_graph(cells) as graph:
        system = graph.edges.groupBy("movie_id").agg(
            F.count("*").alias("num_raters"),
            F.sum("rating").alias("diagonal"),
            F.lit(1.0).alias("wanted"),
            F.lit(tolerance / 2).alias("allowed"),
        )
        user_scale = (1 - reset_prob) / F.sum("rating")
        solved = solve_for_movies(
            graph, system, weight=F.col("rating"), user_scale=user_scale
        )
    visits = F.col("solution") * F.col("diagonal")
    visit_share = visits / solved.agg(F.sum(visits)).scalar()
    return solved.select("movie_id", visit_share.alias("visit_share"), "num_raters")


def solve_for_movies(
    graph: RatingGraph, system: DataFrame, weight: Column, user_scale: Column
) -> DataFrame:
    """Solve ``diagonal * x - A' S A x = wanted`` for one ``solution`` per movie.

    ``A`` holds each edge's ``weight``, and ``S`` the aggregate ``user_scale`` of each user. The
    matrix must be positive definite. Uses Jacobi-preconditioned conjugate gradient, with one graph
    pass per iteration, until every residual is within the ``allowed`` column of ``system``.
    """
    solution = F.col("solution")
    residual = F.col("residual")
    direction = F.col("direction")
    matvec = F.col("image")
    diagonal = F.col("diagonal")
    rhs = F.col("wanted")
    state = materialize(system).withColumns(
        {"solution": F.lit(0.0), "residual": rhs, "direction": rhs / diagonal}
    )
    scratch = IterationScratch(system.sparkSession)
    for _ in range(MAX_ITERATIONS):
        user_sums = graph.to_users(
            state, (F.sum(weight * direction) * user_scale).alias("sent")
        )
        movie_sums = graph.to_movies(
            user_sums, F.sum(weight * F.col("sent")).alias("returned")
        )
        joined = movie_sums.join(state, "movie_id")
        joined = joined.withColumn("image", diagonal * direction - F.col("returned"))
        with scratch.next():
            state, sums = materialize_and_measure(
                joined.drop("returned"),
                unsettled=F.count_if(F.abs(residual) > F.col("allowed")),
                curvature=F.sum(direction * matvec),
                residuals=F.sum(residual * residual / diagonal),
                mixed=F.sum(residual * matvec / diagonal),
                images=F.sum(matvec * matvec / diagonal),
            )
        if not sums["unsettled"]:
            return state.select(*system.columns, "solution")
        alpha = sums["residuals"] / sums["curvature"]
        next_residuals = (
            sums["residuals"] - 2 * alpha * sums["mixed"] + alpha**2 * sums["images"]
        )
        beta = next_residuals / sums["residuals"]
        state = state.withColumns(
            {
                "solution": solution + alpha * direction,
                "residual": residual - alpha * matvec,
                "direction": (residual - alpha * matvec) / diagonal + beta * direction,
            }
        )
    raise ArithmeticError(f"the tolerance was not met in {MAX_ITERATIONS} passes")


def _run_two_peel_rounds(
    graph: RatingGraph, movies: DataFrame, round_num: int, min_degree: int
) -> DataFrame:
    """Advance the movies' removal state from ``round_num`` by two peeling rounds."""
    removed_round = F.col("removed_round")

    def has_min_degree(after_round: int) -> Column:
        return (
            F.count_if(removed_round.isNull() | (removed_round > after_round))
            >= min_degree
        )

    users = graph.to_users(
        movies,
        has_min_degree(round_num - 1).alias("stays_once"),
        has_min_degree(round_num).alias("stays_twice"),
    )
    degrees = graph.to_movies(
        users,
        F.count_if("stays_once").alias("links"),
        F.count_if("stays_twice").alias("core_links"),
    )
    new_removed_round = (
        F.when(removed_round.isNotNull(), removed_round)
        .when(F.col("links") < min_degree, round_num + 1)
        .when(F.col("core_links") < min_degree, round_num + 2)
    )
    joined = degrees.join(movies, "movie_id")
    return joined.select(
        "movie_id", new_removed_round.alias("removed_round"), "core_links"
    )


def _user_removal_rounds(
    graph: RatingGraph, movies: DataFrame, min_degree: int
) -> DataFrame:
    """Derive each user's removal round and core degree from the movies' removal rounds.

    A user is removed one round after the first of their ``min_degree`` longest-surviving movies.
    """
    movie_round = F.col("removed_round")
    edges = graph.edges.join(movies, "movie_id")
    longest_surviving = top_k(
        edges, ["user_id"], [movie_round.desc_nulls_first()], min_degree
    )
    user_round = F.when(F.count("*") < min_degree, 1).otherwise(F.min(movie_round) + 1)
    core_degrees = graph.to_users(
        movies, F.count_if(movie_round.isNull()).alias("core_links")
    )
    return (
        longest_surviving.groupBy("user_id")
        .agg(user_round.alias("removed_round"))
        .join(core_degrees, "user_id")
    )

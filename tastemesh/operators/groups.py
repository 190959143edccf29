"""Connected components of a graph of movies.

Alternating large-star and small-star steps (Kiveris et al., 2014) reduce each component to a star
centred on its minimum id, in a number of iterations that is logarithmic in practice. The edge count
never grows, and a movie's edges are only aggregated, never collected into an adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.sources.scratch import IterationScratch, materialize


def describe_components(movies: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``connected_components`` with each component's size and each movie's degree."""
    edges = materialize(edges)
    components = connected_components(movies, edges)
    sizes = materialize(
        components.groupBy("group_id").agg(F.count("*").alias("group_size"))
    )
    endpoints = edges.select(
        F.explode(F.array("movie_id", "other_id")).alias("movie_id")
    )
    return (
        components.join(sizes, "group_id")
        .join(
            endpoints.groupBy("movie_id").agg(F.count("*").alias("num_links")),
            "movie_id",
            "left",
        )
        .fillna({"num_links": 0})
        .select("movie_id", "group_id", "group_size", "num_links")
    )


def connected_components(movies: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each movie with the minimum id in its connected component, as ``group_id``."""
    min_ids = min_reachable_ids(edges, "movie_id", "other_id")
    components = movies.join(
        min_ids.withColumnRenamed("high", "movie_id"), "movie_id", "left"
    )
    return components.select(
        "movie_id", F.coalesce("low", "movie_id").alias("group_id")
    )


def min_reachable_ids(edges: DataFrame, *endpoint_cols: str) -> DataFrame:
    """Map each id (``high``) to the minimum id (``low``) reachable from it.

    ``edges`` must not contain self-loops. A component's minimum id gets no row of its own.
    """
    pairs = edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    scratch = IterationScratch(edges.sparkSession)
    while not _is_star_forest(pairs):
        with scratch.next():
            pairs = _small_star(_large_star(pairs))
    return pairs


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher-id neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.union(edges.select("low", "high")).toDF("node", "partner")
    min_ids = symmetric_edges.groupBy("node").agg(
        F.least(F.min("partner"), "node").alias("low")
    )
    higher_neighbours = symmetric_edges.where(F.col("partner") > F.col("node")).join(
        materialize(min_ids), "node"
    )
    return materialize(
        higher_neighbours.select(F.col("partner").alias("high"), "low").distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to the minimum of those neighbours."""
    min_ids = materialize(edges.groupBy("high").agg(F.min("low").alias("lowest")))
    non_min_edges = edges.join(min_ids, "high").where(F.col("low") != F.col("lowest"))
    return materialize(
        min_ids.union(non_min_edges.select("low", "lowest"))
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower-id neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    has_extra_edges = (F.max("is_high") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(has_extra_edges.alias("tangled"))
        .where("tangled")
        .isEmpty()
    )

"""Link similar members within each group without materializing all pairs.

Each task compares the members of a tile, skips pairs that are already connected, and returns one
link per member. A group too large for one tile is partitioned, and a few pivots sampled from the
whole group are replicated to every partition. Members linked to the group's most common pivot are
resolved. Only the rest are compared across partitions, so a large cluster of near-duplicates takes
linear work and no link is missed.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.kernels.arrays import chunks, spans
from tastemesh.llm.corpus import Batches, Columns, map_batches
from tastemesh.llm.numbering import is_run_start
from tastemesh.operators.tiles import explode_partition_ids, hash_partition_id
from tastemesh.sources.scratch import materialize, materialize_and_measure

# Takes the payloads of a batch of rows and returns a similarity predicate over pairs of those rows.
PairPredicateFactory = Callable[
    [pa.Array], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

_MEMBERS_PER_PIVOT = 32
_PAIRS_PER_BATCH = 1 << 20


def find_spanning_links(
    members: DataFrame, payloads: DataFrame, predicate_factory: PairPredicateFactory
) -> DataFrame:
    """Return ``(doc_id, label)`` links with the same connectivity as all similar pairs within groups.

    ``members`` is a materialized table of ``group``, ``doc_id`` and ``load``, the fraction of a
    tile that the member occupies. ``payloads`` has one ``payload`` per ``doc_id``.
    """
    large_groups, metrics = materialize_and_measure(
        _count_group_partitions(members, "parts").where(F.col("parts") > 1),
        groups=F.count("*"),
    )
    partitioned = (
        members.join(large_groups, "group", "left")
        .fillna({"parts": 1})
        .withColumn("part", hash_partition_id("doc_id", F.col("parts")))
    )
    links = materialize(
        _link_tiles(_intra_partition_tiles(partitioned), payloads, predicate_factory)
    )
    if metrics["groups"]:
        cross_tiles = _cross_partition_tiles(
            partitioned.where(F.col("parts") > 1), links
        )
        links = links.union(_link_tiles(cross_tiles, payloads, predicate_factory))
    return materialize(links.select("doc_id", "label").distinct())


def _count_group_partitions(members: DataFrame, output_col: str) -> DataFrame:
    return members.groupBy("group").agg(F.ceil(F.sum("load")).alias(output_col))


def _intra_partition_tiles(members: DataFrame) -> DataFrame:
    is_pivot = hash_partition_id("doc_id", F.col("parts") * _MEMBERS_PER_PIVOT) == 0
    target_parts = F.when(is_pivot, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(
        F.array("part")
    )
    return members.withColumn("part", F.explode(target_parts)).select(
        "group",
        "doc_id",
        "load",
        F.xxhash64("group", "part").alias("tile"),
        F.col("doc_id").alias("label"),
        F.col("doc_id").alias("side"),
        is_pivot.alias("leads"),
    )


def _cross_partition_tiles(members: DataFrame, links: DataFrame) -> DataFrame:
    labels = links.groupBy("group", "doc_id").agg(F.min("label").alias("label"))
    labelled = materialize(
        members.join(labels, ["group", "doc_id"], "left").withColumn(
            "label", F.coalesce("label", "doc_id")
        )
    )
    most_common_label = F.max_by("label", F.struct("count", "label")).alias("label")
    dominant_labels = materialize(
        labelled.groupBy("group", "label")
        .count()
        .groupBy("group")
        .agg(most_common_label)
    )
    unresolved = labelled.join(dominant_labels, ["group", "label"], "left_anti")
    probe_partition_counts = materialize(_count_group_partitions(unresolved, "parties"))
    probes = unresolved.join(probe_partition_counts, "group").withColumns(
        {
            "party": hash_partition_id("doc_id", F.col("parties")),
            "part": explode_partition_ids(F.col("parts")),
        }
    )
    candidates = labelled.join(probe_partition_counts, "group").withColumn(
        "party", explode_partition_ids(F.col("parties"))
    )
    tile = F.xxhash64("group", "part", "party").alias("tile")
    return (
        probes.withColumn("side", F.lit(0))
        .unionByName(candidates.withColumn("side", F.lit(1)))
        .select(
            "group",
            "doc_id",
            "load",
            tile,
            "label",
            "side",
            F.lit(False).alias("leads"),
        )
    )


def _link_tiles(
    tile_members: DataFrame,
    payloads: DataFrame,
    predicate_factory: PairPredicateFactory,
) -> DataFrame:
    """Link each row to the label of the first row in its connected component within the tile."""

    def link_partition(batches: Batches) -> Iterator[Columns]:
        for batch in _rebatch_by_tile(batches):
            group, doc_id, tile, label, side = (
                batch[name].to_numpy()
                for name in ("group", "doc_id", "tile", "label", "side")
            )
            label = label[
                _find_connected_components(
                    tile, label, side, predicate_factory(batch["payload"])
                )
            ]
            is_linked = label != doc_id
            yield group[is_linked], doc_id[is_linked], label[is_linked]

    partitioned = tile_members.join(payloads, "doc_id").repartition("tile")
    sorted_members = partitioned.sortWithinPartitions("tile", F.desc("leads"), "label")
    return map_batches(
        sorted_members, link_partition, "group bigint, doc_id bigint, label bigint"
    )


def _rebatch_by_tile(batches: Batches) -> Batches:
    """Regroup rows sorted by tile into batches of whole tiles, each with a total load of about 1."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch]) if pending else batch
        offsets = np.append(
            np.flatnonzero(is_run_start(rows["tile"].to_numpy())), len(rows)
        )
        loads = np.add.reduceat(rows["load"].to_numpy(), offsets[:-1])
        tile_chunks = chunks(np.arange(len(loads)), loads, 1)
        *complete, last = (
            rows[offsets[tiles[0]] : offsets[tiles[-1] + 1]] for tiles in tile_chunks
        )
        yield from complete
        pending = [last]
    yield from pending


def _find_connected_components(
    tile: np.ndarray,
    label: np.ndarray,
    side: np.ndarray,
    are_similar: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return the first row index of each row's component. Rows on the same side are not compared."""
    row_idx = np.arange(len(tile))
    is_tile_start = is_run_start(tile)
    roots = np.maximum.accumulate(row_idx * (is_tile_start | is_run_start(label)))
    num_following = (
        np.append(np.flatnonzero(is_tile_start), len(row_idx))[is_tile_start.cumsum()]
        - row_idx
        - 1
    )
    num_compared = 0
    while len(pending := np.flatnonzero(num_following > num_compared)):
        step = max(1, min(num_compared, _PAIRS_PER_BATCH // len(pending)))
        sizes = np.minimum(num_following[pending] - num_compared, step)
        left = pending.repeat(sizes)
        right = spans(pending + num_compared + 1, sizes)
        is_candidate = (roots[left] != roots[right]) & (side[left] != side[right])
        left = left[is_candidate]
        right = right[is_candidate]
        is_similar = are_similar(left, right)
        roots = _union_components(roots, left[is_similar], right[is_similar])
        num_compared += step
    return roots


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots

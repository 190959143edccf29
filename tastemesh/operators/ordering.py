"""Skew-resistant ranking and running totals.

A plain window sends each group to a single task. These operators instead range-partition the rows
into evenly sized slices. Each slice is scanned by its own task, and only one aggregate row per
slice and group is exchanged between slices.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tastemesh.functions.arrays import long_array
from tastemesh.sources.scratch import materialize, materialize_and_measure

Order = Sequence[Column | str]

# Ranges are expanded in chunks of this size to avoid building large arrays.
_RANGE_STEP = 4096

# monotonically_increasing_id puts the row index in this many low bits and the partition id above.
_INDEX_BITS = 33


def top_k(df: DataFrame, keys: Sequence[str], order_by: Order, k: int) -> DataFrame:
    """Keep the first ``k`` rows of each group and number them in a ``rank`` column.

    Spark applies the limit on both sides of the shuffle, so each task sends at most ``k`` rows of a
    skewed group. This holds for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000).
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def number_rows(
    df: DataFrame, order_by: Order, output_col: str
) -> tuple[DataFrame, int]:
    """Add global row numbers starting at 1. Returns the materialized table and its row count."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    materialized, metrics = materialize_and_measure(
        indexed, rows=F.count("*"), last=F.max(output_col)
    )
    if not metrics["rows"] or metrics["last"] < metrics["rows"]:
        # Ids within a single partition are already consecutive.
        return (
            materialized.withColumn(output_col, F.col(output_col) + 1),
            metrics["rows"],
        )
    partition_id = F.shiftright(output_col, _INDEX_BITS)
    sizes = dict(materialized.groupBy(partition_id).count().collect())
    offsets = accumulate((sizes.get(i, 0) for i in range(max(sizes))), initial=1)
    row_number = long_array(offsets)[partition_id] + F.col(output_col) % (
        1 << _INDEX_BITS
    )
    return materialized.withColumn(output_col, row_number), metrics["rows"]


def number_rows_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add row numbers starting at 1 within each group."""
    return running_sum(df, keys, order_by, F.lit(1), output_col)


def running_sum(
    df: DataFrame, keys: Sequence[str], order_by: Order, value: Column, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, including the current row."""
    sliced = _slices_with_prefix_aggregates(df, keys, order_by, F.sum(value), F.sum)
    window = _slice_window(order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total = F.sum(value).over(window) + F.coalesce("_carried", F.lit(0))
    return sliced.select(*df.columns, total.alias(output_col))


def previous_value(
    df: DataFrame, keys: Sequence[str], order_by: str, input_col: str, output_col: str
) -> DataFrame:
    """Add the previous row's ``input_col`` (a lag of 1), or null for a group's first row.

    ``order_by`` must be unique within a group, and ``input_col`` must not contain nulls.
    """
    sliced = _slices_with_prefix_aggregates(
        df, keys, [order_by], F.max_by(input_col, order_by), F.last
    )
    lagged = F.coalesce(F.lag(input_col).over(_slice_window([order_by])), "_carried")
    return sliced.select(*df.columns, lagged.alias(output_col))


def expand_range(
    df: DataFrame, first: Column, last: Column, output_col: str
) -> DataFrame:
    """Explode each row into one row per integer from ``first`` to ``last``, inclusive."""
    chunk_starts = F.explode(F.sequence(first, last, F.lit(_RANGE_STEP)))
    chunk = F.sequence("_start", F.least(F.col("_start") + _RANGE_STEP - 1, last))
    return (
        df.where(first <= last)
        .withColumn("_start", chunk_starts)
        .select(*df.columns, F.explode(chunk).alias(output_col))
    )


def first_unblocked_ranks(
    requests: DataFrame, blocked: DataFrame, key: str, most: int
) -> DataFrame:
    """Select the first unblocked positions of a shared ranking for each key.

    ``requests`` has one row per key with the number of positions ``wanted``, at most ``most``.
    ``blocked`` has one row per key and ``place``. A key with b blocked positions only needs the
    first b + wanted, so cost scales with the blocked rows rather than keys times ranking length.
    Returns the key, ``wanted``, ``place`` and its 1-based ``rank``.
    """
    blocked = materialize(blocked.select(key, "place"))
    with_counts = requests.join(blocked.groupBy(key).count(), key, "left")
    scan_depth = F.col("wanted") + F.coalesce("count", F.lit(0))
    unblocked = expand_range(with_counts, F.lit(1), scan_depth, "place").join(
        blocked, [key, "place"], "left_anti"
    )
    return (
        top_k(unblocked, [key], ["place"], most)
        .where(F.col("rank") <= F.col("wanted"))
        .select(key, "wanted", "place", "rank")
    )


def _slices_with_prefix_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    partial_agg: Column,
    combine: Callable[[str], Column],
) -> DataFrame:
    """Range-partition rows into slices and attach each group's aggregate over preceding slices."""
    # Range bounds are sampled, so materialize the slices to keep them consistent across both uses.
    slice_cols = {
        "_group": F.struct(*keys or [F.lit(0)]),
        "_slice": F.spark_partition_id(),
    }
    sliced, metrics = materialize_and_measure(
        df.repartitionByRange(*keys, *order_by).withColumns(slice_cols),
        last_slice=F.max("_slice"),
    )
    if not metrics["last_slice"]:
        return sliced.withColumn("_carried", F.lit(None))
    group_window = Window.partitionBy("_group").orderBy("_slice")
    prefix_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_aggs = (
        sliced.groupBy("_group", "_slice")
        .agg(partial_agg.alias("_carried"))
        .withColumn("_carried", combine("_carried").over(prefix_window))
        .where(F.isnotnull("_carried"))
    )
    # Only a slice's first group can span earlier slices, so at most one row per slice is broadcast.
    return sliced.join(F.broadcast(prefix_aggs), ["_group", "_slice"], "left")


def _slice_window(order_by: Order) -> WindowSpec:
    return Window.partitionBy("_group", "_slice").orderBy(*order_by)

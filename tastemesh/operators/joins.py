"""Join strategy selection based on row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.sources.scratch import materialize_and_measure

# With a few numeric columns, a hash table of this many rows takes tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if its row count is small enough.

    Broadcasting avoids shuffling the wide side of a join. Larger inputs use a regular shuffle join.
    """
    materialized, metrics = materialize_and_measure(df, rows=F.count("*"))
    return (
        F.broadcast(materialized)
        if metrics["rows"] <= MAX_BROADCAST_ROWS
        else materialized
    )

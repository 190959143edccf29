"""Parquet tables partitioned by hash bucket of a key column, so lookups can prune partitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_COLUMN = "bucket_"

MAX_BUCKETS = 1 << 14


def bucket_count(total_size: int, max_bucket_size: int) -> int:
    """Return the number of buckets for a table, capped at ``MAX_BUCKETS``.

    The count is a power of two, so each bucket of a finer table maps to one of a coarser table.
    """
    return min(1 << (total_size // max_bucket_size).bit_length(), MAX_BUCKETS)


def write_buckets(
    df: DataFrame, path: str, key_column: str, num_buckets: int
) -> DataFrame:
    """Write ``df`` partitioned by hash bucket and read it back, including ``BUCKET_COLUMN``."""
    bucketed_df = df.withColumn(BUCKET_COLUMN, _bucket_id(key_column, num_buckets))
    bucketed_df.hint("rebalance", BUCKET_COLUMN).write.partitionBy(
        BUCKET_COLUMN
    ).parquet(path)
    return df.sparkSession.read.schema(bucketed_df.schema).parquet(path)


def affected_buckets(df: DataFrame, key_column: str, num_buckets: int) -> list[int]:
    """Return the distinct bucket ids that the keys in ``df`` hash to."""
    return [
        bucket
        for (bucket,) in df.select(_bucket_id(key_column, num_buckets))
        .distinct()
        .collect()
    ]


def _bucket_id(key_column: str, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key_column), F.lit(num_buckets)).cast("int")

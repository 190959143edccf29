"""Batch and streaming readers that validate input tables against their declared schemas.

A source is a directory containing each table as ``<name>.parquet``, either a file or a directory.
Ratings and movies may also be ``<name>.csv``, and a job output that publishes a table of that name
is also a valid source. Given comma-separated directories, the first containing the table is used.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastemesh.sources import filesystem
from tastemesh.sources.csv_files import scan_movies_csv, scan_ratings_csv
from tastemesh.sources.outputs import Output
from tastemesh.sources.schemas import (
    SCHEMAS,
    SchemaError,
    require_columns,
    create_small_df,
)

_CSV_READERS = {"ratings": scan_ratings_csv, "movies": scan_movies_csv}


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read an input table's declared columns, raising if any is missing or has the wrong type."""
    return read_declared(spark, source, name, SCHEMAS[name])


def read_declared(
    spark: SparkSession, source: str, name: str, schema: str
) -> DataFrame:
    """Read a table like ``read_table``, using a caller-supplied schema."""
    expected_schema = StructType.fromDDL(schema)
    for folder in source.split(","):
        if filesystem.glob(spark.sparkContext, path := f"{folder}/{name}.parquet"):
            require_columns(spark.read.parquet(path).schema, expected_schema, name)
            return (
                spark.read.schema(expected_schema)
                .parquet(path)
                .select(*expected_schema.names)
            )
        if name in _CSV_READERS and filesystem.glob(
            spark.sparkContext, f"{folder}/{name}.csv"
        ):
            return _CSV_READERS[name](spark, f"{folder}/{name}.csv")
        if name in (output := Output(spark, folder)):
            published_df = output.current(name)
            require_columns(published_df.schema, expected_schema, name)
            return published_df.to(expected_schema)
    raise SchemaError(f"cannot use {name}: there is no such table in {source}")


def read_tables(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables, validating all of them before processing starts."""
    return [read_table(spark, source, name) for name in names]


def stream_table(
    spark: SparkSession, source: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet input table as a file stream."""
    for folder in source.split(","):
        if filesystem.glob(spark.sparkContext, f"{folder}/{name}.parquet"):
            break
    else:
        raise SchemaError(
            f"cannot follow {name}: there is no {name}.parquet in {source}"
        )
    reader = spark.readStream.schema(read_table(spark, folder, name).schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def ratings_from_records(spark: SparkSession, records: list[dict]) -> DataFrame:
    """Convert the ``{userId, movieId, rating}`` records of a web request to visitor ratings.

    Missing fields become null.
    """
    rows = [
        tuple(map(record.get, ("userId", "movieId", "rating"))) for record in records
    ]
    return create_small_df(spark, rows, SCHEMAS["visitors"])

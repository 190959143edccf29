"""Input table schemas and schema validation."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_epoch bigint",
    "movies": (
        "movie_id bigint, title string, genres string, imdb_link string, imdb_score double,"
        " poster string"
    ),
    "movie_links": "movie_id bigint, imdb_id string, tmdb_id bigint",
    "movie_tags": "user_id bigint, movie_id bigint, tag string, tagged_epoch bigint",
    "visitors": "user_id bigint, movie_id bigint, rating double",
    "submissions": (
        "submission_id bigint, received_at timestamp,"
        " records array<struct<user_id: bigint, movie_id: bigint, rating: double>>"
    ),
    "answers": "session_id bigint, seq bigint, ts timestamp, movie_id bigint, label string",
    "page_actions": "session_id bigint, seq bigint, ts timestamp, kind string",
    "rating_feed": (
        "feed_id bigint, user_id bigint, movie_id bigint, rating double, rated_epoch bigint,"
        " received_at timestamp"
    ),
    "rating_lines": "file_id bigint, line_no bigint, line_text string",
    "catalog_lines": "file_id bigint, line_no bigint, line_text string",
}

# Stored types that the Parquet reader converts losslessly to each declared type.
_COMPATIBLE_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "double": ("float",),
    "timestamp": ("timestamp_ntz",),
}


class SchemaError(ValueError):
    """Raised when an input or required column is missing, or a column has an incompatible type."""


def require_columns(
    actual_schema: StructType, expected_schema: StructType, name: str
) -> None:
    """Raise a ``SchemaError`` listing any expected columns that are missing or of the wrong type."""
    errors = []
    for field in expected_schema:
        if field.name not in actual_schema.names:
            errors.append(f"{field.name} is missing")
        elif not _is_compatible_type(
            actual_schema[field.name].dataType, field.dataType
        ):
            actual_type = actual_schema[field.name].dataType.simpleString()
            errors.append(
                f"{field.name} is {actual_type}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"cannot use {name}: {'; '.join(errors)}")


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid a job on Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _is_compatible_type(actual_type: DataType, expected_type: DataType) -> bool:
    expected_name = expected_type.simpleString()
    return actual_type.simpleString() in (
        expected_name,
        *_COMPATIBLE_TYPES.get(expected_name, ()),
    )

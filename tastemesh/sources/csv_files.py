"""Lossless UTF-8 CSV readers and writers for ratings, catalogs and recommendation lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastemesh.sources.schemas import SCHEMAS, SchemaError

# Per-table mapping from column name to CSV header.
CSV_HEADERS = {
    "ratings": {
        "user_id": "userId",
        "movie_id": "movieId",
        "rating": "rating",
        "rated_epoch": "timestamp",
    },
    "movies": {
        "movie_id": "movieId",
        "title": "title",
        "genres": "genres",
        "imdb_link": "Imdb Link",
        "imdb_score": "IMDB Score",
        "poster": "Poster",
    },
    "movie_links": {"movie_id": "movieId", "imdb_id": "imdbId", "tmdb_id": "tmdbId"},
    "movie_tags": {
        "user_id": "userId",
        "movie_id": "movieId",
        "tag": "tag",
        "tagged_epoch": "timestamp",
    },
}

# Escape quotes by doubling them, not with a backslash, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def with_csv_headers(df: DataFrame, table_name: str) -> DataFrame:
    """Select an input table's columns, aliased to their CSV headers."""
    return df.select(
        *(F.col(name).alias(header) for name, header in CSV_HEADERS[table_name].items())
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV files in a new directory."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files, failing on a header mismatch or a malformed record.

    Without a schema, all columns are read as strings. Multiline files are not splittable across
    tasks, so pass ``multi_line=False`` when no value contains a line break.
    """
    reader = spark.read.options(**_CSV_OPTIONS)
    return reader.csv(
        path, schema, multiLine=multi_line, enforceSchema=False, mode="FAILFAST"
    )


def count_lines(spark: SparkSession, path: str) -> int:
    """Count raw lines, including headers, without parsing any records."""
    return spark.read.text(path).count()


def scan_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read rating files as the ``ratings`` table."""
    schema = "userId bigint, movieId bigint, rating double, timestamp bigint"
    return read_csv(spark, path, schema, multi_line=False).toDF(*CSV_HEADERS["ratings"])


def scan_movies_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read catalog files as the ``movies`` table.

    Columns are matched by header, in any order. The link, score and poster columns are optional,
    and non-numeric scores become null.
    """
    raw_df = read_csv(spark, path, schema=None)
    missing = [
        header
        for header in ("movieId", "title", "genres")
        if header not in raw_df.columns
    ]
    if missing:
        raise SchemaError(f"cannot use {path}: no column {', '.join(missing)}")
    columns = []
    for field in StructType.fromDDL(SCHEMAS["movies"]):
        header = CSV_HEADERS["movies"][field.name]
        raw_col = raw_df[header] if header in raw_df.columns else F.lit(None)
        cast_fn = raw_col.try_cast if field.name == "imdb_score" else raw_col.cast
        columns.append(cast_fn(field.dataType).alias(field.name))
    return raw_df.select(*columns)

"""Display, enrich and audit the movie catalog."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh import defaults
from tastemesh.functions.text import title_key
from tastemesh.sources.scratch import materialize

# Columns shown in movie lists.
DISPLAY_COLUMNS = ("title", "genres", "imdb_link", "imdb_score")

# All movie attribute columns in the catalog.
DETAIL_COLUMNS = (*DISPLAY_COLUMNS, "poster")

# Lineage of a catalog value: its source file and line number.
SOURCE_LINE_TYPE = "struct<file_id: bigint, line_no: bigint>"


def select_display_columns(movies: DataFrame) -> DataFrame:
    """Select the movie id and the display columns."""
    return movies.select("movie_id", *DISPLAY_COLUMNS)


def card_details(
    movies: DataFrame, default_poster: str = defaults.DEFAULT_POSTER
) -> DataFrame:
    """Return each movie's title, link and poster, using a default image for missing posters."""
    poster = F.coalesce(_null_if_empty("poster"), F.lit(default_poster))
    return movies.select("movie_id", "title", "imdb_link", poster.alias("poster"))


def fill_links(movies: DataFrame, links: DataFrame, link_prefix: str) -> DataFrame:
    """Fill missing IMDb links from the link table, and add ``tmdb_id`` and a ``status``."""
    expected_link = F.concat(F.lit(link_prefix), _null_if_empty("imdb_id"), F.lit("/"))
    status = (
        F.when(expected_link.isNull(), "unknown")
        .when(_null_if_empty("imdb_link").isNull(), "filled")
        .when(F.col("imdb_link") == expected_link, "ok")
        .otherwise("conflict")
    )
    link = F.coalesce(_null_if_empty("imdb_link"), expected_link, "imdb_link")
    joined = movies.join(links, "movie_id", "left")
    return joined.withColumns({"imdb_link": link, "status": status}).drop("imdb_id")


def audit_movie_ids(
    ratings: DataFrame, tags: DataFrame, movies: DataFrame, links: DataFrame
) -> DataFrame:
    """Report which tables contain each movie id, using one aggregation instead of three joins."""
    tables = {"ratings": ratings, "tags": tags, "movies": movies, "links": links}
    references = reduce(
        DataFrame.unionByName,
        (
            df.select("movie_id", F.lit(name).alias("table"))
            for name, df in tables.items()
        ),
    )
    row_counts = {name: F.count_if(F.col("table") == name) for name in tables}
    status = (
        F.when(~F.col("in_catalog"), "uncatalogued")
        .when(F.col("num_ratings") + F.col("num_tags") == 0, "unused")
        .when(~F.col("in_links"), "unlinked")
        .otherwise("ok")
    )
    return (
        references.groupBy("movie_id")
        .agg(
            (row_counts["movies"] > 0).alias("in_catalog"),
            (row_counts["links"] > 0).alias("in_links"),
            row_counts["ratings"].alias("num_ratings"),
            row_counts["tags"].alias("num_tags"),
        )
        .withColumn("status", status)
    )


def find_duplicate_titles(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return movies with duplicate titles, each with the id of its group's most rated movie."""
    rating_counts = ratings.groupBy("movie_id").agg(F.count("*").alias("num_ratings"))
    keyed_movies = materialize(
        movies.select("movie_id", "title", title_key().alias("title_key"))
        .join(rating_counts, "movie_id", "left")
        .fillna({"num_ratings": 0})
    )
    title_groups = keyed_movies.groupBy("title_key").agg(
        F.min_by("movie_id", F.struct(-F.col("num_ratings"), "movie_id")).alias(
            "main_id"
        ),
        F.count("*").alias("group_size"),
        F.sum("num_ratings").alias("group_ratings"),
    )
    duplicate_groups = materialize(title_groups.where(F.col("group_size") > 1))
    return keyed_movies.join(duplicate_groups, "title_key").drop("title_key")


def with_source_lines(movies: DataFrame, has_lineage: bool) -> DataFrame:
    """Add each value's source file and line, or null if the value is null or has no lineage."""
    source_line = (
        F.struct("file_id", "line_no")
        if has_lineage
        else F.lit(None).cast(SOURCE_LINE_TYPE)
    )
    lineage_cols = (
        F.when(F.col(name).isNotNull(), source_line).alias(f"{name}_line")
        for name in DETAIL_COLUMNS
    )
    return movies.select("movie_id", *DETAIL_COLUMNS, *lineage_cols)


def merge_catalog_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the rows to upsert, taking each column's value from its latest source line.

    Both inputs come from ``with_source_lines``. Retaining the source lines makes the merge
    idempotent and independent of the order in which updates are applied.
    """
    latest_values = (
        F.max(F.struct(f"{name}_line", name)).alias(name) for name in DETAIL_COLUMNS
    )
    return (
        existing.join(updates, "movie_id", "left_semi")
        .unionByName(updates)
        .groupBy("movie_id")
        .agg(*latest_values)
        .select("movie_id", *(f"{name}.*" for name in DETAIL_COLUMNS))
        .select(*existing.columns)
    )


def compare_catalogs(new: DataFrame, old: DataFrame) -> DataFrame:
    """Return the new catalog with a ``change`` column: inserted, updated or unchanged."""
    old_values = old.select("movie_id", F.struct(*DETAIL_COLUMNS).alias("before"))
    change_type = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.struct(*DETAIL_COLUMNS).eqNullSafe(F.col("before")), "unchanged")
        .otherwise("updated")
    )
    return new.join(old_values, "movie_id", "left").select(
        "movie_id", *DETAIL_COLUMNS, change_type.alias("change")
    )


def _null_if_empty(col_name: str) -> Column:
    return F.when(F.col(col_name) != "", F.col(col_name))

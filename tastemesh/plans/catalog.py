"""Jobs for browsing and maintaining the movie catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh import defaults
from tastemesh.operators import catalog, genres
from tastemesh.operators.ordering import number_rows
from tastemesh.sources.outputs import Output
from tastemesh.sources.tables import read_table, read_tables


def movie_genre_rows(spark: SparkSession, source: str) -> DataFrame:
    """Losslessly explode the pipe-separated genres into rows for joining and counting."""
    return genres.explode_genres(read_table(spark, source, "movies"))


def genre_counts(
    spark: SparkSession, source: str, more_than: int = defaults.FREQUENT_GENRE_MOVIES
) -> DataFrame:
    """Rank genres by movie count and flag those frequent enough to sample for a slate."""
    counts = genres.count_genres(read_table(spark, source, "movies"))
    counts = counts.withColumn("frequent", genres.is_frequent(more_than))
    ranked, _ = number_rows(counts, [F.desc("num_movies"), "genre"], "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def filter_genre(
    spark: SparkSession,
    source: str,
    genre: str = "Music",
    pattern: str = "Music|Sci.Fi",
) -> DataFrame:
    """Filter the catalog by genre using exact token, substring and regex matching.

    All three filters share one scan, and ``match_mode`` identifies which one produced each row.
    """
    terms = {"token": genre, "substring": genre, "pattern": pattern}
    match_modes = [
        F.when(genres.has_genre(term, mode), mode) for mode, term in terms.items()
    ]
    movies = catalog.select_display_columns(read_table(spark, source, "movies"))
    matches = movies.select(F.explode(F.array(*match_modes)).alias("match_mode"), "*")
    return matches.where(F.isnotnull("match_mode"))


def catalog_link_fill(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    link_prefix: str = "https://films.example.org/title/tt",
) -> DataFrame:
    """Backfill missing movie links from their external ids, and validate the existing links.

    Publishes the updated catalog as ``movies``. Conflicting links are reported, not overwritten.
    """
    movies, links = read_tables(spark, source, "movies", "movie_links")
    backfilled = catalog.fill_links(movies, links, link_prefix)
    published = Output(spark, output).replace("movies", backfilled)
    return published.select("movie_id", "imdb_link", "tmdb_id", "status")


def movie_id_audit(spark: SparkSession, source: str) -> DataFrame:
    """Check movie id referential integrity across four tables to find orphaned and unused ids.

    Ratings with ``uncatalogued`` ids are dropped by any inner join with the catalog.
    """
    tables = read_tables(
        spark, source, "ratings", "movie_tags", "movies", "movie_links"
    )
    return catalog.audit_movie_ids(*tables)


def duplicate_titles(spark: SparkSession, source: str) -> DataFrame:
    """Report duplicate catalog titles, with each group's most rated movie as the canonical id."""
    return catalog.find_duplicate_titles(
        *read_tables(spark, source, "movies", "ratings")
    )

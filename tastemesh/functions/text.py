"""Column expressions for parsing and normalising genre lists, titles and tags."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def split_genres(genres: Column | str = "genres") -> Column:
    """Split a pipe-delimited genre list, preserving empty and duplicate entries."""
    return F.split(genres, r"\|")


def distinct_genres(genres: Column | str = "genres") -> Column:
    """Return the distinct, non-empty entries of a genre list."""
    return F.array_distinct(F.array_remove(split_genres(genres), ""))


def extract_release_year(title: Column | str = "title") -> Column:
    """Extract the year from a title's trailing ``(YYYY)``, or null if there is none."""
    return F.regexp_extract(F.rtrim(title), r"\(([0-9]{4})\)\z", 1).try_cast("int")


def lower_case(text: Column) -> Column:
    """Lowercase text with full Unicode case mapping, regardless of the executor's locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY").cast("string")


def title_key(title: Column | str = "title") -> Column:
    """Build a match key by trimming, NFC-normalising and lowercasing a title.

    Returns null for a null or blank title. Uses a UDF because Spark has no Unicode normalisation.
    """

    @F.pandas_udf("string")
    def normalise_titles(titles: pd.Series) -> pd.Series:
        return titles.map(
            lambda text: unicodedata.normalize("NFC", text).lower() if text else None
        )

    return normalise_titles(F.trim(title))

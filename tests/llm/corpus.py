"""Small test corpora and related helpers. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh.sources.schemas import create_small_df

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "score spans start end length rank group label tile part count digest version payload kept"
    " toxic position size column0 units key"
).split()


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random text with a heavily skewed word frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(map(str, word_ids)).translate(
        str.maketrans("0123456789", "aeioulmnrz")
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "One",
    "twin text here",
    "twin text here",
    "ÄÖ É İ ß ΣΑΣ é    x \u0085 日本語 \U0001f600\U0001f600 ﻿\x00 end",
    "It's   spaced,\n\n  isn't it? We'll see.<|endoftext|> <|startoftext|>x 12.5%",
    generate_text(0, 60_000),
    "x" * 20_000,
]


def documents(spark: SparkSession, texts: list[str | None] | list[tuple]) -> DataFrame:
    """Build a DataFrame from texts (numbered from 0) or (id, text) rows, plus conflicting columns."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(None).cast("string") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating None as an empty string."""
    return (text or "").encode().lower().decode()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows as dictionaries indexed by the key column, which must be unique."""
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}

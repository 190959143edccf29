"""Helpers for writing small source tables, querying them with DuckDB, and comparing results."""

import io
import re
import uuid
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

_LONG = pa.int64()
_DOUBLE = pa.float64()
_TEXT = pa.string()
_INSTANT = pa.timestamp("us", "UTC")
_RATING_FIELDS = {"user_id": _LONG, "movie_id": _LONG, "rating": _DOUBLE}
_EVENT_FIELDS = {"session_id": _LONG, "seq": _LONG, "ts": _INSTANT}
_LINE_FIELDS = {"file_id": _LONG, "line_no": _LONG, "line_text": _TEXT}

TABLE_SCHEMAS = {
    "ratings": {**_RATING_FIELDS, "rated_epoch": _LONG},
    "movies": {
        "movie_id": _LONG,
        "title": _TEXT,
        "genres": _TEXT,
        "imdb_link": _TEXT,
        "imdb_score": _DOUBLE,
        "poster": _TEXT,
    },
    "movie_links": {"movie_id": _LONG, "imdb_id": _TEXT, "tmdb_id": _LONG},
    "movie_tags": {
        "user_id": _LONG,
        "movie_id": _LONG,
        "tag": _TEXT,
        "tagged_epoch": _LONG,
    },
    "visitors": _RATING_FIELDS,
    "submissions": {
        "submission_id": _LONG,
        "received_at": _INSTANT,
        "records": pa.list_(pa.struct(_RATING_FIELDS)),
    },
    "answers": {**_EVENT_FIELDS, "movie_id": _LONG, "label": _TEXT},
    "page_actions": {**_EVENT_FIELDS, "kind": _TEXT},
    "rating_feed": {
        "feed_id": _LONG,
        **_RATING_FIELDS,
        "rated_epoch": _LONG,
        "received_at": _INSTANT,
    },
    "rating_lines": _LINE_FIELDS,
    "catalog_lines": _LINE_FIELDS,
}

# Midnight UTC on Wednesday, 1 January 2025.
BASE_EPOCH = 1_735_689_600
SECONDS_PER_DAY = 86_400

# A global window appears in the plan as a sort over a single partition.
_UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
    r"|Window \[.*\n.*Sort .*\n.*Exchange SinglePartition"
)


def to_micros(epoch_seconds: float) -> int:
    """Convert epoch seconds to microseconds, the unit used by timestamp columns."""
    return round(epoch_seconds * 1_000_000)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Append a Parquet file to each named source table, padding short rows with nulls."""
    for name, rows in tables.items():
        records = [dict(zip(TABLE_SCHEMAS[name], row)) for row in rows]
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(records, pa.schema(TABLE_SCHEMAS[name]))
        # Spark skips hidden files, so a running stream never reads a partially written file.
        temp_file = table_dir / ".draft"
        pq.write_table(table, temp_file)
        temp_file.rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def run_sql(source: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in the source directory."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(source, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE TABLE {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(query))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    rows = map(tuple, df.select(*columns or df.columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_table(df: DataFrame, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats use a 1e-9 relative tolerance."""
    actual = _normalize_table(df.toArrow())
    expected = _normalize_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.type == expected_col.type or pa.types.is_list(
            actual_col.type
        ), name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            assert not [(left, right) for left, right in pairs if left != right][
                :5
            ], name


def find_unscalable_operators(df: DataFrame) -> list[str]:
    """Return the cross joins, row-at-a-time Python UDFs and global windows in the physical plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return _UNSCALABLE_PLAN_PATTERN.findall(plan.getvalue())


def load_rating_matrix(source: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return user ids, movie ids and a dense matrix of the highest rating per user and movie."""
    ratings = run_sql(source, "FROM ratings WHERE rating BETWEEN 0.5 AND 5")
    user_ids, row_indices = np.unique(ratings["user_id"], return_inverse=True)
    movie_ids, col_indices = np.unique(ratings["movie_id"], return_inverse=True)
    matrix = np.zeros((len(user_ids), len(movie_ids)))
    np.maximum.at(matrix, (row_indices, col_indices), np.asarray(ratings["rating"]))
    return user_ids, movie_ids, matrix


def _normalize_table(table: pa.Table) -> pa.Table:
    tz_naive_fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    scalar_fields = [
        field for field in tz_naive_fields if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.cast(pa.schema(tz_naive_fields)).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )

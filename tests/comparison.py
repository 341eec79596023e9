"""Helpers for comparing Spark results with DuckDB results on the same tables."""

from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "BIGINT[]": "array<bigint>",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    conn = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        source = table_path / "*.parquet" if table_path.is_dir() else table_path
        conn.execute(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{source}'")
    return conn


def fetch_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as conn:
        return conn.execute(sql).fetchall()


def to_multiset(rows) -> Counter:
    """Convert rows to an unordered multiset, rounding doubles to 12 significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(_to_hashable(tuple(row)) for row in rows)


def assert_same_rows(actual, expected) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    assert not extra and not missing, (
        f"{len(extra)} surplus rows, such as {extra[:3]}; "
        f"{len(missing)} missing rows, such as {missing[:3]}"
    )


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame matches the DuckDB query's column names, types and rows."""
    with connect_duckdb(data_dir) as conn:
        cursor = conn.execute(sql)
        expected_dtypes = [
            (name, SPARK_TYPES[str(dtype)]) for name, dtype, *_ in cursor.description
        ]
        expected_rows = cursor.fetchall()
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"{actual_df.dtypes} instead of {expected_dtypes}"
    assert_same_rows(actual_df, expected_rows)


def _to_hashable(value):
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    return float(f"{value:.12g}") if isinstance(value, float) else value

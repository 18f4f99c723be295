"""Compare Spark results with DuckDB reference results and with each other."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path
from typing import NamedTuple

import duckdb
from pyspark.sql import DataFrame, Row

from recoup.sources.schemas import TABLES

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}


class CollectedResult(NamedTuple):
    """The column names, types and rows of a collected DataFrame."""

    dtypes: list[tuple[str, str]]
    rows: list[Row]


def collect_result(df: DataFrame) -> CollectedResult:
    return CollectedResult(df.dtypes, df.collect())


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the source tables in ``data_dir`` as views."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, selecting only ``columns`` if given."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def index_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to its column value, or to a tuple for multiple columns. Keys must be unique."""
    rows = df.select(key, *columns).collect()
    values_by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows), f"{key} is not unique"
    return values_by_key


def run_reference_sql(sql: str, data_dir: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(result: CollectedResult, sql: str, data_dir: str) -> int:
    """Assert that the schema and rows match DuckDB's, ignoring row order; return the row count."""
    with connect_duckdb(data_dir) as connection:
        query = connection.sql(sql)
        expected_types = [
            (name, str(dtype)) for name, dtype in zip(query.columns, query.types)
        ]
        expected_rows = query.fetchall()
    actual_types = [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in result.dtypes
    ]
    assert actual_types == expected_types, f"{actual_types} != {expected_types}"
    assert_same_rows(result.rows, expected_rows)
    return len(expected_rows)


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that rows match in any order: floats within a tolerance, other values exactly."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert all(map(_values_match, left, right)), f"{tuple(left)} != {tuple(right)}"


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.8e}" for value in row if isinstance(value, float)
    ]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return repr(one) == repr(other) or math.isclose(
            one, other, rel_tol=1e-10, abs_tol=1e-10
        )
    return one == other

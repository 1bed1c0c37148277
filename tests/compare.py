"""Compare Spark results with DuckDB results or expected rows, with a tolerance for floating-point summation order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dicts. Unlike ``collect``, this preserves timestamp time zones."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples of the given columns, or of all columns if none are given."""
    return [
        tuple(row.values()) for row in records(df.select(*columns) if columns else df)
    ]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET timezone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr(
        [None if isinstance(value, float) else str(value) for value in row]
    )
    return non_float_key, [
        float(f"{value:.6g}") for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-13)
    return actual == expected


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], label: str = "rows"
) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} {label}, expected {len(expected)}"
    mismatches = [
        (a, e)
        for a, e in zip(actual, expected, strict=True)
        if len(a) != len(e) or not all(map(_values_match, a, e))
    ]
    assert not mismatches, f"{len(mismatches)} {label} differ, first: {mismatches[0]}"


def _arrow_to_tuples(table: pa.Table) -> list[tuple]:
    columns = [
        c.cast("int64") if pa.types.is_timestamp(c.type) else c for c in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def assert_same_frames(actual: DataFrame, expected: DataFrame) -> None:
    assert actual.columns == expected.columns
    assert_same_rows(
        _arrow_to_tuples(actual.toArrow()), _arrow_to_tuples(expected.toArrow())
    )


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).sql(query).to_arrow_table()
    assert actual.columns == expected.column_names
    assert_same_rows(
        _arrow_to_tuples(actual.toArrow()),
        _arrow_to_tuples(expected),
        f"rows from {data_dir}",
    )

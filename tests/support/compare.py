"""Helpers for comparing results regardless of row order."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def rows(table: DataFrame | pa.Table | list[dict]) -> list[dict]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return table if isinstance(table, list) else table.to_pylist()


def single_row(df: DataFrame) -> dict:
    """Return the DataFrame's only row, raising unless there is exactly one."""
    (row,) = rows(df)
    return row


def collect_by_key(table: DataFrame | list[dict], key: str, *columns: str) -> dict:
    """Map each unique key to its full row (no columns given), a single value (one column) or a tuple (several)."""
    result = {}
    for row in rows(table):
        assert row[key] not in result, f"{key} {row[key]!r} occurs twice"
        values = tuple(row[name] for name in columns)
        result[row[key]] = values[0] if len(values) == 1 else values or row
    return result


def values(table: DataFrame | list[dict], *columns: str) -> list[tuple]:
    """Return the selected columns as a sorted list of row tuples."""
    return sorted(
        (tuple(row[name] for name in columns) for row in rows(table)), key=_sort_key
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs have the same rows, including duplicates. Floats are compared with a small tolerance."""
    actual, expected = rows(actual), rows(expected)
    columns = list((expected or actual or [{}])[0])
    assert not actual or list(actual[0]) == columns
    is_float = {
        name: any(isinstance(row[name], float) for row in expected) for name in columns
    }
    columns.sort(key=is_float.get)
    actual_rows = values(actual, *columns)
    expected_rows = values(expected, *columns)
    if len(actual_rows) != len(expected_rows) or not all(
        all(map(_is_close, left, right))
        for left, right in zip(actual_rows, expected_rows)
    ):
        extra = Counter(actual_rows) - Counter(expected_rows)
        missing = Counter(expected_rows) - Counter(actual_rows)
        raise AssertionError(
            f"{len(actual_rows)} rows against {len(expected_rows)} expected, with columns {columns}\n"
            f"{extra.total()} unexpected, such as {list(extra)[:3]}\n"
            f"{missing.total()} missing, such as {list(missing)[:3]}"
        )


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan, which includes AQE changes once the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def run_sql(connection: duckdb.DuckDBPyConnection, statement: str) -> pa.Table:
    return pa.table(connection.sql(statement))


def _sort_key(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-12)
    return one == other

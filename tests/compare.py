"""Helpers for comparing results as multisets of rows, with DuckDB as an independent reference."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from wickline.sources.datasets import SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{pattern}')")
        return connection.sql(query).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples, in a sort order that tolerates floating-point error."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        float_mask = [pa.types.is_floating(field.type) for field in result.schema]
        rows = list(zip(*(column.to_pylist() for column in result.columns)))
    else:
        rows = [tuple(row) for row in result]
        float_mask = [
            any(isinstance(value, float) for value in column) for column in zip(*rows)
        ]

    def sort_key(row: tuple) -> tuple:
        exact_keys = [
            repr(value) if value is None else str(value)
            for value, is_float in zip(row, float_mask)
            if not is_float
        ]
        return exact_keys, [
            _rounded_sort_key(value)
            for value, is_float in zip(row, float_mask)
            if is_float
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(
    actual, expected, rel: float = 1e-9, tolerance: float = 1e-11
) -> None:
    """Assert that rows and duplicate counts match in any order, with a tolerance for floats."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            _values_match(a, b, rel, tolerance)
            for a, b in zip(actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"found {actual_row}\nwanted {expected_row}\n({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as a DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert _columns(actual) == _columns(expected)
    assert_same_rows(actual, expected)


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _rounded_sort_key(value: float | None) -> tuple:
    if value is None or math.isnan(value):
        return (0 if value is None else 1, 0.0)
    return (2, float(f"{value:.6e}") if abs(value) > 1e-10 else 0.0)


def _values_match(a, b, rel: float, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b

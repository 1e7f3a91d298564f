"""Order-insensitive result comparisons, with a tolerance for floating-point summation error."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from trackmill.sources.tables import TABLES


def run_duckdb(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, counting duplicates and ignoring order."""
    actual, expected = (
        sorted(
            collect_rows(side) if isinstance(side, DataFrame) else map(tuple, side),
            key=_sort_key,
        )
        for side in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_duckdb(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    actual = result_df.toArrow()
    expected = run_duckdb(query, data_dir)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} instead of {_column_types(expected)}"
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float | int):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def _sort_key(row: Sequence) -> tuple:
    """Return a key that sorts by non-float values first, so floating-point error cannot misalign rows."""
    exact_values = [
        value for value in row if not isinstance(value, float) and value is not None
    ]
    rounded_floats = [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]
    return [value is None for value in row], repr(exact_values), rounded_floats

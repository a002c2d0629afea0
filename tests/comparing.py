"""Helpers for comparing a DataFrame with a DuckDB query result, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-12


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            conn.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    """Return the rows sorted by non-float columns first, so rounding errors can't reorder them."""
    columns = [column.to_pylist() for column in table.columns]
    sort_indices = sorted(
        range(len(columns)),
        key=lambda index: "double" in str(table.schema.types[index]),
    )
    return sorted(
        zip(*columns),
        key=lambda row: [(row[index] is None, row[index]) for index in sort_indices],
    )


def is_close(actual, expected) -> bool:
    """Check equality within floating-point tolerance, recursing into lists and tuples."""
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(map(is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(
            actual, expected, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
        )
    return actual == expected


def _type_names(table: pa.Table) -> list[str]:
    """Return the column type names, identifying list types by their element type only."""
    return [
        f"list of {t.value_type}" if pa.types.is_list(t) else str(t)
        for t in table.schema.types
    ]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows, including duplicates."""
    assert actual.column_names == expected.column_names
    assert _type_names(actual) == _type_names(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the result of running ``sql`` against the tables in ``data_dir``."""
    assert_same_table(result_df.toArrow(), run_sql(sql, data_dir))


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame, or the given columns of it, as sorted tuples with nulls last."""
    return _to_sorted_rows((df.select(*columns) if columns else df).toArrow())

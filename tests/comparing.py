"""Test helpers for comparing results with DuckDB or expected rows, and detecting file rewrites."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from loanmart.queries.statements import with_shared_ctes

TABLES = (
    "loan_ledger",
    "ledger_changes",
    "ledger_csv_lines",
    "ingest_requests",
    "backfill_requests",
    "label_definitions",
)
_SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def run_sql(sql: str, tables_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run SQL in DuckDB against the tables in `tables_dir` and return the column types and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(tables_dir, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
            )
        result = connection.execute(sql)
        dtypes = [(name, str(dtype).lower()) for name, dtype, *_ in result.description]
        return [
            (name, _SPARK_TYPE_NAMES.get(dtype, dtype)) for name, dtype in dtypes
        ], result.fetchall()


def fetch_sql_rows(sql: str, tables_dir: str) -> list[tuple]:
    """Run a query that may reference the shared CTEs and return its rows."""
    return run_sql(with_shared_ctes(sql), tables_dir)[1]


def assert_matches_sql(actual_df: DataFrame, sql: str, tables_dir: str) -> None:
    expected_dtypes, expected_rows = run_sql(sql, tables_dir)
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"{actual_df.dtypes} != {expected_dtypes}"
    assert_same_rows(actual_df.collect(), expected_rows)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that two multisets of rows are equal, within a floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} rows"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        rows_match = actual_row == expected_row or all(
            _is_close(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} != {expected_row}"


def list_files_with_mtimes(folder: Path | str) -> set[tuple[Path, int]]:
    """List files with their modification times so that tests can detect rewrites."""
    return {
        (path, path.stat().st_mtime_ns)
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b

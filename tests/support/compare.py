"""Helpers for comparing results with expected rows or with reference SQL run in DuckDB."""

import csv
import inspect
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from aftergale.sources.schemas import TABLES


def rows_of(result) -> list[tuple]:
    """Collect the rows of a DataFrame, Arrow table or iterable as tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def read_csv_rows(folder: Path | str) -> list[dict[str, str]]:
    """Read all CSV part files in a folder with the standard library reader."""
    rows = []
    for part_path in Path(folder).glob("*.csv"):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            rows.extend(csv.DictReader(csv_file))
    return rows


def assert_rows(
    actual, expected, ordered: bool = False, tolerance: float = 1e-9
) -> None:
    """Assert that both inputs have the same rows, comparing floats within ``tolerance``."""
    actual = rows_of(actual)
    expected = rows_of(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = actual_row == expected_row or all(
            _close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def get_reference_sql(query) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


def run_sql(sql: str, folder: str, **extra_tables: pa.Table) -> pa.Table:
    """Run SQL in DuckDB against the input tables in ``folder`` and any ``extra_tables``."""
    with duckdb.connect() as connection:
        for name, table in extra_tables.items():
            connection.register(name, table)
        for name in TABLES:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    result: DataFrame,
    sql: str,
    folder: str,
    ordered: bool = False,
    **extra_tables: pa.Table,
) -> None:
    """Assert that ``result`` has the same column names, types and rows as the SQL output."""
    actual = result.toArrow()
    expected = run_sql(sql, folder, **extra_tables)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows(actual, expected, ordered)


def _sort_key(row: tuple) -> tuple:
    non_float_key = tuple(
        "" if isinstance(value, float) else repr(value) for value in row
    )
    return non_float_key, tuple(
        f"{value + 0.0:.7g}" for value in row if isinstance(value, float)
    )


def _close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b

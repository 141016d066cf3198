"""Helpers for comparing Spark results with DuckDB results or explicit expected rows."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run DuckDB SQL against the tables in `data_dir`."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            conn.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return conn.sql(statement).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    return _sort_rows(map(tuple, df.select(*(columns or df.columns)).collect()))


def physical_plan(df: DataFrame) -> str:
    """Return the formatted `explain` output, with one numbered section per operator."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_tables_equal(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point noise."""
    actual = actual.toArrow()
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    assert _column_types(actual) == _column_types(expected)
    actual_rows = _table_rows(actual)
    expected_rows = _table_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _column_types(table: pa.Table) -> list[tuple]:
    return [(field.name, field.type.id) for field in table.schema]


def _table_rows(table: pa.Table) -> list[tuple]:
    floats_last = sorted(
        table.columns, key=lambda column: pa.types.is_floating(column.type)
    )
    normalized = (
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c for c in floats_last
    )
    return _sort_rows(zip(*(column.to_pylist() for column in normalized)))


def _sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted

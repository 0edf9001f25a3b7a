"""Helpers for comparing query results against DuckDB, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            location = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{location}')"
            )
        return connection.sql(sql).to_arrow_table()


def _sort_key(value):
    """Return a sort key that ignores floating-point rounding differences."""
    if isinstance(value, (list, tuple)):
        return 3, [_sort_key(item) for item in value]
    if value is None:
        return 0, 0
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, round(value, 5))
    return 1, value


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-9, abs_tol=tolerance
        )
    return actual == expected


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{_normalize_type(data_type.value_type)}>"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that the schemas and rows match, comparing floating-point values within a tolerance."""
    tables = [
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    actual_schema, expected_schema = (
        [(field.name, _normalize_type(field.type)) for field in t.schema]
        for t in tables
    )
    assert actual_schema == expected_schema
    assert tables[0].num_rows == tables[1].num_rows
    sort_columns = [
        name
        for name, data_type in sorted(
            actual_schema, key=lambda column: "double" in column[1]
        )
    ]
    rows = [
        sorted(zip(*(table[name].to_pylist() for name in sort_columns)), key=_sort_key)
        for table in tables
    ]
    for actual_row, expected_row in zip(*rows):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{sort_columns}\n{actual_row}\n{expected_row}"

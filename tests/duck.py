"""Helpers for comparing Spark results with DuckDB results on the same files."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(sql: str, source: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(source).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the rows match in any order: floats to six decimal places, all other values exactly."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    float_cols = {
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    }

    def normalize(name: str, value: object) -> object:
        if value is not None and name in float_cols:
            return round(float(value), 6)
        return Decimal(str(value)) if isinstance(value, float) else value

    def to_multiset(table: pa.Table) -> Counter:
        return Counter(
            tuple(normalize(name, row[name]) for name in actual.column_names)
            for row in table.to_pylist()
        )

    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"{actual.column_names}\nsurplus: {unexpected[:3]}\nmissing: {missing[:3]}"

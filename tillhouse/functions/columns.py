"""Helpers for building column expressions. Strings passed in place of columns are treated as column names."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, named_struct, when


def as_column(value: Column | str | int) -> Column:
    """Convert a column name to a column reference, or a number to a literal."""
    return col(value) if isinstance(value, str) else lit(value)


def named(**columns: Column | str) -> list[Column]:
    """Alias each column to its keyword, for use in ``select``, ``groupBy`` or ``agg``."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def make_struct(**fields: Column | str) -> Column:
    """Build a struct with one field per keyword argument."""
    return named_struct(
        *(arg for name, value in fields.items() for arg in (lit(name), value))
    )


def explode_structs(structs: Iterable[Column]) -> Column:
    """Explode each input row into one row per struct."""
    return inline(array(*structs))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(or_, list(conditions) or [lit(False)])


def first_matching_label(
    cases: Mapping[str | int, Column], default: str | int | None = None
) -> Column:
    """Return the first label whose condition is true, or ``default`` if none match."""
    (label, condition), *remaining_cases = cases.items()
    case_expr = when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in the DataFrames."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name

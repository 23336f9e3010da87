"""Shared helpers for report plans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.operators.filters import Scope
from tillhouse.sources.warehouse import Commit, Warehouse


def read_scoped_tables(
    tables: Warehouse, scope: Scope, *table_names: str
) -> list[DataFrame]:
    """Return the orders filtered to ``scope``, followed by the other named tables, unfiltered."""
    return [scope.narrow(tables["food_orders"]), *tables.read(*table_names)]


def publish_sections(commit: Commit, name: str, sections: Sequence[str]) -> None:
    """Split a table written in this commit by its ``section`` column into ``<name>_<section>`` tables."""
    report = commit.written(name)
    for section in sections:
        commit.replace(
            f"{name}_{section}",
            report.filter(col("section") == section).drop("section"),
        )

"""Warehouse maintenance: key integrity checks, streaming metrics and table compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import integrity
from tillhouse.operators.grouping import union_by_name
from tillhouse.plans.loading import RESERVED_ORDERS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import metrics


def integrity_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows that violate each unique key and foreign key constraint in the stored tables."""
    tables = Warehouse(spark, source)
    tables_to_audit = {name: tables[name] for name in integrity.UNIQUE_KEYS}
    # Include reserved orders so that items arriving before their order are not reported as orphans.
    if (reserved_orders := tables.find(RESERVED_ORDERS)) is not None:
        tables_to_audit["food_orders"] = union_by_name(
            tables_to_audit["food_orders"], reserved_orders
        )
    return integrity.find_key_violations(tables_to_audit)


def stream_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Return timing and input, rejected and late row counts per micro-batch for streams writing to this warehouse."""
    return metrics.read_metrics(
        spark, metrics.get_metrics_folder(Warehouse(spark, source).folder)
    )


def compact_tables(spark: SparkSession, source: str) -> DataFrame:
    """Compact patches into the affected partitions so reads need no join, and return the patch count per table.

    Schedule this alongside the loads, which can run concurrently. An input table's first compaction is a full rewrite.
    """
    tables = Warehouse(spark, source)
    patch_counts = {
        name: len(table.patches)
        for name, table in tables.manifest.tables.items()
        if table.patches
    }
    if patch_counts:
        with tables.commit() as commit:
            for name in patch_counts:
                commit.compact(name)
    return spark.createDataFrame(
        list(patch_counts.items()), "table_name string, patches_folded int"
    )

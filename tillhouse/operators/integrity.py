"""Checks for unique and foreign key constraints, which Parquet does not enforce.

A duplicate key inflates revenue in every join on it, and an orphaned foreign key silently drops rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_json

from tillhouse.functions.columns import named
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.operators.events import CUSTOMER_KEY, ORDER_KEY
from tillhouse.operators.grouping import union_by_name

UNIQUE_KEYS = {
    "food_orders": (["order_id"], ORDER_KEY),
    "order_items": (["item_id"],),
    "diners": (["customer_id"], CUSTOMER_KEY),
    "invoices": (["invoice_id"], ["supplier_name", "invoice_no"]),
    "stores": (["store_id"], ["store_code"]),
}
# Each entry is (child table, foreign key column, parent table).
FOREIGN_KEYS = (
    ("food_orders", "store_id", "stores"),
    ("food_orders", "customer_id", "diners"),
    ("order_items", "order_id", "food_orders"),
    ("diners", "store_id", "stores"),
)


def _count_rows_per_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Count rows per key, exempting keys that contain a null, as in SQL. Pre-aggregating reduces a hot key to one row."""
    return df.dropna(subset=key).groupBy(*key).count()


def _summarize_violations(
    rule: str, table_name: str, key: list[str], violations: DataFrame
) -> DataFrame:
    return violations.agg(
        *named(
            table_name=lit(table_name),
            key_columns=lit(", ".join(key)),
            rule=lit(rule),
            bad_keys=count("*"),
            bad_rows=sum_or_zero("count"),
            first_bad_key=to_json(F.min(struct(*key))),
        )
    )


def find_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per constraint with the number of violating keys and rows, and the smallest violating key."""
    summaries = []
    for table_name, keys in UNIQUE_KEYS.items():
        for key in keys:
            duplicate_keys = _count_rows_per_key(tables[table_name], key).filter(
                col("count") > 1
            )
            summaries.append(
                _summarize_violations("unique", table_name, key, duplicate_keys)
            )
    for table_name, column, parent in FOREIGN_KEYS:
        orphaned_keys = _count_rows_per_key(tables[table_name], [column]).join(
            tables[parent], column, "left_anti"
        )
        summaries.append(
            _summarize_violations(
                f"exists in {parent}", table_name, [column], orphaned_keys
            )
        )
    return union_by_name(*summaries)

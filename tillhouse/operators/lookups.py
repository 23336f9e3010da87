"""Views of the rule and setting tables, which hold several small lookups distinguished by ``kind``.

The joins use no broadcast hint. Spark broadcasts a lookup automatically while its files are under the
size threshold, and otherwise uses a shuffle join and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.columns import named


def filter_by_kind(df: DataFrame, kind: str) -> DataFrame:
    """Return the rules or settings of the given kind."""
    return df.filter(col("kind") == kind)


def select_rules(rules: DataFrame, kind: str, key: str, value: str) -> DataFrame:
    """Select the string mapping rules of the given kind as columns ``key`` and ``value``."""
    return filter_by_kind(rules, kind).select(
        col("match_text").alias(key), col("maps_to").alias(value)
    )


def select_settings(settings: DataFrame, kind: str, key: str, value: str) -> DataFrame:
    """Select the numeric settings of the given kind as columns ``key`` and ``value``."""
    return filter_by_kind(settings, kind).select(
        col("subject").alias(key), col("amount").alias(value)
    )


def with_rule_mapping(
    df: DataFrame, rules: DataFrame, kind: str, key: str, value: str
) -> DataFrame:
    """Add a ``value`` column with the rule mapping for each row's ``key``, or null if no rule matches."""
    return df.join(select_rules(rules, kind, key, value), key, "left")


def with_setting_value(
    df: DataFrame, settings: DataFrame, kind: str, key: str, value: str
) -> DataFrame:
    """Add a ``value`` column with the amount configured for each row's ``key``, or null if there is none."""
    return df.join(select_settings(settings, kind, key, value), key, "left")


def product_costs(settings: DataFrame) -> DataFrame:
    """Return the configured product costs as ``product, cost, updated_at``."""
    return filter_by_kind(settings, "product_cost").select(
        *named(product="subject", cost="amount"), "updated_at"
    )


def excluded_products(settings: DataFrame) -> DataFrame:
    """Return the products excluded from menu analyses as ``product, excluded_at``."""
    return filter_by_kind(settings, "exclusion").select(
        *named(product="subject", excluded_at="updated_at")
    )

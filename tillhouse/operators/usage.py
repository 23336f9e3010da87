"""Reconcile supplier invoices against the cost of the ingredients used in dishes sold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, isnotnull, isnull, trunc
from pyspark.sql.functions import col

from tillhouse.clock import Clock
from tillhouse.functions.columns import named
from tillhouse.functions.numbers import MONEY_SUM, money_sum, sum_or_zero
from tillhouse.operators.enrichment import with_product
from tillhouse.operators.filters import valid_orders
from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.lookups import with_rule_mapping, with_setting_value
from tillhouse.operators.menu import exclude_combo_parents


def monthly_ingredient_usage(
    orders: DataFrame,
    items: DataFrame,
    rules: DataFrame,
    recipes: DataFrame,
    clock: Clock,
) -> DataFrame:
    """Compute the quantity ``used`` per ``ingredient`` and local month, from valid orders and the recipe book.

    Items are pre-aggregated by month and raw name to limit fan-out in the recipe join.
    """
    order_months = valid_orders(orders, clock.all_time()).select(
        "order_id", clock.local_month().alias("month_start")
    )
    sold_items = exclude_combo_parents(items).join(order_months, "order_id")
    monthly_item_units = sold_items.groupBy("month_start", "item_name").agg(
        sum_or_zero("quantity").alias("units")
    )
    # Cast the sum to a narrower decimal so that multiplying it by a cost loses no precision.
    usage_agg = (
        F.sum(col("units") * col("quantity")).cast("decimal(24,3)").alias("used")
    )
    return (
        with_product(monthly_item_units, rules)
        .join(recipes, "product")
        .groupBy("month_start", "ingredient")
        .agg(usage_agg)
    )


def purchases_vs_usage(
    usage: DataFrame, invoices: DataFrame, rules: DataFrame, settings: DataFrame
) -> DataFrame:
    """Return the usage cost, the invoiced amount and their difference (``gap``) per month and supplier."""
    usage_with_supplier = with_rule_mapping(
        usage, rules, "ingredient_supplier", "ingredient", "supplier_name"
    )
    usage_with_cost = with_setting_value(
        usage_with_supplier, settings, "ingredient_cost", "ingredient", "cost"
    )
    invoice_amounts = invoices.dropna(subset="issued_on").select(
        trunc("issued_on", "month").alias("month_start"), "supplier_name", "amount"
    )
    aggs = named(
        used_cost=money_sum(col("used") * col("cost")),
        uncosted=count_if(isnotnull("ingredient") & isnull("cost")),
        invoice_count=count_if(isnull("ingredient")),
        invoiced=money_sum("amount"),
    )
    monthly_totals = (
        union_by_name(usage_with_cost, invoice_amounts)
        .groupBy("month_start", "supplier_name")
        .agg(*aggs)
    )
    return monthly_totals.withColumn(
        "gap", (col("invoiced") - col("used_cost")).cast(MONEY_SUM)
    )

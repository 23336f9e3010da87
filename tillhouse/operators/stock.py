"""Forecast ingredient demand from units sold, and plan stock replenishment.

Downstream of ``ingredient_usage`` there is at most one row per recipe line, regardless of sales volume.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    negative,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.functions import col

from tillhouse.clock import Clock
from tillhouse.functions.columns import first_matching_label, named
from tillhouse.functions.numbers import (
    MONEY_SUM,
    WHOLE_NUMBER,
    money_sum,
    divide_half_up,
    divide_or_zero,
    ratio,
    sum_or_zero,
)
from tillhouse.functions.text import format_ranked_list
from tillhouse.operators.forecast import RECENT_DAYS, rolling_trend
from tillhouse.operators.grouping import (
    desc_ordering,
    merge_by_keys,
    top_k,
    top_k_per_group,
    global_window,
    attach_totals,
)
from tillhouse.operators.lookups import with_rule_mapping, with_setting_value
from tillhouse.operators.menu import product_sales

PURCHASE_BUFFER_FACTOR = Decimal("1.15")
# Sentinel days of cover for an ingredient with no usage.
UNLIMITED_COVER_DAYS = 999


def ingredient_usage(
    orders: DataFrame,
    items: DataFrame,
    rules: DataFrame,
    recipes: DataFrame,
    clock: Clock,
) -> DataFrame:
    """Return the quantity ``used`` per ingredient in the last 28 days, with the trend for projecting it."""
    usage = (
        product_sales(orders, items, rules, clock.rolling(RECENT_DAYS))
        .join(recipes, "product")
        .groupBy("ingredient", "uom")
        .agg(F.sum(col("qty") * col("quantity")).alias("used"))
    )
    return attach_totals(usage, rolling_trend(orders, clock))


def _projected_daily_usage(recent_total: Column) -> Column:
    """Convert a 28-day total into a trend-adjusted daily average."""
    return divide_half_up(
        recent_total * col("trend_up"), col("trend_down") * RECENT_DAYS, MONEY_SUM
    )


def ingredient_needs(usage: DataFrame) -> DataFrame:
    """Forecast next week's ``need`` per ingredient and the buffered purchase quantity. Piece counts are rounded up."""
    buffered_need = col("need") * PURCHASE_BUFFER_FACTOR
    purchase_quantity = (
        when(col("uom") == "kg", buffered_need)
        .otherwise(ceil(buffered_need))
        .cast(MONEY_SUM)
    )
    needs = usage.select(
        "ingredient", "uom", _projected_daily_usage(col("used") * 7).alias("need")
    )
    return needs.withColumn("need_with_slack", purchase_quantity)


def recipe_coverage(
    orders: DataFrame,
    items: DataFrame,
    rules: DataFrame,
    recipes: DataFrame,
    clock: Clock,
    k: int = 8,
) -> DataFrame:
    """Return one row with the share of recently sold units that have a recipe, and the top ``k`` sellers without one."""
    covered_products = recipes.select("product", lit(True).alias("covered")).distinct()
    products = product_sales(orders, items, rules, clock.rolling(RECENT_DAYS)).join(
        covered_products, "product", "left"
    )
    units = sum_or_zero("qty")
    covered_units = sum_or_zero("qty", col("covered"))
    coverage_aggs = named(
        units=units,
        covered_units=covered_units,
        pct=divide_or_zero(covered_units * 100, units, WHOLE_NUMBER).cast("int"),
    )
    top_uncovered = top_k(
        products.filter(isnull("covered") & isnotnull("display_name")),
        k,
        desc_ordering("qty", "product"),
    )
    return merge_by_keys(
        [
            products.agg(*coverage_aggs),
            top_uncovered.agg(
                format_ranked_list("display_name", "qty").alias("missing")
            ),
        ]
    )


def stock_plan(
    usage: DataFrame,
    rules: DataFrame,
    settings: DataFrame,
    cover_days: int = 30,
    safety_pct: int = 20,
) -> DataFrame:
    """Compute each ingredient's daily cost and the quantity to ``buy`` for ``cover_days`` plus safety stock.

    An ingredient with no stock count is treated as having none on hand.
    """
    enriched = with_rule_mapping(
        usage, rules, "ingredient_supplier", "ingredient", "supplier_name"
    )
    enriched = with_setting_value(enriched, settings, "stock", "ingredient", "on_hand")
    enriched = with_setting_value(
        enriched, settings, "ingredient_cost", "ingredient", "unit_cost"
    )

    # Need and shortfall are kept as numerators over this divisor until the final rounding.
    divisor = col("trend_down") * (RECENT_DAYS * 100)
    need = col("used") * col("trend_up") * (cover_days * (100 + safety_pct))
    shortfall = when(isnull("on_hand"), need).otherwise(
        greatest(need - col("on_hand") * divisor, lit(0))
    )
    usage_cost = col("used") * col("unit_cost")
    plan_columns = named(
        daily_use=_projected_daily_usage(col("used")),
        need=divide_half_up(need, divisor, MONEY_SUM),
        on_hand="on_hand",
        buy=divide_half_up(shortfall, divisor, MONEY_SUM),
        unit_cost="unit_cost",
        daily_cost=_projected_daily_usage(usage_cost),
        total_daily_cost=_projected_daily_usage(
            zeroifnull(F.sum(usage_cost).over(global_window()))
        ),
        uncosted=count_if(isnull("unit_cost")).over(global_window()),
    )
    return enriched.select("ingredient", "uom", "supplier_name", *plan_columns)


def critical_stock(plan: DataFrame, days: int = 3, k: int = 10) -> DataFrame:
    """Return up to ``k`` 'critical' ingredients that run out soonest within ``days``, and up to ``k`` with 'unknown' stock."""
    is_uncounted = isnull("on_hand")
    cover_days = when(col("daily_use") > 0, ratio("on_hand", "daily_use")).when(
        ~is_uncounted, UNLIMITED_COVER_DAYS
    )
    state = first_matching_label(
        {"unknown": is_uncounted, "critical": cover_days < days}
    )
    flagged = plan.withColumns({"cover_days": cover_days, "state": state}).filter(
        isnotnull("state")
    )
    # Uncounted ingredients have no days of cover to rank by: sort those measured in kg first, then by descending usage.
    uncounted_sort_key = when(
        is_uncounted, struct(col("uom") != "kg", negative("daily_use"))
    )
    ranked = top_k_per_group(
        flagged,
        ["state"],
        k,
        [col("cover_days"), uncounted_sort_key, col("ingredient"), col("uom")],
    )
    return ranked.select(
        "state", "rank", "ingredient", "uom", "daily_use", "on_hand", "cover_days"
    )


def purchase_orders(plan: DataFrame, schedule: DataFrame) -> DataFrame:
    """Build one costed purchase order per supplier, with dates from the payables ``schedule``."""
    order_aggs = named(
        order_lines=count("*"),
        uncosted_lines=count_if(isnull("unit_cost")),
        amount=money_sum(col("buy") * col("unit_cost")),
    )
    supplier_terms = schedule.select(
        "supplier_name", "delivery_date", "due_date", col("amount").alias("budget")
    )
    return (
        plan.filter(col("buy") > 0)
        .groupBy("supplier_name")
        .agg(*order_aggs)
        .join(supplier_terms, "supplier_name", "left")
        .withColumn("over_budget", col("amount") > col("budget"))
        .drop("budget")
    )

"""Product costing: cost history from posted edits and cost sheets, and costs derived from recipes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    floor,
    isnull,
    lit,
    max_by,
    timestamp_seconds,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.functions import col

from tillhouse.clock import SECONDS_PER_HOUR, Clock
from tillhouse.functions.columns import named
from tillhouse.functions.numbers import MONEY_SUM, money_sum, sum_or_zero
from tillhouse.operators.enrichment import with_product
from tillhouse.operators.filters import valid_orders
from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.lookups import (
    filter_by_kind,
    product_costs,
    with_setting_value,
)
from tillhouse.operators.posts import filter_accepted
from tillhouse.operators.timeline import with_last_preceding_value

# Sentinel that sorts before every timestamp and can be negated without overflow.
_MIN_MICROS = -(2**62)


def _to_micros(timestamp_col: str) -> Column:
    return coalesce(unix_micros(timestamp_col), lit(_MIN_MICROS))


def _hour_bucket(micros: Column) -> Column:
    return floor(micros / (SECONDS_PER_HOUR * 10**6))


def cost_history(settings: DataFrame, changes: DataFrame) -> DataFrame:
    """Build each product's SCD Type 2 ``cost`` history, from ``valid_from`` (inclusive) to ``valid_until`` (exclusive).

    The cost in ``settings`` has a null start and the latest a null end. Among same-timestamp changes, the last is kept.
    """
    cost_changes = (
        filter_by_kind(filter_accepted(changes), "product_cost")
        .groupBy(*named(product="subject", valid_from="received_at"))
        .agg(*named(cost=max_by("amount", "version"), post_id=F.max("post_id")))
    )
    costs = union_by_name(
        cost_changes, product_costs(settings).select("product", "cost").dropna()
    )
    newest_first = -_to_micros("valid_from")
    return with_last_preceding_value(
        costs,
        "product",
        _hour_bucket(newest_first),
        [newest_first],
        col("valid_from"),
        "valid_until",
    )


def get_timestamped_sales(
    orders: DataFrame, items: DataFrame, rules: DataFrame, clock: Clock
) -> DataFrame:
    """Return the ``product``, sale time, ``quantity`` and ``total`` of every item in the valid orders."""
    sold_items = items.join(
        valid_orders(orders, clock.all_time()).select("order_id", "created_at"),
        "order_id",
    )
    return with_product(sold_items, rules).select(
        "product", "created_at", "quantity", "total"
    )


def restate_monthly_cogs(
    sales: DataFrame, cost_history: DataFrame, clock: Clock
) -> DataFrame:
    """Compute the cost of goods sold per local month and product, at both point-in-time and current costs.

    Most sales fall in hours with no cost change. Those are pre-aggregated by hour before the as-of lookup
    against the cost history.
    """
    hour = _hour_bucket(_to_micros("created_at"))
    hours_with_changes = cost_history.select(
        "product", _hour_bucket(_to_micros("valid_from")).alias("hour")
    ).distinct()
    hour_start = timestamp_seconds(col("hour") * SECONDS_PER_HOUR)
    lookup_time = when(col("has_change"), col("created_at")).otherwise(hour_start)
    sales_totals = (
        sales.withColumn("hour", hour)
        .join(
            hours_with_changes.withColumn("has_change", lit(True)),
            ["product", "hour"],
            "left",
        )
        .groupBy("product", *named(month_start=clock.local_month(), at=lookup_time))
        .agg(*named(units=sum_or_zero("quantity"), revenue=money_sum("total")))
    )
    timeline = union_by_name(
        sales_totals,
        cost_history.select("product", col("valid_from").alias("at"), "cost"),
    )
    micros = _to_micros("at")
    with_costs = with_last_preceding_value(
        timeline,
        "product",
        _hour_bucket(micros),
        [micros, isnull("cost")],
        col("cost"),
        "cost_then",
    )
    monthly_aggs = named(
        units=F.sum("units"),
        revenue=money_sum("revenue"),
        cogs_then=money_sum(col("units") * col("cost_then")),
        uncosted_units=sum_or_zero("units", isnull("cost_then")),
    )
    monthly_totals = (
        with_costs.filter(isnull("cost"))
        .groupBy("month_start", "product")
        .agg(*monthly_aggs)
    )
    costs_to_date = cost_history.filter(
        isnull("valid_from") | (col("valid_from") <= clock.as_of)
    )
    current_costs = costs_to_date.filter(
        isnull("valid_until") | (col("valid_until") > clock.as_of)
    ).select("product", "cost")
    cogs_now = zeroifnull(col("units") * col("cost")).cast(MONEY_SUM).alias("cogs_now")
    return monthly_totals.join(current_costs, "product", "left").select(
        *monthly_totals.columns, cogs_now
    )


def compute_recipe_costs(recipes: DataFrame, settings: DataFrame) -> DataFrame:
    """Sum each product's ingredient costs. Null if a cost is missing or the sum is not positive, to avoid understating it."""
    cost_aggs = named(
        recipe_lines=count("*"),
        uncosted_lines=count_if(isnull("cost")),
        recipe_cost=money_sum(col("quantity") * col("cost")),
    )
    products = (
        with_setting_value(recipes, settings, "ingredient_cost", "ingredient", "cost")
        .groupBy("product")
        .agg(*cost_aggs)
    )
    is_cost_known = (col("uncosted_lines") == 0) & (col("recipe_cost") > 0)
    return products.withColumn("recipe_cost", when(is_cost_known, col("recipe_cost")))


def compute_cost_gaps(
    recipe_costs: DataFrame, settings: DataFrame, sales: DataFrame
) -> DataFrame:
    """Add ``entered_cost``, the ``units`` sold, and ``cogs_gap``: how much the entered cost understates their COGS."""
    costs = with_setting_value(
        recipe_costs, settings, "product_cost", "product", "entered_cost"
    )
    units = zeroifnull("qty")
    gap_columns = named(
        units=units,
        cogs_gap=(units * (col("recipe_cost") - col("entered_cost"))).cast(MONEY_SUM),
    )
    return costs.join(sales, "product", "left").select(*costs.columns, *gap_columns)

"""Cost of goods sold (COGS), profit and loss (P&L), and revenue goal pacing.

Amounts are kept as exact fractions until the final step, so every figure is rounded only once. A name
ending in ``_x100`` is an amount multiplied by a percentage, not yet divided by 100.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    isnotnull,
    isnull,
    lit,
    nullif,
    nullifzero,
    when,
    zeroifnull,
)
from pyspark.sql.functions import col

from tillhouse.clock import Clock, Period
from tillhouse.functions.columns import named, explode_structs, make_struct
from tillhouse.functions.numbers import (
    MONEY_SUM,
    ONE_DECIMAL,
    percent_of_positive,
    divide_half_up,
    sum_or_zero,
)
from tillhouse.functions.text import normalize_item_name
from tillhouse.operators.enrichment import with_product
from tillhouse.operators.filters import (
    Scope,
    is_delivery,
    get_order_items,
    valid_orders,
)
from tillhouse.operators.grouping import (
    sum_by_keys,
    sum_per_scope,
    union_by_name,
    attach_totals,
)
from tillhouse.operators.lookups import filter_by_kind, with_setting_value
from tillhouse.operators.menu import with_cost
from tillhouse.operators.sales import volume_aggs
from tillhouse.operators.settings import ALL_BRANDS, PNL_SUBJECTS

LOW_COST_COVERAGE_PCT = 90

_LINE_SIGNS = {"gross": "+", "revenue": "=", "profit": "="}


def goods_amounts() -> dict[str, Column]:
    """Derive item revenue from ``qty, revenue, cost``, plus mapped revenue and COGS where the cost is known."""
    return {
        "item_revenue": col("revenue"),
        "mapped_revenue": when(isnotnull("cost"), col("revenue")),
        "mapped_cogs": col("qty") * col("cost"),
    }


def _select_goods_amounts(
    products: DataFrame, settings: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return with_cost(products, settings).select(*keys, *named(**goods_amounts()))


def aggregate_channel_sales(
    sales: DataFrame, settings: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate order counts, revenue and commission of ``sales`` per key and channel."""
    channel_totals = sales.groupBy(*keys, "channel").agg(
        *volume_aggs(),
        *named(deliveries=count_if(is_delivery()), discounts=F.sum("discount")),
    )
    fee_columns = {
        "commission_x100": col("revenue") * col("fee_pct"),
        "unconfigured_gross": when(
            isnotnull("channel") & isnull("fee_pct"), col("revenue")
        ),
    }
    with_fee_pct = with_setting_value(
        channel_totals, settings, "channel_fee", "channel", "fee_pct"
    )
    return with_fee_pct.withColumns(fee_columns).drop("channel", "fee_pct")


def with_rates(totals: DataFrame, settings: DataFrame) -> DataFrame:
    """Add the tax and delivery rates to aggregated sales and COGS, giving the P&L totals. Missing rates default to 0."""
    rates = {
        subject: zeroifnull(F.max(when(col("subject") == subject, col("amount"))))
        for subject in PNL_SUBJECTS
    }
    return attach_totals(
        totals, filter_by_kind(settings, "pnl_config").agg(*named(**rates))
    )


def _aggregate_by_item_name(
    sales: DataFrame, items: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Pre-aggregate by raw item name, so each distinct name is normalized and looked up only once per key."""
    aggs = named(qty=F.sum("quantity"), revenue=F.sum("total"))
    return get_order_items(sales, items, keys).groupBy(*keys, "item_name").agg(*aggs)


def _build_postings(
    sales: DataFrame, items: DataFrame, settings: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union channel sales with item revenue and COGS. The P&L looks up costs by normalized item name, without aliases."""
    products = _aggregate_by_item_name(sales, items, keys).withColumn(
        "product", normalize_item_name("item_name")
    )
    return union_by_name(
        aggregate_channel_sales(sales, settings, keys),
        _select_goods_amounts(products, settings, keys),
    )


def compute_pnl_totals(
    sales: DataFrame, items: DataFrame, settings: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the unrounded totals and rates per key, from which all P&L metrics are derived."""
    return with_rates(
        sum_by_keys(_build_postings(sales, items, settings, keys), keys), settings
    )


def _cogs_fraction() -> tuple[Column, Column]:
    """Return COGS as (numerator, denominator). Items without a cost are assumed to have the same cost-to-revenue ratio."""

    def to_cents(revenue_column: str) -> Column:
        return when(
            col("mapped_revenue") > 0, (col(revenue_column) * 100).cast("bigint")
        ).otherwise(1)

    return col("mapped_cogs") * to_cents("item_revenue"), to_cents("mapped_revenue")


def _profit_x100() -> tuple[Column, Column]:
    """Return profit multiplied by 100 as (numerator, denominator)."""
    cogs, divisor = _cogs_fraction()
    revenue = col("revenue")
    delivery_cost = col("deliveries") * col("delivery_cost")
    profit_before_cogs_x100 = (
        (revenue - delivery_cost) * 100
        - col("commission_x100")
        - revenue * col("tax_pct")
    )
    return profit_before_cogs_x100 * divisor - cogs * 100, divisor


def _pnl_line_amounts() -> dict[str, Column]:
    """Return the amount of each P&L line, rounded to cents."""
    profit_x100, divisor = _profit_x100()
    return {
        "gross": (col("revenue") + col("discounts")).cast(MONEY_SUM),
        "discounts": col("discounts"),
        "revenue": col("revenue"),
        "commission": divide_half_up("commission_x100", 100, MONEY_SUM),
        "tax": divide_half_up(col("revenue") * col("tax_pct"), 100, MONEY_SUM),
        "cogs": divide_half_up(*_cogs_fraction(), MONEY_SUM),
        "delivery": (col("deliveries") * col("delivery_cost")).cast(MONEY_SUM),
        "profit": divide_half_up(profit_x100, divisor * 100, MONEY_SUM),
    }


def margin_pct(rounded: bool = False) -> Column:
    """Return profit as a percentage of positive revenue, else 0, as a double or ``rounded`` to one decimal place."""
    profit_x100, divisor = _profit_x100()
    denominator = col("revenue") * divisor
    margin = (
        divide_half_up(profit_x100, denominator, ONE_DECIMAL)
        if rounded
        else profit_x100.cast("double") / denominator.cast("double")
    )
    return when(col("revenue") > 0, margin).otherwise(0)


def coverage_pct() -> Column:
    """Return the percentage of item revenue that comes from products with a known cost."""
    return percent_of_positive("mapped_revenue", "item_revenue")


def pnl_statement(pnl_totals: DataFrame) -> DataFrame:
    """Unpivot the P&L totals into the eight lines of the statement."""
    lines = (
        make_struct(
            line_no=lit(line_no),
            sign=lit(_LINE_SIGNS.get(label, "-")),
            label=lit(label),
            amount=amount,
        )
        for line_no, (label, amount) in enumerate(_pnl_line_amounts().items(), start=1)
    )
    return pnl_totals.select(explode_structs(lines))


def summary(pnl_totals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return profit and margin, with flags for missing settings that make them unreliable."""
    metrics = named(
        profit=_pnl_line_amounts()["profit"],
        margin_pct=margin_pct(),
        coverage_pct=coverage_pct(),
    )
    flags = named(
        low_coverage=coverage_pct() < LOW_COST_COVERAGE_PCT,
        missing_fees=col("unconfigured_gross") > 0,
        zero_tax=col("tax_pct") == 0,
    )
    return pnl_totals.select(
        *keys, "orders", "revenue", *metrics, "unconfigured_gross", *flags
    )


def pnl_summary_by_site(
    orders: DataFrame, items: DataFrame, settings: DataFrame, period: Period
) -> DataFrame:
    """Summarize the P&L for the group and each site. COGS is extrapolated per row, so sites may not sum to the group."""
    totals = sum_per_scope(
        _build_postings(valid_orders(orders, period), items, settings, ["site"]),
        "site",
        orders,
    )
    return summary(with_rates(totals, settings), ["site"])


def monthly_store_pnl(
    orders: DataFrame, items: DataFrame, settings: DataFrame, clock: Clock
) -> DataFrame:
    """Compute the P&L per store and month over the full history, using current costs and rates."""
    keys = ["store_id", "month_start"]
    sales = valid_orders(orders, clock.all_time()).withColumn(
        "month_start", clock.local_month()
    )
    return (
        compute_pnl_totals(sales, items, settings, keys)
        .select(*keys, "orders", *named(**_pnl_line_amounts()))
        .drop("gross", "discounts")
    )


def cogs_by_brand(
    orders: DataFrame,
    items: DataFrame,
    settings: DataFrame,
    rules: DataFrame,
    period: Period,
) -> DataFrame:
    """Compute COGS and cost coverage for the group and each brand."""
    products = with_product(
        _aggregate_by_item_name(valid_orders(orders, period), items, ["brand"]), rules
    )
    metrics = named(
        mapped_cogs=col("mapped_cogs").cast(MONEY_SUM),
        cogs=divide_half_up(*_cogs_fraction(), MONEY_SUM),
        coverage_pct=coverage_pct(),
    )
    brand_totals = sum_per_scope(
        _select_goods_amounts(products, settings, ["brand"]), "brand", orders
    )
    return brand_totals.select("brand", "item_revenue", "mapped_revenue", *metrics)


def goal_pacing(
    orders: DataFrame, goals: DataFrame, clock: Clock, site: str | None = None
) -> DataFrame:
    """Compare this month's revenue with its goal, for the group and every brand in the order history.

    Pace is month-to-date revenue, including today, divided by the completed days. ``site`` filters
    the revenue but not the goal.
    """
    orders = orders.withColumn("brand", nullif("brand", lit(ALL_BRANDS)))
    sales = Scope(site=site).narrow(valid_orders(orders, clock.period("this_month")))
    actuals = sum_per_scope(
        sales.groupBy("brand").agg(F.sum("total").alias("actual")), "brand", orders
    )
    return _compute_pacing(actuals.fillna({"brand": ALL_BRANDS}), goals, clock)


def group_pacing(orders: DataFrame, goals: DataFrame, clock: Clock) -> DataFrame:
    """Compute the group-level row of ``goal_pacing``, which needs only this month's orders."""
    aggs = named(brand=lit(ALL_BRANDS), actual=sum_or_zero("total"))
    return _compute_pacing(
        valid_orders(orders, clock.period("this_month")).agg(*aggs), goals, clock
    )


def _compute_pacing(actuals: DataFrame, goals: DataFrame, clock: Clock) -> DataFrame:
    days_in_month = clock.month_end.day
    completed_days = clock.today.day - 1
    pacing_days = max(completed_days, 1)
    days_left = days_in_month - completed_days
    actual, goal = col("actual"), nullifzero("goal")
    gap = when(actual >= goal, 0).otherwise(goal - actual)
    metrics = named(
        days_left=lit(days_left),
        elapsed_pct=lit(100 * completed_days / days_in_month),
        pace=divide_half_up(actual, pacing_days, MONEY_SUM),
        projection=divide_half_up(actual * days_in_month, pacing_days, MONEY_SUM),
        pct=divide_half_up(actual * 100, goal, ONE_DECIMAL),
        gap=gap.cast(MONEY_SUM),
        needed_per_day=divide_half_up(gap, days_left, MONEY_SUM),
        on_pace=actual * days_in_month >= goal * pacing_days,
        reached=actual >= goal,
    )
    current_goals = goals.filter(col("goal_month") == clock.month_start).select(
        "brand", "goal"
    )
    return actuals.join(current_goals, "brand", "left").select(
        "brand", "goal", "actual", *metrics
    )

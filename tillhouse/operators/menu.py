"""Menu analytics: best sellers, margins, declining products, and missing or stale costs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, cume_dist, isnotnull, isnull, lit, when
from pyspark.sql.functions import col

from tillhouse.clock import Clock, Period
from tillhouse.functions.columns import first_matching_label, named
from tillhouse.functions.numbers import (
    MONEY_SUM,
    divide_half_even,
    money_sum,
    percent_of_positive,
    divide_half_up,
    sum_or_zero,
)
from tillhouse.functions.text import fold_case_and_accents, empty_if_null
from tillhouse.operators.enrichment import drop_hidden, with_product
from tillhouse.operators.filters import get_order_items, valid_orders
from tillhouse.operators.grouping import desc_ordering, union_by_name, top_k
from tillhouse.operators.lookups import product_costs, with_setting_value

WATCH_DAYS, FORTNIGHT = 56, 14
MIN_WATCHED_UNITS, MIN_PRIOR_UNITS = 8, 5
STALLED_AFTER_DAYS = 10
DECLINING_BELOW_PCT = 60
STALE_COST_DAYS = 60


def exclude_combo_parents(items: DataFrame) -> DataFrame:
    """Filter out combo parent rows. Their child items have separate rows, which are kept."""
    return items.filter(~col("category").eqNullSafe("combo"))


def with_cost(products: DataFrame, settings: DataFrame) -> DataFrame:
    """Add each product's unit ``cost``, or null if none is configured."""
    return with_setting_value(products, settings, "product_cost", "product", "cost")


def _aggregate_by_product(
    sold: DataFrame,
    rules: DataFrame,
    by: Sequence[str],
    **agg_fns: Callable[[str], Column],
) -> DataFrame:
    """Aggregate each column in ``agg_fns`` per product using its function, and add a ``display_name``.

    Rows are pre-aggregated by raw item name, so each distinct name is normalized and looked up only once.
    """
    aggs = [agg_fn(column).alias(column) for column, agg_fn in agg_fns.items()]
    per_name_df = with_product(sold.groupBy("item_name").agg(*aggs), rules)
    return per_name_df.groupBy(*by).agg(F.max("item_name").alias("display_name"), *aggs)


def product_sales(
    orders: DataFrame,
    items: DataFrame,
    rules: DataFrame,
    period: Period,
    by: Sequence[str] = ("product",),
) -> DataFrame:
    """Sum ``qty`` and ``revenue`` per product over the period's valid orders."""
    sold = get_order_items(valid_orders(orders, period), items).select(
        "item_name", *named(qty="quantity", revenue="total")
    )
    return _aggregate_by_product(sold, rules, by, qty=sum_or_zero, revenue=money_sum)


def top_products(
    orders: DataFrame, items: DataFrame, rules: DataFrame, period: Period, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products by quantity sold, excluding combo parents."""
    return top_k(
        product_sales(orders, exclude_combo_parents(items), rules, period),
        k,
        desc_ordering("qty", "product"),
    )


def filter_menu_products(products: DataFrame, settings: DataFrame) -> DataFrame:
    """Return the ``product_sales`` rows that have a positive quantity and are not hidden."""
    return drop_hidden(products.filter(col("qty") > 0), settings)


def menu_quadrants(menu: DataFrame, settings: DataFrame) -> DataFrame:
    """Add margins and classify each costed product by volume and margin relative to the menu's medians."""
    margin = (col("mean_price") - col("cost")).cast("decimal(23,3)")
    margin_cols = named(
        margin=margin,
        profit=(margin * col("qty")).cast(MONEY_SUM),
        margin_pct=when(isnotnull("cost"), percent_of_positive(margin, "mean_price")),
    )
    # Costed products share one window partition, bounded by the cost list's size; each uncosted product gets its own.
    peer_window = Window.partitionBy(
        isnull("cost"), when(isnull("cost"), col("product"))
    )
    # A value is at least the interpolated median if and only if its cume_dist exceeds 0.5.
    is_popular, is_high_margin = (
        cume_dist().over(peer_window.orderBy(metric)) > 0.5
        for metric in ("qty", "margin")
    )
    quadrant = first_matching_label(
        {
            "star": is_popular & is_high_margin,
            "plowhorse": is_popular,
            "puzzle": is_high_margin,
        },
        "dog",
    )
    return (
        with_cost(
            menu.withColumn("mean_price", divide_half_up("revenue", "qty", MONEY_SUM)),
            settings,
        )
        .select("*", *margin_cols)
        .withColumn("quadrant", when(count("cost").over(peer_window) >= 2, quadrant))
    )


def search_products(menu: DataFrame, term: str) -> DataFrame:
    """Return products whose name contains ``term``, ignoring case and accents. A blank term matches all."""
    return menu.filter(
        fold_case_and_accents(empty_if_null("display_name")).contains(
            fold_case_and_accents(lit(term.strip()))
        )
    )


def find_stalled_or_declining_products(
    orders: DataFrame,
    items: DataFrame,
    rules: DataFrame,
    settings: DataFrame,
    clock: Clock,
) -> DataFrame:
    """Return products meeting the minimum volume whose sales have 'stalled' or are 'declining' between fortnights."""
    recent_period = clock.rolling(FORTNIGHT)
    prior_period = Period(clock.days_ago(2 * FORTNIGHT), clock.days_ago(FORTNIGHT))
    qty_cols = {
        "qty_56d": col("quantity"),
        "recent_qty": when(recent_period.holds(), col("quantity")),
        "prior_qty": when(prior_period.holds(), col("quantity")),
    }
    sold = get_order_items(
        valid_orders(orders, clock.rolling(WATCH_DAYS)), items, ["created_at"]
    ).withColumns(qty_cols)
    products = _aggregate_by_product(
        sold,
        rules,
        ["product"],
        **dict.fromkeys(qty_cols, sum_or_zero),
        created_at=F.max,
    )

    recent_qty = col("recent_qty")
    prior_qty = col("prior_qty")
    idle_days = clock.whole_days_since("created_at")
    flag_conditions = {
        "stalled": idle_days >= STALLED_AFTER_DAYS,
        "declining": (prior_qty >= MIN_PRIOR_UNITS)
        & (recent_qty * 100 < prior_qty * DECLINING_BELOW_PCT),
    }
    return (
        drop_hidden(products.filter(col("qty_56d") >= MIN_WATCHED_UNITS), settings)
        .select(
            "product",
            "display_name",
            first_matching_label(flag_conditions).alias("flag"),
            *qty_cols,
            idle_days.alias("idle_days"),
        )
        .filter(isnotnull("flag"))
        .withColumn(
            "drop_pct",
            when(
                col("flag") == "declining",
                divide_half_even((prior_qty - recent_qty) * 100, prior_qty).cast("int"),
            ),
        )
    )


def uncosted_products(
    orders: DataFrame,
    items: DataFrame,
    rules: DataFrame,
    settings: DataFrame,
    period: Period,
    k: int = 10,
) -> DataFrame:
    """Return the ``k`` best-selling name variants whose product has no cost. Each may need a cost or an alias."""
    sales_by_spelling = with_cost(
        product_sales(orders, items, rules, period, by=["spelling", "product"]),
        settings,
    )
    return top_k(
        sales_by_spelling.filter(isnull("cost")), k, desc_ordering("qty", "spelling")
    ).select("rank", "display_name", "qty")


def count_stale_costs(
    settings: DataFrame, clock: Clock, days: int = STALE_COST_DAYS
) -> DataFrame:
    """Return one row whose ``qty`` is the number of product costs last updated more than ``days`` ago."""
    return (
        product_costs(settings)
        .filter(col("updated_at") < clock.days_ago(days))
        .agg(count("*").alias("qty"))
    )


def cost_review(
    orders: DataFrame,
    items: DataFrame,
    rules: DataFrame,
    settings: DataFrame,
    clock: Clock,
    days: int = 30,
) -> DataFrame:
    """Union the 'uncosted' best sellers of the last ``days`` with the count of 'stale' costs."""
    uncosted = uncosted_products(orders, items, rules, settings, clock.rolling(days))
    return union_by_name(
        uncosted.select(lit("uncosted").alias("section"), "*"),
        count_stale_costs(settings, clock).withColumns(
            {"section": lit("stale"), "rank": lit(1)}
        ),
    )

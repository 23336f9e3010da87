"""Summary digests for business owners, returned as DataFrames of the metrics used in each message."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    median,
    min_by,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.functions import col

from tillhouse.clock import DAY, WEEK, Clock
from tillhouse.functions.columns import as_column, first_matching_label, named
from tillhouse.functions.numbers import (
    MONEY,
    ONE_DECIMAL,
    percent_change,
    divide_or_zero,
    sum_or_zero,
)
from tillhouse.functions.text import format_ranked_list
from tillhouse.operators import customers, delivery, finance, menu, sales
from tillhouse.operators.alerts import RULE_LEVELS, get_history_periods
from tillhouse.operators.filters import get_order_items, valid_orders
from tillhouse.operators.grouping import (
    sum_by_keys,
    create_constant_rows,
    desc_ordering,
    merge_by_keys,
    union_by_name,
    top_k,
    top_k_per_group,
)
from tillhouse.operators.lookups import excluded_products
from tillhouse.sources.files import reliable_checkpoint

SUMMARY_DAYS = 90
MAX_DECLINING_PRODUCTS = 6


def executive_summary(
    orders: DataFrame,
    items: DataFrame,
    rules: DataFrame,
    settings: DataFrame,
    clock: Clock,
) -> DataFrame:
    """Return one row with each report's headline metrics over 90 days; customer metrics cover all time."""
    period = clock.rolling(SUMMARY_DAYS)
    # Most of the summaries use this period, so checkpoint it to avoid rescanning the orders.
    required_cols = [
        "order_id",
        "created_at",
        "status",
        "order_type",
        "channel",
        "total",
        "discount",
        "address_text",
    ]
    period_orders = reliable_checkpoint(
        valid_orders(orders, period).select(required_cols)
    )
    daily_sales = period_orders.groupBy(clock.local_date()).agg(*sales.volume_aggs())
    average_aggs = named(
        ticket=divide_or_zero(F.sum("revenue"), F.sum("orders"), MONEY),
        orders_per_day=divide_or_zero(F.sum("orders"), count("*"), ONE_DECIMAL),
    )
    summaries = [
        daily_sales.agg(*average_aggs),
        sum_by_keys(finance.aggregate_channel_sales(period_orders, settings), []),
        _menu_summary(
            menu.product_sales(period_orders, items, rules, period), settings
        ),
        delivery.top_region(period_orders, rules, period),
        customers.customer_kpis(customers.profiles(orders, clock), clock),
    ]
    return finance.with_rates(merge_by_keys(summaries), settings).select(
        "ticket",
        "orders_per_day",
        *named(
            margin_pct=finance.margin_pct(rounded=True),
            coverage_pct=finance.coverage_pct(),
        ),
        *("top_region", "top_region_pct", "top_product", "top_qty"),
        *("customers", "repeat_pct", "mean_spend"),
    )


def _menu_summary(products: DataFrame, settings: DataFrame) -> DataFrame:
    """Compute cost of goods and the top non-hidden product in one aggregation, so items are scanned once."""
    hidden_products = excluded_products(settings).select(
        "product", lit(True).alias("hidden")
    )
    sort_key = when(
        isnull("hidden") & (col("qty") > 0),
        struct(-col("qty"), isnull("product"), "product"),
    )
    aggs = named(
        **{
            name: sum_or_zero(amount)
            for name, amount in finance.goods_amounts().items()
        },
        top_product=min_by("display_name", sort_key),
        top_qty=zeroifnull(min_by("qty", sort_key)),
    )
    return (
        menu.with_cost(products, settings)
        .join(hidden_products, "product", "left")
        .agg(*aggs)
    )


def daily_close(
    orders: DataFrame, items: DataFrame, clock: Clock, k: int = 3
) -> DataFrame:
    """Return one row comparing today with this weekday's full-day median, plus the top ``k`` raw item names."""
    today = clock.period("today")
    history = (
        valid_orders(orders, *get_history_periods(clock))
        .groupBy(clock.local_date())
        .count()
    )
    item_quantities = (
        get_order_items(valid_orders(orders, today), items)
        .groupBy("item_name")
        .agg(sum_or_zero("quantity").alias("qty"))
    )
    best_sellers = top_k(
        item_quantities.filter(isnotnull("item_name")),
        k,
        desc_ordering("qty", "item_name"),
    )
    summaries = [
        sales.sales_summary(orders, today),
        history.agg(zeroifnull(median("count")).alias("typical")),
        best_sellers.agg(format_ranked_list("item_name", "qty").alias("top3")),
    ]
    delta = percent_change("orders", "typical").alias("delta_pct")
    return merge_by_keys(summaries).select(
        "orders", "revenue", "ticket", "canceled", "typical", delta, "top3"
    )


def weekly_brief(orders: DataFrame, clock: Clock) -> DataFrame:
    """Compare the last full 'week' with the previous one, and add its 'brand', 'best_day' and 'worst_day' sections."""
    last_week_start = clock.week_start - WEEK
    is_last_week = col("day") >= last_week_start
    labels = {
        "week": first_matching_label({"last": is_last_week}, "before"),
        "brand": when(is_last_week, col("brand")),
        **dict.fromkeys(
            ["best_day", "worst_day"], when(is_last_week, col("day").cast("string"))
        ),
    }
    section_sales = (
        valid_orders(
            orders, clock.dates(last_week_start - WEEK, clock.week_start - DAY)
        )
        .groupBy("brand", clock.local_date().alias("day"))
        .agg(*sales.volume_aggs())
        .withColumns(labels)
        .unpivot(["orders", "revenue"], list(labels), "section", "label")
        .filter(isnotnull("label"))
    )
    week_placeholders = create_constant_rows(
        orders, *named(section=lit("week"), label=explode(lit(["last", "before"])))
    )

    section = col("section")
    label = col("label")
    revenue = col("revenue")
    section_window = Window.partitionBy("section")
    extreme_day = min_by(
        label, struct(when(section == "best_day", -revenue).otherwise(revenue), label)
    ).over(section_window)
    is_best_or_worst_day = (label == extreme_day) & (
        (section == "best_day") | (count("*").over(section_window) > 1)
    )
    prev_week_revenue = F.max(
        when((section == "week") & (label == "before") & (revenue > 0), revenue)
    ).over(section_window)
    derived_cols = {
        "shown": section.isin("week", "brand") | is_best_or_worst_day,
        "delta_pct": when(label == "last", percent_change(revenue, prev_week_revenue)),
    }
    return (
        sum_by_keys(
            union_by_name(section_sales, week_placeholders), ["section", "label"]
        )
        .withColumns(derived_cols)
        .filter("shown")
        .drop("shown")
    )


def build_outbox(
    alerts: DataFrame,
    periods: DataFrame,
    winback: DataFrame,
    cost_review: DataFrame,
    fading: DataFrame,
) -> DataFrame:
    """Union all outgoing messages as ``topic, rank, subject, figure``. Topics with nothing to report have no rows.

    ``periods`` holds the sales for 'today' and 'last_week', which feed the daily and weekly digests.
    """

    def to_messages(
        ranked_df: DataFrame, topic: Column, subject: Column | str, figure: Column | str
    ) -> DataFrame:
        return ranked_df.select(
            *named(
                topic=topic,
                rank="rank",
                subject=subject,
                figure=as_column(figure).cast("double"),
            )
        )

    severity_rank = array_position(lit(list(RULE_LEVELS)), col("rule"))
    urgent_alerts = top_k(
        alerts.filter(col("fired") & (col("level") != "good")),
        len(RULE_LEVELS),
        [severity_rank],
    )
    digest_topic = first_matching_label(
        {"daily_close": col("period") == "today"}, "weekly_brief"
    )
    is_stale = col("section") == "stale"
    is_stalled = col("flag") == "stalled"
    scored_products = fading.withColumn(
        "urgency", when(is_stalled, col("qty_56d")).otherwise(col("drop_pct"))
    )
    return union_by_name(
        to_messages(urgent_alerts, lit("alert"), "rule", "observed"),
        to_messages(
            periods.withColumn("rank", lit(1)), digest_topic, lit("revenue"), "revenue"
        ),
        to_messages(winback, lit("winback"), "customer_name", "spend"),
        to_messages(
            cost_review.filter(~is_stale | (col("qty") > 0)),
            topic=first_matching_label({"stale_costs": is_stale}, "uncosted"),
            subject=when(is_stale, "products").otherwise(col("display_name")),
            figure="qty",
        ),
        to_messages(
            top_k_per_group(
                scored_products,
                ["flag"],
                MAX_DECLINING_PRODUCTS,
                desc_ordering("urgency", "product"),
            ),
            topic=col("flag"),
            subject="display_name",
            figure=when(is_stalled, col("idle_days")).otherwise(col("drop_pct")),
        ),
    )

"""Sales metrics: KPIs, breakdowns, period comparisons and channel commission."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.functions import col

from tillhouse.clock import Clock, Period, weekday_from_sunday
from tillhouse.functions.columns import named, explode_structs, make_struct
from tillhouse.functions.numbers import (
    MONEY,
    MONEY_SUM,
    ONE_DECIMAL,
    money_sum,
    divide_half_up,
    divide_or_zero,
    sum_or_zero,
)
from tillhouse.operators.filters import (
    filter_by_periods,
    is_canceled,
    is_valid,
    valid_orders,
)
from tillhouse.operators.grouping import (
    sum_by_keys,
    create_constant_rows,
    with_overall_rows,
    pad_missing_keys,
    sum_per_scope,
    union_by_name,
    attach_totals,
)
from tillhouse.operators.lookups import excluded_products, with_setting_value

SECTIONS = ("total", "day", "hour", "weekday", "payment", "order_type")
# Sections labelled 0 to n - 1. Every label is included, even if it has no orders.
_NUMBERED_SECTIONS = {"hour": 24, "weekday": 7}


def volume_aggs() -> list[Column]:
    """Return aggregate expressions for the number of ``orders`` and their ``revenue``."""
    return named(orders=count("*"), revenue=F.sum("total"))


def _sales_aggs(condition: Column | None = None, prefix: str = "") -> list[Column]:
    """Return aggregates for valid ``orders``, their ``revenue`` and ``canceled`` orders, over rows matching ``condition``."""
    valid, canceled = (
        predicate if condition is None else condition & predicate
        for predicate in (is_valid(), is_canceled())
    )
    aggs = {
        "orders": count_if(valid),
        "revenue": money_sum("total", valid),
        "canceled": count_if(canceled),
    }
    return [agg.alias(prefix + name) for name, agg in aggs.items()]


def _sales_metric_columns(prefix: str = "") -> list[Column | str]:
    """Return the ``_sales_aggs`` output columns and the average order value (``ticket``) derived from them."""
    orders_col = f"{prefix}orders"
    revenue_col = f"{prefix}revenue"
    return [
        orders_col,
        revenue_col,
        divide_or_zero(revenue_col, orders_col, MONEY).alias(f"{prefix}ticket"),
        f"{prefix}canceled",
    ]


def _kpi_columns(days: int) -> list[Column | str]:
    rates = named(
        cancel_pct=divide_or_zero(col("canceled") * 100, "all_orders", ONE_DECIMAL),
        orders_per_day=divide_half_up("orders", days, ONE_DECIMAL),
        revenue_per_day=divide_half_up("revenue", days, MONEY_SUM),
    )
    return [*_sales_metric_columns(), "all_orders", *rates]


def sales_summary(orders: DataFrame, period: Period) -> DataFrame:
    """Return one row with the period's ``orders``, ``revenue``, ``ticket`` and ``canceled``."""
    return (
        filter_by_periods(orders, period)
        .agg(*_sales_aggs())
        .select(*_sales_metric_columns())
    )


def sales_kpis(orders: DataFrame, period: Period, days: int) -> DataFrame:
    """Return one row of KPIs for a period that is ``days`` long."""
    return (
        filter_by_periods(orders, period)
        .agg(*_sales_aggs(), count("*").alias("all_orders"))
        .select(*_kpi_columns(days))
    )


def sales_kpis_by_scope(orders: DataFrame, period: Period, days: int) -> DataFrame:
    """Return the KPIs for every combination of brand and site filter; null means no filter."""
    brand_site_sales = (
        filter_by_periods(orders, period)
        .groupBy("brand", "site")
        .agg(*_sales_aggs(), count("*").alias("all_orders"))
    )
    scopes = pad_missing_keys(
        with_overall_rows(with_overall_rows(brand_site_sales, "brand"), "site"), "brand"
    )
    return sum_by_keys(scopes, ["brand", "site"]).select(
        "brand", "site", *_kpi_columns(days)
    )


def sales_by_period(orders: DataFrame, periods: Mapping[str, Period]) -> DataFrame:
    """Return one row of sales metrics per named period. Periods may overlap and are computed in a single pass."""
    matching_periods = array(
        *(when(period.holds(), name) for name, period in periods.items())
    )
    period_orders = filter_by_periods(orders, *periods.values()).select(
        explode(matching_periods).alias("period"), "status", "total"
    )
    all_periods = create_constant_rows(
        orders, explode(lit(list(periods))).alias("period")
    )
    period_totals = (
        union_by_name(period_orders.filter(isnotnull("period")), all_periods)
        .groupBy("period")
        .agg(*_sales_aggs())
    )
    return period_totals.select("period", *_sales_metric_columns())


def period_comparison(
    orders: DataFrame, current: Period, baseline: Period
) -> DataFrame:
    """Compare two periods, overall and per brand. The percentage change is null when the baseline is zero."""
    aggs = [*_sales_aggs(current.holds()), *_sales_aggs(baseline.holds(), "other_")]
    brand_totals = sum_per_scope(
        filter_by_periods(orders, current, baseline).groupBy("brand").agg(*aggs),
        "brand",
        orders,
    )

    def pct_change(metric: str) -> Column:
        baseline_value = col(f"other_{metric}")
        return divide_half_up(
            (col(metric) - baseline_value) * 100, baseline_value, ONE_DECIMAL
        ).alias(f"{metric}_delta_pct")

    return brand_totals.select(
        "brand",
        *_sales_metric_columns(),
        *_sales_metric_columns("other_"),
        pct_change("revenue"),
        pct_change("orders"),
    )


def sales_breakdown(orders: DataFrame, period: Period, clock: Clock) -> DataFrame:
    """Aggregate orders and revenue by ``section`` and ``label``. The total, hours and weekdays are zero-filled."""
    time_columns = named(day=clock.local_date(), hour=clock.local_hour())
    pre_aggregated = (
        valid_orders(orders, period)
        .groupBy("payment_method", "order_type", *time_columns)
        .agg(*volume_aggs())
    )
    labels = {
        "total": lit("all"),
        "day": col("day"),
        "hour": col("hour"),
        "weekday": weekday_from_sunday("day"),
        "payment": coalesce("payment_method", lit("unknown")),
        "order_type": col("order_type"),
    }
    sections = explode_structs(
        make_struct(section=lit(name), label=labels[name].cast("string"))
        for name in SECTIONS
    )
    zero_fill_rows = [
        create_constant_rows(
            orders, *named(section=lit("total"), label=labels["total"])
        )
    ] + [
        orders.sparkSession.range(0, label_count, 1, 1).select(
            *named(section=lit(name), label=col("id").cast("string"))
        )
        for name, label_count in _NUMBERED_SECTIONS.items()
    ]
    return sum_by_keys(
        union_by_name(
            pre_aggregated.select(sections, "orders", "revenue"), *zero_fill_rows
        ),
        ["section", "label"],
    )


def channel_net(orders: DataFrame, settings: DataFrame, period: Period) -> DataFrame:
    """Compute revenue net of commission per channel, with the grand totals on every row.

    A channel with no configured fee has zero commission and is counted in ``unconfigured``.
    """
    channel_sales = (
        valid_orders(orders, period)
        .groupBy("channel")
        .agg(*named(orders=count("*"), gross=F.sum("total")))
    )
    gross = col("gross")
    fee_pct = zeroifnull("fee_pct")
    channels = with_setting_value(
        channel_sales, settings, "channel_fee", "channel", "fee_pct"
    ).withColumns(
        {
            "commission": divide_half_up(gross * fee_pct, 100, MONEY_SUM),
            "net": divide_half_up(gross * (100 - fee_pct), 100, MONEY_SUM),
        }
    )
    total_aggs = named(
        all_gross=money_sum("gross"),
        all_commission=money_sum("commission"),
        all_net=money_sum("net"),
        commission_share_pct=divide_half_up(
            money_sum("commission") * 100,
            greatest(money_sum("gross"), lit(1)),
            ONE_DECIMAL,
        ),
        unconfigured=count_if(isnotnull("channel") & isnull("fee_pct")),
    )
    return attach_totals(channels, channels.agg(*total_aggs))


def daily_brand_sales(
    orders: DataFrame, items: DataFrame, settings: DataFrame, clock: Clock
) -> DataFrame:
    """Aggregate orders, cancellations, items, revenue and commission by local date and brand, over all history."""
    valid = is_valid()
    aggs = named(
        orders=count_if(valid),
        canceled=count_if(is_canceled()),
        item_rows=sum_or_zero("item_rows", valid),
        revenue=money_sum("total", valid),
        commission=divide_half_up(
            sum_or_zero(col("total") * col("fee_pct"), valid), 100, MONEY_SUM
        ),
    )
    return (
        with_setting_value(
            filter_by_periods(orders, clock.all_time()),
            settings,
            "channel_fee",
            "channel",
            "fee_pct",
        )
        .join(
            items.groupBy("order_id").agg(count("*").alias("item_rows")),
            "order_id",
            "left",
        )
        .groupBy(clock.local_date().alias("order_date"), "brand")
        .agg(*aggs)
    )


def dimension_values(
    orders: DataFrame,
    settings: DataFrame,
    suppliers: DataFrame,
    hidden_sites: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct labels available as report filters, per ``dimension``."""
    sources = (
        orders.select(
            "brand",
            "channel",
            when(~col("site").isin(*hidden_sites), col("site")).alias("site"),
        ),
        excluded_products(settings).select(col("product").alias("excluded_product")),
        suppliers.select(col("supplier_name").alias("supplier")),
    )
    labels = union_by_name(
        *(
            source.unpivot([], source.columns, "dimension", "label")
            for source in sources
        )
    )
    return labels.filter(isnotnull("label")).distinct()

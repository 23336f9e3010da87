"""Kitchen demand and service time metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    grouping,
    lit,
    map_from_entries,
    min_by,
    percentile_approx,
    sequence,
    size,
    struct,
    try_element_at,
    weekday,
    when,
    zeroifnull,
)
from pyspark.sql.functions import col

from tillhouse.clock import MICROS_PER_MINUTE, WEEK, Clock, Period, weekday_from_sunday
from tillhouse.functions.columns import named
from tillhouse.functions.numbers import (
    MONEY,
    ONE_DECIMAL,
    WHOLE_NUMBER,
    money_sum,
    percent_change,
    divide_half_up,
    divide_or_zero,
    ratio,
    sum_or_zero,
)
from tillhouse.operators.filters import (
    filter_by_periods,
    is_measurable,
    measurable_orders,
    valid_orders,
)
from tillhouse.operators.grouping import (
    with_overall_rows,
    argmax_label,
    pad_missing_keys,
    sum_per_scope,
    global_window,
)
from tillhouse.operators.percentiles import whole_minute_percentiles
from tillhouse.operators.sales import volume_aggs

PEAK_SHARE_PCT = 60
BOTTLENECK_PCT = 15
NOTABLE_TICKET_GAP_PCT = 3
LOW_COVERAGE_PCT = 70
MIN_ORDERS_PER_HOUR = 5
MIN_COMPARED_HOURS = 3
TREND_DAYS = 84
FRIDAY = 4


def _is_peak(*keys: str) -> Column:
    """Return whether an hour has at least ``PEAK_SHARE_PCT`` percent of the orders in its group's busiest hour."""
    return (
        col("orders") * 100
        >= F.max("orders").over(Window.partitionBy(*keys)) * PEAK_SHARE_PCT
    )


def weekday_profile(orders: DataFrame, period: Period, clock: Clock) -> DataFrame:
    """Return volume, average ticket and peak hours per weekday (0 is Sunday), flagging the busiest and quietest days."""
    order_date = clock.local_date()
    hourly_volume = (
        valid_orders(orders, period)
        .groupBy(*named(dow=weekday_from_sunday(order_date), hour=clock.local_hour()))
        .agg(*volume_aggs(), collect_set(order_date).alias("dates"))
        .withColumn("is_peak", _is_peak("dow"))
    )
    active_day_count = size(array_distinct(flatten(collect_list("dates"))))
    profile_aggs = named(
        orders_per_day=divide_half_up(F.sum("orders"), active_day_count, ONE_DECIMAL),
        ticket=divide_half_up(F.sum("revenue"), F.sum("orders"), MONEY),
        peak_start=F.min(when(col("is_peak"), col("hour"))),
        peak_hour=argmax_label("hour", "orders"),
    )
    week_window = global_window()
    ranking_columns = named(
        is_strongest=col("dow")
        == argmax_label("dow", "orders_per_day").over(week_window),
        is_weakest=col("dow")
        == min_by("dow", struct("orders_per_day", "dow")).over(week_window),
        pct_of_strongest=divide_half_up(
            col("orders_per_day") * 100,
            F.max("orders_per_day").over(week_window),
            WHOLE_NUMBER,
        ).cast("int"),
        peaks_first=col("peak_start") == F.min("peak_start").over(week_window),
    )
    return hourly_volume.groupBy("dow").agg(*profile_aggs).select("*", *ranking_columns)


def demand_heatmap(orders: DataFrame, period: Period, clock: Clock) -> DataFrame:
    """Count orders per weekday and hour, zero-filled from an hour before opening to an hour after closing."""
    hour_of_week = col("dow") * 24 + col("local_hour")
    padded_hours = sequence(F.min("local_hour") - 1, F.max("local_hour") + 1)
    grid_aggs = named(
        by_cell=map_from_entries(collect_list(struct(hour_of_week, "orders"))),
        hours=F.filter(padded_hours, lambda hour: hour.between(0, 23)),
    )
    return (
        valid_orders(orders, period)
        .groupBy(
            *named(
                dow=weekday_from_sunday(clock.local_date()),
                local_hour=clock.local_hour(),
            )
        )
        .agg(count("*").alias("orders"))
        .agg(*grid_aggs)
        .withColumn("dow", explode(sequence(lit(0), lit(6))))
        .withColumn("local_hour", explode("hours"))
        .select(
            "dow",
            "local_hour",
            zeroifnull(try_element_at("by_cell", hour_of_week)).alias("orders"),
        )
    )


def weekend_vs_midweek(orders: DataFrame, period: Period, clock: Clock) -> DataFrame:
    """Compare Friday to Sunday with the rest of the week, overall and per site."""
    dated_orders = valid_orders(orders, period).select(
        "site", "total", clock.local_date().alias("day")
    )
    daily_volume = (
        with_overall_rows(dated_orders, "site")
        .groupBy("site", "day")
        .agg(*volume_aggs())
    )
    is_weekend = weekday("day") >= FRIDAY

    def avg_daily_orders(day_filter: Column) -> Column:
        return divide_half_up(
            sum_or_zero("orders", day_filter), count_if(day_filter), ONE_DECIMAL
        )

    def avg_ticket(day_filter: Column) -> Column:
        return divide_half_up(
            sum_or_zero("revenue", day_filter), sum_or_zero("orders", day_filter), MONEY
        )

    metrics = named(
        weekend_per_day=avg_daily_orders(is_weekend),
        midweek_per_day=avg_daily_orders(~is_weekend),
        weekend_ticket=avg_ticket(is_weekend),
        midweek_ticket=avg_ticket(~is_weekend),
    )
    return (
        pad_missing_keys(daily_volume, "site", orders)
        .groupBy("site")
        .agg(*metrics)
        .withColumn(
            "ticket_gap_pct", percent_change("weekend_ticket", "midweek_ticket")
        )
        .withColumn(
            "notable", F.abs(zeroifnull("ticket_gap_pct")) >= NOTABLE_TICKET_GAP_PCT
        )
    )


def weekly_trend(orders: DataFrame, clock: Clock, days: int = TREND_DAYS) -> DataFrame:
    """Return orders and revenue per local week over the last ``days`` days. The first and last weeks are partial."""
    return (
        valid_orders(orders, clock.rolling(days))
        .groupBy(clock.local_week().alias("week_start"))
        .agg(*volume_aggs())
    )


def week_to_date(orders: DataFrame, clock: Clock) -> DataFrame:
    """Compare the week to date with the same period last week, overall and per site."""
    current = clock.period("this_week")
    prior = Period(clock.midnight(clock.week_start - WEEK), current.stop - WEEK)
    aggs = named(
        orders=count_if(current.holds()),
        revenue=money_sum("total", current.holds()),
        prior_orders=count_if(prior.holds()),
        prior_revenue=money_sum("total", prior.holds()),
    )
    site_totals = sum_per_scope(
        valid_orders(orders, current, prior).groupBy("site").agg(*aggs), "site", orders
    )
    return site_totals.withColumn("delta_pct", percent_change("orders", "prior_orders"))


def service_time_by_type(orders: DataFrame, period: Period) -> DataFrame:
    """Return the exact median and 90th-percentile minutes from order to completion, per order type."""
    timed_orders = measurable_orders(filter_by_periods(orders, period))
    return whole_minute_percentiles(
        timed_orders, ["order_type"], median_minutes=50, p90_minutes=90
    )


def service_time_by_hour(
    orders: DataFrame, period: Period, clock: Clock, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the exact median service minutes by order hour, for hours with at least ``MIN_ORDERS_PER_HOUR`` orders."""
    timed_orders = measurable_orders(filter_by_periods(orders, period)).withColumn(
        "local_hour", clock.local_hour()
    )
    hourly_medians = whole_minute_percentiles(
        timed_orders, [*keys, "local_hour"], median_minutes=50
    )
    return hourly_medians.filter(col("orders") >= MIN_ORDERS_PER_HOUR)


def service_time_coverage(orders: DataFrame, period: Period) -> DataFrame:
    """Return the percentage of valid orders with a usable service time, overall and per site."""
    counts = named(orders=count("*"), measurable=count_if(is_measurable()))
    return (
        sum_per_scope(
            valid_orders(orders, period).groupBy("site").agg(*counts), "site", orders
        )
        .withColumn(
            "pct",
            divide_or_zero(col("measurable") * 100, "orders", WHOLE_NUMBER).cast("int"),
        )
        .withColumn("is_low", col("pct") < LOW_COVERAGE_PCT)
    )


def peak_bottleneck(orders: DataFrame, period: Period, clock: Clock) -> DataFrame:
    """Flag service slowdowns during peak hours, overall and for each site with enough hours to compare."""
    weight = col("orders").cast(WHOLE_NUMBER)
    is_peak = col("is_peak")
    aggs = named(
        hours=count("*"),
        peak_orders=sum_or_zero(weight, is_peak),
        peak_time=sum_or_zero(weight * col("median_minutes"), is_peak),
        calm_orders=sum_or_zero(weight, ~is_peak),
        calm_time=sum_or_zero(weight * col("median_minutes"), ~is_peak),
    )
    comparison_columns = named(
        peak_minutes=ratio("peak_time", "peak_orders"),
        offpeak_minutes=ratio("calm_time", "calm_orders"),
        # Cross-multiply the two means so the threshold is tested against the exact ratio.
        delta_pct=percent_change(
            col("peak_time") * col("calm_orders"), col("calm_time") * col("peak_orders")
        ),
    )
    return (
        service_time_by_hour(with_overall_rows(orders, "site"), period, clock, ["site"])
        .withColumn("is_peak", _is_peak("site"))
        .groupBy("site")
        .agg(*aggs)
        .filter((col("hours") >= MIN_COMPARED_HOURS) & (col("calm_orders") > 0))
        .select("site", *comparison_columns)
        .withColumn("bottleneck", col("delta_pct") >= BOTTLENECK_PCT)
    )


def approx_service_time_percentiles(
    orders: DataFrame, clock: Clock, accuracy: int = 1_000
) -> DataFrame:
    """Estimate the median and p90 per store and month, with subtotals. Relative rank error is at most 1/accuracy."""
    median, p90 = (col("micros")[index] / MICROS_PER_MINUTE for index in (0, 1))
    timed_orders = measurable_orders(
        filter_by_periods(orders, clock.all_time())
    ).withColumn("month_start", clock.local_month())
    percentile_micros = percentile_approx("service_micros", [0.5, 0.9], accuracy)
    return (
        pad_missing_keys(timed_orders, "store_id")
        .rollup("store_id", "month_start")
        .agg(
            *named(
                orders=count("service_micros"),
                micros=percentile_micros,
                is_total=grouping("store_id") == 1,
            )
        )
        .filter((col("orders") > 0) | col("is_total"))
        .select(
            "store_id",
            "month_start",
            "orders",
            *named(median_minutes=median, p90_minutes=p90),
        )
    )

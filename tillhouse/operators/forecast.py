"""Seven-day demand forecasting based on weekday medians and the recent trend.

Medians are stored doubled and the trend as a fraction, so that each forecast is rounded only once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    when,
    zeroifnull,
)
from pyspark.sql.functions import col

from tillhouse.clock import DAY, WEEK, Clock, Period
from tillhouse.functions.columns import named
from tillhouse.functions.numbers import (
    MONEY_SUM,
    divide_half_even,
    divide_half_up,
    sum_or_zero,
)
from tillhouse.operators.filters import valid_orders
from tillhouse.operators.grouping import with_overall_rows
from tillhouse.operators.sales import volume_aggs

HISTORY_DAYS, RECENT_DAYS = 56, 28
# The trend requires at least this many prior orders and is clamped to these bounds, in tenths.
MIN_TREND_ORDERS = 20
MIN_TREND_TENTHS, MAX_TREND_TENTHS = 6, 15


def trend_columns(recent: Column, prior: Column) -> list[Column]:
    """Return the clamped ratio of recent to prior orders as the exact fraction ``trend_up / trend_down``."""
    clamped = least(
        greatest(recent * 10, prior * MIN_TREND_TENTHS), prior * MAX_TREND_TENTHS
    )
    is_reliable = prior >= MIN_TREND_ORDERS
    return named(
        trend_up=when(is_reliable, clamped).otherwise(1),
        trend_down=when(is_reliable, prior * 10).otherwise(1),
    )


def rolling_trend(orders: DataFrame, clock: Clock) -> DataFrame:
    """Return one row of ``trend_columns`` comparing the last 28 rolling days with the previous 28."""
    is_recent = col("created_at") >= clock.days_ago(RECENT_DAYS)
    return valid_orders(orders, clock.rolling(HISTORY_DAYS)).agg(
        *trend_columns(count_if(is_recent), count_if(~is_recent))
    )


def daily_order_counts(orders: DataFrame, period: Period, clock: Clock) -> DataFrame:
    """Count valid ``orders`` per ``store_id`` and local ``day``, omitting days without orders."""
    period_orders = valid_orders(orders, period)
    return period_orders.groupBy("store_id", clock.local_date().alias("day")).agg(
        count("*").alias("orders")
    )


def _array_get(values: Column | str, index: Column) -> Column:
    return get(values, index.cast("int"))


def doubled_median(values: Column | str) -> Column:
    """Return the sum of the two middle values of a sorted array, or null if it is empty."""
    size = F.size(values)
    return _array_get(values, (size - 1) / 2) + _array_get(values, size / 2)


def _doubled_quartiles(values: str) -> dict[str, Column]:
    """Return the doubled median and quartiles of a sorted array, keyed by output column suffix."""
    size = F.size(values)
    return {
        "": doubled_median(values),
        "_low": _array_get(values, size / 4) * 2,
        "_high": _array_get(values, size * 3 / 4) * 2,
    }


def _forecast_count(doubled_value: Column) -> Column:
    return divide_half_even(
        doubled_value.cast("double") * col("trend_up"), col("trend_down") * 2
    )


def _weekday_history(
    daily_df: DataFrame, run_keys: list[str], *extra_aggs: Column
) -> DataFrame:
    """Collect sorted ``counts`` for up to eight history dates per forecast run and weekday, and add the run's trend.

    ``ahead`` is the offset in days from the run's origin, negative for history dates.
    """
    ahead = col("ahead")
    run_window = Window.partitionBy(*run_keys)
    history_aggs = named(
        counts=sort_array(collect_list(when(ahead < 0, col("orders")))),
        recent=sum_or_zero("orders", ahead.between(-RECENT_DAYS, -1)),
        prior=sum_or_zero("orders", ahead < -RECENT_DAYS),
    )
    return (
        daily_df.groupBy(*run_keys, (pmod(ahead - 1, 7) + 1).alias("days_ahead"))
        .agg(*history_aggs, *extra_aggs)
        .withColumns(
            {name: F.sum(name).over(run_window) for name in ("recent", "prior")}
        )
        .select("*", *trend_columns(col("recent"), col("prior")))
        .withColumn("factor", col("trend_up") / col("trend_down"))
    )


def demand_forecast(orders: DataFrame, clock: Clock) -> DataFrame:
    """Forecast orders and revenue for the next seven days with an interquartile range, overall and per site.

    Each weekday is sampled from the last eight weeks. Days without orders are excluded, not counted as zero.
    """
    today = lit(clock.today)
    site_window = Window.partitionBy("site")
    history = valid_orders(
        orders, clock.dates(clock.today - HISTORY_DAYS * DAY, clock.today - DAY)
    )
    orders_with_offset = history.select(
        "site", "total", datediff(clock.local_date(), today).alias("ahead")
    )
    daily_df = (
        with_overall_rows(orders_with_offset, "site")
        .groupBy("site", "ahead")
        .agg(*volume_aggs())
    )

    forecast_cols = {
        "forecast_date": date_add(today, "days_ahead"),
        "samples": F.size("counts"),
        "factor": col("factor"),
    }
    for suffix, doubled_value in _doubled_quartiles("counts").items():
        forecast_cols[f"orders{suffix}"] = _forecast_count(doubled_value)
    for suffix, doubled_value in _doubled_quartiles("takings").items():
        forecast_cols[f"revenue{suffix}"] = divide_half_up(
            doubled_value * col("trend_up"), col("trend_down") * 2, MONEY_SUM
        )
    weekly_totals = named(
        week_orders=F.sum("orders").over(site_window),
        week_revenue=F.sum("revenue").over(site_window).cast(MONEY_SUM),
    )
    weekday_df = _weekday_history(
        daily_df, ["site"], sort_array(collect_list("revenue")).alias("takings")
    )
    return weekday_df.select("site", *named(**forecast_cols)).select(
        "*", *weekly_totals
    )


def explode_forecast_origins(
    daily_df: DataFrame, first_origin: date | None, last_origin: date, lead: int
) -> DataFrame:
    """Explode each ``day`` into one row per weekly origin, ``first_origin`` to ``last_origin``, that uses it.

    An origin uses the 56 dates before it as history and forecasts the seven dates starting
    ``lead`` days after it. ``ahead`` is the offset in days from the origin. If
    ``first_origin`` is None, origins extend back as far as the data does.
    """
    horizon = pmod(datediff("day", lit(first_origin or last_origin)) - lead, 7) + lead
    ahead, origin = col("ahead"), col("origin")
    return (
        daily_df.withColumn(
            "ahead", explode(sequence(horizon, lit(-HISTORY_DAYS), lit(-7)))
        )
        .withColumn("origin", date_sub("day", ahead))
        .filter(
            origin.between(first_origin or origin, last_origin)
            & ((ahead < 0) | (ahead >= lead))
        )
    )


def forecast_backtest(orders: DataFrame, clock: Clock, weeks: int = 50) -> DataFrame:
    """Measure each store's forecast error for the last ``weeks`` full weeks, each forecast from the preceding Sunday."""
    last_origin = clock.week_start - WEEK - DAY
    first_origin = last_origin - (weeks - 1) * WEEK
    daily_df = daily_order_counts(
        orders,
        clock.dates(first_origin - HISTORY_DAYS * DAY, last_origin + WEEK),
        clock,
    )
    run_keys = ["store_id", "origin"]
    actual = sum_or_zero("orders", col("ahead") > 0).alias("actual")
    metrics = named(
        factor=F.max("factor"),
        forecast_orders=F.sum("forecast"),
        actual_orders=F.sum("actual"),
        abs_error=F.sum(F.abs(col("forecast") - col("actual"))),
    )
    return (
        _weekday_history(
            explode_forecast_origins(daily_df, first_origin, last_origin, lead=1),
            run_keys,
            actual,
        )
        .filter(col("recent") + col("prior") > 0)
        .withColumn("forecast", zeroifnull(_forecast_count(doubled_median("counts"))))
        .groupBy(*run_keys)
        .agg(*metrics)
    )

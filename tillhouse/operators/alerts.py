"""Anomaly alerts: six rules that compare today with the same weekday of the last eight weeks.

The ``compute_*_metrics`` functions compare each row's timestamp ``at`` with its evaluation time ``tick``, so one
job can evaluate a single point in time for every store, or every tick of a day for the group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    count,
    datediff,
    expr,
    lit,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.functions import col

from tillhouse.clock import MICROS_PER_MINUTE, WEEK, Clock, Period
from tillhouse.functions.columns import named, explode_structs, make_struct
from tillhouse.functions.numbers import integer_divide, sum_or_zero
from tillhouse.functions.text import trim_to_null
from tillhouse.operators.events import with_store_id
from tillhouse.operators.filters import (
    MAX_SERVICE_MINUTES,
    filter_by_periods,
    is_canceled,
    is_valid,
    measurable_orders,
)
from tillhouse.operators.grouping import (
    create_constant_rows,
    with_overall_rows,
    argmax_label,
    pad_missing_keys,
    merge_by_keys,
)
from tillhouse.operators.joins import pushdown_isin
from tillhouse.operators.percentiles import exact_median

HISTORY_WEEKS = 8
# Successive lookback windows the heartbeat searches for stores with no event found yet, before scanning all older data.
LOOK_BACK_DAYS = (1, 30)
UNKNOWN_REASON = "unknown"
# Ordered from most to least severe.
RULE_LEVELS = {
    "feed_down": "critical",
    "silence": "critical",
    "slow_day": "warning",
    "cancellations": "warning",
    "slow_service": "warning",
    "strong_day": "good",
}

_HOUR = timedelta(hours=1)
_VOLUME_COLUMNS = [
    "today_orders",
    "today_canceled",
    "last_hour",
    "samples",
    "typical",
    "typical_canceled",
    "typical_hour",
]
_SERVICE_COUNT_COLUMNS = ["service_samples", "history_samples"]


class RuleResult(NamedTuple):
    """Whether a rule ``fired``, with the observed and baseline values it compared."""

    fired: Column
    observed: Column
    baseline: Column


def evaluate_rules() -> dict[str, RuleResult]:
    """Build each rule's expressions over a row of metrics. Ratios are cross-multiplied so ties compare exactly."""
    today = col("today_orders")
    typical = col("typical")
    has_enough_days = col("samples") >= 4
    silent_minutes = col("silent_minutes")
    last_hour = col("last_hour")
    typical_hour = col("typical_hour")
    canceled = col("today_canceled")
    typical_canceled = col("typical_canceled")
    wait = col("median_micros")
    typical_wait = col("typical_micros")
    has_enough_samples = (col("service_samples") >= 3) & (col("history_samples") >= 4)

    feed_down = silent_minutes.isNotNull() & (silent_minutes > 45) & (typical_hour >= 2)
    slow_service = (
        has_enough_samples
        & (typical_wait >= 15 * MICROS_PER_MINUTE)
        & (wait * 10 >= typical_wait * 14)
    )
    return {
        "feed_down": RuleResult(feed_down, silent_minutes, typical_hour),
        "silence": RuleResult(
            ~feed_down & (last_hour == 0) & (typical_hour >= 3), last_hour, typical_hour
        ),
        "slow_day": RuleResult(
            has_enough_days & (typical >= 8) & (today * 10 < typical * 6),
            today,
            typical,
        ),
        "cancellations": RuleResult(
            (canceled >= 3) & (canceled >= typical_canceled * 3),
            canceled,
            typical_canceled,
        ),
        "slow_service": RuleResult(
            slow_service, wait / MICROS_PER_MINUTE, typical_wait / MICROS_PER_MINUTE
        ),
        "strong_day": RuleResult(
            has_enough_days & (typical >= 5) & (today * 10 >= typical * 15),
            today,
            typical,
        ),
    }


def overall_level(results: dict[str, RuleResult]) -> Column:
    """Return the level of the most severe rule that fired, or 'ok' if none did."""
    return coalesce(
        *(when(results[rule].fired, level) for rule, level in RULE_LEVELS.items()),
        lit("ok"),
    )


def get_history_periods(clock: Clock) -> list[Period]:
    """Return a full-day period for today's weekday in each of the last eight weeks."""
    return [
        clock.dates(day, day)
        for day in (clock.today - weeks * WEEK for weeks in range(1, HISTORY_WEEKS + 1))
    ]


def calendar_columns(name: str, timestamp: Column, clock: Clock) -> dict[str, Column]:
    """Return the timestamp, local date and local minute-of-day columns required for ``at`` and ``tick``."""
    return {
        name: timestamp,
        f"{name}_date": clock.local_date(timestamp),
        f"{name}_minute": clock.local_minute(timestamp),
    }


def _with_tick_offsets(df: DataFrame) -> DataFrame:
    """Add each row's day offset and time-window flags relative to its tick. A history hour does not wrap past midnight."""
    at, tick = col("at"), col("tick")
    days_back = datediff("tick_date", "at_date")
    minutes_back = col("tick_minute") - col("at_minute")
    in_history = (
        days_back.between(7, 7 * HISTORY_WEEKS)
        & (days_back % 7 == 0)
        & (minutes_back >= 0)
    )
    offset_columns = {
        "days_back": days_back,
        "in_today": (days_back == 0) & (at <= tick),
        "in_last_hour": at.between(tick - expr("INTERVAL 1 HOUR"), tick),
        "in_history": in_history,
        "in_history_hour": in_history & (minutes_back < 60),
    }
    return df.withColumns(offset_columns)


def compute_volume_metrics(orders: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute order counts and their historical medians per key. Each input row represents ``weight`` orders."""
    valid, canceled = is_valid(), is_canceled()
    daily_aggs = named(
        today_orders=sum_or_zero("weight", col("in_today") & valid),
        today_canceled=sum_or_zero("weight", col("in_today") & canceled),
        last_hour=sum_or_zero("weight", col("in_last_hour") & valid),
        then_valid=when(
            bool_or("in_history"), sum_or_zero("weight", col("in_history") & valid)
        ),
        then_canceled=when(
            bool_or("in_history"), sum_or_zero("weight", col("in_history") & canceled)
        ),
        then_hour=F.sum(when(col("in_history_hour") & valid, col("weight"))),
    )
    summary_aggs = named(
        **{
            name: F.sum(name)
            for name in ("today_orders", "today_canceled", "last_hour")
        },
        samples=count("then_valid"),
        typical=F.median("then_valid"),
        typical_canceled=F.median("then_canceled"),
        typical_hour=F.median("then_hour"),
    )
    return (
        _with_tick_offsets(orders)
        .groupBy(*keys, "days_back")
        .agg(*daily_aggs)
        .groupBy(*keys)
        .agg(*summary_aggs)
    )


def compute_service_metrics(
    completed_orders: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute median service times per key: one row for the last hour and one for the same hour historically."""
    in_last_hour = col("in_last_hour")
    samples = col("samples")
    median = col("median_micros")
    metrics = named(
        service_samples=when(in_last_hour, samples),
        median_micros=when(in_last_hour, median),
        history_samples=when(~in_last_hour, samples),
        typical_micros=when(~in_last_hour, median),
    )
    orders_in_window = _with_tick_offsets(completed_orders).filter(
        in_last_hour | col("in_history_hour")
    )
    return exact_median(orders_in_window, [*keys, "in_last_hour"]).select(
        *keys, *metrics
    )


def silent_minutes(tick: Column) -> Column:
    """Return the minutes from ``last_received_at`` to the tick, rounded half-up."""
    return integer_divide(
        unix_micros(tick) - unix_micros("last_received_at") + MICROS_PER_MINUTE // 2,
        MICROS_PER_MINUTE,
    )


def combine_metrics(scopes: DataFrame, key: str, *metrics: DataFrame) -> DataFrame:
    """Merge the metrics into one row per scope, filling missing counts with zero."""
    merged = merge_by_keys(
        [scopes.select(key, lit(True).alias("listed")), *metrics], [key]
    ).filter("listed")
    counts = {
        name: zeroifnull(name)
        for name in (*_VOLUME_COLUMNS, *_SERVICE_COUNT_COLUMNS)
        if name in merged.columns
    }
    return merged.withColumns(counts).drop("listed")


def _combine_store_metrics(stores: DataFrame, *metrics: DataFrame) -> DataFrame:
    return combine_metrics(
        pad_missing_keys(stores.select("store_id"), "store_id"), "store_id", *metrics
    )


def _filter_monitored_orders(
    orders: DataFrame, timestamp_col: str, clock: Clock
) -> DataFrame:
    """Filter orders to today and its history dates, starting early enough to include those completed after midnight."""
    lookback = _HOUR + timedelta(minutes=MAX_SERVICE_MINUTES)
    periods = (
        Period(day.start - lookback, day.stop)
        for day in (clock.period("today"), *get_history_periods(clock))
    )
    time_columns = calendar_columns("at", col(timestamp_col), clock) | calendar_columns(
        "tick", lit(clock.as_of), clock
    )
    return with_overall_rows(
        filter_by_periods(orders, *periods).withColumns(
            time_columns | {"weight": lit(1)}
        ),
        "store_id",
    )


def _store_volume_metrics(orders: DataFrame, clock: Clock) -> DataFrame:
    return compute_volume_metrics(
        _filter_monitored_orders(orders, "created_at", clock), ["store_id"]
    )


def _store_service_metrics(orders: DataFrame, clock: Clock) -> DataFrame:
    return compute_service_metrics(
        _filter_monitored_orders(measurable_orders(orders), "completed_at", clock),
        ["store_id"],
    )


def count_cancel_reasons(orders: DataFrame, period: Period) -> DataFrame:
    """Count the period's cancelled ``orders`` per ``reason``, for the group and each store."""
    reason = coalesce(trim_to_null("cancel_reason"), lit(UNKNOWN_REASON)).alias(
        "reason"
    )
    canceled = with_overall_rows(
        filter_by_periods(orders, period).filter(is_canceled()), "store_id"
    )
    return canceled.groupBy("store_id", reason).agg(count("*").alias("orders"))


def _top_cancel_reason(orders: DataFrame, clock: Clock) -> DataFrame:
    reasons = count_cancel_reasons(orders, clock.period("today"))
    return reasons.groupBy("store_id").agg(
        argmax_label("reason", "orders").alias("top_cancel_reason")
    )


def _get_last_received(events: DataFrame, clock: Clock, *keys: str) -> DataFrame:
    """Return the latest ``received_at`` per key. Any event proves a collector is up, so none is parsed or deduplicated."""
    received_events = events.filter(clock.all_time().holds("received_at"))
    return received_events.groupBy(*keys).agg(
        F.max("received_at").alias("last_received_at")
    )


def _get_last_received_per_store(
    events: DataFrame, stores: DataFrame, clock: Clock
) -> DataFrame:
    last_received = with_store_id(
        _get_last_received(events, clock, "store_code"), stores
    )
    return with_overall_rows(last_received.drop("store_code"), "store_id")


def order_volume_baselines(
    orders: DataFrame, stores: DataFrame, clock: Clock
) -> DataFrame:
    """Return today's order, cancellation and last-hour counts with their baselines, for the group and each store."""
    return _combine_store_metrics(
        stores, _store_volume_metrics(orders, clock), _top_cancel_reason(orders, clock)
    )


def service_time_baseline(
    orders: DataFrame, stores: DataFrame, clock: Clock
) -> DataFrame:
    """Return the last hour's median service time with its baseline, for the group and each store."""
    metrics = named(
        samples="service_samples",
        median_minutes=col("median_micros") / MICROS_PER_MINUTE,
        history_samples="history_samples",
        typical_minutes=col("typical_micros") / MICROS_PER_MINUTE,
    )
    return _combine_store_metrics(stores, _store_service_metrics(orders, clock)).select(
        "store_id", *metrics
    )


def _iter_last_received_newest_first(
    events: DataFrame, stores: DataFrame, clock: Clock
) -> Iterator[DataFrame]:
    """Yield ``_get_last_received_per_store`` for successively older periods, reading only stores not yet found.

    Both the period and the store code filters are pushed down to the scan, so non-matching row groups are skipped.
    """
    pending_stores, any_found, older_events = (
        dict(stores.select("store_id", "store_code").collect()),
        False,
        events,
    )
    for start in map(clock.days_ago, LOOK_BACK_DAYS):
        recent_events = older_events.filter(col("received_at") >= start)
        if "arrival_date" in events.columns:
            recent_events = recent_events.filter(
                col("arrival_date") >= clock.local_date(lit(start))
            )
        # Small enough to collect: one row per store, plus one overall row.
        latest = merge_by_keys(
            [_get_last_received_per_store(recent_events, stores, clock)], ["store_id"]
        ).toArrow()
        yield events.sparkSession.createDataFrame(latest)
        older_events = events.filter(col("received_at") < start)
        # Filter by store code only after an event is found; until then, any code could have the latest overall event.
        if any_found := any_found or len(latest) > 0:
            pending_stores = {
                store_id: pending_stores[store_id]
                for store_id in pending_stores.keys() - latest["store_id"].to_pylist()
            }
            older_events = older_events.filter(
                pushdown_isin("store_code", sorted(pending_stores.values()))
            )
    yield _get_last_received_per_store(older_events, stores, clock)


def feed_heartbeat(events: DataFrame, stores: DataFrame, clock: Clock) -> DataFrame:
    """Return the minutes since the last event was received, overall and for each store."""
    last_received = _combine_store_metrics(
        stores, *_iter_last_received_newest_first(events, stores, clock)
    )
    return last_received.withColumn("silent_minutes", silent_minutes(lit(clock.as_of)))


def rule_columns() -> list[Column]:
    """Return the columns that explode a row of metrics into one row per rule, with the ``overall`` level."""
    results = evaluate_rules()
    rule_rows = explode_structs(
        make_struct(
            rule=lit(rule),
            level=lit(level),
            fired=results[rule].fired,
            observed=results[rule].observed.cast("double"),
            baseline=results[rule].baseline.cast("double"),
        )
        for rule, level in RULE_LEVELS.items()
    )
    return [rule_rows, overall_level(results).alias("overall")]


def _explode_rule_results(
    metrics: DataFrame, clock: Clock, *passthrough_cols: str
) -> DataFrame:
    metrics = metrics.withColumn("silent_minutes", silent_minutes(lit(clock.as_of)))
    return metrics.select("store_id", *rule_columns(), *passthrough_cols)


def anomaly_alerts(
    orders: DataFrame, events: DataFrame, stores: DataFrame, clock: Clock
) -> DataFrame:
    """Return every rule's result, fired or not, for the group and each store. ``detail`` holds the top cancel reason."""
    metrics = _combine_store_metrics(
        stores,
        _store_volume_metrics(orders, clock),
        _store_service_metrics(orders, clock),
        _top_cancel_reason(orders, clock),
        _get_last_received_per_store(events, stores, clock),
    )
    reason = col("top_cancel_reason")
    detail = when((col("rule") == "cancellations") & (reason != UNKNOWN_REASON), reason)
    return (
        _explode_rule_results(metrics, clock, "top_cancel_reason")
        .withColumn("detail", detail)
        .drop("top_cancel_reason")
    )


def group_alerts(orders: DataFrame, events: DataFrame, clock: Clock) -> DataFrame:
    """Return every rule's result, fired or not, at group level only."""
    null_store_id = lit(None).cast("bigint")
    orders, group_scope = orders.withColumn(
        "store_id", null_store_id
    ), create_constant_rows(orders, null_store_id.alias("store_id"))
    metrics = (
        _store_volume_metrics(orders, clock),
        _store_service_metrics(orders, clock),
        _get_last_received(events, clock),
    )
    return _explode_rule_results(
        combine_metrics(group_scope, "store_id", *metrics), clock
    )

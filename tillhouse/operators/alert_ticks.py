"""Compute the group's alert status for every five-minute tick of a time range in a single pass."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)
from pyspark.sql.functions import col

from tillhouse.clock import MICROS_PER_MINUTE, SECONDS_PER_HOUR, WEEK, Clock, Period
from tillhouse.functions.columns import (
    first_matching_label,
    named,
    explode_structs,
    make_struct,
)
from tillhouse.functions.numbers import integer_divide
from tillhouse.operators import alerts
from tillhouse.operators.filters import (
    MAX_SERVICE_MINUTES,
    filter_by_periods,
    is_canceled,
    is_measurable,
    is_valid,
    service_micros,
)
from tillhouse.operators.grouping import global_window

TICK_SECONDS = 300
_TICK_MICROS = TICK_SECONDS * 1_000_000
_HOURS_PER_WEEK = 168
_BOUND_COLUMNS = ("known_from", "known_until")


def next_tick(timestamp: Column) -> Column:
    """Return the first tick at or after ``timestamp``."""
    return timestamp_micros(
        unix_micros(timestamp) + pmod(-unix_micros(timestamp), _TICK_MICROS)
    )


def get_heartbeats(events: DataFrame, first_tick: datetime) -> DataFrame:
    """Return the latest ``received_at`` per ``tick``. Events before ``first_tick`` are grouped into that tick."""
    tick = greatest(next_tick(col("received_at")), lit(first_tick)).alias("tick")
    return (
        events.dropna(subset="received_at")
        .groupBy(tick)
        .agg(F.max("received_at").alias("received_at"))
    )


def aggregate_order_activity(
    orders: DataFrame, first_tick: datetime, clock: Clock
) -> DataFrame:
    """Aggregate the orders relevant to these ticks into 'placed' and 'served' events with timestamp ``at``.

    Events that are equivalent for every tick collapse into one row with a ``weight``. Ticks compare exact timestamps
    for today and whole minutes for history, so within five minutes only the first instant and the first minute
    need their own buckets. An order may be restricted to the ticks in [``known_from``, ``known_until``).
    """
    lookback = timedelta(hours=3, minutes=MAX_SERVICE_MINUTES)
    span = first_tick - lookback, clock.as_of + timedelta(hours=2)
    periods = (
        Period(*(bound - weeks_back * WEEK for bound in span))
        for weeks_back in range(alerts.HISTORY_WEEKS + 1)
    )
    bounds = [
        col(name) if name in orders.columns else lit(None).cast("timestamp").alias(name)
        for name in _BOUND_COLUMNS
    ]

    status = first_matching_label({"valid": is_valid(), "canceled": is_canceled()})
    served_at = when(is_measurable(), col("completed_at"))
    placed = make_struct(
        kind=lit("placed"), at="created_at", status=status, service_micros=lit(None)
    )
    served = make_struct(
        kind=lit("served"), at=served_at, status=status, service_micros=service_micros()
    )
    micros = unix_micros("at")
    tick_offset = pmod(micros, _TICK_MICROS)
    time_bucket = struct(
        micros - tick_offset, tick_offset > 0, tick_offset >= MICROS_PER_MINUTE
    )
    return (
        filter_by_periods(orders, *periods)
        .select(*bounds, explode_structs([placed, served]))
        .filter(isnotnull("at"))
        .groupBy(
            "kind",
            "status",
            "service_micros",
            *_BOUND_COLUMNS,
            time_bucket.alias("cell"),
        )
        .agg(*named(at=F.max("at"), weight=count("*")))
        .drop("cell")
    )


def _join_ticks(
    activity: DataFrame, ticks: DataFrame, hours_back: Column | int, clock: Clock
) -> DataFrame:
    """Join activity to the ticks whose lookback window covers its local hour, today or whole weeks later."""
    last_hour = (
        integer_divide(clock.local_seconds("tick"), SECONDS_PER_HOUR)
        - col("weeks_back") * _HOURS_PER_WEEK
    )
    tick_hours = (
        ticks.withColumns(alerts.calendar_columns("tick", col("tick"), clock))
        .withColumn("weeks_back", explode(sequence(lit(0), lit(alerts.HISTORY_WEEKS))))
        .withColumn("hour", explode(sequence(last_hour - hours_back, last_hour)))
    )
    hour = integer_divide(clock.local_seconds("at"), SECONDS_PER_HOUR)
    tick = col("tick")
    is_known = coalesce(tick >= col("known_from"), lit(True)) & coalesce(
        tick < col("known_until"), lit(True)
    )
    joined = activity.withColumns(
        alerts.calendar_columns("at", col("at"), clock) | {"hour": hour}
    ).join(tick_hours, "hour")
    return joined.filter(is_known)


def compute_tick_metrics(
    activity: DataFrame, heartbeats: DataFrame, first_tick: datetime, clock: Clock
) -> DataFrame:
    """Return one row per tick from ``first_tick`` to ``clock.as_of``, with the metrics used by the alert rules.

    Each tick uses only events up to its own time, so the result does not depend on when it is computed.
    """
    start_seconds = int(first_tick.timestamp())
    end_seconds = int(clock.as_of.timestamp())
    tick_seconds = activity.sparkSession.range(
        start_seconds, end_seconds + 1, TICK_SECONDS, 1
    )
    ticks = tick_seconds.select(timestamp_seconds("id").alias("tick"))
    kind = col("kind")

    # A two-hour lookback always covers the last 60 minutes, even when daylight saving time starts.
    lookback_hours = greatest(clock.local_hour("tick"), lit(2))
    placed = _join_ticks(
        activity.filter(kind == "placed"), ticks, lookback_hours, clock
    )
    served = _join_ticks(activity.filter(kind == "served"), ticks, 2, clock)
    metrics = (
        alerts.compute_volume_metrics(placed, ["tick"]),
        alerts.compute_service_metrics(served, ["tick"]),
        heartbeats,
    )
    return (
        alerts.combine_metrics(ticks, "tick", *metrics)
        .withColumn(
            "last_received_at",
            F.max("received_at").over(global_window().orderBy("tick")),
        )
        .withColumn("silent_minutes", alerts.silent_minutes(col("tick")))
    )


def status(measures: DataFrame) -> DataFrame:
    """Return the key metrics, fired rules and overall alert level for each tick."""
    verdicts = alerts.evaluate_rules()
    fired_rules = concat_ws(
        ",", *(when(verdicts[rule].fired, rule) for rule in sorted(verdicts))
    )
    status_columns = named(
        fired_rules=fired_rules, overall=alerts.overall_level(verdicts)
    )
    return measures.select(
        "tick", "today_orders", "last_hour", "silent_minutes", *status_columns
    )


def verdict_rows(measures: DataFrame) -> DataFrame:
    """Return one row per tick and rule, whether or not the rule fired."""
    return measures.select("tick", *alerts.rule_columns())

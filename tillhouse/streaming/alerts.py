"""Streaming jobs that re-evaluate the group's anomaly alerts every five minutes.

Ticks run up to the job's clock, or up to the wall clock when a trigger interval is set. Today's ticks
stay open: every batch recomputes them, so late-arriving rows correct results already written.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_seconds
from pyspark.sql.functions import col

from tillhouse.clock import Clock
from tillhouse.operators import alert_ticks, order_history
from tillhouse.operators.grouping import union_by_name
from tillhouse.plans.defaults import BRAND_SITES, CLOCK
from tillhouse.plans.filing import prepare_for_cycle
from tillhouse.plans.loading import load_live_events
from tillhouse.sources.files import empty_table
from tillhouse.sources.warehouse import Commit, Warehouse
from tillhouse.streaming.runner import (
    AVAILABLE_NOW,
    PrepareFn,
    Trigger,
    run_micro_batches,
    read_table_stream,
)

# Returns the orders to monitor, given a commit, its batch and the first open tick.
_OrdersFn = Callable[[Commit, DataFrame, datetime], DataFrame]


def _first_open_tick(status: DataFrame | None, clock: Clock) -> datetime:
    """Return the start of today, or the last tick written if that is earlier."""
    midnight = clock.midnight(clock.today)
    if status is None:
        return midnight
    (last_tick,) = status.agg(unix_seconds(F.max("tick"))).first()
    return min(midnight, datetime.fromtimestamp(last_tick, UTC))


def _run_alert_stream(
    tables: Warehouse,
    job: str,
    stream_df: DataFrame,
    orders: _OrdersFn,
    build_report: Callable[[DataFrame], DataFrame],
    checkpoint: str | None,
    clock: Clock,
    trigger: Trigger,
    prepare: PrepareFn | None = None,
) -> DataFrame:
    """Run a stream that applies ``build_report`` to each open tick's metrics and upserts into ``<job>_status``."""
    status_table = f"{job}_status"
    heartbeats_table = f"{job}_heartbeats"

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        now = clock if trigger.every is None else Clock.now(clock.zone)
        first_tick = _first_open_tick(tables.find(status_table), now)
        arrivals_df = batch_df.select("received_at")
        if (previous_heartbeats_df := tables.find(heartbeats_table)) is not None:
            arrivals_df = union_by_name(arrivals_df, previous_heartbeats_df)
        commit.replace(
            heartbeats_table, alert_ticks.get_heartbeats(arrivals_df, first_tick)
        )
        activity_df = commit.stage(
            alert_ticks.aggregate_order_activity(
                orders(commit, batch_df, first_tick), first_tick, now
            )
        )
        metrics_df = alert_ticks.compute_tick_metrics(
            activity_df, commit.written(heartbeats_table), first_tick, now
        )
        commit.upsert(status_table, build_report(metrics_df), ["tick"])

    if trigger.every is not None:
        # Some alerts detect inactivity, so a rate source triggers a batch even when no files arrive.
        stream_df = union_by_name(
            stream_df, tables.spark.readStream.format("rate").load().select()
        )
    initial_snapshot = tables.manifest.tables.get(status_table)
    run_micro_batches(
        tables, job, stream_df, process_batch, checkpoint, trigger, prepare
    )
    if tables.manifest.tables.get(status_table) == initial_snapshot:
        with tables.commit() as commit:
            process_batch(
                commit, empty_table(tables.spark, stream_df.schema.toNullable().toDDL())
            )
    return tables[status_table]


def stream_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    checkpoint: str | None = None,
    clock: Clock = CLOCK,
    trigger: Trigger = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``alert_status``, with one row per five-minute tick, as orders and events stream in.

    Each batch reads the current orders, so it picks up inserts and cancellations from loads that ran in between.
    """
    tables = Warehouse.for_job(spark, source, target)
    events_df, orders_df = (
        read_table_stream(tables, name, trigger)
        for name in ("feed_events", "food_orders")
    )
    stream_df = union_by_name(
        events_df.select("received_at"), orders_df.select("order_id")
    )
    return _run_alert_stream(
        tables,
        "alert",
        stream_df,
        lambda *_: tables["food_orders"],
        alert_ticks.status,
        checkpoint,
        clock,
        trigger,
    )


def live_watchdog(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    checkpoint: str | None = None,
    clock: Clock = CLOCK,
    trigger: Trigger = AVAILABLE_NOW,
    brand_sites: Mapping[str, str] = BRAND_SITES,
) -> DataFrame:
    """Load both feeds' live events and maintain ``watchdog_status``, with one row per five-minute tick and rule.

    Each tick uses point-in-time order state, based on the events received by then, so a cancellation never
    changes earlier ticks.
    """
    tables = Warehouse.for_job(spark, source, target)
    history_table = "watchdog_states"

    def load_orders_with_history(
        commit: Commit, batch_df: DataFrame, first_tick: datetime
    ) -> DataFrame:
        load_result = load_live_events(
            commit, batch_df.filter(col("event_id").isNotNull()), brand_sites
        )
        states_df = order_history.order_states_from_load(*load_result)
        if (previous_states_df := tables.find(history_table)) is not None:
            states_df = union_by_name(states_df, previous_states_df)
        commit.replace(
            history_table, order_history.build_state_intervals(states_df, first_tick)
        )
        return order_history.join_state_history(
            commit.written("food_orders"), commit.written(history_table)
        )

    stream_df = read_table_stream(tables, "feed_events", trigger)
    build_report = alert_ticks.verdict_rows
    return _run_alert_stream(
        tables,
        "watchdog",
        stream_df,
        load_orders_with_history,
        build_report,
        checkpoint,
        clock,
        trigger,
        prepare_for_cycle,
    )

"""Running totals over the live orders of both feeds, per customer and per time window.

Each order is stored once in Spark's state store. A late event can move it to another customer or window, in which
case the order is retracted and re-added. Each batch updates only the totals affected by its changes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, lit
from pyspark.sql.functions import col

from tillhouse.clock import Clock
from tillhouse.operators import events, order_state
from tillhouse.operators.events import CUSTOMER_KEY, LIVE_ORDER_FEEDS, PayloadSection
from tillhouse.operators.grouping import sum_by_keys, union_by_name
from tillhouse.operators.joins import (
    select_join_keys,
    semi_join_keys,
    filter_by_batch_keys,
)
from tillhouse.operators.order_stream import WINDOW_KEY, customer_totals, window_counts
from tillhouse.plans.defaults import CLOCK
from tillhouse.sources.files import empty_table, ensure_parallelism
from tillhouse.sources.schemas import CUSTOMER_RANGE
from tillhouse.sources.warehouse import Commit, Warehouse
from tillhouse.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    resolve_checkpoint,
    run_micro_batches,
    read_table_stream,
)

_SCHEMAS = {
    "customer_totals": """store_id bigint, source_customer_id string, orders bigint, spend decimal(22,2),
        first_order_at timestamp, last_order_at timestamp""",
    "window_counts": "window_kind string, window_start timestamp, store_id bigint, orders bigint",
}

# Updates a totals table from the orders that a batch adds and retracts.
_CorrectionFn = Callable[[Commit, DataFrame], None]


def _run_totals_stream(
    tables: Warehouse,
    table_name: str,
    update_totals: _CorrectionFn,
    checkpoint: str | None,
    trigger: Trigger,
) -> DataFrame:
    """Stream live orders through the state store and call ``update_totals`` with each batch's changes.

    Changes for an unknown store are buffered in ``<table_name>_waiting`` and applied once the store is registered.
    """
    pending_table = f"{table_name}_waiting"

    def process_batch(commit: Commit, batch: DataFrame) -> None:
        batch = batch.withColumn("has_waited", lit(False))
        if (pending_changes := tables.find(pending_table)) is not None:
            batch = batch.unionByName(
                pending_changes.withColumn("has_waited", lit(True))
            )
        changes = commit.stage(events.with_store_id(batch, tables["stores"]))
        commit.replace(
            pending_table,
            changes.filter(isnull("store_id")).drop("store_id", "has_waited"),
        )
        update_totals(commit, changes.filter(isnotnull("store_id")))

    live_events = read_table_stream(tables, "feed_events", trigger).filter(
        events.is_from_feeds(LIVE_ORDER_FEEDS)
    )
    parsed = events.parse(
        ensure_parallelism(live_events, sized_like=tables["feed_events"]),
        PayloadSection.CUSTOMER,
    )
    run_micro_batches(
        tables,
        table_name,
        order_state.order_changes(events.filter_valid_events(parsed)),
        process_batch,
        checkpoint,
        trigger,
    )
    totals = tables.find(table_name)
    return (
        empty_table(tables.spark, _SCHEMAS[table_name])
        if totals is None
        else totals.drop(CUSTOMER_RANGE)
    )


def stream_customer_totals(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    checkpoint: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update ``customer_totals``: order count, spend, and first and last order time per customer."""
    tables = Warehouse.for_job(spark, source, target)
    table_name = "customer_totals"

    def update_totals(commit: Commit, changes: DataFrame) -> None:
        if (existing_totals := tables.find(table_name)) is None:
            commit.upsert(
                table_name, customer_totals(changes).drop("in_doubt"), CUSTOMER_KEY
            )
            return
        totals = commit.stage(
            customer_totals(
                changes, filter_by_batch_keys(existing_totals, changes, CUSTOMER_KEY)
            )
        )
        resolved_totals = totals.filter(~col("in_doubt") & (col("orders") > 0))
        if not (to_recompute := totals.filter("in_doubt")).isEmpty():
            state_orders = order_state.read_order_state(
                spark, resolve_checkpoint(tables, table_name, checkpoint)
            )
            orders = union_by_name(
                events.with_store_id(state_orders, tables["stores"]),
                changes.filter(~col("has_waited")),
            )
            resolved_totals = resolved_totals.union(
                customer_totals(
                    semi_join_keys(orders, select_join_keys(to_recompute, CUSTOMER_KEY))
                )
            )
        commit.upsert(
            table_name,
            resolved_totals.drop("in_doubt"),
            CUSTOMER_KEY,
            cleared=totals.filter(col("orders") == 0),
        )

    return _run_totals_stream(tables, table_name, update_totals, checkpoint, trigger)


def stream_window_counts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    checkpoint: str | None = None,
    clock: Clock = CLOCK,
    trigger: Trigger = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update ``window_counts``: orders placed per store in daily, hourly and sliding one-hour windows."""

    def update_totals(commit: Commit, changes: DataFrame) -> None:
        counts = deltas = window_counts(changes, clock)
        if (existing_counts := commit.warehouse.find("window_counts")) is not None:
            existing_counts = existing_counts.filter(
                col("window_start") >= deltas.agg(F.min("window_start")).scalar()
            )
            counts = sum_by_keys(
                semi_join_keys(existing_counts, deltas.select(*WINDOW_KEY)).unionByName(
                    deltas
                ),
                WINDOW_KEY,
            )
        is_empty = col("orders") == 0
        commit.upsert(
            "window_counts",
            counts.filter(~is_empty),
            WINDOW_KEY,
            cleared=counts.filter(is_empty),
        )

    return _run_totals_stream(
        Warehouse.for_job(spark, source, target),
        "window_counts",
        update_totals,
        checkpoint,
        trigger,
    )

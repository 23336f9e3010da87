"""Stateful streaming operator that converts order events into a changelog of orders.

Each order counts once, with the customer and time of its first event and the total of its last. An arbitrarily
late event can become either one, so the state has no timeout. When an order changes, the operator retracts the old
row with a ``weight`` of -1 and emits the new one with +1, so downstream aggregates need no copy of the order.

Platforms assign sequential ids, so orders whose ids differ only in the last two characters share one state
entry, a *bucket* (the ``shelf`` column). A batch then makes one Python call for dozens of orders.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    inline,
    left,
    length,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.functions import col
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STATE_KEY = ["store_code", "shelf"]
# Sentinel for a missing timestamp, because a null would coerce a pandas integer column to float.
_NULL_TIMESTAMP = -(2**63)
_ORDER_FIELDS_SCHEMA = (
    "source_order_id string, source_customer_id string, created long, cents long"
)
_STATE_SCHEMA = f"orders array<struct<{_ORDER_FIELDS_SCHEMA}, first_arrival long, first_id long, last_arrival long, last_id long>>"


class _OrderState(NamedTuple):
    """An order's output fields, followed by the versions of its first and last events."""

    source_order_id: str
    source_customer_id: str | None
    created: int
    cents: int
    first_arrival: int
    first_id: int
    last_arrival: int
    last_id: int

    def merged(self, event: _OrderState) -> _OrderState:
        first = min(
            self, event, key=lambda order: (order.first_arrival, order.first_id)
        )
        last = max(self, event, key=lambda order: (order.last_arrival, order.last_id))
        return first._replace(
            cents=last.cents, last_arrival=last.last_arrival, last_id=last.last_id
        )


_ORDER_FIELDS = list(_OrderState._fields[:4])


def _keep_first_and_last_events(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Keep each order's first and last event per batch, so a frequently polled order does not skew its bucket's task."""
    for events in batches:
        events = events.sort_values(["arrival", "event_id"])
        order_key = ["store_code", "source_order_id"]
        yield events[
            ~events.duplicated(order_key, keep="first")
            | ~events.duplicated(order_key, keep="last")
        ]


def _update_bucket_state(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    previous_orders = (
        {row[0]: _OrderState(*row) for row in state.get[0]} if state.exists else {}
    )
    current_orders = dict(previous_orders)
    for events in batches:
        columns = (
            events[name].to_numpy(object, na_value=None)
            for name in [*_ORDER_FIELDS, *["arrival", "event_id"] * 2]
        )
        for event in map(_OrderState, *columns):
            current_orders[event.source_order_id] = current_orders.get(
                event.source_order_id, event
            ).merged(event)
    if current_orders != previous_orders:
        state.update(([tuple(order) for order in current_orders.values()],))
    old_rows, new_rows = (
        {order[: len(_ORDER_FIELDS)] for order in orders.values()}
        for orders in (previous_orders, current_orders)
    )
    changes = [
        (key[0], *row, weight)
        for weight, rows in ((-1, old_rows - new_rows), (1, new_rows - old_rows))
        for row in rows
    ]
    if changes:
        yield pd.DataFrame(changes, columns=["store_code", *_ORDER_FIELDS, "weight"])


def _order_output_columns() -> list[Column | str]:
    created_at = timestamp_micros(
        when(col("created") != _NULL_TIMESTAMP, col("created"))
    ).alias("created_at")
    total = (col("cents") * Decimal("0.01")).cast("decimal(12,2)").alias("total")
    return ["store_code", "source_order_id", "source_customer_id", created_at, total]


def order_changes(events: DataFrame) -> DataFrame:
    """Convert a stream of valid order events into order additions and retractions, for update output mode."""
    projected_events = events.select(
        "store_code",
        left("source_order_id", length("source_order_id") - 2).alias("shelf"),
        "source_order_id",
        "source_customer_id",
        coalesce(unix_micros("created_at"), lit(_NULL_TIMESTAMP)).alias("created"),
        (col("total") * 100).cast("long").alias("cents"),
        unix_micros("received_at").alias("arrival"),
        "event_id",
    )
    buckets = projected_events.mapInPandas(
        _keep_first_and_last_events, projected_events.schema
    ).groupBy(*_STATE_KEY)
    output_schema = f"store_code string, {_ORDER_FIELDS_SCHEMA}, weight int"
    changes = buckets.applyInPandasWithState(
        _update_bucket_state,
        output_schema,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return changes.select(*_order_output_columns(), "weight")


def read_order_state(spark: SparkSession, checkpoint_path: str) -> DataFrame:
    """Read the orders in the ``order_changes`` state store as of the last committed batch, each with a weight of 1."""
    buckets = spark.read.format("statestore").load(checkpoint_path)
    orders = buckets.select("key.store_code", inline("value.groupState.orders"))
    return orders.select(*_order_output_columns(), lit(1).alias("weight"))

"""Point-in-time order state at each tick, for orders with events in the open tick range.

A *state* is an order's status and completion time, plus the ``version`` of the event that produced it (null if the
order is as originally delivered). It is valid from the first tick after that event arrived until the next state starts.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, isnotnull, isnull, lead, lit, struct, when
from pyspark.sql.functions import col

from tillhouse.operators.alert_ticks import next_tick
from tillhouse.operators.events import (
    LIVE_ORDER_FEEDS,
    ORDER_KEY,
    is_from_feeds,
    version,
)
from tillhouse.operators.joins import with_batch

_STATE_COLUMNS = ["status", "completed_at"]


def order_states_from_load(snapshots: DataFrame, matched: DataFrame) -> DataFrame:
    """Return the states from a load's events, together with the stored states of those orders before the load."""
    incoming_states = snapshots.filter(is_from_feeds(LIVE_ORDER_FEEDS)).select(
        *ORDER_KEY, version().alias("version"), *_STATE_COLUMNS
    )
    stored_states = matched.filter(~col("inserted")).select(
        *ORDER_KEY,
        col("seen").dropFields("stage").alias("version"),
        *(f"stored.{name}" for name in _STATE_COLUMNS),
    )
    return incoming_states.unionByName(stored_states)


def build_state_intervals(states: DataFrame, first_tick: datetime) -> DataFrame:
    """Return the latest state per order and tick, valid from ``known_from`` to ``known_until`` (the next state's tick).

    Orders whose latest state is already valid at ``first_tick`` are excluded, since the orders table has that state.
    """
    known_from = greatest(next_tick(col("version.received_at")), lit(first_tick)).alias(
        "known_from"
    )
    # After aggregation an order has at most one row per tick, however often it was polled.
    next_known_from = lead("known_from").over(
        Window.partitionBy(*ORDER_KEY).orderBy("known_from")
    )
    return (
        states.groupBy(*ORDER_KEY, known_from)
        .agg(F.max(struct("version", *_STATE_COLUMNS)).alias("last"))
        .select(
            *ORDER_KEY, "last.*", "known_from", next_known_from.alias("known_until")
        )
        .filter((col("known_from") > first_tick) | isnotnull("known_until"))
    )


def join_state_history(orders: DataFrame, states: DataFrame) -> DataFrame:
    """Return one row per order and state interval. Orders without history keep their current state, with null bounds."""
    history = states.select(
        *ORDER_KEY, "known_from", "known_until", struct(*_STATE_COLUMNS).alias("state")
    )
    state_columns = {
        name: when(isnull("state"), col(name)).otherwise(col("state")[name])
        for name in _STATE_COLUMNS
    }
    return with_batch(orders, history, ORDER_KEY).withColumns(state_columns)

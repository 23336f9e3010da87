"""Per-window and per-customer aggregates over an order changelog, where ``weight`` marks additions and retractions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    pmod,
    timestamp_seconds,
    to_utc_timestamp,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.functions import col

from tillhouse.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR, Clock
from tillhouse.functions.columns import named, explode_structs, make_struct
from tillhouse.functions.numbers import money_sum
from tillhouse.operators.events import CUSTOMER_KEY
from tillhouse.operators.grouping import union_by_name

WINDOW_KEY = ["window_kind", "window_start", "store_id"]
_SLIDE_SECONDS = 900


def window_counts(orders: DataFrame, clock: Clock) -> DataFrame:
    """Sum ``weight`` per store for each local 'day', clock 'hour' and one-hour 'sliding' window.

    Every window consists of 15-minute buckets, so orders are pre-aggregated per bucket before the explode.
    """
    bucket = window("created_at", f"{_SLIDE_SECONDS} seconds")
    bucket_counts = orders.groupBy("store_id", bucket).agg(
        F.sum("weight").alias("orders")
    )
    utc_start = unix_seconds("window.start")
    local_start = clock.local_seconds("window.start")

    def make_window(kind: str, start: Column) -> Column:
        return make_struct(window_kind=lit(kind), window_start=start)

    windows = [
        make_window(
            "day",
            to_utc_timestamp(
                timestamp_seconds(local_start - pmod(local_start, SECONDS_PER_DAY)),
                clock.zone,
            ),
        ),
        make_window(
            "hour", timestamp_seconds(utc_start - pmod(local_start, SECONDS_PER_HOUR))
        ),
        *(
            make_window("sliding", timestamp_seconds(utc_start - offset))
            for offset in range(0, SECONDS_PER_HOUR, _SLIDE_SECONDS)
        ),
    ]
    return (
        bucket_counts.select("*", explode_structs(windows))
        .groupBy(*WINDOW_KEY)
        .agg(F.sum("orders").alias("orders"))
    )


def customer_totals(
    orders: DataFrame, previous_totals: DataFrame | None = None
) -> DataFrame:
    """Return order count, spend, and first and last order time per customer, merged with any ``previous_totals``.

    A minimum or maximum cannot be retracted incrementally. ``in_doubt`` flags customers whose first or last
    order was retracted; their totals must be recomputed from all their orders.
    """
    net_aggs = named(
        orders=F.sum("weight"), spend=money_sum(col("weight") * col("total"))
    )
    net_by_timestamp = (
        orders.dropna(subset=CUSTOMER_KEY)
        .groupBy(*CUSTOMER_KEY, "created_at")
        .agg(*net_aggs)
    )
    added_ts = when(col("orders") > 0, col("created_at"))
    retracted_ts = when(col("orders") < 0, col("created_at"))
    deltas = net_by_timestamp.withColumns(
        {"first_order_at": added_ts, "last_order_at": added_ts, "lost": retracted_ts}
    )
    first_order_at = F.min("first_order_at")
    last_order_at = F.max("last_order_at")
    total_aggs = named(
        orders=F.sum("orders"),
        spend=money_sum("spend"),
        first_order_at=first_order_at,
        last_order_at=last_order_at,
        in_doubt=(
            (F.min("lost") <= first_order_at) | (F.max("lost") >= last_order_at)
        ).eqNullSafe(True)
        & (F.sum("orders") > 0),
    )
    return (
        (deltas if previous_totals is None else union_by_name(deltas, previous_totals))
        .groupBy(*CUSTOMER_KEY)
        .agg(*total_aggs)
    )

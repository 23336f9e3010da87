"""Filters and predicates that select the orders for an analysis."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros
from pyspark.sql.functions import col

from tillhouse.clock import MICROS_PER_MINUTE, Period
from tillhouse.functions.columns import any_of
from tillhouse.operators.joins import prune_partitions, split_by_keys
from tillhouse.sources.schemas import ORDER_MONTH

# ``completed_at`` is the source's last update, so service times outside this range are treated as later edits.
MIN_SERVICE_MINUTES, MAX_SERVICE_MINUTES = 1, 180


@dataclass(frozen=True)
class Scope:
    """Optional equality filters on orders; None disables a filter."""

    brand: str | None = None
    site: str | None = None
    channel: str | None = None

    def narrow(self, orders: DataFrame) -> DataFrame:
        """Return the orders that match all enabled filters."""
        for column, value in asdict(self).items():
            if value is not None:
                orders = orders.filter(col(column) == value)
        return orders


def is_valid() -> Column:
    """Whether an order counts as a sale. An order with a null status is neither valid nor cancelled."""
    return col("status") != "canceled"


def is_canceled() -> Column:
    """Whether an order was cancelled."""
    return col("status") == "canceled"


def is_delivery() -> Column:
    """Whether an order is a delivery."""
    return col("order_type") == "delivery"


def service_micros() -> Column:
    """Return the microseconds between an order's creation and completion."""
    return unix_micros("completed_at") - unix_micros("created_at")


def is_measurable() -> Column:
    """Whether an order is completed and has a plausible service time."""
    bounds = (
        MIN_SERVICE_MINUTES * MICROS_PER_MINUTE,
        MAX_SERVICE_MINUTES * MICROS_PER_MINUTE,
    )
    return col("status").isin("closed", "delivered") & service_micros().between(*bounds)


def filter_by_periods(orders: DataFrame, *periods: Period) -> DataFrame:
    """Return the orders created in any of the periods, pruning month partitions if the table has them."""
    if ORDER_MONTH in orders.columns:
        orders = orders.filter(any_of(map(_month_partition_filter, periods)))
    return orders.filter(any_of(period.holds() for period in periods))


def _month_partition_filter(period: Period) -> Column:
    within_upper_bound = col(ORDER_MONTH) <= period.stop.date()
    return (
        within_upper_bound
        if period.start is None
        else within_upper_bound
        & (col(ORDER_MONTH) >= period.start.date().replace(day=1))
    )


def valid_orders(orders: DataFrame, *periods: Period) -> DataFrame:
    """Return the orders in the periods that count as sales."""
    return filter_by_periods(orders, *periods).filter(is_valid())


def measurable_orders(orders: DataFrame) -> DataFrame:
    """Return the completed orders with a plausible service time, added as ``service_micros``."""
    return orders.filter(is_measurable()).withColumn("service_micros", service_micros())


def get_order_items(
    orders: DataFrame, items: DataFrame, order_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the items of the given orders, joined with the requested ``order_columns``.

    Items have no date, but order ids mostly increase over time. The scan is therefore pruned to the partitions
    containing these ids, and skips row groups below the minimum id. Neither optimization affects the result.
    """
    min_id_filter = col("order_id") >= orders.agg(F.min("order_id")).scalar()
    pruned_items = prune_partitions(items, orders.select("order_id")).filter(
        min_id_filter
    )
    return pruned_items.join(orders.select("order_id", *order_columns), "order_id")


def get_batch_order_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Like ``get_order_items``, for staged orders spread across the history. Avoids shuffling other orders' items."""
    return get_order_items(orders, split_by_keys(items, orders, ["order_id"]).named)

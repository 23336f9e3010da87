"""Order lookup by key."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.clock import Clock
from tillhouse.operators import buckets, events
from tillhouse.operators.events import ORDER_KEY
from tillhouse.plans import filing
from tillhouse.plans.arguments import validate_range
from tillhouse.plans.defaults import CLOCK
from tillhouse.plans.intake import parse_for_report
from tillhouse.plans.loading import select_events
from tillhouse.sources.files import staged
from tillhouse.sources.warehouse import Warehouse


def order_lookup(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    keys: DataFrame | str | None = None,
    clock: Clock = CLOCK,
    rows_per_bucket: int = filing.ROWS_PER_BUCKET,
) -> DataFrame:
    """Look up orders by store and source id, with their customer and item totals, without a full table scan.

    ``keys`` is a DataFrame or Parquet folder with ``store_id`` and ``source_order_id``. It defaults to the orders
    in events received today. The first call writes bucketed copies of the orders and customers to the target.
    Later calls and loads read only the pages that contain their keys.
    """
    tables = Warehouse.for_job(spark, source, target)
    filing.refresh_bucketed_copies(
        tables, validate_range("rows_per_bucket", rows_per_bucket, 1, 10**9)
    )
    if keys is None:
        todays_events = select_events(
            tables["feed_events"].filter(clock.period("today").holds("received_at"))
        )
        keys = events.filter_valid_events(
            parse_for_report(
                todays_events, partial(events.snapshots, stores=tables["stores"])
            )
        )
    elif not isinstance(keys, DataFrame):
        keys = spark.read.parquet(str(keys))
    keys = keys.select(*ORDER_KEY)
    orders = staged(filing.ORDERS.fetch(tables, keys))
    return buckets.look_up_order_summaries(
        keys, orders, staged(filing.DINERS.fetch(tables, orders))
    )

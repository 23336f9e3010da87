"""Streaming jobs that update the fact tables from both feeds' live events.

Late events are always applied, so there is no watermark. Instead, a digest is stored for each order,
and the order is recomputed from it whenever another of its events arrives.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tillhouse.functions.columns import named
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.operators import order_merge
from tillhouse.operators.events import ORDER_KEY
from tillhouse.operators.grouping import union_by_name
from tillhouse.plans.defaults import BRAND_SITES
from tillhouse.plans.filing import prepare_for_cycle
from tillhouse.plans.loading import load_live_events, screen, select_events
from tillhouse.sources.files import empty_table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import metrics
from tillhouse.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    run_micro_batches,
    read_table_stream,
)


def stream_order_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    checkpoint: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
    brand_sites: Mapping[str, str] = BRAND_SITES,
) -> DataFrame:
    """Upsert orders, items, add-ons and customers after every micro-batch, and return all orders."""
    tables = Warehouse.for_job(spark, source, target)
    stream = read_table_stream(tables, "feed_events", trigger)
    process_batch = partial(load_live_events, brand_sites=brand_sites)
    run_micro_batches(
        tables,
        "order_upsert",
        stream,
        process_batch,
        checkpoint,
        trigger,
        prepare_for_cycle,
    )
    orders = order_merge.with_item_totals(tables["food_orders"], tables["order_items"])
    return orders.select(*ORDER_KEY, "created_at", *order_merge.OUTCOME, "item_rows")


def stream_audit(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    checkpoint: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> DataFrame:
    """Validate incoming events from all feeds, update ``quarantine``, and return the cumulative counts.

    ``seen`` and ``rejected`` are row counts that include duplicates; ``stream_metrics`` reports them per batch.
    """
    tables = Warehouse.for_job(spark, source, target)
    stream = read_table_stream(tables, "feed_events", trigger)
    run_micro_batches(
        tables,
        "audit",
        stream,
        lambda commit, batch: screen(commit, select_events(batch)),
        checkpoint,
        trigger,
    )
    batch_metrics = metrics.read_metrics(
        spark, metrics.get_metrics_folder(tables.folder)
    ).filter(col("job") == "audit")
    count_exprs = named(
        seen=sum_or_zero("seen"),
        rejected=sum_or_zero("rejected"),
        quarantined=count("event_id"),
    )
    return union_by_name(
        batch_metrics,
        tables.find("quarantine") or empty_table(spark, "event_id bigint"),
    ).agg(*count_exprs)

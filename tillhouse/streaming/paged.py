"""Load feed B from the paginated records that its platform returns.

Records have a sequence number (higher is newer) but no arrival time. To preserve that order for every job that reads
the raw log, all records share the first page's ``received_at``, and their event ids increase with the sequence number.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    count,
    count_distinct,
    count_if,
    isnull,
    least,
    lit,
    shiftleft,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.functions import col

from tillhouse.clock import Clock
from tillhouse.functions.columns import named
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.operators import events, feed_b, order_merge
from tillhouse.operators.events import ORDER_KEY
from tillhouse.operators.filters import get_batch_order_items
from tillhouse.operators.grouping import merge_by_keys, global_window
from tillhouse.operators.joins import split_by_keys
from tillhouse.plans.defaults import BRAND_SITES, CLOCK
from tillhouse.plans.filing import prepare_for_cycle
from tillhouse.plans.intake import consume_new_events
from tillhouse.plans.loading import load_live_events
from tillhouse.sources import event_log, files
from tillhouse.sources.pages import SOURCE_KEY, deduplicate_records, split_pages
from tillhouse.sources.warehouse import Commit, Warehouse
from tillhouse.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    read_file_stream,
    run_micro_batches,
)

# The low bits of an event id hold the record number; the high bits hold the source number of its store and feed.
_NUMBER_BITS = 40
_SOURCES = "store_code string, feed string, source_no bigint"
_RECORD_COUNTS = "store_id bigint, source_order_id string, sale_records bigint, item_lists bigint, last_record bigint"


def _assign_source_numbers(commit: Commit, records: DataFrame) -> DataFrame:
    """Assign each (store, feed) pair a stable number, descending from -1. Collector event ids are non-negative."""
    existing_sources = commit.warehouse.find("page_sources") or files.empty_table(
        records.sparkSession, _SOURCES
    )
    min_source_no = least(F.min("source_no").over(global_window()), lit(0))
    next_source_no = min_source_no - count_if(isnull("source_no")).over(
        global_window().orderBy(*SOURCE_KEY)
    )
    sources = merge_by_keys([existing_sources, records.select(*SOURCE_KEY)], SOURCE_KEY)
    commit.replace(
        "page_sources",
        sources.withColumn("source_no", coalesce("source_no", next_source_no)),
    )
    return commit.written("page_sources")


def _records_to_events(
    commit: Commit, records: DataFrame, log: str, clock: Clock
) -> DataFrame:
    tables = commit.warehouse
    # Read the timestamp from the log, since a run may have stopped after writing the log but before committing.
    logged_times = (
        event_log.read_log(tables.spark, log)
        .filter(col("event_id") < 0)
        .select(unix_micros("received_at"))
    )
    received_at = (
        timestamp_micros(lit(first_row[0]))
        if (first_row := logged_times.first())
        else lit(clock.as_of)
    )
    event_columns = {
        "event_id": shiftleft("source_no", _NUMBER_BITS) + col("number"),
        "received_at": received_at,
    }
    page_events = records.join(
        _assign_source_numbers(commit, records), SOURCE_KEY
    ).withColumns(event_columns)
    return events.with_store_id(
        page_events.drop("source_no", "number"), tables["stores"]
    )


def _record_counts(snapshots: DataFrame) -> DataFrame:
    is_sale = col("feed") == feed_b.SALE
    record_number = col("event_id").bitwiseAND(2**_NUMBER_BITS - 1)
    agg_exprs = named(
        sale_records=count_if(is_sale),
        item_lists=count_if(col("feed") == feed_b.ITEM_LIST),
        last_record=F.max(when(is_sale, record_number)),
    )
    records = (
        snapshots.filter(col("event_id") < 0)
        .select(*ORDER_KEY, "feed", "event_id")
        .distinct()
    )
    return records.groupBy(*ORDER_KEY).agg(*agg_exprs)


def _load_pages(
    commit: Commit,
    batch: DataFrame,
    log: str,
    clock: Clock,
    brand_sites: Mapping[str, str],
) -> None:
    pages = commit.stage(split_pages(batch, feed_b.FEEDS))
    commit.append("rejected_pages", pages.dropna(subset="reason").drop("records"))
    event_log.append_new_events(
        _records_to_events(commit, deduplicate_records(pages), log, clock), log, clock
    )

    new_events = consume_new_events(commit, "pages", log)
    count_exprs = named(
        pages=count("*"),
        rejected_pages=count("reason"),
        records=sum_or_zero(array_size("records")),
    )
    new_record_count = new_events.agg(count_distinct("event_id").alias("new_records"))
    commit.append(
        "page_reports", merge_by_keys([pages.agg(*count_exprs), new_record_count])
    )
    snapshots, _ = load_live_events(commit, new_events, brand_sites, feed_b.FEEDS)
    commit.append("record_counts", _record_counts(snapshots))


def paged_feed_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pages: str,
    log: str | None = None,
    checkpoint: str | None = None,
    clock: Clock = CLOCK,
    trigger: Trigger = AVAILABLE_NOW,
    brand_sites: Mapping[str, str] = BRAND_SITES,
) -> DataFrame:
    """Log and load each record in new feed B ``pages`` exactly once, and return the orders that have a sale record.

    Truncated pages are rejected in full to ``rejected_pages``, and per-batch counts are appended to ``page_reports``.
    The raw ``log`` defaults to ``<target>/page_log``; no other job or target may write to it.
    """
    tables = Warehouse.for_job(spark, source, target)
    log = log or f"{tables.folder}/page_log"
    raw_stream = read_file_stream(
        spark, pages, "value string", trigger, form="text", wholetext=True
    )
    stream = raw_stream.select(*named(file="_metadata.file_path", page="value"))
    process_batch = partial(_load_pages, log=log, clock=clock, brand_sites=brand_sites)
    run_micro_batches(
        tables, "pages", stream, process_batch, checkpoint, trigger, prepare_for_cycle
    )

    agg_exprs = named(
        sale_records=F.sum("sale_records"),
        item_lists=F.sum("item_lists"),
        last_record=F.max("last_record"),
    )
    counts = (
        (tables.find("record_counts") or files.empty_table(spark, _RECORD_COUNTS))
        .groupBy(*ORDER_KEY)
        .agg(*agg_exprs)
    )
    counts_with_sales = files.staged(counts.filter(col("sale_records") > 0))
    stored_orders = tables["food_orders"].select(
        *ORDER_KEY, "order_id", "created_at", *order_merge.OUTCOME
    )
    orders = files.staged(
        split_by_keys(stored_orders, counts_with_sales, ORDER_KEY).named.join(
            counts_with_sales, ORDER_KEY
        )
    )
    orders_with_totals = order_merge.with_item_totals(
        orders, get_batch_order_items(orders, tables["order_items"])
    )
    return orders_with_totals.select(
        *counts.columns, "created_at", *order_merge.OUTCOME, "item_rows"
    )

"""Jobs that load raw feed events into orders, items, add-ons and customers.

Every job is idempotent, publishes its tables in one commit and writes invalid events to ``quarantine``.
Loads also write per-store counts to ``load_report``.

The syncs and the nightly refresh are incremental: they parse only unprocessed events. The backfill,
reload and rebuild intentionally scan the full log. Each reads the raw ``log`` if provided,
otherwise the source's ``feed_events``.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import flatten, inline, isnotnull, size, zeroifnull
from pyspark.sql.functions import col

from tillhouse.clock import Clock
from tillhouse.functions.columns import first_matching_label, named
from tillhouse.functions.numbers import MONEY_SUM
from tillhouse.operators import customer_merge as customers
from tillhouse.operators import enrichment, events, feed_a, feed_b, order_merge, sales
from tillhouse.operators.events import LIVE_ORDER_FEEDS, ORDER_KEY, PayloadSection
from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.joins import skew_aware_join, semi_join_keys
from tillhouse.operators.numbering import highest_ids
from tillhouse.plans.arguments import validate_choice, last_months_period
from tillhouse.plans.defaults import BRAND_SITES, CLOCK
from tillhouse.plans.filing import prepare_for_cycle
from tillhouse.plans.intake import (
    read_all_events,
    consume_new_events,
    parse_for_report,
    parse_and_stage,
    waiting_events,
)
from tillhouse.plans.loading import (
    LAST_LOAD,
    RESERVED_ORDERS,
    FactLoad,
    match_brands_from_items,
    load_feeds_in_order,
    merge_contacts,
    update_quarantine,
    screen,
    select_events,
)
from tillhouse.plans.posting import SETTINGS_HANDLER, apply_posts
from tillhouse.sources.files import small_scan_splits
from tillhouse.sources.warehouse import Commit, Warehouse

RELOAD_PARTS = {
    "sales": (feed_b.SALE,),
    "items": (feed_b.ITEM_LIST,),
    "both": feed_b.FEEDS,
}

_ORDER_COLUMNS = [
    *ORDER_KEY,
    "source_customer_id",
    "status",
    "order_type",
    "channel",
    "subtotal",
    "delivery_fee",
    "discount",
    "total",
    "payment_method",
    "coupon",
    "created_at",
    "completed_at",
    "cancel_reason",
]


def _store_scope(store: str | None) -> str:
    return "" if store is None else f"store {store}"


def _unprocessed_events(
    commit: Commit, job: str, feeds: tuple[str, ...], store: str | None, log: str | None
) -> DataFrame:
    return select_events(
        consume_new_events(commit, job, log, scope=_store_scope(store)), feeds, store
    )


def _sync(
    tables: Warehouse,
    job: str,
    feeds: tuple[str, ...],
    store: str | None,
    log: str | None,
) -> Warehouse:
    prepare_for_cycle(
        tables, partial(waiting_events, tables, job, log, _store_scope(store))
    )
    with tables.commit() as commit:
        load = FactLoad(commit, feeds, memory=f"{job}_digests")
        load.run(load.screen(_unprocessed_events(commit, job, feeds, store, log)))
    return tables


def _sync_order_items(
    tables: Warehouse,
    job: str,
    feeds: tuple[str, ...],
    store: str | None,
    log: str | None,
) -> Warehouse:
    with tables.commit() as commit:
        load = FactLoad(commit, feeds, memory=f"{job}_digests")
        snapshots = load.screen(
            _unprocessed_events(commit, job, feeds, store, log), translated=False
        )
        load.reserve_ids(load.write_items(snapshots, load.match(snapshots)))
    return tables


def _orders_with_customer(tables: Warehouse) -> DataFrame:
    source_ids = tables["diners"].select("customer_id", "source_customer_id")
    return skew_aware_join(
        tables["food_orders"], source_ids, ["customer_id"], spread_by="order_id"
    )


def feed_a_sync(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    store: str | None = None,
    log: str | None = None,
) -> DataFrame:
    """Upsert polled feed A orders with their items and customers, then return all orders."""
    tables = _sync(
        Warehouse.for_job(spark, source, target), "feed_a", (feed_a.LIVE,), store, log
    )
    return _orders_with_customer(tables).select(*_ORDER_COLUMNS, "site")


def feed_a_item_replace(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    store: str | None = None,
    log: str | None = None,
) -> DataFrame:
    """Replace each polled feed A order's items with those in its latest snapshot, and return item totals per order.

    Orders are not written. New orders get an id in ``reserved_orders``, which a later sync reuses.
    """
    tables = _sync_order_items(
        Warehouse.for_job(spark, source, target),
        "feed_a_items",
        (feed_a.LIVE,),
        store,
        log,
    )
    polled_orders = tables["feed_a_items_digests"].select(*ORDER_KEY, "is_new")
    orders = union_by_name(*tables.read("food_orders", RESERVED_ORDERS)).join(
        polled_orders, ORDER_KEY, "left"
    )
    return order_merge.with_item_totals(orders, tables["order_items"]).select(
        *ORDER_KEY,
        isnotnull("is_new").alias("replaced"),
        "item_rows",
        "units",
        "item_total",
        "addon_rows",
    )


def feed_a_backfill(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    clock: Clock = CLOCK,
    months: int = 12,
    store: str | None = None,
    log: str | None = None,
) -> DataFrame:
    """Backfill missing feed A orders from the last ``months`` months (30 days each), and return them."""
    period = last_months_period(clock, months)
    feeds = (feed_a.HISTORY,)
    tables = Warehouse.for_job(spark, source, target)
    with tables.commit() as commit:
        load = FactLoad(commit, feeds)
        load.run(
            load.screen(
                select_events(read_all_events(tables, log), feeds, store)
            ).filter(period.holds())
        )
    counts = named(
        item_rows=size("items").cast("bigint"),
        addon_rows=size(flatten("items.addons")).cast("bigint"),
    )
    return tables[LAST_LOAD].select(*_ORDER_COLUMNS, *counts)


def feed_b_sync(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    store: str | None = None,
    log: str | None = None,
) -> DataFrame:
    """Upsert feed B sales and their customers, attach missing items, then return all orders."""
    tables = _sync(
        Warehouse.for_job(spark, source, target), "feed_b", feed_b.FEEDS, store, log
    )
    return _orders_with_customer(tables).select(*_ORDER_COLUMNS, "site", "neighborhood")


def feed_b_item_attach(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    store: str | None = None,
    log: str | None = None,
) -> DataFrame:
    """Attach the first feed B item list to each known order that has no items, and return the attached items.

    Orders are not written. Orders known only from a sale event get an id in ``reserved_orders``, which a later sync reuses.
    """
    tables = _sync_order_items(
        Warehouse.for_job(spark, source, target),
        "feed_b_items",
        feed_b.FEEDS,
        store,
        log,
    )
    return events.item_rows(tables[LAST_LOAD], *ORDER_KEY).select(
        *ORDER_KEY,
        col("item_path").cast("int").alias("item_position"),
        "source_item_id",
        "item_name",
        "quantity",
        "unit_price",
        (col("quantity") * col("unit_price")).cast(MONEY_SUM).alias("total"),
    )


def feed_b_range_reload(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    clock: Clock = CLOCK,
    dates: tuple[date, date] | None = None,
    months: int | None = None,
    part: str = "both",
    store: str | None = None,
    log: str | None = None,
) -> DataFrame:
    """Reload 'sales', 'items' or 'both' for feed B orders created in a date range, and return those orders.

    The range is a pair of local ``dates`` or the last ``months`` months (30 days each). Defaults to last calendar month.
    """
    if dates is not None and months is not None:
        raise ValueError("give dates or months, not both")
    period = (
        clock.period(dates or "last_month")
        if months is None
        else last_months_period(clock, months)
    )
    feeds = RELOAD_PARTS[validate_choice("part", part, RELOAD_PARTS)]
    tables = Warehouse.for_job(spark, source, target)
    with tables.commit() as commit:
        load = FactLoad(commit, feed_b.FEEDS)
        snapshots = load.screen(
            select_events(read_all_events(tables, log), feed_b.FEEDS, store)
        )
        sales_in_period = snapshots.filter(
            (col("feed") == feed_b.SALE) & period.holds()
        )
        reload_keys = sales_in_period.select(*ORDER_KEY).distinct()
        commit.replace("reloaded_orders", reload_keys)
        item_lists = semi_join_keys(
            snapshots.filter(col("feed") == feed_b.ITEM_LIST), reload_keys
        )
        load.run(
            commit.stage(
                sales_in_period.unionByName(item_lists).filter(
                    events.is_from_feeds(feeds)
                )
            )
        )
    return _reloaded_orders(tables)


def _reloaded_orders(tables: Warehouse) -> DataFrame:
    last_load = tables[LAST_LOAD].select("order_id", "is_new", "new_items")
    orders = tables["food_orders"].join(
        tables["reloaded_orders"], ORDER_KEY, "left_semi"
    )
    items = tables["order_items"].join(orders, "order_id", "left_semi")
    return order_merge.with_item_totals(
        orders.join(last_load, "order_id", "left"), items
    ).select(
        *ORDER_KEY,
        col("is_new").eqNullSafe(True).alias("is_new"),
        *order_merge.OUTCOME,
        first_matching_label(
            {"loaded": col("new_items") > 0, "stored": col("item_rows") > 0}, "none"
        ).alias("items_from"),
        "item_rows",
        "item_total",
    )


def customer_merge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge both feeds' contact details into ``diners``, and publish ``customers`` with order totals."""
    tables = Warehouse.for_job(spark, source, target)
    orders, diners = tables.read("food_orders", "diners")
    with tables.commit() as commit:
        max_ids = commit.meanwhile(highest_ids, {"customer_id": 0}, orders, diners)
        snapshots = screen(
            commit,
            select_events(tables["feed_events"], LIVE_ORDER_FEEDS),
            PayloadSection.CUSTOMER,
        )
        live_orders = commit.stage(customers.build_live_orders(snapshots, orders))
        contacts = customers.extract_contacts(snapshots, live_orders.filter("is_new"))
        live_orders = customers.with_customer_ids(
            live_orders, merge_contacts(commit, contacts, max_ids.result().customer_id)
        )
        commit.replace(
            "customers",
            customers.customers_with_totals(
                commit.written("diners"), orders, live_orders
            ),
        )
    return tables["customers"]


def ingest_quarantine(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Split raw events into ``sound_events`` (valid) and ``quarantine`` (invalid), and return the latter."""
    tables = Warehouse.for_job(spark, source, target)
    raw_events = tables["feed_events"]
    with tables.commit() as commit:
        parsed_events = parse_and_stage(
            commit,
            select_events(raw_events),
            partial(events.snapshots, stores=tables["stores"]),
        )
        update_quarantine(
            commit, events.get_rejected_events(parsed_events), checked=raw_events
        )
        commit.replace(
            "sound_events",
            raw_events.join(commit.new_rows("quarantine"), "event_id", "left_anti"),
        )
    return tables["quarantine"]


def ingest_audit(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count the events that a load would insert, update, skip or reject, by store and feed."""
    tables = Warehouse.for_job(spark, source, target)
    with tables.commit() as commit:
        raw_events = select_events(tables["feed_events"])
        parsed_events = parse_and_stage(
            commit, raw_events, partial(events.snapshots, stores=tables["stores"])
        )
        commit.replace(
            "ingest_audit", events.audit_load(parsed_events, tables["food_orders"])
        )
    return tables["ingest_audit"]


def _parse_all_snapshots(
    tables: Warehouse, feeds: tuple[str, ...], *sections: PayloadSection
) -> DataFrame:
    """Return the valid, deduplicated events from ``feeds``, with the given payload sections parsed."""

    def parse(raw_events: DataFrame) -> DataFrame:
        return events.snapshots(raw_events, tables["stores"], *sections, feeds=feeds)

    deduplicated = (
        tables["feed_events"]
        .filter(events.is_from_feeds(feeds))
        .dropDuplicates(["event_id"])
    )
    return events.filter_valid_events(parse_for_report(deduplicated, parse))


def _parse_all_snapshot_items(tables: Warehouse, feeds: tuple[str, ...]) -> DataFrame:
    return events.item_rows(
        _parse_all_snapshots(tables, feeds, PayloadSection.ITEMS),
        "event_id",
        *ORDER_KEY,
    )


def order_snapshots(spark: SparkSession, source: str) -> DataFrame:
    """Return every order version from both feeds, normalized to the columns and values of the orders table."""
    tables = Warehouse(spark, source)
    versions = _parse_all_snapshots(
        tables,
        (*feed_a.FEEDS, feed_b.SALE),
        PayloadSection.CUSTOMER,
        PayloadSection.DETAILS,
    )
    translated = feed_b.translate_codes(versions, tables["lookup_rules"])
    return translated.select("event_id", "feed", *_ORDER_COLUMNS)


def combo_tree_flatten(spark: SparkSession, source: str) -> DataFrame:
    """Flatten the nested combos of every feed A event into one row per item."""
    item_columns = [
        "source_item_id",
        "item_name",
        "category",
        "quantity",
        "unit_price",
        "total",
    ]
    items = _parse_all_snapshot_items(Warehouse(spark, source), feed_a.FEEDS)
    return items.select("event_id", "item_path", "depth", *ORDER_KEY, *item_columns)


def order_addons_extract(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per item add-on for every event from both feeds."""
    items = _parse_all_snapshot_items(
        Warehouse(spark, source), (*feed_a.FEEDS, feed_b.ITEM_LIST)
    )
    addons = items.select("event_id", "item_path", *ORDER_KEY, inline("addons"))
    return addons.select(
        "event_id",
        "item_path",
        "addon_position",
        *ORDER_KEY,
        "addon_name",
        "quantity",
        "price",
    )


def warehouse_rebuild(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    log: str | None = None,
    brand_sites: Mapping[str, str] = BRAND_SITES,
) -> DataFrame:
    """Rebuild the fact tables for both feeds using only the raw ``log``, and return the orders.

    If ``log`` is omitted, the source's ``feed_events`` table is used.
    """
    tables = Warehouse.for_job(spark, source, target)
    with tables.commit() as commit:
        load = FactLoad(commit, replay=order_merge.ReplayPolicy.FROM_LOG)
        load.run(load.screen(select_events(read_all_events(tables, log))), brand_sites)
    item_counts = tables[LAST_LOAD].select(
        "order_id", zeroifnull("new_items").cast("bigint").alias("item_rows")
    )
    orders = tables["food_orders"].join(item_counts, "order_id")
    return orders.select(
        *ORDER_KEY, "created_at", "status", "total", "item_rows", "brand", "region"
    )


def nightly_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    clock: Clock = CLOCK,
    months: int = 12,
    brand_sites: Mapping[str, str] = BRAND_SITES,
    log: str | None = None,
) -> DataFrame:
    """Load history and both live feeds, reclassify all orders, merge settings, and return daily brand sales.

    Every order is reclassified using the current rules, but only changed orders are written.
    """
    tables = Warehouse.for_job(spark, source, target)
    with small_scan_splits(spark), tables.commit() as commit:
        settings_future = commit.meanwhile(apply_posts, commit, SETTINGS_HANDLER)
        load, changes, customers_future = load_feeds_in_order(
            commit, log, clock, months
        )
        brands = commit.stage(
            match_brands_from_items(commit, commit.written("order_items"))
        )
        lookups = brands, *tables.read("stores", "lookup_rules")
        addresses = commit.written("logged_addresses")
        load.reclassify_orders(
            changes,
            customers_future,
            addresses,
            lambda orders: enrichment.classify_history(orders, *lookups, brand_sites),
        )

        settings_future.result()
        refreshed_tables = map(
            commit.written, ("food_orders", "order_items", "shop_settings")
        )
        commit.replace(
            "daily_brand_sales", sales.daily_brand_sales(*refreshed_tables, clock)
        )
    return tables["daily_brand_sales"]

"""Steps shared by batch and streaming loads of feed events."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import Future

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    explode,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.functions import col

from tillhouse.clock import Clock
from tillhouse.operators import (
    customer_merge,
    enrichment,
    events,
    feed_a,
    feed_b,
    order_merge,
)
from tillhouse.operators.events import (
    ALL_FEEDS,
    CUSTOMER_KEY,
    LIVE_FEEDS,
    ORDER_KEY,
    PayloadSection,
)
from tillhouse.operators.filters import get_batch_order_items
from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.joins import (
    skew_aware_join,
    filter_by_batch_keys,
    split_by_keys,
)
from tillhouse.operators.numbering import FACT_ID_COLUMNS, highest_ids
from tillhouse.operators.order_merge import ReplayPolicy
from tillhouse.plans import filing
from tillhouse.plans.arguments import last_months_period
from tillhouse.plans.intake import consume_new_events, parse_and_stage
from tillhouse.sources import files, schemas
from tillhouse.sources.warehouse import Commit

# Orders inserted or updated by the latest load, as returned by ``order_merge.order_changes``.
LAST_LOAD = "last_load"
# Ids reserved for orders whose items were loaded first.
RESERVED_ORDERS = "reserved_orders"
ALL_ORDER_PARTS = (
    PayloadSection.CUSTOMER,
    PayloadSection.DETAILS,
    PayloadSection.ADDRESS,
    PayloadSection.ITEMS,
)

_CONTACT_VERSIONS = "contact_versions"
# Columns that may change when an order is reclassified.
_DERIVED_COLUMNS = [*order_merge.ADDRESS, "brand", "site", *enrichment.REGION_COLUMNS]


def select_events(
    landed: DataFrame, feeds: tuple[str, ...] | None = None, store: str | None = None
) -> DataFrame:
    """Filter events by feed and store code, and ensure enough partitions to parse on all cores."""
    if feeds is not None:
        landed = landed.filter(events.is_from_feeds(feeds))
    if store is not None:
        landed = landed.filter(col("store_code") == store)
    return files.ensure_parallelism(landed)


def screen(
    commit: Commit,
    landed: DataFrame,
    *sections: PayloadSection,
    feeds: tuple[str, ...] = ALL_FEEDS,
    translated: bool = False,
) -> DataFrame:
    """Parse events once, quarantine the invalid ones, and return snapshots of the valid ones.

    An event is released from quarantine if its store has since been registered.
    """

    def parse(raw_events: DataFrame) -> DataFrame:
        parsed = events.snapshots(
            raw_events, commit.warehouse["stores"], *sections, feeds=feeds
        )
        needs_translation = translated and feed_b.SALE in feeds
        return (
            feed_b.translate_codes(parsed, commit.warehouse["lookup_rules"])
            if needs_translation
            else parsed
        )

    staged = parse_and_stage(commit, landed, parse)
    update_quarantine(commit, events.get_rejected_events(staged), checked=staged)
    return events.filter_valid_events(staged)


def update_quarantine(commit: Commit, rejected: DataFrame, checked: DataFrame) -> None:
    """Upsert the ``rejected`` events into quarantine, and remove all other ``checked`` events from it."""
    quarantined = commit.warehouse.find("quarantine")
    revalidated = (
        None
        if quarantined is None
        else quarantined.join(checked, "event_id", "left_semi")
    )
    commit.upsert("quarantine", rejected, ["event_id"], cleared=revalidated)


def merge_contacts(
    commit: Commit, contacts: DataFrame, highest_id: int, from_scratch: bool = False
) -> DataFrame:
    """Upsert new and changed customers, and return every customer in ``contacts`` with their id."""
    tables = commit.warehouse
    if from_scratch:
        empty_diners = files.empty_table(tables.spark, schemas.TABLE_SCHEMAS["diners"])
        commit.replace(
            _CONTACT_VERSIONS,
            customer_merge.merge_latest_contacts(
                contacts, empty_diners, None, highest_id
            ),
        )
        commit.replace(
            "diners",
            customer_merge.get_diner_upserts(
                merged_contacts := commit.new_rows(_CONTACT_VERSIONS)
            ),
        )
        return merged_contacts
    latest = customer_merge.merge_latest_contacts(
        contacts, tables["diners"], tables.find(_CONTACT_VERSIONS), highest_id
    )
    commit.upsert(_CONTACT_VERSIONS, latest, CUSTOMER_KEY)
    merged_contacts = commit.new_rows(_CONTACT_VERSIONS)
    commit.upsert(
        "diners", customer_merge.get_diner_upserts(merged_contacts), ["customer_id"]
    )
    if filing.DINERS.is_current(tables):
        filing.DINERS.follow(commit, customer_merge.get_diner_upserts(merged_contacts))
    return merged_contacts


def match_brands_from_items(commit: Commit, items: DataFrame) -> DataFrame:
    """Return the best brand rule per order for ``items``. Names repeat often, so they are deduplicated before matching."""
    matches = commit.stage(
        enrichment.match_brand_rules(
            items.select("item_name").distinct(), commit.warehouse["lookup_rules"]
        )
    )
    return enrichment.select_best_rule_per_order(
        skew_aware_join(items, matches, ["item_name"], spread_by="item_id", how="inner")
    )


def match_brands_for_changes(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best brand rule per changed order, using its incoming items or falling back to the stored ones."""
    item_name = explode(coalesce("items.item_name", "stored.items.item_name")).alias(
        "item_name"
    )
    return enrichment.select_best_rule_per_order(
        enrichment.match_brand_rules(changes.select("order_id", item_name), rules)
    )


class FactLoad:
    """A single load of ``feeds`` into the fact tables that writes only new or changed rows.

    ``screen`` parses the events, ``match`` aggregates them into one digest per order, ``write_items`` writes
    items and add-ons, ``write_customers`` writes customers, and ``upsert_orders`` or ``reclassify_orders``
    writes orders. A ``FROM_LOG`` replay starts from empty tables instead of the stored ones.

    Incremental loads must set ``memory`` to the name of the state table that persists the
    digests, so late-arriving events are merged in the correct order with those already processed.
    """

    def __init__(
        self,
        commit: Commit,
        feeds: tuple[str, ...] = ALL_FEEDS,
        replay: ReplayPolicy = ReplayPolicy.LIVE,
        memory: str | None = None,
    ) -> None:
        tables = commit.warehouse
        self._commit = commit
        self._tables = tables
        self._feeds = feeds
        self._replay = replay
        self._memory = memory
        self._from_scratch = replay is ReplayPolicy.FROM_LOG
        orders, self._items = id_sources = [
            (
                files.empty_table(tables.spark, schemas.TABLE_SCHEMAS[name])
                if self._from_scratch
                else tables[name]
            )
            for name in ("food_orders", "order_items")
        ]
        missing_columns = {
            name: lit(None).cast("string")
            for name in enrichment.REGION_COLUMNS
            if name not in orders.columns
        }
        self._orders = orders.withColumns(missing_columns)
        self._is_filed = not self._from_scratch and filing.ORDERS.is_current(tables)
        self._reserved = None if self._from_scratch else tables.find(RESERVED_ORDERS)
        if not self._from_scratch:
            id_sources += [
                df for df in (tables.find("diners"), self._reserved) if df is not None
            ]
        high_water_marks = {} if self._from_scratch else tables.manifest.marks
        id_lower_bounds = {
            name: high_water_marks.get(name, 0) for name in FACT_ID_COLUMNS
        }
        self._highest_ids = commit.meanwhile(highest_ids, id_lower_bounds, *id_sources)

    def screen(self, landed: DataFrame, translated: bool = True) -> DataFrame:
        """Return full snapshots of valid events, quarantine the rest, and record overflows in ``oversized_amounts``."""
        snapshots = screen(
            self._commit,
            landed,
            *ALL_ORDER_PARTS,
            feeds=self._feeds,
            translated=translated,
        )
        overflows = snapshots.filter(size("oversized") > 0).select(
            "event_id", *ORDER_KEY, "oversized"
        )
        self._commit.upsert("oversized_amounts", overflows.distinct(), ["event_id"])
        return snapshots

    def _stored_orders(self, snapshots: DataFrame) -> DataFrame:
        """Return the stored orders matching the snapshots, with their items. Uses the bucketed copy if it is up to date."""

        def with_items(orders: DataFrame) -> DataFrame:
            orders = orders if self._from_scratch else self._commit.stage(orders)
            return order_merge.with_items(
                orders, get_batch_order_items(orders, self._items)
            )

        if self._is_filed:
            stored_orders = union_by_name(
                self._orders.limit(0), filing.ORDERS.fetch(self._tables, snapshots)
            )
        else:
            stored_orders = with_items(
                order_merge.stored_orders_named(self._orders, snapshots)
            )
        if self._reserved is None:
            return stored_orders
        reserved = with_items(
            filter_by_batch_keys(self._reserved, snapshots, ORDER_KEY)
        )
        return union_by_name(
            stored_orders, reserved.withColumn(order_merge.RESERVED, lit(True))
        )

    def match(self, snapshots: DataFrame) -> DataFrame:
        """Aggregate the snapshots and any persisted state into digests, and join each to its stored order."""
        previous_digests = self._tables.find(self._memory) if self._memory else None
        if previous_digests is not None:
            previous_digests = filter_by_batch_keys(
                previous_digests, snapshots, ORDER_KEY
            )
        digests = order_merge.digests(
            snapshots, self._replay, self._feeds, previous_digests
        )
        matched = order_merge.join_stored_orders(
            digests, self._stored_orders(snapshots)
        )
        if self._memory:
            matched = self._commit.stage(matched)
            self._commit.upsert(
                self._memory,
                order_merge.digests_to_persist(matched, self._replay),
                ORDER_KEY,
            )
        return matched

    def write_items(self, snapshots: DataFrame, matched: DataFrame) -> DataFrame:
        """Write the items, add-ons and load report, and return the order changes with ids assigned."""
        commit = self._commit
        changes = order_merge.order_changes(
            matched, self._tables["stores"], self._replay
        )
        max_ids = self._highest_ids.result()
        commit.marks.update(max_ids.asDict())
        commit.replace(
            LAST_LOAD,
            order_merge.assign_ids(changes, max_ids, by_date=self._from_scratch),
        )
        changes = commit.written(LAST_LOAD)

        items = order_merge.new_items(changes)
        replaced = changes.filter(isnotnull("new_items") & isnotnull("stored.items"))
        self._put("order_items", items, cleared=replaced.filter(col("new_items") == 0))
        self._put("order_addons", schemas.flatten_addons(items), cleared=replaced)
        commit.replace("load_report", order_merge.load_report(changes, snapshots))
        return changes

    def write_customers(
        self, snapshots: DataFrame, changes: DataFrame
    ) -> Future[DataFrame]:
        """Write customers asynchronously. The future resolves to the merged contacts with their customer ids."""
        contacts = customer_merge.extract_contacts(snapshots, changes.filter("is_new"))
        highest_id = self._highest_ids.result().customer_id
        return self._commit.meanwhile(
            merge_contacts, self._commit, contacts, highest_id, self._from_scratch
        )

    def upsert_orders(
        self,
        changes: DataFrame,
        customers_future: Future[DataFrame],
        brand_sites: Mapping[str, str] | None = None,
    ) -> None:
        """Classify the orders in ``changes`` and upsert the new or modified ones. ``brand_sites`` fills in missing sites."""
        stores, rules = self._tables.read("stores", "lookup_rules")
        orders = enrichment.classify_orders(
            changes,
            match_brands_for_changes(changes, rules),
            stores,
            rules,
            brand_sites,
        )
        orders = customer_merge.with_customer_ids(orders, customers_future.result())
        columns = [
            column for column in self._orders.columns if column in orders.columns
        ]
        if self._is_filed:
            orders = self._commit.stage(
                orders.filter(_differs_from_stored(columns) | isnotnull("items"))
            )
            filing.ORDERS.follow(
                self._commit,
                orders.select(*columns, order_merge.merged_items().alias("items")),
            )
        self._put(
            "food_orders", orders.filter(_differs_from_stored(columns)).select(columns)
        )
        self._release_ids(changes)

    def reclassify_orders(
        self,
        changes: DataFrame,
        customers_future: Future[DataFrame],
        addresses: DataFrame,
        classify: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply the latest ``addresses`` to all orders, ``classify`` them, and upsert the new or modified ones.

        Only orders with a change or an address are joined, and those joins share one shuffle on ``order_id``.
        To allow this, addresses look up their order id using only the key columns, and superseded orders are
        removed with a left join and filter, because Catalyst would push an anti join below the union.
        """
        keys = union_by_name(changes.select(*ORDER_KEY), addresses.select(*ORDER_KEY))
        affected, unaffected, _ = split_by_keys(
            self._orders.withColumn("before", struct(*_DERIVED_COLUMNS)),
            keys,
            ORDER_KEY,
        )
        new_orders = changes.filter(isnull("stored"))
        order_ids = union_by_name(
            *(df.select(*ORDER_KEY, "order_id") for df in (affected, new_orders))
        )
        addresses = addresses.join(order_ids, ORDER_KEY).select("order_id", "address")

        changes = customer_merge.with_customer_ids(changes, customers_future.result())
        columns = [
            column for column in self._orders.columns if column in changes.columns
        ]
        has_source_changes = _differs_from_stored(
            [column for column in columns if column not in _DERIVED_COLUMNS]
        )
        versions = union_by_name(
            affected.withColumn("is_stored", lit(True)),
            changes.select(
                *columns,
                when(~has_source_changes, _stored_struct(_DERIVED_COLUMNS)).alias(
                    "before"
                ),
            ),
        )
        orders = (
            versions.join(
                changes.select("order_id", lit(True).alias("is_changed")),
                "order_id",
                "left",
            )
            .filter(isnull("is_stored") | isnull("is_changed"))
            .drop("is_stored", "is_changed")
        )
        refreshed_orders = enrichment.refresh_addresses(
            orders, addresses, ["order_id"]
        ).drop("refreshed")
        all_orders = refreshed_orders.unionByName(unaffected).select(
            *self._orders.columns, "before"
        )
        needs_upsert = ~struct(*_DERIVED_COLUMNS).eqNullSafe(col("before"))
        self._put(
            "food_orders", classify(all_orders).filter(needs_upsert).drop("before")
        )
        self._release_ids(changes)

    def reserve_ids(self, changes: DataFrame) -> None:
        """Reserve the ids assigned to new orders in an items-only load until a later load inserts those orders."""
        new_orders = changes.filter(isnull("stored"))
        self._commit.upsert(
            RESERVED_ORDERS, new_orders.select("order_id", *ORDER_KEY), ORDER_KEY
        )

    def _release_ids(self, changes: DataFrame) -> None:
        if (reserved := self._tables.find(RESERVED_ORDERS)) is not None:
            to_release = (
                reserved
                if self._from_scratch
                else changes.filter(col("stored")[order_merge.RESERVED])
            )
            self._commit.upsert(
                RESERVED_ORDERS, reserved.limit(0), ORDER_KEY, cleared=to_release
            )

    def run(
        self, snapshots: DataFrame, brand_sites: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Run all steps after ``screen``, and return the result of ``match``."""
        matched = self.match(snapshots)
        changes = self.write_items(snapshots, matched)
        self.upsert_orders(
            changes, self.write_customers(snapshots, changes), brand_sites
        )
        return matched

    def _put(self, table: str, df: DataFrame, cleared: DataFrame | None = None) -> None:
        if self._from_scratch:
            self._commit.replace(table, df)
        else:
            self._commit.upsert(table, df, ["order_id"], cleared)


def load_live_events(
    commit: Commit,
    landed: DataFrame,
    brand_sites: Mapping[str, str],
    feeds: tuple[str, ...] = LIVE_FEEDS,
) -> tuple[DataFrame, DataFrame]:
    """Load a batch of events from ``feeds``, excluding history. Return its snapshots and the ``FactLoad.match`` result."""
    load = FactLoad(commit, feeds, memory="order_digests")
    snapshots = load.screen(
        select_events(landed.filter(~col("feed").eqNullSafe(feed_a.HISTORY)))
    )
    return snapshots, load.run(snapshots, brand_sites)


def _with_deferred_history(
    commit: Commit, snapshots: DataFrame, clock: Clock
) -> DataFrame:
    """Add deferred history to the snapshots, and save history for orders created after ``clock.as_of`` for the next run."""
    if (deferred := commit.warehouse.find("early_history")) is not None:
        snapshots = snapshots.unionByName(deferred)
    is_future_dated = (col("feed") == feed_a.HISTORY) & (
        col("created_at") > clock.as_of
    )
    commit.replace("early_history", snapshots.filter(is_future_dated))
    return snapshots


def _upsert_logged_addresses(commit: Commit, snapshots: DataFrame) -> None:
    if (stored_addresses := commit.warehouse.find("logged_addresses")) is not None:
        snapshots = union_by_name(
            snapshots, filter_by_batch_keys(stored_addresses, snapshots, ORDER_KEY)
        )
    commit.upsert(
        "logged_addresses", enrichment.get_latest_addresses(snapshots), ORDER_KEY
    )


def load_feeds_in_order(
    commit: Commit, log: str | None, clock: Clock, months: int
) -> tuple[FactLoad, DataFrame, Future[DataFrame]]:
    """Start an incremental load of the last ``months`` of history, then feed A, then feed B, parsing events once.

    Updates ``logged_addresses`` and returns the load, its changes and the customers future for ``reclassify_orders``.
    """
    is_recent_or_live = (col("feed") != feed_a.HISTORY) | last_months_period(
        clock, months
    ).holds()
    load = FactLoad(commit, replay=ReplayPolicy.FEED_BY_FEED, memory="nightly_digests")
    raw_events = select_events(
        consume_new_events(commit, "nightly", log, scope=f"{months} months")
    )
    snapshots = _with_deferred_history(commit, load.screen(raw_events), clock)
    _upsert_logged_addresses(commit, snapshots)
    snapshots_to_load = snapshots.filter(is_recent_or_live)
    changes = load.write_items(snapshots_to_load, load.match(snapshots_to_load))
    return load, changes, load.write_customers(snapshots_to_load, changes)


def _stored_struct(columns: list[str]) -> Column:
    return struct(*(col("stored")[name].alias(name) for name in columns))


def _differs_from_stored(columns: list[str]) -> Column:
    return col("inserted") | (struct(*columns) != _stored_struct(columns))

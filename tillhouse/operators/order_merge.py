"""Upsert order snapshots into the stored orders without replaying each event.

However many events an order has, its final state depends on at most five of them, which form its *digest*:

``opening``  the first order event, which creates the order if it is not stored
``polled``   the latest feed A poll
``sold``     the latest feed B sale
``listed``   the first non-empty feed B item list
``located``  the latest event with an address

Each is a minimum or maximum by version, so digests support map-side aggregation, are unaffected
by duplicate rows, and can be merged across micro-batches.
"""

from __future__ import annotations

from enum import Enum, auto
from functools import cache

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    collect_list,
    count,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    unix_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.functions import col

from tillhouse.clock import SECONDS_PER_DAY
from tillhouse.functions.columns import any_of, named, make_struct
from tillhouse.operators import feed_a, feed_b
from tillhouse.operators.events import ALL_FEEDS, ORDER_KEY, is_from_feeds
from tillhouse.operators.grouping import sum_by_keys, union_by_name
from tillhouse.operators.joins import with_keys
from tillhouse.operators.numbering import nth_reserved_id, reserve_ids
from tillhouse.sources.schemas import ORDER_MONTH

# Columns a later event may overwrite: a feed B sale updates only OUTCOME, a feed A poll also updates DETAILS.
OUTCOME = ["status", "total", "completed_at"]
DETAILS = [
    "order_type",
    "channel",
    "subtotal",
    "delivery_fee",
    "discount",
    "payment_method",
    "coupon",
    "cancel_reason",
]
ADDRESS = ["neighborhood", "lat", "lng", "address_text"]
CONTACT = ["source_customer_id", "customer_name", "phone"]
# Flags a placeholder row that only reserves an order id for its items. The first order-level event inserts the order.
RESERVED = "is_reserved"

_ITEM_FIELDS = [
    "source_item_id",
    "item_name",
    "category",
    "quantity",
    "unit_price",
    "total",
]

_DIGEST = {
    "opening": F.min,
    "polled": F.max,
    "sold": F.max,
    "listed": F.min,
    "located": F.max,
}
# Whether the order was new, and whether it had stored items, when its digest was first joined to the tables.
_ORIGIN = {"is_new": F.max, "had_items": F.max}


class ReplayPolicy(Enum):
    """Precedence rules for events from different feeds that refer to the same order."""

    # Arrival order. Once feed A has sent an item tree, feed B item lists are ignored.
    LIVE = auto()
    # History, then feed A, then feed B, whose item list is used if the order would otherwise have no items.
    FEED_BY_FEED = auto()
    # Arrival order. Items come from the feed with the latest event.
    FROM_LOG = auto()


@cache
def _snapshot_digest_columns(
    replay: ReplayPolicy, feeds: tuple[str, ...]
) -> list[Column]:
    """Build the digest columns for a single snapshot. The version is the first field, so the structs sort by it."""
    feed_order = lit([feed_a.HISTORY, feed_a.LIVE, *feed_b.FEEDS])
    stage = (
        array_position(feed_order, col("feed"))
        if replay is ReplayPolicy.FEED_BY_FEED
        else lit(0)
    )
    version = make_struct(
        stage=stage, received_at="received_at", event_id="event_id"
    ).alias("version")

    def versioned_struct(condition: Column, *columns: Column | str) -> Column:
        return when(condition, struct(version, *columns))

    def is_from(*target_feeds: str) -> Column:
        return is_from_feeds(target_feeds, feeds)

    imported_items = when(is_from(feed_a.HISTORY), col("items")).alias("items")
    opening_columns = [
        "feed",
        "created_at",
        "neighborhood",
        *CONTACT,
        *OUTCOME,
        *DETAILS,
        imported_items,
    ]
    return named(
        opening=versioned_struct(is_from(*feed_a.FEEDS, feed_b.SALE), *opening_columns),
        polled=versioned_struct(is_from(feed_a.LIVE), *OUTCOME, *DETAILS, "items"),
        sold=versioned_struct(is_from(feed_b.SALE), *OUTCOME),
        listed=versioned_struct(
            is_from(feed_b.ITEM_LIST) & (size("items") > 0), "items"
        ),
        located=versioned_struct(
            is_from(*feed_a.FEEDS) & isnotnull("address"),
            *(f"address.{name}" for name in ADDRESS),
        ),
        **dict.fromkeys(_ORIGIN, lit(None).cast("boolean")),
        seen=when(lit(False), version),
    )


def digests(
    snapshots: DataFrame,
    replay: ReplayPolicy = ReplayPolicy.LIVE,
    feeds: tuple[str, ...] = ALL_FEEDS,
    previous_digests: DataFrame | None = None,
) -> DataFrame:
    """Aggregate valid snapshots from ``feeds``, and any ``previous_digests`` of their orders, into one digest per order.

    ``seen`` is the version that determined the order's outcome before these snapshots, if any.
    """
    partial_digests = snapshots.select(
        *ORDER_KEY, *_snapshot_digest_columns(replay, feeds)
    )
    if previous_digests is not None:
        partial_digests = partial_digests.unionByName(
            previous_digests.withColumn(
                "seen", greatest("polled.version", "sold.version")
            )
        )
    agg_funcs = _DIGEST | _ORIGIN | {"seen": F.max}
    return partial_digests.groupBy(*ORDER_KEY).agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )


def stored_orders_named(orders: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the stored orders whose key appears in ``batch``.

    For a partitioned table, a scan of the key columns first finds the few matching months,
    so the read of full rows is pruned to those partitions.
    """
    matching_orders = with_keys(orders, batch, ORDER_KEY)
    if ORDER_MONTH in orders.columns:
        months = matching_orders.select(ORDER_MONTH).distinct().collect()
        matching_orders = matching_orders.filter(
            any_of(col(ORDER_MONTH).eqNullSafe(month) for (month,) in months)
        )
    return matching_orders


def with_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add each order's ``items`` as a sorted array, or null if it has none. They came from one payload, so they fit in a row."""
    sorted_items = sort_array(collect_list(struct(*_ITEM_FIELDS, "addons"))).alias(
        "items"
    )
    return orders.join(items.groupBy("order_id").agg(sorted_items), "order_id", "left")


def join_stored_orders(digests: DataFrame, orders: DataFrame) -> DataFrame:
    """Join each digest to its ``stored`` order and set the origin flags. Expects the batch's ``orders`` from ``with_items``."""
    stored = orders.select(*ORDER_KEY, struct("*").alias("stored"))
    is_stored = isnotnull("stored.order_id")
    if RESERVED in orders.columns:
        is_stored &= isnull(f"stored.{RESERVED}")
    order_exists = is_stored | isnotnull("opening")
    origin_flags = {
        "is_new": coalesce("is_new", when(order_exists, ~is_stored)),
        "had_items": coalesce(
            "had_items", when(order_exists, isnotnull("stored.items"))
        ),
        "inserted": ~is_stored,
    }
    return digests.join(stored, ORDER_KEY, "left").withColumns(origin_flags)


def digests_to_persist(
    matched: DataFrame, replay: ReplayPolicy = ReplayPolicy.LIVE
) -> DataFrame:
    """Compact the applied digests for later batches. Items that are already stored become null, meaning "unchanged"."""
    drop_conditions = {
        "polled": size("polled.items") > 0,
        "listed": lit(replay is ReplayPolicy.LIVE) & isnotnull("is_new"),
    }
    compacted = {
        name: col(name).withField("items", when(~should_drop, col(name)["items"]))
        for name, should_drop in drop_conditions.items()
    }
    return matched.select(*ORDER_KEY, *_DIGEST, *_ORIGIN).withColumns(compacted)


def _sale_is_latest() -> Column:
    return isnotnull("sold") & (
        isnull("polled") | (col("sold.version") > col("polled.version"))
    )


def _winning_items(replay: ReplayPolicy) -> Column:
    """Return the items from the event that takes precedence under ``replay``, or null to keep the stored items."""
    feed_a_items = coalesce(
        "polled.items", when(col("is_new") & ~col("had_items"), col("opening.items"))
    )
    feed_b_items = col("listed.items")
    items_by_policy = {
        ReplayPolicy.LIVE: feed_a_items,
        ReplayPolicy.FEED_BY_FEED: coalesce(
            when(size(feed_a_items) == 0, feed_b_items), feed_a_items
        ),
        ReplayPolicy.FROM_LOG: when(_sale_is_latest(), feed_b_items).otherwise(
            feed_a_items
        ),
    }
    already_stored = isnotnull("polled") & isnull("polled.items")
    return (
        when(already_stored, None)
        .when(feed_a_items.isNotNull(), items_by_policy[replay])
        .when(~col("had_items"), feed_b_items)
    )


@cache
def _merged_order_columns(replay: ReplayPolicy) -> list[Column]:
    is_new = col("is_new")
    was_polled = isnotnull("polled")
    sale_is_latest = _sale_is_latest()

    def initial_value(name: str) -> Column:
        return when(is_new, col(f"opening.{name}")).otherwise(col(f"stored.{name}"))

    def polled_value(name: str) -> Column:
        return when(was_polled, col(f"polled.{name}")).otherwise(initial_value(name))

    def address_value(name: str) -> Column:
        fallback = col(f"stored.{name}")
        if name == "neighborhood":
            fallback = when(
                isnull("stored.address_text"), initial_value(name)
            ).otherwise(fallback)
        return when(isnotnull("located"), col(f"located.{name}")).otherwise(fallback)

    # The history feed does not identify an order's site; ``fill_sites`` populates it later.
    opening_site = when(col("opening.feed") != feed_a.HISTORY, col("store_site"))
    return named(
        order_id="stored.order_id",
        customer_id=when(~is_new, col("stored.customer_id")),
        **{name: when(is_new, col(f"opening.{name}")) for name in CONTACT},
        opened=when(
            is_new, struct("opening.version.received_at", "opening.version.event_id")
        ),
        created_at=initial_value("created_at"),
        brand="stored.brand",
        site=coalesce("stored.site", when(is_new, opening_site)),
        **{
            name: when(sale_is_latest, col(f"sold.{name}")).otherwise(
                polled_value(name)
            )
            for name in OUTCOME
        },
        **{name: polled_value(name) for name in DETAILS},
        **{name: address_value(name) for name in ADDRESS},
        items=_winning_items(replay),
    )


def _drop_addon_positions(addons: Column) -> Column:
    return transform(addons, lambda addon: addon.dropFields("addon_position"))


def _incoming_items() -> Column:
    """Normalize an event's ``items`` to the schema and sort order produced by ``with_items``."""

    def to_stored_schema(item: Column) -> Column:
        return make_struct(
            **{name: item[name] for name in _ITEM_FIELDS},
            addons=_drop_addon_positions(item["addons"]),
        )

    return sort_array(transform("items", to_stored_schema))


def merged_items() -> Column:
    """Return a changed order's items after the merge, in the format produced by ``with_items``."""
    return when(isnull("items"), col("stored.items")).when(
        size("items") > 0, _incoming_items()
    )


def order_changes(
    matched: DataFrame, stores: DataFrame, replay: ReplayPolicy = ReplayPolicy.LIVE
) -> DataFrame:
    """Return the new state of each order that the digests insert or update.

    History events never update a stored order, and an item list is deferred until its sale arrives.
    ``order_id`` is null for orders that need one, and ``source_customer_id`` is set when the customer
    comes from an event. ``items`` holds the order's new items, or null if the stored items are kept or
    the incoming ones are identical. ``stored`` is the order before the merge.
    """
    uses_item_list = isnotnull("listed") & ~col("had_items")
    is_updated = isnotnull("stored.order_id") & (
        isnotnull("polled") | isnotnull("sold") | uses_item_list
    )
    items_changed = _incoming_items() != coalesce("stored.items", array())
    return (
        matched.filter(col("is_new") | is_updated)
        .join(
            stores.select("store_id", col("site").alias("store_site")),
            "store_id",
            "left",
        )
        .select(
            *ORDER_KEY, "is_new", "inserted", "stored", *_merged_order_columns(replay)
        )
        .withColumn("items", when(isnull("order_id") | items_changed, col("items")))
    )


def assign_ids(changes: DataFrame, highest: Row, by_date: bool = False) -> DataFrame:
    """Assign missing order ids and reserve ids for ``new_items``, starting above the ``highest`` ids in use.

    Items are range-partitioned by order id. For a full-history load, ``by_date`` gives each 30-day period
    its own id range, so that a report filtered by date reads few partitions.
    """
    base_id = lit(highest.order_id)
    if by_date:
        base_id += shiftleft(
            greatest(
                floor(unix_seconds("created_at") / (30 * SECONDS_PER_DAY)), lit(0)
            ),
            40,
        )
    id_columns = {
        "order_id": coalesce(
            "order_id", reserve_ids(ORDER_KEY, isnull("order_id").cast("int"), base_id)
        ),
        "first_item_id": reserve_ids(ORDER_KEY, zeroifnull("new_items"), base_id)
        + highest.item_id
        - highest.order_id,
    }
    return changes.withColumn("new_items", array_size("items")).withColumns(id_columns)


def new_items(changes: DataFrame) -> DataFrame:
    """Explode the output of ``assign_ids`` into new ``order_items`` rows."""
    return (
        changes.select(
            "order_id", "first_item_id", posexplode("items").alias("place", "item")
        )
        .select(
            nth_reserved_id(col("first_item_id"), col("place")).alias("item_id"),
            "order_id",
            "item.*",
        )
        .withColumn("addons", _drop_addon_positions(col("addons")))
        .drop("item_path")
    )


def with_item_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``item_rows``, ``units``, ``item_total`` and ``addon_rows``, defaulting to zero for orders without items."""
    aggs = {
        "item_rows": count("*"),
        "units": F.sum("quantity"),
        "item_total": F.sum("total"),
        "addon_rows": F.sum(array_size("addons.quantity")),
    }
    totals = items.groupBy("order_id").agg(*named(**aggs))
    return orders.join(totals, "order_id", "left").withColumns(
        {name: zeroifnull(name) for name in aggs}
    )


def load_report(changes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count a load's new and updated orders, loaded items, distinct valid events and overflowing amounts per store."""
    order_metrics = named(
        new_orders="inserted", updated_orders=~col("inserted"), items_loaded="new_items"
    )
    event_metrics = named(events=lit(1), oversized_amounts=size("oversized"))
    distinct_events = (
        snapshots.select("event_id", "store_id", *event_metrics)
        .distinct()
        .drop("event_id")
    )
    metrics = union_by_name(changes.select("store_id", *order_metrics), distinct_events)
    return sum_by_keys(
        metrics.select(*(col(name).cast("bigint") for name in metrics.columns)),
        ["store_id"],
    )


def build_change_log(changes: DataFrame) -> DataFrame:
    """Return the orders that a load inserted, or whose outcome or item count it changed."""
    old_item_count = zeroifnull(array_size("stored.items")).cast("bigint")
    old_state = struct(
        *(col("stored")[name].alias(name) for name in OUTCOME),
        old_item_count.alias("item_rows"),
    )
    change_kind = when(col("inserted"), "inserted").when(
        struct(*OUTCOME, "item_rows") != old_state, "updated"
    )
    old_columns = {
        f"old_{name}": when(~col("inserted"), col("stored")[name])
        for name in ("status", "total")
    }
    return (
        changes.withColumn("item_rows", coalesce("new_items", old_item_count))
        .select(
            *ORDER_KEY,
            change_kind.alias("change_kind"),
            *OUTCOME,
            "item_rows",
            *named(**old_columns),
        )
        .dropna(subset="change_kind")
    )

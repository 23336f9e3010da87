"""Parse raw events into order snapshots with a common schema."""

from __future__ import annotations

from collections import defaultdict
from enum import Enum
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    regexp_count,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillhouse.functions.columns import any_of, first_matching_label, named
from tillhouse.functions.payload import (
    as_timestamp,
    is_missing,
    is_number,
    oversized_amounts,
)
from tillhouse.functions.text import empty_if_null
from tillhouse.operators import feed_a, feed_b
from tillhouse.operators.documents import observe_row_counts, with_parsed_payload
from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.joins import with_keys
from tillhouse.sources import schemas

ALL_FEEDS = (*feed_a.FEEDS, *feed_b.FEEDS)
LIVE_FEEDS = (feed_a.LIVE, *feed_b.FEEDS)
LIVE_ORDER_FEEDS = (feed_a.LIVE, feed_b.SALE)

# Source ids are unique only within a store.
ORDER_KEY = ["store_id", "source_order_id"]
CUSTOMER_KEY = ["store_id", "source_customer_id"]

_ANONYMOUS_IDS = ("", "0")


class PayloadSection(Enum):
    """A payload section with its schema and per-feed column mappings. Jobs parse only the sections they need."""

    HEAD = (schemas.FEED_HEAD, {feed_a.FEEDS: feed_a.head, feed_b.FEEDS: feed_b.head})
    CUSTOMER = (
        schemas.FEED_CUSTOMER,
        {feed_a.FEEDS: feed_a.customer, (feed_b.SALE,): feed_b.customer},
    )
    DETAILS = (
        schemas.FEED_DETAILS,
        {feed_a.FEEDS: feed_a.details, (feed_b.SALE,): feed_b.details},
    )
    ADDRESS = (schemas.FEED_ADDRESS, {feed_a.FEEDS: feed_a.address})
    ITEMS = (
        schemas.FEED_ITEMS,
        {feed_a.FEEDS: feed_a.items, (feed_b.ITEM_LIST,): feed_b.items},
    )

    def __init__(self, schema: StructType, mappings: dict) -> None:
        self.schema, self.mappings = schema, mappings


def version() -> Column:
    """Return the version sort key. The latest fetch wins, so it uses arrival time, never payload timestamps."""
    return struct("received_at", "event_id")


def is_from_feeds(
    target_feeds: tuple[str, ...], present_feeds: tuple[str, ...] = ALL_FEEDS
) -> Column:
    """Whether a row is from ``target_feeds``. If none is in ``present_feeds``, Catalyst prunes dependent expressions."""
    matching_feeds = [feed for feed in target_feeds if feed in present_feeds]
    return col("feed").isin(matching_feeds) if matching_feeds else lit(False)


def _normalized_columns(
    section: PayloadSection, feeds: tuple[str, ...]
) -> dict[str, Column]:
    """Build the columns of a section, applying the mapping for each row's feed."""
    branches = defaultdict(list)
    for mapped_feeds, mapping in section.mappings.items():
        matches_feed = is_from_feeds(mapped_feeds, feeds)
        for name, value in mapping().items():
            branches[name].append(when(matches_feed, value))
    return {name: coalesce(*values) for name, values in branches.items()}


@cache
def _timestamp_columns() -> dict[str, Column]:
    return {
        "created_at": as_timestamp(col("doc.created_at")),
        "completed_at": as_timestamp(col("doc.updated_at")),
    }


@cache
def _rejection_reason() -> Column:
    parse_checks = {
        "doc.total": is_number(col("doc.total")),
        "doc.total_amount": is_number(col("doc.total_amount")),
        "doc.created_at": isnotnull("created_at"),
        "doc.updated_at": isnotnull("completed_at"),
    }
    rejection_conditions = {
        "unknown_feed": ~empty_if_null("feed").isin(*ALL_FEEDS),
        "bad_json": isnull("doc"),
        "missing_id": empty_if_null("source_order_id") == "",
        "bad_value": any_of(
            ~is_missing(col(field)) & ~is_parsed
            for field, is_parsed in parse_checks.items()
        ),
    }
    return first_matching_label(rejection_conditions)


@cache
def _oversized_feed_amounts() -> Column:
    return oversized_amounts(col("payload"), schemas.FEED_AMOUNTS)


def parse(
    events: DataFrame, *parts: PayloadSection, feeds: tuple[str, ...] = ALL_FEEDS
) -> DataFrame:
    """Validate each payload and add the order id, total, timestamps and the columns of the requested ``parts``.

    Invalid payloads never raise; they get a rejection ``reason``, which is null otherwise. Feed B
    codes are not translated yet. ``feeds`` can be narrowed to the known feeds present in ``events``.
    An amount that overflows its column type is treated as missing and listed in ``oversized``.
    """
    fields = {
        field.name: field
        for section in (PayloadSection.HEAD, *parts)
        for field in section.schema
    }
    columns = {
        name: value
        for section in parts
        for name, value in _normalized_columns(section, feeds).items()
    }
    parsed = (
        with_parsed_payload(events, StructType(list(fields.values())))
        .withColumns(
            _normalized_columns(PayloadSection.HEAD, feeds) | _timestamp_columns()
        )
        .withColumns(
            columns
            | {"reason": _rejection_reason(), "oversized": _oversized_feed_amounts()}
        )
        .drop("doc")
    )
    if PayloadSection.DETAILS in parts:
        overflow_labels = (
            when(is_from_feeds(feed_a.FEEDS) & isnull(name), f"{name}: the sum")
            for name in feed_a.SUMMED_COLUMNS
        )
        sums = {name: zeroifnull(name) for name in feed_a.SUMMED_COLUMNS}
        parsed = parsed.withColumns(
            sums
            | {"oversized": concat("oversized", array_compact(array(*overflow_labels)))}
        )
    if PayloadSection.CUSTOMER in parts:
        raw_customer_id = col("source_customer_id")
        parsed = parsed.withColumn(
            "source_customer_id",
            when(~raw_customer_id.isin(*_ANONYMOUS_IDS), raw_customer_id),
        )
    return observe_row_counts(parsed, "events", is_bad=isnotnull("reason"))


def with_store_id(events: DataFrame, stores: DataFrame) -> DataFrame:
    """Add ``store_id`` by exact match on ``store_code``; null for unknown stores."""
    return events.join(stores.select("store_code", "store_id"), "store_code", "left")


def snapshots(
    events: DataFrame,
    stores: DataFrame,
    *parts: PayloadSection,
    feeds: tuple[str, ...] = ALL_FEEDS,
) -> DataFrame:
    """``parse`` the events and add ``store_id``. An unknown store takes precedence over any other ``reason``."""
    reason = when(isnull("store_id"), "unknown_store").otherwise(col("reason"))
    return parse(with_store_id(events, stores), *parts, feeds=feeds).withColumn(
        "reason", reason
    )


def filter_valid_events(snapshots: DataFrame) -> DataFrame:
    """Return the events that passed validation."""
    return snapshots.filter(isnull("reason"))


def get_rejected_events(snapshots: DataFrame) -> DataFrame:
    """Return the deduplicated rejected events with their raw payload and ``reason``."""
    columns = ["event_id", "store_code", "feed", "reason", "payload", "received_at"]
    return snapshots.filter(isnotnull("reason")).select(*columns).distinct()


def item_rows(snapshots: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode ``items`` into one row per item, with its ``depth`` in the combo tree."""
    return snapshots.select(*passthrough_columns, inline("items")).withColumn(
        "depth", regexp_count("item_path", lit(r"\."))
    )


def audit_load(snapshots: DataFrame, orders: DataFrame) -> DataFrame:
    """Count the expected outcomes of loading the events into ``orders``, per store code and feed."""
    group_keys = ["store_code", "feed"]
    order_events = filter_valid_events(snapshots).filter(
        col("feed") != feed_b.ITEM_LIST
    )
    new_orders = (
        order_events.groupBy(*ORDER_KEY)
        .agg(min_by(struct(*group_keys), version()).alias("opened_by"))
        .join(with_keys(orders, order_events, ORDER_KEY), ORDER_KEY, "left_anti")
        .select("opened_by.*", "source_order_id")
    )

    def count_remaining(*feeds: str) -> Column:
        return when(
            is_from_feeds(feeds), col("seen") - col("rejected") - col("new_orders")
        ).otherwise(0)

    outcomes = named(
        updated=count_remaining(*LIVE_ORDER_FEEDS),
        skipped=count_remaining(feed_a.HISTORY),
        item_lists=count_remaining(feed_b.ITEM_LIST),
    )
    return (
        union_by_name(
            snapshots.select("event_id", *group_keys, "reason").distinct(), new_orders
        )
        .groupBy(*group_keys)
        .agg(
            *named(
                seen=count("event_id"),
                new_orders=count("source_order_id"),
                rejected=count("reason"),
            )
        )
        .select(*group_keys, "seen", "new_orders", *outcomes, "rejected")
    )

"""Backfill jobs that recompute a derived column across all stored orders, and related data quality checks.

Each job upserts only the changed orders and publishes a ``*_counts`` table for review.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from tillhouse.clock import Clock
from tillhouse.operators import enrichment, feed_a, region_mining, region_model
from tillhouse.operators.events import ORDER_KEY, PayloadSection
from tillhouse.operators.filters import is_delivery
from tillhouse.operators.joins import split_by_keys
from tillhouse.operators.order_merge import ADDRESS
from tillhouse.plans.defaults import BRAND_SITES, CLOCK
from tillhouse.plans.intake import read_all_events
from tillhouse.plans.loading import match_brands_from_items, screen, select_events
from tillhouse.sources.warehouse import Commit, Warehouse


def _update_orders(commit: Commit, enriched_orders: DataFrame, changed: str) -> None:
    commit.upsert(
        "food_orders",
        enriched_orders.filter(changed).drop(changed, "matched_pattern"),
        ["order_id"],
    )


def address_backfill(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    log: str | None = None,
) -> DataFrame:
    """Backfill each order's neighborhood, coordinates and address text from its latest address in ``log``."""
    tables = Warehouse.for_job(spark, source, target)
    with tables.commit() as commit:
        events = select_events(read_all_events(tables, log), feed_a.FEEDS)
        snapshots = screen(commit, events, PayloadSection.ADDRESS, feeds=feed_a.FEEDS)
        commit.replace(
            "backfilled_addresses", enrichment.get_latest_addresses(snapshots)
        )
        existing_orders = tables["food_orders"].withColumn("before", struct(*ADDRESS))
        addresses = commit.written("backfilled_addresses")
        matched, unmatched, _ = split_by_keys(existing_orders, addresses, ORDER_KEY)
        refreshed = enrichment.refresh_addresses(matched, addresses)
        _update_orders(
            commit,
            refreshed.filter(struct(*ADDRESS) != col("before")).drop("before"),
            changed="refreshed",
        )
        orders = refreshed.unionByName(unmatched.withColumn("refreshed", lit(False)))
        commit.replace(
            "neighborhood_counts",
            enrichment.summarize_orders_by(
                orders.filter(is_delivery()), "neighborhood"
            ),
        )
    return orders.select("order_id", "refreshed", *ADDRESS)


def region_reclassify(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Reclassify every stored address using the current region rules, overwriting existing regions."""
    tables = Warehouse.for_job(spark, source, target)
    with tables.commit() as commit:
        changed_orders = enrichment.get_region_changes(
            tables["food_orders"], tables["lookup_rules"]
        )
        commit.upsert("food_orders", changed_orders, ["order_id"])
        orders = commit.written("food_orders")
        commit.replace(
            "region_counts",
            enrichment.summarize_orders_by(orders.filter(is_delivery()), "region"),
        )
    return orders.select(
        "order_id", "region", orders.region_pattern.alias("matched_pattern")
    )


def brand_reclassify(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Assign a brand to every order based on its item names."""
    tables = Warehouse.for_job(spark, source, target)
    with tables.commit() as commit:
        commit.replace(
            "brand_matches", match_brands_from_items(commit, tables["order_items"])
        )
        orders = enrichment.classify_brands(
            tables["food_orders"], commit.written("brand_matches"), tables["stores"]
        )
        _update_orders(commit, orders, changed="changed")
        commit.replace("brand_counts", enrichment.summarize_orders_by(orders, "brand"))
    return orders.select("order_id", "brand", "matched_pattern", "changed")


def site_backfill(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    brand_sites: Mapping[str, str] = BRAND_SITES,
    store_codes: Sequence[str] | None = None,
) -> DataFrame:
    """Backfill missing sites from each order's brand or store."""
    tables = Warehouse.for_job(spark, source, target)
    with tables.commit() as commit:
        orders = enrichment.fill_sites(
            tables["food_orders"], tables["stores"], brand_sites, store_codes
        )
        _update_orders(commit, orders, changed="filled")
        commit.replace("site_counts", enrichment.summarize_orders_by(orders, "site"))
    return orders.select("order_id", "site", "filled")


def unmatched_addresses(spark: SparkSession, source: str, *, k: int = 25) -> DataFrame:
    """Return the ``k`` most frequent delivery addresses that match no region rule."""
    return enrichment.unmatched_addresses(
        *Warehouse(spark, source).read("food_orders", "lookup_rules"), k
    )


def canonical_products(spark: SparkSession, source: str) -> DataFrame:
    """Map each order item's free-text name to its canonical product, excluding hidden products."""
    items, rules, settings = Warehouse(spark, source).read(
        "order_items", "lookup_rules", "shop_settings"
    )
    visible_items = enrichment.drop_hidden(
        enrichment.with_product(items, rules), settings
    )
    return visible_items.select("item_id", "order_id", "product", "aliased")


def enrichment_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile a load, reporting orders by brand, site, neighborhood and region, along with catalog sizes."""
    tables = Warehouse(spark, source)
    return enrichment.load_profile(
        *tables.read("food_orders", "lookup_rules", "shop_settings", "recipes")
    )


def region_rule_mining(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    min_orders: int = 3,
    until_pct: int = 2,
) -> DataFrame:
    """Propose region rules for unmatched addresses, to be reviewed manually before loading."""
    tables = Warehouse.for_job(spark, source, target)
    proposals = region_mining.propose_region_rules(
        *tables.read("food_orders", "lookup_rules"), min_orders, until_pct
    )
    tables.publish(proposed_region_rules=proposals)
    return tables["proposed_region_rules"]


def region_suggestion_model(
    spark: SparkSession, source: str, *, clock: Clock = CLOCK, held_out_days: int = 30
) -> DataFrame:
    """Predict regions from coordinates, holding out the most recent full UTC days to measure accuracy."""
    training_cutoff = datetime.combine(
        clock.days_ago(held_out_days).date(), time(), UTC
    )
    return region_model.suggest_regions(
        *Warehouse(spark, source).read("food_orders", "lookup_rules"), training_cutoff
    )

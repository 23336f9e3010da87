"""Enrich orders with address, region, brand and site, and items with their product."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    substring,
    when,
)
from pyspark.sql.functions import col

from tillhouse.functions.columns import named, explode_structs, make_struct
from tillhouse.functions.numbers import money_sum
from tillhouse.functions.text import normalize_item_name
from tillhouse.operators.events import ORDER_KEY, version
from tillhouse.operators.filters import is_delivery
from tillhouse.operators.grouping import desc_ordering, union_by_name, top_k
from tillhouse.operators.joins import split_by_keys
from tillhouse.operators.lookups import (
    excluded_products,
    filter_by_kind,
    with_rule_mapping,
)
from tillhouse.operators.order_merge import ADDRESS
from tillhouse.operators.patterns import best_rule_agg, with_best_matching_rule

REGION_COLUMNS = ["region", "region_pattern"]


def get_latest_addresses(snapshots: DataFrame) -> DataFrame:
    """Return each order's latest non-null ``address`` and its version, from valid snapshots or earlier results."""
    latest = max_by(struct("address", "received_at", "event_id"), version()).alias(
        "last"
    )
    return (
        snapshots.filter(isnotnull("address"))
        .groupBy(*ORDER_KEY)
        .agg(latest)
        .select(*ORDER_KEY, "last.*")
    )


def refresh_addresses(
    orders: DataFrame, addresses: DataFrame, join_keys: list[str] = ORDER_KEY
) -> DataFrame:
    """Overwrite order addresses with the output of ``get_latest_addresses``, flagging those rows ``refreshed``."""
    is_refreshed = isnotnull("address")
    address_cols = {
        name: when(is_refreshed, col(f"address.{name}")).otherwise(col(name))
        for name in ADDRESS
    }
    updated = orders.join(addresses, join_keys, "left").withColumns(address_cols)
    return updated.select(*orders.columns, is_refreshed.alias("refreshed"))


def classify_regions(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Set ``region`` and ``region_pattern`` from the best region rule for ``address_text``."""
    matched = with_best_matching_rule(rows, "address_text", rules, "region")
    return matched.withColumns(
        {"region": col("rule.label"), "region_pattern": col("rule.pattern")}
    ).drop("rule")


def get_region_changes(orders: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the orders whose region columns are changed by ``classify_regions``, with the new values."""
    existing_cols = (
        col(name) if name in orders.columns else lit(None).cast("string").alias(name)
        for name in REGION_COLUMNS
    )
    classified = classify_regions(
        orders.withColumn("before", struct(*existing_cols)), rules
    )
    return classified.filter(struct(*REGION_COLUMNS) != col("before")).drop("before")


def match_brand_rules(items: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the items whose ``item_name`` matches a brand rule, with the best matching ``rule``."""
    return with_best_matching_rule(items, "item_name", rules, "brand").filter(
        isnotnull("rule")
    )


def select_best_rule_per_order(matched_items: DataFrame) -> DataFrame:
    """Select the best ``rule`` per ``order_id`` across all items that matched a brand rule."""
    return matched_items.groupBy("order_id").agg(best_rule_agg().alias("rule"))


def classify_brands(
    orders: DataFrame, brand_matches: DataFrame, stores: DataFrame
) -> DataFrame:
    """Set ``brand`` from the output of ``select_best_rule_per_order``, falling back to the store's brand.

    Also adds ``matched_pattern`` and a ``changed`` flag for orders whose brand differs from its previous value.
    """
    brand = coalesce("rule.label", "store_brand")
    return (
        orders.join(brand_matches, "order_id", "left")
        .join(
            stores.select("store_id", col("brand").alias("store_brand")),
            "store_id",
            "left",
        )
        .withColumns({"brand": brand, "changed": ~brand.eqNullSafe(col("brand"))})
        .select(
            *orders.columns, col("rule.pattern").alias("matched_pattern"), "changed"
        )
    )


def fill_sites(
    orders: DataFrame,
    stores: DataFrame,
    brand_sites: Mapping[str, str],
    store_codes: Sequence[str] | None = None,
) -> DataFrame:
    """Backfill a null ``site`` from the order's brand, falling back to its store, and flag those rows ``filled``.

    Only the stores in ``store_codes`` are backfilled; by default those on feed A, whose history has no site.
    """
    target_stores = stores.filter(
        col("platform") == "feed_a"
        if store_codes is None
        else col("store_code").isin(*store_codes)
    )
    brand_site_exprs = [
        when(col("brand") == brand, site) for brand, site in brand_sites.items()
    ]
    inferred_site = when(
        isnull("site") & col("chosen"), coalesce(*brand_site_exprs, "store_site")
    )
    return (
        orders.join(
            target_stores.select(
                "store_id", *named(store_site="site", chosen=lit(True))
            ),
            "store_id",
            "left",
        )
        .withColumns(
            {
                "site": coalesce("site", inferred_site),
                "filled": inferred_site.isNotNull(),
            }
        )
        .select(*orders.columns, "filled")
    )


def classify_orders(
    orders: DataFrame,
    brand_matches: DataFrame,
    stores: DataFrame,
    rules: DataFrame,
    brand_sites: Mapping[str, str] | None,
) -> DataFrame:
    """Set brand and region, and fill missing sites unless ``brand_sites`` is None."""
    orders = classify_brands(orders, brand_matches, stores).drop(
        "matched_pattern", "changed"
    )
    if brand_sites is not None:
        orders = fill_sites(orders, stores, brand_sites).drop("filled")
    return classify_regions(orders, rules)


def classify_history(
    orders: DataFrame,
    brand_matches: DataFrame,
    stores: DataFrame,
    rules: DataFrame,
    brand_sites: Mapping[str, str] | None,
) -> DataFrame:
    """Run ``classify_orders`` on all orders with staged ``brand_matches``, shuffling only matched orders for the join."""
    matched, unmatched, _ = split_by_keys(orders, brand_matches, ["order_id"])
    splits = (matched, brand_matches), (unmatched, brand_matches.limit(0))
    return union_by_name(
        *(
            classify_orders(split_orders, split_matches, stores, rules, brand_sites)
            for split_orders, split_matches in splits
        )
    )


def unmatched_addresses(
    orders: DataFrame, rules: DataFrame | None, k: int = 25, width: int = 70
) -> DataFrame:
    """Return the ``k`` most frequent prefixes of addresses that match no region rule, to help write new rules.

    If ``rules`` is None, the orders must already be classified.
    """
    deliveries = orders.filter(is_delivery() & isnotnull("address_text")).withColumn(
        "orders", lit(1)
    )
    if rules is not None:
        deliveries = classify_regions(
            deliveries.groupBy("address_text").agg(count("*").alias("orders")), rules
        )
    prefixes = (
        deliveries.filter(isnull("region"))
        .groupBy(substring("address_text", 1, width).alias("address_prefix"))
        .agg(F.sum("orders").alias("orders"))
    )
    return top_k(prefixes, k, desc_ordering("orders", "address_prefix"))


def with_product(items: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``spelling`` (normalized ``item_name``), ``product`` (after at most one alias lookup) and ``aliased``."""
    return (
        with_rule_mapping(
            items.withColumn("spelling", normalize_item_name("item_name")),
            rules,
            "alias",
            "spelling",
            "alias_of",
        )
        .withColumns(
            {
                "product": coalesce("alias_of", "spelling"),
                "aliased": isnotnull("alias_of"),
            }
        )
        .drop("alias_of")
    )


def drop_hidden(rows: DataFrame, settings: DataFrame) -> DataFrame:
    """Filter out rows whose ``product`` is hidden from menu analyses."""
    return rows.join(excluded_products(settings), "product", "left_anti")


def summarize_orders_by(orders: DataFrame, column: str) -> DataFrame:
    """Aggregate orders and revenue by ``column`` to verify a reclassification; null means unmapped."""
    return orders.groupBy(column).agg(*named(orders=count("*"), revenue=F.sum("total")))


def load_profile(
    orders: DataFrame, rules: DataFrame, settings: DataFrame, recipes: DataFrame
) -> DataFrame:
    """Profile the loaded data: orders by brand, site, neighbourhood and region, plus catalogue row counts."""

    def aggregate_by(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            *named(row_count=count("*"), revenue=F.sum("total"))
        )

    def unpivot_dimensions(df: DataFrame, *dimensions: str) -> DataFrame:
        labels = explode_structs(
            make_struct(dimension=lit(name), label=name) for name in dimensions
        )
        return df.select(labels, "row_count", "revenue")

    def count_catalog_rows(label: str, df: DataFrame, count_expr: Column) -> DataFrame:
        return df.agg(
            *named(dimension=lit("catalog"), label=lit(label), row_count=count_expr)
        )

    # Deliveries are grouped by address first, so that each distinct address is classified once.
    address_totals = classify_regions(
        aggregate_by(orders.filter(is_delivery()), "neighborhood", "address_text"),
        rules,
    )
    by_label = (
        union_by_name(
            unpivot_dimensions(aggregate_by(orders, "brand", "site"), "brand", "site"),
            unpivot_dimensions(address_totals, "neighborhood", "region"),
        )
        .groupBy("dimension", "label")
        .agg(*named(row_count=F.sum("row_count"), revenue=money_sum("revenue")))
    )
    return union_by_name(
        by_label,
        count_catalog_rows(
            "product_costs", filter_by_kind(settings, "product_cost"), count("*")
        ),
        count_catalog_rows("recipe_products", recipes, count_distinct("product")),
        count_catalog_rows("recipe_lines", recipes, count("*")),
        count_catalog_rows(
            "supplier_links", filter_by_kind(rules, "ingredient_supplier"), count("*")
        ),
    )

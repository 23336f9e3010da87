"""Market basket analysis: which products are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
)
from pyspark.sql.functions import col

from tillhouse.clock import Clock
from tillhouse.functions.columns import named, explode_structs, make_struct
from tillhouse.operators.enrichment import drop_hidden, with_product
from tillhouse.operators.filters import valid_orders
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.menu import exclude_combo_parents
from tillhouse.sources.files import reliable_checkpoint

# Chunk size for pair generation: each row pairs this many of a basket's products with the rest of the basket.
_PRODUCTS_PER_ROW = 64


def build_baskets(
    orders: DataFrame,
    items: DataFrame,
    rules: DataFrame,
    settings: DataFrame,
    clock: Clock,
) -> DataFrame:
    """Return each distinct sorted set of visible ``products`` with its count of valid ``orders``."""
    product_items = with_product(
        exclude_combo_parents(items).filter(col("quantity") > 0), rules
    ).filter(col("product") != "")
    return (
        drop_hidden(product_items, settings)
        .groupBy("order_id")
        .agg(sort_array(collect_set("product")).alias("products"))
        .join(valid_orders(orders, clock.all_time()), "order_id", "left_semi")
        .groupBy("products")
        .agg(count("*").alias("orders"))
    )


def compute_association_rules(baskets: DataFrame, min_orders: int) -> DataFrame:
    """Compute confidence and lift, in both directions, for product pairs that share at least ``min_orders`` orders.

    Products below that support threshold are pruned before pair generation. Pairs are generated once per distinct
    basket rather than per order, split across tasks for large baskets, and partially aggregated before the shuffle.
    """
    baskets = reliable_checkpoint(
        baskets.withColumn("basket", monotonically_increasing_id())
    )
    basket_items = baskets.select(
        "basket", "orders", explode("products").alias("product")
    )
    product_counts = reliable_checkpoint(
        basket_items.groupBy("product")
        .agg(F.sum("orders").alias("n"))
        .filter(col("n") >= min_orders)
    )
    chunk_starts = explode(sequence(lit(1), size("products"), lit(_PRODUCTS_PER_ROW)))
    indexed_items = (
        skew_aware_join(
            basket_items, product_counts, ["product"], spread_by="basket", how="inner"
        )
        .groupBy("basket", "orders")
        .agg(sort_array(collect_list("product")).alias("products"))
        .withColumn("start", chunk_starts)
        .repartition("basket", "start")
        .select(
            "*",
            posexplode(F.slice("products", "start", _PRODUCTS_PER_ROW)).alias(
                "place", "product"
            ),
        )
    )
    subsequent_products = explode(
        F.slice("products", col("start") + col("place") + 1, size("products"))
    )
    directions = (("product", "partner"), ("partner", "product"))
    directed_pairs = explode_structs(
        make_struct(product=left, partner=right) for left, right in directions
    )
    pairs = (
        indexed_items.select("product", subsequent_products.alias("partner"), "orders")
        .groupBy("product", "partner")
        .agg(F.sum("orders").alias("together"))
        .filter(col("together") >= min_orders)
        .select(directed_pairs, "together")
    )
    for left, right in directions:
        pairs = skew_aware_join(
            pairs, product_counts.toDF(left, f"{left}_orders"), [left], spread_by=right
        )
    pair_orders = col("together").cast("double")
    total_orders = baskets.agg(F.sum("orders")).scalar()
    metrics = named(
        confidence=pair_orders / col("product_orders"),
        lift=pair_orders
        * total_orders
        / (col("product_orders").cast("double") * col("partner_orders")),
    )
    return pairs.select(
        "product", "partner", "together", "product_orders", "partner_orders", *metrics
    )

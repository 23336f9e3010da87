"""Geographic analysis of delivery orders."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    floor,
    greatest,
    isnotnull,
    lit,
    when,
)

from tillhouse.clock import Period
from tillhouse.functions.columns import named
from tillhouse.functions.numbers import (
    COORDINATE,
    MONEY,
    ONE_DECIMAL,
    money_sum,
    percent,
    divide_half_up,
    divide_or_zero,
)
from tillhouse.functions.text import trim_to_null
from tillhouse.operators.enrichment import classify_regions
from tillhouse.operators.filters import is_delivery, valid_orders
from tillhouse.operators.grouping import (
    with_overall_rows,
    desc_ordering,
    argmax_label,
    pad_missing_keys,
    top_k,
    global_window,
)
from tillhouse.operators.sales import volume_aggs

AREA_KINDS = ("region", "neighborhood")


def _valid_deliveries(orders: DataFrame, period: Period) -> DataFrame:
    return valid_orders(orders, period).filter(is_delivery())


def _geocoded_deliveries(orders: DataFrame, period: Period) -> DataFrame:
    return _valid_deliveries(orders, period).filter(isnotnull("lat") & isnotnull("lng"))


def area_ranking(
    orders: DataFrame, rules: DataFrame, period: Period, by: str = "region", k: int = 25
) -> DataFrame:
    """Return the top ``k`` areas by order count. With ``by='region'``, unmatched deliveries use their neighbourhood.

    ``share_pct`` is relative to the total revenue of these ``k`` areas.
    """
    if by not in AREA_KINDS:
        raise ValueError(f"by must be one of {', '.join(AREA_KINDS)}, not {by!r}")
    deliveries = _valid_deliveries(orders, period)
    area_candidates = [trim_to_null("neighborhood"), lit("no address")]
    if by == "region":
        deliveries = classify_regions(deliveries, rules)
        area_candidates = [trim_to_null("region"), *area_candidates]
    aggs = named(
        ticket=divide_half_up(F.sum("total"), count("*"), MONEY),
        customers=count_distinct("customer_id"),
        mean_fee=divide_half_up(F.sum("delivery_fee"), count("*"), MONEY),
    )
    areas = deliveries.groupBy(coalesce(*area_candidates).alias("area")).agg(
        *volume_aggs(), *aggs
    )
    share = percent("revenue", greatest(F.sum("revenue").over(global_window()), lit(1)))
    return top_k(areas, k, desc_ordering("orders", "area")).withColumn(
        "share_pct", share
    )


def delivery_totals(orders: DataFrame, period: Period) -> DataFrame:
    """Return one row with the delivery count, revenue and number of deliveries that have a neighbourhood."""
    aggs = named(
        all_orders=count("*"),
        all_revenue=money_sum("total"),
        with_neighborhood=count("neighborhood"),
    )
    return _valid_deliveries(orders, period).agg(*aggs)


def delivery_points(orders: DataFrame, period: Period, k: int = 3_000) -> DataFrame:
    """Return the ``k`` most recent geocoded deliveries for plotting on a map."""
    points = _geocoded_deliveries(orders, period).select(
        "order_id", "created_at", "lat", "lng", "total"
    )
    return points.orderBy(*desc_ordering("created_at", "order_id")).limit(k)


def delivery_density(
    orders: DataFrame, period: Period, cell_degrees: Decimal
) -> DataFrame:
    """Aggregate orders, revenue and customers per grid cell, keyed by the cell's centre coordinates.

    Unlike a list of points, this heatmap covers every geocoded delivery and does not grow with order volume.
    """
    if cell_degrees <= 0:
        raise ValueError(f"cell_degrees must be positive, not {cell_degrees}")
    # Coordinates scaled to integers divide exactly as doubles, which is much faster than decimal division.
    scale_factor = 10**COORDINATE.scale

    def cell_centre(axis: str) -> Column:
        cell_index = floor(
            (col(axis) * scale_factor).cast("bigint")
            / float(cell_degrees * scale_factor)
        )
        return (
            ((cell_index + Decimal("0.5")) * cell_degrees)
            .try_cast(COORDINATE)
            .alias(axis)
        )

    by_cell = _geocoded_deliveries(orders, period).groupBy(
        cell_centre("lat"), cell_centre("lng")
    )
    return by_cell.agg(*volume_aggs(), count_distinct("customer_id").alias("customers"))


def _count_by_region(
    orders: DataFrame, rules: DataFrame, period: Period, *keys: str
) -> DataFrame:
    classified = classify_regions(_valid_deliveries(orders, period), rules)
    return classified.groupBy(*keys, trim_to_null("region").alias("region")).agg(
        count("*").alias("orders")
    )


def _select_top_region(region_counts: DataFrame, *keys: str) -> DataFrame:
    max_orders = F.max(when(isnotnull("region"), col("orders")))
    share = divide_or_zero(max_orders * 100, F.sum("orders"), ONE_DECIMAL)
    return region_counts.groupBy(*keys).agg(
        *named(top_region=argmax_label("region", "orders"), top_region_pct=share)
    )


def top_region(orders: DataFrame, rules: DataFrame, period: Period) -> DataFrame:
    """Return one row with the top region by order count and its share of all deliveries, including unmapped ones."""
    return _select_top_region(_count_by_region(orders, rules, period))


def top_region_by_site(
    orders: DataFrame, rules: DataFrame, period: Period
) -> DataFrame:
    """Compute ``top_region`` overall and per site."""
    site_counts = with_overall_rows(
        _count_by_region(orders, rules, period, "site"), "site"
    )
    region_counts = site_counts.groupBy("site", "region").agg(
        F.sum("orders").alias("orders")
    )
    return _select_top_region(pad_missing_keys(region_counts, "site", orders), "site")

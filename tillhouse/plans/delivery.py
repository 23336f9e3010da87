"""Delivery area reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillhouse.clock import Clock
from tillhouse.operators import delivery
from tillhouse.operators.filters import Scope
from tillhouse.operators.grouping import attach_totals
from tillhouse.plans.arguments import resolve_report_period
from tillhouse.plans.defaults import CLOCK, DEFAULT_SCOPE
from tillhouse.plans.reporting import read_scoped_tables
from tillhouse.sources.warehouse import Warehouse


def delivery_area_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    clock: Clock = CLOCK,
    scope: Scope = DEFAULT_SCOPE,
    days: int = 90,
    by: str = "region",
) -> DataFrame:
    """Publish the delivery area ranking (``by`` 'region' or 'neighborhood'), totals and map points.

    Returns the ranking with the totals attached to every row.
    """
    period = resolve_report_period(clock, days, min_days=7)
    tables = Warehouse.for_job(spark, source, target)
    orders, rules = read_scoped_tables(tables, scope, "lookup_rules")
    tables.publish(
        delivery_areas=delivery.area_ranking(orders, rules, period, by),
        delivery_totals=delivery.delivery_totals(orders, period),
        delivery_points=delivery.delivery_points(orders, period),
    )
    return attach_totals(tables["delivery_areas"], tables["delivery_totals"])


def delivery_points(
    spark: SparkSession,
    source: str,
    *,
    clock: Clock = CLOCK,
    scope: Scope = DEFAULT_SCOPE,
    days: int = 90,
    k: int = 3_000,
) -> DataFrame:
    """Return the latest ``k`` deliveries that have coordinates, for plotting on the map."""
    return delivery.delivery_points(
        *read_scoped_tables(Warehouse(spark, source), scope),
        resolve_report_period(clock, days, min_days=7),
        k,
    )


def delivery_density(
    spark: SparkSession,
    source: str,
    *,
    clock: Clock = CLOCK,
    scope: Scope = DEFAULT_SCOPE,
    days: int = 90,
    cell_degrees: Decimal = Decimal("0.002"),
) -> DataFrame:
    """Aggregate all deliveries with coordinates into a heatmap of orders, revenue and customers per grid cell."""
    period = resolve_report_period(clock, days, min_days=7)
    return delivery.delivery_density(
        *read_scoped_tables(Warehouse(spark, source), scope), period, cell_degrees
    )


def top_region_share(
    spark: SparkSession,
    source: str,
    *,
    clock: Clock = CLOCK,
    scope: Scope = DEFAULT_SCOPE,
    days: int = 90,
) -> DataFrame:
    """Return the busiest mapped region and its share of all deliveries, overall and per site."""
    inputs = read_scoped_tables(Warehouse(spark, source), scope, "lookup_rules")
    return delivery.top_region_by_site(
        *inputs, resolve_report_period(clock, days, min_days=7)
    )

"""Menu reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.clock import Clock
from tillhouse.operators import baskets, menu
from tillhouse.operators.filters import Scope
from tillhouse.operators.lookups import excluded_products
from tillhouse.plans.arguments import resolve_report_period
from tillhouse.plans.defaults import CLOCK, SEARCH_TERM, DEFAULT_SCOPE
from tillhouse.plans.reporting import read_scoped_tables
from tillhouse.sources.warehouse import Warehouse

_MENU_TABLES = ("order_items", "lookup_rules", "shop_settings")


def _build_menu_sales(
    tables: Warehouse, clock: Clock, scope: Scope, days: int
) -> DataFrame:
    orders, items, rules, settings = read_scoped_tables(tables, scope, *_MENU_TABLES)
    return menu.filter_menu_products(
        menu.product_sales(
            orders, items, rules, resolve_report_period(clock, days, min_days=7)
        ),
        settings,
    )


def menu_engineering_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    clock: Clock = CLOCK,
    scope: Scope = DEFAULT_SCOPE,
    days: int = 90,
) -> DataFrame:
    """Publish each product's volume, price, margin and menu quadrant, and the list of excluded products."""
    tables = Warehouse.for_job(spark, source, target)
    settings = tables["shop_settings"]
    tables.publish(
        menu_products=menu.menu_quadrants(
            _build_menu_sales(tables, clock, scope, days), settings
        ),
        hidden_products=excluded_products(settings),
    )
    return tables["menu_products"]


def product_search(
    spark: SparkSession,
    source: str,
    *,
    term: str = SEARCH_TERM,
    clock: Clock = CLOCK,
    scope: Scope = DEFAULT_SCOPE,
    days: int = 90,
) -> DataFrame:
    """Search sold products by name, ignoring case and accents."""
    return menu.search_products(
        _build_menu_sales(Warehouse(spark, source), clock, scope, days), term
    )


def stalled_and_declining_products(
    spark: SparkSession,
    source: str,
    *,
    clock: Clock = CLOCK,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return products that have stopped selling or whose sales fell sharply."""
    return menu.find_stalled_or_declining_products(
        *read_scoped_tables(Warehouse(spark, source), scope, *_MENU_TABLES), clock
    )


def cost_review(
    spark: SparkSession,
    source: str,
    *,
    clock: Clock = CLOCK,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return best sellers with a missing cost, and the number of stale costs."""
    return menu.cost_review(
        *read_scoped_tables(Warehouse(spark, source), scope, *_MENU_TABLES), clock
    )


def products_bought_together(
    spark: SparkSession, source: str, *, clock: Clock = CLOCK, min_orders: int = 5
) -> DataFrame:
    """Compute product association rules over all history, with confidence and lift, to help choose combos."""
    inputs = Warehouse(spark, source).read(
        "food_orders", "order_items", "lookup_rules", "shop_settings"
    )
    return baskets.compute_association_rules(
        baskets.build_baskets(*inputs, clock), min_orders
    )

"""Sales reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.clock import NAMED_PERIODS, Clock, Period, PeriodSpec
from tillhouse.operators import digests, menu, sales
from tillhouse.operators.filters import Scope
from tillhouse.plans.arguments import validate_range
from tillhouse.plans.defaults import BRAND_SITES, CLOCK, CUSTOM_DATES, DEFAULT_SCOPE
from tillhouse.plans.reporting import publish_sections, read_scoped_tables
from tillhouse.sources.warehouse import Warehouse


def _last_dates(clock: Clock, days: int) -> Period:
    return clock.last_dates(validate_range("days", days, 1, 365))


def sales_overview_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    clock: Clock = CLOCK,
    scope: Scope = DEFAULT_SCOPE,
    days: int = 30,
    dates: tuple[date, date] | None = None,
    compare_with: PeriodSpec | None = None,
) -> DataFrame:
    """Publish the sales overview for the last ``days``, or for a range of ``dates``, and return its breakdown.

    Writes one table per section, plus KPIs, top products, net revenue by channel and an optional period comparison.
    """
    period = clock.dates(*dates) if dates else _last_dates(clock, days)
    num_days = (dates[1] - dates[0]).days + 1 if dates else days
    tables = Warehouse.for_job(spark, source, target)
    orders, items, rules, settings = read_scoped_tables(
        tables, scope, "order_items", "lookup_rules", "shop_settings"
    )
    with tables.commit() as commit:
        commit.replace("sales_overview", sales.sales_breakdown(orders, period, clock))
        commit.replace("top_products", menu.top_products(orders, items, rules, period))
        commit.replace("sales_kpis", sales.sales_kpis(orders, period, num_days))
        commit.replace("channel_net", sales.channel_net(orders, settings, period))
        if compare_with:
            commit.replace(
                "period_comparison",
                sales.period_comparison(orders, period, clock.period(compare_with)),
            )
        publish_sections(commit, "sales_overview", sales.SECTIONS)
    return tables["sales_overview"]


def sales_kpis_by_scope(
    spark: SparkSession, source: str, *, clock: Clock = CLOCK, days: int = 30
) -> DataFrame:
    """Return sales KPIs over the last ``days`` for every combination of brand and site filters."""
    return sales.sales_kpis_by_scope(
        Warehouse(spark, source)["food_orders"], _last_dates(clock, days), days
    )


def sales_by_period(
    spark: SparkSession,
    source: str,
    *,
    clock: Clock = CLOCK,
    scope: Scope = DEFAULT_SCOPE,
    dates: tuple[date, date] = CUSTOM_DATES,
) -> DataFrame:
    """Return sales for each named period, the two default report windows and a range of ``dates``."""
    periods = {name: clock.period(name) for name in NAMED_PERIODS} | {
        "last_30_dates": clock.last_dates(30),
        "date_range": clock.dates(*dates),
        "rolling_60_days": clock.rolling(60),
    }
    return sales.sales_by_period(
        *read_scoped_tables(Warehouse(spark, source), scope), periods
    )


def period_comparison(
    spark: SparkSession,
    source: str,
    *,
    clock: Clock = CLOCK,
    scope: Scope = DEFAULT_SCOPE,
    days: int = 30,
    compare_with: PeriodSpec = "last_month",
) -> DataFrame:
    """Compare sales over the last ``days`` with another period, overall and per brand."""
    periods = _last_dates(clock, days), clock.period(compare_with)
    return sales.period_comparison(
        *read_scoped_tables(Warehouse(spark, source), scope), *periods
    )


def top_products(
    spark: SparkSession,
    source: str,
    *,
    clock: Clock = CLOCK,
    scope: Scope = DEFAULT_SCOPE,
    days: int = 30,
    k: int = 10,
) -> DataFrame:
    """Return the ``k`` best-selling products over the last ``days``, excluding combo parents."""
    inputs = read_scoped_tables(
        Warehouse(spark, source), scope, "order_items", "lookup_rules"
    )
    return menu.top_products(*inputs, _last_dates(clock, days), k)


def channel_net(
    spark: SparkSession,
    source: str,
    *,
    clock: Clock = CLOCK,
    scope: Scope = DEFAULT_SCOPE,
    days: int = 30,
) -> DataFrame:
    """Return revenue net of commission per sales channel over the last ``days``."""
    return sales.channel_net(
        *read_scoped_tables(Warehouse(spark, source), scope, "shop_settings"),
        _last_dates(clock, days),
    )


def dimension_values(
    spark: SparkSession,
    source: str,
    *,
    hidden_sites: Sequence[str] = tuple(BRAND_SITES.values()),
) -> DataFrame:
    """List the brands, channels, sites, excluded products and suppliers available as report filters."""
    tables = Warehouse(spark, source)
    return sales.dimension_values(
        *tables.read("food_orders", "shop_settings", "food_suppliers"), hidden_sites
    )


def executive_summary(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    clock: Clock = CLOCK,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Publish a single row with the key metric from each report."""
    tables = Warehouse.for_job(spark, source, target)
    inputs = read_scoped_tables(
        tables, scope, "order_items", "lookup_rules", "shop_settings"
    )
    tables.publish(executive_summary=digests.executive_summary(*inputs, clock))
    return tables["executive_summary"]

"""Demand forecasts and purchasing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.clock import Clock
from tillhouse.operators import demand_model, forecast, payables, recipes, stock
from tillhouse.operators.filters import Scope
from tillhouse.operators.menu import exclude_combo_parents
from tillhouse.plans.arguments import validate_range
from tillhouse.plans.defaults import CLOCK, COMBO_SIDES, DEFAULT_SCOPE
from tillhouse.plans.reporting import read_scoped_tables
from tillhouse.sources.warehouse import Warehouse

_RECIPE_TABLES = ("order_items", "lookup_rules", "recipes")


def demand_forecast(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    clock: Clock = CLOCK,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Publish the forecast of orders and revenue for the next seven days, overall and per site."""
    tables = Warehouse.for_job(spark, source, target)
    tables.publish(
        demand_forecast=forecast.demand_forecast(
            *read_scoped_tables(tables, scope), clock
        )
    )
    return tables["demand_forecast"]


def forecast_backtest(
    spark: SparkSession, source: str, *, clock: Clock = CLOCK, weeks: int = 50
) -> DataFrame:
    """Backtest the weekly order forecast over the past ``weeks`` for each store, and measure its error."""
    return forecast.forecast_backtest(
        Warehouse(spark, source)["food_orders"], clock, weeks
    )


def learned_demand_model(
    spark: SparkSession, source: str, *, clock: Clock = CLOCK
) -> DataFrame:
    """Fit a model of daily orders per store and compare it with the weekday-median forecast on a last-week holdout."""
    return demand_model.holdout_forecast(Warehouse(spark, source)["food_orders"], clock)


def ingredient_needs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    clock: Clock = CLOCK,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Publish next week's purchase list and the underlying recipe coverage, and return the list."""
    tables = Warehouse.for_job(spark, source, target)
    inputs = read_scoped_tables(tables, scope, *_RECIPE_TABLES)
    tables.publish(
        ingredient_needs=stock.ingredient_needs(stock.ingredient_usage(*inputs, clock)),
        recipe_coverage=stock.recipe_coverage(*inputs, clock),
    )
    return tables["ingredient_needs"]


def recipe_coverage(
    spark: SparkSession,
    source: str,
    *,
    clock: Clock = CLOCK,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return the share of units sold that have a recipe, and the eight best sellers without one."""
    return stock.recipe_coverage(
        *read_scoped_tables(Warehouse(spark, source), scope, *_RECIPE_TABLES), clock
    )


def _build_stock_plan(
    tables: Warehouse, usage: DataFrame, cover_days: int, safety_pct: int
) -> DataFrame:
    plan_params = validate_range("cover_days", cover_days, 7, 60), validate_range(
        "safety_pct", safety_pct, 0, 100
    )
    return stock.stock_plan(
        usage, tables["lookup_rules"], tables["shop_settings"], *plan_params
    )


def stock_plan(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    clock: Clock = CLOCK,
    cover_days: int = 30,
    safety_pct: int = 20,
) -> DataFrame:
    """Publish daily usage, required quantity, stock on hand, purchase quantity and daily cost per ingredient."""
    tables = Warehouse.for_job(spark, source, target)
    usage = stock.ingredient_usage(*tables.read("food_orders", *_RECIPE_TABLES), clock)
    tables.publish(stock_plan=_build_stock_plan(tables, usage, cover_days, safety_pct))
    return tables["stock_plan"]


def critical_stock(
    spark: SparkSession, source: str, *, clock: Clock = CLOCK, days: int = 3
) -> DataFrame:
    """Return ingredients that will run out within ``days`` or whose stock level is unknown."""
    tables = Warehouse(spark, source)
    usage = stock.ingredient_usage(*tables.read("food_orders", *_RECIPE_TABLES), clock)
    return stock.critical_stock(
        stock.stock_plan(usage, tables["lookup_rules"], tables["shop_settings"]), days
    )


def replenishment_run(
    spark: SparkSession,
    source: str,
    *,
    clock: Clock = CLOCK,
    cover_days: int = 30,
    safety_pct: int = 20,
    anchor: str = "mon",
) -> DataFrame:
    """Build a costed purchase order per supplier from sales, with delivery and payment dates.

    Uses the derived recipe book. Combo parents are excluded because their components have their own rows.
    """
    tables = Warehouse(spark, source)
    orders, items, rules, manual_recipes = tables.read("food_orders", *_RECIPE_TABLES)
    recipe_book = recipes.recipe_book(manual_recipes, rules, COMBO_SIDES)
    usage = stock.ingredient_usage(
        orders, exclude_combo_parents(items), rules, recipe_book, clock
    )
    schedule = payables.payables_schedule(tables["food_suppliers"], clock, anchor)
    return stock.purchase_orders(
        _build_stock_plan(tables, usage, cover_days, safety_pct), schedule
    )

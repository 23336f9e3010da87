"""Finance reports covering profit, costs, revenue goals, invoices and payables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.clock import Clock, PeriodSpec
from tillhouse.operators import (
    costing,
    finance,
    invoices,
    menu,
    payables,
    recipes,
    usage,
)
from tillhouse.operators.filters import Scope, valid_orders
from tillhouse.operators.settings import cost_changes
from tillhouse.plans.arguments import resolve_report_period
from tillhouse.plans.defaults import CLOCK, COMBO_SIDES, DEFAULT_SCOPE
from tillhouse.plans.intake import parse_and_stage
from tillhouse.plans.reporting import read_scoped_tables
from tillhouse.sources.schemas import TABLE_SCHEMAS
from tillhouse.sources.warehouse import Warehouse


def profit_and_loss(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    clock: Clock = CLOCK,
    scope: Scope = DEFAULT_SCOPE,
    period: PeriodSpec = "this_month",
) -> DataFrame:
    """Publish the profit and loss statement and summary for a period, and return the statement."""
    report_period = resolve_report_period(clock, period, min_days=1)
    tables = Warehouse.for_job(spark, source, target)
    orders, items, settings = read_scoped_tables(
        tables, scope, "order_items", "shop_settings"
    )
    with tables.commit() as commit:
        pnl_totals = commit.stage(
            finance.compute_pnl_totals(
                valid_orders(orders, report_period), items, settings
            )
        )
        commit.replace("pnl_statement", finance.pnl_statement(pnl_totals))
        commit.replace("pnl_summary", finance.summary(pnl_totals))
    return tables["pnl_statement"]


def pnl_summary(
    spark: SparkSession,
    source: str,
    *,
    clock: Clock = CLOCK,
    scope: Scope = DEFAULT_SCOPE,
    period: PeriodSpec = "this_month",
) -> DataFrame:
    """Return profit and margin overall and per site, with warnings for missing costs, fees and tax."""
    inputs = read_scoped_tables(
        Warehouse(spark, source), scope, "order_items", "shop_settings"
    )
    return finance.pnl_summary_by_site(
        *inputs, resolve_report_period(clock, period, min_days=1)
    )


def cogs_estimate(
    spark: SparkSession,
    source: str,
    *,
    clock: Clock = CLOCK,
    scope: Scope = DEFAULT_SCOPE,
    period: PeriodSpec = 90,
) -> DataFrame:
    """Estimate cost of goods sold (COGS) overall and per brand, extrapolating to products with no recorded cost."""
    inputs = read_scoped_tables(
        Warehouse(spark, source), scope, "order_items", "shop_settings", "lookup_rules"
    )
    return finance.cogs_by_brand(
        *inputs, resolve_report_period(clock, period, min_days=1)
    )


def monthly_store_pnl(
    spark: SparkSession,
    source: str,
    *,
    clock: Clock = CLOCK,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return revenue, commission, tax, COGS, delivery and profit per store and month over the full history."""
    return finance.monthly_store_pnl(
        *read_scoped_tables(
            Warehouse(spark, source), scope, "order_items", "shop_settings"
        ),
        clock,
    )


def goal_pacing(
    spark: SparkSession, source: str, *, clock: Clock = CLOCK, site: str | None = None
) -> DataFrame:
    """Compare this month's revenue with its goal for the group and each brand. ``site`` filters only the revenue."""
    return finance.goal_pacing(
        *Warehouse(spark, source).read("food_orders", "revenue_goals"), clock, site
    )


def month_invoices(
    spark: SparkSession, source: str, *, clock: Clock = CLOCK
) -> DataFrame:
    """Return this month's supplier invoices, numbered newest first, with the monthly total."""
    return invoices.month_invoices(Warehouse(spark, source)["invoices"], clock)


def supplier_spend(
    spark: SparkSession, source: str, *, clock: Clock = CLOCK
) -> DataFrame:
    """Compare this month's invoiced spend with the budget for each supplier."""
    return invoices.supplier_spend(
        *Warehouse(spark, source).read("invoices", "food_suppliers"), clock
    )


def payables_schedule(
    spark: SparkSession, source: str, *, clock: Clock = CLOCK, anchor: str = "mon"
) -> DataFrame:
    """Project supplier delivery and due dates, assuming all purchases are placed on the next ``anchor`` weekday."""
    return payables.payables_schedule(
        Warehouse(spark, source)["food_suppliers"], clock, anchor
    )


def payables_concentration(
    spark: SparkSession, source: str, *, clock: Clock = CLOCK, anchor: str = "mon"
) -> DataFrame:
    """Aggregate planned payables by due date and flag the date on which they are concentrated."""
    return payables.payables_concentration(
        payables_schedule(spark, source, clock=clock, anchor=anchor)
    )


def purchases_vs_usage(
    spark: SparkSession, source: str, *, clock: Clock = CLOCK
) -> DataFrame:
    """Compare each supplier's monthly invoiced amount with the cost of its ingredients in the dishes sold."""
    tables = Warehouse(spark, source)
    orders, items, rules = tables.read("food_orders", "order_items", "lookup_rules")
    monthly_usage = usage.monthly_ingredient_usage(
        orders,
        items,
        rules,
        recipes.recipe_book(tables["recipes"], rules, COMBO_SIDES),
        clock,
    )
    return usage.purchases_vs_usage(
        monthly_usage, tables["invoices"], rules, tables["shop_settings"]
    )


def cost_history_restatement(
    spark: SparkSession, source: str, target: str | None = None, *, clock: Clock = CLOCK
) -> DataFrame:
    """Restate COGS using point-in-time costs and return the variance from current costs per month and product.

    The settings hold only the latest cost, so ``cost_history`` is rebuilt from the original input settings
    and all posted edits and cost sheets. It is published alongside the ``restated_months`` table.
    """
    tables = Warehouse.for_job(spark, source, target)
    initial_settings = spark.read.schema(TABLE_SCHEMAS["shop_settings"]).parquet(
        tables.delivered_path("shop_settings")
    )
    with tables.commit() as commit:
        changes = parse_and_stage(commit, tables["api_posts"], cost_changes)
        commit.replace("cost_history", costing.cost_history(initial_settings, changes))
        sales = costing.get_timestamped_sales(
            *tables.read("food_orders", "order_items", "lookup_rules"), clock
        )
        commit.replace(
            "restated_months",
            costing.restate_monthly_cogs(sales, commit.written("cost_history"), clock),
        )
    return tables["restated_months"]


def recipe_costing(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    clock: Clock = CLOCK,
    days: int = 90,
) -> DataFrame:
    """Compare each product's recipe cost with its entered cost and report the impact across recent sales.

    Products with fully costed recipes are also written to ``recipe_cost_sheet``, using the cost sheet schema.
    """
    tables = Warehouse.for_job(spark, source, target)
    orders, items, rules, settings = tables.read(
        "food_orders", "order_items", "lookup_rules", "shop_settings"
    )
    sales = menu.product_sales(
        orders, items, rules, resolve_report_period(clock, days, min_days=1)
    )
    costs = costing.compute_recipe_costs(
        recipes.recipe_book(tables["recipes"], rules, COMBO_SIDES), settings
    )
    with tables.commit() as commit:
        commit.replace(
            "recipe_costs", costing.compute_cost_gaps(costs, settings, sales)
        )
        cost_sheet = (
            commit.written("recipe_costs").select("product", "recipe_cost").dropna()
        )
        commit.replace("recipe_cost_sheet", cost_sheet.toDF("name", "amount"))
    return tables["recipe_costs"]

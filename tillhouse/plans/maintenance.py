"""Jobs that apply form posts and bulk loads to the manually maintained tables.

Each job processes only posts that have not been applied yet. It publishes the merged table together with
a ``rejected_*`` table containing the rejection reasons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from tillhouse.clock import Clock
from tillhouse.functions.columns import named
from tillhouse.operators import ledger, recipes
from tillhouse.operators.lookups import excluded_products, product_costs
from tillhouse.plans import posting
from tillhouse.plans.defaults import CLOCK, COMBO_SIDES
from tillhouse.plans.posting import apply_posts
from tillhouse.sources.warehouse import Warehouse


def settings_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert posted costs, fees, tax settings and stock counts into the settings table (last write wins)."""
    tables = Warehouse.for_job(spark, source, target)
    with tables.commit() as commit:
        apply_posts(commit, posting.SETTINGS_HANDLER)
    return tables["shop_settings"]


def cost_import(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert product costs from cost sheets, and return the cost of every product."""
    tables = Warehouse.for_job(spark, source, target)
    with tables.commit() as commit:
        apply_posts(commit, posting.COST_SHEETS_HANDLER)
        costs = product_costs(commit.written("shop_settings"))
        commit.replace(
            "cost_import_report", costs.agg(count("cost").alias("costed_products"))
        )
    return costs


def rule_table_merge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge bulk-loaded rules and posted ingredient-to-supplier mappings into the rule table."""
    tables = Warehouse.for_job(spark, source, target)
    with tables.commit() as commit:
        apply_posts(commit, posting.RULES_HANDLER)
    return tables["lookup_rules"]


def goal_upsert(
    spark: SparkSession, source: str, target: str | None = None, *, clock: Clock = CLOCK
) -> DataFrame:
    """Upsert posted monthly revenue goals into the goals table."""
    tables = Warehouse.for_job(spark, source, target)
    with tables.commit() as commit:
        apply_posts(commit, posting.build_goals_handler(clock))
    return tables["revenue_goals"]


def exclusion_replay(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply requests to exclude and restore menu products, and return the currently excluded products."""
    tables = Warehouse.for_job(spark, source, target)
    with tables.commit() as commit:
        apply_posts(commit, posting.EXCLUSIONS_HANDLER)
    return excluded_products(tables["shop_settings"])


def supplier_patch(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply partial updates to registered suppliers, changing only the fields provided."""
    tables = Warehouse.for_job(spark, source, target)
    with tables.commit() as commit:
        apply_posts(commit, posting.SUPPLIERS_HANDLER)
    return tables["food_suppliers"]


def invoice_ledger_merge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Insert, update and delete supplier invoices, and return the ledger."""
    tables = Warehouse.for_job(spark, source, target)
    with tables.commit() as commit:
        apply_posts(commit, posting.INVOICES_HANDLER)
    return ledger.with_origin(tables["invoices"])


def recipe_book_build(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build ``recipe_book`` from manually entered recipes plus those derived for combos and mirrored products."""
    tables = Warehouse.for_job(spark, source, target)
    recipe_book = recipes.recipe_book(
        tables["recipes"], tables["lookup_rules"], COMBO_SIDES
    )
    counts = recipe_book.agg(
        *named(products=count_distinct("product"), lines=count("*"))
    )
    tables.publish(recipe_book=recipe_book, recipe_book_report=counts)
    return tables["recipe_book"]

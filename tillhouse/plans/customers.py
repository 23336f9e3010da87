"""Customer reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.clock import Clock
from tillhouse.operators import customers, people
from tillhouse.operators.customers import LAPSE_DAYS
from tillhouse.operators.filters import Scope
from tillhouse.plans.arguments import validate_range
from tillhouse.plans.defaults import CLOCK, DEFAULT_SCOPE
from tillhouse.plans.reporting import publish_sections, read_scoped_tables
from tillhouse.sources.warehouse import Warehouse


def customer_base_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    clock: Clock = CLOCK,
    scope: Scope = DEFAULT_SCOPE,
    lapse_days: int = LAPSE_DAYS,
    phone_only: bool = False,
) -> DataFrame:
    """Publish the customer report and return customer segments by frequency, recency and first-order week.

    Writes each report section, along with the KPIs, reorder cycles, and top and lapsed customers.
    """
    validate_range("lapse_days", lapse_days, 7, 180)
    tables = Warehouse.for_job(spark, source, target)
    orders, diners = read_scoped_tables(tables, scope, "diners")
    with tables.commit() as commit:
        commit.replace("reorder_cycles", customers.reorder_cycles(orders, clock))
        profiles = commit.stage(customers.profiles(orders, clock))
        commit.replace("customer_base", customers.customer_segments(profiles, clock))
        commit.replace(
            "customer_kpis", customers.customer_kpis(profiles, clock, lapse_days)
        )
        commit.replace(
            "top_customers",
            customers.top_customers(profiles, diners, clock, phone_only=phone_only),
        )
        commit.replace(
            "lapsed_customers",
            customers.lapsed_customers(
                profiles, diners, clock, lapse_days, phone_only=phone_only
            ),
        )
        publish_sections(commit, "customer_base", customers.SECTIONS)
    return tables["customer_base"]


def customer_profile(
    spark: SparkSession,
    source: str,
    *,
    clock: Clock = CLOCK,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return each customer's order count, spend, and first and last order times."""
    return customers.profiles(
        *read_scoped_tables(Warehouse(spark, source), scope), clock
    )


def customer_kpis(
    spark: SparkSession,
    source: str,
    *,
    clock: Clock = CLOCK,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return customer count, repeat rate, new customers, mean spend and lapsed value, overall and per channel."""
    return customers.customer_kpis_by_channel(
        *read_scoped_tables(Warehouse(spark, source), scope), clock
    )


def reorder_cycles(
    spark: SparkSession,
    source: str,
    *,
    clock: Clock = CLOCK,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return the mean days between a customer's consecutive orders, for orders 2 to 8 and overall."""
    return customers.reorder_cycles(
        *read_scoped_tables(Warehouse(spark, source), scope), clock
    )


def top_customers(
    spark: SparkSession,
    source: str,
    *,
    clock: Clock = CLOCK,
    scope: Scope = DEFAULT_SCOPE,
    k: int = 15,
) -> DataFrame:
    """Return the top ``k`` customers by total spend."""
    orders, diners = read_scoped_tables(Warehouse(spark, source), scope, "diners")
    return customers.top_customers(customers.profiles(orders, clock), diners, clock, k)


def lapsed_customers(
    spark: SparkSession,
    source: str,
    *,
    clock: Clock = CLOCK,
    scope: Scope = DEFAULT_SCOPE,
    lapse_days: int = LAPSE_DAYS,
    k: int = 30,
) -> DataFrame:
    """Return a call list of the ``k`` highest-value lapsed repeat customers who have a phone number."""
    orders, diners = read_scoped_tables(Warehouse(spark, source), scope, "diners")
    return customers.lapsed_customers(
        customers.profiles(orders, clock), diners, clock, lapse_days, k, phone_only=True
    )


def winback_digest(
    spark: SparkSession,
    source: str,
    *,
    clock: Clock = CLOCK,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return the count and spend of lapsed repeat customers, with the five to contact first."""
    orders, diners = read_scoped_tables(Warehouse(spark, source), scope, "diners")
    return customers.winback_digest(customers.profiles(orders, clock), diners, clock)


def cohort_retention(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    clock: Clock = CLOCK,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Publish a dense matrix of monthly retention rates, with cohorts defined by first-order month."""
    tables = Warehouse.for_job(spark, source, target)
    tables.publish(
        cohort_retention=customers.cohort_retention(
            *read_scoped_tables(tables, scope), clock
        )
    )
    return tables["cohort_retention"]


def month1_retention_trend(
    spark: SparkSession,
    source: str,
    *,
    clock: Clock = CLOCK,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return the month-1 retention trend from the oldest cohort to the newest, overall and per brand."""
    return customers.month1_retention_trend(
        *read_scoped_tables(Warehouse(spark, source), scope), clock
    )


def approx_active_customers(
    spark: SparkSession,
    source: str,
    *,
    clock: Clock = CLOCK,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return approximate distinct customer counts over the full history, by brand and month with all subtotals."""
    return customers.approx_active_customers(
        *read_scoped_tables(Warehouse(spark, source), scope), clock
    )


def cross_store_customers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    clock: Clock = CLOCK,
    lapse_days: int = LAPSE_DAYS,
) -> DataFrame:
    """Link customer records across stores in ``customer_people`` and return each person's group-wide totals.

    ``active_elsewhere`` flags lapsed customers who need no win-back call because the same person is still ordering.
    """
    validate_range("lapse_days", lapse_days, 7, 180)
    tables = Warehouse.for_job(spark, source, target)
    tables.publish(customer_people=people.link_customers_by_phone(tables["diners"]))
    profiles = customers.profiles(tables["food_orders"], clock)
    return people.with_person_totals(
        tables["customer_people"], profiles, clock, lapse_days
    )

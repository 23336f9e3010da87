"""Kitchen load and service time reports. A ``period`` is a rolling window in days, a period name or a date range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.clock import Clock, Period, PeriodSpec
from tillhouse.operators import operations
from tillhouse.operators.filters import Scope
from tillhouse.plans.arguments import resolve_report_period
from tillhouse.plans.defaults import CLOCK, DEFAULT_SCOPE
from tillhouse.plans.reporting import read_scoped_tables
from tillhouse.sources.warehouse import Warehouse

DEFAULT_DAYS = 60


def _resolve_weekday_period(clock: Clock, spec: PeriodSpec) -> Period:
    """Resolve a report period with a seven-day minimum, since a shorter one would miss some weekdays."""
    return resolve_report_period(clock, spec, min_days=7)


def operations_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    clock: Clock = CLOCK,
    scope: Scope = DEFAULT_SCOPE,
    period: PeriodSpec = DEFAULT_DAYS,
) -> DataFrame:
    """Publish all operations report tables and return the weekday profile."""
    report_period = _resolve_weekday_period(clock, period)
    tables = Warehouse.for_job(spark, source, target)
    orders = scope.narrow(tables["food_orders"])
    with tables.commit() as commit:
        commit.replace(
            "weekday_profile", operations.weekday_profile(orders, report_period, clock)
        )
        commit.replace(
            "peak_bottleneck", operations.peak_bottleneck(orders, report_period, clock)
        )
        commit.replace(
            "service_time_by_type",
            operations.service_time_by_type(orders, report_period),
        )
        commit.replace(
            "service_time_by_hour",
            operations.service_time_by_hour(orders, report_period, clock),
        )
        commit.replace(
            "service_time_coverage",
            operations.service_time_coverage(orders, report_period),
        )
        commit.replace(
            "demand_heatmap", operations.demand_heatmap(orders, report_period, clock)
        )
        commit.replace(
            "weekend_vs_midweek",
            operations.weekend_vs_midweek(orders, report_period, clock),
        )
        commit.replace("week_to_date", operations.week_to_date(orders, clock))
        commit.replace("weekly_trend", operations.weekly_trend(orders, clock))
    return tables["weekday_profile"]


def demand_heatmap(
    spark: SparkSession,
    source: str,
    *,
    clock: Clock = CLOCK,
    scope: Scope = DEFAULT_SCOPE,
    period: PeriodSpec = DEFAULT_DAYS,
) -> DataFrame:
    """Return order volume by weekday and hour as a dense grid, for staffing."""
    return operations.demand_heatmap(
        *read_scoped_tables(Warehouse(spark, source), scope),
        _resolve_weekday_period(clock, period),
        clock,
    )


def weekend_vs_midweek(
    spark: SparkSession,
    source: str,
    *,
    clock: Clock = CLOCK,
    scope: Scope = DEFAULT_SCOPE,
    period: PeriodSpec = DEFAULT_DAYS,
) -> DataFrame:
    """Compare daily volume and average ticket for Friday to Sunday with the other days, overall and per site."""
    return operations.weekend_vs_midweek(
        *read_scoped_tables(Warehouse(spark, source), scope),
        _resolve_weekday_period(clock, period),
        clock,
    )


def weekly_trend(
    spark: SparkSession,
    source: str,
    *,
    clock: Clock = CLOCK,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return weekly orders and revenue for the last twelve weeks."""
    return operations.weekly_trend(
        *read_scoped_tables(Warehouse(spark, source), scope), clock
    )


def week_to_date(
    spark: SparkSession,
    source: str,
    *,
    clock: Clock = CLOCK,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Compare the week to date with the same period last week, overall and per site."""
    return operations.week_to_date(
        *read_scoped_tables(Warehouse(spark, source), scope), clock
    )


def service_time_by_type(
    spark: SparkSession,
    source: str,
    *,
    clock: Clock = CLOCK,
    scope: Scope = DEFAULT_SCOPE,
    period: PeriodSpec = DEFAULT_DAYS,
) -> DataFrame:
    """Return the median and 90th-percentile minutes from order to completion, per order type."""
    return operations.service_time_by_type(
        *read_scoped_tables(Warehouse(spark, source), scope),
        _resolve_weekday_period(clock, period),
    )


def service_time_by_hour(
    spark: SparkSession,
    source: str,
    *,
    clock: Clock = CLOCK,
    scope: Scope = DEFAULT_SCOPE,
    period: PeriodSpec = DEFAULT_DAYS,
) -> DataFrame:
    """Return the median minutes from order to completion, by the hour the order was placed."""
    return operations.service_time_by_hour(
        *read_scoped_tables(Warehouse(spark, source), scope),
        _resolve_weekday_period(clock, period),
        clock,
    )


def service_time_coverage(
    spark: SparkSession,
    source: str,
    *,
    clock: Clock = CLOCK,
    scope: Scope = DEFAULT_SCOPE,
    period: PeriodSpec = DEFAULT_DAYS,
) -> DataFrame:
    """Return the share of each site's orders that have a valid service time."""
    return operations.service_time_coverage(
        *read_scoped_tables(Warehouse(spark, source), scope),
        _resolve_weekday_period(clock, period),
    )


def peak_bottleneck(
    spark: SparkSession,
    source: str,
    *,
    clock: Clock = CLOCK,
    scope: Scope = DEFAULT_SCOPE,
    period: PeriodSpec = DEFAULT_DAYS,
) -> DataFrame:
    """Report whether kitchens slow down in peak hours, overall and per site."""
    return operations.peak_bottleneck(
        *read_scoped_tables(Warehouse(spark, source), scope),
        _resolve_weekday_period(clock, period),
        clock,
    )


def approx_service_time_percentiles(
    spark: SparkSession,
    source: str,
    *,
    clock: Clock = CLOCK,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return the approximate median and 90th-percentile service time over all history, by store and month."""
    return operations.approx_service_time_percentiles(
        *read_scoped_tables(Warehouse(spark, source), scope), clock
    )

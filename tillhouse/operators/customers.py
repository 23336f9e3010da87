"""All-time customer analytics. Anonymous orders are excluded.

A store's walk-in account can hold a large share of all orders and skew the data, so nothing here
sorts or collects a customer's full order history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_contains,
    array_min,
    asc,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lag,
    length,
    lit,
    map_from_entries,
    max_by,
    min_by,
    sequence,
    struct,
    try_element_at,
    unix_micros,
    when,
    year,
    zeroifnull,
)
from pyspark.sql.functions import col

from tillhouse.clock import MICROS_PER_DAY, Clock
from tillhouse.functions.columns import first_matching_label, named
from tillhouse.functions.numbers import (
    MONEY_SUM,
    ONE_DECIMAL,
    money_sum,
    divide_half_up,
    divide_or_zero,
    sum_or_zero,
)
from tillhouse.operators.filters import filter_by_periods, is_valid
from tillhouse.operators.grouping import (
    with_overall_rows,
    desc_ordering,
    pad_missing_keys,
    top_k,
    top_k_per_group,
    global_window,
    attach_totals,
)

SECTIONS = ("frequency", "recency", "new_week")
LAPSE_DAYS = 30
NEWCOMER_DAYS = 30
# Shorter values are placeholders entered at the point of sale.
MIN_PHONE_LENGTH = 5


def _orders_with_customer(orders: DataFrame, clock: Clock) -> DataFrame:
    return filter_by_periods(orders, clock.all_time()).filter(isnotnull("customer_id"))


def _valid_customer_orders(orders: DataFrame, clock: Clock) -> DataFrame:
    return _orders_with_customer(orders, clock).filter(is_valid())


def profiles(orders: DataFrame, clock: Clock, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``orders``, ``spend``, ``first_at`` and ``last_at`` for each customer with a valid order.

    ``first_at`` is when the customer was first seen, so it also includes cancelled orders.
    """
    valid = is_valid()
    aggs = named(
        orders=count_if(valid),
        spend=F.sum(when(valid, col("total"))),
        first_at=F.min("created_at"),
        last_at=F.max(when(valid, col("created_at"))),
    )
    return (
        _orders_with_customer(orders, clock)
        .groupBy(*keys, "customer_id")
        .agg(*aggs)
        .filter(col("orders") > 0)
    )


def _is_repeat_customer() -> Column:
    return col("orders") >= 2


def is_lapsed(clock: Clock, lapse_days: int) -> Column:
    """Return a predicate matching repeat customers with no order in the last ``lapse_days`` days."""
    return _is_repeat_customer() & (col("last_at") < clock.days_ago(lapse_days))


def customer_kpis(
    profiles: DataFrame,
    clock: Clock,
    lapse_days: int = LAPSE_DAYS,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute customer count, repeat rate, new customers, mean spend and lapsed spend, one row per key."""
    customer_count = count("customer_id")
    repeat_count = count_if(_is_repeat_customer())
    lapsed = is_lapsed(clock, lapse_days)
    aggs = named(
        customers=customer_count,
        repeat_customers=repeat_count,
        repeat_pct=divide_or_zero(repeat_count * 100, customer_count, ONE_DECIMAL),
        new_30d=count_if(col("first_at") >= clock.days_ago(NEWCOMER_DAYS)),
        mean_spend=divide_or_zero(F.sum("spend"), customer_count, MONEY_SUM),
        lapsed=count_if(lapsed),
        lapsed_spend=money_sum("spend", lapsed),
    )
    return profiles.groupBy(*keys).agg(*aggs)


def customer_kpis_by_channel(
    orders: DataFrame, clock: Clock, lapse_days: int = LAPSE_DAYS
) -> DataFrame:
    """Compute ``customer_kpis`` overall and per channel, using only that channel's orders."""
    channel_profiles = profiles(
        with_overall_rows(orders, "channel"), clock, ["channel"]
    )
    return customer_kpis(
        pad_missing_keys(channel_profiles, "channel", orders),
        clock,
        lapse_days,
        ["channel"],
    )


def customer_segments(profiles: DataFrame, clock: Clock) -> DataFrame:
    """Count customers per ``section`` and ``label``, segmented by frequency, recency and first-order week."""
    order_count = col("orders")
    recency_buckets = {
        f"{days - 30}-{days}": col("last_at") >= clock.days_ago(days)
        for days in (30, 60, 90)
    }
    labels = named(
        frequency=first_matching_label(
            {"1": order_count == 1, "2-3": order_count <= 3, "4-6": order_count <= 6},
            "7+",
        ),
        recency=first_matching_label(recency_buckets, "90+"),
        new_week=clock.local_week("first_at").cast("string"),
    )
    segments = profiles.select(*labels).unpivot([], list(SECTIONS), "section", "label")
    return segments.groupBy("section", "label").agg(count("*").alias("customers"))


def reorder_cycles(
    orders: DataFrame, clock: Clock, last_order_no: int = 8
) -> DataFrame:
    """Compute mean days between consecutive orders, per ``order_no`` (starting at 2) and overall.

    A customer's gaps add up to the span from first to last order, so the overall mean needs no sort.
    """
    order_times = _valid_customer_orders(orders, clock).select(
        "customer_id", unix_micros("created_at").alias("micros")
    )

    def mean_days(micros_col: str, gap_count: Column) -> Column:
        decimal_type = "decimal(20,0)"
        return divide_half_up(
            F.sum(col(micros_col).cast(decimal_type)),
            gap_count.cast(decimal_type) * MICROS_PER_DAY,
            ONE_DECIMAL,
        )

    overall = (
        order_times.groupBy("customer_id")
        .agg(*named(span=F.max("micros") - F.min("micros"), gaps=count("*") - 1))
        .agg(mean_days("span", F.sum("gaps")).alias("overall_mean_days"))
    )
    prev_micros = lag("micros").over(Window.partitionBy("customer_id").orderBy("rank"))
    by_order_no = (
        top_k_per_group(order_times, ["customer_id"], last_order_no, [asc("micros")])
        .select(*named(order_no="rank", gap=col("micros") - prev_micros))
        .filter(col("order_no") > 1)
        .groupBy("order_no")
        .agg(*named(customers=count("*"), mean_days=mean_days("gap", count("*"))))
    )
    return attach_totals(by_order_no, overall)


def _with_contact(
    profiles: DataFrame, customers: DataFrame, phone_only: bool
) -> DataFrame:
    contacts = (
        customers.filter(length("phone") >= MIN_PHONE_LENGTH)
        if phone_only
        else customers
    )
    return contacts.select("customer_id", "customer_name", "phone").join(
        profiles, "customer_id"
    )


def top_customers(
    profiles: DataFrame,
    customers: DataFrame,
    clock: Clock,
    k: int = 15,
    phone_only: bool = False,
) -> DataFrame:
    """Return the top ``k`` customers by spend."""
    top_spenders = top_k(
        _with_contact(profiles, customers, phone_only),
        k,
        desc_ordering("spend", "customer_id"),
    )
    return top_spenders.withColumn("last_date", clock.local_date("last_at")).drop(
        "first_at", "last_at"
    )


def lapsed_customers(
    profiles: DataFrame,
    customers: DataFrame,
    clock: Clock,
    lapse_days: int = LAPSE_DAYS,
    k: int = 30,
    phone_only: bool = False,
) -> DataFrame:
    """Return the ``k`` highest-spending repeat customers with no order in the last ``lapse_days`` days."""
    lapsed = _with_contact(
        profiles.filter(is_lapsed(clock, lapse_days)), customers, phone_only
    )
    top_spenders = top_k(lapsed, k, desc_ordering("spend", "customer_id"))
    return top_spenders.withColumn("idle_days", clock.whole_days_since("last_at")).drop(
        "first_at", "last_at"
    )


def lapsed_summary(
    profiles: DataFrame,
    customers: DataFrame,
    clock: Clock,
    lapse_days: int = LAPSE_DAYS,
) -> DataFrame:
    """Return one row with the count of ``lapsed`` registered customers and their ``lapsed_spend``."""
    lapsed = profiles.filter(is_lapsed(clock, lapse_days)).join(
        customers.select("customer_id"), "customer_id"
    )
    return lapsed.agg(*named(lapsed=count("*"), lapsed_spend=money_sum("spend")))


def winback_digest(
    profiles: DataFrame, customers: DataFrame, clock: Clock, k: int = 5
) -> DataFrame:
    """Return the top ``k`` lapsed customers to contact, with totals for all lapsed customers on each row."""
    top_lapsed = lapsed_customers(profiles, customers, clock, k=k)
    return attach_totals(
        top_lapsed.select("rank", "customer_id", "customer_name", "idle_days", "spend"),
        lapsed_summary(profiles, customers, clock),
    )


def _assign_cohorts(
    orders: DataFrame, clock: Clock, keys: Sequence[str] = ()
) -> DataFrame:
    """Collect each customer's ``months`` with a valid order and use the earliest as the ``cohort``.

    The set is merged map-side and has one entry per calendar month, regardless of the order count.
    """
    months = collect_set(clock.local_month()).alias("months")
    customer_months = (
        _valid_customer_orders(orders, clock).groupBy(*keys, "customer_id").agg(months)
    )
    return customer_months.withColumn("cohort", array_min("months"))


def cohort_retention(orders: DataFrame, clock: Clock) -> DataFrame:
    """Compute the share of each monthly cohort that ordered in each later month; null for future months."""
    offset = (
        (year("month") - year("cohort")) * 12 + F.month("month") - F.month("cohort")
    )
    by_offset = map_from_entries(collect_list(struct(offset, "active")))
    month = add_months("cohort", "month_offset")
    active = when(
        month <= clock.month_start,
        zeroifnull(try_element_at("by_offset", "month_offset")),
    )
    retention_cols = named(
        cohort_size=col("by_offset")[0],
        active=active,
        pct=divide_half_up(active * 100, col("by_offset")[0], ONE_DECIMAL),
        is_current=month == clock.month_start,
    )
    return (
        _assign_cohorts(orders, clock)
        .select("cohort", explode("months").alias("month"))
        .groupBy("cohort", "month")
        .agg(count("*").alias("active"))
        .groupBy("cohort")
        .agg(*named(by_offset=by_offset, last_offset=F.max(offset)))
        .withColumn("widest", F.max("last_offset").over(global_window()))
        .withColumn("month_offset", explode(sequence(lit(0), "widest")))
        .select("cohort", "month_offset", *retention_cols)
    )


def month1_retention_trend(orders: DataFrame, clock: Clock) -> DataFrame:
    """Compare month-1 retention of the oldest and newest cohorts, overall and per brand."""
    retained_count = count_if(array_contains("months", add_months("cohort", 1)))
    trend_aggs = named(
        first_cohort=F.min("cohort"),
        first_pct=min_by("pct", "cohort"),
        last_cohort=F.max("cohort"),
        last_pct=max_by("pct", "cohort"),
    )
    return (
        _assign_cohorts(with_overall_rows(orders, "brand"), clock, ["brand"])
        .groupBy("brand", "cohort")
        .agg(
            *named(
                returned=retained_count,
                pct=divide_half_up(retained_count * 100, count("*"), ONE_DECIMAL),
            )
        )
        .filter(col("returned") > 0)
        .groupBy("brand")
        .agg(*trend_aggs)
        .filter(col("first_cohort") < col("last_cohort"))
        .withColumn("delta", (col("last_pct") - col("first_pct")).cast(ONE_DECIMAL))
    )


def approx_active_customers(
    orders: DataFrame, clock: Clock, sketch_bits: int = 14
) -> DataFrame:
    """Estimate distinct customers per brand and month with all subtotals; 14 bits give a 0.8% standard error.

    One HyperLogLog sketch is built per brand and month, and the subtotals merge those sketches.
    """
    sketches = (
        _valid_customer_orders(orders, clock)
        .groupBy("brand", clock.local_month().alias("month_start"))
        .agg(
            *named(orders=count("*"), sketch=hll_sketch_agg("customer_id", sketch_bits))
        )
    )
    approx_customers = zeroifnull(hll_sketch_estimate(hll_union_agg("sketch")))
    return (
        pad_missing_keys(
            with_overall_rows(with_overall_rows(sketches, "brand"), "month_start"),
            "brand",
        )
        .groupBy("brand", "month_start")
        .agg(*named(orders=sum_or_zero("orders"), customers=approx_customers))
    )

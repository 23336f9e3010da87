"""Supplier delivery and payment due dates, assuming all purchases are placed on the same weekday."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    collect_list,
    count,
    date_add,
    lit,
    negative,
    sort_array,
    split,
    struct,
)
from pyspark.sql.functions import col

from tillhouse.clock import DAY, Clock
from tillhouse.functions.columns import first_matching_label, named
from tillhouse.functions.numbers import MONEY_SUM
from tillhouse.operators.grouping import argmax_label, global_window

# Weekday names used in ``delivery_days``, starting on Monday. Any other value, such as 'all', means no restriction.
WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def payables_schedule(
    suppliers: DataFrame, clock: Clock, anchor: str = "mon"
) -> DataFrame:
    """Schedule each supplier's monthly budget as one bill, ordered on the first ``anchor`` weekday on or after today."""
    if anchor not in WEEKDAYS:
        raise ValueError(f"anchor must be one of {', '.join(WEEKDAYS)}, not {anchor!r}")
    anchor_index = WEEKDAYS.index(anchor)
    order_date = lit(clock.today + (anchor_index - clock.today.weekday()) % 7 * DAY)
    delivery_days = split("delivery_days", ",")
    lead_days = first_matching_label(
        {
            days: array_contains(delivery_days, WEEKDAYS[(anchor_index + days) % 7])
            for days in range(7)
        },
        0,
    )
    bill_columns = named(
        order_date=order_date,
        delivery_date=date_add(order_date, lead_days),
        due_date=date_add(order_date, lead_days + col("term_days")),
        amount="monthly_budget",
    )
    return suppliers.select("supplier_name", "category", *bill_columns)


def payables_concentration(schedule: DataFrame) -> DataFrame:
    """Aggregate bills by due date. ``clash`` flags the date with the highest total if it has more than one bill."""
    suppliers_by_amount = sort_array(
        collect_list(struct(negative("amount"), "supplier_name"))
    )["supplier_name"]
    is_peak = col("due_date") == argmax_label("due_date", "amount").over(
        global_window()
    )
    summary_columns = named(
        is_peak=is_peak,
        clash=is_peak & (col("bills") >= 2),
        month_total=F.sum("amount").over(global_window()).cast(MONEY_SUM),
    )
    return (
        schedule.groupBy("due_date")
        .agg(
            *named(
                amount=F.sum("amount"),
                bills=count("*"),
                supplier_names=array_join(suppliers_by_amount, ", "),
            )
        )
        .select("*", *summary_columns)
    )

"""Identity resolution: link a person's customer records across stores by phone number.

A single number, such as a switchboard's, may be shared by a large fraction of all customers. Person-level metrics
are therefore aggregated first, then joined back to customers with a skew-aware join that splits hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    when,
)
from pyspark.sql.functions import col

from tillhouse.clock import Clock
from tillhouse.functions.columns import named
from tillhouse.functions.numbers import money_sum, sum_or_zero
from tillhouse.operators.customers import is_lapsed
from tillhouse.operators.joins import skew_aware_join
from tillhouse.sources.files import staged

MIN_PHONE_DIGITS = 8


def link_customers_by_phone(customers: DataFrame) -> DataFrame:
    """Assign each customer a ``person_id``: the lowest customer id with the same valid phone number, or else its own id.

    Phone numbers are normalized to digits. Those that are too short or repeat a single digit are ignored as placeholders.
    """
    digits = regexp_replace("phone", "[^0-9]", "")
    is_valid_phone = (length(digits) >= MIN_PHONE_DIGITS) & (
        replace(digits, left(digits, lit(1))) != ""
    )
    customer_phones = customers.select(
        "customer_id", "store_id", when(is_valid_phone, digits).alias("number")
    )
    phone_groups = (
        customer_phones.dropna(subset="number")
        .groupBy("number")
        .agg(*named(first=F.min("customer_id"), n=count("*")))
    )
    linked = skew_aware_join(
        customer_phones,
        staged(phone_groups.filter(col("n") > 1)),
        ["number"],
        spread_by="customer_id",
    )
    return linked.select(
        "customer_id", coalesce("first", "customer_id").alias("person_id"), "store_id"
    )


def with_person_totals(
    links: DataFrame, profiles: DataFrame, clock: Clock, lapse_days: int
) -> DataFrame:
    """Return person-level store and valid order totals per customer, flagging lapsed customers who are active elsewhere."""
    customers = staged(links.join(profiles, "customer_id", "left"))
    person_aggs = named(
        person_stores=count_distinct("store_id"),
        person_orders=sum_or_zero("orders"),
        person_spend=money_sum("spend"),
        person_last_at=F.max("last_at"),
    )
    person_totals = staged(customers.groupBy("person_id").agg(*person_aggs))
    is_active_elsewhere = is_lapsed(clock, lapse_days) & (
        col("person_last_at") >= clock.days_ago(lapse_days)
    )
    return skew_aware_join(
        customers, person_totals, ["person_id"], spread_by="customer_id"
    ).select(
        "customer_id",
        *person_totals.columns,
        is_active_elsewhere.eqNullSafe(True).alias("active_elsewhere"),
    )

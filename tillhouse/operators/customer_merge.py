"""Upsert the customer table from order events. Customers are keyed per store, so one person at two stores is two rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    isnotnull,
    isnull,
    max_by,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.functions import col

from tillhouse.functions.columns import named, make_struct
from tillhouse.operators import feed_b
from tillhouse.operators.events import CUSTOMER_KEY, ORDER_KEY, version
from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.joins import skew_aware_join, filter_by_batch_keys, with_keys
from tillhouse.operators.numbering import reserve_ids

_CONTACT_COLUMNS = ["customer_name", "phone"]
_VERSION_COLUMNS = {field: f"{field}_version" for field in _CONTACT_COLUMNS}


def extract_contacts(snapshots: DataFrame, new_orders: DataFrame) -> DataFrame:
    """Extract contact details from every feed B sale and from the first event of each new order.

    Feed A repeats stale details when it re-polls an order, so its later events are ignored.
    """
    sale_contacts = snapshots.filter(col("feed") == feed_b.SALE).select(
        *CUSTOMER_KEY, *_CONTACT_COLUMNS, version().alias("version")
    )
    new_order_contacts = new_orders.select(
        *CUSTOMER_KEY, *_CONTACT_COLUMNS, col("opened").alias("version")
    )
    return sale_contacts.union(new_order_contacts).filter(
        isnotnull("source_customer_id")
    )


def merge_latest_contacts(
    contacts: DataFrame, customers: DataFrame, versions: DataFrame | None, max_id: int
) -> DataFrame:
    """Return the latest non-null value of each contact field for the customers in ``contacts``, with a ``changed`` flag.

    Each field has its own version column. Pass earlier results as ``versions`` so that a late or
    replayed event cannot overwrite a newer value.
    """
    existing = filter_by_batch_keys(customers, contacts, CUSTOMER_KEY).withColumn(
        "stored", struct(*_CONTACT_COLUMNS)
    )
    if versions is not None:
        stored_versions = filter_by_batch_keys(versions, contacts, CUSTOMER_KEY).select(
            *CUSTOMER_KEY, *_VERSION_COLUMNS.values()
        )
        existing = existing.join(stored_versions, CUSTOMER_KEY, "left")
    # A null version sorts before every event's version.
    latest_aggs = {
        field: F.max(
            when(isnotnull(field), make_struct(version=version_col, value=field))
        )
        for field, version_col in _VERSION_COLUMNS.items()
    }
    latest_versions = {
        version_col: col(field)["version"]
        for field, version_col in _VERSION_COLUMNS.items()
    }
    new_id = reserve_ids(CUSTOMER_KEY, isnull("customer_id").cast("int"), max_id)
    return (
        union_by_name(
            existing,
            contacts.withColumns(
                dict.fromkeys(_VERSION_COLUMNS.values(), col("version"))
            ),
        )
        .groupBy(*CUSTOMER_KEY)
        .agg(
            *named(
                customer_id=F.max("customer_id"), stored=F.max("stored"), **latest_aggs
            )
        )
        .withColumns(
            latest_versions | {field: col(field)["value"] for field in _CONTACT_COLUMNS}
        )
        .withColumn("changed", ~struct(*_CONTACT_COLUMNS).eqNullSafe(col("stored")))
        .withColumn("customer_id", coalesce("customer_id", new_id))
        .drop("stored")
    )


def get_diner_upserts(latest_contacts: DataFrame) -> DataFrame:
    """Return the ``diners`` rows to insert or update, given the output of ``merge_latest_contacts``."""
    return latest_contacts.filter("changed").select(
        "customer_id", *CUSTOMER_KEY, *_CONTACT_COLUMNS
    )


def with_customer_ids(changes: DataFrame, customers: DataFrame) -> DataFrame:
    """Fill in the missing ``customer_id`` of changed orders by joining on the customer key."""
    id_lookup = customers.select(*CUSTOMER_KEY, col("customer_id").alias("found_id"))
    joined = skew_aware_join(
        changes, id_lookup, CUSTOMER_KEY, spread_by="source_order_id"
    )
    return joined.withColumn("customer_id", coalesce("customer_id", "found_id")).drop(
        "found_id"
    )


def build_live_orders(snapshots: DataFrame, orders: DataFrame) -> DataFrame:
    """Reduce snapshots to one row per order: its first event's fields and version (``opened``), and its latest ``total``.

    ``is_new`` flags orders missing from the stored ``orders``; the rest carry their stored ids.
    """
    event_fields = struct(
        version().alias("opened"), "created_at", "source_customer_id", *_CONTACT_COLUMNS
    )
    stored_ids = with_keys(orders, snapshots, ORDER_KEY).select(
        *ORDER_KEY, "order_id", "customer_id"
    )
    return (
        snapshots.groupBy(*ORDER_KEY)
        .agg(*named(first=F.min(event_fields), total=max_by("total", version())))
        .join(stored_ids, ORDER_KEY, "left")
        .select(
            *stored_ids.columns, "first.*", "total", isnull("order_id").alias("is_new")
        )
    )


def aggregate_customer_orders(orders: DataFrame, customer_key: list[str]) -> DataFrame:
    """Compute order count, spend, and first and last order time per customer, including cancelled orders."""
    totals = named(
        orders=count("*"),
        spend=F.sum("total"),
        first_order_at=F.min("created_at"),
        last_order_at=F.max("created_at"),
    )
    return orders.dropna(subset=customer_key).groupBy(*customer_key).agg(*totals)


def customers_with_totals(
    customers: DataFrame, orders: DataFrame, live_orders: DataFrame
) -> DataFrame:
    """Return every customer with totals over the stored orders and the output of ``build_live_orders``.

    Totals are recomputed from the orders rather than incremented, so re-polls cannot inflate them.
    ``customers`` must already include the customers of the new orders, and ``live_orders`` their ``customer_id``.
    """
    latest_totals = live_orders.filter(~col("is_new")).select(
        "order_id", col("total").alias("last_total")
    )
    updated_orders = orders.join(latest_totals, "order_id", "left").withColumn(
        "total", coalesce("last_total", "total")
    )
    columns = ["customer_id", "total", "created_at"]
    totals = aggregate_customer_orders(
        updated_orders.select(*columns).union(
            live_orders.filter("is_new").select(*columns)
        ),
        ["customer_id"],
    )
    return (
        customers.select("customer_id", *CUSTOMER_KEY, *_CONTACT_COLUMNS)
        .join(totals, "customer_id", "left")
        .withColumns({name: zeroifnull(name) for name in ("orders", "spend")})
        .drop("customer_id")
    )

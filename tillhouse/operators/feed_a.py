"""Column mappings for feed A, the online ordering platform. Each payload is a full order with its item tree.

Each public function maps one section of the parsed payload, ``doc``, to the schema both feeds share.
The expressions are large and needed for every micro-batch, so they are built once and cached.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    concat_ws,
    exists,
    flatten,
    get,
    isnotnull,
    lit,
    regexp_count,
    sequence,
    size,
    transform,
    trim,
    when,
    zeroifnull,
)
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType

from tillhouse.functions.columns import make_struct
from tillhouse.functions.numbers import COORDINATE, MONEY
from tillhouse.functions.payload import (
    UNROUNDED,
    as_amount,
    as_code,
    as_int,
    as_lenient_amount,
    as_text,
    map_objects,
)
from tillhouse.functions.text import trim_to_null
from tillhouse.sources.schemas import FEED_ITEM, ORDER_LINES_SCHEMA, UNNESTED_PATH

LIVE, HISTORY = "polling", "backfill"
FEEDS = (LIVE, HISTORY)
SUMMED_COLUMNS = ("subtotal", "discount")


@cache
def head() -> dict[str, Column]:
    """Map the source order id and total."""
    return {
        "source_order_id": as_code(col("doc.id")),
        "total": zeroifnull(as_amount(col("doc.total"))),
    }


@cache
def customer() -> dict[str, Column]:
    """Map the customer id, name and phone number."""
    return {
        "source_customer_id": as_code(col("doc.customer.id")),
        "customer_name": as_text(col("doc.customer.name")),
        "phone": as_text(col("doc.customer.phone")),
    }


@cache
def details() -> dict[str, Column]:
    """Map status, channel, amounts and payment. The ``SUMMED_COLUMNS`` are null if they overflow ``MONEY``."""
    coupons = transform("doc.discounts.coupon_name", as_text)
    return {
        "status": as_text(col("doc.status")),
        "order_type": as_text(col("doc.order_type")),
        "channel": as_text(col("doc.sales_channel")),
        # A combo's price includes its children, so only top-level items are summed.
        "subtotal": _sum_amounts("doc.items.total_price"),
        "delivery_fee": zeroifnull(as_amount(col("doc.delivery_fee"))),
        "discount": _sum_amounts("doc.discounts.total"),
        "payment_method": as_text(get("doc.payments.payment_method", 0)),
        "coupon": get(F.filter(coupons, lambda coupon: coupon != ""), 0),
        "cancel_reason": as_text(col("doc.cancellation_reason")),
    }


@cache
def address() -> dict[str, Column]:
    """Map the delivery address; null if the payload has none."""
    raw_address = col("doc.delivery_address")
    lines = [
        as_text(raw_address[field])
        for field in ("street", "complement", "reference", "neighborhood")
    ]
    cleaned = make_struct(
        neighborhood=trim_to_null(lines[-1]),
        lat=as_lenient_amount(raw_address["latitude"], COORDINATE),
        lng=as_lenient_amount(raw_address["longitude"], COORDINATE),
        address_text=trim(concat_ws(" ", *lines)),
    )
    return {"address": when(raw_address.isNotNull(), cleaned)}


@cache
def items() -> dict[str, Column]:
    """Flatten the item tree breadth-first within each row.

    Each level starts a non-empty JSON array, so the number of such arrays bounds the depth. A recursive
    query would instead run one Spark job per level of the deepest order in the whole table.
    """
    has_children = exists("doc.items.items", isnotnull)
    max_depth = when(has_children, regexp_count("payload", lit(r"\[(?!\])"))).otherwise(
        1
    )

    def parse_children(node: Column) -> Column:
        prefix = concat(node["item"]["item_path"], lit("."))
        return _parse_item_nodes(
            node["children"].try_cast(ArrayType(FEED_ITEM)), prefix
        )

    def expand_level(state: Column, _depth: Column) -> Column:
        level = state["level"]
        parents = F.filter(level, lambda node: node["children"].isNotNull())
        next_state = make_struct(
            done=concat(state["done"], level["item"]),
            level=flatten(transform(parents, parse_children)),
        )
        return when(size(level) == 0, state).otherwise(next_state)

    initial_state = make_struct(
        done=array().cast(ORDER_LINES_SCHEMA),
        level=_parse_item_nodes(col("doc.items"), lit("")),
    )
    return {
        "items": aggregate(sequence(lit(1), max_depth), initial_state, expand_level)[
            "done"
        ]
    }


def _sum_amounts(array_column: str) -> Column:
    def add(acc: Column, amount: Column) -> Column:
        return (acc + zeroifnull(as_amount(amount, UNROUNDED))).try_cast(UNROUNDED)

    return aggregate(
        coalesce(array_column, array()), lit(0).cast(UNROUNDED), add
    ).try_cast(MONEY)


def _parse_item_nodes(entries: Column, path_prefix: Column) -> Column:
    """Convert each object in an item list to a struct of the parsed ``item`` and its unparsed ``children``."""

    def parse_node(entry: Column, place: Column) -> Column:
        item = make_struct(
            item_path=concat(
                path_prefix,
                coalesce(as_text(entry[UNNESTED_PATH]), place.cast("string")),
            ),
            source_item_id=as_code(entry["item_id"]),
            item_name=as_text(entry["name"]),
            category=as_text(entry["kind"]),
            quantity=as_int(entry["quantity"]),
            unit_price=as_amount(entry["unit_price"]),
            total=as_amount(entry["total_price"]),
            addons=map_objects(entry["options"], _parse_addon),
        )
        return make_struct(item=item, children=entry["items"])

    return map_objects(entries, parse_node)


def _parse_addon(option: Column, place: Column) -> Column:
    # An explicit JSON null is a non-null variant, so only a missing unit price falls back to the total.
    price = as_amount(coalesce(option["unit_price"], option["total_price"]))
    return make_struct(
        addon_position=place,
        addon_name=as_text(option["name"]),
        quantity=as_int(option["quantity"]),
        price=price,
    )

"""Column mappings for feed B, the point of sale. A sale and its item list arrive as separate payloads using POS codes.

Each mapping function maps one section of the parsed payload, ``doc``, to the schema both feeds
share. The feed does not limit string lengths, so strings are truncated to the target column widths.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    lower,
    substring,
    try_variant_get,
    when,
    zeroifnull,
)
from pyspark.sql.functions import col

from tillhouse.functions.columns import make_struct
from tillhouse.functions.numbers import MONEY
from tillhouse.functions.payload import as_amount, as_code, as_int, as_text, map_objects
from tillhouse.functions.text import null_if_empty
from tillhouse.operators.lookups import with_rule_mapping

SALE, ITEM_LIST = "pos_sale", "pos_items"
FEEDS = (SALE, ITEM_LIST)

# Channel code for direct sales, which have no partner.
OWN_CHANNEL = "POS"

# The widths of the stored columns, in characters.
CODE_WIDTH = 30
SHORT_WIDTH = 50
NAME_WIDTH = 150
PLACE_WIDTH = 200
REASON_WIDTH = 500


@cache
def head() -> dict[str, Column]:
    """Map the source order id and total."""
    return {
        "source_order_id": _truncate(as_code(col("doc.id_sale")), SHORT_WIDTH),
        "total": _amount_or_zero(col("doc.total_amount")),
    }


@cache
def customer() -> dict[str, Column]:
    """Map the customer id, name and first phone number."""
    return {
        "source_customer_id": _truncate(
            as_code(col("doc.customer.id_customer")), SHORT_WIDTH
        ),
        "customer_name": _truncate(as_text(col("doc.customer.name")), NAME_WIDTH),
        "phone": _truncate(
            as_text(try_variant_get("doc.customer.phone", "$[0]", "variant")),
            SHORT_WIDTH,
        ),
    }


@cache
def details() -> dict[str, Column]:
    """Map amounts, payment and district, plus the raw codes that ``translate_codes`` converts to canonical values."""
    return {
        "status": as_code(col("doc.canceled")),
        "order_type": as_code(col("doc.id_sale_type")),
        "channel": coalesce(
            null_if_empty(as_code(col("doc.partner_sale.desc_partner_sale"))),
            lit(OWN_CHANNEL),
        ),
        "subtotal": _amount_or_zero(col("doc.total_amount_items")),
        "delivery_fee": _amount_or_zero(col("doc.delivery.delivery_fee")),
        "discount": _amount_or_zero(col("doc.total_discount")),
        "payment_method": _truncate(
            as_text(get("doc.payments.desc_store_payment_type", 0)), SHORT_WIDTH
        ),
        "coupon": _truncate(as_text(col("doc.discount_coupon")), SHORT_WIDTH),
        "cancel_reason": _truncate(as_text(col("doc.discount_reason")), REASON_WIDTH),
        "neighborhood": _truncate(as_text(col("doc.delivery.district")), PLACE_WIDTH),
    }


@cache
def items() -> dict[str, Column]:
    """Map the items and their choices, skipping deleted entries. Positions still count deleted entries."""
    return {"items": map_objects(col("doc.items"), _parse_item)}


def translate_codes(snapshots: DataFrame, rules: DataFrame) -> DataFrame:
    """Replace the status, type and channel codes of sales with canonical values; other rows pass through.

    The feed uses one free-text reason field for both discounts and cancellations, so it is kept only
    for cancelled sales.
    """
    defaults = {
        "status": lit("closed"),
        "order_type": lit("delivery"),
        "channel": lower("channel"),
    }
    mapped = snapshots
    for name in defaults:
        mapped = with_rule_mapping(mapped, rules, name, name, f"{name}_term")
    translated = {
        name: _truncate(coalesce(f"{name}_term", default), CODE_WIDTH)
        for name, default in defaults.items()
    }
    translated["cancel_reason"] = when(
        col("status_term") == "canceled", col("cancel_reason")
    )
    is_sale = col("feed") == SALE
    sale_updates = {
        name: when(is_sale, value).otherwise(col(name))
        for name, value in translated.items()
    }
    return mapped.withColumns(sale_updates).select(*snapshots.columns)


def _truncate(text: Column, width: int) -> Column:
    return substring(text, 1, width)


def _amount_or_zero(field: Column) -> Column:
    return zeroifnull(as_amount(field))


def _null_if_deleted(entry: Column, value: Column) -> Column:
    return when(~as_text(entry["deleted"]).eqNullSafe("S"), value)


def _parse_item(line: Column, place: Column) -> Column:
    raw_quantity = as_int(line["quantity"])
    quantity = when(raw_quantity != 0, raw_quantity).otherwise(1)
    unit_price = _amount_or_zero(line["unit_price"])
    item = make_struct(
        item_path=place.cast("string"),
        source_item_id=_truncate(as_code(line["id_sale_item"]), SHORT_WIDTH),
        item_name=_truncate(as_text(line["desc_sale_item"]), NAME_WIDTH),
        category=lit(None).cast("string"),
        quantity=quantity,
        unit_price=unit_price,
        total=(quantity * unit_price).try_cast(MONEY),
        addons=map_objects(line["choices"], _parse_addon),
    )
    return _null_if_deleted(line, item)


def _parse_addon(choice: Column, place: Column) -> Column:
    addon = make_struct(
        addon_position=place,
        addon_name=as_text(choice["desc_sale_item_choice"]),
        quantity=lit(1),
        price=_amount_or_zero(choice["aditional_price"]),
    )
    return _null_if_deleted(choice, addon)

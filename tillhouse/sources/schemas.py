"""Declared schemas of the input tables and of the JSON payloads inside them."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    left,
    length,
    pmod,
    posexplode,
    shiftright,
    trunc,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType, VariantType

from tillhouse.clock import utc_date

TABLE_SCHEMAS = {
    "feed_events": "event_id bigint, store_code string, feed string, payload string, received_at timestamp",
    "api_posts": "post_id bigint, route string, payload string, received_at timestamp",
    "food_orders": """
        order_id bigint, store_id bigint, source_order_id string, customer_id bigint,
        status string, order_type string, channel string,
        subtotal decimal(12,2), delivery_fee decimal(12,2), discount decimal(12,2), total decimal(12,2),
        payment_method string, coupon string, created_at timestamp, completed_at timestamp,
        cancel_reason string, brand string, site string,
        neighborhood string, lat decimal(10,7), lng decimal(10,7), address_text string""",
    "order_items": """
        item_id bigint, order_id bigint, source_item_id string, item_name string, category string,
        quantity int, unit_price decimal(12,2), total decimal(12,2),
        addons array<struct<addon_name string, quantity int, price decimal(12,2)>>""",
    "diners": "customer_id bigint, store_id bigint, source_customer_id string, customer_name string, phone string",
    "invoices": """
        invoice_id bigint, supplier_name string, invoice_no string, issued_on date,
        amount decimal(12,2), due_on date, recorded_at timestamp""",
    "stores": "store_id bigint, store_code string, brand string, site string, platform string",
    "lookup_rules": "kind string, match_text string, maps_to string",
    "shop_settings": "kind string, subject string, amount decimal(13,3), updated_at timestamp",
    "revenue_goals": "goal_month date, brand string, goal decimal(12,2), updated_at timestamp",
    "recipes": "product string, ingredient string, quantity decimal(10,3), uom string",
    "food_suppliers": """
        supplier_name string, delivery_days string, term_days int, monthly_budget decimal(12,2),
        category string, updated_at timestamp""",
}

# Parsed line items from either feed. ``item_path`` is the item's position in the combo tree, such as "2.0".
ORDER_LINES_SCHEMA = """array<struct<
    item_path string, source_item_id string, item_name string, category string,
    quantity int, unit_price decimal(12,2), total decimal(12,2),
    addons array<struct<addon_position int, addon_name string, quantity int, price decimal(12,2)>>>>"""

ORDER_MONTH = "created_month"
ORDER_BLOCK = "order_block"
ORDER_RANGE = "order_range"
CUSTOMER_RANGE = "customer_range"
# The bucket count depends on the table size, so input rows must already include these two columns.
KEY_BUCKET, KEY_HASH = "key_bucket", "key_hash"


def _id_range_bucket(name: str) -> Column:
    """Hash an ID prefix into one of 1,024 buckets. Platform IDs are sequential, so a batch's IDs share a prefix."""
    return pmod(xxhash64(left(name, length(name) - 4)), 1_024)


# Maps each partition column to its source column and the function that derives it.
PARTITION_COLUMNS: dict[str, tuple[str, Callable[[str], Column]]] = {
    ORDER_MONTH: ("created_at", lambda name: trunc(utc_date(name), "month")),
    ORDER_BLOCK: ("order_id", lambda name: shiftright(name, 22)),
    ORDER_RANGE: ("source_order_id", _id_range_bucket),
    CUSTOMER_RANGE: ("source_customer_id", _id_range_bucket),
    KEY_BUCKET: (KEY_BUCKET, col),
}
# For tables used in key lookups, maps the partition column to the sort column of their files.
LOOKUP_COLUMNS = {
    ORDER_RANGE: "source_order_id",
    CUSTOMER_RANGE: "source_customer_id",
    KEY_BUCKET: KEY_HASH,
}
_PARTITIONED_TABLES = {
    ORDER_MONTH: ["food_orders"],
    ORDER_BLOCK: ["order_items", "order_addons"],
    ORDER_RANGE: ["*_digests", "logged_addresses", "reserved_orders"],
    CUSTOMER_RANGE: ["diners", "contact_versions", "customer_totals"],
    KEY_BUCKET: ["orders_by_key", "diners_by_id"],
}


def partition_columns(table_name: str) -> dict[str, Column]:
    """Return the table's derived partition column, if any. The column is present from the first write onward."""
    return {
        column: derive(source_column)
        for column, (source_column, derive) in PARTITION_COLUMNS.items()
        if any(
            fnmatchcase(table_name, pattern) for pattern in _PARTITIONED_TABLES[column]
        )
    }


def flatten_addons(items_df: DataFrame) -> DataFrame:
    """Explode the add-ons nested in ``order_items`` into the ``order_addons`` table, one row per add-on."""
    exploded_df = items_df.select(
        "item_id", "order_id", posexplode("addons").alias("addon_position", "addon")
    )
    return exploded_df.select("item_id", "order_id", "addon_position", "addon.*")


def _json_object_schema(
    scalar_fields: str = "", **nested_fields: DataType
) -> StructType:
    """Build a JSON object schema. Scalar fields stay variants until ``functions.payload`` validates their type."""
    fields = dict.fromkeys(scalar_fields.split(), VariantType()) | nested_fields
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


# Field holding the path of each item in a flattened combo. The random name cannot collide with a payload field.
UNNESTED_PATH = f"path_{uuid.uuid4().hex}"
# Schemas cannot be recursive, so child items stay variants and are cast level by level.
FEED_ITEM = _json_object_schema(
    f"quantity unit_price item_id name kind total_price items id_sale_item desc_sale_item deleted {UNNESTED_PATH}",
    options=ArrayType(_json_object_schema("name quantity unit_price total_price")),
    # "aditional_price" is how feed B spells the field.
    choices=ArrayType(
        _json_object_schema("desc_sale_item_choice aditional_price deleted")
    ),
)

# Each payload sub-schema covers both feeds, so a mixed log is parsed in a single pass.
FEED_HEAD = _json_object_schema("id id_sale total total_amount created_at updated_at")
FEED_CUSTOMER = _json_object_schema(
    customer=_json_object_schema("id id_customer name phone")
)
FEED_DETAILS = _json_object_schema(
    """status order_type sales_channel cancellation_reason delivery_fee
    canceled id_sale_type total_amount_items total_discount discount_coupon discount_reason""",
    payments=ArrayType(_json_object_schema("payment_method desc_store_payment_type")),
    discounts=ArrayType(_json_object_schema("total coupon_name")),
    partner_sale=_json_object_schema("desc_partner_sale"),
    delivery=_json_object_schema("delivery_fee district"),
    items=ArrayType(FEED_ITEM),
)
FEED_ADDRESS = _json_object_schema(
    delivery_address=_json_object_schema(
        "street complement reference neighborhood latitude longitude"
    )
)
FEED_ITEMS = _json_object_schema(items=ArrayType(FEED_ITEM))
# Monetary fields across both feeds.
FEED_AMOUNTS = "total total_amount total_amount_items total_discount delivery_fee unit_price total_price aditional_price".split()

SETTING_POST = _json_object_schema("name amount")
SUPPLIER_POST = _json_object_schema(
    "name delivery_days category term_days monthly_budget"
)
INVOICE_POST = _json_object_schema(
    "invoice_id supplier_name invoice_no amount issued_on due_on"
)
COST_SHEET_POST = _json_object_schema(rows=ArrayType(SETTING_POST))
RULE_SHEET_POST = _json_object_schema(
    rows=ArrayType(_json_object_schema("kind match_text maps_to"))
)
SUPPLIER_LINK_POST = _json_object_schema("name supplier_name")

_CHAT_MESSAGE = _json_object_schema(
    "contextInfo",
    key=_json_object_schema("remoteJid fromMe"),
    message=_json_object_schema(
        "conversation", extendedTextMessage=_json_object_schema("text contextInfo")
    ),
)
CHAT_POST = _json_object_schema(
    data=_CHAT_MESSAGE, body=_json_object_schema(data=_CHAT_MESSAGE)
)

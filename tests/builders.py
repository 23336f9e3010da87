"""Test data builders. All stores, people, addresses and messages in the tests are synthetic."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.plans.defaults import CLOCK
from tillhouse.sources.schemas import TABLE_SCHEMAS

# Wednesday 17 July 2024, 21:30 store local time.
NOW = CLOCK.as_of

_ids = count(1_000)


def time_ago(**span: float) -> datetime:
    return NOW - timedelta(**span)


def to_money(amount: float | str | None) -> Decimal | None:
    return None if amount is None else Decimal(str(amount))


def make_order(total: float = 10, discount: float = 0, **columns) -> dict:
    order_id = columns.get("order_id", next(_ids))
    amounts = {
        "total": to_money(total),
        "subtotal": to_money(total),
        "discount": to_money(discount),
        "delivery_fee": to_money(0),
    }
    defaults = {
        "order_id": order_id,
        "store_id": 1,
        "source_order_id": str(order_id),
        "status": "closed",
    }
    return defaults | amounts | {"created_at": time_ago(hours=2)} | columns


def make_item(
    order_id: int,
    name: str | None,
    quantity: int | None = 1,
    total: float | None = 10,
    **columns,
) -> dict:
    line_item = {
        "item_id": next(_ids),
        "order_id": order_id,
        "item_name": name,
        "quantity": quantity,
        "total": to_money(total),
    }
    return line_item | columns


def make_rule(kind: str, match_text: str, maps_to: str) -> dict:
    return {"kind": kind, "match_text": match_text, "maps_to": maps_to}


def make_setting(
    kind: str,
    subject: str,
    amount: float | None = None,
    updated_at: datetime | None = None,
) -> dict:
    return {
        "kind": kind,
        "subject": subject,
        "amount": to_money(amount),
        "updated_at": updated_at,
    }


def make_recipe(
    product: str, ingredient: str, quantity: float, uom: str = "kg"
) -> dict:
    return {
        "product": product,
        "ingredient": ingredient,
        "quantity": to_money(quantity),
        "uom": uom,
    }


def make_supplier(
    name: str, delivery_days: str = "all", term_days: int = 30, budget: float = 100
) -> dict:
    terms = {
        "delivery_days": delivery_days,
        "term_days": term_days,
        "monthly_budget": to_money(budget),
    }
    return {"supplier_name": name} | terms


def _serialize_payload(payload: dict | str | None) -> str | None:
    return json.dumps(payload) if isinstance(payload, dict) else payload


def make_event(
    feed: str | None, payload: dict | str, minute: float = 0, **columns
) -> dict:
    """Build an event for the store that uses ``feed``, received ``minute`` minutes after ``NOW`` minus 7 days."""
    store_code = "B2" if feed and feed.startswith("pos") else "A1"
    metadata = {
        "event_id": next(_ids),
        "received_at": time_ago(days=7, minutes=-minute),
    }
    return (
        metadata
        | {
            "store_code": store_code,
            "feed": feed,
            "payload": _serialize_payload(payload),
        }
        | columns
    )


def make_post(
    route: str, payload: dict | str | None, minute: float = 0, **columns
) -> dict:
    metadata = {"post_id": next(_ids), "received_at": time_ago(days=7, minutes=-minute)}
    return metadata | {"route": route, "payload": _serialize_payload(payload)} | columns


STORES = [
    {
        "store_id": 1,
        "store_code": "A1",
        "brand": "Grill",
        "site": "North",
        "platform": "feed_a",
    },
    {
        "store_id": 2,
        "store_code": "B2",
        "brand": "Diner",
        "site": "South",
        "platform": "feed_b",
    },
]
RULES = [
    make_rule("status", "S", "canceled"),
    make_rule("order_type", "2", "takeout"),
    make_rule("channel", "POS", "counter"),
    make_rule("brand", "%taco%", "Cantina"),
    make_rule("region", "%oak park%", "Oak Park"),
]


def _to_arrow_table(schema: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(schema: str, rows: Iterable[tuple]) -> DataFrame:
    names = StructType.fromDDL(schema).names
    return SparkSession.active().createDataFrame(
        _to_arrow_table(schema, (dict(zip(names, row, strict=True)) for row in rows))
    )


def table(name: str, rows: Iterable[dict] = ()) -> DataFrame:
    """Build a DataFrame with the schema of the named source table. Omitted columns are null."""
    return SparkSession.active().createDataFrame(
        _to_arrow_table(TABLE_SCHEMAS[name], rows)
    )


def append_source_file(source: Path | str, name: str, rows: Iterable[dict]) -> None:
    """Append the rows to a source table as a new Parquet file."""
    table_dir = Path(source) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(TABLE_SCHEMAS[name], rows), table_dir / f"{next(_ids)}.parquet"
    )


def write_source(folder: Path, **tables: Iterable[dict]) -> str:
    rows_by_table = {"stores": STORES, "lookup_rules": RULES} | tables
    for name in TABLE_SCHEMAS:
        append_source_file(folder, name, rows_by_table.get(name, []))
    return str(folder)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, converting the naive local timestamps that ``collect`` returns to UTC-aware ones."""

    def to_utc(value: object) -> object:
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    return [
        {name: to_utc(value) for name, value in row.asDict(recursive=True).items()}
        for row in df.collect()
    ]


def collect_single_row(df: DataFrame) -> dict:
    (row,) = collect_dicts(df)
    return row


def collect_by_key(df: DataFrame, key_cols: str, value_cols: str) -> dict:
    """Collect a dict mapping ``key_cols`` to ``value_cols`` (space-separated names). Keys must be unique."""

    def project(row: dict, column_names: str) -> object:
        values = tuple(row[name] for name in column_names.split())
        return values if len(values) > 1 else values[0]

    pairs = [
        (project(row, key_cols), project(row, value_cols)) for row in collect_dicts(df)
    ]
    assert len(dict(pairs)) == len(pairs), f"{key_cols} repeats"
    return dict(pairs)


def row_multiset(df: DataFrame) -> Counter:
    """Collect rows as a multiset, for comparisons that ignore row and column order."""
    return Counter(repr(sorted(row.items())) for row in collect_dicts(df))

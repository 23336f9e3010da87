"""Tests for order lookup by key: results, read cost, and the loads that share the lookup tables."""

from contextlib import ExitStack, contextmanager
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from tests.builders import (
    time_ago,
    row_multiset,
    make_df,
    make_item,
    collect_by_key,
    append_source_file,
    to_money,
    make_order,
    table,
    write_source,
)
from tests.test_loads import (
    assert_key_integrity,
    read_facts,
    pos_items_event,
    polling_event,
    pos_sale_event,
)
from tillhouse import Warehouse
from tillhouse.operators import joins, order_merge
from tillhouse.plans import cycles, enrichment, filing
from tillhouse.plans.housekeeping import compact_tables
from tillhouse.plans.lookup import order_lookup
from tillhouse.session import setting
from tillhouse.streaming.orders import stream_order_upsert


def keys(*pairs):
    return make_df("store_id bigint, source_order_id string", pairs)


def assert_lookup_tables_current(spark, target):
    warehouse = Warehouse(spark, target)
    for lookup_table in (filing.ORDERS, filing.DINERS):
        expected = lookup_table.build(*warehouse.read(*lookup_table.sources)).drop(
            "created_month", "customer_range"
        )
        assert lookup_table.is_current(warehouse)
        assert row_multiset(
            warehouse[lookup_table.name].select(expected.columns)
        ) == row_multiset(expected)


@pytest.mark.parametrize("max_pushed_keys", [1_000, 1])
def test_lookup_returns_one_row_per_key_with_or_without_pushdown(
    spark, source, monkeypatch, max_pushed_keys
):
    monkeypatch.setattr(joins, "MAX_PUSHED_KEYS", max_pushed_keys)
    addons = [{"addon_name": "Lime"}, {"addon_name": None}]
    folder = source(
        food_orders=[
            make_order(order_id=1, customer_id=5),
            make_order(order_id=9, source_order_id="1"),
            make_order(order_id=2),
        ],
        order_items=[
            make_item(1, "Pie", total=2.5, addons=addons),
            make_item(1, None, total=None),
            make_item(9, "Twin"),
        ],
        diners=[
            {
                "customer_id": 5,
                "store_id": 1,
                "source_customer_id": "5",
                "customer_name": "Five",
            }
        ],
    )
    keys_df = keys((1, "1"), (1, "1"), (1, "2"), (2, "1"), (1, "01"), (None, "1"))
    result_df = order_lookup(spark, folder, keys=keys_df, rows_per_bucket=1)
    assert collect_by_key(
        result_df,
        "store_id source_order_id",
        "found order_id customer_name item_rows item_total addon_rows",
    ) == {
        (1, "1"): (True, 1, "Five", 2, to_money(2.5), 2),
        (1, "2"): (True, 2, None, 0, 0, 0),
        **dict.fromkeys([(2, "1"), (1, "01"), (None, "1")], (False, *[None] * 5)),
    }


def test_lookup_table_refresh_writes_only_new_and_changed_orders(spark, source, target):
    folder = source(
        food_orders=[
            make_order(order_id=n, address_text="Oak Park" if n == 1 else None)
            for n in range(1, 30)
        ]
    )
    order_lookup(spark, folder, target)
    initial_files = set(Path(target, "orders_by_key").rglob("*.parquet"))
    order_lookup(spark, folder, target)
    assert Warehouse(spark, target).manifest.version == 1, "a current copy is only read"

    append_source_file(folder, "food_orders", [make_order(order_id=30)])
    enrichment.region_reclassify(spark, folder, target)
    assert collect_by_key(
        order_lookup(spark, folder, target, keys=keys((1, "30"))), "order_id", "found"
    ) == {30: True}
    appended_df = spark.read.parquet(
        *map(str, set(Path(target, "orders_by_key").rglob("*.parquet")) - initial_files)
    )
    assert collect_by_key(appended_df, "order_id", "region") == {
        1: "Oak Park",
        30: None,
    }


def test_loads_using_lookup_tables_match_full_scan_and_keep_them_current(
    spark, source, tmp_path, monkeypatch
):
    folder = source(
        food_orders=[
            make_order(order_id=1),
            make_order(order_id=2),
            make_order(order_id=3, store_id=2),
        ],
        order_items=[make_item(1, "Pie"), make_item(2, "Pie")],
    )
    lookup_target = str(tmp_path / "filed")
    scan_target = str(tmp_path / "scanned")
    order_lookup(spark, folder, lookup_target, rows_per_bucket=1)
    batches = (
        [
            polling_event(1, 5, "Taco", total=3),
            polling_event(2, 5),
            polling_event(4, 5, "Soup", customer={"id": 7}),
            pos_items_event(3, 1, "Flan"),
        ],
        [
            polling_event(4, 1, created_at="2024-01-01T12:00Z"),
            polling_event(1, 6, "Tea", total=3),
            pos_sale_event(3, 2, canceled="S"),
        ],
    )
    monkeypatch.setattr(joins, "MIN_BYTES_TO_SKIP", 0)
    for batch in batches:
        append_source_file(folder, "feed_events", batch)
        for target in (lookup_target, scan_target):
            cycles.incremental_sync(spark, folder, target, cutoffs=())
    assert read_facts(spark, lookup_target) == read_facts(spark, scan_target)
    compact_tables(spark, lookup_target)
    assert_lookup_tables_current(spark, lookup_target)
    assert_key_integrity(spark, lookup_target)


def test_stream_builds_lookup_tables_for_large_history(
    spark, source, target, monkeypatch
):
    monkeypatch.setattr(filing, "MIN_BYTES_TO_FILE", 1)
    monkeypatch.setattr(order_merge, "stored_orders_named", None)
    folder = source(
        food_orders=[make_order(order_id=1)],
        feed_events=[polling_event(1, 0, "Tea", total=3), polling_event(2, 0)],
    )
    assert collect_by_key(
        stream_order_upsert(spark, folder, target), "source_order_id", "total"
    ) == {"1": 3, "2": 0}
    assert_lookup_tables_current(spark, target)


@contextmanager
def bytes_read(spark):
    """Yield a one-element list that, on exit, holds the number of bytes read from files inside the block.

    Hadoop does not count vectored reads, and its read-ahead and checksums would mask data skipping in small files.
    """
    conf_overrides = {
        "parquet.hadoop.vectored.io.enabled": "false",
        "io.file.buffer.size": "256",
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }

    def get_total_bytes_read():
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    byte_count = [-get_total_bytes_read()]
    with ExitStack() as stack:
        for name, value in conf_overrides.items():
            stack.enter_context(setting(spark, name, value))
        yield byte_count
    byte_count[0] += get_total_bytes_read()


def write_order_history(spark, folder, count):
    """Write a source with ``count`` synthetic single-item orders and return its path."""
    source, row_id = write_source(folder), col("id")
    hashed_id = xxhash64(row_id).cast("string")
    table_specs = {
        "food_orders": (
            make_order(),
            {"order_id": row_id, "source_order_id": hashed_id},
        ),
        "order_items": (
            make_item(0, "Pie"),
            {"order_id": row_id, "item_id": row_id, "source_item_id": hashed_id},
        ),
    }
    for name, (row, overrides) in table_specs.items():
        constants = {
            field.name: lit(row.get(field.name)).cast(field.dataType)
            for field in table(name).schema
        }
        df = spark.range(0, count, 1, 4).withColumns(constants | overrides).drop("id")
        df.write.parquet(f"{source}/{name}.parquet", mode="append")
    return source


def test_incremental_sync_reads_under_twice_the_bytes_at_10x_history(spark, tmp_path):
    ids = [
        source_id
        for (source_id,) in spark.range(100)
        .select(xxhash64("id").cast("string"))
        .collect()
    ]
    bytes_per_run = []
    for count in (200_000, 2_000_000):
        source = write_order_history(spark, tmp_path / f"source-{count}", count)
        target = str(tmp_path / f"target-{count}")
        order_lookup(spark, source, target)
        append_source_file(
            source,
            "feed_events",
            [
                polling_event(n, 0, "Soup", created_at=time_ago(days=1).isoformat())
                for n in ids
            ],
        )
        with bytes_read(spark) as byte_count:
            changes_df = cycles.incremental_sync(spark, source, target, cutoffs=())
        assert collect_by_key(
            changes_df, "source_order_id", "change_kind"
        ) == dict.fromkeys(ids, "updated")
        bytes_per_run += byte_count
    assert bytes_per_run[1] < 2 * bytes_per_run[0]

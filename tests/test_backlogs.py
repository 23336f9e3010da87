"""Test that for batches too large to broadcast, cost scales with batch size: stored history is neither copied nor shuffled."""

import json
from contextlib import contextmanager
from itertools import takewhile

import pytest
from pyspark.sql.functions import lit

from tests.builders import (
    time_ago,
    make_item,
    collect_by_key,
    append_source_file,
    make_order,
)
from tests.test_loads import pos_items_event, polling_event, pos_sale_event
from tests.test_lookup import assert_lookup_tables_current, write_order_history
from tillhouse import Warehouse
from tillhouse.operators import joins
from tillhouse.plans import cycles, enrichment, filing, ingestion
from tillhouse.session import setting
from tillhouse.sources import files, warehouse
from tillhouse.streaming.alerts import live_watchdog
from tillhouse.streaming.landing import raw_log_to_regions
from tillhouse.streaming.orders import stream_order_upsert
from tillhouse.streaming.paged import paged_feed_load

STORED_ROW_COUNT = 50_000


@pytest.fixture
def folder(spark, tmp_path, monkeypatch):
    """Yield a source folder with a large history and an order '1' in each store, with limits that make every batch a backlog."""
    monkeypatch.setattr(filing, "MIN_BYTES_TO_FILE", 1)
    monkeypatch.setattr(filing, "BACKLOG_BYTES", 1, raising=False)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    source = write_order_history(spark, tmp_path / "source", STORED_ROW_COUNT)
    append_source_file(
        source,
        "food_orders",
        [
            make_order(order_id=STORED_ROW_COUNT + n, store_id=n, source_order_id="1")
            for n in (1, 2)
        ],
    )
    append_source_file(
        source,
        "food_orders",
        [make_order(order_id=-1, store_id=2, source_order_id="2")],
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        original = Warehouse.original
        small_tables = ("stores", "lookup_rules", "shop_settings")

        def read_with_broadcast_hint(tables, name):
            return (
                original(tables, name).hint("broadcast")
                if name in small_tables
                else original(tables, name)
            )

        monkeypatch.setattr(Warehouse, "original", read_with_broadcast_hint)
        yield source


@contextmanager
def shuffles_under(spark, rows):
    """Assert that the stages run inside the block write fewer than ``rows`` shuffle records in total."""
    context = spark.sparkContext._jsc.sc()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)

    def iter_stages_newest_first():
        context.listenerBus().waitUntilEmpty()
        stages = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    last_stage_id = next((stage.stageId() for stage in iter_stages_newest_first()), -1)
    yield
    new_stages = takewhile(
        lambda stage: stage.stageId() > last_stage_id, iter_stages_newest_first()
    )
    assert sum(stage.shuffleWriteRecords() for stage in new_stages) < rows


def has_lookup_tables(spark, target):
    return filing.ORDERS.name in Warehouse(spark, target).manifest.tables


def test_lookup_tables_are_built_for_first_small_batch_but_not_for_backlog(
    spark, source, target, monkeypatch
):
    monkeypatch.setattr(filing, "MIN_BYTES_TO_FILE", 1)
    monkeypatch.setattr(filing, "BACKLOG_BYTES", 10_000, raising=False)
    backlog = [polling_event(n, n) for n in range(1_000)]
    folder = source(
        food_orders=[make_order(order_id=1)],
        order_items=[make_item(1, "Pie")],
        feed_events=backlog,
    )
    for _ in range(2):
        assert ingestion.feed_a_sync(spark, folder, target).count() == 1_000
        assert not has_lookup_tables(spark, target)

    append_source_file(folder, "feed_events", [polling_event(1, 5, "Tea", total=3)])
    assert (
        collect_by_key(
            ingestion.feed_a_sync(spark, folder, target), "source_order_id", "total"
        )["1"]
        == 3
    )
    assert_lookup_tables_current(spark, target)


def test_sync_shuffles_only_orders_and_items_in_batch(spark, folder, target):
    append_source_file(
        folder,
        "feed_events",
        [
            pos_sale_event(1, 0, canceled="S"),
            pos_sale_event(2, 0),
            pos_sale_event(3, 0),
            pos_items_event(1, 1, "Flan"),
        ],
    )
    with shuffles_under(spark, STORED_ROW_COUNT / 10):
        orders = ingestion.feed_b_sync(spark, folder, target)
    statuses = collect_by_key(
        orders.filter("store_id = 2"), "source_order_id", "status"
    )
    assert statuses == {"1": "canceled", "2": "closed", "3": "closed"}


def test_incremental_sync_reads_earlier_cycle_changes_without_shuffling_history(
    spark, folder, target
):
    append_source_file(
        folder,
        "feed_events",
        [
            polling_event(1, 0, "Tea", total=3),
            polling_event(1, 10, "Tea", "Pie", total=5),
        ],
    )
    with shuffles_under(spark, STORED_ROW_COUNT / 10):
        changes = cycles.incremental_sync(
            spark, folder, target, cutoffs=[time_ago(days=7, minutes=-5)]
        )
    assert collect_by_key(changes, "cycle", "old_total total item_rows") == {
        1: (10, 3, 1),
        2: (3, 5, 2),
    }


def test_table_read_does_not_shuffle_base_or_large_first_patch(
    spark, folder, target, monkeypatch
):
    monkeypatch.setattr(warehouse, "MIN_BYTES_TO_SIFT", 0, raising=False)
    tables = Warehouse(spark, target)
    tables.publish(
        notes=spark.range(2 * STORED_ROW_COUNT).withColumn("edition", lit(0))
    )
    for version, count in enumerate([STORED_ROW_COUNT, 20, 5], 1):
        with tables.commit() as commit:
            rows = spark.range(count).withColumn("edition", lit(version))
            commit.upsert("notes", rows, ["id"], cleared=spark.range(count, count + 1))
    with shuffles_under(spark, STORED_ROW_COUNT / 10):
        counts = collect_by_key(
            tables["notes"].groupBy("edition").count(), "edition", "count"
        )
    assert counts == {0: STORED_ROW_COUNT - 1, 1: STORED_ROW_COUNT - 21, 2: 14, 3: 5}


def test_stream_builds_lookup_tables_only_after_catching_up(
    spark, source, target, monkeypatch
):
    monkeypatch.setattr(filing, "MIN_BYTES_TO_FILE", 1)
    monkeypatch.setattr(filing, "BACKLOG_BYTES", 10_000, raising=False)
    folder = source(
        food_orders=[make_order(order_id=1)],
        feed_events=[polling_event(n, n) for n in range(1_000)],
    )
    assert stream_order_upsert(spark, folder, target).count() == 1_000
    assert not has_lookup_tables(spark, target)

    append_source_file(folder, "feed_events", [polling_event(1, 5, "Tea", total=3)])
    assert collect_by_key(
        stream_order_upsert(spark, folder, target), "source_order_id", "total item_rows"
    )["1"] == (3, 1)
    assert_lookup_tables_current(spark, target)


def test_stream_does_not_shuffle_existing_lookup_tables_for_backlog(
    spark, folder, target
):
    filing.refresh_bucketed_copies(Warehouse.for_job(spark, folder, target))
    append_source_file(folder, "feed_events", [polling_event(1, 0, "Tea", total=3)])
    with shuffles_under(spark, STORED_ROW_COUNT / 10):
        orders = stream_order_upsert(spark, folder, target)
    assert collect_by_key(
        orders.filter("total = 3"), "store_id source_order_id", "item_rows"
    ) == {(1, "1"): 1}
    assert filing.ORDERS.is_current(Warehouse(spark, target))


def test_watchdog_shuffles_only_orders_changed_today(spark, folder, target):
    today_offset_minutes = (7 * 24 - 1) * 60
    append_source_file(
        folder,
        "feed_events",
        [polling_event(1, today_offset_minutes, status="canceled")],
    )
    with shuffles_under(spark, STORED_ROW_COUNT):
        status = live_watchdog(spark, folder, target)
    assert status.count() == 6 * 259
    assert set(
        collect_by_key(
            Warehouse(spark, target)["watchdog_states"], "status", "store_id"
        )
    ) == {"closed", "canceled"}


def test_paged_load_and_its_result_shuffle_only_orders_in_pages(
    spark, folder, target, tmp_path
):
    page = tmp_path / "pages" / "store=B2" / "feed=pos_sale" / "start=0.json"
    page.parent.mkdir(parents=True)
    # These records are synthetic test data.
    page.write_text(
        '[{"id_sale": 2, "total_amount": 4}, {"id_sale": 3, "total_amount": 6}]'
    )
    with shuffles_under(spark, STORED_ROW_COUNT / 10):
        orders = paged_feed_load(spark, folder, target, pages=str(tmp_path / "pages"))
        assert collect_by_key(orders, "source_order_id", "total item_rows") == {
            "2": (4, 0),
            "3": (6, 0),
        }


def test_region_lookup_covers_all_orders_but_shuffles_only_logged_orders(
    spark, folder, target, tmp_path
):
    unlogged_order = make_order(
        order_id=-2,
        source_order_id="9",
        order_type="delivery",
        address_text="Oak Park 9",
    )
    append_source_file(folder, "food_orders", [unlogged_order])
    address_update = polling_event(
        1, 0, order_type="delivery", delivery_address={"street": "Oak Park 1"}
    )
    (landing := tmp_path / "landing").mkdir()
    (landing / "fetch.json").write_text(
        f"{json.dumps(address_update, default=lambda ts: ts.isoformat())}\n" * 2
    )
    with shuffles_under(spark, STORED_ROW_COUNT / 10):
        regions = raw_log_to_regions(
            spark, folder, target, landing=str(landing), log=str(tmp_path / "log")
        )
    assert collect_by_key(regions, "source_order_id", "old_region region") == {
        "1": (None, "Oak Park"),
        "9": ("Oak Park",) * 2,
    }
    assert spark.read.parquet(str(tmp_path / "log")).count() == 1


def test_address_backfill_shuffles_only_orders_with_logged_address(
    spark, folder, target
):
    append_source_file(
        folder,
        "feed_events",
        [polling_event(1, 0, delivery_address={"street": "Oak Park 1"})],
    )
    with shuffles_under(spark, STORED_ROW_COUNT / 10):
        counts = (
            enrichment.address_backfill(spark, folder, target)
            .groupBy("refreshed", "address_text")
            .count()
        )
        assert collect_by_key(counts, "refreshed address_text", "count") == {
            (True, "Oak Park 1"): 1,
            (False, None): STORED_ROW_COUNT + 2,
        }


def test_nightly_refresh_shuffles_all_orders_only_for_daily_sales(
    spark, folder, target
):
    append_source_file(folder, "order_items", [make_item(-1, "Taco")])
    append_source_file(folder, "feed_events", [polling_event(1, 0, "Taco", total=3)])
    # Orders and item counts are shuffled once each, and items once more because even their names cannot be broadcast.
    with shuffles_under(spark, 3.1 * STORED_ROW_COUNT):
        daily_sales = ingestion.nightly_refresh(spark, folder, target)
    assert collect_by_key(daily_sales, "brand", "orders item_rows") == {
        "Grill": (STORED_ROW_COUNT, STORED_ROW_COUNT),
        "Cantina": (2, 2),
        "Diner": (1, 0),
    }


def test_small_scan_splits_creates_several_splits_per_core_and_restores_config(
    spark, tmp_path
):
    folder = str(tmp_path / "rows")
    cores = spark.sparkContext.defaultParallelism
    spark.range(0, 1_000, 1, 16 * cores).write.parquet(folder)
    with files.small_scan_splits(spark):
        assert (
            spark.read.parquet(folder).rdd.getNumPartitions()
            >= files.SPLITS_PER_CORE * cores
        )
    assert spark.read.parquet(folder).rdd.getNumPartitions() < 2 * cores

"""Tests that incremental loads and merges process only new data and handle late-arriving data correctly."""

import re
from pathlib import Path

from tests.builders import (
    STORES,
    time_ago,
    row_multiset,
    make_event,
    collect_by_key,
    append_source_file,
    make_order,
    make_post,
    table,
)
from tests.test_loads import (
    JULY,
    JUNE,
    assert_key_integrity,
    pos_items_event,
    collect_order_lines,
    polling_event,
    pos_sale_event,
)
from tests.test_scaling import explain_plan
from tests.test_streams import write_json_lines
from tillhouse import Clock, Warehouse
from tillhouse.operators.events import ORDER_KEY
from tillhouse.operators.joins import filter_by_batch_keys
from tillhouse.plans import cycles, ingestion, maintenance, sales
from tillhouse.plans.housekeeping import compact_tables, stream_metrics
from tillhouse.streaming.landing import raw_log_to_regions


def list_fact_files(target):
    table_names = ("food_orders", "order_items", "order_addons", "diners")
    return {
        path for name in table_names for path in Path(target, name).rglob("*.parquet")
    }


def test_sync_parses_only_new_files_and_writes_only_changed_rows(spark, source, target):
    latest_event = polling_event(
        1, 9, "Taco", total=30, customer={"id": 4, "name": "Four"}
    )
    source_dir = source(feed_events=[latest_event])

    def run_sync(*new_events):
        if new_events:
            append_source_file(source_dir, "feed_events", new_events)
        ingestion.feed_a_sync(spark, source_dir, target)
        return collect_by_key(
            Warehouse(spark, target)["load_report"], "store_id", "events"
        )

    run_sync()
    files_before = list_fact_files(target)
    assert run_sync() == {}
    assert run_sync(*[latest_event | {"event_id": 10**6}] * 3) == {1: 1}
    assert list_fact_files(target) == files_before

    run_sync(polling_event(1, 0, "Soup", total=5, created_at=JUNE))
    total, created_at = collect_by_key(
        Warehouse(spark, target)["food_orders"], "source_order_id", "total created_at"
    )["1"]
    assert (total, created_at.month) == (30, 6)


def test_incremental_sync_applies_late_events_in_version_order_and_loads_new_store_events(
    spark, source, target
):
    unknown_store_event = make_event("polling", {"id": 5}, store_code="C3")
    newer_sale = pos_sale_event(1, 5, customer={"id_customer": 7, "name": "New"})
    source_dir = source(
        feed_events=[pos_items_event(2, 0, "Pie"), newer_sale, unknown_store_event]
    )
    cycles.incremental_sync(spark, source_dir, target, cutoffs=())
    append_source_file(
        source_dir,
        "feed_events",
        [
            pos_sale_event(2, 1),
            pos_sale_event(
                1, 0, canceled="S", customer={"id_customer": 7, "name": "Old"}
            ),
        ],
    )
    append_source_file(
        source_dir, "stores", [STORES[0] | {"store_id": 3, "store_code": "C3"}]
    )
    sync_log = cycles.incremental_sync(spark, source_dir, target, cutoffs=())
    assert collect_by_key(sync_log, "cycle source_order_id", "item_rows") == {
        (1, "1"): 0,
        (2, "2"): 1,
        (2, "5"): 0,
    }
    tables = Warehouse(spark, target)
    assert collect_by_key(tables["diners"], "source_customer_id", "customer_name") == {
        "7": "New"
    }
    assert tables["quarantine"].isEmpty()


def test_second_nightly_refresh_writes_only_previously_future_dated_backfill(
    spark, source, target
):
    future_dated_event = make_event(
        "backfill", {"id": 9, "created_at": time_ago(hours=1).isoformat()}
    )
    source_dir = source(
        food_orders=[make_order(order_id=1, address_text="Oak Park")],
        feed_events=[polling_event(2, 0, "Taco"), future_dated_event],
    )
    ingestion.nightly_refresh(spark, source_dir, target, clock=Clock(time_ago(days=1)))
    files_before = list_fact_files(target)
    ingestion.nightly_refresh(spark, source_dir, target)
    new_rows = spark.read.parquet(*map(str, list_fact_files(target) - files_before))
    assert collect_by_key(new_rows, "source_order_id", "site") == {"9": "North"}


def test_item_jobs_do_not_modify_orders_and_sync_reuses_reserved_ids(
    spark, source, target
):
    events = [
        pos_sale_event(3, 0, canceled="S", total_amount=99),
        pos_items_event(3, 1, "Soup"),
        pos_items_event(8, 1, "Taco"),
    ]
    events.append(pos_sale_event(8, 0, total_amount=7, customer={"id_customer": 1}))
    source_dir = source(
        food_orders=[make_order(order_id=3, store_id=2)], feed_events=events
    )
    assert ingestion.feed_b_item_attach(spark, source_dir, target).count() == 2
    tables = Warehouse(spark, target)
    assert collect_by_key(tables["food_orders"], "source_order_id", "status total") == {
        "3": ("closed", 10)
    }
    assert "diners" not in tables.manifest.tables
    assert collect_by_key(
        ingestion.ingest_audit(spark, source_dir, target), "feed", "new_orders updated"
    )["pos_sale"] == (1, 1)
    assert_key_integrity(spark, target)

    synced_orders = collect_by_key(
        ingestion.feed_b_sync(spark, source_dir, target),
        "source_order_id",
        "total site source_customer_id",
    )
    assert synced_orders == {"3": (99, None, None), "8": (7, "South", "1")}
    assert collect_order_lines(
        Warehouse(spark, target), "order_items", "item_name"
    ) == {("3", "Soup"), ("8", "Taco")}
    assert Warehouse(spark, target)["reserved_orders"].isEmpty()
    assert_key_integrity(spark, target)


def test_overflowing_amounts_are_reported(spark, source, target):
    items = [
        {"total_price": 6e9},
        {"total_price": 6e9, "options": [{"unit_price": 1e40}]},
    ]
    events = [
        polling_event(1, 0, total=12345678901.5),
        polling_event(2, 0, items=items),
        polling_event(12345678901, 0, total=9999999999.99),
    ]
    ingestion.feed_a_sync(spark, source(feed_events=events), target)
    tables = Warehouse(spark, target)
    assert collect_by_key(tables["load_report"], "store_id", "oversized_amounts") == {
        1: 3
    }
    assert collect_by_key(
        tables["oversized_amounts"], "source_order_id", "oversized"
    ) == {
        "1": ["total: 12345678901.5"],
        "2": ["unit_price: 1e+40", "subtotal: the sum"],
    }


def test_event_is_released_from_quarantine_after_store_is_registered(
    spark, source, target
):
    source_dir = source(
        feed_events=[
            make_event("polling", {"id": 1}, store_code="C3"),
            make_event("polling", {}),
        ]
    )
    assert ingestion.ingest_quarantine(spark, source_dir, target).count() == 2
    append_source_file(
        source_dir, "stores", [STORES[0] | {"store_id": 3, "store_code": "C3"}]
    )
    assert collect_by_key(
        ingestion.ingest_quarantine(spark, source_dir, target), "store_code", "reason"
    ) == {"A1": "missing_id"}


def test_stale_cost_import_does_not_overwrite_newer_edit(spark, source, target):
    def make_cost_import(minute, **costs):
        return make_post(
            "cost_import",
            {"rows": [{"name": name, "amount": cost} for name, cost in costs.items()]},
            minute,
        )

    source_dir = source(
        api_posts=[
            make_cost_import(0, pie=1, soup="?"),
            make_post("product_cost", {"name": "Pie", "amount": 9}, 5),
        ]
    )
    assert collect_by_key(
        maintenance.cost_import(spark, source_dir, target), "product", "cost"
    ) == {"pie": 1}
    maintenance.settings_upsert(spark, source_dir, target)
    append_source_file(source_dir, "api_posts", [make_cost_import(2, pie=2, tea=3)])
    assert collect_by_key(
        maintenance.cost_import(spark, source_dir, target), "product", "cost"
    ) == {"pie": 9, "tea": 3}
    assert Warehouse(spark, target)["rejected_costs"].count() == 1


def test_back_office_cycles_advance_only_when_posts_are_pending(spark, source, target):
    exclude_post = make_post("exclude", {"name": "Pie"}, 0)
    restore_post = make_post("restore", {"name": "pie"}, 10)
    source_dir = source(api_posts=[exclude_post, restore_post])
    cutoffs = [exclude_post["received_at"]]
    for _ in range(2):
        history = cycles.back_office_cycles(spark, source_dir, target, cutoffs=cutoffs)
        assert collect_by_key(history, "cycle", "post_id") == {
            1: exclude_post["post_id"]
        }
    append_source_file(
        source_dir,
        "api_posts",
        [exclude_post, make_post("stock", {"name": "Salt", "amount": 2})],
    )
    history = cycles.back_office_cycles(spark, source_dir, target, cutoffs=cutoffs)
    assert collect_by_key(history, "cycle", "subject") == {1: "pie", 3: "Salt"}


def test_small_upserts_preserve_schema_and_compaction_skips_unchanged_partitions(
    spark, target
):
    existing_orders = [
        make_order(order_id=1, created_at=time_ago(days=400)),
        make_order(order_id=2, created_at=None),
        make_order(order_id=3),
    ]
    tables = Warehouse(spark, target)
    tables.publish(food_orders=table("food_orders", existing_orders))
    schema, (old_partition, *_) = (
        tables["food_orders"].dtypes,
        tables.manifest.tables["food_orders"].base,
    )
    for updates in [[make_order(total, order_id=2)] for total in range(5)] + [[]]:
        with tables.commit() as commit:
            commit.upsert("food_orders", table("food_orders", updates), ["order_id"])
    rows_before = row_multiset(tables["food_orders"])
    assert collect_by_key(
        compact_tables(spark, target), "table_name", "patches_folded"
    ) == {"food_orders": 5}
    tables.refresh()
    assert (row_multiset(tables["food_orders"]), tables["food_orders"].dtypes) == (
        rows_before,
        schema,
    )
    unchanged_partition, rewritten_partition = tables.manifest.tables[
        "food_orders"
    ].base
    assert unchanged_partition == old_partition and rewritten_partition.endswith(
        "2024-07-01"
    )


def test_item_and_digest_reads_use_partition_pruning(spark, source, target):
    events = [
        polling_event(1, 0, "Old", created_at="2023-01-01T12:00:00Z"),
        polling_event(70_000, 0, "New", created_at=JULY),
    ]
    source_dir = source(feed_events=events)
    ingestion.warehouse_rebuild(spark, source_dir, target)
    assert len(Warehouse(spark, target).manifest.tables["order_items"].base) == 2
    top_products = sales.top_products(spark, target)
    assert re.search(
        r"PartitionFilters: .*array_contains\(Subquery.*order_block",
        explain_plan(top_products),
    )
    assert collect_by_key(top_products, "rank", "product") == {1: "new"}

    ingestion.feed_a_sync(spark, source_dir, target)
    compact_tables(spark, target)
    matched_digests = filter_by_batch_keys(
        Warehouse(spark, target)["feed_a_digests"],
        table("food_orders", [make_order(order_id=1)]),
        ORDER_KEY,
    )
    assert re.search(
        r"PartitionFilters: .*array_contains\(Subquery.*order_range",
        explain_plan(matched_digests),
    )
    assert matched_digests.count() == 1


def test_raw_log_to_regions_ingests_landing_files_and_classifies_deliveries(
    spark, source, target, tmp_path
):
    addresses = {1: "Oak Park", 2: "Elm 5"}
    existing_orders = [
        make_order(order_id=n, order_type="delivery", address_text=address)
        for n, address in addresses.items()
    ]
    rule_import_post = make_post(
        "rule_import",
        {"rows": [{"kind": "region", "match_text": "%elm%", "maps_to": "Elm"}]},
    )
    source_dir = source(
        food_orders=existing_orders,
        api_posts=[rule_import_post],
        feed_events=[polling_event(99, 0, order_type="delivery")],
    )
    events = [
        make_event("backfill", {"id": 1, "delivery_address": {"street": "Elm 1"}}),
        polling_event(
            3,
            0,
            order_type="delivery",
            delivery_address={"street": "Oak Park", "neighborhood": "North"},
        ),
        polling_event(4, 0, order_type="takeout"),
        pos_sale_event(5, 0, delivery={"district": "South"}),
    ]
    write_json_lines(tmp_path / "landing", "first", events)
    result = raw_log_to_regions(
        spark,
        source_dir,
        target,
        landing=str(tmp_path / "landing"),
        log=str(tmp_path / "log"),
    )
    assert collect_by_key(
        result, "source_order_id", "is_new neighborhood region old_region"
    ) == {
        "1": (False, None, "Elm", "Oak Park"),
        "2": (False, None, "Elm", None),
        "3": (True, "North", "Oak Park", None),
        "5": (True, "South", None, None),
    }
    assert collect_by_key(stream_metrics(spark, target), "job", "seen rejected") == {
        "raw_log": (4, 0)
    }

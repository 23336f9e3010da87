"""Tests for the contents of the warehouse tables after feed loads."""

from datetime import date

import pytest

from tests.builders import (
    RULES,
    time_ago,
    row_multiset,
    make_event,
    make_item,
    collect_by_key,
    append_source_file,
    to_money,
    make_order,
    make_rule,
    table,
    write_source,
)
from tillhouse import Warehouse
from tillhouse.operators import joins
from tillhouse.plans import enrichment, ingestion, loading
from tillhouse.plans.housekeeping import integrity_audit

FACT_TABLES = ("food_orders", "order_items", "order_addons", "diners")
JUNE = "2024-06-10T12:00:00Z"
JULY = "2024-07-10T12:00:00Z"
SALSA_ADDONS = [{"name": "Salsa", "quantity": 1, "unit_price": 2}]


def polling_event(order_id, minute, *names, **fields):
    items = [
        {
            "name": name,
            "quantity": 1,
            "total_price": 5,
            "options": SALSA_ADDONS * (name == "Taco"),
        }
        for name in names
    ]
    return make_event(
        "polling", {"id": order_id, "status": "closed", "items": items} | fields, minute
    )


def pos_sale_event(order_id, minute, **fields):
    return make_event(
        "pos_sale", {"id_sale": order_id, "created_at": JUNE} | fields, minute
    )


def pos_items_event(order_id, minute, *names):
    return make_event(
        "pos_items",
        {"id_sale": order_id, "items": [{"desc_sale_item": name} for name in names]},
        minute,
    )


def backfill_event(order_id, minute, created_at, total):
    return make_event(
        "backfill",
        {"id": order_id, "created_at": created_at, "total": total, "status": "closed"},
        minute,
    )


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    cheese_addons = [{"addon_name": "Cheese", "quantity": 1, "price": to_money(1)}]
    duplicate_event = polling_event(
        4,
        1,
        "Soup",
        total=1,
        created_at=JULY,
        customer={"id": 9, "name": "Nine", "phone": "00009"},
    )
    events = [
        polling_event(1, 5, status="canceled", total=11),
        polling_event(1, 1, "Soup", total=99),
        duplicate_event,
        duplicate_event,
        polling_event(4, 2, "Soup", delivery_address={"street": "Oak Park 3"}),
        polling_event(
            4,
            3,
            "Taco",
            "Soup",
            total=20,
            created_at=JUNE,
            customer={"id": 9, "name": "Stale"},
        ),
        make_event("polling", '{"id": 5, "total": "4,10"}'),
        backfill_event(1, 0, JUNE, 77),
        make_event(
            "backfill",
            {"id": 1, "delivery_address": {"street": "Oak Park 1"}},
            minute=9,
        ),
        backfill_event(6, 0, JUNE, 30),
        backfill_event(6, 1, JUNE, 31),
        backfill_event(7, 0, "2022-01-01T00:00:00Z", 1),
        pos_items_event(8, 0),
        pos_items_event(8, 1, "Taco"),
        pos_sale_event(
            8,
            2,
            total_amount=30,
            customer={"id_customer": 9, "name": "Other Nine", "phone": ["00001"]},
        ),
        pos_sale_event(
            8,
            3,
            total_amount=25,
            total_discount=5,
            canceled="S",
            customer={"id_customer": 9, "phone": ["00002"]},
        ),
        pos_items_event(8, 4, "Soup"),
        pos_sale_event(3, 0, total_amount=12, created_at=JULY),
        pos_items_event(3, 1, "Soup"),
        pos_items_event(404, 0, "Soup"),
    ]
    return write_source(
        tmp_path_factory.mktemp("shop"),
        food_orders=[
            make_order(order_id=1, customer_id=1),
            make_order(order_id=2),
            make_order(order_id=3, store_id=2),
        ],
        order_items=[
            make_item(1, "Pie", addons=cheese_addons),
            make_item(2, "Pie", addons=cheese_addons),
            make_item(3, "Taco"),
        ],
        diners=[
            {
                "customer_id": 1,
                "store_id": 1,
                "source_customer_id": "1",
                "customer_name": "One",
            }
        ],
        feed_events=events,
    )


def collect_order_lines(tables, table_name, column):
    joined = tables[table_name].join(tables["food_orders"], "order_id")
    return set(
        collect_by_key(
            joined.select("source_order_id", column),
            f"source_order_id {column}",
            column,
        )
    )


def read_facts(spark, folder):
    return {name: row_multiset(Warehouse(spark, folder)[name]) for name in FACT_TABLES}


def assert_key_integrity(spark, folder):
    assert integrity_audit(spark, folder).filter("bad_rows > 0").collect() == []


def test_feed_a_sync_upserts_orders_and_is_idempotent(spark, shop, target):
    result = ingestion.feed_a_sync(spark, shop, target)
    assert collect_by_key(
        result, "source_order_id", "status total source_customer_id site"
    ) == {
        "1": ("canceled", 11, "1", None),
        "2": ("closed", 10, None, None),
        "3": ("closed", 10, None, None),
        "4": ("closed", 20, "9", "North"),
    }
    tables = Warehouse(spark, target)
    brand, region, created_at = collect_by_key(
        tables["food_orders"], "source_order_id", "brand region created_at"
    )["4"]
    assert (brand, region, created_at.month) == ("Cantina", "Oak Park", 7)
    assert collect_order_lines(tables, "order_items", "item_name") == {
        ("2", "Pie"),
        ("3", "Taco"),
        ("4", "Taco"),
        ("4", "Soup"),
    }
    assert collect_order_lines(tables, "order_addons", "addon_name") == {
        ("2", "Cheese"),
        ("4", "Salsa"),
    }
    assert collect_by_key(tables["diners"], "source_customer_id", "customer_name") == {
        "1": "One",
        "9": "Nine",
    }
    assert collect_by_key(tables["quarantine"], "feed", "reason") == {
        "polling": "bad_value"
    }
    assert collect_by_key(
        tables["load_report"], "store_id", "new_orders updated_orders items_loaded"
    ) == {1: (1, 1, 2)}

    facts_before = read_facts(spark, target)
    ingestion.feed_a_sync(spark, shop, target)
    assert read_facts(spark, target) == facts_before
    assert Warehouse(spark, target)["quarantine"].count() == 1


def test_backfill_inserts_only_new_recent_orders_and_is_idempotent(spark, shop, target):
    assert collect_by_key(
        ingestion.feed_a_backfill(spark, shop, target), "source_order_id", "total"
    ) == {"6": 30}
    assert ingestion.feed_a_backfill(spark, shop, target).isEmpty()
    orders = collect_by_key(
        Warehouse(spark, target)["food_orders"], "source_order_id", "total site"
    )
    assert (orders["1"], orders["6"]) == ((10, None), (30, None))


def test_feed_b_sync_handles_batch_too_large_to_broadcast(
    spark, shop, target, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    ingestion.feed_b_sync(spark, shop, target)
    tables = Warehouse(spark, target)
    orders = collect_by_key(
        tables["food_orders"].filter("store_id = 2"),
        "source_order_id",
        "status total discount brand",
    )
    assert orders == {
        "3": ("closed", 12, 0, "Cantina"),
        "8": ("canceled", 25, 0, "Cantina"),
    }
    assert collect_order_lines(tables, "order_items", "item_name") == {
        ("1", "Pie"),
        ("2", "Pie"),
        ("3", "Taco"),
        ("8", "Taco"),
    }
    assert collect_by_key(tables["diners"], "store_id", "customer_name phone")[2] == (
        "Other Nine",
        "00002",
    )


def test_store_filter_does_not_modify_other_stores(spark, shop):
    assert collect_by_key(
        ingestion.feed_a_sync(spark, shop, store="B2"), "source_order_id", "total"
    ) == dict.fromkeys("123", 10)


def test_range_reload_loads_sales_then_items(spark, shop, target):
    def reload_june(part):
        date_range = date(2024, 6, 1), date(2024, 6, 30)
        result = ingestion.feed_b_range_reload(
            spark, shop, target, dates=date_range, part=part
        )
        return collect_by_key(result, "source_order_id", "is_new items_from item_rows")

    assert reload_june("sales") == {"8": (True, "none", 0)}
    assert reload_june("items") == {"8": (False, "loaded", 1)}
    assert (
        collect_by_key(
            Warehouse(spark, target)["food_orders"], "source_order_id", "total"
        )["3"]
        == 10
    )


def test_customer_totals_count_each_order_once(spark, shop, target):
    expected = {
        (1, "1"): ("One", 1, 11),
        (1, "9"): ("Nine", 1, 20),
        (2, "9"): ("Other Nine", 1, 25),
    }
    for _ in range(2):
        merged = ingestion.customer_merge(spark, shop, target)
        assert (
            collect_by_key(
                merged, "store_id source_customer_id", "customer_name orders spend"
            )
            == expected
        )


def test_warehouse_rebuild_is_idempotent(spark, shop, target):
    rebuilt = ingestion.warehouse_rebuild(spark, shop, target)
    expected = {
        "1": (11, 0),
        "3": (12, 1),
        "4": (20, 2),
        "6": (30, 0),
        "7": (1, 0),
        "8": (25, 1),
    }
    assert collect_by_key(rebuilt, "source_order_id", "total item_rows") == expected
    assert_key_integrity(spark, target)
    facts_before = read_facts(spark, target)
    ingestion.warehouse_rebuild(spark, shop, target, log=f"{shop}/feed_events.parquet")
    assert read_facts(spark, target) == facts_before


def test_nightly_refresh_is_atomic_and_idempotent(spark, shop, target, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(loading.FactLoad, "reclassify_orders", raise_interrupted)
        ingestion.nightly_refresh(spark, shop, target)
    assert Warehouse(spark, target).manifest.tables == {}

    assert collect_by_key(
        ingestion.nightly_refresh(spark, shop, target),
        "order_date brand",
        "orders canceled revenue",
    ) == {
        (date(2024, 6, 10), "Grill"): (1, 0, 30),
        (date(2024, 6, 10), "Cantina"): (0, 1, 0),
        (date(2024, 7, 10), "Cantina"): (1, 0, 20),
        (date(2024, 7, 17), "Grill"): (1, 1, 10),
        (date(2024, 7, 17), "Cantina"): (1, 0, 12),
    }
    locations = collect_by_key(
        Warehouse(spark, target)["food_orders"], "source_order_id", "region site"
    )
    assert (locations["1"], locations["4"], locations["6"]) == (
        ("Oak Park", "North"),
        ("Oak Park", "North"),
        (None, "North"),
    )
    assert_key_integrity(spark, target)
    facts_before = read_facts(spark, target)
    ingestion.nightly_refresh(spark, shop, target)
    assert read_facts(spark, target) == facts_before


def test_load_matches_orders_across_partitions_and_does_not_reuse_orphaned_ids(
    spark, source, target
):
    existing_orders = [
        make_order(order_id=1, created_at=time_ago(days=400)),
        make_order(order_id=2, created_at=None),
        make_order(order_id=3),
    ]
    source_dir = source(
        food_orders=existing_orders, order_items=[make_item(10**9, "Orphan")]
    )
    tables = Warehouse.for_job(spark, source_dir, target)
    tables.publish(food_orders=tables["food_orders"])
    append_source_file(
        source_dir,
        "feed_events",
        [polling_event(n, 0, total=50, created_at=JULY) for n in (1, 2, 4)],
    )
    totals = collect_by_key(
        ingestion.feed_a_sync(spark, source_dir, target), "source_order_id", "total"
    )
    assert totals == {"1": 50, "2": 50, "3": 10, "4": 50}
    order_id, month = collect_by_key(
        Warehouse(spark, target)["food_orders"],
        "source_order_id",
        "order_id created_month",
    )["4"]
    assert order_id > 10**9 and month == date(2024, 7, 1)


def test_quarantine_passes_through_valid_events(spark, shop, target):
    assert ingestion.ingest_quarantine(spark, shop, target).count() == 1
    tables = Warehouse(spark, target)
    assert tables["sound_events"].count() == tables["feed_events"].count() - 1


def test_updated_rules_overwrite_existing_regions(spark, source, target):
    addresses = {1: "Oak Park 3", 2: "Elm Court", 3: None}
    deliveries = [
        make_order(order_id=n, order_type="delivery", address_text=address)
        for n, address in addresses.items()
    ]
    source_dir = source(food_orders=deliveries)
    regions = collect_by_key(
        enrichment.region_reclassify(spark, source_dir, target), "order_id", "region"
    )
    assert regions == {1: "Oak Park", 2: None, 3: None}

    Warehouse(spark, target).publish(
        lookup_rules=table(
            "lookup_rules", [*RULES[:-1], make_rule("region", "elm%", "Elm")]
        )
    )
    enrichment.region_reclassify(spark, source_dir, target)
    tables = Warehouse(spark, target)
    source_orders = Warehouse(spark, source_dir)["food_orders"]
    assert collect_by_key(tables["food_orders"], "order_id", "region") == {
        1: None,
        2: "Elm",
        3: None,
    }
    assert collect_by_key(tables["region_counts"], "region", "orders") == {
        "Elm": 1,
        None: 2,
    }
    assert row_multiset(
        tables["food_orders"].select(source_orders.columns)
    ) == row_multiset(source_orders)


def test_backfills_persist_their_results(spark, shop, target):
    enrichment.brand_reclassify(spark, shop, target)
    sites = enrichment.site_backfill(
        spark, shop, target, brand_sites={"Cantina": "Van"}, store_codes=["B2"]
    )
    assert collect_by_key(sites, "order_id", "site filled") == {
        1: (None, False),
        2: (None, False),
        3: ("Van", True),
    }
    orders = collect_by_key(
        Warehouse(spark, target)["food_orders"], "order_id", "brand site"
    )
    assert orders == {1: ("Grill", None), 2: ("Grill", None), 3: ("Cantina", "Van")}


def test_address_backfill_applies_empty_address_but_ignores_missing_address(
    spark, source, target
):
    events = [
        polling_event(1, 0, delivery_address={"street": "New"}),
        polling_event(1, 1),
        polling_event(2, 0, delivery_address={}),
        polling_event(3, 0),
    ]
    source_dir = source(
        food_orders=[make_order(order_id=n, address_text="Old") for n in (1, 2, 3)],
        feed_events=events,
    )
    enrichment.address_backfill(spark, source_dir, target)
    assert collect_by_key(
        Warehouse(spark, target)["food_orders"], "order_id", "address_text"
    ) == {1: "New", 2: "", 3: "Old"}

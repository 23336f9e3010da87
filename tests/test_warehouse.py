from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from tests.builders import (
    time_ago,
    make_df,
    make_item,
    collect_by_key,
    make_order,
    collect_dicts,
    table,
)
from tillhouse import Warehouse
from tillhouse.plans.housekeeping import compact_tables, integrity_audit
from tillhouse.sources import files, warehouse


def make_key_value_df(*rows):
    return make_df("k int, v string", rows)


def read_stored_pairs(spark, folder):
    return sorted(
        (row["k"], row["v"]) for row in collect_dicts(Warehouse(spark, folder)["t"])
    )


@pytest.mark.parametrize(
    "compacting", [False, True], ids=["patched", "compacted meanwhile"]
)
def test_upsert_replaces_all_rows_for_key(spark, target, compacting):
    tables = Warehouse(spark, target)
    tables.publish(
        t=make_key_value_df((1, "a"), (1, "b"), (2, "c"), (3, "d"), (5, "kept"))
    )
    upserts = [
        (make_key_value_df((1, "e"), (4, "f")), make_key_value_df((2, None))),
        (
            make_key_value_df((4, "g"), (4, "h")),
            make_key_value_df((1, None), (4, None)),
        ),
        (make_key_value_df((2, "back")), make_key_value_df((3, None))),
    ]
    for updates_df, delete_keys_df in upserts:
        with tables.commit() as commit:
            commit.upsert("t", updates_df, ["k"], delete_keys_df)
            if compacting:
                compact_tables(spark, target)
    assert read_stored_pairs(spark, target) == [
        (2, "back"),
        (4, "g"),
        (4, "h"),
        (5, "kept"),
    ]
    assert len(tables.manifest.tables["t"].patches) == (1 if compacting else 3)


def test_failed_write_aborts_entire_commit(spark, target):
    tables = Warehouse(spark, target)
    tables.publish(t=make_key_value_df((1, "old")))
    with pytest.raises(PySparkException, match="lost"):
        tables.publish(
            t=make_key_value_df((1, "new")),
            other=spark.range(1).select(raise_error("lost").cast("int").alias("n")),
        )
    assert read_stored_pairs(spark, target) == [(1, "old")]
    assert Warehouse(spark, target).find("other") is None


def test_concurrent_writes_conflict_only_on_same_table(spark, target):
    first, second, third = (Warehouse(spark, target) for _ in range(3))
    first.publish(t=make_key_value_df((1, "first")))
    second.publish(other=make_key_value_df())
    with pytest.raises(warehouse.ConcurrentModificationError):
        third.publish(t=make_key_value_df((1, "third")))
    assert read_stored_pairs(spark, target) == [(1, "first")]
    assert Warehouse(spark, target)["other"].isEmpty()


def test_target_stores_only_changes_until_compaction(spark, source, target):
    folder = source(
        food_orders=[
            make_order(order_id=1, created_at=None),
            make_order(order_id=2, created_at=time_ago(days=90)),
        ]
    )
    source_paths = sorted(Path(folder).rglob("*"))
    tables = Warehouse.for_job(spark, folder, target)
    with tables.commit() as commit:
        updates_df = table("food_orders", [make_order(99, order_id=2)]).withColumn(
            "note", lit("new column")
        )
        commit.upsert("food_orders", updates_df, ["order_id"])
    expected = {1: (10, None), 2: (99, "new column")}
    assert (
        collect_by_key(
            Warehouse(spark, target)["food_orders"], "order_id", "total note"
        )
        == expected
    )
    assert spark.read.parquet(f"{target}/food_orders").count() == 1

    assert collect_by_key(
        compact_tables(spark, target), "table_name", "patches_folded"
    ) == {"food_orders": 1}
    assert (
        collect_by_key(
            Warehouse(spark, target)["food_orders"], "order_id", "total note"
        )
        == expected
    )
    assert compact_tables(spark, target).isEmpty()
    assert sorted(Path(folder).rglob("*")) == source_paths


def test_target_rejects_different_source(spark, source, target, sample):
    Warehouse.for_job(spark, source(), target).publish(t=make_key_value_df())
    with pytest.raises(ValueError, match="builds on"):
        Warehouse.for_job(spark, sample, target)


def test_missing_table_error_includes_table_name(spark, target):
    with pytest.raises(FileNotFoundError, match="food_orders"):
        Warehouse(spark, target).read("food_orders")


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_integrity_audit_counts_duplicate_keys_and_dangling_references(spark, source):
    duplicate_orders = [
        make_order(order_id=n, source_order_id="7", customer_id=5) for n in (1, 2)
    ]
    unnumbered_invoices = [{"invoice_id": n, "supplier_name": "Mill"} for n in (1, 2)]
    items = [make_item(order_id, "Pie") for order_id in (1, 8, 9, 9)]
    folder = source(
        food_orders=[*duplicate_orders, make_order()],
        order_items=items,
        invoices=unnumbered_invoices,
    )
    findings = collect_by_key(
        integrity_audit(spark, folder),
        "table_name key_columns rule",
        "bad_keys bad_rows first_bad_key",
    )
    assert {
        check: violations
        for check, violations in findings.items()
        if violations != (0, 0, None)
    } == {
        ("food_orders", "store_id, source_order_id", "unique"): (
            1,
            2,
            '{"store_id":1,"source_order_id":"7"}',
        ),
        ("food_orders", "customer_id", "exists in diners"): (1, 2, '{"customer_id":5}'),
        ("order_items", "order_id", "exists in food_orders"): (2, 3, '{"order_id":8}'),
    }

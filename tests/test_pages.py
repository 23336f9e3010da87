"""Tests for the paginated feed source. All pages, including the malformed ones, are synthetic."""

import json
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException

from tests.builders import STORES, time_ago, collect_by_key, make_order
from tests.test_loads import assert_key_integrity, collect_order_lines
from tillhouse import Clock, Warehouse
from tillhouse.plans.ingestion import warehouse_rebuild
from tillhouse.sources.event_log import read_log
from tillhouse.sources.pages import split_page
from tillhouse.streaming import paged
from tillhouse.streaming.paged import paged_feed_load

TEXT_STRATEGY = st.text('ab"\\[]{},\n é😀', max_size=6)
JSON_VALUE_STRATEGY = st.recursive(
    st.none() | st.integers() | TEXT_STRATEGY,
    lambda inner: st.lists(inner) | st.dictionaries(TEXT_STRATEGY, inner),
)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(JSON_VALUE_STRATEGY, max_size=4), st.sampled_from([None, 2]))
def test_split_page_returns_raw_records_and_rejects_truncated_or_concatenated_pages(
    values, indent
):
    records = [
        json.dumps(value, indent=indent, ensure_ascii=False).encode()
        for value in values
    ]
    page = b"[\n " + b" ,\r\n".join(records) + b"\n]"
    assert split_page(page + b"\n") == records
    assert not any(split_page(page[:end]) is not None for end in range(len(page)))
    assert split_page(page + page) is None


def write_page(
    folder: Path,
    feed: str,
    start: int,
    records: list | str,
    suffix: str = "",
    store: str = "B2",
) -> None:
    path = folder / f"store={store}" / f"feed={feed}" / f"start={start}{suffix}.json"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        records if isinstance(records, str) else json.dumps(records, indent=1)
    )


def test_records_load_exactly_once_despite_overlapping_late_and_malformed_pages(
    spark, source, target, tmp_path, monkeypatch
):
    folder = source(food_orders=[make_order(order_id=1, store_id=2)])
    pages_dir = tmp_path / "pages"
    sales = [
        {"id_sale": number % 2 + 1, "total_amount": min(number, 4)}
        for number in range(6)
    ]
    item_lists = [
        {"id_sale": 2, "items": [{"desc_sale_item": name}]}
        for name in ("First", "Second")
    ]
    write_page(pages_dir, "pos_sale", 2, sales[2:])
    write_page(
        pages_dir, "pos_sale", 0, truncated_page := json.dumps(sales[:4])[:70], "-cut"
    )
    write_page(pages_dir, "pos_items", 1, item_lists[1:])

    def interrupt_load(*_):
        raise InterruptedError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(paged, "load_live_events", interrupt_load)
        paged_feed_load(
            spark, folder, target, pages=str(pages_dir), clock=Clock(time_ago(days=9))
        )
    paged_feed_load(
        spark, folder, target, pages=str(pages_dir), clock=Clock(time_ago(days=3))
    )

    write_page(pages_dir, "pos_sale", 0, sales[:4])
    write_page(
        pages_dir,
        "pos_sale",
        6,
        '[{"id_sale": 9, "total_amount": 0.10000000000000000001 }, {oops}]',
    )
    write_page(pages_dir, "pos_items", 0, item_lists)
    write_page(pages_dir, "pos_items", 2, "<html>502</html>")
    (pages_dir / "stray.json").write_text("[]")
    result_df = paged_feed_load(spark, folder, target, pages=str(pages_dir))
    orders = collect_by_key(
        result_df.filter("source_order_id < 9"),
        "source_order_id",
        "sale_records item_lists last_record total",
    )
    assert orders == {"1": (3, 0, 4, 4), "2": (3, 2, 5, 4)}

    warehouse = Warehouse(spark, target)
    log_path = f"{target}/page_log"
    assert collect_order_lines(warehouse, "order_items", "item_name") == {
        ("2", "First")
    }
    rejected = collect_by_key(warehouse["rejected_pages"], "reason", "page")
    assert rejected == {
        "cut_off": truncated_page,
        "not_a_list": "<html>502</html>",
        "unlabelled": "[]",
    }
    assert collect_by_key(warehouse["quarantine"], "payload", "reason") == {
        "{oops}": "bad_json"
    }
    assert collect_by_key(
        warehouse["page_reports"], "pages", "rejected_pages records new_records"
    ) == {3: (1, 5, 5), 5: (2, 8, 5)}
    logged_payloads = collect_by_key(read_log(spark, log_path), "event_id", "payload")
    assert (
        len(logged_payloads) == 10
        and '{"id_sale": 9, "total_amount": 0.10000000000000000001 }'
        in logged_payloads.values()
    )
    assert_key_integrity(spark, target)
    rebuilt_df = warehouse_rebuild(spark, folder, log=log_path)
    assert collect_by_key(
        rebuilt_df, "source_order_id", "total item_rows"
    ) == collect_by_key(result_df, "source_order_id", "total item_rows")


def test_handles_empty_directory_and_percent_encoded_store_code(
    spark, source, target, tmp_path
):
    folder = source(stores=[STORES[1] | {"store_code": "São J+1/2"}])
    pages_dir = tmp_path / "pages"
    pages_dir.mkdir()
    assert paged_feed_load(spark, folder, target, pages=str(pages_dir)).isEmpty()
    write_page(pages_dir, "pos_sale", 7, [{"id_sale": 1}], store="São J+1%2F2")
    assert collect_by_key(
        paged_feed_load(spark, folder, target, pages=str(pages_dir)),
        "store_id",
        "last_record",
    ) == {2: 7}

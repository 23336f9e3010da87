"""Streaming jobs must produce the same tables regardless of batch boundaries, late events and restarts."""

import json
import random
import threading
import time
from datetime import timedelta
from pathlib import Path

import pytest

from tests.builders import (
    NOW,
    STORES,
    time_ago,
    make_event,
    make_item,
    collect_by_key,
    append_source_file,
    make_order,
)
from tests.duck import assert_same_rows, run_sql
from tillhouse import Clock, Warehouse, expected_sql
from tillhouse.catalog import JOBS
from tillhouse.plans.housekeeping import integrity_audit, stream_metrics
from tillhouse.sources.event_log import read_log
from tillhouse.streaming.alerts import live_watchdog, stream_alerts
from tillhouse.streaming.dedup import stream_dedup
from tillhouse.streaming.landing import raw_event_log
from tillhouse.streaming.orders import stream_order_upsert
from tillhouse.streaming.runner import Trigger
from tillhouse.streaming.totals import stream_customer_totals


def generate_conflicting_events(count: int) -> list[dict]:
    """Generate conflicting events for a small set of orders, not sorted by arrival time."""
    rng, events = random.Random(7), []
    for _ in range(count):
        order_id = rng.randint(1, 14)
        customer_id = rng.choice([None, *range(1, 12)])
        total = rng.randint(1, 99)
        created_at = rng.choice(
            [
                None,
                *(
                    time_ago(minutes=rng.randint(0, 3_000)).isoformat()
                    for _ in range(5)
                ),
            ]
        )
        items = [
            {"quantity": 1, "deleted": rng.choice("SN")}
            for _ in range(rng.randint(0, 4))
        ]
        payloads = {
            "polling": {
                "id": order_id,
                "customer": {"id": customer_id},
                "total": total,
                "items": items,
            },
            "pos_sale": {
                "id_sale": order_id,
                "customer": {"id_customer": customer_id},
                "total_amount": total,
            },
            "pos_items": {"id_sale": order_id, "items": items},
            "backfill": {"id": order_id, "total": -1},
        }
        feed = rng.choice(list(payloads))
        overrides = (
            {"store_code": rng.choice(["A1", "B2", "nowhere"])}
            if rng.random() < 0.2
            else {}
        )
        events.append(
            make_event(
                feed,
                payloads[feed] | {"created_at": created_at},
                rng.randint(0, 30),
                **overrides,
            )
        )
    return events


def assert_matches_sql(result_df, job_name, folder):
    assert_same_rows(
        result_df.toArrow(), run_sql(expected_sql.build_statement(job_name), folder)
    )


@pytest.mark.parametrize(
    "name", ["stream_order_upsert", "stream_customer_totals", "stream_window_counts"]
)
def test_output_is_unaffected_by_late_events_and_crash_recovery(
    spark, source, target, stop_after_commit, name
):
    events = generate_conflicting_events(180)
    existing_orders = [make_order(order_id=n, store_id=1 + n % 2) for n in range(1, 7)]
    folder = source(
        feed_events=events[:50],
        food_orders=existing_orders,
        order_items=[make_item(n, "Soup") for n in (1, 2, 3)],
    )
    stop_after_commit(JOBS[name], spark, folder, target)
    append_source_file(folder, "feed_events", events[40:120])
    append_source_file(folder, "feed_events", events[120:] + events[:5])
    assert_matches_sql(
        JOBS[name](spark, folder, target, trigger=Trigger(max_files=1)), name, folder
    )
    assert (
        Warehouse(spark, target).manifest.version == 3
    ), "each file is committed exactly once"
    if name == "stream_order_upsert":
        assert integrity_audit(spark, target).filter("bad_rows > 0").collect() == []


def test_late_first_event_reassigns_order_and_updates_customer_timestamps(
    spark, source, target
):
    def make_poll_event(order_id, minute, customer_id, days, **columns):
        payload = {
            "id": order_id,
            "customer": {"id": customer_id},
            "total": minute,
            "created_at": time_ago(days=days).isoformat(),
        }
        return make_event("polling", payload, minute, **columns)

    events = [make_poll_event(n, 10, 7, days=n) for n in (1, 2, 3)] + [
        make_poll_event(4, 10, 9, days=4),
        make_poll_event(1, 5, 7, 1, store_code="C3"),
    ]
    folder = source(feed_events=[*events, make_event("polling", "{")])
    stream_customer_totals(spark, folder, target)
    append_source_file(
        folder, "stores", [STORES[0] | {"store_id": 3, "store_code": "C3"}]
    )
    append_source_file(
        folder,
        "feed_events",
        [
            make_poll_event(3, 1, 8, days=9),
            make_poll_event(4, 1, None, days=4),
            make_poll_event(2, 25, 8, days=8),
        ],
    )
    totals_df = stream_customer_totals(spark, folder, target)
    assert collect_by_key(
        totals_df,
        "store_id source_customer_id",
        "orders spend first_order_at last_order_at",
    ) == {
        (1, "7"): (2, 35, time_ago(days=2), time_ago(days=1)),
        (1, "8"): (1, 10, time_ago(days=9), time_ago(days=9)),
        (3, "7"): (1, 5, time_ago(days=1), time_ago(days=1)),
    }
    tables = Warehouse(spark, target)
    assert {name for name in tables.manifest.tables if not tables[name].isEmpty()} == {
        "customer_totals"
    }
    assert collect_by_key(
        stream_metrics(spark, target), "batch_id", "seen rejected state_rows"
    ) == {0: (6, 1, 2), 1: (3, 0, 2)}


def test_repoll_in_later_batch_does_not_restore_stale_contact_details(
    spark, source, target
):
    def make_poll_event(order_id, minute, name):
        return make_event(
            "polling", {"id": order_id, "customer": {"id": 9, "name": name}}, minute
        )

    folder = source(
        feed_events=[make_poll_event(1, 0, "Old"), make_poll_event(2, 1, "New")]
    )
    stream_order_upsert(spark, folder, target)
    append_source_file(folder, "feed_events", [make_poll_event(1, 2, "Old")])
    stream_order_upsert(spark, folder, target)
    tables = Warehouse(spark, target)
    assert collect_by_key(tables["diners"], "source_customer_id", "customer_name") == {
        "9": "New"
    }
    assert collect_by_key(
        tables["load_report"], "store_id", "new_orders updated_orders"
    ) == {1: (0, 1)}
    assert collect_by_key(
        stream_metrics(spark, target), "batch_id", "seen rejected"
    ) == {0: (2, 0), 1: (1, 0)}


def test_redelivery_extends_dedup_window_across_batches_and_restarts(
    spark, source, target
):
    minutes = [0, 25, 50, 75.1, 200, 200, 300]
    duplicates = [
        make_event("polling", "same", minute, store_code=None) for minute in minutes
    ]
    sales = [make_event("pos_sale", "same", minute) for minute in (0, 290)]
    folder = source(feed_events=[duplicates[0], duplicates[1], sales[0]])
    stream_dedup(spark, folder, target, more_to_come=True)
    # Of the two duplicates with the same received_at, the one with the lower event_id lands in a later file.
    append_source_file(
        folder,
        "feed_events",
        [duplicates[1], duplicates[2], duplicates[3], duplicates[5]],
    )
    stream_dedup(spark, folder, target, more_to_come=True)
    append_source_file(folder, "feed_events", [duplicates[4], sales[1], duplicates[6]])
    deduped_df = stream_dedup(spark, folder, target, trigger=Trigger(max_files=1))
    expected = [duplicates[0], duplicates[3], duplicates[4], duplicates[6], sales[0]]
    assert collect_by_key(deduped_df, "event_id", "received_at") == {
        row["event_id"]: row["received_at"] for row in expected
    }
    assert (
        Warehouse(spark, target)["payload_sightings"]
        .filter("copy.feed = 'polling'")
        .count()
        == 1
    )


@pytest.mark.parametrize(
    "trigger", [Trigger(max_bytes=2_000), Trigger(max_files=1)], ids=["bytes", "files"]
)
def test_backlog_over_batch_limit_is_deduplicated_in_arrival_order(
    spark, source, target, trigger
):
    duplicates = [
        make_event("polling", "same", minute) for minute in (0, 10, 30, 200, 210, 500)
    ]
    folder = source(feed_events=[duplicates[1], duplicates[5]])
    append_source_file(folder, "feed_events", [duplicates[2], duplicates[4]])
    append_source_file(folder, "feed_events", [duplicates[0], duplicates[3]])
    deduped_df = stream_dedup(spark, folder, target, trigger=trigger)
    assert sorted(row.event_id for row in deduped_df.collect()) == [
        duplicates[n]["event_id"] for n in (0, 3, 5)
    ]
    assert_matches_sql(deduped_df, "stream_dedup", folder)


def test_redelivery_at_end_of_batch_extends_dedup_window(spark, source, target):
    first, second, third = (
        make_event("polling", "same", minute) for minute in (1, 2, 26.5)
    )
    folder = source(feed_events=[first, second])
    stream_dedup(spark, folder, target, more_to_come=True)
    append_source_file(folder, "feed_events", [third])
    assert [row.event_id for row in stream_dedup(spark, folder, target).collect()] == [
        first["event_id"]
    ]


@pytest.mark.parametrize(
    ("lateness", "passing", "late"), [(0, [1, 2], [0]), (120, [0, 2], [])]
)
def test_event_behind_watermark_skips_dedup_and_goes_to_late_events(
    spark, source, target, lateness, passing, late
):
    duplicates = [make_event("polling", "same", minute) for minute in (0, 10, 100)]
    folder = source(feed_events=duplicates[1:])
    stream_dedup(spark, folder, target, more_to_come=True, lateness_minutes=lateness)
    append_source_file(
        folder, "feed_events", [duplicates[0], duplicates[0], duplicates[1]]
    )
    deduped_df = stream_dedup(spark, folder, target, lateness_minutes=lateness)
    for df, expected in (
        (deduped_df, passing),
        (read_log(spark, f"{target}/late_events"), late),
    ):
        assert sorted(row.event_id for row in df.collect()) == [
            duplicates[n]["event_id"] for n in expected
        ]
    assert collect_by_key(stream_metrics(spark, target), "batch_id", "seen late") == {
        0: (2, 0),
        1: (3, len(late)),
    }


def test_restart_between_events_with_same_timestamp_marks_none_late(
    spark, source, target
):
    first, other, duplicate = (
        make_event("polling", payload) for payload in ("same", "other", "same")
    )
    folder = source(feed_events=[first])
    stream_dedup(spark, folder, target)
    append_source_file(folder, "feed_events", [first, other, duplicate])
    assert_matches_sql(stream_dedup(spark, folder, target), "stream_dedup", folder)


def test_alerts_advance_without_new_data_and_are_corrected_by_late_orders(
    spark, source, target
):
    history = [
        make_order(created_at=time_ago(weeks=week, minutes=minute))
        for week in range(1, 5)
        for minute in range(0, 200, 9)
    ]
    folder = source(
        food_orders=history,
        feed_events=[make_event("polling", "", received_at=time_ago(hours=2))],
    )
    assert (
        stream_alerts(spark, folder, target, clock=Clock(time_ago(hours=1))).count()
        == 247
    )
    assert stream_alerts(spark, folder, target).count() == 259
    append_source_file(
        folder, "food_orders", [make_order(created_at=time_ago(minutes=100))]
    )
    assert_matches_sql(stream_alerts(spark, folder, target), "stream_alerts", folder)


def test_alerts_reflect_orders_inserted_and_canceled_by_upserts(spark, source, target):
    def make_poll_events(status, order_ids, minutes_ago):
        payload = {"status": status, "created_at": time_ago(minutes=20).isoformat()}
        return [
            make_event(
                "polling",
                payload | {"id": n},
                received_at=time_ago(minutes=minutes_ago),
            )
            for n in order_ids
        ]

    folder = source(
        food_orders=[make_order()],
        feed_events=[make_event("ping", "", minute) for minute in range(0, 900, 9)],
    )
    inserted = make_poll_events("closed", range(5), 9)
    canceled = make_poll_events("canceled", range(3), 2)
    for events, valid_count, expected_status in [
        (inserted, 6, "ok"),
        (canceled, 3, "warning"),
    ]:
        append_source_file(folder, "feed_events", events)
        stream_order_upsert(spark, folder, target)
        assert collect_by_key(
            stream_alerts(spark, folder, target), "tick", "today_orders overall"
        )[NOW] == (valid_count, expected_status)
        batch_alerts_df = JOBS["anomaly_alerts"](spark, target).filter(
            "store_id IS NULL"
        )
        assert collect_by_key(batch_alerts_df, "rule", "observed overall")[
            "slow_day"
        ] == (valid_count, expected_status)
    assert (
        Warehouse(spark, target)["alert_heartbeats"].count() == 3
    ), "earlier days take one row"


def test_watchdog_uses_point_in_time_order_state_regardless_of_batching(
    spark, source, target, stop_after_commit
):
    rng, events = random.Random(3), []
    for _ in range(150):
        created_at = time_ago(weeks=rng.choice([0, 0, 1]), minutes=rng.randint(0, 200))
        updated_at = created_at + timedelta(minutes=rng.randint(0, 50))
        timestamps = {
            "created_at": created_at.isoformat(),
            "updated_at": updated_at.isoformat(),
        }
        payload = {
            "id": rng.randint(1, 40),
            "status": rng.choice(["closed", "canceled", "confirmed", None]),
        } | timestamps
        events.append(
            make_event(
                "polling",
                payload,
                received_at=time_ago(minutes=rng.choice([3_000, *range(-10, 200, 7)])),
            )
        )
    folder = source(
        feed_events=events[:50],
        food_orders=[make_order(order_id=n) for n in range(1, 12)],
    )
    stop_after_commit(live_watchdog, spark, folder, target)
    append_source_file(folder, "feed_events", events[40:100])
    append_source_file(folder, "feed_events", events[100:])
    assert_matches_sql(
        live_watchdog(spark, folder, target, trigger=Trigger(max_bytes=1)),
        "live_watchdog",
        folder,
    )
    assert (
        Warehouse(spark, target).manifest.version == 3
    ), "a backlog over the byte limit takes several batches"


def test_running_alert_stream_triggers_batches_without_new_files(spark, source, target):
    folder = source()
    stream_thread = threading.Thread(
        target=lambda: stream_alerts(
            spark, folder, target, trigger=Trigger(every="1 second")
        )
    )
    stream_thread.start()
    deadline = time.monotonic() + 180
    try:
        while Warehouse(spark, target).manifest.version < 2:
            assert stream_thread.is_alive() and time.monotonic() < deadline
            time.sleep(0.2)
    finally:
        for query in spark.streams.active:
            query.stop()
        stream_thread.join()
    assert set(
        collect_by_key(
            Warehouse(spark, target)["alert_status"], "tick", "overall"
        ).values()
    ) == {"ok"}


def write_json_lines(folder: Path, file_name: str, events: list[dict]) -> None:
    folder.mkdir(exist_ok=True)
    (folder / file_name).write_text(
        "\n".join(json.dumps(row, default=lambda ts: ts.isoformat()) for row in events)
    )


def test_raw_log_stores_each_event_exactly_once(spark, source, tmp_path):
    # The payloads are synthetic and intentionally malformed.
    events = [
        make_event(
            "polling",
            '{"name": "Pão\n\\u00e3 😀',
            received_at=time_ago(hours=21, minutes=30, microseconds=1),
        ),
        make_event(
            "ping", "", store_code="a1", received_at=time_ago(hours=21, minutes=30)
        ),
        make_event(None, " null ", store_code=None, received_at=time_ago(hours=1)),
    ]
    folder = source()
    landing_dir = tmp_path / "landing"
    for file_name, rows in (("first", events[:2] * 2), ("second", events)):
        write_json_lines(landing_dir, file_name, rows)
        log_df = raw_event_log(
            spark, folder, landing=str(landing_dir), log=str(tmp_path / "log")
        )
    expected = {row["event_id"]: (row["payload"], row["received_at"]) for row in events}
    assert collect_by_key(log_df, "event_id", "payload received_at") == expected
    assert collect_by_key(log_df, "feed", "store_id") == {
        "polling": 1,
        "ping": None,
        None: None,
    }
    assert sorted(
        path.name[-10:] for path in (tmp_path / "log").glob("arrival_date=*")
    ) == ["2024-07-16", "2024-07-17"]

    truncated_line = (
        '{"event_id": 1, "received_at": "2024-07-17T10:00:00Z", "payload": "{'
    )
    (landing_dir / "cut").write_text(
        f'{truncated_line}\n\n{{"payload": "without an id"}}'
    )
    write_json_lines(landing_dir, "third", [make_event("polling", {})])
    assert (
        raw_event_log(
            spark, folder, landing=str(landing_dir), log=str(tmp_path / "log")
        ).count()
        == 4
    )
    rejects = collect_by_key(
        spark.read.parquet(str(tmp_path / "log_rejects")), "line", "file"
    )
    assert rejects.keys() == {
        truncated_line,
        '{"payload": "without an id"}',
    } and rejects[truncated_line].endswith("cut")
    metrics_df = stream_metrics(spark, str(tmp_path / "log_reports"))
    assert collect_by_key(metrics_df, "batch_id", "seen rejected") == {
        0: (4, 0),
        1: (3, 0),
        2: (3, 2),
    }

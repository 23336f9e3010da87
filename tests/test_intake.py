"""Tests that a job consumes each event exactly once, whether pending files are filtered by name or with a join."""

import os
from pathlib import Path

import pytest

from tests.builders import STORES, make_event, append_source_file
from tillhouse import Warehouse
from tillhouse.operators import joins
from tillhouse.plans.intake import consume_new_events


@pytest.fixture(params=["by name", "by broadcast", "by shuffle"])
def take(request, spark, source, target, monkeypatch):
    """Return a function that consumes a log's new events in a separate commit and returns their sorted IDs."""
    if request.param != "by name":
        monkeypatch.setattr(joins, "MAX_PUSHED_KEYS", 0)
    if request.param == "by shuffle":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    source_dir = source()

    def consume(log_dir, **options):
        with Warehouse.for_job(spark, source_dir, target).commit() as commit:
            return sorted(
                row.event_id
                for row in consume_new_events(
                    commit, "job", log_dir and str(log_dir), **options
                ).collect()
            )

    return consume


def ids(*events):
    return sorted(event["event_id"] for event in events)


def write_log_file(folder: Path, *events: dict, modified: int) -> Path:
    """Write the events to a new file under `folder` and set its mtime to `modified` (epoch seconds)."""
    existing_paths = set(folder.rglob("*"))
    append_source_file(folder, "feed_events", events)
    (new_file,) = (
        path for path in set(folder.rglob("*")) - existing_paths if path.is_file()
    )
    os.utime(new_file, (modified, modified))
    return new_file


def test_resumes_partially_consumed_file_and_reads_late_arriving_file(take, tmp_path):
    log_dir = tmp_path / "raw log 100%"
    before_cutoff, after_cutoff, late_event = (
        make_event("polling", "", minute) for minute in (0, 20, 5)
    )
    write_log_file(log_dir / "first é", before_cutoff, after_cutoff, modified=2_000)
    assert take(log_dir, until=late_event["received_at"]) == ids(before_cutoff)
    write_log_file(log_dir / "copied in", late_event, modified=1_000)
    assert take(log_dir) == ids(after_cutoff, late_event)
    assert take(log_dir) == []
    assert take(log_dir, scope="another") == ids(
        before_cutoff, after_cutoff, late_event
    )


def test_fully_consumed_file_is_not_reopened(take, tmp_path):
    log_dir = tmp_path / "log"
    first_event = make_event("polling", "")
    second_event = make_event("polling", "")
    consumed_file = write_log_file(log_dir, first_event, modified=1_000)
    assert take(log_dir) == ids(first_event)
    # Corrupt the file but preserve its size and mtime, so any attempt to read it again fails.
    consumed_file.write_bytes(bytes(consumed_file.stat().st_size))
    os.utime(consumed_file, (1_000, 1_000))
    write_log_file(log_dir, second_event, modified=2_000)
    assert take(log_dir) == ids(second_event)


def test_registering_store_replays_its_events_once(take, tmp_path):
    known_store_event = make_event("polling", "")
    unknown_store_event = make_event("polling", "", store_code="C3")
    append_source_file(
        tmp_path / "source", "feed_events", [known_store_event, unknown_store_event]
    )
    assert take(None) == ids(known_store_event, unknown_store_event)
    append_source_file(
        tmp_path / "source", "stores", [STORES[0] | {"store_id": 3, "store_code": "C3"}]
    )
    assert take(None) == ids(unknown_store_event)
    assert take(None) == []

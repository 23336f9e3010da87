"""Streaming deduplication of payloads that are redelivered by overlapping polls.

A redelivery extends its payload's deduplication window, which ``dropDuplicatesWithinWatermark`` does not
support, so state is kept in a table of recently seen payloads instead. That state requires events in arrival
order, which the files do not guarantee. Each micro-batch therefore reads all available files and is split
into arrival-time ranges according to the trigger's limit.

An event-time watermark preserves that order across batches. Events are buffered until the watermark passes them,
and those that arrive behind it can no longer be deduplicated. Spark's built-in watermark would silently drop
them, so this one is stored in the commit, and late events go to a side output.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    col,
    count,
    format_string,
    lit,
    size,
    struct,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from tillhouse.clock import MICROS_PER_MINUTE, Clock
from tillhouse.operators import redelivery
from tillhouse.plans.arguments import validate_range
from tillhouse.plans.defaults import CLOCK
from tillhouse.plans.intake import add_row_counts
from tillhouse.sources import event_log, files, schemas
from tillhouse.sources.warehouse import Commit, Warehouse
from tillhouse.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    run_micro_batches,
    read_table_stream,
)

_SIGHTINGS = "payload_sightings"
_HELD = "held_events"
_WATERMARK = "dedup_watermark"
_MAX_LATENESS_MINUTES = 366 * 24 * 60


def _count_arrival_ranges(batch_df: DataFrame, folder: str, trigger: Trigger) -> int:
    """Return the number of ranges needed for a batch from ``folder`` to fit the trigger's file or byte limit."""
    if (
        trigger.max_files is None
        and files.size_in_bytes(batch_df.sparkSession, folder) <= trigger.max_bytes
    ):
        return 1
    file_count, total_bytes = (
        batch_df.select("file")
        .distinct()
        .agg(count("*"), zeroifnull(F.sum("file.file_size")))
        .first()
    )
    return math.ceil(
        total_bytes / trigger.max_bytes
        if trigger.max_files is None
        else file_count / trigger.max_files
    )


def _split_by_arrival_time(
    events: DataFrame, num_ranges: int, staging_folder: str
) -> list[DataFrame]:
    """Split events into up to ``num_ranges`` arrival-time ranges, oldest first. Equal timestamps share a range."""
    if num_ranges <= 1:
        return [events]
    spark = events.sparkSession
    arrival_micros = unix_micros("received_at")
    (boundaries,) = events.agg(
        approx_percentile(
            zeroifnull(arrival_micros), [n / num_ranges for n in range(1, num_ranges)]
        )
    ).first()
    range_index = size(
        F.filter(lit(boundaries), lambda boundary: boundary < arrival_micros)
    )
    files.add_parquet(
        events.withColumn("range", format_string("%010d", range_index)),
        staging_folder,
        ["range"],
    )
    return [
        event_log.read_events(spark, f"{staging_folder}/{partition}")
        for partition in files.list_partitions(spark, staging_folder)
    ]


def _divert_late_events(commit: Commit, batch_df: DataFrame, clock: Clock) -> DataFrame:
    """Append events behind the watermark to ``late_events``, unless already emitted, and return the on-time events."""
    tables = commit.warehouse
    if (watermark := tables.manifest.marks.get(_WATERMARK)) is None:
        return batch_df
    is_late = col("received_at") < timestamp_micros(lit(watermark))
    (min_late_date,) = (
        batch_df.filter(is_late).agg(F.min(clock.local_date("received_at"))).first()
    )
    if min_late_date is not None:
        emitted_df = event_log.read_log(tables.spark, f"{tables.folder}/passed_events")
        recent_emitted_df = emitted_df.filter(col("arrival_date") >= min_late_date)
        late_df = commit.stage(
            batch_df.filter(is_late)
            .join(recent_emitted_df, "event_id", "left_anti")
            .dropDuplicates(["event_id"])
        )
        event_log.append_new_events(late_df, f"{tables.folder}/late_events", clock)
        add_row_counts(commit, Counter(late=late_df.count()))
    return batch_df.filter(~is_late)


def _emit_deduplicated_events(
    commit: Commit,
    range_dfs: Sequence[DataFrame],
    clock: Clock,
    lateness_micros: int | None,
) -> None:
    """For each range, advance the watermark, emit the first deliveries behind it, and evict expired state.

    The watermark trails the latest event by ``lateness_micros``. Even with zero lateness, events at the latest
    timestamp are buffered, since a duplicate with the same timestamp and a lower ID may follow. A lateness of None
    means the stream has ended, and flushes the buffer.
    """
    tables = commit.warehouse
    arrival_micros = unix_micros("received_at")
    buffered_df = tables.find(_HELD)
    state_df = tables.find(_SIGHTINGS)
    watermark = tables.manifest.marks.get(_WATERMARK)
    for range_df in range_dfs:
        events = range_df if buffered_df is None else range_df.unionByName(buffered_df)
        (max_arrival_micros,) = events.agg(F.max(arrival_micros)).first()
        if max_arrival_micros is None:
            continue
        range_watermark = max_arrival_micros - (lateness_micros or 0)
        watermark = commit.marks[_WATERMARK] = (
            range_watermark if watermark is None else max(watermark, range_watermark)
        )
        should_buffer = (
            lit(False) if lateness_micros is None else arrival_micros >= watermark
        )
        dedup_result_df = commit.stage(
            redelivery.deduplicate_events(
                files.ensure_parallelism(events.filter(~should_buffer)), state_df
            )
        )
        buffered_df = commit.stage(events.filter(should_buffer))
        state_df = redelivery.unexpired_dedup_state(dedup_result_df, watermark)
        event_log.append_new_events(
            redelivery.first_deliveries(dedup_result_df),
            f"{tables.folder}/passed_events",
            clock,
        )
    if _WATERMARK in commit.marks:
        commit.replace(_HELD, buffered_df)
        commit.replace(_SIGHTINGS, state_df)


def stream_dedup(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    checkpoint: str | None = None,
    clock: Clock = CLOCK,
    trigger: Trigger = AVAILABLE_NOW,
    more_to_come: bool = False,
    lateness_minutes: int = 0,
) -> DataFrame:
    """Append deduplicated events to ``<target>/passed_events`` and return its contents.

    Events in the pending files may be in any order. Set ``more_to_come`` if a later run will resume the
    stream; the latest ``lateness_minutes`` of events then stay buffered to allow for older events still in flight.
    Emitted events are never retracted, so an event that exceeds the allowed lateness skips payload deduplication
    and goes to ``<target>/late_events``, which can be loaded like any other event log.
    """
    tables = Warehouse.for_job(spark, source, target)
    lateness_micros = (
        validate_range("lateness_minutes", lateness_minutes, 0, _MAX_LATENESS_MINUTES)
        * MICROS_PER_MINUTE
    )
    is_final_run = not more_to_come and trigger.every is None
    events = read_table_stream(tables, "feed_events", Trigger(max_bytes=sys.maxsize))
    stream_df = events.withColumn(
        "file", struct("_metadata.file_path", "_metadata.file_size")
    )

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        row_count_future = commit.meanwhile(batch_df.count)
        num_ranges = _count_arrival_ranges(
            batch_df, tables.delivered_path("feed_events"), trigger
        )
        with files.temporary_folder(spark) as staging_folder:
            on_time_df = _divert_late_events(commit, batch_df.drop("file"), clock)
            _emit_deduplicated_events(
                commit,
                _split_by_arrival_time(on_time_df, num_ranges, staging_folder),
                clock,
                lateness_micros,
            )
        add_row_counts(commit, Counter(seen=row_count_future.result()))

    run_micro_batches(tables, "dedup", stream_df, process_batch, checkpoint, trigger)
    if (
        is_final_run
        and (buffered_df := tables.find(_HELD)) is not None
        and not buffered_df.isEmpty()
    ):
        with tables.commit() as commit:
            _emit_deduplicated_events(
                commit,
                [files.empty_table(spark, schemas.TABLE_SCHEMAS["feed_events"])],
                clock,
                None,
            )
    return event_log.read_log(spark, f"{tables.folder}/passed_events").drop(
        "store_id", "arrival_date"
    )

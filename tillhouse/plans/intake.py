"""Incremental reads of the events and posts that a job has not processed yet.

A job's checkpoint is written in the same commit as its output, so an interrupted job
neither loses nor duplicates data.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    concat_ws,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.functions import col

from tillhouse.functions.columns import named
from tillhouse.operators.documents import parse_in_stages
from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.joins import (
    collect_pushdown_values,
    select_join_keys,
    semi_join_keys,
)
from tillhouse.sources.event_log import read_events
from tillhouse.sources.files import empty_table, staged
from tillhouse.sources.schemas import TABLE_SCHEMAS
from tillhouse.sources.warehouse import Commit, Warehouse

_LEDGER_SCHEMA = "name string, stamp string, scope string, through timestamp"
_INPUT_KEY = ["scope", "name"]
_STORE_FINGERPRINT = "store"
_MAX_TIMESTAMP = datetime.max.replace(tzinfo=UTC) - timedelta(days=1)
_COMMIT_ROW_COUNTS: WeakKeyDictionary[Commit, list[Counter[str]]] = WeakKeyDictionary()


def read_all_events(tables: Warehouse, log: str | None) -> DataFrame:
    """Read events from ``log`` (a raw log or any Parquet folder of events), defaulting to ``feed_events``."""
    return tables["feed_events"] if log is None else read_events(tables.spark, log)


def _list_inputs(tables: Warehouse, folder: str) -> DataFrame:
    """List all event files and registered stores. A file's ``stamp`` is a fingerprint that changes on rewrite."""
    listing = tables.spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    modified_micros = unix_micros("modificationTime")
    fingerprint = concat_ws(" ", "length", modified_micros)
    file_columns = named(
        name="path",
        stamp=fingerprint,
        modified=modified_micros,
        file="_metadata.file_path",
    )
    store_columns = named(name="store_code", stamp=lit(_STORE_FINGERPRINT))
    return union_by_name(
        listing.select(*file_columns), tables["stores"].select(*store_columns)
    )


def _read_event_files(
    files: DataFrame, folder: str, min_modified_micros: int
) -> DataFrame:
    """Read events from the given ``files`` in a folder, all modified at or after ``min_modified_micros``.

    Small file sets are read by path. For a large backlog, the paths stay on the executors: the folder scan
    prunes older files, and a semi join drops rows from any other files that were not requested.
    """
    if (paths := collect_pushdown_values(files, "name")) is not None:
        return read_events(files.sparkSession, *paths)
    raw_events = files.sparkSession.read.schema(TABLE_SCHEMAS["feed_events"]).parquet(
        folder, recursiveFileLookup=True
    )
    recent = raw_events.filter(
        col("_metadata.file_modification_time")
        >= timestamp_micros(lit(min_modified_micros))
    )
    return semi_join_keys(
        recent.withColumn("file", col("_metadata.file_path")),
        select_join_keys(files, ["file"]),
    ).drop("file")


def _find_unprocessed_events(
    tables: Warehouse,
    job: str,
    log: str | None,
    until: datetime,
    scope: str,
    stage: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame | None]:
    """Return a job's unprocessed events up to ``until`` and their pending inputs (``None`` if there is nothing to read)."""
    folder = log or tables.delivered_path("feed_events")
    ledger = tables.find(f"{job}_inputs")
    checkpoints = (
        empty_table(tables.spark, _LEDGER_SCHEMA) if ledger is None else ledger
    ).filter(col("scope") == scope)
    inputs = _list_inputs(tables, folder).join(
        checkpoints.drop("scope"), ["name", "stamp"], "left"
    )
    pending = stage(
        inputs.filter(isnull("through") | (col("through") < until)).hint("rebalance")
    )

    is_store = col("stamp") == _STORE_FINGERPRINT
    aggregates = named(
        oldest=F.min("modified"), stores=collect_set(when(is_store, col("name")))
    )
    batches = []
    # One row for new inputs, and one for each high-water mark left by an earlier run.
    for watermark_micros, min_modified, new_stores in (
        pending.groupBy(unix_micros("through")).agg(*aggregates).collect()
    ):
        watermark = timestamp_micros(lit(watermark_micros).cast("bigint"))
        if min_modified is not None:
            raw_events = _read_event_files(
                pending.filter(~is_store & col("through").eqNullSafe(watermark)),
                folder,
                min_modified,
            )
            batches.append(
                raw_events
                if watermark_micros is None
                else raw_events.filter(col("received_at") > watermark)
            )
        if new_stores and not checkpoints.isEmpty():
            batches.append(
                read_all_events(tables, log).filter(col("store_code").isin(new_stores))
            )
    if not batches:
        return empty_table(tables.spark, TABLE_SCHEMAS["feed_events"]), None
    return union_by_name(*batches).filter(col("received_at") <= until), pending


def waiting_events(
    tables: Warehouse, job: str, log: str | None = None, scope: str = ""
) -> DataFrame:
    """Return the same events as ``consume_new_events`` without advancing the checkpoint."""
    return _find_unprocessed_events(tables, job, log, _MAX_TIMESTAMP, scope, staged)[0]


def consume_new_events(
    commit: Commit,
    job: str,
    log: str | None = None,
    until: datetime | None = None,
    scope: str = "",
) -> DataFrame:
    """Return the job's unprocessed events received up to ``until``, and advance its checkpoint.

    Progress is tracked per file rather than by a global timestamp, so late-arriving events are never missed.
    Fully processed files are reread only for the events of newly registered stores. Runs that consume
    different subsets of the events must use different ``scope`` values.
    """
    until = until or _MAX_TIMESTAMP
    events, pending = _find_unprocessed_events(
        commit.warehouse, job, log, until, scope, commit.stage
    )
    if pending is not None:
        checkpoint = named(
            scope=lit(scope),
            through=when(col("stamp") == _STORE_FINGERPRINT, _MAX_TIMESTAMP).otherwise(
                until
            ),
        )
        commit.upsert(
            f"{job}_inputs",
            pending.select("name", "stamp", *checkpoint).hint("rebalance"),
            _INPUT_KEY,
        )
    return events


def pending_posts(tables: Warehouse, table: str, routes: Sequence[str]) -> DataFrame:
    """Return the posts for ``routes`` that have not been applied to ``table``."""
    posts = tables["api_posts"].filter(col("route").isin(*routes))
    applied = tables.find(f"{table}_posts")
    return posts if applied is None else posts.join(applied, "post_id", "left_anti")


def pending_posts_in_batch(
    commit: Commit, batch: DataFrame, tables: Sequence[str]
) -> DataFrame:
    """Return the posts in a micro-batch that have not been applied to any of the ``tables``."""
    if not (
        ledgers := list(
            filter(None, (commit.warehouse.find(f"{table}_posts") for table in tables))
        )
    ):
        return batch
    # Ids mostly increase over time, so filtering on the minimum lets the scan skip files of older posts.
    (min_post_id,) = batch.agg(F.min("post_id")).first()
    return commit.stage(
        batch.join(
            union_by_name(*ledgers).filter(col("post_id") >= min_post_id),
            "post_id",
            "left_anti",
        )
    )


def consume_new_posts(
    commit: Commit,
    table: str,
    routes: Sequence[str],
    until: datetime | None = None,
    pending: DataFrame | None = None,
) -> DataFrame:
    """Return the posts for ``routes`` up to ``until`` and mark them applied. ``pending`` defaults to ``pending_posts``."""
    posts = (
        pending_posts(commit.warehouse, table, routes) if pending is None else pending
    )
    posts = posts.filter(
        col("route").isin(*routes) & (col("received_at") <= (until or _MAX_TIMESTAMP))
    )
    commit.append(f"{table}_posts", posts.select("post_id"))
    return posts


def add_row_counts(commit: Commit, counts: Counter[str]) -> None:
    """Record counts of seen, rejected or late rows for a commit."""
    _COMMIT_ROW_COUNTS.setdefault(commit, []).append(counts)


def get_row_counts(commit: Commit) -> Counter[str]:
    """Return the total row counts recorded for a commit."""
    return sum(_COMMIT_ROW_COUNTS.get(commit, []), Counter())


def parse_and_stage(
    commit: Commit, df: DataFrame, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Parse events or posts into staging files kept until the commit ends, and record their row counts."""
    parsed, counts = parse_in_stages(df, parse, commit.stage)
    add_row_counts(commit, counts)
    return parsed


def parse_for_report(
    df: DataFrame, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Parse events or posts into staging files kept until the application ends."""
    return parse_in_stages(df, parse, staged)[0]

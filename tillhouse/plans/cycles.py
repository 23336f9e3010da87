"""Scheduled incremental jobs that process the data received since the previous run."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.functions import col

from tillhouse.operators import order_merge
from tillhouse.plans.defaults import BACK_OFFICE_CUTOFFS, BRAND_SITES, SYNC_CUTOFFS
from tillhouse.plans.filing import prepare_for_cycle
from tillhouse.plans.intake import consume_new_events, waiting_events, pending_posts
from tillhouse.plans.loading import LAST_LOAD, load_live_events
from tillhouse.plans.posting import BACK_OFFICE_HANDLER, apply_posts
from tillhouse.sources.warehouse import Commit, Warehouse

# Runs one cycle up to an optional cutoff and returns the rows to append, keyed by log table name.
_CycleFn = Callable[[Commit, datetime | None], dict[str, DataFrame]]


def _run_cycles(
    tables: Warehouse,
    counter_key: str,
    cutoffs: Sequence[datetime],
    run_cycle: _CycleFn,
) -> None:
    """Run one cycle per unprocessed cutoff, then a final cycle for the remaining data."""
    completed_cycles = tables.manifest.marks.get(counter_key, 0)
    for cycle_number, cutoff in enumerate(
        [*sorted(cutoffs)[completed_cycles:], None], completed_cycles + 1
    ):
        with tables.commit() as commit:
            commit.marks[counter_key] = cycle_number
            for log_table, df in run_cycle(commit, cutoff).items():
                commit.append(
                    log_table, df.select(lit(cycle_number).alias("cycle"), "*")
                )


def incremental_sync(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    cutoffs: Sequence[datetime] = SYNC_CUTOFFS,
    log: str | None = None,
    brand_sites: Mapping[str, str] = BRAND_SITES,
) -> DataFrame:
    """Incrementally load live events from both feeds and return the order change log for every cycle.

    Runs one cycle per cutoff and a final cycle for the remainder, so empty ``cutoffs`` give a single cycle.
    Each cycle's per-store counts are appended to ``cycle_reports``.
    """

    def run_cycle(commit: Commit, cutoff: datetime | None) -> dict[str, DataFrame]:
        load_live_events(
            commit, consume_new_events(commit, "live", log, cutoff), brand_sites
        )
        changes = order_merge.build_change_log(commit.written(LAST_LOAD))
        return {
            "order_changes": changes,
            "cycle_reports": commit.written("load_report"),
        }

    tables = Warehouse.for_job(spark, source, target)
    prepare_for_cycle(tables, lambda: waiting_events(tables, "live", log))
    _run_cycles(tables, "sync_cycle", cutoffs, run_cycle)
    return tables["order_changes"]


def back_office_cycles(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    cutoffs: Sequence[datetime] = BACK_OFFICE_CUTOFFS,
) -> DataFrame:
    """Incrementally apply cost sheets, edits and hide requests, and return a settings snapshot per cycle.

    Runs one cycle per cutoff and a final cycle for the remainder, so empty ``cutoffs`` give a single cycle.
    After that, a new cycle runs only if posts are pending. ``post_id`` identifies the post that wrote each row.
    """

    def run_cycle(commit: Commit, cutoff: datetime | None) -> dict[str, DataFrame]:
        apply_posts(commit, BACK_OFFICE_HANDLER, cutoff)
        versions = commit.written("shop_settings_versions")
        return {
            "settings_history": versions.withColumn(
                "post_id", col("version.post_id")
            ).drop("version")
        }

    tables = Warehouse.for_job(spark, source, target)
    counter_key = "back_office_cycle"
    caught_up = tables.manifest.marks.get(counter_key, 0) > len(cutoffs)
    if not (
        caught_up
        and pending_posts(
            tables, BACK_OFFICE_HANDLER.table, BACK_OFFICE_HANDLER.routes
        ).isEmpty()
    ):
        _run_cycles(tables, counter_key, cutoffs, run_cycle)
    return tables["settings_history"]

"""Shared steps for merging posts into manually maintained tables.

Each post is applied exactly once, by the first job that consumes it. Posts may arrive out of order and across
multiple runs. Versions of writes and deletes are stored alongside each table, so the result is always the
same as applying all posts so far in the order they were received.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.clock import Clock
from tillhouse.operators import invoices, ledger, posts, settings
from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.joins import select_join_keys, semi_join_keys
from tillhouse.operators.numbering import highest_ids
from tillhouse.plans.intake import consume_new_posts, parse_and_stage
from tillhouse.sources.warehouse import Commit

_MERGE_KEYS = {
    "shop_settings": ["kind", "subject"],
    "lookup_rules": ["kind", "match_text"],
    "revenue_goals": ["goal_month", "brand"],
    "food_suppliers": ["supplier_name"],
}


class PostHandler(NamedTuple):
    """The target table, rejects table, routes, and parse and write functions for a group of posts."""

    table: str
    rejects: str
    routes: Sequence[str]
    parse: Callable[[DataFrame], DataFrame]
    write: Callable[[Commit, DataFrame], None]


def read_with_versions(commit: Commit, table: str) -> DataFrame:
    """Read a manually maintained table joined to its row- or field-level post versions, if any exist."""
    existing = commit.warehouse[table]
    versions = commit.warehouse.find(f"{table}_versions")
    if versions is None:
        return existing
    return existing.join(
        versions.drop(*set(existing.columns) - set(_MERGE_KEYS[table])),
        _MERGE_KEYS[table],
        "left",
    )


def _merge_and_write(
    table: str,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    commit: Commit,
    changes: DataFrame,
) -> None:
    versions_table = f"{table}_versions"
    commit.replace(versions_table, merge(read_with_versions(commit, table), changes))
    commit.replace(
        table, commit.written(versions_table).select(commit.warehouse[table].columns)
    )


def _write_with_exclusions(commit: Commit, changes: DataFrame) -> None:
    commit.replace(
        "exclusion_requests",
        settings.effective_exclusion_requests(
            changes, commit.warehouse.find("exclusion_requests")
        ),
    )
    edits = changes.filter(~changes["route"].isin(*settings.EXCLUSION_ROUTES))
    _merge_and_write(
        "shop_settings",
        settings.merge_back_office,
        commit,
        union_by_name(edits, commit.written("exclusion_requests")),
    )


def _write_invoices(commit: Commit, changes: DataFrame) -> None:
    """Recompute and upsert only the rows for invoice numbers affected by ``changes``."""
    tables = commit.warehouse
    existing = ledger.with_post_ids(commit.warehouse["invoices"])
    max_ids_future = commit.meanwhile(
        highest_ids,
        {"invoice_id": tables.manifest.marks.get("invoice_id", 0)},
        existing,
    )
    deleted = ledger.get_invoice_deletions(
        existing, changes, tables.find("deleted_invoices")
    )
    commit.upsert("deleted_invoices", deleted, ["invoice_id"])
    deleted = commit.new_rows("deleted_invoices")
    entries = ledger.get_invoice_entries(changes)

    affected_keys = select_join_keys(
        union_by_name(entries, deleted), ledger.INVOICE_NUMBER_KEY
    )
    affected_invoices = commit.stage(
        semi_join_keys(
            union_by_name(existing, commit.written("deleted_invoices")), affected_keys
        )
    )
    if (previous_entries := tables.find("invoices_versions")) is not None:
        entries = entries.unionByName(semi_join_keys(previous_entries, affected_keys))
    post_summaries = commit.stage(
        ledger.summarize_posts_by_number(entries, affected_invoices)
    )
    commit.upsert(
        "invoices_versions",
        ledger.filter_active_entries(entries, post_summaries),
        ledger.INVOICE_NUMBER_KEY,
    )

    commit.marks.update(max_ids_future.result().asDict())
    upserts = ledger.get_invoice_upserts(
        affected_invoices, entries, post_summaries, max_ids_future.result().invoice_id
    )
    commit.upsert("invoices", upserts, ["invoice_id"], cleared=deleted)


write_settings = partial(_merge_and_write, "shop_settings", settings.merge_settings)

SETTINGS_HANDLER = PostHandler(
    "shop_settings",
    "rejected_settings",
    settings.SETTING_ROUTES,
    settings.setting_changes,
    write_settings,
)
COST_SHEETS_HANDLER = PostHandler(
    "shop_settings",
    "rejected_costs",
    ["cost_import"],
    settings.cost_sheet_changes,
    write_settings,
)
EXCLUSIONS_HANDLER = PostHandler(
    "shop_settings",
    "rejected_exclusions",
    settings.EXCLUSION_ROUTES,
    settings.exclusion_changes,
    _write_with_exclusions,
)
BACK_OFFICE_HANDLER = PostHandler(
    "shop_settings",
    "rejected_back_office_posts",
    [*SETTINGS_HANDLER.routes, *COST_SHEETS_HANDLER.routes, *EXCLUSIONS_HANDLER.routes],
    settings.back_office_changes,
    _write_with_exclusions,
)
RULES_HANDLER = PostHandler(
    "lookup_rules",
    "rejected_rules",
    ["rule_import", "ingredient_supplier"],
    settings.rule_changes,
    partial(_merge_and_write, "lookup_rules", settings.merge_rules),
)
SUPPLIERS_HANDLER = PostHandler(
    "food_suppliers",
    "rejected_supplier_edits",
    ["supplier"],
    settings.supplier_changes,
    partial(_merge_and_write, "food_suppliers", settings.patch_suppliers),
)
INVOICES_HANDLER = PostHandler(
    "invoices",
    "rejected_invoices",
    invoices.ROUTES,
    invoices.invoice_changes,
    _write_invoices,
)


def build_goals_handler(clock: Clock) -> PostHandler:
    """Build the handler for revenue goal posts, resolving months in the clock's time zone."""
    parse = partial(settings.goal_changes, clock=clock)
    write = partial(_merge_and_write, "revenue_goals", settings.merge_goals)
    return PostHandler("revenue_goals", "rejected_goals", ["goal"], parse, write)


def apply_posts(
    commit: Commit,
    inbox: PostHandler,
    until: datetime | None = None,
    waiting: DataFrame | None = None,
) -> None:
    """Merge new posts up to ``until``, or the pending posts in ``waiting``, and quarantine rejected posts."""
    changes = parse_and_stage(
        commit,
        consume_new_posts(commit, inbox.table, inbox.routes, until, waiting),
        inbox.parse,
    )
    commit.append(inbox.rejects, posts.rejects(changes))
    inbox.write(commit, changes)

"""Parse and merge posted changes to settings, rules, goals and suppliers. See ``posts`` for the merge semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, isnull, lit, lower, struct, when
from pyspark.sql.functions import col

from tillhouse.clock import Clock
from tillhouse.functions.columns import any_of, named, make_struct
from tillhouse.functions.numbers import MONEY, SETTING, WHOLE_NUMBER
from tillhouse.functions.payload import as_lenient_amount, as_text
from tillhouse.functions.text import null_if_empty
from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.lookups import filter_by_kind
from tillhouse.operators.posts import (
    filter_accepted,
    merge,
    parse_posts,
    parse_bulk_posts,
    trimmed_field,
    with_rejection_reason,
)
from tillhouse.sources import schemas

SETTING_ROUTES = (
    "product_cost",
    "channel_fee",
    "pnl_config",
    "stock",
    "ingredient_cost",
)
EXCLUSION_ROUTES = ("exclude", "restore")
PNL_SUBJECTS = ("tax_pct", "delivery_cost")
MAX_CHANNEL_FEE_PCT = 60
# Sentinel brand for the group-wide goal.
ALL_BRANDS = "all"

_RULE_FIELDS = ("kind", "match_text", "maps_to")
_SUPPLIER_FIELDS = ("delivery_days", "term_days", "monthly_budget", "category")


def setting_changes(posts: DataFrame) -> DataFrame:
    """Parse posted costs, fees, tax settings and stock counts. Values are validated before rounding."""
    kind = col("route")
    name = trimmed_field("name")
    posted_amount = col("posted")
    setting_columns = {
        "kind": kind,
        "subject": when(kind == "product_cost", lower(name)).otherwise(name),
        "amount": when(kind == "stock", F.round(posted_amount, 3))
        .otherwise(F.round(posted_amount, 2))
        .try_cast(SETTING),
    }
    changes = parse_posts(posts, SETTING_ROUTES, schemas.SETTING_POST)
    return with_rejection_reason(
        changes.withColumn("posted", as_lenient_amount(col("doc.amount"))).withColumns(
            setting_columns
        ),
        blank_name=col("subject") == "",
        unreadable_amount=isnull("amount"),
        negative_amount=(kind != "stock") & (posted_amount < 0),
        fee_too_high=(kind == "channel_fee") & (posted_amount > MAX_CHANNEL_FEE_PCT),
        unknown_setting=(kind == "pnl_config") & ~col("subject").isin(*PNL_SUBJECTS),
    )


def cost_sheet_changes(posts: DataFrame) -> DataFrame:
    """Parse bulk-loaded cost sheets into setting changes. Sheets are trusted, so names are not normalized."""
    setting_columns = {
        "kind": lit("product_cost"),
        "subject": as_text(col("entry.name")),
        "amount": F.round(as_lenient_amount(col("entry.amount")), 2).try_cast(SETTING),
    }
    changes = parse_bulk_posts(
        posts, "cost_import", schemas.COST_SHEET_POST
    ).withColumns(setting_columns)
    return with_rejection_reason(
        changes, missing_name=isnull("subject"), unreadable_amount=isnull("amount")
    )


def cost_changes(posts: DataFrame) -> DataFrame:
    """Parse product cost changes from both individual edits and cost sheets."""
    return union_by_name(
        setting_changes(posts.filter(col("route") == "product_cost")),
        cost_sheet_changes(posts),
    )


def merge_settings(settings: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert changes into the settings; the last write wins."""
    return merge(settings, changes, ["kind", "subject"])


def rule_changes(posts: DataFrame) -> DataFrame:
    """Parse bulk-loaded rules (kept verbatim) and posted ingredient-to-supplier links."""
    imported_rules = parse_bulk_posts(
        posts, "rule_import", schemas.RULE_SHEET_POST
    ).withColumns({field: as_text(col("entry")[field]) for field in _RULE_FIELDS})
    supplier_links = parse_posts(
        posts, ["ingredient_supplier"], schemas.SUPPLIER_LINK_POST
    ).withColumns(
        {
            "kind": col("route"),
            "match_text": trimmed_field("name"),
            "maps_to": trimmed_field("supplier_name"),
        }
    )
    return union_by_name(
        with_rejection_reason(
            imported_rules, missing_field=any_of(map(isnull, _RULE_FIELDS))
        ),
        with_rejection_reason(
            supplier_links,
            blank_name=col("match_text") == "",
            blank_supplier=col("maps_to") == "",
        ),
    )


def merge_rules(rules: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert changes into the rules. Brand rules are first-write-wins, since remapping would reattribute past revenue."""
    return merge(
        rules, changes, ["kind", "match_text"], first_wins=col("kind") == "brand"
    )


def goal_changes(posts: DataFrame, clock: Clock) -> DataFrame:
    """Parse revenue goals, each for the local month it was posted in. A goal without a brand is group-wide."""
    goal_columns = {
        "goal_month": clock.local_month("received_at"),
        "brand": coalesce(null_if_empty(trimmed_field("name")), lit(ALL_BRANDS)),
        "goal": col("posted").try_cast(MONEY),
    }
    changes = parse_posts(posts, ["goal"], schemas.SETTING_POST)
    return with_rejection_reason(
        changes.withColumn("posted", as_lenient_amount(col("doc.amount"))).withColumns(
            goal_columns
        ),
        unreadable_amount=isnull("goal"),
        amount_not_positive=col("posted") <= 0,
    )


def merge_goals(goals: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert changes into the goals; the last write wins."""
    return merge(goals, changes, ["goal_month", "brand"])


def exclusion_changes(posts: DataFrame) -> DataFrame:
    """Parse requests to exclude or restore a product, identified by ``subject``."""
    setting_columns = {
        "kind": lit("exclusion"),
        "subject": lower(trimmed_field("name")),
        "amount": lit(None).cast(SETTING),
    }
    changes = parse_posts(posts, EXCLUSION_ROUTES, schemas.SETTING_POST).withColumns(
        setting_columns
    )
    return with_rejection_reason(changes, blank_name=col("subject") == "")


def _filter_since_last_restore(requests: DataFrame) -> DataFrame:
    """Keep each product's latest restore and all later rows, or every row if it was never restored."""
    latest_restores = (
        requests.filter(col("route") == "restore")
        .groupBy("subject")
        .agg(F.max("version").alias("restored"))
    )
    joined = skew_aware_join(
        requests, latest_restores, ["subject"], spread_by="version"
    )
    return joined.filter(isnull("restored") | (col("version") >= col("restored"))).drop(
        "restored"
    )


def effective_exclusion_requests(
    changes: DataFrame, previous_requests: DataFrame | None = None
) -> DataFrame:
    """Return the requests that can still determine whether a product is excluded.

    ``previous_requests`` is an earlier result of this function, to be combined with ``changes``.
    The latest restore is retained so that a late-arriving exclusion cannot undo it. All subsequent
    exclusions are retained because a late-arriving restore may fall between any two of them.
    """
    columns = ["route", "subject", "version", "updated_at", "reason"]
    requests = (
        filter_accepted(changes)
        .filter(col("route").isin(*EXCLUSION_ROUTES))
        .select(*columns)
    )
    return _filter_since_last_restore(
        requests
        if previous_requests is None
        else requests.unionByName(previous_requests)
    ).distinct()


def merge_exclusions(settings: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge requests into the settings, keeping each product's first exclusion after its latest restore.

    If requests have been applied before, ``changes`` must come from ``effective_exclusion_requests``.
    """
    requests = filter_accepted(changes).select(
        "route", "subject", "version", "updated_at"
    )
    exclusions = (
        _filter_since_last_restore(
            union_by_name(filter_by_kind(settings, "exclusion"), requests)
        )
        .filter(~col("route").eqNullSafe("restore"))
        .groupBy("subject")
        .agg(F.min(struct("version", "amount", "updated_at")).alias("first"))
        .select(
            lit("exclusion").alias("kind"),
            "subject",
            "first.amount",
            "first.updated_at",
            "first.version",
        )
    )
    return union_by_name(settings.filter(col("kind") != "exclusion"), exclusions)


def back_office_changes(posts: DataFrame) -> DataFrame:
    """Parse individual setting edits, cost sheet rows, and requests to exclude or restore products."""
    return union_by_name(
        setting_changes(posts), cost_sheet_changes(posts), exclusion_changes(posts)
    )


def merge_back_office(settings: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge ``back_office_changes`` into the settings; the last write wins across cost sheets and individual edits."""
    is_exclusion_request = col("route").isin(*EXCLUSION_ROUTES)
    return merge_exclusions(
        merge_settings(settings, changes.filter(~is_exclusion_request)),
        changes.filter(is_exclusion_request),
    )


def supplier_changes(posts: DataFrame) -> DataFrame:
    """Parse partial supplier updates. Missing or unparseable fields are null."""
    update_columns = {
        "supplier_name": trimmed_field("name"),
        "delivery_days": as_text(col("doc.delivery_days")),
        "term_days": as_lenient_amount(col("doc.term_days"), WHOLE_NUMBER).try_cast(
            "int"
        ),
        "monthly_budget": as_lenient_amount(col("doc.monthly_budget"), MONEY),
        "category": as_text(col("doc.category")),
    }
    return with_rejection_reason(
        parse_posts(posts, ["supplier"], schemas.SUPPLIER_POST).withColumns(
            update_columns
        ),
        blank_name=col("supplier_name") == "",
        no_usable_field=~any_of(map(isnotnull, _SUPPLIER_FIELDS)),
    )


def patch_suppliers(suppliers: DataFrame, changes: DataFrame) -> DataFrame:
    """Update each field to its latest value, recording its version as ``<field>_version``. Never inserts suppliers.

    Each field is an independent last-write-wins register. If the result is patched again with older updates,
    they only set fields that no newer update has set. A field without a version is treated as older than every post.
    """
    version_columns = {
        field: f"{field}_version" for field in (*_SUPPLIER_FIELDS, "updated_at")
    }
    updates = filter_accepted(changes).select(
        "supplier_name",
        *version_columns,
        *named(**dict.fromkeys(version_columns.values(), "version")),
    )
    latest_value_aggs = {
        field: F.max(
            when(isnotnull(field), make_struct(version=version_col, value=field))
        )
        for field, version_col in version_columns.items()
    }
    value_columns = {field: f"{field}.value" for field in version_columns}
    return (
        union_by_name(suppliers.withColumn("is_registered", lit(True)), updates)
        .groupBy("supplier_name")
        .agg(*named(is_registered=F.max("is_registered"), **latest_value_aggs))
        .filter("is_registered")
        .select(
            "supplier_name",
            *named(
                **value_columns,
                **{
                    version_col: f"{field}.version"
                    for field, version_col in version_columns.items()
                },
            ),
        )
    )

"""Applying invoice posts to the ledger independently of their arrival order.

Posts are upserted by supplier and invoice number. A number becomes available again once its last stored
invoice is deleted. Two posts are therefore tracked per number: the ``last`` supplies the values, and
the ``first`` after the number became available performs the insert. Posts without a number always insert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)
from pyspark.sql.functions import col

from tillhouse.functions.columns import named
from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.numbering import reserve_ids
from tillhouse.operators.posts import filter_accepted

INVOICE_NUMBER_KEY = ["supplier_name", "invoice_no"]
_UPDATABLE_COLUMNS = ["issued_on", "amount", "due_on"]
DETAILS = [*INVOICE_NUMBER_KEY, *_UPDATABLE_COLUMNS]


def with_post_ids(invoices: DataFrame) -> DataFrame:
    """Ensure a ``post_id`` column exists. It identifies the inserting post and is null for stored source invoices."""
    return (
        invoices
        if "post_id" in invoices.columns
        else invoices.withColumn("post_id", lit(None).cast("bigint"))
    )


def with_origin(invoices: DataFrame) -> DataFrame:
    """Return each invoice with its ``origin`` ('stored' or 'posted') and ``origin_id`` (invoice id or post id)."""
    origin_cols = named(
        origin=when(isnull("post_id"), "stored").otherwise("posted"),
        origin_id=coalesce("post_id", "invoice_id"),
    )
    return with_post_ids(invoices).select(*origin_cols, *DETAILS, "recorded_at")


def get_invoice_entries(changes: DataFrame) -> DataFrame:
    """Return the accepted posts that insert or update an invoice."""
    return filter_accepted(changes).filter(~col("deletes")).select("version", *DETAILS)


def get_invoice_deletions(
    invoices: DataFrame, changes: DataFrame, prior_deletions: DataFrame | None
) -> DataFrame:
    """Return the invoices to delete, each with its earliest ``deleted`` version in ``changes`` or ``prior_deletions``.

    Only stored invoices can be deleted by id. A posted invoice's id is assigned when applied, so it depends on batching.
    """
    delete_requests = (
        filter_accepted(changes)
        .filter("deletes")
        .groupBy("invoice_id")
        .agg(F.min("version").alias("asked"))
    )
    null_version = lit(None).cast(changes.schema["version"].dataType).alias("deleted")
    candidates = invoices.filter(isnull("post_id")).select(
        "invoice_id", *INVOICE_NUMBER_KEY, null_version
    )
    candidates = (
        candidates
        if prior_deletions is None
        else candidates.unionByName(prior_deletions)
    )
    return candidates.join(delete_requests, "invoice_id").select(
        "invoice_id", *INVOICE_NUMBER_KEY, least("deleted", "asked").alias("deleted")
    )


def _exclude_deleted(invoice_state: DataFrame) -> DataFrame:
    return invoice_state.join(
        invoice_state.filter(isnotnull("deleted")).select("invoice_id"),
        "invoice_id",
        "left_anti",
    )


def summarize_posts_by_number(
    entries: DataFrame, invoice_state: DataFrame
) -> DataFrame:
    """Return the ``last`` and ``first`` post per invoice number, and the ``posted_id`` of the invoice inserted for it.

    ``invoice_state`` holds the existing invoices with those numbers and their tombstones from ``get_invoice_deletions``.
    """
    state_aggs = named(
        held=bool_or(isnull("deleted") & isnull("post_id")),
        freed=F.max("deleted"),
        posted_id=F.min(when(isnotnull("post_id"), col("invoice_id"))),
    )
    state_by_number = (
        union_by_name(
            _exclude_deleted(invoice_state), invoice_state.filter(isnotnull("deleted"))
        )
        .groupBy(*INVOICE_NUMBER_KEY)
        .agg(*state_aggs)
    )
    is_available = ~col("held").eqNullSafe(True) & (
        isnull("freed") | (col("version") > col("freed"))
    )
    summary_aggs = named(
        last=F.max(struct("version", *_UPDATABLE_COLUMNS)),
        first=F.min(when(is_available, col("version"))),
        posted_id=F.min("posted_id"),
    )
    numbered_entries = entries.filter(isnotnull("invoice_no"))
    return (
        skew_aware_join(
            numbered_entries, state_by_number, INVOICE_NUMBER_KEY, spread_by="version"
        )
        .groupBy(*INVOICE_NUMBER_KEY)
        .agg(*summary_aggs)
    )


def filter_active_entries(entries: DataFrame, post_summary: DataFrame) -> DataFrame:
    """Return the numbered posts to retain. A late-arriving deletion may turn any post before ``first`` into the insert."""
    is_active = (
        isnull("first")
        | (col("version") <= col("first"))
        | (col("version") == col("last.version"))
    )
    joined_df = skew_aware_join(
        entries, post_summary, INVOICE_NUMBER_KEY, spread_by="version", how="inner"
    )
    return joined_df.filter(is_active).select(*entries.columns).distinct()


def get_invoice_upserts(
    invoice_state: DataFrame,
    entries: DataFrame,
    post_summary: DataFrame,
    highest_id: int,
) -> DataFrame:
    """Return the invoices to upsert. A posted invoice keeps its id when a late-arriving post becomes its insert."""
    updates = (
        skew_aware_join(
            _exclude_deleted(invoice_state).filter(isnull("post_id")),
            post_summary,
            INVOICE_NUMBER_KEY,
            spread_by="invoice_id",
            how="inner",
        )
        .withColumns({name: col("last")[name] for name in _UPDATABLE_COLUMNS})
        .select("invoice_id", *DETAILS, "recorded_at", "post_id")
    )
    numbered_inserts = post_summary.dropna(subset="first").select(
        *INVOICE_NUMBER_KEY, "posted_id", "first", "last.*"
    )
    inserts = union_by_name(
        numbered_inserts.withColumn("version", col("first")),
        entries.filter(isnull("invoice_no")).distinct(),
    )
    new_id = reserve_ids(["post_id"], isnull("posted_id").cast("int"), highest_id)
    return updates.union(
        inserts.withColumns(
            {
                "post_id": col("version.post_id"),
                "recorded_at": col("version.received_at"),
            }
        )
        .withColumn("invoice_id", coalesce("posted_id", new_id))
        .select(*updates.columns)
    )

"""Supplier invoices: parsing posted changes for ``ledger`` to apply, and reporting current-month spend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, isnull, when
from pyspark.sql.functions import col

from tillhouse.clock import Clock
from tillhouse.functions.columns import any_of, named
from tillhouse.functions.numbers import MONEY, money_sum
from tillhouse.functions.payload import as_code, as_date, as_lenient_amount, is_missing
from tillhouse.functions.text import null_if_empty, strip_whitespace
from tillhouse.operators.grouping import union_by_name, attach_totals
from tillhouse.operators.ledger import DETAILS
from tillhouse.operators.numbering import with_global_row_number
from tillhouse.operators.posts import parse_posts, trimmed_field, with_rejection_reason
from tillhouse.sources.schemas import INVOICE_POST

ROUTES = ("invoice", "invoice_delete")


def invoice_changes(posts: DataFrame) -> DataFrame:
    """Parse and validate posts that insert, update or delete an invoice, setting ``reason`` on rejected rows."""
    posted_id = as_lenient_amount(col("doc.invoice_id"))
    posted_amount = as_lenient_amount(col("doc.amount"))
    change_cols = {
        "deletes": col("route") == "invoice_delete",
        "invoice_id": when(posted_id % 1 == 0, posted_id.try_cast("bigint")),
        "supplier_name": trimmed_field("supplier_name"),
        "invoice_no": null_if_empty(strip_whitespace(as_code(col("doc.invoice_no")))),
        "amount": posted_amount.try_cast(MONEY),
        "issued_on": as_date(col("doc.issued_on")),
        "due_on": as_date(col("doc.due_on")),
    }
    is_upsert = ~col("deletes")
    return with_rejection_reason(
        parse_posts(posts, ROUTES, INVOICE_POST).withColumns(change_cols),
        unreadable_id=col("deletes") & isnull("invoice_id"),
        blank_supplier=is_upsert & (col("supplier_name") == ""),
        unreadable_amount=is_upsert & isnull("amount"),
        amount_not_positive=is_upsert & (posted_amount <= 0),
        bad_date=is_upsert
        & any_of(
            isnull(name) & ~is_missing(col("doc")[name])
            for name in ("issued_on", "due_on")
        ),
    )


def _filter_current_month(invoices: DataFrame, clock: Clock) -> DataFrame:
    """Return invoices issued in the clock's current month, including post-dated ones."""
    return invoices.filter(col("issued_on").between(clock.month_start, clock.month_end))


def month_invoices(invoices: DataFrame, clock: Clock) -> DataFrame:
    """Return this month's invoices, numbered newest first, with the monthly total on each row."""
    month_df = _filter_current_month(invoices, clock).select("invoice_id", *DETAILS)
    numbered_df = with_global_row_number(
        month_df, "list_position", [desc("issued_on"), desc("invoice_id")]
    )
    total_df = month_df.agg(money_sum("amount").alias("month_total"))
    return attach_totals(
        numbered_df.select("invoice_id", "list_position", *DETAILS), total_df
    )


def supplier_spend(
    invoices: DataFrame, suppliers: DataFrame, clock: Clock
) -> DataFrame:
    """Compare this month's spend per supplier with its budget. Unregistered suppliers have a null budget."""
    invoice_amounts = _filter_current_month(invoices, clock).select(
        "supplier_name", "amount"
    )
    return (
        union_by_name(
            invoice_amounts, suppliers.select("supplier_name", "monthly_budget")
        )
        .groupBy("supplier_name")
        .agg(
            *named(
                invoice_count=count("amount"),
                spend=money_sum("amount"),
                budget=F.max("monthly_budget"),
            )
        )
        .withColumn("over_budget", col("spend") > col("budget"))
    )

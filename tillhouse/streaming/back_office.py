"""Streaming updates to all manually maintained tables from API posts that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.clock import Clock
from tillhouse.operators import ledger
from tillhouse.operators.grouping import union_by_name
from tillhouse.plans import posting
from tillhouse.plans.defaults import CLOCK
from tillhouse.plans.intake import pending_posts_in_batch
from tillhouse.sources.schemas import TABLE_SCHEMAS
from tillhouse.sources.warehouse import Commit, Warehouse
from tillhouse.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    read_file_stream,
    run_micro_batches,
)


def stream_back_office(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    posts: str | None = None,
    checkpoint: str | None = None,
    clock: Clock = CLOCK,
    trigger: Trigger = AVAILABLE_NOW,
) -> DataFrame:
    """Apply incoming posts to the settings, rules, goals, suppliers and invoices, and return the union of all five.

    After each batch, the tables reflect all posts so far applied in the order received, so the latest
    edit, restore or correction always takes precedence. ``posts`` is a Parquet folder and defaults to the
    source's ``api_posts``. Posts already applied to the target by a standalone merge job are skipped.
    """
    tables = Warehouse.for_job(spark, source, target)
    small_table_handlers = (
        posting.BACK_OFFICE_HANDLER,
        posting.RULES_HANDLER,
        posting.build_goals_handler(clock),
        posting.SUPPLIERS_HANDLER,
    )

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        pending_posts = pending_posts_in_batch(
            commit,
            batch_df,
            [
                handler.table
                for handler in (posting.INVOICES_HANDLER, *small_table_handlers)
            ],
        )
        invoices_future = commit.meanwhile(
            posting.apply_posts, commit, posting.INVOICES_HANDLER, None, pending_posts
        )
        for handler in small_table_handlers:
            posting.apply_posts(commit, handler, waiting=pending_posts)
        invoices_future.result()

    stream_df = read_file_stream(
        spark,
        posts or tables.delivered_path("api_posts"),
        TABLE_SCHEMAS["api_posts"],
        trigger,
    )
    run_micro_batches(
        tables, "back_office", stream_df, process_batch, checkpoint, trigger
    )
    sections = {
        "settings": tables["shop_settings"],
        "rules": tables["lookup_rules"],
        "goals": tables["revenue_goals"],
        "suppliers": tables["food_suppliers"],
        "invoices": ledger.with_origin(tables["invoices"]),
    }
    combined_df = union_by_name(
        *(df.select(lit(name).alias("section"), "*") for name, df in sections.items())
    )
    shared_columns = ["amount", "updated_at"]
    return combined_df.select(
        *combined_df.drop(*shared_columns).columns, *shared_columns
    )

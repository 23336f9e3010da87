"""Ingest product cost sheets from a folder of CSV files."""

from __future__ import annotations

import sys
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, monotonically_increasing_id

from tillhouse.clock import Clock
from tillhouse.functions.columns import named
from tillhouse.operators import cost_sheets
from tillhouse.operators.cost_sheets import CSV_OPTIONS, SHEET_KEY
from tillhouse.operators.lookups import product_costs
from tillhouse.plans import posting
from tillhouse.plans.defaults import CLOCK
from tillhouse.plans.intake import add_row_counts
from tillhouse.sources.files import empty_table
from tillhouse.sources.warehouse import Commit, Warehouse
from tillhouse.streaming.runner import Trigger, read_file_stream, run_micro_batches

_JOURNAL = "cost_sheet_records"
_OUTCOMES = """sheet_date date, record_no bigint, outcome string,
    product string, cost decimal(13,3), old_cost decimal(13,3)"""


def cost_sheet_intake(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    sheets: str,
    checkpoint: str | None = None,
    clock: Clock = CLOCK,
    every: str | None = None,
) -> DataFrame:
    """Merge valid records from new CSV ``sheets`` into the product costs, and return the outcome of every record.

    Each file is read once, and its date comes from its file or folder name. Invalid records are written verbatim to
    ``rejected_sheet_records``, and ``cost_import_report`` counts the products with a cost.
    """
    tables = Warehouse.for_job(spark, source, target)

    def process_batch(commit: Commit, batch: DataFrame) -> None:
        # A multiline CSV file is read sequentially by one task, so these ids preserve its record order.
        records = commit.stage(
            batch.withColumn("serial", monotonically_increasing_id())
        )
        changes = commit.stage(
            cost_sheets.parse_sheet_changes(
                cost_sheets.with_record_numbers(records, tables.find(_JOURNAL)), clock
            )
        )
        rejected = changes.dropna(subset="reason").select(
            *SHEET_KEY, "file", "reason", "record"
        )
        commit.append("rejected_sheet_records", rejected)
        commit.append(
            _JOURNAL,
            cost_sheets.compute_record_outcomes(
                changes, posting.read_with_versions(commit, "shop_settings")
            ),
        )
        posting.write_settings(commit, changes)
        costs = product_costs(commit.written("shop_settings"))
        commit.replace(
            "cost_import_report", costs.agg(count("cost").alias("costed_products"))
        )
        counts = changes.agg(*named(seen=count("*"), rejected=count("reason"))).first()
        add_row_counts(commit, Counter(counts.asDict()))

    # Read all pending sheets in one batch so that they are applied in date order rather than arrival order.
    raw_stream = read_file_stream(
        spark,
        sheets,
        cost_sheets.SCHEMA,
        Trigger(max_bytes=sys.maxsize),
        "csv",
        **CSV_OPTIONS,
    )
    stream = raw_stream.withColumn("file", col("_metadata.file_path"))
    run_micro_batches(
        tables, "cost_sheets", stream, process_batch, checkpoint, Trigger(every)
    )
    return tables.find(_JOURNAL) or empty_table(spark, _OUTCOMES)

"""Ingestion of product cost sheets, delivered as ``name,amount`` CSV files.

A sheet's date comes from its file name, falling back to its directory name. The sheet takes effect at local midnight
at the start of that date, so an edit posted that day or later takes precedence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    count,
    format_string,
    isnotnull,
    isnull,
    lit,
    regexp_extract_all,
    replace,
    struct,
    substring_index,
    timestamp_seconds,
    to_utc_timestamp,
    try_element_at,
    unix_date,
    when,
)
from pyspark.sql.functions import col

from tillhouse.clock import SECONDS_PER_DAY, Clock
from tillhouse.functions.columns import first_matching_label, named, make_struct
from tillhouse.functions.numbers import SETTING, integer_divide
from tillhouse.functions.payload import DECIMAL_PATTERN
from tillhouse.functions.text import empty_if_null
from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.lookups import filter_by_kind
from tillhouse.operators.timeline import with_last_preceding_value

# Records without exactly two fields go to the corrupt record column, ``misfit``. Quoted fields may contain line breaks.
SCHEMA = "name string, amount string, misfit string"
CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "columnNameOfCorruptRecord": "misfit",
}

SHEET_KEY = ["sheet_date", "record_no"]
_RECORDS_PER_BLOCK = 1_000_000


def with_record_numbers(
    records: DataFrame, existing_records: DataFrame | None
) -> DataFrame:
    """Add ``sheet_date`` and ``record_no`` to records whose ``serial`` is consecutive within each ``file``.

    Files with the same date are numbered in file name order, continuing from that date's ``existing_records``.
    """
    path_dates = regexp_extract_all(
        substring_index("file", "/", -2), lit(r"\d{4}-\d\d-\d\d"), 0
    )
    sheet_date = try_element_at(path_dates, lit(-1)).try_cast("date")
    file_aggs = named(first=F.min("serial"), size=count("*"))
    sheets = (
        records.groupBy("file").agg(*file_aggs).withColumn("sheet_date", sheet_date)
    )
    if existing_records is not None:
        sheets = union_by_name(
            sheets,
            existing_records.groupBy("sheet_date").agg(
                F.max("record_no").alias("size")
            ),
        )
    preceding_count = F.sum("size").over(
        Window.partitionBy("sheet_date").orderBy("file")
    ) - col("size")
    offsets = sheets.select(
        "file", "sheet_date", (preceding_count + 1 - col("first")).alias("shift")
    )
    return skew_aware_join(records, offsets, ["file"], spread_by="serial").withColumn(
        "record_no", col("serial") + col("shift")
    )


def quote_csv_field(field: str) -> Column:
    """Format a field for CSV, quoting it if needed and writing null as an empty string."""
    text = empty_if_null(field)
    quoted = format_string('"%s"', replace(text, lit('"'), lit('""')))
    return when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)


def parse_sheet_changes(records: DataFrame, clock: Clock) -> DataFrame:
    """Parse ``with_record_numbers`` output into settings changes, each with its ``record`` and any rejection ``reason``."""
    local_midnight = timestamp_seconds(
        unix_date("sheet_date").cast("long") * SECONDS_PER_DAY
    )
    effective_at = to_utc_timestamp(local_midnight, clock.zone)
    cost = when(
        col("amount").rlike(DECIMAL_PATTERN), col("amount").try_cast("decimal(12,2)")
    ).cast(SETTING)
    rejection_rules = {
        "undated": isnull("sheet_date"),
        "malformed": isnotnull("misfit"),
        "no_name": empty_if_null("name") == "",
        "bad_amount": cost.isNull(),
    }
    change_columns = named(
        kind=lit("product_cost"),
        subject="name",
        amount=cost,
        updated_at=effective_at,
        version=make_struct(
            received_at=effective_at,
            post_id=lit(None).cast("long"),
            entry_no=col("record_no").cast("int"),
        ),
        reason=first_matching_label(rejection_rules),
        record=coalesce(
            "misfit", concat_ws(",", quote_csv_field("name"), quote_csv_field("amount"))
        ),
    )
    return records.select(*SHEET_KEY, "file", *change_columns)


def compute_record_outcomes(changes: DataFrame, settings: DataFrame) -> DataFrame:
    """Return each record's ``outcome``: its rejection reason, or 'inserted' or 'updated' with ``cost`` and ``old_cost``.

    A record is 'superseded', and overwrites nothing, if ``settings`` has a newer version of its product's cost.
    """
    stored_costs = union_by_name(
        filter_by_kind(settings, "product_cost"), changes.select("version").limit(0)
    )
    stored_costs = stored_costs.select(
        "subject",
        struct("amount").alias("stored"),
        col("version").alias("stored_version"),
    )
    # Exclude rejected records: they do not affect costs, and those without a name would all skew into one task.
    accepted = skew_aware_join(
        changes.filter(isnull("reason")),
        stored_costs,
        ["subject"],
        spread_by="record_no",
    )
    is_superseded = (col("stored_version") > col("version")).eqNullSafe(True)
    block = struct("sheet_date", integer_divide("record_no", _RECORDS_PER_BLOCK))
    applied_cost = when(~is_superseded, struct("amount"))
    with_previous = with_last_preceding_value(
        accepted, "subject", block, [col("version")], applied_cost, "previous"
    )
    replaced_cost = when(~is_superseded, coalesce("previous", "stored"))
    outcome = first_matching_label(
        {"superseded": is_superseded, "updated": replaced_cost.isNotNull()}, "inserted"
    )
    outcome_columns = named(
        outcome=outcome,
        product="subject",
        cost="amount",
        old_cost=replaced_cost["amount"],
    )
    rejected = changes.dropna(subset="reason").select(
        *SHEET_KEY, col("reason").alias("outcome")
    )
    return union_by_name(with_previous.select(*SHEET_KEY, *outcome_columns), rejected)

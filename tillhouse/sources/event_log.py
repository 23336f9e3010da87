"""The raw event log: an append-only Parquet dataset partitioned by ``arrival_date``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.clock import Clock
from tillhouse.sources import files, schemas

LOG_SCHEMA = """
    event_id bigint, store_code string, store_id bigint, feed string, payload string,
    received_at timestamp, arrival_date date"""


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read all logged events, or return an empty DataFrame if the log does not exist yet."""
    if not files.exists(spark, folder):
        return files.empty_table(spark, LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(folder)


def read_events(spark: SparkSession, *paths: str) -> DataFrame:
    """Read events from a log or any other Parquet paths, using the ``feed_events`` schema."""
    return (
        spark.read.schema(schemas.TABLE_SCHEMAS["feed_events"])
        .parquet(*paths)
        .drop("arrival_date")
    )


def append_new_events(events: DataFrame, folder: str, clock: Clock) -> None:
    """Deduplicate ``events`` and append those not already in the log, so retries are idempotent.

    Duplicates share an arrival timestamp, so ids are compared only within the batch's date range. A single
    range repartition both co-locates duplicates and keeps the number of files per date low.
    """
    new_events = events.withColumn("arrival_date", clock.local_date("received_at"))
    if files.exists(events.sparkSession, folder):
        min_date, max_date = new_events.agg(
            F.min("arrival_date"), F.max("arrival_date")
        ).first()
        if min_date is None:
            return
        existing_events = read_log(events.sparkSession, folder).filter(
            col("arrival_date").between(min_date, max_date)
        )
        new_events = new_events.join(
            existing_events.select("event_id"), "event_id", "left_anti"
        )
    files.add_parquet(
        new_events.repartitionByRange("arrival_date", "event_id").distinct(),
        folder,
        ["arrival_date"],
    )


def append_new_lines(lines: DataFrame, folder: str) -> None:
    """Append the distinct ``lines`` not already in ``folder``, so retries are idempotent."""
    if files.exists(lines.sparkSession, folder):
        lines = lines.subtract(
            lines.sparkSession.read.schema(lines.schema).parquet(folder)
        )
    if not lines.isEmpty():
        files.add_parquet(lines.distinct(), folder)

"""Jobs that ingest fetched payloads into the raw log, complete and unparsed, and load tables from it."""

from __future__ import annotations

from collections import Counter
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, from_json, isnotnull, isnull, lit, when
from pyspark.sql.functions import col

from tillhouse.clock import Clock
from tillhouse.functions.columns import named
from tillhouse.operators import enrichment
from tillhouse.operators.events import ORDER_KEY, with_store_id
from tillhouse.operators.filters import is_delivery
from tillhouse.operators.order_merge import ADDRESS
from tillhouse.plans.defaults import CLOCK
from tillhouse.plans.loading import match_brands_for_changes, load_feeds_in_order
from tillhouse.plans.posting import RULES_HANDLER, apply_posts
from tillhouse.sources import event_log, schemas
from tillhouse.sources.files import reliable_checkpoint
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import metrics
from tillhouse.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    read_file_stream,
    run,
    current_query_id,
)


def raw_event_log(
    spark: SparkSession,
    source: str,
    *,
    landing: str,
    log: str,
    rejects: str | None = None,
    report_to: str | None = None,
    checkpoint: str | None = None,
    clock: Clock = CLOCK,
    trigger: Trigger = AVAILABLE_NOW,
) -> DataFrame:
    """Append each event from the JSON Lines files in ``landing`` to the raw ``log`` once, and return the log.

    Events are kept even if their payload is malformed. Lines that are not valid events, such as truncated
    ones, are quarantined in ``rejects`` with their file path. ``source`` provides the stores table.
    Each batch writes its line counts for ``stream_metrics`` to the ``report_to`` folder. By default,
    ``rejects`` and ``report_to`` are sibling folders of the log.
    """
    log_prefix = str(log).rstrip("/")
    rejects = rejects or f"{log_prefix}_rejects"
    listener = metrics.BatchMetrics(
        spark,
        metrics.get_metrics_folder(report_to or f"{log_prefix}_reports"),
        "raw_log",
    )
    event_schema = f"{schemas.TABLE_SCHEMAS['feed_events']}, misfit string"
    is_valid_event = (
        isnull("event.misfit")
        & isnotnull("event.event_id")
        & isnotnull("event.received_at")
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = batch_df.withColumn(
            "event",
            from_json("line", event_schema, {"columnNameOfCorruptRecord": "misfit"}),
        )
        parsed_df = parsed_df.withColumn("line", when(~is_valid_event, col("line")))
        observation = Observation()
        parsed_df = reliable_checkpoint(
            parsed_df.observe(
                observation, *named(seen=count("*"), rejected=count("line"))
            )
        )
        event_log.append_new_lines(
            parsed_df.dropna(subset="line").select("file", "line"), rejects
        )
        events_df = parsed_df.filter(isnull("line")).select("event.*").drop("misfit")
        event_log.append_new_events(
            with_store_id(events_df, Warehouse(spark, source)["stores"]), log, clock
        )
        listener.note(current_query_id(spark), batch_id, Counter(observation.get))

    stream_df = read_file_stream(spark, landing, "value string", trigger, form="text")
    lines_df = stream_df.select(
        *named(file="_metadata.file_path", line="value")
    ).filter(col("line").rlike(r"\S"))
    with listener.listening():
        run(lines_df, checkpoint or f"{log}/_checkpoint", trigger, append_batch)
    return event_log.read_log(spark, log)


def raw_log_to_regions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    landing: str,
    log: str,
    clock: Clock = CLOCK,
    months: int = 12,
) -> DataFrame:
    """Ingest files into the raw log, load both feeds from it, and return each delivery with its address and region.

    Posted rules are merged before regions are classified; ``old_region`` comes from the original input rules and
    orders. Everything after ingestion is a single commit, so an interrupted job must be rerun from the beginning.
    ``region_counts`` and ``unmatched_addresses`` are published for review.
    """
    tables = Warehouse.for_job(spark, source, target)
    raw_event_log(
        spark, source, landing=landing, log=log, report_to=tables.folder, clock=clock
    )
    with tables.commit() as commit:
        rules_future = commit.meanwhile(apply_posts, commit, RULES_HANDLER)
        load, changes_df, contact_updates = load_feeds_in_order(
            commit, log, clock, months
        )
        brand_matches = match_brands_for_changes(changes_df, tables["lookup_rules"])
        changes_df = enrichment.classify_brands(
            changes_df, brand_matches, tables["stores"]
        )
        rules_future.result()
        classify_regions = partial(
            enrichment.classify_regions, rules=commit.written("lookup_rules")
        )
        load.reclassify_orders(
            changes_df,
            contact_updates,
            commit.written("logged_addresses"),
            classify_regions,
        )
        orders_df = commit.written("food_orders")
        commit.replace(
            "region_counts",
            enrichment.summarize_orders_by(orders_df.filter(is_delivery()), "region"),
        )
        commit.replace(
            "unmatched_addresses", enrichment.unmatched_addresses(orders_df, rules=None)
        )

    original_orders_df = enrichment.classify_regions(
        tables.original("food_orders"), tables.original("lookup_rules")
    )
    old_regions_df = original_orders_df.select(
        "order_id", *named(old_region="region", was_stored=lit(True))
    )
    deliveries_df = (
        tables["food_orders"]
        .filter(is_delivery())
        .join(old_regions_df, "order_id", "left")
    )
    is_new = isnull("was_stored").alias("is_new")
    return deliveries_df.select(
        *ORDER_KEY, is_new, "status", "total", *ADDRESS, "region", "old_region"
    )

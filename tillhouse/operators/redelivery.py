"""Deduplicate events that are redelivered by overlapping polls.

An event is a redelivery if the same payload arrived at most the feed's horizon before it. Time is
split into buckets one horizon long: only the first occurrence in a bucket can be kept, and it only
needs comparing with the last occurrence in the previous bucket. This takes a single aggregation,
regardless of how many duplicates a payload has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    unhex,
    unix_micros,
    when,
)
from pyspark.sql.functions import col

from tillhouse.clock import MICROS_PER_DAY, MICROS_PER_MINUTE
from tillhouse.functions.columns import named
from tillhouse.functions.numbers import integer_divide
from tillhouse.operators import feed_b
from tillhouse.operators.grouping import union_by_name

# Feed A is polled every 15 minutes with a 10-minute overlap. Feed B is re-read with a lookback of two full calendar days.
FEED_A_HORIZON_MINUTES = 25
FEED_B_HORIZON_DAYS = 3


def _horizon_micros() -> Column:
    is_feed_b = col("copy.feed").isin(*feed_b.FEEDS)
    return when(is_feed_b, FEED_B_HORIZON_DAYS * MICROS_PER_DAY).otherwise(
        FEED_A_HORIZON_MINUTES * MICROS_PER_MINUTE
    )


def deduplicate_events(
    events: DataFrame, dedup_state: DataFrame | None = None
) -> DataFrame:
    """Return ``last_seen`` and the retained event (``passed``), if any, per deduplication key (``copy``) and bucket.

    ``dedup_state`` holds ``copy`` and ``last_seen`` (epoch microseconds) for earlier events.
    """
    dedup_columns = named(
        copy=struct("store_code", "feed", unhex(sha2("payload", 256)).alias("digest")),
        last_seen=unix_micros("received_at"),
        event=struct("received_at", "event_id", "payload"),
    )
    occurrences = (
        events.select(*dedup_columns)
        if dedup_state is None
        else union_by_name(events.select(*dedup_columns), dedup_state)
    )
    is_own_bucket = col("buckets_later") == 0
    last_seen = col("last_seen")
    bucket_aggs = named(
        first=F.min("event"),
        seen_before=F.max(when(isnull("event"), last_seen)),
        last_seen=F.max(when(is_own_bucket, last_seen)),
    )
    is_first_delivery = isnull("seen_before") | (
        unix_micros("first.received_at") - col("seen_before") > _horizon_micros()
    )
    return (
        occurrences.withColumn("buckets_later", explode(lit([0, 1])))
        .withColumn("event", when(is_own_bucket, col("event")))
        .groupBy(
            "copy",
            (integer_divide(last_seen, _horizon_micros()) + col("buckets_later")).alias(
                "bucket"
            ),
        )
        .agg(*bucket_aggs)
        .filter(last_seen.isNotNull())
        .select(
            "copy", "last_seen", when(is_first_delivery, col("first")).alias("passed")
        )
    )


def first_deliveries(dedup_result: DataFrame) -> DataFrame:
    """Return the events that are not redeliveries, with their original columns."""
    columns = [
        "passed.event_id",
        "copy.store_code",
        "copy.feed",
        "passed.payload",
        "passed.received_at",
    ]
    return dedup_result.select(*columns).filter(isnotnull("event_id"))


def unexpired_dedup_state(dedup_result: DataFrame, now_micros: int) -> DataFrame:
    """Return the state still needed to deduplicate events arriving at or after ``now_micros``."""
    return dedup_result.filter(
        col("last_seen") + _horizon_micros() >= now_micros
    ).select("copy", "last_seen")

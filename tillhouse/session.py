"""Spark session configuration tuned for these jobs. Job results do not depend on it."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Adaptive query execution picks join strategies from runtime statistics and splits skewed
    # partitions, even when that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when shuffle partitions are under this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "128m",
    # Keep sketches per store and month in a hash table instead of falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Streaming state holds one row per order, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The remaining settings reduce planning time. A load compiles more classes than the default codegen cache
    # holds. Streaming repeats the load every micro-batch and can reuse them only if sessions share a class loader.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LOCK = threading.Lock()
_CONF_REF_COUNTS: Counter[tuple[str, str]] = Counter()
_ORIGINAL_CONF_VALUES: dict[tuple[str, str], str | None] = {}


def build_session(
    master: str | None = None, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session; ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map=SPARK_CONF | (overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring the original when the last thread exits the context."""
    key = (spark._jsparkSession.sessionUUID(), name)
    with _LOCK:
        if not _CONF_REF_COUNTS[key]:
            _ORIGINAL_CONF_VALUES[key] = spark.conf.get(name, None)
            spark.conf.set(name, value)
        _CONF_REF_COUNTS[key] += 1
    try:
        yield
    finally:
        with _LOCK:
            _CONF_REF_COUNTS[key] -= 1
            if not _CONF_REF_COUNTS[key]:
                del _CONF_REF_COUNTS[key]
                if (previous := _ORIGINAL_CONF_VALUES.pop(key)) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, previous)

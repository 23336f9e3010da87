"""A streaming query listener that writes each micro-batch's metrics to a small JSON file alongside the tables."""

from __future__ import annotations

import json
import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener, listener

from tillhouse.sources import files

COUNTER_NAMES = ("seen", "rejected", "late")
METRICS_SCHEMA = """job string, query_id string, batch_id bigint, started_at timestamp, seconds double,
    seen bigint, rejected bigint, late bigint, state_rows bigint"""

# How long a finished stream waits for Spark to deliver its final listener events.
_TIMEOUT_SECONDS = 30


class BatchMetrics(StreamingQueryListener):
    """Records per-batch progress for one stream, along with the row counts observed by its parsers.

    Parsers in the streaming query plan report through the progress event. Those that run inside a batch's
    commit do not, so their counts are passed in with ``note``.
    """

    def __init__(self, spark: SparkSession, folder: str, job: str) -> None:
        self._spark = spark
        self._folder = folder
        self._job = job
        self._noted: dict[tuple[str, int], Counter[str]] = {}
        self._changed = threading.Condition()

    def note(self, query_id: str, batch_id: int, counts: Counter[str]) -> None:
        """Register a batch and its row counts with this listener."""
        with self._changed:
            self._noted[query_id, batch_id] = counts

    def onQueryStarted(self, event: listener.QueryStartedEvent) -> None:
        pass

    def onQueryProgress(self, event: listener.QueryProgressEvent) -> None:
        progress = event.progress
        query_id, batch_id = batch_key = str(progress.id), progress.batchId
        if (counts := self._noted.get(batch_key)) is None:
            return
        for observed in progress.observedMetrics.values():
            counts.update(observed.asDict())
        metrics = {
            "job": self._job,
            "query_id": query_id,
            "batch_id": batch_id,
            "started_at": progress.timestamp,
            "seconds": progress.batchDuration / 1_000,
            **{name: counts[name] for name in COUNTER_NAMES},
            "state_rows": sum(
                operator.numRowsTotal for operator in progress.stateOperators
            ),
        }
        files.create_text_atomically(
            self._spark,
            f"{self._folder}/{query_id}-{batch_id:010d}.json",
            json.dumps(metrics),
        )
        with self._changed:
            del self._noted[batch_key]
            self._changed.notify_all()

    def onQueryTerminated(self, event: listener.QueryTerminatedEvent) -> None:
        with self._changed:
            self._noted = {
                batch_key: counts
                for batch_key, counts in self._noted.items()
                if batch_key[0] != str(event.id)
            }
            self._changed.notify_all()

    @contextmanager
    def listening(self) -> Iterator[None]:
        """Attach the listener for the block. On exit, wait up to the timeout for pending metrics to be written."""
        self._spark.streams.addListener(self)
        try:
            yield
        finally:
            with self._changed:
                self._changed.wait_for(lambda: not self._noted, _TIMEOUT_SECONDS)
            self._spark.streams.removeListener(self)


def get_metrics_folder(warehouse_folder: str) -> str:
    """Return the metrics folder for streams that publish to a warehouse."""
    return f"{warehouse_folder}/stream_metrics"


def read_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Read all recorded batch metrics, or return an empty DataFrame if no stream has run."""
    if not files.exists(spark, folder):
        return files.empty_table(spark, METRICS_SCHEMA)
    return spark.read.json(folder, METRICS_SCHEMA, pathGlobFilter="*.json")

"""Read folders as streams and apply each micro-batch to a warehouse exactly once."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.intake import get_row_counts
from tillhouse.session import SPARK_CONF, setting
from tillhouse.sources import files, schemas
from tillhouse.sources.warehouse import Commit, Warehouse
from tillhouse.streaming import metrics


@dataclass(frozen=True)
class Trigger:
    """Micro-batch schedule and size limit: ``max_files`` if set, otherwise ``max_bytes``.

    If ``every`` is an interval such as '15 minutes', the job runs until it is stopped.
    Otherwise, it processes the available files and returns.
    """

    every: str | None = None
    max_files: int | None = None
    max_bytes: int = 64 * 2**30


AVAILABLE_NOW = Trigger()

# Prepares the tables before a batch is applied. Its second argument is a callable that returns the batch.
PrepareFn = Callable[[Warehouse, Callable[[], DataFrame]], None]


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    trigger: Trigger,
    form: str = "parquet",
    **options: object,
) -> DataFrame:
    """Read the files at ``path`` as a stream with an explicit schema."""
    if files.is_file(spark, path):
        # The file source rejects a single-file path, but accepts a glob that matches only that file.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = (
        spark.readStream.format(form)
        .schema(schema)
        .options(recursiveFileLookup=True, **options)
    )
    if trigger.max_files is None:
        return reader.load(path, maxBytesPerTrigger=trigger.max_bytes)
    return reader.load(path, maxFilesPerTrigger=trigger.max_files)


def read_table_stream(
    tables: Warehouse, table_name: str, trigger: Trigger
) -> DataFrame:
    """Read a source table as a file stream."""
    return read_file_stream(
        tables.spark,
        tables.delivered_path(table_name),
        schemas.TABLE_SCHEMAS[table_name],
        trigger,
    )


def run(
    stream: DataFrame,
    checkpoint: str,
    trigger: Trigger,
    handle_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``handle_batch`` for every micro-batch, blocking until the query terminates."""
    trigger_options = (
        {"availableNow": True}
        if trigger.every is None
        else {"processingTime": trigger.every}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(handle_batch)
        .trigger(**trigger_options)
    )
    spark = stream.sparkSession
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    # Default to a disk-backed state store unless the session has configured a provider.
    with setting(
        spark,
        provider_key,
        spark.conf.get(provider_key, None) or SPARK_CONF[provider_key],
    ):
        query = writer.start(checkpointLocation=str(checkpoint))
    try:
        query.awaitTermination()
    finally:
        query.stop()


def current_query_id(spark: SparkSession) -> str:
    """Return the id of the streaming query whose batch this thread is processing."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def resolve_checkpoint(tables: Warehouse, job: str, checkpoint: str | None) -> str:
    """Return ``checkpoint`` if set, otherwise the job's default checkpoint folder in the warehouse."""
    return str(checkpoint or f"{tables.folder}/_checkpoints/{job}")


def run_micro_batches(
    tables: Warehouse,
    job: str,
    stream: DataFrame,
    process_batch: Callable[[Commit, DataFrame], object],
    checkpoint: str | None,
    trigger: Trigger,
    prepare: PrepareFn | None = None,
) -> None:
    """Run ``process_batch`` on each micro-batch in a single commit, after the optional ``prepare`` hook.

    The batch id is stored in that commit. If the job stops between the commit and Spark's own checkpoint,
    the replayed batch is detected and not applied again. Per-batch metrics are recorded for ``stream_metrics``.
    """
    listener = metrics.BatchMetrics(
        tables.spark, metrics.get_metrics_folder(tables.folder), job
    )

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = current_query_id(tables.spark)
        counter_keys = {name: f"{query_id} {name}" for name in metrics.COUNTER_NAMES}
        tables.refresh()
        if batch_id <= tables.manifest.marks.get(query_id, -1):
            # This batch is already committed, but Spark's own state only advances if it is computed.
            batch.write.save(format="noop", mode="append")
        else:
            if prepare is not None:
                prepare(tables, lambda: batch)
            with tables.commit() as commit:
                commit.marks[query_id] = batch_id
                process_batch(commit, batch)
                commit.marks.update(
                    {
                        key: get_row_counts(commit)[name]
                        for name, key in counter_keys.items()
                    }
                )
        counts = {
            name: tables.manifest.marks.get(key, 0)
            for name, key in counter_keys.items()
        }
        listener.note(query_id, batch_id, Counter(counts))

    with listener.listening():
        run(stream, resolve_checkpoint(tables, job, checkpoint), trigger, handle_batch)

"""Stage intermediate tables in the cluster's shared storage, so that they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import setting
from tillhouse.sources.files import create_scratch_folder, temporary_folder

StageFn = Callable[[DataFrame], DataFrame]

# Several copies of an Arrow batch are held off-heap while it is transferred to Python.
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_STAGING_BATCH_BYTES = 8 * 2**20
# Once a table is written, its upstream shuffle files only waste executor disk space.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def arrow_batch_size(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches to about ``max_bytes``, unless the session already sets a limit."""
    return setting(
        spark,
        BATCH_BYTES_CONF,
        spark.conf.get(BATCH_BYTES_CONF, None) or str(max_bytes),
    )


def staged(
    rows: DataFrame, folder: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` as Parquet and read them back. Without a ``folder``, files persist until the application ends.

    Besides truncating lineage, this makes one side of a downstream join a plain scan of known size,
    which adaptive query execution needs in order to split skewed keys on the other side.
    """
    spark = rows.sparkSession
    path = f"{folder or create_scratch_folder(spark)}/{uuid.uuid4().hex}"
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"), arrow_batch_size(
        spark, _STAGING_BATCH_BYTES
    ):
        rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[StageFn]:
    """Yield a version of :func:`staged` whose tables are deleted when the context exits."""
    with temporary_folder(spark) as folder:
        yield partial(staged, folder=folder)

"""File access through the Hadoop FileSystem API, supporting local, HDFS and object store paths."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit

from tillhouse.session import setting
from tillhouse.sources.schemas import LOOKUP_COLUMNS

SPLITS_PER_CORE = 4

# Tuned for key lookups, which read whole pages plus the row group's dictionaries and Bloom filter.
_FOR_LOOKUPS = {
    "parquet.page.row.count.limit": 1_024,
    "parquet.enable.dictionary": False,
    "parquet.bloom.filter.adaptive.enabled": True,
}


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a folder."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sort order that matches a glob, or None if nothing matches."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def list_partitions(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the ``column=value`` partition directories in ``folder``."""
    fs, hadoop_path = _resolve_path(spark, folder)
    return sorted(
        name
        for entry in fs.listStatus(hadoop_path)
        if "=" in (name := entry.getPath().getName())
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a folder."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a small text file. Return False if the path already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path):
        return True
    fs.delete(temp_path, False)
    if not fs.exists(hadoop_path):
        raise OSError(f"could not create {path}")
    return False


def add_parquet(rows: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Append Parquet files to a folder without modifying existing files.

    Partitioned tables with a lookup key are sorted by that key, so filters on it read only the matching pages.
    Files that span the table's partitions, such as a load's small set of changed rows, would have a candidate page
    for every key. They get a Bloom filter so that scans can skip them.
    """
    writer = rows.write
    for partition_column, lookup_key in LOOKUP_COLUMNS.items():
        if partition_by and {partition_column, lookup_key} <= set(rows.columns):
            writer = rows.sortWithinPartitions(*partition_by, lookup_key).write.options(
                **_FOR_LOOKUPS
            )
            writer.option(
                f"parquet.bloom.filter.enabled#{lookup_key}",
                partition_column not in partition_by,
            )
    # Spark's default, INT96, has no statistics, which prevents data skipping on timestamp filters.
    with setting(
        rows.sparkSession, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    ):
        writer.parquet(folder, mode="append", partitionBy=list(partition_by) or None)


def _register_cleanup(spark: SparkSession, new_folder: str) -> str:
    fs, hadoop_path = _resolve_path(spark, new_folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return new_folder


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = _register_cleanup(spark, tempfile.mkdtemp(prefix="tillhouse-"))
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate their lineage with a checkpoint that survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def _unique_folder_path(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark)}/tillhouse-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder that is deleted when the application exits."""
    return _register_cleanup(spark, _unique_folder_path(spark))


def staged(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as shared Parquet files, kept until application exit, that give joins size statistics."""
    folder = create_scratch_folder(rows.sparkSession)
    add_parquet(rows, folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique shared folder path and delete the folder when the context exits."""
    folder = _unique_folder_path(spark)
    try:
        yield folder
    finally:
        fs, hadoop_path = _resolve_path(spark, folder)
        fs.delete(hadoop_path, True)


def ensure_parallelism(df: DataFrame, sized_like: DataFrame | None = None) -> DataFrame:
    """Repartition a scan to one partition per core if its input splits would leave at least half the cores idle.

    Large inputs have more splits than cores and are not shuffled. A streaming DataFrame has no partition
    count, so it is taken from ``sized_like``, a batch read of the same files.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = (df if sized_like is None else sized_like).rdd.getNumPartitions()
    return df.repartition(num_cores) if 0 < 2 * num_splits <= num_cores else df


def small_scan_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which scans use several splits per core, unless the session already sets a minimum.

    Spark targets one split per core, but files rarely pack that evenly. When rows are expensive to process, as
    in payload parsing, the few leftover splits become stragglers that double the runtime while other cores sit idle.
    """
    conf_key = "spark.sql.files.minPartitionNum"
    num_splits = SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
    return setting(spark, conf_key, spark.conf.get(conf_key, None) or str(num_splits))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty, so it can eliminate joins against it."""
    return (
        spark.range(0)
        .select(inline(lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )

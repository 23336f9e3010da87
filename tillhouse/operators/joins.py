"""Join strategies for a large table and a DataFrame that is usually, but not always, small.

These functions measure the smaller side before choosing a strategy, so it should be cheap to
read, for example staged or checkpointed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.functions.columns import unique_column_name
from tillhouse.operators.bitmaps import KeySplit, split_by_bitmap
from tillhouse.sources.schemas import LOOKUP_COLUMNS, PARTITION_COLUMNS

# Far above Spark's auto-broadcast threshold, because the alternative is to shuffle a whole fact table.
MAX_BROADCAST_BYTES = 128 * 2**20
# A key is hot if it may account for this fraction of the rows, and is then salted into this many buckets.
HOT_SHARE, SALTS = 0.001, 1_024
# Per-row overhead in a broadcast hash table, on top of the row's size as a string.
_ROW_OVERHEAD_BYTES = 80
# Files smaller than the broadcast limit by this factor are assumed to fit without a scan.
_FILE_SIZE_MARGIN = 64
# Push down up to this many batch keys as scan filters, unless the table is too small to benefit.
MAX_PUSHED_KEYS = 1_000
MIN_BYTES_TO_SKIP = 8 * 2**20
# Spark pushes down longer IN lists in a form where only the min and max are checked against Parquet statistics.
_VALUES_PER_LIST = 10


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a scan, this is the total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` is small enough to broadcast, checking file size first and then measuring the data."""
    if (
        rows.inputFiles()
        and estimate_size_bytes(rows) * _FILE_SIZE_MARGIN < MAX_BROADCAST_BYTES
    ):
        return True
    row_bytes = octet_length(struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    (total_bytes,) = (
        rows.select(row_bytes.alias("size")).agg(zeroifnull(F.sum("size"))).first()
    )
    return total_bytes <= MAX_BROADCAST_BYTES


def select_join_keys(batch: DataFrame, key: list[str]) -> DataFrame:
    """Select a batch's ``key`` columns, with a broadcast hint if they fit, otherwise deduplicated for a shuffle join."""
    keys = batch.select(*key)
    return broadcast(keys) if fits_broadcast(keys) else keys.distinct()


def semi_join_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the table rows that match one of the ``keys``.

    An outer join from a batch would shuffle the whole table. Running this semi join first, which can
    broadcast the keys, leaves only the matching rows to shuffle.
    """
    return table.join(keys, keys.columns, "left_semi")


def split_by_keys(table: DataFrame, batch: DataFrame, key: list[str]) -> KeySplit:
    """Split a table map-side by a batch's keys, falling back to a bitmap if they are too large to broadcast."""
    keys = batch.select(*key)
    if not fits_broadcast(keys):
        return split_by_bitmap(table, keys)
    return KeySplit(
        *(table.join(broadcast(keys), key, how) for how in ("left_semi", "left_anti")),
        is_exact=True,
    )


def with_keys(table: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Semi join a table to a batch of any size on ``key``, shuffling almost no unmatched rows."""
    candidate_df, _, is_exact = split_by_keys(table, batch, key)
    return (
        candidate_df
        if is_exact
        else semi_join_keys(candidate_df, batch.select(*key).distinct())
    )


def without_keys(table: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Anti join a table to a batch of any size on ``key``, shuffling almost no unmatched rows."""
    candidate_df, unmatched_df, is_exact = split_by_keys(table, batch, key)
    return (
        unmatched_df
        if is_exact
        else unmatched_df.unionByName(
            candidate_df.join(batch.select(*key).distinct(), key, "left_anti")
        )
    )


def with_batch(table: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Left join a table to a batch of any size. Rows known to have no match bypass the shuffle."""
    if fits_broadcast(batch):
        return table.join(broadcast(batch), key, "left")
    candidate_df, unmatched_df, _ = split_by_keys(table, batch, key)
    return candidate_df.join(batch, key, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def prune_partitions(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter out the partitions that cannot contain any of the ``keys``."""
    for column, (source_column, partition_fn) in PARTITION_COLUMNS.items():
        if column in table.columns and source_column in keys.columns:
            table = table.filter(
                array_contains(
                    keys.agg(collect_set(partition_fn(source_column))).scalar(),
                    col(column),
                )
            )
    return table


def collect_pushdown_values(batch: DataFrame, column: str) -> list | None:
    """Return a column's sorted distinct non-null values, or None if there are more than ``MAX_PUSHED_KEYS``."""
    values = (
        batch.select(column)
        .dropna()
        .distinct()
        .limit(MAX_PUSHED_KEYS + 1)
        .toArrow()[column]
        .to_pylist()
    )
    return sorted(values) if len(values) <= MAX_PUSHED_KEYS else None


def pushdown_isin(column: str, values: Sequence) -> Column:
    """Build a chunked ``isin`` so Parquet checks each value against its statistics, Bloom filters and page indexes."""
    if len(values) <= _VALUES_PER_LIST:
        return col(column).isin(list(values))
    mid = len(values) // 2
    return pushdown_isin(column, values[:mid]) | pushdown_isin(column, values[mid:])


def filter_by_batch_keys(
    table: DataFrame, batch: DataFrame, key: list[str]
) -> DataFrame:
    """Return the table rows whose ``key`` occurs in a batch, using partition pruning and predicate pushdown."""
    if estimate_size_bytes(table) >= MIN_BYTES_TO_SKIP:
        for column in set(key) & set(LOOKUP_COLUMNS.values()):
            if (values := collect_pushdown_values(batch, column)) is not None:
                table = table.filter(pushdown_isin(column, values))
    return with_keys(prune_partitions(table, batch.select(*key)), batch, key).drop(
        *PARTITION_COLUMNS
    )


def skew_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: list[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``rows``, which may be skewed toward one key or null, to a ``lookup`` with one row per key.

    The lookup is broadcast if it fits. Otherwise rows with hot keys are salted by a hash of their
    ``spread_by`` column, and only those keys' lookup rows are replicated for each salt value.
    Adaptive query execution does not handle this skew when the lookup is an aggregate on the join key.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), key, how)
    key_hash = xxhash64(*key)
    (hot_hashes,) = (
        rows.select(key_hash.alias("key")).freqItems(["key"], HOT_SHARE).first()
    )
    num_salts = when(key_hash.isin(hot_hashes), SALTS).otherwise(1)
    salt_column = unique_column_name("salt", rows, lookup)
    salted_rows = rows.withColumn(salt_column, pmod(F.hash(spread_by), num_salts))
    replicated_lookup = lookup.withColumn(
        salt_column, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_lookup, [*key, salt_column], how).drop(
        salt_column
    )

"""Distributed id generation and row numbering that avoid shuffling all rows to a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.functions import col

from tillhouse.functions.columns import any_of, named
from tillhouse.operators.grouping import union_by_name, global_window
from tillhouse.sources.files import reliable_checkpoint

# New ids are allocated from this many interleaved sequences, so tasks can assign them independently.
ID_STRIDE = 16_384
FACT_ID_COLUMNS = ("order_id", "item_id", "customer_id")


def highest_ids(floors: Mapping[str, int], *tables: DataFrame) -> Row:
    """Return the maximum of each id column across the tables, with ``floors`` as lower bounds.

    Include tables that reference an id, so a new order cannot reuse an orphaned item's order id.
    Passing the previous result as ``floors`` lets the scans skip all pre-existing row groups.
    """

    def filter_above_floors(table: DataFrame) -> DataFrame:
        id_columns = [name for name in floors if name in table.columns]
        return table.select(*id_columns).filter(
            any_of(col(name) > floors[name] for name in id_columns)
        )

    max_id_aggs = (
        greatest(F.max(name), lit(floor)).alias(name) for name, floor in floors.items()
    )
    return union_by_name(*map(filter_above_floors, tables)).agg(*max_id_aggs).first()


def reserve_ids(
    unique_key: Sequence[str], count: Column, above: Column | int
) -> Column:
    """Reserve ``count`` ids for each row, all greater than ``above``, and return the first.

    The ids have gaps, but unlike hashes they cannot collide. They are deterministic for the same rows,
    so task retries and reruns produce the same ids. If ``above`` varies by row, ids are allocated
    independently from each value, so the values must be far enough apart to avoid overlap.
    """
    sequence_start = pmod(xxhash64(*unique_key), ID_STRIDE) + above + 1
    running_window = (
        Window.partitionBy(sequence_start)
        .orderBy(*unique_key)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return nth_reserved_id(sequence_start, F.sum(count).over(running_window) - count)


def nth_reserved_id(first_id: Column, n: Column) -> Column:
    """Return the reserved id ``n`` positions after a row's ``first_id``."""
    return first_id + n.cast("bigint") * ID_STRIDE


def with_global_row_number(
    df: DataFrame, output_column: str, ordering: Sequence[Column]
) -> DataFrame:
    """Add a global row number, starting at 1, in the given total order.

    Range partitions are numbered in parallel, then offset by the row count of the preceding
    partitions. Range boundaries come from sampling, so the checkpoint is required to keep them stable.
    """
    partitioned_df = reliable_checkpoint(
        df.repartitionByRange(*ordering)
        .sortWithinPartitions(*ordering)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned_df.groupBy("_range").agg(
        *named(size=F.count("*"), highest=F.max("_serial"))
    )
    running_count = F.sum("size").over(global_window().orderBy("_range"))
    offsets = partition_stats.select(
        "_range", (running_count - col("highest")).alias("_shift")
    )
    return partitioned_df.join(offsets, "_range").select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_column)
    )

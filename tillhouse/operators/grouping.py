"""Aggregation helpers shared across reports: subtotal rows, top-k rankings and grand totals."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc_nulls_last,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    negative,
    row_number,
    struct,
    when,
)

from tillhouse.functions.columns import named
from tillhouse.functions.numbers import sum_or_zero


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_constant_rows(df: DataFrame, *columns: Column) -> DataFrame:
    """Evaluate constant columns once, using the Spark session of ``df`` so the two can be combined."""
    return df.sparkSession.range(0, 1, 1, 1).select(*columns)


def with_overall_rows(df: DataFrame, key: str) -> DataFrame:
    """Add a copy of each row with a null ``key``, which represents the overall group.

    Unlike in a rollup, rows whose key is already null count only toward the overall group.
    """
    scopes = when(isnull(key), array(key)).otherwise(array(key, lit(None)))
    return df.withColumn(key, explode(scopes))


def pad_missing_keys(
    df: DataFrame, key: str, all_keys_df: DataFrame | None = None
) -> DataFrame:
    """Add placeholder rows for the overall group and each ``key`` in ``all_keys_df``, so empty groups still appear."""
    df = union_by_name(df, create_constant_rows(df, lit(None).alias(key)))
    return (
        df
        if all_keys_df is None
        else union_by_name(df, all_keys_df.select(key).distinct())
    )


def sum_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum every non-key column per key, preserving its data type and defaulting to zero."""
    sums = {
        name: sum_or_zero(name).cast(dtype)
        for name, dtype in df.dtypes
        if name not in keys
    }
    return df.groupBy(*keys).agg(*named(**sums))


def sum_per_scope(df: DataFrame, key: str, all_keys_df: DataFrame) -> DataFrame:
    """Combine partial sums overall and for each ``key`` in ``all_keys_df``, including keys with no rows."""
    return sum_by_keys(
        pad_missing_keys(with_overall_rows(df, key), key, all_keys_df), [key]
    )


def merge_by_keys(dfs: Sequence[DataFrame], keys: Sequence[str] = ()) -> DataFrame:
    """Emulate a null-safe full outer join in one shuffle by taking the maximum of each column per key."""
    union_df = union_by_name(*dfs)
    return union_df.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in union_df.columns if name not in keys)
    )


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Append the columns of the single ``totals`` row to every row, using a scalar subquery."""
    totals_struct = totals.select(struct(*totals.columns)).scalar()
    return df.withColumn("_totals", totals_struct).select(*df.columns, "_totals.*")


def global_window() -> WindowSpec:
    """Return an unpartitioned window. It runs in a single task, so use it only on results of bounded size."""
    return Window.partitionBy()


def desc_ordering(metric: str, *tie_breakers: str) -> list[Column]:
    """Return sort expressions for ``metric`` descending, then tie breakers ascending, with nulls last."""
    return [desc_nulls_last(metric), *map(asc_nulls_last, tie_breakers)]


def argmax_label(label: str, metric: str) -> Column:
    """Aggregate to the non-null ``label`` with the largest ``metric``, breaking ties by smallest label."""
    return min_by(label, when(isnotnull(label), struct(negative(metric), label)))


def top_k(df: DataFrame, k: int, ordering: Sequence[Column]) -> DataFrame:
    """Return the top ``k`` rows with their ``rank``. Each task keeps ``k`` rows; only the final ``k`` are ranked."""
    top_df = df.orderBy(*ordering).limit(k)
    return top_df.select(
        row_number().over(global_window().orderBy(*ordering)).alias("rank"), "*"
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], k: int, ordering: Sequence[Column]
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles only ``k`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*ordering))
    return df.withColumn("rank", rank).filter(col("rank") <= k)

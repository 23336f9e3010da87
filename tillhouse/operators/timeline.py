"""Skew-resistant lag and as-of lookups that avoid putting a key's entire history in one partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import isnotnull, last, max_by, struct, when
from pyspark.sql.functions import col

from tillhouse.functions.columns import make_struct
from tillhouse.operators.grouping import union_by_name


def with_last_preceding_value(
    df: DataFrame,
    key: str,
    bucket: Column,
    order_by: Sequence[Column],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the last non-null ``value`` among preceding rows with the same ``key`` (a lag or as-of join).

    ``bucket``, such as the hour, must be non-decreasing in ascending ``order_by`` order. Each bucket is sorted
    independently, starting with a seed row that carries forward the last value from earlier buckets. Only a
    key's seed rows, one per bucket, have to share a partition.
    """
    sort_key = struct(
        *(column.alias(f"by_{index}") for index, column in enumerate(order_by))
    )
    keyed = df.select(
        make_struct(
            row=struct("*"), key=key, block=bucket, place=sort_key, value=value
        ).alias("parts")
    )
    keyed = keyed.select("parts.*")

    def last_preceding_value(*partition_cols: str, order_col: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last("value", ignorenulls=True).over(window)

    bucket_last_value = max_by("value", when(isnotnull("value"), col("place"))).alias(
        "value"
    )
    seed_rows = (
        keyed.groupBy("key", "block")
        .agg(bucket_last_value)
        .withColumn("value", last_preceding_value("key", order_col="block"))
    )
    filled = union_by_name(keyed, seed_rows).select(
        "row", last_preceding_value("key", "block", order_col="place").alias(output_col)
    )
    return filled.filter(isnotnull("row")).select("row.*", output_col)

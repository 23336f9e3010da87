"""Exact percentiles of service times in bounded memory.

Spark's ``percentile`` collects every distinct value of a group in one task. Service times have
a fixed range, so histograms give the same results while keeping each group small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, when
from pyspark.sql.functions import col

from tillhouse.clock import MICROS_PER_MINUTE
from tillhouse.functions.columns import named
from tillhouse.functions.numbers import integer_divide

_MICROS_PER_SECOND = 1_000_000


def _cumulative_weights(keys: Sequence[str], order_by: str) -> dict[str, Column]:
    """Return the cumulative ``weight`` before each histogram bin (``below``) and its group's total weight (``overall``)."""
    running_window = Window.partitionBy(*keys).orderBy(order_by)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        "below": F.sum("weight").over(running_window) - col("weight"),
        "overall": F.sum("weight").over(full_window),
    }


def _contains_position(position: Column) -> Column:
    """Return whether a histogram bin contains the value at a zero-based sorted position."""
    return (position - col("below")).between(0, col("weight") - 1)


def _value_at(position: Column, value_column: str) -> Column:
    return F.max(when(_contains_position(position), col(value_column)))


def _round_to_unit(micros: Column, unit: int) -> Column:
    return integer_divide(micros + unit // 2, unit)


def whole_minute_percentiles(
    orders: DataFrame, keys: Sequence[str], **percentiles: int
) -> DataFrame:
    """Return the ``orders`` count and interpolated percentiles of ``service_micros`` in whole minutes, per group.

    A single pass is exact because the bins are rounded minutes. Adjacent values in the same bin always round
    to that bin, and adjacent values in different bins are the lower bin's maximum and the upper bin's minimum.
    """
    bins = (
        orders.groupBy(
            *keys,
            _round_to_unit(col("service_micros"), MICROS_PER_MINUTE).alias("minute"),
        )
        .agg(
            *named(
                weight=count("*"),
                lowest=F.min("service_micros"),
                highest=F.max("service_micros"),
            )
        )
        .withColumns(_cumulative_weights(keys, "minute"))
    )

    def interpolate_percentile(percent: int) -> Column:
        position_x100 = (col("overall") - 1) * percent
        lower = _value_at(integer_divide(position_x100, 100), "highest")
        upper = _value_at(integer_divide(position_x100 + 99, 100), "lowest")
        micros_x100 = lower * 100 + F.max(position_x100 % 100) * (upper - lower)
        return _round_to_unit(micros_x100, 100 * MICROS_PER_MINUTE).cast("int")

    percentile_aggs = {
        name: interpolate_percentile(percent) for name, percent in percentiles.items()
    }
    return bins.groupBy(*keys).agg(*named(orders=F.sum("weight"), **percentile_aggs))


def exact_median(service_times: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``samples`` count and the unrounded ``median_micros`` of ``service_micros``, per group.

    Each row represents ``weight`` orders. A histogram with one-second bins locates the one or two bins that
    contain the middle values, and only the distinct values in those bins are sorted.
    """
    lower_position = integer_divide(col("overall") - 1, 2)
    upper_position = integer_divide("overall", 2)
    # Pack the keys into a struct to make the join null-safe.
    bin_keys = named(
        scope=struct(*keys), second=integer_divide("service_micros", _MICROS_PER_SECOND)
    )
    value_counts = service_times.groupBy(*bin_keys, "service_micros").agg(
        F.sum("weight").alias("weight")
    )
    median_bins = (
        value_counts.groupBy("scope", "second")
        .agg(F.sum("weight").alias("weight"))
        .withColumns(_cumulative_weights(["scope"], "second"))
        .filter(_contains_position(lower_position) | _contains_position(upper_position))
        .drop("weight")
    )
    offset_in_bin = _cumulative_weights(["scope", "second"], "service_micros")["below"]
    median = (
        _value_at(lower_position, "service_micros")
        + _value_at(upper_position, "service_micros")
    ) / 2
    return (
        value_counts.join(median_bins, ["scope", "second"])
        .withColumn("below", col("below") + offset_in_bin)
        .groupBy("scope")
        .agg(*named(samples=F.max("overall"), median_micros=median))
        .select("scope.*", "samples", "median_micros")
    )

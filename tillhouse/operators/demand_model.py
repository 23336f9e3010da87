"""Poisson regression of daily orders per store, used as a challenger to the weekday-median forecast.

Each example is a store and a date, with features drawn only from the eight weeks before that date's week.
The store's recent level enters as an offset, so one model serves stores of any size and learns
their shared effects: trend, weekly seasonality, and demand after a period of inactivity.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    collect_list,
    date_add,
    exp,
    explode,
    floor,
    least,
    lit,
    ln,
    log1p,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.functions import col

from tillhouse.clock import WEEK, Clock, Period
from tillhouse.functions.columns import named
from tillhouse.functions.numbers import integer_divide
from tillhouse.operators.forecast import (
    daily_order_counts,
    doubled_median,
    explode_forecast_origins,
)
from tillhouse.sources.files import reliable_checkpoint

# Exponential decay factor for a store's level: each week's weight relative to the following week.
_WEEKLY_DECAY = 0.7
# Additive smoothing pseudo-count that shrinks a small store's ratios towards 1.
_SMOOTHING = 20.0


def _array_sum(
    array: Column, value_fn: Callable[[Column], Column] = lambda day: day["orders"]
) -> Column:
    return aggregate(array, lit(0.0), lambda acc, x: acc + value_fn(x))


def _decay_weight(ahead: Column) -> Column:
    return F.pow(_WEEKLY_DECAY, integer_divide(-1 - ahead, 7))


def _smoothed_log_ratio(observed: Column, expected: Column) -> Column:
    return ln((observed + _SMOOTHING) / (expected + _SMOOTHING))


def _build_examples(daily_counts: DataFrame, last_origin: date) -> DataFrame:
    """Build one example per store with history, weekly forecast origin and ``step`` (days from that origin)."""
    ahead = col("ahead")
    day_struct = struct("ahead", "orders")
    aggs = named(
        history=sort_array(collect_list(when(ahead < 0, day_struct))),
        week=collect_list(when(ahead >= 0, day_struct)),
    )
    store_weeks = (
        explode_forecast_origins(daily_counts, None, last_origin, lead=0)
        .groupBy("store_id", "origin")
        .agg(*aggs)
    )

    history = col("history")
    step = col("step")
    level = col("level")
    # Dates before a new store's first order are not zero-order days. Its first week still counts in full.
    open_days = sequence(least(array_min("history.ahead"), lit(-7)), lit(-1))
    recent_level = _array_sum(
        history, lambda day: day["orders"] * _decay_weight(day["ahead"])
    ) / _array_sum(open_days, _decay_weight)
    same_weekday = F.filter(history, lambda day: pmod(day["ahead"], 7) == step)
    features = [
        _smoothed_log_ratio(_array_sum(same_weekday), _array_sum(history) / 7),
        _smoothed_log_ratio(
            _array_sum(F.filter(history, lambda day: day["ahead"] >= -7)), level * 7
        ),
        log1p(level * (-1 - array_max("history.ahead"))),
        *((step == weekday).cast("double") for weekday in range(1, 7)),
    ]
    example_cols = named(
        forecast_date=date_add("origin", step),
        actual=_array_sum(F.filter("week", lambda day: day["ahead"] == step)).cast(
            "bigint"
        ),
        baseline=zeroifnull(doubled_median(sort_array(same_weekday["orders"])) / 2),
        log_level=ln(level),
        features=F.array(*features),
    )
    return (
        store_weeks.filter(size(history) > 0)
        .withColumn("level", recent_level)
        .withColumn("step", explode(sequence(lit(0), lit(6))))
        .select("store_id", "origin", *example_cols)
    )


def _fitted_mean(train_df: DataFrame) -> Column:
    """Fit the model and return its mean as a column expression, or the store's level if no label is positive."""
    if train_df.filter(col("actual") > 0).isEmpty():
        return exp("log_level")
    regression = GeneralizedLinearRegression(
        family="poisson",
        labelCol="actual",
        offsetCol="log_level",
        regParam=1e-4,
        tol=1e-3,
    )
    model = regression.fit(
        train_df.withColumn("features", array_to_vector(col("features")))
    )
    # Round the weights to remove floating-point noise caused by nondeterministic summation order.
    terms = (
        col("features")[i] * round(float(weight), 6)
        for i, weight in enumerate(model.coefficients)
    )
    return exp(sum(terms, start=col("log_level") + round(model.intercept, 6)))


def holdout_forecast(orders: DataFrame, clock: Clock) -> DataFrame:
    """Train on all weeks before the last full week, and predict that week alongside the median ``baseline``."""
    holdout_start = clock.week_start - WEEK
    daily_counts = daily_order_counts(
        orders, Period(None, clock.midnight(clock.week_start)), clock
    )
    examples = reliable_checkpoint(_build_examples(daily_counts, holdout_start))
    # Approximate the Poisson median, since the median minimises absolute error.
    predicted = floor(
        _fitted_mean(examples.filter(col("origin") < holdout_start)) + 1 / 3
    ).cast("double")
    holdout_df = examples.filter(col("origin") == holdout_start)
    return holdout_df.select(
        "store_id", "forecast_date", "actual", "baseline", predicted.alias("predicted")
    )

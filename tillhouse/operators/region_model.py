"""Predict a region from a delivery's coordinates.

Points are indexed on grids at several resolutions, with two grids per resolution offset by half a
cell. Each cell stores its most common training region, and the cells containing a point cast votes,
with smaller and purer cells weighted higher. This approximates a nearest-neighbour search using two
aggregations and an equi-join.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    floor,
    get,
    isnotnull,
    lit,
    sequence,
    shiftright,
    when,
)
from pyspark.sql.functions import col

from tillhouse.functions.columns import named
from tillhouse.functions.numbers import integer_divide
from tillhouse.operators.enrichment import classify_regions
from tillhouse.operators.filters import is_delivery
from tillhouse.operators.grouping import argmax_label
from tillhouse.operators.joins import skew_aware_join
from tillhouse.sources.files import reliable_checkpoint

# Cell sizes in degrees, from about a block to about a district. Each has half the weight of the previous one.
CELL_DEGREES = (0.001, 0.002, 0.004, 0.008, 0.016, 0.064)
_FINEST_GRID_WEIGHT = 2**30
# Low-weight fallback cells, per store and then global, which only matter when no other cell matches.
_STORE_GRID, _MAP_GRID = -1, -2
_STORE_SAY, _MAP_SAY = 2**11, 1
_CELL_KEY = ["grid", "y", "x"]


def _explode_grid_cells(points: DataFrame) -> DataFrame:
    """Explode each point into one row per grid, with its cell indices. Odd grids are offset copies of the even ones."""
    grid = col("grid")
    cell_size = get(lit(list(CELL_DEGREES)), shiftright(grid, 1))
    offset = grid % 2 / 2

    def cell_index(axis: str) -> Column:
        return when(grid >= 0, floor(col(axis) / cell_size + offset)).when(
            grid == _STORE_GRID, col("store_id")
        )

    grid_ids = sequence(lit(_MAP_GRID), lit(2 * len(CELL_DEGREES) - 1))
    cell_columns = {
        "y": cell_index("lat").otherwise(0),
        "x": cell_index("lng").otherwise(0),
    }
    return points.withColumn("grid", explode(grid_ids)).withColumns(cell_columns)


def _grid_weight() -> Column:
    grid = col("grid")
    resolution_weight = (_FINEST_GRID_WEIGHT / F.pow(2, shiftright(grid, 1))).cast(
        "bigint"
    )
    return (
        when(grid == _MAP_GRID, _MAP_SAY)
        .when(grid == _STORE_GRID, _STORE_SAY)
        .otherwise(resolution_weight)
    )


def fit(training: DataFrame) -> DataFrame:
    """Fit the model: the most common ``rule_region`` per cell, with an integer ``vote`` weight."""
    purity_permille = integer_divide(F.max("count") * 1000, F.sum("count") + 1)
    return (
        _explode_grid_cells(training)
        .groupBy(*_CELL_KEY, "rule_region")
        .count()
        .groupBy(*_CELL_KEY)
        .agg(
            *named(
                candidate=argmax_label("rule_region", "count"),
                vote=_grid_weight() * (purity_permille + 1),
            )
        )
    )


def predict_regions(model: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return ``order_id, rule_region, suggested_region``. The suggestion is null only if the model is empty."""
    return (
        skew_aware_join(
            _explode_grid_cells(deliveries), model, _CELL_KEY, spread_by="order_id"
        )
        .groupBy("order_id", "rule_region", "candidate")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("order_id", "rule_region")
        .agg(argmax_label("candidate", "votes").alias("suggested_region"))
    )


def suggest_regions(
    orders: DataFrame, rules: DataFrame, training_cutoff: datetime
) -> DataFrame:
    """Train on rule-matched deliveries before ``training_cutoff``, and predict a region for all others."""
    geocoded = classify_regions(
        orders.filter(is_delivery()).dropna(subset=["created_at", "lat", "lng"]), rules
    )
    label_columns = named(
        rule_region="region",
        trains=isnotnull("region") & (col("created_at") < training_cutoff),
    )
    coordinates = (col(axis).cast("double") for axis in ("lat", "lng"))
    deliveries = reliable_checkpoint(
        geocoded.select("order_id", "store_id", *coordinates, *label_columns)
    )
    return predict_regions(
        reliable_checkpoint(fit(deliveries.filter("trains"))),
        deliveries.filter(~col("trains")),
    )

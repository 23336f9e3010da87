"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, when
from pyspark.sql.functions import col

from tillhouse.llm.staging import StageFn


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.min("root").alias("lowest"), (F.min("root") < F.max("root")).alias("forked")
    )


def _small_star_step(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        edges.join(min_neighbours, "node")
        .select(node.alias("node"), col("lowest").alias("root"))
        .distinct()
    )


def _large_star_step(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined = edges.join(
        min_neighbours.select(col("node").alias("root"), "lowest"), "root", "left"
    )
    return joined.select(
        "node",
        coalesce("lowest", "root").alias("root"),
        col("lowest").isNotNull().alias("moved"),
    )


def connected_components(edges: DataFrame, stage: StageFn) -> DataFrame:
    """Map each ``node`` to the minimum node of its component, given edges from a ``node`` to a smaller ``root``.

    The minimum node itself has no output row. The number of iterations is logarithmic, even for a chain.
    Adjacency lists are never collected: minima are partially aggregated before the shuffle and skewed
    joins are split.
    """
    while True:
        min_neighbours = stage(_lowest_neighbours(edges))
        has_multiple_roots = not min_neighbours.filter("forked").isEmpty()
        if has_multiple_roots:
            edges = stage(_small_star_step(edges, min_neighbours))
            min_neighbours = stage(_lowest_neighbours(edges))
        star_edges = stage(_large_star_step(edges, min_neighbours))
        edges = star_edges.drop("moved")
        if not has_multiple_roots and star_edges.filter("moved").isEmpty():
            return edges.distinct()

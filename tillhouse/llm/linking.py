"""Shared similarity join logic: compute link counts and components from an inverted index without a row per pair.

Equivalent rows are collapsed into one *class*, so exact duplicates add no further cost. Posting lists with
the same lowest class, their *leader*, are processed together, so a class is shuffled once per leader
rather than once per list. The classes of a large leader are hash-partitioned into chunks, and each
pair of chunks is a *tile* that a task compares in bounded memory. A tile returns only each class's
link count and one edge that keeps its component connected.

A large cluster of near-duplicates would still need a quadratic number of tiles. However, by the triangle
inequality, classes within half the distance threshold of one pivot all link with each other. Links inside
such a *clique* are counted without pairwise comparison, and only its pairs with non-members are tiled.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    collect_list,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.functions import col

from tillhouse.functions.columns import named
from tillhouse.llm.components import connected_components
from tillhouse.llm.staging import StageFn

# Target chunk size in classes and in set elements or vector components; the tighter limit applies.
CHUNK_CLASSES, CHUNK_ELEMENTS = 400, 400_000

CompareFn = Callable[[pa.Table, np.ndarray], np.ndarray]
IsCloseFn = Callable[[Column, Column], Column]


def _rank() -> Column:
    """Return a sort key that orders rows by ``id``, with nulls last and ties broken by ``row_key``."""
    return struct(col("id").isNull().alias("unnamed"), "id", "row_key")


def build_equivalence_classes(rows: DataFrame, *shared: str) -> DataFrame:
    """Return one row per ``profile``, with the ``shared`` columns that depend on it.

    Stage the result to keep the ``node`` ids stable.
    """
    return (
        rows.filter(col("profile").isNotNull())
        .groupBy("profile")
        .agg(
            count("*").alias("copies"),
            F.min(_rank()).alias("first"),
            *(first(c).alias(c) for c in shared),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    roots = np.full(len(adjacency), -1)
    for start in np.flatnonzero(adjacency.any(axis=1)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _summarize_tile(tile: pa.Table, compare: CompareFn) -> pa.Table:
    tile = tile.sort_by("node")
    chunks, partners, cliques = (
        tile[name].to_numpy() for name in ("chunk", "partner", "clique")
    )
    adjacency = compare(
        tile, (chunks[:, None] == partners) & (cliques[:, None] != cliques)
    )
    adjacency = adjacency | adjacency.T
    nodes = tile["node"].to_numpy()
    roots = _find_component_roots(adjacency)
    link_counts = adjacency @ tile["copies"].to_numpy()
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        roots >= 0
    )


def _num_chunks(classes: Column, elements: Column) -> Column:
    return least(
        ceil(greatest(classes / CHUNK_CLASSES, elements / CHUNK_ELEMENTS)), classes
    )


def _build_memberships(
    postings: DataFrame, by_both_ends: bool, stage: StageFn
) -> DataFrame:
    """Return one row per ``leader`` and ``node`` in its posting lists, with the node's ``slots`` for those lists."""
    bounds = postings.groupBy("key").agg(
        F.min("node").alias("lowest"), F.max("node").alias("last")
    )
    leader = xxhash64("lowest", "last") if by_both_ends else col("lowest")
    leaders = stage(
        bounds.filter(col("lowest") < col("last")).select(
            "key", "lowest", leader.alias("leader")
        )
    )
    aggregations = named(slots=collect_list("slot"), lowest=F.min("lowest"))
    return (
        postings.join(leaders, "key")
        .groupBy("leader", "node", "elements")
        .agg(*aggregations)
    )


def _find_cliques(
    members: DataFrame, payloads: DataFrame, is_close: IsCloseFn, stage: StageFn
) -> DataFrame:
    """Return the nodes close to their pivot, which is their lowest multi-chunk leader and their ``clique`` id."""
    num_chunks = _num_chunks(count("*"), F.sum("elements")).alias("chunks")
    large_leaders = stage(
        members.groupBy("leader").agg(num_chunks).filter("chunks > 1")
    )
    pivots = (
        members.join(large_leaders, "leader")
        .groupBy("node")
        .agg(F.min("lowest").alias("clique"))
    )
    structs = payloads.select("node", struct("*"))
    pairs = (
        stage(pivots)
        .join(structs.toDF("node", "own"), "node")
        .join(structs.toDF("clique", "pivot"), "clique")
    )
    return pairs.filter(is_close(col("own"), col("pivot"))).select(
        "node", "clique", "own.copies"
    )


def _assign_tiles(members: DataFrame, stage: StageFn) -> DataFrame:
    """Assign each member a ``chunk`` and ``partners``, the number of chunks (from 0) to compare it with.

    A leader's largest clique gets the last chunks, which are not compared with each other.
    """
    size = struct("classes", "elements", "clique")
    main_classes = zeroifnull("main.classes")
    main_elements = zeroifnull("main.elements")
    layouts = stage(
        members.groupBy("leader", "clique")
        .agg(count("*").alias("classes"), F.sum("elements").alias("elements"))
        .groupBy("leader")
        .agg(
            *named(
                classes=F.sum("classes"),
                elements=F.sum("elements"),
                main=F.max(when(col("clique") >= 0, size)),
            )
        )
        .withColumn("inner", _num_chunks(main_classes, main_elements))
        .withColumn(
            "outer",
            _num_chunks(col("classes") - main_classes, col("elements") - main_elements),
        )
        .filter((col("inner") > 0) | (col("outer") > 1))
        .select("leader", "main", "inner", "outer")
    )
    inner = zeroifnull("inner")
    outer = coalesce("outer", lit(1))
    node_hash = xxhash64("node")
    is_inner = col("clique") == col("main.clique")
    tile_cols = named(
        chunk=when(is_inner, outer + pmod(node_hash, inner)).otherwise(
            pmod(node_hash, outer)
        ),
        partners=when(is_inner, outer).otherwise(outer + inner),
        clique=coalesce("clique", -1 - col("node")),
    )
    return (
        members.join(layouts, "leader", "left")
        .select("leader", "node", "slots", *tile_cols)
        .filter("partners > 0")
    )


def find_links(
    payloads: DataFrame,
    postings: DataFrame,
    compare: CompareFn,
    is_close: IsCloseFn,
    stage: StageFn,
    by_both_ends: bool = False,
) -> DataFrame:
    """Compare classes that share a posting list; return rows of ``node``, a ``root`` in its component, and ``links``.

    ``postings`` has one row per list ``key`` and ``node``, with the list's ``slot`` among the node's
    lists and the node's size in ``elements``. ``payloads`` has ``node``, ``copies`` and any columns that
    the two callbacks read. ``is_close(payload, pivot)`` must imply at most half the distance threshold.
    ``compare(tile, candidates)`` marks the links among the candidate pairs of the tile's rows. To avoid
    double counting, it must accept a pair only if the first list that the two share is in their ``slots``.

    When lists hold many unrelated classes, those of one leader overlap little, and processing them together would
    compare nearly every pair. Set ``by_both_ends`` to merge only lists that also end with the same class.
    """
    members = stage(_build_memberships(postings, by_both_ends, stage))
    cliques = stage(_find_cliques(members, payloads, is_close, stage))
    totals = stage(
        cliques.groupBy("clique").agg(
            F.min("node").alias("root"), F.sum("copies").alias("rows")
        )
    )
    clique_links = cliques.join(totals, "clique").select(
        "node", "root", col("rows") - col("copies")
    )
    return stage(
        _assign_tiles(members.join(cliques, "node", "left"), stage)
        .join(payloads, "node")
        .withColumn("partner", explode(sequence(lit(0), col("partners") - 1)))
        .withColumns(
            {"low": least("chunk", "partner"), "high": greatest("chunk", "partner")}
        )
        .groupBy("leader", "low", "high")
        .applyInArrow(
            lambda tile: _summarize_tile(tile, compare),
            "node long, root long, links long",
        )
        .union(clique_links)
    )


def with_components(
    rows: DataFrame,
    classes: DataFrame,
    links: DataFrame,
    is_self_linked: Column,
    stage: StageFn,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` (the component's lowest ``id``) and ``kept`` (true for its first-ranked row).

    ``is_self_linked`` indicates whether the rows within a class link with each other. Rows with a null
    ``profile`` have no links.
    """
    roots = connected_components(
        links.filter(col("node") != col("root")).select("node", "root"), stage
    )
    n_links = zeroifnull("links") + when(is_self_linked, col("copies") - 1).otherwise(0)
    linked = stage(
        classes.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(roots, "node", "left")
        .select(
            "profile",
            "first",
            n_links.alias("n_links"),
            coalesce("root", "node").alias("root"),
        )
        .filter("n_links > 0")
    )
    components = linked.drop("first").join(
        stage(linked.groupBy("root").agg(F.min("first").alias("first"))), "root"
    )
    # Most rows have a null profile. Exclude them from the join, which would skew them all into one task.
    joined = rows.filter(col("profile").isNotNull()).join(components, "profile", "left")
    min_rank = coalesce("first", _rank())
    return joined.unionByName(
        rows.filter(col("profile").isNull()), allowMissingColumns=True
    ).select(
        *rows.columns,
        zeroifnull("n_links").alias("n_links"),
        min_rank["id"].alias("component_id"),
        (min_rank == _rank()).alias("kept"),
    )

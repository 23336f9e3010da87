"""Nearest neighbour search by inner product, using one vantage-point tree per shard.

Vectors are hash-partitioned by id into shards, and queries into blocks, so both stay bounded in size
however many rows hold the same vector. Each task searches one shard's tree for one block, and each
query's top results are then merged across shards.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    desc,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.functions import col

from tillhouse.llm.arrays import concat_ranges, find_runs
from tillhouse.llm.vantage_tree import LEAF_SIZE, VantageTree

NEIGHBOURS, RECALL = 20, 0.98
# Maximum number of queries that a task samples to tune its pruning.
NUM_TUNING_QUERIES = 128
# Target number of vector components per shard or block (32 MB in double precision).
COMPONENTS_PER_PARTITION = 2**22
# Ensures that small tables are also searched in parallel.
MIN_SHARDS = 8

_QUERY_BATCH_SIZE = 1_024
_CELL_KEYS = ["dimensions", "shard", "block"]
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_valid = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    columns = (
        col("vec_id").cast("long").alias("id"),
        vector.alias("vector"),
        size(vector).alias("dimensions"),
    )
    return embeddings.filter(is_valid & isnotnull("vec_id")).select(*columns)


def _deduplicate_vectors(
    table: pa.Table, max_copies: float = math.inf
) -> tuple[np.ndarray, np.ndarray]:
    """Return one vector per id, sorted by id, keeping only the ``max_copies`` lowest ids among identical vectors."""
    ids = table["id"].to_numpy()
    vectors = (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(ids), -1)
    )
    _, codes = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )
    by_id = np.lexsort((codes, ids))
    rows = by_id[find_runs(ids[by_id])[0]]
    by_code = np.argsort(codes[rows], kind="stable")
    rows = rows[
        np.sort(
            by_code[concat_ranges(0, find_runs(codes[rows][by_code])[1]) < max_copies]
        )
    ]
    return ids[rows], vectors[rows]


def _search_shard(
    shard: pa.Table,
    block: pa.Table,
    k: int,
    relaxation: float | None,
    recall: float,
    leaf_size: int,
) -> pa.Table:
    if not (len(shard) and len(block)):
        return _RESULT_SCHEMA.empty_table()
    # Identical vectors tie, so only the first k can be returned. Keep one extra in case one is the query itself.
    tree = VantageTree(*_deduplicate_vectors(shard, max_copies=k + 1), leaf_size)
    query_ids, queries = _deduplicate_vectors(block)
    if relaxation is None:
        sample = slice(None, None, math.ceil(len(queries) / NUM_TUNING_QUERIES))
        # Tuning starts with an exact search, so it only pays off when there are more queries than it samples.
        relaxation = (
            tree.tune(query_ids[sample], queries[sample], k, recall)
            if sample.step > 1
            else 1
        )
    results = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        top_k = tree.search(query_ids[batch], queries[batch], k, relaxation)
        hits = np.nonzero(top_k.scores > -np.inf)
        results.append(
            pa.table(
                [query_ids[batch][hits[0]], top_k.ids[hits], top_k.scores[hits]],
                schema=_RESULT_SCHEMA,
            )
        )
    return pa.concat_tables(results)


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = NEIGHBOURS,
    relaxation: float | None = None,
    recall: float = RECALL,
    leaf_size: int = LEAF_SIZE,
    components_per_part: int = COMPONENTS_PER_PARTITION,
) -> DataFrame:
    """Return each query's top ``k`` matches by inner product, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id.
    Scores are exact, in double precision, and ties go to the lower id. With a ``relaxation`` of 1 the search
    is also exact; larger values prune more and may miss neighbours. The loss in recall depends on the data, so
    if ``relaxation`` is None, each task tunes it against an exact search to meet the target ``recall``.

    Rows are skipped if the id is null, or if the vector is null, empty or zero or has a null or non-finite
    component. Only vectors of the same dimension are compared. Duplicate rows count once, and if an id has
    several vectors of the same dimension, one is chosen deterministically. Empty input returns no rows.
    """
    if min(k, leaf_size, 1 if relaxation is None else relaxation) < 1:
        raise ValueError("k, relaxation and leaf_size must be at least 1")
    vectors = _filter_valid_vectors(embeddings)
    query_vectors = _filter_valid_vectors(queries)
    num_partitions = ceil(F.sum("dimensions") / components_per_part).cast("int")
    shard_counts = vectors.groupBy("dimensions").agg(
        greatest(num_partitions, lit(MIN_SHARDS)).alias("shards")
    )
    # Small enough to broadcast: one row per distinct vector dimension.
    layout = broadcast(
        shard_counts.join(
            query_vectors.groupBy("dimensions").agg(num_partitions.alias("blocks")),
            "dimensions",
        )
    )

    def assign_cells(df: DataFrame, partition_key: str, replica_key: str) -> DataFrame:
        partition = (
            pmod(xxhash64("id"), col(f"{partition_key}s"))
            .cast("int")
            .alias(partition_key)
        )
        replicas = explode(sequence(lit(0), col(f"{replica_key}s") - 1)).alias(
            replica_key
        )
        # Re-alias the columns to avoid ambiguous references, since the queries may come from the same table.
        aliased_cols = (col(name).alias(name) for name in df.columns)
        return df.join(layout, "dimensions").select(*aliased_cols, partition, replicas)

    cells = (
        assign_cells(vectors, "shard", "block")
        .groupBy(*_CELL_KEYS)
        .cogroup(assign_cells(query_vectors, "block", "shard").groupBy(*_CELL_KEYS))
    )
    candidates = cells.applyInArrow(
        lambda shard, block: _search_shard(
            shard, block, k, relaxation, recall, leaf_size
        ),
        "query_id long, vec_id long, score double",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )

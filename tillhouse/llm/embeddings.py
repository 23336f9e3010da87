"""Near-duplicate vector detection with p-stable LSH (Datar et al., 2004), verified by exact cosine similarity.

For unit vectors, high cosine similarity means small Euclidean distance. Each hash table projects the vectors
onto a few Gaussian directions and quantizes the results to a grid, so similar vectors tend to share a bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from operator import add, mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    exists,
    forall,
    least,
    lit,
    posexplode,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.functions import col

from tillhouse.llm.arrays import to_list_array, combined
from tillhouse.llm.linking import build_equivalence_classes, find_links, with_components
from tillhouse.llm.staging import staged, workspace

MIN_COSINE, RECALL = 0.95, 0.99

# Grid cell width as a multiple of the threshold distance, as recommended by the paper.
_WIDTH_FACTOR = 4
# Target number of false-positive collisions per vector in one bucket, assuming unrelated vectors are orthogonal.
_FALSE_POSITIVES_PER_BUCKET = 0.02
# Real embeddings are anisotropic. Meeting the target above would take too many tables, so allow more collisions.
_NEIGHBOURS_PER_BUCKET = 8
# Distinct vectors sampled for the pairwise distances that size the hash family. Affects cost, not recall.
VECTOR_SAMPLE_SIZE = 256
_VECTOR_BATCH_SIZE = 1_024


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that one Gaussian projection maps two points ``distance`` apart to the same cell."""
    ratio = width / distance
    return math.erf(ratio / math.sqrt(2)) + math.sqrt(2 / math.pi) / ratio * math.expm1(
        -(ratio**2) / 2
    )


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two so its squared norm cannot overflow or underflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


@dataclass(frozen=True)
class HashFamily:
    """LSH family of ``tables`` hash functions, each quantizing ``projections`` projections to cells of size ``width``."""

    tables: int
    projections: int
    width: float
    seed: int
    _grids: dict[int, tuple[np.ndarray, np.ndarray]] = field(
        default_factory=dict, compare=False, repr=False
    )

    @classmethod
    def sized_for(
        cls,
        num_vectors: int,
        min_cosine: float,
        recall: float,
        seed: int = 0,
        distances: Sequence[float] = (),
    ) -> HashFamily:
        """Build a family with enough projections to separate unrelated vectors and enough tables to reach ``recall``.

        ``distances`` are sampled from random pairs. Pairs near or within the threshold distance are ignored,
        since no hash can separate them from near-duplicates.
        """
        max_distance = math.sqrt(max(2 - 2 * min_cosine, 1e-6))
        width = _WIDTH_FACTOR * max_distance
        p_near = collision_probability(max_distance, width)
        p_unrelated = collision_probability(math.sqrt(2), width)
        projections = math.ceil(
            math.log(_FALSE_POSITIVES_PER_BUCKET / max(num_vectors, 1), p_unrelated)
        )
        p_sampled = np.array(
            [
                collision_probability(distance, width)
                for distance in distances
                if distance > 1.5 * max_distance
            ]
        )
        while num_vectors * (
            p_sampled**projections
        ).sum() > _NEIGHBOURS_PER_BUCKET * len(distances):
            projections += 1
        return cls(
            math.ceil(math.log1p(-recall) / math.log1p(-(p_near**projections))),
            projections,
            width,
            seed,
        )

    def _buckets_of_length(self, vectors: pa.Array) -> np.ndarray:
        matrix = _to_scaled_matrix(vectors)
        if (dimensions := matrix.shape[1]) not in self._grids:
            rng = np.random.default_rng(self.seed)
            shifts = rng.random(self.projections * self.tables)
            self._grids.clear()
            self._grids[dimensions] = (
                rng.standard_normal((dimensions, len(shifts))) / self.width,
                shifts,
            )
        directions, shifts = self._grids[dimensions]
        cells = np.floor(
            matrix / np.linalg.norm(matrix, axis=1, keepdims=True) @ directions + shifts
        )
        buckets = combined(np.arange(self.tables), matrix.shape[1])
        for cell in np.hsplit(cells.astype(np.int64), self.projections):
            buckets = combined(buckets, cell)
        return buckets.view(np.int64)

    def buckets(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's bucket in every table. Vectors of different dimensions never share a bucket."""
        lengths = vectors.value_lengths().to_numpy()
        buckets = np.empty((len(vectors), self.tables), np.int64)
        for length in np.unique(lengths):
            buckets[lengths == length] = self._buckets_of_length(
                vectors.filter(lengths == length)
            )
        return to_list_array(buckets.ravel(), np.full(len(vectors), self.tables))


def pairwise_distances(vectors: pa.Array) -> list[float]:
    """Return the Euclidean distance, after L2 normalization, between every pair of vectors of the same dimension."""
    lengths = vectors.value_lengths().to_numpy()
    distances = []
    for length in np.unique(lengths):
        matrix = _to_scaled_matrix(vectors.filter(lengths == length))
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        distances += np.sqrt(np.maximum(2 - 2 * matrix @ matrix.T, 0))[
            np.triu_indices(len(matrix), 1)
        ].tolist()
    return distances


def _buckets(vector: Column, family: HashFamily) -> Column:
    @arrow_udf("array<long>")
    def hash_vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _VECTOR_BATCH_SIZE):
                yield family.buckets(batch[start : start + _VECTOR_BATCH_SIZE])

    return hash_vectors(vector)


def _compare_tile(
    tile: pa.Table, wanted: np.ndarray, family: HashFamily, min_cosine: float
) -> np.ndarray:
    """Return a mask of the ``wanted`` pairs that reach ``min_cosine`` and first collide in this tile's hash table.

    Only vectors in matching pairs are rehashed to find the first table in which they collide.
    """
    vectors = tile["vector"].combine_chunks()
    matrix = _to_scaled_matrix(vectors)
    squared_norms = np.square(matrix).sum(axis=1)
    matches = wanted & (
        matrix @ matrix.T / np.sqrt(np.outer(squared_norms, squared_norms))
        >= min_cosine
    )
    if not (has_match := matches.any(axis=0) | matches.any(axis=1)).any():
        return matches
    buckets = np.zeros((len(tile), family.tables), np.int64)
    buckets[has_match] = (
        family.buckets(vectors.filter(has_match))
        .flatten()
        .to_numpy()
        .reshape(-1, family.tables)
    )
    slots = tile["slots"].combine_chunks()
    slot_mask = np.zeros(buckets.shape, bool)
    slot_mask[slots.value_parent_indices().to_numpy(), slots.flatten().to_numpy()] = (
        True
    )
    for row in np.flatnonzero(matches.any(axis=1)):
        collisions = (
            buckets[matched_rows := np.flatnonzero(matches[row])] == buckets[row]
        )
        matches[row, matched_rows] = (
            collisions.any(axis=1) & slot_mask[row, collisions.argmax(axis=1)]
        )
    return matches


def _is_close_to_pivot(own: Column, pivot: Column, min_cosine: float) -> Column:
    """Check that two vectors are within half the threshold angle, with a safety margin. Extreme norms never match."""

    def dot(left: Column, right: Column) -> Column:
        return aggregate(zip_with(left["vector"], right["vector"], mul), lit(0.0), add)

    squared_norms = dot(own, own), dot(pivot, pivot)
    cosine = when(
        least(*squared_norms) > 1e-100, dot(own, pivot) / sqrt(mul(*squared_norms))
    )
    return cosine.between(math.sqrt((1 + min_cosine) / 2) + 1e-9, 2)


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    seed: int = 0,
) -> DataFrame:
    """Link vectors whose cosine similarity, in double precision, is at least ``min_cosine``.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the minimum id in the connected component) and ``kept``
    (whether the row has that id) for every input row; other columns are ignored. Pairs below the threshold
    are never linked. A pair exactly at the threshold is found with probability ``recall`` at any corpus size,
    more similar pairs with higher probability, and identical vectors, such as duplicate rows, always.

    An ``embedding`` that is null, empty or zero, or has a null or non-finite element, is never linked, and
    vectors of different dimensions are never linked to each other. A row with a null id is linked as usual,
    but never provides the component id and is not kept. Empty input returns no rows.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError(
            "min_cosine must be above 0 and at most 1, and recall between 0 and 1"
        )
    vector = col("embedding").cast("array<double>")
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    vector_hash = struct(
        xxhash64(vector).alias("high"), xxhash64(lit(1), vector).alias("low")
    )
    rows = embeddings.select(
        col("vec_id").cast("long").alias("id"),
        lit(0).alias("row_key"),
        when(is_valid, vector_hash).alias("profile"),
        vector.alias("vector"),
    )
    with workspace(embeddings.sparkSession) as stage:
        classes = stage(
            build_equivalence_classes(rows, "vector").withColumn(
                "elements", size("vector")
            )
        )
        sample = (
            classes.orderBy("profile")
            .limit(VECTOR_SAMPLE_SIZE)
            .select("vector")
            .toArrow()["vector"]
        )
        distances = pairwise_distances(sample.combine_chunks())
        family = HashFamily.sized_for(
            classes.count(), min_cosine, recall, seed, distances
        )
        hashed = stage(
            classes.select(
                "node", "elements", _buckets(col("vector"), family).alias("buckets")
            )
        )
        bucket_entries = hashed.select(
            "node", "elements", posexplode("buckets").alias("slot", "key")
        )
        compare = partial(_compare_tile, family=family, min_cosine=min_cosine)
        payloads = classes.select("node", "copies", "vector")
        is_close = partial(_is_close_to_pivot, min_cosine=min_cosine)
        links = find_links(
            payloads, bucket_entries, compare, is_close, stage, by_both_ends=True
        )
        components = with_components(
            rows.drop("vector"), classes, links, lit(True), stage
        )
        is_canonical = coalesce(col("id") == col("component_id"), lit(False))
        return staged(
            components.select(
                col("id").alias("vec_id"),
                "n_links",
                "component_id",
                is_canonical.alias("kept"),
            )
        )

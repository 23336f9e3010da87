"""Test near-duplicate vector detection against a brute-force all-pairs comparison."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    collect_multiset,
    brute_force_components,
    with_conflicting_columns,
)
from tillhouse.llm import linking
from tillhouse.llm.embeddings import (
    HashFamily,
    collision_probability,
    find_near_duplicate_vectors,
    pairwise_distances,
)


def table(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")


def vector_at_cosine(rng, vector, cosine):
    """Return a vector of random magnitude with exactly the given cosine similarity to ``vector``."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ unit * unit
    return rng.uniform(0.1, 9) * (
        cosine * unit
        + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(orthogonal)
    )


def test_links_pairs_just_above_threshold_and_none_below(spark):
    rng, vectors = np.random.default_rng(0), []
    for cosine in [0.9501] * 300 + [0.9499] * 300:
        vectors += [
            vector := rng.standard_normal(64),
            vector_at_cosine(rng, vector, cosine),
        ]
    result = find_near_duplicate_vectors(
        table(spark, enumerate(np.array(vectors).tolist()))
    ).collect()
    assert sum(row.n_links for row in result if row.vec_id < 600) >= 0.96 * 600
    assert all(row.n_links == 0 and row.kept for row in result if row.vec_id >= 600)


def test_similarity_threshold_is_inclusive(spark):
    result = find_near_duplicate_vectors(
        table(spark, [(1, [1.0, 0.0]), (2, [4.0, 3.0])]),
        min_cosine=0.8,
        recall=1 - 1e-9,
    )
    assert collect_multiset(result, "n_links", "component_id") == {(1, 1): 2}


def correlated_vectors(rng, count):
    """Generate vectors with a mean pairwise cosine similarity of 0.75."""
    return math.sqrt(3) + rng.standard_normal((count, 64))


def test_collision_rate_of_correlated_vectors_decreases_with_dataset_size():
    collision_rates = []
    for count in (5_000, 40_000):
        vectors = pa.array(correlated_vectors(np.random.default_rng(3), count).tolist())
        family = HashFamily.sized_for(
            count, 0.95, 0.99, distances=pairwise_distances(vectors[:256])
        )
        bucket_ids = [
            family.buckets(vectors[start : start + 1_000]).flatten()
            for start in range(0, count, 1_000)
        ]
        _, bucket_sizes = np.unique(np.concatenate(bucket_ids), return_counts=True)
        collision_rates.append((bucket_sizes * (bucket_sizes - 1)).sum() / count**2)
    assert collision_rates[1] < min(collision_rates[0] / 2, 0.06)


def test_finds_near_duplicates_among_correlated_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = correlated_vectors(rng, 1_000)
    vectors = np.vstack(
        [vectors, [vector_at_cosine(rng, vector, 0.9501) for vector in vectors[:100]]]
    )
    result = find_near_duplicate_vectors(table(spark, enumerate(vectors.tolist())))
    assert (
        90
        <= result.filter("NOT kept").count()
        == result.filter("component_id = vec_id - 1000").count()
    )


def test_counts_each_link_once_when_cluster_is_split_into_tiles(spark, monkeypatch):
    monkeypatch.setattr(linking, "CHUNK_CLASSES", 25)
    rng = np.random.default_rng(1)
    center = rng.standard_normal(32)
    vectors = [
        vector_at_cosine(rng, center, rng.uniform(0.93, 0.999)) for _ in range(90)
    ]
    vectors = np.array(vectors + vectors[:5] * 4 + list(rng.standard_normal((40, 32))))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    components = brute_force_components(
        list(range(len(unit_vectors))),
        lambda a, b: unit_vectors[a] @ unit_vectors[b] >= 0.95,
    )
    result = find_near_duplicate_vectors(
        table(spark, enumerate(vectors.tolist())), recall=1 - 1e-7
    )
    assert collect_multiset(result) == Counter(
        (n, n_links, min_id, n == min_id)
        for n, (n_links, min_id) in enumerate(components)
    )


def test_counts_links_in_dense_cluster_without_tiling(spark, monkeypatch):
    monkeypatch.setattr(linking, "CHUNK_CLASSES", 25)
    monkeypatch.setattr(linking, "_summarize_tile", None)
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal(32) + 0.02 * rng.standard_normal((500, 32))
    result = find_near_duplicate_vectors(table(spark, enumerate(vectors.tolist())))
    assert collect_multiset(result, "n_links", "component_id") == {(499, 0): 500}


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (None, [1e-300, 2e-300]),
        (22, [1.0, 2.0, 0.0]),
    ]
    result = find_near_duplicate_vectors(
        with_conflicting_columns(table(spark, [*enumerate(invalid_vectors), *rows]))
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 22]
    ]
    assert collect_multiset(result) == Counter(
        [
            *singletons,
            *[(20, 3, 20, True)] * 2,
            (21, 3, 20, False),
            (None, 3, 20, False),
        ]
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_vectors(table(spark, [])).collect() == []


@pytest.mark.parametrize("vectors", [1, 10**4, 10**10])
def test_hash_family_meets_target_recall_for_any_dataset_size(vectors):
    family = HashFamily.sized_for(vectors, 0.95, 0.99)
    per_table_probability = (
        collision_probability(math.sqrt(0.1), family.width) ** family.projections
    )
    assert 1 - (1 - per_table_probability) ** family.tables >= 0.99

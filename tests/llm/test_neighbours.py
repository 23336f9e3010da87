"""Tests for nearest-neighbour search against a brute-force search."""

import math
from functools import reduce
from operator import add, mul

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tillhouse.llm import queries
from tillhouse.llm.neighbours import find_nearest_neighbours
from tillhouse.llm.vantage_tree import VantageTree


def embeddings(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def brute_force_top_k(rows, query_rows, k):
    result = []
    for query_id, query in query_rows:
        candidates = (
            (vec_id, vector)
            for vec_id, vector in rows
            if vec_id != query_id and len(vector) == len(query)
        )
        ranked = sorted(
            (-reduce(add, map(mul, query, vector)), vec_id)
            for vec_id, vector in candidates
        )[:k]
        result += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked, 1)
        ]
    return sorted(result)


def collect_sorted(df):
    return sorted(map(tuple, df.collect()))


def compute_recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def clustered_vectors(count, dimensions, seed=0):
    """Generate vectors with varying norms, clustered around 40 random centroids."""
    rng = np.random.default_rng(seed)
    centroids = rng.standard_normal((40, dimensions))
    vectors = centroids[rng.integers(40, size=count)] + 0.3 * rng.standard_normal(
        (count, dimensions)
    )
    return vectors * rng.uniform(0.8, 1.2, (count, 1))


@pytest.mark.parametrize("dimensions", [1, 3, 32])
def test_search_without_relaxation_is_exact_across_shards_and_blocks(spark, dimensions):
    rows = list(enumerate(clustered_vectors(900, dimensions).tolist()))
    df = embeddings(spark, rows)
    size_options = {"leaf_size": 4, "components_per_part": 60 * dimensions}
    result_df = find_nearest_neighbours(
        df, df.filter("vec_id % 9 = 0"), k=7, relaxation=1, **size_options
    )
    assert collect_sorted(result_df) == brute_force_top_k(rows, rows[::9], 7)


def test_tree_pruning_increases_with_relaxation():
    vectors = clustered_vectors(20_000, 6)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = np.arange(len(vectors))
    tree = VantageTree(ids, vectors, leaf_size=32)
    exact, relaxed = (
        tree.search(ids[:200], vectors[:200], 5, relaxation) for relaxation in (1, 3)
    )
    assert (exact.ids == np.argsort(-vectors[:200] @ vectors.T)[:, 1:6]).all()
    assert relaxed.comparisons < 0.7 * exact.comparisons < 0.05 * 200 * len(vectors)
    exact_distances, relaxed_distances = (
        np.sqrt(2 - 2 * result.scores[:, -1]) for result in (exact, relaxed)
    )
    assert (relaxed_distances <= 3 * exact_distances).all()
    assert tree.tune(ids[:200], vectors[:200], 5, recall=0.9) > 1


@pytest.mark.parametrize("dimensions", [4, 16, 64])
def test_tuned_relaxation_achieves_90_percent_recall(spark, dimensions):
    vectors = clustered_vectors(24_000, dimensions)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) if dimensions == 16 else 1
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    scores = vectors[:600] @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    expected = [
        (query_id, 0, vec_id)
        for query_id, top_ids in enumerate(np.argsort(-scores)[:, :20])
        for vec_id in top_ids
    ]
    assert (
        compute_recall(
            collect_sorted(find_nearest_neighbours(df, df.filter("vec_id < 600"))),
            expected,
        )
        >= 0.9
    )


@pytest.mark.parametrize("relaxation", [1, 5, None])
def test_breaks_ties_by_lowest_id(spark, relaxation):
    duplicate_vector = clustered_vectors(1, 8)[0].tolist()
    rows = [
        (n, duplicate_vector if n % 3 else [float(n % 8 == dim) for dim in range(8)])
        for n in range(600)
    ]
    df = embeddings(spark, rows).repartition(5)
    assert collect_sorted(
        find_nearest_neighbours(df, df.filter("vec_id < 9"), 4, relaxation)
    ) == brute_force_top_k(rows, rows[:9], 4)


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [-3.0, -1.0]),
        (3, [1e-30, 0.0]),
        (-4, [1e30, 1e30]),
        (5, [1.0]),
        (6, [2.0]),
    ]
    valid_rows += [(7, [0.5] * 5_000), (8, [0.25] * 5_000), (9, [1.0, 1.0, 1.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (None, [1.0, 2.0]),
        *enumerate(invalid_vectors, 20),
    ]
    df = with_conflicting_columns(embeddings(spark, rows))
    assert collect_sorted(find_nearest_neighbours(df, df)) == brute_force_top_k(
        valid_rows, valid_rows, 20
    )


def test_handles_empty_input_and_rejects_invalid_relaxation(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1.0])])
    assert [
        collect_sorted(find_nearest_neighbours(*pair))
        for pair in (
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        )
    ] == [[]] * 3
    with pytest.raises(ValueError, match="at least 1"):
        find_nearest_neighbours(single_row_df, single_row_df, relaxation=0.5)


def test_nearest_embeddings_query_matches_brute_force(spark, sample):
    rows = (
        queries.read_table(spark, sample, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = brute_force_top_k(
        rows, [row for row in rows if row.vec_id % 20 == 0], 20
    )
    result_df = queries.nearest_embeddings(spark, sample)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert collect_sorted(result_df) == expected

"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_multiset,
    brute_force_components,
    documents,
    random_words,
    with_conflicting_columns,
)
from tillhouse.llm import linking
from tillhouse.llm.components import connected_components
from tillhouse.llm.jaccard import (
    OverlapCache,
    SkipIndex,
    drop_near_duplicates,
    jaccard_join,
)
from tillhouse.llm.staging import workspace
from tillhouse.operators import joins


def brute_force_jaccard_join(rows, width=5, percent=80):
    def build_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    def is_similar(a, b):
        return bool(shingle_sets[a]) and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= percent * len(shingle_sets[a] | shingle_sets[b])

    ids = [row[0] for row in rows]
    shingle_sets = [build_shingles(row[1]) for row in rows]
    components = brute_force_components(ids, is_similar)
    return Counter(
        (ids[i], len(shingle_sets[i]), min_id, link_count)
        for i, (link_count, min_id) in enumerate(components)
    )


def generate_near_duplicates(seed):
    """Generate texts by applying small cumulative edits, so that many pairs are near the similarity threshold."""
    rng, texts = random.Random(seed), []
    footer = random_words(rng, 12)
    for length in (3, 9, 30, 60, 120):
        variants = [random_words(rng, length) + footer]
        for _ in range(45):
            words = list(rng.choice(variants))
            start = rng.randrange(len(words))
            words[start : start + rng.randrange(3)] = random_words(
                rng, rng.randrange(3)
            )
            variants.append(words)
        texts += map(" ".join, variants)
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("width", "percent", "chunk"), [(5, 80, 400), (5, 80, 7), (2, 55, 20)]
)
def test_join_matches_brute_force_for_any_chunk_size(
    spark, monkeypatch, width, percent, chunk
):
    monkeypatch.setattr(linking, "CHUNK_CLASSES", chunk)
    rows = generate_near_duplicates(chunk)
    assert collect_multiset(
        jaccard_join(documents(spark, rows), width, percent)
    ) == brute_force_jaccard_join(rows, width, percent)


def test_handles_edge_case_rows(spark):
    long_doc_words = random_words(random.Random(1), 250_000)
    rows = [
        *[(1, None), (2, ""), (3, " \t\n"), (4, ""), (None, None)],
        *[
            (5, "Two WORDS"),
            (6, " two\x0bwords\r"),
            (7, "two words"),
            (8, "É"),
            (9, "é"),
        ],
        *[(10, "a b c d e f g h"), (11, "a b c d e f g h i"), (12, "a b c d e f g")],
        *[
            (13, "said twice"),
            (13, "said twice"),
            (13, "another text"),
            (None, "said twice"),
            (None, "no id"),
        ],
        *[
            (14, "x " * 50),
            (15, "x " * 5),
            (16, "x " * 4),
            (17, " ".join(long_doc_words)),
            (2**62, " ".join(long_doc_words[9:])),
        ],
    ]
    assert collect_multiset(
        jaccard_join(with_conflicting_columns(documents(spark, rows)))
    ) == brute_force_jaccard_join(rows)


def test_texts_differing_only_in_unique_words_are_linked_by_exact_similarity(spark):
    prefix = "a b c d e f g h"
    rows = list(
        enumerate(
            [
                f"{prefix} one",
                f"{prefix} two",
                "k l m n o p q r three",
                "k l m n o p q r four",
                prefix,
            ]
        )
    )
    assert collect_multiset(
        jaccard_join(documents(spark, rows))
    ) == brute_force_jaccard_join(rows)
    assert {(0, 5, 0, 1), (2, 5, 2, 0), (3, 5, 3, 0)} <= brute_force_jaccard_join(
        rows
    ).keys()


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (2, "a b"),
        (1, "A b"),
        (1, "A b"),
        (3, None),
        (4, None),
        (None, "c"),
        (None, "C"),
        (5, "d"),
        (5, "e"),
    ]
    df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert collect_multiset(deduplicated_df, "doc_id", "_row_key") == Counter(
        (doc_id, "extra") for doc_id in (1, 3, 4, None, 5, 5)
    )


def test_drop_near_duplicates_does_not_shuffle_text(spark, tmp_path):
    documents(spark, [(1, "a b"), (2, "A b"), (3, "c")]).write.parquet(
        str(tmp_path / "documents")
    )
    deduplicated_df = drop_near_duplicates(
        spark.read.parquet(str(tmp_path / "documents"))
    )
    assert (
        "Exchange hashpartitioning"
        not in deduplicated_df._jdf.queryExecution().executedPlan().toString()
    )
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [(1, "a b"), (3, "c")]
    )


def test_handles_empty_input(spark):
    assert jaccard_join(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_skip_index_prunes_blocks_by_size_and_entries_by_position():
    probe = np.arange(20)
    similar = np.arange(19)
    too_small = np.arange(10)
    late_match = np.arange(16)
    candidates, match_positions = SkipIndex(
        [probe, similar, too_small, late_match], np.array([20, 19, 10, 20]), 80
    ).probe(0)
    assert (candidates.tolist(), match_positions.tolist()) == ([0, 1], [0, 0])


def test_overlap_cache_matches_intersection_sizes():
    rng = np.random.default_rng(0)
    sets = [rng.permutation(40)[: rng.integers(1, 40)] for _ in range(30)]
    overlaps = OverlapCache(sets)
    for i, current in enumerate(sets):
        assert overlaps.of(i).tolist() == [
            len(np.intersect1d(current, other)) for other in sets
        ]


def test_connected_components_maps_long_chain_to_single_root(spark):
    nodes = random.Random(3).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:], strict=False)] + [
        (101, 100)
    ] * 2
    with workspace(spark) as stage:
        components_df = connected_components(
            spark.createDataFrame(edges, "node long, root long"), stage
        )
        assert collect_multiset(components_df) == Counter(
            [*((node, 0) for node in range(1, 60)), (101, 100)]
        )

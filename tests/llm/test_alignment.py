"""Test token alignment against a brute-force reference built on both tokenizer libraries. All texts are synthetic."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    collect_multiset,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.alignment import (
    PIECE_MODEL_FILE,
    align_tokens,
    coalesce_intervals,
    count_token_pairs,
    with_link_support,
)

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n",
        "  two  spaces ",
        "a<|endoftext|>b <s> <0x41>",
        "line;\r\nnext.\r\n",
        "low▁bar",
    ),
    *(
        "日本語のテキスト 🙂🙂",
        "é ﬁ \x00 �",
        "12345678901234567890",
        "twice",
        "twice",
        "=" * 300,
        "ab" * 400,
    ),
]


@pytest.fixture(scope="module")
def groups_of(library_tokenizer):
    bpe = Tokenizer.from_str(library_tokenizer.to_str())
    bpe.encode_special_tokens = True
    sp_model = SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"]) / PIECE_MODEL_FILE)
    )

    def piece_to_bytes(piece_id):
        piece = sp_model.id_to_piece(piece_id)
        return (
            bytes([int(piece[3:5], 16)])
            if sp_model.is_byte(piece_id)
            else piece.replace("▁", " ").encode()
        )

    def compute_groups(text):
        if (
            not text
            or b"".join(map(piece_to_bytes, sp_model.encode(text)))
            != f" {text}".encode()
        ):
            return []
        a = bpe.encode(f" {text}", add_special_tokens=False)
        b = sp_model.encode(text)
        a_ids_by_end = dict(zip(accumulate(map(len, a.tokens)), a.ids, strict=True))
        b_ids_by_end = dict(
            zip(
                accumulate(len(piece_to_bytes(piece_id)) for piece_id in b),
                b,
                strict=True,
            )
        )
        groups = [([], [])]
        for end in sorted(a_ids_by_end | b_ids_by_end):
            for side, ids_by_end in zip(
                groups[-1], (a_ids_by_end, b_ids_by_end), strict=True
            ):
                side.extend([ids_by_end[end]] if end in ids_by_end else [])
            if end in a_ids_by_end and end in b_ids_by_end:
                groups.append(([], []))
        return groups[:-1]

    return compute_groups


def written(groups):
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def brute_force_alignment(rows, groups_of):
    """Return the expected alignment rows and the document frequency of each token id pair.

    Each row is ``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)``.
    """
    groups_per_doc = [groups_of(text) for _, text in rows]
    links_per_doc = [
        [pair for group in groups for pair in product(*group)]
        for groups in groups_per_doc
    ]
    pair_counts = Counter(pair for pairs in links_per_doc for pair in set(pairs))
    max_counts = Counter()
    for (a_id, _), count in pair_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    result = []
    for (doc_id, _), groups, pairs in zip(
        rows, groups_per_doc, links_per_doc, strict=True
    ):
        sizes = (
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(pairs),
        )
        support = sum(pair_counts[pair] == max_counts[pair[0]] for pair in pairs), sum(
            pair_counts[pair] for pair in pairs
        )
        result.append((doc_id, *sizes, *support, written(groups)))
    return result, pair_counts


@settings(deadline=None, database=None, derandomize=True)
@given(st.sets(st.integers(1, 29)), st.sets(st.integers(1, 29)))
def test_groups_end_at_shared_token_boundaries(a_boundaries, b_boundaries):
    end_offsets = [
        np.array(sorted(boundaries | {30}))
        for boundaries in (a_boundaries, b_boundaries)
    ]
    for ends, groups in zip(end_offsets, coalesce_intervals(*end_offsets), strict=True):
        assert groups.tolist() == [
            sum(boundary < end for boundary in a_boundaries & b_boundaries)
            for end in ends
        ]


@pytest.mark.parametrize("max_shared_pairs", [0, 40, 10**6])
def test_edge_case_rows_match_reference_for_any_max_shared_pairs(
    spark, groups_of, max_shared_pairs
):
    rng = random.Random(0)
    texts = EDGE_CASE_TEXTS + [
        " ".join(generate_prose(rng, size)) for size in (3, 30, 30, 300, 50_000)
    ]
    rows = [*enumerate(texts), (None, "no id"), (11, "twice")]
    result = with_link_support(
        align_tokens(with_conflicting_columns(documents(spark, rows))), max_shared_pairs
    )
    columns = "doc_id n_a n_b n_groups n_links n_best count_sum groups".split()
    assert collect_multiset(result, *columns) == Counter(
        brute_force_alignment(rows, groups_of)[0]
    )
    assert set(collect_multiset(result, "rank", "`a.b`", "_fields")) == {("extra",) * 3}


def test_id_arrays_and_pair_counts_are_consistent_with_groups(spark, groups_of):
    rows = list(enumerate(EDGE_CASE_TEXTS))
    aligned_df = align_tokens(documents(spark, rows))
    for row in aligned_df.collect():
        sides = (
            np.split(np.frombuffer(ids, "<u4"), np.cumsum(np.frombuffer(sizes, "<u4")))[
                :-1
            ]
            for ids, sizes in ((row.a_ids, row.a_sizes), (row.b_ids, row.b_sizes))
        )
        assert written(zip(*sides, strict=True)) == row.groups
    pair_counts = {
        (row.a_id, row.b_id): row.documents
        for row in count_token_pairs(aligned_df).collect()
    }
    assert pair_counts == brute_force_alignment(rows, groups_of)[1]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_input_without_tokens(spark, rows):
    result = with_link_support(align_tokens(documents(spark, rows)))
    assert collect_multiset(
        result, "n_links", "n_best", "count_sum", "groups"
    ) == Counter([(0, 0, 0, "")] * len(rows))


def test_report_matches_reference_on_generated_corpus(spark, sample, groups_of):
    rows = (
        queries.read_table(spark, sample, "documents")
        .select("doc_id", "text")
        .collect()
    )
    reference_rows, _ = brute_force_alignment(rows, groups_of)
    expected = [
        (*row, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *row, groups in reference_rows
    ]
    assert collect_multiset(queries.token_alignment(spark, sample)) == Counter(expected)

"""Tests for sequence packing, using round trips and a greedy reference that packs one piece at a time."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import crc32

from tests.llm.corpus import (
    collect_multiset,
    documents,
    random_words,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_documents,
    pack_pieces,
    shortest_pack_first,
)


@settings(deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40)))
def test_histogram_packing_matches_greedy_reference(histogram):
    pack_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if pack_lengths and min(pack_lengths) + length <= 32:
            pack_lengths[pack_lengths.index(min(pack_lengths))] += length
        else:
            pack_lengths.append(length)
    patterns = shortest_pack_first(histogram, 32)
    assert Counter(
        sum(pattern.lengths) for pattern in patterns for _ in range(pattern.sequences)
    ) == Counter(pack_lengths)
    assert (
        Counter(
            length
            for pattern in patterns
            for length in pattern.lengths * pattern.sequences
        )
        == histogram
    )


def test_plan_size_is_bounded_regardless_of_corpus_size():
    rng = random.Random(0)
    histogram = {length: rng.randrange(10**9) + 1 for length in range(1, 257)}
    assert len(shortest_pack_first(histogram, 256)) <= 2 * 256


def test_edge_case_rows_round_trip_through_sequences(spark, library_tokenizer):
    rng = random.Random(1)
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "a<|endoftext|>  b"),
        (5, " a" * 63),
    ]
    rows += [
        (10 + n, " ".join(random_words(rng, size)))
        for n, size in enumerate([*range(40), 5_000])
    ]
    packed_df = pack_pieces(
        split_into_pieces(with_conflicting_columns(documents(spark, rows)), 64), 64
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 64
    )

    actual, expected = Counter(), Counter()
    for piece in packed_df.collect():
        token_ids = sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
        actual.update(
            (piece.doc_id, piece.doc_tokens, *pair)
            for pair in enumerate(token_ids, piece.start)
        )
    for doc_id, text in rows:
        token_ids = [
            *library_tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]
        expected.update(
            (doc_id, len(token_ids), *pair) for pair in enumerate(token_ids)
        )
    assert actual == expected
    assert (
        expected.total()
        == sum(map(len, sequences.values()))
        >= 0.99 * 64 * len(sequences)
    )


def assert_complete_and_contiguous(pieces, texts, tokenizer, checksum_fn):
    """Assert that each token is packed once and each sequence is contiguous from offset 0. Return the padding ratio."""
    token_ids_by_doc = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in texts
    }
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        expected_ids = np.array(
            token_ids_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4"
        )
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(token_ids_by_doc[piece.doc_id]),
        )
        assert checksum_fn(piece) == zlib.crc32(expected_ids) and piece.length > 0
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {
        doc_id: len(tokens) for doc_id, tokens in token_ids_by_doc.items()
    }
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= 2_048
    )
    return 1 - sequence_lengths.total() / (2_048 * len(sequence_lengths))


@pytest.mark.parametrize("lengths", [[1_100], range(1_030, 1_400), [700]], ids=str)
def test_fills_gaps_smaller_than_any_document_independently_of_row_order(
    spark, library_tokenizer, lengths
):
    rng = random.Random(2)
    sizes = rng.choices(lengths, k=400)
    rows = list(
        enumerate(
            "".join(rng.choices([" a", " b", " c"], k=size - 1)) for size in sizes
        )
    )
    packed_df = pack_documents(documents(spark, rows))
    assert (
        assert_complete_and_contiguous(
            packed_df.collect(),
            rows,
            library_tokenizer,
            lambda row: zlib.crc32(row.ids),
        )
        < 0.01
    )
    placement_columns = "doc_id", "start", "sequence_id", "offset"
    plan_df = pack_documents(
        documents(spark, rows[::-1]).repartition(3), keep_ids=False
    )
    assert collect_multiset(
        plan_df, *placement_columns, "ids_crc32"
    ) == collect_multiset(packed_df, *placement_columns, crc32("ids"))


def test_packing_plan_covers_generated_corpus_with_low_padding(
    spark, sample, library_tokenizer
):
    texts = (
        queries.read_table(spark, sample, "documents")
        .select("doc_id", "text")
        .collect()
    )
    pieces = queries.packing_plan(spark, sample).collect()
    assert (
        assert_complete_and_contiguous(
            pieces, texts, library_tokenizer, lambda row: row.ids_crc32
        )
        <= 0.005
    )


def test_packs_equal_length_pieces_together_and_preserves_columns(spark):
    pieces_df = with_conflicting_columns(
        spark.range(3_000).selectExpr("id AS doc_id", "10 AS length")
    )
    packed_rows = pack_pieces(pieces_df, 32).collect()
    assert {(row.sequence_id, row.offset) for row in packed_rows} == {
        (n, offset) for n in range(1_000) for offset in (0, 10, 20)
    }
    assert {(row.rank, row.lane, row["a.b"]) for row in packed_rows} == {("extra",) * 3}


@pytest.mark.parametrize("length", [None, 0, 33])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 32"):
        pack_pieces(spark.createDataFrame([(length,)], "length long"), 32)


def test_handles_empty_input(spark):
    assert pack_pieces(split_into_pieces(documents(spark, []))).collect() == []

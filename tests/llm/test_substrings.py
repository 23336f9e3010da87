"""Tests for substring deduplication against a brute-force count of all sliding windows."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, random_words, with_conflicting_columns
from tillhouse.llm import suffix_tree
from tillhouse.llm.substrings import _extract_anchors, remove_repeated_substrings


def split(text):
    return tuple((text or "").encode().split())


def brute_force_dedup(rows, width):
    tokenized_texts = [split(text) for _, text in rows]
    window_counts = Counter(
        words[start : start + width]
        for words in tokenized_texts
        for start in range(len(words) - width + 1)
    )
    result = Counter()
    for (doc_id, _), words in zip(rows, tokenized_texts, strict=True):
        duplicate_starts = (
            start
            for start in range(len(words) - width + 1)
            if window_counts[words[start : start + width]] > 1
        )
        removed_positions = {
            pos for start in duplicate_starts for pos in range(start, start + width)
        }
        result[
            doc_id,
            len(words),
            len(removed_positions),
            tuple(w for pos, w in enumerate(words) if pos not in removed_positions),
        ] += 1
    return result


def summarize_result(rows):
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, split(row.text)) for row in rows
    )


def generate_overlapping_texts(seed, width):
    """Generate texts from random words, repeated phrases and spans of earlier texts, mostly about `width` words long."""
    rng = random.Random(seed)
    texts = [random_words(rng, 4 * width)]
    for _ in range(120):
        words = []
        for _ in range(rng.randrange(5)):
            source_words = rng.choice(texts)
            start = rng.randrange(len(source_words) + 1)
            words += source_words[
                start : start + rng.choice([width - 1, width, width + 1, 3 * width])
            ]
            words += rng.choices(
                ["the", "of", *random_words(rng, 3)], k=rng.randrange(2 * width)
            )
            words += random_words(rng, rng.randint(1, 3)) * rng.choice(
                [0, 0, 1, width // 2, width, width + 1]
            )
        texts.append(words)
    return [
        (doc_id, rng.choice(" \n\t").join(words))
        for doc_id, words in enumerate(texts + texts[5:9])
    ]


@pytest.mark.parametrize(
    ("width", "group_size"), [(35, 250_000), (35, 150), (4, 40), (1, 250_000)]
)
def test_removal_matches_brute_force_for_any_suffix_tree_partitioning(
    spark, monkeypatch, width, group_size
):
    monkeypatch.setattr(suffix_tree, "LEAVES_PER_GROUP", group_size)
    rows = generate_overlapping_texts(group_size, width)
    assert summarize_result(
        remove_repeated_substrings(
            documents(spark, rows).repartition(5), width
        ).collect()
    ) == brute_force_dedup(rows, width)


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    passage, duplicate_text, long_text = (
        " ".join(random_words(rng, count)) for count in (35, 40, 250_000)
    )
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, " \r\n"),
            (None, f"é {passage}"),
            (None, "short"),
            (4, passage.upper()),
        ],
        *[
            (5, duplicate_text),
            (5, duplicate_text),
            (5, "same id"),
            (6, f"{long_text} {passage} end"),
            (7, "x " * 35),
            (8, "y " * 36),
        ],
    ]
    result = remove_repeated_substrings(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert summarize_result(result) == brute_force_dedup(rows, 35)
    assert {row.doc_id: row.text for row in result if row.doc_id in (1, 2, 3)} == {
        1: None,
        2: "",
        3: " \r\n",
    }
    assert {(row["_starts"], row["a.b"]) for row in result} == {("extra", "extra")}


def test_preserves_whitespace_and_reports_removed_spans(spark):
    result_df = remove_repeated_substrings(
        documents(spark, ["  Title\n\na b\tc d  end\n", "a b c d", "\tleft  alone "]), 3
    )
    assert [
        (row.text, list(map(tuple, row.removed)))
        for row in result_df.orderBy("doc_id").collect()
    ] == [
        ("  Title\n\nend\n", [(1, 4)]),
        ("", [(0, 4)]),
        ("\tleft  alone ", []),
    ]


@pytest.mark.parametrize("texts", [[], ["nothing repeats here"]])
def test_input_without_repeats_is_unchanged(spark, texts):
    assert [
        row.text
        for row in remove_repeated_substrings(documents(spark, texts)).collect()
    ] == texts


def test_anchors_are_evenly_distributed_across_key_ranges():
    batch = pa.record_batch(
        {"row_key": [b""], "text": [" ".join(random_words(random.Random(6), 100_000))]}
    )
    _, anchors = _extract_anchors(batch, window=35, phrase=24)
    range_counts = np.bincount((anchors["key"] >> 59).astype(np.int64), minlength=32)
    assert range_counts.max() < 1.25 * range_counts.mean()


def test_partitions_frequent_words_by_longer_prefixes(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "LEAVES_PER_GROUP", 200)
    rng = random.Random(5)
    words = [word if rng.random() < 0.6 else "the" for word in random_words(rng, 3_000)]
    row = (0, " ".join(words), len(words), 1)
    passages_df = spark.createDataFrame(
        [row], "passage long, text string, words long, copies long"
    )
    groups = suffix_tree.partition_prefixes(passages_df, 35)
    prefix_lengths = {
        len(int(head).to_bytes(8).rstrip(b"\0")) for head in groups.lowest_heads
    }
    assert {1, 2, 3} <= prefix_lengths
    assert np.all(np.diff(groups.first_groups) == 1) and len(groups) >= 15

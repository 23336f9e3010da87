"""Test Merkle fingerprints against direct text comparison."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import documents, with_conflicting_columns
from tillhouse.llm.fingerprints import (
    compare_trees,
    compare_versions,
    tree_of,
    with_fingerprints,
)

TEXT_FRAGMENTS = ["One. ", "Two", "é!", "\n", "\n\n", "\r\n", "# Head", " ", "."]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join)


def count_chars_outside_spans(text, spans):
    return Counter(text) - Counter(
        "".join(text[start : start + length] for start, length in spans)
    )


@settings(deadline=None, max_examples=400, database=None, derandomize=True)
@given(TEXT_STRATEGY, TEXT_STRATEGY)
def test_root_digests_reflect_equality_and_spans_cover_all_differences(old, new):
    comparison = compare_trees(tree_of(old), tree_of(new))
    assert tree_of(old).length == len(old)
    assert (tree_of(old).digest == tree_of(new).digest) == (old == new)
    assert count_chars_outside_spans(
        old, comparison.removed
    ) == count_chars_outside_spans(new, comparison.added)
    assert (
        0
        <= comparison.likeness
        == compare_trees(tree_of(new), tree_of(old)).likeness
        <= 1
    )


@settings(deadline=None, max_examples=400, database=None, derandomize=True)
@given(TEXT_STRATEGY, TEXT_STRATEGY)
def test_similarity_is_fraction_of_text_in_shared_leaves(old, new):
    def count_leaves(node):
        return (
            sum(map(count_leaves, node.children), Counter())
            if node.children
            else Counter([(node.digest, node.length)])
        )

    shared_length = sum(
        length
        for _, length in (
            count_leaves(tree_of(old)) & count_leaves(tree_of(new))
        ).elements()
    )
    expected = 2 * shared_length / len(old + new) if old or new else 1
    assert compare_trees(tree_of(old), tree_of(new)).likeness == pytest.approx(expected)


def test_locates_edits_and_leaves_other_subtrees_unchanged():
    old = "".join(f"Paragraph {n} begins. It ends with {n}.\n" for n in range(200))
    new = "A new opening.\n" + old.replace("It ends with 120.", "Changed.")
    comparison = compare_trees(tree_of(old), tree_of(new))
    assert [old[start : start + length] for start, length in comparison.removed] == [
        "It ends with 120.\n"
    ]
    assert [new[start : start + length] for start, length in comparison.added] == [
        "A new opening.\n",
        "Changed.\n",
    ]
    assert (
        len(set(tree_of(old).children) - set(tree_of(new).children))
        <= 3
        < len(tree_of(old).children) / 4
    )


def test_handles_edge_case_rows_and_precomputed_trees(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "Same. "),
        (3, "Same. "),
        (3, "Same. "),
        (4, "Same. \n" * 100_000),
    ]
    fingerprinted_df = with_fingerprints(
        with_conflicting_columns(documents(spark, rows))
    ).withColumn("later", lit("Same. More. "))
    result = (
        compare_versions(
            fingerprinted_df, {"itself": "text", "since": "later"}, base="tree"
        )
        .drop("tree")
        .collect()
    )
    assert [row.fingerprint for row in result] == [
        tree_of(text or "").digest.hex() for _, text in rows
    ]
    assert {(row.itself.likeness, row.score) for row in result} == {(1.0, "extra")}
    assert [round(row.since.likeness, 2) for row in result] == [
        0,
        0,
        0.67,
        0.67,
        0.67,
        0,
    ]
    assert tuple(result[2].since.added[0]) == (6, 6)


def test_handles_empty_input(spark):
    assert (
        compare_versions(
            with_fingerprints(documents(spark, [])), {"itself": "tree"}
        ).collect()
        == []
    )

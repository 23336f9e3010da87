"""Merkle trees over a text's sections and paragraphs: root hashes test equality, and subtree hashes locate edits.

A paragraph includes its trailing line breaks and has its sentences as leaves. A section ends at a blank line,
before a Markdown heading, or at a boundary chosen by a paragraph's hash (content-defined chunking). The last
rule keeps sections short in unformatted text and lets boundaries resynchronize after an insertion.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import BinaryType

from tillhouse.llm.texts import apply_block_udf, sanitize_text, with_struct_fields

MEAN_SECTION_PARAGRAPHS = 8

_PARAGRAPH = re.compile(r"[^\n]+\n?[\r\n]*|[\r\n]+")
_SENTENCE = re.compile(r"[^.!?。]+[.!?。]*\s*|[.!?。]+\s*")
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64()}))
_COMPARISON_TYPE = pa.struct(
    {
        "fingerprint": pa.string(),
        "likeness": pa.float64(),
        "removed": _SPANS_TYPE,
        "added": _SPANS_TYPE,
    }
)
_SPANS_DDL = "array<struct<start: long, length: long>>"
_COMPARISON_DDL = f"struct<fingerprint: string, likeness: double, removed: {_SPANS_DDL}, added: {_SPANS_DDL}>"


class MerkleNode(NamedTuple):
    """The hash of a text span and its length in code points."""

    digest: bytes
    length: int
    children: tuple[MerkleNode, ...] = ()


def _make_parent(children: list[MerkleNode]) -> MerkleNode:
    # The prefix byte provides domain separation, so an internal node never has the same hash as a leaf.
    digest = sha256(b"\x01" + b"".join([child.digest for child in children])).digest()
    return MerkleNode(
        digest, sum([child.length for child in children]), tuple(children)
    )


def tree_of(text: str) -> MerkleNode:
    """Build the Merkle tree of sections, paragraphs and sentences. Every character belongs to exactly one leaf."""
    sections: list[list[MerkleNode]] = [[]]
    for paragraph in _PARAGRAPH.findall(text):
        sentences = _SENTENCE.findall(paragraph)
        node = _make_parent(
            [
                MerkleNode(sha256(b"\x00" + sentence.encode()).digest(), len(sentence))
                for sentence in sentences
            ]
        )
        if paragraph.startswith("#"):
            sections.append([])
        sections[-1].append(node)
        if paragraph.count("\n") > 1 or node.digest[0] % MEAN_SECTION_PARAGRAPHS == 0:
            sections.append([])
    return _make_parent([_make_parent(section) for section in sections if section])


def _serialize_tree(node: MerkleNode) -> bytes:
    record = node.digest + node.length.to_bytes(4) + len(node.children).to_bytes(4)
    return record + b"".join(map(_serialize_tree, node.children))


def _deserialize_tree(stored: bytes) -> MerkleNode:
    records = (stored[offset : offset + 40] for offset in range(0, len(stored), 40))

    def read_node() -> MerkleNode:
        record = next(records)
        return MerkleNode(
            record[:32],
            int.from_bytes(record[32:36]),
            tuple([read_node() for _ in range(int.from_bytes(record[36:]))]),
        )

    return read_node() if stored else tree_of("")


_Branches = list[tuple[int, MerkleNode]]


def _unmatched_branches(branches: _Branches, other_branches: _Branches) -> _Branches:
    digest_counts = Counter([node.digest for _, node in other_branches])
    unmatched = []
    for branch in branches:
        if digest_counts.get(digest := branch[1].digest):
            digest_counts[digest] -= 1
        else:
            unmatched.append(branch)
    return unmatched


def _opened(branches: _Branches) -> Iterator[tuple[int, MerkleNode]]:
    for start, node in branches:
        for child in node.children:
            yield start, child
            start += child.length


def _leaves_to_spans(leaves: _Branches) -> list[tuple[int, int]]:
    spans: list[tuple[int, int]] = []
    for start, leaf in leaves:
        span_start = spans.pop()[0] if spans and sum(spans[-1]) == start else start
        spans.append((span_start, start + leaf.length - span_start))
    return spans


class Comparison(NamedTuple):
    """The new tree's root hash, the fraction of both texts in shared leaves, and the changed ``(start, length)`` spans."""

    fingerprint: str
    likeness: float
    removed: list[tuple[int, int]]
    added: list[tuple[int, int]]


def compare_trees(old: MerkleNode, new: MerkleNode) -> Comparison:
    """Diff two trees, descending only into unmatched subtrees. Moved text does not count as an edit."""
    removed, added = [(0, old)], [(0, new)]
    while True:
        removed, added = _unmatched_branches(removed, added), _unmatched_branches(
            added, removed
        )
        if not any(node.children for _, node in removed + added):
            break
        removed, added = list(_opened(removed)), list(_opened(added))
    similarity = 1 - sum([leaf.length for _, leaf in removed + added]) / max(
        old.length + new.length, 1
    )
    return Comparison(
        new.digest.hex(), similarity, _leaves_to_spans(removed), _leaves_to_spans(added)
    )


def _fingerprint_batch(texts: pa.Array) -> dict:
    trees = [_serialize_tree(tree_of(text)) for text in texts.to_pylist()]
    return {"fingerprint": [tree[:32].hex() for tree in trees], "tree": trees}


def _compare_batch(*versions: pa.Array, names: list[str]) -> dict:
    fingerprints = []
    comparisons = {name: [] for name in names}
    for row in zip(*versions, strict=True):
        base_tree, *other_trees = (
            (tree_of if pa.types.is_string(value.type) else _deserialize_tree)(
                value.as_py()
            )
            for value in row
        )
        fingerprints.append(base_tree.digest.hex())
        for name, other_tree in zip(names, other_trees, strict=True):
            comparisons[name].append(compare_trees(base_tree, other_tree))
    return {"fingerprint": fingerprints} | {
        name: pa.array(results, _COMPARISON_TYPE)
        for name, results in comparisons.items()
    }


def with_fingerprints(documents: DataFrame) -> DataFrame:
    """Add the full text's ``fingerprint`` (hex root hash) and its serialized ``tree`` for comparing later versions.

    Texts are equal if and only if their fingerprints are; null is treated as empty. Existing columns with the
    same names are replaced. Rows are hashed independently and are not deduplicated; empty input returns no rows.
    """
    return with_struct_fields(
        documents,
        apply_block_udf(
            _fingerprint_batch, "fingerprint string, tree binary", sanitize_text("text")
        ),
    )


def compare_versions(
    documents: DataFrame, versions: Mapping[str, str], base: str = "text"
) -> DataFrame:
    """Add the ``base`` column's ``fingerprint`` and a :class:`Comparison` struct for each other version.

    ``versions`` maps each output column name to the column to compare. These columns and the base may hold
    either text or trees serialized by :func:`with_fingerprints`. Null is treated as empty, and two empty texts
    have a ``likeness`` of 1. Spans are measured in code points. Rows and columns are otherwise handled as in
    :func:`with_fingerprints`.
    """
    inputs = [
        (
            coalesce(name, lit(b""))
            if documents.schema[name].dataType == BinaryType()
            else sanitize_text(name)
        )
        for name in (base, *versions.values())
    ]
    schema = ", ".join(
        ["fingerprint string", *(f"`{name}` {_COMPARISON_DDL}" for name in versions)]
    )
    return with_struct_fields(
        documents,
        apply_block_udf(partial(_compare_batch, names=list(versions)), schema, *inputs),
    )

"""A word-level suffix tree, built as independent subtrees that each fit in memory (Mansour et al., 2011).

Each suffix is encoded as a path with one letter (a byte of the word's hash) per word, truncated to the
minimum repeat length. A 64-bit hash of those words is appended to resolve collisions between letters.
Prefixes are extended until each has few enough suffixes, and adjacent prefixes are packed into groups.
A group's subtree is stored as its sorted leaves and their longest common prefix (LCP) array.

An internal node at full depth is a word sequence that occurs at least twice. A maximal repeat starts or
ends where the node's leaves differ in the preceding or following word. Only those leaves are emitted,
along with enough intermediate leaves to cover the repeat without gaps.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from tillhouse.llm.arrays import combined, sizes_to_offsets, find_runs, rolling_reduce
from tillhouse.llm.parcels import pack_by_destination, group_round_robin, unpack_records
from tillhouse.llm.texts import TokenizedBlock, blocks, sliding_windows

LEAVES_PER_GROUP = 250_000
# Maximum number of oversized prefixes extended at each length, which bounds the size of the prefix table.
MAX_CROWDED_PREFIXES = 4_096

_LETTERS, _HEAD_LETTERS = 256, 8


def _leaf_dtype(depth: int) -> np.dtype:
    """Return the leaf record dtype, in which ``context`` is a hash of the words before and after the path.

    A ``pinned`` leaf is always emitted if it is repeated, a ``doubled`` leaf represents multiple
    suffixes, and a ``settled`` leaf has already been evaluated.
    """
    flags = [("pinned", "?"), ("doubled", "?"), ("settled", "?")]
    return np.dtype(
        [
            ("path", "u1", depth + 8),
            ("context", "<u8"),
            ("passage", "<i8"),
            ("position", "<i4"),
            *flags,
        ]
    )


def _build_leaves(passages: pa.RecordBatch, depth: int) -> np.ndarray:
    words = TokenizedBlock.of(passages["text"])
    hashes = words.hashes()
    text_indices, positions, starts = sliding_windows(words.counts, depth)
    leaves = np.zeros(len(starts), _leaf_dtype(depth))
    leaves["path"][:, :depth] = sliding_window_view(hashes.astype(np.uint8), depth)[
        starts
    ]
    leaves["path"][:, depth:] = rolling_reduce(hashes, depth)[starts, None].view(
        np.uint8
    )
    is_boundary = (positions == 0) | (positions == words.counts[text_indices] - depth)
    leaves["context"] = np.where(
        is_boundary,
        0,
        combined(hashes[starts - 1], hashes.take(starts + depth, mode="wrap")),
    )
    leaves["passage"], leaves["position"] = (
        passages["passage"].to_numpy()[text_indices],
        positions,
    )
    leaves["pinned"] = is_boundary | (positions % depth == 0)
    leaves["doubled"] = passages["copies"].to_numpy()[text_indices] > 1
    return leaves


def _iter_leaf_blocks(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[np.ndarray]:
    for batch in batches:
        for block in blocks(batch["text"]):
            yield _build_leaves(batch[block], depth)


def _path_prefix_keys(leaves: np.ndarray) -> np.ndarray:
    """Return the leading letters of each path as an integer key, so that a prefix maps to a key range."""
    return (
        leaves["path"][:, :_HEAD_LETTERS].copy().view(">u8").ravel().astype(np.uint64)
    )


def _path_suffix_keys(leaves: np.ndarray) -> np.ndarray:
    return leaves["path"][:, -8:].copy().view(np.uint64).ravel()


def _shift(length: int) -> int:
    return 8 * (_HEAD_LETTERS - length)


def build_subtree(leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaves sorted by path, and the depth at which each branches from its predecessor (the LCP array)."""
    width = leaves["path"].shape[1]
    leaves = leaves.take(
        np.argsort(leaves["path"].copy().view(f"S{width}").ravel(), kind="stable")
    )
    mismatches = leaves["path"][1:] != leaves["path"][:-1]
    branch_depths = np.zeros(len(leaves), np.int64)
    branch_depths[1:] = np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), width
    )
    return leaves, branch_depths


def _extract_maximal_repeats(leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaves covering maximal repeats, and the subtree with each full-depth node collapsed to a ``settled`` leaf."""
    leaves, branch_depths = build_subtree(leaves)
    node_ids = np.cumsum(branch_depths < leaves["path"].shape[1]) - 1
    run_starts, run_lengths = find_runs(node_ids)
    collapsed = leaves.take(run_starts)
    is_internal = (run_lengths > 1) | collapsed["doubled"]
    is_maximal = (
        np.bincount(node_ids, leaves["context"] != collapsed["context"][node_ids]) > 0
    )
    collapsed["doubled"] = collapsed["settled"] = is_internal
    return (
        leaves[
            is_internal[node_ids]
            & (is_maximal[node_ids] | leaves["pinned"])
            & ~leaves["settled"]
        ],
        collapsed,
    )


@dataclass(frozen=True)
class PrefixGroups:
    """A range partitioner for leaves, storing each range's lowest prefix key and first group ID.

    Each range maps to one group unless its prefix could not be extended. In that case its leaves are
    hash-partitioned by full path across several groups, which still keeps each full-depth node together.
    """

    lowest_heads: np.ndarray
    first_groups: np.ndarray

    @classmethod
    def packed(
        cls,
        prefix_keys: np.ndarray,
        counts: np.ndarray,
        range_size: int,
        group_size: int,
    ) -> PrefixGroups:
        order = np.argsort(prefix_keys)
        leaf_offsets = sizes_to_offsets(counts[order])
        range_starts = [0]
        while range_starts[-1] < len(order):
            range_end = (
                np.searchsorted(
                    leaf_offsets, leaf_offsets[range_starts[-1]] + range_size, "right"
                )
                - 1
            )
            range_starts.append(max(range_end, range_starts[-1] + 1))
        return cls(
            prefix_keys[order][range_starts[:-1]],
            sizes_to_offsets(-(-np.diff(leaf_offsets[range_starts]) // group_size)),
        )

    def __len__(self) -> int:
        return int(self.first_groups[-1])

    def of(self, leaves: np.ndarray) -> np.ndarray:
        range_indices = (
            np.searchsorted(self.lowest_heads, _path_prefix_keys(leaves), "right") - 1
        )
        return (
            self.first_groups[range_indices]
            + _path_suffix_keys(leaves).view(np.int64)
            % np.diff(self.first_groups)[range_indices]
        )


def _count_prefix_extensions(
    passages_df: DataFrame, depth: int, oversized_prefixes: np.ndarray, length: int
) -> pa.Table:
    """Count leaves per ``length``-letter extension of ``oversized_prefixes``. ``cell`` encodes the parent and letter."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(oversized_prefixes) * _LETTERS, np.int64)
        for leaves in _iter_leaf_blocks(batches, depth):
            prefix_keys = _path_prefix_keys(leaves)[
                np.unique(_path_suffix_keys(leaves), return_index=True)[1]
            ]
            parents = np.searchsorted(oversized_prefixes, prefix_keys, "right") - 1
            letters = (prefix_keys - oversized_prefixes[parents]) >> _shift(length)
            is_extension = (parents >= 0) & (letters < _LETTERS)
            np.add.at(
                counts,
                parents[is_extension] * _LETTERS
                + letters[is_extension].astype(np.int64),
                1,
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "leaves": counts[counts > 0]}
        )

    partial_counts_df = passages_df.mapInArrow(
        count_partition, "cell long, leaves long"
    )
    return (
        partial_counts_df.groupBy("cell").agg(F.sum("leaves").alias("leaves")).toArrow()
    )


def partition_prefixes(passages_df: DataFrame, depth: int) -> PrefixGroups:
    """Extend prefixes that have too many suffixes by one letter per pass, and pack the final prefixes into groups."""
    (n_suffixes,) = passages_df.agg(
        zeroifnull(F.sum(col("words") - (depth - 1)))
    ).first()
    parallelism = passages_df.sparkSession.sparkContext.defaultParallelism
    group_size = min(LEAVES_PER_GROUP, n_suffixes // parallelism + 1)
    range_size = max(group_size, math.ceil(n_suffixes / MAX_CROWDED_PREFIXES))
    oversized_prefixes = np.zeros(1, np.uint64)
    final_keys = []
    final_counts = []
    for length in range(1, _HEAD_LETTERS + 1):
        extension_counts = _count_prefix_extensions(
            passages_df, depth, oversized_prefixes, length
        )
        parents, letters = np.divmod(extension_counts["cell"].to_numpy(), _LETTERS)
        prefix_keys = oversized_prefixes[parents] + (
            letters.astype(np.uint64) << _shift(length)
        )
        counts = extension_counts["leaves"].to_numpy()
        is_final = (counts <= max(range_size, LEAVES_PER_GROUP)) | (
            length == _HEAD_LETTERS
        )
        final_keys.append(prefix_keys[is_final])
        final_counts.append(counts[is_final])
        oversized_prefixes = np.sort(prefix_keys[~is_final])
        if not len(oversized_prefixes):
            break
    return PrefixGroups.packed(
        np.concatenate(final_keys), np.concatenate(final_counts), range_size, group_size
    )


def find_repeated_windows(passages_df: DataFrame, depth: int) -> DataFrame:
    """Return the ``passage`` and ``position`` of ``depth``-word windows that cover all repeats of at least that length.

    ``passages_df`` is a staged table with columns ``passage`` (ID), ``text``, ``words`` (word count, at
    least ``depth``) and ``copies`` (occurrence count). Repeats within each block are collapsed before
    the shuffle, so even a very frequent window is sent to its group only once per block.
    """
    groups = partition_prefixes(passages_df, depth)
    dtype = _leaf_dtype(depth)
    flush_threshold = LEAVES_PER_GROUP

    def partition_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for leaves in _iter_leaf_blocks(batches, depth):
            repeats, collapsed = _extract_maximal_repeats(leaves)
            # Any subtree will emit these known repeats, so they can be spread across groups to balance the load.
            repeats["pinned"] = repeats["doubled"] = True
            repeat_group_ids = combined(repeats["passage"], 0).view(np.int64) % len(
                groups
            )
            group_ids, payloads = pack_by_destination(
                np.concatenate([collapsed, repeats]),
                np.concatenate([groups.of(collapsed), repeat_group_ids]),
            )
            yield pa.record_batch({"group": group_ids, "parcel": payloads})

    def find_group_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        subtree = np.empty(0, dtype)
        for leaf_arrays in _batch_by_min_size(
            (unpack_records(batch["parcel"], dtype)[0] for batch in batches),
            flush_threshold,
        ):
            repeats, subtree = _extract_maximal_repeats(
                np.concatenate([subtree, *leaf_arrays])
            )
            yield pa.record_batch(
                {name: repeats[name].copy() for name in ("passage", "position")}
            )

    packed_leaves_df = passages_df.mapInArrow(
        partition_leaves, "group long, parcel binary"
    )
    return group_round_robin(packed_leaves_df, len(groups)).applyInArrow(
        find_group_repeats, "passage long, position int"
    )


def _batch_by_min_size(
    arrays: Iterator[np.ndarray], size: int
) -> Iterator[list[np.ndarray]]:
    """Yield lists of consecutive arrays totalling at least ``size`` elements. The last list may be smaller."""
    buffer = []
    for array in arrays:
        buffer.append(array)
        if sum(map(len, buffer)) >= size:
            yield buffer
            buffer = []
    if buffer:
        yield buffer

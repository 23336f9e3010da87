"""Exact Jaccard self-join on word shingles, using set-relation skipping (Wang et al., 2017).

Shingles are ordered by ascending document frequency. Two similar sets must share a shingle in their
prefixes, so only the prefix is indexed (prefix filtering). Two kinds of skipping reduce the work further:

* Index-level: each posting list is split into blocks by set size and each block is sorted by position. A
  probe skips blocks that fail the size filter, and the tail of each block that fails the position filter.
* Answer-level: a set's overlaps with the other sets are computed incrementally from those of the most
  similar set processed so far, by scanning only their symmetric difference.

Shingles are compared by 64-bit hash. A shingle unique to one document cannot contribute to an overlap,
so it only counts towards the set size.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    count_if,
    posexplode,
    struct,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.functions import col

from tillhouse.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
    rolling_reduce,
)
from tillhouse.llm.linking import build_equivalence_classes, find_links, with_components
from tillhouse.llm.recurring import OCCURRENCE, map_duplicate_keys
from tillhouse.llm.staging import staged, workspace
from tillhouse.llm.texts import (
    TokenizedBlock,
    row_key,
    sanitize_text,
    unique_column_name,
    sliding_windows,
)
from tillhouse.operators.joins import select_join_keys, semi_join_keys

SHINGLE_WORDS, MIN_PERCENT = 5, 80

_SHINGLE_DTYPE = np.dtype(OCCURRENCE)
_BYTES_PER_WORD = 6
_SETS_SCHEMA = (
    "id long, row_key binary, size long, shared array<long>, prefix_counts array<long>"
)


def _ceil_div(dividend: np.ndarray, divisor: int) -> np.ndarray:
    return -(-dividend // divisor)


def _count_shared_in_prefix(
    sizes: np.ndarray, shared: np.ndarray, percent: int
) -> np.ndarray:
    """Count the shared shingles in each set's prefix, given that its unique shingles sort first."""
    return np.clip(shared - _ceil_div(percent * sizes, 100) + 1, 0, shared)


def _extract_shingles(
    block: pa.RecordBatch, width: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return each document's set size and distinct shingles. Short texts are padded to one shingle."""
    words = TokenizedBlock.of(pc.ascii_lower(block["text"]))
    lengths = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    padded_hashes = np.zeros(lengths.sum(), np.uint64)
    padded_hashes[concat_ranges(sizes_to_offsets(lengths)[:-1], words.counts)] = (
        words.hashes()
    )
    text_indices, _, starts = sliding_windows(lengths, width)
    keys = rolling_reduce(padded_hashes, width)[starts]
    order = np.argsort(keys, kind="stable")
    distinct_indices = order[find_runs(keys[order], text_indices[order])[0]]
    shingles = np.zeros(len(distinct_indices), _SHINGLE_DTYPE)
    shingles["key"], shingles["text"] = (
        keys[distinct_indices],
        text_indices[distinct_indices],
    )
    sizes = np.bincount(shingles["text"], minlength=len(block))
    return (
        pa.record_batch(
            {"id": block["id"], "row_key": block["row_key"], "size": sizes}
        ),
        shingles,
    )


def _build_ordered_sets(
    summary: pa.RecordBatch, recurring: np.ndarray, percent: int
) -> pa.Table:
    """Append each set's shared shingles, rarest first, or an empty list if it has too few to match any set."""
    shared_counts = np.bincount(recurring["text"], minlength=len(summary))
    prefix_lengths = _count_shared_in_prefix(
        summary["size"].to_numpy(), shared_counts, percent
    )
    shared_counts[prefix_lengths == 0] = 0
    shingles = recurring[shared_counts[recurring["text"]] > 0]
    order = np.lexsort((shingles["key"], shingles["count"], shingles["text"]))
    prefix_indices = order[
        concat_ranges(sizes_to_offsets(shared_counts)[:-1], prefix_lengths)
    ]
    summary = summary.append_column(
        "shared", to_list_array(shingles["key"][order].view(np.int64), shared_counts)
    )
    return pa.table(
        summary.append_column(
            "prefix_counts",
            to_list_array(shingles["count"][prefix_indices], prefix_lengths),
        )
    )


class SkipIndex:
    """Inverted index over set prefixes. Posting lists are split into blocks by set size and sorted by position."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> None:
        self._sets = sets
        self._sizes = sizes
        self._percent = percent
        self._base = int(sizes.max()) + 1
        shared_counts = np.array([len(shingles) for shingles in sets])
        self._unshared = sizes - shared_counts
        self._in_prefix = _count_shared_in_prefix(sizes, shared_counts, percent)
        set_indices = segment_ids(self._in_prefix)
        positions = concat_ranges(self._unshared, self._in_prefix)
        shingles = np.concatenate(
            [self._prefix(set_idx) for set_idx in range(len(sets))]
        )
        self._blocks, block_ids = np.unique(
            shingles * self._base + sizes[set_indices], return_inverse=True
        )
        order = np.lexsort((positions, block_ids))
        self._holders, self._entries = (
            set_indices[order],
            (block_ids * self._base + positions)[order],
        )
        self._block_starts = sizes_to_offsets(np.bincount(block_ids))

    def _prefix(self, set_idx: int) -> np.ndarray:
        return self._sets[set_idx][: self._in_prefix[set_idx]]

    def probe(self, set_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate sets no larger than this one, and the prefix position where each first matches."""
        size = self._sizes[set_idx]
        percent = self._percent
        prefix = self._prefix(set_idx)
        remaining = size - self._unshared[set_idx] - np.arange(len(prefix))
        max_sizes = np.minimum(size, remaining * (100 + percent) // percent - size)
        first_blocks = np.searchsorted(
            self._blocks, prefix * self._base + _ceil_div(percent * size, 100)
        )
        block_counts = np.maximum(
            np.searchsorted(self._blocks, prefix * self._base + max_sizes, "right")
            - first_blocks,
            0,
        )
        block_ids = concat_ranges(first_blocks, block_counts)

        set_sizes = self._blocks[block_ids] % self._base
        max_positions = set_sizes - _ceil_div(
            percent * (size + set_sizes), 100 + percent
        )
        starts = self._block_starts[block_ids]
        entry_counts = (
            np.searchsorted(
                self._entries, block_ids * self._base + max_positions, "right"
            )
            - starts
        )

        match_positions = np.full(len(self._sets), len(prefix))
        np.minimum.at(
            match_positions,
            self._holders[concat_ranges(starts, entry_counts)],
            np.repeat(segment_ids(block_counts), entry_counts),
        )
        candidates = np.flatnonzero(match_positions < len(prefix))
        return candidates, match_positions[candidates]


class OverlapCache:
    """Compute a set's intersection size with every set, incrementally from the nearest cached set."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self._lengths = np.array([len(shingles) for shingles in sets])
        shingles = np.concatenate(sets)
        self._holders = segment_ids(self._lengths)[np.argsort(shingles)]
        self._list_sizes = np.bincount(shingles)
        self._list_starts = sizes_to_offsets(self._list_sizes)
        # Seed the cache with the empty set: it has no overlaps and is the default nearest set until a closer one is cached.
        self._sets = [*sets, np.empty(0, np.int64)]
        self._answers = {len(sets): np.zeros(len(sets), np.int64)}
        self._nearest, self._distance = (
            np.full(len(sets), len(sets)),
            self._lengths.copy(),
        )

    def _holding(self, left_idx: int, right_idx: int) -> np.ndarray:
        """Count each set's overlap with the set difference ``left - right``."""
        shingles = np.setdiff1d(
            self._sets[left_idx], self._sets[right_idx], assume_unique=True
        )
        entries = concat_ranges(self._list_starts[shingles], self._list_sizes[shingles])
        return np.bincount(self._holders[entries], minlength=len(self._lengths))

    def of(self, set_idx: int) -> np.ndarray:
        nearest_idx = self._nearest[set_idx]
        overlaps = (
            self._answers[nearest_idx]
            + self._holding(set_idx, nearest_idx)
            - self._holding(nearest_idx, set_idx)
        )
        distance = self._lengths + self._lengths[set_idx] - 2 * overlaps
        is_closer = distance < self._distance
        self._answers[set_idx], self._nearest[is_closer], self._distance[is_closer] = (
            overlaps,
            set_idx,
            distance[is_closer],
        )
        return overlaps


def _join_tile(tile: pa.Table, wanted: np.ndarray, percent: int) -> np.ndarray:
    shared = tile["shared"].combine_chunks()
    sizes = tile["size"].to_numpy()
    _, shingle_ids = np.unique(shared.flatten().to_numpy(), return_inverse=True)
    sets = np.split(
        shingle_ids, sizes_to_offsets(shared.value_lengths().to_numpy())[1:-1]
    )
    index = SkipIndex(sets, sizes, percent)
    overlap_cache = OverlapCache(sets)
    is_match = np.zeros_like(wanted)
    for set_idx, slots in enumerate(tile["slots"].to_numpy()):
        candidates, match_positions = index.probe(set_idx)
        candidates = candidates[
            wanted[set_idx, candidates] & np.isin(match_positions, slots)
        ]
        if len(candidates):
            overlaps = overlap_cache.of(set_idx)[candidates]
            is_match[set_idx, candidates] = 100 * overlaps >= percent * (
                sizes[set_idx] + sizes[candidates] - overlaps
            )
    return is_match


def _is_close_to_pivot(own: Column, pivot: Column, percent: int) -> Column:
    """Check whether a set is within half the maximum Jaccard distance of a pivot's shared shingles.

    Jaccard distance is a metric, so any two such sets match by the triangle inequality.
    """
    overlap = F.size(array_intersect(own["shared"], pivot["shared"])).cast("long")
    return 200 * overlap >= (100 + percent) * (
        own["size"] + F.size(pivot["shared"]) - overlap
    )


def _group_near_duplicates(
    documents: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError("shingle_words must be positive and min_percent from 1 to 100")
    texts_df = documents.select(
        col("doc_id").cast("long").alias("id"),
        row_key().alias("row_key"),
        sanitize_text("text").alias("text"),
    )
    extract = partial(_extract_shingles, width=shingle_words)
    build_sets = partial(_build_ordered_sets, percent=min_percent)
    n_shared = F.size("shared").cast("long")
    # Sets with the same size and shared shingles have identical matches, regardless of their unique shingles.
    fingerprint = struct(
        xxhash64("size", "shared").alias("high"),
        xxhash64("shared", "size").alias("low"),
    )
    prefix = zip_with(
        F.slice("shared", 1, F.size("prefix_counts")),
        "prefix_counts",
        lambda shingle, count: when(count > col("copies"), shingle),
    )
    with workspace(documents.sparkSession) as stage:
        sets_df = map_duplicate_keys(
            texts_df, _SHINGLE_DTYPE, _BYTES_PER_WORD, extract, build_sets, _SETS_SCHEMA
        )
        sets_df = stage(sets_df.withColumn("profile", when(n_shared > 0, fingerprint)))
        classes_df = stage(
            build_equivalence_classes(
                sets_df, "size", "shared", "prefix_counts"
            ).withColumn("elements", n_shared)
        )
        entries_df = classes_df.select(
            "node", "elements", posexplode(prefix).alias("slot", "key")
        ).dropna(subset="key")
        payloads_df = classes_df.select("node", "copies", "size", "shared")
        compare = partial(_join_tile, percent=min_percent)
        is_close = partial(_is_close_to_pivot, percent=min_percent)
        links = find_links(payloads_df, entries_df, compare, is_close, stage)
        is_clique = 100 * col("elements") >= min_percent * (
            2 * col("size") - col("elements")
        )
        rows_df = sets_df.select("id", "row_key", "size", "profile")
        return staged(
            with_components(rows_df, classes_df, links, is_clique, stage).drop(
                "profile"
            )
        )


def jaccard_join(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in the connected component) and
    ``n_links`` for every input row; other columns are ignored. Text is tokenized on ASCII whitespace,
    with only A-Z lowercased. A text shorter than a shingle yields one shingle; a null or blank text yields
    none and has no links. Long texts are not truncated. Duplicate rows are treated as separate documents that
    link to each other. A row with a null id is linked as usual but never supplies the ``component_id``,
    which is therefore null if that row has no links. Empty input returns an empty DataFrame.
    """
    return _group_near_duplicates(documents, shingle_words, min_percent).select(
        col("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        "component_id",
        "n_links",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Deduplicate to exactly one row, with all its columns, per component found by :func:`jaccard_join`.

    The row with the lowest ``doc_id`` is kept, with ties broken by a hash of the text. Rows with the same id
    and text are exact duplicates and count as one, even if the text is blank. As long as the keys of the
    dropped rows are small enough to broadcast, only the texts of those exact duplicates are shuffled.
    """
    key_col = unique_column_name(documents, "_row_key")
    grouped = _group_near_duplicates(documents, shingle_words, min_percent).groupBy(
        col("row_key").alias(key_col)
    )
    duplicate_keys_df = staged(
        grouped.agg(count_if("kept").alias("kept")).filter(col("kept") != 1)
    )
    keyed_df = documents.withColumn(key_col, row_key())
    exact_duplicates_df = duplicate_keys_df.filter(col("kept") > 1)
    deduped_df = keyed_df.join(
        select_join_keys(duplicate_keys_df, [key_col]), key_col, "left_anti"
    )
    if not exact_duplicates_df.isEmpty():
        deduped_df = deduped_df.union(
            semi_join_keys(
                keyed_df, select_join_keys(exact_duplicates_df, [key_col])
            ).dropDuplicates([key_col])
        )
    return deduped_df.drop(key_col)

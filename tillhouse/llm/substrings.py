"""Remove duplicate passages using a prefix-partitioned suffix tree.

Most suffixes branch near the root and would only inflate the tree, so they are pruned by a prefilter
with no false negatives. Identical windows share the same *anchor* (minimizer), the phrase in the window
with the lowest hash, so a window whose anchor is not selected anywhere else is unique.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    broadcast,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    first,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    sha2,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.functions import col

from tillhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_binary_buffers,
    combined,
    sizes_to_offsets,
    segment_ids,
    find_runs,
    rolling_reduce,
)
from tillhouse.llm.recurring import OCCURRENCE, map_duplicate_keys
from tillhouse.llm.staging import StageFn, staged, workspace
from tillhouse.llm.suffix_tree import find_repeated_windows
from tillhouse.llm.texts import (
    TokenizedBlock,
    apply_block_udf,
    row_key,
    sanitize_text,
    unique_column_name,
    sliding_windows,
    with_struct_fields,
)

MIN_WORDS = 35
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# An anchor occurrence, with the start position and count of the consecutive windows that select it.
_ANCHOR_DTYPE = np.dtype([*OCCURRENCE, ("position", "<i4"), ("windows", "<i4")])
_BITMAP_CELLS = 2**19
_SPANS_TYPE = "array<struct<start: long, length: long>>"
_RESULT_SCHEMA = f"text string, n_words long, n_removed long, removed {_SPANS_TYPE}"


def _split_by_key_bitmap(
    df: DataFrame, key_col: str, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key_col`` may be in ``keys_df``, and the rest, whose texts can skip the shuffle.

    Membership is tested against a fixed-size bitmap. At a hundred million keys it saturates and nearly every row passes.
    """
    cell_col = unique_column_name(df, "_cell")
    bits_col = unique_column_name(df, "_bits")
    cell_index = pmod(xxhash64(key_col), _BITMAP_CELLS)
    bit_mask = expr(f"shiftleft(1L, hash(`{key_col}`))")
    bitmap_df = broadcast(
        keys_df.groupBy(cell_index.alias(cell_col)).agg(
            bit_or(bit_mask).alias(bits_col)
        )
    )
    joined_df = df.withColumn(cell_col, cell_index).join(bitmap_df, cell_col, "left")
    might_match = zeroifnull(bits_col).bitwiseAND(bit_mask) != 0
    return joined_df.filter(might_match).drop(cell_col, bits_col), joined_df.filter(
        ~might_match
    ).drop(cell_col, bits_col)


def _build_span_lists(
    texts: np.ndarray, starts: np.ndarray, lengths: np.ndarray, n_rows: int
) -> pa.Array:
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int64), lengths.astype(np.int64)], ["start", "length"]
    )
    return to_list_array(spans, np.bincount(texts, minlength=n_rows))


def _extract_anchors(
    block: pa.RecordBatch, window: int, phrase: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    words = TokenizedBlock.of(block["text"])
    phrase_hashes = rolling_reduce(words.hashes(), phrase)
    text_indices, positions, starts = sliding_windows(words.counts, window)
    # Pack the index into the low 32 bits, so the rolling minimum also locates the leftmost lowest-hash phrase.
    indexed_hashes = (phrase_hashes >> 32 << 32) | np.arange(
        len(phrase_hashes), dtype=np.uint64
    )
    anchor_indices = rolling_reduce(indexed_hashes, window - phrase + 1, np.minimum)[
        starts
    ].astype(np.uint32)
    run_starts, run_lengths = find_runs(anchor_indices)
    anchors = np.zeros(len(run_starts), _ANCHOR_DTYPE)
    # Anchors are selected for their low hashes and would skew the first key ranges, so rehash them bijectively.
    anchors["key"], anchors["text"] = (
        combined(phrase_hashes[anchor_indices[run_starts]], 0),
        text_indices[run_starts],
    )
    anchors["position"], anchors["windows"] = positions[run_starts], run_lengths
    return block.select(["row_key"]), anchors


def _find_candidate_spans(
    summary: pa.RecordBatch, anchors: np.ndarray, window: int
) -> pa.Table:
    """Return the word spans covered by contiguous runs of windows that have a duplicate anchor."""
    anchors = anchors[np.lexsort((anchors["position"], anchors["text"]))]
    window_offsets = sizes_to_offsets(anchors["windows"])
    run_starts, run_lengths = find_runs(
        anchors["text"], anchors["position"] - window_offsets[:-1]
    )
    span_lengths = (
        window_offsets[run_starts + run_lengths]
        - window_offsets[run_starts]
        + window
        - 1
    )
    spans = _build_span_lists(
        anchors["text"][run_starts],
        anchors["position"][run_starts],
        span_lengths,
        len(summary),
    )
    return pa.table(summary.append_column("spans", spans)).filter(
        spans.value_lengths().to_numpy() > 0
    )


def _find_candidate_passages(
    texts: DataFrame, window: int, stage: StageFn
) -> DataFrame:
    """Return one row per span that may contain a repeat, with ``row_key``, ``start``, ``words`` and ``text``."""
    phrase = window - window // 3
    extract = partial(_extract_anchors, window=window, phrase=phrase)
    finalize = partial(_find_candidate_spans, window=window)
    bytes_per_anchor = 3 * (window - phrase + 2)
    spans_df = map_duplicate_keys(
        texts,
        _ANCHOR_DTYPE,
        bytes_per_anchor,
        extract,
        finalize,
        f"row_key binary, spans {_SPANS_TYPE}",
    )
    spans_df = stage(spans_df.dropDuplicates(["row_key"]))
    candidates_df, _ = _split_by_key_bitmap(texts, "row_key", spans_df)

    def build_passage(span: Column) -> Column:
        text = array_join(F.slice("all_words", span["start"] + 1, span["length"]), " ")
        return struct(
            span["start"].alias("start"),
            span["length"].alias("words"),
            text.alias("text"),
        )

    return (
        candidates_df.join(spans_df, "row_key")
        # Unlike a projection, explode is not inlined into the lambda, so the regex runs only once per text.
        .select(
            "row_key",
            "spans",
            explode(array(regexp_extract_all("text", lit(WORD_PATTERN), 0))).alias(
                "all_words"
            ),
        ).select("row_key", inline(transform("spans", build_passage)))
    )


def _find_repeated_windows_by_document(texts: DataFrame, window: int) -> DataFrame:
    """Return, for each ``row_key``, the ``starts`` of windows that cover exactly its repeated words."""
    with workspace(texts.sparkSession) as stage:
        occurrences_df = stage(
            _find_candidate_passages(texts, window, stage).withColumn(
                "digest", unhex(sha2("text", 256))
            )
        )
        passages_df = stage(
            occurrences_df.groupBy("digest", "words")
            .agg(first("text").alias("text"), count("*").alias("copies"))
            .withColumn("passage", monotonically_increasing_id())
        )
        repeats_df = find_repeated_windows(passages_df.drop("digest"), window)
        repeats_df = repeats_df.groupBy("passage").agg(
            collect_list("position").alias("positions")
        )
        repeats_df = stage(
            repeats_df.join(passages_df.select("passage", "digest"), "passage")
        )
        starts = transform("positions", lambda position: position + col("start"))
        by_document = occurrences_df.join(repeats_df, "digest").groupBy("row_key")
        return staged(by_document.agg(flatten(collect_set(starts)).alias("starts")))


def _remove_covered_words(texts: pa.Array, starts: pa.Array, window: int) -> dict:
    """Remove the words covered by the given windows from each text, along with their trailing whitespace."""
    data, offsets = get_binary_buffers(texts)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_text_start = np.zeros(len(data), bool)
    is_text_start[offsets[offsets < len(data)]] = True
    # A segment is either a word with its trailing whitespace, or the leading whitespace of a text.
    segment_starts = np.flatnonzero(
        is_text_start | (~is_whitespace & np.roll(is_whitespace, 1))
    )
    is_word = ~is_whitespace[segment_starts]
    word_offsets = np.searchsorted(segment_starts[is_word], offsets)
    n_words = np.diff(word_offsets)
    total_words = word_offsets[-1]

    window_starts = starts.flatten().to_numpy() + np.repeat(
        word_offsets[:-1], starts.value_lengths().fill_null(0).to_numpy()
    )
    coverage_deltas = np.bincount(
        window_starts, minlength=total_words + 1
    ) - np.bincount(window_starts + window, minlength=total_words + 1)
    is_covered = np.cumsum(coverage_deltas)[:-1] > 0
    text_indices = segment_ids(n_words)
    run_starts, run_lengths = find_runs(is_covered, text_indices)
    run_starts, run_lengths = (
        run_starts[is_covered[run_starts]],
        run_lengths[is_covered[run_starts]],
    )

    keep_mask = np.ones(len(segment_starts), bool)
    segment_sizes = np.diff(segment_starts, append=len(data))
    keep_mask[is_word] = ~is_covered
    cleaned_texts = to_binary_array(
        data[np.repeat(keep_mask, segment_sizes)],
        sizes_to_offsets(segment_sizes * keep_mask)[
            np.searchsorted(segment_starts, offsets)
        ],
    )
    return {
        "text": cleaned_texts.cast(pa.string()),
        "n_words": n_words,
        "n_removed": np.bincount(text_indices[is_covered], minlength=len(texts)),
        "removed": _build_span_lists(
            text_indices[run_starts],
            run_starts - word_offsets[text_indices[run_starts]],
            run_lengths,
            len(texts),
        ),
    }


def remove_repeated_substrings(
    documents: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove all occurrences of any sequence of ``min_words`` or more words that repeats within or across texts.

    Words are split on ASCII whitespace and compared without normalization. Each input row is returned
    with its cleaned ``text``, plus ``n_words`` (before removal), ``n_removed`` and the ``removed`` spans,
    all measured in words. These overwrite columns of the same names; other columns pass through. Remaining
    words keep their whitespace, so a text without repeats is unchanged, regardless of length. A null text
    stays null and has zero words. IDs may be null or non-unique. Duplicate rows count as repeats of each
    other. Empty input produces no rows.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts = documents.select(
        row_key().alias("row_key"), sanitize_text("text").alias("text")
    )
    key_col, starts_col, has_text_col = (
        unique_column_name(documents, name)
        for name in ("_row_key", "_starts", "_present")
    )
    windows_df = _find_repeated_windows_by_document(texts, min_words).toDF(
        key_col, starts_col
    )
    candidates_df, unmatched_df = _split_by_key_bitmap(
        documents.withColumns(
            {key_col: row_key(), has_text_col: col("text").isNotNull()}
        ),
        key_col,
        windows_df,
    )
    annotated_df = candidates_df.join(windows_df, key_col, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )
    cleaned_df = with_struct_fields(
        annotated_df,
        apply_block_udf(
            partial(_remove_covered_words, window=min_words),
            _RESULT_SCHEMA,
            sanitize_text("text"),
            col(starts_col),
        ),
    )
    return cleaned_df.withColumn("text", when(col(has_text_col), col("text"))).drop(
        key_col, starts_col, has_text_col
    )

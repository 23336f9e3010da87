"""Token alignment by interval coalescing, for cross-tokenizer distillation.

Tokenizer A is a byte-level BPE and tokenizer B is a SentencePiece model. Their tokens are intervals over the
same bytes. With tokens sorted by start offset, a new *group* begins at each token whose start equals the running
maximum of all previous end offsets. Within a group, every A token is *linked* to every B token.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    inline,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    zeroifnull,
)
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tillhouse.llm import parcels
from tillhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_binary_buffers,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
)
from tillhouse.llm.bpe import ByteBpe
from tillhouse.llm.staging import staged, workspace
from tillhouse.llm.texts import (
    blocks,
    apply_block_udf,
    sanitize_text,
    unique_column_name,
    with_struct_fields,
)
from tillhouse.llm.tokens import (
    CachedEncoder,
    WordEncoder,
    pack_token_ids,
    read_tokenizer,
    read_vocabulary,
)

PIECE_MODEL_FILE = "piece_bpe_32k.model"
# Maximum number of ID pairs to broadcast. The most frequent pairs are broadcast and the rest are joined.
MAX_BROADCAST_PAIRS = 2**19

# One record in a document's ``links``. ``pair`` holds the A ID in its high 32 bits and the B ID in its low 32 bits.
LINK_DTYPE = np.dtype([("pair", "<i8"), ("occurrences", "<i8")])

_ALIGNMENT_SCHEMA = """n_a long, n_b long, n_groups long, n_links long,
    a_ids binary, b_ids binary, a_sizes binary, b_sizes binary, groups string, links binary"""
# Separators that follow an ID in ``groups``: within a side, after side A, after side B, and at the end of a text.
_SEPARATORS = (",", "|", ";", "")
_PAIRS_PER_FLUSH = 2**22


def coalesce_intervals(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based group ID of each token in two tokenizations of the same bytes, given their end offsets."""
    ends = np.concatenate([a_ends, b_ends])
    starts = np.concatenate(
        [np.append(0, side_ends)[:-1] for side_ends in (a_ends, b_ends)]
    )
    order = np.lexsort((np.arange(len(ends)) >= len(a_ends), starts))
    prev_max_end = np.append(0, np.maximum.accumulate(ends[order]))[:-1]
    groups = np.empty(len(ends), np.int64)
    groups[order] = np.cumsum(starts[order] >= prev_max_end) - 1
    return groups[: len(a_ends)], groups[len(a_ends) :]


@dataclass(frozen=True)
class _Tokenization:
    """One tokenizer's output for a block of texts: flattened ``ids``, their ``groups``, and token ``counts`` per text."""

    ids: np.ndarray
    groups: np.ndarray
    counts: np.ndarray

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.bincount(self.groups)

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the group, token ID and occurrence count of each distinct (group, token ID) pair."""
        keys = np.sort(self.groups << 32 | self.ids)
        starts, run_lengths = find_runs(keys)
        return keys[starts] >> 32, keys[starts] & 0xFFFFFFFF, run_lengths


def _segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.diff(sizes_to_offsets(values)[sizes_to_offsets(sizes)])


def _build_links(a: _Tokenization, b: _Tokenization, n_groups: np.ndarray) -> pa.Array:
    """Build each text's linked ID pairs. Only distinct IDs are paired, which keeps long unaligned runs cheap."""
    (a_groups, a_ids, a_counts), (b_groups, b_ids, b_counts) = (
        a.distinct(),
        b.distinct(),
    )
    b_sizes = np.bincount(b_groups)
    a_indices = segment_ids(b_sizes[a_groups])
    b_indices = concat_ranges(sizes_to_offsets(b_sizes)[a_groups], b_sizes[a_groups])
    text_indices = segment_ids(n_groups)[a_groups]
    keys = (
        (text_indices * (a_ids.max(initial=0) + 1) + a_ids) * (b_ids.max(initial=0) + 1)
    )[a_indices] + b_ids[b_indices]
    order = np.argsort(keys)
    starts, run_lengths = find_runs(keys[order])
    first_indices = order[starts]
    links = np.empty(len(first_indices), LINK_DTYPE)
    links["pair"] = (
        a_ids[a_indices[first_indices]] << 32 | b_ids[b_indices[first_indices]]
    )
    links["occurrences"] = _segment_sums(
        (a_counts[a_indices] * b_counts[b_indices])[order], run_lengths
    )
    return parcels.pack_records(
        links,
        np.bincount(text_indices[a_indices[first_indices]], minlength=len(n_groups)),
    )


def _decode_tokens(ids: pa.Array, strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the decoded bytes of each list of token IDs, and the byte length of every token."""
    data, offsets = get_binary_buffers(strings.take(ids.flatten()))
    return to_binary_array(
        data, offsets[sizes_to_offsets(ids.value_lengths().to_numpy())]
    ), np.diff(offsets)


class _Aligner:
    """Encodes a block of texts with both tokenizers and aligns the results. Each task builds its own tokenizers."""

    def __init__(self, tokenizer_json: str, piece_model: bytes) -> None:
        base_tokenizer_json = json.dumps(
            json.loads(tokenizer_json) | {"added_tokens": []}
        )
        self._encode_a = CachedEncoder(WordEncoder(base_tokenizer_json))
        self._a_strings = ByteBpe(base_tokenizer_json).strings
        self._piece_model = piece_model
        processor = SentencePieceProcessor(model_proto=piece_model)
        self._b_strings = pa.array(
            (
                bytes.fromhex(piece[3:5])
                if processor.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )
            for token_id, piece in enumerate(
                processor.id_to_piece(list(range(len(processor))))
            )
        )

    @cached_property
    def _pieces(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._piece_model)

    @cached_property
    def _numerals(self) -> pa.Array:
        token_ids = range(max(len(self._a_strings), len(self._b_strings)))
        return pa.array(
            [
                f"{token_id}{separator}"
                for token_id in token_ids
                for separator in _SEPARATORS
            ]
        )

    def _encode_b(self, texts: pa.Array) -> pa.Array:
        ids = [self._pieces.encode(text) for text in texts.to_pylist()]
        return to_list_array(
            np.fromiter(chain.from_iterable(ids), np.int32),
            np.fromiter(map(len, ids), np.int64),
        )

    def _written(self, a: _Tokenization, b: _Tokenization) -> pa.Array:
        """Serialize each text's groups as 'a1,a2|b1;a3|b2,b3'."""
        a_offsets = sizes_to_offsets(a.sizes)
        b_offsets = sizes_to_offsets(b.sizes)
        n_separators = len(_SEPARATORS)
        lookup_indices = np.empty(len(a.ids) + len(b.ids), np.int32)
        lookup_indices[np.arange(len(a.ids)) + b_offsets[a.groups]] = (
            a.ids * n_separators
        )
        lookup_indices[np.arange(len(b.ids)) + a_offsets[b.groups + 1]] = (
            b.ids * n_separators
        )
        lookup_indices[a_offsets[1:] + b_offsets[:-1] - 1] += _SEPARATORS.index("|")
        lookup_indices[a_offsets[1:] + b_offsets[1:] - 1] += _SEPARATORS.index(";")
        text_offsets = sizes_to_offsets(a.counts + b.counts)
        lookup_indices[text_offsets[1:][a.counts > 0] - 1] += _SEPARATORS.index(
            ""
        ) - _SEPARATORS.index(";")
        data, offsets = get_binary_buffers(self._numerals.take(lookup_indices))
        return to_binary_array(data, offsets[text_offsets]).view(pa.string())

    def __call__(self, texts: pa.Array) -> dict:
        prefixed = pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
        encoded = self._encode_a(prefixed), self._encode_b(texts)
        decoded, lengths = zip(
            *map(_decode_tokens, encoded, (self._a_strings, self._b_strings)),
            strict=True,
        )
        is_lossless = pc.and_(
            *(
                pc.equal(decoded_texts, prefixed.view(pa.binary()))
                for decoded_texts in decoded
            )
        )
        is_valid = is_lossless.to_numpy(zero_copy_only=False) & (
            pc.binary_length(texts).to_numpy() > 0
        )

        counts = [ids.value_lengths().to_numpy().astype(np.int64) for ids in encoded]
        token_masks = [np.repeat(is_valid, count) for count in counts]
        groups = coalesce_intervals(
            *(
                np.cumsum(length[mask])
                for length, mask in zip(lengths, token_masks, strict=True)
            )
        )
        a, b = (
            _Tokenization(
                encoded[i].flatten().to_numpy()[token_masks[i]],
                groups[i],
                counts[i] * is_valid,
            )
            for i in (0, 1)
        )
        n_groups = np.diff(
            np.searchsorted(sizes_to_offsets(a.sizes), sizes_to_offsets(a.counts))
        )
        return {
            "n_a": a.counts,
            "n_b": b.counts,
            "n_groups": n_groups,
            "n_links": _segment_sums(a.sizes * b.sizes, n_groups),
            "a_ids": pack_token_ids(to_list_array(a.ids, a.counts)),
            "b_ids": pack_token_ids(to_list_array(b.ids, b.counts)),
            "a_sizes": pack_token_ids(to_list_array(a.sizes, n_groups)),
            "b_sizes": pack_token_ids(to_list_array(b.sizes, n_groups)),
            "groups": self._written(a, b),
            "links": _build_links(a, b, n_groups),
        }


def align_tokens(
    documents_df: DataFrame, bpe_path: str | None = None, piece_path: str | None = None
) -> DataFrame:
    """Add token alignment columns for each full ``text``. B prepends a space, so A's input gets one too.

    ``a_ids`` and ``b_ids`` hold the token IDs, and ``a_sizes`` and ``b_sizes`` the token counts per group,
    all packed as little-endian uint32. ``groups`` holds the same data formatted as 'a1,a2|b1;a3|b2,b3'.
    ``links`` holds packed ``LINK_DTYPE`` records. ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` are the
    token, group and link counts.

    Special token strings are treated as plain text. A text that is null, empty or does not round-trip through
    both tokenizers has no tokens. Existing columns with the same names are overwritten. Rows are aligned
    independently, including duplicates, and an empty input returns no rows.
    """
    spark = documents_df.sparkSession
    piece_model = read_vocabulary(
        spark, piece_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )
    aligner = _Aligner(read_tokenizer(spark, bpe_path), piece_model)
    return with_struct_fields(
        documents_df, apply_block_udf(aligner, _ALIGNMENT_SCHEMA, sanitize_text("text"))
    )


def _preaggregate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count pairs map-side, so a pair that occurs in every document is shuffled only once per few million links."""

    def count_pairs(pairs: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(np.concatenate(pairs), return_counts=True)),
            ["pair", "documents"],
        )

    buffer = []
    for links in (
        batch["links"][block] for batch in batches for block in blocks(batch["links"])
    ):
        buffer.append(parcels.unpack_records(links, LINK_DTYPE)[0]["pair"].copy())
        if sum(map(len, buffer)) >= _PAIRS_PER_FLUSH:
            yield count_pairs(buffer)
            buffer = []
    if buffer:
        yield count_pairs(buffer)


def count_token_pairs(aligned_df: DataFrame) -> DataFrame:
    """Build the vocabulary mapping by counting the ``documents`` in which each ``a_id`` is linked to each ``b_id``.

    ``is_best`` flags the highest count for each A ID, including ties. Duplicate rows count as separate documents.
    """
    partial_counts_df = (
        aligned_df.select("links")
        .dropna()
        .mapInArrow(_preaggregate_pairs, "pair long, documents long")
    )
    id_columns = {
        "a_id": shiftright("pair", 32),
        "b_id": col("pair").bitwiseAND(0xFFFFFFFF),
    }
    counts_df = (
        partial_counts_df.groupBy("pair")
        .agg(F.sum("documents").alias("documents"))
        .withColumns(id_columns)
    )
    # Window partitions are bounded: each A ID has at most one row per B ID.
    return counts_df.withColumn(
        "is_best",
        col("documents") == F.max("documents").over(Window.partitionBy("a_id")),
    )


def _most_common_pairs(counts_df: DataFrame, limit: int) -> dict[str, np.ndarray]:
    """Collect the sorted pairs that occur in at least 2**n documents, for the smallest n that stays within ``limit``."""
    bit_length = F.length(F.bin("documents"))
    min_bit_length, remaining = 64, limit
    for bucket, n_pairs in sorted(
        counts_df.groupBy(bit_length).count().collect(), reverse=True
    ):
        if (remaining := remaining - n_pairs) < 0:
            break
        min_bit_length = bucket
    common_pairs = (
        counts_df.filter(bit_length >= min_bit_length)
        .select("pair", "documents", "is_best")
        .toArrow()
        .sort_by("pair")
    )
    # Append a sentinel larger than any pair so the binary search needs no bounds check.
    sentinels = {"pair": np.iinfo(np.int64).max, "documents": 0, "is_best": False}
    return {
        name: np.append(common_pairs[name].to_numpy(), sentinel)
        for name, sentinel in sentinels.items()
    }


def _compute_common_pair_support(packed: pa.Array, shared: Broadcast) -> dict:
    links, sizes = parcels.unpack_records(packed, LINK_DTYPE)
    common_pairs = shared.value
    indices = np.searchsorted(common_pairs["pair"], links["pair"])
    is_common = common_pairs["pair"][indices] == links["pair"]
    occurrences = links["occurrences"] * is_common
    rare_links = links[~is_common]
    rare_structs = pa.StructArray.from_arrays(
        [rare_links[name].copy() for name in LINK_DTYPE.names], LINK_DTYPE.names
    )
    return {
        "n_best": _segment_sums(occurrences * common_pairs["is_best"][indices], sizes),
        "count_sum": _segment_sums(
            occurrences * common_pairs["documents"][indices], sizes
        ),
        "rare": to_list_array(rare_structs, _segment_sums(~is_common, sizes)),
    }


def with_link_support(
    aligned_df: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Replace ``links`` with corpus-wide support metrics. Other columns pass through unchanged.

    ``n_best`` counts the links whose pair is the most frequent for its A ID, and ``count_sum`` sums the
    document counts from ``count_token_pairs`` over all links. Common pairs would be hot keys in a join, so they
    are broadcast and only rare pairs are joined. The result does not depend on ``max_broadcast_pairs``.
    """
    spark = aligned_df.sparkSession
    row_id_col = unique_column_name(aligned_df, "_serial")
    support_col = unique_column_name(aligned_df, "_support")
    support_schema = (
        "n_best long, count_sum long, rare array<struct<pair long, occurrences long>>"
    )
    with workspace(spark) as stage:
        aligned_df = stage(
            aligned_df.withColumn(row_id_col, monotonically_increasing_id())
        )
        counts_df = staged(count_token_pairs(aligned_df))
        broadcast_pairs = spark.sparkContext.broadcast(
            _most_common_pairs(counts_df, max_broadcast_pairs)
        )
        common_support = apply_block_udf(
            partial(_compute_common_pair_support, shared=broadcast_pairs),
            support_schema,
            coalesce("links", lit(b"")),
        )
        common_support_df = staged(
            aligned_df.withColumn(support_col, common_support).drop("links")
        )

    weights = {"n_best": col("is_best").cast("long"), "count_sum": col("documents")}
    rare_links_df = common_support_df.select(row_id_col, inline(f"{support_col}.rare"))
    rare_support_col = unique_column_name(common_support_df, "_rest")
    weighted_sums = struct(
        *(
            F.sum(col("occurrences") * weight).alias(name)
            for name, weight in weights.items()
        )
    )
    rare_support_df = (
        rare_links_df.join(counts_df, "pair")
        .groupBy(row_id_col)
        .agg(weighted_sums.alias(rare_support_col))
    )
    totals = {
        name: col(support_col)[name] + zeroifnull(col(rare_support_col)[name])
        for name in weights
    }
    return (
        common_support_df.join(rare_support_df, row_id_col, "left")
        .withColumns(totals)
        .drop(row_id_col, support_col, rare_support_col)
    )

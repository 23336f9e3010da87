"""Pack documents into training sequences using shortest-pack-first histogram packing (Krell et al., 2021).

The plan is built from the length histogram alone, so its size depends on the sequence length rather
than the corpus size. It specifies how many sequences use each *pattern* of lengths. Each piece is then
assigned a position by its rank among the pieces of the same length.

Some length distributions leave gaps that no piece fits. The emptiest sequences are then evicted, and their tokens are
redistributed, in order, into the largest gaps. This is also planned on the patterns, and splits only evicted pieces.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    collect_list,
    concat,
    crc32,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.functions import col

from tillhouse.functions.columns import named
from tillhouse.functions.numbers import integer_divide
from tillhouse.llm.arrays import to_list_array, segment_ids, concat_ranges
from tillhouse.llm.staging import staged
from tillhouse.llm.texts import blocks, sanitize_text
from tillhouse.llm.tokens import (
    CachedEncoder,
    WordEncoder,
    pack_token_ids,
    read_tokenizer,
)

MAX_TOKENS, END_ID = 2_048, 1
# Pieces are split to fill gaps only while the overall padding fraction would exceed this threshold.
MAX_PADDING = 0.005
# Approximate number of equal-sized salt buckets ("lanes") used for ranking, to avoid skew on common lengths.
RANK_LANES = 32_768


class PackingPattern(NamedTuple):
    """A combination of piece ``lengths`` totalling ``used`` tokens, and the number of ``sequences`` that use it."""

    used: int
    lengths: tuple[int, ...]
    sequences: int


class _Placement(NamedTuple):
    """Maps tokens ``begin`` to ``end`` of a run to consecutive sequences, ``size`` each, at offset ``filled``."""

    begin: int
    end: int
    size: int
    first_sequence: int
    filled: int


def shortest_pack_first(
    histogram: Mapping[int, int], max_tokens: int
) -> list[PackingPattern]:
    """Assign lengths, longest first, to the emptiest pattern, or to new patterns if they do not fit.

    Each length adds at most two patterns.
    """
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if patterns and patterns[0].used + length <= max_tokens:
                shortest = heappop(patterns)
                num_placed = min(shortest.sequences, remaining)
                if num_placed < shortest.sequences:
                    heappush(
                        patterns,
                        shortest._replace(sequences=shortest.sequences - num_placed),
                    )
                heappush(
                    patterns,
                    PackingPattern(
                        shortest.used + length, (*shortest.lengths, length), num_placed
                    ),
                )
                remaining -= num_placed
            else:
                per_sequence = min(max_tokens // length, remaining)
                heappush(
                    patterns,
                    PackingPattern(
                        per_sequence * length,
                        (length,) * per_sequence,
                        remaining // per_sequence,
                    ),
                )
                remaining %= per_sequence
    return patterns


def _assign_placements(
    patterns: list[PackingPattern], max_tokens: int, max_padding: float
) -> Iterator[tuple[PackingPattern, list[_Placement]]]:
    """Yield each pattern with the placements for its tokens: its own sequences or, if evicted, gaps in others."""
    total_tokens = sum(pattern.used * pattern.sequences for pattern in patterns)
    sequence_budget = (
        math.inf
        if max_padding >= 1
        else int(total_tokens / (max_tokens * (1 - max_padding)))
    )
    max_sequences = max(sequence_budget, -(-total_tokens // max_tokens))
    next_sequence = 0
    gaps = []
    evicted = []
    for pattern in sorted(patterns, reverse=True):
        if num_kept := min(pattern.sequences, max_sequences - next_sequence):
            yield pattern._replace(sequences=num_kept), [
                _Placement(0, num_kept * pattern.used, pattern.used, next_sequence, 0)
            ]
            gaps.append((max_tokens - pattern.used, next_sequence, num_kept))
            next_sequence += num_kept
        if num_kept < pattern.sequences:
            evicted.append(pattern._replace(sequences=pattern.sequences - num_kept))

    placements, capacity = [], 0
    for size, first_sequence, count in reversed(gaps):
        placements.append(
            _Placement(
                capacity,
                capacity := capacity + size * count,
                size,
                first_sequence,
                max_tokens - size,
            )
        )
    end = 0
    for pattern in evicted:
        begin, end = end, end + pattern.used * pattern.sequences
        overlapping = (
            placement
            for placement in placements
            if placement.begin < end and begin < placement.end
        )
        yield pattern, [
            placement._replace(begin=placement.begin - begin, end=placement.end - begin)
            for placement in overlapping
        ]


def _generate_slots(
    plan: Iterable[tuple[PackingPattern, list[_Placement]]],
) -> Iterator[tuple]:
    """Yield one row per pattern, length and placement, with the pieces' rank range and the first piece's offset."""
    next_rank = Counter()
    for pattern, placements in plan:
        offset = 0
        for length, per_sequence in Counter(pattern.lengths).items():
            rank_range = (
                next_rank[length],
                next_rank[length] + per_sequence * pattern.sequences - 1,
            )
            yield from (
                (length, *rank_range, per_sequence, pattern.used, offset, *placement)
                for placement in placements
            )
            next_rank[length] += per_sequence * pattern.sequences
            offset += per_sequence * length


def split_into_pieces(
    documents: DataFrame,
    max_tokens: int = MAX_TOKENS,
    end_id: int = END_ID,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split only the documents that exceed ``max_tokens``.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and the piece's ``ids`` as little-endian
    unsigned 32-bit integers; other columns are ignored. A null or empty text encodes to just the end id.
    All rows are processed, including duplicates and rows with a null id. Empty input returns no rows.
    """
    word_encoder = WordEncoder(read_tokenizer(documents.sparkSession, tokenizer_path))

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = CachedEncoder(word_encoder)
        for block in (
            batch[rows] for batch in batches for rows in blocks(batch["text"])
        ):
            encoded = encoder(block["text"])
            doc_tokens = encoded.value_lengths().to_numpy().astype(np.int64) + 1
            ids = np.insert(
                encoded.flatten().to_numpy(), np.cumsum(doc_tokens - 1), end_id
            )
            piece_counts = -(-doc_tokens // max_tokens)
            rows, starts = (
                segment_ids(piece_counts),
                concat_ranges(0, piece_counts) * max_tokens,
            )
            lengths = np.minimum(doc_tokens[rows] - starts, max_tokens)
            spans = {
                "doc_id": block["doc_id"].take(rows),
                "start": starts,
                "length": lengths,
            }
            yield pa.record_batch(
                spans
                | {
                    "doc_tokens": doc_tokens[rows],
                    "ids": pack_token_ids(to_list_array(ids, lengths)),
                }
            )

    texts = documents.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def _create_plan_df(
    df: DataFrame, rows: Iterable[tuple], names: list[str]
) -> DataFrame:
    """Build a broadcast DataFrame of integer plan rows. Unlike a list, an Arrow table is read without Python workers."""
    columns = np.array(list(rows), np.int64).reshape(-1, len(names)).T
    return broadcast(df.sparkSession.createDataFrame(pa.table(list(columns), names)))


def _with_rank(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` within each length. Each length is salted into lanes in proportion to its count."""
    total = sum(histogram.values())
    lane_counts = [
        (length, -(-count * RANK_LANES // max(total, 16 * RANK_LANES)))
        for length, count in histogram.items()
    ]
    salted = pieces.join(
        _create_plan_df(pieces, lane_counts, ["length", "lanes"]), "length"
    )
    salted = salted.withColumn("lane", pmod("draw", "lanes"))
    lane_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    # Small enough to broadcast: at most one row per lane plus one per length.
    offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", lane_offset.alias("before"))
    )
    rank_in_lane = (
        row_number().over(Window.partitionBy("length", "lane").orderBy("draw")) - 1
    )
    return salted.join(broadcast(offsets), ["length", "lane"]).withColumn(
        "rank", col("before") + rank_in_lane
    )


def pack_pieces(
    pieces: DataFrame,
    max_tokens: int = MAX_TOKENS,
    max_padding: float = 1,
    keep_ids: bool = True,
) -> DataFrame:
    """Add or replace each piece's ``sequence_id`` and ``offset``. Pieces in a sequence are contiguous from offset 0.

    ``length`` must be from 1 to ``max_tokens``; other columns pass through. If ``max_padding`` is below 1, pieces
    are split as needed to meet it, and their ``start``, ``length`` and ``ids`` are updated. Pieces of equal length
    are ordered by a hash of ``doc_id``, ``start`` and ``ids``, so the result does not depend on row order. If
    ``keep_ids`` is false, the checksum ``ids_crc32`` replaces ``ids``, and only ids that may be split are shuffled.
    """
    pieces = staged(pieces.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, max_tokens), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every length must be from 1 to {max_tokens}")
    plan = list(
        _assign_placements(
            shortest_pack_first(histogram, max_tokens), max_tokens, max_padding
        )
    )
    names = [
        "length",
        "first_rank",
        "last_rank",
        "each",
        "used",
        "offset",
        *_Placement._fields,
    ]
    slots = _create_plan_df(pieces, _generate_slots(plan), names)
    piece = struct("*")
    if not keep_ids:
        evicted_lengths = {
            length
            for pattern, placements in plan
            if placements[0].filled
            for length in pattern.lengths
        }
        ids = when(col("length").isin(evicted_lengths), col("ids"))
        piece = piece.withField("ids_crc32", crc32("ids")).withField("ids", ids)
    piece_hash = xxhash64(
        *(
            name
            for name in ("doc_id", "start", "ids", "length")
            if name in pieces.columns
        )
    )
    ranked = _with_rank(
        pieces.select(piece.alias("piece"), "length", piece_hash.alias("draw")),
        histogram,
    )

    # A position is a token offset across all of a pattern's sequences, relative to the start of a placement.
    position = expr(
        "(rank - first_rank) div each * used + offset + (rank - first_rank) % each * length - begin"
    )
    low = greatest(position, lit(0))
    high = least(position + col("length"), col("end") - col("begin"))
    placed = ranked.join(slots, "length").filter(
        col("rank").between(col("first_rank"), col("last_rank")) & (low < high)
    )
    fragments = placed.withColumn(
        "number",
        explode(
            sequence(integer_divide(low, "size"), integer_divide(high - 1, "size"))
        ),
    )
    sequence_start = col("number") * col("size")
    fragment_start = greatest(low, sequence_start)
    piece = col("piece")
    if max_padding < 1:
        skipped = fragment_start - position
        length = least(high, sequence_start + col("size")) - fragment_start
        ids = substring(
            piece["ids"], (4 * skipped + 1).cast("int"), (4 * length).cast("int")
        )
        piece = (
            piece.withField("start", piece["start"] + skipped)
            .withField("length", length)
            .withField("ids", ids)
        )
    location_cols = named(
        sequence_id=col("first_sequence") + col("number"),
        offset=col("filled") + fragment_start - sequence_start,
    )
    packed = fragments.select(piece.alias("piece"), *location_cols).select(
        "piece.*", "sequence_id", "offset"
    )
    return (
        packed
        if keep_ids
        else packed.withColumn("ids_crc32", coalesce(crc32("ids"), "ids_crc32")).drop(
            "ids"
        )
    )


def pack_documents(
    documents: DataFrame,
    max_tokens: int = MAX_TOKENS,
    max_padding: float = MAX_PADDING,
    tokenizer_path: str | None = None,
    keep_ids: bool = True,
) -> DataFrame:
    """Run :func:`split_into_pieces`, then :func:`pack_pieces`.

    Padding exceeds ``max_padding`` only as a result of rounding up to whole sequences.
    """
    pieces = split_into_pieces(documents, max_tokens, END_ID, tokenizer_path)
    return pack_pieces(pieces, max_tokens, max_padding, keep_ids)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its unpadded ``ids`` and the ``doc_ids`` and ``lengths`` of its pieces.

    A piece without a ``doc_id`` is listed as null, and other columns are ignored. Empty input returns no rows.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )

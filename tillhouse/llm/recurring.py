"""Find the hashed phrases in each text that occur more than once in the corpus, with their counts.

This takes two shuffles, neither of which moves any text. Each block of texts pre-aggregates its keys
and sends the partial counts to groups that are range-partitioned by key. The groups sum the counts and
return only the duplicate keys. Even a hot key is sent to its group only once per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, octet_length, zeroifnull

from tillhouse.llm.arrays import combined, find_runs
from tillhouse.llm.parcels import (
    pack_by_destination,
    group_round_robin,
    pack_records,
    unpack_records,
)
from tillhouse.llm.texts import blocks, release_memory

# Required fields of an occurrence record: the phrase hash, its count, and the index of its text in the block.
OCCURRENCE = [("key", "<u8"), ("count", "<i8"), ("text", "<i4")]
KEYS_PER_GROUP = 600_000
# Larger than the default block size, because keys are only packed and pre-aggregated within a single block.
_BLOCK_BYTES = 2 * 2**20

ExtractFn = Callable[[pa.RecordBatch], tuple[pa.RecordBatch, np.ndarray]]
FinalizeFn = Callable[[pa.RecordBatch, np.ndarray], pa.Table]


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _emit_shuffle_batches(
    block: int, summary: pa.RecordBatch, occurrences: np.ndarray, groups: int
) -> Iterator[pa.RecordBatch]:
    """Emit each key's first occurrence for counting, then one passthrough row with the rest and the summary."""
    column_names = ["group", "block", "parcel", "summary"]
    occurrences = occurrences.take(np.argsort(occurrences["key"], kind="stable"))
    run_starts, counts = find_runs(occurrences["key"])
    partial_counts = occurrences.take(run_starts)
    partial_counts["count"] = counts
    group_ids, payloads = pack_by_destination(
        partial_counts, (partial_counts["key"] >> 32) * groups >> 32
    )
    yield pa.record_batch(
        [
            group_ids,
            np.full(len(group_ids), block),
            payloads,
            pa.nulls(len(group_ids), pa.binary()),
        ],
        column_names,
    )
    passthrough = np.delete(occurrences, run_starts)
    passthrough_group = (combined(np.array([block]), 0) % groups).astype(np.int64)
    yield pa.record_batch(
        [
            passthrough_group,
            [block],
            pack_records(passthrough, np.array([len(passthrough)])),
            [_serialize_batch(summary)],
        ],
        column_names,
    )


def _count_keys(group: pa.Table, dtype: np.dtype) -> pa.Table:
    count_rows = group.filter(group["summary"].is_null())
    occurrences, sizes = unpack_records(count_rows["parcel"].combine_chunks(), dtype)
    _, key_indices = np.unique(occurrences["key"], return_inverse=True)
    occurrences["count"] = np.bincount(key_indices, occurrences["count"])[key_indices]
    is_duplicate = occurrences["count"] > 1
    block_ids, payloads = pack_by_destination(
        occurrences[is_duplicate],
        np.repeat(count_rows["block"].to_numpy(), sizes)[is_duplicate],
    )
    duplicate_rows = pa.table(
        {
            "block": block_ids,
            "parcel": payloads,
            "summary": pa.nulls(len(block_ids), pa.binary()),
        }
    )
    passthrough_rows = group.filter(group["summary"].is_valid()).select(
        duplicate_rows.column_names
    )
    return pa.concat_tables(
        [duplicate_rows, passthrough_rows.cast(duplicate_rows.schema)]
    )


def _collect_block_counts(
    block: pa.Table, dtype: np.dtype
) -> tuple[pa.RecordBatch, np.ndarray]:
    summary_row = block.filter(block["summary"].is_valid())
    passthrough, _ = unpack_records(summary_row["parcel"].combine_chunks(), dtype)
    counted, _ = unpack_records(
        block.filter(block["summary"].is_null())["parcel"].combine_chunks(), dtype
    )
    counted = counted.take(np.argsort(counted["key"]))
    passthrough["count"] = counted["count"][
        np.searchsorted(counted["key"], passthrough["key"])
    ]
    return pa.ipc.open_stream(
        summary_row["summary"][0].as_py()
    ).read_next_batch(), np.concatenate([counted, passthrough])


def _release_memory_and_return(result: pa.Table) -> pa.Table:
    """Release the memory used to compute a group's result, then return the result."""
    release_memory()
    return result


def map_duplicate_keys(
    texts_df: DataFrame,
    dtype: np.dtype,
    bytes_per_key: float,
    extract: ExtractFn,
    finalize: FinalizeFn,
    schema: str,
) -> DataFrame:
    """Count the keys that ``extract`` returns across all texts, and build rows from the duplicate keys.

    ``texts_df`` must have ``row_key`` and ``text`` columns. For each block, ``extract`` returns a small
    summary and the occurrences, whose ``dtype`` includes the :data:`OCCURRENCE` fields. ``finalize``
    receives that summary and the occurrences whose key appears at least twice, with ``count`` populated,
    and returns rows matching ``schema``. ``bytes_per_key`` estimates the bytes of text per occurrence and
    is used to size the groups. Groups are balanced only if keys are uniformly distributed over 64 bits.
    """
    (text_bytes,) = texts_df.agg(zeroifnull(F.sum(octet_length("text")))).first()
    parallelism = texts_df.sparkSession.sparkContext.defaultParallelism
    groups = max(
        4 * parallelism, math.ceil(text_bytes / bytes_per_key / KEYS_PER_GROUP)
    )

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], _BLOCK_BYTES):
                yield from _emit_shuffle_batches(
                    batch["serial"][block.start].as_py(), *extract(batch[block]), groups
                )

    # Sort so that a retried task produces the same blocks regardless of input row order.
    indexed_df = texts_df.sortWithinPartitions("row_key").withColumn(
        "serial", monotonically_increasing_id()
    )
    partial_counts_df = indexed_df.mapInArrow(
        emit_partial_counts, "group long, block long, parcel binary, summary binary"
    )
    return (
        group_round_robin(partial_counts_df, groups)
        .applyInArrow(
            lambda group: _release_memory_and_return(_count_keys(group, dtype)),
            "block long, parcel binary, summary binary",
        )
        .groupBy("block")
        .applyInArrow(
            lambda block: _release_memory_and_return(
                finalize(*_collect_block_counts(block, dtype))
            ),
            schema,
        )
    )

"""Reading text columns inside tasks, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    md5,
    unhex,
)

from tillhouse.llm.arrays import sizes_to_offsets, segment_ids, concat_ranges, find_runs

# Array code needs some dozens of bytes per byte of text, so it takes this much text at a time.
BLOCK_BYTES = 2**20


def sanitize_text(name: str) -> Column:
    """A text column in which null is empty and bytes that are not UTF-8 are U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def row_key() -> Column:
    """Sixteen bytes that tell documents apart even where ``doc_id`` is null or used twice."""
    return unhex(md5(concat(sanitize_text("doc_id"), lit(":"), sanitize_text("text"))))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name for a working column that none of the caller's columns has."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name = f"_{name}"
    return name


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, which replace any of the same names."""
    name = unique_column_name(rows, "_fields")
    rows = rows.withColumn(name, struct)
    return rows.withColumns(
        {field: col(name)[field] for field in rows.schema[name].dataType.names}
    ).drop(name)


def release_memory() -> None:
    """A worker serves task after task, and its allocators would each hold on to the most they ever needed."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Slices of about ``block_bytes``. A text is never cut, so a block is longer by at most one text."""
    release_memory()
    begins = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    for start, size in zip(*find_runs(begins // block_bytes), strict=True):
        yield slice(start, start + size)
    # This may have been the task's last batch, and an idle worker counts against its executor too.
    release_memory()


def apply_block_udf(
    function: Callable[..., dict], schema: str, text: Column, *others: Column
) -> Column:
    """A struct column computed by ``function(texts, *others)``, which maps Arrow arrays to a dict of arrays."""

    @arrow_udf(schema)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for block in blocks(columns[0]):
                yield pa.record_batch(
                    function(*(column[block] for column in columns))
                ).to_struct_array()

    arguments = (
        column.alias(f"argument_{number}")
        for number, column in enumerate((text, *others))
    )
    # Otherwise a filter on one of the fields would be given a second call of its own.
    return apply.asNondeterministic()(F.struct(*arguments))


def hash_strings(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


@dataclass(frozen=True)
class TokenizedBlock:
    """The words of a block of texts, end to end, as ``codes`` into a ``vocabulary`` of distinct words."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedBlock:
        """Split at spaces and at the ASCII controls from tab to carriage return."""
        pieces = pc.ascii_split_whitespace(texts)
        words = pieces.flatten()
        filled = pc.binary_length(words).to_numpy() > 0
        counts = np.bincount(
            segment_ids(pieces.value_lengths().to_numpy())[filled], minlength=len(texts)
        )
        encoded = words.filter(filled).dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        return hash_strings(self.vocabulary)[self.codes]


def sliding_windows(
    counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of ``width`` words inside one text: its text, and its first word's place there and in the block."""
    sizes = np.maximum(counts - width + 1, 0)
    texts = segment_ids(sizes)
    positions = concat_ranges(0, sizes)
    return texts, positions, sizes_to_offsets(counts)[texts] + positions

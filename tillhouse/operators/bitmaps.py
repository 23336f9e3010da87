"""Bounded-size bitmaps of key sets, used to filter a scan when the keys themselves are too large to broadcast.

A bitmap is a table with one row per 512-bit *block*. Sufficiently dense ids get one bit each, so membership is
exact. Any other key is hashed to eight bits, as in a Bloom filter, so false positives are possible.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.functions import col
from pyspark.sql.types import LongType

from tillhouse.functions.columns import unique_column_name

# 16 MB of bits: enough for 134 million consecutive ids, or 14 million hashed keys at a 1% false positive rate.
MAX_BLOCKS = 2**18
_WORDS, _WORD_SHIFT, _BLOCK_SHIFT = 8, 6, 9


class KeySplit(NamedTuple):
    """A table split by key membership. ``named`` holds all matching rows, plus false positives unless ``is_exact``."""

    named: DataFrame
    others: DataFrame
    is_exact: bool


def _bit_mask(position: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), position.bitwiseAND(63).cast("int")
    )


def _id_block_and_masks(id_col: Column) -> tuple[Column, list[Column]]:
    word_index = shiftright(id_col, _WORD_SHIFT).bitwiseAND(_WORDS - 1)
    return shiftright(id_col, _BLOCK_SHIFT), [
        when(word_index == n, _bit_mask(id_col)).otherwise(0) for n in range(_WORDS)
    ]


def _hash_block_and_masks(key: list[str]) -> tuple[Column, list[Column]]:
    masks = [
        _bit_mask(shiftright(xxhash64(*key), n * _WORD_SHIFT)) for n in range(_WORDS)
    ]
    return pmod(F.hash(*key), MAX_BLOCKS), masks


def _ids_fit_bitmap(keys: DataFrame) -> bool:
    if [field.dataType for field in keys.schema] != [LongType()]:
        return False
    (num_blocks,) = keys.agg(
        approx_count_distinct(shiftright(keys.columns[0], _BLOCK_SHIFT))
    ).first()
    return num_blocks <= MAX_BLOCKS


def split_by_bitmap(table: DataFrame, keys: DataFrame) -> KeySplit:
    """Split a table, without shuffling it, by testing each row's key against a broadcast bitmap of ``keys``."""
    # Cast to the table's key types, because equal values of different types hash differently.
    keys = keys.select(
        *(
            col(name).try_cast(table.schema[name].dataType).alias(name)
            for name in keys.columns
        )
    )
    is_exact = _ids_fit_bitmap(keys)
    block, masks = (
        _id_block_and_masks(col(keys.columns[0]))
        if is_exact
        else _hash_block_and_masks(keys.columns)
    )
    block_col = unique_column_name("block", table)
    word_masks = {
        unique_column_name(f"word_{n}", table): mask for n, mask in enumerate(masks)
    }
    bitmap = keys.groupBy(block.alias(block_col)).agg(
        *(bit_or(mask).alias(word) for word, mask in word_masks.items())
    )
    join_conditions = [
        block == col(block_col),
        *(mask.bitwiseAND(bitwise_not(word)) == 0 for word, mask in word_masks.items()),
    ]
    return KeySplit(
        *(
            table.join(broadcast(bitmap), join_conditions, how)
            for how in ("left_semi", "left_anti")
        ),
        is_exact,
    )

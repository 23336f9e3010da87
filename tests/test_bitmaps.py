"""Test that joins filtered by a key bitmap return the same rows as plain joins."""

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import row_multiset, make_df
from tillhouse.operators import bitmaps, joins

IDS = [
    None,
    -(2**63),
    -513,
    -512,
    -1,
    0,
    1,
    1,
    63,
    64,
    65,
    511,
    512,
    2**40,
    2**63 - 1,
    *range(1_000, 1_600),
]
JOINS = {
    "left_semi": joins.with_keys,
    "left_anti": joins.without_keys,
    "left": joins.with_batch,
}


@pytest.fixture(autouse=True)
def nothing_fits(monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)


@pytest.mark.parametrize("blocks", [bitmaps.MAX_BLOCKS, 1])
@pytest.mark.parametrize("key", [["id"], ["id", "block"]])
def test_null_duplicate_and_extreme_keys_match_plain_join_even_with_saturated_bitmap(
    monkeypatch, key, blocks
):
    monkeypatch.setattr(bitmaps, "MAX_BLOCKS", blocks)
    rows = [(row_id, text) for row_id in IDS for text in ("a", "", None)]
    table = make_df("id bigint, block string", rows)
    batch = make_df("id bigint, block string", rows[::5] * 2).select(
        *key, lit(7).alias("value")
    )
    for how, join in JOINS.items():
        assert row_multiset(join(table, batch, key)) == row_multiset(
            table.join(batch, key, how)
        )


def test_bitmap_has_few_false_positives_regardless_of_key_type(spark, monkeypatch):
    monkeypatch.setattr(bitmaps, "MAX_BLOCKS", 32)
    table = spark.range(100_000)
    candidates, unmatched, is_exact = joins.split_by_keys(
        table, table.filter("id % 100 = 0").select(col("id").cast("int")), ["id"]
    )
    assert not is_exact
    assert candidates.filter("id % 100 = 0").count() == 1_000
    assert 100_000 - unmatched.count() == candidates.count() < 1_500

"""Hash bucketing of orders and customers, so that a batch can look them up by key without a full scan.

A bucket is a Parquet directory holding one hash range, sorted and written in small pages. A batch's hashes are pushed
down as scan filters, so a lookup opens one bucket per key and reads one page of it, regardless of the bucket count.
With modulo instead of range bucketing, every key would fall within some page's min/max range in every opened bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    flatten,
    isnotnull,
    lit,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.functions import col

from tillhouse.functions.columns import named
from tillhouse.functions.numbers import MONEY_SUM, integer_divide
from tillhouse.operators.events import ORDER_KEY
from tillhouse.operators.joins import (
    collect_pushdown_values,
    prune_partitions,
    pushdown_isin,
    skew_aware_join,
    with_keys,
)
from tillhouse.sources.schemas import KEY_BUCKET, KEY_HASH

_HASH_BITS = 62


def _bucket_width(num_buckets: int) -> int:
    return 2**_HASH_BITS // num_buckets + 1


def with_hash_bucket(df: DataFrame, key_cols: list[str], num_buckets: int) -> DataFrame:
    """Add the hash of each row's ``key_cols`` and the bucket it falls in."""
    key_hash = shiftrightunsigned(xxhash64(*key_cols), 64 - _HASH_BITS)
    return df.withColumns(
        {
            KEY_HASH: key_hash,
            KEY_BUCKET: integer_divide(key_hash, _bucket_width(num_buckets)),
        }
    )


def fetch(
    table: DataFrame, batch: DataFrame, key_cols: list[str], num_buckets: int
) -> DataFrame:
    """Return the rows of a hash-bucketed table whose key occurs in the batch. A large batch reads its buckets in full."""
    keys = with_hash_bucket(
        batch.select(
            *(col(name).cast(table.schema[name].dataType) for name in key_cols)
        ),
        key_cols,
        num_buckets,
    )
    if (hashes := collect_pushdown_values(keys, KEY_HASH)) is None:
        table = prune_partitions(table, keys.select(KEY_BUCKET))
    else:
        bucket_ids = {key_hash // _bucket_width(num_buckets) for key_hash in hashes}
        table = table.filter(
            col(KEY_BUCKET).isin(bucket_ids) & pushdown_isin(KEY_HASH, hashes)
        )
    return with_keys(table, keys, key_cols).drop(KEY_HASH, KEY_BUCKET)


def look_up_order_summaries(
    keys: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one row per distinct key, with a ``found`` flag and the order's summary. ``orders`` must have nested items."""
    item_metrics = named(
        item_rows=size("items").cast("bigint"),
        item_total=aggregate(
            "items.total",
            lit(0).cast(MONEY_SUM),
            lambda acc, x: (acc + zeroifnull(x)).cast(MONEY_SUM),
        ),
        addon_rows=size(flatten(array_compact("items.addons"))).cast("bigint"),
    )
    summary = struct(
        "order_id",
        "status",
        "total",
        "created_at",
        "completed_at",
        "customer_name",
        *item_metrics,
    )
    enriched_orders = skew_aware_join(
        orders,
        customers.select("customer_id", "customer_name"),
        ["customer_id"],
        spread_by="order_id",
    )
    summaries = (
        enriched_orders.withColumn("items", coalesce("items", array()))
        .groupBy(*ORDER_KEY)
        .agg(F.min(summary).alias("card"))
    )
    lookup_keys = keys.select(*ORDER_KEY).distinct()
    return lookup_keys.join(summaries, ORDER_KEY, "left").select(
        *ORDER_KEY, isnotnull("card").alias("found"), "card.*"
    )

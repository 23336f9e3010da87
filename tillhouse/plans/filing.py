"""Build and maintain copies of the order and customer tables, bucketed by key.

The fact tables are partitioned by time for reporting, so a key lookup requires a full scan. Once the bucketed
copies exist, loads use them to look up orders and update them in the same commit. Any other change to the
fact tables leaves a copy stale, and the next cycle or lookup refreshes it before use.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import md5, struct, to_json

from tillhouse.operators import buckets, order_merge
from tillhouse.operators.events import ORDER_KEY
from tillhouse.operators.joins import estimate_size_bytes
from tillhouse.operators.numbering import FACT_ID_COLUMNS, highest_ids
from tillhouse.sources import files
from tillhouse.sources.schemas import KEY_HASH, PARTITION_COLUMNS
from tillhouse.sources.warehouse import Commit, Warehouse

ROWS_PER_BUCKET = 500_000
# Below this size, scanning the orders table is cheaper than maintaining a bucketed copy.
MIN_BYTES_TO_FILE = 128 * 2**20
# Event files of at least this size are a backlog: they reference too many orders for page-level point lookups.
BACKLOG_BYTES = 2**20

_EXACT_TIMES = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timeZone": "UTC"}


def _table_version(tables: Warehouse, name: str) -> int:
    """Return a table version that increases when input files are added, and by one with each commit."""
    path = f"{tables.folder}/{name}.parquet"
    manifest_entry = tables.manifest.tables.get(name)
    if files.exists(tables.spark, path):
        base_version = files.size_in_bytes(tables.spark, path)
    else:
        base_version = _table_version(tables.seed, name) if tables.seed else 0
    return base_version + (manifest_entry.revision if manifest_entry else 0)


class BucketedCopy(NamedTuple):
    """A table ``name`` derived from ``sources`` by ``build``, unique on ``identity`` and bucketed by ``key``."""

    name: str
    key: list[str]
    identity: str
    sources: tuple[str, ...]
    build: Callable[..., DataFrame]

    def _sources_stamp(self, tables: Warehouse) -> int:
        return sum(_table_version(tables, name) for name in self.sources)

    def _buckets(self, tables: Warehouse) -> int:
        return tables.manifest.marks.get(f"{self.name} buckets", 0)

    def _laid_out(self, rows: DataFrame, num_buckets: int) -> DataFrame:
        return buckets.with_hash_bucket(
            rows.drop(*PARTITION_COLUMNS), self.key, num_buckets
        )

    def is_current(self, tables: Warehouse) -> bool:
        """Return whether the copy exists and is up to date with its source tables."""
        return self.name in tables.manifest.marks and tables.manifest.marks[
            self.name
        ] == self._sources_stamp(tables)

    def fetch(self, tables: Warehouse, batch: DataFrame) -> DataFrame:
        """Return the rows whose key appears in ``batch``."""
        return buckets.fetch(tables[self.name], batch, self.key, self._buckets(tables))

    def follow(self, commit: Commit, changed: DataFrame) -> None:
        """Upsert changed rows into an up-to-date copy. The commit must write to each source table exactly once."""
        tables = commit.warehouse
        commit.upsert(
            self.name,
            self._laid_out(changed, self._buckets(tables)),
            [KEY_HASH, self.identity],
        )
        commit.marks[self.name] = self._sources_stamp(tables) + len(self.sources)

    def refresh(self, commit: Commit, rows_per_bucket: int) -> None:
        """Sync changed rows from the sources, or rebuild the copy if it needs more than twice as many buckets."""
        tables = commit.warehouse
        source_df = self.build(*tables.read(*self.sources))
        num_buckets = self._buckets(tables)
        commit.marks[self.name] = self._sources_stamp(tables)
        if (
            required_buckets := math.ceil(
                max(tables[self.sources[0]].count(), 1) / rows_per_bucket
            )
        ) > 2 * num_buckets:
            commit.marks[f"{self.name} buckets"] = required_buckets
            commit.replace(self.name, self._laid_out(source_df, required_buckets))
            return
        source_df = self._laid_out(source_df, num_buckets)
        target_df = tables[self.name]
        merge_key = [KEY_HASH, self.identity]

        def with_row_hash(df: DataFrame) -> DataFrame:
            # to_json omits nulls, so a missing column and a null value produce the same hash.
            return df.withColumn(
                "digest", md5(to_json(struct(*sorted(df.columns)), _EXACT_TIMES))
            )

        changed_df = (
            with_row_hash(source_df)
            .join(with_row_hash(target_df), [self.identity, "digest"], "left_anti")
            .drop("digest")
        )
        commit.upsert(
            self.name,
            changed_df,
            merge_key,
            cleared=target_df.join(source_df, merge_key, "left_anti"),
        )


ORDERS = BucketedCopy(
    "orders_by_key",
    ORDER_KEY,
    "order_id",
    ("food_orders", "order_items"),
    order_merge.with_items,
)
DINERS = BucketedCopy(
    "diners_by_id", ["customer_id"], "customer_id", ("diners",), lambda diners: diners
)


def refresh_bucketed_copies(
    tables: Warehouse, rows_per_bucket: int = ROWS_PER_BUCKET
) -> None:
    """Create missing bucketed copies and refresh stale ones."""
    if stale_copies := [
        copy for copy in (ORDERS, DINERS) if not copy.is_current(tables)
    ]:
        with tables.commit() as commit:
            for copy in stale_copies:
                copy.refresh(commit, rows_per_bucket)
            # Record the ID high-water marks now, so even the first load avoids scanning for them.
            high_water_marks = {
                name: tables.manifest.marks.get(name, 0) for name in FACT_ID_COLUMNS
            }
            commit.marks.update(
                highest_ids(
                    high_water_marks, *tables.read(*ORDERS.sources, *DINERS.sources)
                ).asDict()
            )


def prepare_for_cycle(tables: Warehouse, waiting: Callable[[], DataFrame]) -> None:
    """Refresh the bucketed copies before an incremental load, creating them if the orders table is large enough.

    A backlog would read an entire copy, which costs more than scanning the fact tables. The copies are therefore
    created only when ``waiting`` returns a small batch. After that, every load keeps them up to date.
    """
    if ORDERS.name in tables.manifest.tables or (
        estimate_size_bytes(tables["food_orders"]) >= MIN_BYTES_TO_FILE
        and 0 < estimate_size_bytes(waiting()) < BACKLOG_BYTES
    ):
        refresh_bucketed_copies(tables)

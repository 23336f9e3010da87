"""A folder of Parquet tables with atomic multi-table commits and safe job retries.

Input tables are stored at ``<folder>/<table>.parquet``. Jobs never overwrite data: they write full
snapshots, or patches of changed rows, to new ``<folder>/<table>/commit=<id>`` folders, and then
register those in one small manifest. Readers see the previous tables until the manifest appears,
so a job can be interrupted at any point. Incremental writes never rewrite unchanged rows; that is
left to compaction, which may run concurrently.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from tillhouse.operators.joins import estimate_size_bytes, without_keys
from tillhouse.sources import files, schemas

CONCURRENT_WRITES = 8
# Below this size, shuffling all patches is faster than filtering out their superseded rows.
MIN_BYTES_TO_SIFT = 2**20

# Tombstone flag: marks patch rows that only delete the stored rows with the same key.
_DELETED = "_deleted"
# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_log = logging.getLogger(__name__)


class ConcurrentModificationError(RuntimeError):
    """Another job changed a table while this one was writing it. The job is safe to retry."""


@dataclass(frozen=True)
class Table:
    """Table metadata: the folders of the base snapshot and of the patches written since.

    Without a ``base``, the patches apply to the input table. ``revision`` counts data changes.
    """

    columns: dict[str, str]
    base: list[str] | None = None
    key: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    revision: int = 0


_UNPUBLISHED = Table({})


@dataclass(frozen=True)
class Manifest:
    """The published tables and their associated high-water ``marks``, such as a stream's last batch."""

    version: int = 0
    seed: str | None = None
    tables: dict[str, Table] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Manifest:
        """Load a manifest from a JSON file."""
        data = json.loads(files.read_bytes(spark, path))
        return cls(
            **data
            | {
                "tables": {
                    name: Table(**table) for name, table in data["tables"].items()
                }
            }
        )


class Warehouse:
    """The tables in ``folder``, layered over those in the read-only ``seed`` folder."""

    def __init__(
        self, spark: SparkSession, folder: str, seed: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = files.qualify_path(spark, str(folder))
        latest_path = files.last_glob_match(spark, f"{self.folder}/_commits/*.json")
        self.manifest = Manifest.load(spark, latest_path) if latest_path else Manifest()
        self._opened: dict[str, DataFrame | None] = {}

        seed = seed and files.qualify_path(spark, str(seed))
        if seed in (None, self.folder):
            seed = self.manifest.seed
        elif self.manifest.seed not in (None, seed):
            raise ValueError(
                f"{self.folder} builds on the tables in {self.manifest.seed}, not on those in {seed}"
            )
        self.seed = Warehouse(spark, seed) if seed else None

    @classmethod
    def for_job(cls, spark: SparkSession, source: str, target: str | None) -> Warehouse:
        """Open a job's output warehouse in ``target`` or a scratch folder, seeded from ``source``."""
        return cls(spark, target or files.create_scratch_folder(spark), seed=source)

    def refresh(self) -> None:
        """Pick up commits and input data that other jobs have added since this warehouse was opened."""
        self._move_to(self._newest_manifest())
        if self.seed:
            self.seed.refresh()

    def delivered_path(self, name: str) -> str:
        """Return the path of a plain Parquet input table, falling back to the seed."""
        path = f"{self.folder}/{name}.parquet"
        return (
            self.seed.delivered_path(name)
            if self.seed and not files.exists(self.spark, path)
            else path
        )

    def find(self, name: str) -> DataFrame | None:
        """Return the current rows of a table, or None if it does not exist."""
        if name not in self._opened:
            table = self.manifest.tables.get(name)
            self._opened[name] = (
                self.rows_of(name, table) if table else self.original(name)
            )
        return self._opened[name]

    def __getitem__(self, name: str) -> DataFrame:
        rows = self.find(name)
        if rows is None:
            raise FileNotFoundError(
                f"table {name!r} is neither published nor at {self.delivered_path(name)}"
            )
        return rows

    def read(self, *names: str) -> list[DataFrame]:
        """Return the named tables in the order given."""
        return [self[name] for name in names]

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Collect table changes and publish them atomically if the block and every write succeed."""
        with files.temporary_folder(self.spark) as staging_folder, ThreadPoolExecutor(
            CONCURRENT_WRITES
        ) as pool:
            commit = Commit(self, staging_folder, pool)
            yield commit
        self._publish(commit)

    def publish(self, **tables: DataFrame) -> None:
        """Replace the named tables in one commit."""
        with self.commit() as commit:
            for name, rows in tables.items():
                commit.replace(name, rows)

    def rows_of(self, name: str, table: Table) -> DataFrame:
        """Merge a table's base and patches on read, taking each patched key from its latest patch."""
        if table.base is None:
            base_df = self.original(name)
            partition_exprs = schemas.partition_columns(name)
            missing_columns = {
                column: dtype
                for column, dtype in table.columns.items()
                if column not in base_df.columns
            }
            base_df = base_df.withColumns(
                {
                    c: partition_exprs.get(c, lit(None).cast(dtype))
                    for c, dtype in missing_columns.items()
                }
            )
        else:
            base_df = self.read_folders(name, table, table.base)
        if not table.patches:
            return base_df.select(*table.columns)
        patches = self.read_folders(name, table, table.patches)
        unchanged_df = (
            without_keys(base_df, patches, table.key)
            if table.key and table.base != []
            else base_df
        )
        if table.key and len(table.patches) > 1:
            patches = self._newest_rows(name, table, patches)
        return unchanged_df.select(*table.columns).union(
            patches.filter(~col(_DELETED)).select(*table.columns)
        )

    def _newest_rows(self, name: str, table: Table, patches: DataFrame) -> DataFrame:
        """Return each key's rows from its latest patch.

        The first patch may hold a large backlog, so only its keys that were patched again are shuffled.
        """

        def get_latest_per_key(rows: DataFrame) -> DataFrame:
            latest_commits_df = rows.groupBy(*table.key).agg(
                F.max("commit").alias("commit")
            )
            return rows.join(latest_commits_df, [*table.key, "commit"], "left_semi")

        if estimate_size_bytes(patches) < MIN_BYTES_TO_SIFT:
            return get_latest_per_key(patches)
        first_df, later_df = (
            self.read_folders(name, table, folders)
            for folders in (table.patches[:1], table.patches[1:])
        )
        return without_keys(first_df, later_df, table.key).unionByName(
            get_latest_per_key(later_df) if table.patches[2:] else later_df
        )

    def read_folders(
        self, name: str, table: Table, folders: Sequence[str]
    ) -> DataFrame:
        """Read the Parquet files in the given folders of a table."""
        columns = table.columns | {_DELETED: "boolean", "commit": "string"}
        schema = ", ".join(f"`{column}` {dtype}" for column, dtype in columns.items())
        root = f"{self.folder}/{name}"
        if not folders:
            return files.empty_table(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", root)
            .parquet(*(f"{root}/{f}" for f in folders))
        )

    def original(self, name: str) -> DataFrame | None:
        """Read the unmodified input table, falling back to the seed. Add-ons are flattened from ``order_items``."""
        source_table = "order_items" if name == "order_addons" else name
        path = f"{self.folder}/{source_table}.parquet"
        if source_table not in schemas.TABLE_SCHEMAS or not files.exists(
            self.spark, path
        ):
            return self.seed.find(name) if self.seed else None
        rows = self.spark.read.schema(schemas.TABLE_SCHEMAS[source_table]).parquet(path)
        return rows if source_table == name else schemas.flatten_addons(rows)

    def _manifest_path(self, version: int) -> str:
        return f"{self.folder}/_commits/{version:010d}.json"

    def _newest_manifest(self) -> Manifest:
        """Return the latest manifest. Versions are contiguous, so a stream need not list its whole commit history."""
        version = self.manifest.version
        while files.exists(self.spark, self._manifest_path(version + 1)):
            version += 1
        if version == self.manifest.version:
            return self.manifest
        return Manifest.load(self.spark, self._manifest_path(version))

    def _move_to(self, manifest: Manifest) -> None:
        self.manifest, self._opened = manifest, {}

    def _publish(self, commit: Commit) -> None:
        """Publish the commit on top of the latest manifest, retrying if another job commits first."""
        while True:
            latest = self._newest_manifest()
            tables = commit.on_top_of(latest)
            seed = self.seed.folder if self.seed else None
            merged = Manifest(
                latest.version + 1,
                seed,
                latest.tables | tables,
                latest.marks | commit.marks,
            )
            if files.create_text_atomically(
                self.spark,
                self._manifest_path(merged.version),
                json.dumps(asdict(merged)),
            ):
                _log.info(
                    "published %s as version %d of %s",
                    ", ".join(tables),
                    merged.version,
                    self.folder,
                )
                self._move_to(merged)
                return


class Commit:
    """Pending changes to a warehouse, at most one per table. Writes run concurrently in the background."""

    def __init__(
        self, warehouse: Warehouse, staging_folder: str, pool: ThreadPoolExecutor
    ) -> None:
        self.warehouse = warehouse
        self.marks: dict[str, int] = {}
        self._folder = (
            f"commit={warehouse.manifest.version + 1:010d}-{uuid.uuid4().hex[:8]}"
        )
        self._staging = staging_folder
        self._pool = pool
        self._writes: dict[str, Future[Table]] = {}

    def meanwhile(self, action: Callable, *args: object) -> Future:
        """Submit a Spark action asynchronously in the caller's job group."""
        return self._pool.submit(
            inheritable_thread_target(self.warehouse.spark)(action), *args
        )

    def stage(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` to staging files that last until the commit ends.

        Unlike caching, this truncates the lineage, survives executor loss, and gives joins accurate size statistics.
        """
        folder = f"{self._staging}/{uuid.uuid4().hex}"
        files.add_parquet(rows, folder)
        return self.warehouse.spark.read.schema(rows.schema).parquet(folder)

    def replace(self, name: str, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``."""
        rows, revision = (
            rows.withColumns(schemas.partition_columns(name)),
            self._seen(name).revision + 1,
        )
        self._start(
            name,
            lambda: Table(
                dict(rows.dtypes), self._write_base(name, rows), revision=revision
            ),
        )

    def append(self, name: str, rows: DataFrame) -> None:
        """Append ``rows`` to the table."""
        self.upsert(name, rows, key=[])

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: list[str],
        cleared: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows``, replacing all existing rows with the same non-null ``key``.

        Existing rows whose keys are in ``cleared`` are also deleted, even if ``rows`` has no replacement for them.
        """
        existing_df = self.warehouse.find(name)
        snapshot = self._seen(name)
        if snapshot.patches and snapshot.key != key:
            raise ValueError(
                f"table {name!r} is patched by {snapshot.key}; compact it before patching it by {key}"
            )
        rows = rows.withColumns(schemas.partition_columns(name))
        columns, base = (
            (dict(rows.dtypes), [])
            if existing_df is None
            else (dict(existing_df.dtypes + rows.dtypes), snapshot.base)
        )
        patch_df = rows.withColumn(_DELETED, lit(False))
        if cleared is not None and existing_df is not None:
            patch_df = patch_df.unionByName(
                cleared.select(*key, lit(True).alias(_DELETED)),
                allowMissingColumns=True,
            )

        def write_patch() -> Table:
            # An empty partitioned write creates no folder, so there is no patch to register.
            new_patches = (
                [self._folder]
                if self._write_partitions(name, patch_df, _DELETED)
                else []
            )
            return Table(
                columns,
                base,
                key,
                [*snapshot.patches, *new_patches],
                snapshot.revision + 1,
            )

        self._start(name, write_patch)

    def compact(self, name: str) -> None:
        """Merge a table's patches into its base. Unaffected partitions are not rewritten."""
        snapshot, rows, unchanged_folders = self._seen(name), self.warehouse[name], []
        for column in schemas.partition_columns(name) if snapshot.base else ():
            base_df, patches = (
                self.warehouse.read_folders(name, snapshot, folders)
                for folders in (snapshot.base, snapshot.patches)
            )
            superseded_df, upserted_df = base_df.join(
                patches, snapshot.key, "left_semi"
            ), patches.filter(~col(_DELETED))
            affected_values = [
                value
                for (value,) in superseded_df.select(column)
                .union(upserted_df.select(column))
                .distinct()
                .collect()
            ]
            affected_partitions = {
                f"{column}={_NULL_PARTITION if value is None else value}"
                for value in affected_values
            }
            unchanged_folders = [
                folder
                for folder in snapshot.base
                if folder.partition("/")[2] not in affected_partitions
            ]
            rows = rows.filter(
                col(column).isin(affected_values)
                | (isnull(column) & lit(None in affected_values))
            )
        self._start(
            name,
            lambda: replace(
                snapshot,
                base=unchanged_folders + self._write_base(name, rows),
                patches=[],
            ),
        )

    def written(self, name: str) -> DataFrame:
        """Wait for a table's pending write and read the table as it will be published."""
        return self.warehouse.rows_of(name, self._writes[name].result())

    def new_rows(self, name: str) -> DataFrame:
        """Wait for a table's pending write and return only the rows written by this commit."""
        table = self._writes[name].result()
        commit_folders = [
            folder
            for folder in (*(table.base or ()), *table.patches)
            if folder.startswith(self._folder)
        ]
        rows = self.warehouse.read_folders(name, table, commit_folders)
        return rows.filter(~col(_DELETED).eqNullSafe(True)).select(*table.columns)

    def on_top_of(self, latest_manifest: Manifest) -> dict[str, Table]:
        """Wait for all writes and return their table metadata, rebased onto the latest manifest.

        A patch and a compaction of the same table can commit concurrently; any other combination is a conflict.
        """
        tables = {}
        for name, future in self._writes.items():
            snapshot = self._seen(name)
            ours = future.result()
            theirs = latest_manifest.tables.get(name, _UNPUBLISHED)
            compacted, patched = (
                (ours, theirs) if ours.revision == snapshot.revision else (theirs, ours)
            )
            if theirs == snapshot:
                tables[name] = ours
            elif (
                compacted.revision == snapshot.revision
                and patched.patches[: len(snapshot.patches)] == snapshot.patches
            ):
                tables[name] = replace(
                    patched,
                    base=compacted.base,
                    patches=patched.patches[len(snapshot.patches) :],
                )
            else:
                raise ConcurrentModificationError(
                    f"table {name!r} in {self.warehouse.folder} changed during this job"
                )
        return tables

    def _seen(self, name: str) -> Table:
        return self.warehouse.manifest.tables.get(name, _UNPUBLISHED)

    def _start(self, name: str, write_fn: Callable[[], Table]) -> None:
        if name in self._writes:
            raise ValueError(f"table {name!r} is changed twice in one commit")
        self._writes[name] = self.meanwhile(write_fn)

    def _write_partitions(
        self, name: str, rows: DataFrame, partition_column: str
    ) -> list[str]:
        folder = f"{self.warehouse.folder}/{name}/{self._folder}"
        files.add_parquet(rows, folder, [partition_column])
        return [
            f"{self._folder}/{partition}"
            for partition in files.list_partitions(self.warehouse.spark, folder)
        ]

    def _write_base(self, name: str, rows: DataFrame) -> list[str]:
        if partition_columns := list(schemas.partition_columns(name)):
            # Rebalance to avoid small files and to split skewed partitions.
            return self._write_partitions(
                name, rows.hint("rebalance", *partition_columns), *partition_columns
            )
        files.add_parquet(rows, f"{self.warehouse.folder}/{name}/{self._folder}")
        return [self._folder]

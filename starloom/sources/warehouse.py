"""Table storage with atomic multi-table commits.

Spark's overwrite mode deletes existing data before computing the new data, so a failed job destroys the table.
Instead, every write here goes to a new Parquet folder, and a small versioned manifest lists each table's folders.
Published files are never modified or deleted, so a reader sees a consistent snapshot of the star schema for as long
as it runs.
"""

from __future__ import annotations

import json
import logging
import math
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.concurrency import map_concurrently
from starloom.errors import WarehouseError
from starloom.retries import with_retry
from starloom.sources.filesystem import Folder
from starloom.sources.scratch import scratch_path, write_counted

log = logging.getLogger(__name__)

CATALOG_PREFIX = "catalog:"
FIXED_PREFIX = "fixed:"

# Beyond this many appended folders the small ones are compacted, so that streaming tables stay fast to open.
MAX_APPENDED_FOLDERS = 32
_FILE_BYTES = 128 * 2**20
# The marker file identifies a fixed-path warehouse; the origin file in each fixed path lists its source folders.
_FIXED_MARKER = "_fixed_paths"
_ORIGIN_FILE = "_origin"


@dataclass(frozen=True)
class StoredTable:
    """A table's schema and data folders. In a partitioned table, each folder belongs to a single partition."""

    schema: dict
    folders: list[str]
    partition_by: str | None = None


@dataclass(frozen=True)
class Manifest:
    """A published warehouse version: its tables and the progress markers of the jobs that load them."""

    version: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)


class Warehouse:
    """Versioned tables stored in a folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = Folder(spark, location)
        self._known = Manifest()

    def read(self, table: str) -> DataFrame:
        """Read the latest published version of a table. Use `snapshot` for consistent reads across tables."""
        return self.snapshot()[table]

    def snapshot(self) -> Snapshot:
        """Return a snapshot of all published tables, isolated from later changes."""
        return Snapshot(self, self._latest())

    @contextmanager
    def change(self) -> Iterator[StagedChange]:
        """Stage writes in a ``with`` block and publish them atomically if it exits without an error."""
        base = self._latest()
        change = StagedChange(self, base)
        yield change
        if change.staged or change.marks:
            self._publish(base, change)

    def replace(self, tables: Mapping[str, DataFrame]) -> Snapshot:
        """Overwrite independent tables, publish them atomically and return the new snapshot."""
        with self.change() as change:
            change.replace_all(tables)
        return self.snapshot()

    def superseded_folders(self) -> list[str]:
        """List unreferenced folders, which a retention job can delete once no reader or writer needs them."""
        used = {
            "/".join(folder.split("/")[:3])
            for table in self._latest().tables.values()
            for folder in table.folders
        }
        tables = self.root.children("tables")
        all_folders = (
            f"tables/{table}/{name}"
            for table in tables
            for name in self.root.children(f"tables/{table}")
        )
        return [self.root.path(folder) for folder in all_folders if folder not in used]

    def foreign_table(self, table: str) -> DataFrame | None:
        """Read plain Parquet written by another tool at ``table`` or ``table.parquet``, or return None if missing."""
        name = next(filter(self.root.exists, (table, f"{table}.parquet")), None)
        return self.spark.read.parquet(self.root.path(name)) if name else None

    def _latest(self) -> Manifest:
        manifest = self._known
        version, step = manifest.version, 1
        while step:
            if self.root.exists(_manifest_file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != manifest.version:
            content = json.loads(self.root.read_text(_manifest_file(version)))
            tables = {
                name: StoredTable(**table) for name, table in content["tables"].items()
            }
            self._known = manifest = Manifest(version, tables, content["marks"])
        return manifest

    def _publish(self, base: Manifest, change: StagedChange) -> None:
        """Commit the next manifest version. Jobs may publish concurrently as long as they write different tables."""
        while True:
            latest = self._latest_uncontested(base, change)
            if self._claim(
                Manifest(
                    latest.version + 1,
                    latest.tables | change.staged,
                    latest.marks | change.marks,
                )
            ):
                return

    def _latest_uncontested(self, base: Manifest, change: StagedChange) -> Manifest:
        latest = self._latest()
        if conflicts := [
            table
            for table in change.staged
            if latest.tables.get(table) != base.tables.get(table)
        ]:
            raise WarehouseError(
                f"Another job changed {', '.join(conflicts)} in the meantime"
            )
        return latest

    def _claim(self, manifest: Manifest) -> bool:
        # A rename never overwrites a non-empty folder, so only one concurrent writer can commit each version.
        temp_folder = f"_versions/.draft-{uuid.uuid4().hex}"
        content = json.dumps(asdict(manifest))
        manifest_path = _manifest_file(manifest.version)
        self.root.write_text(f"{temp_folder}/manifest.json", content)
        self.root.rename(temp_folder, manifest_path.rpartition("/")[0])
        return self.root.read_text(manifest_path) == content


def _manifest_file(version: int) -> str:
    return f"_versions/{version:010d}/manifest.json"


def _new_table_folder(table: str) -> str:
    return f"tables/{table}/{uuid.uuid4().hex}"


def _basename(folder: str) -> str:
    return folder.rpartition("/")[2]


class Snapshot:
    """A point-in-time view of a warehouse's tables, indexed by name."""

    def __init__(self, warehouse: Warehouse, manifest: Manifest):
        self._warehouse = warehouse
        self._manifest = manifest

    def __getitem__(self, table: str) -> DataFrame:
        df = self.get(table)
        if df is None:
            raise WarehouseError(f"No table {table} in {self._warehouse.root.location}")
        return df

    def get(self, table: str) -> DataFrame | None:
        """Read a table, or return None if it does not exist."""
        metadata = self._stored(table)
        return (
            self._scan(metadata) if metadata else self._warehouse.foreign_table(table)
        )

    def partitions(self, table: str, values: Collection[int]) -> DataFrame | None:
        """Like `get`, but prune an integer-partitioned table to the given partitions. No other folder is opened."""
        if (metadata := self._stored(table)) is None:
            return None
        selected = {f"{metadata.partition_by}={value}" for value in values}
        return self._scan(
            replace(
                metadata,
                folders=[
                    name for name in metadata.folders if _basename(name) in selected
                ],
            )
        )

    def locations(self) -> dict[str, list[str]]:
        """Return each published table's Parquet folders, for tools that read them without this library."""
        tables = sorted(self._manifest.tables.items())
        return {
            table: list(map(self._warehouse.root.path, metadata.folders))
            for table, metadata in tables
        }

    def mark(self, name: str, default: int) -> int:
        """Return the published value of a progress marker, or ``default`` if it is not set."""
        return self._manifest.marks.get(name, default)

    def _stored(self, table: str) -> StoredTable | None:
        return self._manifest.tables.get(table)

    def _scan(self, metadata: StoredTable) -> DataFrame:
        spark = self._warehouse.spark
        schema = StructType.fromJson(metadata.schema)
        paths = [self._warehouse.root.path(folder) for folder in metadata.folders]
        if not (metadata.partition_by and paths):
            return spark.read.schema(schema).parquet(*paths)
        by_base: dict[str, list[str]] = {}
        for path in paths:
            by_base.setdefault(path.rpartition("/")[0], []).append(path)
        scans = (
            spark.read.schema(schema).option("basePath", base).parquet(*parts)
            for base, parts in by_base.items()
        )
        return reduce(DataFrame.unionByName, scans).select(*schema.names)


class StagedChange(Snapshot):
    """A set of unpublished writes. Reads through this object include the staged data."""

    def __init__(self, warehouse: Warehouse, manifest: Manifest):
        super().__init__(warehouse, manifest)
        self.staged: dict[str, StoredTable] = {}
        self.marks: dict[str, int] = {}

    def replace(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> int:
        """Stage a full overwrite of the table and return the number of rows written."""
        self.staged[table], row_count = self._write(table, df, partition_by)
        return row_count

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Stage overwrites of several independent tables concurrently."""
        map_concurrently(
            self._warehouse.spark,
            lambda table: self.replace(table, tables[table]),
            tables,
        )

    def append(self, table: str, df: DataFrame, partition_by: str | None = None) -> int:
        """Stage an append and return the number of rows added. ``partition_by`` applies only to a new table."""
        metadata = self._own(table)
        if metadata is None:
            return self.replace(table, df, partition_by)
        added, row_count = self._write(
            table, _align_to_schema(df, metadata), metadata.partition_by
        )
        if row_count:
            self.staged[table] = self._compacted(
                table, replace(metadata, folders=metadata.folders + added.folders)
            )
        return row_count

    def replace_partitions(self, table: str, df: DataFrame) -> None:
        """Stage a dynamic partition overwrite. Partitions with no rows in ``df`` are left untouched."""
        metadata = self._stored(table)
        if metadata is None or metadata.partition_by is None:
            raise WarehouseError(f"{table} is not a partitioned table")
        added, _ = self._write(
            table, _align_to_schema(df, metadata), metadata.partition_by
        )
        replaced_partitions = set(map(_basename, added.folders))
        unchanged_folders = [
            folder
            for folder in metadata.folders
            if _basename(folder) not in replaced_partitions
        ]
        self.staged[table] = replace(
            metadata, folders=unchanged_folders + added.folders
        )

    def replace_rows(self, table: str, df: DataFrame, key: str) -> None:
        """Stage an upsert of ``df`` on ``key``, rewriting only the folders that contain matching rows."""
        metadata = self._own(table)
        if metadata is None or metadata.partition_by:
            raise WarehouseError(f"{table} is not an unpartitioned table")
        keys_df = self._scan(metadata).select(
            key, F.element_at(F.split("_metadata.file_path", "/"), -2).alias("_folder")
        )
        names = {
            name
            for (name,) in keys_df.join(df, key, "left_semi")
            .select("_folder")
            .distinct()
            .collect()
        }
        affected = replace(
            metadata,
            folders=[
                folder for folder in metadata.folders if _basename(folder) in names
            ],
        )
        self.staged[table] = replace(
            metadata, folders=[f for f in metadata.folders if f not in affected.folders]
        )
        self.append(
            table, self._scan(affected).join(df, key, "left_anti").unionByName(df)
        )

    def _stored(self, table: str) -> StoredTable | None:
        return self.staged.get(table) or super()._stored(table)

    def _own(self, table: str) -> StoredTable | None:
        """Return the table's metadata, first staging a copy of the table if another tool wrote it."""
        if (
            self._stored(table) is None
            and (foreign_df := self._warehouse.foreign_table(table)) is not None
        ):
            self.replace(table, foreign_df)
        return self._stored(table)

    def _compacted(self, table: str, metadata: StoredTable) -> StoredTable:
        """Compact the table, or each of its partitions, if it has too many folders, and return the new metadata."""
        by_partition: dict[str, list[str]] = {}
        for folder in metadata.folders:
            by_partition.setdefault(
                _basename(folder) if metadata.partition_by else "", []
            ).append(folder)
        compacted = (
            self._merged(table, replace(metadata, folders=folders))
            for folders in by_partition.values()
        )
        return replace(
            metadata, folders=[folder for folders in compacted for folder in folders]
        )

    def _merged(self, table: str, part: StoredTable) -> list[str]:
        """Compact the latest folders if needed, skipping leading ones that are larger than all later ones combined."""
        if len(part.folders) <= MAX_APPENDED_FOLDERS:
            return part.folders
        sizes = [self._warehouse.root.size(folder) for folder in part.folders]
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), None
        )
        if start is None:
            return part.folders
        df = self._scan(replace(part, folders=part.folders[start:]))
        compacted, _ = self._write(
            table,
            df.coalesce(math.ceil(sum(sizes[start:]) / _FILE_BYTES)),
            part.partition_by,
        )
        return part.folders[:start] + compacted.folders

    def _write(
        self, table: str, df: DataFrame, partition_by: str | None
    ) -> tuple[StoredTable, int]:
        root = self._warehouse.root
        folder = _new_table_folder(table)
        if partition_by is None:
            return StoredTable(df.schema.jsonValue(), [folder]), write_counted(
                df, root.path(folder)
            )
        # Rebalancing writes one file per small partition and splits skewed partitions across multiple tasks.
        row_count = write_counted(
            df.hint("rebalance", partition_by), root.path(folder), partition_by
        )
        partitions = [
            f"{folder}/{name}" for name in root.children(folder) if "=" in name
        ]
        return StoredTable(df.schema.jsonValue(), partitions, partition_by), row_count


def _align_to_schema(df: DataFrame, metadata: StoredTable) -> DataFrame:
    """Align ``df`` with the stored table's column order, name casing and data types."""
    schema = StructType.fromJson(metadata.schema)
    if df.schema.simpleString() == schema.simpleString():
        return df
    return df.select(
        *(
            F.col(column.name).cast(column.dataType).alias(column.name)
            for column in schema
        )
    )


class CatalogWarehouse(Warehouse):
    """A warehouse that registers its tables in a session catalog database so they can be queried with SQL.

    Tables are external Parquet tables whose locations are updated once a change is fully written. This moves no data,
    but takes one catalog call per table; `snapshot` stays consistent even between those calls. A failed call is
    retried once. If it fails again, all table locations are rolled back and nothing is published.
    """

    def __init__(self, spark: SparkSession, database: str):
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
        super().__init__(
            spark,
            unquote(spark.catalog.getDatabase(database).locationUri)
            + "/starloom.store",
        )
        self.database = database

    def foreign_table(self, table: str) -> DataFrame | None:
        """Read a catalog table, such as one created by another tool, or return None if it does not exist."""
        name = self._qualified(table)
        return self.spark.table(name) if self.spark.catalog.tableExists(name) else None

    def _publish(self, base: Manifest, change: StagedChange) -> None:
        catalog = self.spark.catalog
        for table, metadata in list(change.staged.items()):
            name = self._qualified(table)
            if (
                catalog.tableExists(name)
                and catalog.getTable(name).tableType != "EXTERNAL"
            ):
                raise WarehouseError(
                    f"{name} is not an external table; replacing it would destroy its data"
                )
            if metadata.partition_by or len(metadata.folders) != 1:
                change.replace(table, change[table])
        self._latest_uncontested(base, change)
        rollbacks = {}
        try:
            for table, metadata in change.staged.items():
                rollbacks[table] = self._restoration(table, base)
                with_retry(
                    partial(self._repoint, table, metadata, base.tables.get(table)),
                    f"Repointing {table}",
                )
            super()._publish(base, change)
        except BaseException:
            for table, rollback in rollbacks.items():
                try:
                    with_retry(rollback, f"Restoring {table}")
                except Exception:
                    log.exception(
                        "%s could not be restored; publish it again",
                        self._qualified(table),
                    )
            raise

    def _restoration(self, table: str, base: Manifest) -> Callable[[], None]:
        """Return a callback that rolls a catalog table back to its published location or its original definition."""
        name = self._qualified(table)
        catalog = self.spark.catalog
        statements = [f"DROP TABLE IF EXISTS {name}"]
        if table not in base.tables and catalog.tableExists(name):
            statements += self.spark.sql(f"SHOW CREATE TABLE {name}").first()
            if any(column.isPartition for column in catalog.listColumns(name)):
                statements.append(f"ALTER TABLE {name} RECOVER PARTITIONS")

        def rollback() -> None:
            if published := self._latest().tables.get(table):
                self._repoint(table, published, published)
            else:
                for statement in statements:
                    self.spark.sql(statement)

        return rollback

    def _repoint(
        self, table: str, metadata: StoredTable, previous_metadata: StoredTable | None
    ) -> None:
        name = self._qualified(table)
        location = self.root.path(metadata.folders[0])
        schema = StructType.fromJson(metadata.schema)
        catalog_df = self.foreign_table(table)
        if (
            previous_metadata
            and catalog_df is not None
            and catalog_df.schema.simpleString() == schema.simpleString()
        ):
            self.spark.sql(
                f"ALTER TABLE {name} SET LOCATION :location", {"location": location}
            )
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.spark.catalog.createTable(name, location, "parquet", schema)
        self.spark.catalog.refreshTable(name)

    def _qualified(self, table: str) -> str:
        return f"{self.database}.`{table}`"


class FixedPathWarehouse(Warehouse):
    """A file-based warehouse that also keeps each table as plain Parquet in ``current/TABLE`` for external tools.

    Changed tables are first copied to staging folders, so that existing snapshots stay valid. Once all copies are
    complete, each is renamed into place and the previous copy becomes a superseded folder. On failure, all renames are
    rolled back and nothing is published. If the job is killed between renames, the next load repairs every path.
    Concurrent writers are not supported.
    """

    @staticmethod
    def table_folder(table: str) -> str:
        """Return a table's fixed folder, relative to the warehouse root."""
        return f"current/{table}"

    def paths(self) -> dict[str, str]:
        """Return the fixed path of each published table."""
        return {
            table: self.root.path(self.table_folder(table))
            for table in sorted(self._latest().tables)
        }

    def _publish(self, base: Manifest, change: StagedChange) -> None:
        tables = self._latest_uncontested(base, change).tables | change.staged
        stale_tables = [
            table
            for table, metadata in tables.items()
            if self._origin(table) != metadata.folders
        ]

        def stage_copy(table: str) -> str:
            return with_retry(
                partial(self._copy, table, tables[table]), f"Copying {table}"
            )

        staging_folders = map_concurrently(self.spark, stage_copy, stale_tables)
        self.root.make_folder(self.table_folder(""))
        moves, completed_moves = [], []
        for table, staging_folder in zip(stale_tables, staging_folders):
            if self.root.exists(fixed_folder := self.table_folder(table)):
                moves.append((fixed_folder, _new_table_folder(table)))
            moves.append((staging_folder, fixed_folder))
        try:
            for source, target in moves:
                with_retry(partial(self._move, source, target), f"Moving {source}")
                completed_moves.append((source, target))
            if not self.root.exists(_FIXED_MARKER):
                self.root.write_text(_FIXED_MARKER, "")
            super()._publish(base, change)
        except BaseException:
            for source, target in reversed(completed_moves):
                with_retry(partial(self._move, target, source), f"Restoring {source}")
            raise

    def _origin(self, table: str) -> list[str] | None:
        """Return the folders that a table's fixed folder was copied from, or None if they are not recorded."""
        origin_file = f"{self.table_folder(table)}/{_ORIGIN_FILE}"
        return (
            json.loads(self.root.read_text(origin_file))
            if self.root.exists(origin_file)
            else None
        )

    def _copy(self, table: str, metadata: StoredTable) -> str:
        folder = _new_table_folder(table)
        Snapshot(self, Manifest(tables={table: metadata}))[table].write.parquet(
            self.root.path(folder)
        )
        self.root.write_text(f"{folder}/{_ORIGIN_FILE}", json.dumps(metadata.folders))
        return folder

    def _move(self, source: str, target: str) -> None:
        # A rename onto an existing folder would put the source inside it.
        if self.root.exists(target) or not self.root.rename(source, target):
            raise OSError(f"{self.root.path(source)} could not be moved to {target}")


def open_warehouse(spark: SparkSession, destination: str | Warehouse) -> Warehouse:
    """Open the warehouse at a folder path, or in a catalog database specified as ``catalog:DATABASE``.

    Once a folder has been loaded as ``fixed:FOLDER``, it keeps its tables at fixed paths, with or without the prefix.
    """
    if isinstance(destination, Warehouse):
        return destination
    if str(destination).startswith(CATALOG_PREFIX):
        return CatalogWarehouse(spark, destination.removeprefix(CATALOG_PREFIX))
    location = str(destination).removeprefix(FIXED_PREFIX)
    if str(destination).startswith(FIXED_PREFIX) or Folder(spark, location).exists(
        _FIXED_MARKER
    ):
        return FixedPathWarehouse(spark, location)
    return Warehouse(spark, location)


def scratch_warehouse(
    spark: SparkSession, tables: Mapping[str, DataFrame] | None = None
) -> Warehouse:
    """Create a temporary warehouse at a new `scratch_path`, optionally populated with ``tables``."""
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    if tables:
        warehouse.replace(tables)
    return warehouse


def scratch_table(table: str, df: DataFrame) -> DataFrame:
    """Publish ``df`` to a new scratch warehouse and read it back."""
    return scratch_warehouse(df.sparkSession).replace({table: df})[table]

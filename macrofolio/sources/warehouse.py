"""Versioned Parquet tables with atomic commits.

Every write goes to a new folder and becomes visible once it is committed to the table's journal::

    <root>/<table>/data-<id>/part-*.parquet
    <root>/<table>/_versions/00000001.json

An interrupted job therefore leaves the previous version readable, and a job can read the table it
is overwriting. The committed folders hold exactly the table's rows as plain Parquet that any engine
can read. Data from earlier runs is never deleted here; see :meth:`Warehouse.superseded`.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from macrofolio.sources.catalog import (
    register_external_table,
    create_or_replace_view,
    get_table_type,
)
from macrofolio.sources.files import (
    Journal,
    UniqueFolder,
    qualify_path,
    list_subfolders,
)
from macrofolio.sources.scratch import new_scratch_path

_PARTITION = "partition"


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one committed version of a table."""

    schema: dict
    folders: list[str]
    batch_id: int | None = None
    """The last committed micro-batch ID, for tables written by a streaming job."""
    databases: list[str] = field(default_factory=list)
    """Databases where the table is published as a view of the same name over these folders."""
    table_databases: list[str] = field(default_factory=list)
    """Databases where the table is published as an external table instead of a view."""


class Warehouse:
    """Manages tables under a root folder, by default a new one in the checkpoint directory.

    Writes with a ``batch_id`` are idempotent: batches that are already committed are skipped.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = qualify_path(spark, root or new_scratch_path(spark))
        self._written: list[tuple[str, UniqueFolder]] = []

    def write(
        self,
        name: str,
        df: DataFrame,
        batch_id: int | None = None,
        database: str | None = None,
    ) -> DataFrame:
        """Overwrite a table, optionally :meth:`publish` it, and return the stored data."""
        if not self._has_batch(name, batch_id):
            folders = [self._store(name, df)]
            self._commit(
                name, schema=df.schema.jsonValue(), folders=folders, batch_id=batch_id
            )
        self.publish(name, database)
        return self.read(name)

    def create(
        self, name: str, schema: StructType | str, batch_id: int | None = None
    ) -> None:
        """Create an empty table."""
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        self._commit(name, schema=schema.jsonValue(), folders=[], batch_id=batch_id)

    def ensure_columns(self, name: str, schema: StructType) -> None:
        """Create a table or add missing columns to it. New columns are null in existing rows."""
        if not self.exists(name):
            self.create(name, schema)
        current_schema = self._schema(name)
        if new_columns := [
            column for column in schema if column.name not in current_schema.names
        ]:
            self._commit(
                name,
                schema=StructType([*current_schema, *new_columns])
                .toNullable()
                .jsonValue(),
            )

    def append(self, name: str, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows to a table as a new data folder."""
        if not self._has_batch(name, batch_id):
            folder = self._store(name, df.select(self._schema(name).names))
            self._commit(
                name, folders=[*self.version(name).folders, folder], batch_id=batch_id
            )

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_expr: Column,
        partitions: Collection[object],
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the given ``partitions`` with ``df``, leaving other partitions unchanged.

        ``partition_expr`` must evaluate to a number or a date and be consistent across calls.
        """
        if self._has_batch(name, batch_id):
            return
        current_folders = self.version(name).folders
        if not all(f"/{_PARTITION}=" in folder for folder in current_folders):
            raise ValueError(f"{name} was not written by partition")
        output_df = df.select(
            *self._schema(name).names, partition_expr.alias(_PARTITION)
        )
        data_folder = self._store(
            name, output_df.hint("rebalance", _PARTITION), _PARTITION
        )
        new_folders = [
            f"{data_folder}/{part}"
            for part in list_subfolders(self.spark, f"{self.root}/{name}/{data_folder}")
        ]
        unchanged_folders = set(current_folders) - set(
            _filter_partition_folders(current_folders, partitions)
        )
        self._commit(
            name, folders=sorted([*unchanged_folders, *new_folders]), batch_id=batch_id
        )

    def compact(self, name: str) -> None:
        """Compact a table fragmented by many appends into a single data folder."""
        self._commit(name, folders=[self._store(name, self.read(name))])

    def publish(self, name: str, database: str | None) -> None:
        """Publish the table as a permanent view in a database. Later writes update the view."""
        if database is None:
            return
        version = self.version(name)
        if database not in version.databases + version.table_databases:
            self._commit(name, databases=[*version.databases, database])

    def publish_table(self, name: str, database: str) -> None:
        """Like :meth:`publish`, but register an external table that other engines can read.

        After this, the table only supports full overwrites.
        """
        if get_table_type(self.spark, database, name) == "MANAGED":
            raise ValueError(
                f"{database}.{name} is a managed table with data of its own"
            )
        version = self.version(name)
        self._commit(
            name,
            databases=[db for db in version.databases if db != database],
            table_databases=sorted({*version.table_databases, database}),
        )

    def read(
        self, name: str, partitions: Collection[object] | None = None
    ) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        version = self.version(name)
        folders = version.folders
        if partitions is not None:
            folders = _filter_partition_folders(folders, partitions)
        reader = self.spark.read.schema(StructType.fromJson(version.schema))
        return reader.parquet(*self._paths(name, folders))

    def exists(self, name: str) -> bool:
        """Return whether the table has at least one committed version."""
        return self.version_number(name) > 0

    def version_number(self, name: str) -> int:
        """Return the number of commits to the table."""
        return len(self._journal(name))

    def version(self, name: str) -> TableVersion:
        """Return the metadata for the table's current version."""
        record = self._journal(name).latest()
        if record is None:
            raise FileNotFoundError(f"no table {name} in {self.root}")
        return TableVersion(**record)

    def folders(self, name: str) -> list[str]:
        """Return the data folder paths of the current version."""
        return self._paths(name, self.version(name).folders)

    def superseded(self, name: str) -> list[str]:
        """List data folders unreferenced by the current version, for a retention job to delete."""
        unreferenced = set(
            list_subfolders(self.spark, f"{self.root}/{name}")
        ) - self._in_use(name)
        return self._paths(
            name,
            sorted(folder for folder in unreferenced if folder.startswith("data-")),
        )

    def discard_own_superseded(self) -> None:
        """Delete the folders written by this instance that are no longer referenced.

        Call only when no write is in progress. DataFrames backed by these folders become invalid.
        """
        for name, folder in list(self._written):
            if folder.name not in self._in_use(name):
                folder.remove()
                self._written.remove((name, folder))

    def _in_use(self, name: str) -> set[str]:
        folders = self.version(name).folders if self.exists(name) else []
        return {folder.partition("/")[0] for folder in folders}

    def _journal(self, name: str) -> Journal:
        return Journal(self.spark, f"{self.root}/{name}/_versions")

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self.version(name).schema)

    def _paths(self, name: str, folders: Sequence[str]) -> list[str]:
        return [f"{self.root}/{name}/{folder}" for folder in folders]

    def _has_batch(self, name: str, batch_id: int | None) -> bool:
        last_batch_id = None if batch_id is None else self.version(name).batch_id
        return last_batch_id is not None and batch_id <= last_batch_id

    def _store(
        self, name: str, df: DataFrame, partition_column: str | None = None
    ) -> str:
        prefix = f"data-{self.version_number(name) + 1:08d}"
        folder = UniqueFolder(self.spark, f"{self.root}/{name}", prefix)
        df.write.parquet(folder.path, partitionBy=partition_column)
        self._written.append((name, folder))
        return folder.name

    def _commit(self, name: str, **changes: object) -> None:
        journal = self._journal(name)
        version = replace(TableVersion(**(journal.latest() or changes)), **changes)
        if version.table_databases and len(version.folders) != 1:
            raise ValueError(
                f"{name} has to be written whole to serve as an external table"
            )
        journal.add(asdict(version))
        schema = StructType.fromJson(version.schema)
        table_path = f"{self.root}/{name}"
        for database in version.databases:
            create_or_replace_view(
                self.spark, database, name, schema, table_path, version.folders
            )
        for database in version.table_databases:
            register_external_table(
                self.spark, database, name, schema, f"{table_path}/{version.folders[0]}"
            )


def _filter_partition_folders(
    folders: Sequence[str], partitions: Collection[object]
) -> list[str]:
    partition_values = set(map(str, partitions))
    return [
        folder for folder in folders if folder.rpartition("=")[2] in partition_values
    ]

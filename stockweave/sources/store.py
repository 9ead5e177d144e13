"""Work tables stored as Parquet directories, with atomic commits.

Plain Parquet supports neither row updates nor safe overwrites during reads. Every write therefore
goes to a new directory, and a small manifest lists the directories of each table. A transaction
becomes visible when its manifest is published, along with the job's progress markers.
Deletes and updates are merge-on-read: they write only the affected keys, and reads filter out
older rows with those keys.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count_if, isnull, lit, struct, when
from pyspark.sql.types import StructField, StructType

from stockweave.operators.joins import semi_join
from stockweave.sources import files
from stockweave.sources.literals import create_empty_df
from stockweave.sources.manifests import Manifest, Manifests
from stockweave.sources.schemas import FLAG, LONG, validate_columns
from stockweave.sources.scratch import Counted, write_counted

# Tables with more directories than this are eligible for compaction.
MAX_FOLDERS = 32

# When set, collects the path of every new data directory.
folders_written: ContextVar[list[str]] = ContextVar("folders_written")

_TABLE, _MARK = "table ", "mark "
_WRITE_NO = "_write_no"
_DELETED = "_deleted"
_KEY = "_key"


@dataclass
class _TableMetadata:
    schema: dict[str, Any]
    folders: list[str] = field(default_factory=list)
    # Equality deletes: directories of keys that hide older rows, by comma-separated key columns.
    masks: dict[str, list[str]] = field(default_factory=dict)
    writes: int = 0

    def all_folders(self) -> set[str]:
        return set(self.folders).union(*self.masks.values())


class Store:
    """A directory of work tables. Each table allows one writer at a time and concurrent readers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = files.qualify_path(spark, str(path))
        self._manifests = Manifests(spark, f"{self.path}/manifests")

    def snapshot(self) -> Snapshot:
        """Return a snapshot of all tables as of the latest commit."""
        return Snapshot(self, self._manifests.latest())

    def read(self, table: str) -> DataFrame:
        """Read the current version of a table. Later commits do not affect the result."""
        return self.snapshot()[table]

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction and commit its writes atomically if the block exits without error."""
        base_manifest = self._manifests.latest()
        change = Transaction(self, base_manifest)
        yield change
        self._manifests.publish(base_manifest, change.entries(), change.entries_read)
        for callback in change.once_published:
            callback()

    def compact(self, tables: Iterable[str] | None = None) -> list[str]:
        """Compact the fragmented tables among ``tables`` (default: all) and return their names.

        The cost is proportional to table size, so writes never trigger compaction automatically.
        """
        with self.change() as change:
            fragmented_tables = [
                table
                for table in (change if tables is None else tables)
                if len(change.folders(table)) > MAX_FOLDERS
            ]
            for table in fragmented_tables:
                change.replace(table, change[table])
        return fragmented_tables

    def unused_folders(self, min_age: timedelta = timedelta(0)) -> list[str]:
        """List superseded or uncommitted writes at least ``min_age`` old, for external cleanup."""
        referenced = self.snapshot().folders()
        cutoff = time.time() - min_age.total_seconds()
        dir_names = files.children(self.spark, f"{self.path}/data")
        unused = [
            path
            for name in dir_names
            if (path := f"{self.path}/data/{name}") not in referenced
        ]
        return [
            path
            for path in unused
            if files.get_modification_time(self.spark, path) <= cutoff
        ]


class Snapshot(Mapping[str, DataFrame]):
    """One version of a store: its tables by name, and the job progress markers in ``marks``."""

    def __init__(self, store: Store, manifest: Manifest) -> None:
        self.store = store
        self.version = manifest.version
        self.marks = _get_manifest_section(manifest, _MARK)
        self.entries_read: set[str] = set()
        self._tables = {
            name: _TableMetadata(**entry)
            for name, entry in _get_manifest_section(manifest, _TABLE).items()
        }

    def __getitem__(self, table: str) -> DataFrame:
        return self.select(table, lambda df: df)

    def __contains__(self, table: object) -> bool:
        return table in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def select(
        self, table: str, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read a table, applying ``filter_fn`` before resolving updates and deletes."""
        if table not in self:
            raise KeyError(f"{self.store.path} has no table {table}")
        metadata = self._tables[table]
        self.entries_read.add(_TABLE + table)
        schema = StructType.fromJson(metadata.schema)
        raw_df = self._scan([*schema, StructField(_DELETED, FLAG)], metadata.folders)
        df = filter_fn(raw_df.filter(isnull(_DELETED)))
        for key_names, paths in metadata.masks.items():
            key = key_names.split(",")
            delete_keys = self._scan([schema[name] for name in key], paths)
            key_conditions = [df[name].eqNullSafe(delete_keys[name]) for name in key]
            is_older = coalesce(df[_WRITE_NO], lit(0)) < delete_keys[_WRITE_NO]
            df = df.join(delete_keys, [*key_conditions, is_older], "left_anti")
        return df.drop(_WRITE_NO, _DELETED)

    def folders(self, *tables: str) -> set[str]:
        """Return the directories referenced by ``tables`` (default: all tables)."""
        return set().union(
            *(self._tables[table].all_folders() for table in tables or self)
        )

    def rely_on(self, marker: str) -> Any:
        """Return a marker's value or None. A concurrent update to it makes the commit fail."""
        self.entries_read.add(_MARK + marker)
        return self.marks.get(marker)

    def entries(self) -> dict[str, Any]:
        """Serialize the table metadata and progress markers as manifest entries."""
        table_entries = {
            _TABLE + name: asdict(metadata) for name, metadata in self._tables.items()
        }
        return table_entries | {
            _MARK + name: value for name, value in self.marks.items()
        }

    def _scan(self, fields: list[StructField], paths: list[str]) -> DataFrame:
        schema = StructType([*fields, StructField(_WRITE_NO, LONG)])
        if not paths:
            return create_empty_df(self.store.spark, schema)
        return self.store.spark.read.schema(schema).parquet(*paths)


class Transaction(Snapshot):
    """A writable snapshot with read-your-writes semantics.

    Each write returns the written rows and their count, or the requested ``total`` aggregate. The
    rows may have extra columns, such as the reason for an update; these are stored in the files
    but are not added to the table schema.

    The callbacks in ``once_published`` run only after a successful commit.
    """

    def __init__(self, store: Store, manifest: Manifest) -> None:
        super().__init__(store, manifest)
        self.tables_written: set[str] = set()
        self.once_published: list[Callable[[], object]] = []

    def create(
        self, table: str, schema: StructType, linked_folder: str | None = None
    ) -> None:
        """Create a table if it does not exist, empty or referencing ``linked_folder`` in place."""
        paths = [linked_folder] if linked_folder else []
        self._tables.setdefault(table, _TableMetadata(schema.jsonValue(), paths))

    def drop(self, table: str) -> None:
        """Drop a table if it exists, so it can be recreated with a different schema."""
        self._tables.pop(table, None)

    def append(self, table: str, df: DataFrame) -> Counted:
        """Append ``df`` to the table."""
        metadata = self._entry_for(table, df)
        path, result = self._write(table, df)
        if result.total:
            metadata.folders.append(path)
        return result

    def replace(
        self,
        table: str,
        df: DataFrame,
        total: Column | None = None,
        skip_if_empty: bool = False,
    ) -> Counted:
        """Overwrite the table. With ``skip_if_empty``, a total of 0 leaves it unchanged."""
        metadata = self._entry_for(table, df)
        path, result = self._write(table, df, total)
        if result.total or not skip_if_empty:
            metadata.folders, metadata.masks = [path], {}
        return result

    def upsert(
        self,
        table: str,
        df: DataFrame,
        key: Sequence[str],
        delete_where: Column | None = None,
        total: Column | None = None,
    ) -> Counted:
        """Insert ``df``, replacing all existing rows with the same key. Matching is null-safe.

        Rows that satisfy ``delete_where`` delete their key and are not inserted.
        """
        metadata = self._entry_for(table, df)
        if delete_where is not None:
            df = df.withColumn(_DELETED, when(delete_where, True))
        path, result = self._write(table, df, total)
        if result.total:
            if metadata.folders:
                metadata.masks.setdefault(",".join(key), []).append(path)
            metadata.folders.append(path)
        return result

    def revise(self, table: str, df: DataFrame, key: Sequence[str]) -> Counted:
        """Given a full new version of the table, upsert only the keys with a ``changed`` row.

        Returns all of ``df`` and the number of changed rows.
        """
        keyed_df = df.withColumn(_KEY, struct(*key))
        affected_df = semi_join(keyed_df, keyed_df.filter("changed"), _KEY).drop(_KEY)
        return Counted(
            df, self.upsert(table, affected_df, key, total=count_if("changed")).total
        )

    def delete(
        self,
        table: str,
        keys_df: DataFrame,
        key: Sequence[str],
        total: Column | None = None,
    ) -> Counted:
        """Delete all rows whose key appears in ``keys_df``. Matching is null-safe."""
        path, result = self._write(table, keys_df, total)
        if result.total:
            self._tables[table].masks.setdefault(",".join(key), []).append(path)
        return result

    def _entry_for(self, table: str, df: DataFrame) -> _TableMetadata:
        self.create(table, df.schema)
        metadata = self._tables[table]
        validate_columns(table, df.schema, StructType.fromJson(metadata.schema))
        return metadata

    def _write(
        self, table: str, df: DataFrame, total: Column | None = None
    ) -> tuple[str, Counted]:
        metadata = self._tables[table]
        metadata.writes += 1
        self.tables_written.add(table)
        path = f"{self.store.path}/data/{table}-{uuid4().hex}"
        folders_written.get([]).append(path)
        versioned_df = df.withColumn(_WRITE_NO, lit(metadata.writes).cast("long"))
        result = write_counted(versioned_df, path, total)
        return path, Counted(result.rows.drop(_WRITE_NO, _DELETED), result.total)


def _get_manifest_section(manifest: Manifest, prefix: str) -> dict[str, Any]:
    return {
        name.removeprefix(prefix): deepcopy(entry)
        for name, entry in manifest.entries.items()
        if name.startswith(prefix)
    }

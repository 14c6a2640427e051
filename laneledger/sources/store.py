"""A Parquet table store with atomic multi-table commits.

Overwriting a Parquet folder deletes the old rows before the new ones exist, and can't span two
tables. Instead, every write goes to a new folder, and a small versioned JSON commit file lists the
folders that make up each table. A job that fails before writing that file changes no table.

A store supports one writer at a time. It never deletes committed data: see
``Store.unused_folders``.
"""

from __future__ import annotations

import json
from bisect import bisect
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from laneledger.operators.tables import build_key_prefilter, apply_bloom_filter
from laneledger.session import run_concurrently
from laneledger.sources.files import SharedPath

# Optional boolean column that marks a key for deletion in ``Transaction.upsert``.
TOMBSTONE_COLUMN = "_removed"

# Number of upsert patches a table can accumulate before compaction.
MAX_PATCHES = 12

_SEQUENCE_COLUMN = "_sequence"

# The v2 writer uses delta encoding for IDs and timestamps.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


class MissingTableError(KeyError):
    """Raised when the requested table doesn't exist in the store."""


@dataclass(frozen=True)
class _Layout:
    """A table's storage layout: base ``folders``, plus ``patches`` merged on read by ``key``."""

    schema: dict[str, Any]
    folders: list[str]
    key: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    upserts: int = 0
    derived: dict[str, str] = field(default_factory=dict)


class Snapshot:
    """A view of a store's tables and job metadata (``notes``) as of its latest commit."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._root = root
        self._number = self._latest_commit()
        state = (
            json.loads(self._commit_file(self._number).read_text())
            if self._number
            else {}
        )
        self._tables = {
            name: _Layout(**layout) for name, layout in state.get("tables", {}).items()
        }
        self.notes: dict[str, Any] = state.get("notes", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    def read(self, name: str) -> DataFrame:
        """Read the table. The returned DataFrame is unaffected by later commits."""
        layout = self._layout(name)
        return self._derived(layout, self._patched(layout, self._base(layout)))

    def read_in_bulk(self, name: str) -> DataFrame:
        """Read the table, optimized for a full scan rather than a lookup.

        Applying patches too large to broadcast would shuffle every row. This scans the table
        twice instead, using a Bloom filter to shuffle only the rows that a patch may override.
        """
        layout = self._layout(name)
        if not layout.patches:
            return self.read(name)
        base = self._base(layout)
        patches = self._scan(base.schema, layout.patches)
        unchanged = apply_bloom_filter(base, patches, *layout.key, how="left_anti")
        merged = self._patched(layout, apply_bloom_filter(base, patches, *layout.key))
        return self._derived(layout, unchanged.unionByName(merged))

    def read_part(
        self, name: str, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read the rows matching a filter on stored columns, applied before merging the patches."""
        layout = self._layout(name)
        merged = self._patched(layout, filter_fn(self._base(layout)), filter_fn)
        return self._derived(layout, merged)

    def count(self, name: str) -> int:
        """Count the table's rows using Parquet footers and only the pages affected by patches."""
        layout = self._layout(name)
        base = self._base(layout)
        if not layout.patches:
            return base.count()
        patches = self._scan(base.schema, layout.patches)
        overridden = build_key_prefilter(patches, layout.key[0])(base).join(
            patches, layout.key, "left_semi"
        )
        upserted = self._latest_patches(layout).filter(~F.col(TOMBSTONE_COLUMN))
        return base.count() - overridden.count() + upserted.count()

    def count_at_most(self, name: str) -> int:
        """Return an upper bound on ``count`` from footers alone, including overridden rows."""
        layout = self._layout(name)
        return self._scan(
            StructType.fromJson(layout.schema), layout.folders + layout.patches
        ).count()

    def folders(self, name: str) -> list[str]:
        """Return the paths of the table's base and patch folders."""
        layout = self._layout(name)
        return [f"{self._root}/{folder}" for folder in layout.folders + layout.patches]

    def _commit_file(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self._root}/_commits/{version:012}.json")

    def _latest_commit(self) -> int:
        """Return the latest commit version, or 0 if there are no commits.

        Uses binary search because a stream quickly produces too many commits to list.
        """
        upper = 1
        while self._commit_file(upper).exists():
            upper *= 2
        versions = range(1, upper)
        return bisect(
            versions, False, upper // 2, key=lambda v: not self._commit_file(v).exists()
        )

    def _layout(self, name: str) -> _Layout:
        if name not in self:
            raise MissingTableError(f"no table {name!r} is published in {self._root}")
        return self._tables[name]

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        paths = (f"{self._root}/{folder}" for folder in folders)
        return self.spark.read.schema(schema).parquet(*paths)

    def _base(self, layout: _Layout) -> DataFrame:
        return self._scan(StructType.fromJson(layout.schema), layout.folders)

    def _patched(
        self,
        layout: _Layout,
        rows: DataFrame,
        filter_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        if not layout.patches:
            return rows
        unchanged = rows.join(
            self._scan(rows.schema, layout.patches), layout.key, "left_anti"
        )
        upserted = filter_fn(
            self._latest_patches(layout).filter(~F.col(TOMBSTONE_COLUMN))
        )
        return unchanged.select(rows.columns).unionByName(upserted.select(rows.columns))

    @staticmethod
    def _derived(layout: _Layout, rows: DataFrame) -> DataFrame:
        for column, expression in layout.derived.items():
            rows = rows.withColumn(column, F.expr(expression))
        return rows

    def _latest_patches(self, layout: _Layout) -> DataFrame:
        schema = (
            StructType.fromJson(layout.schema)
            .add(TOMBSTONE_COLUMN, "boolean")
            .add(_SEQUENCE_COLUMN, "integer")
        )
        patches = self._scan(schema, layout.patches)
        if len(layout.patches) == 1:
            return patches
        newest_first = Window.partitionBy(layout.key).orderBy(F.desc(_SEQUENCE_COLUMN))
        ranked = patches.withColumn("_rank", F.row_number().over(newest_first))
        return ranked.filter(F.col("_rank") == 1).drop("_rank")


class Transaction(Snapshot):
    """A set of writes committed atomically and visible only to this transaction until then.

    Each write returns a DataFrame over the written files, so later steps avoid recomputing it.
    Different tables may be written from different threads.
    """

    def __init__(self, spark: SparkSession, root: str, exit_stack: ExitStack) -> None:
        super().__init__(spark, root)
        self._working = exit_stack

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with the given rows."""
        folder = self._write(name, rows)
        self._tables[name] = _Layout(rows.schema.jsonValue(), [folder])
        return self._scan(rows.schema, [folder])

    def replace_sorted(self, name: str, rows: DataFrame, *order: str) -> DataFrame:
        """Overwrite the table, sorting each file by ``order`` so filters on it skip most pages."""
        return self.replace(name, rows.sortWithinPartitions(*order))

    def derive(self, name: str, column: str, expression: str) -> DataFrame:
        """Define a column computed from a SQL expression on read, avoiding a table rewrite."""
        layout = self._layout(name)
        self._tables[name] = replace(
            layout, derived=layout.derived | {column: expression}
        )
        return self.read(name)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently."""
        return run_concurrently(
            self.spark, lambda name: self.replace(name, tables[name]), tables
        )

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append the rows to the table, creating it if it doesn't exist."""
        if name not in self:
            return self.replace(name, rows)
        layout = self._layout_fitting(name, rows)
        folder = self._write(name, rows)
        if len(layout.folders) >= MAX_PATCHES:
            by_size = sorted(layout.folders, key=lambda path: self._size([path]))
            to_compact = by_size[: len(by_size) // 2 + 1]
            layout = self._rewrite(
                name, to_compact, self._scan(rows.schema, to_compact)
            )
        self._tables[name] = replace(layout, folders=[*layout.folders, folder])
        return self._scan(rows.schema, [folder])

    def discard(self, name: str, keys: DataFrame) -> None:
        """Delete rows by key from a table built by appends, rewriting only the affected folders."""
        layout = self._layout(name)
        schema = StructType.fromJson(layout.schema)
        base = self._scan(schema, layout.folders)
        source_folder = F.split_part(
            "_metadata.file_path", F.lit("/"), F.lit(-2)
        ).alias("origin")
        matched = (
            base.select(*keys.columns, source_folder)
            .distinct()
            .join(keys, keys.columns, "left_semi")
        )
        matched_folders = {
            f"{name}/{subfolder}"
            for (subfolder,) in matched.select("origin").distinct().collect()
        }
        if affected := [
            folder for folder in layout.folders if folder in matched_folders
        ]:
            remaining = self._scan(schema, affected).join(
                keys, keys.columns, "left_anti"
            )
            self._tables[name] = self._rewrite(name, affected, remaining)

    def upsert(self, name: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert rows, one per non-null key, and delete those flagged in ``TOMBSTONE_COLUMN``.

        Only the given rows are written, sorted by key, so write and key lookup costs scale with
        the batch size rather than the table size. Returns the written rows, excluding tombstones.
        """
        if TOMBSTONE_COLUMN not in rows.columns:
            rows = rows.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        if name not in self:
            return self.replace_sorted(
                name, rows.filter(~F.col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN), *key
            )
        layout = self._layout_fitting(name, rows.drop(TOMBSTONE_COLUMN))
        patch = rows.withColumn(
            _SEQUENCE_COLUMN, F.lit(layout.upserts)
        ).sortWithinPartitions(*key)
        folder = self._write(name, patch)
        self._tables[name] = replace(
            layout,
            key=list(key),
            patches=[*layout.patches, folder],
            upserts=layout.upserts + 1,
        )
        if len(layout.patches) >= MAX_PATCHES:
            self._compact(name)
        return (
            self._scan(rows.schema, [folder])
            .filter(~F.col(TOMBSTONE_COLUMN))
            .drop(TOMBSTONE_COLUMN)
        )

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Materialize intermediate rows until the transaction ends, so Spark knows their size."""
        folder = self._unused_name("working")
        self._working.enter_context(
            SharedPath(self.spark, f"{self._root}/{folder}").borrowed()
        )
        rows.write.options(**_PARQUET_OPTIONS).parquet(f"{self._root}/{folder}/rows")
        return self._scan(rows.schema, [f"{folder}/rows"])

    def forget(self, name: str) -> None:
        """Drop the table if it exists, without deleting its files."""
        self._tables.pop(name, None)

    def new_folder(self, name: str) -> str:
        """Return a unique store path for non-table output. Callers must record it in ``notes``."""
        return f"{self._root}/{self._unused_name(name)}"

    def commit(self) -> None:
        """Commit the writes and notes. Raises FileExistsError if another writer committed first."""
        self._number += 1
        tables = {name: asdict(layout) for name, layout in self._tables.items()}
        state = json.dumps({"tables": tables, "notes": self.notes})
        self._commit_file(self._number).create_text(state)

    def _layout_fitting(self, name: str, rows: DataFrame) -> _Layout:
        """Validate that the rows match the table's column names and types; return its layout."""
        layout = self._tables[name]
        expected = {
            f.name: f.dataType.simpleString()
            for f in StructType.fromJson(layout.schema)
        }
        if dict(rows.dtypes) != expected:
            raise ValueError(
                f"table {name!r} has the columns {expected}, not {dict(rows.dtypes)}"
            )
        return layout

    def _compact(self, name: str) -> None:
        """Compact the patches into one, or into the base data once they reach half its size."""
        layout = self._tables[name]
        if 2 * self._size(layout.patches) >= self._size(layout.folders):
            self.replace_sorted(
                name, self.read(name).repartitionByRange(*layout.key), *layout.key
            )
        else:
            merged_folder = self._write(name, self._latest_patches(layout))
            self._tables[name] = replace(layout, patches=[merged_folder])

    def _rewrite(self, name: str, folders: Sequence[str], rows: DataFrame) -> _Layout:
        """Write the rows to a new folder and return a layout in which it replaces ``folders``."""
        retained = [
            folder for folder in self._tables[name].folders if folder not in folders
        ]
        return replace(self._tables[name], folders=[*retained, self._write(name, rows)])

    def _size(self, folders: Sequence[str]) -> int:
        return sum(
            SharedPath(self.spark, f"{self._root}/{folder}").size()
            for folder in folders
        )

    def _unused_name(self, name: str) -> str:
        return f"{name}/{self._number + 1:012}-{uuid4().hex[:12]}"

    def _write(self, name: str, rows: DataFrame) -> str:
        folder = self._unused_name(name)
        rows.write.options(**_PARQUET_OPTIONS).parquet(f"{self._root}/{folder}")
        return folder


@dataclass(frozen=True)
class Store:
    """A collection of committed tables under a dedicated root folder."""

    spark: SparkSession
    root: str

    def snapshot(self) -> Snapshot:
        """Return a consistent view of all tables as of the latest commit."""
        return Snapshot(self.spark, self.root)

    def read(self, name: str) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits, or aborts if the block raises."""
        with ExitStack() as exit_stack:
            transaction = Transaction(self.spark, self.root, exit_stack)
            yield transaction
            transaction.commit()

    def register_views(self) -> None:
        """Register every committed table as a temporary view with the same name."""
        snapshot = self.snapshot()
        for name in snapshot:
            snapshot.read(name).createOrReplaceTempView(name)

    def named_file(self, name: str) -> str:
        """Return the path that ``publish_as_files`` copies the table to."""
        return f"{self.root}/{name}.parquet"

    def publish_as_files(self, names: Sequence[str]) -> None:
        """Copy single-file tables to fixed paths, for tools that can't read the commit log."""
        snapshot = self.snapshot()
        for name in names:
            (folder,) = (
                SharedPath(self.spark, path) for path in snapshot.folders(name)
            )
            (file_name,) = (
                entry for entry in folder.names() if entry.endswith(".parquet")
            )
            SharedPath(self.spark, self.named_file(name)).publish_copy_of(
                folder / file_name
            )

    def unused_folders(self) -> list[str]:
        """List superseded or orphaned folders, safe to delete while no job or older read runs."""
        snapshot = self.snapshot()
        referenced = [folder for name in snapshot for folder in snapshot.folders(name)]
        referenced += snapshot.notes.values()
        root = SharedPath(self.spark, self.root)
        outputs = (name for name in root.names() if name[0] != "_" and "." not in name)
        existing = (
            f"{root}/{name}/{entry}"
            for name in outputs
            for entry in (root / name).names()
        )
        return sorted(folder for folder in existing if folder not in referenced)

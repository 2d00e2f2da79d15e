"""A directory of Parquet tables with atomic multi-table commits.

Plain Parquet cannot be updated safely in place, so a commit only writes new directories and then
publishes a small manifest listing the directories that make up each table::

    <path>/data/<table>-<random>/    immutable; large directories are partitioned by key bucket
    <path>/commits/<number>.json     numbered from 1; the latest is the current snapshot

A failed job leaves orphan directories that no manifest references, so they are never read. Each commit
has a label that is used to detect replayed deliveries. A store supports one writer at a time. A writer only
deletes superseded data that it wrote itself; :meth:`Store.unused_paths` lists what earlier writers left behind.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelkin.scratch import materialize, write_files, write_table
from reelkin.sources import filesystem
from reelkin.sources.lookup import MAX_BUCKETS, KeyFilter, bucket_sql

log = logging.getLogger(__name__)

# Once a table has this many directories, its small, recent ones are compacted before another is added.
MAX_FOLDERS = 32

# Directories used for key lookups are partitioned into buckets of one to two times this size.
BUCKET_BYTES = 64 << 20

# Selects rows by key, either exactly (a DataFrame of keys) or approximately (a KeyFilter).
KeySelector = DataFrame | KeyFilter


@dataclass
class _Table:
    label: str
    folders: list[str]
    schema: dict | None = None
    key: list[str] = field(default_factory=list)
    # Per directory, the files superseded by copy-on-write deletes, which reads must skip.
    retired: dict[str, list[str]] = field(default_factory=dict)
    # Per partitioned directory, the bucketing column and the number of buckets.
    buckets: dict[str, tuple[str, int]] = field(default_factory=dict)


@dataclass
class _Manifest:
    number: int = 0
    applied: dict[str, int] = field(default_factory=dict)
    tables: dict[str, _Table] = field(default_factory=dict)


class Store:
    """A transactional table store rooted at ``path``. A missing directory is treated as an empty store."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_folders: int = MAX_FOLDERS,
        bucket_bytes: int = BUCKET_BYTES,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.max_folders = max_folders
        self.bucket_bytes = bucket_bytes
        self._written: set[str] = set()

    def has_applied(self, label: str, sequence_no: int = 0) -> bool:
        """Return whether ``label`` was committed at or beyond ``sequence_no`` (the batch ID for streams)."""
        return self._manifest().applied.get(label, -1) >= sequence_no

    def table_labels(self) -> dict[str, str]:
        """Map each table name to the label of the commit that last modified it."""
        return {name: table.label for name, table in self._manifest().tables.items()}

    def read(self, name: str) -> DataFrame:
        """Read a table's current snapshot, which is isolated from later commits until :meth:`remove_superseded`."""
        return _read(self, self._table(name))

    def folder(self, name: str) -> str:
        """Return the data directory of a table written by :meth:`Commit.replace`."""
        (folder,) = self._table(name).folders
        return self.data_path(folder)

    @contextmanager
    def commit(self, label: str, sequence_no: int = 0) -> Iterator[Commit]:
        """Stage changes and publish them atomically if the block exits without an error."""
        manifest = self._manifest()
        manifest.number += 1
        manifest.applied[label] = sequence_no
        yield Commit(self, manifest, label)
        filesystem.publish_text(
            self.spark,
            self._manifest_path(manifest.number),
            json.dumps(asdict(manifest)),
        )

    def unused_paths(self) -> list[str]:
        """List unreferenced data directories and files, whether superseded or orphaned by failed runs."""
        return self._unused_in(filesystem.list_names(self.spark, f"{self.path}/data"))

    def remove_superseded(self) -> None:
        """Delete data written by this instance that the current snapshot does not reference."""
        for path in self._unused_in(self._written):
            filesystem.delete_path(self.spark, path)
            self._written.discard(path.rpartition("/")[2])

    def new_folder_name(self, table_name: str) -> str:
        """Generate a unique data directory name and record it as owned by this instance."""
        self._written.add(folder := f"{table_name}-{uuid.uuid4().hex}")
        return folder

    def has_written(self, folder: str) -> bool:
        """Return whether this instance wrote a data directory and may therefore delete it."""
        return folder in self._written

    def data_path(self, folder: str) -> str:
        """Return the full path of a data directory."""
        return f"{self.path}/data/{folder}"

    def _unused_in(self, folders: Iterable[str]) -> list[str]:
        tables = self._manifest().tables.values()
        retired = {
            folder: table.retired.get(folder, [])
            for table in tables
            for folder in table.folders
        }
        retired_paths = (
            self.data_path(f"{folder}/{name}")
            for folder in folders
            for name in retired.get(folder, [])
        )
        unreferenced_dirs = [
            self.data_path(folder) for folder in folders if folder not in retired
        ]
        return unreferenced_dirs + [
            path for path in retired_paths if filesystem.exists(self.spark, path)
        ]

    def _table(self, name: str) -> _Table:
        table = self._manifest().tables.get(name)
        if table is None:
            raise FileNotFoundError(f"no table {name!r} in {self.path}")
        return table

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:012d}.json"

    def _manifest(self) -> _Manifest:
        """Load the latest manifest, using binary search because streams create too many to list each time."""

        def is_missing(version: int) -> bool:
            return not filesystem.exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_version = bisect_left(range(1, upper_bound), True, key=is_missing)
        if latest_version == 0:
            return _Manifest()
        content = json.loads(
            filesystem.read_text(self.spark, self._manifest_path(latest_version))
        )
        tables = {name: _Table(**table) for name, table in content["tables"].items()}
        return _Manifest(latest_version, content["applied"], tables)


class Commit:
    """The staged changes of one commit. Write methods run eagerly and return the affected rows."""

    def __init__(self, store: Store, manifest: _Manifest, label: str) -> None:
        self._store = store
        self._tables = manifest.tables
        self._label = label
        self.number = manifest.number

    def has(self, name: str) -> bool:
        """Return whether a table exists, including tables staged in this commit."""
        return name in self._tables

    def folder_sizes(self, name: str) -> Iterator[int]:
        """Yield the size in bytes of each of a table's directories, newest first."""
        for folder in reversed(self._tables[name].folders):
            yield filesystem.size(self._store.spark, self._store.data_path(folder))

    def read(
        self,
        name: str,
        matching: KeySelector | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table, including staged changes. If ``like`` is given, a missing table is empty with its schema.

        ``matching`` filters rows by key; for a merged table, it must use only the table's key columns.
        """
        if name not in self._tables and like is not None:
            return like.limit(0)
        return _read(self._store, self._tables[name], matching)

    def replace(
        self, name: str, rows: DataFrame, order: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with ``rows``, clustered by the lookup columns in ``order``."""
        self._tables[name] = _Table(
            self._label, folders=[], schema=rows.schema.jsonValue()
        )
        return self._write(name, rows, order)

    def alias(self, name: str, source_name: str) -> None:
        """Make ``name`` a shallow clone of the current state of ``source_name``, without copying data."""
        self._tables[name] = replace(
            deepcopy(self._tables[source_name]), label=self._label
        )

    def append(
        self,
        name: str,
        rows: DataFrame,
        order: Sequence[str] = (),
        consolidate: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Append ``rows`` to a table, sorting each file by the lookup columns in ``order``.

        ``consolidate`` reduces the rows of any directories that are compacted.
        """
        self._extend(
            name,
            rows.schema,
            [],
            order,
            lambda df: consolidate(df.select(*rows.columns)),
        )
        return self._write(name, rows, order)

    def delete(
        self,
        name: str,
        matching: DataFrame,
        flag_deletes: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Delete and return the rows of an appended table that ``flag_deletes`` marks as ``erased``.

        Every such row must have a key in ``matching``. Only files containing deleted rows are rewritten
        (copy-on-write), and a key filter keeps most of their other rows from reaching ``flag_deletes``.
        """
        table, store = self._tables[name], self._store
        file_path_expr = "substring_index(_metadata.file_path, '/data/', -1) AS place"
        keys = KeyFilter.of(matching)
        candidates_df = _scan(store, table, table.folders, keys, file_path_expr).drop(
            "deleted", "commit_no"
        )
        candidates_df = candidates_df.join(matching, keys.columns, "left_semi").select(
            *candidates_df.columns
        )
        deleted_df = materialize(
            flag_deletes(candidates_df).filter("erased").drop("erased")
        )
        affected_files = [
            row.place for row in deleted_df.select("place").distinct().collect()
        ]
        deleted_df = deleted_df.drop("place")
        if affected_files:
            old_df = store.spark.read.schema(deleted_df.schema).parquet(
                *map(store.data_path, affected_files)
            )
            retained_df = (
                flag_deletes(old_df.filter(keys.condition))
                .filter("NOT erased")
                .drop("erased")
            )
            self._write(
                name,
                old_df.filter(~keys.condition.eqNullSafe(True)).unionByName(
                    retained_df
                ),
                matching.columns,
            )
        for folder, _, file in (
            file_path.partition("/") for file_path in affected_files
        ):
            table.retired.setdefault(folder, []).append(file)
            if not store.has_written(folder):
                log.warning(
                    "deleted rows remain in an earlier job's file %s",
                    store.data_path(f"{folder}/{file}"),
                )
        return deleted_df

    def merge(self, name: str, key: Sequence[str], changes_df: DataFrame) -> DataFrame:
        """Upsert one row per ``key``; a row with ``deleted`` set to true is a tombstone that deletes its key.

        Only the changes are written. Reads resolve the latest version of each key (merge-on-read).
        """
        self._extend(
            name,
            changes_df.drop("deleted").schema,
            list(key),
            key,
            lambda df: _get_latest_versions(df, key),
        )
        return self._write(
            name, changes_df.withColumn("commit_no", F.lit(self.number)), key
        ).drop("commit_no")

    def refresh(
        self, name: str, key: Sequence[str], scope: KeySelector | None, rows: DataFrame
    ) -> DataFrame:
        """Sync a table, or the subset matching ``scope``, to ``rows`` by merging only the differences."""
        values_expr = f"struct({', '.join(column for column in rows.columns if column not in key)})"
        existing_df = self.read(name, matching=scope, like=rows).selectExpr(
            *key, f"{values_expr} AS stored"
        )
        changes_df = (
            rows.selectExpr(*key, f"{values_expr} AS fresh")
            .join(existing_df, list(key), "full")
            .filter("fresh IS DISTINCT FROM stored")
            .selectExpr(*key, "fresh.*", "fresh IS NULL AS deleted")
        )
        return self.merge(name, key, changes_df)

    def _extend(
        self,
        name: str,
        schema: StructType,
        key: list[str],
        order: Sequence[str],
        compact: Callable,
    ) -> None:
        """Update a table's metadata before a write, compacting it if it has reached the directory limit.

        Beyond the newest two, a directory is compacted only if the newer ones total at least half its size.
        """
        table = self._tables.get(name, _Table(self._label, folders=[]))
        self._tables[name] = table = replace(
            table, label=self._label, schema=schema.jsonValue(), key=key
        )
        if len(table.folders) < self._store.max_folders:
            return
        sizes = list(self.folder_sizes(name))[::-1]
        start = max(len(sizes) - 2, 0)
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        compacted_df = compact(_scan(self._store, table, table.folders[start:]))
        for folder in table.folders[start:]:
            table.retired.pop(folder, None)
            table.buckets.pop(folder, None)
        del table.folders[start:]
        self._write(name, compacted_df, order)

    def _write(self, name: str, rows: DataFrame, order: Sequence[str]) -> DataFrame:
        """Write a new data directory. Its size is unknown until written, so a large one is rewritten into buckets."""
        table, store = self._tables[name], self._store
        folder = store.new_folder_name(name)
        df = write_table(
            rows.sortWithinPartitions(*order) if order else rows,
            store.data_path(folder),
        )
        target_buckets = (
            filesystem.size(store.spark, store.data_path(folder)) // store.bucket_bytes
            if order
            else 0
        )
        if target_buckets > 1:
            folder = store.new_folder_name(name)
            count = min(1 << target_buckets.bit_length() - 1, MAX_BUCKETS)
            bucketed_df = df.withColumn(
                "bucket", F.expr(bucket_sql(rows, order[0], count))
            ).hint("rebalance", "bucket")
            write_files(
                bucketed_df.sortWithinPartitions("bucket", *order),
                store.data_path(folder),
                "bucket",
            )
            df = store.spark.read.schema(rows.schema).parquet(
                store.data_path(folder), recursiveFileLookup=True
            )
            table.buckets[folder] = order[0], count
        table.folders.append(folder)
        return df


def _scan(
    store: Store,
    table: _Table,
    folders: Sequence[str],
    matching: KeySelector | None = None,
    *exprs: str,
) -> DataFrame:
    """Scan ``folders`` for all ``matching`` row versions, adding ``deleted``, ``commit_no`` and ``exprs`` columns."""
    keys = KeyFilter.of(matching) if isinstance(matching, DataFrame) else matching
    paths = [
        store.data_path(path)
        for folder in folders
        for path in _list_live_paths(store, table, folder, keys)
    ]
    schema = (
        StructType.fromJson(table.schema)
        .add("deleted", "boolean")
        .add("commit_no", "integer")
    )
    df = (
        store.spark.read.schema(schema)
        .parquet(*paths, recursiveFileLookup=True)
        .selectExpr("*", *exprs)
    )
    df = df.filter(keys.condition) if keys else df
    return (
        df
        if keys is matching
        else df.join(matching, keys.columns, "left_semi").select(*df.columns)
    )


def _list_live_paths(
    store: Store, table: _Table, folder: str, keys: KeyFilter | None
) -> Iterator[str]:
    """Yield the paths to scan in ``folder``, pruning partitions by ``keys`` and skipping retired files."""
    (bucket_col, num_buckets), retired = table.buckets.get(
        folder, (None, 0)
    ), table.retired.get(folder, [])
    buckets = (
        np.unique(keys.buckets % num_buckets)
        if keys and keys.columns[0] == bucket_col
        else range(num_buckets)
    )
    partitions = [folder]
    if num_buckets and (retired or 2 * len(buckets) < num_buckets):
        partitions = [f"{folder}/bucket={bucket}" for bucket in buckets]
        partitions = [
            path
            for path in partitions
            if filesystem.exists(store.spark, store.data_path(path))
        ]
    retired = {f"{folder}/{file}" for file in retired}
    partitions_with_deletes = {file.rpartition("/")[0] for file in retired}
    for partition in partitions:
        if partition in partitions_with_deletes:
            files = (
                f"{partition}/{name}"
                for name in filesystem.list_names(
                    store.spark, store.data_path(partition)
                )
            )
            yield from (file for file in files if file not in retired)
        else:
            yield partition


def _read(
    store: Store, table: _Table, matching: KeySelector | None = None
) -> DataFrame:
    base_folder, *delta_folders = table.folders
    needs_merge = bool(table.key and delta_folders)
    if needs_merge and matching is None:
        # The base directory holds most of the table. The anti join avoids shuffling it while the deltas are small.
        base_df = _scan(store, table, [base_folder])
        changes_df = _scan(store, table, delta_folders)
        df = base_df.join(changes_df, table.key, "left_anti").unionByName(
            _get_latest_versions(changes_df, table.key)
        )
    else:
        df = _scan(store, table, table.folders, matching)
        df = _get_latest_versions(df, table.key) if needs_merge else df
    return df.filter("deleted IS NOT TRUE").select(
        *StructType.fromJson(table.schema).fieldNames()
    )


def _get_latest_versions(versions_df: DataFrame, key: Sequence[str]) -> DataFrame:
    value_cols = ", ".join(
        column for column in versions_df.columns if column not in key
    )
    latest_values = F.expr(
        f"max_by(struct({value_cols}), coalesce(commit_no, 0)) AS newest"
    )
    return versions_df.groupBy(*key).agg(latest_values).selectExpr(*key, "newest.*")

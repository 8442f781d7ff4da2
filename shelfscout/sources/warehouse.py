"""Plain Parquet tables with atomic multi-table commits.

Spark writes every change to a new folder. The change becomes visible only once a small versioned
manifest listing each table's folders is published. A job that fails before then leaves nothing
visible to readers, and appending to a table does not require rewriting its existing rows. Tables
that are updated in place use one folder per partition (see ``layouts``), and replaced folders are
removed from the manifest. New products and scores are also written to change feeds for streaming.
"""

from __future__ import annotations

import json
import threading
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfscout.session import session_settings, run_concurrently
from shelfscout.sources.files import AtomicFolder, make_staging_name
from shelfscout.sources.layouts import (
    PARTITION_SPECS,
    partition_expr,
    write_key_ranges,
    write_partitioned,
    write_unpartitioned,
)
from shelfscout.sources.schemas import FEED_SCHEMAS, get_schema_ddl
from shelfscout.sources.tables import SchemaMismatchError, conform_to_schema

# Once a table or partition has this many folders, the next append compacts the smallest ones.
MAX_FOLDERS = 32

# Listing a year of daily folders is faster on the driver than in a Spark job.
_FILE_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400"
}
_FILE_LISTING_LOCK = threading.Lock()

# Listener name -> (warehouse root, callback to run after this application commits to it).
_LISTENERS: dict[str, tuple[str, Callable[[], None]]] = {}


@dataclass(frozen=True)
class Append:
    """Append rows to a table, creating it if it does not exist."""

    table: str
    rows: DataFrame


@dataclass(frozen=True)
class Replace:
    """Overwrite an entire table, or only the given ``partitions``.

    ``news`` holds the rows to publish to the table's change feed. ``key_bits`` is the number of
    leading bits of the hashed key used to partition a lookup table on a full overwrite.
    """

    table: str
    rows: DataFrame
    partitions: Sequence[str] | None = None
    news: DataFrame | None = None
    key_bits: int = 0


Change = Append | Replace


class ConcurrentCommitError(RuntimeError):
    """Another job modified a table after this job read it. The job is safe to retry."""


class Warehouse:
    """A snapshot of the tables under ``root`` when opened, plus this instance's own commits.

    Use one instance per job. Jobs may run in parallel under optimistic concurrency control: if two
    modify the same table, the second commit fails.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = AtomicFolder(spark, root).uri
        self.version = 0
        self._manifests = AtomicFolder(spark, f"{self.root}/manifests")
        self._highest: dict[tuple, tuple[int, set[str]]] = {}
        self._publishing = threading.Lock()
        self.refresh()

    def refresh(self) -> None:
        """Load the latest version, including commits from other jobs."""
        self._manifest = self._read_latest()

    def has(self, table: str) -> bool:
        """Return whether a table exists."""
        return table in self._manifest["tables"]

    def changed_at(self, table: str) -> int:
        """Return the version that last modified a table, or 0 if the table does not exist."""
        return self._manifest["tables"][table]["version"] if self.has(table) else 0

    def folders(self, table: str, version: int | None = None) -> dict[str, str | None]:
        """Map each table folder to its partition value or None, at the current or given version."""
        manifest = self._manifest if version is None else self._read(version)
        return manifest["tables"].get(table, {}).get("folders", {})

    def table(self, table: str, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read a snapshot of a table or selected partitions, unaffected by later commits.

        Reading key ranges of a lookup table also returns all rows appended since it was written.
        """
        if not self.has(table):
            raise LookupError(f"The warehouse at {self.root} has no table {table!r}.")
        folders = self.folders(table)
        if partitions is None:
            return self._scan(table, folders)
        selected_partitions = {None, *partitions}
        df = self._scan(
            table,
            [
                folder
                for folder, partition in folders.items()
                if partition in selected_partitions
            ],
        )
        return (
            df.filter(partition_expr(table).isin(*partitions))
            if table in PARTITION_SPECS
            else df
        )

    def next_id(self, ids: Mapping[str, str]) -> int:
        """Return the next positive id above all values of ``ids`` (one SQL expression per table).

        Folders are immutable, so repeated calls scan only newly added ones. The first call scans
        the newest folder first, which lets Parquet statistics prune nearly all the others.
        """
        max_id, scanned_folders = self._highest.get(tuple(ids.items()), (0, set()))
        new_folders = {
            table: unscanned
            for table in ids
            if (unscanned := self.folders(table).keys() - scanned_folders)
        }
        first_table = next(iter(ids))
        if len(new_folders.get(first_table, ())) > 1:
            max_id = self._highest_id(
                ids, {first_table: list(self.folders(first_table))[-1:]}, max_id
            )
        if new_folders:
            max_id = self._highest_id(ids, new_folders, max_id)
        self._highest[tuple(ids.items())] = max_id, scanned_folders.union(
            *new_folders.values()
        )
        return max_id + 1

    def unseen(self, table: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not already in the table."""
        return (
            rows.join(self.table(table), list(key), "left_anti")
            if self.has(table)
            else rows
        )

    def append_once(self, table: str, rows: DataFrame, key: Sequence[str]) -> Append:
        """Build an idempotent append that inserts only rows with new keys."""
        return Append(table, self.unseen(table, rows, key).select(*rows.columns))

    def progress(self, job: str) -> Any:
        """Return a job's last committed progress metadata, or None."""
        return self._manifest["progress"].get(job)

    def attach(self, paths: Mapping[str, str]) -> None:
        """Register existing files as declared tables. They are read in place and never modified.

        An attached table is partitioned once, on its first partition overwrite.
        """
        tables = {
            table: {
                "schema": get_schema_ddl(table),
                "folders": {AtomicFolder(self.spark, path).uri: None},
            }
            for table, path in paths.items()
            if not self.has(table)
        }
        self._publish(tables, {})

    def partition(self, table: str) -> None:
        """Partition an attached table ahead of its first merge, without changing its rows."""
        if None in self.folders(table).values():
            self.commit(Replace(table, self._scan(table, []), partitions=[]))

    def commit(
        self,
        *changes: Change,
        progress: Mapping[str, Any] | None = None,
        unchanged: Collection[str] = (),
    ) -> None:
        """Atomically apply changes to distinct tables and record ``progress`` in the same commit.

        ``unchanged`` lists tables that were only read but must not have been modified concurrently.
        """
        if len({change.table for change in changes}) < len(changes):
            raise ValueError("A commit takes one change per table.")
        feed_changes = [
            change for change in changes if _get_change_feed_rows(change) is not None
        ]
        write_results = run_concurrently(
            self.spark,
            *(partial(self._write, change) for change in changes),
            *(partial(self._draft_news, change) for change in feed_changes),
        )
        tables = {change.table: entry for change, entry in zip(changes, write_results)}
        progress_updates = json.loads(json.dumps(progress or {})) | dict(
            write_results[len(changes) :]
        )
        with self._publishing:
            self.release_news()
            self._publish(tables, progress_updates, unchanged)
            self.release_news()
        for root, listener in list(_LISTENERS.values()):
            if root == self.root:
                listener()

    def on_commit(self, name: str, listener: Callable[[], None]) -> None:
        """Add or replace a named callback run after this application commits to the warehouse."""
        _LISTENERS[name] = self.root, listener

    def feed_folder(self, table: str) -> AtomicFolder:
        """Return the change feed folder that receives a table's committed inserts and updates."""
        return AtomicFolder(self.spark, f"{self.root}/feeds/{table}")

    def release_news(self) -> None:
        """Publish change feed data staged by the latest commits, even if their job has crashed."""
        for table in FEED_SCHEMAS:
            name = self.progress(f"feeds/{table}")
            if name and (feed := self.feed_folder(table)).exists(
                make_staging_name(name)
            ):
                feed.release(make_staging_name(name), name)

    def _draft_news(self, change: Change) -> tuple[str, str]:
        name = uuid.uuid4().hex
        df = conform_to_schema(
            _get_change_feed_rows(change), FEED_SCHEMAS[change.table]
        )
        df.write.parquet(
            f"{self.feed_folder(change.table).uri}/{make_staging_name(name)}"
        )
        return f"feeds/{change.table}", name

    def _highest_id(
        self,
        ids: Mapping[str, str],
        folders: Mapping[str, Collection[str]],
        lower_bound: int,
    ) -> int:
        id_dfs = (
            self._scan(table, folders[table]).selectExpr(ids[table])
            for table in folders
        )
        higher_ids = (
            reduce(DataFrame.union, id_dfs).toDF("id").filter(col("id") > lower_bound)
        )
        return higher_ids.agg(F.max("id")).first()[0] or lower_bound

    def _scan(self, table: str, folders: Collection[str]) -> DataFrame:
        schema = self._manifest["tables"][table]["schema"]
        if not folders:
            return self.spark.sql(
                f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>))"
            )
        with _FILE_LISTING_LOCK, session_settings(self.spark, _FILE_LISTING_SETTINGS):
            return self.spark.read.schema(schema).parquet(*folders)

    def _write(self, change: Change) -> dict[str, Any]:
        """Write a change's rows to a new folder and return the table's next manifest entry."""
        table, df = change.table, change.rows
        schema = ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)
        stored_schema = self._manifest["tables"].get(table, {}).get("schema", schema)
        if stored_schema != schema:
            raise SchemaMismatchError(
                f"{table} holds ({stored_schema}), not ({schema})"
            )

        folders = self.folders(table)
        unpartitioned_folders = [
            folder for folder, partition in folders.items() if partition is None
        ]
        is_partitioned = table in PARTITION_SPECS and not unpartitioned_folders
        if isinstance(change, Append):
            if replaced_folders := list(self._small_folders(folders)):
                df = df.union(self._scan(table, replaced_folders)).hint("rebalance")
        elif change.partitions is None:
            replaced_folders = list(folders)
        else:
            is_partitioned = True
            replaced_folders = unpartitioned_folders + [
                folder
                for folder, partition in folders.items()
                if partition in change.partitions
            ]
            if unpartitioned_folders:
                is_replaced = partition_expr(table).isin(*change.partitions)
                df = df.union(
                    self._scan(table, unpartitioned_folders).filter(~is_replaced)
                )

        path = f"{self.root}/tables/{table}/{uuid.uuid4().hex}"
        if is_partitioned:
            write_partitioned(df, table, path)
            new_folders = self._partitions_below(path)
        elif isinstance(change, Replace) and change.key_bits:
            write_key_ranges(df, table, path, change.key_bits)
            new_folders = self._partitions_below(path)
        else:
            write_unpartitioned(df, table, path)
            new_folders = {path: None}
        retained_folders = {
            folder: partition
            for folder, partition in folders.items()
            if folder not in replaced_folders
        }
        return {"schema": schema, "folders": retained_folders | new_folders}

    def _partitions_below(self, path: str) -> dict[str, str]:
        names = sorted(AtomicFolder(self.spark, path).names())
        return {f"{path}/{name}": name.partition("=")[2] for name in names}

    def _small_folders(self, folders: Mapping[str, str | None]) -> Iterator[str]:
        """Yield the folders to compact in each partition with at least ``MAX_FOLDERS`` folders.

        Selects the smaller half, plus any folder no larger than the total selected so far.
        """
        for partition, count in Counter(folders.values()).items():
            if count < MAX_FOLDERS:
                continue
            partition_folders = (
                folder for folder in folders if folders[folder] == partition
            )
            by_size = sorted(
                (AtomicFolder(self.spark, path).size(), path)
                for path in partition_folders
            )
            total_size = 0
            for rank, (size, folder) in enumerate(by_size):
                if rank < count // 2 or size <= total_size:
                    total_size += size
                    yield folder

    def _read(self, version: int) -> dict[str, dict[str, Any]]:
        if version == 0:
            return {"tables": {}, "progress": {}}
        return json.loads(self._manifests.read(_manifest_name(version)))

    def _read_latest(self) -> dict[str, dict[str, Any]]:
        """Find the latest manifest by exponential search, avoiding a directory listing."""

        def is_missing(offset: int) -> bool:
            return not self._manifests.exists(_manifest_name(self.version + offset))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        self.version += bisect_left(range(1, upper_bound), True, key=is_missing)
        return self._read(self.version)

    def _publish(
        self,
        tables: Mapping[str, dict[str, Any]],
        progress: Mapping[str, Any],
        unchanged: Collection[str] = (),
    ) -> None:
        """Publish entries in the next manifest, failing if another job has modified any of them."""
        while True:
            latest = self._read_latest()
            for section, names in {
                "tables": [*tables, *unchanged],
                "progress": progress,
            }.items():
                for name in names:
                    if latest[section].get(name) != self._manifest[section].get(name):
                        raise ConcurrentCommitError(
                            f"Another job changed {name} in {self.root}."
                        )
            versioned_entries = {
                name: {**entry, "version": self.version + 1}
                for name, entry in tables.items()
            }
            latest["tables"].update(versioned_entries)
            latest["progress"].update(progress)
            if self._manifests.publish(
                _manifest_name(self.version + 1), json.dumps(latest)
            ):
                break
        self.version += 1
        self._manifest["tables"].update(versioned_entries)
        self._manifest["progress"].update(progress)


def _get_change_feed_rows(change: Change) -> DataFrame | None:
    """Return the rows to publish to the table's change feed, if any."""
    if change.table not in FEED_SCHEMAS:
        return None
    return change.rows if isinstance(change, Append) else change.news


def _manifest_name(version: int) -> str:
    return f"{version:012d}.json"

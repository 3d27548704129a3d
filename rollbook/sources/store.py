"""A versioned store of Parquet tables with atomic multi-table commits.

Any folder of ``<table>.parquet`` files is a store. Jobs never overwrite existing data. They write new Parquet folders
under ``data/`` and then add a small manifest to ``_commits/`` that lists the folders of every table. Readers use the
latest manifest, so they never see partial output from an interrupted job.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections import ChainMap
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.frames import conform_to_schema, union_all
from rollbook.schema import RANGE_COLUMNS
from rollbook.scratch import new_scratch_path
from rollbook.session import run_concurrently
from rollbook.sources.changes import Change, ChangeFeed
from rollbook.sources.id_ranges import (
    split_into_even_ranges,
    prune_partitions,
    compute_quantile_ranges,
    parse_partition_range,
    write_range_partitions,
)
from rollbook.sources.paths import SharedPath

log = logging.getLogger(__name__)


class ConcurrentCommitError(RuntimeError):
    """Another job committed to the store after this one read it."""


class TableFiles(NamedTuple):
    """The Parquet folders that make up a table, and its schema once a job has written it."""

    folders: list[str]
    schema: str | None = None

    @property
    def is_ranged(self) -> bool:
        """Whether the entire table is range-partitioned by id."""
        return all(parse_partition_range(folder) is not None for folder in self.folders)

    def scans(self, spark: SparkSession) -> list[DataFrame]:
        """Return at most two scans. The first folder is read separately, as it may be external and partitioned."""
        reader = spark.read.schema(self.schema) if self.schema else spark.read
        first, rest = self.folders[:1], self.folders[1:]
        return [reader.parquet(*first), *([reader.parquet(*rest)] if rest else [])]


class Snapshot(Mapping[str, DataFrame]):
    """A read-only view of the tables as of one commit, unaffected by later commits."""

    def __init__(self, spark: SparkSession, files: Mapping[str, TableFiles]):
        self.spark = spark
        self.files = files
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = union_all(self.files[name].scans(self.spark))
        return self._opened[name]

    def part(self, name: str, folders: list[str]) -> DataFrame:
        """Read a subset of a table's folders."""
        return union_all(
            TableFiles(folders, self[name].schema.toDDL()).scans(self.spark)
        )

    def updated(self, staged: Mapping[str, TableFiles]) -> Snapshot:
        """Return a snapshot with the staged tables applied. Unchanged DataFrames are reused to avoid relisting."""
        next_snapshot = Snapshot(self.spark, {**self.files, **staged})
        next_snapshot._opened = {
            name: df for name, df in self._opened.items() if name not in staged
        }
        return next_snapshot

    def changed_since(
        self, previous: Snapshot, table_names: Iterable[str]
    ) -> list[str]:
        """Return the subset of ``table_names`` written to since the ``previous`` snapshot."""
        return [
            name
            for name in table_names
            if name in self and self.files[name].folders != previous.files[name].folders
        ]

    def unshared_with(self, other: Snapshot, name: str) -> DataFrame:
        """Read the table's folders that ``other`` does not share. Only these rows can differ between the snapshots."""
        shared_folders = set(other.files[name].folders)
        unshared_folders = [
            folder
            for folder in self.files[name].folders
            if folder not in shared_folders
        ]
        return (
            self.part(name, unshared_folders)
            if unshared_folders
            else self[name].limit(0)
        )

    def __contains__(self, name: object) -> bool:
        return name in self.files

    def __iter__(self) -> Iterator[str]:
        return iter(self.files)

    def __len__(self) -> int:
        return len(self.files)


class Store:
    """A table store opened at its latest commit or at an earlier ``version``. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        root_path = SharedPath(spark, root)
        self.spark = spark
        self.root = str(root_path)
        if version is None:
            commit_files = [
                name
                for name in (root_path / "_commits").names()
                if name.endswith(".json")
            ]
            version = int(commit_files[-1].removesuffix(".json")) if commit_files else 0
        if version:
            manifest = json.loads(self._commit_file(version).read_text())
        else:
            parquet_names = [
                name for name in root_path.names() if name.endswith(".parquet")
            ]
            manifest = {
                "notes": {},
                "tables": {
                    name.removesuffix(".parquet"): {"folders": [name]}
                    for name in parquet_names
                },
            }
        self.version = version
        self.notes: dict[str, Any] = manifest["notes"]
        self.tables = Snapshot(
            spark,
            {name: self._locate(entry) for name, entry in manifest["tables"].items()},
        )
        self.feed: ChangeFeed | None = None

    def branch(self, root: str) -> Store:
        """Create a shallow clone at ``root`` from the current version, without copying data or modifying this store."""
        clone = Store(self.spark, root)
        if clone.tables:
            raise FileExistsError(f"{root} already holds tables")
        clone.version = max(0, self.version - 1)
        clone.publish(self.tables.files, self.notes)
        return clone

    def follow(self) -> ChangeFeed:
        """Start a change feed that records all subsequent changes to this store, including those of dry runs."""
        self.feed = ChangeFeed()
        return self.feed

    def export_folder(self, name: str) -> str:
        """Return the folder of the latest export with this name, such as scripts or spreadsheets."""
        return f"{self.root}/exports/v{self.notes.get(f'exported:{name}', self.version)}/{name}"

    def commit(self, change: Change) -> None:
        """Stage a change and publish it atomically."""
        self.publish(self.stage(change), change.notes)

    def stage(self, change: Change) -> dict[str, TableFiles]:
        """Write the changed tables concurrently without publishing them."""
        table_names = change.table_names
        writes = [partial(self._stage_table, name, change) for name in table_names]
        staged = dict(
            zip(table_names, run_concurrently(self.spark, *writes, *change.checks))
        )
        if self.feed:
            self.feed.record(change, self.tables)
        return {**change.staged, **staged}

    def publish(
        self, staged: Mapping[str, TableFiles], notes: Mapping[str, Any]
    ) -> None:
        """Publish the staged tables as the next version."""
        version = self.version + 1
        tables = self.tables.updated(staged)
        notes = {**self.notes, **notes}
        table_entries = {
            name: {
                "folders": [folder.removeprefix(f"{self.root}/") for folder in folders],
                "schema": schema,
            }
            for name, (folders, schema) in tables.files.items()
        }
        manifest_json = json.dumps({"notes": notes, "tables": table_entries}, indent=1)
        try:
            self._commit_file(version).create_text(manifest_json)
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.root} has changed since version {self.version} was read"
            ) from error
        self.version, self.notes, self.tables = version, notes, tables
        log.info(
            "Committed version %d of %s: %s", version, self.root, ", ".join(staged)
        )

    def compact(self, table_names: Iterable[str]) -> None:
        """Rewrite each table into balanced id range partitions, or into a single folder if it has no range column."""
        tables = {name: self.tables[name] for name in table_names}
        staged = {
            name: TableFiles(self._write(name, df), df.schema.toDDL())
            for name, df in tables.items()
        }
        self.publish(staged, {})

    def _commit_file(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/_commits/{version:010d}.json")

    def _locate(self, entry: Mapping[str, Any]) -> TableFiles:
        """Resolve a manifest entry. Internal paths are relative so the store can be moved; external ones are URIs."""
        folders = [
            folder if ":/" in folder else f"{self.root}/{folder}"
            for folder in entry["folders"]
        ]
        return TableFiles(folders, entry.get("schema"))

    def _stage_table(self, name: str, change: Change) -> TableFiles:
        if name in change.replace and not (
            change.edits_by_id(name) and self.tables.files[name].is_ranged
        ):
            # Range partitioning would shuffle the whole table, so defer it until the first delete that needs it.
            df = change.replace[name]
            return TableFiles(
                self._write(name, df, ranges=[]), df.schema.toNullable().toDDL()
            )
        schema = (
            self.tables[name] if name in self.tables else change.append[name]
        ).schema.toNullable()

        def write_appended_rows() -> list[str]:
            new_ids = change.new_ids.get(name)
            if name not in change.append or (new_ids is not None and not new_ids):
                return []
            ranges = split_into_even_ranges(self.spark, new_ids) if new_ids else None
            return self._write(
                name, conform_to_schema(change.append[name], schema), ranges
            )

        existing_folders, appended_folders = run_concurrently(
            self.spark, lambda: self._revise(name, change), write_appended_rows
        )
        return TableFiles(existing_folders + appended_folders, schema.toDDL())

    def _revise(self, name: str, change: Change) -> list[str]:
        """Apply deletes and updates with an anti-join on the affected partitions, and return the table's folders."""
        folders = self.tables.files[name].folders if name in self.tables else []
        keys_df = change.outgoing_keys(name)
        range_column = RANGE_COLUMNS.get(name)
        if keys_df is not None and range_column in keys_df.columns:
            affected_folders = prune_partitions(
                folders, keys_df.select(range_column), partial(self.tables.part, name)
            )
        else:
            affected_folders = [] if keys_df is None or keys_df.isEmpty() else folders
        if not affected_folders:
            return folders
        existing_df = self.tables.part(name, affected_folders)
        affected_ranges = {
            folder: parse_partition_range(folder) for folder in affected_folders
        }
        output_ranges = (
            compute_quantile_ranges(existing_df, range_column)
            if range_column and None in affected_ranges.values()
            else list(affected_ranges.values())
        )
        rewritten_folders = self._write(
            name, change.revised(name, existing_df), output_ranges
        )
        return [
            folder for folder in folders if folder not in affected_ranges
        ] + rewritten_folders

    def _write(
        self, name: str, df: DataFrame, ranges: Sequence[range] | None = None
    ) -> list[str]:
        """Write rows to new folders, partitioned by id range, and return their paths.

        ``ranges`` defaults to quantile ranges computed from the data. With no ranges, a single folder is written.
        """
        folder = f"{self.root}/data/{name}/v{self.version + 1}-{uuid.uuid4().hex}"
        range_column = RANGE_COLUMNS.get(name)
        if range_column and ranges is None:
            ranges = compute_quantile_ranges(df, range_column)
            if not ranges and df.isEmpty():
                return []
        if range_column and ranges:
            return write_range_partitions(df, range_column, ranges, folder)
        df.write.parquet(folder)
        return [folder]


class DryRunStore:
    """A ``Store`` substitute for dry runs. Commits appear in ``tables`` as lazy DataFrames, and nothing is written."""

    def __init__(self, store: Store):
        self.spark = store.spark
        self.root = store.root
        self.feed = store.feed
        self.notes = dict(store.notes)
        self.tables: Mapping[str, DataFrame] = store.tables

    def commit(self, change: Change) -> None:
        self.publish(self.stage(change), change.notes)

    def stage(self, change: Change) -> dict[str, DataFrame]:
        run_concurrently(self.spark, *change.checks)
        if self.feed:
            self.feed.record(change, self.tables)
        updated_tables = change.applied_to(self.tables)
        return {name: updated_tables[name] for name in change.table_names}

    def publish(
        self, staged: Mapping[str, DataFrame], notes: Mapping[str, Any]
    ) -> None:
        self.tables = ChainMap(dict(staged), self.tables)
        self.notes.update(notes)


Target = Store | DryRunStore


def get_commit_target(store: Store, commit: bool) -> Target:
    """Return the store itself if ``commit`` is true, otherwise a dry-run wrapper around it."""
    return store if commit else DryRunStore(store)


def open_store(spark: SparkSession, folder: str) -> Store:
    """Open the store in ``folder``. Raise ``FileNotFoundError`` if it contains no tables."""
    store = Store(spark, folder)
    if not store.tables:
        raise FileNotFoundError(f"{folder} holds no tables")
    return store


def open_tables(spark: SparkSession, folder: str) -> Snapshot:
    """Return the latest snapshot of the tables in ``folder``."""
    return open_store(spark, folder).tables


def create_working_copy(spark: SparkSession, folder: str) -> Store:
    """Shallow-clone the store in ``folder`` into the shared scratch folder, leaving the original unchanged."""
    return open_store(spark, folder).branch(new_scratch_path(spark, "store"))

"""Crash-safe export files for imports: any file left missing or truncated by an interruption can be restored.

An import commits its rows together with one ``owed_exports`` manifest row per file, recording its path and size in
bytes. After any failure, the pending exports are the difference between that manifest and the files on disk.

The commit also marks the import as unfinished until its exports are written. The next import that finds this marker
writes them first. If it receives the same input files, it is treated as a restart and does not reload them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, concat, expr, lit
from pyspark.sql.types import StructType

from rollbook.operators.frames import conform_to_schema, create_literal_df
from rollbook.operators.joins import lookup_join
from rollbook.schema import Tables
from rollbook.scratch import materialize
from rollbook.session import run_concurrently
from rollbook.sources.changes import Change
from rollbook.sources.listing import find_files
from rollbook.sources.paths import SharedPath
from rollbook.sources.store import Store, TableFiles, Target
from rollbook.sources.text_files import check_writable, write_named_files

# The export manifest table, and the table storing the lines of exports that cannot be regenerated from other tables.
OWED = "owed_exports"
KEPT_LINES = "owed_export_lines"
MISSING = "missing"
PARTIAL = "partial"
WHOLE = "whole"

_EXPECTED_EXPORTS_SCHEMA = (
    "kind STRING, source STRING, version BIGINT, file_id BIGINT, import_id BIGINT, source_path STRING, "
    "fingerprint BIGINT, file STRING, byte_count BIGINT"
)


@dataclass(frozen=True)
class ExportKind:
    """A type of export, with its folder ``name`` and its ``source`` input table.

    ``render`` regenerates the lines for the given manifest rows from the tables. If it is None, the lines are stored.
    """

    name: str
    source: str
    render: Callable[[Tables, DataFrame], DataFrame] | None = None


class ExportSink:
    """Context manager that commits an import's changes and writes its exports. A clean exit marks it as finished.

    ``uploaded`` holds the ``file_id``, ``source_path`` and ``fingerprint`` of the input files; if it is None, no exports
    are written. ``loaded_before`` holds the ``file_id`` and ``import_id`` of the input files already committed by an
    unfinished import, or None if there is no such import.
    """

    def __init__(self, kind: ExportKind, store: Target, uploaded: DataFrame | None):
        self.kind = kind
        self.store = store
        self.uploaded = uploaded
        self.loaded_before: DataFrame | None = None
        self._writes = uploaded is not None and isinstance(store, Store)
        self._note = f"unfinished:{kind.name}"
        self._not_restarted: list[int] = store.notes.get(self._note, [])

    def __enter__(self) -> ExportSink:
        if self._writes:
            check_export_folder(self.store)
        if self._not_restarted and self.uploaded is not None:
            manifest = owed_exports(self.store).where(
                col("version").isin(self._not_restarted)
            )
            joined = materialize(
                manifest.drop("file_id").join(
                    self.uploaded, ["source_path", "fingerprint"], "left"
                )
            )
            self.loaded_before = joined.where("file_id IS NOT NULL").select(
                "file_id", "import_id"
            )
            self._not_restarted = sorted(
                joined.where("file_id IS NULL").agg(collect_set("version")).first()[0]
            )
            if self._writes:
                restore_exports(self.store, [self.kind], manifest)
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        if (
            exc_type is None
            and self._writes
            and self.store.notes.get(self._note, []) != self._not_restarted
        ):
            self.store.commit(Change(notes={self._note: self._not_restarted}))

    def commit(
        self,
        change: Change,
        files: DataFrame,
        lines: Callable[[], DataFrame],
        staged: Mapping | None = None,
    ) -> None:
        """Commit a change together with its already ``staged`` tables, then write its exports.

        ``files`` maps each ``file_id`` to its export ``file``. Only files with content in ``lines`` enter the manifest.
        """
        store, staged = self.store, dict(staged or {})
        if not self._writes:
            return store.publish(store.stage(change) | staged, change.notes)
        version = store.version + 1
        path = concat(lit(f"v{version}/{self.kind.name}/"), "file")

        def stage_exports() -> tuple[DataFrame, dict[str, TableFiles]]:
            rendered = materialize(
                lines().select(path.alias("file"), "head", "place", "text")
            )
            manifest = self._owed(files.withColumn("file", path), rendered, version)
            stored_lines = {} if self.kind.render else {KEPT_LINES: rendered}
            return rendered, store.stage(
                Change(append={OWED: manifest, **stored_lines})
            )

        staged_changes, (rendered, staged_exports) = run_concurrently(
            store.spark, lambda: store.stage(change), stage_exports
        )
        notes = {
            self._note: [*store.notes.get(self._note, []), version],
            f"exported:{self.kind.name}": version,
        }
        store.publish(
            staged_changes | staged | staged_exports, {**change.notes, **notes}
        )
        SharedPath(store.spark, store.export_folder(self.kind.name)).make_folder()
        write_named_files(rendered, exports_root(store), exist_ok=True)

    def _owed(self, files: DataFrame, lines: DataFrame, version: int) -> DataFrame:
        file_sizes = lines.groupBy("file").agg(
            expr("max(octet_length(head)) + sum(octet_length(text)) AS byte_count")
        )
        metadata_columns = {
            "kind": lit(self.kind.name),
            "source": lit(self.kind.source),
            "version": lit(version),
        }
        manifest = (
            files.join(self.uploaded, "file_id")
            .join(file_sizes, "file")
            .withColumns(metadata_columns)
        )
        return conform_to_schema(manifest, StructType.fromDDL(_EXPECTED_EXPORTS_SCHEMA))


def owed_exports(store: Target) -> DataFrame:
    """Return the export manifest for all imports, or an empty DataFrame if it does not exist yet."""
    return (
        store.tables[OWED]
        if OWED in store.tables
        else create_literal_df(store.spark, [], _EXPECTED_EXPORTS_SCHEMA)
    )


def exports_root(store: Target) -> str:
    """Return the root folder that the manifest's ``file`` paths are relative to."""
    return f"{store.root}/exports"


def check_export_folder(store: Store) -> None:
    """Fail fast, before anything is committed, if the export folder is not writable."""
    check_writable(store.spark, exports_root(store))


def restore_exports(
    store: Store, kinds: Iterable[ExportKind], manifest: DataFrame
) -> DataFrame:
    """Rewrite exports that are missing or the wrong size. Return the manifest with each prior status in ``found``."""
    check_export_folder(store)
    existing_files = find_files(store.spark, exports_root(store)).files.selectExpr(
        "name AS file", "size"
    )
    status_sql = f"CASE WHEN size IS NULL THEN '{MISSING}' WHEN size = byte_count THEN '{WHOLE}' ELSE '{PARTIAL}' END"
    statuses = materialize(
        manifest.join(existing_files, "file", "left").withColumn(
            "found", expr(status_sql)
        )
    )
    for kind in kinds:
        incomplete = statuses.where(f"found <> '{WHOLE}' AND kind = '{kind.name}'")
        if not incomplete.isEmpty():
            tables = store.tables
            lines = (
                kind.render(tables, incomplete)
                if kind.render
                else lookup_join(tables[KEPT_LINES], incomplete, "file", "semi")
            )
            write_named_files(lines, exports_root(store), exist_ok=True)
    return statuses

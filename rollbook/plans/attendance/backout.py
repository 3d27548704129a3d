"""Back out attendance imports from the store, using the ids recorded in the manifest.

A run's ids are consecutive and the three tables are partitioned by id range, so a backout is an anti-join over the few
partitions that contain the run. No other partition is read or written.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from rollbook.operators.compare import find_duplicate_groups
from rollbook.operators.frames import union_all
from rollbook.operators.joins import lookup_join, narrowed
from rollbook.plans.attendance.ledger import (
    BACKOUTS,
    MANIFEST,
    MANIFEST_COLUMNS,
    get_active_runs,
    get_numbered_runs,
    find_runs_by_file_id,
    with_sources,
)
from rollbook.plans.attendance.records import (
    ATTENDANCE_UPLOAD_COLUMNS,
    fingerprints,
    select_raw_columns,
)
from rollbook.plans.outcome import JobResult, frees_scratch
from rollbook.schema import Reference, Tables, get_references_to
from rollbook.scratch import materialize
from rollbook.sources.changes import Change
from rollbook.sources.store import Store, Target, get_commit_target


class StillReferencedError(RuntimeError):
    """Raised when a backout would delete rows that remaining rows still reference."""


@frees_scratch
def back_out_runs(runs: DataFrame, target: Store, *, commit: bool = False) -> JobResult:
    """Delete exactly the rows inserted by the runs with the given ``import_id`` values.

    The summary counts each run's recorded ids. The same commit marks the run as backed out in the ledger, so the
    operation is idempotent.
    """
    store = get_commit_target(target, commit)
    change, summary = plan_backout(store, runs)
    if change.table_names:
        store.commit(change)
    return JobResult(summary, store.tables)


def back_out_files(
    files: DataFrame, target: Store, *, commit: bool = False
) -> JobResult:
    """Back out the runs with the given ``file_id`` values. A ``file_id`` that matches several runs is rejected."""
    return back_out_runs(
        find_runs_by_file_id(target.tables, files), target, commit=commit
    )


@frees_scratch
def back_out_resubmissions(
    uploads: DataFrame,
    target: Store,
    *,
    commit: bool = False,
    sources: DataFrame | None = None,
) -> JobResult:
    """Back out duplicate runs of these files (same records in any order), keeping the first run of each group."""
    files = with_sources(fingerprints(uploads), sources).select(
        "file_id", "source_path", "fingerprint"
    )
    runs = materialize(
        get_active_runs(target.tables)
        .drop("file_id")
        .join(files, ["source_path", "fingerprint"])
    )
    imported_records = lookup_join(
        select_raw_columns(uploads),
        runs.select("file_id", "import_id"),
        "file_id",
        "inner",
    )
    duplicate_runs = find_duplicate_groups(
        imported_records, "import_id", ATTENDANCE_UPLOAD_COLUMNS
    )
    result = back_out_runs(duplicate_runs, target, commit=commit)
    summary = (
        duplicate_runs.join(runs.select("import_id", "file_id"), "import_id")
        .join(
            runs.selectExpr("import_id AS original", "file_id AS original_file_id"),
            "original",
        )
        .join(result.summary.drop("file_id"), "import_id")
    )
    return JobResult(summary.drop("original"), result.tables)


def plan_backout(store: Target, runs: DataFrame) -> tuple[Change, DataFrame]:
    """Return a change that deletes the given runs' type links, attendance and instances, along with per-run counts.

    Only active runs are included. The change raises ``StillReferencedError`` if it would orphan rows added later.
    """
    tables = store.tables
    selected_runs = materialize(
        get_active_runs(tables).join(runs.select("import_id"), "import_id", "semi")
    )
    # A run's attendance ids start at its import_id. These bounds let every scan prune data outside the id range.
    bound_exprs = [
        f"struct(min({start_col}), max({start_col} + id_count - 1))"
        for start_col in ("import_id", "first_instance_id")
    ]
    attendance_bounds, instance_bounds = selected_runs.selectExpr(*bound_exprs).first()
    pruned_manifest = tables[MANIFEST].where(
        col("import_id").between(*attendance_bounds)
    )
    manifest_entries = materialize(
        lookup_join(
            pruned_manifest, selected_runs, "import_id", "semi", row_count="id_count"
        )
    )
    counts = manifest_entries.groupBy("import_id").agg(
        expr("count_if(table_name = 'event_instances') AS instances_deleted"),
        expr("count_if(table_name = 'attendance') AS attendance_deleted"),
        expr("count_if(table_name = 'attendance_type_links') AS links_deleted"),
    )
    summary = (
        selected_runs.select("import_id", "file_id", "source_name")
        .join(counts, "import_id", "left")
        .fillna(0)
    )
    if attendance_bounds[0] is None:
        return Change(), summary

    bounds = {"attendance": attendance_bounds, "event_instances": instance_bounds}
    deletions = {
        table: manifest_entries.where(col("table_name") == table).selectExpr(
            f"row_id AS {column}"
        )
        for table, column in MANIFEST_COLUMNS.items()
    }

    def check_referential_integrity() -> None:
        references = [
            reference
            for table in deletions
            for reference in get_references_to(table, tables)
        ]
        orphaned_ids = union_all(
            _find_orphaned_ids(tables, ref, deletions, bounds[ref.target])
            for ref in references
        )
        if violation := orphaned_ids.agg(F.min(struct("reference", "id"))).first()[0]:
            raise StillReferencedError(
                f"{violation.reference} still holds the id {violation.id}; nothing was deleted"
            )

    backout_records = summary.select(
        "import_id",
        lit(datetime.now(timezone.utc)).alias("backed_out_at"),
        expr("instances_deleted + attendance_deleted + links_deleted AS rows_deleted"),
    )
    return (
        Change(
            delete=deletions,
            append={BACKOUTS: backout_records},
            checks=[check_referential_integrity],
        ),
        summary,
    )


def count_remaining_rows(tables: Tables, *group_cols: str) -> DataFrame:
    """Count the imported rows still in the three tables and find the largest head count, grouped by manifest columns."""
    remaining_rows = union_all(
        tables[MANIFEST]
        .where(col("table_name") == table)
        .join(tables[table].withColumnRenamed(column, "row_id"), "row_id")
        .select(
            *group_cols,
            "table_name",
            *(["pax_count"] if table == "event_instances" else []),
        )
        for table, column in MANIFEST_COLUMNS.items()
    )
    return remaining_rows.groupBy(*group_cols).agg(
        expr("count_if(table_name = 'event_instances') AS instance_count"),
        expr("count_if(table_name = 'attendance') AS attendance_count"),
        expr("count_if(table_name = 'attendance_type_links') AS link_count"),
        expr("max(pax_count) AS largest_event"),
    )


def build_run_report(tables: Tables) -> DataFrame:
    """Return every run in the ledger with its remaining row counts in the three tables."""
    aliases = {
        "instance_count": "instances_left",
        "attendance_count": "attendance_left",
        "link_count": "links_left",
    }
    runs = get_numbered_runs(tables).join(
        count_remaining_rows(tables, "import_id"), "import_id", "left"
    )
    count_exprs = [
        f"coalesce({count_col}, 0) AS {alias}" for count_col, alias in aliases.items()
    ]
    return runs.selectExpr(
        "import_id",
        "source_name",
        "run_no",
        "imported_at",
        "status",
        "rows_deleted",
        *count_exprs,
    )


def _find_orphaned_ids(
    tables: Tables, reference: Reference, deletions: Tables, bounds: tuple[int, int]
) -> DataFrame:
    """Return the ids to be deleted that remaining rows still reference. All such ids must lie within ``bounds``."""
    referencing_rows = tables[reference.table].where(
        col(reference.column).between(*bounds)
    )
    if reference.table in deletions:
        referencing_rows = narrowed(
            referencing_rows, deletions[reference.target].toDF(reference.column)
        )
        referencing_rows = referencing_rows.join(
            deletions[reference.table], MANIFEST_COLUMNS[reference.table], "anti"
        )
    orphaned_ids = (
        reference.ids({reference.table: referencing_rows})
        .distinct()
        .join(deletions[reference.target], "id", "semi")
    )
    return orphaned_ids.withColumn("reference", lit(reference.name))

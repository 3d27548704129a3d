"""Attendance jobs and reports that run against a folder containing the stored tables and the ``post_rows`` uploads.

Commits go to a working copy in the shared folder; the input folder is never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.attendance import (
    backout,
    corrections,
    imports,
    incremental,
    reports,
    scripts,
    spreadsheets,
)
from rollbook.plans.attendance.checks import validate_uploads
from rollbook.plans.attendance.ledger import (
    MANIFEST,
    MANIFEST_COLUMNS,
    RUNS,
    sources_from_file_ids,
)
from rollbook.plans.attendance.records import ATTENDANCE_UPLOAD_COLUMNS
from rollbook.plans.attendance.versions import find_id_corrections, import_corrections
from rollbook.plans.exports import exports_root
from rollbook.schema import RECORD_KEY
from rollbook.scratch import new_scratch_path
from rollbook.sources.changes import Change
from rollbook.sources.csv_files import read_csv_records
from rollbook.sources.listing import list_files
from rollbook.sources.store import Store, open_tables, create_working_copy

_RESUMABLE_BATCHES = 3


def required_field_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the attendance records that are missing a required value."""
    return reports.required_field_errors(open_tables(spark, folder)["post_rows"])


def duplicate_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Return attendees listed more than once for an event in the same file, with their record numbers."""
    return reports.duplicate_attendance(open_tables(spark, folder)["post_rows"])


def events_without_leader(spark: SparkSession, folder: str) -> DataFrame:
    """Return the uploaded events that have no leader."""
    return reports.events_without_leader(open_tables(spark, folder)["post_rows"])


def events_with_many_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the leader records of uploaded events that have multiple leaders."""
    return reports.events_with_many_leaders(open_tables(spark, folder)["post_rows"])


def referenced_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the org, location, series and user ids referenced by each attendance file."""
    return reports.referenced_ids(open_tables(spark, folder)["post_rows"])


def missing_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ids in attendance files that do not exist in the database."""
    tables = open_tables(spark, folder)
    return reports.missing_foreign_keys(tables["post_rows"], tables)


def split_events(spark: SparkSession, folder: str) -> DataFrame:
    """Report where small differences between records would split one workout into multiple events."""
    return reports.split_events(open_tables(spark, folder)["post_rows"])


def upload_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile missing values, cardinality and maximum length for each column of each attendance file."""
    return reports.column_profile(open_tables(spark, folder)["post_rows"])


def import_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the loadable files by org and month, alongside the stored event instance counts."""
    tables = open_tables(spark, folder)
    return reports.import_coverage(tables["post_rows"], tables)


def attendance_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the record-level violations to fix first in each rejected attendance file."""
    tables = open_tables(spark, folder)
    return validate_uploads(tables["post_rows"], tables, to_load=False).violations()


def import_attendance_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the events that an import would create."""
    tables = open_tables(spark, folder)
    return reports.event_preview(tables["post_rows"], tables)


def import_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Import the valid attendance files and return each file's verdict and counts."""
    store = create_working_copy(spark, folder)
    return imports.import_files(store.tables["post_rows"], store, commit=True).summary


def load_event_instances(spark: SparkSession, folder: str) -> DataFrame:
    """Import the valid attendance files and return the inserted event instances."""
    store = create_working_copy(spark, folder)
    inserted = imports.import_files(
        store.tables["post_rows"], store, commit=True
    ).reports["event_instances"]
    return inserted.drop("import_id")


def load_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Import the valid attendance files and return the inserted attendance rows with their leader links."""
    store = create_working_copy(spark, folder)
    inserted = imports.import_files(
        store.tables["post_rows"], store, commit=True
    ).reports["attendance"]
    return inserted.selectExpr(
        *RECORD_KEY,
        "first_row_idx",
        "id AS attendance_id",
        "event_instance_id",
        "user_id",
        "is_planned",
        "attendance_type_id",
    )


def import_attendance_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Import the valid events from every file, quarantine the rest, and return each event's verdict."""
    store = create_working_copy(spark, folder)
    return imports.import_sound_events(
        store.tables["post_rows"], store, commit=True
    ).summary


def import_attendance_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Import only new events and attendees, and return the outcome for each event."""
    store = create_working_copy(spark, folder)
    return incremental.import_new_attendance(
        store.tables["post_rows"], store, commit=True
    ).summary


def import_corrected_files(spark: SparkSession, folder: str) -> DataFrame:
    """Import the latest valid version of each file in ``helpdesk_rows`` and return the outcome for every file."""
    store = create_working_copy(spark, folder)
    return import_corrections(store.tables["helpdesk_rows"], store, commit=True).summary


def corrected_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid but incorrect org, location and series ids in ``helpdesk_rows``, with their corrections."""
    tables = open_tables(spark, folder)
    return find_id_corrections(tables["helpdesk_rows"], tables)


def onboard_users_then_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Import users, then attendance files that reference users by email, and return each attendance file's verdict."""
    store = create_working_copy(spark, folder)
    return corrections.onboard(
        store.tables["user_rows"], store.tables["post_rows"], store, commit=True
    ).summary


def remap_uploads_after_merges(spark: SparkSession, folder: str) -> DataFrame:
    """Remap merged user and org ids in attendance files to the surviving ids, and return the changed records."""
    store = create_working_copy(spark, folder)
    uploads = store.tables["post_rows"]
    merge_requests = store.tables["merge_requests"]
    return corrections.remap_after_merges(
        uploads, merge_requests, store, commit=True
    ).summary


def backout_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Import the valid attendance files and return the manifest of ids created by each import."""
    store = create_working_copy(spark, folder)
    return imports.import_files(store.tables["post_rows"], store, commit=True).tables[
        MANIFEST
    ]


def backout_resubmitted_files(spark: SparkSession, folder: str) -> DataFrame:
    """Import the valid attendance files and back out those that duplicate an earlier file."""
    store = create_working_copy(spark, folder)
    uploads = store.tables["post_rows"]
    imports.import_files(uploads, store, commit=True)
    return backout.back_out_resubmissions(uploads, store, commit=True).summary.drop(
        "import_id", "source_name"
    )


def export_backout_scripts(spark: SparkSession, folder: str) -> DataFrame:
    """Import the valid attendance files, write an SQL backout script for each, and summarize the scripts' deletions."""
    store = create_working_copy(spark, folder)
    uploads = store.tables["post_rows"]
    imports.import_files(
        uploads, store, commit=True, sources=sources_from_file_ids(uploads)
    )
    deletions = scripts.read_backout_scripts(spark, exports_root(store))
    return (
        store.tables[RUNS]
        .select("import_id", "file_id")
        .join(deletions, "import_id")
        .drop("import_id")
    )


def export_attendance_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export stored events and attendees as one upload-format CSV per org, and return the exported records."""
    output_path = new_scratch_path(spark, "attendance_files")
    spreadsheets.write_attendance_files(open_tables(spark, folder), output_path)
    return read_csv_records(
        list_files(spark, output_path), ATTENDANCE_UPLOAD_COLUMNS
    ).selectExpr("org_id", "row_idx AS record_no", *ATTENDANCE_UPLOAD_COLUMNS[1:])

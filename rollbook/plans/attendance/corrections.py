"""Resolve or remap the ids in attendance uploads based on user imports and merges."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from rollbook.functions.parsing import parse_integer
from rollbook.operators.joins import lookup_join, narrowed, sparse_lookup_join
from rollbook.operators.validation import validate_distinct_cells
from rollbook.plans.attendance.checks import validate_uploads, find_duplicate_attendees
from rollbook.plans.attendance.imports import commit_files
from rollbook.plans.attendance.records import select_raw_columns
from rollbook.plans.exports import check_export_folder
from rollbook.plans.merges.requests import select_non_conflicting_pairs, check_requests
from rollbook.plans.outcome import JobResult, frees_scratch
from rollbook.plans.users.imports import commit_user_files
from rollbook.schema import RECORD_KEY
from rollbook.scratch import materialize
from rollbook.sources.changes import Change
from rollbook.sources.store import Store, get_commit_target

REMAPPED = "remapped_post_rows"


@frees_scratch
def onboard(
    user_uploads: DataFrame,
    attendance_uploads: DataFrame,
    target: Store,
    *,
    commit: bool = False,
    sources: DataFrame | None = None,
) -> JobResult:
    """Import users, then attendance files that may reference existing or new users by email.

    Numeric ids in a file must reference existing users, since a new user's id cannot be known in advance.
    The summary has one row per attendance file.
    """
    store = get_commit_target(target, commit)
    if commit and sources is not None:
        check_export_folder(target)
    tables_before = store.tables
    user_import = commit_user_files(user_uploads, store)

    new_ids = (
        user_import.reports["accounts"]
        .where("stored_id IS NULL")
        .selectExpr("id", "id AS new_user_id")
    )
    email_records = (
        select_raw_columns(attendance_uploads)
        .where("contains(user_id, '@')")
        .select(*RECORD_KEY, "user_id")
    )
    matched_users = narrowed(
        store.tables["users"], email_records.selectExpr("user_id AS email")
    )
    ids_by_email = matched_users.groupBy(col("email").alias("user_id")).agg(
        F.min("id").alias("id")
    )
    replacements = materialize(
        lookup_join(
            email_records, ids_by_email.join(new_ids, "id", "left"), "user_id", "inner"
        )
    )
    resolved = _apply_cell_corrections(
        attendance_uploads,
        replacements.selectExpr(*RECORD_KEY, "CAST(id AS STRING) AS user_id"),
    )

    # Validation uses the pre-import users table, so exempt the ids resolved here from the unknown id check.
    validation = validate_uploads(materialize(resolved), tables_before)
    exemptions = replacements.selectExpr(
        *RECORD_KEY, "'unknown_id' AS failed_check", "'user_id' AS column_name"
    )
    violations = materialize(
        validation.faults.join(exemptions, exemptions.columns, "anti")
    )
    attendance_import = commit_files(
        replace(validation, faults=violations), store, sources
    )
    replacement_counts = replacements.groupBy("file_id").agg(
        expr("count(*) AS replaced_count"),
        expr("count(DISTINCT new_user_id) AS new_user_count"),
    )
    summary = (
        attendance_import.summary.select("file_id", "verdict", "record_count")
        .join(replacement_counts, "file_id", "left")
        .fillna(0)
    )
    return JobResult(
        summary,
        store.tables,
        {
            **attendance_import.reports,
            "user_violations": user_import.reports["violations"],
        },
    )


@frees_scratch
def remap_after_merges(
    uploads: DataFrame, requests: DataFrame, target: Store, *, commit: bool = False
) -> JobResult:
    """Remap uploads to the surviving ids of accepted user and org merges, and write all their records to a table.

    The requests are validated against the target's tables, so run this on the pre-merge tables.
    The summary has one row per changed record, and flags duplicate attendees in the remapped records.
    """
    store = get_commit_target(target, commit)
    id_mapping = materialize(
        select_non_conflicting_pairs(
            check_requests(requests, store.tables, "user", "org")
        )
    ).selectExpr(
        "IF(kind = 'user', 'user_id', 'org_id') AS column_name", "old_id", "new_id"
    )

    def find_merged_ids(raw_values: DataFrame) -> DataFrame:
        parsed = raw_values.withColumn("old_id", parse_integer("raw_value"))
        return parsed.join(id_mapping, ["column_name", "old_id"]).drop("old_id")

    corrections = materialize(
        validate_distinct_cells(
            select_raw_columns(uploads),
            RECORD_KEY,
            ["org_id", "user_id"],
            find_merged_ids,
        )
        .groupBy(*RECORD_KEY)
        .agg(
            expr(
                "CAST(max(new_id) FILTER (WHERE column_name = 'org_id') AS STRING) AS org_id"
            ),
            expr(
                "CAST(max(new_id) FILTER (WHERE column_name = 'user_id') AS STRING) AS user_id"
            ),
        )
    )
    store.commit(
        Change(replace={REMAPPED: _apply_cell_corrections(uploads, corrections)})
    )

    remapped = store.tables[REMAPPED]
    change_flags = corrections.selectExpr(
        *RECORD_KEY,
        "isnotnull(org_id) AS org_changed",
        "isnotnull(user_id) AS user_changed",
    )
    summary = (
        sparse_lookup_join(
            select_raw_columns(remapped).select(*RECORD_KEY, "org_id", "user_id"),
            change_flags,
            RECORD_KEY,
            "inner",
        )
        .join(
            find_duplicate_attendees(remapped).selectExpr(
                *RECORD_KEY, "true AS now_duplicate"
            ),
            list(RECORD_KEY),
            "left",
        )
        .fillna(False)
    )
    return JobResult(summary, store.tables, {"remapped_records": remapped})


def _apply_cell_corrections(uploads: DataFrame, corrections: DataFrame) -> DataFrame:
    """Overwrite upload cells with the non-null values in ``corrections``. Unaffected records are not shuffled."""
    aliases = {
        name: f"_corrected_{name}"
        for name in corrections.columns
        if name not in RECORD_KEY
    }
    joined = sparse_lookup_join(
        uploads, corrections.withColumnsRenamed(aliases), RECORD_KEY
    )
    corrected_columns = {name: coalesce(alias, name) for name, alias in aliases.items()}
    return joined.withColumns(corrected_columns).drop(*aliases.values())

"""Entry points for the user jobs and reports.

Each takes a folder containing the stored tables and the uploaded ``user_rows``. That folder is read-only; all output
is written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.joins import lookup_join
from rollbook.plans.users import checks, exports, history, imports
from rollbook.scratch import new_scratch_path
from rollbook.sources.store import open_tables, create_working_copy


def first_invalid_user_row(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first record in each user file that is missing a required value."""
    return checks.find_first_invalid_rows(open_tables(spark, folder)["user_rows"])


def missing_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the home region ids in user files that do not match a region."""
    tables = open_tables(spark, folder)
    return checks.find_missing_regions(tables["user_rows"], tables["orgs"])


def import_users_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return each value that a user import would change."""
    tables = open_tables(spark, folder)
    return history.find_pending_changes(tables["user_rows"], tables)


def import_users(spark: SparkSession, folder: str) -> DataFrame:
    """Import the valid user files and return each record's outcome and user id."""
    store = create_working_copy(spark, folder)
    return imports.import_user_files(
        store.tables["user_rows"], store, commit=True
    ).summary


def upsert_users(spark: SparkSession, folder: str) -> DataFrame:
    """Import the valid user files and return the full users table, with ``stored_id`` set for pre-existing users."""
    store = create_working_copy(spark, folder)
    stored_ids = store.tables["users"].selectExpr("id", "id AS stored_id")
    users = imports.commit_user_files(store.tables["user_rows"], store).tables["users"]
    return users.join(stored_ids, "id", "left").select(
        "id", "stored_id", *checks.USER_UPLOAD_COLUMNS, "status"
    )


def export_user_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Import the valid user files, export them with user ids added, and return the exported records."""
    store = create_working_copy(spark, folder)
    accounts = imports.import_user_files(
        store.tables["user_rows"], store, commit=True
    ).reports["accounts"]
    columns = [*checks.USER_UPLOAD_COLUMNS, "slack_id", "slack_team_id"]
    exported = exports.read_files_with_ids(
        spark, store.export_folder(imports.FILES_WITH_IDS), columns
    )
    flagged = lookup_join(
        exported, accounts.selectExpr("id", "stored_id IS NULL AS is_new"), "id"
    )
    return flagged.selectExpr(
        "CAST(upload AS BIGINT) AS file_id", "record_no", *columns, "id", "is_new"
    )


def user_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Record every user version produced by the uploads."""
    store = create_working_copy(spark, folder)
    return history.record_history(store.tables["user_rows"], store, commit=True).summary


def create_linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Create new users along with chat accounts linked by user id."""
    store = create_working_copy(spark, folder)
    return imports.create_accounts(
        store.tables["user_rows"], store, commit=True
    ).summary


def export_id_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Export the ids and names needed to fill in an upload spreadsheet."""
    return exports.write_id_directory(
        open_tables(spark, folder), new_scratch_path(spark, "id_directory")
    )

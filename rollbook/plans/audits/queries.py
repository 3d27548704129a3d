"""Audit, estimate and repair queries over a folder containing the stored tables, uploads and merge requests.

Commits go to a working copy in the shared folder; the input folder is never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.audits import (
    estimates,
    integrity,
    orphans,
    repairs,
    unusual_uploads,
)
from rollbook.plans.merges.requests import get_accepted_pairs
from rollbook.sources.store import open_tables, create_working_copy


def slack_users_without_nickname(spark: SparkSession, folder: str) -> DataFrame:
    """Return the emails of users who have a chat account but no nickname."""
    tables = open_tables(spark, folder)
    return integrity.find_chat_users_without_nickname(
        tables["users"], tables["slack_users"]
    )


def type_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return uploaded ids and dates that cannot be cast to their numeric or date types."""
    tables = open_tables(spark, folder)
    return integrity.type_violations(tables["post_rows"], tables["user_rows"])


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored foreign keys that reference a nonexistent row."""
    return integrity.orphan_references(open_tables(spark, folder))


def repair_orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Set orphan references to null or delete their rows, and return a summary of the changes per table."""
    return orphans.repair_orphan_references(
        create_working_copy(spark, folder), commit=True
    ).summary


def stored_leader_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored workouts with no leader or with multiple leaders."""
    return integrity.audit_leaders(open_tables(spark, folder))


def flag_unusual_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Score each loadable attendance file against its orgs' history and flag anomalous files for review."""
    tables = open_tables(spark, folder)
    return unusual_uploads.score_file_anomalies(tables["post_rows"], tables)


def recount_attendees(spark: SparkSession, folder: str) -> DataFrame:
    """Correct stale head counts and return the workouts whose count changed."""
    store = create_working_copy(spark, folder)
    return repairs.recount_attendees(
        store.tables["merge_requests"], store, commit=True
    ).summary


def backfill_nicknames(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill missing nicknames from chat names and return the selected nicknames."""
    return repairs.backfill_nicknames(
        create_working_copy(spark, folder), commit=True
    ).summary


def link_slack_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Match unlinked chat accounts to users by email and return the match result for each account."""
    return repairs.link_chat_accounts(
        create_working_copy(spark, folder), commit=True
    ).summary


def approx_import_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct orgs, locations, people and workouts in the uploads, per file and overall."""
    return estimates.estimate_import_scope(open_tables(spark, folder)["post_rows"])


def approx_merged_org_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct attendees per org after the org merges are applied."""
    tables = open_tables(spark, folder)
    return estimates.estimate_merged_org_reach(
        tables, get_accepted_pairs(tables["merge_requests"], tables, "org")
    )


def approx_head_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate head count quantiles for each org."""
    return estimates.estimate_head_count_quantiles(
        open_tables(spark, folder)["event_instances"]
    )


def approx_catch_all_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return placeholder users, orgs, locations and event types that account for a large share of all references."""
    return estimates.find_catch_all_ids(open_tables(spark, folder))

"""Entry points for merge jobs and reports, run on a folder containing the stored tables and ``merge_requests``.

The input folder is only read; all output is written to the shared folder.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr

from rollbook.operators.frames import union_all
from rollbook.operators.rewrite import resolved_id, apply_row_actions
from rollbook.plans.merges import (
    chains,
    effects,
    fates,
    folding,
    previews,
    requests,
    undo,
)
from rollbook.plans.outcome import JobResult
from rollbook.schema import Tables
from rollbook.scratch import new_scratch_path
from rollbook.session import run_concurrently
from rollbook.sources.changes import Change
from rollbook.sources.store import Store, open_store, open_tables, create_working_copy


def users_by_email_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return the users matching each user merge request's list of old emails."""
    tables = open_tables(spark, folder)
    return requests.find_listed_users(tables["merge_requests"], tables["users"])


def resolve_merge_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each user merge request to user ids, or report why it fails."""
    tables = open_tables(spark, folder)
    return requests.verdicts(tables["merge_requests"], tables, "user").selectExpr(
        "request_id",
        "listed_count",
        "matched_count",
        "survivor_matches",
        "verdict",
        "IF(problem IS NULL, new_id, NULL) AS new_id",
        "IF(problem IS NULL, array_join(old_ids, ','), NULL) AS old_ids",
    )


def validate_merge_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ids and validation result of each org and event type merge request."""
    tables = open_tables(spark, folder)
    validated = requests.verdicts(tables["merge_requests"], tables, "org", "event_type")
    return validated.selectExpr(
        "request_id", "kind", "old_ids[0] AS old_id", "new_id", "verdict"
    )


def merge_pair_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return the old and surviving event type of each accepted merge."""
    return previews.event_type_details(
        *_load_tables_and_pairs(spark, folder, "event_type")
    )


def slack_accounts_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the chat accounts that the user merges would delete."""
    return previews.preview_chat_accounts(
        *_load_tables_and_pairs(spark, folder, "user")
    )


def user_grants_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the grants of the users to be merged, together with their survivors' roles."""
    return previews.preview_grants(*_load_tables_and_pairs(spark, folder, "user"))


def type_link_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the series and instances linked to both event types of each merge."""
    tables, pairs = _load_tables_and_pairs(spark, folder, "event_type")
    return previews.type_link_overlap(tables["event_type_links"], pairs)


def attendance_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the workouts with attendance rows for both a survivor and one of its old users."""
    tables, pairs = _load_tables_and_pairs(spark, folder, "user")
    return previews.attendance_conflicts(tables["attendance"], pairs)


def merge_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the actual attendance and leader credit that the user merges would drop."""
    return previews.attendance_losses(*_load_tables_and_pairs(spark, folder, "user"))


def merge_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored rows that reference each request's old entities and its survivor."""
    tables = open_tables(spark, folder)
    return effects.merge_impact(tables["merge_requests"], tables)


def residual_references(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that reference old and survivor ids before and after each kind of merge."""
    tables = open_tables(spark, folder)
    return effects.residual_references(tables["merge_requests"], tables)


def unique_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keys that would have duplicates after the user merges."""
    return effects.unique_key_violations(*_load_tables_and_pairs(spark, folder, "user"))


def merge_users_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write a report of the rows that the user merges would remove or add, and return counts per table and user."""
    diff = effects.user_merge_diff(*_load_tables_and_pairs(spark, folder, "user"))
    report_path = new_scratch_path(spark, "user_merge_diff")
    diff.write.parquet(report_path)
    return (
        spark.read.schema(diff.schema)
        .parquet(report_path)
        .groupBy("table_name", "user_id")
        .agg(
            expr("count_if(change = 'removed') AS rows_removed"),
            expr("count_if(change = 'added') AS rows_added"),
        )
    )


def merge_orgs_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return every row that the org merges would reassign or delete."""
    return effects.org_merge_diff(*_load_tables_and_pairs(spark, folder, "org"))


def merge_event_types_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return every link that the event type merges would remove or add."""
    return effects.type_merge_diff(*_load_tables_and_pairs(spark, folder, "event_type"))


def merge_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the user merges to attendance only and return the action for each row."""
    row_actions = _rewrite_table(
        spark, folder, "user", "attendance", "user_id", fates.attendance_fates
    )
    user_id = coalesce(resolved_id("user_id"), "user_id").alias("user_id")
    return row_actions.select(
        "id", "event_instance_id", user_id, "is_planned", "action"
    )


def merge_user_grants(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the user merges to roles, positions and API keys only and return the action for each row."""
    row_actions = _rewrite_table(
        spark, folder, "user", "user_grants", "user_id", fates.grant_fates
    )
    before = col("user_id").alias("user_before")
    after = resolved_id("user_id").alias("user_after")
    return row_actions.select(
        before, after, "kind", "ref_id", "org_id", "name", "action"
    )


def merge_type_links(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the event type merges to event type links only and return the action for each link."""
    row_actions = _rewrite_table(
        spark,
        folder,
        "event_type",
        "event_type_links",
        "event_type_id",
        fates.type_link_fates,
    )
    before = col("event_type_id").alias("type_before")
    after = resolved_id("event_type_id").alias("type_after")
    return row_actions.select("kind", "owner_id", before, after, "action")


def merge_attendance_lossless(spark: SparkSession, folder: str) -> DataFrame:
    """Merge and deduplicate users' attendance without data loss, and return the retained rows."""
    return _run_and_commit(folding.merge_attendance_losslessly, spark, folder)


def merge_duplicate_instances(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate workouts and return the counts for each survivor."""
    return _run_and_commit(folding.merge_duplicate_instances, spark, folder)


def merge_orgs_through_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Reassign workouts and series to the final org in their merge chain, and return counts per final org."""
    return _run_and_commit(chains.merge_orgs_through_chains, spark, folder)


def resolve_merge_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Follow request chains to each old entity's final survivor, flagging chains that end in a cycle."""
    tables = open_tables(spark, folder)
    return chains.resolve_chains(
        tables["merge_requests"], tables, *requests.ENTITY_BY_KIND
    )


def replay_merge_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Determine which requests would succeed if run sequentially in submission order."""
    tables = open_tables(spark, folder)
    return chains.replay_requests(tables["merge_requests"], tables)


def _load_tables_and_pairs(
    spark: SparkSession, folder: str, kind: str
) -> tuple[Tables, DataFrame]:
    tables = open_tables(spark, folder)
    return tables, requests.get_accepted_pairs(tables["merge_requests"], tables, kind)


def _run_and_commit(
    job: Callable[..., JobResult], spark: SparkSession, folder: str
) -> DataFrame:
    store = create_working_copy(spark, folder)
    return job(store.tables["merge_requests"], store, commit=True).summary


def _rewrite_table(
    spark: SparkSession,
    folder: str,
    kind: str,
    table: str,
    column: str,
    decide: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    store = create_working_copy(spark, folder)
    df = store.tables[table]
    pairs = requests.get_accepted_pairs(
        store.tables["merge_requests"], store.tables, kind
    )
    row_actions = decide(df, pairs)
    store.commit(Change(replace={table: apply_row_actions(row_actions, column)}))
    return row_actions

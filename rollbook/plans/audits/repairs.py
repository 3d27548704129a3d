"""Repair jobs that each correct one column of one table. Each is a dry run unless ``commit`` is set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_distinct, expr

from rollbook.functions.text import folded, is_empty, strip_whitespace
from rollbook.operators.frames import conform_to_schema, union_all
from rollbook.operators.joins import lookup_join, materialize_if_large, narrowed
from rollbook.operators.rewrite import resolved_id
from rollbook.plans.merges.fates import attendance_fates
from rollbook.plans.merges.requests import get_accepted_pairs
from rollbook.plans.outcome import JobResult, frees_scratch
from rollbook.scratch import materialize
from rollbook.sources.changes import Change, TableDelta
from rollbook.sources.store import Store, get_commit_target


@frees_scratch
def recount_attendees(
    requests: DataFrame, target: Store, *, commit: bool = False
) -> JobResult:
    """Set each workout's head count to its number of distinct attendees after the user merges are applied.

    The summary lists the workouts whose count changes.
    """
    store = get_commit_target(target, commit)
    instances = store.tables["event_instances"]
    resolved_attendance = attendance_fates(
        store.tables["attendance"], get_accepted_pairs(requests, store.tables, "user")
    )
    attendee_counts = (
        resolved_attendance.where("NOT is_planned")
        .groupBy("event_instance_id")
        .agg(
            count_distinct("user_id").alias("count_before_merge"),
            count_distinct(resolved_id("user_id")).alias("new_count"),
        )
    )
    stale_counts = materialize(
        instances.selectExpr("id AS event_instance_id", "pax_count AS stored_count")
        .join(attendee_counts, "event_instance_id", "left")
        .fillna(0, ["count_before_merge", "new_count"])
        .where("stored_count IS DISTINCT FROM new_count")
    )
    updated_instances = _update_column_by_id(
        instances, "pax_count", stale_counts.select("event_instance_id", "new_count")
    )
    store.commit(Change(update={"event_instances": updated_instances}))
    return JobResult(stale_counts, store.tables)


@frees_scratch
def backfill_nicknames(target: Store, *, commit: bool = False) -> JobResult:
    """Fill each missing nickname with the user's most frequent chat name, breaking ties lexicographically."""
    store = get_commit_target(target, commit)
    users = store.tables["users"]
    candidates = (
        store.tables["slack_users"]
        .where("slack_id IS NOT NULL AND is_bot IS NOT TRUE")
        .groupBy("user_id", strip_whitespace("user_name").alias("name"))
        .count()
        .where("name <> ''")
        .groupBy("user_id")
        .agg(
            expr("min(struct(-count, name)).name AS nickname"),
            count("*").alias("candidate_count"),
        )
    )
    users_without_nickname = users.where(is_empty("nickname")).selectExpr(
        "id AS user_id"
    )
    nicknames = materialize(candidates.join(users_without_nickname, "user_id", "semi"))
    store.commit(
        Change(
            update={
                "users": _update_column_by_id(
                    users, "nickname", nicknames.select("user_id", "nickname")
                )
            }
        )
    )
    return JobResult(nicknames, store.tables)


@frees_scratch
def link_chat_accounts(target: Store, *, commit: bool = False) -> JobResult:
    """Link each unlinked chat account to a user if exactly one user matches its email. Bots are skipped.

    Exact matches take precedence; trimmed, lowercased emails are used only when there is no exact match. The summary
    lists each account that had no user, with its match count.
    """
    store = get_commit_target(target, commit)
    accounts = store.tables["slack_users"]
    users = store.tables["users"]
    flagged = lookup_join(
        accounts, users.selectExpr("id AS user_id", "true AS _has_user"), "user_id"
    )
    needs_user = expr("_has_user IS NULL AND is_bot IS NOT TRUE")

    user_emails = users.select("id", "email", folded("email").alias("_folded")).where(
        "_folded IS NOT NULL"
    )
    matched = flagged.where(needs_user).withColumns(
        {"_folded": folded("email"), "_stored_user_id": col("user_id")}
    )
    for join_key, match_column in (("email", "_exact"), ("_folded", "_loose")):
        users_by_email = user_emails.groupBy(join_key).agg(
            expr(f"struct(count(*) AS users, min(id) AS id) AS {match_column}")
        )
        matched = lookup_join(materialize_if_large(matched), users_by_email, join_key)
    match_results = materialize(
        matched.withColumn("_match", coalesce("_exact", "_loose"))
        .withColumn("match_count", expr("coalesce(_match.users, 0)"))
        .withColumn("user_id", expr("IF(match_count = 1, _match.id, NULL)"))
    )
    updated_accounts = match_results.withColumn(
        "user_id", coalesce("user_id", "_stored_user_id")
    )
    account_dfs = [
        conform_to_schema(df, accounts.schema)
        for df in (flagged.where(~needs_user), updated_accounts)
    ]
    edits = {
        "slack_users": TableDelta(
            match_results.withColumn("user_id", col("_stored_user_id")),
            updated_accounts,
        )
    }
    store.commit(Change(replace={"slack_users": union_all(account_dfs)}, edits=edits))
    return JobResult(
        match_results.select(
            "slack_id", "slack_team_id", "email", "match_count", "user_id"
        ),
        store.tables,
    )


def _update_column_by_id(df: DataFrame, column: str, updates: DataFrame) -> DataFrame:
    """Return only the rows that match the (id, value) pairs in ``updates``, with ``column`` set to the new value."""
    updates = updates.toDF("id", column)
    return materialize(
        narrowed(df.drop(column), updates.select("id")).join(updates, "id")
    )

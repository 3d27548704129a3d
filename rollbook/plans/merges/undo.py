"""Undo committed user merges using the journals of the rows that each request deleted and moved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct

from rollbook.operators.compare import subtract_rows
from rollbook.operators.frames import conform_to_schema, union_all
from rollbook.operators.joins import lookup_join, narrowed
from rollbook.operators.rewrite import UPDATE, apply_row_actions
from rollbook.plans.merges.rules import USERS
from rollbook.plans.outcome import JobResult, frees_scratch
from rollbook.schema import Tables
from rollbook.scratch import materialize, materialize_all
from rollbook.sources.changes import Change, TableDelta
from rollbook.sources.store import Store, get_commit_target

# Name of the table that tracks undone requests.
UNDONE = "user_merge_undone"

# Maps each table that a user merge changes to its metric prefix in the summary.
_TABLE_LABELS = {
    "users": "users",
    "slack_users": "slack",
    "user_grants": "grants",
    "attendance": "attendance",
    "attendance_type_links": "links",
}
_METRIC_COLUMNS = [
    *(f"{label}_restored" for label in _TABLE_LABELS.values()),
    "grants_returned",
    "attendance_returned",
]
_MOVED_CONDITION = f"action = '{UPDATE}'"


class UndoConflictError(RuntimeError):
    """Raised when later changes conflict with an undo, so restoring the rows would duplicate or misassign them."""


@frees_scratch
def undo_user_merges(
    requests: DataFrame, target: Store, *, commit: bool = False
) -> JobResult:
    """Restore the rows deleted and revert the rows moved by the requests with the given ``request_id`` values.

    All five tables change in one commit. Rows that other requests moved to the same survivor are kept, even identical
    ones. Requests that were never merged or are already undone are ignored; the summary has one row per undone request.
    """
    store = get_commit_target(target, commit)
    tables = store.tables
    requests_to_undo = materialize(
        get_applied_requests(tables).join(
            requests.select("request_id"), "request_id", "semi"
        )
    )
    journal_entries = [
        lookup_join(
            tables[USERS.journal(table)], requests_to_undo, "request_id", "semi"
        )
        for table in _TABLE_LABELS
    ]
    journals = dict(zip(_TABLE_LABELS, materialize_all(*journal_entries), strict=True))
    if not requests_to_undo.isEmpty():
        grants = tables["user_grants"]
        old_grants = conform_to_schema(
            journals["user_grants"], tables["user_grants"].schema
        )
        moved_grants = conform_to_schema(
            apply_row_actions(journals["user_grants"], "user_id"), grants.schema
        )
        rows_to_restore = journals | {
            "attendance": journals["attendance"].where(f"NOT {_MOVED_CONDITION}")
        }
        reverted_attendance = _revert_moved_attendance(
            tables["attendance"], journals["attendance"].where(_MOVED_CONDITION)
        )
        store.commit(
            Change(
                update={"attendance": reverted_attendance},
                append={
                    name: df
                    for name, df in rows_to_restore.items()
                    if name != "user_grants"
                }
                | {UNDONE: requests_to_undo},
                replace={
                    "user_grants": subtract_rows(grants, moved_grants).union(old_grants)
                },
                edits={"user_grants": TableDelta(moved_grants, old_grants)},
                checks=[lambda: _raise_if_undo_conflicts(tables, journals)],
            )
        )
    return JobResult(_compute_undo_metrics(journals), store.tables)


def get_applied_requests(tables: Tables) -> DataFrame:
    """Return the ``request_id`` of each user merge that has been completed and not undone."""
    if USERS.journal("users") not in tables:
        raise LookupError("No user merge has been committed to this store.")
    merged_requests = tables[USERS.journal("users")].select("request_id").distinct()
    return (
        merged_requests.join(tables[UNDONE], "request_id", "anti")
        if UNDONE in tables
        else merged_requests
    )


def find_requests_with_attendance_loss(tables: Tables) -> DataFrame:
    """Return the merged requests that deleted actual attendance at a workout the survivor had not attended itself."""
    journal = tables[USERS.journal("attendance")]
    join_keys = ["new_id", "event_instance_id"]
    deleted = (
        journal.where(f"NOT {_MOVED_CONDITION} AND NOT is_planned")
        .select("request_id", *join_keys)
        .distinct()
    )
    actual_attendance = (
        tables["attendance"]
        .where("NOT is_planned")
        .selectExpr("id", "user_id AS new_id", "event_instance_id")
    )
    matching_attendance = lookup_join(
        actual_attendance, deleted.select(*join_keys).distinct(), join_keys, "semi"
    )
    survivor_attendance = (
        matching_attendance.join(journal.select("id"), "id", "anti")
        .select(*join_keys)
        .distinct()
    )
    return (
        deleted.join(survivor_attendance, join_keys, "anti")
        .select("request_id")
        .distinct()
    )


def _revert_moved_attendance(
    attendance: DataFrame, moved_attendance: DataFrame
) -> DataFrame:
    """Reset ``user_id`` on moved rows. Rows are matched by id, so later changes to other columns are preserved."""
    user_id_mapping = moved_attendance.selectExpr(
        "id", "new_id AS user_id", "user_id AS _old_user_id"
    )
    joined = narrowed(attendance, user_id_mapping.select("id")).join(
        user_id_mapping, ["id", "user_id"]
    )
    return materialize(joined.withColumn("user_id", col("_old_user_id")))


def _raise_if_undo_conflicts(tables: Tables, journals: Tables) -> None:
    users = tables["users"]
    grants = tables["user_grants"]
    old_users = journals["users"]
    changed_grants = conform_to_schema(
        apply_row_actions(journals["user_grants"], "user_id"), grants.schema
    ).exceptAll(grants)
    users_with_changed_grants = lookup_join(
        old_users,
        changed_grants.selectExpr("user_id AS new_id").distinct(),
        "new_id",
        "semi",
    )
    moved_attendance = (
        journals["attendance"]
        .where(_MOVED_CONDITION)
        .selectExpr("request_id", "id", "new_id AS user_id")
    )
    users_without_survivor = lookup_join(
        old_users, users.selectExpr("id AS new_id"), "new_id", "anti"
    )
    conflicts_by_reason = {
        "its survivor is gone; undo the later merge first": users_without_survivor,
        "another user has one of its old emails by now": old_users.join(
            users, "email", "semi"
        ),
        "some grants that it moved have changed since": users_with_changed_grants,
        "some attendance that it moved is gone": moved_attendance.join(
            tables["attendance"], ["id", "user_id"], "anti"
        ),
    }
    conflicts = union_all(
        df.select("request_id", lit(reason).alias("reason"))
        for reason, df in conflicts_by_reason.items()
    )
    if first_conflict := conflicts.agg(F.min(struct("request_id", "reason"))).first()[
        0
    ]:
        raise UndoConflictError(
            f"Request {first_conflict.request_id} cannot be undone: {first_conflict.reason}"
        )


def _compute_undo_metrics(journals: Tables) -> DataFrame:
    labeled_rows = union_all(
        journals[table].selectExpr(
            "request_id",
            f"'{label}' || IF({_MOVED_CONDITION}, '_returned', '_restored') AS figure",
        )
        for table, label in _TABLE_LABELS.items()
    )
    return labeled_rows.groupBy("request_id").agg(
        *[count_if(col("figure") == name).alias(name) for name in _METRIC_COLUMNS]
    )

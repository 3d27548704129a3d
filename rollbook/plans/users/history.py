"""Change tracking for user uploads: the net changes of an import and the full version history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from rollbook.operators.frames import union_all
from rollbook.operators.ordering import add_group_row_numbers, add_previous_values
from rollbook.plans.outcome import JobResult, frees_scratch
from rollbook.plans.users.checks import validate_uploads
from rollbook.plans.users.upsert import (
    VALUE_COLUMNS,
    get_latest_values,
    normalize_user_records,
    get_stored_users_by_email,
    prefilter_users_by_email,
)
from rollbook.schema import RECORD_KEY, Tables
from rollbook.sources.changes import Change
from rollbook.sources.store import Store, get_commit_target

HISTORY = "user_history"


def find_pending_changes(uploads: DataFrame, tables: Tables) -> DataFrame:
    """Return the old and new value of each field an import would change. Fields with no net change are omitted."""
    validation = validate_uploads(uploads, tables["orgs"])
    latest_values = get_latest_values(validation.loadable())
    candidate_users = prefilter_users_by_email(tables["users"], validation.records)
    stack_args = ", ".join(
        f"'{name}', CAST(stored_{name} AS STRING), CAST({name} AS STRING)"
        for name in VALUE_COLUMNS
    )
    return (
        latest_values.join(
            get_stored_users_by_email(candidate_users, "id", *VALUE_COLUMNS),
            "email",
            "left",
        )
        .selectExpr(
            "email",
            "IF(stored_id IS NULL, 'insert', 'update') AS change",
            f"stack({len(VALUE_COLUMNS)}, {stack_args}) AS (column_name, old_value, new_value)",
        )
        .where("new_value IS NOT NULL AND new_value IS DISTINCT FROM old_value")
        .select("email", "column_name", "change", "old_value", "new_value")
    )


@frees_scratch
def record_history(
    uploads: DataFrame, target: Store, *, commit: bool = False
) -> JobResult:
    """Record every version of a user that the loadable records produce, so that overwritten values can be traced.

    The stored user is the baseline for the versions, so run this before importing the same files.
    """
    store = get_commit_target(target, commit)
    records = normalize_user_records(
        validate_uploads(uploads, store.tables["orgs"]).loadable()
    )
    # Stored users are unioned in with a null record key, so they sort before all uploaded records.
    baseline_users = (
        get_stored_users_by_email(
            prefilter_users_by_email(store.tables["users"], records), *VALUE_COLUMNS
        )
        .join(records.select("email").distinct(), "email", "semi")
        .toDF("email", *VALUE_COLUMNS)
    )
    has_changes = " OR ".join(
        f"NOT coalesce({name}, previous_{name}) <=> previous_{name}"
        for name in VALUE_COLUMNS
    )
    versions = (
        add_previous_values(
            union_all([records, baseline_users]), ["email"], RECORD_KEY, VALUE_COLUMNS
        )
        .where(f"file_id IS NOT NULL AND ({has_changes})")
        .select(
            "email",
            *RECORD_KEY,
            *[coalesce(name, f"previous_{name}").alias(name) for name in VALUE_COLUMNS],
        )
    )
    history = add_group_row_numbers(
        versions, ["email"], RECORD_KEY, "version"
    ).selectExpr(
        "email",
        "version",
        *RECORD_KEY,
        *VALUE_COLUMNS,
        "version = group_size AS is_current",
    )
    store.commit(Change(replace={HISTORY: history}))
    return JobResult(store.tables[HISTORY], store.tables)

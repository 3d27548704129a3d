"""Streaming job that upserts uploaded user records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, min_by
from pyspark.sql.streaming import StreamingQuery

from rollbook.plans.references import get_max_ids
from rollbook.plans.users.checks import with_failed_check
from rollbook.plans.users.upsert import (
    VALUE_COLUMNS,
    assign_ids,
    get_latest_values,
    upsert,
    prefilter_users_by_email,
)
from rollbook.schema import Tables
from rollbook.sources.changes import Change
from rollbook.sources.store import Store
from rollbook.streaming.runner import append_to_folder, commit_batches

# Table logging each streamed email's user id and record count after each batch, and the folder for invalid records.
UPLOADED_EMAILS, QUARANTINE = "uploaded_emails", "quarantined_user_records"


def upsert_continuously(
    uploads: DataFrame, store: Store, interval: str | None = None
) -> list[StreamingQuery]:
    """Upsert valid records into the users table and quarantine invalid ones with their failure reason.

    The streaming state tracks the source record of each value, so a late-arriving record fills in missing values
    but never overwrites newer ones. A batch rewrites only the id ranges that contain a user whose values changed.
    """
    max_id = get_max_ids(store, "users")["users"]
    checked_df = with_failed_check(uploads, store.tables["orgs"])
    valid_df, invalid_df = checked_df.where("failed_check IS NULL"), checked_df.where(
        "failed_check IS NOT NULL"
    )

    def build_change(latest_df: DataFrame) -> Change:
        nonlocal max_id
        candidate_users = prefilter_users_by_email(store.tables["users"], latest_df)
        accounts = assign_ids(latest_df, candidate_users, max_id)
        max_id = max(max_id, accounts.agg(F.max("id")).first()[0] or 0)
        emails = accounts.select("email", "id", "stored_id", "record_count")
        return upsert(candidate_users, accounts) | Change(
            append={UPLOADED_EMAILS: emails}
        )

    return [
        commit_batches(
            get_latest_values(valid_df),
            store,
            "user_import",
            build_change,
            "update",
            interval,
        ),
        append_to_folder(invalid_df, store, QUARANTINE, interval),
    ]


def get_streamed_users(tables: Tables) -> DataFrame:
    """Return each streamed email's current user, record count, and ``stored_id`` if the user predates the stream."""
    # Later batches see users created by earlier ones as stored, so take ``stored_id`` from each email's first row.
    agg_exprs = min_by("stored_id", "record_count").alias("stored_id"), F.max(
        "record_count"
    ).alias("record_count")
    emails = (
        tables[UPLOADED_EMAILS]
        .groupBy("email")
        .agg(max_by("id", "record_count").alias("id"), *agg_exprs)
    )
    current_users = emails.join(
        tables["users"].select("id", *VALUE_COLUMNS, "status"), "id"
    )
    return current_users.select(
        "email", "stored_id", *VALUE_COLUMNS, "status", "record_count"
    )

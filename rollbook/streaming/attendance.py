"""Streaming jobs for uploaded attendance records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, lit, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from rollbook.functions.parsing import utc_date
from rollbook.operators.frames import union_all
from rollbook.operators.joins import lookup_join
from rollbook.plans.attendance.backout import plan_backout
from rollbook.plans.attendance.checks import (
    CHECKS,
    find_cell_violations,
    validate_uploads,
    has_missing_required_value,
)
from rollbook.plans.attendance.ledger import RUNS
from rollbook.plans.attendance.load import plan_load
from rollbook.plans.attendance.records import (
    ATTENDANCE_UPLOAD_COLUMNS,
    ATTENDEE_KEY_COLUMNS,
    to_stored_format,
    select_raw_columns,
)
from rollbook.schema import CO_LEADER, LEADER, RECORD_KEY
from rollbook.scratch import materialize
from rollbook.session import run_concurrently
from rollbook.sources.changes import Change
from rollbook.sources.store import Store
from rollbook.streaming.runner import append_to_folder, commit_batches

# The output tables and folder maintained by these streams.
RECEIVED_RECORDS = "received_attendance_records"
CLEAN = "clean_attendance_records"
QUARANTINE = "quarantined_attendance_records"
DAILY_METRICS = "daily_upload_figures"
FIRST_LISTINGS = "first_attendance_listings"


def import_continuously(
    uploads: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Keep the store loaded with exactly the files that pass validation on all records received so far.

    Files have no end marker, so a late record can invalidate a loaded file or complete a rejected one. Each micro-batch
    backs out the affected files and loads those that are now valid, in a single commit.

    Only the first micro-batch scans the tables for their maximum ids. Later ones continue from the reserved ids, which
    is safe because a commit by another job between micro-batches would stop the stream.
    """
    max_ids: dict[str, int] = {}

    def build_load_change(
        batch_df: DataFrame, sources_df: DataFrame, file_id_filter: Column
    ) -> Change:
        if RECEIVED_RECORDS in store.tables:
            previous_df = lookup_join(
                store.tables[RECEIVED_RECORDS].where(file_id_filter),
                sources_df,
                "file_id",
                "semi",
            )
            batch_df = batch_df.unionByName(materialize(previous_df))
        validation = validate_uploads(batch_df, store.tables)
        load_plan = plan_load(
            validation.events,
            validation.records,
            store,
            sources_df,
            validation.faults,
            highest=dict(max_ids),
        )
        max_ids.update(load_plan.reserved_ids)
        return load_plan.change()

    def build_backout_change(sources_df: DataFrame, file_id_filter: Column) -> Change:
        if RUNS not in store.tables:
            return Change()
        return plan_backout(
            store,
            store.tables[RUNS]
            .where(file_id_filter)
            .join(sources_df, "source_path", "semi"),
        )[0]

    def plan_batch(batch_df: DataFrame) -> Change:
        source_exprs = [
            "file_id || '.csv' AS source_name",
            "'stream/' || file_id || '.csv' AS source_path",
        ]
        sources_df = materialize(
            batch_df.selectExpr("file_id", *source_exprs).distinct()
        )
        # This range predicate lets scans skip files from other batches using Parquet statistics.
        file_id_filter = col("file_id").between(
            *sources_df.agg(F.min("file_id"), F.max("file_id")).first()
        )
        backout_change, load_change = run_concurrently(
            store.spark,
            lambda: build_backout_change(sources_df, file_id_filter),
            lambda: build_load_change(batch_df, sources_df, file_id_filter),
        )
        return backout_change | load_change

    return commit_batches(
        uploads,
        store,
        "attendance_import",
        plan_batch,
        interval=interval,
        keep_in=RECEIVED_RECORDS,
    )


def route_records(
    uploads: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Validate each record independently. Cast valid records into the clean table and quarantine the rest unchanged."""

    def plan_batch(batch_df: DataFrame) -> Change:
        severity_order = struct(
            array_position(lit(list(CHECKS)), col("failed_check")),
            array_position(lit(list(ATTENDANCE_UPLOAD_COLUMNS)), col("column_name")),
        )
        violations_df = materialize(
            find_cell_violations(select_raw_columns(batch_df), store.tables)
            .groupBy(*RECORD_KEY)
            .agg(
                min_by(struct("failed_check", "column_name"), severity_order).alias(
                    "reason"
                )
            )
            .select(*RECORD_KEY, "reason.*")
        )
        clean_df = to_stored_format(
            batch_df.join(violations_df, list(RECORD_KEY), "anti")
        )
        return Change(
            append={
                CLEAN: clean_df,
                QUARANTINE: batch_df.join(violations_df, list(RECORD_KEY)),
            }
        )

    return commit_batches(
        uploads, store, "attendance_routing", plan_batch, interval=interval
    )


def pass_on_first_listings(
    uploads: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate attendance by person and workout, appending only the first occurrence."""
    return append_to_folder(
        select_raw_columns(uploads).select(*ATTENDEE_KEY_COLUMNS).dropDuplicates(),
        store,
        FIRST_LISTINGS,
        interval,
    )


def keep_daily_figures(
    uploads: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of record, file, leader and incomplete record counts per UTC upload day."""
    dated_df = uploads.withColumn("upload_day", utc_date("uploaded_at"))
    records_df = dated_df.select(
        "upload_day",
        "row_idx",
        "post_type",
        has_missing_required_value().alias("is_invalid"),
    )
    # Streaming aggregations do not support distinct counts, so union in one deduplicated row per file and day.
    files_df = dated_df.select("upload_day", "file_id").dropDuplicates()
    metrics_df = (
        union_all([records_df, files_df])
        .groupBy("upload_day")
        .agg(
            expr("count(row_idx) AS record_count"),
            expr("count(file_id) AS file_count"),
            expr(f"count_if(post_type = '{LEADER}') AS q_count"),
            expr(f"count_if(post_type = '{CO_LEADER}') AS coq_count"),
            expr("count_if(is_invalid) AS invalid_count"),
        )
    )
    return commit_batches(
        metrics_df,
        store,
        DAILY_METRICS,
        lambda batch_df: Change(replace={DAILY_METRICS: batch_df}),
        "complete",
        interval,
    )

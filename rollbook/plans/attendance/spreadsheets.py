"""Export stored events as upload-format spreadsheets, for review or migration to another database."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, asc_nulls_last, col, expr, lit

from rollbook.operators.joins import lookup_join, materialize_if_large
from rollbook.operators.ordering import add_row_numbers
from rollbook.plans.attendance.records import ATTENDANCE_UPLOAD_COLUMNS, EVENT_COLUMNS
from rollbook.plans.leaders import with_leader_flags
from rollbook.schema import CO_LEADER, LEADER, Tables
from rollbook.scratch import materialize, scratch_scope
from rollbook.sources.text_files import write_named_csv_files


def write_attendance_files(tables: Tables, output_dir: str) -> None:
    """Write ``org_<id>.csv`` for each org at whose workouts someone attended, and ``org_none.csv`` for those without.

    A file has the columns of an upload and one record per workout and person, by date with nulls last, then by workout
    and user id. Sign-ups and rows whose flag is unknown are left out. Nothing is checked or repaired.

    Only ids and dates are sorted, in ranges, so a large org is shared among all tasks. The notes join afterwards.
    """
    with scratch_scope():
        instances = tables["event_instances"].select(
            col("id").alias("event_instance_id"), *EVENT_COLUMNS
        )
        event_sort_keys = instances.select("event_instance_id", "org_id", "start_date")
        attendees = materialize(
            lookup_join(
                materialize_if_large(_get_distinct_attendees(tables)),
                event_sort_keys,
                "event_instance_id",
                "inner",
            )
        )
        sort_order = [
            "org_id",
            asc_nulls_last("start_date"),
            "event_instance_id",
            "user_id",
        ]
        numbered = add_row_numbers(attendees, sort_order, "row_idx").drop(
            "org_id", "start_date"
        )
        records = lookup_join(numbered, instances, "event_instance_id", "inner").select(
            expr("'org_' || coalesce(string(org_id), 'none') AS name"),
            "row_idx",
            lit(list(ATTENDANCE_UPLOAD_COLUMNS)).alias("header"),
            array(
                *[col(name).cast("string") for name in ATTENDANCE_UPLOAD_COLUMNS]
            ).alias("cells"),
        )
        write_named_csv_files(records, output_dir)


def _get_distinct_attendees(tables: Tables) -> DataFrame:
    """Deduplicate attendance by event and user, keeping the highest role (leader, then co-leader)."""
    attended = (
        tables["attendance"]
        .where("NOT is_planned")
        .select("id", "event_instance_id", "user_id")
    )
    post_type = f"CASE WHEN bool_or(is_q) THEN '{LEADER}' WHEN bool_or(is_coq) THEN '{CO_LEADER}' END AS post_type"
    flagged = with_leader_flags(attended, tables["attendance_type_links"])
    return flagged.groupBy("event_instance_id", "user_id").agg(expr(post_type))

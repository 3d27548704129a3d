"""Incremental attendance import that deduplicates overlapping files and appends only new rows."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, lit

from rollbook.functions.keys import digest
from rollbook.operators.joins import (
    lookup_join,
    materialize_if_large,
    narrowed,
    sparse_lookup_join,
)
from rollbook.plans.attendance.checks import validate_uploads
from rollbook.plans.attendance.imports import BackoutScriptSink
from rollbook.plans.attendance.load import plan_load
from rollbook.plans.attendance.records import EVENT_COLUMNS
from rollbook.plans.outcome import JobResult, frees_scratch
from rollbook.schema import CO_LEADER_TYPE, LEADER_TYPE
from rollbook.scratch import materialize
from rollbook.sources.store import Store, get_commit_target


@frees_scratch
def import_new_attendance(
    uploads: DataFrame,
    target: Store,
    *,
    commit: bool = False,
    sources: DataFrame | None = None,
) -> JobResult:
    """Load the workouts and attendees of valid files, deduplicated against stored rows and earlier events.

    The summary has one row per event: whether its workout is ``new``, ``stored`` or a ``repeat`` of an earlier event,
    and how many attendees it adds. Rerunning the import adds no workouts or attendees.
    """
    store = get_commit_target(target, commit)
    validation = validate_uploads(uploads, store.tables)
    with BackoutScriptSink(store, validation.fingerprints(), sources) as sink:
        full_plan = plan_load(
            validation.events,
            validation.records,
            store,
            sources,
            sink.left_out(validation.faults),
        )
        matches = materialize(
            _match_event_instances(
                full_plan.event_instances, store.tables["event_instances"]
            )
        )
        new_attendance = materialize(
            _find_new_attendees(
                full_plan.attendance, matches, store.tables["attendance"]
            )
        )
        duplicate_ids = matches.where("action <> 'new'").selectExpr("event AS id")
        new_instances = sparse_lookup_join(
            full_plan.event_instances, duplicate_ids, "id", "anti"
        )
        links = new_attendance.selectExpr(
            "import_id",
            "file_id",
            "id AS attendance_id",
            "explode(types) AS attendance_type_id",
        )
        plan = replace(
            full_plan,
            event_instances=new_instances,
            attendance=new_attendance,
            attendance_type_links=links,
        )
        sink.commit_load(plan)
    summary = matches.join(
        new_attendance.groupBy("event").count(), "event", "left"
    ).selectExpr(
        "file_id",
        "first_row_idx",
        "action",
        "IF(action = 'stored', event_instance_id, NULL) AS stored_id",
        "coalesce(count, 0) AS attendees_added",
    )
    reports = {
        "violations": validation.violations(),
        "runs": plan.runs,
        "manifest": plan.manifest(),
    }
    return JobResult(summary, store.tables, reports)


def _match_event_instances(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Map each incoming ``event`` to the canonical event instance of its workout.

    Incoming ids are higher than stored ids and increase in input order, so the canonical instance is the one with the
    lowest id among those with equal ``EVENT_COLUMNS``.
    """
    event_hash = digest(*EVENT_COLUMNS).alias("identity")
    events = materialize_if_large(
        incoming.select(
            "file_id", "first_row_idx", col("id").alias("event"), event_hash
        )
    )
    canonical_ids = (
        events.selectExpr("identity", "event AS id", "false AS is_stored")
        .union(stored.select(event_hash, "id", lit(True)))
        .groupBy("identity")
        .agg(
            F.min("id").alias("event_instance_id"),
            bool_or("is_stored").alias("is_stored"),
        )
    )
    action = "CASE WHEN is_stored THEN 'stored' WHEN event = event_instance_id THEN 'new' ELSE 'repeat' END AS action"
    return lookup_join(events, canonical_ids, "identity").selectExpr(
        "file_id", "first_row_idx", "event", "event_instance_id", action
    )


def _find_new_attendees(
    incoming: DataFrame, matches: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return each user's first incoming row per instance not yet attended, with their ``types`` in that row's event."""
    attendee_key = ["event_instance_id", "user_id"]
    id_mapping = matches.where("action <> 'new'").select("event", "event_instance_id")
    rows = sparse_lookup_join(
        incoming.withColumnRenamed("event_instance_id", "event"), id_mapping, "event"
    )
    rows = rows.withColumn("event_instance_id", coalesce("event_instance_id", "event"))
    first_event_types = [
        f"IF(min(event) FILTER (WHERE attendance_type_id = {type_id}) = min(event), {type_id}L, NULL)"
        for type_id in (LEADER_TYPE, CO_LEADER_TYPE)
    ]
    deduplicated = rows.groupBy(*attendee_key).agg(
        expr(f"array_compact(array({', '.join(first_event_types)})) AS types"),
        *[
            F.min(name).alias(name)
            for name in ("id", "event", "import_id", "file_id", "is_planned")
        ],
    )
    stored_ids = matches.where("action = 'stored'").select("event_instance_id")
    return deduplicated.join(
        narrowed(
            stored.where("NOT is_planned").select(*attendee_key), stored_ids
        ).distinct(),
        attendee_key,
        "anti",
    )

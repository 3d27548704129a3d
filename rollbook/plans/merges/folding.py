"""Lossless merges that deduplicate attendance rows and transfer their leader credit to the retained row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from rollbook.functions.keys import digest
from rollbook.operators.joins import lookup_join, materialize_if_large, narrowed
from rollbook.operators.rewrite import consolidate_links, replace_ids
from rollbook.plans.attendance.records import EVENT_COLUMNS
from rollbook.plans.leaders import with_leader_flags
from rollbook.plans.merges.requests import get_accepted_pairs
from rollbook.plans.outcome import JobResult, frees_scratch
from rollbook.schema import Tables
from rollbook.scratch import materialize
from rollbook.sources.changes import Change
from rollbook.sources.store import Store, get_commit_target


@frees_scratch
def merge_attendance_losslessly(
    requests: DataFrame, target: Store, *, commit: bool = False
) -> JobResult:
    """Deduplicate merged users' attendance by survivor, workout and ``is_planned``, preferring the survivor's own row.

    If this runs before ``merge_users``, that job has no attendance to delete. The summary lists the retained rows.
    """
    store = get_commit_target(target, commit)
    tables = store.tables
    pairs = get_accepted_pairs(requests, tables, "user")
    user_mapping = pairs.selectExpr(
        "explode(array(old_id, new_id)) AS user_id", "new_id"
    ).distinct()
    remapped = lookup_join(
        tables["attendance"], user_mapping, "user_id", "inner"
    ).withColumns({"is_preferred": expr("user_id = new_id"), "user_id": col("new_id")})
    dedup_plan = _with_kept_id(remapped)
    store.commit(_deduplicate_attendance(tables, dedup_plan))

    summary = (
        with_leader_flags(dedup_plan, tables["attendance_type_links"])
        .groupBy(
            col("kept_id").alias("id"), "user_id", "event_instance_id", "is_planned"
        )
        .agg(
            expr("count(*) - 1 AS rows_deleted"),
            expr("bool_or(is_q) AS is_q"),
            expr("bool_or(is_coq) AS is_coq"),
        )
    )
    return JobResult(summary, store.tables)


@frees_scratch
def merge_duplicate_instances(
    requests: DataFrame, target: Store, *, commit: bool = False
) -> JobResult:
    """Merge duplicate workouts into the one with the lowest id and recompute its attendee count.

    Old org ids in accepted requests are mapped to their survivors for comparison only; updating the stored org ids is
    left to ``merge_orgs``. The summary has one row per surviving workout.
    """
    store = get_commit_target(target, commit)
    tables = store.tables
    instances = store.tables["event_instances"]
    duplicates = _find_duplicate_instances(
        replace_ids(instances, "org_id", get_accepted_pairs(requests, tables, "org"))
    )

    affected = lookup_join(
        tables["attendance"],
        duplicates.toDF("event_instance_id", "kept_id"),
        "event_instance_id",
        "inner",
    )
    dedup_plan = _with_kept_id(
        affected.withColumns(
            {"event_instance_id": col("kept_id"), "is_preferred": lit(False)}
        ).drop("kept_id")
    )
    attendance_counts = dedup_plan.groupBy(
        col("event_instance_id").alias("survivor_id")
    ).agg(
        expr("count_if(id = kept_id) AS attendance_kept"),
        expr("count_if(id <> kept_id) AS attendance_deleted"),
        expr("count_if(id = kept_id AND NOT is_planned) AS pax_count"),
    )
    deleted_counts = duplicates.groupBy(col("kept_id").alias("survivor_id")).agg(
        expr("count(*) - 1 AS instances_deleted")
    )
    summary = materialize(
        deleted_counts.join(attendance_counts, "survivor_id", "left").fillna(0)
    )

    pax_counts = summary.selectExpr("survivor_id AS id", "pax_count")
    survivors = narrowed(instances.drop("pax_count"), pax_counts.select("id")).join(
        pax_counts, "id"
    )
    owner_mapping = duplicates.withColumn("kind", lit("instance"))
    change = Change(
        delete={
            "event_instances": duplicates.where("id <> kept_id").select("id"),
            "event_type_links": owner_mapping.selectExpr("id AS owner_id", "kind"),
        },
        update={"event_instances": materialize(survivors)},
        append={
            "event_type_links": consolidate_links(
                tables["event_type_links"], "owner_id", owner_mapping, ["event_type_id"]
            )
        },
    )
    store.commit(change | _deduplicate_attendance(tables, dedup_plan))
    return JobResult(summary, store.tables)


def _find_duplicate_instances(instances: DataFrame) -> DataFrame:
    """Return the ``id`` of each instance that has duplicates, with the lowest id in its group as ``kept_id``."""
    hashes = materialize(
        instances.select("id", digest(*EVENT_COLUMNS).alias("identity"))
    )
    groups = hashes.groupBy("identity").agg(
        F.min("id").alias("kept_id"), count("*").alias("copies")
    )
    return materialize(
        lookup_join(hashes, groups.where("copies > 1"), "identity", "inner").select(
            "id", "kept_id"
        )
    )


def _with_kept_id(attendance: DataFrame) -> DataFrame:
    """Add ``kept_id``: the lowest preferred id per user, workout and ``is_planned``, falling back to the lowest id."""
    dedup_keys = ["user_id", "event_instance_id", "_flag"]
    keyed = materialize_if_large(attendance).withColumn(
        "_flag", expr("coalesce(CAST(is_planned AS INT), -1)")
    )
    kept_ids = keyed.groupBy(*dedup_keys).agg(
        expr("coalesce(min(id) FILTER (WHERE is_preferred), min(id)) AS kept_id")
    )
    return materialize(
        lookup_join(keyed, kept_ids, dedup_keys).drop("_flag", "is_preferred")
    )


def _deduplicate_attendance(tables: Tables, dedup_plan: DataFrame) -> Change:
    id_mapping = dedup_plan.select("id", "kept_id")
    links = consolidate_links(
        tables["attendance_type_links"],
        "attendance_id",
        id_mapping,
        ["attendance_type_id"],
    )
    return Change(
        delete={
            "attendance": id_mapping.where("id <> kept_id").select("id"),
            "attendance_type_links": id_mapping.selectExpr("id AS attendance_id"),
        },
        update={"attendance": dedup_plan.where("id = kept_id")},
        append={"attendance_type_links": materialize(links)},
    )

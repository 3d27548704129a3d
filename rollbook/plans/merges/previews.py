"""Read-only previews of the rows that accepted merges would affect, for admin review and approval."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from rollbook.operators.frames import union_all
from rollbook.operators.joins import lookup_join, lookup_join_all, materialize_if_large
from rollbook.operators.rewrite import (
    MergeRowSets,
    get_affected_rows,
    get_survivor_rows,
)
from rollbook.plans.leaders import with_leader_flags
from rollbook.plans.references import select_reference_values
from rollbook.schema import Tables, get_entity_rows, filter_by_kind, get_references_to

_ATTENDANCE_KEY = ("new_id", "event_instance_id")


def count_references_to_old_ids(
    tables: Tables, entity: str, pairs: DataFrame
) -> DataFrame:
    """Count the rows that reference each old id, per foreign key column."""
    old_refs = get_affected_rows(
        select_reference_values(tables, get_references_to(entity, tables)), "id", pairs
    )
    return old_refs.groupBy("request_id", col("id").alias("old_id"), "reference").agg(
        count("*").alias("row_count")
    )


def preview_chat_accounts(tables: Tables, pairs: DataFrame) -> DataFrame:
    """Return the chat accounts that the user merges would delete, with their workspace names."""
    return describe_accounts(
        materialize_if_large(
            get_affected_rows(tables["slack_users"], "user_id", pairs)
        ),
        tables,
    )


def describe_accounts(accounts: DataFrame, tables: Tables) -> DataFrame:
    workspaces = get_entity_rows(tables, "slack_space").selectExpr(
        "team_id AS slack_team_id", "name AS workspace_name"
    )
    return lookup_join(accounts, workspaces, "slack_team_id").select(
        "request_id", "user_id", "user_name", "workspace_name"
    )


def preview_grants(tables: Tables, pairs: DataFrame) -> DataFrame:
    """Return the old users' roles, positions and API keys, together with their survivors' roles."""
    return describe_grants(
        MergeRowSets.of(tables["user_grants"], "user_id", pairs), tables
    )


def describe_grants(row_sets: MergeRowSets, tables: Tables) -> DataFrame:
    columns = ["new_id", "kind", "ref_id", "org_id", "name"]
    old_grants = row_sets.affected.selectExpr(*columns, "user_id", "'old' AS side")
    survivor_roles = filter_by_kind(row_sets.survivors, "role").selectExpr(
        *columns, "new_id AS user_id", "'new' AS side"
    )
    name_lookups = {
        ("user_id",): tables["users"].selectExpr("id AS user_id", "nickname"),
        ("org_id",): tables["orgs"].selectExpr(
            "id AS org_id", "name AS org_name", "org_type"
        ),
        ("kind", "ref_id"): tables["lookups"].selectExpr(
            "kind", "id AS ref_id", "name AS title"
        ),
    }
    enriched = lookup_join_all(union_all([old_grants, survivor_roles]), name_lookups)
    grant_name = "IF(kind = 'api_key', name, title) AS grant_name"
    return enriched.selectExpr(
        "new_id",
        "side",
        "user_id",
        "nickname",
        "kind",
        grant_name,
        "org_name",
        "org_type",
    )


def event_type_details(tables: Tables, pairs: DataFrame) -> DataFrame:
    """Return the old and surviving event type of each merge; ``id_rank`` ranks the two by id."""
    sides = pairs.selectExpr(
        "*", "stack(2, 'from', old_id, 'into', new_id) AS (side, id)"
    ).selectExpr(
        "request_id", "side", "IF(id = least(old_id, new_id), 1L, 2L) AS id_rank", "id"
    )
    return lookup_join(
        sides,
        get_entity_rows(tables, "event_type").select("id", "name", "description"),
        "id",
    )


def type_link_overlap(links: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each merge and owner kind, count the owners linked to both event types and the resulting link pairs.

    Duplicate links are pre-aggregated and their counts multiplied, which avoids a many-to-many join.
    """
    link_counts = links.groupBy("kind", "owner_id", "event_type_id").count()
    survivor_counts = get_survivor_rows(
        link_counts, "event_type_id", pairs
    ).withColumnRenamed("count", "survivor_links")
    overlaps = (
        get_affected_rows(link_counts, "event_type_id", pairs)
        .join(survivor_counts, ["kind", "owner_id", "new_id"])
        .groupBy("request_id", "kind")
        .agg(
            expr("count(*) AS owners_with_both"),
            expr("sum(count * survivor_links) AS link_pairs"),
        )
    )
    request_kinds = pairs.selectExpr(
        "request_id", "explode(array('series', 'instance')) AS kind"
    )
    return request_kinds.join(overlaps, ["request_id", "kind"], "left").fillna(0)


def attendance_conflicts(attendance: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return workouts with attendance for both a survivor and one of its old users, by the survivor's ``is_planned``."""
    old_counts = (
        get_affected_rows(attendance, "user_id", pairs)
        .groupBy(*_ATTENDANCE_KEY)
        .agg(count("*").alias("old_rows"))
    )
    survivors = get_survivor_rows(
        attendance.where("is_planned IS NOT NULL"), "user_id", pairs
    )
    return (
        survivors.selectExpr(*_ATTENDANCE_KEY, "is_planned AS survivor_planned")
        .distinct()
        .join(old_counts, list(_ATTENDANCE_KEY))
    )


def attendance_losses(tables: Tables, pairs: DataFrame) -> DataFrame:
    """Return the rows to be deleted that record actual attendance or leader credit the survivor lacks at that workout."""
    attendance = tables["attendance"]
    links = tables["attendance_type_links"]
    survivor_flags = (
        with_leader_flags(get_survivor_rows(attendance, "user_id", pairs), links)
        .groupBy(*_ATTENDANCE_KEY)
        .agg(
            expr("bool_and(is_planned) AS only_planned"),
            expr("bool_or(is_q) AS survivor_is_q"),
            expr("bool_or(is_coq) AS survivor_is_coq"),
        )
        .where("only_planned IS NOT NULL")
    )
    deleted = lookup_join(
        materialize_if_large(get_affected_rows(attendance, "user_id", pairs)),
        survivor_flags,
        _ATTENDANCE_KEY,
        "inner",
    )
    return (
        with_leader_flags(deleted, links)
        .selectExpr(
            "id AS attendance_id",
            "event_instance_id",
            "user_id AS old_id",
            "new_id",
            "is_planned IS FALSE AND only_planned AS lost_attendance",
            "is_q AND NOT survivor_is_q AS lost_q",
            "is_coq AND NOT survivor_is_coq AS lost_coq",
        )
        .where("lost_attendance OR lost_q OR lost_coq")
    )

"""Assign a merge action to each row in tables where an old entity's rows can conflict with the survivor's."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rollbook.operators.frames import union_all
from rollbook.operators.joins import lookup_join
from rollbook.operators.rewrite import (
    DELETE,
    UPDATE,
    MergeRowSets,
    plan_remap_or_delete,
)

DELETE_PLANNED = "delete_planned"
DELETE_UNPLANNED = "delete_unplanned"


def attendance_fates(attendance: DataFrame, pairs: DataFrame) -> DataFrame:
    """Mark an old user's row for deletion if the survivor signed up for or attended the workout, else for update.

    A survivor's sign-up takes precedence over its attendance when choosing the delete action. The old row's own
    ``is_planned`` is ignored, and a survivor row with a null ``is_planned`` never conflicts.
    """
    join_keys = ["new_id", "event_instance_id"]
    row_sets = MergeRowSets.of(attendance, "user_id", pairs)
    conflicts = (
        row_sets.survivors.where("is_planned IS NOT NULL")
        .groupBy(*join_keys)
        .agg(
            expr(
                f"IF(bool_or(is_planned), '{DELETE_PLANNED}', '{DELETE_UNPLANNED}') AS action"
            )
        )
    )
    return row_sets.fates(
        lookup_join(row_sets.affected, conflicts, join_keys).fillna({"action": UPDATE})
    )


def grant_fates(grants: DataFrame, pairs: DataFrame) -> DataFrame:
    return assign_grant_actions(MergeRowSets.of(grants, "user_id", pairs))


def assign_grant_actions(row_sets: MergeRowSets) -> DataFrame:
    """Mark roles the survivor already has at the same org for deletion; other roles, positions and API keys for update."""
    return plan_remap_or_delete(
        row_sets, ["kind", "ref_id", "org_id"], among=col("kind") == "role"
    )


def type_link_fates(links: DataFrame, pairs: DataFrame) -> DataFrame:
    """Mark a link to an old event type for deletion if its owner already has the surviving type, else for update.

    Requests apply in ``request_id`` order. If several of an owner's old types share a survivor, only the first
    request's links are updated, and none are if the owner has a stored link to the survivor.
    """
    join_keys = ["kind", "owner_id", "new_id"]
    row_sets = MergeRowSets.of(links, "event_type_id", pairs)
    first_requests = (
        union_all([row_sets.affected, row_sets.survivors])
        .groupBy(*join_keys)
        .agg(
            expr(
                "IF(count(request_id) = count(*), min(request_id), NULL) AS moving_request"
            )
        )
        .where("moving_request IS NOT NULL")
    )
    action = expr(f"IF(request_id = moving_request, '{UPDATE}', '{DELETE}')")
    return row_sets.fates(
        lookup_join(row_sets.affected, first_requests, join_keys)
        .withColumn("action", action)
        .drop("moving_request")
    )

"""Cluster accounts that belong to the same person and merge them without manual merge requests."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, stack

from rollbook.functions.text import folded, null_if_empty
from rollbook.operators.graph import connected_components
from rollbook.operators.joins import lookup_join
from rollbook.plans.matching.proposals import elect_survivors
from rollbook.plans.merges import rules
from rollbook.plans.merges.jobs import finish_interrupted, merge_pairs
from rollbook.plans.merges.requests import RequestValidationResult
from rollbook.plans.outcome import JobResult, frees_scratch
from rollbook.scratch import materialize
from rollbook.sources.store import Store, get_commit_target

CLUSTER_MERGE = replace(
    rules.USERS,
    name="cluster_merge",
    figures={
        "users_deleted": ["users_deleted"],
        "slack_deleted": ["slack_deleted"],
        "attendance_deleted": [
            "attendance_deleted_planned",
            "attendance_deleted_unplanned",
        ],
        "attendance_moved": ["attendance_moved"],
    },
)


def find_user_clusters(users: DataFrame, slack_users: DataFrame) -> DataFrame:
    """Return users connected by shared emails or chat ids, with their cluster's id (its lowest user id) and size."""
    members = _find_cluster_members(users, slack_users)
    cluster_sizes = members.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return lookup_join(
        members.withColumnRenamed("id", "user_id"), cluster_sizes, "cluster_id"
    )


@frees_scratch
def merge_user_clusters(target: Store, *, commit: bool = False) -> JobResult:
    """Merge each cluster into the account with the most attendance records. The summary has one row per survivor."""
    store = get_commit_target(target, commit)
    finish_interrupted(CLUSTER_MERGE, store)
    tables = store.tables
    members = _find_cluster_members(tables["users"], tables["slack_users"])
    duplicates = elect_survivors(
        members, "cluster_id", tables["attendance"].select("user_id")
    )
    validation = RequestValidationResult.of_pairs(
        duplicates.selectExpr("id AS old_id", "survivor.id AS new_id")
    )
    result = merge_pairs(CLUSTER_MERGE, validation, store)
    return replace(
        result,
        summary=result.summary.withColumnRenamed("request_id", "new_id").drop(
            "verdict"
        ),
    )


def _find_cluster_members(users: DataFrame, slack_users: DataFrame) -> DataFrame:
    """Assign cluster ids to users that share an email or chat id, using connected components.

    Linking each user only to the lowest user id with the same identifier yields the same components as all pairs.
    """
    join_keys = ["is_email", "value"]
    accounts = lookup_join(
        slack_users, users.selectExpr("id AS user_id"), "user_id", "semi"
    )
    account_identifiers = stack(
        lit(2), lit(True), folded("email"), lit(False), null_if_empty("slack_id")
    )
    identifiers = materialize(
        users.select("id", lit(True), folded("email"))
        .union(accounts.select("user_id", account_identifiers))
        .toDF("a", *join_keys)
    ).dropna()
    min_user_ids = (
        identifiers.groupBy(*join_keys)
        .agg(F.min("a").alias("b"), F.max("a").alias("highest"))
        .where("b < highest")
    )
    return connected_components(
        lookup_join(identifiers, min_user_ids, join_keys, "inner")
    ).toDF("id", "cluster_id")

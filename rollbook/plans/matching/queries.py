"""Duplicate detection and model queries over a folder containing the stored tables and ``merge_requests``.

Output goes to the shared folder; the input folder is never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.matching import clusters, type_suggestions, user_scores
from rollbook.scratch import new_scratch_path
from rollbook.sources.store import open_tables, create_working_copy


def duplicate_user_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return clusters of duplicate accounts, linked by shared emails and chat ids."""
    tables = open_tables(spark, folder)
    return clusters.find_user_clusters(tables["users"], tables["slack_users"])


def merge_user_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each cluster of duplicate accounts into its most active account and return counts per survivor."""
    return clusters.merge_user_clusters(
        create_working_copy(spark, folder), commit=True
    ).summary


def score_duplicate_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the match probability of each candidate user pair, using a model trained on the merge requests."""
    tables = open_tables(spark, folder)
    return user_scores.score_candidate_pairs(
        tables["users"], tables["merge_requests"], new_scratch_path(spark, "user_model")
    )


def suggest_event_types(spark: SparkSession, folder: str) -> DataFrame:
    """Predict an event type for each workout with notes, using a model trained on the labelled workouts."""
    tables = open_tables(spark, folder)
    model_path = new_scratch_path(spark, "event_type_model")
    return type_suggestions.suggest_types(
        tables["event_instances"], tables["event_type_links"], model_path
    )

"""Streaming job that processes org merge requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col
from pyspark.sql.streaming import StreamingQuery

from rollbook.operators.frames import conform_to_schema
from rollbook.operators.rewrite import get_affected_rows
from rollbook.plans.merges.requests import (
    ACCEPTED,
    select_non_conflicting_pairs,
    check_requests,
    with_verdicts,
)
from rollbook.schema import Tables
from rollbook.scratch import materialize
from rollbook.sources.changes import Change
from rollbook.sources.store import Store
from rollbook.streaming.runner import commit_batches

VERDICTS = "org_request_verdicts"
MOVES = "moved_instances"


def merge_orgs_continuously(
    requests: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain tables of org merge verdicts and of the event instances moved by accepted requests.

    A later request can conflict with one that was already accepted. Moves are therefore stored separately from the
    event instances so that they can be reverted, and no org is deleted.
    """

    def build_change(batch_df: DataFrame) -> Change:
        new_requests = materialize(check_requests(batch_df, store.tables, "org"))
        previous_verdicts = store.tables.get(VERDICTS)
        all_requests = (
            new_requests
            if previous_verdicts is None
            else new_requests.unionByName(previous_verdicts.drop("verdict"))
        )
        pairs = materialize(select_non_conflicting_pairs(all_requests))
        # Additional requests can only add conflicts, so only requests in this batch can produce new moves.
        moves = get_affected_rows(
            store.tables["event_instances"].select("id", "org_id"),
            "org_id",
            pairs.join(new_requests, "request_id", "semi"),
        ).selectExpr(
            "id AS event_instance_id",
            "request_id",
            "org_id AS org_before",
            "new_id AS org_after",
        )
        change = Change(
            replace={VERDICTS: with_verdicts(all_requests, pairs)},
            append={MOVES: moves},
        )
        if previous_verdicts is None:
            return change
        revoked_requests = previous_verdicts.where(col("verdict") == ACCEPTED).join(
            pairs, "request_id", "anti"
        )
        return change | Change(
            delete={MOVES: materialize(revoked_requests.select("request_id"))}
        )

    return commit_batches(
        requests, store, "org_merges", build_change, interval=interval
    )


def get_current_instances(tables: Tables) -> DataFrame:
    """Return all stored event instances with the accepted org merges applied to ``org_id``."""
    instances = tables["event_instances"]
    joined_df = instances.join(
        tables[MOVES].selectExpr("event_instance_id AS id", "org_after"), "id", "left"
    )
    return conform_to_schema(
        joined_df.withColumn("org_id", coalesce("org_after", "org_id")),
        instances.schema,
    )

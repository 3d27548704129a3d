"""Resolve dependent merge requests (chains, forks and cycles), which the single-pass merges reject as conflicts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, min_by

from rollbook.operators.frames import union_all
from rollbook.operators.graph import connected_components, resolve_roots
from rollbook.operators.joins import lookup_join, repartition_across_tasks
from rollbook.operators.ordering import add_row_numbers
from rollbook.plans.merges import rules
from rollbook.plans.merges.requests import ENTITY_BY_KIND, check_requests, members
from rollbook.plans.outcome import JobResult, frees_scratch
from rollbook.plans.references import select_reference_values
from rollbook.schema import Tables, get_references_to
from rollbook.scratch import materialize
from rollbook.sources.changes import Change
from rollbook.sources.store import Store, get_commit_target

HELD_BY_CYCLES = "orgs_held_by_cycles"
MAX_SEQUENTIAL_REQUESTS = 100_000

_ENTITY_KEY = ["kind", "id"]


def resolve_chains(requests: DataFrame, tables: Tables, *kinds: str) -> DataFrame:
    """Map each old id to ``next_id``, the survivor of its earliest resolved request, and ``final_id``, its chain's root."""
    edges = materialize(
        members(check_requests(requests, tables, *kinds))
        .where("is_old")
        .groupBy("kind", col("id").alias("node"))
        .agg(min_by("new_id", "request_id").alias("target"))
    )
    return edges.join(resolve_roots(edges, ["kind"]), ["kind", "node"]).selectExpr(
        "kind",
        "node AS old_id",
        "target AS next_id",
        "root AS final_id",
        "hops",
        "root IS NULL AS in_cycle",
    )


@frees_scratch
def merge_orgs_through_chains(
    requests: DataFrame, target: Store, *, commit: bool = False
) -> JobResult:
    """Reassign workouts and series to the final org in their merge chain. The summary has one row per final org."""
    store = get_commit_target(target, commit)
    chains = materialize(resolve_chains(requests, store.tables, "org"))
    # Use the final org id as the request id so that all moves into one org are counted together.
    pairs = chains.where("NOT in_cycle").selectExpr(
        "final_id AS request_id", "old_id", "final_id AS new_id"
    )
    rewrites = rules.ORGS.rewrites(store.tables, pairs)
    cycle_blocked_orgs = chains.where("in_cycle").selectExpr(
        "old_id AS org_id", "next_id"
    )
    store.commit(
        rules.as_change(rewrites) | Change(replace={HELD_BY_CYCLES: cycle_blocked_orgs})
    )

    chain_stats = (
        chains.where("NOT in_cycle")
        .groupBy(col("final_id").alias("org_id"))
        .agg(F.count("*").alias("orgs_absorbed"), F.max("hops").alias("longest_chain"))
    )
    move_counts = (
        rules.tally(rewrites)
        .groupBy(col("request_id").alias("org_id"))
        .pivot("measure", ["instances_moved", "series_moved"])
        .sum("row_count")
    )
    instance_counts = (
        store.tables["event_instances"]
        .groupBy("org_id")
        .agg(F.count("*").alias("instances_after"))
    )
    summary = (
        chain_stats.join(move_counts, "org_id", "left")
        .join(instance_counts, "org_id", "left")
        .fillna(0)
    )
    return JobResult(
        summary, store.tables, {"held_by_cycles": store.tables[HELD_BY_CYCLES]}
    )


def replay_requests(
    requests: DataFrame, tables: Tables, max_sequential: int = MAX_SEQUENTIAL_REQUESTS
) -> DataFrame:
    """Determine which resolved requests would succeed if run sequentially in submission order.

    A request fails if and only if an earlier successful request deleted one of its entities. A parallel pass decides
    all requests with no pending blocker, and entire chains of requests with a single one. Requests with several
    potential blockers could need one pass each, so every second pass replays them sequentially. Groups of requests
    that share entities are replayed independently and in parallel; a large group is limited to its earliest
    ``max_sequential`` sequence numbers (``turn``) per pass.
    """
    dependencies = _build_entity_dependencies(requests, tables)
    deletions = [dependencies.limit(0)]
    pending = dependencies
    for iteration in count():
        if pending.isEmpty():
            break
        if iteration == 1:
            pending = _with_dependency_groups(pending)
        applied = materialize(
            _replay_sequentially(pending, max_sequential)
            if iteration % 2
            else _find_unblockable_requests(pending)
        )
        deletions.append(pending.where("deletes").join(applied, "turn", "semi"))
        decided = applied.union(
            _find_blocked_dependencies(pending, deletions[-1]).select("turn")
        )
        pending = materialize(pending.join(decided, "turn", "anti"))

    blockers = (
        _find_blocked_dependencies(dependencies, union_all(deletions))
        .groupBy("turn")
        .agg(min_by("deleter", "deleted_at").alias("blocked_by"))
    )
    request_rows = dependencies.where("NOT is_old")
    return request_rows.join(blockers, "turn", "left").selectExpr(
        "request_id", "kind", "blocked_by IS NULL AS applied", "blocked_by"
    )


def _build_entity_dependencies(requests: DataFrame, tables: Tables) -> DataFrame:
    """Return one row per request and required entity, with a sequence number (``turn``) and a ``deletes`` flag."""
    resolved = check_requests(requests, tables, *ENTITY_BY_KIND).where(
        "problem IS NULL"
    )
    ordered_requests = add_row_numbers(
        materialize(resolved), ["requested_at", "request_id"], "turn"
    )
    membership_refs = [
        ref
        for ref in get_references_to("orgs", tables)
        if ref.table in ("users", "user_grants")
    ]
    retained_orgs = (
        select_reference_values(tables, membership_refs)
        .selectExpr("'org' AS kind", "id", "true AS is_kept")
        .distinct()
    )
    dependencies = lookup_join(members(ordered_requests), retained_orgs, _ENTITY_KEY)
    return materialize(
        dependencies.selectExpr(
            "turn",
            "request_id",
            *_ENTITY_KEY,
            "is_old",
            "is_old AND is_kept IS NULL AS deletes",
        )
    )


def _find_unblockable_requests(pending: DataFrame) -> DataFrame:
    """Return the ``turn`` of each request with no earlier pending blocker, or whose only blocker is certain to fail."""
    deletion_stats = (
        pending.where("deletes")
        .groupBy(*_ENTITY_KEY)
        .agg(
            F.min("turn").alias("first"),
            F.max("turn").alias("last"),
            F.count("*").alias("deleters"),
        )
    )
    blockers = materialize(
        lookup_join(pending, deletion_stats, _ENTITY_KEY)
        .withColumn("threat", expr("IF(first < turn, first, NULL)"))
        .withColumn(
            "is_alone",
            expr("threat IS NULL OR deleters = 1 OR (deleters = 2 AND last >= turn)"),
        )
        .groupBy("turn")
        .agg(
            F.min("threat").alias("threat"),
            expr("min(threat) = max(threat) AND every(is_alone) AS is_only_threat"),
        )
    )
    unblocked = blockers.where("threat IS NULL").select("turn")
    # In a chain of single blockers, success and failure alternate: requests an even number of hops from an unblocked
    # root succeed.
    chain_roots = resolve_roots(
        blockers.where("is_only_threat").selectExpr("turn AS node", "threat AS target")
    )
    even_hop_requests = lookup_join(
        chain_roots.where("hops & 1 = 0"), unblocked.toDF("root"), "root", "semi"
    )
    return unblocked.union(even_hop_requests.select("node"))


def _with_dependency_groups(pending: DataFrame) -> DataFrame:
    """Add the connected component as ``group``. Requests in different groups share no entity, so they are independent."""
    entity_stats = pending.groupBy(*_ENTITY_KEY).agg(
        F.min("turn").alias("a"), F.count("*").alias("claims")
    )
    edges = lookup_join(
        pending, entity_stats, _ENTITY_KEY, row_count="claims"
    ).selectExpr("a", "turn AS b")
    grouped = pending.join(
        connected_components(edges).toDF("turn", "group"), "turn", "left"
    )
    return materialize(grouped.withColumn("group", coalesce("group", "turn")))


def _replay_sequentially(pending: DataFrame, max_requests: int) -> DataFrame:
    """Replay each group's earliest pending requests in order and return the ``turn`` of those that succeed.

    These requests depend only on each other, so a single task can process a bounded number of them.
    """

    def replay_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_group, deleted_ids = None, set()
        for batch in batches:
            applied = []
            for group, sequence_number, required_ids, ids_to_delete in batch.itertuples(
                index=False
            ):
                if group != current_group:
                    current_group, deleted_ids = group, set()
                if deleted_ids.isdisjoint(required_ids):
                    deleted_ids.update(ids_to_delete)
                    applied.append(sequence_number)
            yield pd.DataFrame({"turn": applied}, dtype="int64")

    group_stats = pending.groupBy("group").agg(
        F.min("turn").alias("first"), expr("count_if(NOT is_old) AS requests")
    )
    earliest_requests = (
        lookup_join(pending, group_stats, "group", row_count="requests")
        .where(f"requests <= {max_requests} OR turn < first + {max_requests}")
        .groupBy("group", "turn")
        .agg(
            expr("collect_list(id) AS needed"),
            expr("collect_list(id) FILTER (WHERE deletes) AS deleted"),
        )
    )
    return (
        repartition_across_tasks(earliest_requests, "group")
        .sortWithinPartitions("group", "turn")
        .mapInPandas(replay_partition, "turn BIGINT")
    )


def _find_blocked_dependencies(
    dependencies: DataFrame, deletions: DataFrame
) -> DataFrame:
    """Return the dependencies on entities deleted by an earlier request, with that request's id as ``deleter``."""
    deleted_entities = deletions.selectExpr(
        *_ENTITY_KEY, "turn AS deleted_at", "request_id AS deleter"
    )
    return lookup_join(dependencies, deleted_entities, _ENTITY_KEY, "inner").where(
        "deleted_at < turn"
    )

"""Dry-run diffs and impact reports for merges, computed without committing any changes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, struct, to_json

from rollbook.operators.compare import count_before_and_after
from rollbook.operators.frames import nested_literal, create_literal_df, union_all
from rollbook.operators.joins import lookup_join
from rollbook.operators.rewrite import (
    UPDATE,
    filter_changed_rows,
    remove,
    apply_row_actions,
)
from rollbook.plans.merges import rules
from rollbook.plans.merges.fates import attendance_fates, grant_fates, type_link_fates
from rollbook.plans.merges.previews import count_references_to_old_ids
from rollbook.plans.merges.requests import (
    ACCEPTED,
    ENTITY_BY_KIND,
    get_accepted_pairs,
    members,
    verdicts,
)
from rollbook.plans.references import count_references
from rollbook.schema import Tables, get_references_to
from rollbook.session import run_concurrently


def merge_impact(requests: DataFrame, tables: Tables) -> DataFrame:
    """For each resolved request in isolation, count the stored rows that reference its old entities and its survivor."""
    refs_by_kind = {
        kind: get_references_to(entity, tables)
        for kind, entity in ENTITY_BY_KIND.items()
    }
    names_by_kind = {
        kind: [reference.name for reference in refs]
        for kind, refs in refs_by_kind.items()
    }
    ref_names = nested_literal(names_by_kind, "MAP<STRING, ARRAY<STRING>>")[col("kind")]
    member_refs = members(verdicts(requests, tables, *ENTITY_BY_KIND)).withColumn(
        "reference", explode(ref_names)
    )
    counts = count_references(
        tables, [reference for refs in refs_by_kind.values() for reference in refs]
    )
    return (
        lookup_join(member_refs, counts, ["reference", "id"])
        .groupBy(
            "request_id", "reference", (col("verdict") == ACCEPTED).alias("accepted")
        )
        .agg(
            _sum_row_counts_where("is_old", "old_rows"),
            _sum_row_counts_where("NOT is_old", "survivor_rows"),
        )
    )


def residual_references(requests: DataFrame, tables: Tables) -> DataFrame:
    """Count references to old and survivor ids per foreign key column, before and after the corresponding merge."""
    merge_rules = (rules.USERS, rules.ORGS, rules.EVENT_TYPES)
    tasks = [
        partial(_count_residual_references, rule, requests, tables)
        for rule in merge_rules
    ]
    return union_all(run_concurrently(requests.sparkSession, *tasks))


def user_merge_diff(tables: Tables, pairs: DataFrame) -> DataFrame:
    """Return each row that the user merges would remove or add, as JSON, with its table name and user id.

    A reassigned row appears as removed under the old id and added under the survivor id. Removed rows always have old
    ids and added rows never do, so they cannot cancel out and only the affected rows need to be compared.
    """
    attendance_actions, grant_actions = _plan_attendance_and_grant_actions(
        tables, pairs
    )
    rewrites = [
        ("users", "id", remove(tables["users"], "id", pairs)),
        ("slack_users", "user_id", remove(tables["slack_users"], "user_id", pairs)),
        ("user_grants", "user_id", grant_actions),
        ("attendance", "user_id", attendance_actions),
    ]

    def build_table_diff(table: str, column: str, row_actions: DataFrame) -> DataFrame:
        row_json = to_json(
            struct(*tables[table].columns), {"ignoreNullFields": "false"}
        )
        return (
            filter_changed_rows(row_actions)
            .selectExpr(
                "*",
                f"stack(2, 'removed', {column}, 'added', new_id) AS (change, _holder)",
            )
            .where(f"change = 'removed' OR action = '{UPDATE}'")
            .withColumn(column, col("_holder"))
            .select(
                lit(table).alias("table_name"),
                col(column).alias("user_id"),
                "change",
                row_json.alias("row"),
            )
        )

    return union_all(build_table_diff(*rewrite) for rewrite in rewrites)


def org_merge_diff(tables: Tables, pairs: DataFrame) -> DataFrame:
    """Return the instances and series that the org merges would reassign, and the old orgs they would delete."""
    table_labels = {"event_instances": "event_instances", "lookups": "series"}
    updates = [
        filter_changed_rows(rewrite.fates).selectExpr(
            f"'{table_labels[rewrite.table]}' AS table_name",
            "id AS row_id",
            "request_id",
            "'update' AS change",
            "org_id AS org_before",
            "new_id AS org_after",
        )
        for rewrite in rules.ORGS.rewrites(tables, pairs)
    ]
    unchanged_tables = {
        ref.table: tables[ref.table]
        for ref in get_references_to("orgs", tables)
        if ref.table not in table_labels
    }
    deletions = pairs.join(
        count_references_to_old_ids(unchanged_tables, "orgs", pairs),
        "request_id",
        "anti",
    ).selectExpr(
        "'orgs' AS table_name",
        "old_id AS row_id",
        "request_id",
        "'delete' AS change",
        "old_id AS org_before",
    )
    return union_all([*updates, deletions])


def type_merge_diff(tables: Tables, pairs: DataFrame) -> DataFrame:
    """Return each link whose row count the event type merges would change, with its counts before and after."""
    changes = filter_changed_rows(type_link_fates(tables["event_type_links"], pairs))
    link_key = ["kind", "owner_id", "event_type_id"]
    return count_before_and_after(
        changes.select(*link_key),
        apply_row_actions(changes, "event_type_id").select(*link_key),
    )


def unique_key_violations(tables: Tables, pairs: DataFrame) -> DataFrame:
    """Return the attendance, role and position keys that would have duplicates after the user merges.

    A merge only resolves conflicts with the survivor's rows, so two old users can contribute the same key. A database
    with unique constraints on these keys would reject such a merge.
    """
    before = _select_unique_keys(tables["attendance"], tables["user_grants"])
    after = _select_unique_keys(
        *[
            apply_row_actions(actions, "user_id")
            for actions in _plan_attendance_and_grant_actions(tables, pairs)
        ]
    )
    return count_before_and_after(before, after).where("rows_after > 1")


def _plan_attendance_and_grant_actions(
    tables: Tables, pairs: DataFrame
) -> list[DataFrame]:
    return run_concurrently(
        pairs.sparkSession,
        lambda: attendance_fates(tables["attendance"], pairs),
        lambda: grant_fates(tables["user_grants"], pairs),
    )


def _select_unique_keys(attendance: DataFrame, grants: DataFrame) -> DataFrame:
    attendance_keys = attendance.selectExpr(
        "'attendance' AS key_name",
        "user_id",
        "event_instance_id AS scope_id",
        "CAST(is_planned AS STRING) AS detail",
    )
    grant_keys = grants.where("kind IN ('role', 'position')").selectExpr(
        "kind", "user_id", "org_id", "CAST(ref_id AS STRING)"
    )
    return attendance_keys.union(grant_keys).dropna()


def _count_residual_references(
    rule: rules.MergeRule, requests: DataFrame, tables: Tables
) -> DataFrame:
    pairs = get_accepted_pairs(requests, tables, rule.kind)
    references = get_references_to(ENTITY_BY_KIND[rule.kind], tables)
    snapshots = {False: tables, True: rules.tables_after_moves(rule, tables, pairs)}
    counts = union_all(
        count_references(snapshot, references).withColumn("is_after", lit(is_after))
        for is_after, snapshot in snapshots.items()
    )
    merge_ids = pairs.selectExpr(
        "stack(2, old_id, true, new_id, false) AS (id, is_old)"
    ).distinct()
    ref_names = create_literal_df(
        requests.sparkSession,
        [{"reference": ref.name} for ref in references],
        "reference STRING",
    )
    return (
        union_all([counts.join(merge_ids, "id"), ref_names])
        .groupBy("reference", lit(rule.kind).alias("kind"))
        .agg(
            _sum_row_counts_where("is_old AND NOT is_after", "old_before"),
            _sum_row_counts_where("is_old AND is_after", "old_after"),
            _sum_row_counts_where("NOT is_old AND NOT is_after", "survivor_before"),
            _sum_row_counts_where("NOT is_old AND is_after", "survivor_after"),
        )
    )


def _sum_row_counts_where(condition: str, alias: str) -> Column:
    return expr(f"coalesce(sum(row_count) FILTER (WHERE {condition}), 0) AS {alias}")

"""Read-only data-quality reports."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, count, count_if, expr, isnotnull

from rollbook.functions.text import is_empty
from rollbook.operators.frames import union_all
from rollbook.operators.joins import lookup_join
from rollbook.operators.validation import find_malformed_cells
from rollbook.plans.attendance.records import ID_COLUMN_ENTITIES, select_raw_columns
from rollbook.plans.leaders import with_leader_flags
from rollbook.plans.references import count_references
from rollbook.schema import RECORD_KEY, REFERENCES, Tables, get_entity_rows

# Only series lookups should reference an org, but audits check lookups of every kind.
AUDITED_REFERENCES = [
    replace(ref, kind=None) if ref.table == "lookups" else ref for ref in REFERENCES
]


def find_chat_users_without_nickname(
    users: DataFrame, slack_users: DataFrame
) -> DataFrame:
    """Return the email of each user without a nickname, once per chat account. Whitespace counts as a nickname."""
    users_without_nickname = users.where(
        is_empty("nickname") & isnotnull("email")
    ).selectExpr("id AS user_id", "email")
    accounts = slack_users.where("slack_id IS NOT NULL").select("user_id")
    return lookup_join(accounts, users_without_nickname, "user_id", "inner").select(
        "email"
    )


def type_violations(
    attendance_uploads: DataFrame, user_uploads: DataFrame
) -> DataFrame:
    """Find uploaded ids and dates that cannot be parsed into their stored types."""
    violations_by_source = {
        "post_rows": find_malformed_cells(
            select_raw_columns(attendance_uploads),
            integers=list(ID_COLUMN_ENTITIES),
            dates=["start_date"],
        ),
        "user_rows": find_malformed_cells(user_uploads, integers=["home_region_id"]),
    }
    return union_all(
        violations.selectExpr(
            f"'{source}' AS source", *RECORD_KEY, "column_name", "raw_value"
        )
        for source, violations in violations_by_source.items()
    )


def orphan_references(tables: Tables) -> DataFrame:
    """Find foreign key values with no matching parent row, and count the rows that reference each."""
    existing_ids = union_all(
        get_entity_rows(tables, target).selectExpr(f"'{target}' AS target", "id")
        for target in sorted({reference.target for reference in AUDITED_REFERENCES})
    )
    orphans = count_references(tables, AUDITED_REFERENCES).join(
        existing_ids, ["target", "id"], "anti"
    )
    return orphans.selectExpr("reference", "target", "id AS missing_id", "row_count")


def audit_leaders(tables: Tables) -> DataFrame:
    """Find stored events that have attendees but do not have exactly one leader."""
    invalid_events = (
        with_leader_flags(
            tables["attendance"].where("NOT is_planned"),
            tables["attendance_type_links"],
        )
        .groupBy("event_instance_id", "user_id")
        .agg(bool_or("is_q").alias("is_q"), bool_or("is_coq").alias("is_coq"))
        .groupBy("event_instance_id")
        .agg(
            count("*").alias("attendee_count"),
            count_if("is_q").alias("q_count"),
            count_if("is_coq").alias("coq_count"),
        )
        .where("q_count <> 1")
    )
    instances = tables["event_instances"].selectExpr(
        "id AS event_instance_id", "org_id", "start_date"
    )
    return instances.join(invalid_events, "event_instance_id").withColumn(
        "problem", expr("IF(q_count = 0, 'no_leader', 'many_leaders')")
    )

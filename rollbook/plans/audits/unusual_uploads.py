"""Detect attendance files that pass validation but look anomalous, e.g. because another org's id was entered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from rollbook.operators.joins import lookup_join, lookup_join_all
from rollbook.plans.attendance.checks import validate_uploads
from rollbook.plans.attendance.records import to_stored_format
from rollbook.schema import Tables
from rollbook.scratch import materialize_all

# Conditions that mark an event as anomalous for its org. Each requires some history, so a new org triggers none.
ANOMALY_RULES = {
    "foreign_location": "located_instances >= 3 AND at_location IS NULL",
    "foreign_series": "series_instances >= 2 AND in_series IS NULL",
    "strangers": "org_attendees >= 15 AND attendees >= 15 AND familiar_attendees < 0.05 * attendees",
    "crowd": "instances >= 3 AND record_count >= 30 AND record_count > 3 * largest_pax_count",
    "distant_date": "instances >= 30 AND start_date NOT BETWEEN first_day - 730 AND last_day + 730",
}


def score_file_anomalies(uploads: DataFrame, tables: Tables) -> DataFrame:
    """Return each loadable file's share of anomalous events, first anomalous row and triggered rules (``signs``)."""
    events, records = validate_uploads(uploads, tables).loadable()
    instances = tables["event_instances"]
    instance_orgs = instances.selectExpr("id AS event_instance_id", "org_id")
    events, known_attendees = materialize_all(
        to_stored_format(events).select(
            "file_id",
            "first_row_idx",
            "org_id",
            "location_id",
            "series_id",
            "start_date",
            "record_count",
        ),
        lookup_join(tables["attendance"], instance_orgs, "event_instance_id", "inner")
        .select("org_id", "user_id")
        .distinct(),
    )
    attendee_overlap = (
        to_stored_format(records)
        .select("file_id", "org_id", "user_id")
        .distinct()
        .join(
            known_attendees.withColumn("is_familiar", lit(True)),
            ["org_id", "user_id"],
            "left",
        )
        .groupBy("file_id", "org_id")
        .agg(
            count("*").alias("attendees"),
            count("is_familiar").alias("familiar_attendees"),
        )
    )
    org_stats = instances.groupBy("org_id").agg(
        expr("count(*) AS instances"),
        expr("count(location_id) AS located_instances"),
        expr("max(pax_count) AS largest_pax_count"),
        expr("min(start_date) AS first_day"),
        expr("max(start_date) AS last_day"),
    )
    stats_by_join_key = {
        ("series_id",): _count_by(instances, "series_instances", "series_id"),
        ("org_id", "series_id"): _count_by(
            instances, "in_series", "org_id", "series_id"
        ),
        ("org_id", "location_id"): _count_by(
            instances, "at_location", "org_id", "location_id"
        ),
        ("org_id",): org_stats.join(
            _count_by(known_attendees, "org_attendees", "org_id"), "org_id", "left"
        ),
        ("file_id", "org_id"): attendee_overlap,
    }
    events = lookup_join_all(events, stats_by_join_key)

    is_anomalous = " OR ".join(f"({condition})" for condition in ANOMALY_RULES.values())
    triggered_rules = ", ".join(
        f"IF(bool_or({condition}), '{rule_name}', NULL)"
        for rule_name, condition in ANOMALY_RULES.items()
    )
    return events.groupBy("file_id").agg(
        expr(f"count_if({is_anomalous}) > 0 AS flagged"),
        expr("count(*) AS event_count"),
        expr(f"count_if({is_anomalous}) / count(*) AS unusual_share"),
        expr(
            f"min(first_row_idx) FILTER (WHERE {is_anomalous}) AS first_unusual_row_idx"
        ),
        expr(f"concat_ws(',', {triggered_rules}) AS signs"),
    )


def _count_by(df: DataFrame, count_column: str, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(count("*").alias(count_column))

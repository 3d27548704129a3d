"""Derive leader and co-leader flags from the attendance type links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rollbook.schema import CO_LEADER_TYPE, LEADER_TYPE


def with_leader_flags(attendance: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``is_q`` and ``is_coq`` to attendance rows. Duplicate links do not produce duplicate rows."""
    flags = links.groupBy(col("attendance_id").alias("id")).agg(
        expr(f"bool_or(attendance_type_id = {LEADER_TYPE}) AS is_q"),
        expr(f"bool_or(attendance_type_id = {CO_LEADER_TYPE}) AS is_coq"),
    )
    return attendance.join(flags, "id", "left").fillna(False, ["is_q", "is_coq"])

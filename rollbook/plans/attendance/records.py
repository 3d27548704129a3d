"""Attendance upload schema (one record per person per workout) and helpers that group records into events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_xor, col, expr, xxhash64

from rollbook.functions.keys import digest
from rollbook.functions.parsing import parse_date, parse_integer
from rollbook.functions.text import null_if_empty, default_if_empty, strip_whitespace
from rollbook.operators.frames import add_missing_string_columns
from rollbook.schema import CO_LEADER, LEADER, RECORD_KEY

# Upload columns. Records in the same file that match on all event columns belong to the same event.
EVENT_COLUMNS = (
    "org_id",
    "location_id",
    "series_id",
    "start_date",
    "start_time",
    "name",
    "description",
    "backblast",
)
ATTENDANCE_UPLOAD_COLUMNS = (*EVENT_COLUMNS, "user_id", "post_type")
REQUIRED_COLUMNS = ("org_id", "location_id", "start_date", "user_id")
OPTIONAL_TEXT_COLUMNS = ("start_time", "description", "backblast")
# Records whose raw values match on these columns are duplicates, even if their times or notes differ.
ATTENDEE_KEY_COLUMNS = (
    "org_id",
    "location_id",
    "series_id",
    "start_date",
    "name",
    "user_id",
)
# Maps each id column to the entity it references.
ID_COLUMN_ENTITIES = {
    "org_id": "orgs",
    "location_id": "location",
    "series_id": "series",
    "user_id": "users",
}

# The spreadsheet error value for a failed lookup, and the default name for unnamed events.
NOT_AVAILABLE = "#N/A"
DEFAULT_EVENT_NAME = "Imported Event"


def select_raw_columns(uploads: DataFrame) -> DataFrame:
    """Select the record key and the ten raw upload columns. Nulls and missing columns become empty strings."""
    coalesce_exprs = [
        f"coalesce({name}, '') AS {name}" for name in ATTENDANCE_UPLOAD_COLUMNS
    ]
    return add_missing_string_columns(uploads, ATTENDANCE_UPLOAD_COLUMNS).selectExpr(
        *RECORD_KEY, *coalesce_exprs
    )


def build_event_records(uploads: DataFrame) -> DataFrame:
    """Clean each record's name and description, and add an ``event_key`` that uniquely identifies its event.

    ``typed_name`` preserves the raw name, and ``record_hash`` is used to compute the file's fingerprint.
    """
    derived_columns = {
        "name": default_if_empty(strip_whitespace("name"), DEFAULT_EVENT_NAME),
        "description": strip_whitespace("description"),
        "typed_name": col("name"),
        "record_hash": _record_hash(),
    }
    return _with_event_key(select_raw_columns(uploads).withColumns(derived_columns))


def group_events(records: DataFrame) -> DataFrame:
    """Aggregate to one row per event, with its first and last row index and its record, leader and co-leader counts.

    Grouping happens before parsing, so org ``7`` and org ``07`` produce separate events. An event's records are close
    together in their file, so partial aggregation means its long text columns are shuffled roughly once.
    """
    events = records.groupBy("file_id", *EVENT_COLUMNS).agg(
        expr("min(row_idx) AS first_row_idx"),
        expr("max(row_idx) AS last_row_idx"),
        expr("count(*) AS record_count"),
        expr(f"count_if(post_type = '{LEADER}') AS q_count"),
        expr(f"count_if(post_type = '{CO_LEADER}') AS coq_count"),
    )
    return _with_event_key(events)


def fingerprints(uploads: DataFrame) -> DataFrame:
    """Compute a content ``fingerprint`` for each ``file_id``, independent of the id itself and of partitioning."""
    return (
        select_raw_columns(uploads)
        .groupBy("file_id")
        .agg(bit_xor(_record_hash()).alias("fingerprint"))
    )


def to_stored_format(df: DataFrame) -> DataFrame:
    """Convert records or events to the stored format: parse ids and the date, and set empty optional text to null."""
    parsed_ids = {
        name: parse_integer(name) for name in ID_COLUMN_ENTITIES if name in df.columns
    }
    optional_columns = {
        name: null_if_empty(name)
        for name in OPTIONAL_TEXT_COLUMNS
        if name in df.columns
    }
    return df.withColumns(
        {**parsed_ids, "start_date": parse_date("start_date"), **optional_columns}
    )


def _record_hash() -> Column:
    return xxhash64("row_idx", *ATTENDANCE_UPLOAD_COLUMNS)


def _with_event_key(df: DataFrame) -> DataFrame:
    return df.withColumn("event_key", digest("file_id", *EVENT_COLUMNS))

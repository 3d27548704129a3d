"""Read-only reports that help users find and fix problems in attendance uploads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    expr,
    isnull,
    length,
    sort_array,
    struct,
    substring,
    trunc,
    when,
)

from rollbook.functions.keys import digest
from rollbook.functions.parsing import parse_integer
from rollbook.functions.text import (
    truncate_with_ellipsis,
    null_if_empty,
    default_if_empty,
    strip_whitespace,
)
from rollbook.operators.frames import add_missing_string_columns
from rollbook.operators.joins import lookup_join
from rollbook.operators.ordering import add_group_row_numbers
from rollbook.plans.attendance.checks import (
    find_cell_violations,
    validate_uploads,
    find_missing_values,
    find_duplicate_attendees,
)
from rollbook.plans.attendance.records import (
    ATTENDANCE_UPLOAD_COLUMNS,
    EVENT_COLUMNS,
    ID_COLUMN_ENTITIES,
    ATTENDEE_KEY_COLUMNS,
    NOT_AVAILABLE,
    to_stored_format,
    build_event_records,
    group_events,
    select_raw_columns,
)
from rollbook.schema import LEADER, RECORD_KEY, Tables
from rollbook.scratch import materialize

# Display placeholders for an empty series and other empty values, and text truncation limits in code points.
NO_SERIES, NO_VALUE = "None", "N/A"
FAULT_TEXT_LENGTH, PREVIEW_TEXT_LENGTH = 80, 100

_ROWS_PER_LIST_CHUNK = 10_000
_LOCATION_DATE_KEY = ("org_id", "location_id", "start_date")


def required_field_errors(uploads: DataFrame) -> DataFrame:
    """Return each record that is missing a required value, with the first such column and its raw value."""
    return find_missing_values(
        add_missing_string_columns(uploads, ATTENDANCE_UPLOAD_COLUMNS)
    ).select(*RECORD_KEY, "column_name", "raw_value")


def duplicate_attendance(uploads: DataFrame) -> DataFrame:
    """Return attendees listed more than once for an event in the same file, with all their record numbers.

    The list is aggregated in chunks of record numbers, so a task never holds more per group than the final string.
    ``checks.find_duplicate_attendees`` returns the same duplicates as one row per record.
    """
    group_columns = ["file_id", "first_row_idx", *ATTENDEE_KEY_COLUMNS, "record_count"]
    return (
        find_duplicate_attendees(uploads)
        .groupBy(*group_columns, expr(f"row_idx DIV {_ROWS_PER_LIST_CHUNK} AS piece"))
        .agg(array_join(sort_array(collect_list("row_idx")), ",").alias("rows"))
        .groupBy(*group_columns)
        .agg(
            array_join(
                sort_array(collect_list(struct("piece", "rows")))["rows"], ","
            ).alias("row_list")
        )
    )


def events_without_leader(uploads: DataFrame) -> DataFrame:
    """Return the events that have no leader record. Co-leaders do not count as leaders."""
    events = _format_for_display(
        group_events(build_event_records(uploads)).where("q_count = 0")
    ).drop("backblast", "pax_count")
    return events.withColumn(
        "description",
        default_if_empty(substring("description", 1, FAULT_TEXT_LENGTH), NO_VALUE),
    )


def events_with_many_leaders(uploads: DataFrame) -> DataFrame:
    """Return the leader records of events with multiple leaders, numbered within each event."""
    records = build_event_records(uploads)
    multi_leader_events = materialize(
        group_events(records)
        .where("q_count > 1")
        .select("event_key", "first_row_idx", "q_count")
    )
    report_columns = ["q_count", "user_id", *_LOCATION_DATE_KEY, "name"]
    leaders = lookup_join(
        records.where(col("post_type") == LEADER),
        multi_leader_events,
        "event_key",
        "inner",
        "q_count",
    )
    report_rows = materialize(
        leaders.select(*RECORD_KEY, "first_row_idx", *report_columns)
    )
    numbered = add_group_row_numbers(
        report_rows, ["file_id", "first_row_idx"], ["row_idx"], "q_number"
    )
    return numbered.select(*RECORD_KEY, "first_row_idx", "q_number", *report_columns)


def missing_foreign_keys(uploads: DataFrame, tables: Tables) -> DataFrame:
    """Return the org, location, series and user ids in each file that do not exist in the database."""
    return _count_ids(
        find_cell_violations(select_raw_columns(uploads), tables).where(
            "failed_check = 'unknown_id'"
        ),
        "missing_id",
    )


def referenced_ids(uploads: DataFrame) -> DataFrame:
    """Return the distinct org, location, series and user ids referenced by each file, whether or not they exist."""
    cells = select_raw_columns(uploads).unpivot(
        list(RECORD_KEY), list(ID_COLUMN_ENTITIES), "column_name", "raw_value"
    )
    return _count_ids(cells, "id").where("id IS NOT NULL")


def split_events(uploads: DataFrame) -> DataFrame:
    """Return each org, location and date that has multiple events in one file, with the columns that differ."""
    detail_columns = [name for name in EVENT_COLUMNS if name not in _LOCATION_DATE_KEY]
    differing_columns = [
        expr(f"IF(min({name}) <> max({name}), '{name}', NULL)")
        for name in detail_columns
    ]
    return (
        group_events(build_event_records(uploads))
        .withColumns({name: digest(name) for name in ("description", "backblast")})
        .groupBy("file_id", *_LOCATION_DATE_KEY)
        .agg(
            expr("count(*) AS event_count"),
            expr("sum(record_count) AS record_count"),
            expr("count_if(q_count = 0) AS leaderless_events"),
            concat_ws(",", *differing_columns).alias("differing"),
        )
        .where("event_count > 1")
    )


def column_profile(uploads: DataFrame) -> DataFrame:
    """Profile each column of each file: missing value counts, distinct counts and maximum length."""
    value_counts = (
        add_missing_string_columns(uploads, ATTENDANCE_UPLOAD_COLUMNS)
        .unpivot("file_id", list(ATTENDANCE_UPLOAD_COLUMNS), "column_name", "text")
        .groupBy("file_id", "column_name", "text")
        .agg(count("*").alias("cells"))
    )
    is_id_column = col("column_name").isin(*ID_COLUMN_ENTITIES)

    def count_cells_where(condition: Column) -> Column:
        return F.sum(when(condition, col("cells")).otherwise(0))

    return value_counts.groupBy("file_id", "column_name").agg(
        count_cells_where(isnull("text")).alias("null_count"),
        count_cells_where(strip_whitespace("text") == "").alias("blank_count"),
        count_cells_where(strip_whitespace("text") == NOT_AVAILABLE).alias("na_count"),
        count("text").alias("distinct_texts"),
        F.max(length("text")).cast("bigint").alias("max_length"),
        when(
            is_id_column, count_distinct(when(is_id_column, parse_integer("text")))
        ).alias("distinct_ids"),
    )


def event_preview(uploads: DataFrame, tables: Tables) -> DataFrame:
    """Preview the events that an import would create, with head counts and truncated text."""
    events, _ = validate_uploads(uploads, tables, to_load=False).loadable()
    truncated_columns = {
        name: null_if_empty(truncate_with_ellipsis(name, PREVIEW_TEXT_LENGTH))
        for name in ("description", "backblast")
    }
    return _format_for_display(events).withColumns(truncated_columns)


def import_coverage(uploads: DataFrame, tables: Tables) -> DataFrame:
    """Summarize the loadable files by org and month, alongside the stored event instance counts."""
    events, records = validate_uploads(uploads, tables, to_load=False).loadable()
    join_keys = ["org_id", "month"]
    month = trunc("start_date", "month").alias("month")
    event_stats = (
        to_stored_format(events)
        .groupBy("org_id", month)
        .agg(
            expr("count(DISTINCT file_id) AS file_count"),
            expr("count(*) AS event_count"),
            expr("sum(record_count) AS attendance_count"),
            expr("count(DISTINCT location_id) AS location_count"),
        )
    )
    user_stats = (
        to_stored_format(records)
        .groupBy("org_id", month, "user_id")
        .agg(bool_or(col("post_type") == LEADER).alias("has_led"))
        .groupBy(*join_keys)
        .agg(expr("count(*) AS user_count"), expr("count_if(has_led) AS leader_count"))
    )
    stored_counts = tables["event_instances"].groupBy("org_id", month).count()
    return (
        event_stats.join(user_stats, join_keys)
        .join(stored_counts, join_keys, "left")
        .selectExpr(
            *join_keys,
            "file_count",
            "event_count",
            "attendance_count",
            "user_count",
            "leader_count",
            "location_count",
            "coalesce(count, 0) AS stored_instances",
        )
    )


def _count_ids(cells: DataFrame, id_column: str) -> DataFrame:
    return cells.groupBy(
        "file_id", "column_name", parse_integer("raw_value").alias(id_column)
    ).agg(expr("count(*) AS record_count"), expr("min(row_idx) AS first_row_idx"))


def _format_for_display(events: DataFrame) -> DataFrame:
    selected = events.selectExpr(
        "file_id", "first_row_idx", *EVENT_COLUMNS, "record_count AS pax_count"
    )
    return selected.withColumns(
        {
            "series_id": default_if_empty("series_id", NO_SERIES),
            "start_time": default_if_empty("start_time", NO_VALUE),
        }
    )

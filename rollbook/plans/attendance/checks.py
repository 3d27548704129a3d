"""The five validation checks that an attendance file must pass before it is loaded."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnull,
    when,
    xxhash64,
)

from rollbook.functions.parsing import parse_date, parse_integer
from rollbook.functions.text import strip_whitespace
from rollbook.operators.frames import union_all
from rollbook.operators.joins import has_large_input, lookup_join, narrowed
from rollbook.operators.validation import (
    first_by_priority,
    validate_distinct_cells,
    find_first_failing_cell,
    find_duplicate_key_candidates,
    find_duplicate_key_rows,
)
from rollbook.plans.attendance.records import (
    ID_COLUMN_ENTITIES,
    ATTENDEE_KEY_COLUMNS,
    NOT_AVAILABLE,
    OPTIONAL_TEXT_COLUMNS,
    REQUIRED_COLUMNS,
    build_event_records,
    group_events,
    select_raw_columns,
)
from rollbook.schema import LEADER, RECORD_KEY, Tables, get_entity_rows, entity_table
from rollbook.scratch import materialize
from rollbook.session import run_concurrently

# Checks in priority order. A verdict is the first failed check, or ``LOADED`` if all of them pass.
CHECKS = ("required", "duplicate", "leader", "unknown_id", "bad_value")
LOADED = "loaded"

_ATTENDEE_KEY = ("file_id", *ATTENDEE_KEY_COLUMNS)


def is_missing(name: str) -> Column:
    """Return whether the column's value is null, blank or a spreadsheet's ``NOT_AVAILABLE`` marker."""
    # Nearly every value starts with a digit, and checking for that is far cheaper than stripping whitespace.
    starts_with_digit = expr(f"{name} >= '0' AND {name} < ':'")
    return isnull(name) | (
        ~starts_with_digit & strip_whitespace(name).isin("", NOT_AVAILABLE)
    )


def has_missing_required_value() -> Column:
    """Return whether a record is missing a value in any required column."""
    return reduce(or_, map(is_missing, REQUIRED_COLUMNS))


def find_missing_values(df: DataFrame) -> DataFrame:
    """Return the records that are missing a required value, each with its first missing cell."""
    return find_first_failing_cell(
        df, {name: is_missing(name) for name in REQUIRED_COLUMNS}
    )


def find_duplicate_attendees(uploads: DataFrame) -> DataFrame:
    """Return the records that duplicate a user within a file under the same raw location, date and name."""
    cells = select_raw_columns(uploads).select("row_idx", *_ATTENDEE_KEY)
    return find_duplicate_key_rows(
        find_duplicate_key_candidates(cells, _ATTENDEE_KEY), _ATTENDEE_KEY, "row_idx"
    )


def find_duplicate_violations(records: DataFrame) -> DataFrame:
    """Return violations for users duplicated by raw attendee key or within one event, whose names may differ in padding."""
    base_key = [name for name in _ATTENDEE_KEY if name != "name"]
    candidates = find_duplicate_key_candidates(
        records.select("row_idx", "typed_name", "event_key", *base_key), base_key
    )
    return (
        union_all(
            find_duplicate_key_rows(candidates, [*base_key, column], "row_idx")
            for column in ("typed_name", "event_key")
        )
        .groupBy(*RECORD_KEY, col("user_id").alias("raw_value"))
        .agg(F.max("record_count").alias("occurrences"))
        .selectExpr("*", "'duplicate' AS failed_check", "'user_id' AS column_name")
    )


def find_leader_violations(events: DataFrame) -> DataFrame:
    """Return a violation on the first record of each event that does not have exactly one leader."""
    return events.where("q_count <> 1").selectExpr(
        "file_id",
        "first_row_idx AS row_idx",
        "'leader' AS failed_check",
        "'post_type' AS column_name",
        f"'{LEADER}' AS raw_value",
        "q_count AS occurrences",
    )


def find_cell_violations(cells: DataFrame, tables: Tables) -> DataFrame:
    """Return cell-level violations: missing values, unknown ids, and malformed ids or dates.

    Stored tables that are too large to broadcast are prefiltered at scan time to the ids that the cells reference.
    """
    stored_ids = union_all(
        get_entity_rows(tables, entity).selectExpr(
            f"'{name}' AS column_name", "id AS key", "true AS is_known"
        )
        for name, entity in ID_COLUMN_ENTITIES.items()
    )
    is_date = col("column_name") == "start_date"
    is_malformed = when(is_date, parse_date("raw_value").isNull()).otherwise(
        isnull("id")
    )
    failed_check = (
        when(
            col("column_name").isin(*REQUIRED_COLUMNS) & is_missing("raw_value"),
            "required",
        )
        .when(expr("id IS NOT NULL AND is_known IS NULL"), "unknown_id")
        .when((col("raw_value") != "") & is_malformed, "bad_value")
    )

    def find_invalid_values(raw_values: DataFrame) -> DataFrame:
        parsed = raw_values.withColumn("id", when(~is_date, parse_integer("raw_value")))
        # Join non-id values on their hash to avoid skew: null join keys would all land in one partition.
        keyed = parsed.withColumn("key", coalesce("id", xxhash64("raw_value")))
        known_ids = stored_ids
        if has_large_input(stored_ids):
            keyed = materialize(keyed)
            known_ids = narrowed(
                stored_ids, keyed.where("id IS NOT NULL").select("column_name", "key")
            )
        validated = keyed.join(known_ids, ["column_name", "key"], "left").withColumn(
            "failed_check", failed_check
        )
        return validated.where("failed_check IS NOT NULL").select(
            "column_name", "raw_value", "failed_check"
        )

    return validate_distinct_cells(
        cells, RECORD_KEY, [*ID_COLUMN_ENTITIES, "start_date"], find_invalid_values
    )


@dataclass(frozen=True)
class ValidationResult:
    """Uploaded records without their free-text columns, the events they group into, and all violations found.

    Each row of ``faults`` identifies a record by ``file_id`` and ``row_idx`` and gives its ``failed_check``,
    ``column_name`` and ``raw_value``. If that value is duplicated or absent, ``occurrences`` holds its count.
    """

    records: DataFrame
    events: DataFrame
    faults: DataFrame

    def rejections(self) -> DataFrame:
        """Return the ``verdict`` of each file that fails a check."""
        return self.faults.groupBy("file_id").agg(
            first_by_priority("failed_check", CHECKS).alias("verdict")
        )

    def fingerprints(self) -> DataFrame:
        """Return each ``file_id`` with the ``fingerprint`` of its records."""
        return self.records.groupBy("file_id").agg(
            bit_xor("record_hash").alias("fingerprint")
        )

    def loadable(self) -> tuple[DataFrame, DataFrame]:
        """Return the events and records of the files that pass every check."""
        rejected = self.faults.select("file_id").distinct()
        return lookup_join(self.events, rejected, "file_id", "anti"), lookup_join(
            self.records, rejected, "file_id", "anti"
        )

    def violations(self) -> DataFrame:
        """Return all violations of each rejected file's first failed check, for the uploader to correct."""
        first_failed = self.rejections().withColumnRenamed("verdict", "failed_check")
        return lookup_join(
            self.faults, first_failed, ["file_id", "failed_check"], "semi"
        )

    def summary(self) -> DataFrame:
        """Return each file's verdict and record count, plus load metrics for valid files."""
        event_date = parse_date("start_date")
        # Distinct counts expand their input rows, so pre-aggregate each file's events by org and location.
        location_stats = self.events.groupBy("file_id", "org_id", "location_id").agg(
            count("*").alias("events"),
            *[
                F.sum(name).alias(name)
                for name in ("record_count", "q_count", "coq_count")
            ],
            F.min(event_date).alias("oldest"),
            F.max(event_date).alias("newest"),
        )
        metrics = {
            "event_count": F.sum("events"),
            "attendance_count": F.sum("record_count"),
            "q_count": F.sum("q_count"),
            "coq_count": F.sum("coq_count"),
            "org_count": count_distinct("org_id"),
            "location_count": count_distinct("location_id"),
            "oldest_date": F.min("oldest"),
            "newest_date": F.max("newest"),
        }
        file_stats = location_stats.groupBy("file_id").agg(
            *[metric.alias(name) for name, metric in metrics.items()]
        )
        return file_stats.join(self.rejections(), "file_id", "left").selectExpr(
            "file_id",
            f"coalesce(verdict, '{LOADED}') AS verdict",
            "attendance_count AS record_count",
            *[f"IF(verdict IS NULL, {name}, NULL) AS {name}" for name in metrics],
        )


def validate_uploads(
    uploads: DataFrame, tables: Tables, to_load: bool = True
) -> ValidationResult:
    """Run all checks on all files at once. Records are hashed for fingerprinting only if ``to_load`` is set."""
    full_records = build_event_records(uploads)
    # Opening a table can trigger a Spark job, so do it now rather than queue behind the long-running jobs below.
    referenced_tables = {
        name: tables[name] for name in map(entity_table, ID_COLUMN_ENTITIES.values())
    }

    def build_records_and_duplicates() -> tuple[DataFrame, DataFrame]:
        # The free-text columns are hashed once, here, and dropped so that downstream steps do not read them.
        records = materialize(
            full_records.drop(
                "name", *OPTIONAL_TEXT_COLUMNS, *([] if to_load else ["record_hash"])
            )
        )
        return records, find_duplicate_violations(records)

    (records, duplicates), events, cell_violations = run_concurrently(
        uploads.sparkSession,
        build_records_and_duplicates,
        lambda: materialize(group_events(full_records)),
        lambda: materialize(
            find_cell_violations(select_raw_columns(uploads), referenced_tables)
        ),
    )
    return ValidationResult(
        records,
        events,
        materialize(
            union_all([find_leader_violations(events), duplicates, cell_violations])
        ),
    )

"""Validation checks for user files. Unlike in attendance files, values are never trimmed: whitespace is not empty."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, min_by, when

from rollbook.functions.parsing import parse_integer
from rollbook.functions.text import is_empty
from rollbook.operators.frames import union_all, add_missing_string_columns
from rollbook.operators.joins import has_large_input, lookup_join, narrowed
from rollbook.operators.validation import first_by_priority, find_first_failing_cell
from rollbook.schema import RECORD_KEY
from rollbook.scratch import materialize

# The columns of a user upload, and those that must be non-empty in every record.
USER_UPLOAD_COLUMNS = ("nickname", "first_name", "last_name", "email", "home_region_id")
REQUIRED_CELLS = ("nickname", "email", "home_region_id")

# The checks in priority order. The verdict is the first failed check, or ``LOADED`` if all pass.
CHECKS = ("required", "bad_region", "unknown_region")
LOADED = "loaded"


def with_failed_check(uploads: DataFrame, orgs: DataFrame) -> DataFrame:
    """Add the first check that each record fails on its own, or null if it is valid. Supports streaming DataFrames."""
    records = add_missing_string_columns(uploads, USER_UPLOAD_COLUMNS).withColumn(
        "_region_id", parse_integer("home_region_id")
    )
    regions = orgs.where("org_type = 'region'").selectExpr(
        "id AS _region_id", "true AS _is_region"
    )
    failed_check = (
        when(reduce(or_, map(is_empty, REQUIRED_CELLS)), "required")
        .when(isnull("_region_id"), "bad_region")
        .when(isnull("_is_region"), "unknown_region")
    )
    return (
        lookup_join(records, regions, "_region_id")
        .withColumn("failed_check", failed_check)
        .drop("_region_id", "_is_region")
    )


def find_first_invalid_rows(uploads: DataFrame) -> DataFrame:
    """Return each file's first record with a missing required value, and the first such column."""
    invalid_rows = find_first_failing_cell(
        add_missing_string_columns(uploads, USER_UPLOAD_COLUMNS),
        {name: is_empty(name) for name in REQUIRED_CELLS},
    )
    return invalid_rows.groupBy("file_id").agg(
        F.min("row_idx").alias("row_idx"),
        min_by("column_name", "row_idx").alias("column_name"),
    )


def find_missing_regions(uploads: DataFrame, orgs: DataFrame) -> DataFrame:
    """Return each file's home region ids that do not match a region, and whether they match any org."""
    region_counts = uploads.groupBy(
        "file_id", parse_integer("home_region_id").alias("region_id")
    ).count()
    org_lookup = orgs.selectExpr(
        "id AS region_id", "org_type <=> 'region' AS is_region"
    )
    return (
        lookup_join(
            region_counts.where("region_id IS NOT NULL"), org_lookup, "region_id"
        )
        .where("is_region IS NOT TRUE")
        .selectExpr(
            "file_id",
            "region_id",
            "is_region IS NOT NULL AS org_exists",
            "count AS record_count",
        )
    )


@dataclass(frozen=True)
class ValidationResult:
    """Uploaded user records and the subset that failed validation."""

    records: DataFrame
    faults: DataFrame

    def rejections(self) -> DataFrame:
        """Return the ``verdict`` of each file that fails a check."""
        return self.faults.groupBy("file_id").agg(
            first_by_priority("failed_check", CHECKS).alias("verdict")
        )

    def loadable(self) -> DataFrame:
        """Return the records of the files that pass every check."""
        return lookup_join(
            self.records, self.faults.select("file_id").distinct(), "file_id", "anti"
        )

    def violations(self) -> DataFrame:
        """Return each rejected file's first incomplete record or, if none, each invalid region with its first record."""
        first_failed_checks = self.rejections().withColumnRenamed(
            "verdict", "failed_check"
        )
        region_violations = (
            self.faults.where("failed_check <> 'required'")
            .groupBy(
                "file_id", "failed_check", col("home_region_id").alias("raw_value")
            )
            .agg(
                F.min("row_idx").alias("row_idx"),
                lit("home_region_id").alias("column_name"),
            )
        )
        incomplete_rows = find_first_invalid_rows(self.faults).withColumn(
            "failed_check", lit("required")
        )
        return union_all(
            [
                incomplete_rows,
                lookup_join(
                    region_violations,
                    first_failed_checks,
                    ["file_id", "failed_check"],
                    "semi",
                ),
            ]
        )


def validate_uploads(uploads: DataFrame, orgs: DataFrame) -> ValidationResult:
    """Run all checks on all files at once."""
    records = add_missing_string_columns(uploads, USER_UPLOAD_COLUMNS)
    if has_large_input(orgs):
        orgs = narrowed(
            orgs, records.select(parse_integer("home_region_id").alias("id"))
        )
    invalid_records = with_failed_check(records, orgs).where("failed_check IS NOT NULL")
    return ValidationResult(
        records,
        materialize(
            invalid_records.select(*RECORD_KEY, *REQUIRED_CELLS, "failed_check")
        ),
    )

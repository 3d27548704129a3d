"""Repair orphan references so the stored tables satisfy foreign key constraints."""

from __future__ import annotations

from collections import ChainMap
from functools import partial
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_join,
    coalesce,
    col,
    lit,
    struct,
    to_json,
    when,
)

from rollbook.operators.frames import union_all
from rollbook.operators.joins import reusable_lookup_join
from rollbook.plans.audits.integrity import AUDITED_REFERENCES, orphan_references
from rollbook.plans.audits.totals import table_sizes
from rollbook.plans.outcome import JobResult, frees_scratch
from rollbook.schema import Tables
from rollbook.scratch import materialize
from rollbook.session import run_concurrently
from rollbook.sources.changes import Change, TableDelta
from rollbook.sources.store import Store, get_commit_target

# Table holding the original JSON of each repaired row. Its ``reason`` lists the columns with orphan references.
QUARANTINE = "orphan_quarantine"

# Rows in these tables are still meaningful without their parent row. Orphan rows in other tables are deleted.
_SET_NULL_TABLES = ("users", "lookups", "event_instances", "slack_users")
_AUDITED_TABLES = list(
    dict.fromkeys(reference.table for reference in AUDITED_REFERENCES)
)


class UnresolvedOrphansError(RuntimeError):
    """Raised when the repaired tables would still contain an orphan reference."""


@frees_scratch
def repair_orphan_references(target: Store, *, commit: bool = False) -> JobResult:
    """Set each orphan reference to null, or delete the row if it is a link, grant or attendance record.

    Attendance deletes cascade to their type links. The summary reports row counts and changes for each table with
    foreign keys. All tables are committed together, and only after they pass a second integrity check.
    """
    store = get_commit_target(target, commit)
    original_tables = store.tables
    missing = materialize(
        orphan_references(original_tables)
        .selectExpr("target AS _target", "missing_id AS _id")
        .distinct()
    )
    parent_tables = [
        table for table in _AUDITED_TABLES if table != "attendance_type_links"
    ]
    flagged = dict(
        zip(
            parent_tables,
            run_concurrently(
                store.spark,
                *[
                    partial(_flag_orphan_references, original_tables, name, missing)
                    for name in parent_tables
                ],
            ),
        )
    )
    deleted_attendance = (
        flagged["attendance"]
        .where("size(_broken) > 0")
        .selectExpr("'attendance'", "id")
    )
    flagged["attendance_type_links"] = _flag_orphan_references(
        original_tables,
        "attendance_type_links",
        materialize(missing.union(deleted_attendance)),
    )

    repaired = {table: _repair_rows(table, df) for table, df in flagged.items()}
    quarantined = materialize(
        union_all(_build_quarantine_rows(table, df) for table, df in flagged.items())
    )

    def check_no_orphans() -> None:
        if orphan := orphan_references(ChainMap(repaired, original_tables)).first():
            raise UnresolvedOrphansError(
                f"{orphan.reference} would still hold the id {orphan.missing_id}"
            )

    orphan_rows = {
        table: df.where("size(_broken) > 0") for table, df in flagged.items()
    }
    edits = {
        table: TableDelta(df, _repair_rows(table, df))
        for table, df in orphan_rows.items()
    }
    store.commit(
        Change(
            replace=repaired,
            edits=edits,
            append={QUARANTINE: quarantined},
            checks=[check_no_orphans],
        )
    )
    updated_counts = (
        quarantined.where("action = 'cleared'").groupBy("table_name").count()
    )
    row_counts = table_sizes(
        _AUDITED_TABLES, rows_before=original_tables, rows_after=store.tables
    )
    summary = row_counts.join(updated_counts, "table_name", "left").selectExpr(
        "table_name",
        "rows_before",
        "coalesce(count, 0) AS rows_updated",
        "rows_before - rows_after AS rows_deleted",
        "rows_after",
    )
    return JobResult(summary, store.tables, {"quarantine": quarantined})


def _flag_orphan_references(
    tables: Tables, table: str, missing: DataFrame
) -> DataFrame:
    """Return the table with a ``_broken`` array listing the columns of each row that hold orphan references."""
    df = tables[table].withColumn("_broken", array().cast("array<string>"))
    table_references = [
        reference for reference in AUDITED_REFERENCES if reference.table == table
    ]
    for column, references in groupby(table_references, attrgetter("column")):
        targets = [
            when(col("kind") == ref.kind if ref.kind else lit(True), ref.target)
            for ref in references
        ]
        keyed = df.withColumns({"_target": coalesce(*targets), "_id": col(column)})
        joined = reusable_lookup_join(
            keyed, missing.withColumn("_is_missing", lit(True)), ["_target", "_id"]
        )
        orphan_columns = when(
            col("_is_missing"), array_append("_broken", column)
        ).otherwise(col("_broken"))
        df = joined.withColumn("_broken", orphan_columns).drop(
            "_target", "_id", "_is_missing"
        )
    return df


def _repair_rows(table: str, flagged: DataFrame) -> DataFrame:
    if table not in _SET_NULL_TABLES:
        return flagged.where("size(_broken) = 0").drop("_broken")
    columns = {
        reference.column for reference in AUDITED_REFERENCES if reference.table == table
    }
    repaired_columns = {
        column: when(~array_contains("_broken", column), col(column))
        for column in columns
    }
    return flagged.withColumns(repaired_columns).drop("_broken")


def _build_quarantine_rows(table: str, flagged: DataFrame) -> DataFrame:
    return flagged.where("size(_broken) > 0").select(
        lit(table).alias("table_name"),
        lit("cleared" if table in _SET_NULL_TABLES else "deleted").alias("action"),
        array_join("_broken", ",").alias("reason"),
        to_json(
            struct(*flagged.drop("_broken").columns), {"ignoreNullFields": "false"}
        ).alias("row"),
    )

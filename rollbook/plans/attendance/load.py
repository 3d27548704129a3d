"""Transform validated events and their records into rows for the three attendance tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from rollbook.functions.parsing import parse_integer
from rollbook.operators.frames import union_all
from rollbook.operators.joins import has_large_input, lookup_join, narrowed
from rollbook.operators.ordering import add_running_offsets
from rollbook.plans.attendance.ledger import (
    MANIFEST,
    MANIFEST_COLUMNS,
    RUNS,
    with_sources,
)
from rollbook.plans.attendance.records import to_stored_format
from rollbook.plans.references import get_max_ids, build_id_watermarks
from rollbook.schema import CO_LEADER, CO_LEADER_TYPE, LEADER, LEADER_TYPE
from rollbook.scratch import materialize
from rollbook.session import run_concurrently
from rollbook.sources.changes import Change
from rollbook.sources.store import Target


@dataclass(frozen=True)
class LoadPlan:
    """New rows for the three attendance tables, each tagged with its run, and the ledger rows for those runs.

    For each entity, the plan reserves a range of ``id_count`` ids ending at its ``reserved_ids`` value, inclusive.
    """

    runs: DataFrame
    event_instances: DataFrame
    attendance: DataFrame
    attendance_type_links: DataFrame
    reserved_ids: Mapping[str, int]
    id_count: int

    def by_table(self) -> Mapping[str, DataFrame]:
        return {table: getattr(self, table) for table in MANIFEST_COLUMNS}

    def manifest(self) -> DataFrame:
        """Return the row ids that a backout must delete."""
        return union_all(
            df.selectExpr(
                "import_id",
                "file_id",
                f"'{table}' AS table_name",
                f"{MANIFEST_COLUMNS[table]} AS row_id",
            )
            for table, df in self.by_table().items()
        )

    def change(self) -> Change:
        """Return the rows and their ledger entries as one append-only change. Existing data is not rewritten."""
        appends = {**self.by_table(), RUNS: self.runs, MANIFEST: self.manifest()}
        new_ids = {
            entity: range(max_id - self.id_count + 1, max_id + 1)
            for entity, max_id in self.reserved_ids.items()
        }
        new_ids["attendance_type_links"] = new_ids["attendance"]
        return Change(
            append=appends,
            new_ids=new_ids,
            notes=build_id_watermarks(self.reserved_ids),
        )


def plan_load(
    events: DataFrame,
    records: DataFrame,
    store: Target,
    sources: DataFrame | None = None,
    faults: DataFrame | None = None,
    empty_files: DataFrame | None = None,
    highest: Mapping[str, int] | None = None,
) -> LoadPlan:
    """Plan one run per file, one instance per event, one attendance row per record and one link per leader or co-leader.

    Each file reserves an id range as long as its ``row_idx`` span, in ``file_id`` order. A record's id comes from its
    offset in that range, and an event's id from the offset of its first record. Ids therefore increase in input order
    and are independent of partitioning, while only one row per file has to be sorted. Ranges are never reused, so the
    first attendance id of a range also serves as the run's ``import_id``.

    Files listed in ``faults`` get no range, which filters out their rows before the shuffle. ``empty_files`` are also
    recorded as runs. Pass the current maximum ids as ``highest`` to skip looking them up.
    """
    highest, (id_ranges, id_count) = run_concurrently(
        store.spark,
        lambda: highest or get_max_ids(store, "event_instances", "attendance"),
        lambda: _allocate_id_ranges(records, faults, empty_files),
    )
    id_ranges = id_ranges.withColumn(
        "import_id", col("reserved") + highest["attendance"] + 1
    )
    runs = with_sources(id_ranges, sources).select(
        "import_id",
        "file_id",
        "source_name",
        "source_path",
        "fingerprint",
        lit(datetime.now(timezone.utc)).alias("imported_at"),
        lit(store.root).alias("target"),
        (col("reserved") + highest["event_instances"] + 1).alias("first_instance_id"),
        col("span").alias("id_count"),
    )
    events_with_ids = lookup_join(
        events, id_ranges, "file_id", "inner", row_count="span"
    ).withColumn(
        "id", expr(f"{highest['event_instances']} + (id_shift + first_row_idx)")
    )
    instances = to_stored_format(events_with_ids).selectExpr(
        "import_id",
        "file_id",
        "first_row_idx",
        "id",
        "org_id",
        "location_id",
        "series_id",
        "true AS is_active",
        "false AS highlight",
        "start_date",
        "start_time",
        "name",
        "description",
        "backblast",
        "record_count AS pax_count",
    )
    event_ids = events_with_ids.select(
        "event_key", "import_id", "first_row_idx", "id", "id_shift", "record_count"
    )
    if faults is not None and has_large_input(event_ids):
        records = narrowed(records, id_ranges.select("file_id"))
    attendees = lookup_join(
        records, event_ids, "event_key", "inner", row_count="record_count"
    )
    attendance = materialize(
        attendees.withColumn("user_id", parse_integer("user_id")).selectExpr(
            "import_id",
            "file_id",
            "row_idx",
            "first_row_idx",
            "id AS event_instance_id",
            f"{highest['attendance']} + (id_shift + row_idx) AS id",
            "user_id",
            "false AS is_planned",
            f"CASE post_type WHEN '{LEADER}' THEN {LEADER_TYPE}L WHEN '{CO_LEADER}' THEN {CO_LEADER_TYPE}L END"
            " AS attendance_type_id",
        )
    )
    links = attendance.where("attendance_type_id IS NOT NULL").withColumnRenamed(
        "id", "attendance_id"
    )
    reserved_ids = {entity: max_id + id_count for entity, max_id in highest.items()}
    return LoadPlan(runs, instances, attendance, links, reserved_ids, id_count)


def _allocate_id_ranges(
    records: DataFrame, faults: DataFrame | None, empty_files: DataFrame | None
) -> tuple[DataFrame, int]:
    """Return each file's id range, with the ``id_shift`` that maps ``row_idx`` into it, and the total ids reserved."""
    files = records.groupBy("file_id").agg(
        expr("min(row_idx) AS lowest"),
        expr("max(row_idx) - min(row_idx) + 1 AS span"),
        expr("bit_xor(record_hash) AS fingerprint"),
    )
    if empty_files is not None:
        files = files.union(empty_files.selectExpr("file_id", "1L", "1L", "0L"))
    if faults is not None:
        files = files.join(faults.select("file_id").distinct(), "file_id", "anti")
    id_ranges, id_count = add_running_offsets(files, ["file_id"], "span", "reserved")
    return id_ranges.withColumn("id_shift", expr("reserved + 1 - lowest")), id_count

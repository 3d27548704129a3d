"""Table schemas, foreign keys and code values for the workout database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

Tables = Mapping[str, DataFrame]

# Parent tables are listed before their children. Actual tables may have extra columns, which jobs pass through.
STORED_TABLES = {
    "orgs": "id BIGINT, name STRING, org_type STRING",
    "users": (
        "id BIGINT, nickname STRING, first_name STRING, last_name STRING, email STRING, home_region_id BIGINT, "
        "status STRING"
    ),
    "lookups": "id BIGINT, kind STRING, name STRING, description STRING, org_id BIGINT, team_id STRING",
    "event_instances": (
        "id BIGINT, org_id BIGINT, location_id BIGINT, series_id BIGINT, is_active BOOLEAN, highlight BOOLEAN, "
        "start_date DATE, start_time STRING, name STRING, description STRING, backblast STRING, pax_count BIGINT"
    ),
    "attendance": "id BIGINT, event_instance_id BIGINT, user_id BIGINT, is_planned BOOLEAN",
    "attendance_type_links": "attendance_id BIGINT, attendance_type_id BIGINT",
    "event_type_links": "owner_id BIGINT, kind STRING, event_type_id BIGINT",
    "slack_users": (
        "user_id BIGINT, slack_id STRING, user_name STRING, email STRING, is_admin BOOLEAN, is_owner BOOLEAN, "
        "is_bot BOOLEAN, slack_team_id STRING"
    ),
    "user_grants": "user_id BIGINT, kind STRING, ref_id BIGINT, org_id BIGINT, name STRING",
}

_ATTENDANCE_RECORD_SCHEMA = (
    "file_id BIGINT, row_idx BIGINT, uploaded_at TIMESTAMP, org_id STRING, location_id STRING, series_id STRING, "
    "start_date STRING, start_time STRING, name STRING, description STRING, backblast STRING, user_id STRING, "
    "post_type STRING"
)

# Inputs submitted to admins. Uploads have one row per record, keyed by ``file_id`` and ``row_idx``.
INPUT_TABLES = {
    "post_rows": _ATTENDANCE_RECORD_SCHEMA,
    # Attendance files submitted to the helpdesk, including corrections sent later.
    "helpdesk_rows": _ATTENDANCE_RECORD_SCHEMA,
    "user_rows": (
        "file_id BIGINT, row_idx BIGINT, uploaded_at TIMESTAMP, nickname STRING, first_name STRING, "
        "last_name STRING, email STRING, home_region_id STRING, id STRING, slack_id STRING, slack_team_id STRING"
    ),
    "merge_requests": "request_id BIGINT, kind STRING, old_ref STRING, new_ref STRING, requested_at TIMESTAMP",
}

RECORD_KEY = ("file_id", "row_idx")

# Stored tables not listed here have no primary key and may contain duplicate rows.
PRIMARY_KEYS = {
    "orgs": ("id",),
    "users": ("id",),
    "lookups": ("id", "kind"),
    "event_instances": ("id",),
    "attendance": ("id",),
}

# Range-partitioning column for each table that jobs delete from by that column.
RANGE_COLUMNS = {
    "orgs": "id",
    "users": "id",
    "event_instances": "id",
    "attendance": "id",
    "attendance_type_links": "attendance_id",
    "moved_instances": "request_id",
}

# Upload labels for a workout's leader and co-leader, and the corresponding attendance type ids.
LEADER, CO_LEADER = "Q", "Co-Q"
LEADER_TYPE, CO_LEADER_TYPE = 2, 3


@dataclass(frozen=True)
class Reference:
    """A foreign key to the ``target`` entity, optionally restricted to rows of one ``kind``."""

    table: str
    column: str
    target: str
    kind: str | None = None

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column}"

    def ids(self, tables: Tables) -> DataFrame:
        """Return the non-null foreign key values as ``id``, one per referencing row."""
        df = (
            tables[self.table]
            if self.kind is None
            else filter_by_kind(tables[self.table], self.kind)
        )
        return df.selectExpr(f"{self.column} AS id").where("id IS NOT NULL")


REFERENCES = (
    Reference("users", "home_region_id", "orgs"),
    Reference("lookups", "org_id", "orgs", kind="series"),
    Reference("event_instances", "org_id", "orgs"),
    Reference("event_instances", "location_id", "location"),
    Reference("event_instances", "series_id", "series"),
    Reference("attendance", "event_instance_id", "event_instances"),
    Reference("attendance", "user_id", "users"),
    Reference("attendance_type_links", "attendance_id", "attendance"),
    Reference("event_type_links", "owner_id", "event_instances", kind="instance"),
    Reference("event_type_links", "owner_id", "series", kind="series"),
    Reference("event_type_links", "event_type_id", "event_type"),
    Reference("slack_users", "user_id", "users"),
    Reference("user_grants", "user_id", "users"),
    Reference("user_grants", "org_id", "orgs"),
    Reference("user_grants", "ref_id", "role", kind="role"),
    Reference("user_grants", "ref_id", "position", kind="position"),
)


def filter_by_kind(df: DataFrame, kind: str) -> DataFrame:
    """Filter a table on its ``kind`` discriminator column."""
    return df.where(col("kind") == kind)


def entity_table(entity: str) -> str:
    """Return the name of the table that stores an entity: its own table if it has one, otherwise ``lookups``."""
    return entity if entity in STORED_TABLES else "lookups"


def get_entity_rows(tables: Tables, entity: str) -> DataFrame:
    """Return the stored rows of an entity, one per ``id``."""
    return (
        tables[entity]
        if entity in STORED_TABLES
        else filter_by_kind(tables["lookups"], entity)
    )


def get_references_to(entity: str, tables: Tables) -> list[Reference]:
    """Return the foreign keys in ``tables`` that reference an entity."""
    return [
        reference
        for reference in REFERENCES
        if reference.target == entity and reference.table in tables
    ]

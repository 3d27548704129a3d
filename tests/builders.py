"""Test data builders and assertion helpers. All people, emails and chat ids in the tests are fictional."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from rollbook.schema import INPUT_TABLES, STORED_TABLES, Tables

NOON = datetime(2025, 3, 1, 12, tzinfo=timezone.utc)

# Disable broadcast joins and AQE partition coalescing so that small tables are shuffled and joined like large ones.
NO_BROADCAST_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_SCHEMAS = STORED_TABLES | INPUT_TABLES
_ARROW_TYPES = {
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}

# A club with two regions, two host orgs, one location, one series and six members (``u1@club.example`` and so on).
CLUB_TABLES = {
    "orgs": [
        (1, "North", "region"),
        (2, "South", "region"),
        (7, "Quarry", "ao"),
        (8, "Quarry II", "ao"),
    ],
    "lookups": [(3, "location"), (4, "series", None, None, 7)],
    "users": [
        (n, f"Nick {n}", None, None, f"u{n}@club.example", 1, "active")
        for n in range(1, 7)
    ],
}


def _make_arrow_table(schema_ddl: str, rows: list) -> pa.Table:
    """Build an Arrow table from dicts or from tuples of the leading columns. Omitted columns are null."""
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[sql_type])
            for name, sql_type in map(str.split, schema_ddl.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ],
        schema,
    )


def make_df(spark: SparkSession, schema_ddl: str, rows: list) -> DataFrame:
    return spark.createDataFrame(_make_arrow_table(schema_ddl, rows))


def write_table(path: Path, table_name: str, rows: list) -> None:
    pq.write_table(_make_arrow_table(_SCHEMAS[table_name], rows), path)


def write_tables(folder: Path, **tables: list) -> Path:
    for name in _SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.pop(name, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return folder


def make_attendance_record(
    user_id: object, post_type: str | None = "", **cells: str | None
) -> dict:
    """Build an attendance record for the club's default workout, with ``cells`` overriding the defaults."""
    defaults = {
        "org_id": "7",
        "location_id": "3",
        "start_date": "2024-06-01",
        "name": "Hill Repeats",
    }
    return {**defaults, "user_id": str(user_id), "post_type": post_type, **cells}


def make_user_record(email: str, **cells: str | None) -> dict:
    """Build a valid user record, with ``cells`` overriding the defaults."""
    return {"nickname": "Sprocket", "email": email, "home_region_id": "1", **cells}


def make_upload(file_id: int, *records: dict, first_row_idx: int = 1) -> list[dict]:
    return [
        {"file_id": file_id, "row_idx": row_idx, "uploaded_at": NOON, **record}
        for row_idx, record in enumerate(records, first_row_idx)
    ]


def requests(kind: str, *ref_pairs: tuple, first_id: int = 1) -> list[tuple]:
    """Build merge requests from ``(old, new)`` reference pairs, timestamped one minute apart."""
    return [
        (n, kind, str(old), str(new), NOON + timedelta(minutes=n))
        for n, (old, new) in enumerate(ref_pairs, first_id)
    ]


def emails(*user_ids: int) -> str:
    return ",".join(f"u{user_id}@club.example" for user_id in user_ids)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples sorted with nulls first, selecting only ``columns`` if given."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_tables(tables: Tables) -> dict[str, Counter]:
    """Collect each stored table as a multiset of rows, for comparing two snapshots."""
    return {
        name: Counter(map(tuple, tables[name].collect()))
        for name in STORED_TABLES
        if name in tables
    }


def list_paths(folder: str) -> set[Path]:
    return set(Path(urlparse(folder).path).rglob("*"))


def largest_partition_share(df: DataFrame) -> float:
    partition_sizes = Counter(
        partition_id for (partition_id,) in df.select(spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def connect_duckdb(folder: Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in _SCHEMAS:
        connection.read_parquet(str(folder / f"{name}.parquet")).create_view(name)
    return connection


def assert_same_result(
    columns: list[str], actual: list, expected: duckdb.DuckDBPyRelation
) -> None:
    assert columns == expected.columns
    assert Counter(map(tuple, actual)) == Counter(expected.fetchall())

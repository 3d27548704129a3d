"""Test scalability properties that small tables do not expose on their own: scan pruning and data skew on hot keys."""

import re

import pytest

from rollbook.operators.rewrite import plan_remap
from rollbook.plans.attendance import load
from rollbook.plans.attendance.checks import validate_uploads
from rollbook.plans.catalog import QUERIES
from rollbook.plans.expected import expected_sql
from rollbook.sources.changes import Change
from rollbook.sources.store import Store
from tests.builders import (
    CLUB_TABLES,
    NO_BROADCAST_CONFIG,
    assert_same_result,
    connect_duckdb,
    make_df,
    largest_partition_share,
    make_attendance_record,
    make_upload,
    write_tables,
)
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture
def plan_of(own_session, data_dir, capsys):
    def explain(name):
        session = own_session({"spark.sql.maxMetadataStringLength": "1000"})
        QUERIES[name](session, str(data_dir / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_filters_are_pushed_down_to_scan(plan_of):
    assert "Or(IsNull(nickname),EqualTo(nickname,))" in plan_of(
        "slack_users_without_nickname"
    )


@pytest.mark.parametrize(
    "name",
    [
        "required_field_errors",
        "type_violations",
        "orphan_references",
        "merge_orgs_dry_run",
    ],
)
def test_unused_backblast_column_is_pruned(plan_of, name):
    schemas = re.findall("ReadSchema: (.*)", plan_of(name))
    assert schemas and not any("backblast" in schema for schema in schemas)


def split_table_into_files(session, store, table):
    """Rewrite ``table`` as multiple files to simulate a large table, then reopen the store with ``session``."""
    store.commit(Change(replace={table: store.tables[table].repartition(16)}))
    return Store(session, store.root)


@pytest.fixture
def large_cluster(own_session):
    return own_session(
        NO_BROADCAST_CONFIG
        | {
            "spark.sql.files.maxPartitionBytes": "1m",
            "spark.sql.shuffle.partitions": "16",
        }
    )


def test_load_spreads_skewed_workout_across_partitions(
    large_cluster, make_store, monkeypatch
):
    hot_key_records = [
        make_attendance_record(user, "Q" if user == 0 else "") for user in range(2_000)
    ]
    unique_key_records = [
        make_attendance_record(user, "Q", name=f"Solo {user}") for user in range(2_000)
    ]
    tables = CLUB_TABLES | {
        "users": [(user,) for user in range(2_000)],
        "post_rows": make_upload(1, *hot_key_records, *unique_key_records),
    }
    store = split_table_into_files(large_cluster, make_store(**tables), "post_rows")
    monkeypatch.setattr(load, "materialize", lambda df: df)

    attendance_df = load.plan_load(
        *validate_uploads(store.tables["post_rows"], store.tables).loadable(), store
    ).attendance

    assert attendance_df.count() == 4_000
    assert largest_partition_share(attendance_df) < 0.25


def test_merge_spreads_skewed_org_across_partitions(large_cluster, make_store):
    instances = [(n, 7 if n % 2 else n) for n in range(4_000)]
    store = split_table_into_files(
        large_cluster, make_store(event_instances=instances), "event_instances"
    )
    pairs_df = make_df(
        large_cluster, "request_id BIGINT, old_id BIGINT, new_id BIGINT", [(1, 7, 8)]
    )
    assert (
        largest_partition_share(
            plan_remap(store.tables["event_instances"], "org_id", pairs_df)
        )
        < 0.25
    )


@pytest.mark.parametrize("name", ["import_attendance", "upsert_users"])
def test_main_jobs_match_expected_result_with_auto_broadcast_disabled(
    own_session, tmp_path, name
):
    folder = write_tables(tmp_path, **generate_edge_case_tables(seed=2))
    result_df = QUERIES[name](
        own_session({"spark.sql.autoBroadcastJoinThreshold": "-1"}), str(folder)
    )
    assert_same_result(
        result_df.columns,
        result_df.collect(),
        connect_duckdb(folder).sql(expected_sql(name)),
    )

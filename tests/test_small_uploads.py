"""Test that the cost of a small upload or a few requests scales with the input size, not the stored table size."""

import re

import pyarrow.parquet as pq
import pytest

from rollbook.operators.bloom import might_contain
from rollbook.operators.joins import narrowed
from rollbook.plans.attendance import checks, reports
from rollbook.plans.merges import requests as merge_requests
from rollbook.plans.references import get_max_ids, read_max_ids_from_footers
from rollbook.plans.users import upsert
from rollbook.plans.users.imports import commit_user_files
from rollbook.sources.changes import Change
from rollbook.sources.id_ranges import ROWS_PER_RANGE_KEY
from rollbook.sources.store import Store
from tests.builders import (
    CLUB_TABLES,
    NO_BROADCAST_CONFIG,
    emails,
    make_df,
    make_user_record,
    make_attendance_record,
    requests,
    collect_sorted,
    make_upload,
    write_tables,
)

MANY_USERS = [
    (n, "Sprocket", None, None, emails(n), 1, "active") for n in range(1, 5_001)
]


@pytest.fixture
def large_store(own_session, make_store):
    """Return a factory for stores with many users, in a session with automatic broadcast joins disabled."""
    session = own_session(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", ROWS_PER_RANGE_KEY: "500"}
    )
    return lambda **tables: Store(
        session, make_store(**CLUB_TABLES | {"users": MANY_USERS}, **tables).root
    )


@pytest.fixture
def rows_past_the_scan(monkeypatch):
    """Return a function that spies on a module's key prefilter to track the total number of rows that pass it."""

    def spy_on_prefilter(module):
        counts = []

        def prefilter_and_count(df, keys_df):
            filtered_df = narrowed(df, keys_df)
            counts.append(filtered_df.count())
            return filtered_df

        monkeypatch.setattr(module, "narrowed", prefilter_and_count)
        return lambda: sum(counts)

    return spy_on_prefilter


@pytest.mark.parametrize(
    ("most_words", "most_others"), [(1_000, 30), (200, 1_000), (10, 50_000)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, most_words, most_others
):
    df = spark.range(50_000).selectExpr(
        "nullif(id, 0) AS id", "string(id % 7) AS kind", "id % 50 = 0 AS is_key"
    )
    filtered_df = df.where(
        might_contain(df.where("is_key").select("id", "kind"), most_words)
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(is_key)", "count_if(NOT is_key)"
    ).first()
    assert true_positives == 1_000 and false_positives <= most_others


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONFIG])
def test_prefilter_preserves_columns_and_partitions(own_session, settings):
    session = own_session(settings)
    df = session.range(3_000, numPartitions=3).selectExpr(
        "id DIV 1000 AS origin", "int(id) AS key"
    )
    keys_df = make_df(session, "key BIGINT", [(5,), (5,), (2_999,), (2**40,), (None,)])
    filtered_rows = collect_sorted(narrowed(df, keys_df), "*", "spark_partition_id()")
    assert {(0, 5, 0), (2, 2_999, 2)} <= set(filtered_rows) and len(filtered_rows) < 10
    assert collect_sorted(narrowed(df, keys_df.limit(0))) == []


def test_parent_tables_are_prefiltered_to_ids_in_upload(
    large_store, rows_past_the_scan
):
    tables = large_store(
        post_rows=make_upload(
            1,
            make_attendance_record(" 017"),
            make_attendance_record(4_000),
            make_attendance_record(9_999),
            make_attendance_record("x"),
        )
    ).tables
    get_row_count = rows_past_the_scan(checks)
    assert collect_sorted(
        reports.missing_foreign_keys(tables["post_rows"], tables), "missing_id"
    ) == [(9_999,)]
    assert 4 <= get_row_count() < 15


def test_merge_validation_prefilters_users_before_grouping(
    large_store, rows_past_the_scan
):
    request_rows = requests(
        "user", (emails(10, 20), emails(30)), (emails(9_999), emails(40))
    )
    tables = large_store(merge_requests=request_rows).tables
    get_row_count = rows_past_the_scan(merge_requests)
    verdicts_df = merge_requests.verdicts(tables["merge_requests"], tables, "user")
    assert collect_sorted(verdicts_df, "request_id", "verdict", "old_ids") == [
        (1, "accepted", [10, 20]),
        (2, "old_mismatch", []),
    ]
    assert 4 <= get_row_count() < 15


def test_upsert_prefilters_users_and_rewrites_only_changed_ranges(
    large_store, rows_past_the_scan
):
    records = make_upload(
        1,
        make_user_record(emails(700), nickname="Changed"),
        make_user_record(emails(3_000)),
        make_user_record(emails(9_999)),
    )
    store = large_store(user_rows=records)
    get_row_count = rows_past_the_scan(upsert)
    store.compact(["users"])
    original_files = set(store.tables["users"].inputFiles())

    users_df = commit_user_files(store.tables["user_rows"], store).tables["users"]

    assert (
        2 <= get_row_count() < 15
        and len(original_files - set(users_df.inputFiles())) == 1
    )
    assert (
        store.spark.read.parquet(*set(users_df.inputFiles()) - original_files).count()
        < 520
    )
    assert collect_sorted(
        users_df.where("id > 5000 OR nickname <> 'Sprocket'"), "id"
    ) == [(700,), (5_001,)]
    assert users_df.count() == 5_001


def test_max_ids_of_large_tables_are_read_from_parquet_footers(
    spark, make_store, capsys
):
    link_tables = {
        "attendance_type_links": [(7, 2)],
        "event_type_links": [(30, "series", 1)],
    }
    store = make_store(event_instances=[(5,)], attendance=[(7, 9, 1)], **link_tables)
    store.commit(
        Change(
            append={
                "attendance": make_df(
                    spark, "id BIGINT, event_instance_id BIGINT", [(8, 2)]
                )
            }
        )
    )
    max_ids_df = read_max_ids_from_footers(
        store.tables, "event_instances", "attendance"
    )
    max_ids_df.explain("formatted")
    pushed_aggregates = re.findall(
        r"PushedAggregation: \[(.*)\]", capsys.readouterr().out
    )
    assert set(pushed_aggregates) == {
        "MAX(id)",
        "MAX(event_instance_id)",
        "MAX(attendance_id)",
    }
    assert collect_sorted(max_ids_df.groupBy("label").max()) == [
        ("attendance", 8),
        ("event_instances", 9),
    ]
    assert get_max_ids(store, "event_instances", "attendance") == {
        "event_instances": 9,
        "attendance": 8,
    }
    assert "parquet" in spark.conf.get("spark.sql.sources.useV1SourceList")


def test_max_ids_fall_back_to_scan_without_parquet_statistics(spark, tmp_path):
    write_tables(tmp_path, users=[(3,), (12,)], slack_users=[(None, "U1")])
    pq.write_table(
        pq.read_table(tmp_path / "users.parquet"),
        tmp_path / "users.parquet",
        write_statistics=False,
    )
    assert get_max_ids(Store(spark, str(tmp_path)), "users") == {"users": 12}

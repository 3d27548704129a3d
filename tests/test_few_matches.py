"""Tests that jobs affecting a small subset of records filter to that subset before joining."""

import pytest

from rollbook.operators.joins import sparse_lookup_join
from rollbook.plans.attendance.backout import back_out_files
from rollbook.plans.attendance.corrections import onboard, remap_after_merges
from rollbook.plans.attendance.imports import import_files, import_sound_events
from rollbook.plans.attendance.incremental import import_new_attendance
from rollbook.sources.store import Store
from tests.builders import (
    CLUB_TABLES,
    emails,
    make_df,
    make_user_record,
    make_attendance_record,
    requests,
    collect_sorted,
    make_upload,
)

VALID_UPLOAD = make_upload(
    1, *[make_attendance_record(1, "Q", name=f"Solo {n}") for n in range(400)]
)
SMALL_MATCH_COUNT = 20


@pytest.fixture
def session(own_session):
    return own_session({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def club(session, make_store):
    return lambda **tables: Store(session, make_store(**CLUB_TABLES, **tables).root)


@pytest.mark.parametrize(
    ("how", "key_type"),
    [
        ("left", "BIGINT"),
        ("inner", "BIGINT"),
        ("semi", "BIGINT"),
        ("anti", "BIGINT"),
        ("left", "INT"),
    ],
)
def test_sparse_lookup_matches_plain_join_with_null_and_duplicate_keys(
    session, how, key_type
):
    fact_df = make_df(
        session, "key BIGINT, n BIGINT", [(n % 100 or None, n) for n in range(300)]
    )
    lookup_df = make_df(
        session,
        f"key {key_type}, label STRING",
        [(5, "a"), (5, "b"), (7, None), (None, "c"), (999, "d")],
    )
    assert collect_sorted(
        sparse_lookup_join(fact_df, lookup_df, "key", how)
    ) == collect_sorted(fact_df.join(lookup_df, "key", how))


def test_onboarding_joins_only_records_that_reference_an_email(club, rows_joined):
    email_upload = make_upload(
        2,
        make_attendance_record("new@club.example", "Q"),
        make_attendance_record(emails(2)),
        make_attendance_record(3),
    )
    store = club(
        post_rows=VALID_UPLOAD + email_upload,
        user_rows=make_upload(1, make_user_record("new@club.example")),
    )
    record_counts = rows_joined("row_idx", "backblast")
    cell_counts = rows_joined("row_idx", "raw_value")

    summary = onboard(
        store.tables["user_rows"], store.tables["post_rows"], store
    ).summary

    assert collect_sorted(summary) == [(1, "loaded", 400, 0, 0), (2, "loaded", 3, 2, 1)]
    assert (
        max(record_counts) < SMALL_MATCH_COUNT and max(cell_counts) < SMALL_MATCH_COUNT
    )


def test_remapping_joins_only_records_that_reference_a_merged_id(club, rows_joined):
    outdated_upload = make_upload(
        2, make_attendance_record(" 02", "Q", org_id="8"), make_attendance_record(3)
    )
    merges = requests("user", (emails(2), emails(3))) + requests(
        "org", (8, 7), first_id=2
    )
    store = club(post_rows=VALID_UPLOAD + outdated_upload, merge_requests=merges)
    record_counts = rows_joined("row_idx")

    result = remap_after_merges(
        store.tables["post_rows"], store.tables["merge_requests"], store, commit=True
    )

    assert collect_sorted(result.summary) == [(2, 1, "7", "3", True, True, True)]
    assert result.reports["remapped_records"].count() == 402
    assert max(record_counts) < SMALL_MATCH_COUNT


def test_rejected_file_records_are_not_joined_to_events(club, rows_joined):
    store = club(
        post_rows=VALID_UPLOAD
        + make_upload(1, make_attendance_record(99), first_row_idx=401)
        + make_upload(2, make_attendance_record(2, "Q"))
    )
    record_counts = rows_joined("event_key", "post_type")

    tables = import_files(store.tables["post_rows"], store).tables

    assert collect_sorted(tables["attendance"], "user_id") == [(2,)]
    assert max(record_counts) < SMALL_MATCH_COUNT


def test_backout_joins_only_rows_to_delete(session, make_store, rows_joined):
    store = make_store(
        **CLUB_TABLES,
        post_rows=VALID_UPLOAD
        + make_upload(2, make_attendance_record(2, "Q"), make_attendance_record(3)),
    )
    import_files(store.tables["post_rows"], store, commit=True)
    attendance_counts = rows_joined("event_instance_id", "user_id")

    tables = back_out_files(
        make_df(session, "file_id BIGINT", [(2,)]),
        Store(session, store.root),
        commit=True,
    ).tables

    assert collect_sorted(tables["attendance"], "user_id") == [(1,)] * 400
    assert max(attendance_counts) < SMALL_MATCH_COUNT


def test_only_quarantined_records_are_joined_with_their_notes(club, rows_joined):
    store = club(
        post_rows=VALID_UPLOAD
        + make_upload(
            1,
            make_attendance_record(99, "Q", backblast="Rain"),
            make_attendance_record(2),
            first_row_idx=401,
        )
    )
    record_counts = rows_joined("row_idx", "backblast")

    result = import_sound_events(store.tables["post_rows"], store, commit=True)

    quarantined = collect_sorted(
        result.reports["quarantine"], "row_idx", "backblast", "verdict"
    )
    assert quarantined == [(401, "Rain", "unknown_id"), (402, None, "leader")]
    assert (
        result.tables["attendance"].count()
        == result.summary.where("verdict = 'loaded'").count()
        == 400
    )
    assert max(record_counts) < SMALL_MATCH_COUNT


def test_incremental_import_joins_only_attendees_of_duplicate_events(club, rows_joined):
    store = club(
        post_rows=VALID_UPLOAD
        + make_upload(
            2,
            make_attendance_record(1, "Q", name="Solo 5"),
            make_attendance_record(2, name="Solo 5"),
        )
    )
    attendee_counts = rows_joined("event", "row_idx")
    instance_counts = rows_joined("pax_count", "backblast")

    result = import_new_attendance(store.tables["post_rows"], store, commit=True)

    assert collect_sorted(result.summary, "action", "attendees_added") == [
        ("new", 1)
    ] * 400 + [("repeat", 1)]
    assert (
        result.tables["event_instances"].count(),
        result.tables["attendance"].count(),
    ) == (400, 401)
    assert result.reports["manifest"].count() == 400 + 401 + 400
    assert (
        max(attendee_counts) < SMALL_MATCH_COUNT
        and max(instance_counts) < SMALL_MATCH_COUNT
    )

from datetime import date

import pytest

from rollbook.plans.attendance import corrections, imports
from rollbook.plans.attendance.incremental import import_new_attendance
from rollbook.plans.attendance.load import MANIFEST
from rollbook.sources.changes import Change
from rollbook.sources.store import Store
from tests.builders import (
    CLUB_TABLES,
    collect_tables,
    emails,
    list_paths,
    make_user_record,
    make_attendance_record,
    requests,
    collect_sorted,
    make_upload,
)

JUNE_1 = date(2024, 6, 1)
BOTH_RECORD_ERRORS = [(1, "user_id", "1"), (2, "user_id", "1")]
# Each case holds a file's records, its expected verdict and its expected (row_idx, column, value) violations.
CASES = {
    "blank names are one event": (
        [
            make_attendance_record(1, "Q", name=""),
            make_attendance_record(2, "Co-Q", name=" "),
        ],
        "loaded",
        [],
    ),
    "spellings of an id are two events": (
        [
            make_attendance_record(1, "Q"),
            make_attendance_record(1, "Q", org_id="07", start_time="0530"),
        ],
        "loaded",
        [],
    ),
    "missing values hide later checks": (
        [
            make_attendance_record(1, org_id=" #N/A"),
            make_attendance_record(" "),
            make_attendance_record(99, start_date=None),
        ],
        "required",
        [(1, "org_id", " #N/A"), (2, "user_id", " "), (3, "start_date", "")],
    ),
    "one name twice in a day": (
        [
            make_attendance_record(1, "Q"),
            make_attendance_record(1, "Q", start_time="1800"),
        ],
        "duplicate",
        BOTH_RECORD_ERRORS,
    ),
    "twice under a padded name": (
        [
            make_attendance_record(1, "Q", name="A"),
            make_attendance_record(1, name="A "),
        ],
        "duplicate",
        BOTH_RECORD_ERRORS,
    ),
    "nobody leads": (
        [make_attendance_record(1, "Co-Q"), make_attendance_record(2, "q")],
        "leader",
        [(1, "post_type", "Q")],
    ),
    "two lead": (
        [make_attendance_record(1, "Q"), make_attendance_record(2, "Q")],
        "leader",
        [(1, "post_type", "Q")],
    ),
    "ids of another kind": (
        [
            make_attendance_record(1, "Q", series_id="3"),
            make_attendance_record(99, "Q", start_date="June"),
        ],
        "unknown_id",
        [(1, "series_id", "3"), (2, "user_id", "99")],
    ),
    "unstorable cells": (
        [make_attendance_record(1, "Q", series_id="#N/A", start_date="2024-02-30")],
        "bad_value",
        [(1, "series_id", "#N/A"), (1, "start_date", "2024-02-30")],
    ),
}
UPLOADS = [
    record
    for file_id, (records, *_) in enumerate(CASES.values(), 1)
    for record in make_upload(file_id, *records)
]
# These rows reference event instance and attendance ids that do not exist.
ORPHANED_ROWS = {
    "attendance": [(5, 20, 1, False)],
    "attendance_type_links": [(50, 2)],
    "event_type_links": [(30, "instance", 1)],
}


@pytest.fixture(scope="module")
def imported(spark, make_store):
    store = make_store(**CLUB_TABLES, **ORPHANED_ROWS, post_rows=UPLOADS)
    imports.import_files(store.tables["post_rows"], store, commit=True)
    return Store(spark, store.root)


@pytest.mark.parametrize(("file_id", "case"), list(enumerate(CASES, 1)))
def test_verdicts_and_violations(imported, file_id, case):
    _, expected_verdict, expected_violations = CASES[case]
    summary_df, violations_df = (
        imported.tables[name].where(f"file_id = {file_id}")
        for name in (imports.SUMMARY, imports.VIOLATIONS)
    )
    assert summary_df.first().verdict == expected_verdict
    assert (
        collect_sorted(violations_df, "row_idx", "column_name", "raw_value")
        == expected_violations
    )


def test_import_inserts_linked_rows_with_unreferenced_ids_in_one_commit(imported):
    assert imported.version == 1
    assert collect_sorted(imported.tables["event_instances"]) == [
        (31, 7, 3, None, True, False, JUNE_1, None, "Imported Event", None, None, 2),
        (33, 7, 3, None, True, False, JUNE_1, None, "Hill Repeats", None, None, 1),
        (34, 7, 3, None, True, False, JUNE_1, "0530", "Hill Repeats", None, None, 1),
    ]
    inserted_rows = [
        (51, 31, 1, False),
        (52, 31, 2, False),
        (53, 33, 1, False),
        (54, 34, 1, False),
    ]
    assert (
        collect_sorted(imported.tables["attendance"])
        == ORPHANED_ROWS["attendance"] + inserted_rows
    )
    assert collect_sorted(imported.tables["attendance_type_links"]) == [
        (50, 2),
        (51, 2),
        (52, 3),
        (53, 2),
        (54, 2),
    ]


def test_dry_run_matches_commit_regardless_of_partitioning_and_writes_nothing(
    make_store, imported
):
    store = make_store(**CLUB_TABLES, **ORPHANED_ROWS, post_rows=UPLOADS[::-1])
    paths_before = list_paths(store.root)
    result = imports.import_files(store.tables["post_rows"].repartition(7), store)
    assert collect_tables(result.tables) == collect_tables(imported.tables)
    assert list_paths(store.root) == paths_before


def test_reimport_appends_duplicate_events(imported):
    events_df = imports.import_files(imported.tables["post_rows"], imported).tables[
        "event_instances"
    ]
    assert events_df.select("id").distinct().count() == 6


def test_missing_column_is_treated_as_empty(imported):
    uploads_df = imported.tables["post_rows"].drop("org_id", "backblast")
    assert set(
        collect_sorted(imports.import_files(uploads_df, imported).summary, "verdict")
    ) == {("required",)}


def test_interrupted_import_resumes_on_restart(spark, make_store, imported):
    store = make_store(**CLUB_TABLES, **ORPHANED_ROWS, post_rows=UPLOADS)
    loads = imports.iter_pending_loads(store.tables["post_rows"], store, batches=2)
    store.commit(next(loads).change())
    store.stage(Change(append={"event_instances": next(loads).event_instances}))

    restarted = Store(spark, store.root)
    assert collect_sorted(restarted.tables["event_instances"], "id") == [(31,)]
    for _ in range(2):
        imports.import_in_batches(restarted.tables["post_rows"], restarted, batches=2)
        assert restarted.version == 2
    assert collect_tables(restarted.tables) == collect_tables(imported.tables)


def test_every_record_is_either_loaded_or_quarantined_unchanged(make_store):
    valid_records = [
        make_attendance_record(1, "Q", name="Sound"),
        make_attendance_record(2, name="Sound"),
    ]
    duplicate_user_records = [
        make_attendance_record(3, "Q"),
        make_attendance_record(4),
        make_attendance_record(5, "Q", start_time="1800"),
        make_attendance_record(4, start_time="1800"),
    ]
    store = make_store(
        **CLUB_TABLES,
        post_rows=make_upload(
            1,
            *valid_records,
            *duplicate_user_records,
            make_attendance_record(" 6", None, name=" Alone"),
        ),
    )
    uploads_df = store.tables["post_rows"]

    imports.import_sound_events(uploads_df, store, commit=True)

    quarantine_df = store.tables[imports.QUARANTINE]
    assert collect_sorted(store.tables["attendance"], "user_id") == [(1,), (2,)]
    assert collect_sorted(quarantine_df, *uploads_df.columns) == collect_sorted(
        uploads_df.where("row_idx > 2")
    )
    assert collect_sorted(quarantine_df, "verdict") == [("duplicate",)] * 4 + [
        ("leader",)
    ]


def test_incremental_import_inserts_only_missing_rows_and_is_idempotent(make_store):
    store = make_store(
        **CLUB_TABLES,
        event_instances=[
            (n, 7, 3, None, False, False, JUNE_1, None, "Hill Repeats")
            for n in (10, 11)
        ],
        attendance=[(1, 10, 1, False), (2, 10, 2, True)],
        post_rows=make_upload(
            1,
            make_attendance_record(1, "Q"),
            make_attendance_record(2, "Co-Q"),
            make_attendance_record(3, "Q", name="New"),
            make_attendance_record("03", "Co-Q", name="New"),
        )
        + make_upload(
            2,
            make_attendance_record(3, name=" New", org_id="07"),
            make_attendance_record(4, "Q", name="New", org_id="07"),
        ),
    )
    summary_df = import_new_attendance(
        store.tables["post_rows"], store, commit=True
    ).summary

    assert collect_sorted(summary_df) == [
        (1, 1, "stored", 10, 1),
        (1, 3, "new", None, 1),
        (2, 1, "repeat", None, 1),
    ]
    assert collect_sorted(store.tables["event_instances"], "id") == [
        (10,),
        (11,),
        (14,),
    ]
    assert collect_sorted(store.tables["attendance"].where("id > 2")) == [
        (4, 10, 2, False),
        (5, 14, 3, False),
        (8, 14, 4, False),
    ]
    assert collect_sorted(store.tables["attendance_type_links"]) == [
        (4, 3),
        (5, 2),
        (5, 3),
        (8, 2),
    ]
    assert store.tables[MANIFEST].where("table_name = 'event_instances'").count() == 1
    assert collect_tables(
        import_new_attendance(store.tables["post_rows"], store).tables
    ) == collect_tables(store.tables)


def test_onboard_resolves_emails_but_rejects_guessed_new_user_id(make_store):
    store = make_store(
        **CLUB_TABLES,
        user_rows=make_upload(1, make_user_record(emails(7))),
        post_rows=make_upload(
            1, make_attendance_record(emails(7), "Q"), make_attendance_record(emails(2))
        )
        + make_upload(2, make_attendance_record(7, "Q"))
        + make_upload(3, make_attendance_record(emails(8), "Q")),
    )
    result = corrections.onboard(
        store.tables["user_rows"], store.tables["post_rows"], store, commit=True
    )
    assert collect_sorted(result.summary) == [
        (1, "loaded", 2, 2, 1),
        (2, "unknown_id", 1, 0, 0),
        (3, "bad_value", 1, 0, 0),
    ]
    assert collect_sorted(store.tables["attendance"], "user_id") == [(2,), (7,)]
    assert (7, emails(7)) in collect_sorted(store.tables["users"], "id", "email")


def test_remap_after_merges_preserves_all_records(make_store):
    merge_requests = requests("user", (emails(2), emails(1))) + requests(
        "org", (8, 7), first_id=2
    )
    store = make_store(
        **CLUB_TABLES,
        merge_requests=merge_requests,
        post_rows=make_upload(
            1,
            make_attendance_record(1),
            make_attendance_record(" 02", org_id="8"),
            make_attendance_record(8, org_id=None),
        ),
    )
    result = corrections.remap_after_merges(
        store.tables["post_rows"], store.tables["merge_requests"], store, commit=True
    )
    assert collect_sorted(result.summary) == [(1, 2, "7", "1", True, True, True)]
    remapped = collect_sorted(
        store.tables[corrections.REMAPPED], "row_idx", "org_id", "user_id"
    )
    assert remapped == [(1, "7", "1"), (2, "7", "1"), (3, None, "8")]

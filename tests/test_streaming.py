from datetime import date, timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from rollbook.plans.attendance.backout import count_remaining_rows
from rollbook.sources.id_ranges import ROWS_PER_RANGE_KEY
from rollbook.sources.store import Store
from rollbook.streaming import attendance, org_merges, users
from rollbook.streaming.runner import await_all, read_input_stream, get_stream_folder
from tests.builders import (
    CLUB_TABLES,
    NOON,
    emails,
    make_user_record,
    make_attendance_record,
    requests,
    collect_sorted,
    make_upload,
    write_table,
)


@pytest.fixture
def deliver(spark, make_store, tmp_path):
    """Return a function that writes input rows, runs a job from its checkpoint until caught up, and returns the store."""
    root = make_store(**CLUB_TABLES, event_instances=[(1, 7), (2, 8), (3, 1)]).root
    file_counter = count()

    def run(job, table, new_rows):
        if new_rows:
            write_table(tmp_path / f"{next(file_counter)}.parquet", table, new_rows)
        await_all(
            job(read_input_stream(spark, str(tmp_path), table), Store(spark, root))
        )
        return Store(spark, root)

    return run


def test_late_records_complete_extend_or_invalidate_file(deliver):
    initial_records = (
        make_upload(1, make_attendance_record(1, "Q"))
        + make_upload(2, make_attendance_record(1, "Q"))
        + make_upload(3, make_attendance_record(2), first_row_idx=2)
        + make_upload(4, make_attendance_record(1, "Q"))
    )
    tables = deliver(
        attendance.import_continuously, "post_rows", initial_records
    ).tables
    assert collect_sorted(count_remaining_rows(tables, "file_id"), "file_id") == [
        (1,),
        (2,),
        (4,),
    ]

    late_records = (
        make_upload(1, make_attendance_record(2, "Co-Q"), first_row_idx=2)
        + make_upload(2, make_attendance_record(2, "Q"), first_row_idx=2)
        + make_upload(3, make_attendance_record(1, "Q"))
    )
    tables = deliver(attendance.import_continuously, "post_rows", late_records).tables
    assert collect_sorted(count_remaining_rows(tables, "file_id")) == [
        (1, 1, 2, 2, 2),
        (3, 1, 2, 1, 2),
        (4, 1, 1, 1, 1),
    ]
    assert collect_sorted(tables["event_instances"], "id") == [
        (1,),
        (2,),
        (3,),
        (6,),
        (7,),
        (9,),
    ]
    assert collect_sorted(tables["attendance"], "id") == [(3,), (4,), (5,), (6,), (7,)]
    assert tables["attendance_type_links"].count() == 4


def test_incoming_records_are_written_once(deliver, monkeypatch):
    written_folders = []

    def record_write(writer, folder, write=DataFrameWriter.parquet, **options):
        write(writer, folder, **options)
        if "uploaded_at" in writer._df.columns:
            written_folders.append(folder)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    tables = deliver(
        attendance.import_continuously,
        "post_rows",
        make_upload(1, make_attendance_record(1, "Q"), make_attendance_record(2)),
    ).tables

    assert written_folders == tables.files[attendance.RECEIVED_RECORDS].folders
    assert collect_sorted(
        tables[attendance.RECEIVED_RECORDS], "row_idx", "user_id"
    ) == [(1, "1"), (2, "2")]


def test_batch_committed_before_crash_is_not_reapplied(deliver, monkeypatch):
    def commit_then_crash(store, change, commit=Store.commit):
        commit(store, change)
        raise OSError("power cut")

    records = make_upload(
        1,
        make_attendance_record("01"),
        make_attendance_record(99, org_id="x"),
        make_attendance_record("x", series_id="x"),
        make_attendance_record("", location_id="99"),
    )
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patched.setattr(Store, "commit", commit_then_crash)
        deliver(attendance.route_records, "post_rows", records)

    tables = deliver(attendance.route_records, "post_rows", []).tables
    assert collect_sorted(tables[attendance.CLEAN], "user_id", "start_date") == [
        (1, date(2024, 6, 1))
    ]
    assert collect_sorted(
        tables[attendance.QUARANTINE],
        "row_idx",
        "user_id",
        "failed_check",
        "column_name",
    ) == [
        (2, "99", "unknown_id", "user_id"),
        (3, "x", "bad_value", "series_id"),
        (4, "", "required", "user_id"),
    ]


def test_listings_are_deduplicated_across_restarts(spark, deliver):
    deliver(
        attendance.pass_on_first_listings,
        "post_rows",
        make_upload(
            1, make_attendance_record(1, series_id=None), make_attendance_record(1, "Q")
        ),
    )
    store = deliver(
        attendance.pass_on_first_listings,
        "post_rows",
        make_upload(
            2, make_attendance_record(1, series_id=""), make_attendance_record("01")
        ),
    )
    assert collect_sorted(
        spark.read.parquet(get_stream_folder(store, attendance.FIRST_LISTINGS)),
        "user_id",
    ) == [("01",), ("1",)]


def test_late_records_are_aggregated_by_utc_upload_date(deliver):
    next_year_record = make_attendance_record(
        1, "Q", uploaded_at=NOON + timedelta(days=365)
    )
    deliver(
        attendance.keep_daily_figures,
        "post_rows",
        make_upload(1, make_attendance_record(1, "Q"))
        + make_upload(2, next_year_record),
    )
    store = deliver(
        attendance.keep_daily_figures,
        "post_rows",
        make_upload(1, make_attendance_record("#N/A", "Co-Q"), first_row_idx=2),
    )
    assert collect_sorted(store.tables[attendance.DAILY_METRICS]) == [
        (date(2025, 3, 1), 2, 1, 1, 1, 1),
        (date(2026, 3, 1), 1, 1, 1, 0, 0),
    ]


def test_older_user_record_only_fills_missing_fields_and_preserves_ids(spark, deliver):
    deliver(
        users.upsert_continuously,
        "user_rows",
        make_upload(
            2, make_user_record(emails(9), nickname="Newer"), make_user_record("")
        ),
    )
    older_records = make_upload(
        1,
        make_user_record(emails(8)),
        make_user_record(emails(9), first_name="Ada"),
        make_user_record(emails(9), home_region_id="7"),
    )
    store = deliver(users.upsert_continuously, "user_rows", older_records)

    assert collect_sorted(store.tables["users"].where("id > 6"), "id", "email") == [
        (7, emails(9)),
        (8, emails(8)),
    ]
    assert collect_sorted(users.get_streamed_users(store.tables))[1] == (
        emails(9),
        None,
        "Newer",
        "Ada",
        None,
        1,
        "active",
        2,
    )
    quarantine_df = spark.read.parquet(get_stream_folder(store, users.QUARANTINE))
    assert collect_sorted(quarantine_df, "file_id", "failed_check") == [
        (1, "unknown_region"),
        (2, "required"),
    ]


def test_micro_batches_rewrite_only_id_range_of_changed_user(
    own_session, make_store, tmp_path
):
    spark = own_session({ROWS_PER_RANGE_KEY: "2"})
    store = Store(spark, make_store(**CLUB_TABLES).root)
    store.compact(["users"])
    original_files = set(store.tables["users"].inputFiles())
    for n in range(20):
        records = make_upload(
            n,
            make_user_record(emails(1), nickname=f"Take {n}"),
            make_user_record(emails(6), nickname="Nick 6"),
        )
        write_table(tmp_path / f"{n}.parquet", "user_rows", records)

    await_all(
        users.upsert_continuously(
            read_input_stream(spark, str(tmp_path), "user_rows", files_per_batch=1),
            store,
        )
    )

    users_df = store.tables["users"]
    assert store.version == 21 and len(original_files & set(users_df.inputFiles())) == 2
    assert users_df._jdf.queryExecution().analyzed().collectLeaves().size() == 2
    assert collect_sorted(users_df, "id", "nickname") == [
        (1, "Take 19"),
        *[(n, f"Nick {n}") for n in range(2, 7)],
    ]


def test_later_conflicting_request_reverts_org_merge(deliver):
    tables = deliver(
        org_merges.merge_orgs_continuously,
        "merge_requests",
        requests("org", (8, 7), (1, 2)),
    ).tables
    assert collect_sorted(org_merges.get_current_instances(tables), "id", "org_id") == [
        (1, 7),
        (2, 7),
        (3, 2),
    ]

    tables = deliver(
        org_merges.merge_orgs_continuously,
        "merge_requests",
        requests("org", (7, 8), (1, 99), first_id=3),
    ).tables
    assert collect_sorted(org_merges.get_current_instances(tables), "id", "org_id") == [
        (1, 7),
        (2, 8),
        (3, 2),
    ]
    verdicts = collect_sorted(tables[org_merges.VERDICTS], "request_id", "verdict")
    assert verdicts == [
        (1, "conflict"),
        (2, "accepted"),
        (3, "conflict"),
        (4, "unknown_new"),
    ]

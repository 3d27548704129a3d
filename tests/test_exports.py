"""Tests for export recovery after a crash between commit and export, or after exported files are lost."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from rollbook.plans import exports
from rollbook.plans.attendance import imports
from rollbook.plans.attendance.ledger import RUNS, sources_from_file_ids
from rollbook.plans.uploads.recovery import count_exported_rows, recover_exports
from rollbook.plans.users.imports import import_user_files
from rollbook.sources.store import Store
from rollbook.sources.text_files import UnwritableFolderError
from tests.builders import (
    CLUB_TABLES,
    emails,
    make_user_record,
    make_attendance_record,
    collect_sorted,
    make_upload,
)

UPLOADS = {
    "post_rows": make_upload(
        1, make_attendance_record(1, "Q"), make_attendance_record(2)
    )
    + make_upload(2, make_attendance_record(3, "Q"))
    + make_upload(3, make_attendance_record(99, "Q")),
    "user_rows": make_upload(
        1, make_user_record(emails(9), first_name="Zoë"), make_user_record(emails(9))
    )
    + make_upload(2, make_user_record(emails(1), nickname="Early"))
    + make_upload(3, make_user_record(""))
    + make_upload(4, make_user_record(emails(1), nickname="Late")),
}


def whole_files(store):
    uploads = store.tables["post_rows"]
    imports.import_files(
        uploads, store, commit=True, sources=sources_from_file_ids(uploads)
    )


def in_batches(store):
    uploads = store.tables["post_rows"]
    imports.import_in_batches(uploads, store, 1, sources_from_file_ids(uploads))


def users(store, file_ids="1, 2, 3"):
    return import_user_files(
        store.tables["user_rows"].where(f"file_id IN ({file_ids})"), store, commit=True
    )


def simulate_crash_after_commit(job, store, monkeypatch):
    def fail_write(*args, **kwargs):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(exports, "write_named_files", fail_write)
        job(store)
    return Store(store.spark, store.root)


def list_exported_files(store):
    return sorted(Path(urlparse(store.root).path).glob("exports/*/*/*"))


@pytest.mark.parametrize("job", [whole_files, in_batches])
def test_restart_writes_pending_scripts_without_duplicating_rows(
    make_store, monkeypatch, job
):
    store = simulate_crash_after_commit(
        job, make_store(**CLUB_TABLES, **UPLOADS), monkeypatch
    )
    assert store.tables[RUNS].count() == 2 and not list_exported_files(store)

    job(store)

    assert collect_sorted(store.tables["attendance"], "user_id") == [(1,), (2,), (3,)]
    assert [path.name for path in list_exported_files(store)] == [
        "backout_1.sql",
        "backout_3.sql",
    ]
    assert (
        "DELETE FROM attendance WHERE id IN (1,2);"
        in list_exported_files(store)[0].read_text()
    )
    assert (
        store.tables[RUNS].count() == 2
        and store.notes["unfinished:backout_scripts"] == []
    )


def test_restart_does_not_overwrite_updates_from_later_import(make_store, monkeypatch):
    store = simulate_crash_after_commit(
        users, make_store(**CLUB_TABLES, **UPLOADS), monkeypatch
    )
    users(store, "4")
    exported_files = list_exported_files(store)
    assert [path.name for path in exported_files] == [
        "1_output.csv",
        "2_output.csv",
        "4_output.csv",
    ]

    verdicts = users(store).summary.select("file_id", "verdict").distinct()

    assert collect_sorted(verdicts) == [
        (1, "loaded_before"),
        (2, "loaded_before"),
        (3, "required"),
    ]
    assert (
        collect_sorted(store.tables["users"].where("id = 1"), "nickname") == [("Late",)]
        and list_exported_files(store) == exported_files
    )


def test_recovery_restores_only_missing_and_truncated_exports_byte_for_byte(
    spark, make_store
):
    store = make_store(**CLUB_TABLES, **UPLOADS)
    whole_files(store)
    users(store, "1, 2, 3, 4")
    original = {path: path.read_bytes() for path in list_exported_files(store)}
    missing_script, truncated_script, truncated_file, missing_file, intact_file = (
        original
    )
    for path in (missing_script, missing_file):
        path.unlink()
    for path in (truncated_script, truncated_file):
        path.write_bytes(b"".join(original[path].splitlines(keepends=True)[:-1]))
    intact_mtime = intact_file.stat().st_mtime_ns

    recovery_df = recover_exports(Store(spark, store.root)).join(
        count_exported_rows(store), "file"
    )

    assert collect_sorted(recovery_df, "source", "file_id", "found", "row_count") == [
        ("post_rows", 1, "missing", 4),
        ("post_rows", 2, "partial", 3),
        ("user_rows", 1, "partial", 1),
        ("user_rows", 2, "missing", 1),
        ("user_rows", 4, "whole", 1),
    ]
    assert {
        path: path.read_bytes() for path in list_exported_files(store)
    } == original and intact_file.stat().st_mtime_ns == intact_mtime
    mtimes = [path.stat().st_mtime_ns for path in original]
    assert set(collect_sorted(recover_exports(store), "found")) == {("whole",)}
    assert [path.stat().st_mtime_ns for path in original] == mtimes and Store(
        spark, store.root
    ).version == store.version


def test_recovery_is_noop_without_imports(make_store):
    assert collect_sorted(recover_exports(make_store(**CLUB_TABLES))) == []


@pytest.mark.parametrize("job", [users, in_batches])
def test_unwritable_export_folder_raises_before_commit(spark, make_store, job):
    store = make_store(**CLUB_TABLES, **UPLOADS)
    Path(urlparse(store.root).path, "exports").write_text("a file is in the way")
    with pytest.raises(UnwritableFolderError):
        job(store)
    assert Store(spark, store.root).version == 0

from pathlib import Path
from urllib.parse import urlparse

import pytest

from rollbook.cli import main
from rollbook.plans.attendance import backout, imports
from rollbook.plans.attendance.ledger import get_ledger
from rollbook.plans.attendance.versions import find_id_corrections, import_corrections
from rollbook.schema import INPUT_TABLES
from rollbook.sources.changes import Change
from rollbook.sources.store import Store
from tests.builders import (
    CLUB_TABLES,
    list_paths,
    make_df,
    make_attendance_record,
    collect_sorted,
    make_upload,
)


def make_workout_upload(file_id, **cells):
    return make_upload(
        file_id,
        make_attendance_record(1, "Q", **cells),
        make_attendance_record(2, **cells),
    )


# File 1 incorrectly references org 8 instead of org 7. Files 2 and 3 are duplicate imports of another workout.
IMPORTED_UPLOADS = (
    make_workout_upload(1, org_id="8")
    + make_workout_upload(2, name="Ruck")
    + make_workout_upload(3, name="Ruck", org_id="007")
)


@pytest.fixture(scope="module")
def imported(make_store):
    store = make_store(**CLUB_TABLES, post_rows=IMPORTED_UPLOADS)
    imports.import_files(store.tables["post_rows"], store, commit=True)
    return store


@pytest.fixture
def store(imported, tmp_path):
    return imported.branch(str(tmp_path / "store"))


@pytest.fixture
def uploads(spark):
    """Return the imported uploads plus two corrections of file 1: file 4 (valid) and file 5 (unknown org)."""
    return make_df(
        spark,
        INPUT_TABLES["post_rows"],
        IMPORTED_UPLOADS + make_workout_upload(4) + make_workout_upload(5, org_id="99"),
    )


def test_correction_replaces_file_atomically_and_is_idempotent(store, uploads):
    version = store.version
    assert collect_sorted(import_corrections(uploads, store, commit=True).summary) == [
        (1, "outdated", "backed_out", 4),
        (2, "current", "kept", 2),
        (3, "current", "backed_out", 2),
        (4, "current", "loaded", 4),
        (5, "unknown_id", "skipped", None),
    ]
    assert collect_sorted(store.tables["event_instances"], "id", "org_id", "name") == [
        (3, 7, "Ruck"),
        (7, 7, "Hill Repeats"),
    ]
    assert collect_sorted(store.tables["attendance"], "id", "event_instance_id") == [
        (3, 3),
        (4, 3),
        (7, 7),
        (8, 7),
    ]
    assert collect_sorted(store.tables["attendance_type_links"]) == [(3, 2), (7, 2)]

    rerun_summary = import_corrections(uploads, store, commit=True).summary
    assert collect_sorted(
        rerun_summary.where("action <> 'skipped'"), "file_id", "action"
    ) == [(2, "kept"), (4, "kept")]
    assert store.version == version + 1

    backout.back_out_files(uploads.where("file_id = 4"), store, commit=True)
    summary_after_backout = import_corrections(
        uploads, store, commit=True
    ).summary.where("file_id IN (1, 4)")
    assert collect_sorted(summary_after_backout) == [
        (1, "outdated", "skipped", None),
        (4, "current", "skipped", None),
    ]


def test_dry_run_shows_replacement_when_incorrect_org_was_deleted(store, uploads):
    store.commit(Change(replace={"orgs": store.tables["orgs"].where("id <> 8")}))
    paths_before = list_paths(store.root)
    tables = import_corrections(uploads, store).tables
    assert collect_sorted(tables["event_instances"], "org_id", "name") == [
        (7, "Hill Repeats"),
        (7, "Ruck"),
    ]
    assert list_paths(store.root) == paths_before


def test_correction_aborts_when_outdated_import_is_still_referenced(
    spark, store, uploads
):
    referencing_df = make_df(
        spark, "id BIGINT, event_instance_id BIGINT, user_id BIGINT", [(50, 1, 5)]
    )
    store.commit(Change(append={"attendance": referencing_df}))
    version = store.version
    with pytest.raises(backout.StillReferencedError):
        import_corrections(uploads, store, commit=True)
    assert Store(spark, store.root).version == version


def test_corrected_file_creates_separate_run_and_backout_script(
    spark, make_store, tmp_path
):
    root = make_store(**CLUB_TABLES).root
    template = "org_id,location_id,start_date,user_id,post_type\n{},3,2024-06-01,1,Q\n"
    for name, org_id in [("june_1.csv", 8), ("june_2.csv", 7)]:
        (tmp_path / name).write_text(template.format(org_id))
        main(
            [
                "import-corrections",
                "--input",
                str(tmp_path),
                "--target",
                root,
                "--commit",
            ],
            spark,
        )

    tables = Store(spark, root).tables
    assert collect_sorted(get_ledger(tables), "source_name", "status") == [
        ("june_1.csv", "backed_out"),
        ("june_2.csv", "live"),
    ]
    assert collect_sorted(tables["event_instances"], "org_id") == [(7,)]
    assert len(list(Path(urlparse(root).path, "exports").rglob("*.sql"))) == 2


def test_every_outdated_version_is_compared_with_the_latest(spark, imported):
    upload_versions = (
        make_workout_upload(1, org_id="8")
        + make_workout_upload(2, series_id="4")
        + make_workout_upload(3, org_id="07")
        + make_workout_upload(4)
    )
    unrelated_upload = make_upload(
        5,
        make_attendance_record(1, "Q", org_id="8"),
        make_attendance_record(3, org_id="8"),
    )
    assert collect_sorted(
        find_id_corrections(
            make_df(
                spark, INPUT_TABLES["post_rows"], upload_versions + unrelated_upload
            ),
            imported.tables,
        )
    ) == [
        (1, 4, "org_id", 8, 7, 2),
        (2, 4, "series_id", 4, None, 2),
    ]

from collections import Counter
from datetime import date, datetime, timezone
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pytest

from rollbook.plans.attendance import backout, imports, incremental, ledger, scripts
from rollbook.plans.attendance.ledger import MANIFEST, MANIFEST_COLUMNS, RUNS
from rollbook.plans.references import get_max_ids
from rollbook.sources.changes import Change
from rollbook.sources.id_ranges import ROWS_PER_RANGE_KEY, parse_partition_range
from rollbook.sources.store import Store
from tests.builders import (
    CLUB_TABLES,
    collect_tables,
    make_df,
    make_attendance_record,
    collect_sorted,
    make_upload,
)

WORKOUT_RECORDS = [
    make_attendance_record(1, "Q"),
    make_attendance_record(2, "Co-Q"),
    make_attendance_record(3),
]


@pytest.fixture(scope="module")
def imported(make_store):
    """Import workouts that match an existing event, with new attendance ids spanning two DELETE statements."""
    store = make_store(
        **CLUB_TABLES,
        event_instances=[
            (
                1,
                7,
                3,
                None,
                True,
                False,
                date(2024, 6, 1),
                None,
                "Hill Repeats",
                None,
                None,
                3,
            )
        ],
        attendance=[(scripts.IDS_PER_STATEMENT - 2, 1, 1, False)],
        attendance_type_links=[(77, 2), (77, 2)],
        post_rows=make_upload(1, *WORKOUT_RECORDS)
        + make_upload(2, *WORKOUT_RECORDS[::-1])
        + make_upload(3, *WORKOUT_RECORDS[:2]),
    )
    imports.import_files(store.tables["post_rows"], store, commit=True)
    return store


@pytest.fixture
def store(imported, tmp_path):
    return imported.branch(str(tmp_path / "store"))


def files(spark, *file_ids):
    return make_df(spark, "file_id BIGINT", [(file_id,) for file_id in file_ids])


def test_backout_restores_tables_idempotently_and_preserves_max_ids(
    spark, imported, store
):
    max_ids = get_max_ids(store, "attendance", "event_instances")
    assert collect_sorted(
        backout.back_out_files(files(spark, 2, 9), store, commit=True).summary
    ) == [(1002, 2, "2.csv", 1, 3, 2)]
    assert collect_sorted(backout.count_remaining_rows(store.tables, "file_id")) == [
        (1, 1, 3, 2, 3),
        (3, 1, 2, 2, 2),
    ]

    backout.back_out_files(files(spark, 1, 2, 3), store, commit=True)
    assert collect_tables(store.tables) == collect_tables(
        Store(spark, imported.root, version=0).tables
    )
    assert get_max_ids(store, "attendance", "event_instances") == max_ids

    version = store.version
    assert backout.back_out_files(
        files(spark, 1, 2, 3), store, commit=True
    ).summary.isEmpty()
    assert store.version == version


def test_backout_rewrites_only_affected_partitions(own_session, make_store):
    uploads = [
        record
        for file_id in range(1, 5)
        for record in make_upload(file_id, *WORKOUT_RECORDS)
    ]
    root = make_store(
        **CLUB_TABLES, event_instances=[(1,)], attendance=[(1, 1, 1)], post_rows=uploads
    ).root
    store = Store(own_session({ROWS_PER_RANGE_KEY: "3"}), root)
    before = imports.import_files(store.tables["post_rows"], store, commit=True).tables
    after = backout.back_out_files(files(store.spark, 2), store, commit=True).tables
    for table in MANIFEST_COLUMNS:
        (rewritten,) = set(before.files[table].folders) - set(
            after.files[table].folders
        )
        assert len(before.files[table].folders) == 5 and parse_partition_range(
            rewritten
        ) == range(5, 8)
    assert collect_sorted(after["attendance"], "id") == [
        (n,) for n in (1, 2, 3, 4, *range(8, 14))
    ]


def test_backout_raises_if_it_would_orphan_rows(spark, store):
    referencing_df = make_df(
        spark, "id BIGINT, event_instance_id BIGINT, user_id BIGINT", [(5_000, 2, 6)]
    )
    store.commit(Change(append={"attendance": referencing_df}))
    with pytest.raises(
        backout.StillReferencedError, match="attendance.event_instance_id"
    ):
        backout.back_out_files(files(spark, 1), store, commit=True)


def test_back_out_resubmissions_keeps_first_of_duplicate_files(store):
    assert collect_sorted(
        backout.back_out_resubmissions(
            store.tables["post_rows"], store, commit=True
        ).summary
    ) == [(1002, 2, 1, "2.csv", 1, 3, 2)]
    assert collect_sorted(store.tables["event_instances"], "id") == [(1,), (2,), (8,)]


def test_script_deletes_same_rows_as_backout(spark, imported, tmp_path):
    scripts.write_backout_scripts(
        imported.tables[RUNS], imported.tables[MANIFEST], str(tmp_path / "scripts")
    )
    script = (tmp_path / "scripts" / "backout_999.sql").read_text()
    epoch_seconds = (
        imported.tables[RUNS].selectExpr("unix_seconds(imported_at)").first()[0]
    )
    assert script.splitlines() == [
        "-- Undoes import 999 of the attendance file 1.csv",
        f"-- Imported at: {datetime.fromtimestamp(epoch_seconds, timezone.utc):%Y-%m-%d %H:%M:%S} UTC",
        f"-- Target: {imported.root}",
        "DELETE FROM attendance_type_links WHERE attendance_id IN (999);",
        "DELETE FROM attendance_type_links WHERE attendance_id IN (1000);",
        "DELETE FROM attendance WHERE id IN (999);",
        "DELETE FROM attendance WHERE id IN (1000,1001);",
        "DELETE FROM event_instances WHERE id IN (2);",
        "-- Type links: 2",
        "-- Attendance rows: 3",
        "-- Event instances: 1",
    ]
    conn = duckdb.connect()
    for name in MANIFEST_COLUMNS:
        conn.from_arrow(imported.tables[name].toArrow()).create(name)
    conn.execute(script)
    expected = collect_tables(backout.back_out_files(files(spark, 1), imported).tables)
    assert all(
        Counter(conn.table(name).fetchall()) == expected[name]
        for name in MANIFEST_COLUMNS
    )


def test_large_script_is_single_file_and_source_name_cannot_inject_sql(spark, tmp_path):
    runs_df = spark.sql(
        "SELECT 1L AS import_id, 'a\nDROP TABLE x;' AS source_name, now() AS imported_at, '' AS target"
    )
    manifest_df = spark.range(12_000).selectExpr(
        "1L AS import_id", "'attendance' AS table_name", "1000 * id AS row_id"
    )
    scripts.write_backout_scripts(runs_df, manifest_df, str(tmp_path / "scripts"))
    (script,) = (tmp_path / "scripts").iterdir()
    statements = [
        line for line in script.read_text().splitlines() if not line.startswith("--")
    ]
    assert statements == [
        f"DELETE FROM attendance WHERE id IN ({1000 * n});" for n in range(12_000)
    ]


def write_upload(path, *user_ids):
    path.parent.mkdir(exist_ok=True)
    records = [
        f"7,3,2024-06-01,{user_id},{'' if idx else 'Q'}\n"
        for idx, user_id in enumerate(user_ids)
    ]
    path.write_text(
        "".join(["org_id,location_id,start_date,user_id,post_type\n", *records])
    )
    return str(path)


def test_backs_out_only_selected_run_when_file_names_collide(make_store, tmp_path):
    store = make_store(**CLUB_TABLES)
    after_first_import = collect_tables(
        imports.import_folders(
            write_upload(tmp_path / "a/posts.csv", 1), store, commit=True
        ).tables
    )
    imports.import_folders(
        write_upload(tmp_path / "b/posts.csv", 2, 3), store, commit=True
    )
    with pytest.raises(ledger.AmbiguousRunError, match="posts.csv fits 2"):
        ledger.find_runs_by_name(store.tables, ["posts.csv"])
    with pytest.raises(LookupError, match="sts.csv"):
        ledger.find_runs_by_name(store.tables, ["sts.csv"])

    backout.back_out_runs(
        ledger.find_runs_by_name(store.tables, ["b/posts.csv"]), store, commit=True
    )

    assert collect_tables(store.tables) == after_first_import
    report = collect_sorted(
        backout.build_run_report(store.tables).drop("import_id", "imported_at")
    )
    assert report == [
        ("posts.csv", 1, "live", 0, 1, 1, 1),
        ("posts.csv", 2, "backed_out", 4, 0, 0, 0),
    ]


def test_batch_import_skips_file_only_if_path_and_content_match(
    spark, make_store, tmp_path
):
    store = make_store(**CLUB_TABLES)
    for folder, user_id in [("a", 1), ("a", 1), ("b", 1), ("a", 2)]:
        records, sources = imports.read_files(
            spark, write_upload(tmp_path / folder / "posts.csv", user_id)
        )
        imports.import_in_batches(records, store, 2, sources)
    assert collect_sorted(store.tables["attendance"], "user_id") == [(1,), (1,), (2,)]
    assert len(read_exported_scripts(store)) == 3


def read_exported_scripts(store):
    return [
        path.read_text()
        for path in Path(urlparse(store.root).path).glob(
            f"exports/*/{imports.SCRIPTS_EXPORT_NAME}/*.sql"
        )
    ]


@pytest.mark.parametrize(
    "job", [imports.import_sound_events, incremental.import_new_attendance]
)
def test_partial_imports_write_script_only_on_commit(spark, make_store, tmp_path, job):
    store = make_store(**CLUB_TABLES)
    records, sources = imports.read_files(
        spark, write_upload(tmp_path / "posts.csv", 1, 2)
    )
    job(records, store, sources=sources)
    assert not read_exported_scripts(store)
    job(records, store, commit=True, sources=sources)
    (script,) = read_exported_scripts(store)
    assert (
        "posts.csv" in script and "DELETE FROM attendance WHERE id IN (1,2);" in script
    )


def test_folder_import_reports_all_files_and_writes_scripts_for_loaded_files(
    make_store, tmp_path
):
    for name, user_ids in {
        "a/june.csv": [1, 2],
        "a/empty.csv": [],
        "b/_june.csv": [99],
    }.items():
        write_upload(tmp_path / name, *user_ids)
    store = make_store(**CLUB_TABLES)
    result = imports.import_folders(str(tmp_path), store, commit=True)

    assert collect_sorted(
        result.summary,
        "source_name",
        "verdict",
        "record_count",
        "event_count",
        "oldest_date",
    ) == [
        ("a/empty.csv", "loaded", 0, 0, None),
        ("a/june.csv", "loaded", 2, 1, date(2024, 6, 1)),
        ("b/_june.csv", "unknown_id", 1, None, None),
    ]
    assert collect_sorted(result.reports["violations"], "source_name", "raw_value") == [
        ("b/_june.csv", "99")
    ]
    script_paths = Path(
        urlparse(store.export_folder(imports.SCRIPTS_EXPORT_NAME)).path
    ).iterdir()
    assert sorted(
        path.read_text().splitlines()[0].split()[-1] for path in script_paths
    ) == ["a/empty.csv", "a/june.csv"]

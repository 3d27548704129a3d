"""Tests for importing and exporting folders of raw files. All malformed files are synthetic test data."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from rollbook.cli import main
from rollbook.plans.attendance.imports import import_folders
from rollbook.plans.attendance.ledger import RUNS
from rollbook.plans.merges.requests import read_requests
from rollbook.plans.users import imports as user_imports
from rollbook.sources.store import Store
from tests.builders import CLUB_TABLES, emails, collect_sorted

WORKOUT_CSV = (
    "org_id,location_id,start_date,user_id,post_type,name\n7,3,2024-06-01,1,Q,Möbius\n"
)


def make_user_csv(nickname):
    return f"nickname,email,home_region_id\n{nickname},{emails(1)},1\n"


def write_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def test_valid_attendance_file_loads_despite_malformed_files(make_store, tmp_path):
    files = {
        "sound.csv": WORKOUT_CSV,
        "open quote.csv": WORKOUT_CSV + '7,3,"2024',
        "old/windows.csv": WORKOUT_CSV.encode("cp1252"),
    }
    store = make_store(**CLUB_TABLES)
    result = import_folders(write_files(tmp_path, files), store, commit=True)
    assert collect_sorted(
        result.summary, "source_name", "verdict", "record_count", "event_count"
    ) == [
        ("old/windows.csv", "bad_encoding", None, None),
        ("open quote.csv", "bad_quotes", None, None),
        ("sound.csv", "loaded", 1, 1),
    ]
    assert collect_sorted(
        result.reports["violations"], "source_name", "failed_check", "raw_value"
    ) == [
        (
            "old/windows.csv",
            "bad_encoding",
            f"byte 0xF6 at offset {WORKOUT_CSV.index('ö')} is not UTF-8",
        ),
        ("open quote.csv", "bad_quotes", "a quoted cell is never closed"),
    ]
    assert (
        collect_sorted(store.tables[RUNS], "source_name") == [("sound.csv",)]
        and store.tables["attendance"].count() == 1
    )


def test_user_files_apply_in_deterministic_order_despite_malformed_file(
    spark, make_store, tmp_path
):
    files = {
        "9.csv": make_user_csv("Nine"),
        "9.CSV": make_user_csv("Loud"),
        "10.csv": make_user_csv("Ten"),
        "extra.csv": make_user_csv('"Open'),
    }
    store = make_store(**CLUB_TABLES)
    records, sources = user_imports.read_user_files(spark, write_files(tmp_path, files))
    result = user_imports.import_user_files(
        records, store, commit=True, sources=sources
    )
    assert collect_sorted(store.tables["users"].where("id = 1"), "nickname") == [
        ("Ten",)
    ]
    assert collect_sorted(result.summary, "verdict") == [
        ("bad_quotes",),
        *[("loaded",)] * 3,
    ]
    assert collect_sorted(
        result.reports["violations"], "source_name", "failed_check"
    ) == [("extra.csv", "bad_quotes")]
    output_paths = Path(
        urlparse(store.export_folder(user_imports.FILES_WITH_IDS)).path
    ).iterdir()
    assert sorted(path.name for path in output_paths) == [
        "10_output.csv",
        "9_output.CSV",
        "9_output.csv",
    ]


def test_read_merge_requests_fails_if_any_file_is_malformed(spark, tmp_path):
    files = {
        "1.csv": "request_id,kind,old_ref,new_ref\n1,org,7,8\n",
        "2.csv": 'request_id\n"2',
    }
    with pytest.raises(ValueError, match="2.csv cannot be read"):
        read_requests(spark, write_files(tmp_path, files))


def test_screen_uploads_classifies_files_by_content_and_writes_importable_records(
    spark, make_store, tmp_path
):
    files = {
        "users.csv": WORKOUT_CSV,
        "_posts.txt": f'email,shirt,nickname,home_region_id\n{emails(9)},XL," Two\nlines"\n',
        "both.csv": "nickname,email,home_region_id,org_id,location_id,start_date,user_id\n",
        "capitals.csv": WORKOUT_CSV.replace("user_id", "User_ID"),
        "latin.csv": WORKOUT_CSV.encode("cp1252"),
        "nothing.csv": "",
    }
    input_dir = write_files(tmp_path / "inbox", files)
    output_dir = tmp_path / "screened"
    store_root = make_store(**CLUB_TABLES).root
    main(
        [
            "screen-uploads",
            "--input",
            input_dir,
            "--output",
            str(output_dir),
            "--reports",
            str(tmp_path / "reports"),
        ],
        spark,
    )

    assert collect_sorted(spark.read.parquet(str(tmp_path / "reports/verdicts"))) == [
        ("_posts.txt", "readable", "users", 1),
        ("both.csv", "readable", "attendance", 0),
        ("capitals.csv", "bad_header", None, None),
        ("latin.csv", "bad_encoding", None, None),
        ("nothing.csv", "empty", None, None),
        ("users.csv", "readable", "attendance", 1),
    ]
    rejection_reasons = dict(
        collect_sorted(
            spark.read.parquet(str(output_dir / "rejected")), "path", "cause"
        )
    )
    assert len(rejection_reasons) == 3 and rejection_reasons["capitals.csv"].startswith(
        "its header lacks user_id for attendance and "
    )
    users_df = spark.read.parquet(str(output_dir / "users"))
    assert collect_sorted(
        users_df, "file_name", "row_idx", "nickname", "home_region_id", "cells[1]"
    ) == [("_posts.txt", 1, " Two\nlines", None, "XL")]
    cli_args = [
        "--input",
        str(output_dir / "attendance"),
        "--format",
        "parquet",
        "--target",
        store_root,
        "--commit",
    ]
    main(["import-attendance", *cli_args], spark)
    tables = Store(spark, store_root).tables
    assert collect_sorted(tables[RUNS], "source_name") + collect_sorted(
        tables["event_instances"], "name"
    ) == [("users.csv",), ("Möbius",)]


def test_exported_attendance_csv_round_trips_to_another_store(
    spark, make_store, tmp_path
):
    notes = ' said "go" \\\r\n\N{FIRE}'
    source_store = make_store(
        event_instances=[
            (1, 7, 3, 4, False, False, date(2024, 6, 2), "0530", "Later", None, notes),
            (2, 7, 3, None, True, False, date(2024, 6, 1), None, "Earlier"),
            (3,),
            (4, 8),
        ],
        attendance=[
            *[
                (1, 1, 10, False),
                (2, 1, 2, False),
                (3, 1, 2, False),
                (4, 1, 3, True),
                (5, 2, 1, False),
            ],
            *[(6, 3, 1, False), (7, 4, 1, None), (8, 99, 1, False), (9, 1, 10, True)],
        ],
        attendance_type_links=[(1, 3), (2, 3), (3, 2), (5, 2), (5, 2), (9, 2)],
    )
    main(
        [
            "export-attendance",
            "--target",
            source_store.root,
            "--output",
            str(tmp_path / "out"),
        ],
        spark,
    )

    assert sorted(path.name for path in (tmp_path / "out").iterdir()) == [
        "org_7.csv",
        "org_none.csv",
    ]
    later_event_prefix = '7,3,4,2024-06-02,0530,Later,," said ""go"" \\\r\n\N{FIRE}"'
    assert (tmp_path / "out/org_7.csv").read_bytes().decode() == (
        "org_id,location_id,series_id,start_date,start_time,name,description,backblast,user_id,post_type\r\n"
        f"7,3,,2024-06-01,,Earlier,,,1,Q\r\n{later_event_prefix},2,Q\r\n{later_event_prefix},10,Co-Q\r\n"
    )
    target_tables = import_folders(
        str(tmp_path / "out"),
        make_store(**CLUB_TABLES | {"users": [(1,), (2,), (10,)]}),
    ).tables
    workouts = collect_sorted(
        target_tables["event_instances"], "name", "backblast", "pax_count"
    )
    assert workouts == [("Earlier", None, 1), ("Later", notes, 2)]

from pathlib import Path
from urllib.parse import urlparse

import pytest

from rollbook.cli import main
from rollbook.sources.store import Store
from tests.builders import (
    CLUB_TABLES,
    emails,
    list_paths,
    requests,
    collect_sorted,
    write_table,
)


@pytest.fixture
def root(make_store):
    return make_store(**CLUB_TABLES).root


@pytest.fixture
def run(spark, root):
    return lambda *args: main([*map(str, args), "--target", root], spark)


def test_attendance_dry_run_commit_and_backout(spark, root, run, tmp_path, capsys):
    upload = tmp_path / "12.csv"
    paths_before = list_paths(root)
    upload.write_text(
        'user_id,org_id,location_id,start_date,backblast,post_type\n1,7,3,2024-06-01,"Run,\nrest",Q\n'
    )

    run(
        "import-attendance",
        "--input",
        upload,
        "--diff",
        "--reports",
        tmp_path / "reports",
    )
    assert "Dry run" in capsys.readouterr().out and list_paths(root) == paths_before
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "reports/summary")), "file_id", "verdict"
    ) == [(12, "loaded")]
    changes = {
        path.name: spark.read.parquet(str(path))
        for path in tmp_path.glob("reports/changes_to_*")
    }
    assert len(changes) == 3 and collect_sorted(
        changes["changes_to_attendance"], "change", "new.user_id"
    ) == [("inserted", 1)]

    run("import-attendance", "--input", upload, "--commit")
    assert collect_sorted(
        Store(spark, root).tables["event_instances"], "name", "backblast"
    ) == [("Imported Event", "Run,\nrest")]
    run("back-out", "--file", upload, "--commit")
    assert Store(spark, root).tables["event_instances"].isEmpty()
    run("list-imports")
    assert "backed_out" in capsys.readouterr().out


def test_latest_monthly_user_file_takes_precedence(spark, root, run, tmp_path):
    for month in range(1, 7):
        (tmp_path / f"users_2025-0{month}.csv").write_text(
            f"email,nickname,home_region_id\n{emails(1)},M{month},1\n"
        )
    run("import-users", "--input", tmp_path, "--commit")
    assert collect_sorted(
        Store(spark, root).tables["users"].where("id = 1"), "nickname"
    ) == [("M6",)]


def test_user_export_preserves_input_columns_and_puts_id_last(root, run, tmp_path):
    upload = tmp_path / "spring intake.csv"
    upload.write_text(
        f'email,id,Handle,home_region_id,shirt\n{emails(9)},55,"Nuts, Bolts",1,XL\n{emails(2)},,Two,2\n'
    )
    run("import-users", "--input", upload, "--header", "nickname=Handle", "--commit")
    (export_path,) = Path(urlparse(root).path).glob("exports/*/user_ids/*")
    assert export_path.name == "spring intake_output.csv"
    assert export_path.read_text().splitlines() == [
        "email,Handle,home_region_id,shirt,id",
        f'{emails(9)},"Nuts, Bolts",1,XL,7',
        f"{emails(2)},Two,2,,2",
    ]


def test_header_only_file_fails_user_import_but_not_attendance_import(run, tmp_path):
    (tmp_path / "1.csv").write_text("email,user_id\n")
    run("import-attendance", "--input", tmp_path)
    with pytest.raises(ValueError, match="no records"):
        run("import-users", "--input", tmp_path)


def test_merges_from_arguments_and_from_a_file(spark, root, run, tmp_path):
    run("merge", "org", "--old", 8, "--new", 7, "--commit")
    (tmp_path / "requests.csv").write_text(
        "request_id,kind,old_ref,new_ref\n1,org,7,2\n"
    )
    run("merge-orgs", "--input", tmp_path, "--commit")
    tables = Store(spark, root).tables
    assert collect_sorted(tables["orgs"], "id") == [(1,), (2,)]
    assert collect_sorted(tables["org_merge_log"], "verdict") == [
        ("merged",),
        ("merged",),
    ]


def test_received_uploads_can_be_queried(run, tmp_path, capsys):
    (tmp_path / "1.csv").write_text("org_id,user_id\n7,4242\n")
    run("receive", "post_rows", "--input", tmp_path)
    run("query", "missing_foreign_keys")
    assert "4242" in capsys.readouterr().out


def test_batched_import_into_staging_branch_leaves_source_unchanged(
    spark, root, tmp_path
):
    staging = str(tmp_path / "staging")
    paths_before = list_paths(root)
    (tmp_path / "5.csv").write_text(
        "org_id,location_id,start_date,user_id,post_type\n7,3,2024-06-01,1,Q\n"
    )
    for args in (
        ["branch", "--source", root],
        ["import-in-batches", "--input", str(tmp_path / "5.csv")],
        ["compact", "attendance"],
        ["backout-scripts", "--output", str(tmp_path / "scripts")],
    ):
        main([*args, "--target", staging], spark)

    tables = Store(spark, staging).tables
    assert (tables["attendance"].count(), len(tables.files["attendance"].folders)) == (
        1,
        1,
    )
    assert (
        "DELETE FROM attendance WHERE id IN (1);"
        in (tmp_path / "scripts/backout_1.sql").read_text()
    )
    assert list_paths(root) == paths_before


def test_stream_stops_after_processing_available_input(spark, root, run, tmp_path):
    write_table(tmp_path / "1.parquet", "merge_requests", requests("org", (8, 7)))
    run("stream", "merge-orgs", "--input", tmp_path)
    assert collect_sorted(
        Store(spark, root).tables["org_request_verdicts"], "verdict"
    ) == [("accepted",)]

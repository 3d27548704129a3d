import csv
from pathlib import Path
from urllib.parse import urlparse

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from rollbook.plans.users import exports, imports
from rollbook.plans.users.upsert import get_latest_values
from rollbook.schema import INPUT_TABLES
from rollbook.sources.changes import Change
from tests.builders import (
    CLUB_TABLES,
    collect_tables,
    emails,
    make_df,
    make_user_record,
    collect_sorted,
    make_upload,
)

STORED_USERS = [
    (1, "Old", "Ada", "Lind", emails(1), 2, "inactive"),
    (2, "Twin", None, None, emails(1), 2, "active"),
]


@pytest.fixture(scope="module")
def imported(make_store):
    files = [
        make_upload(
            1,
            make_user_record(emails(9)),
            make_user_record(emails(1), first_name="Bo"),
            make_user_record(emails(8), home_region_id=" 02"),
        ),
        make_upload(
            2,
            make_user_record(emails(1), first_name="", last_name="Berg", nickname=" "),
        ),
        make_upload(
            3,
            make_user_record(emails(7), home_region_id="x"),
            make_user_record(""),
            make_user_record(emails(7), nickname=None),
        ),
        make_upload(
            4,
            make_user_record(emails(7), home_region_id="1.0"),
            make_user_record(emails(7), home_region_id="7"),
        ),
        make_upload(
            5,
            make_user_record(emails(7)),
            make_user_record(emails(7), home_region_id="7"),
            make_user_record(emails(7), home_region_id="7"),
        ),
    ]
    store = make_store(
        orgs=CLUB_TABLES["orgs"],
        users=STORED_USERS,
        slack_users=[(40, "U40")],
        user_rows=sum(files, []),
    )
    store.commit(
        Change(
            replace={"users": store.tables["users"].withColumn("shirt_size", lit("M"))}
        )
    )
    imports.import_user_files(store.tables["user_rows"], store, commit=True)
    return store


def test_upsert_updates_per_column_and_assigns_ids_in_input_order(imported):
    assert collect_sorted(imported.tables["users"]) == [
        (1, " ", "Bo", "Berg", emails(1), 1, "inactive", "M"),
        (*STORED_USERS[1], "M"),
        (41, "Sprocket", None, None, emails(9), 1, "active", None),
        (42, "Sprocket", None, None, emails(8), 2, "active", None),
    ]


def test_records_violation_for_each_rejected_file(imported):
    violations_df = imported.tables[imports.VIOLATIONS]
    assert collect_sorted(
        violations_df, "file_id", "failed_check", "row_idx", "column_name", "raw_value"
    ) == [
        (3, "required", 2, "email", None),
        (4, "bad_region", 1, "home_region_id", "1.0"),
        (5, "unknown_region", 2, "home_region_id", "7"),
    ]


def test_only_loaded_files_are_exported(imported):
    export_dir = Path(urlparse(imported.export_folder(imports.FILES_WITH_IDS)).path)
    assert sorted(path.name for path in export_dir.iterdir()) == [
        "1_output.csv",
        "2_output.csv",
    ]
    assert [
        line.split(",")[-1]
        for line in (export_dir / "1_output.csv").read_text().splitlines()
    ] == ["id", "41", "1", "42"]


def test_import_is_idempotent(imported):
    assert collect_tables(
        imports.import_user_files(imported.tables["user_rows"], imported).tables
    ) == collect_tables(imported.tables)


CELL_STRATEGY = st.sampled_from([None, "", " ", "a", "b"])


@given(
    st.lists(
        st.tuples(
            st.integers(1, 3), st.sampled_from("xyzX"), CELL_STRATEGY, CELL_STRATEGY
        ),
        min_size=10,
    )
)
def test_get_latest_values_matches_sequential_upserts(spark, generated_rows):
    records = [
        {
            "file_id": file_id,
            "row_idx": row_idx,
            "email": email,
            "first_name": first_name,
            "last_name": last_name,
        }
        for row_idx, (file_id, email, first_name, last_name) in enumerate(
            generated_rows
        )
    ]
    expected_users = {}
    for _, email, *cells in sorted(generated_rows, key=lambda row: row[0]):
        expected_users[email] = [
            new or old
            for new, old in zip(cells, expected_users.get(email, [None, None]))
        ]
    latest_df = get_latest_values(
        make_df(spark, INPUT_TABLES["user_rows"], records[::-1])
    )
    assert collect_sorted(latest_df, "email", "first_name", "last_name") == [
        (email, *expected_users[email]) for email in sorted(expected_users)
    ]


def test_creates_users_and_slack_accounts_in_one_commit(make_store):
    slack_fields = {"slack_id": "U1", "slack_team_id": "T1"}
    account_requests = [
        make_user_record(emails(9), nickname="", **slack_fields),
        make_user_record(emails(9), **slack_fields),
        make_user_record(emails(1), **slack_fields),
        make_user_record(emails(8)),
    ]
    store = make_store(**CLUB_TABLES, user_rows=make_upload(1, *account_requests))
    imports.create_accounts(store.tables["user_rows"], store, commit=True)
    assert store.version == 1
    assert collect_sorted(store.tables["users"]) == [
        *CLUB_TABLES["users"],
        (7, None, None, None, emails(9), None, None),
    ]
    assert (
        collect_sorted(store.tables["slack_users"])
        == [(7, "U1", None, emails(9), False, False, False, "T1")] * 2
    )


def test_id_directory_writes_csv_with_header_per_entity(make_store, tmp_path):
    exports.write_id_directory(make_store(**CLUB_TABLES).tables, str(tmp_path))
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "location",
        "org",
        "series",
        "user",
    ]
    (part_file,) = (tmp_path / "series").glob("*.csv")
    assert list(csv.DictReader(part_file.read_text().splitlines())) == [
        {
            "id": "4",
            "label": "",
            "detail": "",
            "parent_id": "7",
            "parent_name": "Quarry",
        }
    ]

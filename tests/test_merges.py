from datetime import date

import pytest

from rollbook.plans.catalog import QUERIES
from rollbook.plans.merges import folding
from rollbook.plans.merges.requests import verdicts
from tests.builders import CLUB_TABLES, emails, requests, collect_sorted, write_tables

# Users 2 and 3 merge into 1. The request to merge 1 into 4 conflicts with that merge, but would be valid after it.
USER_MERGE_TABLES = {
    **CLUB_TABLES,
    "merge_requests": requests(
        "user", (emails(2, 3), emails(1)), (emails(1), emails(4))
    ),
    "slack_users": [(1, "U1"), (2, "U2", "two"), (None, "U0")],
    "user_grants": [
        *[(user, kind, 1, 7) for user in (1, 2) for kind in ("role", "position")],
        *[(user, "role", 1, None) for user in (1, 2)],
        *[(user, "role", 2, 7) for user in (2, 3)],
        (3, "api_key", None, None, "sync"),
    ],
    "attendance": [
        *[(1, 10, 1, True), (2, 10, 1, False), (3, 10, 2, False)],
        *[(4, 11, 1, False), (5, 11, 3, None)],
        *[(6, 12, 1, None), (7, 12, 2, False), (8, 12, 3, False)],
    ],
    "attendance_type_links": [(3, 2), (3, 2), (7, 3)],
}
ORG_MERGE_TABLES = {
    **CLUB_TABLES,
    "merge_requests": requests("org", (" +7", "08"), (1, 2)),
    "lookups": [(3, "location", None, None, 7), (4, "series", None, None, 7)],
    "event_instances": [(1, 7), (2, 1), (3, None)],
    "user_grants": [
        (1, "role", 1, 1),
        (1, "role", 1, 2),
        (2, "role", None, 1),
        (2, "role", None, 2),
    ],
}


def run(job, store, commit=True):
    return job(store.tables["merge_requests"], store, commit=commit)


def test_requests_are_rejected_with_first_failed_check(make_store):
    cases = {
        ("", emails(1)): "missing",
        (f"{emails(2)}, {emails(3)}", emails(1)): "old_mismatch",
        (emails(2, 2), emails(1)): "old_mismatch",
        (emails(2), emails(1).upper()): "survivor_mismatch",
        (emails(2, 1), emails(1)): "self_merge",
        (emails(2), emails(1)): "accepted",
        (emails(3, 4), emails(1)): "conflict",
        (emails(5), emails(4)): "accepted",
    }
    tables = make_store(**CLUB_TABLES, merge_requests=requests("user", *cases)).tables
    verdicts_df = verdicts(tables["merge_requests"], tables, "user")
    assert collect_sorted(verdicts_df, "request_id", "verdict") == list(
        enumerate(cases.values(), 1)
    )


def test_lossless_merge_keeps_distinct_flags_and_type_links(make_store):
    tables = run(
        folding.merge_attendance_losslessly, make_store(**USER_MERGE_TABLES)
    ).tables
    assert collect_sorted(tables["attendance"], "id", "user_id") == [
        (n, 1) for n in (1, 2, 4, 5, 6, 7)
    ]
    assert collect_sorted(tables["attendance_type_links"]) == [(2, 2), (7, 3)]


def test_duplicate_instances_merge_attendance_and_links_into_first_instance(make_store):
    common_fields = {"start_date": date(2024, 6, 1), "pax_count": 9}
    store = make_store(
        **CLUB_TABLES,
        merge_requests=requests("org", (8, 7)),
        event_instances=[
            {"id": 1, "org_id": 7, **common_fields},
            {"id": 2, "org_id": 8, **common_fields},
            {"id": 3, "org_id": 7, "name": "", **common_fields},
        ],
        attendance=[
            (1, 2, 1, False),
            (2, 1, 1, False),
            (3, 2, 2, False),
            (4, 2, 2, None),
            (5, 3, 1, False),
        ],
        attendance_type_links=[(1, 2), (2, 2), (2, 3), (5, 2), (5, 2)],
        event_type_links=[
            (1, "instance", 5),
            (2, "instance", 5),
            (2, "instance", 6),
            (2, "series", 5),
        ],
    )
    tables = run(folding.merge_duplicate_instances, store).tables
    assert collect_sorted(tables["event_instances"], "id", "pax_count") == [
        (1, 2),
        (3, 9),
    ]
    assert collect_sorted(tables["attendance"], "id", "event_instance_id") == [
        (1, 1),
        (3, 1),
        (4, 1),
        (5, 3),
    ]
    assert collect_sorted(tables["attendance_type_links"]) == [
        (1, 2),
        (1, 3),
        (5, 2),
        (5, 2),
    ]
    assert collect_sorted(tables["event_type_links"]) == [
        (1, "instance", 5),
        (1, "instance", 6),
        (2, "series", 5),
    ]


def test_merge_pair_details_lists_both_event_types_of_accepted_merges(spark, tmp_path):
    event_types = [
        (1, "event_type", "Run", "Miles"),
        (2, "event_type", "run", None),
        (10, "event_type", None, "Trail"),
    ]
    request_rows = requests("event_type", (1, 2), (10, "02"), (3, 2))
    write_tables(
        tmp_path,
        lookups=[*event_types, (1, "role", "Admin"), (3, "location")],
        merge_requests=request_rows,
    )
    assert collect_sorted(QUERIES["merge_pair_details"](spark, str(tmp_path))) == [
        (1, "from", 1, 1, "Run", "Miles"),
        (1, "into", 2, 2, "run", None),
        (2, "from", 2, 10, None, "Trail"),
        (2, "into", 1, 2, "run", None),
    ]

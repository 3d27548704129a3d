import math
from collections import Counter
from datetime import date
from random import Random

from pytest import approx

from rollbook.plans.audits import queries, repairs
from tests.builders import (
    CLUB_TABLES,
    emails,
    make_attendance_record,
    requests,
    collect_sorted,
    make_upload,
)


def approx_count(exact_count):
    return approx(exact_count, rel=0.05, abs=2)


def test_import_scope_is_close_to_exact_counts(spark, make_store):
    large_file = [
        make_attendance_record(
            n,
            org_id=str(n % 900),
            location_id=[None, "", "3", "03"][n % 4],
            name=f"{n % 9_000} ",
        )
        for n in range(36_000)
    ]
    small_file = [
        make_attendance_record("", name=""),
        make_attendance_record(1, name=" "),
        make_attendance_record(1, name="Imported Event"),
        make_attendance_record("x", name="a", backblast="b"),
    ]
    store = make_store(
        post_rows=make_upload(1, *large_file)
        + make_upload(2, *small_file)
        + make_upload(3, *small_file)
        + make_upload(4, {})
    )
    assert collect_sorted(queries.approx_import_scope(spark, store.root)) == [
        ("1", 36_000, approx_count(900), 2, approx_count(36_000), approx_count(9_000)),
        ("2", 4, 1, 1, 2, 2),
        ("3", 4, 1, 1, 2, 2),
        ("4", 1, 0, 0, 0, 1),
        (
            "all",
            36_009,
            approx_count(900),
            2,
            approx_count(36_001),
            approx_count(9_005),
        ),
    ]


def test_merged_org_reach_deduplicates_shared_attendees(spark, make_store):
    attendance_rows = [(1, user_id, False) for user_id in range(20_000)] + [
        (2, user_id, False) for user_id in range(10_000, 30_000)
    ]
    attendance_rows += [
        (3, 1, False),
        (3, 1, False),
        (3, 2, True),
        (3, 3, None),
        (4, 1, False),
        (99, 1, False),
    ]
    store = make_store(
        **CLUB_TABLES,
        merge_requests=requests("org", (8, 7)),
        event_instances=[(1, 7), (2, 8), (3, 55), (4, None)],
        attendance=[(n, *row) for n, row in enumerate(attendance_rows)],
    )
    assert collect_sorted(queries.approx_merged_org_reach(spark, store.root)) == [
        (7, 40_000, approx_count(30_000)),
        (55, 2, 1),
    ]


def test_quantile_rank_error_is_within_half_a_percent(spark, make_store):
    counts_by_org = {
        1: Random(0).sample(range(100_000), 30_000),
        2: [5],
        3: [3, 1, 2, 2],
    }
    instances = [
        (org_id, count) for org_id, counts in counts_by_org.items() for count in counts
    ] + [(None, 1), (3, None), (4, None)]
    store = make_store(
        event_instances=[
            {"id": n, "org_id": org_id, "pax_count": count}
            for n, (org_id, count) in enumerate(instances)
        ]
    )
    actual = collect_sorted(queries.approx_head_count_quantiles(spark, store.root))
    assert [row[:2] for row in actual] == [
        (org_id, len(counts)) for org_id, counts in counts_by_org.items()
    ]
    for org_id, size, *quantiles in actual:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(1, math.floor((probability - 0.005) * size))
            max_rank = math.ceil((probability + 0.005) * size)
            assert value in sorted(counts_by_org[org_id])[min_rank - 1 : max_rank]


def test_catch_all_ids_are_detected_among_low_frequency_ids(spark, make_store):
    user_ids = [1] * 20_000 + [2] * 1_000 + [3] * 499 + list(range(10, 78_511))
    Random(0).shuffle(user_ids)
    store = make_store(
        attendance=[(n, 1, user_id) for n, user_id in enumerate(user_ids)],
        event_instances=[(1, 7, None), (2, None, None)],
    )
    assert collect_sorted(queries.approx_catch_all_ids(spark, store.root)) == [
        *[
            ("attendance.user_id", user_id, approx(count, abs=500), 100_000)
            for user_id, count in Counter(user_ids).most_common(2)
        ],
        ("event_instances.org_id", 7, 1, 1),
    ]


def test_flags_anomalous_uploads_but_not_new_orgs(spark, make_store):
    def make_workout(user_ids, **overrides):
        return [
            make_attendance_record(
                user_id, "Q" if user_id == user_ids[0] else "", **overrides
            )
            for user_id in user_ids
        ]

    org_users = range(1, 21)
    other_org_users = range(21, 41)
    past_events = [
        (n, *foreign_keys, True, False, date(2024, 1, 1), None, None, None, None, 20)
        for n, foreign_keys in enumerate([(7, 3, 4), (8, 5, 6)] * 30)
    ]
    files_by_anomaly = {
        "": make_workout(org_users, series_id="4"),
        "foreign_location,foreign_series,strangers": make_workout(
            org_users, series_id="4", org_id="8"
        ),
        "foreign_location": make_workout(org_users, location_id="5"),
        "crowd": make_workout(range(1, 70)),
        "distant_date": make_workout(org_users, start_date="2042-06-01"),
    }
    files_without_history = [
        make_workout(org_users, org_id="2"),
        make_workout(org_users, org_id="99"),
    ]
    store = make_store(
        orgs=CLUB_TABLES["orgs"],
        users=[(n,) for n in range(1, 70)],
        lookups=[(3, "location"), (5, "location"), (4, "series"), (6, "series")],
        event_instances=past_events,
        attendance=[(user_id, 0, user_id, False) for user_id in org_users]
        + [(user_id, 1, user_id, False) for user_id in other_org_users],
        post_rows=[
            row
            for n, records in enumerate(
                [*files_by_anomaly.values(), *files_without_history]
            )
            for row in make_upload(n, *records)
        ],
    )
    actual = collect_sorted(
        queries.flag_unusual_uploads(spark, store.root), "file_id", "flagged", "signs"
    )
    assert actual == [
        (n, anomalies != "", anomalies)
        for n, anomalies in enumerate([*files_by_anomaly, ""])
    ]


def test_repairs_update_only_their_target_column(make_store):
    slack_users = [
        (1, "U1", " Zed "),
        (1, "U2", "Zed"),
        (1, "U3", "Abe"),
        (2, "U4", "Abe"),
    ]
    slack_users += [
        (None, "U5", None, f" {emails(1).upper()}"),
        (99, "U6", None, "nobody"),
        (None, "U7", None, emails(1), None, None, True),
    ]
    store = make_store(
        users=[(1, "", "Ada", None, emails(1)), (2, " ", "Bo")],
        slack_users=slack_users,
        event_instances=[{"id": 1, "name": "Dawn", "pax_count": 9}, {"id": 2}],
        attendance=[(1, 1, 1, False), (2, 1, 1, False), (3, 1, 2, True)],
    )
    repairs.backfill_nicknames(store, commit=True)
    repairs.link_chat_accounts(store, commit=True)
    repairs.recount_attendees(store.tables["merge_requests"], store, commit=True)

    assert collect_sorted(store.tables["users"], "id", "nickname", "first_name") == [
        (1, "Zed", "Ada"),
        (2, " ", "Bo"),
    ]
    assert [
        user_id
        for _, user_id in collect_sorted(
            store.tables["slack_users"], "slack_id", "user_id"
        )
    ] == [1, 1, 1, 2, 1, 99, None]
    assert collect_sorted(
        store.tables["event_instances"], "id", "name", "pax_count"
    ) == [(1, "Dawn", 1), (2, None, 0)]

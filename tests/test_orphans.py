import json

from rollbook.plans.audits import orphans
from tests.builders import CLUB_TABLES, collect_sorted


def test_orphan_repair_nullifies_references_or_deletes_rows_and_is_idempotent(
    make_store,
):
    store = make_store(
        orgs=CLUB_TABLES["orgs"],
        users=[(1, None, None, None, None, 1), (2, None, None, None, None, 99)],
        lookups=[
            (3, "location", None, None, 99),
            (4, "series", None, None, 7),
            (5, "role"),
            (6, "event_type"),
        ],
        event_instances=[
            {"id": 1, "org_id": 99, "location_id": 4, "series_id": 4, "pax_count": 3},
            {"id": 2},
        ],
        attendance=[(1, 1, 1), (2, 1, 99), (3, 99, 99)],
        attendance_type_links=[(1, 2), (2, 2), (2, 2), (99, 3)],
        event_type_links=[
            (4, "series", 6),
            (4, "instance", 6),
            (99, "other", 6),
            (1, "instance", 5),
        ],
        slack_users=[(99, "U9"), (None, "U0")],
        user_grants=[
            (1, "role", 5, 7),
            (1, "position", 5, 7),
            (None, "api_key", 99, None),
            (1, "role", 5, 99),
        ],
    )
    outcome = orphans.repair_orphan_references(store, commit=True)

    assert collect_sorted(outcome.summary) == [
        ("attendance", 3, 0, 2, 1),
        ("attendance_type_links", 4, 0, 3, 1),
        ("event_instances", 2, 1, 0, 2),
        ("event_type_links", 4, 0, 2, 2),
        ("lookups", 4, 1, 0, 4),
        ("slack_users", 2, 1, 0, 2),
        ("user_grants", 4, 0, 2, 2),
        ("users", 2, 1, 0, 2),
    ]
    instances = collect_sorted(
        store.tables["event_instances"],
        "id",
        "org_id",
        "location_id",
        "series_id",
        "pax_count",
    )
    assert instances[0] == (1, None, None, 4, 3)
    ((reason, row_json),) = collect_sorted(
        store.tables[orphans.QUARANTINE].where("table_name = 'event_instances'"),
        "reason",
        "row",
    )
    assert (reason, json.loads(row_json)["org_id"]) == ("org_id,location_id", 99)
    assert set(
        collect_sorted(
            orphans.repair_orphan_references(store).summary,
            "rows_updated",
            "rows_deleted",
        )
    ) == {(0, 0)}

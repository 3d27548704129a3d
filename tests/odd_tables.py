"""Generate a synthetic database of edge cases, including deliberately corrupted values.

Values are sampled from small pools, so nulls, duplicates, dangling foreign keys and collisions are common.
"""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

from tests.builders import NOON

_USERS = 70
_ORGS = 45
_TYPES = 30
_INSTANCES = 45
_ATTENDANCE = 700
_NAMES = ["Dawn", " Dawn", "Dawn\xa0", "", " ", None, "Imported Event", "dawn"]
_NOTES = [
    "",
    None,
    " ",
    'a "quoted", line\r\nbreak \\',
    "\n",
    "\N{FIRE}" * 101,
    "x" * 100,
    " " + "y" * 81,
]
_VALID_DATES = ["2024-02-29", "2024-03-01", "0001-01-01", "1582-10-10", "9999-12-31"]
_INVALID_DATES = [
    "2023-02-29",
    "0000-01-01",
    "2024-3-1",
    " 2024-03-01",
    "2024-03-01\n",
    "2024",
    "#N/A",
    "",
    None,
]
_INVALID_IDS = [
    "",
    None,
    " ",
    "#N/A",
    " #N/A\t",
    "#n/a",
    "1.0",
    "1_0",
    "9" * 19,
    "9" * 18,
    "-1",
    "\N{FULLWIDTH DIGIT ONE}",
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for all thirteen tables, keyed by table name."""
    rng = Random(seed)
    stored_tables = _generate_stored_tables(rng)
    input_tables = {
        "post_rows": _generate_attendance_rows(rng),
        "user_rows": _generate_user_rows(rng),
        "merge_requests": _generate_merge_requests(rng),
    }
    return {
        **stored_tables,
        **input_tables,
        "helpdesk_rows": _with_corrections(rng, input_tables["post_rows"]),
    }


def _make_email(user_id: int) -> str:
    return f"u{user_id}@club.example"


def _random_dirty_email(rng: Random) -> str | None:
    email = _make_email(rng.randint(1, _USERS + 10))
    return rng.choice(
        [email, email, email, email.upper(), f" {email}\t", "", " ", None]
    )


def _random_foreign_key(rng: Random, max_id: int) -> int | None:
    return None if rng.random() < 0.1 else rng.randint(1, max_id + 2)


def _random_id_string(rng: Random, id_value: int) -> str:
    return rng.choice(["{}"] * 6 + ["00{}", " +{}", "{}\N{IDEOGRAPHIC SPACE}"]).format(
        id_value
    )


def _with_duplicates(rng: Random, rows: list) -> list:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _generate_stored_tables(rng: Random) -> dict[str, list]:
    choice = rng.choice
    random_flag = lambda: rng.choice([True, False, False, None])
    texts = ["Ada", "ada ", "Bo", "", " ", None, "\N{FIRE}", "\N{FULLWIDTH DIGIT ONE}"]
    lookup_counts = {
        "location": 4,
        "series": 6,
        "event_type": _TYPES,
        "role": 2,
        "position": 2,
        "slack_space": 4,
    }
    return {
        "users": [
            (
                n,
                choice(texts),
                choice(texts),
                choice(texts),
                _make_email(n) if rng.random() < 0.85 else _random_dirty_email(rng),
            )
            + (_random_foreign_key(rng, 10), choice(["active", "inactive", None]))
            for n in range(1, _USERS + 1)
        ],
        "orgs": [
            (n, choice(texts), "region" if n < 4 else choice(["ao", "Region", None]))
            for n in range(1, _ORGS + 1)
        ],
        "lookups": [
            (
                n,
                kind,
                choice([*texts, "A-da!", "?"]),
                choice(texts),
                _random_foreign_key(rng, _ORGS),
                choice(["T1", "T2", "", None]),
            )
            for kind, count in lookup_counts.items()
            for n in range(1, count + 1)
        ],
        "event_instances": [
            (
                n,
                choice([1, 1, _random_foreign_key(rng, _ORGS)]),
                choice([1, 1, 2, None]),
                choice([None, None, 9]),
                random_flag(),
                random_flag(),
            )
            + (
                choice([date(2024, 3, 1)] * 3 + [None]),
                None,
                choice(["Dawn", "Imported Event"]),
                choice([None] * 4 + [""]),
            )
            + (None, choice([None, 0, 5, 8]))
            for n in range(1, _INSTANCES + 1)
        ],
        "attendance": [
            (
                n,
                rng.randint(1, _INSTANCES + 2),
                rng.randint(1, _USERS + 2),
                random_flag(),
            )
            for n in range(1, _ATTENDANCE + 1)
        ],
        "attendance_type_links": _with_duplicates(
            rng,
            [
                (rng.randint(1, _ATTENDANCE + 9), choice([1, 2, 2, 3]))
                for _ in range(300)
            ],
        ),
        "event_type_links": _with_duplicates(
            rng,
            [
                (
                    rng.randint(1, _INSTANCES + 5),
                    choice(["series", "instance"]),
                    rng.randint(1, _TYPES + 1),
                )
                for _ in range(700)
            ],
        ),
        "slack_users": _with_duplicates(
            rng,
            [
                (
                    _random_foreign_key(rng, _USERS + 15),
                    choice([f"U{rng.randint(1, 60)}"] * 3 + ["", None]),
                    choice(texts),
                )
                + (
                    _random_dirty_email(rng),
                    random_flag(),
                    random_flag(),
                    random_flag(),
                    choice(["T1", "T2", "T3", "", None]),
                )
                for _ in range(70)
            ],
        ),
        "user_grants": _with_duplicates(
            rng,
            [
                (
                    _random_foreign_key(rng, _USERS),
                    choice(["role", "role", "position", "api_key"]),
                    choice([1, 1, 3, None]),
                )
                + (choice([1, 1, 2, 20, 21, None, _ORGS + 1]), choice(texts))
                for _ in range(400)
            ],
        ),
    }


def _generate_attendance_rows(rng: Random) -> list[dict]:
    choice, files = rng.choice, []
    for _ in range(60):
        records = []
        for _ in range(rng.randint(1, 3)):
            use_defaults = rng.random() < 0.4
            event = {
                "org_id": _random_id_string(
                    rng, 1 if use_defaults else rng.randint(1, _ORGS)
                ),
                "location_id": _random_id_string(rng, 1),
                "series_id": choice(["", None] if use_defaults else ["", "2", " 02"]),
                "start_date": "2024-03-01" if use_defaults else choice(_VALID_DATES),
                "start_time": choice(
                    ["", None] if use_defaults else ["", "0530", "late"]
                ),
                "name": choice(_NAMES),
                "description": choice(_NOTES[:3] if use_defaults else _NOTES),
                "backblast": choice(_NOTES[:2] if use_defaults else _NOTES),
            }
            for idx, user_id in enumerate(
                rng.sample(range(1, _USERS + 1), rng.randint(1, 5))
            ):
                role = "Q" if idx == 0 else choice(["", None, "Co-Q", "q", "Q "])
                records.append(
                    {
                        **event,
                        "user_id": _random_id_string(rng, user_id),
                        "post_type": role,
                    }
                )
        for _ in range(choice([0, 0, 1, 1, 2])):
            _corrupt_records(rng, records)
        files.append(records)
    files += [rng.sample(records, len(records)) for records in rng.choices(files, k=12)]
    return _to_upload_rows(rng, files)


def _with_corrections(rng: Random, records: list[dict]) -> list[dict]:
    """Add up to two resubmissions per file, each unchanged or with one id reformatted, replaced, unknown or blank."""
    resubmitted = []
    for file_id in sorted({record["file_id"] for record in records}):
        for version in range(1, rng.randint(1, 3)):
            changes = [
                {},
                {"org_id": _random_id_string(rng, rng.choice([1, 2, 4444]))},
                {"series_id": rng.choice(["", "2"])},
            ]
            change = {"file_id": file_id + 1_000 * version, **rng.choice(changes)}
            resubmitted += [
                record | change for record in records if record["file_id"] == file_id
            ]
    return records + resubmitted


def _corrupt_records(rng: Random, records: list[dict]) -> None:
    record, choice = rng.choice(records), rng.choice
    changes = [
        {
            choice(["org_id", "location_id", "series_id", "user_id"]): choice(
                _INVALID_IDS
            )
        },
        {choice(["org_id", "location_id", "series_id", "user_id"]): "4444"},
        {"start_date": choice(_INVALID_DATES)},
        {"user_id": _make_email(rng.randint(_USERS - 10, _USERS + 10))},
        {"user_id": f"0{record['user_id']}"},
        {"name": choice(_NAMES), "post_type": ""},
        {"start_time": "1800"},
        {"post_type": choice(["Q", ""])},
    ]
    if rng.random() < 0.5:
        record.update(choice(changes))
    else:
        records.append({**record, **choice(changes)})


def _generate_user_rows(rng: Random) -> list[dict]:
    choice = rng.choice

    def make_record() -> dict:
        return {
            "nickname": choice(["Ada", "Bo", " ", "#N/A"] * 9 + ["", None]),
            "first_name": choice(["Ada", 'B,"o"\r\n', "", None]),
            "last_name": choice(["Bo", " ", "", "", None]),
            "email": choice(
                [
                    _make_email(_USERS + 1),
                    _make_email(rng.randint(_USERS - 10, _USERS + 10)),
                    _random_dirty_email(rng),
                ]
            ),
            "home_region_id": (
                _random_id_string(rng, rng.randint(1, 3))
                if rng.random() < 0.93
                else choice([*_INVALID_IDS, "9", "9"])
            ),
            "id": choice(["77", None]),
            "slack_id": choice(["U1", " ", "", None]),
            "slack_team_id": choice(["T1", "T1", "", None]),
        }

    return _to_upload_rows(
        rng, [[make_record() for _ in range(rng.randint(1, 5))] for _ in range(70)]
    )


def _to_upload_rows(rng: Random, files: list[list[dict]]) -> list[dict]:
    """Flatten files into upload rows in random order, with gaps in ``row_idx``."""
    rows = [
        {
            "file_id": file_id,
            "row_idx": row_idx,
            "uploaded_at": NOON + timedelta(hours=rng.randint(-40, 40)),
            **record,
        }
        for file_id, records in enumerate(files, -2)
        for row_idx, record in zip(sorted(rng.sample(range(60), len(records))), records)
    ]
    return rng.sample(rows, len(rows))


def _generate_merge_requests(rng: Random) -> list[tuple]:
    choice, merges = rng.choice, []
    for _ in range(40):
        emails = [
            _make_email(rng.randint(3, _USERS)) for _ in range(choice([1, 1, 1, 2, 3]))
        ]
        source = choice(
            [",".join(emails)] * 12
            + [", ".join(emails * 2), ",".join(emails * 2), emails[0] + ",", "", None]
        )
        merges.append(
            (
                "user",
                source,
                choice(
                    [
                        _make_email(1),
                        _make_email(2),
                        _make_email(2),
                        _random_dirty_email(rng),
                    ]
                    * 3
                    + [emails[0]]
                ),
            )
        )
    for kind, max_id in (("org", _ORGS), ("event_type", _TYPES)):
        for _ in range(max_id * 3 // 4):
            source = rng.randint(3, max_id + 1)
            target = choice([1, 1, 2, rng.randint(1, max_id + 1)])
            merges.append(
                (kind, _random_id_string(rng, source), _random_id_string(rng, target))
            )
        merges += [
            (kind, choice(_INVALID_IDS), "1"),
            (kind, "1", choice(_INVALID_IDS)),
            (kind, "4", "04"),
            (kind, "999", "999"),
        ]
        merges += [(kind, "11", "12"), (kind, "12", "11"), (kind, "13", "11")]
    request_ids = rng.sample(range(1, 500), len(merges))
    return [
        (n, *request, NOON + timedelta(days=rng.randint(0, 9)))
        for n, request in zip(request_ids, merges)
    ]

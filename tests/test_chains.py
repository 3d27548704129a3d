from datetime import timedelta
from itertools import pairwise
from random import Random

import pytest

from rollbook.plans.merges import chains
from tests.builders import NOON, emails, requests, collect_sorted

SURVIVING_ORG_IDS = (3, 4)


def apply_merges_sequentially(merge_requests):
    deleted, outcomes = {}, []
    for position, (_, request_id, kind, old_ids, new_id) in enumerate(
        sorted(merge_requests)
    ):
        blockers = [
            deleted[kind, n] for n in (*old_ids, new_id) if (kind, n) in deleted
        ]
        outcomes.append(
            (request_id, kind, not blockers, min(blockers)[1] if blockers else None)
        )
        if not blockers:
            deleted |= {
                (kind, n): (position, request_id)
                for n in old_ids
                if kind != "org" or n not in SURVIVING_ORG_IDS
            }
    return sorted(outcomes)


def tangled():
    rng = Random(0)
    for request_id in range(240):
        kind = rng.choice(["user", "org", "event_type"])
        new_id, *old_ids = rng.sample(
            range(1, 60), rng.randint(2, 4) if kind == "user" else 2
        )
        yield rng.randint(0, 40), request_id, kind, old_ids, new_id


def one_long_chain():
    """Return a chain of merge requests in which each target org is the previous request's source org."""
    return [
        (n, n, "org", [old_id], new_id)
        for n, (new_id, old_id) in enumerate(pairwise(range(1, 400)))
    ]


def long_chain_asked_twice():
    return [
        (day, 2 * n + copy, *rest)
        for day, n, *rest in one_long_chain()
        for copy in (0, 1)
    ]


@pytest.mark.parametrize(
    ("make_requests", "turns_in_sequence"),
    [(tangled, 1), (tangled, 40), (one_long_chain, 1), (long_chain_asked_twice, 500)],
)
def test_replay_matches_sequential_execution(
    make_store, make_requests, turns_in_sequence
):
    merge_requests = list(make_requests())
    formatters = {"user": emails, "org": str, "event_type": str}
    tables = make_store(
        users=[
            (n, None, None, None, emails(n), SURVIVING_ORG_IDS[0]) for n in range(400)
        ],
        user_grants=[(None, "role", None, SURVIVING_ORG_IDS[1])],
        orgs=[(n,) for n in range(400)],
        lookups=[(n, "event_type") for n in range(400)],
        merge_requests=[
            *[
                (
                    n,
                    kind,
                    formatters[kind](*old),
                    formatters[kind](new),
                    NOON + timedelta(day),
                )
                for day, n, kind, old, new in merge_requests
            ],
            *requests("org", (5, 5), (5, 999), ("", 5), first_id=-9),
        ],
    ).tables
    assert collect_sorted(
        chains.replay_requests(tables["merge_requests"], tables, turns_in_sequence)
    ) == apply_merges_sequentially(merge_requests)


def test_event_instances_follow_merge_chain_unless_it_reaches_a_cycle(make_store):
    store = make_store(
        orgs=[(n,) for n in range(1, 8)],
        merge_requests=requests("org", (1, 2), (2, 3), (1, 7), (4, 5), (5, 6), (6, 5)),
        event_instances=[(n, n) for n in range(1, 7)],
        lookups=[(1, "series", None, None, 1)],
    )
    result = chains.merge_orgs_through_chains(
        store.tables["merge_requests"], store, commit=True
    )
    assert collect_sorted(result.summary) == [(3, 2, 2, 2, 1, 3)]
    assert collect_sorted(store.tables["event_instances"], "id", "org_id") == [
        (1, 3),
        (2, 3),
        (3, 3),
        (4, 4),
        (5, 5),
        (6, 6),
    ]
    assert collect_sorted(store.tables[chains.HELD_BY_CYCLES]) == [
        (4, 5),
        (5, 6),
        (6, 5),
    ]

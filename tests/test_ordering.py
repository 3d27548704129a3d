from itertools import accumulate
from random import Random

import pytest

from rollbook.operators.ordering import (
    add_row_numbers,
    add_group_row_numbers,
    add_previous_values,
    add_running_offsets,
)
from tests.builders import NO_BROADCAST_CONFIG, make_df, collect_sorted

SCHEMA = "team STRING, place BIGINT, value BIGINT"


@pytest.fixture
def session(own_session):
    return own_session(NO_BROADCAST_CONFIG)


@pytest.fixture
def unordered():
    """Return unsorted rows skewed toward one team, so that it spans several range partitions."""
    rng = Random(0)
    places = rng.sample(range(-(10**15), 10**15), 300)
    return [
        (rng.choice("abhhhhhhz"), place, rng.choice([None] * 12 + [1, 2, 3]))
        for place in places
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_follow_sort_order_regardless_of_partitioning(
    session, unordered, partitions
):
    numbered_df = add_row_numbers(
        make_df(session, SCHEMA, unordered).repartition(partitions),
        ["place"],
        "n",
        start=2**40,
    )
    assert collect_sorted(numbered_df, "n", "place") == list(
        enumerate(sorted(place for _, place, _ in unordered), 2**40)
    )


def test_row_numbers_raise_on_overflow(session, unordered):
    with pytest.raises(OverflowError):
        add_row_numbers(
            make_df(session, SCHEMA, unordered), ["place"], "n", start=2**63 - 10
        )


def test_row_numbers_handle_empty_input(session):
    assert add_row_numbers(make_df(session, SCHEMA, []), ["place"], "n").collect() == []


def test_running_offsets(session, unordered):
    amounts = sorted((place, value or 5) for _, place, value in unordered)
    offsets_df, total = add_running_offsets(
        make_df(session, SCHEMA, unordered).fillna(5), ["place"], "value", "offset"
    )
    assert total == sum(n for _, n in amounts)
    assert [offset for _, offset in collect_sorted(offsets_df, "place", "offset")] == [
        0,
        *accumulate(n for _, n in amounts[:-1]),
    ]


def test_row_numbers_within_groups(session, unordered):
    places_by_team = {
        team: sorted(place for row_team, place, _ in unordered if row_team == team)
        for team in "abhz"
    }
    expected = [
        (team, n, place, len(places))
        for team, places in places_by_team.items()
        for n, place in enumerate(places, 1)
    ]
    numbered_df = add_group_row_numbers(
        make_df(session, SCHEMA, unordered), ["team"], ["place"], "n"
    )
    assert collect_sorted(numbered_df, "team", "n", "place", "group_size") == expected


@pytest.mark.parametrize("block_rows", [1, 4, 1_000])
def test_previous_values_are_forward_filled_across_blocks(
    session, unordered, block_rows
):
    expected, latest_by_team = [], {}
    for team, place, value in sorted(unordered):
        expected.append((team, place, latest_by_team.get(team)))
        latest_by_team[team] = value or latest_by_team.get(team)
    result_df = add_previous_values(
        make_df(session, SCHEMA, unordered), ["team"], ["place"], ["value"], block_rows
    )
    assert collect_sorted(result_df, "team", "place", "previous_value") == expected

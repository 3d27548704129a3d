from functools import cache
from itertools import combinations
from random import Random

import pytest

from rollbook.operators.similarity import find_edit_distance_pairs
from rollbook.plans.matching import queries
from tests.builders import make_df, collect_sorted


@cache
def edits(left, right):
    if not left or not right:
        return len(left + right)
    return min(
        edits(left[1:], right) + 1,
        edits(left, right[1:]) + 1,
        edits(left[1:], right[1:]) + (left[0] != right[0]),
    )


def apply_random_edits(rng, chars, alphabet, num_edits):
    chars = list(chars)
    for _ in range(num_edits):
        position = rng.randint(0, len(chars))
        chars[position : position + rng.randint(0, 1)] = rng.choices(
            alphabet, k=rng.randint(0, 1)
        )
    return chars


@pytest.mark.parametrize("large_group", [0, 10_000], ids=["many pieces", "few pieces"])
def test_edit_distance_join_matches_brute_force(spark, large_group):
    rng, alphabet = Random(0), "abcdeé\N{FIRE} "
    originals = [
        rng.choices(alphabet, k=length)
        for length in (0, 1, 2, 3, 4, 5, 6, 7, 9, 12, 17)
    ]
    texts = [
        "".join(apply_random_edits(rng, text, alphabet, rng.randint(0, 3)))
        for text in originals
        for _ in range(30)
    ]
    rows = [(n, rng.choice([1, 1, 1, 2]), text) for n, text in enumerate(texts)]
    expected = [
        (a, b, edits(text_a, text_b))
        for (a, team_a, text_a), (b, team_b, text_b) in combinations(rows, 2)
        if team_a == team_b
        and abs(len(text_a) - len(text_b)) <= 2
        and edits(text_a, text_b) <= 2
    ]
    pairs_df = find_edit_distance_pairs(
        make_df(spark, "id BIGINT, team BIGINT, text STRING", rows), "team", large_group
    )
    assert collect_sorted(pairs_df, "id_a", "id_b", "distance") == expected

from collections import Counter
from itertools import combinations, product
from random import Random
from statistics import mean

import pytest
from pytest import approx

from rollbook.plans.matching import queries, type_suggestions, user_scores
from tests.builders import requests, collect_sorted


def compute_auc(labeled_scores):
    positives, negatives = (
        [score for label, score in labeled_scores if label is target]
        for target in (True, False)
    )
    return mean((a > b) + (a == b) / 2 for a, b in product(positives, negatives))


@pytest.fixture(scope="module")
def families(make_store):
    """Build families of four accounts, each with one duplicate pair confirmed by a merge request."""
    rng, users, refs = Random(0), [], []
    for family in range(150):
        names = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(3)]
        members = [
            (name, f"{name}{n}.{family}@club.example")
            for n, name in enumerate([names[0][:-1], *names])
        ]
        refs.append((members[0][1], members[1][1]))
        for name, email in rng.sample(members, 4):
            users.append(
                (
                    len(users),
                    None,
                    rng.choice([name, name, None]),
                    rng.choice([f"F{family}", f" f{family}"]),
                    email,
                    1,
                )
            )
    users += [
        (900, None, "a", " ", None, 1),
        (901, None, "a", "", None, 1),
        (902, None, "a", "F0", None, None),
    ]
    return make_store(users=users, merge_requests=requests("user", *refs)).tables


def test_candidate_pairs_are_scored_accurately_without_label_leakage(
    families, tmp_path
):
    users_df = families["users"]
    requests_df = families["merge_requests"]
    scored = collect_sorted(
        user_scores.score_candidate_pairs(
            users_df, requests_df, str(tmp_path / "model")
        )
    )

    assert [row[:2] for row in scored] == [
        pair for n in range(0, 600, 4) for pair in combinations(range(n, n + 4), 2)
    ]
    assert sum(label for _, _, label, _, _ in scored) == 150
    assert (
        compute_auc(
            [(label, score) for _, _, label, held_out, score in scored if held_out]
        )
        > 0.9
    )

    expected_scores = approx([row[-1] for row in scored])
    assert [
        row[-1]
        for row in collect_sorted(
            user_scores.score_with_saved_model(users_df, str(tmp_path / "model"))
        )
    ] == expected_scores
    email_by_id = dict(collect_sorted(users_df, "id", "email"))
    held_out_emails = [
        email_by_id[n]
        for id_a, id_b, label, held_out, _ in scored
        if label and held_out
        for n in (id_a, id_b)
    ]
    rescored_df = user_scores.score_candidate_pairs(
        users_df,
        requests_df.where(~requests_df.old_ref.isin(held_out_emails)),
        str(tmp_path / "blind"),
    )
    assert [row[-1] for row in collect_sorted(rescored_df)] == expected_scores


def test_candidate_pairs_get_default_score_without_training_data(spark, make_store):
    store = make_store(users=[(n, None, None, "Lind", None, 1) for n in (5, 6)])
    assert collect_sorted(queries.score_duplicate_users(spark, store.root)) == [
        (5, 6, False, True, 0.5)
    ]


def test_suggestions_beat_majority_class_baseline_on_held_out_instances(
    spark, data_dir, tmp_path
):
    instances_df, links_df = (
        spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet")
        for name in ("event_instances", "event_type_links")
    )
    suggestions_df = type_suggestions.suggest_types(
        instances_df, links_df, str(tmp_path / "model")
    )

    held_out = collect_sorted(
        suggestions_df.where("held_out AND label IS NOT NULL"),
        "label",
        "suggested_type_id",
    )
    baseline_accuracy = max(Counter(label for label, _ in held_out).values()) / len(
        held_out
    )
    assert (
        mean(label == suggestion for label, suggestion in held_out)
        > baseline_accuracy + 0.2
    )
    saved_model_suggestions_df = type_suggestions.suggest_with_saved_model(
        instances_df, str(tmp_path / "model")
    )
    assert collect_sorted(saved_model_suggestions_df) == collect_sorted(
        suggestions_df, "event_instance_id", "suggested_type_id"
    )


def test_label_requires_exactly_one_frequent_type(spark, make_store):
    backblasts = {1: "hill run", 2: "hill run", 3: "42", 4: "\xa0", 5: "run", 6: None}
    links = [
        (1, "instance", 30),
        (1, "instance", 30),
        (1, "instance", 99),
        (3, "series", 30),
        (77, "instance", 99),
    ]
    links += [(2, "instance", type_id) for type_id in range(30, 38)] + [
        (5, "instance", 31)
    ]
    store = make_store(
        event_instances=[
            {"id": n, "backblast": text} for n, text in backblasts.items()
        ],
        event_type_links=links,
    )
    assert collect_sorted(queries.suggest_event_types(spark, store.root)) == [
        (1, 30, False, 30),
        (2, None, False, 30),
        (3, None, False, 30),
        (5, 31, True, 30),
    ]


def test_falls_back_to_most_frequent_type_when_all_labels_are_held_out(
    spark, make_store
):
    store = make_store(
        event_instances=[{"id": 5, "backblast": "run"}],
        event_type_links=[(5, "instance", 31)],
    )
    assert collect_sorted(queries.suggest_event_types(spark, store.root)) == [
        (5, 31, True, 31)
    ]

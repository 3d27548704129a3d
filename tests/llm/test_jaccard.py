import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from rollbook.llm import jaccard, queries
from rollbook.llm.expected import read_expected_sql
from rollbook.llm.groups import find_connected_components
from rollbook.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from rollbook.llm.prefixes import HASH_BITS, compute_prefix_signatures
from rollbook.operators.graph import connected_components
from tests.builders import (
    NO_BROADCAST_CONFIG,
    assert_same_result,
    make_df,
    collect_sorted,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    whitespace_tokenize,
    make_documents_df,
    connect_corpus_duckdb,
    random_words,
)


def make_shingles(text, width):
    words = whitespace_tokenize(text)
    return frozenset(
        tuple(words[pos : pos + width])
        for pos in range(max(len(words) - width + 1, bool(words)))
    )


def links_of(shingle_sets, threshold):
    pairs = combinations(
        [
            (doc_id, shingles)
            for doc_id, shingles in enumerate(shingle_sets)
            if shingles
        ],
        2,
    )
    similarities = (
        (a, b, Fraction(len(set_a & set_b), len(set_a | set_b)))
        for (a, set_a), (b, set_b) in pairs
    )
    return [
        (a, b, float(similarity))
        for a, b, similarity in similarities
        if similarity >= Fraction(str(threshold))
    ]


def lowest_reachable(node_ids, edges):
    component_ids = {node: node for node in node_ids}
    while any(component_ids[a] != component_ids[b] for a, b, *_ in edges):
        for a, b, *_ in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def generate_near_duplicates(seed):
    """Generate texts derived from one another by small edits, so that many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    passage = random_words(rng, 40)
    texts = [random_words(rng, length) for length in (4, 9, 30, 70, 130, 260)]
    texts += [passage + random_words(rng, rng.randrange(12)) for _ in range(50)]
    texts += [random_words(rng, rng.randrange(5, 60), vocabulary=2) for _ in range(50)]
    parents = texts[:7]
    for _ in range(200):
        child, pos = list(parent := rng.choice(parents)), rng.randrange(len(parent))
        child[pos : pos + rng.randrange(3)] = random_words(rng, rng.randrange(1, 3))
        parents.append(child)
    texts += parents
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def generate_templated_pages(count):
    """Return 300-word pages that differ only in 12 slots of ten possible values, along with each page's slot values."""
    slots = np.random.default_rng(0).integers(10, size=(count, 12))
    pages = [
        [
            f"w{pos}v{values[pos // 24]}" if pos % 24 == 12 else f"w{pos}"
            for pos in range(300)
        ]
        for values in slots
    ]
    return [" ".join(page) for page in pages], slots


@settings(max_examples=400)
@given(
    st.integers(1, 300),
    st.sampled_from(["0.3", "0.5", "0.8", "0.9", "1"]),
    st.integers(0, 10**6),
)
def test_sets_at_threshold_share_signature_within_overlap_bounds(
    overlap, threshold, seed
):
    rng, threshold = random.Random(seed), Fraction(threshold)
    levels = rng.sample([1, 4, 5, 9, 10, 20], rng.randrange(1, 4))
    num_unshared = int(overlap / threshold) - overlap
    tokens = [
        rng.choice(levels) << HASH_BITS | rng.getrandbits(HASH_BITS)
        for _ in range(overlap + num_unshared)
    ]
    if rng.random() < 0.5:
        tokens.sort(reverse=True)
    split_idx = overlap + rng.randint(0, num_unshared)
    token_sets = sorted(tokens[:split_idx]), sorted(
        tokens[:overlap] + tokens[split_idx:]
    )
    signatures_a, signatures_b = (
        compute_prefix_signatures(token_set, len(token_set), threshold)
        for token_set in token_sets
    )
    assert any(
        len(token_sets[0]) - signatures_a[key]
        >= overlap
        <= len(token_sets[1]) - signatures_b[key]
        for key in signatures_a.keys() & signatures_b.keys()
    )


@settings(max_examples=600)
@given(
    st.integers(1, 60),
    st.sampled_from(["0.3", "0.5", "0.8", "0.9", "1"]),
    st.integers(0, 10**6),
)
def test_sets_of_token_blocks_share_signature_within_overlap_bounds(
    num_blocks, threshold, seed
):
    rng, threshold = random.Random(seed), Fraction(threshold)
    levels = rng.sample([1, 4, 5, 7, 8, 20], rng.randrange(1, 4))
    lengths = rng.sample([1, 3, 5, 40], rng.randrange(1, 4))

    def make_block(max_length, allowed_levels):
        return [
            rng.choice(allowed_levels) << HASH_BITS | rng.getrandbits(HASH_BITS)
        ] * min(max_length, rng.choice(lengths))

    shared_tokens = [
        token for _ in range(num_blocks) for token in make_block(40, levels)
    ]
    token_sets = (list(shared_tokens), list(shared_tokens))
    num_unshared = int(len(shared_tokens) / threshold) - len(shared_tokens)
    while num_unshared:
        block = make_block(num_unshared, [min(levels)])
        rng.choice(token_sets).extend(block)
        num_unshared -= len(block)
    signatures_a, signatures_b = (
        compute_prefix_signatures(sorted(token_set), len(token_set), threshold)
        for token_set in token_sets
    )
    assert any(
        min(
            len(token_sets[0]) - signatures_a[key],
            len(token_sets[1]) - signatures_b[key],
        )
        >= len(shared_tokens)
        for key in signatures_a.keys() & signatures_b
    )


def test_rare_block_produces_single_signature():
    rare_token = 1 << HASH_BITS | 12_345
    assert compute_prefix_signatures([rare_token] * 990, 1_000, Fraction(9, 10)) == {
        rare_token: 10
    }


def test_templated_pages_produce_few_candidate_pairs_without_false_negatives(
    spark, monkeypatch
):
    (pages, slots), candidate_counts = generate_templated_pages(4_000), []

    def pairs_spy(
        index, sketches_df, original=jaccard._PrefixIndex.pairs_between_groups
    ):
        pairs_per_signature = sketches_df.groupBy("signature").agg(
            expr("count_if(NOT in_main) * count(*) AS pairs")
        )
        candidate_counts.append(pairs_per_signature.agg(F.sum("pairs")).first()[0])
        return original(index, sketches_df)

    monkeypatch.setattr(jaccard._PrefixIndex, "pairs_between_groups", pairs_spy)
    groups = find_near_duplicate_groups(
        make_documents_df(spark, pages), words=3, threshold=0.9
    )

    # Each differing slot changes 3 of a page's 298 shingles: Jaccard is 283 / 313 for five slots and 280 / 316 for six.
    edges = [
        (a, int(b))
        for a, page_slots in enumerate(slots)
        for b in np.flatnonzero((slots[:a] != page_slots).sum(axis=1) <= 5)
    ]
    assert collect_sorted(groups, "doc_id", "component_id") == sorted(
        lowest_reachable(range(len(pages)), edges).items()
    )
    assert len(edges) > 200 and 0 < sum(candidate_counts) < 1_000_000


def test_frequent_tokens_produce_only_a_linear_number_of_composite_signatures():
    rng = random.Random(0)
    tokens = sorted(12 << HASH_BITS | rng.getrandbits(HASH_BITS) for _ in range(20_000))
    signatures = compute_prefix_signatures(tokens, len(tokens), Fraction(9, 10))
    assert not signatures.keys() & set(tokens)
    assert len(signatures) < len(tokens)


@pytest.mark.parametrize(
    "words, threshold, overrides", [(3, 0.9, {}), (5, 0.8, NO_BROADCAST_CONFIG)]
)
def test_groups_match_brute_force(own_session, words, threshold, overrides):
    texts = (
        generate_near_duplicates(seed=words)
        + EDGE_CASE_TEXTS
        + ["Twice  THE\tsame", "one two", "ONE two", "one"]
    )
    shingle_sets = [make_shingles(text, words) for text in texts]
    component_ids = lowest_reachable(
        range(len(shingle_sets)), links_of(shingle_sets, threshold)
    )
    expected = [
        (
            n,
            len(shingles),
            component_ids[n],
            shingle_sets.index(shingles) if shingles else n,
        )
        for n, shingles in enumerate(shingle_sets)
    ]
    assert (
        collect_sorted(
            find_near_duplicate_groups(
                make_documents_df(own_session(overrides), texts), words, threshold
            )
        )
        == expected
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = generate_near_duplicates(seed=1)
    shingle_sets = [make_shingles(text, 2) for text in texts]
    similar_pairs, members = find_similar_pairs(
        make_documents_df(spark, texts), words=2, threshold=0.7
    )
    assert collect_sorted(members) == [
        (n, len(shingles), shingle_sets.index(shingles))
        for n, shingles in enumerate(shingle_sets)
    ]
    assert collect_sorted(similar_pairs) == links_of(
        [
            shingles if shingle_sets.index(shingles) == n else None
            for n, shingles in enumerate(shingle_sets)
        ],
        0.7,
    )


def test_large_groups_scale_linearly_when_non_members_anchor_all_signatures(
    spark, monkeypatch
):
    rng, verified_counts = random.Random(0), []

    def verify_spy(index, pairs, original=jaccard._PrefixIndex.verified):
        verified_counts.append(pairs.select("id_a", "id_b").distinct().count())
        return original(index, pairs)

    monkeypatch.setattr(jaccard._PrefixIndex, "verified", verify_spy)
    body = [f"w{n}" for n in range(80)]
    near_duplicates = [" ".join([*body, f"end{n}"]) for n in range(1_500)]
    exact_duplicates = ["the very same text"] * 1_500
    fragments = [" ".join(rng.sample(body, 68)) for _ in range(40)]
    component_ids = lowest_reachable(
        range(40), links_of([make_shingles(text, 1) for text in fragments], 0.9)
    )

    groups = find_near_duplicate_groups(
        make_documents_df(spark, fragments + near_duplicates + exact_duplicates),
        words=1,
        threshold=0.9,
    )

    expected = [*component_ids.values(), *[40] * 1_500, *[1_540] * 1_500]
    assert collect_sorted(groups, "doc_id", "component_id") == list(enumerate(expected))
    assert verified_counts[0] < 1_499 < sum(verified_counts) < 6_000


@pytest.mark.parametrize("overrides", [{}, NO_BROADCAST_CONFIG])
def test_keeps_one_row_per_group_and_preserves_columns(own_session, overrides):
    spark = own_session(overrides)
    input_rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  b"),
        (3, None),
        (4, None),
        (None, "a b"),
        (5, "c"),
        (5, "d"),
    ]
    conflicting_columns = {
        name: lit(name)
        for name in ["id", "text_hash", "component_id", "size", "document", "_salt"]
    }
    deduplicated_rows = collect_sorted(
        drop_near_duplicates(
            make_df(spark, "doc_id BIGINT, text STRING", input_rows).withColumns(
                conflicting_columns
            )
        )
    )
    assert [row[0] for row in deduplicated_rows] == [None, 1, 3, 4, 5]
    assert {row[2:] for row in deduplicated_rows} == {tuple(conflicting_columns)}


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted(find_near_duplicate_groups(make_documents_df(spark, []))) == []
    )


def test_merges_components_that_span_tasks(spark):
    rng = random.Random(0)
    edges = list({tuple(rng.sample(range(300), 2)) for _ in range(200)})
    component_ids = lowest_reachable({node for edge in edges for node in edge}, edges)
    assert collect_sorted(
        find_connected_components(
            make_df(spark, "a BIGINT, b BIGINT", edges), links_per_task=70
        )
    ) == sorted(component_ids.items())


def test_query_matches_reference_sql(spark, data_dir):
    result = queries.jaccard_components(spark, str(data_dir / "sf0.01"))
    expected = connect_corpus_duckdb(data_dir / "sf0.01").sql(
        read_expected_sql("jaccard_components")
    )
    assert_same_result(result.columns, result.collect(), expected)


def test_small_graph_is_contracted_in_multiple_tasks_then_merged(spark, monkeypatch):
    cross_task_edge_counts = []

    def connected_components_spy(edges):
        cross_task_edge_counts.append(edges.where("a <> b").count())
        return connected_components(edges)

    monkeypatch.setattr(
        "rollbook.llm.groups.connected_components", connected_components_spy
    )
    chain_edges = spark.range(40, numPartitions=1).selectExpr("id AS a", "id + 1 AS b")
    assert collect_sorted(find_connected_components(chain_edges)) == [
        (node, 0) for node in range(41)
    ]
    assert len(cross_task_edge_counts) == 1 and cross_task_edge_counts[0] > 0

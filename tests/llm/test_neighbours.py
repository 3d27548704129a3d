import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from rollbook.llm import queries
from rollbook.llm.neighbours import find_nearest_neighbours
from rollbook.llm.projected_index import (
    ProjectedIndex,
    Projection,
    KdTreeRouter,
    chi_square_quantile,
)
from tests.builders import collect_sorted
from tests.llm.corpus import read_table_rows

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def brute_force_knn(vectors, query_ids, k):
    for query_id in query_ids:
        dot_products = {
            vec_id: np.cumsum(np.multiply(vectors[query_id], vector))[-1]
            for vec_id, vector in vectors.items()
        }
        nearest = sorted(
            (-score, vec_id)
            for vec_id, score in dot_products.items()
            if vec_id != query_id
        )[:k]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(nearest, 1)
        )


def recall(actual, expected):
    ground_truth = {(row[0], *row[2:]) for row in expected}
    return len(ground_truth & {(row[0], *row[2:]) for row in actual}) / len(
        ground_truth
    )


@pytest.mark.parametrize(
    "probability, degrees, quantile",
    [(0.95, 2, 5.992), (0.99, 8, 20.091), (0.5, 6, 5.349)],
)
def test_chi_square_quantiles_match_reference_values(probability, degrees, quantile):
    assert chi_square_quantile(probability, degrees) == quantile


def test_search_terminates_early_on_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((100, 48)).repeat(
        200, axis=0
    ) + 0.1 * rng.standard_normal((20_000, 48))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = np.arange(len(vectors))
    index = ProjectedIndex(ids, vectors, k=10, projections=8, confidence=0.99, seed=0)
    actual = set(zip(*index.search(ids[::100], vectors[::100], skip_own=False)[:2]))
    expected = {
        (query_id, neighbour_id)
        for query_id in ids[::100]
        for neighbour_id in np.argsort(vectors @ vectors[query_id])[-10:]
    }
    assert len(actual & expected) >= 0.99 * len(expected)
    assert index.verified < 0.1 * len(vectors) * 200


@pytest.mark.parametrize("scale", [2.0**600, 2.0**-600])
def test_search_is_unaffected_when_squared_components_overflow_or_underflow(scale):
    vectors = np.random.default_rng(2).standard_normal((400, 6))
    ids = np.arange(400)
    index = ProjectedIndex(
        ids, vectors * scale, k=5, projections=8, confidence=0.99, seed=0
    )
    actual = zip(*index.search(ids[:10], vectors[:10] / scale, skip_own=True))
    expected = brute_force_knn(dict(enumerate(vectors)), range(10), k=5)
    assert list(actual) == [
        (query_id, neighbour_id, score) for query_id, _, neighbour_id, score in expected
    ]


def test_matches_brute_force_with_varying_norms_and_ties_across_shards(spark):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((900, 12)) * rng.lognormal(size=(900, 1))
    matrix[::3] = 5 * matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    df = spark.createDataFrame(list(vectors.items()), VECTORS_SCHEMA)
    actual = collect_sorted(
        find_nearest_neighbours(
            df, df.where("vec_id % 20 = 0"), k=7, part_components=64 * 300
        )
    )
    assert actual == list(brute_force_knn(vectors, range(0, 900, 20), k=7))


def generate_clustered_vectors(n_clusters):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((n_clusters, 32)).repeat(40, axis=0)
    vectors += 0.02 * rng.standard_normal(vectors.shape)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_cells_probed_per_query_barely_increase_when_clustered_data_doubles():
    probe_counts = []
    for depth in (5, 6):
        vectors = generate_clustered_vectors(10 << depth)
        router = KdTreeRouter(vectors[::7], Projection(32, 1.0, 8, 0.99, 0), depth)
        query_vectors = vectors[::20]
        tenth_best_scores = np.partition(query_vectors @ vectors.T, -10)[:, -10]
        probe_counts.append(
            len(router.within_reach(query_vectors, tenth_best_scores)[0])
        )
        assert probe_counts[-1] < 0.1 * router.cells * len(query_vectors)
        assert (
            len(router.within_reach(query_vectors[:1], np.array([-np.inf]))[1])
            == router.cells
        )
    assert probe_counts[1] <= 2.5 * probe_counts[0]


@pytest.mark.parametrize("sample_components", [10**6, 64 * 40])
def test_routed_queries_maintain_recall_when_sampling_leaves_oversized_cells(
    spark, sample_components
):
    vectors = dict(enumerate(generate_clustered_vectors(50).tolist()))
    df = spark.createDataFrame(
        [*vectors.items(), (-100, [1.0]), (-1, [2.0])], VECTORS_SCHEMA
    )
    limits = {"part_components": 64 * 150, "sample_components": sample_components}
    one_dim_match, *actual = collect_sorted(
        find_nearest_neighbours(df, df.where("vec_id % 100 = 0"), k=10, **limits)
    )
    assert one_dim_match == (-100, 1, -1, 2) and len(actual) == 200
    assert (
        recall(actual, list(brute_force_knn(vectors, range(0, 2_000, 100), k=10)))
        >= 0.99
    )


def test_ignores_invalid_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [-2.0, 1.0]),
        (1, [-2.0, 1.0]),
        (2, [3.0, 1.0]),
        (3, [1.0] * 3),
        (None, [9.0, 9.0]),
    ]
    df = spark.createDataFrame([*rows, *enumerate(invalid_vectors, 10)], VECTORS_SCHEMA)
    df = df.withColumns({name: lit("clash") for name in ["score", "cell", "rank"]})
    expected = [
        (0, 1, 2, 3),
        (0, 2, 1, -2),
        (1, 1, 0, -2),
        (1, 2, 2, -5),
        (2, 1, 0, 3),
        (2, 2, 1, -5),
    ]
    assert collect_sorted(find_nearest_neighbours(df, df)) == expected


def test_handles_empty_and_single_row_tables(spark):
    single_row_df = spark.createDataFrame([(1, [2.0])], VECTORS_SCHEMA)
    empty_df = spark.createDataFrame([], VECTORS_SCHEMA)
    assert (
        collect_sorted(find_nearest_neighbours(single_row_df, empty_df))
        == collect_sorted(find_nearest_neighbours(empty_df, single_row_df))
        == []
    )
    assert collect_sorted(
        find_nearest_neighbours(single_row_df, single_row_df, skip_own=False)
    ) == [(1, 1, 1, 4)]


def test_query_has_high_recall_and_exact_scores(spark, data_dir):
    vectors = {
        row["vec_id"]: np.array(row["embedding"])
        for row in read_table_rows(data_dir / "sf0.1", "embeddings")
    }
    expected = list(
        brute_force_knn(
            vectors, sorted(vec_id for vec_id in vectors if vec_id % 20 == 0), k=20
        )
    )
    actual = collect_sorted(
        queries.embedding_neighbours(spark, str(data_dir / "sf0.1"))
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.99

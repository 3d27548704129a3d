from itertools import combinations

import pytest
from pyspark.sql.functions import col, expr

from rollbook.operators.joins import lookup_join, lookup_join_all, self_join_pairs
from tests.builders import (
    NO_BROADCAST_CONFIG,
    make_df,
    largest_partition_share,
    collect_sorted,
)


@pytest.fixture
def shuffling(own_session):
    return own_session(NO_BROADCAST_CONFIG)


def make_skewed_df(session):
    """Return a skewed DataFrame in which half of the rows have key 1 and a quarter have a null key."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 1 WHEN id % 4 = 1 THEN NULL ELSE id END AS key"
    )
    return session.range(4_000, numPartitions=16).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salting_does_not_change_the_result(shuffling, how):
    lookup_df = make_df(
        shuffling,
        "key INT, label STRING",
        [(1, "hot"), (1, "again"), (3, "cold"), (None, "no key")],
    )
    joined_df = lookup_join(make_skewed_df(shuffling), lookup_df, "key", how)
    assert joined_df.columns[:2] == ["id", "key"]
    assert collect_sorted(joined_df) == collect_sorted(
        make_skewed_df(shuffling).join(lookup_df, "key", how), *joined_df.columns
    )


def test_salting_distributes_hot_keys_with_duplicate_rows(shuffling):
    duplicates_df = make_skewed_df(shuffling).select("key")
    lookup_df = shuffling.range(100).selectExpr("id AS key", "-id AS label")
    assert largest_partition_share(duplicates_df.join(lookup_df, "key", "left")) >= 0.5
    assert largest_partition_share(lookup_join(duplicates_df, lookup_df, "key")) < 0.3


def test_lookup_join_all_reduces_skew_for_each_join_key(shuffling):
    fact_df = make_skewed_df(shuffling).withColumn(
        "team", expr("IF(id % 3 = 0, id, 77)")
    )
    labels_df = make_df(
        shuffling,
        "key INT, label STRING",
        [(1, "hot"), (3, "cold"), (3, "again"), (None, "no key")],
    )
    teams_df = shuffling.range(100).selectExpr("id AS team", "-id AS rating")
    joined_df = lookup_join_all(fact_df, {("key",): labels_df, ("team",): teams_df})
    unsalted_df = fact_df.join(labels_df, "key", "left").join(teams_df, "team", "left")
    assert joined_df.columns == ["id", "key", "team", "label", "rating"]
    assert collect_sorted(joined_df) == collect_sorted(unsalted_df, *joined_df.columns)
    assert (
        largest_partition_share(joined_df)
        < 0.35
        < 0.6
        < largest_partition_share(unsalted_df)
    )


def test_small_lookup_table_is_broadcast(spark):
    joined_df = lookup_join(
        make_skewed_df(spark), spark.range(5).selectExpr("id AS key"), "key"
    )
    assert (
        "BroadcastHashJoin" in joined_df._jdf.queryExecution().executedPlan().toString()
    )


def test_lookup_join_handles_empty_input(shuffling):
    assert (
        lookup_join(
            make_skewed_df(shuffling).where("id < 0"),
            shuffling.range(5).toDF("key"),
            "key",
        ).count()
        == 0
    )


def test_self_join_emits_unique_pairs_and_splits_large_groups_across_partitions(spark):
    members = [(n, "large") for n in range(60)] + [
        (60, "two"),
        (61, "two"),
        (62, "alone"),
        (63, None),
        (64, None),
    ]
    pairs_df = self_join_pairs(
        make_df(spark, "id BIGINT, team STRING", members), ["team"], "id", tile_rows=7
    )
    assert collect_sorted(pairs_df, "id_a", "id_b") == [
        *combinations(range(60), 2),
        (60, 61),
    ]
    assert largest_partition_share(pairs_df.where(col("team") == "large")) < 0.35

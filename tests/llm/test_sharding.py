import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from rollbook.llm import queries
from rollbook.llm.sharding import assign_shards, jump_hash, write_shards
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, read_table_rows

KEYS = np.random.default_rng(0).integers(0, 2**64, 40_000, np.uint64)


def assert_contiguous_slots(assignments):
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(
    "key, shards, shard",
    [(1, 1, 0), (42, 57, 43), (0xDEAD10CC, 666, 361), (256, 1024, 520)],
)
def test_jump_hash_matches_known_test_vectors(key, shards, shard):
    assert jump_hash(np.array([key], np.uint64), shards).tolist() == [shard]


@pytest.mark.parametrize("shards", [1, 16, 17, 1_000])
def test_vectorized_jump_hash_matches_scalar_reference(shards):
    def scalar_jump_hash(key):
        bucket = next_bucket = 0
        while next_bucket < shards:
            bucket = next_bucket
            key = (key * 2862933555777941757 + 1) % 2**64
            next_bucket = int((bucket + 1) * (2**31 / ((key >> 33) + 1)))
        return bucket

    assert jump_hash(KEYS[:5_000], shards).tolist() == list(
        map(scalar_jump_hash, KEYS[:5_000].tolist())
    )


@pytest.mark.parametrize("shards", [1, 2, 16, 40])
def test_adding_shard_rebalances_by_moving_keys_only_to_new_shard(shards):
    before = jump_hash(KEYS, shards)
    after = jump_hash(KEYS, shards + 1)
    assert (after[before != after] == shards).all()
    assert np.bincount(after) == pytest.approx(len(KEYS) / (shards + 1), rel=0.12)


def test_shard_assignment_is_independent_of_key_type(spark):
    keys_df = spark.range(200).selectExpr(
        "id", "CAST(id AS INT) AS narrow", "CAST(id AS STRING) AS spelled"
    )
    assert (
        len(
            {
                tuple(collect_sorted(assign_shards(keys_df, 7, key), "id", "shard"))
                for key in keys_df.columns
            }
        )
        == 1
    )


def test_assignment_of_edge_case_and_duplicate_rows_is_independent_of_partitioning(
    spark, tmp_path
):
    null_id_df = make_df(
        spark, "doc_id BIGINT, text STRING", [(None, "no id"), (None, None)]
    )
    docs = (
        make_documents_df(spark, EDGE_CASE_TEXTS)
        .union(null_id_df)
        .withColumns({"slot": lit("old"), "shard": lit(0.5)})
    )
    docs = docs.union(docs)
    first, second = (
        write_shards(
            docs.repartition(n_partitions), str(tmp_path / str(n_partitions)), 3
        )
        for n_partitions in (1, 5)
    )
    assert collect_sorted(first, "doc_id", "text") == collect_sorted(
        docs, "doc_id", "text"
    )
    assert collect_sorted(first) == collect_sorted(second)
    assert_contiguous_slots(collect_sorted(first, "shard", "slot"))


def test_skewed_key_is_written_by_multiple_tasks(spark, tmp_path):
    docs = spark.range(3_000).selectExpr(
        "IF(id % 10 = 0, id, -1) AS source", "CAST(id AS STRING) AS text"
    )
    written_df = write_shards(docs, str(tmp_path / "shards"), 2, key="source")
    assert_contiguous_slots(collect_sorted(written_df, "shard", "slot"))
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob("shards/shard=*/part-*")
        )
        < 900
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        collect_sorted(
            write_shards(make_documents_df(spark, []), str(tmp_path / "shards"), 4)
        )
        == []
    )


def test_query_assigns_every_document_to_a_shard(spark, data_dir):
    result = queries.document_shards(spark, str(data_dir / "sf0.01")).collect()
    text_by_id = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(data_dir / "sf0.01")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "key")
        for doc_id, text in sorted(text_by_id.items())
    ]
    assert sorted(row[:4] for row in result) == expected
    assert sorted(Counter(row.shard for row in result)) == list(range(16))
    assert {row.grown_shard for row in result if row.grown_shard != row.shard} == {16}
    assert_contiguous_slots((row.shard, row.slot) for row in result)

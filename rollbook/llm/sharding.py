"""Sharding with jump consistent hashing (Lamping and Veach, 2014).

A key's shard depends only on the key and the number of shards. When a shard is added, each row either stays in place or
moves to the new shard, and only that shard's proportional share of the rows moves.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrow_udf, col, get, pmod, row_number, xxhash64

from rollbook.operators.frames import nested_literal
from rollbook.session import get_shuffle_partitions
from rollbook.shipping import ship_library

# The multiplier of the linear congruential generator in the published algorithm.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each unsigned 64-bit key: the last value below ``num_shards`` in its seeded jump sequence."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_idx, states = np.arange(len(keys)), keys
    while len(active_idx):
        states = states * _MULTIPLIER + np.uint64(1)
        targets = (
            (shard_ids[active_idx] + 1.0) * (2.0**31 / ((states >> 33) + 1))
        ).astype(np.int64)
        in_range = targets < num_shards
        active_idx = active_idx[in_range]
        states = states[in_range]
        shard_ids[active_idx] = targets[in_range]
    return shard_ids


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", name: str = "shard"
) -> DataFrame:
    """Add each row's shard as column ``name``. Keys of any type are hashed as strings, and null is a valid key."""
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    ship_library(df.sparkSession)

    @arrow_udf("INT")
    def shard_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), num_shards))

    return df.withColumn(name, shard_udf(xxhash64(col(key).cast("string"))))


def write_shards(
    df: DataFrame,
    folder: str,
    num_shards: int,
    key: str = "doc_id",
    tiebreakers: Sequence[str] = ("text",),
) -> DataFrame:
    """Write ``df`` to ``shard=<n>`` partitions in a new folder and return the written rows with ``shard`` and ``slot``.

    Slots start at 0 in each shard and follow a deterministic pseudo-random order based on ``key`` and ``tiebreakers``.
    Each shard is split into buckets that are counted first, then numbered and written by one task each, so even a hot
    key is spread across tasks. The input is read twice and must be identical both times.

    Duplicate rows each get their own slot, and empty input produces an empty folder. Existing ``shard`` and ``slot``
    columns are replaced. Null, empty and very long texts are written unchanged.
    """
    spark = df.sparkSession
    buckets_per_shard = -(-get_shuffle_partitions(spark) // num_shards)
    sort_hash = xxhash64(key, *tiebreakers)
    # ``slot`` holds the bucket until the rows are numbered, since any other name could collide with an input column.
    bucket = (
        col("shard") * buckets_per_shard + pmod(sort_hash, buckets_per_shard)
    ).cast("int")
    bucketed = assign_shards(df, num_shards, key).withColumn("slot", bucket)

    sizes = np.zeros((num_shards, buckets_per_shard), np.int64)
    for bucket_id, size in bucketed.groupBy("slot").count().collect():
        sizes.flat[bucket_id] = size
    bucket_offsets = nested_literal(
        (sizes.cumsum(axis=1) - sizes).ravel().tolist(), "ARRAY<BIGINT>"
    )
    index_in_bucket = (
        row_number().over(
            Window.partitionBy("slot").orderBy(sort_hash, key, *tiebreakers)
        )
        - 1
    )
    numbered = bucketed.repartitionById(sizes.size, "slot").withColumn(
        "slot", get(bucket_offsets, "slot") + index_in_bucket
    )
    numbered.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
    return spark.read.schema(numbered.schema).parquet(folder)

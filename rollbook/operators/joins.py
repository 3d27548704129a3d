"""Skew-resistant joins for data in which a single key holds a large share of all rows."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    element_at,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from rollbook.operators.bloom import might_contain
from rollbook.operators.frames import nested_literal, union_all
from rollbook.scratch import materialize
from rollbook.session import get_shuffle_partitions

# Approximate input bytes sampled to detect hot keys. The sample affects only partitioning, never the join result.
_SAMPLE_BYTES = 2 << 20
_MIN_SAMPLE_FRACTION = 1e-5
# Keys beyond this many hold under 0.1% of the rows each, which Spark's adaptive skew join handles.
_MAX_SALTED_KEYS = 1_000
# Approximate number of rows from each side in one tile of a tiled join.
TILE_ROWS = 1_000
# A stream cannot be sampled in advance, so every key is salted across this many partitions.
_STREAM_FAN_OUT = 32

# Recently sampled fan-outs, keyed by the query plan's semantic hash and the shuffle partition count.
_fan_out_cache: dict[tuple[int, int], dict[int, int]] = {}
_FAN_OUT_CACHE_SIZE = 256


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    row_count: str | None = None,
) -> DataFrame:
    """Join a large DataFrame to a lookup table with few rows per key (``left``, ``inner``, ``semi`` or ``anti``).

    If either side is within the session's broadcast threshold, this is a plain join that Spark broadcasts. A derived
    lookup table that might exceed the threshold is materialized to get its actual size. If it is too large, each hot
    key is salted across several partitions and its lookup rows are replicated to all of them.

    Hot keys are detected by sampling ``df``, once per table and key, unless ``row_count`` names a lookup column with
    precomputed counts. The columns of ``df`` keep their order, followed by the remaining lookup columns.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how in ("semi", "anti"):
        lookup_df = lookup_df.select(*keys, *filter(None, [row_count]))
    lookup_df, needs_shuffle = _plan_lookup_join(
        df, lookup_df, read_twice=bool(row_count)
    )
    fan_out = None
    if needs_shuffle and df.isStreaming:
        fan_out = lit(min(_STREAM_FAN_OUT, get_shuffle_partitions(df.sparkSession)))
    elif needs_shuffle and row_count:
        fan_out = _fan_out_column(
            keys, _compute_fan_outs(lookup_df.select(_key_hash(keys), row_count))
        )
    elif needs_shuffle:
        fan_out = _fan_out_column(keys, _sample_fan_outs(df, keys))
    return _salted_join(df, lookup_df, keys, how, fan_out, spark_partition_id())


def sparse_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    row_count: str | None = None,
) -> DataFrame:
    """Run a ``lookup_join`` optimized for cases where only a small share of the rows match.

    If the lookup table is too large to broadcast, ``df`` is prefiltered with a Bloom filter of the lookup keys, so
    rows that cannot match are never shuffled. ``df`` may be read twice and should be cheap to compute.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how in ("semi", "anti"):
        lookup_df = lookup_df.select(*keys, *filter(None, [row_count]))
    lookup_df, needs_shuffle = _plan_lookup_join(df, lookup_df, read_twice=True)
    # The Bloom filter needs matching key types, because equal values of different types hash differently.
    if (
        not needs_shuffle
        or df.isStreaming
        or df.select(*keys).dtypes != lookup_df.select(*keys).dtypes
    ):
        return lookup_join(df, lookup_df, keys, how, row_count)
    might_match = might_contain(lookup_df.select(*keys))
    joined = lookup_join(df.where(might_match), lookup_df, keys, how, row_count)
    return (
        joined
        if how in ("inner", "semi")
        else union_all([joined, df.where(~might_match)])
    )


def lookup_join_all(
    df: DataFrame, lookups: Mapping[tuple[str, ...], DataFrame]
) -> DataFrame:
    """Left-join several lookup tables, given as a mapping of join keys to table. Does not support streaming.

    ``df`` must already contain all the join keys. A single sample then detects the hot keys for every join, and no
    intermediate result has to be materialized.
    """
    join_plans = {
        keys: _plan_lookup_join(df, lookup_df) for keys, lookup_df in lookups.items()
    }
    shuffle_key_sets = [
        keys for keys, (_, needs_shuffle) in join_plans.items() if needs_shuffle
    ]
    fan_outs = _sample_fan_outs(df, *shuffle_key_sets) if shuffle_key_sets else {}
    joined = df.withColumn("_origin", spark_partition_id()) if fan_outs else df
    for keys, (lookup_df, needs_shuffle) in join_plans.items():
        fan_out = _fan_out_column(keys, fan_outs) if needs_shuffle else None
        joined = _salted_join(
            joined, lookup_df, list(keys), "left", fan_out, col("_origin")
        )
    return joined.drop("_origin")


def reusable_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a ``lookup_join`` for repeated reads: a shuffle join is materialized, a broadcast join is recomputed."""
    lookup_df, needs_shuffle = _plan_lookup_join(df, lookup_df)
    joined = lookup_join(df, lookup_df, on, how)
    return materialize(joined) if needs_shuffle else joined


def narrowed(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop nearly all rows that have no match in ``keys_df``, whose column names must exist in ``df``.

    Rows are dropped at the scan, so a downstream aggregation or exact join shuffles in proportion to the keys rather
    than to the table. Keys within the broadcast threshold are broadcast, and larger sets use a Bloom filter. That
    filter reads an intermediate result, so the output must be consumed before the enclosing ``scratch_scope`` ends.
    """
    keys = keys_df.select(
        [
            col(name).try_cast(df.schema[name].dataType).alias(name)
            for name in keys_df.columns
        ]
    )
    if not _fits_broadcast(keys):
        if not has_large_input(df):
            return df
        keys = materialize(keys.distinct())
    if _fits_broadcast(keys):
        return df.join(keys, keys.columns, "semi").select(
            [f"`{name}`" for name in df.columns]
        )
    return df.where(might_contain(keys))


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    id_cols: tuple[str, str],
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Inner-join on keys that may have many rows on both sides. ``id_cols`` names each side's row id column.

    The rows of a hot key are hashed into buckets on each side, and each pair of buckets (a tile) is joined separately,
    which spreads that key's output across many tasks. Both sides are read twice and should be cheap to compute.
    """
    keys = list(on)
    tagged_keys = left.select(*keys, lit(True).alias("_left")).union(
        right.select(*keys, lit(False))
    )
    bucket_counts = materialize(
        tagged_keys.groupBy(*keys)
        .agg(
            expr(f"ceil(count_if(_left) / {tile_rows}) AS _across"),
            expr(f"ceil(count_if(NOT _left) / {tile_rows}) AS _down"),
        )
        .where("_across * _down > 1")
    )
    tile_keys = [*keys, "_across", "_down"]
    num_tasks = _task_count(tagged_keys)

    def assign_tiles(
        df: DataFrame, id_col: str, bucket_col: str, replica_col: str
    ) -> DataFrame:
        replicated = (
            lookup_join(df, bucket_counts, keys)
            .withColumn(
                bucket_col, expr(f"pmod(xxhash64({id_col}), coalesce({bucket_col}, 1))")
            )
            .withColumn(
                replica_col,
                expr(f"explode(sequence(0, coalesce({replica_col}, 1) - 1))"),
            )
        )
        return replicated.repartition(num_tasks, *tile_keys)

    # Force a sort-merge join: Spark's size estimate ignores the replicated rows, so it must not choose a broadcast.
    right_tiles = assign_tiles(right, id_cols[1], "_down", "_across").hint("merge")
    return (
        assign_tiles(left, id_cols[0], "_across", "_down")
        .join(right_tiles, tile_keys)
        .drop("_across", "_down")
    )


def self_join_pairs(
    df: DataFrame, keys: Sequence[str], id_col: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return all row pairs with equal ``keys``, lower ``id_col`` first. Non-key columns end in ``_a`` and ``_b``."""
    id_cols = (f"{id_col}_a", f"{id_col}_b")
    joined = tiled_join(
        add_column_suffix(df, "_a", keys),
        add_column_suffix(df, "_b", keys),
        keys,
        id_cols,
        tile_rows,
    )
    return joined.where(f"{id_cols[0]} < {id_cols[1]}")


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a large join result that is reread, e.g. by ``lookup_join`` sampling. Small ones rerun cheaply."""
    return materialize(df) if has_large_input(df) else df


def has_large_input(df: DataFrame) -> bool:
    """Return whether ``df`` reads from a stream or from an input above the broadcast threshold."""
    return df.isStreaming or _estimate_input_bytes(df) > _broadcast_limit(
        df.sparkSession
    )


def add_column_suffix(
    df: DataFrame, suffix: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Append ``suffix`` to every column name not in ``exclude``, e.g. for one side of a self-join."""
    return df.withColumnsRenamed(
        {name: name + suffix for name in df.columns if name not in exclude}
    )


def repartition_across_tasks(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition a small but compute-heavy DataFrame across all tasks, so Spark does not coalesce it by size."""
    return df.repartition(_task_count(df), *keys)


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    fan_out: Column | None,
    partition_id: Column,
) -> DataFrame:
    """Join with a salt derived from the source ``partition_id``, which spreads exact duplicates and is retry-safe."""
    if fan_out is None:
        joined = df.join(lookup_df, keys, how)
    else:
        salted = df.withColumn("_salt", pmod(partition_id, fan_out))
        replicated = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), fan_out - 1))
        )
        joined = salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
    if df.columns[: len(keys)] == keys:
        return joined
    return joined.selectExpr(
        *[f"`{name}`" for name in dict.fromkeys(df.columns + joined.columns)]
    )


def _task_count(df: DataFrame) -> int:
    """Return one task per core or per megabyte of input, whichever is more, capped at the shuffle partition count."""
    spark = df.sparkSession
    return min(
        get_shuffle_partitions(spark),
        max(spark.sparkContext.defaultParallelism, _estimate_input_bytes(df) >> 20),
    )


def _broadcast_limit(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _fits_broadcast(df: DataFrame) -> bool:
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= _broadcast_limit(df.sparkSession)


def _plan_lookup_join(
    df: DataFrame, lookup_df: DataFrame, read_twice: bool = False
) -> tuple[DataFrame, bool]:
    """Return the lookup table, materialized if its actual size matters, and whether the join needs a shuffle."""
    if not has_large_input(df) or _fits_broadcast(lookup_df):
        return lookup_df, False
    if (read_twice or _broadcast_limit(df.sparkSession) > 0) and not _is_projection(
        lookup_df
    ):
        lookup_df = materialize(lookup_df)
    return lookup_df, not _fits_broadcast(lookup_df)


def _is_projection(df: DataFrame) -> bool:
    """Return whether ``df`` only projects a file scan, so materializing it would not improve its size estimate."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() == "Project":
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def _estimate_input_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate for the largest input of ``df``."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def _sample_fan_outs(df: DataFrame, *key_sets: Sequence[str]) -> dict[int, int]:
    """Sample ``df`` to estimate fan-outs for joins on any of the key sets. Equal values across sets share a count."""
    count_cols = explode(array(*map(_key_hash, key_sets))), lit(1)
    plan = df.select(*count_cols)._jdf.queryExecution().optimizedPlan()
    cache_key = plan.semanticHash(), get_shuffle_partitions(df.sparkSession)
    if (fan_outs := _fan_out_cache.get(cache_key)) is None:
        if len(_fan_out_cache) >= _FAN_OUT_CACHE_SIZE:
            _fan_out_cache.clear()
        fraction = min(
            1.0,
            max(
                _MIN_SAMPLE_FRACTION, _SAMPLE_BYTES / max(1, _estimate_input_bytes(df))
            ),
        )
        fan_outs = _fan_out_cache[cache_key] = _compute_fan_outs(
            df.sample(fraction, seed=0).select(*count_cols), len(key_sets)
        )
    return fan_outs


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the join keys as strings, so both sides agree even if one stores a key in a narrower type."""
    return xxhash64(*[col(key).cast("string") for key in keys])


def _compute_fan_outs(hash_counts: DataFrame, keys_per_row: int = 1) -> dict[int, int]:
    """Map the hash of each hot key (over half a partition of rows) to the number of partitions to salt it across."""
    totals = (
        hash_counts.toDF("_hash", "_rows")
        .rollup("_hash")
        .agg(F.sum("_rows").alias("_rows"))
    )
    top_counts = dict(totals.orderBy(desc("_rows")).take(_MAX_SALTED_KEYS + 1))
    rows_per_partition = (
        top_counts.pop(None, 0)
        / keys_per_row
        / get_shuffle_partitions(totals.sparkSession)
    )
    rows_per_salt = max(1.0, rows_per_partition / 2)
    return {
        key: math.ceil(count / rows_per_salt)
        for key, count in top_counts.items()
        if count > rows_per_salt
    }


def _fan_out_column(keys: Sequence[str], fan_outs: dict[int, int]) -> Column | None:
    if not fan_outs:
        return None
    key_hash = _key_hash(keys)
    fan_out_by_hash = map_from_arrays(
        nested_literal(list(fan_outs), "ARRAY<BIGINT>"),
        nested_literal(list(fan_outs.values()), "ARRAY<INT>"),
    )
    return when(
        key_hash.isin(list(fan_outs)), element_at(fan_out_by_hash, key_hash)
    ).otherwise(1)

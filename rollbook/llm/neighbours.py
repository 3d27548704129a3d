"""Distributed approximate nearest neighbour search by inner product.

The top levels of a kd-tree (see ``projected_index``) are fitted on a bounded sample and partition the vectors into
cells. Each query first searches its primary cell. Those results bound the distance to any better match, so a second
pass probes only the cells within that radius. Clustered data needs few probes; uniformly spread data needs every cell.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    explode_outer,
    expr,
    greatest,
    lit,
    row_number,
    size,
)

from rollbook.llm.projected_index import ProjectedIndex, Projection, KdTreeRouter
from rollbook.llm.ragged import to_list_array
from rollbook.operators.joins import lookup_join
from rollbook.scratch import materialize, materialize_all
from rollbook.session import get_shuffle_partitions
from rollbook.shipping import ship_library

# Target number of components per task, for vectors and queries separately. Short vectors count as 64 components.
COMPONENTS_PER_TASK = 1 << 21
# Approximate cap on the components sampled to fit the routers. Within it, the per-cell sample sizes below apply.
SAMPLE_COMPONENTS = 1 << 23
_SAMPLED_PER_CELL, _FEWEST_PER_CELL = 256, 8
_QUERY_BATCH_SIZE = 512
_PAIR_BATCH_SIZE = 1 << 19
_CELL_KEYS = ["length", "cell"]
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    confidence: float = 0.99,
    projections: int = 8,
    skip_own: bool = True,
    seed: int = 0,
    part_components: int = COMPONENTS_PER_TASK,
    sample_components: int = SAMPLE_COMPONENTS,
) -> DataFrame:
    """Return the approximate top ``k`` vectors by inner product for each query, or all vectors if there are fewer.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The result has ``query_id``, a 1-based
    ``rank``, ``vec_id`` and the exact double-precision ``score``, with ties broken by the lower id. Each true neighbour
    is found with probability at least ``confidence``. ``skip_own`` excludes the vector with the same id as the query.

    Rows are dropped if the id is null or the vector is null, all zeros, or has a null or non-finite component. Rows are
    deduplicated by id, keeping the lowest vector. A query is compared only with vectors of the same dimension. If
    either input is empty, the result is empty.
    """
    if k < 1 or projections < 2 or projections % 2 or not 0 < confidence < 1:
        raise ValueError(
            "k must be positive, projections even and positive, and confidence between 0 and 1."
        )
    spark = vectors.sparkSession
    ship_library(spark)
    # Among identical vectors only the k lowest ids can be returned, plus one in case the query's own id is skipped.
    # Spark also applies this limit before the shuffle, so a heavily duplicated vector does not cause skew.
    duplicate_rank = row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    candidates = (
        _clean_vectors(vectors)
        .withColumn("copy", duplicate_rank)
        .where(f"copy <= {k + 1}")
        .drop("copy")
    )
    vectors, queries = materialize_all(candidates, _clean_vectors(queries))
    settings = {"projections": projections, "confidence": confidence, "seed": seed}
    routers = _fit_routers(
        vectors, partial(Projection, **settings), part_components, sample_components
    )
    broadcast_routers = spark.sparkContext.broadcast(routers)

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _RESULT_SCHEMA.empty_table()
        router = broadcast_routers.value.get(shard["length"][0].as_py())
        index = ProjectedIndex(
            *_matrix(shard), k, **settings, longest=router and router.projection.longest
        )
        batches = (
            block.slice(start, _QUERY_BATCH_SIZE)
            for start in range(0, len(block), _QUERY_BATCH_SIZE)
        )
        top_k = (
            index.search(*_matrix(batch), skip_own, batch["floor"].to_numpy())
            for batch in batches
        )
        return pa.concat_tables(
            pa.table(list(columns), schema=_RESULT_SCHEMA) for columns in top_k
        )

    def route_to_cells(df: DataFrame, route_fn: Callable) -> DataFrame:
        if not routers:
            return df.withColumn("cell", lit(0))

        @arrow_udf("ARRAY<BIGINT>")
        def cells_udf(embeddings: pa.Array, min_scores: pa.Array) -> pa.Array:
            return _assign_cells(
                broadcast_routers.value, route_fn, embeddings, min_scores.to_numpy()
            )

        return materialize(
            df.withColumn(
                "cell", explode_outer(cells_udf("embedding", "floor"))
            ).dropna(subset="cell")
        )

    vectors, queries = (
        df.withColumn("floor", lit(-math.inf)) for df in (vectors, queries)
    )
    routed_vectors = route_to_cells(vectors, _route_vectors)
    cells = max([1, *(router.cells for router in routers.values())])
    probe = partial(
        _search_cells,
        routed_vectors,
        search=search_tile,
        part_components=part_components,
        cells=cells,
    )
    primary_queries = route_to_cells(queries, _route_queries_to_primary_cell)
    matches = probe(primary_queries)
    if routers:
        matches = materialize(matches)
        kth_score = expr(f"IF(count(*) < {k}, NULL, min(score)) AS last")
        with_kth_score = primary_queries.join(
            matches.groupBy(col("query_id").alias("vec_id")).agg(kth_score),
            "vec_id",
            "left",
        )
        secondary_queries = with_kth_score.withColumn(
            "floor", coalesce("last", "floor")
        ).withColumnRenamed("cell", "home")
        matches = matches.union(
            probe(
                route_to_cells(secondary_queries, KdTreeRouter.within_reach).where(
                    "cell <> home"
                )
            )
        )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    with_id = df.select(col("vec_id").cast("bigint"), "embedding").where(
        "vec_id IS NOT NULL"
    )
    valid = with_id.where(f"{is_finite} AND exists(embedding, x -> x <> 0)")
    return (
        valid.groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("length", size("embedding"))
    )


def _fit_routers(
    vectors: DataFrame,
    make_projection: Callable[[int, float], Projection],
    part_components: int,
    sample_components: int,
) -> dict[int, KdTreeRouter]:
    """Fit a router for each vector length with too much data for one task. Other lengths use a single cell."""
    max_norm = expr("max(aggregate(embedding, 0D, (norm, x) -> hypot(norm, x)))")
    sizes = vectors.groupBy("length").agg(
        expr("sum(greatest(length, 64)) AS components"), max_norm
    )
    oversized = sizes.where(f"components > {part_components}").collect()
    max_fraction = sample_components / max(1, sum(row.components for row in oversized))
    routers = {}
    for length, components, max_norm in oversized:
        fraction = min(
            max_fraction, _SAMPLED_PER_CELL * max(length, 64) / part_components
        )
        sampled = vectors.where(
            f"length = {length} AND pmod(xxhash64(vec_id, 1), {2**40}) < {int(fraction * 2**40)}"
        )
        sample = sampled.toArrow().sort_by("vec_id")
        cells = min(
            math.ceil(components / part_components), len(sample) // _FEWEST_PER_CELL
        )
        if cells > 1:
            routers[length] = KdTreeRouter(
                _matrix(sample)[1],
                make_projection(length, max_norm),
                (cells - 1).bit_length(),
            )
    return routers


def _route_vectors(
    router: KdTreeRouter, vectors: np.ndarray, _: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.arange(len(vectors)), router.cell_of(
        router.projection.of_vectors(vectors)
    )


def _route_queries_to_primary_cell(
    router: KdTreeRouter, queries: np.ndarray, _: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.arange(len(queries)), router.cell_of(
        router.projection.of_queries(queries)
    )


def _assign_cells(
    routers: Mapping[int, KdTreeRouter],
    route_fn: Callable,
    embeddings: pa.Array,
    min_scores: np.ndarray,
) -> pa.Array:
    """Return the list of cells that ``route_fn`` assigns to each row."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    unrouted = np.flatnonzero(~np.isin(lengths, list(routers)))
    pairs = [(unrouted, np.zeros_like(unrouted))]
    for length, router in routers.items():
        matching_rows, batch_size = np.flatnonzero(lengths == length), max(
            1, _PAIR_BATCH_SIZE // router.cells
        )
        for rows in (
            matching_rows[start : start + batch_size]
            for start in range(0, len(matching_rows), batch_size)
        ):
            components = embeddings.take(rows).flatten().cast(pa.float64()).to_numpy()
            batch_idx, cells = route_fn(
                router, components.reshape(len(rows), -1), min_scores[rows]
            )
            pairs.append((rows[batch_idx], cells))
    rows, cells = map(np.concatenate, zip(*pairs))
    order = np.argsort(rows, kind="stable")
    return to_list_array(
        cells[order], np.searchsorted(rows[order], np.arange(len(lengths) + 1))
    )


def _search_cells(
    vectors: DataFrame,
    queries: DataFrame,
    search: Callable,
    part_components: int,
    cells: int,
) -> DataFrame:
    """Run each cell's queries against its vectors, splitting cells that are too large for one task into tiles."""
    spark = vectors.sparkSession
    num_partitions = get_shuffle_partitions(vectors.sparkSession)
    tagged = vectors.select(*_CELL_KEYS, lit(True).alias("stored")).union(
        queries.select(*_CELL_KEYS, lit(False))
    )
    split_counts = [
        f"ceil(count_if({side}) * greatest(length, 64) / {part_components})"
        for side in ("stored", "NOT stored")
    ]
    tiles = (
        tagged.groupBy(*_CELL_KEYS)
        .agg(*map(expr, split_counts))
        .toDF(*_CELL_KEYS, "shards", "blocks")
        .where("shards * blocks > 0")
    )
    # Unlike vector shards, query blocks do not affect the result, so their count can scale with cluster parallelism.
    min_blocks = expr(f"{spark.sparkContext.defaultParallelism // cells} DIV shards")
    tiles = materialize(tiles.withColumn("blocks", greatest("blocks", min_blocks)))

    def group_by_tile(df: DataFrame, base_tile: str, tile_offsets: str) -> GroupedData:
        replicated = lookup_join(df, tiles, _CELL_KEYS, "inner").withColumn(
            "other_part", explode(expr(tile_offsets))
        )
        tiled = replicated.withColumn("tile", expr(f"{base_tile} + other_part"))
        task_expr = (
            f"CAST((cell * shards * blocks + tile) % {num_partitions} AS INT) AS task"
        )
        with_task = tiled.selectExpr(
            "vec_id", "embedding", "floor", *_CELL_KEYS, "tile", task_expr
        )
        return with_task.repartitionById(num_partitions, "task").groupBy(
            "task", *_CELL_KEYS, "tile"
        )

    vector_groups = group_by_tile(
        vectors,
        "pmod(xxhash64(vec_id), shards)",
        "sequence(0, shards * blocks - 1, shards)",
    )
    query_groups = group_by_tile(
        queries, "pmod(xxhash64(vec_id), blocks) * shards", "sequence(0, shards - 1)"
    )
    return vector_groups.cogroup(query_groups).applyInArrow(
        search, "query_id BIGINT, vec_id BIGINT, score DOUBLE"
    )


def _matrix(table: pa.Table) -> tuple:
    components = table["embedding"].combine_chunks().flatten().cast(pa.float64())
    return table["vec_id"].to_numpy(), components.to_numpy().reshape(len(table), -1)

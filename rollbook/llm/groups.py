"""Connected components of linked documents, optimised for graphs made up mostly of small stars and cliques."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from rollbook.operators.graph import connected_components
from rollbook.operators.joins import lookup_join
from rollbook.scratch import materialize_with_cleanup, materialize
from rollbook.shipping import ship_library

EDGES_PER_TASK = 1_000_000


def find_connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``id`` in the (``a``, ``b``) edges with the lowest id in its component as ``group``.

    The edges are repartitioned evenly, and each task contracts its local components to their lowest ids. Only edges
    between components from different partitions go to the general multi-pass algorithm. ``edges`` is read twice.
    """
    ship_library(edges.sparkSession)
    num_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        math.ceil(edges.count() / links_per_task),
    )
    contracted = edges.repartition(num_partitions).mapInArrow(
        _contract_edges, "id BIGINT, root BIGINT"
    )

    def build() -> DataFrame:
        local_roots = materialize(contracted)
        min_roots = materialize(
            local_roots.groupBy("id").agg(
                F.min("root").alias("node"), count("*").alias("tasks")
            )
        )
        cross_partition_edges = local_roots.join(min_roots.where("tasks > 1"), "id")
        components = connected_components(
            cross_partition_edges.selectExpr("node AS a", "root AS b")
        )
        return lookup_join(min_roots, components, "node").selectExpr(
            "id", "coalesce(component, node) AS group"
        )

    return materialize_with_cleanup(build)


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.stack([batch["a"], batch["b"]]) for batch in batches]
    if not edge_arrays:
        return
    ids, endpoints = np.unique(np.concatenate(edge_arrays, axis=1), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
    yield pa.record_batch({"id": ids, "root": ids[roots]})

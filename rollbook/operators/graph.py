"""Graph algorithms that handle paths of any length in a logarithmic number of iterations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from rollbook.operators.frames import union_all
from rollbook.operators.joins import lookup_join, materialize_if_large
from rollbook.scratch import materialize, release, scratch_scope


def resolve_roots(pointers_df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Resolve ``node`` to ``target`` pointers, at most one per node and ``scope``, to their roots by pointer jumping.

    Returns each node with its ``root``, the first node on its path that has no pointer, and the ``hops`` to it. Both
    are null for a node on a cycle or leading into one. Each iteration doubles the distance covered by unresolved
    nodes. Distances to a root are contiguous, so once an iteration resolves no nodes, only cycles remain.
    """
    resolved_dfs: list[DataFrame] = []
    unresolved_df = pointers_df.selectExpr(
        *scope, "node", "target", "1L AS hops", "false AS arrived"
    )
    while True:
        next_hop_df = union_all([*resolved_dfs, unresolved_df]).selectExpr(
            *scope,
            "node AS target",
            "target AS next_target",
            "hops AS next_hops",
            "arrived AS next_arrived",
        )
        updated_df = materialize(
            lookup_join(unresolved_df, next_hop_df, [*scope, "target"]).selectExpr(
                *scope,
                "node",
                "coalesce(next_target, target) AS target",
                "hops + coalesce(next_hops, 0) AS hops",
                "coalesce(next_arrived, true) AS arrived",
            )
        )
        resolved_dfs.append(updated_df.where("arrived"))
        unresolved_df = updated_df.where("NOT arrived")
        if not updated_df.selectExpr(
            "bool_or(arrived) AND NOT bool_and(arrived)"
        ).first()[0]:
            roots_df = union_all(resolved_dfs).selectExpr(
                *scope, "node", "target AS root", "hops"
            )
            return union_all([roots_df, unresolved_df.select(*scope, "node")])


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` linked to another by the ``a``, ``b`` edges with the lowest node of its ``component``.

    Each iteration hooks every node onto its lowest neighbour, contracts the resulting trees to their roots, and keeps
    only the edges between different trees. The number of nodes at least halves every two iterations.
    """
    with scratch_scope() as results:
        results.append(_components(edges_df))
    return results[0]


def _components(edges_df: DataFrame) -> DataFrame:
    roots_by_iteration: list[DataFrame] = []
    active_edges_df = _deduplicate_edges(edges_df)
    while not active_edges_df.isEmpty():
        pointers_df = active_edges_df.groupBy(col("b").alias("node")).agg(
            F.min("a").alias("target")
        )
        roots_df = resolve_roots(pointers_df).select("node", "root")
        roots_by_iteration.append(roots_df)
        prev_edges_df = active_edges_df
        relabelled_a_df = materialize_if_large(_relabel(active_edges_df, "a", roots_df))
        active_edges_df = _deduplicate_edges(_relabel(relabelled_a_df, "b", roots_df))
        release(prev_edges_df, relabelled_a_df)

    # Propagate labels backwards from the last iteration, so each root gets the label assigned by later iterations.
    labels_df = (
        roots_by_iteration.pop()
        if roots_by_iteration
        else active_edges_df.toDF("node", "root")
    )
    for roots_df in reversed(roots_by_iteration):
        labels_df = materialize(
            _relabel(roots_df, "root", labels_df).unionByName(labels_df)
        )
    root_labels_df = labels_df.selectExpr("root AS node", "root").distinct()
    return labels_df.unionByName(root_labels_df).withColumnRenamed("root", "component")


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    return materialize(
        edges_df.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _relabel(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    labelled_df = lookup_join(
        df, roots_df.selectExpr(f"node AS {column}", "root AS _label"), column
    )
    return labelled_df.withColumn(column, coalesce("_label", column)).drop("_label")

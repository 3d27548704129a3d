"""Merkle tree manifest for a dataset: a root hash that commits to all rows, plus an inclusion proof for each row.

Each group of rows (e.g. a language) has its own tree, and the group roots (subroots) are the leaves of a top tree.
Instead of pointers, each node stores the interval ``[lo, hi)`` of leaf ranks it covers. A node's ancestors are the
nodes whose intervals contain its own, and its siblings cover the rest of its parent's interval.

Proofs are built top-down with one range join per level. The join's bucket width equals the parents' interval width, so
a bucket holds at most one parent and its children, regardless of group size. A leaf's full proof is only assembled in
the output of the final join, so it is never shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    isnotnull,
    lit,
    max_by,
    octet_length,
    sha2,
    sort_array,
    struct,
    when,
)

from rollbook.operators.frames import union_all
from rollbook.operators.joins import lookup_join_all
from rollbook.operators.ordering import add_row_numbers, add_group_row_numbers
from rollbook.scratch import materialize_with_cleanup, materialize
from rollbook.session import run_concurrently
from rollbook.sources.paths import SharedPath

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 8

# Group trees are named "=<value>", or "" for the null group, which preserves the groups' sort order.
_TOP_TREE = "top"
_LABEL_COLUMNS = ("tree", "lo", "hi")
_EMPTY_PROOF_SQL = "CAST(array() AS ARRAY<STRUCT<before: STRING, after: STRING>>)"


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the hex SHA-256 of a row's fields, each encoded as ``<byte length>:<string value>``, or ``-`` if null."""
    values = [col(f"`{name}`").cast("string") for name in fields]
    length_prefixed = [
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    ]
    return sha2(concat(*[coalesce(field, lit("-")) for field in length_prefixed]), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root hash from a leaf and its proof. Verification needs only the expected root, not a manifest."""
    return aggregate(
        proof,
        leaf,
        lambda digest, step: sha2(concat(step.before, digest, step.after), 256),
    )


@dataclass(frozen=True)
class Manifest:
    """The ``nodes`` of all Merkle trees and the ``root`` hash, which is None for an empty dataset.

    ``heights`` holds the distinct heights of the group trees, and ``top_height`` is the height of the top tree.
    """

    nodes: DataFrame
    root: str | None
    fields: Sequence[str]
    fan_out: int
    heights: Sequence[int]
    top_height: int

    def proofs(self) -> DataFrame:
        """Return the ``doc_id``, ``leaf``, ``subroot``, ``root`` and inclusion ``proof`` for each row.

        A proof has one step per level, from the leaf up. Each step holds the sibling digests ``before`` and ``after``
        the node on the row's path to the root.
        """
        return self._proven(self._leaves()).select(
            "doc_id", "leaf", "subroot", "root", "proof"
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify rows against the manifest, returning the ``proofs`` columns plus ``folded_root`` and ``verified``.

        Each row's root is recomputed with the proof of the leaf that has the same digest, falling back to the first
        leaf with the same ``doc_id`` (a null-safe match). A row with an unknown ID has no proof and fails verification.
        """
        first_leaf = F.min(struct(*_LABEL_COLUMNS, "digest"))
        by_digest = (
            self._leaves()
            .groupBy(col("digest").alias("presented"))
            .agg(first_leaf.alias("same_content"))
        )
        by_id = (
            self._leaves()
            .groupBy(struct("doc_id").alias("key"))
            .agg(first_leaf.alias("same_id"))
        )
        input_digests = docs.select(
            struct("doc_id").alias("key"), leaf_digest(self.fields).alias("presented")
        )
        joined = lookup_join_all(
            materialize(input_digests), {("presented",): by_digest, ("key",): by_id}
        )
        joined = joined.withColumn("place", coalesce("same_content", "same_id"))
        recomputed = self._proven(
            joined.select("key.doc_id", "presented", "place.*")
        ).select(
            "doc_id",
            "leaf",
            "subroot",
            "root",
            "proof",
            compute_root_from_proof("presented", "proof").alias("folded_root"),
        )
        return recomputed.withColumn(
            "verified", expr("coalesce(folded_root = root, false)")
        )

    def missing_from(self, docs: DataFrame) -> DataFrame:
        """Return the distinct ``doc_id`` and ``leaf`` of manifest rows that are missing or modified in ``docs``."""
        input_digests = docs.select(leaf_digest(self.fields).alias("leaf")).distinct()
        manifest_leaves = (
            self._leaves().selectExpr("doc_id", "digest AS leaf").distinct()
        )
        return manifest_leaves.join(input_digests, "leaf", "anti").select(
            "doc_id", "leaf"
        )

    def save(self, directory: str) -> None:
        """Write the manifest to a new directory. ``manifest.json``, which holds the root hash, is written last."""
        self.nodes.write.partitionBy("level").parquet(f"{directory}/nodes")
        metadata = {
            name: value for name, value in vars(self).items() if name != "nodes"
        }
        content = json.dumps(
            {**metadata, "schema": self.nodes.schema.toNullable().toDDL()}, indent=1
        )
        SharedPath(self.nodes.sparkSession, f"{directory}/manifest.json").create_text(
            content
        )

    @staticmethod
    def load(spark: SparkSession, directory: str) -> Manifest:
        metadata = json.loads(
            SharedPath(spark, f"{directory}/manifest.json").read_text()
        )
        return Manifest(
            spark.read.schema(metadata.pop("schema")).parquet(f"{directory}/nodes"),
            **metadata,
        )

    def _leaves(self) -> DataFrame:
        return self.nodes.where(f"level = 0 AND tree <> '{_TOP_TREE}'").select(
            "doc_id", *_LABEL_COLUMNS, "digest"
        )

    def _proven(self, leaves: DataFrame) -> DataFrame:
        """Attach proofs to ``leaves`` by traversing the top tree down to the subroots, then each group's tree."""
        top_nodes, group_nodes = (
            self.nodes.where(f"tree {op} '{_TOP_TREE}'") for op in ("=", "<>")
        )
        root = top_nodes.where(f"level = {self.top_height}").selectExpr(
            *_LABEL_COLUMNS,
            "level AS height",
            "digest AS subroot",
            f"{_EMPTY_PROOF_SQL} AS proof",
        )
        subroots = self._descend(
            root, [self.top_height], top_nodes, top_nodes.where("level = 0")
        ).selectExpr("subtree.*", "digest AS subroot", "proof")
        with_proofs = self._descend(
            materialize(subroots), self.heights, group_nodes, leaves
        )
        return with_proofs.withColumns(
            {"leaf": col("digest"), "root": lit(self.root).cast("string")}
        )

    def _descend(
        self,
        roots: DataFrame,
        heights: Sequence[int],
        nodes: DataFrame,
        leaves: DataFrame,
    ) -> DataFrame:
        """Propagate ``subroot`` and ``proof`` from each tree's root to its leaves, adding one proof step per level."""
        root_parents = roots.withColumn(
            "children", lit(None).cast(nodes.schema["children"].dataType)
        )
        previous_level: list[DataFrame] = []
        for level in range(max(heights), -1, -1):
            parents = union_all(
                previous_level
                + [root_parents.where(f"height = {level}")] * (level in heights)
            )
            level_nodes = nodes.where(f"level = {level}") if level else leaves
            previous_level = [
                _extend_parent_proofs(level_nodes, parents, self.fan_out ** (level + 1))
            ]
        return previous_level[0]


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    group_col: str = "lang",
    fan_out: int = FAN_OUT,
) -> Manifest:
    """Build a Merkle manifest with one leaf per row, hashed from ``fields``, and up to ``fan_out`` children per node.

    Leaves are sorted by ``doc_id`` within each group, with ties broken by digest. Groups are sorted bytewise by the
    string value of ``group_col``. Both sorts are ascending with nulls first. Duplicate rows each get their own leaf,
    and null and empty text hash differently. A task holds one text in memory at a time. All other columns are ignored,
    regardless of their names.
    """
    if fan_out < 2:
        raise ValueError("A node must have room for at least two children.")
    tree_name = coalesce(
        concat(lit("="), col(f"`{group_col}`").cast("string")), lit("")
    )
    hashed = docs.select(
        tree_name.alias("tree"), "doc_id", leaf_digest(fields).alias("digest")
    )

    def rank_leaves() -> DataFrame:
        return _label_leaves(
            add_group_row_numbers(
                materialize(hashed), ["tree"], ["doc_id", "digest"], "rank"
            )
        )

    group_stats = (
        hashed.groupBy("tree")
        .count()
        .agg(F.count("*"), expr("coalesce(max(count), 0)"))
    )
    leaves, (num_groups, max_group_size) = run_concurrently(
        docs.sparkSession,
        lambda: materialize_with_cleanup(rank_leaves),
        group_stats.first,
    )
    group_nodes = _build_tree_levels(
        leaves, _compute_tree_height(max_group_size, fan_out), fan_out
    )

    subroots = group_nodes.where("hi - lo = size").select(
        struct(*_LABEL_COLUMNS, col("level").alias("height")), "digest"
    )
    ranked_subroots = add_row_numbers(
        subroots.toDF("subtree", "digest"), ["subtree.tree"], "rank"
    )
    top_leaves = _label_leaves(
        ranked_subroots.withColumns(
            {"tree": lit(_TOP_TREE), "group_size": lit(num_groups)}
        )
    )
    top_height = _compute_tree_height(num_groups, fan_out)
    top_nodes = _build_tree_levels(top_leaves, top_height, fan_out)
    root, heights = top_nodes.agg(
        max_by("digest", "level"), collect_set("subtree.height")
    ).first()
    return Manifest(
        union_all([group_nodes, top_nodes]),
        root,
        list(fields),
        fan_out,
        sorted(heights) or [0],
        top_height,
    )


def _compute_tree_height(num_leaves: int, fan_out: int) -> int:
    return next(height for height in count() if fan_out**height >= num_leaves)


def _label_leaves(ranked: DataFrame) -> DataFrame:
    """Replace the 1-based ``rank`` with the leaf interval ``[lo, hi)``, and ``group_size`` with the tree ``size``."""
    labels = {
        "lo": expr("rank - 1L"),
        "hi": expr("bigint(rank)"),
        "size": expr("bigint(group_size)"),
    }
    return ranked.withColumns(labels).drop("rank", "group_size")


def _build_tree_levels(leaves: DataFrame, height: int, fan_out: int) -> DataFrame:
    """Return the leaves and internal nodes with their ``level``. A tree stops at the node covering all its leaves."""
    levels = [
        leaves.withColumn(
            "children", expr("IF(false, array(struct(lo, hi, digest)), NULL)")
        )
    ]
    for level in range(1, height + 1):
        sibling_groups = (
            levels[-1]
            .where("hi - lo < size")
            .groupBy("tree", "size", _interval_bucket(fan_out**level))
        )
        parents = sibling_groups.agg(
            F.min("lo").alias("lo"),
            F.max("hi").alias("hi"),
            sort_array(collect_list(struct("lo", "hi", "digest"))).alias("children"),
        )
        digest = sha2(array_join("children.digest", ""), 256)
        levels.append(materialize(parents.drop("bucket").withColumn("digest", digest)))
    return union_all(
        nodes.withColumn("level", lit(level)) for level, nodes in enumerate(levels)
    )


def _extend_parent_proofs(
    nodes: DataFrame, parents: DataFrame, bucket_width: int
) -> DataFrame:
    """Join each node to its parent by interval containment and prepend its sibling digests to the parent's proof."""
    parent = struct(
        *_LABEL_COLUMNS, _interval_bucket(bucket_width), "children", "subroot", "proof"
    ).alias("parent")
    join_condition = "tree = parent.tree AND bucket = parent.bucket AND parent.lo <= lo AND hi <= parent.hi"
    joined = nodes.select("*", _interval_bucket(bucket_width)).join(
        parents.select(parent), expr(join_condition), "left"
    )
    # The siblings cover the rest of the parent's interval: [parent.lo, lo) and [hi, parent.hi).
    before = F.filter("parent.children", lambda child: child.hi <= col("lo")).digest
    after = F.filter("parent.children", lambda child: child.lo >= col("hi")).digest
    step = struct(
        array_join(before, "").alias("before"), array_join(after, "").alias("after")
    )
    extended_proof = concat(array(step), "parent.proof")
    proof = when(isnotnull("parent.children"), extended_proof).otherwise(
        col("parent.proof")
    )
    return joined.withColumns({"subroot": col("parent.subroot"), "proof": proof}).drop(
        "parent", "bucket"
    )


def _interval_bucket(bucket_width: int) -> Column:
    return expr(f"lo DIV {bucket_width}").alias("bucket")

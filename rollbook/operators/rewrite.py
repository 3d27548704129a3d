"""Operators for rewriting rows that reference merged entities.

``id_mapping`` has one row per ``old_id``, with its ``new_id`` and the originating ``request_id``; no ``new_id`` is also
an ``old_id``. The operators return the table's *row actions*: every stored row with an ``action``, plus ``new_id`` and
``request_id`` unless it is kept. Both the updated table and the change counts are derived from the row actions.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, when

from rollbook.operators.frames import union_all
from rollbook.operators.joins import lookup_join, reusable_lookup_join
from rollbook.scratch import materialize

KEEP, UPDATE, DELETE = "keep", "update", "delete"


def get_affected_rows(df: DataFrame, column: str, id_mapping: DataFrame) -> DataFrame:
    """Return the rows that reference an old id, joined to their id mapping."""
    return lookup_join(
        df, id_mapping.withColumnRenamed("old_id", column), column, "inner"
    )


def get_survivor_rows(df: DataFrame, column: str, id_mapping: DataFrame) -> DataFrame:
    """Return the rows that reference a survivor's id, with ``column`` renamed to ``new_id``."""
    return lookup_join(
        df.withColumnRenamed(column, "new_id"),
        id_mapping.select("new_id").distinct(),
        "new_id",
        "semi",
    )


class MergeRowSets(NamedTuple):
    """A table's rows split by their role in the merges. ``survivors``, keyed by ``new_id``, is a subset of ``kept``."""

    affected: DataFrame
    survivors: DataFrame
    kept: DataFrame

    @staticmethod
    def of(df: DataFrame, column: str, id_mapping: DataFrame) -> MergeRowSets:
        """Build all three row sets with a single join."""
        survivor_ids = id_mapping.selectExpr(
            f"new_id AS {column}", "true AS _survives"
        ).distinct()
        joined = reusable_lookup_join(
            df,
            union_all([id_mapping.withColumnRenamed("old_id", column), survivor_ids]),
            column,
        )
        added_cols = [name for name in joined.columns if name not in df.columns]
        return MergeRowSets(
            joined.where("new_id IS NOT NULL").drop("_survives"),
            joined.where("_survives")
            .drop(*added_cols)
            .withColumnRenamed(column, "new_id"),
            joined.where("new_id IS NULL").drop(*added_cols),
        )

    def fates(self, changes: DataFrame) -> DataFrame:
        """Union the kept rows with the affected rows' actions, which are materialized to avoid recomputation."""
        return union_all(
            [self.kept.withColumn("action", lit(KEEP)), materialize(changes)]
        )


def plan_remap(
    df: DataFrame, column: str, id_mapping: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Return row actions that remap each old id to its survivor, limited to rows matching ``condition`` if given."""
    old_id = col(column) if condition is None else when(condition, col(column))
    joined = reusable_lookup_join(
        df.withColumn("old_id", old_id), id_mapping, "old_id"
    ).drop("old_id")
    return joined.withColumn("action", when(isnull("new_id"), KEEP).otherwise(UPDATE))


def remove(df: DataFrame, column: str, id_mapping: DataFrame) -> DataFrame:
    """Return row actions that delete every row referencing an old id."""
    joined = reusable_lookup_join(
        df, id_mapping.withColumnRenamed("old_id", column), column
    )
    return joined.withColumn("action", when(isnull("new_id"), KEEP).otherwise(DELETE))


def plan_remap_or_delete(
    row_sets: MergeRowSets, match_on: Sequence[str], among: Column | None = None
) -> DataFrame:
    """Return row actions that delete a row if the survivor already has one equal on ``match_on``, or else remap it.

    Only survivor rows that satisfy ``among`` are considered. Nulls never match, and rows with old ids are not
    deduplicated against each other.
    """
    keys = ["new_id", *match_on]
    existing_keys = (
        (row_sets.survivors if among is None else row_sets.survivors.where(among))
        .select(*keys)
        .distinct()
    )
    changes = lookup_join(
        row_sets.affected, existing_keys.withColumn("action", lit(DELETE)), keys
    )
    return row_sets.fates(changes.fillna({"action": UPDATE}))


def resolved_id(column: str) -> Column:
    """Return the value of ``column`` after the row action is applied, or null for a deleted row."""
    return expr(
        f"CASE action WHEN '{KEEP}' THEN {column} WHEN '{UPDATE}' THEN new_id END"
    )


def filter_changed_rows(row_actions: DataFrame) -> DataFrame:
    """Return the row actions for updated or deleted rows."""
    return row_actions.where("new_id IS NOT NULL")


def apply_row_actions(row_actions: DataFrame, column: str) -> DataFrame:
    """Apply the row actions and return the updated table."""
    remaining = row_actions.where(col("action").isin(KEEP, UPDATE))
    return remaining.withColumn(column, resolved_id(column)).drop(
        "action", "new_id", "request_id"
    )


def replace_ids(df: DataFrame, column: str, id_mapping: DataFrame) -> DataFrame:
    """Replace each old id in ``column`` with its survivor's id."""
    return apply_row_actions(
        plan_remap(df, column, id_mapping.select("old_id", "new_id")), column
    )


def consolidate_links(
    links: DataFrame,
    owner_col: str,
    owner_mapping: DataFrame,
    dedup_keys: Sequence[str],
) -> DataFrame:
    """Return the links of each ``id`` in ``owner_mapping``, remapped to ``kept_id`` and deduplicated on ``dedup_keys``.

    Deduplication is per new owner. Any other column of ``owner_mapping`` is an additional join key.
    """
    lookup_df = owner_mapping.withColumnRenamed("id", owner_col)
    keys = [name for name in lookup_df.columns if name != "kept_id"]
    remapped = (
        lookup_join(links, lookup_df, keys, "inner")
        .withColumn(owner_col, col("kept_id"))
        .drop("kept_id")
    )
    return remapped.dropDuplicates([*keys, *dedup_keys])

"""Diff two snapshots of a table and find duplicate groups of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, explode, expr, lit, struct, xxhash64

from rollbook.functions.keys import digest
from rollbook.operators.joins import lookup_join, reusable_lookup_join
from rollbook.scratch import materialize

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"

# Digests are summed in lanes narrow enough that a trillion rows cannot overflow 64 bits.
_LANES, _LANE_BITS = 8, 24
_COPIES_PER_BLOCK = 10_000


def count_before_and_after(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Count each distinct row in both snapshots, as ``rows_before`` and ``rows_after``. Comparison is null-safe."""
    combined_df = before_df.withColumn("_after", lit(False)).unionByName(
        after_df.withColumn("_after", lit(True))
    )
    return combined_df.groupBy(*before_df.columns).agg(
        expr("count_if(NOT _after) AS rows_before"),
        expr("count_if(_after) AS rows_after"),
    )


def diff_rows(
    before_df: DataFrame, after_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return each ``change`` between two snapshots, its ``old`` and ``new`` row, and the number of ``copies`` affected.

    Without ``key_cols``, duplicate rows are indistinguishable and no updates are emitted. If a row's count decreases,
    all its copies are deleted and the remaining number are reinserted.
    """
    old_df, new_df = (
        df.select(*key_cols, struct(*before_df.columns).alias(side))
        for side, df in (("old", before_df), ("new", after_df))
    )
    if key_cols:
        change_expr = f"CASE WHEN old IS NULL THEN '{INSERTED}' WHEN new IS NULL THEN '{DELETED}' ELSE '{UPDATED}' END"
        changed_df = old_df.join(new_df, list(key_cols), "full").where(
            "old IS DISTINCT FROM new"
        )
        return changed_df.selectExpr(
            f"{change_expr} AS change", "old", "new", "1L AS copies"
        )
    changed_df = count_before_and_after(old_df.toDF("row"), new_df.toDF("row")).where(
        "rows_before <> rows_after"
    )
    count_decreased = "rows_after < rows_before"
    operations_df = changed_df.selectExpr(
        f"stack(2, '{DELETED}', row, NULL, rows_before, IF({count_decreased}, 1L, 0L), "
        f"'{INSERTED}', NULL, row, 1L, IF({count_decreased}, rows_after, rows_after - rows_before)) "
        "AS (change, old, new, copies, times)"
    )
    return _replicate_rows(operations_df, "times")


def subtract_rows(df: DataFrame, to_remove_df: DataFrame) -> DataFrame:
    """Remove one equal row from ``df`` per row of ``to_remove_df``. Null-safe; only matching rows are shuffled."""
    hashed_df, removal_hashes_df = (
        frame.withColumn("_hash", xxhash64(*df.columns)) for frame in (df, to_remove_df)
    )
    flagged_df = reusable_lookup_join(
        hashed_df,
        removal_hashes_df.selectExpr("_hash", "true AS _matches").distinct(),
        "_hash",
    )
    matched_df, unmatched_df = (
        flagged_df.where(condition).drop("_hash", "_matches")
        for condition in ("_matches", "_matches IS NULL")
    )
    return unmatched_df.union(matched_df.exceptAll(to_remove_df))


def group_fingerprint(digest_col: str) -> Column:
    """Build an aggregate that fingerprints a group by its row count and the sum of ``digest_col``, 192 bits per row.

    Sums are order-independent and partially aggregated before the shuffle, so no group is ever collected or sorted.
    """
    lane_sums = [
        expr(f"sum(shiftright(xxhash64({lane}, {digest_col}), {64 - _LANE_BITS}))")
        for lane in range(_LANES)
    ]
    return concat_ws(":", count("*"), *lane_sums)


def find_duplicate_groups(
    df: DataFrame, group_col: str, content_cols: Sequence[str]
) -> DataFrame:
    """Find groups with the same multiset of rows as a group with a lower key. ``original`` is the lowest such key."""
    digests_df = df.select(group_col, digest(*content_cols).alias("_digest"))
    fingerprints_df = materialize(
        digests_df.groupBy(group_col).agg(
            group_fingerprint("_digest").alias("_fingerprint")
        )
    )
    originals_df = fingerprints_df.groupBy("_fingerprint").agg(
        F.min(group_col).alias("original")
    )
    return (
        lookup_join(fingerprints_df, originals_df, "_fingerprint")
        .where(f"{group_col} <> original")
        .drop("_fingerprint")
    )


def _replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times. Blocks of copies are rebalanced across tasks first to avoid skew."""
    block_index = explode(
        expr(f"sequence(0, ({count_col} - 1) DIV {_COPIES_PER_BLOCK})")
    )
    blocks_df = (
        df.where(f"{count_col} > 0").withColumn("_block", block_index).hint("rebalance")
    )
    copy_index = explode(
        expr(
            f"sequence(1, least({_COPIES_PER_BLOCK}, {count_col} - _block * {_COPIES_PER_BLOCK}))"
        )
    )
    return blocks_df.withColumn("_copy", copy_index).drop(count_col, "_block", "_copy")

"""Scalable row numbering and running values.

Spark processes each window partition in a single task. These operators range-partition the ordered rows instead and
propagate only one summary per range, so a group that holds most of the table is still spread across all tasks.
``order_by`` must define a total order for the results to be deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    last,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from rollbook.operators.frames import nested_literal
from rollbook.operators.joins import lookup_join
from rollbook.scratch import materialize

# Maximum number of rows per window partition in ``add_previous_values``.
BLOCK_ROWS = 20_000


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from ``start`` as ``output_col``. The result is materialized."""
    partitioned = _materialize_range_partitions(df, order_by)
    range_offset, _ = _compute_range_offsets(
        partitioned, start, size=count("*"), origin=F.min("_place")
    )
    return partitioned.withColumn(output_col, col("_place") + range_offset).drop(
        "_range", "_place"
    )


def add_running_offsets(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> tuple[DataFrame, int]:
    """Add the sum of ``value_col`` over all preceding rows as ``output_col``. Also return the grand total."""
    local_offset = F.sum(value_col).over(
        Window.partitionBy("_range").orderBy("_place")
    ) - col(value_col)
    partitioned = _materialize_range_partitions(
        df, order_by, **{output_col: local_offset}
    )
    range_offset, total = _compute_range_offsets(
        partitioned, 0, size=F.sum(value_col), origin=lit(0)
    )
    return (
        partitioned.withColumn(output_col, range_offset + col(output_col)).drop(
            "_range", "_place"
        ),
        total,
    )


def add_group_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number the rows of each group from 1 as ``output_col``, and add ``group_size``. Keys must not be null."""
    numbered = add_row_numbers(df, [*keys, *order_by], output_col)
    group_stats = numbered.groupBy(*keys).agg(
        F.min(output_col).alias("_first"), count("*").alias("group_size")
    )
    return (
        lookup_join(numbered, group_stats, keys)
        .withColumn(output_col, expr(f"{output_col} - _first + 1"))
        .drop("_first")
    )


def add_previous_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``previous_<name>`` per column: the last preceding non-null value in the group. Keys must not be null."""
    numbered = add_row_numbers(df, [*keys, *order_by], "_row").withColumn(
        "_block", expr(f"_row DIV {block_rows}")
    )
    block_keys = [*keys, "_block"]
    preceding_rows = (
        Window.partitionBy(*block_keys)
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    # A group can span a block boundary only if it contains the first row of a block.
    boundary_groups = (
        numbered.where(f"_row = _block * {block_rows}").select(*keys).distinct()
    )
    carryover = (
        lookup_join(numbered, boundary_groups, keys, "semi")
        .groupBy(*block_keys)
        .agg(
            *[
                expr(
                    f"max_by({name}, _row) FILTER (WHERE {name} IS NOT NULL) AS {name}"
                )
                for name in columns
            ]
        )
        .select(
            *block_keys,
            *[
                last(name, True).over(preceding_blocks).alias(f"previous_{name}")
                for name in columns
            ],
        )
    )
    previous_cols = {
        f"previous_{name}": coalesce(
            last(name, True).over(preceding_rows), f"previous_{name}"
        )
        for name in columns
    }
    return (
        numbered.join(carryover, block_keys, "left")
        .withColumns(previous_cols)
        .drop("_row", "_block")
    )


def _materialize_range_partitions(
    df: DataFrame, order_by: Sequence[Column | str], **extra_cols: Column
) -> DataFrame:
    """Range-partition, sort and materialize the rows, because Spark resamples the range bounds on every evaluation."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = sorted_df.withColumns(
        {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
    )
    return materialize(indexed_df.withColumns(extra_cols))


def _compute_range_offsets(
    partitioned: DataFrame, start: int, size: Column, origin: Column
) -> tuple[Column, int]:
    """Accumulate range sizes from ``start``. Return each row's range offset minus ``origin``, and the end offset."""
    range_stats = sorted(partitioned.groupBy("_range").agg(size, origin).collect())
    offsets = [0] * (range_stats[-1][0] + 1 if range_stats else 1)
    for index, range_size, range_origin in range_stats:
        offsets[index] = start - range_origin
        start += range_size
    if start > 2**63:
        raise OverflowError("The numbers would not fit 64 bits.")
    return get(nested_literal(offsets, "ARRAY<BIGINT>"), "_range"), start

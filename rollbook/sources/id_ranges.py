"""Range-partition Parquet tables by id, so that a change reads and rewrites only the affected partitions.

Each partition is a folder named ``rollbook_ids=<min>..<max>``. Ids are sparse, so boundaries come from quantiles
rather than fixed intervals. A folder without such a name, such as an externally written table, may contain any id.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, get, lit, percentile_approx, when

from rollbook.operators.frames import nested_literal
from rollbook.sources.paths import SharedPath

# Config key and default for the target rows per range. A write that would exceed MAX_RANGES uses wider ranges.
ROWS_PER_RANGE_KEY = "spark.rollbook.rowsPerRange"
_DEFAULT_ROWS_PER_RANGE = 25_000
MAX_RANGES = 1_024

_PARTITION = "rollbook_ids"
_PLACE = "_range_place"
_PARTITION_PATH_PATTERN = re.compile(rf".*/{_PARTITION}=(-?\d+)\.\.(-?\d+)")


def parse_partition_range(folder: str) -> range | None:
    """Parse the id range from a partition path, or return None if the path has no range."""
    return (
        range(int(match[1]), int(match[2]) + 1)
        if (match := _PARTITION_PATH_PATTERN.fullmatch(folder))
        else None
    )


def split_into_even_ranges(spark: SparkSession, ids: range) -> list[range]:
    """Split consecutively allocated ids into evenly sized ranges without scanning any data."""
    id_count = ids.stop - ids.start
    num_ranges = _get_range_count(spark, id_count)
    return [
        range(*bounds)
        for bounds in pairwise(
            ids.start + id_count * i // num_ranges for i in range(num_ranges + 1)
        )
    ]


def compute_quantile_ranges(df: DataFrame, column: str) -> list[range]:
    """Return id ranges with roughly equal row counts, or an empty list if there are no non-null ids."""
    quantiles_expr = percentile_approx(
        column,
        nested_literal([n / MAX_RANGES for n in range(MAX_RANGES)], "ARRAY<DOUBLE>"),
    )
    count, min_id, max_id, quantiles = df.agg(
        F.count(column), F.min(column), F.max(column), quantiles_expr
    ).first()
    if not count:
        return []
    num_ranges = _get_range_count(df.sparkSession, count)
    split_points = (
        quantiles[MAX_RANGES * i // num_ranges] for i in range(1, num_ranges)
    )
    return [
        range(*bounds)
        for bounds in pairwise(sorted({min_id, *split_points, max_id + 1}))
    ]


def write_range_partitions(
    df: DataFrame, column: str, ranges: Sequence[range], folder: str
) -> list[str]:
    """Write rows to a new folder, partitioned by id range, and return the partition paths.

    All ids must fall within ``ranges``. Overlapping ranges are split into disjoint ones.
    """
    if len(set(ranges)) == 1:
        partition_path = (
            f"{folder}/{_PARTITION}={ranges[0].start}..{ranges[0].stop - 1}"
        )
        df.write.parquet(partition_path)
        return [partition_path]
    boundaries = _get_range_boundaries(ranges)
    partition_values = nested_literal(
        [f"{start}..{stop - 1}" for start, stop in pairwise([*boundaries, 2**63])],
        "ARRAY<STRING>",
    )
    indexed_df = _with_range_index(boundaries, df, column).hint("rebalance", _PLACE)
    indexed_df.withColumn(_PARTITION, get(partition_values, _PLACE)).drop(
        _PLACE
    ).write.partitionBy(_PARTITION).parquet(folder)
    return [
        f"{folder}/{name}"
        for name in SharedPath(df.sparkSession, folder).names()
        if "=" in name
    ]


def prune_partitions(
    folders: Sequence[str], ids_df: DataFrame, scan: Callable[[list[str]], DataFrame]
) -> list[str]:
    """Return the folders that may contain any of the ids. Collects range indexes rather than the ids themselves.

    Folders without a range are treated as one group, which is pruned if its statistics rule out every id between the
    minimum and the maximum.
    """
    (column,), folder_ranges = ids_df.columns, {
        folder: parse_partition_range(folder) for folder in folders
    }
    unpartitioned = [
        folder for folder, id_range in folder_ranges.items() if id_range is None
    ]
    folder_ranges = {
        folder: id_range
        for folder, id_range in folder_ranges.items()
        if id_range is not None
    }
    boundaries = _get_range_boundaries(list(folder_ranges.values()))
    indexed_df = _with_range_index(boundaries, ids_df, column)
    min_id, max_id, range_indexes = indexed_df.agg(
        F.min(column), F.max(column), collect_set(_PLACE)
    ).first()
    if min_id is None:
        return []
    if (
        unpartitioned
        and scan(unpartitioned).where(col(column).between(min_id, max_id)).isEmpty()
    ):
        unpartitioned = []
    matched_starts = sorted(boundaries[index] for index in range_indexes)
    return unpartitioned + [
        folder
        for folder, id_range in folder_ranges.items()
        if bisect_left(matched_starts, id_range.start)
        < bisect_right(matched_starts, id_range.stop - 1)
    ]


def _get_range_count(spark: SparkSession, row_count: int) -> int:
    return max(
        1,
        min(
            MAX_RANGES,
            -(
                -row_count
                // int(spark.conf.get(ROWS_PER_RANGE_KEY, str(_DEFAULT_ROWS_PER_RANGE)))
            ),
        ),
    )


def _get_range_boundaries(ranges: Sequence[range]) -> list[int]:
    """Split the int64 domain at every range endpoint and return the sorted lower bounds of the intervals."""
    return sorted(
        {
            -(2**63),
            *(
                bound
                for id_range in ranges
                for bound in (id_range.start, id_range.stop)
                if bound < 2**63
            ),
        }
    )


def _with_range_index(
    boundaries: Sequence[int], df: DataFrame, column: str
) -> DataFrame:
    """Add the index of the last boundary at or below each id, using binary search. Null ids get index 0.

    Each step is a separate projection, because Spark generates code for projections but interprets array loops.
    """
    boundary_array = nested_literal(boundaries, "ARRAY<BIGINT>")
    index = col(_PLACE)
    df = df.withColumn(_PLACE, lit(0))
    for bit in reversed(range((len(boundaries) - 1).bit_length())):
        candidate = index + (1 << bit)
        df = df.withColumn(
            _PLACE,
            when(get(boundary_array, candidate) <= col(column), candidate).otherwise(
                index
            ),
        )
    return df

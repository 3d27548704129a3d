"""Validation checks for rows of raw string cells. Each returns its failures as a DataFrame, with no size limit."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    count,
    element_at,
    expr,
    inline,
    lit,
    nullif,
    when,
    xxhash64,
)

from rollbook.functions.parsing import is_integer_text, parse_date
from rollbook.operators.joins import lookup_join, sparse_lookup_join
from rollbook.scratch import materialize


def find_first_failing_cell(
    df: DataFrame, fail_conditions: Mapping[str, Column]
) -> DataFrame:
    """Return the rows that fail any column check, with the ``column_name`` and ``raw_value`` of the first failure."""
    first_failure = coalesce(*_failure_structs(fail_conditions))
    return df.where(reduce(or_, fail_conditions.values())).select(
        "*", inline(array(first_failure))
    )


def find_failing_cells(
    df: DataFrame, fail_conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one row per cell that fails its check, with its ``column_name`` and ``raw_value``."""
    return df.where(reduce(or_, fail_conditions.values())).select(
        "*", inline(array_compact(array(*_failure_structs(fail_conditions))))
    )


def find_malformed_cells(
    df: DataFrame, integers: Sequence[str], dates: Sequence[str] = ()
) -> DataFrame:
    """Return the non-empty cells that cannot be parsed as their column's integer or date type."""
    malformed_conditions = {name: ~is_integer_text(name) for name in integers}
    malformed_conditions |= {name: parse_date(name).isNull() for name in dates}
    return find_failing_cells(
        df,
        {
            name: (col(name) != "") & is_malformed
            for name, is_malformed in malformed_conditions.items()
        },
    )


def validate_distinct_cells(
    df: DataFrame,
    id_cols: Sequence[str],
    value_cols: Sequence[str],
    find_invalid: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the cells in ``value_cols`` that ``find_invalid`` rejects, each with its row's ``id_cols``.

    ``find_invalid`` receives the distinct ``column_name`` and ``raw_value`` pairs and returns the invalid ones. Parsing
    and lookups therefore run once per distinct value rather than per row, and only the few failures are joined back.
    """
    cell_keys = ["column_name", "raw_value"]
    cells = df.unpivot(list(id_cols), list(value_cols), *cell_keys)
    return sparse_lookup_join(
        cells,
        materialize(find_invalid(cells.select(*cell_keys).distinct())),
        cell_keys,
        "inner",
    )


def find_duplicate_key_rows(
    df: DataFrame, keys: Sequence[str], position_col: str
) -> DataFrame:
    """Return the rows with a duplicate non-null key, with that key's ``record_count`` and ``first_<position_col>``."""
    key_stats = df.groupBy(*keys).agg(
        count("*").alias("record_count"),
        F.min(position_col).alias(f"first_{position_col}"),
    )
    return lookup_join(
        df, key_stats.where("record_count > 1"), keys, "inner", row_count="record_count"
    )


def find_duplicate_key_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows that may have a duplicate key, materialized so that exact checks can run on just these.

    Only an eight-byte hash of each key is shuffled. Hash collisions can cause rare false positives, but never false
    negatives.
    """
    hashed = df.withColumn("_hash", xxhash64(*keys))
    duplicate_hashes = materialize(hashed.groupBy("_hash").count().where("count > 1"))
    return materialize(
        sparse_lookup_join(
            hashed, duplicate_hashes, "_hash", "inner", row_count="count"
        ).drop("_hash", "count")
    )


def first_by_priority(column: str, priority_order: Sequence[str]) -> Column:
    """Aggregate ``column`` to the value that comes first in ``priority_order``, or null if none is present."""
    priority_array = lit(list(priority_order))
    return element_at(
        priority_array,
        F.min(nullif(array_position(priority_array, col(column)), lit(0))).cast("int"),
    )


def _failure_structs(fail_conditions: Mapping[str, Column]) -> list[Column]:
    return [
        when(
            condition,
            expr(f"named_struct('column_name', '{name}', 'raw_value', {name})"),
        )
        for name, condition in fail_conditions.items()
    ]

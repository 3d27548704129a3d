"""Small helpers for building and reshaping DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly, filling missing columns with nulls."""
    existing_cols = set(df.columns)
    source_cols = [
        F.col(f"`{field.name}`") if field.name in existing_cols else lit(None)
        for field in schema
    ]
    return df.select(
        [
            col.cast(field.dataType).alias(field.name)
            for col, field in zip(source_cols, schema)
        ]
    )


def add_missing_string_columns(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Add a null string column for each of ``col_names`` that is missing from ``df``."""
    missing_cols = [name for name in col_names if name not in df.columns]
    return (
        df.withColumns({name: lit(None).cast("string") for name in missing_cols})
        if missing_cols
        else df
    )


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested literal, sent to Spark as a single JSON string rather than element by element."""
    return from_json(lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as report labels that must appear even with a zero count."""
    return spark.range(1, numPartitions=1).select(
        inline(nested_literal(rows, f"ARRAY<STRUCT<{schema}>>"))
    )

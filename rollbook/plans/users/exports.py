"""CSV exports that give uploaders the ids they need for their spreadsheets."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
)

from rollbook.operators.frames import union_all
from rollbook.operators.joins import lookup_join
from rollbook.plans.exports import ExportKind
from rollbook.schema import RECORD_KEY, Tables, get_entity_rows
from rollbook.session import run_concurrently
from rollbook.sources.csv_files import read_csv_records
from rollbook.sources.listing import list_files
from rollbook.sources.text_files import to_csv_lines, write_csv_folder

USER_ID_FILES = ExportKind("user_ids", "user_rows")
OUTPUT_SUFFIX = "_output"
_EXCLUDED_COLUMNS = (*RECORD_KEY, "uploaded_at", "file_name", "id")


def upload_name(records: DataFrame) -> Column:
    """Return each record's source file name. Uploads from a table are named after their ``file_id``."""
    return (
        col("file_name")
        if "file_name" in records.columns
        else expr("file_id || '.csv'")
    )


def export_name(file_name: Column | str) -> Column:
    """Insert the output suffix before an upload's file extension. Distinct upload names never collide."""
    return regexp_replace(
        file_name, r"(?s)\A(.*?)(\.[^./]*|)\z", f"$1{OUTPUT_SUFFIX}$2"
    )


def render_lines_with_ids(records: DataFrame) -> DataFrame:
    """Render each file's records as CSV lines, preserving values and order, with ``id`` as the last column.

    Records read from CSV keep all of their source file's columns. An ``id`` column in the uploaded file is dropped.
    """
    if "cells" in records.columns:
        non_id_indices = (
            "filter(sequence(0, size(header) - 1), place -> header[place] <> 'id')"
        )
        header, cells = (
            expr(f"transform({non_id_indices}, place -> get({array_column}, place))")
            for array_column in ("header", "cells")
        )
    else:
        columns = [
            column for column in records.columns if column not in _EXCLUDED_COLUMNS
        ]
        header, cells = lit(columns), array(*columns)
    export_rows = records.select(
        export_name(upload_name(records)).alias("file"),
        "row_idx",
        array_append(header, "id").alias("header"),
        array_append(cells, col("id").cast("string")).alias("cells"),
    )
    return to_csv_lines(export_rows)


def read_files_with_ids(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read exported user id files, returning the source ``upload`` name, ``record_no``, the given columns and ``id``."""
    return read_csv_records(list_files(spark, path), [*columns, "id"]).select(
        regexp_extract("file_name", rf"\A(.*){OUTPUT_SUFFIX}", 1).alias("upload"),
        col("row_idx").alias("record_no"),
        *columns,
        col("id").cast("bigint"),
    )


def write_id_directory(tables: Tables, output_dir: str) -> DataFrame:
    """Write the ids and names of all orgs, users, locations and series, one CSV folder each, and return them."""
    parents = tables["orgs"].selectExpr("id AS parent_id", "name AS parent_name")
    users = tables["users"].selectExpr(
        "id", "nickname AS label", "email AS detail", "home_region_id AS parent_id"
    )
    series = get_entity_rows(tables, "series").selectExpr(
        "id", "name AS label", "org_id AS parent_id"
    )
    rows_by_entity = {
        "org": tables["orgs"].selectExpr("id", "name AS label", "org_type AS detail"),
        "user": lookup_join(users, parents, "parent_id"),
        "location": get_entity_rows(tables, "location").selectExpr(
            "id", "name AS label"
        ),
        "series": lookup_join(series, parents, "parent_id"),
    }
    id_directory = union_all(
        df.select(lit(entity).alias("entity"), "*")
        for entity, df in rows_by_entity.items()
    )
    outputs = {
        entity: id_directory.where(col("entity") == entity).drop("entity")
        for entity in rows_by_entity
    }
    run_concurrently(
        id_directory.sparkSession,
        *[
            partial(write_csv_folder, df, f"{output_dir}/{entity}")
            for entity, df in outputs.items()
        ],
    )
    return id_directory

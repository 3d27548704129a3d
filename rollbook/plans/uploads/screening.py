"""Classify a mixed folder of raw uploads by content as attendance files, user files or rejected files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    nullif,
    reverse,
    when,
)

from rollbook.operators.joins import lookup_join
from rollbook.plans.attendance import records as attendance
from rollbook.plans.users import checks as users
from rollbook.plans.users.imports import ALL_UPLOAD_COLUMNS
from rollbook.schema import RECORD_KEY
from rollbook.scratch import materialize
from rollbook.session import run_concurrently
from rollbook.sources.csv_files import Upload, read_uploads

# For each upload kind, the required headers that identify it and the columns its import reads. The first match is used.
COLUMNS_BY_UPLOAD_KIND = {
    "attendance": (attendance.REQUIRED_COLUMNS, attendance.ATTENDANCE_UPLOAD_COLUMNS),
    "users": (users.REQUIRED_CELLS, ALL_UPLOAD_COLUMNS),
}
EMPTY = "empty"
BAD_HEADER = "bad_header"
READABLE = "readable"
REJECTED = "rejected"


def screen_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    output_dir: str,
    header_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return each file's ``path`` and ``verdict``, plus its ``kind`` and ``record_count`` if it is readable.

    Records are written as Parquet to one subdirectory per kind in the new ``output_dir``, for ``read_screened``. Each
    keeps its ``file_name``, its ``row_idx`` and all its ``cells``. Every other file is listed in ``rejected`` with the
    ``cause``, and none of its records are written.
    """

    def resolve_headers(names: Sequence[str]) -> list[str]:
        return [(header_names or {}).get(name, name) for name in names]

    records, sources = read_uploads(spark, paths, [], whole_records=True)
    missing_headers = {
        kind: array_except(lit(resolve_headers(required)), "header")
        for kind, (required, _) in COLUMNS_BY_UPLOAD_KIND.items()
    }
    kind = coalesce(
        *[
            when(array_size(missing) == 0, name)
            for name, missing in missing_headers.items()
        ]
    )
    header_errors = [
        concat(array_join(missing, ", "), lit(f" for {name}"))
        for name, missing in missing_headers.items()
    ]
    classified_files = sources.select(
        "file_id",
        "source_path",
        col("source_name").alias("path"),
        when(col("size") == 0, EMPTY)
        .otherwise(coalesce("problem", when(kind.isNull(), BAD_HEADER), lit(READABLE)))
        .alias("verdict"),
        kind.alias("kind"),
        when(kind.isNotNull(), col("record_count")).alias("record_count"),
        when(col("size") == 0, "it has no bytes")
        .otherwise(
            coalesce(
                "cause",
                concat(lit("its header lacks "), concat_ws(" and ", *header_errors)),
            )
        )
        .alias("cause"),
    )
    outputs = {
        REJECTED: classified_files.where("kind IS NULL").select(
            "path", "source_path", "verdict", "cause"
        )
    }
    for name, (_, columns) in COLUMNS_BY_UPLOAD_KIND.items():
        kind_records = lookup_join(
            records,
            classified_files.where(col("kind") == name).select(
                "file_id", "source_path"
            ),
            "file_id",
            "inner",
        )
        value_columns = [
            _get_value_by_header(header).alias(column)
            for column, header in zip(columns, resolve_headers(columns))
        ]
        outputs[name] = kind_records.select(
            *RECORD_KEY, "file_name", "source_path", *value_columns, "header", "cells"
        )
    run_concurrently(
        spark,
        *[
            partial(df.write.parquet, f"{output_dir}/{name}")
            for name, df in outputs.items()
        ],
    )
    return classified_files.select("path", "verdict", "kind", "record_count")


def read_screened(spark: SparkSession, *paths: str) -> Upload:
    """Read Parquet records as an upload. Records written by ``screen_files`` keep their source file metadata."""
    records = spark.read.parquet(*paths)
    if "source_path" not in records.columns:
        return Upload(records, None)
    if len(paths) > 1:
        raise ValueError(
            "Each screening numbers its files anew, so import their folders one at a time."
        )
    sources = records.selectExpr(
        "file_id", "file_name AS source_name", "source_path"
    ).distinct()
    return Upload(records.drop("source_path"), materialize(sources))


def _get_value_by_header(header_name: str) -> Column:
    """Return a record's value for the last occurrence of ``header_name``, or null if the header is missing."""
    position_from_end = nullif(array_position(reverse("header"), header_name), lit(0))
    return get("cells", (array_size("header") - position_from_end).cast("int"))

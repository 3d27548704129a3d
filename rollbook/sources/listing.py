"""List files recursively into a DataFrame. Spark's built-in listing skips names that start with an underscore."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rollbook.functions.text import natural_sort_key
from rollbook.operators.frames import create_literal_df, union_all
from rollbook.operators.joins import repartition_across_tasks
from rollbook.operators.ordering import add_row_numbers
from rollbook.scratch import materialize
from rollbook.shipping import ship_library
from rollbook.sources.batches import iter_batches
from rollbook.sources.paths import SharedPath, resolve_arrow_path

# Marker, checksum and temporary files that writers and file managers leave alongside data files.
_MARKER_FILE_PATTERN = re.compile(r"_SUCCESS|\.DS_Store|\..*\.(crc|tmp)")
# The staging directory of ``write_named_files``, which may be deleted at any time.
_STAGING_DIR_PATTERN = re.compile(r"\.drafts-[0-9a-f]{32}")
_FILE_NUMBER_EXPR = (
    r"try_cast(regexp_extract(name, r'\A(0|[1-9][0-9]*)\.csv\z') AS BIGINT)"
)
# Directories have a null size.
_ENTRY_SCHEMA = "name STRING, uri STRING, size BIGINT"
_ENTRY_ARROW_SCHEMA = pa.schema(
    {"name": pa.string(), "uri": pa.string(), "size": pa.int64()}
)


class FileListing(NamedTuple):
    """Each file's ``uri``, ``size`` and ``name`` relative to the input paths' common root, plus summary statistics."""

    files: DataFrame
    count: int
    total_bytes: int
    largest: int
    all_numbered: bool


def find_files(spark: SparkSession, paths: str | Sequence[str]) -> FileListing:
    """Recursively list the given files, directories or globs. Executors list the directories one level at a time."""
    ship_library(spark)
    numbered_count_expr = f"count({_FILE_NUMBER_EXPR}) FILTER (WHERE size IS NOT NULL)"
    stats_exprs = [
        "count(size)",
        "coalesce(sum(size), 0)",
        "coalesce(max(size), 0)",
        numbered_count_expr,
    ]
    pending_df = create_literal_df(
        spark, _resolve_root_entries(spark, paths), _ENTRY_SCHEMA
    )
    file_dfs = []
    level_stats = []
    while pending_df is not None:
        entries_df = materialize(
            pending_df.mapInArrow(_list_directories, _ENTRY_SCHEMA)
        )
        dir_count, *stats = entries_df.selectExpr(
            "count_if(size IS NULL)", *stats_exprs
        ).first()
        file_dfs.append(entries_df.where("size IS NOT NULL"))
        level_stats.append(stats)
        pending_df = (
            repartition_across_tasks(entries_df.where("size IS NULL"), "uri")
            if dir_count
            else None
        )
    counts, total_sizes, max_sizes, numbered_counts = zip(*level_stats)
    return FileListing(
        union_all(file_dfs),
        sum(counts),
        sum(total_sizes),
        max(max_sizes),
        sum(numbered_counts) == sum(counts),
    )


def list_files(spark: SparkSession, paths: str | Sequence[str]) -> FileListing:
    """Run ``find_files`` and add a ``file_id`` that follows the natural sort order of the file names.

    ``9.csv`` always sorts before ``10.csv``. If every name has the form ``<number>.csv``, that number is the id.
    """
    listing = find_files(spark, paths)
    if listing.all_numbered:
        return listing._replace(
            files=listing.files.withColumn("file_id", expr(_FILE_NUMBER_EXPR))
        )
    return listing._replace(
        files=add_row_numbers(
            listing.files, [natural_sort_key("name"), "name"], "file_id"
        )
    )


def _resolve_root_entries(
    spark: SparkSession, paths: str | Sequence[str]
) -> list[dict]:
    """Resolve paths and globs to listing entries, dropping any that are nested under another matched directory."""
    entries = {}
    for path in [paths] if isinstance(paths, str) else paths:
        for root in SharedPath(spark, path).matches():
            fs, location = resolve_arrow_path(root.uri)
            info = fs.get_file_info(location)
            entries[location] = root.uri, info.size if info.is_file else None
    dir_prefixes = tuple(
        f"{location}/" for location, (_, size) in entries.items() if size is None
    )
    common_root = posixpath.commonpath(
        [
            posixpath.dirname(location + "/" * (size is None))
            for location, (_, size) in entries.items()
        ]
    )
    return [
        {
            "name": location.removeprefix(common_root).lstrip("/"),
            "uri": uri,
            "size": size,
        }
        for location, (uri, size) in entries.items()
        if not location.startswith(dir_prefixes)
    ]


def _list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    entries = (
        entry
        for row in rows
        for entry in (_list_children(row) if row["size"] is None else [row])
    )
    for entry_batch in iter_batches(entries, lambda entry: len(entry["uri"])):
        yield pa.RecordBatch.from_pylist(entry_batch, _ENTRY_ARROW_SCHEMA)


def _list_children(directory: dict) -> Iterator[dict]:
    fs, location = resolve_arrow_path(directory["uri"])
    return (
        {
            "name": posixpath.join(directory["name"], entry.base_name),
            "uri": f"{directory['uri']}/{quote(entry.base_name)}",
            "size": entry.size if entry.is_file else None,
        }
        for entry in fs.get_file_info(FileSelector(location))
        if (entry.is_file and not _MARKER_FILE_PATTERN.fullmatch(entry.base_name))
        or (
            entry.type == FileType.Directory
            and not _STAGING_DIR_PATTERN.fullmatch(entry.base_name)
        )
    )

"""Reconcile a store's committed imports with the backout scripts and user id files on disk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from rollbook.operators.frames import union_all
from rollbook.operators.ordering import add_row_numbers
from rollbook.plans.attendance.scripts import BACKOUT_SCRIPTS, parse_script_deletions
from rollbook.plans.exports import exports_root, owed_exports, restore_exports
from rollbook.plans.users.exports import USER_ID_FILES
from rollbook.sources.csv_files import read_csv_records
from rollbook.sources.listing import find_files
from rollbook.sources.store import Store


def recover_exports(store: Store) -> DataFrame:
    """Regenerate missing or truncated exports using only the store. Tables and complete files are left unchanged.

    Returns one row per expected export, with its status in ``found``: ``missing``, ``partial`` or ``whole``. A file is
    ``whole`` if its size matches the size recorded at import.
    """
    statuses = restore_exports(
        store, [BACKOUT_SCRIPTS, USER_ID_FILES], owed_exports(store)
    )
    return statuses.select("source", "file_id", "source_path", "file", "found")


def count_exported_rows(store: Store) -> DataFrame:
    """Return, for each expected export ``file``, the ``row_count`` of distinct table rows it references on disk."""
    expected_exports = owed_exports(store)
    listing = find_files(store.spark, exports_root(store))
    deletion_counts = parse_script_deletions(listing).selectExpr(
        "import_id", "id_count AS row_count"
    )
    user_file_names = expected_exports.where(
        col("kind") == USER_ID_FILES.name
    ).selectExpr("file AS name")
    files = add_row_numbers(
        listing.files.join(user_file_names, "name", "semi"), ["name"], "file_id"
    )
    user_ids = (
        read_csv_records(listing._replace(files=files), ["id"])
        .selectExpr("file_name AS file", "id")
        .distinct()
    )
    row_counts = [
        deletion_counts.join(expected_exports, "import_id"),
        user_ids.withColumn("row_count", lit(1)),
        expected_exports.select("file"),
    ]
    return (
        union_all(row_counts)
        .groupBy("file")
        .agg(expr("coalesce(sum(row_count), 0) AS row_count"))
    )

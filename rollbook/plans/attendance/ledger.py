"""The attendance import ledger. Each loaded file is a *run* with a unique ``import_id`` that is never reused.

This distinguishes files with the same name, even if their content is identical. Three append-only tables in the store
hold the runs, the ids that each run created, and the backouts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    count,
    explode,
    expr,
    lit,
    replace,
    url_decode,
    when,
)

from rollbook.operators.ordering import add_group_row_numbers
from rollbook.schema import Tables
from rollbook.scratch import materialize
from rollbook.sources.paths import SharedPath

RUNS = "import_runs"
MANIFEST = "import_manifest"
BACKOUTS = "import_backouts"
# Maps each loaded table, child tables first, to the column that the manifest records as ``row_id``.
MANIFEST_COLUMNS = {
    "attendance_type_links": "attendance_id",
    "attendance": "id",
    "event_instances": "id",
}
LIVE, BACKED_OUT = "live", "backed_out"


class AmbiguousRunError(LookupError):
    """Raised when a name or file id matches more than one run."""


def with_sources(files: DataFrame, sources: DataFrame | None) -> DataFrame:
    """Add ``source_name`` and ``source_path`` by ``file_id``. Without ``sources``, both default to ``<file_id>.csv``."""
    if sources is not None:
        return files.join(
            sources.select("file_id", "source_name", "source_path"), "file_id", "left"
        )
    return files.withColumns(
        dict.fromkeys(["source_name", "source_path"], expr("file_id || '.csv'"))
    )


def sources_from_file_ids(uploads: DataFrame) -> DataFrame:
    """Build synthetic sources for uploads read from a table, so that importing them writes backout scripts."""
    return materialize(with_sources(uploads.select("file_id").distinct(), None))


def get_ledger(tables: Tables) -> DataFrame:
    """Return every run with its ``status`` and the ``backed_out_at`` and ``rows_deleted`` of its backout, if any."""
    if RUNS not in tables:
        raise LookupError("No attendance import has been committed to this store.")
    empty_backouts = (
        tables[RUNS]
        .selectExpr("import_id", "imported_at AS backed_out_at", "0L AS rows_deleted")
        .limit(0)
    )
    runs = (
        tables[RUNS]
        .join(tables.get(BACKOUTS, empty_backouts), "import_id", "left")
        .fillna({"rows_deleted": 0})
    )
    return runs.withColumn(
        "status", expr(f"IF(backed_out_at IS NULL, '{LIVE}', '{BACKED_OUT}')")
    )


def get_active_runs(tables: Tables) -> DataFrame:
    return get_ledger(tables).where("backed_out_at IS NULL")


def get_numbered_runs(tables: Tables) -> DataFrame:
    """Return the ledger with ``run_no`` (in import order) and ``run_count`` computed per ``source_name``."""
    numbered = add_group_row_numbers(
        get_ledger(tables), ["source_name"], ["import_id"], "run_no"
    )
    return numbered.withColumnRenamed("group_size", "run_count")


def find_runs_by_file_id(tables: Tables, files: DataFrame) -> DataFrame:
    """Return the runs for the given ``file_id`` values. Raise ``AmbiguousRunError`` if any has multiple runs."""
    runs = materialize(
        get_ledger(tables).join(files.select("file_id"), "file_id", "semi")
    )
    _raise_if_ambiguous(runs, "file_id")
    return runs


def find_runs_by_name(tables: Tables, names: Sequence[str]) -> DataFrame:
    """Return the run for each name, a file path or path suffix. Raise ``LookupError`` unless exactly one run matches."""
    runs = get_ledger(tables)
    path = concat(lit("/"), url_decode(replace("source_path", lit("+"), lit("%2B"))))
    name_matches = [
        when(
            path.endswith(f"/{name}")
            | (path == f"/{SharedPath(runs.sparkSession, name)}"),
            name,
        )
        for name in names
    ]
    matched_runs = materialize(
        runs.withColumn("name", explode(array_compact(array(*name_matches)))).distinct()
    )
    _raise_if_ambiguous(matched_runs, "name")
    if unmatched_names := set(names) - {run.name for run in matched_runs.collect()}:
        raise LookupError(f"No import is called {min(unmatched_names)}")
    return matched_runs.drop("name")


def _raise_if_ambiguous(runs: DataFrame, key_column: str) -> None:
    run_counts = runs.groupBy(key_column).agg(
        count("*").alias("runs"), F.min("import_id"), F.max("import_id")
    )
    if example := run_counts.where("runs > 1").first():
        raise AmbiguousRunError(
            "{} fits {} imports, among them {} and {}; choose by import id".format(
                *example
            )
        )

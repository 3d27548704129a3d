"""Apply corrections to attendance files that passed validation but referenced the wrong org, location or series.

Submitters fix the id and resubmit the whole file, so two files are *versions* of each other if they match, record by
record, on all but those three columns. The version with the highest ``file_id`` has the correct ids. It is *current*,
as is any other version with the same ids (ignoring padding); the rest are *outdated*.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit, struct

from rollbook.functions.keys import digest
from rollbook.functions.parsing import parse_integer
from rollbook.operators.compare import group_fingerprint
from rollbook.operators.frames import create_literal_df, union_all
from rollbook.operators.joins import lookup_join, reusable_lookup_join
from rollbook.plans.attendance.backout import plan_backout
from rollbook.plans.attendance.checks import LOADED, validate_uploads
from rollbook.plans.attendance.imports import BackoutScriptSink
from rollbook.plans.attendance.ledger import (
    BACKED_OUT,
    LIVE,
    RUNS,
    get_ledger,
    with_sources,
)
from rollbook.plans.attendance.load import plan_load
from rollbook.plans.attendance.records import (
    ATTENDANCE_UPLOAD_COLUMNS,
    select_raw_columns,
)
from rollbook.plans.outcome import JobResult, frees_scratch
from rollbook.schema import RECORD_KEY, Tables
from rollbook.scratch import materialize
from rollbook.sources.changes import Change
from rollbook.sources.store import Store, get_commit_target

CORRECTABLE_ID_COLUMNS = ("org_id", "location_id", "series_id")
CURRENT, OUTDATED = "current", "outdated"
KEPT, SKIPPED = "kept", "skipped"


@frees_scratch
def import_corrections(
    uploads: DataFrame,
    target: Store,
    *,
    commit: bool = False,
    sources: DataFrame | None = None,
) -> JobResult:
    """Keep one current version of each file in the store, and back out the imports of its other versions.

    The uploads must include the earlier versions, unchanged and at the paths they were imported from. Backouts and
    loads are committed atomically, so readers never see duplicate or missing events. The job is idempotent.

    A correction that fails validation replaces nothing. One that was manually backed out is not reloaded, and its
    versions are left unchanged. For each non-empty file, the summary has its ``verdict`` (``current``, ``outdated`` or
    the failed check), the ``action`` taken, and the ``standing_file_id`` of the version retained in the store.
    """
    store = get_commit_target(target, commit)
    validation = validate_uploads(uploads, store.tables)
    files = materialize(validation.fingerprints())
    runs = _find_matching_runs(with_sources(files, sources), store.tables)
    # An imported file can be replaced even if it now fails validation, e.g. its incorrect org has since been merged.
    rejected = validation.rejections().join(runs, "file_id", "anti")
    plan = materialize(
        _select_versions_to_keep(resolve_file_versions(uploads, rejected), runs)
    )

    with BackoutScriptSink(store, files, sources) as sink:
        superseded_runs = runs.join(plan, "file_id").where(
            "standing_file_id IS NOT NULL AND NOT import_id <=> kept_import_id"
        )
        backout = (
            plan_backout(store, superseded_runs)[0]
            if RUNS in store.tables
            else Change()
        )
        files_to_load = plan.where(col("action") == LOADED)
        if not files_to_load.isEmpty():
            excluded_files = files.join(files_to_load, "file_id", "anti")
            sink.commit_load(
                plan_load(
                    validation.events,
                    validation.records,
                    store,
                    sources,
                    excluded_files,
                ),
                backout,
            )
        elif backout.table_names:
            store.commit(backout)

    summary = union_all(
        [plan.drop("kept_import_id"), rejected.withColumn("action", lit(SKIPPED))]
    )
    return JobResult(
        summary,
        store.tables,
        {
            "violations": lookup_join(
                validation.violations(), rejected, "file_id", "semi"
            )
        },
    )


def find_id_corrections(uploads: DataFrame, tables: Tables) -> DataFrame:
    """For each outdated loadable file, return every ``wrong_id``, the ``right_id`` replacing it, and the record count.

    One of the two ids is null when a series was added or removed.
    """
    validation = validate_uploads(uploads, tables, to_load=False)
    outdated_files = materialize(
        resolve_file_versions(uploads, validation.rejections()).where("NOT is_current")
    )
    parsed_ids = validation.records.select(
        *RECORD_KEY, struct(*_parse_correctable_ids()).alias("place")
    )
    outdated_records = reusable_lookup_join(
        parsed_ids, outdated_files, "file_id", "inner"
    )
    latest_file_ids = outdated_files.select("latest_file_id").distinct()
    latest_records = lookup_join(
        parsed_ids.toDF("latest_file_id", "row_idx", "right_place"),
        latest_file_ids,
        "latest_file_id",
        "semi",
    )
    stack_args = ", ".join(
        f"'{name}', place.{name}, right_place.{name}" for name in CORRECTABLE_ID_COLUMNS
    )
    id_pairs = lookup_join(
        outdated_records, latest_records, ["latest_file_id", "row_idx"], "inner"
    ).selectExpr(
        "file_id",
        "latest_file_id AS corrected_by",
        f"stack({len(CORRECTABLE_ID_COLUMNS)}, {stack_args}) AS (column_name, wrong_id, right_id)",
    )
    changed = id_pairs.where("wrong_id IS DISTINCT FROM right_id")
    return changed.groupBy(*changed.columns).agg(count("*").alias("record_count"))


def resolve_file_versions(uploads: DataFrame, excluded_files: DataFrame) -> DataFrame:
    """Return the ``latest_file_id`` and ``is_current`` flag for each ``file_id`` not in ``excluded_files``.

    Each file is reduced map-side to two checksums, which avoids shuffling records or comparing files pairwise.
    """
    content_columns = [
        name for name in ATTENDANCE_UPLOAD_COLUMNS if name not in CORRECTABLE_ID_COLUMNS
    ]
    records = select_raw_columns(uploads).select(
        *RECORD_KEY,
        digest("row_idx", *content_columns).alias("content"),
        *_parse_correctable_ids(),
    )
    digests = records.withColumn("places", digest("row_idx", *CORRECTABLE_ID_COLUMNS))
    checksums = digests.groupBy("file_id").agg(
        *[group_fingerprint(name).alias(name) for name in ("content", "places")]
    )
    files = materialize(checksums.join(excluded_files, "file_id", "anti"))
    latest_versions = files.groupBy("content").agg(
        expr("max(file_id) AS latest_file_id"),
        expr("max_by(places, file_id) AS latest_places"),
        expr("count(*) AS versions"),
    )
    versions = lookup_join(files, latest_versions, "content", row_count="versions")
    return versions.selectExpr(
        "file_id", "latest_file_id", "places = latest_places AS is_current"
    )


def _parse_correctable_ids() -> list[Column]:
    return [parse_integer(name).alias(name) for name in CORRECTABLE_ID_COLUMNS]


def _find_matching_runs(files: DataFrame, tables: Tables) -> DataFrame:
    """Match runs to files by path and fingerprint; return the file's id with the run's ``import_id`` and ``status``."""
    if RUNS not in tables:
        return create_literal_df(
            files.sparkSession, [], "file_id BIGINT, import_id BIGINT, status STRING"
        )
    runs = (
        get_ledger(tables).drop("file_id").join(files, ["source_path", "fingerprint"])
    )
    return materialize(runs.select("file_id", "import_id", "status"))


def _select_versions_to_keep(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep the earliest live run of a current version, falling back to the latest version if it was never loaded."""
    run_history = runs.groupBy("file_id").agg(
        expr(f"min(import_id) FILTER (WHERE status = '{LIVE}') AS live_import_id"),
        expr("count(*) AS runs"),
    )
    files = materialize(versions.join(run_history, "file_id", "left"))
    fallback_expr = "max(IF(file_id = latest_file_id AND runs IS NULL, file_id, NULL))"
    retained_versions = (
        files.where("is_current")
        .groupBy("latest_file_id")
        .agg(
            expr(
                f"coalesce(min_by(file_id, live_import_id), {fallback_expr}) AS standing_file_id"
            ),
            expr("min(live_import_id) AS kept_import_id"),
        )
    )
    action_expr = (
        f"CASE WHEN live_import_id IS NULL THEN IF(file_id = standing_file_id, '{LOADED}', '{SKIPPED}') "
        f"WHEN file_id <> standing_file_id THEN '{BACKED_OUT}' ELSE '{KEPT}' END"
    )
    return lookup_join(files, retained_versions, "latest_file_id").selectExpr(
        "file_id",
        f"IF(is_current, '{CURRENT}', '{OUTDATED}') AS verdict",
        f"{action_expr} AS action",
        "standing_file_id",
        "kept_import_id",
    )

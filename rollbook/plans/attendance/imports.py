"""Attendance import jobs. Each is a dry run unless ``commit`` is set.

The jobs take the uploaded records and, for the ledger, the ``sources`` that ``read_files`` returns with them. With
``sources``, each commit is followed by one backout script per loaded file, written to that version's
``SCRIPTS_EXPORT_NAME`` export folder. If a job is interrupted between the two steps, rerunning it writes the pending
scripts without reloading those files.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx

from rollbook.operators.frames import union_all
from rollbook.operators.joins import lookup_join, narrowed, sparse_lookup_join
from rollbook.operators.validation import first_by_priority
from rollbook.plans.attendance.checks import (
    CHECKS,
    LOADED,
    ValidationResult,
    validate_uploads,
)
from rollbook.plans.attendance.ledger import RUNS, get_active_runs, with_sources
from rollbook.plans.attendance.load import LoadPlan, plan_load
from rollbook.plans.attendance.records import ATTENDANCE_UPLOAD_COLUMNS, fingerprints
from rollbook.plans.attendance.scripts import (
    BACKOUT_SCRIPTS,
    render_script_lines,
    with_script_names,
)
from rollbook.plans.exports import ExportSink
from rollbook.plans.outcome import JobResult, frees_scratch
from rollbook.schema import RECORD_KEY
from rollbook.scratch import materialize, release, scratch_scope
from rollbook.session import run_concurrently
from rollbook.sources.changes import Change
from rollbook.sources.csv_files import Upload, get_read_violations, read_uploads
from rollbook.sources.store import Store, Target, get_commit_target

# Store tables holding the latest import's reports and all records quarantined so far.
SUMMARY = "attendance_import_summary"
VIOLATIONS = "attendance_import_violations"
QUARANTINE = "attendance_quarantine"
# The export folder for the scripts that back out a commit's runs.
SCRIPTS_EXPORT_NAME = BACKOUT_SCRIPTS.name


class BackoutScriptSink(ExportSink):
    """Commits the load plans of one import and, if ``sources`` is given, writes a backout script for each run."""

    def __init__(self, store: Target, files: DataFrame, sources: DataFrame | None):
        """``files`` holds the ``fingerprint`` of each ``file_id`` that has records."""
        uploaded_files = None
        if sources is not None:
            uploaded_files = (
                sources.select("file_id", "source_path")
                .join(files, "file_id", "left")
                .fillna(0)
            )
        super().__init__(BACKOUT_SCRIPTS, store, uploaded_files)

    def standing(self) -> DataFrame | None:
        """Return the ``file_id`` values that an interrupted import already loaded and whose runs are still active."""
        if self.loaded_before is None:
            return None
        return self.loaded_before.join(
            get_active_runs(self.store.tables), "import_id", "semi"
        ).select("file_id")

    def left_out(self, violations: DataFrame) -> DataFrame:
        """Return the ``file_id`` values to skip: files with violations and those already loaded (see ``standing``)."""
        return union_all(
            files.select("file_id")
            for files in (violations, self.standing())
            if files is not None
        )

    def commit_load(
        self,
        plan: LoadPlan,
        extra_change: Change = Change(),
        staged: Mapping | None = None,
    ) -> None:
        runs = with_script_names(plan.runs)
        files = runs.select("file_id", "import_id", "file")
        self.commit(
            plan.change() | extra_change,
            files,
            lambda: render_script_lines(runs, plan.manifest()),
            staged,
        )


def read_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    header_names: Mapping[str, str] | None = None,
) -> Upload:
    """Read CSV files with a header row as attendance uploads. Unreadable or empty files contribute no records."""
    return read_uploads(spark, paths, ATTENDANCE_UPLOAD_COLUMNS, header_names)


def import_folders(
    paths: str | Sequence[str], target: Store, *, commit: bool = False
) -> JobResult:
    """Run ``import_files`` on all CSV files found recursively under ``paths``, regardless of file name."""
    records, sources = read_files(target.spark, paths)
    return import_files(records, target, commit=commit, sources=sources)


@frees_scratch
def import_files(
    uploads: DataFrame,
    target: Store,
    *,
    commit: bool = False,
    sources: DataFrame | None = None,
) -> JobResult:
    """Load each file that passes all checks in full, and report the violations of the rest.

    The rows, the ledger entries needed to back them out and the reports are written in one commit. Rows are not
    deduplicated against stored workouts, so reimporting a file appends it again. The summary has one row per file.

    With ``sources``, the reports include file names and cover empty files too. An unreadable file's verdict is
    its read error, such as ``bad_encoding``, and its single violation gives the cause.
    """
    return commit_files(
        validate_uploads(uploads, target.tables),
        get_commit_target(target, commit),
        sources,
    )


def commit_files(
    validation: ValidationResult, store: Target, sources: DataFrame | None = None
) -> JobResult:
    """Run the commit step of ``import_files``, for jobs that do their own validation."""
    summary, violations, empty_files = (
        validation.summary(),
        validation.violations(),
        None,
    )
    if sources is not None:
        file_names = sources.select("file_id", "source_name")
        read_violations = get_read_violations(sources)
        files_with_verdict = (
            validation.events.select("file_id")
            .union(read_violations.select("file_id"))
            .distinct()
        )
        empty_files = materialize(
            file_names.join(files_with_verdict, "file_id", "anti")
        )
        zero_counts = {
            name: lit(0).cast("bigint")
            for name in summary.columns
            if name.endswith("_count")
        }
        empty_summary = empty_files.select("file_id").withColumns(
            {"verdict": lit(LOADED), **zero_counts}
        )
        unreadable_summary = read_violations.selectExpr(
            "file_id", "failed_check AS verdict"
        )
        summary = file_names.join(
            union_all([summary, empty_summary, unreadable_summary]), "file_id"
        )
        violations = union_all(
            [
                lookup_join(violations, file_names, "file_id"),
                read_violations.join(file_names, "file_id"),
            ]
        )
    with BackoutScriptSink(store, validation.fingerprints(), sources) as sink:
        excluded_files = sink.left_out(validation.faults)
        plan, staged_reports = run_concurrently(
            store.spark,
            lambda: plan_load(
                validation.events,
                validation.records,
                store,
                sources,
                excluded_files,
                empty_files,
            ),
            lambda: store.stage(
                Change(replace={SUMMARY: summary, VIOLATIONS: violations})
            ),
        )
        sink.commit_load(plan, staged=staged_reports)
    reports = {
        "violations": store.tables[VIOLATIONS],
        "runs": plan.runs,
        "manifest": plan.manifest(),
    }
    return JobResult(
        store.tables[SUMMARY], store.tables, {**reports, **plan.by_table()}
    )


@frees_scratch
def import_sound_events(
    uploads: DataFrame,
    target: Store,
    *,
    commit: bool = False,
    sources: DataFrame | None = None,
) -> JobResult:
    """Validate each event independently: load the valid ones and quarantine the records of the rest unchanged.

    The summary has one row per event.
    """
    store = get_commit_target(target, commit)
    validation = validate_uploads(uploads, store.tables)
    event_keys = validation.records.select(*RECORD_KEY, "event_key")
    violations = validation.faults.join(
        narrowed(event_keys, validation.faults.select(*RECORD_KEY)), list(RECORD_KEY)
    )
    invalid_events = materialize(
        violations.groupBy("event_key").agg(
            first_by_priority("failed_check", CHECKS).alias("verdict")
        )
    )
    events = sparse_lookup_join(validation.events, invalid_events, "event_key").fillna(
        {"verdict": LOADED}
    )

    quarantine_keys = materialize(
        sparse_lookup_join(event_keys, invalid_events, "event_key", "inner").drop(
            "event_key"
        )
    )
    data_columns = [
        f"`{name}`" for name in uploads.drop("verdict", *RECORD_KEY).columns
    ]
    quarantined = sparse_lookup_join(
        uploads.select(*RECORD_KEY, *data_columns), quarantine_keys, RECORD_KEY, "inner"
    )
    valid_records = sparse_lookup_join(
        validation.records, quarantine_keys, RECORD_KEY, "anti"
    )
    with BackoutScriptSink(store, validation.fingerprints(), sources) as sink:
        if (already_loaded := sink.standing()) is not None:
            quarantined = lookup_join(quarantined, already_loaded, "file_id", "anti")
        plan = plan_load(
            events.where(col("verdict") == LOADED),
            valid_records,
            store,
            sources,
            already_loaded,
        )
        sink.commit_load(plan, Change(append={QUARANTINE: quarantined}))
    summary = events.select("file_id", "first_row_idx", "record_count", "verdict")
    return JobResult(
        summary,
        store.tables,
        {"quarantine": quarantined, "runs": plan.runs, "manifest": plan.manifest()},
    )


def import_in_batches(
    uploads: DataFrame, target: Store, batches: int, sources: DataFrame | None = None
) -> None:
    """Load the valid files with one commit per batch, so that an interrupted job loses at most one batch.

    A file is skipped if an active run matches both its path and its fingerprint. The job is therefore resumable and
    idempotent, while new content under a previously imported name is still loaded.
    """
    with scratch_scope():
        files = (
            fingerprints(uploads)
            if sources is None
            else materialize(fingerprints(uploads))
        )
        with BackoutScriptSink(target, files, sources) as sink:
            for plan in iter_pending_loads(uploads, target, batches, sources):
                sink.commit_load(plan)
                release(plan.attendance)


def iter_pending_loads(
    uploads: DataFrame, store: Store, batches: int, sources: DataFrame | None = None
) -> Iterator[LoadPlan]:
    """Yield load plans for valid files not yet imported, in up to ``batches`` ranges with similar event counts.

    Each plan allocates ids from the store's current state, so commit it before requesting the next one.
    """
    if RUNS in store.tables:
        files = with_sources(fingerprints(uploads), sources)
        imported = materialize(
            files.join(
                get_active_runs(store.tables), ["source_path", "fingerprint"], "semi"
            )
        )
        uploads = lookup_join(uploads, imported, "file_id", "anti")
    validation = validate_uploads(uploads, store.tables)
    events = validation.events
    records = validation.records
    lower_bounds = _batch_lower_bounds(validation.loadable()[0], batches)
    for lower, upper in pairwise([*lower_bounds, None]):
        batch_filter = (
            f"file_id >= {lower}"
            if upper is None
            else f"file_id >= {lower} AND file_id < {upper}"
        )
        yield plan_load(
            events.where(batch_filter),
            records.where(batch_filter),
            store,
            sources,
            validation.faults,
        )


def _batch_lower_bounds(events: DataFrame, batches: int) -> list[int]:
    quantiles = [index / batches for index in range(batches)]
    min_file_id, bounds = events.agg(
        F.min("file_id"), percentile_approx("file_id", quantiles)
    ).first()
    return (
        []
        if min_file_id is None
        else sorted(
            {min_file_id, *(bound for bound in bounds[1:] if bound > min_file_id)}
        )
    )

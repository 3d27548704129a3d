"""Import, merge and audit the tables in a store. Jobs that modify tables are dry runs unless --commit is given."""

from __future__ import annotations

import inspect
import json
import logging
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.operators.frames import conform_to_schema, create_literal_df
from rollbook.plans.attendance import (
    backout,
    corrections,
    imports,
    incremental,
    ledger,
    scripts,
    spreadsheets,
)
from rollbook.plans.attendance.versions import import_corrections
from rollbook.plans.audits import orphans, repairs
from rollbook.plans.catalog import QUERIES
from rollbook.plans.matching import clusters
from rollbook.plans.merges import chains, folding, jobs, undo
from rollbook.plans.merges.requests import read_requests
from rollbook.plans.outcome import JobResult
from rollbook.plans.uploads import recovery, screening
from rollbook.plans.users import history
from rollbook.plans.users import imports as user_imports
from rollbook.schema import INPUT_TABLES, Tables
from rollbook.session import build_session
from rollbook.sources.changes import Change
from rollbook.sources.csv_files import Upload
from rollbook.sources.database import Database, extract_snapshot, publish_store
from rollbook.sources.store import Store, open_store
from rollbook.streaming import attendance as attendance_streams
from rollbook.streaming.org_merges import merge_orgs_continuously
from rollbook.streaming.runner import await_all, read_input_stream
from rollbook.streaming.users import upsert_continuously

# Batch and streaming job registries: name -> (job function, input table or None).
JOBS = {
    "import-attendance": (imports.import_files, "post_rows"),
    "import-sound-events": (imports.import_sound_events, "post_rows"),
    "import-new-attendance": (incremental.import_new_attendance, "post_rows"),
    "import-corrections": (import_corrections, "post_rows"),
    "back-out-resubmissions": (backout.back_out_resubmissions, "post_rows"),
    "import-users": (user_imports.import_user_files, "user_rows"),
    "record-user-history": (history.record_history, "user_rows"),
    "create-accounts": (user_imports.create_accounts, "user_rows"),
    "merge-users": (jobs.merge_users, "merge_requests"),
    "merge-orgs": (jobs.merge_orgs, "merge_requests"),
    "merge-orgs-with-members": (jobs.merge_orgs_with_members, "merge_requests"),
    "merge-orgs-through-chains": (chains.merge_orgs_through_chains, "merge_requests"),
    "merge-event-types": (jobs.merge_event_types, "merge_requests"),
    "merge-everything": (jobs.merge_everything, "merge_requests"),
    "merge-attendance-losslessly": (
        folding.merge_attendance_losslessly,
        "merge_requests",
    ),
    "merge-duplicate-instances": (folding.merge_duplicate_instances, "merge_requests"),
    "recount-attendees": (repairs.recount_attendees, "merge_requests"),
    "merge-user-clusters": (clusters.merge_user_clusters, None),
    "backfill-nicknames": (repairs.backfill_nicknames, None),
    "link-chat-accounts": (repairs.link_chat_accounts, None),
    "repair-orphans": (orphans.repair_orphan_references, None),
}
STREAMS = {
    "import-attendance": (attendance_streams.import_continuously, "post_rows"),
    "route-records": (attendance_streams.route_records, "post_rows"),
    "first-listings": (attendance_streams.pass_on_first_listings, "post_rows"),
    "daily-figures": (attendance_streams.keep_daily_figures, "post_rows"),
    "import-users": (upsert_continuously, "user_rows"),
    "merge-orgs": (merge_orgs_continuously, "merge_requests"),
}
_CSV_READERS_BY_TABLE = {
    "post_rows": imports.read_files,
    "helpdesk_rows": imports.read_files,
    "user_rows": user_imports.read_user_files,
    "merge_requests": lambda *args: Upload(read_requests(*args), None),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)
    options.handler(spark or build_session(), options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="rollbook", description=__doc__)
    parser.set_defaults(reports=None)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable, description: str = ""
    ) -> ArgumentParser:
        description = description or handler.__doc__
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(handler=handler)
        if handler is not _classify_uploads:
            command.add_argument(
                "--target", required=True, metavar="FOLDER", help="the store"
            )
        for add_options in option_groups:
            add_options(command)
        return command

    for name, (job, table) in JOBS.items():
        command = add_command(
            name,
            partial(_run_registered_job, job, table),
            _add_job_options,
            description=job.__doc__,
        )
        if table:
            _add_input_options(command)
        if job is jobs.merge_users:
            command.add_argument(
                "--unique-keys", nargs="+", choices=["attendance", "role", "position"]
            )

    command = add_command("import-in-batches", _import_in_batches, _add_input_options)
    command.add_argument("--batches", type=int, default=10)
    command = add_command("onboard", _onboard, _add_input_options, _add_job_options)
    command.add_argument(
        "--users", required=True, action="append", help="the user files"
    )
    command = add_command("back-out", _roll_back_imports, _add_job_options)
    selector_group = command.add_mutually_exclusive_group(required=True)
    selector_group.add_argument(
        "--file",
        nargs="+",
        help="an imported file's path, or its name if only one import has it",
    )
    selector_group.add_argument(
        "--id", nargs="+", type=int, help="an import's id, as list-imports shows it"
    )
    add_command("list-imports", _list_imports, _add_report_options)
    command = add_command("undo-user-merges", _undo_user_merges, _add_job_options)
    command.add_argument("requests", nargs="+", type=int, metavar="REQUEST_ID")
    add_command("backout-scripts", _write_backout_scripts, _add_output_options)
    add_command("recover-exports", _recover_exports, _add_report_options)
    add_command("export-attendance", _export_attendance, _add_output_options)
    add_command(
        "screen-uploads",
        _classify_uploads,
        _add_csv_options,
        _add_output_options,
        _add_report_options,
    )
    command = add_command("merge", _run_single_merge, _add_job_options)
    command.add_argument("kind", choices=jobs.JOB_BY_KIND)
    command.add_argument(
        "--old",
        required=True,
        help="the old id, or for users a comma-separated list of emails",
    )
    command.add_argument(
        "--new", required=True, help="the survivor's id, or for users its email"
    )
    command = add_command("receive", _stage_input, _add_input_options)
    command.add_argument("table", choices=INPUT_TABLES)
    command = add_command("query", _run_query, _add_report_options)
    command.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"
    )
    command = add_command("stream", _run_stream)
    command.add_argument("name", choices=STREAMS)
    command.add_argument(
        "--input", required=True, metavar="FOLDER", help="where Parquet files arrive"
    )
    command.add_argument(
        "--interval",
        help="keep running and look for files this often, such as '5 minutes'",
    )
    command = add_command("branch", _clone_store)
    command.add_argument("--source", required=True, metavar="FOLDER")
    command = add_command("compact", _compact)
    command.add_argument("tables", nargs="+", metavar="TABLE")
    add_command("extract", _extract, _add_database_options)
    command = add_command("publish", _publish, _add_database_options)
    command.add_argument(
        "--finally", dest="closing", action="append", default=[], metavar="SQL"
    )
    return parser


def _add_csv_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--input",
        required=True,
        action="append",
        help="a file, folder or glob; may be repeated",
    )
    command.add_argument(
        "--header",
        action="append",
        default=[],
        metavar="COLUMN=TEXT",
        help="a column's CSV header",
    )


def _add_input_options(command: ArgumentParser) -> None:
    _add_csv_options(command)
    command.add_argument("--format", choices=["csv", "parquet"], default="csv")


def _add_output_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--output", required=True, metavar="FOLDER", help="a new folder"
    )


def _add_report_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--reports",
        metavar="FOLDER",
        help="write the whole result and all reports to this folder",
    )


def _add_job_options(command: ArgumentParser) -> None:
    command.add_argument("--commit", action="store_true", help="keep the changes")
    command.add_argument(
        "--diff",
        action="store_true",
        help="also report the rows inserted, updated and deleted",
    )
    _add_report_options(command)


def _add_database_options(command: ArgumentParser) -> None:
    command.add_argument("--url", required=True, help="the JDBC URL of the database")
    command.add_argument(
        "--properties",
        type=Path,
        metavar="FILE",
        help="JSON connection properties, such as the user",
    )


def _run_registered_job(
    job: Callable[..., JobResult],
    table: str | None,
    spark: SparkSession,
    options: Namespace,
) -> None:
    if getattr(options, "unique_keys", None):
        job = partial(job, unique_keys=options.unique_keys)
    if not table:
        return _run_job(job, [], spark, options)
    records_df, sources_df = _read_input(spark, table, options.input, options)
    if "sources" in inspect.signature(job).parameters:
        job = partial(job, sources=sources_df)
    file_reports = (
        {}
        if sources_df is None
        else {"files": sources_df.select("file_id", "source_name", "source_path")}
    )
    _run_job(job, [records_df], spark, options, file_reports)


def _import_in_batches(spark: SparkSession, options: Namespace) -> None:
    """Import attendance files in separately committed batches. Rerun to resume an interrupted import."""
    uploads_df, sources_df = _read_input(spark, "post_rows", options.input, options)
    imports.import_in_batches(
        uploads_df, open_store(spark, options.target), options.batches, sources_df
    )


def _onboard(spark: SparkSession, options: Namespace) -> None:
    """Import users, then attendance files that may reference users by email."""
    users_df, _ = _read_input(spark, "user_rows", options.users, options)
    uploads_df, sources_df = _read_input(spark, "post_rows", options.input, options)
    _run_job(
        partial(corrections.onboard, sources=sources_df),
        [users_df, uploads_df],
        spark,
        options,
    )


def _roll_back_imports(spark: SparkSession, options: Namespace) -> None:
    """Roll back the given attendance imports."""
    if options.file:
        runs_df = ledger.find_runs_by_name(
            open_store(spark, options.target).tables, options.file
        )
    else:
        runs_df = create_literal_df(
            spark,
            [{"import_id": import_id} for import_id in options.id],
            "import_id BIGINT",
        )
    _run_job(backout.back_out_runs, [runs_df], spark, options)


def _list_imports(spark: SparkSession, options: Namespace) -> None:
    """List the attendance imports recorded in the ledger."""
    report_df = backout.build_run_report(open_store(spark, options.target).tables)
    _output_results({"imports": report_df.orderBy("import_id")}, {}, options)


def _undo_user_merges(spark: SparkSession, options: Namespace) -> None:
    """Undo the user merges with the given request ids."""
    requests_df = create_literal_df(
        spark,
        [{"request_id": request_id} for request_id in options.requests],
        "request_id BIGINT",
    )
    _run_job(undo.undo_user_merges, [requests_df], spark, options)


def _write_backout_scripts(spark: SparkSession, options: Namespace) -> None:
    """Write a SQL backout script for each active attendance import that deletes the rows it inserted."""
    tables = open_store(spark, options.target).tables
    scripts.write_backout_scripts(
        ledger.get_active_runs(tables), tables[ledger.MANIFEST], options.output
    )


def _recover_exports(spark: SparkSession, options: Namespace) -> None:
    """Regenerate missing or truncated backout scripts and user id files. Does not modify any table."""
    exports_df = recovery.recover_exports(open_store(spark, options.target))
    _output_results(
        {"totals": exports_df.groupBy("source", "found").count()},
        {"exports": exports_df},
        options,
    )


def _export_attendance(spark: SparkSession, options: Namespace) -> None:
    """Export the stored workouts and their attendees as one upload spreadsheet per org."""
    spreadsheets.write_attendance_files(
        open_store(spark, options.target).tables, options.output
    )


def _classify_uploads(spark: SparkSession, options: Namespace) -> None:
    """Classify raw uploads as attendance records, user records or rejected files. Import them with --format parquet."""
    classification_df = screening.screen_files(
        spark, options.input, options.output, _parse_header_mapping(options)
    )
    _output_results({"verdicts": classification_df}, {}, options)


def _run_single_merge(spark: SparkSession, options: Namespace) -> None:
    """Merge a list of users, an org or an event type into the surviving record, without a request file."""
    request = {
        "request_id": time.time_ns(),
        "kind": options.kind,
        "old_ref": options.old,
        "new_ref": options.new,
    }
    requests_df = create_literal_df(spark, [request], INPUT_TABLES["merge_requests"])
    _run_job(jobs.JOB_BY_KIND[options.kind], [requests_df], spark, options)


def _stage_input(spark: SparkSession, options: Namespace) -> None:
    """Stage uploads or merge requests as a table in the store so they can be queried."""
    input_df, _ = _read_input(spark, options.table, options.input, options)
    schema = StructType.fromDDL(INPUT_TABLES[options.table])
    open_store(spark, options.target).commit(
        Change(replace={options.table: conform_to_schema(input_df, schema)})
    )


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a named report, or preview a job on a working copy. Does not modify the store."""
    _output_results(
        {options.name: QUERIES[options.name](spark, options.target)}, {}, options
    )


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on incoming Parquet files, resuming from its last checkpoint."""
    job, table = STREAMS[options.name]
    await_all(
        job(
            read_input_stream(spark, options.input, table),
            open_store(spark, options.target),
            options.interval,
        )
    )


def _clone_store(spark: SparkSession, options: Namespace) -> None:
    """Create a zero-copy clone of another store, e.g. for staging."""
    open_store(spark, options.source).branch(options.target)


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Rewrite tables into evenly sized id ranges, e.g. after an extract or many small commits."""
    open_store(spark, options.target).compact(options.tables)


def _extract(spark: SparkSession, options: Namespace) -> None:
    """Extract a consistent snapshot of the tables from a database into the store."""
    extract_snapshot(
        _create_database_client(spark, options), Store(spark, options.target)
    )


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Apply all commits since the last extract or publish to the database in a single transaction."""
    publish_store(
        _create_database_client(spark, options),
        open_store(spark, options.target),
        options.closing,
    ).show()


def _create_database_client(spark: SparkSession, options: Namespace) -> Database:
    return Database(
        spark,
        options.url,
        json.loads(options.properties.read_text()) if options.properties else {},
    )


def _read_input(
    spark: SparkSession, table: str, paths: Sequence[str], options: Namespace
) -> Upload:
    if options.format == "parquet":
        return screening.read_screened(spark, *paths)
    upload = _CSV_READERS_BY_TABLE[table](spark, paths, _parse_header_mapping(options))
    if (
        upload.sources is not None
        and not (unreadable_df := upload.sources.where("problem IS NOT NULL")).isEmpty()
    ):
        _output_results(
            {
                f"unreadable_{table}": unreadable_df.select(
                    "source_name", "problem", "cause"
                )
            },
            {},
            options,
        )
    return upload


def _parse_header_mapping(options: Namespace) -> dict[str, str]:
    return dict(mapping.split("=", 1) for mapping in options.header)


def _run_job(
    job: Callable[..., JobResult],
    inputs: Sequence[DataFrame],
    spark: SparkSession,
    options: Namespace,
    extra_display_dfs: Tables | None = None,
) -> None:
    store = open_store(spark, options.target)
    change_feed = store.follow() if options.diff else None
    result = job(*inputs, store, commit=options.commit)
    display_dfs = {**(extra_display_dfs or {}), "summary": result.summary}
    display_dfs |= {
        name: df
        for name, df in result.reports.items()
        if name.endswith(("violations", "verdicts"))
    }
    if change_feed:
        display_dfs |= {
            f"changes_to_{name}": df for name, df in change_feed.differences().items()
        }
    _output_results(display_dfs, result.reports, options)
    if not options.commit:
        print("Dry run: nothing was changed. Add --commit to keep the changes.")


def _output_results(
    display_dfs: Tables, report_dfs: Tables, options: Namespace
) -> None:
    """Print a preview of ``display_dfs``. With --reports, also write them and ``report_dfs`` in full as Parquet."""
    for name, df in display_dfs.items():
        print(name)
        df.show(truncate=60)
    if options.reports:
        for name, df in {**report_dfs, **display_dfs}.items():
            df.write.parquet(f"{options.reports}/{name}")

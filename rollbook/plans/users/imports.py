"""User import jobs. Each is a dry run unless ``commit`` is set."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, coalesce, expr, lit, xxhash64

from rollbook.operators.frames import union_all, add_missing_string_columns
from rollbook.operators.joins import lookup_join, narrowed
from rollbook.plans.exports import ExportSink
from rollbook.plans.outcome import JobResult, frees_scratch
from rollbook.plans.references import get_max_ids, with_new_ids
from rollbook.plans.users.checks import USER_UPLOAD_COLUMNS, LOADED, validate_uploads
from rollbook.plans.users.exports import (
    USER_ID_FILES,
    export_name,
    render_lines_with_ids,
    upload_name,
)
from rollbook.plans.users.upsert import (
    assign_ids,
    get_latest_values,
    upsert,
    prefilter_users_by_email,
)
from rollbook.schema import RECORD_KEY
from rollbook.session import run_concurrently
from rollbook.sources.changes import Change
from rollbook.sources.csv_files import Upload, get_read_violations, read_uploads
from rollbook.sources.store import Store, Target, get_commit_target

# The table that holds the latest import's violations, and the export folder for files with their assigned ids.
VIOLATIONS = "user_import_violations"
FILES_WITH_IDS = USER_ID_FILES.name
# The verdict that a restarted import gives to records already committed by the interrupted run.
LOADED_BEFORE = "loaded_before"

ACCOUNT_COLUMNS = ("email", "slack_id", "slack_team_id")
ALL_UPLOAD_COLUMNS = tuple(dict.fromkeys(USER_UPLOAD_COLUMNS + ACCOUNT_COLUMNS))
_ACCOUNT_FLAGS = ("is_admin", "is_owner", "is_bot")


def read_user_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    header_names: Mapping[str, str] | None = None,
) -> Upload:
    """Read CSV files with headers as a user upload. Raises if a file is missing, or is readable but has no records."""
    upload = read_uploads(
        spark, paths, ALL_UPLOAD_COLUMNS, header_names, whole_records=True
    )
    if empty_file := upload.sources.where("record_count = 0").first():
        raise ValueError(f"{empty_file.source_name} holds no records")
    return upload


@frees_scratch
def import_user_files(
    uploads: DataFrame,
    target: Store,
    *,
    commit: bool = False,
    sources: DataFrame | None = None,
) -> JobResult:
    """Upsert every file that passes all checks, in ``file_id`` order. The summary has each record's verdict and id.

    If ``sources`` is given, each unreadable file also gets one summary row and a violation with the cause.

    After the commit, each loaded file is exported with its ids to ``target.export_folder(FILES_WITH_IDS)``. If the
    job is interrupted in between, a restart writes the pending exports without applying any file twice.
    """
    value_columns = [coalesce(name, lit("")) for name in USER_UPLOAD_COLUMNS]
    grouped_by_file = add_missing_string_columns(uploads, USER_UPLOAD_COLUMNS).groupBy(
        "file_id", upload_name(uploads).alias("source_path")
    )
    fingerprints = grouped_by_file.agg(
        bit_xor(xxhash64("row_idx", *value_columns)).alias("fingerprint")
    )
    with ExportSink(
        USER_ID_FILES, get_commit_target(target, commit), fingerprints
    ) as sink:
        return _upsert_files(uploads, sink, sources)


def commit_user_files(uploads: DataFrame, store: Target) -> JobResult:
    """Upsert user files like ``import_user_files``, but without writing exports."""
    return _upsert_files(uploads, ExportSink(USER_ID_FILES, store, None), None)


def _upsert_files(
    uploads: DataFrame, sink: ExportSink, sources: DataFrame | None
) -> JobResult:
    store, skipped = sink.store, []
    if sink.loaded_before is not None:
        already_loaded = lookup_join(
            uploads.select(*RECORD_KEY), sink.loaded_before, "file_id", "semi"
        )
        skipped.append(already_loaded.withColumn("verdict", lit(LOADED_BEFORE)))
        uploads = lookup_join(uploads, sink.loaded_before, "file_id", "anti")
    validation, candidate_users, max_ids = run_concurrently(
        store.spark,
        lambda: validate_uploads(uploads, store.tables["orgs"]),
        lambda: prefilter_users_by_email(
            store.tables["users"],
            add_missing_string_columns(uploads, USER_UPLOAD_COLUMNS),
        ),
        lambda: get_max_ids(store, "users"),
    )
    loadable = validation.loadable()
    violations = validation.violations()
    skipped.append(
        lookup_join(
            validation.records.select(*RECORD_KEY),
            validation.rejections(),
            "file_id",
            "inner",
        )
    )
    if sources is not None:
        skipped.append(
            get_read_violations(sources).selectExpr(
                "file_id", "failed_check AS verdict"
            )
        )
        violations = union_all([violations, get_read_violations(sources)]).join(
            sources["file_id", "source_name"], "file_id"
        )

    accounts = assign_ids(
        get_latest_values(loadable), candidate_users, max_ids["users"]
    )
    loaded = lookup_join(
        loadable.drop("id"),
        accounts.select("email", "first_record", "stored_id", "id"),
        "email",
    )
    files = uploads.select("file_id", upload_name(uploads).alias("file")).distinct()
    change = upsert(candidate_users, accounts) | Change(
        replace={VIOLATIONS: violations}
    )
    export_records = loaded.drop("first_record", "stored_id")
    sink.commit(
        change,
        files.withColumn("file", export_name("file")),
        lambda: render_lines_with_ids(export_records),
    )

    applied = loaded.selectExpr(
        *RECORD_KEY,
        f"'{LOADED}' AS verdict",
        "IF(stored_id IS NULL AND struct(file_id, row_idx) = first_record, 'inserted', 'updated') AS action",
        "stored_id",
        "id AS user_id",
    )
    reports = {
        "violations": store.tables[VIOLATIONS],
        "accounts": accounts.select("email", "stored_id", "id"),
        "loaded_records": export_records,
    }
    return JobResult(union_all([applied, *skipped]), store.tables, reports)


@frees_scratch
def create_accounts(
    uploads: DataFrame, target: Store, *, commit: bool = False
) -> JobResult:
    """Create users and linked Slack accounts from records that have an email, a Slack id and a workspace id.

    Records whose email matches an existing user are skipped. Users and accounts are written in one commit. The summary
    has one row per record with all three values.
    """
    store = get_commit_target(target, commit)
    is_complete = " AND ".join(f"{name} <> ''" for name in ACCOUNT_COLUMNS)
    account_records = add_missing_string_columns(
        uploads, ["nickname", *ACCOUNT_COLUMNS]
    ).where(is_complete)
    first_records = account_records.groupBy("email").agg(
        expr("min(struct(file_id, row_idx, nickname)) AS first_record")
    )
    existing_emails = narrowed(
        store.tables["users"].select("email"), account_records.select("email")
    )
    new_records = first_records.join(existing_emails.distinct(), "email", "anti")
    records_with_ids = with_new_ids(new_records, ["first_record"], store, "users")
    new_users = records_with_ids.selectExpr(
        "id", "nullif(first_record.nickname, '') AS nickname", "email"
    )

    user_lookup = new_users.selectExpr(
        "email", "id AS user_id", "nickname AS user_name"
    )
    accounts = lookup_join(
        account_records.select(*RECORD_KEY, *ACCOUNT_COLUMNS), user_lookup, "email"
    ).selectExpr(
        *RECORD_KEY,
        "IF(user_id IS NULL, 'email_exists', 'created') AS outcome",
        *ACCOUNT_COLUMNS,
        "user_id",
        "user_name",
        *[f"IF(user_id IS NULL, NULL, false) AS {flag}" for flag in _ACCOUNT_FLAGS],
    )
    store.commit(
        Change(
            append={
                "users": new_users,
                "slack_users": accounts.where("user_id IS NOT NULL"),
            }
        )
    )
    return JobResult(accounts, store.tables)

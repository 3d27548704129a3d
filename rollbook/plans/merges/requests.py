"""Validate raw merge requests and resolve them to id pairs that can be merged in a single pass.

A request is *resolved* if its refs match existing entities of its kind, with no duplicates. A resolved request is
*accepted* if none of its old ids occurs in another resolved request of that kind; otherwise it is in *conflict*. This
rules out forks, chains and cycles, so accepted requests give the same result in one batch as they do sequentially.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    size,
)
from pyspark.sql.types import StructType

from rollbook.functions.parsing import parse_digits, parse_integer
from rollbook.functions.text import is_empty
from rollbook.operators.frames import (
    conform_to_schema,
    union_all,
    add_missing_string_columns,
)
from rollbook.operators.joins import lookup_join, narrowed
from rollbook.schema import INPUT_TABLES, Tables, get_entity_rows, filter_by_kind
from rollbook.scratch import materialize
from rollbook.sources.csv_files import read_uploads

# Maps each request kind to the entity it merges.
ENTITY_BY_KIND = {"user": "users", "org": "orgs", "event_type": "event_type"}
ACCEPTED, CONFLICT = "accepted", "conflict"
REF_COLUMNS = ("old_ref", "new_ref")

_REQUEST_COLUMNS = ("request_id", "kind", "requested_at")


@dataclass(frozen=True)
class RequestValidationResult:
    """The refs and ``verdict`` of each request of one kind, and the id pairs of the accepted requests."""

    verdicts: DataFrame
    pairs: DataFrame

    @staticmethod
    def of_pairs(pairs: DataFrame) -> RequestValidationResult:
        """Build a result from job-generated ``old_id``, ``new_id`` pairs, with one accepted request per survivor."""
        request_pairs = materialize(
            pairs.selectExpr("new_id AS request_id", "old_id", "new_id")
        )
        accepted = request_pairs.selectExpr(
            "request_id", f"'{ACCEPTED}' AS verdict"
        ).distinct()
        return RequestValidationResult(
            add_missing_string_columns(accepted, REF_COLUMNS), request_pairs
        )


def read_requests(
    spark: SparkSession,
    paths: str | Sequence[str],
    header_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read merge requests from CSV files with headers. Each request must have a unique ``request_id``.

    Requests are validated against each other, so an unreadable file raises an error.
    """
    schema = StructType.fromDDL(INPUT_TABLES["merge_requests"])
    records, sources = read_uploads(spark, paths, schema.names, header_names)
    if unreadable_file := sources.where("problem IS NOT NULL").first():
        raise ValueError(
            f"{unreadable_file.source_name} cannot be read: {unreadable_file.cause}"
        )
    requests = conform_to_schema(records.replace("", None), schema)
    if not requests.selectExpr("count(DISTINCT request_id) = count(*)").first()[0]:
        raise ValueError(f"Some requests at {paths} lack a request_id or share one")
    return requests


def validate_requests(
    requests: DataFrame, tables: Tables, kind: str
) -> RequestValidationResult:
    """Validate all requests of one kind against the stored tables."""
    checked_requests = materialize(check_requests(requests, tables, kind))
    pairs = materialize(select_non_conflicting_pairs(checked_requests).drop("kind"))
    partial_results = [
        filter_by_kind(requests, kind).select("request_id", *REF_COLUMNS),
        checked_requests.select("request_id", "problem"),
        pairs.selectExpr("request_id", f"'{ACCEPTED}' AS verdict"),
    ]
    verdict = coalesce(F.max("problem"), F.max("verdict"), lit(CONFLICT)).alias(
        "verdict"
    )
    ref_aggs = [F.max(name).alias(name) for name in REF_COLUMNS]
    return RequestValidationResult(
        union_all(partial_results).groupBy("request_id").agg(verdict, *ref_aggs), pairs
    )


def get_accepted_pairs(requests: DataFrame, tables: Tables, kind: str) -> DataFrame:
    """Return the ``request_id``, ``old_id`` and ``new_id`` of the accepted requests of one kind."""
    return materialize(
        select_non_conflicting_pairs(check_requests(requests, tables, kind)).drop(
            "kind"
        )
    )


def verdicts(requests: DataFrame, tables: Tables, *kinds: str) -> DataFrame:
    """Return the checked requests of the given kinds, each with its ``verdict``."""
    checked_requests = materialize(check_requests(requests, tables, *kinds))
    return with_verdicts(
        checked_requests, select_non_conflicting_pairs(checked_requests)
    )


def check_requests(requests: DataFrame, tables: Tables, *kinds: str) -> DataFrame:
    """Return each request of the given kinds with its first ``problem`` or, if valid, its ``old_ids`` and ``new_id``."""
    return union_all(
        (
            _check_emails(filter_by_kind(requests, kind), tables["users"])
            if kind == "user"
            else _check_ids(
                filter_by_kind(requests, kind),
                get_entity_rows(tables, ENTITY_BY_KIND[kind]),
                kind,
            )
        )
        for kind in kinds
    )


def members(checked_requests: DataFrame) -> DataFrame:
    """Explode the resolved requests to one row per referenced ``id``, with an ``is_old`` flag."""
    resolved = checked_requests.where("problem IS NULL").withColumn(
        "old_count", size("old_ids")
    )
    return (
        resolved.withColumn("id", explode(array_append("old_ids", col("new_id"))))
        .withColumn("is_old", expr("id <> new_id"))
        .drop("old_ids")
    )


def select_non_conflicting_pairs(checked_requests: DataFrame) -> DataFrame:
    """Return ``request_id``, ``kind``, ``old_id`` and ``new_id`` for each old id of an accepted request.

    Counting ids instead of self-joining on them avoids skew when most requests share the same survivor.
    """
    request_aggs = [
        F.max(name).alias(name)
        for name in ("request_id", "new_id", "old_count", "is_old")
    ]
    id_counts = (
        members(checked_requests)
        .groupBy("kind", "id")
        .agg(count("*").alias("mentions"), *request_aggs)
    )
    return (
        id_counts.where("mentions = 1 AND is_old")
        .withColumn(
            "uncontested_count", expr("count(*) OVER (PARTITION BY request_id)")
        )
        .where("uncontested_count = old_count")
        .selectExpr("request_id", "kind", "id AS old_id", "new_id")
    )


def with_verdicts(checked_requests: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add each request's ``verdict``: its problem if it has one, else ``accepted`` or ``conflict``."""
    accepted = pairs.selectExpr("request_id", f"'{ACCEPTED}' AS verdict").distinct()
    return checked_requests.join(accepted, "request_id", "left").withColumn(
        "verdict", coalesce("problem", "verdict", lit(CONFLICT))
    )


def find_listed_users(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Return the users matching each user request's old emails, whether or not the request is valid."""
    old_emails = filter_by_kind(requests, "user").select(
        "request_id", explode(array_distinct(_split_old_emails())).alias("email")
    )
    candidate_users = narrowed(
        users.selectExpr("email", "id AS user_id", "nickname"),
        old_emails.select("email"),
    )
    return lookup_join(
        old_emails.where("email <> ''"), candidate_users, "email", "inner"
    )


def _split_old_emails() -> Column:
    """Split ``old_ref`` on commas, without trimming or case-folding."""
    return expr("IF(old_ref <> '', split(old_ref, ','), array())")


def _check_emails(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Validate user merge requests and resolve their emails to user ids.

    The survivor's email is prepended to the old emails at position 0, so a single join resolves both. Users are
    prefiltered to the requested emails before they are grouped by email.
    """
    derived_columns = {
        "incomplete": is_empty("old_ref") | is_empty("new_ref"),
        "listed_count": size("listed").cast("bigint"),
        "lists_survivor": expr("array_contains(listed, new_ref)"),
    }
    emails = (
        requests.withColumn("listed", _split_old_emails())
        .withColumns(derived_columns)
        .selectExpr(
            *_REQUEST_COLUMNS,
            *derived_columns,
            "posexplode(array_prepend(array_distinct(listed), new_ref)) AS (place, email)",
        )
    )
    candidate_users = narrowed(
        users.where("email <> ''").select("email", "id"), emails.select("email")
    )
    users_by_email = candidate_users.groupBy("email").agg(
        count("*").alias("owners"), F.min("id").alias("id")
    )
    agg_exprs = [
        "coalesce(sum(owners) FILTER (WHERE place > 0), 0) AS matched_count",
        "coalesce(sum(owners) FILTER (WHERE place = 0), 0) AS survivor_matches",
        "sort_array(collect_list(id) FILTER (WHERE place > 0 AND owners = 1)) AS old_ids",
        "max(id) FILTER (WHERE place = 0) AS new_id",
    ]
    checks = {
        "missing": "incomplete",
        "old_mismatch": "size(old_ids) <> listed_count",
        "survivor_mismatch": "survivor_matches <> 1",
        "self_merge": "lists_survivor",
    }
    matched = (
        lookup_join(emails, users_by_email, "email")
        .groupBy(*_REQUEST_COLUMNS, *derived_columns)
        .agg(*map(expr, agg_exprs))
    )
    return matched.withColumn("problem", _first_matching_label(checks)).drop(
        "incomplete", "lists_survivor"
    )


def _check_ids(requests: DataFrame, entities: DataFrame, kind: str) -> DataFrame:
    """Validate merge requests that reference entities by id.

    Org ids may be signed and padded, and are checked for existence before equality. Event type ids must be digits only.
    """
    parse_id = parse_integer if kind == "org" else parse_digits
    parsed = requests.select(
        *_REQUEST_COLUMNS,
        (is_empty("old_ref") | is_empty("new_ref")).alias("incomplete"),
        parse_id("old_ref").alias("old_id"),
        parse_id("new_ref").alias("new_id"),
    )
    for side in ("old", "new"):
        parsed = lookup_join(
            parsed,
            entities.selectExpr(f"id AS {side}_id", f"true AS {side}_exists"),
            f"{side}_id",
        )

    format_checks = {
        "missing": "incomplete",
        "not_integer": "old_id IS NULL OR new_id IS NULL",
    }
    existence_checks = {
        "unknown_old": "old_exists IS NULL",
        "unknown_new": "new_exists IS NULL",
    }
    same_id_check = {"same_id": "old_id = new_id"}
    checks = format_checks | (
        existence_checks | same_id_check
        if kind == "org"
        else same_id_check | existence_checks
    )
    return parsed.select(
        *_REQUEST_COLUMNS,
        array("old_id").alias("old_ids"),
        "new_id",
        _first_matching_label(checks).alias("problem"),
    )


def _first_matching_label(conditions: dict[str, str]) -> Column:
    return expr(
        "CASE "
        + " ".join(
            f"WHEN {condition} THEN '{label}'"
            for label, condition in conditions.items()
        )
        + " END"
    )

"""Upserting user records by exact email.

Applying records one by one, each overwriting with its non-empty cells, leaves the last non-empty cell of every column.
That is an aggregate, so an email that comes a million times is reduced before it is shuffled.

The stored users are scanned once, for those whom the records name. Only these are grouped and joined, and only the id
ranges in which one of them really changes are written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, isnotnull, min_by, struct

from rollbook.functions.parsing import parse_integer
from rollbook.operators.joins import narrowed
from rollbook.operators.ordering import add_row_numbers
from rollbook.schema import RECORD_KEY
from rollbook.scratch import materialize
from rollbook.sources.changes import Change

# The columns that an upload may overwrite; ``id`` and ``status`` of a stored user never change.
VALUE_COLUMNS = ("nickname", "first_name", "last_name", "home_region_id")
NEW_USER_STATUS = "active"


def normalize_user_records(records: DataFrame) -> DataFrame:
    """Each record's email and values in stored form. An empty cell is null and so overwrites nothing."""
    values = records.selectExpr(
        *RECORD_KEY,
        "email",
        *[f"nullif({name}, '') AS {name}" for name in VALUE_COLUMNS],
    )
    return values.withColumn("home_region_id", parse_integer("home_region_id"))


def get_latest_values(records: DataFrame) -> DataFrame:
    """Per email: each column's last non-empty value, the ``first_record`` and the ``record_count``."""
    latest = [
        f"max_by({name}, IF({name} IS NULL, NULL, struct(file_id, row_idx))) AS {name}"
        for name in VALUE_COLUMNS
    ]
    figures = [
        "min(struct(file_id, row_idx)) AS first_record",
        "count(*) AS record_count",
    ]
    return (
        normalize_user_records(records)
        .groupBy("email")
        .agg(*map(expr, latest + figures))
    )


def prefilter_users_by_email(users: DataFrame, records: DataFrame) -> DataFrame:
    """All users who have the ``email`` of one of the records, and hardly any others."""
    return materialize(narrowed(users, records.select("email")))


def get_stored_users_by_email(users: DataFrame, *columns: str) -> DataFrame:
    """For each email, the given columns of its user with the lowest id, as ``stored_<column>``."""
    lowest = [min_by(name, "id").alias(f"stored_{name}") for name in columns]
    return users.where("email <> ''").groupBy("email").agg(*lowest)


def assign_ids(latest: DataFrame, users: DataFrame, highest_id: int) -> DataFrame:
    """Add each email's ``stored_id``, if any, and its ``id``. New users are numbered in order of first appearance."""
    matched = latest.join(get_stored_users_by_email(users, "id"), "email", "left")
    new_ones_first = [isnotnull("stored_id"), "first_record"]
    return add_row_numbers(matched, new_ones_first, "id", highest_id + 1).withColumn(
        "id", coalesce("stored_id", "id")
    )


def upsert(users: DataFrame, accounts: DataFrame) -> Change:
    """What applying ``accounts``, the result of ``assign_ids``, does to these users. Unchanged ones are left out."""
    offers = accounts.where("stored_id IS NOT NULL").select(
        "id", struct(*VALUE_COLUMNS).alias("_offered")
    )
    differs = " OR ".join(
        f"NOT coalesce(_offered.{name}, {name}) <=> {name}" for name in VALUE_COLUMNS
    )
    overwritten = {name: coalesce(f"_offered.{name}", name) for name in VALUE_COLUMNS}
    updated = materialize(
        users.join(offers, "id")
        .where(differs)
        .withColumns(overwritten)
        .drop("_offered")
    )
    inserted = accounts.where("stored_id IS NULL").selectExpr(
        "id", "email", *VALUE_COLUMNS, f"'{NEW_USER_STATUS}' AS status"
    )
    return Change(update={"users": updated}, append={"users": inserted})

"""Find the ids that stored rows use or reference, and allocate unused ones. Shared by imports, merges and audits."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from rollbook.operators.frames import union_all
from rollbook.operators.ordering import add_row_numbers
from rollbook.schema import (
    RANGE_COLUMNS,
    Reference,
    Tables,
    get_entity_rows,
    get_references_to,
)
from rollbook.session import run_concurrently
from rollbook.sources.footers import read_footer_max_values
from rollbook.sources.store import Snapshot, Target

log = logging.getLogger(__name__)


def select_reference_values(
    tables: Tables, references: Iterable[Reference]
) -> DataFrame:
    """Return ``reference``, ``target`` and ``id`` for each non-null value in the foreign key columns."""
    return union_all(
        reference.ids(tables).selectExpr(
            f"'{reference.name}' AS reference", f"'{reference.target}' AS target", "id"
        )
        for reference in references
    )


def count_references(tables: Tables, references: Iterable[Reference]) -> DataFrame:
    """Return the ``row_count`` per ``reference``, ``target`` and ``id``. Aggregating before a join reduces key skew."""
    return (
        select_reference_values(tables, references)
        .groupBy("reference", "target", "id")
        .agg(count("*").alias("row_count"))
    )


def get_max_ids(store: Target, *entities: str) -> dict[str, int]:
    """Return the highest used id of each entity, above which new ids are safe to allocate.

    Ids that appear only as foreign keys count as used, so a new row never inherits dangling references.

    The Parquet footers of the large tables give a lower bound. A scan above that bound, which skips row groups using
    their statistics, then covers the columns that footers cannot: those that hold several kinds of id, or only nulls.
    """
    tables = store.tables
    max_ids = {entity: get_id_watermark(store, entity) for entity in entities}
    if isinstance(tables, Snapshot):
        try:
            for entity, max_id in read_max_ids_from_footers(
                tables, *entities
            ).collect():
                max_ids[entity] = max(max_ids[entity], max_id or 0)
        except (Py4JJavaError, PySparkException):
            log.warning(
                "Some Parquet files have no statistics for their ids, so the id columns are read instead."
            )
    higher_ids = union_all(
        ids.where(col("id") > max_ids[entity]).selectExpr(f"'{entity}' AS entity", "id")
        for entity in entities
        for ids in (
            get_entity_rows(tables, entity),
            *(ref.ids(tables) for ref in get_references_to(entity, tables)),
        )
    )
    return max_ids | dict(higher_ids.groupBy("entity").max("id").collect())


def read_max_ids_from_footers(tables: Snapshot, *entities: str) -> DataFrame:
    """Return each entity as a ``label``, with the ``highest`` ids in its table and the large tables referencing it."""
    references = [
        reference
        for entity in entities
        for reference in get_references_to(entity, tables)
    ]
    foreign_keys = [
        (ref.target, ref.table, ref.column)
        for ref in references
        if ref.table in RANGE_COLUMNS
    ]
    return read_footer_max_values(
        tables, [(entity, entity, "id") for entity in entities] + foreign_keys
    )


def with_new_ids(
    df: DataFrame, order_by: Sequence[Column | str], store: Target, entity: str
) -> DataFrame:
    """Add an ``id`` column with consecutive, unused ids of the given entity. The result is materialized."""
    numbered, max_id = run_concurrently(
        store.spark,
        lambda: add_row_numbers(df, order_by, "id"),
        lambda: get_max_ids(store, entity)[entity],
    )
    return numbered.withColumn("id", col("id") + max_id)


def build_id_watermarks(max_ids: Mapping[str, int]) -> dict[str, int]:
    """Build the high-watermark store notes that prevent reuse of ids up to ``max_ids`` after their rows are deleted."""
    return {f"highest_id:{entity}": max_id for entity, max_id in max_ids.items()}


def get_id_watermark(store: Target, entity: str) -> int:
    return store.notes.get(f"highest_id:{entity}", 0)

"""Read column maximums from Parquet footer statistics without scanning any rows."""

from __future__ import annotations

from collections.abc import Iterable
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.frames import union_all
from rollbook.sources.store import Snapshot

# Only the V2 Parquet data source supports aggregate pushdown, and the choice of V1 or V2 is session-wide.
_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.adaptive.enabled": "false",
}
_pushdown_sessions: WeakKeyDictionary[SparkSession, SparkSession] = WeakKeyDictionary()


def read_footer_max_values(
    tables: Snapshot, columns: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Return the ``label`` and maximum value (``highest``) per table scan for each ``(label, table, column)``.

    Execution fails if a file has no statistics for the column, for example when all of its values are null.
    """
    session = _get_pushdown_session(tables.spark)
    return union_all(
        scan.selectExpr(f"max(`{column}`) AS highest").selectExpr(
            f"'{label}' AS label", "bigint(highest) AS highest"
        )
        for label, table, column in columns
        for scan in tables.files[table]
        ._replace(schema=tables[table].schema.toDDL())
        .scans(session)
    )


def _get_pushdown_session(spark: SparkSession) -> SparkSession:
    """Return a separate session with the caller's Hadoop options, so pushdown does not affect the caller's plans."""
    if spark not in _pushdown_sessions:
        session = spark.newSession()
        hadoop_options = {
            key: value
            for key, value in spark.conf.getAll.items()
            if not key.startswith("spark.")
        }
        for key, value in (hadoop_options | _PUSHDOWN_SETTINGS).items():
            session.conf.set(key, value)
        _pushdown_sessions[spark] = session
    return _pushdown_sessions[spark]

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from rollbook.session import build_session
from rollbook.sources.store import Store
from tests.builders import write_tables

# Each example runs a Spark job, so property tests use a few large examples rather than many small ones.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(temp_dir / "derby.log")
    )
    return session


@pytest.fixture
def own_session(spark: SparkSession) -> Callable[[dict[str, str]], SparkSession]:
    """Return a factory for isolated sessions whose config overrides do not leak into other tests."""

    def create_session(overrides: dict[str, str]) -> SparkSession:
        session = spark.newSession()
        for key, value in overrides.items():
            session.conf.set(key, value)
        return session

    return create_session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def make_store(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Store]:
    """Return a factory that builds a store from row lists keyed by table name. Omitted tables are empty."""

    def create_store(**tables: list) -> Store:
        return Store(
            spark, str(write_tables(tmp_path_factory.mktemp("store"), **tables))
        )

    return create_store


@pytest.fixture
def rows_joined(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Callable[..., list[int]]:
    """Return a function that spies on subsequent joins whose left side has all the given columns.

    The function returns a list to which each such join appends the row count of its left side.
    """

    def spy_on_joins(*columns: str) -> list[int]:
        row_counts, df_class = [], type(spark.range(0))

        def join_spy(left_df, *args, original_join=df_class.join, **kwargs):
            if set(columns) <= set(left_df.columns):
                row_counts.append(left_df.count())
            return original_join(left_df, *args, **kwargs)

        monkeypatch.setattr(df_class, "join", join_spy)
        return row_counts

    return spy_on_joins

"""Materialize intermediate results in the cluster's shared checkpoint folder so they survive executor loss."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from rollbook.session import run_concurrently
from rollbook.sources.paths import SharedPath

_active_scope: ContextVar[list[SharedPath] | None] = ContextVar(
    "scratch_scope", default=None
)
_materialized_paths: WeakKeyDictionary[DataFrame, SharedPath] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else one on the default file system, if executors share that."""
    context = spark.sparkContext
    if (
        folder := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return folder
    folder = str(SharedPath(spark, f"/tmp/checkpoints-{context.sparkUser()}"))
    if folder.startswith("file:") and not re.fullmatch(
        r"local(\[.*\])?", context.master
    ):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return folder


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/rollbook/{label}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder in the shared folder. It is deleted recursively when the application exits."""
    folder = new_scratch_path(spark, label)
    path = SharedPath(spark, folder)
    path.make_folder()
    path.delete_on_exit()
    return folder


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, using their own session unless ``spark`` is given.

    This truncates the lineage, gives the planner accurate size statistics and enables column pruning downstream.
    The files are deleted on ``release``, when the enclosing ``scratch_scope`` exits, or otherwise when the
    application exits.
    """
    spark = spark or rows.sparkSession
    folder = new_scratch_path(spark, "work")
    rows.write.parquet(folder, compression=compression)
    path = SharedPath(spark, folder)
    _schedule_cleanup(path)
    materialized = spark.read.schema(rows.schema).parquet(folder)
    _materialized_paths[materialized] = path
    return materialized


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *[partial(materialize, df) for df in dfs]
    )


def release(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if df in _materialized_paths:
            _materialized_paths.pop(df).delete()


def materialize_with_cleanup(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build`` and delete any intermediate results it materialized."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(materialize, build())


@contextmanager
def scratch_scope() -> Iterator[list[DataFrame]]:
    """Delete files materialized inside the block on exit, so long-running jobs do not accumulate scratch data.

    DataFrames appended to the yielded list remain readable: their files are transferred to the enclosing scope.
    """
    scratch_paths: list[SharedPath] = []
    results: list[DataFrame] = []
    token = _active_scope.set(scratch_paths)
    try:
        yield results
    finally:
        _active_scope.reset(token)
        retained_folders = (
            {file.split("/")[-2] for df in results for file in df.inputFiles()}
            if scratch_paths
            else set()
        )
        for folder in scratch_paths:
            if str(folder).split("/")[-1] in retained_folders:
                _schedule_cleanup(folder)
            else:
                folder.delete()


def _schedule_cleanup(folder: SharedPath) -> None:
    scope = _active_scope.get()
    if scope is None:
        folder.delete_on_exit()
    else:
        scope.append(folder)

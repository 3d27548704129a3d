"""Distribute this library to the executors for steps that run Python code on them."""

from __future__ import annotations

import io
import zipfile
from importlib import resources
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from rollbook.scratch import new_scratch_path
from rollbook.sources.paths import SharedPath

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip this library and register it with ``addPyFile`` so executors can import it without installing it."""
    context = spark.sparkContext
    if context in _shipped_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending = [("rollbook", resources.files("rollbook"))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    zip_path = SharedPath(spark, f"{new_scratch_path(spark, 'code')}.zip")
    zip_path.create_bytes(buffer.getvalue())
    zip_path.delete_on_exit()
    context.addPyFile(zip_path.uri)
    _shipped_contexts.add(context)

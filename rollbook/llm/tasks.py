"""Helpers for vectorised Python in Spark tasks: broadcasting models and processing input in bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property, partial
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType

from rollbook.llm.ragged import flatten_bytes, split_row_ranges
from rollbook.shipping import ship_library

T = TypeVar("T")

# Intermediate arrays are tens of times larger than the input text.
DEFAULT_SLICE_BYTES = 1 << 20
SMALL_BATCH_BYTES = 2 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class _LazyValue:
    def __init__(self, factory: Callable[[], Any]):
        self._build = factory

    @cached_property
    def result(self) -> Any:
        return self._build()


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args: Any
) -> Callable[[], T]:
    """Return a getter for ``factory(*args)``, evaluated once per Python worker. ``args`` must be bounded in size."""
    broadcast = spark.sparkContext.broadcast(_LazyValue(partial(factory, *args)))
    return lambda: broadcast.value.result


def use_small_batches(spark: SparkSession) -> None:
    """Use small Arrow batches for the rest of the session, unless a batch size is already configured.

    Each batch is held off-heap several times: in the JVM's buffers, in the Python worker and as results. The batch size
    does not affect results, and a text larger than a batch is still sent whole.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(SMALL_BATCH_BYTES))


def clean_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def compute_text_slices(
    texts: pa.Array, slice_bytes: int = DEFAULT_SLICE_BYTES
) -> list[slice]:
    return split_row_ranges(flatten_bytes(texts)[1], slice_bytes)


def with_text_results(
    docs: DataFrame,
    func: Callable[[pa.Array], pa.StructArray],
    schema_ddl: str,
    slice_bytes: int = DEFAULT_SLICE_BYTES,
    bulky: bool = False,
) -> DataFrame:
    """Apply ``func`` to the texts and add the ``schema_ddl`` fields as columns, replacing any with the same names.

    With ``bulky``, results are streamed back one slice at a time. Otherwise they are returned per batch, which lets
    Spark run several such UDFs in one Python worker.
    """
    ship_library(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)

    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _release_memory_after_batches(batches):
            yield from (
                func(texts[rows]) for rows in compute_text_slices(texts, slice_bytes)
            )

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(process_slices(iter([texts]))))

    result = arrow_udf(process_slices if bulky else process_batch, schema)(clean_text())
    return docs.withColumns({name: result[name] for name in schema.names})


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    extra_cols: Sequence[str] = (),
    slice_bytes: int = DEFAULT_SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of ``text`` and ``extra_cols``. It may return any number of rows."""
    ship_library(docs.sparkSession)

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _release_memory_after_batches(batches):
            yield from (
                func(batch[rows])
                for rows in compute_text_slices(batch["text"], slice_bytes)
            )

    return docs.select(clean_text(), *extra_cols).mapInArrow(process_slices, schema)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when each action ends. Use for steps that continue from materialized results."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _release_memory_after_batches(batches: Iterator[T]) -> Iterator[T]:
    """Release memory freed by Arrow and NumPy to the OS after each batch.

    The two allocators cannot reuse each other's memory, and workers are reused across tasks, so a worker would
    otherwise stay at its peak memory usage.
    """
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

"""Run streaming queries, checkpointed under the target store's root, with exactly-once output across restarts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rollbook.schema import INPUT_TABLES
from rollbook.scratch import materialize, scratch_scope
from rollbook.sources.changes import Change
from rollbook.sources.store import Store

_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_input_stream(
    spark: SparkSession, folder: str, table_name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read a folder of Parquet files as a stream, using the input table's declared schema."""
    return (
        spark.readStream.schema(INPUT_TABLES[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def get_stream_folder(store: Store, stream_name: str) -> str:
    """Return the path that ``append_to_folder`` writes the stream to. Read it with ``spark.read.parquet``."""
    return f"{store.root}/streams/{stream_name}"


def append_to_folder(
    stream_df: DataFrame, store: Store, stream_name: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet folder with exactly-once semantics."""
    writer = stream_df.writeStream.format("parquet").option(
        "path", get_stream_folder(store, stream_name)
    )
    return _start_query(writer, store, stream_name, interval)


def commit_batches(
    stream_df: DataFrame,
    store: Store,
    stream_name: str,
    build_change: Callable[[DataFrame], Change],
    output_mode: str = "append",
    interval: str | None = None,
    keep_in: str | None = None,
) -> StreamingQuery:
    """Commit ``build_change(batch_df)`` for each micro-batch of a stream.

    The batch id is recorded in the same commit, which makes the write idempotent. If the query stops before it has
    updated its checkpoint, the replayed batch is detected and skipped.

    If ``keep_in`` is set, the commit also appends the batch to that table. The batch is written only once, and
    ``build_change`` reads the staged copy.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_id_key = f"stream:{stream_name}:{store.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        if batch_id <= store.notes.get(batch_id_key, -1):
            # A replayed batch must still be fully consumed, or the state store would miss its updates.
            return batch_df.write.format("noop").mode("append").save()
        with scratch_scope():
            if keep_in:
                staged = store.stage(Change(append={keep_in: batch_df}))
                materialized_df = store.spark.read.schema(batch_df.schema).parquet(
                    staged[keep_in].folders[-1]
                )
            else:
                staged, materialized_df = {}, materialize(batch_df, store.spark)
            store.commit(
                build_change(materialized_df)
                | Change(notes={batch_id_key: batch_id}, staged=staged)
            )

    return _start_query(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(commit_batch),
        store,
        stream_name,
        interval,
    )


def await_all(queries: StreamingQuery | Sequence[StreamingQuery]) -> None:
    """Wait for all streaming queries to terminate. If one fails, stop the others and raise its error."""
    running = [queries] if isinstance(queries, StreamingQuery) else list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in running:
            query.stop()


def _start_query(
    writer: DataStreamWriter, store: Store, stream_name: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` (e.g. ``"5 minutes"``), or stops when caught up if it is unset."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _use_rocksdb_state_store(store.spark):
        return (
            writer.option("checkpointLocation", f"{store.root}/_progress/{stream_name}")
            .trigger(**trigger)
            .start()
        )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily default to the RocksDB state store, without overriding existing session settings.

    Arbitrarily late records are accepted, so state is never evicted and is best kept off-heap. A query copies the
    session config when it starts, so the config can be restored immediately afterwards.
    """
    unset_keys = [
        key for key in _STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    try:
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_CONFIG[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

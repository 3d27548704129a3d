"""Write text and CSV exports: one named file per upload, or one folder per report."""

from __future__ import annotations

import shutil
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from rollbook.functions.csv import format_csv_cells, format_csv_record
from rollbook.operators.joins import repartition_across_tasks
from rollbook.scratch import new_scratch_path, get_shared_folder
from rollbook.shipping import ship_library
from rollbook.sources.batches import iter_batches
from rollbook.sources.paths import SharedPath, resolve_arrow_path

# Without these, Spark's CSV writer trims cells and escapes quotes with a backslash.
_SPREADSHEET_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Number of consecutive line positions in a file that a task renders as one chunk.
POSITIONS_PER_CHUNK = 50_000
# Chunks up to this compressed size are shuffled inline as rows; larger ones are spilled to the shared folder.
MAX_INLINE_BYTES = 1 << 18
# Text is shuffled as compressed frames, which can be concatenated without decompressing them.
_CODEC = "lz4"
# A bundle packs lines of one chunk into a single row. ``places`` and ``sizes`` hold one int64 per line of ``text``.
_BUNDLE_SCHEMA = "file STRING, piece BIGINT, place BIGINT, head STRING, text BINARY, places BINARY, sizes BINARY"
_CHUNK_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "piece": pa.int64(),
        "head": pa.string(),
        "text": pa.binary(),
        "path": pa.string(),
    }
)


class UnwritableFolderError(OSError):
    """Named files cannot be written to a folder."""


def check_writable(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and check that ``write_named_files`` can write to both it and the shared folder."""
    for directory in (folder, get_shared_folder(spark)):
        try:
            fs, location = resolve_arrow_path(SharedPath(spark, directory).uri)
            fs.create_dir(location)
            probe_path = f"{location}/.{uuid.uuid4().hex}.tmp"
            fs.open_output_stream(probe_path).close()
            fs.delete_file(probe_path)
        except (OSError, pa.ArrowException) as error:
            raise UnwritableFolderError(
                f"Exports cannot be written through {directory}: {error}"
            ) from error


def write_csv_folder(rows: DataFrame, folder: str) -> None:
    """Write CSV part files with headers to a new folder. Nulls become empty fields and empty strings become ``""``."""
    rows.write.options(**_SPREADSHEET_CSV_OPTIONS).csv(folder)


def write_named_csv_files(records_df: DataFrame, folder: str) -> None:
    """Write the records for each ``name`` to ``<name>.csv``, formatted by ``to_csv_lines``."""
    write_named_files(
        to_csv_lines(records_df.withColumn("file", concat("name", lit(".csv")))), folder
    )


def to_csv_lines(records_df: DataFrame) -> DataFrame:
    """Format CSV lines for each ``file``: its ``header`` array, then its ``cells`` arrays in ``row_idx`` order.

    Lines are terminated by the ``line_end`` column if present, otherwise by CRLF.
    """
    return _lines(records_df, format_csv_record("header"), format_csv_record("cells"))


def columns_to_csv_lines(
    records_df: DataFrame,
    columns: Sequence[str],
    only_if: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Like ``to_csv_lines``, but for string ``columns`` whose names form the header. Much cheaper than using arrays.

    A column in ``only_if`` is written only where its condition is true. The condition must be constant within a file.
    """

    def format_record(to_cell: Callable[[str], Column]) -> Column:
        return format_csv_cells(
            (to_cell(name), (only_if or {}).get(name, lit(True))) for name in columns
        )

    return _lines(records_df, format_record(lit), format_record(col))


def write_named_files(lines_df: DataFrame, folder: str, exist_ok: bool = False) -> None:
    """Write one file per ``file`` value to a new ``folder``: its ``head``, then its ``text`` ordered by ``place``.

    With ``exist_ok``, the folder may already exist and files with the same name are overwritten.

    Spark's built-in writers cannot control file names. Chunks of lines are sorted and rendered in parallel, then one
    task per file concatenates their bytes. The input may be in any order; adjacent lines from the same chunk are
    bundled into a single row for the shuffle.
    """
    spark = lines_df.sparkSession
    ship_library(spark)
    output_dir = SharedPath(spark, folder)
    spill_dir = SharedPath(spark, new_scratch_path(spark, "pieces"))
    if output_dir.exists() and not exist_ok:
        raise FileExistsError(str(output_dir))
    staging_dir = output_dir / f".drafts-{uuid.uuid4().hex}"
    output_dir.make_folder()
    spill_dir.make_folder()
    position_expr = f"coalesce(BIGINT(place), {-(1 << 63)}L)"
    keyed_df = lines_df.selectExpr(
        "file",
        f"{position_expr} DIV {POSITIONS_PER_CHUNK} AS piece",
        f"{position_expr} AS place",
        "head",
        "text",
    )
    bundles_df = repartition_across_tasks(
        keyed_df.mapInArrow(_bundle_lines, _BUNDLE_SCHEMA), "file", "piece"
    ).sortWithinPartitions("file", "place")
    chunk_schema = "file STRING, piece BIGINT, head STRING, text BINARY, path STRING"
    chunks_df = repartition_across_tasks(
        bundles_df.mapInArrow(partial(_render_chunks, spill_dir.uri), chunk_schema),
        "file",
    )
    write_files = partial(_concat_chunks, output_dir.uri, staging_dir.uri)
    files_df = chunks_df.sortWithinPartitions("file", "piece").mapInArrow(
        write_files, "file STRING"
    )
    try:
        staging_dir.make_folder()
        files_df.write.format("noop").mode("append").save()
    finally:
        spill_dir.delete()
        staging_dir.delete()


def _lines(records_df: DataFrame, header: Column, record: Column) -> DataFrame:
    line_end = col("line_end") if "line_end" in records_df.columns else lit("\r\n")
    return records_df.select(
        "file",
        concat(header, line_end).alias("head"),
        col("row_idx").alias("place"),
        concat(record, line_end).alias("text"),
    )


def _bundle_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec = pa.Codec(_CODEC)
    for batch in filter(len, batches):
        boundaries = _find_chunk_boundaries(batch)
        offsets, buffer = _get_offsets_and_buffer(batch["text"])
        columns = {
            name: batch[name].take(boundaries[:-1])
            for name in ("file", "piece", "place", "head")
        }
        texts = (
            buffer[start:stop] for start, stop in pairwise(offsets[boundaries].tolist())
        )
        columns["text"] = pa.array(
            [codec.compress(text, asbytes=True) for text in texts], pa.binary()
        )
        for name, values in ("places", batch["place"].to_numpy()), (
            "sizes",
            np.diff(offsets),
        ):
            columns[name] = _split_buffer(values, boundaries * values.itemsize).cast(
                pa.binary()
            )
        yield pa.record_batch(columns)


def _render_chunks(
    waiting_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunks in iter_batches(
        _iter_chunks(waiting_uri, batches),
        lambda chunk: len(chunk["head"]) + len(chunk["text"]),
    ):
        yield pa.RecordBatch.from_pylist(chunks, _CHUNK_SCHEMA)


def _iter_chunks(waiting_uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for (file, chunk_id, header), slices in groupby(
        (chunk_slice for batch in batches for chunk_slice in _iter_chunk_slices(batch)),
        itemgetter(0),
    ):
        compressed = _sort_lines(
            *map(b"".join, zip(*(buffers for _, buffers in slices)))
        )
        spill_uri = None
        if len(compressed) > MAX_INLINE_BYTES:
            spill_uri = f"{waiting_uri}/{uuid.uuid4().hex}"
            fs, location = resolve_arrow_path(spill_uri)
            with fs.open_output_stream(location) as stream:
                stream.write(compressed)
            compressed = b""
        yield {
            "file": file,
            "piece": chunk_id,
            "head": header,
            "text": compressed,
            "path": spill_uri,
        }


def _sort_lines(
    compressed: bytes, packed_positions: bytes = b"", packed_sizes: bytes = b""
) -> bytes:
    """Sort the lines of a compressed chunk by position and return them compressed."""
    positions = np.frombuffer(packed_positions, np.int64)
    if (positions[:-1] <= positions[1:]).all():
        return compressed
    lines = _split_buffer(
        _decompress(compressed),
        np.append(0, np.frombuffer(packed_sizes, np.int64).cumsum()),
    )
    offsets, buffer = _get_offsets_and_buffer(
        lines.take(positions.argsort(kind="stable"))
    )
    return pa.compress(buffer[: offsets[-1]], _CODEC, asbytes=True)


def _decompress(compressed: bytes) -> bytes:
    return pa.CompressedInputStream(pa.BufferReader(compressed), _CODEC).read()


def _iter_chunk_slices(
    batch: pa.RecordBatch,
) -> Iterator[tuple[tuple, tuple[memoryview, ...]]]:
    """Return each chunk's key and, for each binary column, the contiguous buffer slice that holds its bundles."""
    boundaries = _find_chunk_boundaries(batch)

    def slice_column(name: str) -> list[memoryview]:
        offsets, buffer = _get_offsets_and_buffer(batch[name])
        return [
            buffer[start:stop] for start, stop in pairwise(offsets[boundaries].tolist())
        ]

    keys = zip(
        *(
            batch[name].take(boundaries[:-1]).to_pylist()
            for name in ("file", "piece", "head")
        )
    )
    return zip(
        keys,
        zip(
            *(
                slice_column(name)
                for name in ("text", "places", "sizes")
                if name in batch.schema.names
            )
        ),
    )


def _find_chunk_boundaries(batch: pa.RecordBatch) -> np.ndarray:
    """Return the row index at which each chunk starts, followed by the batch length."""
    key_changed = pc.or_(
        *(pc.not_equal(batch[name][1:], batch[name][:-1]) for name in ("file", "piece"))
    )
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(batch)]])


def _get_offsets_and_buffer(values: pa.Array) -> tuple[np.ndarray, memoryview]:
    """Return the offsets and data buffer of an Arrow string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, buffer = values.buffers()
    return np.frombuffer(
        offsets, np.int64, len(values) + 1, values.offset * 8
    ), memoryview(buffer)


def _split_buffer(
    data: bytes | memoryview | np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Split a buffer at ``offsets`` into a zero-copy Arrow binary array."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _concat_chunks(
    folder_uri: str, drafts_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, output_dir = resolve_arrow_path(folder_uri)
    # Write to a hidden temporary file and rename it when complete, so a failed or retried task leaves no partial file.
    # Each task has its own staging directory, because tasks creating files in the same directory block each other.
    _, staging_dir = resolve_arrow_path(f"{drafts_uri}/{uuid.uuid4().hex}")
    fs.create_dir(staging_dir)
    all_chunks = (row for batch in batches for row in batch.to_pylist())
    for file_index, ((file, header), chunks) in enumerate(
        groupby(all_chunks, itemgetter("file", "head"))
    ):
        temp_path = f"{staging_dir}/.{file_index}.tmp"
        with fs.open_output_stream(temp_path) as stream:
            stream.write(header.encode("utf-8"))
            for chunk in chunks:
                if chunk["path"]:
                    spill_fs, spill_path = resolve_arrow_path(chunk["path"])
                    with spill_fs.open_input_stream(spill_path, _CODEC) as spill_stream:
                        shutil.copyfileobj(spill_stream, stream)
                else:
                    stream.write(_decompress(chunk["text"]))
        if "/" in file:
            fs.create_dir(f"{output_dir}/{file.rpartition('/')[0]}")
        fs.move(temp_path, f"{output_dir}/{file}")
    yield from ()

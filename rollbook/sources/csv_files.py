"""Read UTF-8 CSV files into numbered string records, resolving columns against each file's own header.

Spark's CSV source applies one header to every file and cannot split files in multiline mode. This reader explodes the
file listing into byte ranges, and each task parses the records that begin in its ranges, so file contents are never
shuffled. Read errors are returned as rows, so a corrupt file does not affect the others.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, explode, expr, last, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.operators.frames import add_missing_string_columns
from rollbook.operators.joins import lookup_join
from rollbook.scratch import materialize
from rollbook.sources.batches import iter_batches
from rollbook.sources.csv_blocks import parse_blocks
from rollbook.sources.csv_ranges import READ_ERROR_CODES, ByteRange, UnreadableFileError
from rollbook.sources.listing import FileListing, list_files

log = logging.getLogger(__name__)

RANGE_BYTES = 4 << 20
_TASK_BYTES = 128 << 20
_RANGE_COLUMNS = ("uri", "size", "start", "stop")
_REPORT_SCHEMA = "report STRUCT<header: ARRAY<STRING>, records: BIGINT, problem: STRING, cause: STRING, start: BIGINT>"


class Upload(NamedTuple):
    """Records keyed by ``file_id`` and ``row_idx``, plus the ``source_name`` and ``source_path`` of each file."""

    records: DataFrame
    sources: DataFrame | None


class _ParsedRange(NamedTuple):
    """The parsed records that begin in one byte range of a file."""

    file_id: int
    file_name: str
    header: list[str]
    first_row_idx: int
    records: pa.ListArray


def read_csv_records(
    listing: FileListing,
    columns: Sequence[str],
    header_names: Mapping[str, str] | None = None,
    whole_records: bool = False,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Return one row per CSV record, with its ``file_id`` and ``file_name``. An unreadable file fails the query.

    ``row_idx`` numbers each file's records from 1, skipping blank lines. Each of ``columns`` holds the raw value under
    the header of the same name (case-sensitive), or the header mapped in ``header_names``; it is null if missing from
    the file or record. With ``whole_records``, ``header`` and ``cells`` contain all of the file's original columns.
    LF, CRLF and CR line endings are supported.
    """
    scanned = _scan_ranges(
        listing, columns, header_names or {}, whole_records, range_bytes
    )
    error_expr = "raise_error(file_name || ' cannot be read: ' || report.cause)"
    return scanned.where(
        f"IF(report.problem IS NULL, report IS NULL, {error_expr})"
    ).drop("report")


def read_uploads(
    spark: SparkSession,
    paths: str | Sequence[str],
    columns: Sequence[str],
    header_names: Mapping[str, str] | None = None,
    whole_records: bool = False,
    range_bytes: int = RANGE_BYTES,
) -> Upload:
    """Read records like ``read_csv_records``, but materialize the result and skip unreadable files entirely.

    ``sources`` lists every file with its ``size``, plus ``header`` and ``record_count`` if it is readable, or
    ``problem`` and ``cause`` if it is not.
    """
    listing = list_files(spark, paths)
    if not listing.count:
        raise FileNotFoundError(f"There is no file to import at {paths}")
    scanned = materialize(
        _scan_ranges(listing, columns, header_names or {}, whole_records, range_bytes)
    )
    worst_error = f"min(IF(problem IS NULL, NULL, struct(array_position(array{READ_ERROR_CODES}, problem), start, problem, cause)))"
    reports = (
        scanned.where("row_idx IS NULL")
        .select("file_id", "report.*")
        .groupBy("file_id")
    )
    file_stats = reports.agg(
        *map(
            expr,
            [
                "max(header) AS header",
                "sum(records) AS records",
                f"{worst_error} AS fault",
            ],
        )
    )
    sources = materialize(
        listing.files.join(file_stats, "file_id", "left").selectExpr(
            "file_id",
            "name AS source_name",
            "uri AS source_path",
            "size",
            "IF(fault IS NULL, coalesce(header, array()), NULL) AS header",
            "IF(fault IS NULL, coalesce(records, 0), NULL) AS record_count",
            "fault.problem",
            "fault.cause",
        )
    )
    records = scanned.where("row_idx IS NOT NULL").drop("report")
    unreadable = sources.where("problem IS NOT NULL")
    if example := unreadable.first():
        log.warning(
            "Some files are left out, such as %s: %s",
            example.source_name,
            example.cause,
        )
        records = materialize(lookup_join(records, unreadable, "file_id", "anti"))
    return Upload(records, sources)


def get_read_violations(sources: DataFrame) -> DataFrame:
    """Return one violation per unreadable file, with ``problem`` as ``failed_check`` and ``cause`` as ``raw_value``."""
    unreadable = add_missing_string_columns(sources, ["problem", "cause"]).where(
        "problem IS NOT NULL"
    )
    return unreadable.selectExpr(
        "file_id", "problem AS failed_check", "cause AS raw_value"
    )


def split_into_byte_ranges(
    listing: FileListing, range_bytes: int
) -> tuple[DataFrame, int]:
    """Return one row per file and byte range (``start`` to ``stop``), and the number of tasks to read them with."""
    num_cores = listing.files.sparkSession.sparkContext.defaultParallelism
    # Tasks are evenly sized, so using a multiple of the core count avoids idle cores in the last wave.
    num_tasks = num_cores * (1 + listing.total_bytes // (num_cores * _TASK_BYTES))
    num_tasks = max(
        1, min(num_tasks, listing.count + listing.total_bytes // range_bytes)
    )
    start_offsets = explode(expr(f"sequence(0L, size - 1, {range_bytes}L)"))
    ranges = listing.files.where("size > 0").withColumn("start", start_offsets)
    return (
        ranges.withColumn("stop", expr(f"least(start + {range_bytes}, size)")),
        num_tasks,
    )


def _scan_ranges(
    listing: FileListing,
    columns: Sequence[str],
    header_names: Mapping[str, str],
    whole_records: bool,
    range_bytes: int,
) -> DataFrame:
    """Return the records from all byte ranges, plus one ``report`` row per range."""
    ranges, num_tasks = split_into_byte_ranges(listing, range_bytes)
    unsplit_files = ranges.where(f"size <= {range_bytes}")
    resolved_ranges = unsplit_files.selectExpr(
        "*", "false AS starts_open", "false AS ends_open", "0L AS records_before"
    )
    if listing.largest > range_bytes:
        resolved_ranges = resolved_ranges.unionByName(
            _with_quote_states(
                ranges.where(f"size > {range_bytes}").repartition(num_tasks)
            )
        )
    fields = [
        "file_id BIGINT",
        "row_idx BIGINT",
        *[f"`{name}` STRING" for name in columns],
        "file_name STRING",
    ]
    fields += ["header ARRAY<STRING>", "cells ARRAY<STRING>"] if whole_records else []
    schema = StructType.fromDDL(", ".join([*fields, _REPORT_SCHEMA]))
    headings = {name: header_names.get(name, name) for name in columns}
    return resolved_ranges.repartition(num_tasks).mapInArrow(
        partial(_parse_range_batches, headings, to_arrow_schema(schema)), schema
    )


def _with_quote_states(ranges: DataFrame) -> DataFrame:
    """Add ``starts_open`` and ``ends_open`` (whether each boundary is inside a quoted cell) and ``records_before``.

    Each range's end state is computed for both possible start states. A range either preserves the state, flips it or
    resets it to a constant, so its start state is the end state of the last resetting range, inverted once per flip
    since then. This is a prefix scan, implemented with window aggregates over one small row per range.
    """
    end_states = arrow_udf(
        _compute_range_end_states, "ARRAY<STRUCT<records: BIGINT, open: BOOLEAN>>"
    )(*_RANGE_COLUMNS)
    preceding = (
        Window.partitionBy("file_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flip_count = expr("count_if(ends[0].open AND NOT ends[1].open)").over(preceding)
    base_state = last(
        expr("IF(ends[0].open = ends[1].open, ends[0].open <> flipped, NULL)"), True
    ).over(preceding)
    records_before = F.sum(expr("ends[int(starts_open)].records")).over(preceding)
    return (
        ranges.withColumn("ends", end_states)
        .withColumn("flipped", flip_count % 2 == 1)
        .withColumn("starts_open", coalesce(base_state, lit(False)) != col("flipped"))
        .withColumn("ends_open", expr("ends[int(starts_open)].open"))
        .withColumn("records_before", coalesce(records_before, lit(0)))
        .drop("ends", "flipped")
    )


def _compute_range_end_states(*columns: pa.Array) -> pa.Array:
    def get_end_states(*range_args: str | int) -> list[tuple[int, bool]] | None:
        try:
            return list(ByteRange(*range_args).outcomes())
        except UnreadableFileError:
            # The same error is raised and reported when the range is parsed.
            return None

    end_states = list(map(get_end_states, *[column.to_pylist() for column in columns]))
    return pa.array(
        end_states, pa.list_(pa.struct({"records": pa.int64(), "open": pa.bool_()}))
    )


def _parse_range_batches(
    headings: Mapping, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ranges = (part for batch in batches for part in batch.to_pylist())
    for parts in iter_batches(ranges, lambda part: part["stop"] - part["start"]):
        parsed_ranges, reports = [], []
        for part, records in zip(parts, parse_blocks(list(map(_block, parts)))):
            try:
                parsed_ranges.append(parsed := _parse_range(part, records))
            except UnreadableFileError as error:
                report = {
                    "problem": error.args[0],
                    "cause": error.args[1],
                    "start": part["start"],
                }
            else:
                report = {
                    "header": parsed.header or None,
                    "records": len(parsed.records),
                }
            reports.append(
                {
                    "file_id": part["file_id"],
                    "file_name": part["name"],
                    "report": report,
                }
            )
        if parsed_ranges:
            yield _to_record_batch(headings, schema, parsed_ranges)
        yield pa.RecordBatch.from_pylist(reports, schema)


def _opened(part: dict) -> ByteRange:
    return ByteRange(*[part[name] for name in _RANGE_COLUMNS])


def _block(part: dict) -> bytes | None:
    try:
        return _opened(part).raw_records(part["starts_open"], part["ends_open"])
    except UnreadableFileError:
        # The same error is raised and reported by the line-by-line fallback.
        return None


def _parse_range(part: dict, records: pa.ListArray | None) -> _ParsedRange:
    """Attach the header and first row index to a range's records, reading line by line if block parsing failed."""
    if records is None:
        records = pa.array(
            list(_opened(part).records(part["starts_open"])), pa.list_(pa.string())
        )
    if first_row_idx := part["records_before"] + part["starts_open"]:
        header = _opened(part).header()
    else:
        header, records = (
            (records[0].as_py(), records[1:]) if len(records) else ([], records)
        )
    return _ParsedRange(
        part["file_id"], part["name"], header, max(1, first_row_idx), records
    )


def _to_record_batch(
    headings: Mapping[str, str],
    schema: pa.Schema,
    parsed_ranges: Sequence[_ParsedRange],
) -> pa.RecordBatch:
    """Combine parsed ranges into one record batch, resolving columns against each file's own header."""
    file_ids, file_names, headers, first_row_indices, records = zip(*parsed_ranges)
    cells = pa.concat_arrays(records)
    counts = np.array(list(map(len, records)))
    offsets = cells.offsets.to_numpy()
    range_indices = np.repeat(np.arange(len(parsed_ranges)), counts)
    row_offsets = np.array(first_row_indices) - (counts.cumsum() - counts)
    columns = [
        pa.array(file_ids, pa.int64()).take(range_indices),
        row_offsets[range_indices] + np.arange(len(cells)),
    ]
    header_maps = [
        {heading: position for position, heading in enumerate(header)}
        for header in headers
    ]
    for heading in headings.values():
        positions = np.array(
            [header_map.get(heading, -1) for header_map in header_maps]
        )[range_indices]
        cell_indices = offsets[:-1] + positions
        columns.append(
            cells.values.take(
                pa.array(
                    cell_indices, mask=(cell_indices >= offsets[1:]) | (positions < 0)
                )
            )
        )
    columns.append(pa.array(file_names, pa.string()).take(range_indices))
    if "cells" in schema.names:
        columns += [pa.array(headers, cells.type).take(range_indices), cells]
    return pa.record_batch(
        [*columns, pa.nulls(len(cells), schema.field("report").type)], schema
    )

"""Read lines from large numbers of small text files.

Spark's text source keeps metadata for every file on the driver and adds megabytes of open cost per file when planning
tasks. This reader keeps the listing in a DataFrame and scales the task count with the total input size.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.sources.batches import iter_batches
from rollbook.sources.csv_files import RANGE_BYTES, split_into_byte_ranges
from rollbook.sources.csv_ranges import ByteRange
from rollbook.sources.listing import FileListing

_LINES_SCHEMA = pa.schema({"name": pa.string(), "lines": pa.list_(pa.binary())})


def read_lines(listing: FileListing, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Return each non-empty ``line`` with the ``name`` of its file. Supports LF, CRLF and CR line endings."""
    ranges_df, num_partitions = split_into_byte_ranges(listing, range_bytes)
    lines_df = ranges_df.repartition(num_partitions).mapInArrow(
        _read_ranges, "name STRING, lines ARRAY<BINARY>"
    )
    return lines_df.selectExpr("name", "explode(lines) AS line").selectExpr(
        "name", "string(line) AS line"
    )


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ranges = (row for batch in batches for row in batch.to_pylist())
    for range_batch in iter_batches(ranges, lambda row: row["stop"] - row["start"]):
        lines = [
            ByteRange(row["uri"], row["size"], row["start"], row["stop"]).raw_lines()
            for row in range_batch
        ]
        yield pa.record_batch(
            [[row["name"] for row in range_batch], lines], _LINES_SCHEMA
        )

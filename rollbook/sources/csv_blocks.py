"""Parse CSV records from many byte ranges in a single Arrow call, avoiding a Python object per cell."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv

from rollbook.sources.csv_ranges import first_record_width


def parse_blocks(blocks: Sequence[bytes | None]) -> list[pa.ListArray | None]:
    """Parse each block into lists of cells, matching Python's ``csv`` module except that blank lines are skipped.

    Returns None for any block that must fall back to that more lenient parser: one with inconsistent column counts, an
    unclosed quote, a NUL byte or invalid UTF-8.
    """
    blocks_by_width, records = defaultdict(dict), {}
    for index, block in enumerate(blocks):
        # Arrow's vectorised search for quotes and commas may stop at a NUL.
        if block and b"\0" not in block:
            blocks_by_width[first_record_width(block)][index] = block
    for width, group in blocks_by_width.items():
        records.update(
            zip(group, _parse_same_width_blocks(list(group.values()), width))
        )
    return [records.get(index) for index in range(len(blocks))]


def _parse_same_width_blocks(
    blocks: Sequence[bytes], width: int
) -> list[pa.ListArray | None]:
    if records := _parse_concatenated_blocks(blocks, width):
        return records
    return (
        [_parse_same_width_blocks([block], width)[0] for block in blocks]
        if len(blocks) > 1
        else [None]
    )


def _parse_concatenated_blocks(
    blocks: Sequence[bytes], width: int
) -> list[pa.ListArray] | None:
    """Parse blocks in one pass, delimited by sentinel records. A missing sentinel indicates an unclosed quote."""
    sentinel = uuid.uuid4().hex
    column_names = list(map(str, range(width)))
    data = f"\n{sentinel}{',' * (width - 1)}\n".encode().join([b"", *blocks, b""])
    try:
        pa.array([data], pa.binary()).cast(pa.string())
        table = csv.read_csv(
            pa.BufferReader(data),
            csv.ReadOptions(
                column_names=column_names, use_threads=False, block_size=len(data) + 1
            ),
            csv.ParseOptions(newlines_in_values=True),
            csv.ConvertOptions(
                column_types=dict.fromkeys(column_names, pa.string()),
                check_utf8=False,
                null_values=[],
            ),
        )
    except pa.ArrowInvalid:
        return None
    sentinel_indices = np.flatnonzero(
        pc.equal(table[0], pa.scalar(sentinel, pa.string()))
    ).tolist()
    if len(sentinel_indices) != len(blocks) + 1:
        return None
    column_major = pa.concat_arrays(
        [chunk for column in table.columns for chunk in column.chunks]
    )
    row_major = column_major.take(
        np.arange(len(column_major), dtype=np.int32).reshape(width, -1).T.ravel()
    )
    records = pa.ListArray.from_arrays(
        np.arange(0, len(row_major) + 1, width, dtype=np.int32), row_major
    )
    return [records[start + 1 : end] for start, end in pairwise(sentinel_indices)]

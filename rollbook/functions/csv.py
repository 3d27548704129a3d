"""CSV formatting for spreadsheet exports: comma-delimited, minimal quoting, doubled quotes, no escape character."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    replace,
    transform,
    when,
)


def format_csv_record(cells: Column | str) -> Column:
    """Format an array of cells as a CSV record. Nulls are written as empty cells.

    Implemented as a plain column expression because Spark's built-in CSV routines rewrite quoted line breaks.
    """
    return array_join(transform(cells, _quote_if_needed), ",", "")


def format_csv_cells(cells: Iterable[tuple[Column, Column]]) -> Column:
    """Format ``(cell, include)`` pairs as a CSV record, omitting cells whose condition is not true.

    Unlike ``format_csv_record``, this uses no higher-order function, so it supports code generation.

    The quoting expression references each cell several times, so conditions and defaults are applied outside it. This
    keeps the generated method small: the JVM does not JIT-compile methods over 8,000 bytes, and interpreting them is
    several times slower.
    """
    return concat_ws(
        ",",
        *[
            when(include, coalesce(_quote_if_needed(cell), lit("")))
            for cell, include in cells
        ],
    )


def _quote_if_needed(cell: Column) -> Column:
    needs_quotes = (
        cell.contains('"')
        | cell.contains(",")
        | cell.contains("\n")
        | cell.contains("\r")
    )
    quoted = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
    return when(needs_quotes, quoted).otherwise(cell)

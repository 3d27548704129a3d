"""Column expressions for normalizing and comparing text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    format_string,
    greatest,
    isnull,
    length,
    levenshtein,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_extract_all,
    regexp_replace,
    split,
    substring,
    transform,
    try_divide,
    when,
)

# Code points treated as whitespace when trimming a cell. Spark's built-in ``trim`` removes only U+0020.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u001c\u001d\u001e\u001f\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITESPACE))


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null, which is how empty cells are stored."""
    return nullif(text, lit(""))


def default_if_empty(text: Column | str, default: str) -> Column:
    """Return the text, or ``default`` if it is null or empty."""
    return coalesce(null_if_empty(text), lit(default))


def is_empty(name: str) -> Column:
    """Check whether a column is null or empty, using a predicate that can be pushed down to Parquet scans."""
    return isnull(name) | (col(name) == "")


def folded(text: Column | str) -> Column:
    """Trim and lowercase text for case-insensitive matching. Blank values become null so that they never match."""
    return null_if_empty(lower(strip_whitespace(text)))


def letters_and_digits(text: Column | str) -> Column:
    """Lowercase the text and remove non-alphanumeric characters. Return null if the result is empty."""
    return null_if_empty(regexp_replace(lower(text), r"[^\p{L}\p{Nd}]", ""))


def truncate_with_ellipsis(name: str, max_length: int) -> Column:
    """Truncate a column to ``max_length`` code points for display, appending ``...`` to truncated values."""
    return when(
        length(name) > max_length, concat(substring(name, 1, max_length), lit("..."))
    ).otherwise(col(name))


def words(text: Column | str) -> Column:
    """Lowercase the text and split it on spaces, tabs and line breaks. Punctuation stays attached to its word."""
    return array_remove(split(lower(text), r"[ \t\r\n]+"), "")


def natural_sort_key(text: Column | str) -> Column:
    """Build a key that sorts text by code point and digit sequences numerically: ``week 9`` before ``week 10``."""

    def to_sort_key(segment: Column) -> Column:
        digits = ltrim(segment, lit("0"))
        return when(
            segment.rlike(r"\A[0-9]"), format_string("%010d%s", length(digits), digits)
        ).otherwise(segment)

    return array_join(
        transform(regexp_extract_all(text, lit("[0-9]+|[^0-9]+"), 0), to_sort_key), ""
    )


def edit_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the normalized Levenshtein similarity: one minus the distance divided by the longer text's length.

    Lengths are in code points. The result is null if either text is null or both are empty.
    """
    return 1 - try_divide(
        levenshtein(left, right), greatest(length(left), length(right))
    )

"""Parse user-entered text into ids and dates. Malformed input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    regexp_like,
    unix_seconds,
    when,
)

from rollbook.functions.text import WHITESPACE, strip_whitespace

# Up to 18 digits always fit in a BIGINT. ``\z`` is used because ``$`` also matches before a trailing newline.
_INTEGER_PATTERN = rf"\A[{WHITESPACE}]*+[+-]?[0-9]{{1,18}}[{WHITESPACE}]*+\z"
_DIGITS_PATTERN = r"\A[0-9]{1,18}\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_SECONDS_PER_DAY = 86_400


def is_integer_text(text: Column | str) -> Column:
    """Check whether the text is an optional sign followed by 1 to 18 ASCII digits, ignoring surrounding whitespace."""
    return regexp_like(text, lit(_INTEGER_PATTERN))


def parse_integer(text: Column | str) -> Column:
    """Parse integer text as a BIGINT, so that ``7``, ``007`` and `` +7`` resolve to the same id."""
    return when(is_integer_text(text), strip_whitespace(text).try_cast("bigint"))


def parse_digits(name: str) -> Column:
    """Parse a digits-only column as a BIGINT. Values with a sign or whitespace return null."""
    text = col(name)
    return when(text.rlike(_DIGITS_PATTERN), text.try_cast("bigint"))


def parse_date(name: str) -> Column:
    """Parse a column in strict ``YYYY-MM-DD`` format as a date in the years 1 to 9999."""
    text = col(name)
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )

"""Compact hash keys for key columns that contain long text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def digest(*column_names: str) -> Column:
    """Return the SHA-256 hash of the given columns, so shuffles move 32 bytes instead of full workout notes.

    Values are delimited by 0xFF and nulls are encoded as 0xFE. Neither byte occurs in UTF-8, so distinct rows never
    produce the same hash input. The outer ``coalesce`` marks the result as non-nullable; otherwise Spark would add a
    null filter to joins and compute the hash twice.
    """
    value_exprs = ", ".join(
        f"coalesce(CAST(`{name}` AS STRING), CAST(X'FE' AS STRING))"
        for name in column_names
    )
    return expr(
        f"coalesce(unhex(sha2(concat_ws(CAST(X'FF' AS STRING), {value_exprs}), 256)), X'')"
    )

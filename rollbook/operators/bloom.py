"""A Bloom filter as a column expression, which filters rows at scan time instead of after a shuffle.

Each key sets four bits of one 64-bit word (Putze, Sanders and Singler, 2007). Building the filter is therefore a
``bit_or`` aggregate, and testing a row is one array access inside the scan's generated code.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr, get, lit

# The filter uses one word per key, capped at 16 MB. Past the cap it has more false positives, but no false negatives.
MAX_FILTER_WORDS = 1 << 21
# Above this many keys per word, the false positive rate exceeds 50% and the filter is not worth building.
_MAX_KEYS_PER_WORD = 32
_BITS_PER_KEY = 4


def might_contain(keys_df: DataFrame, max_words: int = MAX_FILTER_WORDS) -> Column:
    """Build a predicate that is true for every row matching a row of ``keys_df``, with some false positives.

    Key columns must have the same names and types on both sides. Matching is null-safe. ``keys_df`` is scanned twice,
    the second time when the predicate is evaluated.
    """
    num_keys = keys_df.count()
    if not 0 < num_keys <= _MAX_KEYS_PER_WORD * max_words:
        return lit(num_keys > 0)
    num_words = min(num_keys, max_words)
    word_index, mask = _word_index_and_mask(keys_df.columns, num_words)
    zero_words_df = keys_df.sparkSession.range(num_words).selectExpr(
        "CAST(id AS INT) AS word", "0L AS mask"
    )
    filter_df = (
        zero_words_df.union(keys_df.select(word_index, mask))
        .groupBy("word")
        .agg(bit_or("mask").alias("mask"))
    )
    unset_bits = filter_df.agg(
        expr("sort_array(collect_list(struct(word, ~mask AS unset))).unset")
    ).scalar()
    return get(unset_bits, word_index).bitwiseAND(mask) == 0


def _word_index_and_mask(
    key_cols: Sequence[str], num_words: int
) -> tuple[Column, Column]:
    """Derive a key's word index from the high half of its hash, and its bit mask from the low half."""
    hash_expr = f"xxhash64({', '.join(f'`{name}`' for name in key_cols)})"
    bits = [
        expr(f"shiftleft(1L, CAST(shiftright({hash_expr}, {6 * n}) & 63 AS INT))")
        for n in range(_BITS_PER_KEY)
    ]
    return expr(
        f"CAST(shiftrightunsigned({hash_expr}, 32) % {num_words} AS INT)"
    ), reduce(Column.bitwiseOR, bits)

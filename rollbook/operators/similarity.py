"""Similarity joins that find similar texts within a group without comparing all pairs.

Both joins take rows with ``id``, ``text`` and a group column. Texts are deduplicated first, and each distinct text is
compared only with texts that share a blocking key.
"""

from __future__ import annotations

import math
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrays_zip,
    col,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    size,
    transform,
    when,
    xxhash64,
)

from rollbook.functions.keys import digest
from rollbook.functions.text import words
from rollbook.operators.frames import nested_literal, union_all
from rollbook.operators.joins import (
    lookup_join,
    self_join_pairs,
    repartition_across_tasks,
    add_column_suffix,
    tiled_join,
)
from rollbook.scratch import materialize, materialize_all

MAX_EDITS = 2
# Texts are split into few segments, which needs fewer blocking keys, unless the group has more distinct texts than this.
LARGE_GROUP_THRESHOLD = 10_000
_FEW_PIECES, _MANY_PIECES = 3, 6

WORDS_PER_SHINGLE = 3
# Probability of missing a pair whose similarity is exactly at the threshold. It falls quickly above the threshold.
_FALSE_NEGATIVE_RATE = 1e-4
_HASHES_PER_BAND = 6


def find_edit_distance_pairs(
    df: DataFrame, group_col: str, large_group_threshold: int = LARGE_GROUP_THRESHOLD
) -> DataFrame:
    """Return all row pairs in a group whose texts are at most two edits apart, with their Levenshtein ``distance``.

    Two edits affect at most two segments of the shorter text. The other segments appear unchanged in the longer text,
    shifted by the length changes of the edited segments, so they can serve as an equi-join key.
    """
    texts = materialize(df.groupBy(group_col, "text").count())
    segment_counts = texts.groupBy(group_col).agg(
        expr(
            f"IF(count(*) > {large_group_threshold}, {_MANY_PIECES}, {_FEW_PIECES}) AS pieces"
        )
    )
    partitioned_texts = repartition_across_tasks(
        lookup_join(texts, segment_counts, group_col), group_col, "text"
    )

    length_deltas = [
        pair
        for pair in product(range(-1, 3), repeat=2)
        if sum(pair) >= 0 and sum(map(abs, pair)) <= MAX_EDITS
    ]
    shorter_keys, longer_keys = materialize_all(
        _build_edit_blocking_keys(
            partitioned_texts, group_col, [(0, 0)]
        ).withColumnRenamed("text", "text_a"),
        _build_edit_blocking_keys(
            partitioned_texts, group_col, length_deltas
        ).withColumnRenamed("text", "text_b"),
    )
    fuzzy_matches = (
        tiled_join(longer_keys, shorter_keys, [group_col, "key"], ("text_b", "text_a"))
        .where("length(text_a) < length(text_b) OR text_a < text_b")
        .select(
            group_col,
            "text_a",
            "text_b",
            levenshtein("text_a", "text_b", MAX_EDITS).alias("distance"),
        )
        .where("distance > 0")
        .distinct()
    )
    exact_matches = texts.where("count > 1").selectExpr(
        group_col, "text AS text_a", "text AS text_b", "0 AS distance"
    )
    return _expand_to_row_pairs(
        df, materialize(union_all([fuzzy_matches, exact_matches])), group_col
    )


def find_shingle_overlap_pairs(
    df: DataFrame, group_col: str, threshold: float
) -> DataFrame:
    """Return row pairs in a group whose three-word shingles have a Jaccard similarity of at least ``threshold``.

    Candidates come from MinHash LSH bands and are then scored on the full texts, so each ``similarity`` is exact.
    Texts with identical shingle sets are always paired. Every text must have at least three words.
    """
    texts = materialize(
        df.groupBy(group_col, "text").agg(
            F.min("id").alias("id"), count("*").alias("count")
        )
    )
    bands = materialize(
        _build_lsh_band_keys(
            repartition_across_tasks(texts, "id"), group_col, threshold
        )
    )
    candidates = materialize(
        self_join_pairs(bands, [group_col, "band"], "id")
        .select(group_col, "id_a", "id_b")
        .distinct()
    )

    texts_by_id = texts.select("id", "text")
    shingles_a, shingles_b = (
        transform(_word_shingles(words(name)), _shingle_to_string)
        for name in ("text_a", "text_b")
    )
    scored_candidates = (
        lookup_join(
            lookup_join(candidates, add_column_suffix(texts_by_id, "_a"), "id_a"),
            add_column_suffix(texts_by_id, "_b"),
            "id_b",
        )
        .withColumn(
            "similarity",
            size(array_intersect(shingles_a, shingles_b))
            / size(array_union(shingles_a, shingles_b)),
        )
        .select(
            group_col,
            digest("text_a").alias("text_a"),
            digest("text_b").alias("text_b"),
            "similarity",
        )
    )
    exact_matches = texts.where("count > 1").select(
        group_col, digest("text"), digest("text"), lit(1.0)
    )
    matches = materialize(scored_candidates.union(exact_matches)).where(
        col("similarity") >= threshold
    )
    return _expand_to_row_pairs(
        materialize(df.withColumn("text", digest("text"))), matches, group_col
    )


def _expand_to_row_pairs(
    df: DataFrame, matches: DataFrame, group_col: str
) -> DataFrame:
    """Expand text matches to row pairs with ``id_a < id_b``. Other ``_a``/``_b`` columns may be in either order."""
    left_matches = lookup_join(
        add_column_suffix(df, "_a", [group_col]),
        matches,
        [group_col, "text_a"],
        "inner",
    )
    return (
        tiled_join(
            left_matches,
            add_column_suffix(df, "_b", [group_col]),
            [group_col, "text_b"],
            ("id_a", "id_b"),
        )
        .where("text_a <> text_b OR id_a < id_b")
        .withColumns({"id_a": least("id_a", "id_b"), "id_b": greatest("id_a", "id_b")})
        .drop("text_a", "text_b")
    )


def _build_edit_blocking_keys(
    texts: DataFrame, group_col: str, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Emit a blocking ``key`` for each combination of two edited segments and their possible ``length_deltas``."""

    def build_edit_patterns(num_segments: int) -> Column:
        patterns = [
            {
                "one": first,
                "two": second,
                "one_grew": first_delta,
                "both_grew": first_delta + second_delta,
            }
            for (first, second), (first_delta, second_delta) in product(
                combinations(range(num_segments), 2), length_deltas
            )
        ]
        return nested_literal(
            patterns, "ARRAY<STRUCT<one INT, two INT, one_grew INT, both_grew INT>>"
        )

    def segment_start(segment: str) -> str:
        return f"CAST(({segment}) * original_length DIV pieces AS INT)"

    prefix = f"left(text, {segment_start('one')})"
    middle = f"substr(text, {segment_start('one + 1')} + one_grew + 1, {segment_start('two')} - {segment_start('one + 1')})"
    suffix = f"substr(text, {segment_start('two + 1')} + both_grew + 1)"
    edit_patterns = when(
        col("pieces") == _FEW_PIECES, build_edit_patterns(_FEW_PIECES)
    ).otherwise(build_edit_patterns(_MANY_PIECES))
    return (
        texts.select(group_col, "text", "pieces", inline(edit_patterns))
        .withColumn("original_length", expr("length(text) - both_grew"))
        .selectExpr(
            group_col,
            "text",
            f"xxhash64(original_length, one, two, {prefix}, {middle}, {suffix}) AS key",
        )
    )


def _build_lsh_band_keys(
    texts: DataFrame, group_col: str, threshold: float
) -> DataFrame:
    """Emit MinHash band keys. The band count depends only on ``threshold``, so other rows never affect a match."""
    num_bands = (
        1
        if threshold >= 1
        else math.ceil(math.log(_FALSE_NEGATIVE_RATE, 1 - threshold**_HASHES_PER_BAND))
    )
    minhashes = [
        [f"min(xxhash64({band}, {seed}, sequence))" for seed in range(_HASHES_PER_BAND)]
        for band in range(num_bands)
    ]
    band_keys = ", ".join(f"xxhash64({', '.join(band)})" for band in minhashes)
    return (
        texts.select("id", group_col, words("text").alias("words"))
        .select(
            "id", group_col, explode(_word_shingles(col("words"))).alias("sequence")
        )
        .withColumn("sequence", xxhash64("sequence"))
        .groupBy("id", group_col)
        .agg(expr(f"array({band_keys}) AS bands"))
        .select("id", group_col, explode("bands").alias("band"))
    )


def _word_shingles(tokens: Column) -> Column:
    num_shingles = size(tokens) - (WORDS_PER_SHINGLE - 1)
    return arrays_zip(
        *[
            F.slice(tokens, offset + 1, num_shingles)
            for offset in range(WORDS_PER_SHINGLE)
        ]
    )


def _shingle_to_string(sequence: Column) -> Column:
    return concat_ws(" ", *[sequence[str(index)] for index in range(WORDS_PER_SHINGLE)])

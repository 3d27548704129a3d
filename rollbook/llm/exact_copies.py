"""Exact deduplication by progressive refinement: equal length, then equal prefix hash, then equal SHA-256.

The first scan reduces each text to its length and prefix hash, and rules out texts that are unique after either step.
The second scan normalises and hashes only the remaining candidates, selecting them with a Bloom filter to avoid
shuffling the texts. Every step computes group sizes before joining and salts the skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    unhex,
    when,
)

from rollbook.llm.tasks import clean_text
from rollbook.operators.bloom import might_contain
from rollbook.operators.frames import union_all
from rollbook.operators.joins import lookup_join
from rollbook.scratch import materialize_with_cleanup, materialize

PREFIX_CHARACTERS = 256

_RESULT_COLUMNS = ("keep_id", "group_size", "kept")


def normalised_text() -> Column:
    """Normalise ``text`` for comparison: null becomes empty and each run of ASCII whitespace becomes one space."""
    # The pattern skips single spaces, which make up nearly all runs and need no replacement.
    return regexp_replace(
        clean_text(), r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " "
    )


def find_exact_duplicates(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    prefix_length: int = PREFIX_CHARACTERS,
) -> DataFrame:
    """Return each row's ``keep`` columns, its duplicate group's ``keep_id`` and ``group_size``, and a ``kept`` flag.

    Exactly one row is kept per normalised text: the one with the lowest ``doc_id`` (nulls last), with ties broken
    arbitrarily. Null and empty texts form one group. Empty input produces empty output, and input columns named like
    the three result columns are replaced. A task holds one text at a time, regardless of its length.
    """
    packed = docs.select(
        "doc_id", "text", struct(*[f"`{name}`" for name in keep]).alias("row")
    )
    marked = _mark_duplicates(packed, prefix_length)
    return marked.select(
        *[col("row")[name].alias(name) for name in keep if name not in _RESULT_COLUMNS],
        *_RESULT_COLUMNS,
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_length: int = PREFIX_CHARACTERS
) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, preserving all input columns regardless of their names."""
    return (
        _mark_duplicates(
            docs.select("doc_id", "text", struct("*").alias("row")), prefix_length
        )
        .where("kept")
        .select("row.*")
    )


def find_duplicate_candidates(
    docs: DataFrame, prefix_length: int = PREFIX_CHARACTERS
) -> DataFrame:
    """Return the ``doc_id`` of each row whose normalised text has the same length and prefix hash as another row's."""
    texts = docs.select("doc_id", normalised_text().alias("text"))
    candidates = materialize(
        texts.selectExpr(
            "doc_id",
            "octet_length(text) AS length",
            f"xxhash64(left(text, {prefix_length})) AS prefix",
        )
    )
    for keys in (["length"], ["length", "prefix"]):
        duplicate_keys = candidates.groupBy(*keys).count().where("count > 1")
        candidates = materialize(
            lookup_join(candidates, duplicate_keys, keys, "semi", row_count="count")
        )
    return candidates.select("doc_id")


def _mark_duplicates(docs: DataFrame, prefix_length: int) -> DataFrame:
    def hash_candidates() -> DataFrame:
        # A Bloom filter false positive only costs an extra hash: the row ends up in a group of one.
        digest = when(
            might_contain(find_duplicate_candidates(docs, prefix_length)),
            unhex(sha2(normalised_text(), 256)),
        )
        return docs.select(
            "doc_id",
            "row",
            digest.alias("digest"),
            monotonically_increasing_id().alias("serial"),
        )

    hashed = materialize_with_cleanup(hash_candidates)
    candidates = hashed.where("digest IS NOT NULL")
    unique_docs = hashed.where("digest IS NULL")
    groups = candidates.groupBy("digest").agg(
        expr("min(struct(doc_id IS NULL, doc_id, serial)) AS keeper"),
        count("*").alias("copies"),
    )
    joined = lookup_join(
        candidates, groups.where("copies > 1"), "digest", row_count="copies"
    )
    return union_all([joined, unique_docs]).selectExpr(
        "row",
        "IF(copies IS NULL, doc_id, keeper.doc_id) AS keep_id",
        "coalesce(copies, 1L) AS group_size",
        "coalesce(serial = keeper.serial, true) AS kept",
    )

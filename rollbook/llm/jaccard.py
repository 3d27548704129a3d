"""Exact Jaccard self-join on word shingles, using prefix filtering on token combinations.

Each document is represented as the set of its distinct ``words``-word shingles, after lowercasing A-Z and splitting on
ASCII whitespace. A shorter text yields a single shingle; a null or blank text yields none and matches nothing. Shingles
are compared by their 64-bit hashes (tokens).

1. Deduplicate documents with identical sets, keeping the lowest id.
2. Prune sets that have too many corpus-unique tokens to reach the threshold. Counting a fraction of the token hash
   space across all documents detects most of them; the rest pass through to the next step.
3. Sort each remaining set's tokens by frequency and index its prefix signatures (see ``prefixes``).
4. Verify pairs that share a signature and pass the size and position filters by computing their exact intersection.

Rows with the same ``doc_id`` are treated as one document, represented by the text with the lowest hash. Rows with a
null ``doc_id`` and all other columns are ignored. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from rollbook.llm.groups import find_connected_components
from rollbook.llm.prefixes import HASH_BITS, MAX_LEVEL, compute_prefix_signatures
from rollbook.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    split_row_ranges,
    run_start_mask,
    runs,
    to_struct_array,
    where,
)
from rollbook.llm.tasks import short_lived_shuffles, with_text_results
from rollbook.llm.words import ASCII_WHITESPACE, hash_ngrams, hash_words, split_words
from rollbook.operators.joins import lookup_join, add_column_suffix, tiled_join
from rollbook.scratch import materialize_with_cleanup, materialize, release

# A sketch has one parity bit per hash bucket, set if an odd number of the set's tokens fall in it. The Hamming distance
# between two sketches is a lower bound on the size of the sets' symmetric difference.
_SKETCH_WORDS = 8
# Step 2 counts a fraction of the token hash space equal to 1 - threshold plus this margin.
_PREFILTER_MARGIN = Fraction(1, 10)
_SIGNATURE_TOKENS_PER_SLICE = 1 << 16
# Keep trying new anchors while an exhaustive comparison of the unresolved postings would exceed _AFFORDABLE_COMPARISONS
# per posting. Stop early once no anchor finds more than _FEW_LINKS matches.
_AFFORDABLE_COMPARISONS, _FEW_LINKS = 200, 20


def find_near_duplicate_groups(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles``, ``copy_of`` and ``component_id``.

    ``copy_of`` is the lowest id with an identical shingle set, and ``component_id`` is the lowest id in the connected
    component. Two documents share an edge if their similarity is at least ``threshold``.

    Sets that share a signature are compared with one anchor set, then with more anchors while that is cost-effective,
    and finally with all sets that are still in a different group. This misses no edge that would merge two groups,
    while keeping the cost linear for a large group of near-duplicates.
    """
    return _compute_groups(docs, words, threshold).drop("text_hash", "is_repeated")


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per group, the one with the lowest ``doc_id``, with all columns. Rows with a null id are kept.

    The input is anti-joined with the ids to drop. No text is shuffled by this join if those ids can be broadcast.
    """
    duplicate_condition = "doc_id <> component_id OR is_repeated"
    duplicates = materialize_with_cleanup(
        lambda: _compute_groups(docs, words, threshold).where(duplicate_condition)
    )
    key_columns = [
        docs["doc_id"].cast("bigint").alias("doc_id"),
        _text_hash(docs).alias("text_hash"),
    ]
    keyed_docs = docs.select(*key_columns, struct("*").alias("document"))
    deduplicated = lookup_join(keyed_docs, duplicates, "doc_id", "anti")
    repeated_ids = duplicates.where("doc_id = component_id")
    if not repeated_ids.isEmpty():
        deduplicated = deduplicated.union(
            lookup_join(
                keyed_docs, repeated_ids, ["doc_id", "text_hash"], "semi"
            ).dropDuplicates(["doc_id"])
        )
    return deduplicated.select("document.*")


def find_similar_pairs(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets (``a``, ``b``, ``similarity``) and each ``doc_id``'s ``copy_of``.

    A set is identified by its lowest ``doc_id``, and ``a < b``. The number of pairs is quadratic in the number of
    near-duplicates, so a tiled join spreads the work across many tasks.
    """
    with short_lived_shuffles(docs.sparkSession):
        index = _PrefixIndex(docs, words, threshold)
        sketched_postings = materialize(
            index.with_sketches(_with_singleton_groups(index.postings))
        )
        edges = materialize_with_cleanup(
            lambda: index.verified(index.pairs_between_groups(sketched_postings))
        )
        release(index.sets, index.postings, sketched_postings)
    ordered_pairs = edges.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b", "similarity"
    )
    return ordered_pairs, index.members_with(index.copies).select(
        "doc_id", "n_shingles", "copy_of"
    )


def compute_shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, as a flat array with per-text offsets."""
    word_array, word_offsets = split_words(texts, ASCII_WHITESPACE)
    lengths = np.diff(word_offsets)
    # Zero-pad short texts to the length of one shingle.
    padded_offsets = lengths_to_offsets(
        np.where(lengths > 0, np.maximum(lengths, words), 0)
    )
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    hashes[runs(padded_offsets[:-1], lengths)] = hash_words(word_array)
    counts = np.maximum(np.diff(padded_offsets) - words + 1, 0)
    shingles = hash_ngrams(hashes, words)[runs(padded_offsets[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first_occurrence = run_start_mask(shingles)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    distinct_indices, offsets = where(is_first_occurrence, offsets)
    return shingles[distinct_indices], offsets


def _compute_groups(docs: DataFrame, words: int, threshold: float) -> DataFrame:
    def build_groups() -> DataFrame:
        index = _PrefixIndex(docs, words, threshold)
        copies = index.copies.join(
            _find_set_components(index).withColumnRenamed("id", "copy_of"),
            "copy_of",
            "left",
        )
        return index.members_with(copies).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(group, copy_of) AS component_id",
            "copy_of",
            "text_hash",
            "is_repeated",
        )

    with short_lived_shuffles(docs.sparkSession):
        return materialize_with_cleanup(build_groups)


def _find_set_components(index: _PrefixIndex) -> DataFrame:
    """Return the ``id`` and connected component (``group``) of each set that has at least one edge."""

    def verify_candidates(build_pairs: Callable[[], DataFrame]) -> DataFrame:
        return materialize_with_cleanup(lambda: index.verified(build_pairs())).select(
            "a", "b"
        )

    # Start with the anchors that skip the fewest tokens before the signature, as they are likely to have the most edges.
    anchor_order = expr("shiftleft(lacking, 32) + shiftrightunsigned(xxhash64(id), 32)")
    unresolved = _with_singleton_groups(index.postings)
    groups = find_connected_components(
        verify_candidates(lambda: _build_anchor_pairs(unresolved, anchor_order))
    )
    for iteration in count():
        unresolved = materialize_with_cleanup(
            lambda: index.with_sketches(
                _filter_unresolved_postings(
                    unresolved.select(index.postings.columns), groups
                )
            )
        )
        n_postings, n_comparisons = unresolved.selectExpr(
            "count(*)", "sum(double(rows)) FILTER (WHERE NOT in_main)"
        ).first()
        if not n_comparisons:
            return groups
        if n_comparisons <= _AFFORDABLE_COMPARISONS * n_postings:
            break
        # A random anchor most likely belongs to the largest component that is not yet fully merged.
        edges = verify_candidates(
            lambda: _build_anchor_pairs(
                unresolved, expr(f"IF(in_main, NULL, xxhash64({iteration}, id))")
            )
        )
        if edges.groupBy("b").count().where(col("count") > _FEW_LINKS).isEmpty():
            break
        groups = find_connected_components(edges.union(groups))

    edges = verify_candidates(lambda: index.pairs_between_groups(unresolved))
    return groups if edges.isEmpty() else find_connected_components(edges.union(groups))


def _with_singleton_groups(postings: DataFrame) -> DataFrame:
    return postings.withColumns({"group": col("id"), "in_main": lit(False)})


def _build_anchor_pairs(postings: DataFrame, anchor_order: Column) -> DataFrame:
    """Pair each posting with its signature's anchor, the posting with the lowest ``anchor_order``.

    Using the same ordering for all signatures keeps the number of distinct anchors per set low.
    """
    pair_columns = ["id", "group", "size", "largest"]
    anchors = postings.groupBy("signature").agg(
        *[min_by(name, anchor_order).alias(f"{name}_b") for name in pair_columns],
        F.count("*").alias("rows"),
    )
    left = add_column_suffix(
        postings.select("signature", *pair_columns), "_a", ["signature"]
    )
    pairs = lookup_join(
        left, anchors.where("rows > 1"), "signature", "inner", row_count="rows"
    )
    return pairs.where(
        "group_a <> group_b AND size_a <= largest_b AND size_b <= largest_a"
    )


def _filter_unresolved_postings(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the postings that could still merge two groups, labelled with their ``group``.

    ``in_main`` is true if that group has the most postings for the signature.
    """
    labelled = materialize(
        postings.join(groups, "id", "left").withColumn("group", coalesce("group", "id"))
    )
    multi_group_signatures = (
        labelled.groupBy("signature", "group")
        .agg(
            F.count("*").alias("members"),
            F.min("size").alias("size"),
            F.max("largest").alias("largest"),
        )
        .groupBy("signature")
        .agg(
            max_by("group", "members").alias("main"),
            F.min("size").alias("least_size"),
            F.max("largest").alias("most_size"),
            F.sum("members").alias("rows"),
            F.count("*").alias("groups"),
        )
        .where("groups > 1")
    )
    return (
        lookup_join(
            labelled,
            materialize(multi_group_signatures),
            "signature",
            "inner",
            row_count="rows",
        )
        .where("least_size <= largest AND size <= most_size")
        .selectExpr(*labelled.columns, "group = main AS in_main", "rows")
    )


def _text_hash(docs: DataFrame) -> Column:
    return xxhash64(docs["text"].cast("string"))


class _PrefixIndex:
    """Materialized tables that back the similarity join.

    - ``members``: one row per ``doc_id``, with ``n_shingles``, the ``digest`` of its set and an ``is_repeated`` flag;
    - ``copies``: one row per non-empty set digest, with its lowest id (``copy_of``) and document count (``rows``);
    - ``sets``: the ``id``, ``size``, ``tokens`` and ``sketch`` of each set that passes the prefilter;
    - ``postings``: one row per set and ``signature``, with the number of tokens skipped before the signature
      (``lacking``) and the resulting maximum size of a matching set (``largest``).
    """

    def __init__(self, docs: DataFrame, words: int, threshold: float):
        if words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie above 0 and at most at 1."
            )
        self._words = words
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._numerator, self._denominator = self._threshold.as_integer_ratio()
        keyed_docs = docs.select(
            col("doc_id").cast("bigint"), "text", _text_hash(docs).alias("text_hash")
        )
        self._docs = keyed_docs.where("doc_id IS NOT NULL")
        self.members = materialize_with_cleanup(self._screened_members)
        self.copies = materialize(
            self.members.where("n_shingles > 0")
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("copy_of"),
                min_by("text_hash", "doc_id").alias("copy_hash"),
                bool_or("may_link").alias("may_link"),
                F.count("*").alias("rows"),
            )
        )
        self.sets = materialize(self._sets())
        self.postings = materialize_with_cleanup(self._postings)

    def members_with(self, copies: DataFrame) -> DataFrame:
        """Join ``members`` with ``copies`` on the digest. A document without shingles gets its own id as ``copy_of``."""
        members = self.members.drop("may_link")
        empty = members.where("n_shingles = 0").withColumn("copy_of", col("doc_id"))
        non_empty = lookup_join(
            members.where("n_shingles > 0"), copies, "digest", row_count="rows"
        )
        return non_empty.unionByName(empty, allowMissingColumns=True)

    def with_sketches(self, postings: DataFrame) -> DataFrame:
        sketch_columns = [f"sketch[{i}] AS sketch{i}" for i in range(_SKETCH_WORDS)]
        return postings.join(self.sets.selectExpr("id", *sketch_columns), "id")

    def pairs_between_groups(self, sketched_postings: DataFrame) -> DataFrame:
        """Return cross-group candidate pairs that share a signature and pass the size and sketch filters.

        Two ``in_main`` postings are never compared.
        """
        non_main = add_column_suffix(
            sketched_postings.where("NOT in_main"), "_a", ["signature"]
        )
        hamming_distance = " + ".join(
            f"bit_count(sketch{i}_a ^ sketch{i}_b)" for i in range(_SKETCH_WORDS)
        )
        distance_factor = self._denominator + self._numerator
        size_factor = self._denominator - self._numerator
        return (
            tiled_join(
                non_main,
                add_column_suffix(sketched_postings, "_b", ["signature"]),
                ["signature"],
                ("id_a", "id_b"),
            )
            .where("group_a <> group_b AND (in_main_b OR id_a < id_b)")
            .where("size_a <= largest_b AND size_b <= largest_a")
            .where(
                f"({hamming_distance}) * {distance_factor}L <= (size_a + size_b) * {size_factor}"
            )
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the (``id_a``, ``id_b``) pairs that meet the threshold, as ``a``, ``b`` and ``similarity``."""
        candidates = materialize(pairs.selectExpr("id_a", "id_b AS id").distinct())
        with_tokens_b = lookup_join(candidates, self.sets, "id", "inner").selectExpr(
            "id_a AS id", "id AS b", "size AS size_b", "tokens AS tokens_b"
        )
        return (
            with_tokens_b.join(self.sets, "id")
            .selectExpr(
                "id AS a",
                "b",
                "size + size_b AS total",
                "size(array_intersect(tokens, tokens_b)) AS common",
            )
            .where(
                f"common * {self._denominator}L >= (total - common) * {self._numerator}"
            )
            .selectExpr("a", "b", "common / (total - common) AS similarity")
        )

    def _within_slack(self, unmatched_expr: str, size_expr: str) -> str:
        return f"({unmatched_expr}) * {self._denominator} <= {size_expr} * {self._denominator - self._numerator}"

    def _screened_members(self) -> DataFrame:
        words = self._words
        max_sampled_hash = np.uint64(
            int(min(1, 1 - self._threshold + _PREFILTER_MARGIN) * (2**64 - 1))
        )

        def summarize_texts(texts: pa.Array) -> pa.StructArray:
            tokens, offsets = compute_shingle_sets(texts, words)
            digests = [
                xxh3_128_digest(tokens[start:stop])
                for start, stop in pairwise(offsets.tolist())
            ]
            sampled_indices, sampled_offsets = where(
                tokens <= max_sampled_hash, offsets
            )
            sampled_tokens = to_list_array(
                tokens[sampled_indices].view(np.int64), sampled_offsets
            )
            return to_struct_array(
                n_shingles=np.diff(offsets),
                digest=pa.array(digests),
                counted=sampled_tokens,
            )

        schema = "n_shingles BIGINT, digest BINARY, counted ARRAY<BIGINT>"
        summaries = materialize(
            with_text_results(self._docs, summarize_texts, schema).drop("text")
        )
        unique_token_counts = (
            summaries.select("doc_id", explode("counted").alias("token"))
            .groupBy("token")
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("rows"))
            .where("rows = 1")
            .groupBy("doc_id")
            .agg(F.count("*").alias("own"))
        )
        representative = F.min(struct("text_hash", "n_shingles", "digest")).alias(
            "chosen"
        )
        documents = summaries.groupBy("doc_id").agg(
            representative, F.count("*").alias("rows")
        )
        may_link = (
            f"rows > 1 OR {self._within_slack('coalesce(own, 0)', 'chosen.n_shingles')}"
        )
        return documents.join(unique_token_counts, "doc_id", "left").selectExpr(
            "doc_id", "chosen.*", "rows > 1 AS is_repeated", f"{may_link} AS may_link"
        )

    def _sets(self) -> DataFrame:
        words = self._words

        def compute_tokens_and_sketches(texts: pa.Array) -> pa.StructArray:
            tokens, offsets = compute_shingle_sets(texts, words)
            sketches = np.zeros(len(texts) * _SKETCH_WORDS, np.int64)
            signed_tokens = tokens.view(np.int64)
            sketch_indices = (
                offsets_to_row_indices(offsets) * _SKETCH_WORDS
                + (signed_tokens >> 6) % _SKETCH_WORDS
            )
            np.bitwise_xor.at(sketches, sketch_indices, 1 << signed_tokens % 64)
            sketch_lists = to_list_array(
                sketches, _SKETCH_WORDS * np.arange(len(offsets))
            )
            return to_struct_array(
                size=np.diff(offsets),
                tokens=to_list_array(signed_tokens, offsets),
                sketch=sketch_lists,
            )

        join_keys = ["doc_id", "text_hash"]
        candidate_keys = (
            self.copies.where("may_link")
            .select("copy_of", "copy_hash")
            .toDF(*join_keys)
        )
        texts = self._docs.join(candidate_keys, join_keys, "semi").dropDuplicates(
            join_keys
        )
        shingled = with_text_results(
            texts,
            compute_tokens_and_sketches,
            "size BIGINT, tokens ARRAY<BIGINT>, sketch ARRAY<BIGINT>",
        )
        return shingled.selectExpr("doc_id AS id", "size", "tokens", "sketch")

    def _postings(self) -> DataFrame:
        threshold = self._threshold
        tokens = self.sets.select("id", "size", explode("tokens").alias("token"))
        frequency_level = f"least(floor(log2(count(*))), {MAX_LEVEL})"
        sort_key = expr(
            f"shiftleft({frequency_level}, {HASH_BITS}) | bit_xor(xxhash64(id)) & {(1 << HASH_BITS) - 1} AS ranked"
        )
        frequencies = (
            tokens.groupBy("token")
            .agg(F.count("*").alias("rows"), sort_key)
            .where("rows > 1")
        )
        sorted_sets = (
            lookup_join(tokens, frequencies, "token", "inner", row_count="rows")
            .groupBy("id", "size")
            .agg(sort_array(collect_list("ranked")).alias("shared"))
            .where(self._within_slack("size - size(shared)", "size"))
        )

        def generate_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_range in split_row_ranges(
                    batch["shared"].offsets.to_numpy(), _SIGNATURE_TOKENS_PER_SLICE
                ):
                    sets = zip(
                        batch["shared"][row_range].to_numpy(zero_copy_only=False),
                        batch["size"][row_range].to_pylist(),
                    )
                    signature_maps = [
                        compute_prefix_signatures(shared.tolist(), size, threshold)
                        for shared, size in sets
                    ]
                    signatures = np.array(
                        [
                            item
                            for mapping in signature_maps
                            for item in mapping.items()
                        ],
                        np.int64,
                    ).reshape(-1, 2)
                    exploded = (
                        batch[row_range]
                        .select(["id", "size"])
                        .take(
                            offsets_to_row_indices(
                                lengths_to_offsets(list(map(len, signature_maps)))
                            )
                        )
                    )
                    yield exploded.append_column(
                        "signature", signatures[:, 0]
                    ).append_column("lacking", signatures[:, 1])

        max_match_size = f"(size - lacking) * {self._denominator + self._numerator} DIV {self._numerator} - size"
        postings = sorted_sets.mapInArrow(
            generate_postings,
            "id BIGINT, size BIGINT, signature BIGINT, lacking BIGINT",
        )
        return postings.withColumn("largest", expr(max_match_size))

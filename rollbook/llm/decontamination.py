"""Detect benchmark passages in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

The fingerprint of a word sequence is the minimum hash of its k-grams. It depends only on those words, so a document
and a benchmark item that share a sequence also share its fingerprint, even though only a third of all k-grams are
selected. The two sides are joined on fingerprint, and each hit is extended in both directions and verified exactly.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A *window* is ``window``
consecutive words of an item, or the entire item if it is shorter than that and not empty.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    when,
    xxhash64,
)

from rollbook.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_start_mask,
    runs,
    to_struct_array,
)
from rollbook.llm.tasks import map_texts, cache_per_worker, with_text_results
from rollbook.llm.words import (
    NON_ALPHANUMERIC_BYTES,
    find_ngram_starts,
    hash_ngrams,
    hash_words,
    split_words,
)
from rollbook.operators.joins import lookup_join
from rollbook.scratch import materialize_with_cleanup, materialize

# Size, in 64-bit words, of the benchmark fingerprint bitmap that prefilters document fingerprints before the join.
_MAX_FILTER_WORDS = 1 << 20

_HIT_SCHEMA = "STRUCT<fingerprint BIGINT, position BIGINT, context_start BIGINT, context ARRAY<BINARY>>"


class _WindowTier(NamedTuple):
    """Windows of ``shortest`` to ``longest`` words, keyed by the fingerprint of their first ``shortest`` words."""

    shortest: int
    longest: int

    @property
    def gram(self) -> int:
        return self.shortest // 2 + 1

    def winnow(self, word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each start position, return the fingerprint and the offset of the rightmost k-gram with that hash."""
        gram_hashes = hash_ngrams(word_hashes, self.gram).view(np.int64)
        min_hashes = gram_hashes.copy()
        min_offsets = np.zeros(len(gram_hashes), np.int32)
        for shift in range(1, self.shortest - self.gram + 1):
            np.putmask(
                min_offsets[:-shift], gram_hashes[shift:] <= min_hashes[:-shift], shift
            )
            np.minimum(
                min_hashes[:-shift], gram_hashes[shift:], out=min_hashes[:-shift]
            )
        return min_hashes, min_offsets


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """For each row of ``docs``, find where it matches windows of the benchmark items (``item_id``, ``text``).

    Returns ``doc_id``; ``n_words``; ``n_hit``, the number of words covered by a match; ``spans``, the matched
    ``start`` to ``stop`` ranges in ascending order, as 0-based word offsets; and ``item_ids``, the sorted distinct ids
    of the matched items. A null text has no words, and an item with a null id matches but is not listed. Duplicate
    documents each produce a row, duplicate items count once, and other columns are ignored. An empty benchmark matches
    nothing, and empty ``docs`` produces no rows. A very long text needs tens of times its size in one task's memory.
    """

    def build() -> DataFrame:
        windows, scanned, occurrences = _find_occurrences(
            docs.select("doc_id", "text"), benchmark, window
        )
        occurrences = materialize(occurrences)
        phrase_items = windows.select("phrase", "item_id").distinct()
        matched_items = (
            lookup_join(
                occurrences.select("row", "phrase").distinct(),
                phrase_items,
                "phrase",
                "inner",
            )
            .groupBy("row")
            .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        )
        joined = scanned.join(_merge_spans(occurrences), "row", "left").join(
            matched_items, "row", "left"
        )
        defaults = {"n_hit": lit(0), "spans": array(), "item_ids": array()}
        return joined.withColumns(
            {name: coalesce(name, default) for name, default in defaults.items()}
        ).drop("row", "hits")

    return materialize_with_cleanup(build)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows whose text contains any benchmark window, preserving all columns."""
    row_hash = xxhash64(docs["doc_id"], docs["text"])

    def find_contaminated_keys() -> DataFrame:
        _, scanned, occurrences = _find_occurrences(
            docs.select("doc_id", "text", row_hash.alias("row_hash")), benchmark, window
        )
        return scanned.join(occurrences.select("row").distinct(), "row").select(
            "doc_id", "row_hash"
        )

    contaminated = materialize_with_cleanup(find_contaminated_keys)
    return docs.join(
        contaminated,
        docs["doc_id"].eqNullSafe(contaminated["doc_id"])
        & (row_hash == contaminated["row_hash"]),
        "anti",
    )


def _find_occurrences(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the benchmark windows, the scanned documents (with a ``row`` id and no text) and the verified matches."""
    if window < 1:
        raise ValueError("A window needs at least one word.")
    tiers = [_WindowTier(window, window)]
    while tiers[-1].shortest > 1:
        tiers.append(_WindowTier(tiers[-1].shortest // 2, tiers[-1].shortest - 1))
    windows = materialize(_build_benchmark_windows(benchmark, tiers))
    used_tiers = [
        tiers[index] for (index,) in windows.select("tier").distinct().collect()
    ]
    scanned = materialize(
        _with_candidate_hits(docs, windows, used_tiers).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    candidates = _expand_hits(scanned.select("row", inline("hits")), windows)
    return (
        windows,
        scanned,
        lookup_join(candidates, windows.select("phrase").distinct(), "phrase", "semi"),
    )


def _build_benchmark_windows(
    benchmark: DataFrame, tiers: list[_WindowTier]
) -> DataFrame:
    """Return each window's ``phrase``, ``length``, ``fingerprint`` and ``lead`` (word offset of the chosen k-gram)."""

    def extract_windows(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, offsets = split_words(batch["text"], NON_ALPHANUMERIC_BYTES)
        hashes = hash_words(words)
        item_lengths = np.diff(offsets)
        window_sizes = np.minimum(item_lengths, tiers[0].longest)
        tier_batches = []
        for index, tier in enumerate(tiers):
            window_counts = np.where(
                (tier.shortest <= window_sizes) & (window_sizes <= tier.longest),
                item_lengths - window_sizes + 1,
                0,
            )
            starts = runs(offsets[:-1], window_counts)
            item_indices = offsets_to_row_indices(lengths_to_offsets(window_counts))
            fingerprints, gram_offsets = tier.winnow(hashes)
            columns = {
                "item_id": batch["item_id"].take(item_indices),
                "tier": np.full(len(starts), index, np.int32),
                "fingerprint": fingerprints[starts],
                "lead": gram_offsets[starts],
                "words": to_list_array(
                    words.take(runs(starts, window_sizes[item_indices])),
                    lengths_to_offsets(window_sizes[item_indices]),
                ),
            }
            tier_batches.append(pa.record_batch(columns))
        return pa.concat_batches(tier_batches)

    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"item_id {id_type}, tier INT, fingerprint BIGINT, lead INT, words ARRAY<BINARY>"
    windows = map_texts(benchmark, extract_windows, schema, ["item_id"])
    return windows.withColumns(
        {"length": size("words"), "phrase": _join_words(col("words"))}
    ).drop("words")


def _join_words(words: Column) -> Column:
    """Join words into a phrase. Words never contain spaces, so phrases are equal if and only if their words are."""
    return array_join(words.cast("array<string>"), " ")


def _build_bitmap(indexes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    bitmap = np.zeros(_MAX_FILTER_WORDS, np.int64)
    bitmap[indexes] = bits
    return bitmap


def _with_candidate_hits(
    docs: DataFrame, windows: DataFrame, tiers: list[_WindowTier]
) -> DataFrame:
    """Replace the text with ``n_words`` and ``hits``: fingerprints that pass the bitmap filter, with their context."""
    by_bitmap_index = windows.groupBy(
        expr(f"shiftright(fingerprint, 6) & {_MAX_FILTER_WORDS - 1}")
    )
    indexes, bits = (
        by_bitmap_index.agg(
            expr("bit_or(shiftleft(1L, CAST(fingerprint & 63 AS INT)))")
        )
        .toArrow()
        .columns
    )
    get_bitmap = cache_per_worker(
        docs.sparkSession, _build_bitmap, indexes.to_numpy(), bits.to_numpy()
    )

    def scan(texts: pa.Array) -> pa.StructArray:
        words, offsets = split_words(texts, NON_ALPHANUMERIC_BYTES)
        hashes = hash_words(words)
        tier_hits = [np.zeros((4, 0), np.int64)]
        for tier in tiers:
            min_hashes, gram_offsets = tier.winnow(hashes)
            starts, _ = find_ngram_starts(offsets, tier.shortest)
            starts = starts[run_start_mask(starts + gram_offsets[starts])]
            selected_hashes = min_hashes[starts]
            starts = starts[
                get_bitmap()[(selected_hashes >> 6) & (_MAX_FILTER_WORDS - 1)]
                >> (selected_hashes & 63)
                & 1
                == 1
            ]
            positions = starts + gram_offsets[starts]
            tier_hits.append(
                np.stack(
                    [
                        positions,
                        min_hashes[starts],
                        positions - (tier.shortest - tier.gram),
                        positions + tier.longest,
                    ]
                )
            )
        all_hits = np.concatenate(tier_hits, axis=1)
        positions, fingerprints, context_starts, context_ends = all_hits[
            :, np.argsort(all_hits[0], kind="stable")
        ]
        hit_offsets = np.searchsorted(positions, offsets)
        doc_starts = offsets[offsets_to_row_indices(hit_offsets)]
        doc_ends = offsets[offsets_to_row_indices(hit_offsets) + 1]
        context_starts = np.maximum(context_starts, doc_starts)
        context_ends = np.minimum(context_ends, doc_ends)
        contexts = to_list_array(
            words.take(runs(context_starts, context_ends - context_starts)),
            lengths_to_offsets(context_ends - context_starts),
        )
        hits = to_struct_array(
            fingerprint=fingerprints,
            position=positions - doc_starts,
            context_start=context_starts - doc_starts,
            context=contexts,
        )
        return to_struct_array(
            n_words=np.diff(offsets), hits=to_list_array(hits, hit_offsets)
        )

    return with_text_results(
        docs, scan, f"n_words BIGINT, hits ARRAY<{_HIT_SCHEMA}>", bulky=True
    ).drop("text")


def _expand_hits(hits: DataFrame, windows: DataFrame) -> DataFrame:
    """Expand each hit to the ``phrase`` from ``start`` to ``stop`` that a window with its fingerprint would cover.

    Many windows can share a fingerprint, e.g. in templated items, but they have few distinct (``lead``, ``length``)
    alignments. Joining on those instead of on the windows keeps the cost per hit independent of the benchmark size.
    """
    alignments = windows.select("fingerprint", "lead", "length").distinct()
    in_bounds = expr(
        "start >= context_start AND start + length <= context_start + size(context)"
    )
    words = when(in_bounds, expr("slice(context, start - context_start + 1, length)"))
    return (
        lookup_join(hits, alignments, "fingerprint", "inner")
        .withColumn("start", expr("position - lead"))
        .where(in_bounds)
        .select(
            "row",
            "start",
            expr("start + length AS stop"),
            _join_words(words).alias("phrase"),
        )
    )


def _merge_spans(occurrences: DataFrame) -> DataFrame:
    """Merge each ``row``'s overlapping or adjacent matches into ``spans`` and count the words covered as ``n_hit``."""
    span_window = Window.partitionBy("row").orderBy("start", "stop")
    previous_max_stop = F.max("stop").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_span_start = when(
        previous_max_stop.isNull() | (col("start") > previous_max_stop), col("start")
    )
    return (
        occurrences.withColumn("opening", new_span_start)
        .withColumn("start", F.max("opening").over(span_window))
        .groupBy("row", "start")
        .agg(F.max("stop").alias("stop"))
        .groupBy("row")
        .agg(
            expr("sum(stop - start) AS n_hit"),
            expr("sort_array(collect_list(struct(start, stop))) AS spans"),
        )
    )

"""Detect license notices in documents: retrieve candidates with MinHash LSH, then verify them by shingle containment.

Each notice is split into segments with a fixed number of shingles. Each document is split into overlapping windows,
wide enough that a segment at any offset fits inside one. If a copy of a notice meets the containment threshold, at
least one of its segments has no more than a proportional share of the changed shingles. This gives a lower bound on the
Jaccard similarity between that segment and its window. The number of LSH bands is derived from that bound and the
acceptable false negative rate.

Words are sequences of Unicode letters and digits. Case, punctuation, comment markers and line breaks are ignored.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rollbook.llm.license_context import find_spdx_identifiers, without_mentions
from rollbook.llm.license_notices import NOTICES
from rollbook.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    runs,
    to_struct_array,
)
from rollbook.llm.tasks import cache_per_worker, with_text_results
from rollbook.llm.words import (
    GOLDEN_RATIO_64,
    NON_ALPHANUMERIC_BYTES,
    find_ngram_starts,
    hash_ngrams,
    hash_words,
    mix,
    split_words,
)

# Capped because the notices are sent to every task. All texts in the SPDX license list total about half this limit.
MAX_NOTICE_CHARACTERS = 10_000_000

_MATCH_SCHEMA = "STRUCT<license STRING, containment DOUBLE, start BIGINT, stop BIGINT>"
_MATCH_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "containment": pa.float64(),
        "start": pa.int64(),
        "stop": pa.int64(),
    }
)
# Maps minimum notice length to segment size, both in shingles.
_SEGMENT_SIZES = {34: 17, 5: 5, 1: 1}
_FILTER_BITS = 22
_REQUIRED_PHRASE_PATTERN = re.compile(r"\[\[(.+?)\]\]", re.DOTALL)


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] = tuple(NOTICES),
    min_containment: float = 0.8,
    words: int = 3,
    miss_chance: float = 1e-4,
) -> DataFrame:
    """Scan each full ``text`` for the ``(license, text)`` notices and add ``matches``, ``licenses`` and ``mentioned``.

    ``licenses`` lists the licenses the text declares. ``mentioned`` lists those that appear only within another
    license's terms, or that the text names only to distinguish itself from them. Every license in an SPDX expression
    counts as both matched and declared.

    A match is a span at most twice the length of a notice that contains at least ``min_containment`` of the notice's
    distinct shingles (n-grams of ``words`` words). It records the ``license``, the ``containment``, and zero-based
    ``start`` and ``stop`` word offsets. It must contain every shingle of the notice's ``[[required phrases]]``, which
    distinguish near-identical notices. Only the best span per notice is returned, with ties broken by shortest length
    and then earliest position. Null or empty text has no matches.

    All rows are preserved, including duplicates, as are all other columns. Existing columns with the output names are
    overwritten. Empty input produces empty output. A very long text needs tens of times its size in one task's memory.
    """
    if sum(len(text) for _, text in notices) > MAX_NOTICE_CHARACTERS:
        raise ValueError(
            f"The notices have more than {MAX_NOTICE_CHARACTERS} characters; scan for them in turns."
        )
    if not 0 < min_containment <= 1 or not 0 < miss_chance < 1:
        raise ValueError("min_containment and miss_chance must lie between 0 and 1.")
    _, offsets = _tokenize(pa.array([text for _, text in notices], pa.string()))
    if (np.diff(offsets) < words).any():
        raise ValueError(f"Every notice needs at least {words} words.")
    get_index = cache_per_worker(
        docs.sparkSession, NoticeIndex, notices, min_containment, words, miss_chance
    )
    result_schema = f"matches ARRAY<{_MATCH_SCHEMA}>, licenses ARRAY<STRING>, mentioned ARRAY<STRING>"
    return with_text_results(
        docs, lambda texts: get_index().scan(texts), result_schema, slice_bytes=1 << 18
    )


class NoticeIndex:
    def __init__(
        self,
        notices: Sequence[tuple[str, str]],
        min_containment: float,
        words: int,
        miss_chance: float,
    ):
        self._names = [name for name, _ in notices]
        self._words = words
        shingled = _ShingledTexts(
            pa.array([text for _, text in notices], pa.string()), words
        )
        self._hashes = [
            shingled.hashes_of(notice_id) for notice_id in range(len(notices))
        ]
        self._shingles = [
            set(shingled.spelled(i, range(len(hashes))))
            for i, hashes in enumerate(self._hashes)
        ]
        self._needed = [
            math.ceil(round(min_containment * len(shingles), 9))
            for shingles in self._shingles
        ]
        self._required = [
            _extract_required_shingles(text, words) for _, text in notices
        ]
        by_size: dict[int, dict[int, np.ndarray]] = {}
        for notice_id, hashes in enumerate(self._hashes):
            size = next(
                size
                for min_shingles, size in _SEGMENT_SIZES.items()
                if len(hashes) >= min_shingles
            )
            by_size.setdefault(size, {})[notice_id] = hashes
        self.bands = [
            MinHashBands(size, members, min_containment, miss_chance)
            for size, members in by_size.items()
        ]

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return the matches, declared licenses and mentioned licenses for each text.

        The few texts that match are rescanned with mentions removed. Licenses that still match count as declared.
        """
        matches = self.matches(texts)
        declared = [set() for _ in range(len(texts))]
        if hit_ids := [
            text_id for text_id, text_matches in enumerate(matches) if text_matches
        ]:
            normalized = pc.binary_join(
                to_list_array(*_tokenize(texts.take(hit_ids))), b" "
            ).cast(pa.string())
            for text_id, text_matches in zip(
                hit_ids,
                self.matches(pa.array(map(without_mentions, normalized.to_pylist()))),
            ):
                declared[text_id] = _select_most_specific_licenses(text_matches)
        for text_id in np.flatnonzero(
            pc.match_substring(texts, "spdx-license-identifier", ignore_case=True)
        ):
            spdx_matches = self._tagged(texts[text_id].as_py())
            declared[text_id] |= {match[0] for match in spdx_matches}
            matched_licenses = {match[0] for match in matches[text_id]}
            matches[text_id] += [
                match for match in spdx_matches if match[0] not in matched_licenses
            ]
        mentioned = [
            _select_most_specific_licenses(text_matches) - names
            for text_matches, names in zip(matches, declared)
        ]
        return to_struct_array(
            matches=pa.array(matches, pa.list_(_MATCH_ARROW_TYPE)),
            licenses=pa.array(map(sorted, declared), pa.list_(pa.string())),
            mentioned=pa.array(map(sorted, mentioned), pa.list_(pa.string())),
        )

    def _tagged(self, text: str) -> list[tuple[str, float, int, int]]:
        """Return a match for the first occurrence of each license in an SPDX expression."""
        spans = find_spdx_identifiers(text, self._names)
        boundaries = [0, *(offset for span in spans.values() for offset in span)]
        _, word_offsets = _tokenize(
            pa.array(
                [text[start:stop] for start, stop in pairwise([*boundaries, len(text)])]
            )
        )
        return [
            (name, 1.0, start, stop)
            for name, start, stop in zip(spans, word_offsets[1::2], word_offsets[2::2])
        ]

    def matches(self, texts: pa.Array) -> list[list[tuple[str, float, int, int]]]:
        shingled = _ShingledTexts(texts, self._words)
        matches_by_text: list[list] = [[] for _ in range(len(texts))]
        for text_id, notice_id in sorted(
            {pair for bands in self.bands for pair in bands.retrieve(shingled)}
        ):
            if match := self._verify(shingled, text_id, notice_id):
                matches_by_text[text_id].append(match)
        return matches_by_text

    def _verify(
        self, texts: _ShingledTexts, text_id: int, notice_id: int
    ) -> tuple[str, float, int, int] | None:
        """Return the best match for a candidate pair, or None, using a sliding window over their shared shingles.

        Shingles are compared by their words, not just their hashes.
        """
        notice_shingles = self._shingles[notice_id]
        max_span = 2 * len(self._hashes[notice_id])
        positions = np.flatnonzero(
            np.isin(texts.hashes_of(text_id), self._hashes[notice_id])
        ).tolist()
        if len(positions) < self._needed[notice_id]:
            return None
        shared = [
            (pos, shingle)
            for pos, shingle in zip(positions, texts.spelled(text_id, positions))
            if shingle in notice_shingles
        ]
        window_counts: Counter = Counter()
        left, best = 0, (0, 0, 0)
        for pos, shingle in shared:
            window_counts[shingle] += 1
            while (
                pos - shared[left][0] >= max_span or window_counts[shared[left][1]] > 1
            ):
                window_counts[shared[left][1]] -= 1
                if not window_counts[shared[left][1]]:
                    del window_counts[shared[left][1]]
                left += 1
            if self._required[notice_id] <= window_counts.keys():
                best = min(
                    best, (-len(window_counts), pos - shared[left][0], shared[left][0])
                )
        count = -best[0]
        length = best[1] + self._words
        start = best[2]
        if count < self._needed[notice_id]:
            return None
        return (
            self._names[notice_id],
            count / len(notice_shingles),
            start,
            start + length,
        )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]+", " "
    )
    return split_words(normalized, NON_ALPHANUMERIC_BYTES)


def _select_most_specific_licenses(
    matches: Sequence[tuple[str, float, int, int]],
) -> set[str]:
    """Return the matched licenses, ignoring a family match (e.g. GPL) that overlaps a match for one of its members."""
    return {
        name
        for name, _, start, stop in matches
        if not any(
            other.startswith(f"{name}-") and lo < stop and start < hi
            for other, _, lo, hi in matches
        )
    }


def _extract_required_shingles(notice: str, words: int) -> set[tuple[bytes, ...]]:
    if not (phrases := _REQUIRED_PHRASE_PATTERN.findall(notice)):
        return set()
    shingled = _ShingledTexts(pa.array(phrases, pa.string()), words)
    counts = np.diff(shingled.offsets)
    return {
        shingle
        for phrase_id, count in enumerate(counts)
        for shingle in shingled.spelled(phrase_id, range(count))
    }


class MinHashBands:
    """MinHash LSH index with two rows per band, built over notices split into segments of ``size`` shingles."""

    def __init__(
        self,
        size: int,
        notices: dict[int, np.ndarray],
        min_containment: float,
        miss_chance: float,
    ):
        # A window spans two adjacent blocks, so any sequence of (block size + 1) shingles fits inside some window.
        self._block = max(1, size - 1)
        self._blocks_per_window = min(2, size)
        segments = {
            i: hashes[: len(hashes) // size * size].reshape(-1, size)
            for i, hashes in notices.items()
        }
        max_changed = max(
            int(round((1 - min_containment) * len(hashes), 9)) // (len(hashes) // size)
            for hashes in notices.values()
        )
        min_overlap = max(1, size - max_changed)
        self.least_similarity = min_overlap / (
            self._block * self._blocks_per_window + size - min_overlap
        )
        band_miss_prob = 1 - self.least_similarity**2
        self.count = (
            math.ceil(math.log(miss_chance, band_miss_prob)) if band_miss_prob else 1
        )
        self._multipliers = (
            mix(np.arange(1, 2 * self.count + 1, dtype=np.uint64))
            .astype(np.uint32)
            .reshape(-1, 2)
            | 1
        )

        keys = np.concatenate(
            list(
                self._keys(
                    np.concatenate(list(segments.values())).T, blocks_per_window=1
                )
            )
        )
        segment_notice_ids = np.repeat(
            list(segments), list(map(len, segments.values()))
        )
        order = np.argsort(keys)
        self._sorted_keys, self._notices = (
            keys[order],
            np.tile(segment_notice_ids, self.count)[order],
        )
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._filter[keys >> (64 - _FILTER_BITS)] = True

    def retrieve(self, texts: _ShingledTexts) -> Iterator[tuple[int, int]]:
        """Yield candidate ``(text_id, notice_id)`` pairs where a window and a segment collide in at least one band."""
        counts = np.diff(texts.offsets)
        block_counts = np.where(
            counts > 0, -(-counts // self._block) + self._blocks_per_window - 1, 0
        )
        text_ids = offsets_to_row_indices(lengths_to_offsets(block_counts))
        # Pad each text's trailing blocks with its last shingle so that its candidates never depend on the next text.
        block_starts = texts.offsets[text_ids] + self._block * runs(0, block_counts)
        blocks = texts.hashes[
            np.minimum(
                block_starts + np.arange(self._block)[:, None],
                texts.offsets[text_ids + 1] - 1,
            )
        ]
        for keys in self._keys(blocks, self._blocks_per_window):
            windows = np.flatnonzero(
                self._filter[(keys >> (64 - _FILTER_BITS)).view(np.int64)]
            )
            windows = windows[
                text_ids[windows] == text_ids[windows + self._blocks_per_window - 1]
            ]
            starts = np.searchsorted(self._sorted_keys, keys[windows])
            lengths = (
                np.searchsorted(self._sorted_keys, keys[windows], "right") - starts
            )
            yield from zip(
                np.repeat(text_ids[windows], lengths).tolist(),
                self._notices[runs(starts, lengths)].tolist(),
            )

    def _keys(self, blocks: np.ndarray, blocks_per_window: int) -> Iterator[np.ndarray]:
        """Yield the LSH keys of all windows, band by band. ``blocks`` has one block of shingle hashes per column."""
        blocks_uint32 = np.ascontiguousarray(blocks, np.uint32)
        for multipliers in self._multipliers:
            keys = np.uint64(0)
            for multiplier in multipliers:
                minhashes = (blocks_uint32 * multiplier).min(axis=0)
                keys = (
                    keys
                    + (
                        np.minimum(minhashes[:-1], minhashes[1:])
                        if blocks_per_window == 2
                        else minhashes
                    )
                ) * GOLDEN_RATIO_64
            yield keys


class _ShingledTexts:
    """Concatenated shingle ``hashes`` for a batch of texts, with ``offsets`` marking where each text starts."""

    def __init__(self, texts: pa.Array, words: int):
        self._words, self._word_offsets = _tokenize(texts)
        starts, self.offsets = find_ngram_starts(self._word_offsets, words)
        self.hashes = hash_ngrams(hash_words(self._words), words)[starts]
        self._width = words

    def hashes_of(self, text_id: int) -> np.ndarray:
        return self.hashes[self.offsets[text_id] : self.offsets[text_id + 1]]

    def spelled(
        self, text_id: int, positions: Sequence[int]
    ) -> Iterator[tuple[bytes, ...]]:
        starts = self._word_offsets[text_id] + np.asarray(positions, np.int64)
        return zip(
            *(
                self._words.take(starts + offset).to_pylist()
                for offset in range(self._width)
            )
        )

"""Vectorized word splitting and 64-bit hashing of words and n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from rollbook.llm.ragged import (
    to_binary_array,
    sliding_byte_windows,
    flatten_bytes,
    lengths_to_offsets,
    row_sums,
    runs,
)

# Sets of word separators. Non-ASCII bytes are never separators.
ASCII_WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalnum())
NON_LETTER_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalpha())

# 2**64 divided by the golden ratio, the standard odd multiplier for hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LOWERCASE_TABLE = bytes(range(256)).lower()


def split_words(texts: pa.Array, separators: bytes) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, lowercasing A-Z. Return all words in order and each text's offset into them."""
    data, offsets = flatten_bytes(texts)
    raw = data.tobytes()
    in_word = np.zeros(len(raw) + 2, bool)
    in_word[1:-1] = np.frombuffer(
        raw.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_start = next_in_word & ~prev_in_word
    is_end = prev_in_word & ~next_in_word
    is_start[offsets], is_end[offsets] = next_in_word[offsets], prev_in_word[offsets]
    starts = np.flatnonzero(is_start)
    words = to_binary_array(
        raw.translate(_LOWERCASE_TABLE, separators),
        lengths_to_offsets(np.flatnonzero(is_end) - starts),
    )
    return words, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word in full, processing it in 8-byte blocks."""
    data, offsets = flatten_bytes(words)
    windows = sliding_byte_windows(data)
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    hashes = (
        mix(windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_RATIO_64
    )
    long_indices = np.flatnonzero(lengths > 8)
    block_counts = (lengths[long_indices] - 1) // 8
    word_indices = np.repeat(long_indices, block_counts)
    byte_offsets = 8 * runs(1, block_counts)
    blocks = (
        windows[starts[word_indices] + byte_offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
    )
    hashes[long_indices] += row_sums(
        mix(mix(blocks) + byte_offsets.view(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(block_counts),
    )
    return mix(hashes)


def hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of ``width`` words starting at each word. Hashes that run past the end of a text are invalid."""
    ngram_hashes = word_hashes.copy()
    for step in range(1, width):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes[:-step] += word_hashes[step:]
    return mix(ngram_hashes)


def find_ngram_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices of the ``width``-word n-grams that fit within a text, and each text's offset into them."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return runs(offsets[:-1], counts), lengths_to_offsets(counts)

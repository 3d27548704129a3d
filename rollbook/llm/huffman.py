"""Canonical, length-limited Huffman coding of token ids, vectorised over batches of documents."""

from __future__ import annotations

import numpy as np

from rollbook.llm.ragged import (
    sliding_byte_windows,
    lengths_to_offsets,
    run_start_mask,
    runs,
)

# A code must fit in a 32-bit read starting at the byte that contains its first bit.
MAX_CODE_LENGTH = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` for ``counts`` using the package-merge algorithm."""
    if not 1 <= max_bits <= MAX_CODE_LENGTH or len(counts) > 1 << max_bits:
        raise ValueError(
            f"max_bits must lie between 1 and {MAX_CODE_LENGTH} and give each different id a code."
        )
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    rarest_first = np.argsort(counts, kind="stable")
    leaves = counts[rarest_first]
    packages, leaf_masks = leaves[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        leaf_masks.append(order < len(leaves))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    # Select the 2n - 2 lowest-weight items of the last level. A leaf gains one bit for each level that selects it.
    lengths = np.zeros(len(counts), np.int64)
    selected_count = 2 * len(counts) - 2
    for is_leaf in reversed(leaf_masks):
        leaf_count = np.count_nonzero(is_leaf[:selected_count])
        lengths[rarest_first[:leaf_count]] += 1
        selected_count = 2 * (selected_count - leaf_count)
    return lengths


class HuffmanCode:
    """A canonical Huffman code. Codes are assigned in (length, id) order, so only the lengths need to be stored.

    Each document's codes are concatenated, most significant bit first, and padded to a byte boundary. Checkpoints
    record the bit offset of every ``block_ids``-th code so that blocks can be decoded independently.
    """

    def __init__(self, ids: list[int], lengths: list[int], block_ids: int):
        order = np.lexsort((ids, lengths))
        ordered_ids = np.array(ids, np.uint32)[order]
        ordered_lengths = np.array(lengths, np.int64)[order]
        self._block_ids = block_ids
        self._width = max(lengths, default=1)
        # Each code fills every decoding table entry whose index has that code as a prefix.
        entry_counts = 1 << (self._width - ordered_lengths)
        self._table_ids = np.repeat(ordered_ids, entry_counts)
        self._table_lengths = np.repeat(ordered_lengths.astype(np.uint8), entry_counts)
        self._lengths = np.zeros(max(ids, default=0) + 1, np.int64)
        self._lengths[ordered_ids] = ordered_lengths
        self._top_aligned = np.zeros(len(self._lengths), np.uint64)
        self._top_aligned[ordered_ids] = lengths_to_offsets(entry_counts)[:-1].view(
            np.uint64
        ) << (64 - self._width)

    def block_counts(self, id_counts: np.ndarray) -> np.ndarray:
        return -(-id_counts // self._block_ids)

    def encode(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode a batch of documents and return the bytes, the per-document byte offsets and the checkpoints."""
        id_counts = np.diff(offsets)
        unpadded_offsets = lengths_to_offsets(self._lengths[ids])
        doc_bit_offsets = unpadded_offsets[offsets]
        byte_offsets = lengths_to_offsets((np.diff(doc_bit_offsets) + 7) // 8)
        positions = unpadded_offsets[:-1] + np.repeat(
            (8 * byte_offsets - doc_bit_offsets)[:-1], id_counts
        )

        # Pack each code into 64 bits, spanning the 32-bit word where it starts and the following word.
        word_indexes = positions >> 5
        run_starts = np.flatnonzero(run_start_mask(word_indexes))
        word_pairs = np.bitwise_or.reduceat(
            self._top_aligned[ids] >> (positions & 31).view(np.uint64), run_starts
        )
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        words[word_indexes[run_starts]] = word_pairs >> 32
        words[word_indexes[run_starts] + 1] |= word_pairs.astype(np.uint32)

        blocks_per_doc = self.block_counts(id_counts)
        checkpoints = unpadded_offsets[self._block_starts(offsets)] - np.repeat(
            doc_bit_offsets[:-1], blocks_per_doc
        )
        return words.astype(">u4").view(np.uint8), byte_offsets, checkpoints

    def decode(
        self,
        data: np.ndarray,
        byte_offsets: np.ndarray,
        checkpoints: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Decode a batch of documents into ids delimited by ``offsets``. Each iteration decodes one id per block."""
        starts = self._block_starts(offsets)
        sizes = np.diff(starts, append=offsets[-1])
        positions = checkpoints + np.repeat(
            8 * byte_offsets[:-1], self.block_counts(np.diff(offsets))
        )
        longest_first = np.argsort(-sizes, kind="stable")
        starts = starts[longest_first]
        positions = positions[longest_first]
        active_counts = np.searchsorted(
            -sizes[longest_first], -np.arange(sizes.max(initial=0))
        )
        windows = sliding_byte_windows(data, ">u4").astype(np.uint32)
        ids = np.empty(offsets[-1], "<u4")
        for step, count in enumerate(active_counts):
            cursors = positions[:count]
            table_indexes = (
                windows[cursors >> 3] << (cursors & 7).astype(np.uint32)
            ) >> (32 - self._width)
            ids[starts[:count] + step] = self._table_ids[table_indexes]
            cursors += self._table_lengths[table_indexes]
        return ids

    def _block_starts(self, offsets: np.ndarray) -> np.ndarray:
        blocks_per_doc = self.block_counts(np.diff(offsets))
        return np.repeat(offsets[:-1], blocks_per_doc) + self._block_ids * runs(
            0, blocks_per_doc
        )

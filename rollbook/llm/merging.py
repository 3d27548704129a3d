"""Byte-pair encoding (BPE) merges using a min-heap of adjacent pairs over a doubly linked list of symbols."""

from __future__ import annotations

from collections.abc import Iterable
from heapq import heapify, heappop, heappush

TOMBSTONE = -1

# Each heap entry is a packed integer: the pair's rank in the high bits and its left symbol's position in the low bits.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


class PairMerger:
    """Applies ``(rank, left, right, merged)`` merge rules to symbol IDs in ``[0, symbol_count)``."""

    def __init__(self, rules: Iterable[tuple[int, int, int, int]], symbol_count: int):
        # The extra dict at the end stays empty, so lookups indexed by ``TOMBSTONE`` (-1) never match a rule.
        self._entries: list[dict[int, int]] = [{} for _ in range(symbol_count + 1)]
        self._merged: dict[int, int] = {}
        for rank, left, right, merged in rules:
            self._entries[left][right] = entry = rank << _POSITION_BITS
            self._merged[entry] = merged

    def merge(self, symbols: list[int]) -> int:
        """Repeatedly merge the lowest-ranked adjacent pair, leftmost first, and return the number of merges.

        Modifies the list in place: each merged symbol takes the left position, and the right one becomes ``TOMBSTONE``.
        Stale heap entries are skipped when popped (lazy deletion), so merging n symbols takes O(n log n) time.
        """
        entries = self._entries
        merged = self._merged
        num_symbols = len(symbols)
        # Sentinel for both ends: it follows the last symbol and, as index -1, precedes the first.
        symbols.append(TOMBSTONE)
        next_pos = list(range(1, num_symbols + 2))
        prev_pos = list(range(-1, num_symbols))
        heap = [
            entry + i
            for i in range(num_symbols - 1)
            if (entry := entries[symbols[i]].get(symbols[i + 1])) is not None
        ]
        heapify(heap)
        num_merges = 0
        while heap:
            entry = heappop(heap)
            left_pos = entry & _POSITION_MASK
            entry -= left_pos
            right_pos = next_pos[left_pos]
            if entries[symbols[left_pos]].get(symbols[right_pos]) != entry:
                continue
            num_merges += 1
            symbols[left_pos] = symbol = merged[entry]
            symbols[right_pos] = TOMBSTONE
            before = prev_pos[left_pos]
            after = next_pos[right_pos]
            next_pos[left_pos], prev_pos[after] = after, left_pos
            if (entry := entries[symbols[before]].get(symbol)) is not None:
                heappush(heap, entry + before)
            if (entry := entries[symbol].get(symbols[after])) is not None:
                heappush(heap, entry + left_pos)
        return num_merges

"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995), vectorized over whole subtrees.

A byte is predicted as eight binary decisions, each identified by its *prefix*: a 1 followed by the preceding bits.
Every prefix has a context tree in which each level adds the next older byte. A node's weighted probability is the
mean of its own Krichevsky-Trofimov (KT) estimate and the product of its children's weighted probabilities. Both depend
only on counts, not on observation order, so the trees can be built from counts aggregated across partitions.

A *gram* is an integer that packs a byte in the high bits and its context in the low bits; a *node* packs a prefix and
its context the same way. The most recent context byte is the most significant, so shifting out a node's lowest byte
gives its parent and preserves sort order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from rollbook.llm.ragged import run_start_mask

# Lookup table of log(gamma(k / 2)), up to the point where Stirling's series is accurate to double precision.
_LOG_GAMMA_OF_HALVES = np.array(
    [math.inf, *(math.lgamma(k / 2) for k in range(1, 1024))]
)


class TreeLevel(NamedTuple):
    """The sorted nodes at one depth. ``log_below`` sums each node's child log probabilities, or is None for leaves."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_below: np.ndarray | None

    def weigh(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's log weighted probability and the fraction contributed by its own KT estimate."""
        log_kt = (
            _log_gamma(self.zeros + 0.5)
            + _log_gamma(self.ones + 0.5)
            - _log_gamma(self.zeros + self.ones + 1)
        )
        log_kt -= math.log(math.pi)
        if self.log_below is None:
            return log_kt, np.ones(len(log_kt))
        kt_weight = 0.5 + 0.5 * np.tanh((log_kt - self.log_below) / 2)
        return np.logaddexp(log_kt, self.log_below) - math.log(2), kt_weight

    def above(self) -> tuple[TreeLevel, np.ndarray]:
        """Return the parent level and the index of each node's parent in it."""
        is_first_child = run_start_mask(self.nodes >> 8)
        group_starts = np.flatnonzero(is_first_child)
        sums = (
            np.add.reduceat(values, group_starts)
            for values in (self.zeros, self.ones, self.weigh()[0])
        )
        return (
            TreeLevel(self.nodes[group_starts] >> 8, *sums),
            np.cumsum(is_first_child) - 1,
        )

    def mix(
        self, indices: np.ndarray, bits: np.ndarray, child_probability: np.ndarray
    ) -> np.ndarray:
        """Return the probability of ``bits`` at the given nodes, mixing KT estimates with ``child_probability``."""
        kt_estimate = (
            np.where(bits, self.ones[indices], self.zeros[indices]) + 0.5
        ) / (self.zeros[indices] + self.ones[indices] + 1)
        kt_weight = self.weigh()[1][indices]
        return kt_weight * kt_estimate + (1 - kt_weight) * child_probability


def compute_depth_one_level(
    grams: np.ndarray, counts: np.ndarray, depth: int
) -> TreeLevel:
    """Compute the partial aggregates that these grams contribute to the depth-1 nodes, which other subtrees share."""
    levels = []
    for level, _, _ in _iter_deepest_levels(grams, counts, depth):
        for _ in range(depth - 1):
            level, _ = level.above()
        levels.append(level)
    return TreeLevel(*map(np.concatenate, zip(*levels)))


def code_lengths(
    grams: np.ndarray,
    counts: np.ndarray,
    query_mask: np.ndarray,
    depth: int,
    top_level: TreeLevel,
) -> np.ndarray:
    """Return the code length in bits of each gram's byte given its context, for the grams selected by ``query_mask``.

    ``grams`` must include every gram that shares its two most recent context bytes with a queried one. Counts may be 0.
    ``top_level`` must contain every possible depth-1 node, indexed by node value.
    """
    root, root_indices = top_level.above()
    lengths = np.zeros(np.count_nonzero(query_mask))
    for level, indices, bits in _iter_deepest_levels(grams, counts, depth):
        indices = indices[query_mask]
        bits = bits[query_mask]
        probability = np.zeros(len(lengths))
        for _ in range(depth - 1):
            probability = level.mix(indices, bits, probability)
            level, parent_indices = level.above()
            indices = parent_indices[indices]
        top_nodes = level.nodes
        probability = TreeLevel(*(values[top_nodes] for values in top_level)).mix(
            indices, bits, probability
        )
        lengths -= np.log2(
            root.mix(root_indices[top_nodes][indices], bits, probability)
        )
    return lengths


def _iter_deepest_levels(
    grams: np.ndarray, counts: np.ndarray, depth: int
) -> Iterator[tuple[TreeLevel, np.ndarray, np.ndarray]]:
    """Yield the leaf level, each gram's index in it, and each gram's bit, for each of the eight bit positions."""
    prefixed_bytes = 256 | grams >> 8 * depth
    contexts = grams & ((1 << 8 * depth) - 1)
    for remaining_bits in range(8, 0, -1):
        nodes, indices = np.unique(
            (prefixed_bytes >> remaining_bits) << 8 * depth | contexts,
            return_inverse=True,
        )
        bits = (prefixed_bytes >> remaining_bits - 1) & 1
        yield TreeLevel(
            nodes,
            np.bincount(indices, counts * (1 - bits)),
            np.bincount(indices, counts * bits),
            None,
        ), indices, bits


def _log_gamma(values: np.ndarray) -> np.ndarray:
    """Compute log-gamma element-wise. Values must be positive multiples of 0.5."""
    table_indices = (2 * values).astype(np.int64)
    result = _LOG_GAMMA_OF_HALVES.take(table_indices, mode="clip")
    is_large = table_indices >= len(_LOG_GAMMA_OF_HALVES)
    large = values[is_large]
    correction = 1 / (12 * large) - 1 / (360 * large**3)
    result[is_large] = (
        (large - 0.5) * np.log(large) - large + math.log(2 * math.pi) / 2 + correction
    )
    return result

"""Prefix filtering with token combinations: any two sufficiently similar sets share at least one signature.

All sets use the same token order, rarest first, and each token belongs to a class with an arity k. A prefix is indexed
by every k-combination of its tokens within each class: single tokens if they are rare, pairs or triples if they are
frequent and would generate too many candidates (Wang et al., 2016). A candidate that shares no signature has at most
k - 1 tokens of each class and is missing the rest. The prefix is extended until the number of missing tokens exceeds
what the similarity threshold allows.

Tokens that occur in exactly the same sets, such as the shingles of one passage or those around a template placeholder,
form a *block*. A combination within a block is no more selective than one of its tokens. A block's tokens therefore
share one id and are distributed across classes, where they combine with tokens from other blocks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import combinations, groupby

# A ranked token stores a hash of the sets containing it in this many low bits. The high bits store its level, the
# log2 of the number of those sets.
HASH_BITS = 58
MAX_LEVEL = 31

# Arity by level: pairs for tokens in at least 32 sets, triples for tokens in at least 256.
_ARITIES = [1] * 5 + [2] * 3 + [3] * (MAX_LEVEL - 7)
_SIGNATURE_MASK = (1 << 63) - 1


def max_missing_tokens(size: int, threshold: Fraction) -> int:
    """Return the maximum number of a set's tokens that can be missing from a similar set."""
    return size * (threshold.denominator - threshold.numerator) // threshold.denominator


def compute_prefix_signatures(
    shared_tokens: Sequence[int], size: int, threshold: Fraction
) -> dict[int, int]:
    """Map each signature of a set to the number of tokens a candidate is missing if it shares no earlier signature.

    ``shared_tokens`` holds the set's ranked tokens in ascending order, excluding those unique to this set. Tokens in
    a block are equal, and every set containing the block has the same number of them.
    """
    max_missing = max_missing_tokens(size, threshold)
    signatures: dict[int, int] = {}
    # Two sets are matched using the classes of the smaller set's size band.
    for band in range((size - max_missing).bit_length(), size.bit_length() + 1):
        num_classes = _classes_per_arity(1 << band - 1, threshold)
        tokens_by_class: dict[tuple[int, int], list[int]] = defaultdict(list)
        missing = size - len(shared_tokens)
        for token, slot in _assign_token_slots(shared_tokens):
            if missing > max_missing:
                break
            arity = _ARITIES[token >> HASH_BITS] if num_classes else 1
            if arity == 1:
                signatures.setdefault(token, missing)
                missing += 1
                continue
            class_tokens = tokens_by_class[arity, slot % num_classes]
            for other_tokens in combinations(class_tokens, arity - 1):
                signature = sum(other_tokens, token) & _SIGNATURE_MASK
                signatures[signature] = min(missing, signatures.get(signature, missing))
            class_tokens.append(token)
            missing += len(class_tokens) >= arity
    return signatures


def _assign_token_slots(shared_tokens: Sequence[int]) -> Iterator[tuple[int, int]]:
    """Yield each token with the slot that determines its class. Tokens in a block get consecutive slots.

    Slots start at a multiple of the block length, so blocks of equal length tend to share either all of their classes
    or none, and emit the same combination in each.
    """
    for token, block in groupby(shared_tokens):
        length = len(list(block))
        yield from (
            (token, slot) for slot in range(token * length, (token + 1) * length)
        )


def _classes_per_arity(min_size: int, threshold: Fraction) -> int:
    """Return a class count that leaves few prefix tokens per class, keeping combinations linear in the prefix length.

    The first token of a pair class and the first two of a triple class do not add to the missing-token count. Sets too
    small for that overhead use no classes.
    """
    max_missing = max_missing_tokens(min_size, threshold)
    return min(max_missing // 2, (min_size - max_missing - 1) // 3)

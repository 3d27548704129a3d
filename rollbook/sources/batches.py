"""Batch small files together, since the fixed overhead of an Arrow batch far exceeds the cost of one small file."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

T = TypeVar("T")

_MAX_BATCH_BYTES = 1 << 20
_MAX_BATCH_ITEMS = 10_000


def iter_batches(items: Iterable[T], get_size: Callable[[T], int]) -> Iterator[list[T]]:
    """Yield items in order in batches, flushing each batch once it reaches the byte or item limit."""
    batch, batch_bytes = [], 0
    for item in items:
        batch.append(item)
        batch_bytes += get_size(item)
        if batch_bytes >= _MAX_BATCH_BYTES or len(batch) == _MAX_BATCH_ITEMS:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch

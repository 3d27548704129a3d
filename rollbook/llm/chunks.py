"""Split texts into independently tokenizable chunks, so each worker tokenizes a distinct chunk once and caches it."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import SparkSession
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from rollbook.llm.ragged import to_binary_array, flatten_bytes
from rollbook.sources.paths import SharedPath

# Pre-tokenization pattern for byte-level BPE vocabularies. Tokens never cross pre-token boundaries.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each slice is compared against the entire chunk cache, so slices must be this large to amortize the cost.
CHUNKED_SLICE_BYTES = 4 << 20

_find_pretokens = regex.compile(PRETOKENIZE_PATTERN).findall
_library_pretokenizer = Split(Regex(PRETOKENIZE_PATTERN), "isolated")

# Second-to-last bytes of the UTF-8 encodings of non-ASCII whitespace characters.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


def read_tokenizer_file(spark: SparkSession, path: str) -> str:
    """Read a tokenizer file as text from a URI, a local path, or a bare file name under ``TOKENIZER_DIR``."""
    if "://" in path:
        return SharedPath(spark, path).read_text()
    return (
        Path(path) if os.path.dirname(path) else Path(os.environ["TOKENIZER_DIR"], path)
    ).read_text("utf-8")


def pretokenize(text: str) -> list[str]:
    """Split text into pre-tokens using ``PRETOKENIZE_PATTERN``.

    Regex engines disagree on recently added Unicode characters. Those characters fail the ``isprintable`` check, so
    text containing them falls back to the slower engine in the ``tokenizers`` library.
    """
    if text.isascii() or text.strip().isprintable():
        return _find_pretokens(text)
    return [pretoken for pretoken, _ in _library_pretokenizer.pre_tokenize_str(text)]


def split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks, returning all chunks in order and the offset of each text's first chunk.

    Texts are split before a space or line feed that follows non-whitespace, and before a comma or period that follows
    a-z. A pre-token never crosses such a boundary or depends on the text beyond it.
    """
    data, offsets = flatten_bytes(texts)
    curr_bytes, prev_bytes = data[1:], data[:-1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((curr_bytes == ord(" ")) | (curr_bytes == ord("\n"))) & (
        prev_bytes > ord(" ")
    )
    for byte in _UNICODE_SPACE_BYTES:
        is_boundary[2:-1] &= data[:-2] != byte
    is_boundary[1:-1] |= (
        ((curr_bytes == ord(",")) | (curr_bytes == ord(".")))
        & (prev_bytes >= ord("a"))
        & (prev_bytes <= ord("z"))
    )
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, chunk_offsets).view(pa.string()), np.searchsorted(
        chunk_offsets, offsets
    )


class ChunkCache:
    """LRU cache of ``compute_fn`` results per chunk. Evicts the least recently used half above ``capacity`` bytes."""

    def __init__(
        self, compute_fn: Callable[[list[str]], pa.Array], capacity: int = 32 << 20
    ):
        self._compute = compute_fn
        self._capacity = capacity
        self._chunks = pa.array([], pa.string())
        self._results = compute_fn([])
        self._last_use = np.zeros(0, np.int32)
        self._calls = 0

    def __call__(self, chunks: pa.Array) -> pa.Array:
        """Return the result for each chunk, computing only the cache misses."""
        self._calls += 1
        dict_encoded = pc.dictionary_encode(chunks)
        dict_indices = (
            pc.index_in(self._chunks, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(dict_indices >= 0)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
        self._learn(dict_encoded.dictionary.take(misses))
        self._last_use[cache_indices] = self._calls
        results = self._results.take(cache_indices[dict_encoded.indices.to_numpy()])
        while (
            len(self._chunks)
            and self._chunks.nbytes + self._results.nbytes > self._capacity
        ):
            self._forget_half()
        return results

    def _learn(self, chunks: pa.Array) -> None:
        results = [
            self._compute(chunks[start : start + 1024].to_pylist())
            for start in range(0, len(chunks), 1024)
        ]
        self._chunks = pa.concat_arrays([self._chunks, chunks])
        self._results = pa.concat_arrays([self._results, *results])
        self._last_use = np.pad(self._last_use, (0, len(chunks)))

    def _forget_half(self) -> None:
        keep_indices = np.argsort(-self._last_use, kind="stable")[
            : len(self._chunks) // 2
        ]
        self._chunks, self._results = self._chunks.take(
            keep_indices
        ), self._results.take(keep_indices)
        self._last_use = self._last_use[keep_indices]

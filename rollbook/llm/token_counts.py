"""Count byte-level BPE tokens without producing them: a piece's token count is its byte count minus its merge count."""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.llm.chunks import (
    CHUNKED_SLICE_BYTES,
    ChunkCache,
    split_chunks,
    read_tokenizer_file,
    pretokenize,
)
from rollbook.llm.merging import PairMerger
from rollbook.llm.ragged import flatten_bytes, row_sums, to_struct_array
from rollbook.llm.tasks import cache_per_worker, with_text_results


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each full ``text``, using a byte-level BPE file in ``tokenizers`` format.

    No special tokens are added, and a special token that appears in the text counts as one token. Null and empty texts
    have zero tokens. All rows, including duplicates, are preserved with their other columns; existing ``n_bytes`` and
    ``n_tokens`` columns are replaced. Empty input gives an empty result. A very long text needs tens of times its size
    in a single task's memory.
    """
    config = json.loads(read_tokenizer_file(docs.sparkSession, tokenizer_file))
    _validate_byte_level_config(config)
    get_counter = cache_per_worker(docs.sparkSession, TokenCounter, json.dumps(config))

    def compute_counts(texts: pa.Array) -> pa.StructArray:
        return to_struct_array(
            n_bytes=np.diff(flatten_bytes(texts)[1]),
            n_tokens=get_counter().count_texts(texts),
        )

    return with_text_results(
        docs, compute_counts, "n_bytes BIGINT, n_tokens BIGINT", CHUNKED_SLICE_BYTES
    )


class TokenCounter:
    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        vocab = config["model"]["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        rules = (
            (rank, vocab[left], vocab[right], vocab[left + right])
            for rank, (left, right) in enumerate(pairs)
        )
        self._merger = PairMerger(rules, max(vocab.values()) + 1)
        self._byte_symbols = [vocab[char] for char in _build_byte_alphabet()]
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._memo = ChunkCache(
            lambda chunks: pa.array(map(self._count_chunk, chunks), pa.int32())
        )

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        chunks, offsets = split_chunks(texts)
        return row_sums(self._memo(chunks).to_numpy(), offsets, np.int64)

    def _count_chunk(self, chunk: str) -> int:
        segments = self._specials.split(chunk)
        count = len(segments) - 1
        for segment in segments:
            for piece in map(str.encode, pretokenize(segment)):
                count += len(piece) - self._merger.merge(
                    [self._byte_symbols[byte] for byte in piece]
                )
        return count


def _build_byte_alphabet() -> list[str]:
    """Return the byte-to-Unicode table: visible Latin-1 characters map to themselves, the rest in order from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    special_tokens = config["added_tokens"]
    special_chunks, _ = split_chunks(
        pa.array([token["content"] for token in special_tokens], pa.string())
    )
    unsupported_features = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            [
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ],
        ),
        *(
            token[option]
            for token in special_tokens
            for option in ["single_word", "lstrip", "rstrip"]
        ),
        len(special_chunks) != len(special_tokens),
    ]
    if (
        "merges" not in model
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_features)
    ):
        raise ValueError(
            "Only plain byte-level BPE tokenizers can be counted by their merges."
        )

"""Byte-level BPE implemented as a tree reduction.

Encodings form a monoid: joining the encodings of two byte strings gives the encoding of their concatenation. Each
pre-token is therefore split in half recursively until the spans are short, and their encodings are joined bottom-up.
Short spans repeat far more often than whole words, so most are cache hits. Decoding uses the same kind of reduction,
with plain concatenation as the join.

The join relies on this invariant: a token sequence is the encoding of its bytes if and only if every adjacent pair is
the encoding of its own bytes, because the first merge across a boundary would also occur between those two tokens in
isolation. So if re-encoding a window around the boundary leaves its first and last tokens unchanged, all adjacent
pairs are valid and no token outside the window can change.
"""

from __future__ import annotations

from base64 import b64decode
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from rollbook.llm.chunks import (
    CHUNKED_SLICE_BYTES,
    ChunkCache,
    split_chunks,
    read_tokenizer_file,
    pretokenize,
)
from rollbook.llm.merging import TOMBSTONE, PairMerger
from rollbook.llm.ragged import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    split_row_ranges,
    row_sums,
    to_struct_array,
)
from rollbook.llm.tasks import DEFAULT_SLICE_BYTES, cache_per_worker, with_text_results
from rollbook.shipping import ship_library

Tokens = tuple[int, ...]

LEAF_BYTES, LEAF_IDS = 8, 1 << 14
_SPAN_CACHE_SIZE = 1 << 17


def encode_texts(
    docs: DataFrame, ranks_file: str, round_trip: bool = False
) -> DataFrame:
    """Tokenize each full ``text`` with a tiktoken rank file, adding ``ids`` and, if ``round_trip``, ``decoded`` bytes.

    Special tokens are treated as ordinary text. Null and empty texts produce no ids. All rows, including duplicates,
    are preserved with their other columns; existing columns with the output names are overwritten. Empty input
    produces empty output. A very long text needs tens of times its size in a single task's memory.
    """
    get_codec = cache_per_worker(
        docs.sparkSession, TreeCodec, read_tokenizer_file(docs.sparkSession, ranks_file)
    )

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        ids = get_codec().encode_texts(texts)
        return (
            to_struct_array(ids=ids, decoded=get_codec().decode(ids))
            if round_trip
            else to_struct_array(ids=ids)
        )

    output_schema = "ids ARRAY<INT>, decoded BINARY" if round_trip else "ids ARRAY<INT>"
    return with_text_results(
        docs, encode_batch, output_schema, CHUNKED_SLICE_BYTES, bulky=True
    )


def decode_ids(df: DataFrame, ranks_file: str) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column. Null lists and ids produce no bytes; unknown ids raise."""
    ship_library(df.sparkSession)
    get_codec = cache_per_worker(
        df.sparkSession, TreeCodec, read_tokenizer_file(df.sparkSession, ranks_file)
    )

    @arrow_udf("BINARY")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                get_codec().decode(ids[row_range])
                for row_range in split_row_ranges(
                    ids.offsets.to_numpy(), DEFAULT_SLICE_BYTES
                )
            ]
        )

    return df.withColumn("decoded", decode("ids"))


class TreeCodec:
    def __init__(self, ranks_text: str, leaf_bytes: int = LEAF_BYTES):
        entries = (line.split() for line in ranks_text.splitlines() if line)
        ranks = {b64decode(token): int(rank) for token, rank in entries}
        self._spellings = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._spellings[rank] = token
        self._spelling_array = pa.array(self._spellings, pa.binary())
        self._spelling_lengths = pa.array(map(len, self._spellings), pa.int32())
        self._byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        merge_rules = (
            (rank, ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        )
        self._merger = PairMerger(merge_rules, len(self._spellings))
        self._ranks, self._leaf_bytes = ranks, leaf_bytes
        self._merge_short = lru_cache(_SPAN_CACHE_SIZE)(self._merge)
        self._memo = ChunkCache(
            lambda chunks: pa.array(
                map(self._encode_chunk, chunks), pa.list_(pa.int32())
            )
        )

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Encode each text. Merges never cross pre-token boundaries, so chunk encodings are simply concatenated."""
        chunks, offsets = split_chunks(texts)
        ids, chunk_offsets = flatten_lists(self._memo(chunks))
        return to_list_array(ids, chunk_offsets[offsets])

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes. The lists are flattened, decoded together and split at row boundaries."""
        flat_ids = ids.flatten()
        offsets = ids.offsets.to_numpy()
        lengths = self._spelling_lengths.take(flat_ids).fill_null(0).to_numpy()
        return to_binary_array(
            self.decode_run(flat_ids),
            lengths_to_offsets(row_sums(lengths, offsets - offsets[0], np.int64)),
        )

    def decode_run(self, ids: pa.Array) -> bytes:
        if len(ids) <= LEAF_IDS:
            return flatten_bytes(self._spelling_array.take(ids))[0].tobytes()
        mid = len(ids) // 2
        return self.decode_run(ids[:mid]) + self.decode_run(ids[mid:])

    def encode_bytes(self, data: bytes) -> Tokens:
        if len(data) <= self._leaf_bytes:
            return self._merge_short(data)
        mid = len(data) // 2
        return self.join(self.encode_bytes(data[:mid]), self.encode_bytes(data[mid:]))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings into the encoding of their concatenated bytes.

        Re-encodes a window around the boundary, doubling it on each side that is not yet stable.
        """
        if not left or not right:
            return left + right
        left_width = right_width = 1
        while True:
            window = left[-left_width:] + right[:right_width]
            data = b"".join([self._spellings[token] for token in window])
            reencoded = (
                self._merge_short(data)
                if len(data) <= 2 * self._leaf_bytes
                else self._merge(data)
            )
            left_stable = left_width >= len(left) or reencoded[0] == window[0]
            right_stable = right_width >= len(right) or reencoded[-1] == window[-1]
            if left_stable and right_stable:
                return left[:-left_width] + reencoded + right[right_width:]
            left_width *= 1 if left_stable else 2
            right_width *= 1 if right_stable else 2

    def _merge(self, data: bytes) -> Tokens:
        symbols = [self._byte_ids[byte] for byte in data]
        self._merger.merge(symbols)
        return tuple([symbol for symbol in symbols if symbol != TOMBSTONE])

    def _encode_chunk(self, chunk: str) -> list[int]:
        ids: list[int] = []
        for pretoken in map(str.encode, pretokenize(chunk)):
            # A pre-token in the vocabulary is emitted as one token, even if no merge sequence produces it.
            ids += (
                (self._ranks[pretoken],)
                if pretoken in self._ranks
                else self.encode_bytes(pretoken)
            )
        return ids

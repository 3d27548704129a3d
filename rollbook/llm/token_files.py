"""Store a tokenized corpus as compressed files, sorted by ``doc_id``.

In DataFrames, a document's ``ids`` are a single binary value of little-endian unsigned 32-bit integers, the format
that training loaders expect. An output folder contains:

- ``parts/``: sorted files with one record per document: ``doc_id``, ``start`` (the document's token offset in the
  corpus), ``n_tokens``, the Huffman-coded ``bits`` and their block ``checkpoints``. The container is uncompressed
  Parquet, so the files are splittable, can be filtered by ``doc_id`` or ``start``, and are committed by Spark;
- ``code.json``: the code length of each id and the block size. It is written last and acts as the success marker.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat, expr, get, lpad
from tokenizers import Tokenizer

from rollbook.llm.chunks import (
    CHUNKED_SLICE_BYTES,
    ChunkCache,
    split_chunks,
    read_tokenizer_file,
)
from rollbook.llm.huffman import HuffmanCode, code_lengths
from rollbook.llm.ragged import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    to_struct_array,
)
from rollbook.llm.tasks import cache_per_worker, compute_text_slices, with_text_results
from rollbook.operators.frames import nested_literal
from rollbook.scratch import materialize, scratch_scope
from rollbook.session import get_shuffle_partitions
from rollbook.shipping import ship_library
from rollbook.sources.paths import SharedPath

# Exclusive upper bound on token ids, which the encoder uses as array indices.
TOKEN_ID_LIMIT = 1 << 24

# Approximate number of rows sampled per output file to estimate the range partition boundaries.
_SAMPLES_PER_PARTITION = 50

_ENCODED_SCHEMA = (
    "doc_id BIGINT, n_tokens BIGINT, checkpoints ARRAY<BIGINT>, bits BINARY"
)


def tokenize(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int | None = None,
    by_chunk: bool = False,
) -> DataFrame:
    """Tokenize each full ``text`` into an ``ids`` column, appending ``end_id`` if given. Null text counts as empty.

    ``by_chunk`` tokenizes each distinct word only once, which is several times faster. The ids are the same as long as
    the tokenizer always splits where ``split_chunks`` does and never inside a run of letters, as is typical.

    All rows (including duplicates) and columns are preserved, except that an existing ``ids`` column is replaced.
    Empty input gives empty output. A very long text needs tens of times its size in a single task's memory.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession,
        LibraryEncoder,
        read_tokenizer_file(docs.sparkSession, tokenizer_file),
    )

    def encode(texts: pa.Array) -> pa.StructArray:
        ids, offsets = (
            get_encoder().by_chunk(texts)
            if by_chunk
            else flatten_lists(get_encoder().each(texts.to_pylist()))
        )
        if end_id is not None:
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
        return to_struct_array(ids=to_binary_array(ids.astype("<u4"), 4 * offsets))

    return with_text_results(
        docs,
        encode,
        "ids BINARY",
        CHUNKED_SLICE_BYTES if by_chunk else 1 << 16,
        bulky=True,
    )


class LibraryEncoder:
    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = ChunkCache(self._encode_chunks)
        # Normalization and pre-tokenization dominate the library's runtime. For words of Latin letters they reduce to a
        # per-character mapping, so precompute it and pass such words directly to the tokenizer's model.
        letter_map = self._spellings(
            filter(str.isalpha, map(chr, range(0x250))), before="a"
        )
        whitespace_map = self._spellings(" \n", before="")
        self._respelling = str.maketrans(letter_map | whitespace_map)
        self._letters = frozenset(letter_map)
        self._blanks = frozenset(whitespace_map)

    def each(self, texts: list[str]) -> pa.Array:
        """Encode texts independently by passing them as one pre-tokenized list; ``word_ids`` maps ids back to texts."""
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(texts) + 1))
        return to_list_array(np.array(encoding.ids, np.int32), offsets)

    def by_chunk(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        chunks, offsets = split_chunks(texts)
        ids, chunk_offsets = flatten_lists(self._memo(chunks))
        return ids, chunk_offsets[offsets]

    def _encode_chunks(self, chunks: list[str]) -> pa.Array:
        tokenize_piece = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        ids = [
            (
                [
                    token.id
                    for token in tokenize_piece(chunk.translate(self._respelling))
                ]
                if self._letters.issuperset(chunk[chunk[0] in self._blanks :])
                else encode(chunk, add_special_tokens=False).ids
            )
            for chunk in chunks
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def _spellings(self, characters: Iterable[str], before: str) -> dict[str, str]:
        """Map characters to their pre-tokenized form, skipping any that cause a split between ``before`` and a letter."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if pre_tokenizer is None or any(
            token.content.strip().isalpha() or token.content.isspace()
            for token in added_tokens
        ):
            return {}
        char_map = {}
        for character in characters:
            probe = f"{before}{character}a"
            pieces = pre_tokenizer.pre_tokenize_str(
                probe if normalizer is None else normalizer.normalize_str(probe)
            )
            if len(pieces) == 1 and (
                match := re.fullmatch(f"{before}(.*)a", pieces[0][0])
            ):
                char_map[character] = match[1]
        return char_map


def write_token_files(
    tokens_df: DataFrame,
    folder: str,
    max_bits: int = 18,
    block_ids: int = 256,
    parts: int | None = None,
) -> None:
    """Write each row's ``doc_id`` and ``ids`` to a new folder, Huffman-coded using corpus-wide token frequencies.

    Writes at most ``parts`` files, by default one per shuffle partition. Null ``ids`` are treated as empty, and a null
    ``doc_id`` sorts first. Rows with the same ``doc_id`` are all written, ordered by a hash of their ids, and may span
    several files. Other columns are ignored. Empty input produces a folder that reads back as an empty DataFrame.
    """
    spark = tokens_df.sparkSession
    ship_library(spark)
    with scratch_scope():
        docs_df = tokens_df.selectExpr(
            "CAST(doc_id AS BIGINT) AS doc_id", "coalesce(ids, X'') AS ids"
        )
        derived_cols = [
            "octet_length(ids) DIV 4 AS n_tokens",
            "xxhash64(ids) AS tie",
            "monotonically_increasing_id() AS row",
        ]
        staged_df = materialize(
            docs_df.selectExpr("*", *derived_cols), compression="zstd"
        )
        ids, counts = _count_token_ids(staged_df)
        codebook = {
            "ids": ids.tolist(),
            "lengths": code_lengths(counts, max_bits).tolist(),
            "block_ids": block_ids,
        }
        partitioned_df, partition_offsets = _assign_range_partitions(
            staged_df, parts or get_shuffle_partitions(spark)
        )
        window = Window.partitionBy("part").orderBy("position")
        local_offset = F.sum("n_tokens").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("n_tokens")
        encoded_df = (
            _encode_documents(partitioned_df, codebook)
            .repartitionById(len(partition_offsets), "part")
            .withColumn(
                "start",
                get(nested_literal(partition_offsets, "ARRAY<BIGINT>"), "part")
                + local_offset,
            )
        )
        encoded_df.drop("part", "position").write.parquet(
            f"{folder}/parts", compression="none"
        )
    (SharedPath(spark, folder) / "code.json").create_text(json.dumps(codebook))


def read_token_files(
    spark: SparkSession, folder: str, where: str = "true"
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids``. ``where`` filters on the first three before decoding."""
    ship_library(spark)
    codebook = json.loads((SharedPath(spark, folder) / "code.json").read_text())
    get_codec = cache_per_worker(
        spark, HuffmanCode, codebook["ids"], codebook["lengths"], codebook["block_ids"]
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, "bits"):
            offsets = lengths_to_offsets(batch["n_tokens"].to_numpy())
            ids = get_codec().decode(
                *flatten_bytes(batch["bits"]),
                flatten_lists(batch["checkpoints"])[0],
                offsets,
            )
            yield batch.select(["doc_id", "start", "n_tokens"]).append_column(
                "ids", to_binary_array(ids, 4 * offsets)
            )

    encoded_df = (
        spark.read.schema(f"{_ENCODED_SCHEMA}, start BIGINT")
        .parquet(f"{folder}/parts")
        .where(where)
    )
    return encoded_df.mapInArrow(
        decode, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    )


def _slice_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in compute_text_slices(batch[column])
    )


def _unpack_ids(packed_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(packed_ids)
    if (offsets % 4).any() or data.view("<u4").max(initial=0) >= TOKEN_ID_LIMIT:
        raise ValueError(
            f"ids must be little-endian 32-bit integers below {TOKEN_ID_LIMIT}."
        )
    return data.view("<u4").astype(np.int64), offsets // 4


def _count_token_ids(staged_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct token ids and their counts. The result is bounded by the vocabulary size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in _slice_batches(batches, "ids"):
            prev_counts = counts
            counts = np.bincount(_unpack_ids(batch["ids"])[0], minlength=len(counts))
            counts[: len(prev_counts)] += prev_counts
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts_df = staged_df.select("ids").mapInArrow(
        count_partition, "id BIGINT, n BIGINT"
    )
    totals = (
        partial_counts_df.groupBy("id")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .sort_by("id")
    )
    return totals["id"].to_numpy(), totals["n"].to_numpy()


def _assign_range_partitions(
    staged_df: DataFrame, parts: int
) -> tuple[DataFrame, list[int]]:
    """Add a ``position`` sort key and a ``part`` range partition id. Also return each partition's token offset.

    ``position`` is a string that sorts in output order. It is unique per row, so even duplicate rows can be spread
    across partitions.
    """
    sort_keys = ["coalesce(doc_id, 0) ^ shiftleft(1L, 63)", "tie", "row"]
    hex_keys = [
        expr("IF(doc_id IS NULL, '0', '1')"),
        *(lpad(F.hex(expr(key)), 16, "0") for key in sort_keys),
    ]
    keyed_df = staged_df.withColumn("position", concat(*hex_keys))
    fraction = min(1.0, _SAMPLES_PER_PARTITION * parts / max(1, staged_df.count()))
    sample = sorted(
        position
        for (position,) in keyed_df.select("position")
        .sample(fraction, seed=0)
        .collect()
    )
    bounds = np.array(
        [sample[len(sample) * part // parts] for part in range(1, parts) if sample], str
    )

    @arrow_udf("INT")
    def get_partition_id(positions: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(bounds, np.array(positions.to_pylist(), str), "right"),
            pa.int32(),
        )

    partitioned_df = keyed_df.withColumn("part", get_partition_id("position"))
    token_counts = dict(partitioned_df.groupBy("part").agg(F.sum("n_tokens")).collect())
    return (
        partitioned_df,
        lengths_to_offsets(
            np.array([token_counts.get(part, 0) for part in range(parts)])
        )[:-1].tolist(),
    )


def _encode_documents(partitioned_df: DataFrame, codebook: dict) -> DataFrame:
    get_codec = cache_per_worker(
        partitioned_df.sparkSession,
        HuffmanCode,
        codebook["ids"],
        codebook["lengths"],
        codebook["block_ids"],
    )

    def encode_slice(packed_ids: pa.Array) -> pa.Array:
        ids, offsets = _unpack_ids(packed_ids)
        data, byte_offsets, checkpoints = get_codec().encode(ids, offsets)
        block_offsets = lengths_to_offsets(get_codec().block_counts(np.diff(offsets)))
        return to_struct_array(
            checkpoints=to_list_array(checkpoints, block_offsets),
            bits=to_binary_array(data, byte_offsets),
        )

    @arrow_udf("checkpoints ARRAY<BIGINT>, bits BINARY")
    def encode(packed_ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                encode_slice(packed_ids[row_slice])
                for row_slice in compute_text_slices(packed_ids)
            ]
        )

    return partitioned_df.withColumn("coded", encode("ids")).select(
        "part", "position", "doc_id", "n_tokens", "coded.*"
    )

import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from rollbook.llm import queries
from rollbook.llm.huffman import HuffmanCode, code_lengths
from rollbook.llm.ragged import lengths_to_offsets
from rollbook.llm.token_files import (
    LibraryEncoder,
    read_token_files,
    tokenize,
    write_token_files,
)
from tests.builders import collect_sorted
from tests.llm.corpus import (
    TEXT_FRAGMENTS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_table_rows,
    tokenizer_path,
)

FILE = "word_bpe_49k.json"


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def library_records():
    """Return a function that yields (doc_id, start offset, token count, packed ids) for texts sorted by id."""
    tokenizer = Tokenizer.from_file(str(tokenizer_path(FILE)))

    def iter_records(texts):
        start = 0
        for doc_id, text in texts:
            ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
            yield doc_id, start, len(ids), pack_token_ids(ids)
            start += len(ids)

    return iter_records


@pytest.fixture(scope="module")
def encoder():
    return LibraryEncoder(tokenizer_path(FILE).read_text("utf-8"))


@settings(max_examples=60)
@given(st.lists(st.integers(1, 10**12), min_size=2, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    candidates = product(range(1, max_bits + 1), repeat=len(counts))
    min_cost = min(
        np.dot(candidate, counts)
        for candidate in candidates
        if sum(2.0**-bits for bits in candidate) <= 1
    )
    lengths = code_lengths(np.array(counts), max_bits)
    assert lengths.max() <= max_bits and (2.0**-lengths).sum() == 1
    assert lengths @ counts == min_cost


def test_code_lengths_rejects_insufficient_max_bits():
    with pytest.raises(ValueError, match="max_bits"):
        code_lengths(np.ones(5, int), 2)


def test_codes_are_canonical():
    code = HuffmanCode(ids=[5, 6, 7, 9], lengths=[3, 1, 3, 2], block_ids=2)
    data, byte_offsets, checkpoints = code.encode(
        np.array([6, 9, 5, 7]), np.array([0, 4])
    )
    assert data[: byte_offsets[1]].tolist() == [0b0_10_110_11, 0b1_0000000]
    assert checkpoints.tolist() == [0, 3]


@settings(max_examples=100)
@given(
    st.lists(st.lists(st.integers(0, 39)), min_size=1),
    st.integers(6, 24),
    st.integers(1, 9),
)
def test_encode_decode_round_trip(sequences, max_bits, block_ids):
    code = HuffmanCode(
        list(range(40)), code_lengths(2 ** np.arange(40), max_bits).tolist(), block_ids
    )
    ids = np.array(sum(sequences, []), np.int64)
    offsets = lengths_to_offsets([len(seq) for seq in sequences])
    assert code.decode(*code.encode(ids, offsets), offsets).tolist() == ids.tolist()


def test_corrupt_block_does_not_affect_other_blocks():
    code = HuffmanCode(
        list(range(40)), code_lengths(np.arange(1, 41), 9).tolist(), block_ids=50
    )
    ids = np.arange(200) % 40
    offsets = np.array([0, 200])
    data, byte_offsets, checkpoints = code.encode(ids, offsets)
    data[2] ^= 0xFF
    decoded = code.decode(data, byte_offsets, checkpoints, offsets)
    assert (decoded[:50] != ids[:50]).any() and (decoded[50:] == ids[50:]).all()


@settings(max_examples=150)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.characters(max_codepoint=0x250)
        ).map("".join),
        min_size=1,
    )
)
def test_chunked_encoding_matches_library(encoder, library_records, texts):
    ids, offsets = encoder.by_chunk(pa.array(texts))
    actual = [
        pack_token_ids([*token_ids, 2]) for token_ids in np.split(ids, offsets[1:-1])
    ]
    assert actual == [record[3] for record in library_records(enumerate(texts))]


@pytest.mark.parametrize("by_chunk", [False, True])
def test_tokenize_matches_library_on_edge_cases(spark, library_records, by_chunk):
    tokens_df = tokenize(
        make_documents_df(spark, EDGE_CASE_TEXTS).withColumn("ids", lit(0)),
        FILE,
        end_id=2,
        by_chunk=by_chunk,
    )
    assert collect_sorted(tokens_df, "doc_id", "ids") == [
        (row[0], row[3]) for row in library_records(enumerate(EDGE_CASE_TEXTS))
    ]


def test_token_files_round_trip_edge_cases_in_order(spark, library_records, tmp_path):
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS).withColumns(
        {name: lit("clash") for name in ["part", "bits", "n_tokens"]}
    )
    write_token_files(
        tokenize(docs_df, FILE, end_id=2, by_chunk=True), str(tmp_path), parts=4
    )
    expected = list(library_records(enumerate(EDGE_CASE_TEXTS)))
    assert collect_sorted(read_token_files(spark, str(tmp_path))) == expected
    assert collect_sorted(
        read_token_files(spark, str(tmp_path), where="doc_id = 4")
    ) == [expected[4]]

    files = [
        pq.read_table(path) for path in sorted((tmp_path / "parts").glob("part-*"))
    ]
    assert len(files) == 4
    assert [doc_id for file in files for doc_id in file["doc_id"].to_pylist()] == list(
        range(len(EDGE_CASE_TEXTS))
    )


def test_write_preserves_null_and_duplicate_rows(spark, tmp_path):
    packed_ids = pack_token_ids([7, 7])
    tokens_df = spark.createDataFrame(
        [(1, packed_ids), (1, packed_ids), (None, packed_ids), (0, None)],
        "doc_id BIGINT, ids BINARY",
    )
    write_token_files(tokens_df, str(tmp_path))
    expected = [
        (None, 0, 2, packed_ids),
        (0, 2, 0, b""),
        (1, 2, 2, packed_ids),
        (1, 4, 2, packed_ids),
    ]
    assert collect_sorted(read_token_files(spark, str(tmp_path))) == expected


@pytest.mark.parametrize("hot_id", [None, 2**62 + 1])
def test_skewed_doc_ids_are_partitioned_evenly_in_deterministic_order(
    spark, tmp_path, hot_id
):
    rows = [(hot_id, pack_token_ids([n % 2, 9])) for n in range(160)] + [
        (n * 2**58, pack_token_ids([3])) for n in range(-20, 20)
    ]
    tokens_df = spark.createDataFrame(rows, "doc_id BIGINT, ids BINARY")
    write_token_files(tokens_df, str(tmp_path / "many"), parts=8)
    write_token_files(tokens_df.repartition(3), str(tmp_path / "one"), parts=1)
    files = [
        pq.read_table(path)
        for path in sorted((tmp_path / "many" / "parts").glob("part-*"))
    ]
    assert list(map(len, files)) == [25] * 8
    records = [record for file in files for record in file.to_pylist()]
    assert records == pq.read_table(tmp_path / "one" / "parts").to_pylist()
    sorted_ids = sorted(
        (doc_id for doc_id, _ in rows), key=lambda doc_id: (doc_id is not None, doc_id)
    )
    assert [record["doc_id"] for record in records] == sorted_ids


def test_empty_input_round_trips_and_overwrite_is_rejected(spark, tmp_path):
    empty_df = tokenize(make_documents_df(spark, []), FILE)
    write_token_files(empty_df, str(tmp_path))
    assert collect_sorted(read_token_files(spark, str(tmp_path))) == []
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(empty_df, str(tmp_path))


def test_token_files_query_returns_all_documents(spark, data_dir, library_records):
    texts = sorted(
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir / "sf0.001")
    )
    expected = [
        (*record[:3], zlib.crc32(record[3])) for record in library_records(texts)
    ]
    assert (
        collect_sorted(queries.token_files(spark, str(data_dir / "sf0.001")))
        == expected
    )

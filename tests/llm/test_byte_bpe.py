from base64 import b64decode
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from rollbook.llm import queries
from rollbook.llm.byte_bpe import TreeCodec, decode_ids, encode_texts
from rollbook.llm.chunks import PRETOKENIZE_PATTERN
from tests.builders import collect_sorted
from tests.llm.corpus import (
    TEXT_FRAGMENTS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_table_rows,
    tokenizer_path,
)

FILE = "byte_bpe_multi_50k.tiktoken"

byte_sequences = st.lists(
    st.sampled_from([b"a", b"aa", b"=", b"-", b" ", b"th", b"e", b"ing", b"0"])
).map(b"".join)


def make_tiktoken_encoding(pattern):
    lines = map(bytes.split, tokenizer_path(FILE).read_bytes().splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def library():
    return make_tiktoken_encoding(PRETOKENIZE_PATTERN)


@pytest.fixture(scope="module")
def unsplit_library():
    return make_tiktoken_encoding(r"[\s\S]+")


@pytest.fixture(scope="module", params=[1, 8])
def codec(request):
    return TreeCodec(tokenizer_path(FILE).read_text(), leaf_bytes=request.param)


@settings(max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_encoding_matches_tiktoken_and_round_trips(codec, library, texts):
    ids = codec.encode_texts(pa.array(texts))
    assert ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(max_examples=300)
@given(byte_sequences, byte_sequences, byte_sequences)
def test_join_is_associative_and_matches_encoding_of_concatenation(
    codec, unsplit_library, first, second, third
):
    a, b, c = map(codec.encode_bytes, (first, second, third))
    expected = tuple(unsplit_library.encode_ordinary((first + second + third).decode()))
    assert (
        codec.join(codec.join(a, b), c) == codec.join(a, codec.join(b, c)) == expected
    )


def test_edge_case_and_duplicate_rows_round_trip(spark, library):
    docs = make_documents_df(spark, EDGE_CASE_TEXTS).withColumns(
        {"ids": lit("old"), "decoded": lit(1)}
    )
    decoded_df = decode_ids(encode_texts(docs.union(docs), FILE), FILE)
    expected = [
        (n, library.encode_ordinary(text or ""), (text or "").encode())
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert collect_sorted(decoded_df, "doc_id", "ids", "decoded") == sorted(
        2 * expected
    )


def test_null_ids_decode_to_empty_bytes(spark, library):
    (token_id,) = library.encode_ordinary("a")
    ids_df = spark.sql(
        f"SELECT * FROM VALUES (NULL), (array()), (array({token_id}, NULL, {token_id})) AS lists(ids)"
    )
    assert collect_sorted(decode_ids(ids_df, FILE), "decoded") == [
        (b"",),
        (b"",),
        (b"aa",),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted(
            encode_texts(make_documents_df(spark, []), FILE, round_trip=True)
        )
        == []
    )


def test_query_returns_digests_for_every_document(spark, data_dir, library):
    expected = []
    for row in read_table_rows(data_dir / "sf0.001"):
        ids = library.encode_ordinary(row["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_sorted(
        queries.bpe_round_trip(spark, str(data_dir / "sf0.001"))
    ) == sorted(expected)

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from rollbook.llm import queries
from rollbook.llm.chunks import ChunkCache
from rollbook.llm.merging import TOMBSTONE, PairMerger
from rollbook.llm.token_counts import TokenCounter, count_tokens
from tests.builders import collect_sorted
from tests.llm.corpus import (
    TEXT_FRAGMENTS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_table_rows,
    tokenizer_path,
)

FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(str(tokenizer_path(FILE)))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(tokenizer_path(FILE).read_text("utf-8"))


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    merger = PairMerger([(0, 0, 0, 2), (1, 1, 0, 3), (2, 2, 0, 4)], symbol_count=5)
    symbols = [1, 0, 0, 0]
    assert merger.merge(symbols) == 2
    assert [symbol for symbol in symbols if symbol != TOMBSTONE] == [1, 4]
    assert merger.merge([]) == 0


@settings(max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_counts_match_tokenizers_library_on_arbitrary_text(
    counter, library_count, texts
):
    assert counter.count_texts(pa.array(texts)).tolist() == list(
        map(library_count, texts)
    )


def test_chunk_cache_is_correct_under_frequent_eviction():
    cache = ChunkCache(
        lambda chunks: pa.array(map(len, chunks), pa.int32()), capacity=200
    )
    for iteration in range(20):
        chunks = ["x" * (index * iteration % 37) for index in range(50)]
        assert cache(pa.array(chunks)).to_pylist() == list(map(len, chunks))


def test_preserves_other_columns_on_edge_case_and_duplicate_rows(spark, library_count):
    docs = make_documents_df(spark, EDGE_CASE_TEXTS).withColumns(
        {"n_tokens": lit("old"), "note": lit("kept")}
    )
    expected = [
        (n, len((text or "").encode()), library_count(text), "kept")
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    counts_df = count_tokens(docs.union(docs), str(tokenizer_path(FILE)))
    assert collect_sorted(counts_df, "doc_id", "n_bytes", "n_tokens", "note") == sorted(
        2 * expected
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, library_count):
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert collect_sorted(count_tokens(invalid_utf8_df, FILE), "n_tokens") == [
        (library_count("a�b"),)
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(count_tokens(make_documents_df(spark, []), FILE)) == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(make_documents_df(spark, []), "word_bpe_49k.json")


def test_query_counts_tokens_for_every_document(spark, data_dir, library_count):
    rows = [
        (row["doc_id"], row["text"], library_count(row["text"]))
        for row in read_table_rows(data_dir / "sf0.001")
    ]
    expected = sorted(
        (doc_id, len(text.encode()), count, count > 512) for doc_id, text, count in rows
    )
    assert (
        collect_sorted(queries.token_counts(spark, str(data_dir / "sf0.001")))
        == expected
    )

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rollbook.llm.byte_bpe import decode_ids
from rollbook.llm.queries import read_table
from tests.builders import collect_sorted

# Syllables for two synthetic languages.
SYLLABLES = {
    "ka": ["ka", "ti", "mo", "nu", "sa", "ki"],
    "ul": ["ul", "erg", "öb", "yl", "dre", "wex"],
}
CONFLICTING_COLUMNS = ["score", "rejected", "document", "component_id", "n_hit", "ids"]


def generate_text(rng, lang, num_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


def write_corpus(folder, docs, benchmark_items):
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in docs], schema)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(docs), pa.string()))
    pq.write_table(table, folder / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": range(len(benchmark_items)), "text": benchmark_items}),
        folder / "benchmark.parquet",
    )
    return str(folder)


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    """Write a test corpus and return its folder and the clean texts keyed by ``doc_id``."""
    rng = random.Random(0)
    clean_docs = [
        (n, generate_text(rng, lang, 120), lang)
        for n, lang in enumerate(15 * ["ka", "ul"])
    ]
    clean_docs += [
        (30, generate_text(rng, "ul", 50), None),
        (31, generate_text(rng, "ka", 60_000), "ka"),
    ]
    benchmark_item = generate_text(rng, "ka", 25)
    unclassifiable_docs = [(40, None, "ka"), (41, "", None), (42, "12 345", "ul")]
    duplicate_docs = [
        clean_docs[0],
        (50, clean_docs[1][1], "ul"),
        (51, f"{clean_docs[2][1]} kakaka", "ka"),
    ]
    contaminated_docs = [
        (60, f"{generate_text(rng, 'ka', 80)} {benchmark_item.upper()}", "ka")
    ]
    folder = write_corpus(
        tmp_path_factory.mktemp("corpus"),
        clean_docs + unclassifiable_docs + duplicate_docs + contaminated_docs,
        [benchmark_item],
    )
    return folder, {doc_id: text for doc_id, text, _ in clean_docs}


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("language_id", [40, 41, 42]),
        ("near_duplicates", [0, 50, 51]),
        ("decontamination", [60]),
    ],
)
def test_each_filter_drops_expected_rows_and_preserves_schema(
    spark, corpus, name, dropped
):
    docs = read_table(spark, corpus[0], "documents")
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs, corpus[0])
    expected = collect_sorted(docs)
    for doc_id in dropped:
        expected.remove(next(row for row in expected if row[0] == doc_id))
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted(filtered_df) == expected


def test_pipeline_outputs_tokenized_clean_documents(spark, corpus):
    folder, clean_texts = corpus
    decoded_df = decode_ids(
        corpus_pipeline.run(spark, folder), "byte_bpe_multi_50k.tiktoken"
    )
    expected = [(doc_id, text.encode(), True) for doc_id, text in clean_texts.items()]
    assert (
        collect_sorted(
            decoded_df, "doc_id", "decoded", "decodes AND n_tokens = size(ids)"
        )
        == expected
    )


def test_encodes_null_empty_and_duplicate_rows(spark, corpus):
    docs = read_table(spark, corpus[0], "documents").where("doc_id IN (0, 40, 41)")
    encoded_rows = collect_sorted(
        corpus_pipeline.encode(spark, docs, corpus[0]),
        "doc_id",
        "n_tokens > 0",
        "decodes",
    )
    assert encoded_rows == [
        (0, True, True),
        (0, True, True),
        (40, False, True),
        (41, False, True),
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        collect_sorted(
            corpus_pipeline.run(spark, write_corpus(tmp_path, [], ["an item"]))
        )
        == []
    )

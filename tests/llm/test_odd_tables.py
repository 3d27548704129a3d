"""Each query over tables with nulls in all columns but the id, and with the made-up odd texts."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq

from rollbook.llm import queries
from tests.llm.corpus import EDGE_CASE_TEXTS

# What each query gives for the first document, whose text is null.
EXPECTED_FOR_NULL_TEXT = {
    queries.token_counts: {"n_bytes": 0, "n_tokens": 0, "over_limit": False},
    queries.token_files: {"start": 0, "n_tokens": 1},
    queries.bpe_round_trip: {"n_tokens": 0},
    queries.jaccard_components: {"n_shingles": 0, "component_id": 0},
    queries.document_shards: {"size": 1, "text_crc32": 0},
    queries.document_languages: {"lang_pred": "und", "score": 0},
    queries.document_licenses: {"n_licenses": 0, "licenses": ""},
    queries.language_model_scores: {"n_tokens": 1, "n_known": 1},
    queries.benchmark_contamination: {
        "n_words": 0,
        "n_items": 0,
        "contaminated": False,
    },
    queries.exact_copies: {"keep_id": 0, "group_size": 2, "kept": True},
}


def test_every_query_gives_one_defined_row_per_odd_document(spark, tmp_path):
    texts = EDGE_CASE_TEXTS[:-1]
    ids = list(range(len(texts)))
    nulls = pa.nulls(len(texts), pa.string())
    columns = {
        "doc_id": ids,
        "text": texts,
        "lang": [["en", None, "fr"][n % 3] for n in ids],
        "source": nulls,
    }
    pq.write_table(pa.table(columns), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1, 2, 2], "text": [None, "the same", ""]}),
        tmp_path / "benchmark.parquet",
    )
    vectors = {
        "vec_id": [0, 1, 20, 40],
        "embedding": [[1.0, 2.0], [3.0, 1.0], None, [None, 1.0]],
    }
    pq.write_table(pa.table(vectors), tmp_path / "embeddings.parquet")

    def check(query):
        result = sorted(
            query(spark.newSession(), str(tmp_path)).collect(),
            key=lambda row: row.doc_id,
        )
        assert [row.doc_id for row in result] == ids, query.__name__
        assert (
            EXPECTED_FOR_NULL_TEXT[query].items() <= result[0].asDict().items()
        ), query.__name__

    assert list(
        map(tuple, queries.embedding_neighbours(spark, str(tmp_path)).collect())
    ) == [(0, 1, 1, 5)]
    with ThreadPoolExecutor(3) as pool:
        list(pool.map(check, EXPECTED_FOR_NULL_TEXT))

import random
import re

import pytest
from pyspark.sql.functions import lit

from rollbook.llm import queries
from rollbook.llm.decontamination import drop_contaminated, find_contamination
from rollbook.llm.expected import read_expected_sql
from tests.builders import (
    NO_BROADCAST_CONFIG,
    assert_same_result,
    make_df,
    collect_sorted,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    connect_corpus_duckdb,
    random_words,
)

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def tokenize_words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(texts, items, window):
    ngram_index = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for pos in range(max(len(words) - window + 1, bool(words))):
            ngram_index.setdefault(words[pos : pos + window], set()).add(item_id)
    for doc_id, text in enumerate(texts):
        words, hit_positions, matched_item_ids = tokenize_words(text), set(), set()
        for width in set(map(len, ngram_index)):
            for pos in range(len(words) - width + 1):
                if words[pos : pos + width] in ngram_index:
                    hit_positions.update(range(pos, pos + width))
                    matched_item_ids |= ngram_index[words[pos : pos + width]]
        starts = (pos for pos in hit_positions if pos - 1 not in hit_positions)
        stops = (pos + 1 for pos in hit_positions if pos + 1 not in hit_positions)
        yield doc_id, len(words), len(hit_positions), list(
            zip(sorted(starts), sorted(stops))
        ), sorted(matched_item_ids - {None})


@pytest.mark.parametrize(
    "window, vocabulary, overrides",
    [(10, 5_000, {}), (10, 2, NO_BROADCAST_CONFIG), (3, 9, {})],
)
def test_finds_all_ngram_occurrences(own_session, window, vocabulary, overrides):
    spark = own_session(overrides)
    rng = random.Random(window + vocabulary)
    passages = [
        random_words(rng, length, vocabulary) for length in [*range(5, 14), 30, 60]
    ]
    passages += [[f"only{length}"] * length for length in range(1, 5)]
    items = [
        *enumerate(map(" ".join, passages)),
        (50, None),
        (51, "?!"),
        (None, "你好世界"),
        (52, "a TEST"),
    ]
    texts = list(EDGE_CASE_TEXTS)
    for _ in range(150):
        passage = rng.choice(passages)
        start = rng.choice([0, 0, 1, 7])
        prefix, suffix = (
            random_words(rng, rng.choice([0, 1, 20]), vocabulary) for _ in range(2)
        )
        excerpt = passage[start : start + rng.choice([9, 10, 11, 99])]
        texts.append(rng.choice([" ", ",\n"]).join(prefix + excerpt + suffix))
    contamination_df = find_contamination(
        make_documents_df(spark, texts),
        make_df(spark, ITEMS_SCHEMA, items + items[:3]),
        window,
    )
    assert collect_sorted(contamination_df) == list(
        brute_force_contamination(texts, items, window)
    )


def test_distinguishes_items_sharing_a_template(spark):
    template = "which of the following statements about the"
    items = [(n, f"a{n} b{n} {template} c{n} d{n}") for n in range(3_000)]
    texts = [f"x y {template} z w " * 50] * 200 + [
        items[7][1],
        f"a8 b8 {template} c9 d9",
        f"b9 {template} c9",
    ]
    docs = make_documents_df(spark, texts)
    benchmark = make_df(spark, ITEMS_SCHEMA, items)
    assert collect_sorted(find_contamination(docs, benchmark)) == list(
        brute_force_contamination(texts, items, 10)
    )
    assert collect_sorted(drop_contaminated(docs, benchmark), "doc_id") == [
        (n,) for n in range(203) if n != 200
    ]


def test_ngrams_do_not_cross_document_boundaries(spark):
    docs = make_documents_df(spark, ["a b c d e", "f g h i j"], partitions=1)
    assert collect_sorted(
        find_contamination(
            docs, make_df(spark, ITEMS_SCHEMA, [(1, "a b c d e f g h i j")])
        ),
        "n_hit",
    ) == [(0,), (0,)]


def test_drops_only_contaminated_rows_regardless_of_ids_and_column_names(spark):
    input_rows = [
        (1, "clean"),
        (1, "clean"),
        (1, "a Leak"),
        (None, "leak!"),
        (None, "fine"),
        (2, None),
    ]
    conflicting_columns = {
        name: lit(name) for name in ["row", "row_hash", "n_hit", "hits"]
    }
    docs = make_df(spark, "doc_id BIGINT, text STRING", input_rows).withColumns(
        conflicting_columns
    )
    clean_df = drop_contaminated(
        docs, make_df(spark, ITEMS_SCHEMA, [(1, "leak")]).withColumn("words", lit(0))
    )
    assert collect_sorted(clean_df) == [
        (*row, *conflicting_columns)
        for row in [(None, "fine"), (1, "clean"), (1, "clean"), (2, None)]
    ]


def test_empty_tables(spark):
    assert collect_sorted(
        find_contamination(
            make_documents_df(spark, ["a b"]), make_df(spark, ITEMS_SCHEMA, [])
        )
    ) == [(0, 2, 0, [], [])]
    assert (
        collect_sorted(
            find_contamination(
                make_documents_df(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, "a b")])
            )
        )
        == []
    )


def test_query_matches_reference_sql(spark, data_dir):
    result = queries.benchmark_contamination(spark, str(data_dir / "sf0.01"))
    expected = connect_corpus_duckdb(data_dir / "sf0.01").sql(
        read_expected_sql("benchmark_contamination")
    )
    assert result.where("contaminated").count() > 0
    assert_same_result(result.columns, result.collect(), expected)

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from rollbook.llm import queries
from rollbook.llm.context_tree import ContextTreeModel
from rollbook.llm.scoring import score_documents
from rollbook.llm.word_model import WordModel
from tests.builders import NO_BROADCAST_CONFIG, make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    whitespace_tokenize,
    make_documents_df,
    read_table_rows,
)


def iter_bit_contexts(text, depth):
    """Yield (prefix, context, bit) for each bit of the text and its end-of-text marker.

    The prefix holds the earlier bits of the same byte; the context holds the preceding bytes, most recent first.
    """
    data = b"\xff" * depth + (text or "").encode() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:index], data[pos - depth : pos][::-1], int(bits[index]))
            for index in range(8)
        )


def compute_reference_bits(train_texts, texts, depth):
    """Return the code length of each text in bits under context tree weighting (CTW).

    A bit's probability is the ratio of the root's weighted probabilities with and without that bit.
    """
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for prefix, context, bit in (
        decision for text in train_texts for decision in iter_bit_contexts(text, depth)
    ):
        for length in range(depth + 1):
            counts[prefix, context[:length]][bit] += 1
            children[prefix, context[:length]].add(context[: length + 1])

    @cache
    def log_weighted_prob(prefix, node, context=None, bit=None):
        zeros, ones = (
            count + (value == bit) for value, count in enumerate(counts[prefix, node])
        )
        log_kt = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if len(node) == depth:
            return log_kt
        path_child = context and context[: len(node) + 1]
        log_off_path = sum(
            log_weighted_prob(prefix, child)
            for child in children[prefix, node] - {path_child}
        )
        return np.logaddexp(
            log_kt,
            log_off_path
            + (
                log_weighted_prob(prefix, path_child, context, bit) if path_child else 0
            ),
        ) - math.log(2)

    def log_bit_prob(prefix, context, bit):
        return log_weighted_prob(prefix, b"", context, bit) - log_weighted_prob(
            prefix, b""
        )

    return [
        -sum(log_bit_prob(*decision) for decision in iter_bit_contexts(text, depth))
        / math.log(2)
        for text in texts
    ]


def compute_unigram_scores(train_texts, texts):
    counts = Counter(
        token for text in train_texts for token in [*whitespace_tokenize(text), None]
    )
    total = counts.total()
    for text in texts:
        frequencies = [counts[token] for token in [*whitespace_tokenize(text), None]]
        score = math.fsum(
            math.log10((count + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for count in frequencies
        )
        yield len(frequencies), np.count_nonzero(frequencies), total, pytest.approx(
            score, rel=1e-10, abs=1e-10
        )


@pytest.mark.parametrize(
    "depth, common_grams, overrides",
    [(2, 10**6, {}), (4, 20, NO_BROADCAST_CONFIG), (6, 0, {})],
)
def test_code_lengths_match_reference_regardless_of_model_split(
    own_session, depth, common_grams, overrides
):
    spark = own_session(overrides)
    rng = random.Random(depth)
    texts = [
        " ".join(rng.choices(["ab", "abc", "bé", "c", "Cab"], k=rng.randrange(60)))
        for _ in range(40)
    ]
    train_texts, texts = [*texts[:30], None], [*texts[25:], None, "", "never met 你"]
    model = ContextTreeModel(
        make_documents_df(spark, train_texts), depth, common_grams=common_grams
    )
    _, scores, bits_per_byte = zip(
        *collect_sorted(score_documents(make_documents_df(spark, texts), model))
    )
    bits = np.array(compute_reference_bits(train_texts, texts, depth))
    assert scores == pytest.approx(-bits * math.log10(2), rel=1e-8)
    assert bits_per_byte == pytest.approx(
        bits / [len((text or "").encode()) + 1 for text in texts], rel=1e-8
    )


def test_by_words_scores_match_reference_on_normalized_text(spark):
    texts = [
        "The  cat\tSAT",
        "the cat sat on\nthe mat ",
        "Él  é",
        " ",
        None,
        "a CAT on the hat",
    ]
    normalized = [b" ".join(whitespace_tokenize(text)).decode() for text in texts]
    model = ContextTreeModel(make_documents_df(spark, texts[:4]), by_words=True)
    scores = [
        row[1]
        for row in collect_sorted(
            score_documents(make_documents_df(spark, texts), model)
        )
    ]
    assert scores == pytest.approx(
        -np.array(compute_reference_bits(normalized[:4], normalized, 4))
        * math.log10(2),
        rel=1e-8,
    )


def test_next_byte_probabilities_sum_to_one(spark, data_dir):
    model = ContextTreeModel(
        queries.read_table(spark, str(data_dir / "sf0.001"), "documents"), depth=3
    )
    contexts = [int.from_bytes(context, "little") for context in [b" th", b"q#z"]]
    ngrams = [(byte << 24 | context,) for context in contexts for byte in range(256)]
    code_lengths = model.code_lengths(make_df(spark, "gram BIGINT", ngrams))
    totals = code_lengths.groupBy(col("gram") % 2**24).agg(
        expr("sum(pow(2, -bits)) AS total")
    )
    assert [row.total for row in totals.collect()] == pytest.approx([1, 1])


def test_scores_every_edge_case_and_duplicate_row(spark):
    train_texts = [*EDGE_CASE_TEXTS[::2], "A a b"]
    train_df = make_documents_df(spark, train_texts)
    docs = make_documents_df(spark, EDGE_CASE_TEXTS).withColumns(
        {"row": lit("kept"), "score": lit("replaced")}
    )
    models = WordModel(train_df, common_words=3), ContextTreeModel(
        train_df, by_words=True, common_grams=30
    )
    scored = collect_sorted(
        score_documents(docs.union(docs), *models, keep=["doc_id", "row", "score"])
    )
    expected = [
        (n, "kept", *row)
        for n, row in enumerate(compute_unigram_scores(train_texts, EDGE_CASE_TEXTS))
    ]
    assert (
        [row[:6] for row in scored[::2]]
        == [row[:6] for row in scored[1::2]]
        == expected
    )
    assert all(-math.inf < row[6] < 0 for row in scored)
    assert scored[0][6] == scored[2][6] == scored[4][6]


def test_handles_empty_tables(spark):
    empty_df = make_documents_df(spark, [])
    models = WordModel(empty_df), ContextTreeModel(empty_df)
    null_id_df = make_df(spark, "doc_id BIGINT, text STRING", [(None, "two words")])
    ((doc_id, *metrics),) = collect_sorted(score_documents(null_id_df, *models))
    assert doc_id is None and metrics == pytest.approx(
        [3, 0, 0, 0, -80 * math.log10(2), 8]
    )
    assert collect_sorted(score_documents(empty_df, *models)) == []


def test_query_scores_held_out_documents_far_better_than_chance(spark, data_dir):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir / "sf0.01")
    )
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id, _ in rows]
    ids, texts = zip(*rows)
    unigram_scores = compute_unigram_scores(
        [text for text, is_held_out in zip(texts, held_out) if not is_held_out], texts
    )
    result = collect_sorted(
        queries.language_model_scores(spark, str(data_dir / "sf0.01"))
    )
    assert [row[:6] for row in result] == [
        (doc_id, is_held_out, *row)
        for doc_id, is_held_out, row in zip(ids, held_out, unigram_scores)
    ]
    assert np.median([row[7] for row in result if row[1]]) < 2.5

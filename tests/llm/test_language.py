import random
import re
import string
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from rollbook.llm import queries
from rollbook.llm.language import (
    LanguageModel,
    TrainingConfig,
    identify_languages,
    train_language_model,
)
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, read_table_rows

FAST_TRAINING_CONFIG = TrainingConfig(sample_rows=40, examples=2_000, bucket_bits=12)
LABELLED_SCHEMA = "lang STRING, text STRING"


@pytest.fixture(scope="module")
def model(spark, data_dir):
    docs = queries.read_table(spark, str(data_dir / "sf0.01"), "documents")
    return train_language_model(docs.where("doc_id % 2 = 0"))


def test_query_predicts_language_of_held_out_documents(spark, data_dir):
    docs_by_id = {row["doc_id"]: row for row in read_table_rows(data_dir / "sf0.01")}
    result = queries.document_languages(spark, str(data_dir / "sf0.01")).collect()
    assert sorted(row.doc_id for row in result) == sorted(docs_by_id)
    for row in result:
        assert (
            row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
            and 0 <= row.score <= 1
        )
        assert (row.lang_pred != "und") == any(
            map(str.isalpha, docs_by_id[row.doc_id]["text"])
        )
    held_out = [row for row in result if row.held_out and row.lang_pred != "und"]
    assert (
        np.mean(
            [
                row.lang_pred == docs_by_id[row.doc_id]["lang"] and not row.rejected
                for row in held_out
            ]
        )
        > 0.98
    )


def test_scores_are_calibrated_on_single_held_out_words(model, data_dir):
    rng = random.Random(0)
    held_out = [
        row for row in read_table_rows(data_dir / "sf0.01") if row["doc_id"] % 2
    ]
    words, languages = zip(
        *[(rng.choice(row["text"].split()), row["lang"]) for row in 10 * held_out]
    )
    probabilities = model.probabilities(pa.array(words))
    scores = probabilities.max(axis=1)
    correct = np.array(model.languages)[probabilities.argmax(axis=1)] == languages
    assert scores.mean() == pytest.approx(correct.mean(), abs=0.03)
    assert correct[scores < 0.6].mean() < 0.7 < 0.9 < correct[scores >= 0.6].mean()


@pytest.mark.parametrize("first_letter", ["а", "α", "ا", "一"])
def test_rejects_texts_in_unseen_script(model, first_letter):
    rng = random.Random(0)
    letters = [chr(ord(first_letter) + offset) for offset in range(17)]
    texts = [
        " ".join("".join(rng.choices(letters, k=5)) for _ in range(n_words))
        for n_words in [3, 30, 300, 3_000]
    ]
    assert model.probabilities(pa.array(texts)).max() < 0.6


@pytest.mark.parametrize(
    "sizes", [[80, 7, 7, 6], [24_000, 2_000, 2_000, 2_000], [16_000, 4_000], [7_000]]
)
def test_rejects_unseen_scripts_regardless_of_corpus_size_and_class_balance(
    spark, sizes
):
    rng = random.Random(0)

    # Each synthetic language consists of random words over six consecutive letters.
    def make_text(first_letter, n_words):
        letters = [chr(ord(first_letter) + offset) for offset in range(6)]
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(n_words))

    train_sizes = dict(zip("agms", sizes))
    train_rows = [
        (lang, make_text(lang, 12))
        for lang, size in train_sizes.items()
        for _ in range(size)
    ]
    skewed_model = train_language_model(make_df(spark, LABELLED_SCHEMA, train_rows))
    test_rows = [
        (lang, make_text(lang, n_words))
        for lang in [*train_sizes, *"аαا一"]
        for n_words in 10 * [3, 10, 30, 100, 300]
    ]
    predictions = identify_languages(
        make_df(spark, LABELLED_SCHEMA, test_rows), skewed_model
    ).collect()
    assert (
        sum(not row.rejected for row in predictions if row.lang not in train_sizes) == 0
    )
    assert all(
        row.lang_pred == row.lang and not row.rejected
        for row in predictions
        if row.lang in train_sizes
    )


@pytest.mark.parametrize(
    "learned", ["en", "de es fr", "en es fr", "de en fr", "de en es"]
)
def test_rejects_unseen_languages_and_noise_in_known_script(spark, data_dir, learned):
    docs = queries.read_table(spark, str(data_dir / "sf0.1"), "documents")
    train_df = docs.where(col("lang").isin(learned.split()) & (col("doc_id") % 4 == 0))
    subset_model = train_language_model(train_df, TrainingConfig(examples=6_000))
    rng = random.Random(0)
    held_out = [
        row for row in read_table_rows(data_dir / "sf0.1") if row["doc_id"] % 4 == 1
    ]
    noise = [
        "".join(rng.choices(string.ascii_lowercase + 5 * " ", k=300)) for _ in range(50)
    ]
    for lang in ["de", "en", "es", "fr", None]:
        texts = [row["text"] for row in held_out if row["lang"] == lang] or noise
        accept_rate = np.mean(subset_model.choose(pa.array(texts))[1] >= 0.6)
        assert (
            accept_rate >= 0.98 if lang in learned.split() else accept_rate <= 0.1
        ), lang


def test_predictions_match_naive_subword_embedding(model, data_dir):
    def iter_buckets(text):
        for word in re.findall(rb"[a-z\x80-\xff]+", text.lower().encode()):
            padded = b"<" + word + b">"
            for ngram in (
                padded[i : i + size]
                for size in range(2, 6)
                for i in range(len(padded) - size + 1)
            ):
                yield int.from_bytes(
                    ngram, "little"
                ) * 0x9E3779B97F4A7C15 % 2**64 >> 64 - model.training.bucket_bits

    rng = random.Random(0)
    words = [row["text"].split()[-1] for row in read_table_rows(data_dir / "sf0.01")]
    mixed_texts = [" ".join(rng.choices(words, k=6)) for _ in range(300)]
    factor, power = model.scale
    bags = [list(iter_buckets(text)) for text in mixed_texts]
    logits = [
        model.embeddings[:, bag].mean(axis=1)
        @ model.weights
        * factor
        * len(bag) ** power
        for bag in bags
    ]
    assert (
        model.choose(pa.array(mixed_texts))[0].tolist()
        == np.argmax(logits + model.log_priors, axis=1).tolist()
    )


def test_training_uses_every_word_of_sampled_text(spark):
    train_rows = [("a", "aaa " * 20_000 + "qrst"), ("b", "bbb " * 20_000 + "wxyz")]
    small_model = train_language_model(
        make_df(spark, LABELLED_SCHEMA, train_rows), TrainingConfig(examples=2)
    )
    assert (small_model.probabilities(pa.array(["qrst", "wxyz"])) != 0.5).all()
    assert (small_model.probabilities(pa.array(["klmn"])) == 0.5).all()


def test_priors_affect_prediction_but_not_score(spark, model):
    log_priors = np.log([0.05, 0.05, 0.8, 0.1])
    prior_only_model = replace(
        model, embeddings=np.zeros_like(model.embeddings), log_priors=log_priors
    )
    row = identify_languages(
        make_documents_df(spark, ["the"]), prior_only_model
    ).first()
    assert (row.lang_pred, row.score, row.rejected) == (
        model.languages[2],
        pytest.approx(0.25),
        True,
    )


def test_prediction_uses_full_text_not_just_prefix(model, data_dir):
    longest_by_lang = {
        row["lang"]: row["text"]
        for row in sorted(
            read_table_rows(data_dir / "sf0.01"), key=lambda r: r["n_chars"]
        )
    }
    mixed_text = f"{longest_by_lang['de']} " + f"{longest_by_lang['fr']} " * 20
    assert model.languages[model.probabilities(pa.array([mixed_text])).argmax()] == "fr"


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model.npz"))
    loaded = LanguageModel.load(spark, str(tmp_path / "model.npz"))
    texts = pa.array(["de", "und der", "the"])
    assert loaded.languages == model.languages and loaded.letters == model.letters
    assert np.array_equal(loaded.probabilities(texts), model.probabilities(texts))


def test_texts_without_letters_are_undetermined_and_rejected(spark, model):
    docs = make_documents_df(spark, EDGE_CASE_TEXTS).withColumn("score", lit("old"))
    result = identify_languages(docs.union(docs), model).collect()
    assert len(result) == 2 * len(EDGE_CASE_TEXTS)
    for row in result:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and row.rejected == (
                row.score < 0.6
            )
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)


def test_training_on_edge_case_rows_is_independent_of_partitioning(spark):
    train_rows = [
        ("zh", "你好世界" * 5_000),
        (None, "unlabelled"),
        ("digits", "123"),
        ("none", None),
    ]
    train_rows += [("el", f"καλημέρα κόσμε {n}") for n in range(60)] + [
        ("fi", "hyvää huomenta")
    ] * 60
    first, second = (
        train_language_model(
            make_df(spark, LABELLED_SCHEMA, train_rows).repartition(n),
            FAST_TRAINING_CONFIG,
        )
        for n in (1, 5)
    )
    assert first.languages == ["el", "fi", "zh"]
    assert (
        np.array_equal(first.embeddings, second.embeddings)
        and first.scale == second.scale
    )
    assert first.probabilities(pa.array(["ΚΌΣΜΕ", "huomenta", "世界你好"])).argmax(
        axis=1
    ).tolist() == [0, 1, 2]


def test_supports_more_languages_than_embedding_dimensions(spark):
    alphabets = [
        [chr(0x4E00 + 97 * language + letter) for letter in range(6)]
        for language in range(20)
    ]
    rng = random.Random(0)
    texts = [
        " ".join("".join(rng.choices(alphabet, k=3)) for _ in range(30))
        for alphabet in 3 * alphabets
    ]
    train_rows = [(f"l{index % 20:02}", text) for index, text in enumerate(texts[20:])]
    multilingual_model = train_language_model(
        make_df(spark, LABELLED_SCHEMA, train_rows), FAST_TRAINING_CONFIG
    )
    assert multilingual_model.probabilities(pa.array(texts[:20])).argmax(
        axis=1
    ).tolist() == list(range(20))


def test_unlabelled_data_yields_no_model_and_only_texts_without_letters_are_rejected(
    spark,
):
    assert (
        train_language_model(make_df(spark, LABELLED_SCHEMA, [(None, "some words")]))
        is None
    )
    predictions = identify_languages(
        make_documents_df(spark, ["some words", "12"]), None
    )
    assert collect_sorted(predictions, "doc_id", "lang_pred", "score", "rejected") == [
        (0, "und", 0, False),
        (1, "und", 0, True),
    ]


def test_handles_empty_input_and_null_text(spark, model):
    assert collect_sorted(identify_languages(make_documents_df(spark, []), model)) == []
    assert collect_sorted(
        identify_languages(make_documents_df(spark, [None]), model), "lang_pred"
    ) == [("und",)]

"""Language identification using averaged embeddings of hashed subwords and a linear softmax (Joulin et al., 2017).

Averaging discards the text length, so the logits are scaled by a power of the subword count. The scale is calibrated on
a holdout set, which makes the score a probability suitable for thresholding.

Language priors from the corpus affect the prediction but not the score: otherwise a text that matches no language would
score the largest prior. A softmax has no "unknown" class, so the score also accounts for how much of the text is
covered by the predicted language's common subwords and by letters seen in training. The tolerance for low subword
coverage is estimated from the holdout set.
"""

from __future__ import annotations

import io
import json
import math
import zlib
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from functools import partial
from itertools import compress, groupby, product
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, lit, shiftrightunsigned, xxhash64

from rollbook.llm.ragged import (
    sliding_byte_windows,
    flatten_bytes,
    lengths_to_offsets,
    row_sums,
    to_struct_array,
)
from rollbook.llm.tasks import clean_text, map_texts, with_text_results
from rollbook.llm.words import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    NON_LETTER_BYTES,
    split_words,
)
from rollbook.operators.frames import nested_literal
from rollbook.sources.paths import SharedPath

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

_SUBWORD_LENGTHS = np.array([2, 3, 4, 5])
_HOLDOUT_INTERVAL = 6
_SAMPLE_KEY_BITS = 62
# A language's common subwords are the most frequent ones that together cover this fraction of its texts.
_COMMON_BUCKET_COVERAGE = 0.95
# To allow for sampling noise, tolerate a coverage shortfall of _MARGIN times the _WITHIN quantile of the holdout set's.
_MARGIN, _WITHIN = 4.0, 0.9
# Search grid for calibration: (scale factor, exponent of the subword count).
_CALIBRATION_GRID = list(product(np.geomspace(0.01, 4, 27), np.linspace(0, 1, 9)))


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    Up to ``sample_rows`` distinct labelled texts are sampled, with an equal quota per language. Each full text is one
    example, collected as subword bucket counts. To improve accuracy on short texts, about ``examples`` additional
    examples are generated from passages of 1 to ``example_words`` words at random positions in those texts.

    A text still matches its language if up to about ``foreign_share`` of it is other content, such as quotes or code.
    """

    sample_rows: int = 2_400
    examples: int = 24_000
    example_words: int = 32
    foreign_share: float = 0.33
    bucket_bits: int = 17
    dimensions: int = 16
    learning_rate: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``common`` is a mask of each language's common buckets. ``norms`` holds each language's expected coverage by those
    buckets and the two terms of the squared shortfall tolerance: one constant, and one that decreases with text length.
    """

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    log_priors: np.ndarray
    common: np.ndarray
    norms: np.ndarray
    scale: tuple[float, float]
    training: TrainingConfig
    letters: str

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return posterior probabilities under the corpus priors, with one row per text and one column per language.

        The worse a text fits its predicted language, the more its row is smoothed towards the uniform distribution.
        """
        logits, _, fit = self._read(texts)
        return fit[:, None] * np.exp(_log_softmax(logits + self.log_priors)) + (
            1 - fit[:, None]
        ) / len(self.languages)

    def choose(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each text's most likely language and a confidence score that excludes the priors."""
        logits, predictions, fit = self._read(texts)
        return predictions, np.exp(_log_softmax(logits))[
            np.arange(len(texts)), predictions
        ] * fit * self._learned_share(texts)

    def _learned_share(self, texts: pa.Array) -> np.ndarray:
        """Return the fraction of each text's letters that were seen in training (``letters``)."""
        fractions = np.ones(len(texts))
        lowercased = pc.utf8_lower(texts)
        has_unknown = pc.match_substring_regex(lowercased, rf"[^\PL{self.letters}]")
        all_letters = pc.replace_substring_regex(
            lowercased.filter(has_unknown), r"\PL+", ""
        )
        known_letters = pc.replace_substring_regex(
            all_letters, rf"[^\PL{self.letters}]+", ""
        )
        fractions[np.asarray(has_unknown, bool)] = (
            pc.utf8_length(known_letters).to_numpy()
            / pc.utf8_length(all_letters).to_numpy()
        )
        return fractions

    def _read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the calibrated logits without priors, the predicted language, and the goodness of fit to it.

        The fit is 1 at the expected coverage by common subwords and 0.5 at the tolerated shortfall. Every word
        occurrence counts, but each distinct word is embedded only once.
        """
        words, offsets = _split_alphabetic_words(texts)
        encoded = pc.dictionary_encode(words)
        word_ids = encoded.indices.to_numpy().astype(np.int64)
        buckets, word_offsets = _hash_subwords(
            encoded.dictionary, self.training.bucket_bits
        )
        subword_counts = np.maximum(
            1, row_sums(np.diff(word_offsets)[word_ids], offsets)
        )

        def mean_pool(bucket_values: np.ndarray) -> np.ndarray:
            word_sums = row_sums(bucket_values[buckets], word_offsets, np.float32)
            return row_sums(word_sums[word_ids], offsets, np.float64) / subword_counts

        text_embeddings = np.column_stack(
            [mean_pool(dimension) for dimension in self.embeddings]
        )
        logits = _scale_logits(
            text_embeddings @ self.weights, subword_counts[:, None], self.scale
        )
        predictions = (logits + self.log_priors).argmax(axis=1)
        coverage = np.zeros(len(texts))
        for language in np.unique(predictions):
            np.copyto(
                coverage,
                mean_pool(self.common[language]),
                where=predictions == language,
            )
        return (
            logits,
            predictions,
            np.clip(
                2
                - 1.5
                * _compute_coverage_shortfall(
                    coverage, subword_counts, self.norms[predictions].T
                ),
                0,
                1,
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new file so that it can be reused on unlabelled corpora."""
        buffer = io.BytesIO()
        metadata = json.dumps(
            [self.languages, self.scale, asdict(self.training), self.letters]
        )
        np.savez(
            buffer,
            self.embeddings,
            self.weights,
            self.log_priors,
            self.common,
            self.norms,
            metadata,
        )
        SharedPath(spark, path).create_bytes(buffer.getvalue())

    @staticmethod
    def load(spark: SparkSession, path: str) -> LanguageModel:
        *arrays, metadata = np.load(
            io.BytesIO(SharedPath(spark, path).read_bytes())
        ).values()
        languages, scale, training, letters = json.loads(metadata.item())
        return LanguageModel(
            languages, *arrays, tuple(scale), TrainingConfig(**training), letters
        )


def train_language_model(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel | None:
    """Train on the rows with a non-null ``lang`` and a ``text`` containing a letter. Return None if there are none."""
    labelled = docs.select(col("lang").cast("string"), clean_text()).where(
        "lang IS NOT NULL"
    )
    sample_key = shiftrightunsigned(
        xxhash64("lang", "text", lit(training.seed)), 64 - _SAMPLE_KEY_BITS
    )
    labelled = labelled.where(col("text").rlike(r"\p{L}")).withColumn(
        "draw", sample_key
    )
    aggregations = [
        "count(*) AS size",
        "approx_count_distinct(draw) AS different",
        "min(draw) AS first_draw",
    ]
    language_stats = sorted(
        labelled.groupBy("lang").agg(*map(expr, aggregations)).take(MAX_LANGUAGES + 1)
    )
    if len(language_stats) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} different values."
        )
    if not language_stats:
        return None
    model = _fit_model(
        _sample_examples(labelled, language_stats, training),
        {stats.lang: stats.size for stats in language_stats},
        training,
    )
    # Arrow would otherwise hold on to the examples' memory for the lifetime of the application.
    pa.default_memory_pool().release_unused()
    return model


def identify_languages(
    docs: DataFrame, model: LanguageModel | None, min_score: float = 0.6
) -> DataFrame:
    """Predict the language of each full ``text``, adding the columns ``lang_pred``, ``score`` and ``rejected``.

    The score is the predicted language's probability without priors, penalized if the text has too few of its common
    subwords or contains letters not seen in training. A text is rejected if its score is below ``min_score``. Ties are
    broken by language name. A text that is null or has no letters is labelled ``und`` with score 0 and rejected.
    Without a model, all other texts are also labelled ``und`` but are not rejected.

    All rows, including duplicates, keep their other columns; existing columns with the output names are overwritten.
    Empty input produces empty output. A very long text needs tens of times its size in a single task's memory.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    language_names = pa.array([UNDETERMINED, *(model.languages if model else [])])

    def predict_batch(texts: pa.Array) -> pa.StructArray:
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predictions = np.zeros(len(texts), int)
        score = np.zeros(len(texts))
        accepted = has_letter
        if broadcast_model.value:
            predictions, score = broadcast_model.value.choose(texts)
            predictions = has_letter * (1 + predictions)
            score = has_letter * score
            accepted = has_letter & (score >= min_score)
        return to_struct_array(
            lang_pred=language_names.take(predictions), score=score, rejected=~accepted
        )

    return with_text_results(
        docs, predict_batch, "lang_pred STRING, score DOUBLE, rejected BOOLEAN"
    )


def _split_alphabetic_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(pc.utf8_lower(texts), NON_LETTER_BYTES)


def _hash_subwords(words: pa.Array, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash the byte n-grams of each ``<word>`` and return their buckets as a flat array with per-word offsets."""
    data, byte_offsets = flatten_bytes(
        pc.binary_join_element_wise(b"<", words, b">", b"")
    )
    lengths = np.diff(byte_offsets)
    remaining_bytes = np.repeat(byte_offsets[1:], lengths) - np.arange(len(data))
    ngrams = (sliding_byte_windows(data)[:-1, None] & LOW_BYTE_MASKS[_SUBWORD_LENGTHS])[
        remaining_bytes[:, None] >= _SUBWORD_LENGTHS
    ]
    ngrams *= GOLDEN_RATIO_64
    ngrams >>= 64 - bucket_bits
    return ngrams.view(np.int64), lengths_to_offsets(
        np.maximum(0, lengths[:, None] - _SUBWORD_LENGTHS + 1).sum(axis=1)
    )


class _TrainingExample(NamedTuple):
    """A text or passage stored as a ``bag`` of ``size`` subwords, with the text's ``rank`` in its language's sample."""

    lang: str
    rank: int
    letters: str
    size: int
    bag: bytes

    def unpacked(self) -> tuple[np.ndarray, np.ndarray]:
        """Decode the bag into its distinct buckets and their relative frequencies."""
        deltas, counts = np.frombuffer(zlib.decompress(self.bag), np.uint32).reshape(
            2, -1
        )
        return deltas.cumsum(dtype=np.int64), (counts / self.size).astype(np.float32)

    def average(self, bucket_values: np.ndarray) -> np.ndarray:
        buckets, frequencies = self.unpacked()
        return frequencies @ bucket_values[buckets]


def _pack_buckets(buckets: np.ndarray) -> bytes:
    """Compress the delta-encoded distinct buckets and their counts. Both are small integers, which compress well."""
    distinct_buckets, counts = np.unique(buckets, return_counts=True)
    return zlib.compress(
        np.array([np.diff(distinct_buckets, prepend=0), counts], np.uint32), 1
    )


def _sample_examples(
    labelled: DataFrame, language_stats: list[Row], training: TrainingConfig
) -> list[_TrainingExample]:
    quota = max(1, training.sample_rows // len(language_stats))
    passages_per_text = math.ceil(
        training.examples / sum(min(stats.different, quota) for stats in language_stats)
    )
    # Take the texts with the lowest sample keys. The keys are uniform, so each cutoff admits slightly more than the quota.
    cutoffs = {
        stats.lang: max(
            stats.first_draw,
            int(min(1, 1.2 * quota / stats.different) * 2**_SAMPLE_KEY_BITS),
        )
        for stats in language_stats
    }
    is_sampled = (
        col("draw") <= nested_literal(cutoffs, "MAP<STRING, BIGINT>")[col("lang")]
    )
    sample = labelled.where(is_sampled).dropDuplicates(["lang", "draw"])

    schema = "lang STRING, draw BIGINT, letters STRING, size BIGINT, bag BINARY"
    bags = map_texts(
        sample,
        partial(_build_subword_bags, training, passages_per_text),
        schema,
        ["lang", "draw"],
        slice_bytes=1 << 18,
    )
    return _take_examples_per_language(bags.toArrow(), quota)


def _build_subword_bags(
    training: TrainingConfig, passages: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """For each text, build one subword bag for the full text (with its ``letters``), followed by one per passage."""
    words, offsets = _split_alphabetic_words(batch["text"])
    buckets, word_offsets = _hash_subwords(words, training.bucket_bits)
    bags = []
    for text_start, text_end, sample_key in zip(
        offsets[:-1], offsets[1:], batch["draw"].to_pylist()
    ):
        rng = np.random.default_rng(sample_key)
        lengths = ((training.example_words + 1) ** rng.random(passages)).astype(int)
        starts = rng.integers(
            text_start, np.maximum(text_start, text_end - lengths), endpoint=True
        )
        for start, end in [
            (text_start, text_end),
            *zip(starts, np.minimum(starts + lengths, text_end)),
        ]:
            bags.append(buckets[word_offsets[start] : word_offsets[end]])
    letters = [""] * len(bags)
    letters[:: 1 + passages] = [
        "".join(filter(str.isalpha, set(text)))
        for text in pc.utf8_lower(batch["text"]).tolist()
    ]
    text_keys = batch.select(["lang", "draw"]).take(
        np.repeat(np.arange(len(batch)), 1 + passages)
    )
    source_columns = {
        "lang": text_keys["lang"],
        "draw": text_keys["draw"],
        "letters": letters,
    }
    return pa.record_batch(
        {
            **source_columns,
            "size": list(map(len, bags)),
            "bag": list(map(_pack_buckets, bags)),
        }
    )


def _take_examples_per_language(bags: pa.Table, quota: int) -> list[_TrainingExample]:
    """Return the examples from each language's first ``quota`` texts, ordered by sample key (``draw``)."""
    rows = zip(*bags.to_pydict().values())
    return [
        _TrainingExample(lang, rank, *row[2:])
        for lang, language_rows in groupby(
            sorted(rows, key=itemgetter(0, 1)), itemgetter(0)
        )
        for rank, (_, text_rows) in zip(
            range(1, quota + 1), groupby(language_rows, itemgetter(1))
        )
        for row in text_rows
    ]


def _fit_model(
    examples: list[_TrainingExample],
    language_counts: dict[str, int],
    training: TrainingConfig,
) -> LanguageModel:
    labels = pc.index_in(
        pa.array([example.lang for example in examples]),
        pa.array(list(language_counts)),
    ).to_numpy()
    is_holdout = np.array(
        [example.rank % _HOLDOUT_INTERVAL == 0 for example in examples]
    )
    subword_counts = np.array([example.size for example in examples])
    embeddings, weights = _descend(
        examples, labels, np.flatnonzero(~is_holdout), len(language_counts), training
    )
    if len(language_counts) <= training.dimensions:
        # Both layers are linear, so fuse them when that leaves fewer values to sum per subword.
        embeddings, weights = embeddings @ weights, np.eye(len(language_counts))

    scale = (1.0, 0.0)
    if is_holdout.any():
        holdout_embeddings = np.array(
            [example.average(embeddings) for example in compress(examples, is_holdout)]
        )
        scale = _calibrate(
            holdout_embeddings @ weights,
            subword_counts[is_holdout, None],
            labels[is_holdout],
        )
    common_masks, norms = [], []
    for in_language in (labels == language for language in range(len(language_counts))):
        common_masks.append(
            _find_common_buckets(
                compress(examples, in_language & ~is_holdout), training.bucket_bits
            )
        )
        coverage = [
            example.average(common_masks[-1])
            for example in compress(examples, in_language & is_holdout)
        ]
        norms.append(
            _compute_coverage_norms(
                np.array(coverage),
                subword_counts[in_language & is_holdout],
                training.foreign_share,
            )
        )
    # Sampling balances the classes; the priors restore the corpus distribution.
    log_priors = np.log(
        np.array(list(language_counts.values()))
        / np.bincount(labels, minlength=len(language_counts))
    )
    letters = "".join(sorted(set().union(*[example.letters for example in examples])))
    arrays = (
        np.ascontiguousarray(embeddings.T),
        weights,
        log_priors,
        np.array(common_masks),
        np.array(norms),
    )
    return LanguageModel(list(language_counts), *arrays, scale, training, letters)


def _find_common_buckets(
    examples: Iterable[_TrainingExample], bucket_bits: int
) -> np.ndarray:
    """Return a mask of the common buckets. Full texts are weighted equally so one long list of codes cannot dominate."""
    mass = np.zeros(1 << bucket_bits)
    for example in examples:
        if example.letters:
            buckets, frequencies = example.unpacked()
            mass[buckets] += frequencies
    sorted_mass = np.sort(mass)[::-1]
    return (
        mass
        >= sorted_mass[
            np.searchsorted(sorted_mass.cumsum(), _COMMON_BUCKET_COVERAGE * mass.sum())
        ]
    )


def _compute_coverage_norms(
    coverage: np.ndarray, subword_counts: np.ndarray, foreign_share: float
) -> np.ndarray:
    """Compute one language's row of ``LanguageModel.norms``. Without holdout examples, any coverage is accepted."""
    if not len(coverage):
        return np.array([0.0, 1.0, 1.0])
    expected = np.median(coverage[subword_counts >= np.quantile(subword_counts, 0.9)])
    spread = _MARGIN * np.quantile(
        _compute_coverage_shortfall(
            coverage, subword_counts, np.array([expected, 0, 1])
        ),
        _WITHIN,
    )
    return np.array([expected, (foreign_share * expected) ** 2, max(1.0, spread**2)])


def _compute_coverage_shortfall(
    coverage: np.ndarray, subword_counts: np.ndarray, norms: np.ndarray
) -> np.ndarray:
    """Return how far each coverage is below the expected value, normalized by the tolerance for its subword count."""
    expected, constant_term, length_term = norms
    return np.maximum(0, expected - coverage) / np.sqrt(
        constant_term + length_term / subword_counts
    )


def _descend(
    examples: list[_TrainingExample],
    labels: np.ndarray,
    train_indices: np.ndarray,
    n_classes: int,
    training: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Run one epoch of SGD on the cross-entropy loss, with the learning rate decaying linearly to zero."""
    rng = np.random.default_rng(training.seed)
    embeddings = np.zeros((1 << training.bucket_bits, training.dimensions), np.float32)
    weights = rng.standard_normal((training.dimensions, n_classes), np.float32)
    learning_rates = np.linspace(
        training.learning_rate, 0, len(train_indices), endpoint=False, dtype=np.float32
    )
    for index, learning_rate in zip(rng.permutation(train_indices), learning_rates):
        buckets, frequencies = examples[index].unpacked()
        bucket_embeddings = embeddings[buckets]
        mean_embedding = frequencies @ bucket_embeddings
        scaled_gradient = learning_rate * np.exp(_log_softmax(mean_embedding @ weights))
        scaled_gradient[labels[index]] -= learning_rate
        embeddings[buckets] = bucket_embeddings - frequencies[:, None] * (
            weights @ scaled_gradient
        )
        weights -= mean_embedding[:, None] * scaled_gradient
    return embeddings, weights


def _calibrate(
    logits: np.ndarray, subword_counts: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Grid-search for the scale that maximizes the log-likelihood of the holdout labels."""
    row_indices = np.arange(len(labels))
    return max(
        _CALIBRATION_GRID,
        key=lambda scale: _log_softmax(_scale_logits(logits, subword_counts, scale))[
            row_indices, labels
        ].sum(),
    )


def _scale_logits(
    logits: np.ndarray, subword_counts: np.ndarray, scale: tuple[float, float]
) -> np.ndarray:
    factor, exponent = scale
    return logits * factor * subword_counts**exponent


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True)

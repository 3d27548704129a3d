"""A word unigram model with add-half smoothing, used as a baseline for stronger language models."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, length

from rollbook.llm.ragged import to_list_array, row_sums, to_struct_array, where
from rollbook.llm.scoring import (
    MAX_FREQUENT_UNITS,
    COUNTING_SLICE_BYTES,
    select_most_frequent,
)
from rollbook.llm.tasks import map_texts, compute_text_slices, with_text_results
from rollbook.llm.words import ASCII_WHITESPACE, split_words
from rollbook.operators.joins import lookup_join
from rollbook.scratch import materialize

# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END_TOKEN = b""
_MAX_FREQUENT_WORD_LENGTH = 40


class WordModel:
    """Unigram model over ``text``, split on ASCII whitespace with A-Z lowercased, plus one end token per text.

    With ``score_documents`` it produces ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and
    ``base_score``, the log10 probability. A null text has only the end token. With no training rows, all scores are 0.
    """

    def __init__(self, training_df: DataFrame, common_words: int = MAX_FREQUENT_UNITS):
        partial_counts_df = map_texts(
            training_df,
            _count_tokens,
            "word BINARY, n BIGINT",
            (),
            4 * COUNTING_SLICE_BYTES,
        )
        self.counts = materialize(
            partial_counts_df.groupBy("word").agg(F.sum("n").alias("n"))
        )
        totals = self.counts.selectExpr(
            "sum(n)", "count(*)", "sum(n) FILTER (WHERE length(word) = 0)"
        ).first()
        self.tokens, self.vocabulary, self._ends = (total or 0 for total in totals)
        common_df = select_most_frequent(
            self.counts.where(length("word") <= _MAX_FREQUENT_WORD_LENGTH), common_words
        )
        self._common = training_df.sparkSession.sparkContext.broadcast(
            common_df.toArrow().combine_chunks()
        )

    def score_common(self, docs: DataFrame) -> DataFrame:
        common_bc = self._common

        def score(texts: pa.Array) -> pa.StructArray:
            words, offsets = split_words(texts, ASCII_WHITESPACE)
            encoded = pc.dictionary_encode(words)
            # Common words absent from these texts map to index -1, an extra slot that is ignored.
            counts = np.zeros(len(encoded.dictionary) + 1)
            counts[
                pc.index_in(common_bc.value["word"], encoded.dictionary)
                .fill_null(-1)
                .to_numpy()
            ] = common_bc.value["n"]
            log_counts = np.where(counts > 0, np.log10(counts + 0.5), 0)[
                encoded.indices.to_numpy()
            ]
            rare_indices, rare_offsets = where(log_counts == 0, offsets)
            rare_words = to_list_array(words.take(rare_indices), rare_offsets)
            return to_struct_array(
                n_words=np.diff(offsets),
                word_logs=row_sums(log_counts, offsets),
                rare_words=rare_words,
            )

        result_schema = "n_words BIGINT, word_logs DOUBLE, rare_words ARRAY<BINARY>"
        return with_text_results(docs, score, result_schema, COUNTING_SLICE_BYTES)

    def score_rest(self, df: DataFrame) -> DataFrame:
        rare_scores_df = (
            lookup_join(
                df.select("row", explode("rare_words").alias("word")),
                self.counts,
                "word",
            )
            .groupBy("row")
            .agg(
                expr("sum(log10(coalesce(n, 0) + 0.5D)) AS rare_logs"),
                expr("count_if(n IS NULL) AS n_unknown"),
            )
        )
        log_end_count = math.log10(self._ends + 0.5)
        log_total = math.log10(self.tokens + 0.5 * (self.vocabulary + 1))
        return df.join(rare_scores_df, "row", "left").selectExpr(
            "row",
            "n_words + 1 AS n_tokens",
            f"n_words - coalesce(n_unknown, 0) + {int(self._ends > 0)} AS n_known",
            f"{self.tokens}L AS train_tokens",
            f"word_logs + coalesce(rare_logs, 0) + {log_end_count}D - (n_words + 1) * {log_total}D AS base_score",
        )


def _count_tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Count tokens in small slices, keeping only the counts, since splitting text takes many times its size in memory."""
    slice_counts = [
        pc.value_counts(split_words(batch["text"][row_slice], ASCII_WHITESPACE)[0])
        for row_slice in compute_text_slices(batch["text"])
    ]
    counts_table = pa.Table.from_batches(
        map(pa.RecordBatch.from_struct_array, slice_counts)
    )
    totals = counts_table.group_by("values", use_threads=False).aggregate(
        [("counts", "sum")]
    )
    words = pa.concat_arrays([*totals["values"].chunks, pa.array([_END_TOKEN])])
    return pa.record_batch(
        {"word": words, "n": np.append(totals["counts_sum"].to_numpy(), len(batch))}
    )

"""Byte-level context-tree weighting (CTW) language model, trained on a full corpus.

Training counts n-grams made up of each byte and the ``depth`` bytes before it. The trees are never stored: tasks
rebuild the subtree under each two-byte context from those counts (see ``tree_weighting``). The size of each subtree,
and of the two levels above them, is bounded by the alphabet regardless of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, expr, lit, pmod, shiftright

from rollbook.llm.ragged import (
    sliding_byte_windows,
    flatten_bytes,
    to_list_array,
    row_sums,
    to_struct_array,
    where,
)
from rollbook.llm.scoring import (
    MAX_FREQUENT_UNITS,
    COUNTING_SLICE_BYTES,
    select_most_frequent,
)
from rollbook.llm.tasks import (
    map_texts,
    cache_per_worker,
    compute_text_slices,
    with_text_results,
)
from rollbook.llm.tree_weighting import TreeLevel, code_lengths, compute_depth_one_level
from rollbook.llm.words import ASCII_WHITESPACE, LOW_BYTE_MASKS, split_words
from rollbook.operators.joins import lookup_join, repartition_across_tasks
from rollbook.scratch import materialize

# Sentinel byte that never occurs in UTF-8. It pads the context before a text and serves as the end-of-text symbol.
_BOUNDARY = b"\xff"
_MAX_TOP_NODES = 1 << 16
_GRAMS_PER_GROUP = 5_000


class ContextTreeModel:
    """CTW model trained on the bytes of ``text`` or, with ``by_words``, its lowercased words joined by single spaces.

    Used with ``score_documents``, it produces ``score``, the log10 probability of a text including its end-of-text
    symbol, and ``bits_per_byte``, the code length per byte with that symbol counted as one byte. The model is not
    updated during scoring. A null text is scored as the end-of-text symbol alone. With no training rows, every byte
    costs eight bits.
    """

    def __init__(
        self,
        training_df: DataFrame,
        depth: int = 4,
        by_words: bool = False,
        common_grams: int = MAX_FREQUENT_UNITS,
    ):
        if not 2 <= depth <= 6:
            raise ValueError("The depth must lie between 2 and 6 bytes.")
        self._depth, self._by_words = depth, by_words
        spark = training_df.sparkSession

        def count_ngrams(batch: pa.RecordBatch) -> pa.RecordBatch:
            slices = (
                batch["text"][row_range]
                for row_range in compute_text_slices(batch["text"])
            )
            slice_counts = [
                np.unique(
                    _extract_ngrams(texts, depth, by_words)[0], return_counts=True
                )
                for texts in slices
            ]
            counts_table = pa.table(
                list(map(np.concatenate, zip(*slice_counts))), ["gram", "n"]
            )
            totals = counts_table.group_by("gram", use_threads=False).aggregate(
                [("n", "sum")]
            )
            return pa.record_batch(
                {"gram": totals["gram"].to_numpy(), "n": totals["n_sum"].to_numpy()}
            )

        partial_counts_df = map_texts(
            training_df,
            count_ngrams,
            "gram BIGINT, n BIGINT",
            (),
            4 * COUNTING_SLICE_BYTES,
        )
        self.counts = materialize(
            partial_counts_df.groupBy("gram").agg(F.sum("n").alias("n"))
        )
        self._top = spark.sparkContext.broadcast(self._top_level())
        common_lengths = self.code_lengths(
            select_most_frequent(self.counts, common_grams)
        ).toArrow()
        self._common = cache_per_worker(
            spark,
            pd.Series,
            common_lengths["bits"].to_numpy(),
            common_lengths["gram"].to_numpy(),
        )

    def code_lengths(self, ngrams_df: DataFrame) -> DataFrame:
        """Return the code length in ``bits`` of each distinct ``gram``, including n-grams not seen in training."""
        depth, top_broadcast = self._depth, self._top
        flagged_df = self.counts.withColumn("asked", lit(False)).union(
            ngrams_df.selectExpr("gram", "0L", "true")
        )
        merged_df = flagged_df.groupBy("gram").agg(
            F.sum("n").alias("n"), bool_or("asked").alias("asked")
        )

        def compute_code_lengths(group: pa.Table) -> pa.Table:
            ngrams, counts, is_queried = (
                group[name].to_numpy() for name in ["gram", "n", "asked"]
            )
            return pa.table(
                {
                    "gram": ngrams[is_queried],
                    "bits": code_lengths(
                        ngrams, counts, is_queried, depth, top_broadcast.value
                    ),
                }
            )

        return self._by_subtree(
            materialize(merged_df), compute_code_lengths, "gram BIGINT, bits DOUBLE"
        )

    def score_common(self, docs: DataFrame) -> DataFrame:
        depth = self._depth
        by_words = self._by_words
        get_common_lengths = self._common

        def score_batch(texts: pa.Array) -> pa.StructArray:
            ngrams, offsets = _extract_ngrams(texts, depth, by_words)
            lookup_indices = get_common_lengths().index.get_indexer(ngrams)
            rare_indices, rare_offsets = where(lookup_indices < 0, offsets)
            bits = row_sums(
                np.append(get_common_lengths().to_numpy(), 0)[lookup_indices], offsets
            )
            rare_ngrams = to_list_array(ngrams[rare_indices], rare_offsets)
            return to_struct_array(
                n_grams=np.diff(offsets), gram_bits=bits, rare_grams=rare_ngrams
            )

        return with_text_results(
            docs,
            score_batch,
            "n_grams BIGINT, gram_bits DOUBLE, rare_grams ARRAY<BIGINT>",
        )

    def score_rest(self, partial_scores_df: DataFrame) -> DataFrame:
        rare_ngrams_df = partial_scores_df.select(
            "row", explode("rare_grams").alias("gram")
        )
        code_lengths_df = materialize(self.code_lengths(rare_ngrams_df))
        rare_bits_df = (
            lookup_join(rare_ngrams_df, code_lengths_df, "gram")
            .groupBy("row")
            .agg(F.sum("bits").alias("rare_bits"))
        )
        total_bits = expr("gram_bits + coalesce(rare_bits, 0)")
        score_columns = [
            (-math.log10(2) * total_bits).alias("score"),
            (total_bits / col("n_grams")).alias("bits_per_byte"),
        ]
        return partial_scores_df.join(rare_bits_df, "row", "left").select(
            "row", *score_columns
        )

    def _top_level(self) -> TreeLevel:
        depth = self._depth

        def summarize_subtrees(group: pa.Table) -> pa.Table:
            return pa.table(
                compute_depth_one_level(
                    group["gram"].to_numpy(), group["n"].to_numpy(), depth
                )._asdict()
            )

        partial_sums_df = self._by_subtree(
            self.counts,
            summarize_subtrees,
            "nodes BIGINT, zeros DOUBLE, ones DOUBLE, log_below DOUBLE",
        )
        nodes, *sums = (
            partial_sums_df.groupBy("nodes")
            .sum("zeros", "ones", "log_below")
            .toArrow()
            .columns
        )
        dense_sums = np.zeros((len(sums), _MAX_TOP_NODES))
        dense_sums[:, nodes.to_numpy()] = [column.to_numpy() for column in sums]
        return TreeLevel(np.arange(_MAX_TOP_NODES), *dense_sums)

    def _by_subtree(
        self,
        ngrams_df: DataFrame,
        compute_fn: Callable[[pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Hash whole subtrees into buckets and apply ``compute_fn`` to each, using enough buckets to keep them small."""
        subtree_key = shiftright("gram", 8 * (self._depth - 2)).bitwiseAND(0xFFFF)
        bucketed_df = ngrams_df.withColumn(
            "group",
            pmod(F.hash(subtree_key), ngrams_df.count() // _GRAMS_PER_GROUP + 1),
        )
        return (
            repartition_across_tasks(bucketed_df, "group")
            .groupBy("group")
            .applyInArrow(compute_fn, schema)
        )


def _extract_ngrams(
    texts: pa.Array, depth: int, by_words: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte and end-of-text symbol, and the offset of each text's first n-gram."""
    if by_words:
        texts = pc.binary_join(
            to_list_array(*split_words(texts, ASCII_WHITESPACE)), b" "
        )
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(
            _BOUNDARY * depth, texts.cast(pa.binary()), _BOUNDARY, b""
        )
    )
    is_full_window = np.ones(len(data), bool)
    is_full_window[offsets[1:, None] - np.arange(1, depth + 1)] = False
    ngrams = sliding_byte_windows(data)[:-1][is_full_window]
    ngrams &= LOW_BYTE_MASKS[depth + 1]
    return ngrams.view(np.int64), offsets - depth * np.arange(len(offsets))

"""Score documents with models stored as tables too large for one machine.

A text's score is a sum over its units (words or byte sequences). A bounded number of the most frequent units is
broadcast, so most of the sum is computed map-side. Only the remaining units are shuffled to join with the model table,
and because they are rare they do not cause skew. The frequency cutoff affects performance but never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, log2, monotonically_increasing_id, struct

from rollbook.scratch import materialize_with_cleanup, materialize

# Maximum number of units broadcast per model.
MAX_FREQUENT_UNITS = 1 << 19
# Training counts are pre-aggregated over slices of this many bytes before the shuffle.
COUNTING_SLICE_BYTES = 4 << 20


class ScoringModel(Protocol):
    def score_common(self, docs: DataFrame) -> DataFrame:
        """Add columns with the partial sums over each text's frequent units and a list of its remaining units."""

    def score_rest(self, df: DataFrame) -> DataFrame:
        """Compute the model's results for each ``row`` from the columns added by ``score_common``."""


def score_documents(
    docs: DataFrame, *models: ScoringModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and each model's results on the full ``text`` for every row, including duplicates.

    Other columns are ignored, and a result column replaces a ``keep`` column of the same name. Empty input gives an
    empty result.
    """

    def compute_scores() -> DataFrame:
        df = docs.select(struct(*keep).alias("kept"), "text")
        for model in models:
            df = model.score_common(df)
        df = materialize(
            df.drop("text").withColumn("row", monotonically_increasing_id())
        )
        scored = df.select("row", "kept")
        for model in models:
            scored = scored.join(model.score_rest(df), "row")
        result_cols = scored.drop("row", "kept").columns
        return scored.select(
            *[
                scored["kept"][name].alias(name)
                for name in keep
                if name not in result_cols
            ],
            *result_cols,
        )

    return materialize_with_cleanup(compute_scores)


def select_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``n``, taking the cutoff from a histogram to avoid a global sort."""
    bucket_col = floor(4 * log2("n"))
    total_rows = 0
    for bucket, num_rows in sorted(
        counts.groupBy(bucket_col).count().collect(), reverse=True
    ):
        total_rows += num_rows
        if total_rows > limit:
            return counts.where(bucket_col > bucket)
    return counts

"""Turn raw documents into training tokens: language filtering, near-deduplication, decontamination and BPE encoding.

Each stage consumes the full output of the previous one. Empty input produces empty output, and extra columns pass
through the three filters unchanged, regardless of their names.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, struct

from rollbook.llm.byte_bpe import encode_texts
from rollbook.llm.decontamination import drop_contaminated
from rollbook.llm.jaccard import drop_near_duplicates
from rollbook.llm.language import identify_languages, train_language_model
from rollbook.llm.queries import read_table
from rollbook.llm.tasks import clean_text, use_small_batches
from rollbook.scratch import materialize_with_cleanup, release
from rollbook.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language model on the labelled rows and drop texts that are null, have no letters or match no language.

    Unlabelled rows can pass the filter. If no row is labelled, every text containing a letter is kept. Duplicate rows
    get the same result.
    """
    use_small_batches(spark)
    classified_df = identify_languages(
        docs.select("text", struct("*").alias("document")), train_language_model(docs)
    )
    return classified_df.where("NOT rejected").select("document.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate cluster (five-word shingles, Jaccard similarity >= 0.8).

    Identical rows are deduplicated. Rows with no words or no ``doc_id`` belong to no cluster and are always kept.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept. Duplicate rows get the same result.
    """
    use_small_batches(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``ids``, ``n_tokens`` and the round-trip check ``decodes``.

    Null and empty texts produce no token ids. Duplicate rows are preserved.
    """
    use_small_batches(spark)
    encoded_df = encode_texts(
        docs.select("doc_id", "text"), "byte_bpe_multi_50k.tiktoken", round_trip=True
    )
    round_trip_ok = col("decoded") == clean_text().cast("binary")
    return encoded_df.select(
        "doc_id",
        "ids",
        size("ids").cast("bigint").alias("n_tokens"),
        round_trip_ok.alias("decodes"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        output_df = materialize_with_cleanup(lambda: stage(spark, docs, sf_dir))
        release(docs)
        docs = output_df
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()

"""Queries that run each operator on a full table from a dataset directory and summarise it as metrics and digests.

Intermediate files written by a query are deleted when the application exits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from rollbook.llm.byte_bpe import encode_texts
from rollbook.llm.context_tree import ContextTreeModel
from rollbook.llm.decontamination import find_contamination
from rollbook.llm.exact_copies import find_exact_duplicates, normalised_text
from rollbook.llm.jaccard import find_near_duplicate_groups
from rollbook.llm.language import identify_languages, train_language_model
from rollbook.llm.licenses import scan_licenses
from rollbook.llm.neighbours import find_nearest_neighbours
from rollbook.llm.scoring import score_documents
from rollbook.llm.sharding import assign_shards, write_shards
from rollbook.llm.token_counts import count_tokens
from rollbook.llm.token_files import read_token_files, tokenize, write_token_files
from rollbook.llm.word_model import WordModel
from rollbook.scratch import create_temp_folder

CONTEXT_TOKENS = 512
END_OF_DOCUMENT = 2
SHARDS = 16


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(read_table(spark, sf_dir, "documents"), "byte_bpe_50k.json")
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to Huffman-coded token files, then read back each document's offset and checksum."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{create_temp_folder(spark, 'tokens')}/files"
    write_token_files(
        tokenize(docs, "word_bpe_49k.json", END_OF_DOCUMENT, by_chunk=True), folder
    )
    return read_token_files(spark, folder).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of the decoded bytes."""
    encoded = encode_texts(
        read_table(spark, sf_dir, "documents"),
        "byte_bpe_multi_50k.tiktoken",
        round_trip=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "CAST(size(ids) AS BIGINT) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles and a Jaccard threshold of 0.9."""
    return find_near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), words=3, threshold=0.9
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to shards and return each one's shard and slot, plus its shard if one more were added."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{create_temp_folder(spark, 'shards')}/files"
    sharded = write_shards(docs, folder, SHARDS)
    return assign_shards(sharded, SHARDS + 1, name="grown_shard").selectExpr(
        "doc_id",
        "octet_length(coalesce(text, '')) + 1L AS size",
        "crc32(CAST(coalesce(text, '') AS BINARY)) AS text_crc32",
        "'key' AS law",
        "shard",
        "slot",
        "grown_shard",
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", _in_fold(2, folds=4)
    )
    model = train_language_model(docs.where("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses each document declares and those it only mentions, with the match locations as JSON."""
    return scan_licenses(read_table(spark, sf_dir, "documents")).selectExpr(
        "doc_id",
        "CAST(size(licenses) AS BIGINT) AS n_licenses",
        "array_join(licenses, ',') AS licenses",
        "array_join(mentioned, ',') AS mentioned",
        "array_max(matches.containment) AS best_containment",
        "to_json(matches) AS matches",
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and context tree models, trained with a fifth held out."""
    docs = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", _in_fold(1, folds=5)
    )
    train_docs = docs.where("NOT held_out")
    models = WordModel(train_docs), ContextTreeModel(train_docs, by_words=True)
    return score_documents(docs, *models, keep=["doc_id", "held_out"])


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    contamination = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.where("vec_id % 20 = 0"), k=20
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group after whitespace normalisation, and the id of the document kept."""
    docs = read_table(spark, sf_dir, "documents").withColumn(
        "text_sha256", sha2(normalised_text(), 256)
    )
    duplicate_groups = find_exact_duplicates(docs, keep=["doc_id", "text_sha256"])
    return duplicate_groups.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. A null ``doc_id`` belongs to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)

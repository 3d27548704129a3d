"""Small test corpora and helpers. All texts are synthetic, including the deliberately malformed ones."""

from __future__ import annotations

import os
import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "7",
    "It's a test.  They'll   run,\n\n\tWE'VE won't… \n",
    "naïve é ΣΑΣ İstanbul 你好世界 👩‍👩‍👧 ١٢٣",
    "a  b　 c \n d\u0085 e\x1c f\x00g",
    "one<|endoftext|>two <|endoftext|> <|startoftext|>three<|endoftext",
    "twice the same",
    "twice the same",
    "a" * 20_001,
    " " * 3_000 + "=-" * 3_000,
    "long text, with many words. " * 45_000,
]

# Fragments for generating random texts, covering the character classes that tokenizers split on.
TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　ab's,.1é́!Σ好\U0001e5d0",
    "<|endoftext|>",
    "'ll",
    "the",
    "ing",
]


def tokenizer_path(filename: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], filename)


def make_documents_df(
    spark: SparkSession, texts: list[str | None], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from the texts, with sequential ``doc_id`` values starting at 0."""
    return make_df(
        spark, "doc_id BIGINT, text STRING", list(enumerate(texts))
    ).repartition(partitions, "doc_id")


def read_table_rows(folder: Path, table_name: str = "documents") -> list[dict]:
    return pq.read_table(folder / f"{table_name}.parquet").to_pylist()


def random_words(rng: random.Random, count: int, vocabulary: int = 5_000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def whitespace_tokenize(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def connect_corpus_duckdb(folder: Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in ["documents", "benchmark"]:
        connection.read_parquet(str(folder / f"{name}.parquet")).create_view(name)
    return connection

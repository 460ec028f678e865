"""The operators of this subpackage applied to the whole tables of a folder.

Each function takes the session and the folder that holds `documents.parquet` and its neighbours.
Tokenizer files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm import (
    bpe, decontamination, language, near_duplicates, repeated_bytes, repeated_words, secret_scan, token_counts,
    token_files, toxicity, vector_search,
)
from candela.llm.texts import table


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def digest(value: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes or of a binary value."""
    return F.sha2(value.cast("binary"), 256)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    return language.identify(table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 2048."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), limit=2048)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), words=3, percent=85)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Places of passwords, keys and random strings in every document."""
    return secret_scan.find_secrets(table(spark, folder, "documents"))


def document_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    coded = bpe.encode_and_decode(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))
    return coded.select("doc_id", "n_tokens", digest(F.col("ids")).alias("ids_sha256"),
                        digest(F.col("decoded")).alias("decoded_sha256"))


def documents_without_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 words that stand elsewhere too."""
    left = repeated_words.remove_repeated_words(table(spark, folder, "documents"), window=35)
    return left.select("doc_id", "n_words", "n_removed", digest(F.col("text")).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best neighbours of every fiftieth embedding by inner product."""
    return vector_search.nearest(table(spark, folder, "embeddings"), k=5, every=50)


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that start earlier in the corpus."""
    left = repeated_bytes.remove_repeated_bytes(table(spark, folder, "documents"), length=100)
    return left.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
                       digest(F.col("left")).alias("kept_sha256"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the ids of all documents to seekable token files and reports what is in them."""
    files = token_files.write_token_files(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(files)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in a ten-word run of a benchmark item."""
    found = decontamination.decontaminate(table(spark, folder, "documents"), table(spark, folder, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        digest(F.array_join("items", ",")).alias("items_sha256"), "contaminated")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, learned from the labelled ones that are not held out."""
    return toxicity.score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))

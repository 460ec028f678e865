"""Prepares a folder's documents for language-model training, stage by stage.

Each stage takes the session, the documents that the stage before has kept, and the folder of the
tables. A doc_id may be null or stand in several rows; every row counts as a document. `run` writes every stage's result to the shared folder and reads it for the next one, so a
lost executor costs no more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm import bpe, decontamination, language, near_duplicates, secret_scan
from candela.llm.queries import tokenizer
from candela.llm.texts import kept, table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without a text in any language.

    If there is nothing to learn languages from, all texts with a letter stay.
    """
    # The text goes to the Python workers once, beside all other columns.
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("row")
    found = language.identify(docs.select(others, "doc_id", "text", "lang"), carried=("row", "text"))
    return (found.where(f"lang_pred <> '{language.UNKNOWN}' OR ambiguous")
            .select(*["text" if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group that shares 80 % of its five-word shingles: that of least doc_id."""
    # Written out, so that each row has the same place whenever it is read.
    placed = kept(docs.select(F.monotonically_increasing_id().alias("place"), F.struct(*docs.columns).alias("row")),
                  "placed-documents")
    groups = near_duplicates.near_duplicates(placed.select(F.col("place").alias("doc_id"), "row.text"), words=5, percent=80)
    first = (groups.select(F.col("doc_id").alias("place"), "component_id")
             .join(placed.select("place", "row.doc_id"), "place").groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "place")).alias("first")))
    return placed.join(first.select("first.place"), "place", "left_semi").select("row.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    # The text alone decides, so its digest serves as the key.
    digest = F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary")))
    rows = docs.select(digest.alias("doc_id"), "text", F.struct(*docs.columns).alias("row"))
    found = decontamination.decontaminate(rows, table(spark, folder, "benchmark"))
    return rows.join(found.where("contaminated").select("doc_id").distinct(), "doc_id", "left_anti").select("row.*")


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces secrets in the texts by a mark and counts the characters anew."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of the texts, and the texts that these ids decode to."""
    return bpe.encode_and_decode(docs, tokenizer("byte_bpe_50k.json"), memory=150_000)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark passages", without_benchmarks),
    ("secrets", without_secrets),
    ("encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The encoded documents that are left after all stages."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

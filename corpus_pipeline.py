"""Prepare a corpus for training: language filter, exact and near de-duplication, repeated passages, packing.

Each stage takes (spark, docs, data folder) and works on all that the stage
before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_spark.llm.exact_dedup import without_copies
from ledger_spark.llm.frames import share_package, small_batches
from ledger_spark.llm.language_id import UNKNOWN, fit_languages, language_of
from ledger_spark.llm.ngram_join import ngram_components
from ledger_spark.llm.packing import pack_documents
from ledger_spark.llm.repeated_text import cut_repeats
from ledger_spark.session import run_dir


def in_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text in a script of the labelled languages: empty ones, digits and symbols, other scripts."""
    small_batches(spark)
    found = language_of(F.col("text"), fit_languages(docs))
    return docs.where((found["lang_pred"] != UNKNOWN) & (found["known"] >= 0.5))


def one_of_equal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that differs in white space at most."""
    return without_copies(docs)


def one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group linked by four fifths of their five-word sequences."""
    small_batches(spark)
    groups = ngram_components(docs, words=5, percent=80)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 100 bytes or more that occur earlier, and drop documents of which nothing is left."""
    small_batches(spark)
    whole = docs.select("doc_id", "text", F.struct(*docs.columns).dropFields("text").alias("others"))
    left = cut_repeats(whole, whole_characters=True, carry=["others"]).withColumn("text", F.col("kept").cast("string"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return left.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(
        *[new.get(c, F.col("others")[c]).alias(c) for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in training sequences of 4096 tokens."""
    small_batches(spark)
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", in_known_language),
    ("exact copies", one_of_equal),
    ("near copies", one_of_similar),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written to the shared folder and read again."""
    work = run_dir(spark, "corpus")
    docs = share_package(spark).read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

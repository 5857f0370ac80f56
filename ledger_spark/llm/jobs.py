"""The corpus operators applied to the tables of a data folder; each job takes (spark, data folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_spark.llm.byte_bpe import round_trip
from ledger_spark.llm.exact_dedup import exact_copies
from ledger_spark.llm.filter_audit import audit_filters
from ledger_spark.llm.frames import share_package, stored
from ledger_spark.llm.language_id import fit_languages, identify_language
from ledger_spark.llm.line_cleaning import clean_lines
from ledger_spark.llm.ngram_join import ngram_components
from ledger_spark.llm.packing import pack_pieces, token_pieces
from ledger_spark.llm.ranked_search import search
from ledger_spark.llm.repeated_text import cut_repeats
from ledger_spark.llm.sharding import assign_shards
from ledger_spark.llm.url_filter import filter_urls
from ledger_spark.llm.vector_dedup import near_vectors

URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return share_package(spark).read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; ``held_out`` marks the rest."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    return identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    return ngram_components(_table(spark, folder, "documents"), words=3, percent=90)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which row of each group of equal documents stays."""
    return exact_copies(_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and checksum of every document's byte-level tokens, and a checksum of the text decoded from them."""
    tokens = round_trip(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))
    joined = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(joined, 256).alias("ids_sha256"),
                         F.sha2("text", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in training sequences of 4096 tokens, with a checksum of its tokens."""
    pieces = token_pieces(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))
    return pack_pieces(stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that occur earlier."""
    cut = cut_repeats(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nearly equal embeddings of one label."""
    return near_vectors(_table(spark, folder, "embeddings"))


def is_junk_page(html: Column) -> Column:
    """Whether a page's visible text is mostly symbols or capitals; NULL for pages with little text."""
    def judge(text: Column) -> Column:
        symbols = F.length(text) - F.length(F.translate(text, "#$%*|<>{}", ""))
        capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
        return F.when(F.length(text) >= 200, (20 * symbols > F.length(text)) | (2 * capitals > F.length(text)))

    visible = F.regexp_replace(html, r"(?s)<(?:script|style)\b.*?</|<[^>]*>|&[a-z]+;|\s+", "")
    return F.transform(F.array(visible), judge)[0]  # as an array's element the text is worked out once


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl each page, by host rules and path templates learned from what the pages hold."""
    return filter_urls(_table(spark, folder, "pages"), URL_RULES, bad=is_junk_page(F.col("html")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document among 24 shards, and its shard among 25."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(docs, "doc_id", 24).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def texts_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five usual text filters remove, per language and for every order of them.

    A: under 100 words. B: under four fifths of the words are distinct. C: over a
    tenth of the characters are A-Z. D: one of ``#$%&*|``. E: repeats an earlier text.
    """
    def words(text: Column) -> Column:
        return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")

    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    checks = {
        "A": lambda text: F.size(words(text)) < 100,
        "B": lambda text: 100 * F.size(F.array_distinct(words(text))) < 80 * F.size(words(text)),
        "C": lambda text: 100 * (F.octet_length(text) - F.octet_length(F.translate(text, capitals, ""))) > 10 * F.length(text),
        "D": lambda text: text.rlike(r"[#$%&*|]"),
    }
    return audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"), checks, repeats="E")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Basic measures of every document, and whether it stays after faulty lines are cut."""
    return clean_lines(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")

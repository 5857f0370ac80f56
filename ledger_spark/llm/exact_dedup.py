"""Exact de-duplication of texts with a heavy-hitter split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledger_spark.llm.frames import stored


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with each run of ASCII white space replaced by one space (NULL: empty), in hex."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = 0.001) -> DataFrame:
    """Say for every row of ``docs`` which row of its group of equal texts stays.

    A Misra-Gries summary of all digests finds every text that makes up more
    than ``support`` of the rows. At most 1 / ``support`` digests come out, so
    the exact size and winner of their groups are broadcast and their rows
    resolved without a shuffle. All other digests are shuffled; none of their
    groups is larger than ``support`` of the rows.

    Returns one row per input row: ``id_col``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` (of the text with white space normalised). The
    row with the smallest id stays, NULL ids last; of repeated rows with that
    id, one. NULL and empty texts are equal.
    """
    rows = stored(docs.select(F.col(id_col).alias("id"), F.unhex(text_digest(F.col(text_col))).alias("digest"),
                              F.monotonically_increasing_id().alias("row")))
    # The summary compares binary values by identity, hence text.
    summary = rows.select(F.hex("digest").alias("hex")).stat.freqItems(["hex"], support)
    frequent = summary.select(F.explode("hex_freqItems").alias("hex")).select(F.unhex("hex").alias("digest"))
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "row")
    winners = stored(rows.join(F.broadcast(frequent), "digest").groupBy("digest")
                     .agg(F.min(place).alias("winner"), F.count("*").alias("group_size")))
    common = rows.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    rare = (rows.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
            .withColumn("winner", F.min(place).over(group)).withColumn("group_size", F.count("*").over(group)))
    return common.unionByName(rare).select(
        F.col("id").alias(id_col), F.col("winner.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("winner.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept."""
    kept = exact_copies(docs, id_col, text_col).where("kept").select(
        F.col("text_sha256").alias("__digest"), F.col("keep_id").alias("__keep_id"))
    marked = docs.withColumn("__digest", text_digest(F.col(text_col)))
    same = (marked["__digest"] == kept["__digest"]) & marked[id_col].eqNullSafe(kept["__keep_id"])
    return marked.join(kept, same, "left_semi").dropDuplicates(["__digest"]).select(*docs.columns)

"""Exact overview figures for any span of years, from a small summary kept per year.

A year's summary holds its totals and its distinct names. A name counts once in a span, in
its first year there, so spans follow from how long each name was absent before; fact rows are read
once, when their year is summarised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledger_spark.sources import sinks

NAMES = {"org_name_raw": "unique_orgs", "WorkSheetName": "unique_worksheets", "MainCode": "unique_maincodes",
         "SubCode": "unique_subcodes"}
TOTALS = ["total_records", "non_null_amounts", "total_amount"]


def summarise_years(fact: DataFrame, tables: str) -> tuple[DataFrame, DataFrame]:
    """Summarise the years of ``fact``, in place of earlier summaries of them, and return those of all years.

    Returns the totals (one row per year) and the distinct names (fy, kind, name) kept in the folder ``tables``.
    """
    totals = fact.groupBy("fy").agg(F.count("*").alias("total_records"), F.count("amount").alias("non_null_amounts"),
                                    F.sum("amount").cast("decimal(38,6)").alias("total_amount"))
    # One column after the other would read the fact once each; distinct combinations are few and read it once.
    kinds = F.explode(F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("name")) for c in NAMES]))
    names = fact.select("fy", *NAMES).distinct().select("fy", kinds.alias("n")).select("fy", "n.*").where("name IS NOT NULL").distinct()
    totals = sinks.replace_parts(totals, tables, "year_totals", totals, ["fy"])
    years = totals.select("fy").join(fact.select("fy").distinct(), "fy", "left_semi")
    return totals, sinks.replace_parts(names, tables, "year_names", years, ["fy"])


def overview_by_span(totals: DataFrame, names: DataFrame) -> DataFrame:
    """One row per pair of years first_fy <= last_fy with distinct names and totals of all years between them."""
    years = totals.select("fy", F.row_number().over(Window.orderBy("fy")).alias("at"), F.count("*").over(Window.partitionBy()).alias("n"))
    order = Window.partitionBy("kind", "name").orderBy("at")
    seen = names.join(years, "fy").withColumn("before", F.lag("at", 1, 0).over(order)).groupBy("before", "at", "n").agg(
        *[F.count(F.when(F.col("kind") == c, 1)).alias(out) for c, out in NAMES.items()])
    whole = totals.join(years, "fy").withColumn("before", F.lit(0))

    def spans(rows: DataFrame, measures: list[Column]) -> DataFrame:
        """Sums over all spans that begin after the year ``before`` and hold the year ``at``."""
        return (rows.withColumn("first", F.explode(F.sequence(F.col("before") + 1, "at")))
                .withColumn("last", F.explode(F.sequence("at", "n"))).groupBy("first", "last").agg(*measures))

    out = spans(whole, [F.sum(c).alias(c) for c in TOTALS]).join(
        spans(seen, [F.sum(c).alias(c) for c in NAMES.values()]), ["first", "last"], "left")
    return (out.join(years.select(F.col("at").alias("first"), F.col("fy").alias("first_fy")), "first")
            .join(years.select(F.col("at").alias("last"), F.col("fy").alias("last_fy")), "last")
            .select("first_fy", "last_fy", *[F.coalesce(c, F.lit(0)).alias(c) for c in NAMES.values()],
                    "total_records", "non_null_amounts", F.col("total_amount").cast("decimal(38,6)").alias("total_amount")))

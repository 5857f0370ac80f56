"""Spend themes: find codes by label keywords or sheet, then total the fact's
amounts on those codes.

Theme code sets come from the code list and are small (hundreds of codes), so
the fact is reduced with a semi join (broadcast by the planner while the set is
under the broadcast threshold) before it meets the code list.
The code-list join is on (SubCode, fy) only, as the standard reports do: a
code listed on two sheets in a year counts its fact rows twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_spark import config
from ledger_spark.functions.themes import theme_predicate

CODE_TRIPLE = ["SubCode", "subcode_label", "WorkSheetName"]


def search_codes(codes: DataFrame, theme) -> DataFrame:
    """Distinct (SubCode, subcode_label, WorkSheetName) of code-list rows matching ``theme``."""
    return codes.filter(theme_predicate(theme)).select(*CODE_TRIPLE).distinct()


def discover_codes(codes: DataFrame, theme, k: int | None = None) -> DataFrame:
    """Matching code triples with ``years_present`` = distinct years of their rows.

    With ``k``, only the first ``k`` by sheet, code and label (NULL first).
    """
    out = (
        codes.filter(theme_predicate(theme))
        .groupBy(*CODE_TRIPLE)
        .agg(F.countDistinct("fy").alias("years_present"))
    )
    if k is not None:
        out = out.orderBy(F.asc_nulls_first("WorkSheetName"), F.asc_nulls_first("SubCode"),
                          F.asc_nulls_first("subcode_label")).limit(k)
    return out


def theme_code_set(matches: DataFrame) -> DataFrame:
    """Distinct non-null SubCode values of a search or discover result."""
    return matches.select("SubCode").filter(F.col("SubCode").isNotNull()).distinct()


def _spend_measures(count_name: str):
    return [
        F.count(F.lit(1)).alias(count_name),
        F.countDistinct("org_name_raw").alias("num_orgs"),
        F.sum("amount").cast("decimal(38,6)").alias("total_amount"),
        F.avg("amount").cast("double").alias("avg_amount"),
    ]


def _labels(codes: DataFrame, with_sheet: bool = False) -> DataFrame:
    cols = ["SubCode", "fy", "subcode_label"] + (["WorkSheetName"] if with_sheet else [])
    return codes.select(*cols)


def theme_snapshot(fact: DataFrame, codes: DataFrame, code_set: DataFrame,
                   fy: str = config.LATEST_FY) -> DataFrame:
    """One year's spend on theme codes per code, label and the fact's sheet.

    Fact rows of ``fy`` whose code is in ``code_set``, left joined to the code
    list on (SubCode, fy).
    """
    f = fact.filter(F.col("fy") == fy).join(code_set, "SubCode", "left_semi")
    j = f.join(_labels(codes), ["SubCode", "fy"], "left")
    return j.groupBy(*CODE_TRIPLE).agg(*_spend_measures("num_records")).select(
        *CODE_TRIPLE, "num_records", "num_orgs", "total_amount", "avg_amount"
    )


def worksheet_snapshot(fact: DataFrame, codes: DataFrame, sheet: str = config.INTANGIBLES_SHEET,
                       fy: str = config.LATEST_FY, k: int = 20) -> DataFrame:
    """The ``k`` codes of one fact sheet and year with the largest totals."""
    f = fact.filter((F.col("fy") == fy) & (F.col("WorkSheetName") == sheet))
    j = f.join(_labels(codes), ["SubCode", "fy"], "left")
    return (
        j.groupBy("SubCode", "subcode_label").agg(*_spend_measures("num_records"))
        .select("SubCode", "subcode_label", "num_records", "num_orgs", "total_amount", "avg_amount")
        .orderBy(F.desc_nulls_last("total_amount"), F.asc_nulls_first("SubCode"),
                 F.asc_nulls_first("subcode_label"))
        .limit(k)
    )


def theme_spend(fact: DataFrame, codes: DataFrame, code_set: DataFrame) -> DataFrame:
    """All years' spend on theme codes per year, sector, label and code-list sheet.

    A code that matches in any year is taken in every year; the inner join on
    (SubCode, fy) drops years without code-list rows.
    """
    f = fact.drop("WorkSheetName").join(code_set, "SubCode", "left_semi")
    j = f.join(_labels(codes, with_sheet=True), ["SubCode", "fy"])
    keys = ["fy", "sector", "subcode_label", "WorkSheetName"]
    return j.groupBy(*keys).agg(*_spend_measures("record_count")).select(
        *keys, "record_count", "total_amount", "avg_amount", "num_orgs"
    )


def worksheet_spend(fact: DataFrame, codes: DataFrame, sheet: str = config.INTANGIBLES_SHEET) -> DataFrame:
    """All years of one fact sheet, inner joined on (SubCode, fy), per year,
    sector, label and code."""
    f = fact.filter(F.col("WorkSheetName") == sheet)
    j = f.join(_labels(codes), ["SubCode", "fy"])
    keys = ["fy", "sector", "subcode_label", "SubCode"]
    return j.groupBy(*keys).agg(*_spend_measures("record_count")).select(
        *keys, "record_count", "total_amount", "avg_amount", "num_orgs"
    )


def spend_by_year(detail: DataFrame, name: str) -> DataFrame:
    """Yearly totals of a spend detail: ``name`` = sum of total_amount (0 if all NULL)."""
    return detail.groupBy("fy").agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(38,6)").alias(name),
        F.sum("record_count").cast("long").alias("record_count"),
    )


def spend_by_sector(detail: DataFrame) -> DataFrame:
    """Per (fy, sector): sum of total_amount, 0 when all are NULL."""
    return detail.groupBy("fy", "sector").agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(38,6)").alias("total_amount")
    )


def theme_summary(it_by_year: DataFrame, intangibles_by_year: DataFrame,
                  consultancy_by_year: DataFrame, scale: int = 1) -> DataFrame:
    """One row per year of the intangibles totals with IT, intangibles and
    consultancy amounts; a missing year gives 0.

    Amounts are divided by ``scale`` (1_000_000 for a report in millions);
    the default keeps them in units, as they are stored.
    """
    zero = F.lit(0).cast("decimal(38,6)")

    def amount(c: str):
        v = F.coalesce(c, zero)
        return v if scale == 1 else (v / F.lit(scale)).cast("decimal(38,6)")

    return (
        intangibles_by_year.select("fy", "total_intangibles_value")
        .join(it_by_year.select("fy", "total_it_spend"), "fy", "left")
        .join(consultancy_by_year.select("fy", "total_consultancy_spend"), "fy", "left")
        .select(
            "fy",
            amount("total_it_spend").alias("it_spend"),
            amount("total_intangibles_value").alias("intangibles_value"),
            amount("total_consultancy_spend").alias("consultancy_spend"),
        )
    )


def yearly_theme_totals(fact: DataFrame, codes: DataFrame, code_sets: dict[str, DataFrame],
                        sheets: dict[str, str]) -> DataFrame:
    """Yearly totals (theme, fy, total_amount, record_count) of several themes from one scan of the fact.

    ``code_sets`` names themes given by their codes, ``sheets`` those given by a
    fact sheet. Equal to ``spend_by_year`` of each theme's ``theme_spend`` or
    ``worksheet_spend``: the fact is summed per code first, and each code-list
    row matching (SubCode, fy) then repeats its code's sum, as a row-level join
    repeats the fact rows.
    """
    totals = fact.groupBy("fy", "SubCode", "WorkSheetName").agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n"))
    listed = codes.groupBy("SubCode", "fy").agg(F.count(F.lit(1)).alias("matches"))
    named = [c.select("SubCode", F.lit(name).alias("theme")) for name, c in code_sets.items()]
    by_code = reduce(DataFrame.unionByName, named).groupBy("SubCode").agg(F.collect_set("theme").alias("themes"))
    by_sheet = [F.when(F.col("WorkSheetName") == sheet, F.lit(name)) for name, sheet in sheets.items()]
    themes = F.array_compact(F.concat(F.coalesce("themes", F.array().cast("array<string>")),
                                      F.array(*by_sheet).cast("array<string>")))
    rows = totals.join(listed, ["SubCode", "fy"]).join(by_code, "SubCode", "left").withColumn("theme", F.explode(themes))
    return rows.groupBy("theme", "fy").agg(
        F.coalesce(F.sum(F.col("amount") * F.col("matches")), F.lit(0)).cast("decimal(38,6)").alias("total_amount"),
        F.sum(F.col("n") * F.col("matches")).alias("record_count"),
    )

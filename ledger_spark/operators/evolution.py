"""Analytics of the dimensions: the provider register, the yearly code list and
the curated line catalogue, including how the code list changes between years.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledger_spark import config
from ledger_spark.functions.text import strip
from ledger_spark.operators.coverage import with_worksheet_key
from ledger_spark.session import stored


def _pct_of_all(c: str) -> Column:
    return 100.0 * F.col(c) / F.sum(c).over(Window.partitionBy())


def provider_sector_share(providers: DataFrame) -> DataFrame:
    """Register rows per sector (spelling variants count separately) and their share."""
    return (
        providers.groupBy("sector").agg(F.count(F.lit(1)).alias("providers"))
        .withColumn("pct", _pct_of_all("providers"))
    )


def provider_span(providers: DataFrame, first: str = config.FIRST_FY, last: str = config.LAST_FY) -> DataFrame:
    """Earliest first year, latest last year, and rows whose endpoints are exactly
    ``first`` and ``last`` (only endpoints are tested)."""
    return providers.agg(
        F.min("first_fy_seen").alias("earliest_fy"),
        F.max("last_fy_seen").alias("latest_fy"),
        F.count_if((F.col("first_fy_seen") == first) & (F.col("last_fy_seen") == last)).alias("spans_full_range"),
    )


def top_providers(providers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` register rows with the most recorded fact rows."""
    return (
        providers.orderBy(F.desc_nulls_last("rows"), F.asc_nulls_first("sector"),
                          F.asc_nulls_first("org_name_raw"))
        .limit(k)
        .select("sector", "org_name_raw", "org_name_canonical", "rows", "first_fy_seen", "last_fy_seen")
    )


def provider_entry_exit(providers: DataFrame) -> DataFrame:
    """Per year: register rows first seen (entered) and last seen (exited) in it."""
    ends = providers.select(
        F.explode(F.array(
            F.struct(F.col("first_fy_seen").alias("fy"), F.lit(1).alias("e"), F.lit(0).alias("x")),
            F.struct(F.col("last_fy_seen").alias("fy"), F.lit(0).alias("e"), F.lit(1).alias("x")),
        )).alias("p")
    ).select("p.*")
    return ends.filter(F.col("fy").isNotNull()).groupBy("fy").agg(
        F.sum("e").cast("long").alias("entered"), F.sum("x").cast("long").alias("exited")
    )


def worksheet_code_counts(codes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` code-list sheets with the most rows over all years."""
    return (
        codes.groupBy("WorkSheetName").agg(F.count(F.lit(1)).alias("n_rows"))
        .orderBy(F.desc("n_rows"), F.asc_nulls_first("WorkSheetName"))
        .limit(k)
    )


def codes_per_year(codes: DataFrame) -> DataFrame:
    """Distinct codes per code-list year."""
    return codes.groupBy("fy").agg(F.countDistinct("SubCode").alias("n_codes"))


def line_profile(lines: DataFrame) -> DataFrame:
    """One row: lines, distinct table numbers, main codes and codes, and the
    number and share of lines with a first category."""
    return lines.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.countDistinct("TableID").alias("distinct_tables"),
        F.countDistinct("MainCode").alias("distinct_maincodes"),
        F.countDistinct("SubCode").alias("distinct_subcodes"),
        F.count("category_1").alias("categorised_lines"),
    ).withColumn(
        "pct_categorised",
        F.when(F.col("total_lines") > 0, 100.0 * F.col("categorised_lines") / F.col("total_lines")),
    )


def lines_by_table(lines: DataFrame) -> DataFrame:
    """Lines per non-null table number and their share of all lines."""
    return (
        lines.groupBy("TableID").agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("pct", _pct_of_all("lines"))
        .filter(F.col("TableID").isNotNull())
    )


def _code_years(codes: DataFrame) -> DataFrame:
    return codes.filter(F.col("fy").isNotNull() & F.col("SubCode").isNotNull()).select("fy", "SubCode").distinct()


def code_evolution(codes: DataFrame) -> DataFrame:
    """Per listed year: codes present, new against the previous listed year, and removed.

    Years are numbered in text order; a code is kept when it was also listed in
    the year numbered just before. new = total - kept, removed = previous total
    - kept. A code that leaves and returns is new again.
    """
    pairs = _code_years(codes)
    years = pairs.select("fy").distinct().withColumn(
        "idx", F.row_number().over(Window.orderBy("fy"))
    )
    indexed = pairs.join(years, "fy")
    prev = F.lag("idx").over(Window.partitionBy("SubCode").orderBy("idx"))
    kept = indexed.withColumn("kept", (prev == F.col("idx") - 1))
    per_year = kept.groupBy("fy", "idx").agg(
        F.count(F.lit(1)).alias("total_codes"),
        F.count_if(F.coalesce("kept", F.lit(False))).alias("kept"),
    )
    w = Window.orderBy("idx")
    return per_year.select(
        "fy", "total_codes",
        (F.col("total_codes") - F.col("kept")).alias("new_codes"),
        F.coalesce(F.lag("total_codes").over(w) - F.col("kept"), F.lit(0)).alias("removed_codes"),
    )


def code_years_present(codes: DataFrame) -> DataFrame:
    """Per non-null code: the number of distinct years it is listed."""
    return (
        codes.filter(F.col("SubCode").isNotNull())
        .groupBy("SubCode").agg(F.countDistinct("fy").alias("years_present"))
    )


def code_stability(codes: DataFrame) -> DataFrame:
    """Histogram: how many codes are listed in 1, 2, ... years."""
    return code_years_present(codes).groupBy("years_present").agg(F.count(F.lit(1)).alias("n_codes"))


def code_history(codes: DataFrame) -> DataFrame:
    """Per code: its listed years, first non-null label and first sheet (rows
    ordered by year then sheet), and the number of years."""
    order = F.struct("fy", "WorkSheetName")
    return (
        codes.filter(F.col("SubCode").isNotNull())
        .groupBy("SubCode")
        .agg(
            F.array_join(F.array_sort(F.collect_set("fy")), ", ").alias("financial_years"),
            F.min_by("subcode_label", F.when(F.col("subcode_label").isNotNull(), order)).alias("label"),
            F.min(order).getField("WorkSheetName").alias("primary_worksheet"),
            F.countDistinct("fy").alias("num_years"),
        )
    )


def metadata_summary(providers: DataFrame, codes: DataFrame, lines: DataFrame) -> DataFrame:
    """One row: providers, codes, lines, years, sheets, and stable and volatile codes.

    Each figure is a scalar subquery over its own table, so nothing is joined.
    """
    n_years = codes.agg(F.countDistinct("fy").alias("v")).scalar()
    per_code = code_years_present(codes)
    base = codes.agg(
        F.countDistinct("SubCode").alias("total_subcodes"),
        F.countDistinct("fy").alias("financial_years"),
        F.countDistinct("WorkSheetName").alias("worksheets"),
    )
    return base.select(
        providers.agg(F.count(F.lit(1))).scalar().alias("total_providers"),
        "total_subcodes",
        lines.agg(F.count(F.lit(1))).scalar().alias("total_lines"),
        "financial_years",
        "worksheets",
        per_code.agg(F.count_if(F.col("years_present") == n_years)).scalar().alias("stable_subcodes"),
        per_code.agg(F.count_if(F.col("years_present") == 1)).scalar().alias("volatile_subcodes"),
    )


def provider_name_variants(fact: DataFrame, providers: DataFrame) -> DataFrame:
    """Per provider id: the spellings and sectors it is reported under in the fact.

    Columns: provider_id, n_spellings, spellings and sectors (sorted), first and
    last year seen, rows. The fact is reduced to one row per spelling first, so
    the register join and the per-provider lists stay small.
    """
    keys = ["sector", "org_name_raw"]
    seed = fact.groupBy(*keys).agg(
        F.min("fy").alias("first_fy_seen"), F.max("fy").alias("last_fy_seen"),
        F.count(F.lit(1)).alias("rows"))
    reg = providers.filter(F.col("provider_id").isNotNull()).select(*keys, "provider_id").distinct()
    return (
        seed.join(reg, keys)
        .groupBy("provider_id")
        .agg(
            F.countDistinct("org_name_raw").alias("n_spellings"),
            F.array_sort(F.collect_set("org_name_raw")).alias("spellings"),
            F.array_sort(F.collect_set("sector")).alias("sectors"),
            F.min("first_fy_seen").alias("first_fy_seen"),
            F.max("last_fy_seen").alias("last_fy_seen"),
            F.sum("rows").cast("long").alias("rows"),
        )
    )


def provider_spend_by_year(fact: DataFrame, providers: DataFrame) -> DataFrame:
    """Per registered provider and year: rows, signed and absolute amounts, spellings.

    The fact is first reduced to one row per (sector, spelling, year), so the
    register join and the regrouping by provider see thousands of rows. A
    register key listed twice counts once; a spelling registered under two
    provider ids counts under both. Rows of unregistered spellings are left out
    (see ``unregistered_organisations``).
    """
    keys = ["sector", "org_name_raw"]
    seed = fact.groupBy(*keys, "fy").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("amount").alias("total"),
        F.sum(F.abs("amount")).alias("abs_total"),
    )
    reg = providers.filter(F.col("provider_id").isNotNull()).select(*keys, "provider_id").distinct()
    return (
        seed.join(reg, keys)
        .groupBy("provider_id", "fy")
        .agg(
            F.sum("rows").cast("long").alias("rows"),
            F.sum("total").cast("decimal(38,6)").alias("total_amount"),
            F.coalesce(F.sum("abs_total"), F.lit(0)).cast("decimal(38,6)").alias("abs_amount"),
            F.countDistinct("org_name_raw").alias("n_spellings"),
        )
    )


def code_label_changes(codes: DataFrame) -> DataFrame:
    """Codes whose labels differ from those of the code's previous listed year.

    Per (SubCode, fy) the labels are the sorted distinct labels over all
    sheets, stripped of surrounding white space, blanks and NULLs left out, so
    re-padding a label is not a change. Each year is compared with the latest
    earlier year listing the same code; one row per year whose labels differ:
    SubCode, fy, prev_fy, labels, prev_labels. The window per code spans at
    most one row per year.
    """
    label = strip("subcode_label")
    per = (
        codes.filter(F.col("SubCode").isNotNull() & F.col("fy").isNotNull())
        .groupBy("SubCode", "fy")
        .agg(F.array_sort(F.collect_set(F.when(label != "", label))).alias("labels"))
    )
    w = Window.partitionBy("SubCode").orderBy("fy")
    return (
        per.select("SubCode", "fy", F.lag("fy").over(w).alias("prev_fy"), "labels",
                   F.lag("labels").over(w).alias("prev_labels"))
        .filter(F.col("prev_fy").isNotNull() & (F.col("labels") != F.col("prev_labels")))
    )


def restated_amounts(fact: DataFrame, providers: DataFrame) -> DataFrame:
    """Lines whose prior-year amount in one year's accounts differs from the amount reported the year before.

    A main code with CY holds a year's own figure, one with PY that of the year
    before; rows with neither or both are left out. Organisations are followed by
    their provider id where the register gives exactly one, else by name, and
    across sectors. One row per year and line with both figures.
    """
    ids = providers.groupBy("sector", "org_name_raw").agg(F.collect_set("provider_id").alias("ids")).where(F.size("ids") == 1)
    line = ["provider", "ws_key", "TableID", "MainCode", "SubCode"]
    own, prior = F.col("MainCode").contains("CY"), F.col("MainCode").contains("PY")
    # Sums come first, so the register is joined to one row per organisation and line. They are grouped by the year's
    # text as well: a maximum of texts would make every task sort its rows, while sums alone are hashed.
    sums = (with_worksheet_key(fact.where(own != prior)).withColumn("prior", prior)
            .withColumn("MainCode", F.replace("MainCode", F.lit("PY"), F.lit("CY")))
            .withColumn("year", F.substring("fy", 1, 4).cast("int") - F.col("prior").cast("int"))
            .groupBy("sector", "org_name_raw", "ws_key", "TableID", "MainCode", "SubCode", "year", "prior", "fy")
            .agg(F.sum("amount").alias("amount")))
    named = sums.join(ids, ["sector", "org_name_raw"], "left").withColumn("provider", F.coalesce(F.col("ids")[0], "org_name_raw"))
    amount = F.col("amount").cast("decimal(38,6)")
    both = named.groupBy("year", *line).agg(
        F.max(F.when(F.col("prior"), F.col("fy"))).alias("fy"), F.sum(F.when(~F.col("prior"), amount)).alias("reported_amount"),
        F.sum(F.when(F.col("prior"), amount)).alias("restated_amount"))
    return both.where("reported_amount != restated_amount").select(
        "fy", *line, *[F.col(c).cast("decimal(38,6)").alias(c) for c in ("reported_amount", "restated_amount")],
        (F.col("restated_amount") - F.col("reported_amount")).cast("decimal(38,6)").alias("change"))


def renumbered_codes(fact: DataFrame, codes: DataFrame) -> DataFrame:
    """Codes that only changed their number between two listed years, matched one to one.

    A code that left the list can pair with one that joined it if they share a label, but for
    case and white space. The pair whose absolute amounts differ least is
    accepted first (ties: least old, then least new code), and rivals with either code
    drop out. A pair that comes first for both of its codes is safe to accept at once, so each round
    accepts many.
    """
    label = F.lower(F.regexp_replace(strip("subcode_label"), r"\s+", " "))
    listed = codes.select("fy", F.col("SubCode").alias("code"), label.alias("label")).distinct()
    years = listed.select("fy").distinct().withColumn("previous_fy", F.lag("fy").over(Window.orderBy("fy")))
    before = listed.withColumnRenamed("fy", "previous_fy").join(years, "previous_fy")
    after = listed.join(years.where("previous_fy IS NOT NULL"), "fy")
    removed = before.join(listed.select("fy", "code"), ["fy", "code"], "left_anti").where("label != ''")
    new = after.join(before.select("fy", "code"), ["fy", "code"], "left_anti").where("label != ''")
    amounts = fact.groupBy(F.col("fy").alias("year"), F.col("SubCode").alias("amount_code")).agg(F.sum(F.abs("amount")).alias("amount"))

    def with_amount(rows: DataFrame, year: str, code: str) -> DataFrame:
        found = rows.join(amounts, (rows[year] == amounts["year"]) & (rows["code"] == amounts["amount_code"]), "left")
        return found.select("fy", "label", F.col("code").alias(f"{code}_code"),
                            F.coalesce("amount", F.lit(0)).cast("decimal(38,6)").alias(f"{code}_amount"))

    pairs = (with_amount(removed, "previous_fy", "old").join(with_amount(new, "fy", "new"), ["fy", "label"]).drop("label").distinct()
             .withColumn("gap", F.abs(F.col("old_amount") - F.col("new_amount")).cast("decimal(38,6)")))
    rank = F.struct("gap", "old_code", "new_code")
    open_, accepted = stored(pairs, "code_pairs"), None
    while accepted is None or not open_.isEmpty():
        first = [rank == F.min(rank).over(Window.partitionBy("fy", code)) for code in ("old_code", "new_code")]
        now = stored(open_.withColumn("first", first[0] & first[1]).where("first").drop("first"), "accepted_pairs")
        accepted = now if accepted is None else accepted.unionByName(now)
        open_ = stored(open_.join(now.select("fy", "old_code"), ["fy", "old_code"], "left_anti")
                       .join(now.select("fy", "new_code"), ["fy", "new_code"], "left_anti"), "code_pairs")
    return accepted.select("fy", "old_code", "new_code", "old_amount", "new_amount", "gap")

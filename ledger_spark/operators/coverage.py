"""Enrichment of the fact with provider and code dimensions, and mapping coverage.

The dimensions (provider register, code list) hold one row per organisation
spelling or per year, sheet and code: thousands of rows against millions or
billions of fact rows. The joins carry no hints: Spark broadcasts a side whose
size is under the broadcast threshold (checked from statistics when planning
and again from the real size at run time), so the fact is joined inside its
scan stage and only partial aggregates are shuffled. A dimension that outgrows
the threshold is joined with a shuffle instead, and adaptive execution splits
the partitions of hot keys (one organisation can hold a tenth of all rows).

Duplicate dimension keys are part of the result: a key listed twice doubles the
fact rows it matches. The coverage reports count after that fan-out. Instead of
materialising the fanned-out rows, they join each fact row to the number of
dimension rows on its key and weight it by that count, which gives the same
totals with one probe per fact row.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledger_spark import config
from ledger_spark.functions.text import norm

ENRICHED_EXTRA = ["ws_key", "provider_id", "org_name_canonical", "subcode_label",
                  "mapping_source_file", "is_unmapped"]


def with_worksheet_key(df: DataFrame, sheet: str = "WorkSheetName") -> DataFrame:
    """Add ``ws_key`` = normalised sheet name, so spelling drift does not break joins."""
    return df.withColumn("ws_key", norm(sheet))


def enrich(fact: DataFrame, providers: DataFrame, codes: DataFrame) -> DataFrame:
    """Attach provider identity and code labels to every fact row.

    Left joins the register on (sector, org_name_raw) and the code list on
    (fy, ws_key, SubCode). Each fact row yields one row per matching pair; an
    unmatched row appears once with NULLs. ``is_unmapped`` is 1 when the label
    is NULL, including a matched row whose label is NULL.
    """
    p = providers.select("sector", "org_name_raw", "provider_id", "org_name_canonical")
    c = codes.select("fy", norm("WorkSheetName").alias("ws_key"), "SubCode", "subcode_label",
                     F.col("source_file").alias("mapping_source_file"))
    f = with_worksheet_key(fact)
    out = (
        f.join(p, ["sector", "org_name_raw"], "left")
        .join(c, ["fy", "ws_key", "SubCode"], "left")
        .withColumn("is_unmapped", F.col("subcode_label").isNull().cast("int"))
    )
    return out.select(*fact.columns, *ENRICHED_EXTRA)


def abs_amount(c: str | Column = "amount") -> Column:
    """|amount| with NULL as 0."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.abs(c), F.lit(0))


def _sum_dec(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,6)")


def _share(num: str, den: str) -> Column:
    return F.when(F.col(den) != 0, F.col(num).cast("double") / F.col(den).cast("double"))


def unmapped_summary(enriched: DataFrame, keys=("fy", "sector")) -> DataFrame:
    """Per (fy, sector), or other ``keys``: unmapped and total rows, absolute
    totals and the unmapped share."""
    unm = F.col("is_unmapped") == 1
    return (
        enriched.groupBy(*keys)
        .agg(
            F.count_if(unm).alias("unmapped_rows"),
            F.count(F.lit(1)).alias("total_rows"),
            _sum_dec(abs_amount()).alias("abs_total"),
            _sum_dec(F.when(unm, abs_amount())).alias("abs_unmapped"),
        )
        .withColumn("share_abs_unmapped", _share("abs_unmapped", "abs_total"))
    )


def unmapped_by_organisation(fact: DataFrame, providers: DataFrame, codes: DataFrame) -> DataFrame:
    """Unmapped rows and spend per (fy, sector, org_name_raw).

    The measures of :func:`unmapped_summary` one level down, so the organisations
    whose sheet names or codes miss the code list stand out. The fact is summed
    per organisation, sheet and code before either list is joined.
    """
    org = ["sector", "org_name_raw"]
    groups = fact.groupBy("fy", *org, "WorkSheetName", "SubCode").agg(
        F.count(F.lit(1)).alias("rows"), _sum_dec(abs_amount()).alias("abs_amount"))
    spellings = _with_mapping(groups, codes).groupBy("fy", *org).agg(
        *[F.sum(c).alias(c) for c in ("total_rows", "unmapped_rows", "abs_total", "abs_unmapped")])
    measures = {c: F.col(c) * F.col("w") for c in ("unmapped_rows", "total_rows")} | {
        c: (F.col(c) * F.col("w")).cast("decimal(38,6)") for c in ("abs_total", "abs_unmapped")}
    return _weighted(spellings, key_match_counts(providers, org), org).select(
        "fy", *org, *[v.alias(c) for c, v in measures.items()]
    ).withColumn("share_abs_unmapped", _share("abs_unmapped", "abs_total"))


def top_unmapped_codes(groups: DataFrame, years=tuple(config.RECENT_FYS),
                       k: int = config.TOP_UNMAPPED_K) -> DataFrame:
    """The ``k`` unmapped code groups of ``years`` with the largest absolute amounts, from :func:`mapping_groups`."""
    keys = ["fy", "sector", "WorkSheetName", "TableID", "SubCode"]
    found = groups.filter((F.col("unmapped_rows") > 0) & F.col("fy").isin(list(years))).select(
        *keys, F.col("unmapped_rows").alias("rows"), F.col("abs_unmapped").cast("decimal(38,6)").alias("abs_amount"))
    return found.orderBy(F.desc_nulls_last("abs_amount"), *[F.asc_nulls_first(k_) for k_ in keys]).limit(k)


def key_match_counts(dim: DataFrame, keys: list, label: str | None = None) -> DataFrame:
    """Rows per key of a dimension (``n_match``), and rows with a NULL ``label``."""
    aggs = [F.count(F.lit(1)).alias("n_match")]
    if label:
        aggs.append(F.count_if(F.col(label).isNull()).alias("n_null_label"))
    return dim.groupBy(*keys).agg(*aggs)


def _weighted(fact: DataFrame, counts: DataFrame, keys: list) -> DataFrame:
    """Fact rows with ``w`` = output rows of a left join on ``keys`` and ``hit``."""
    return (
        fact.join(counts, keys, "left")
        .withColumn("hit", F.col("n_match").isNotNull())
        .withColumn("w", F.coalesce(F.col("n_match"), F.lit(1)).cast("long"))
    )


def provider_coverage(fact: DataFrame, providers: DataFrame) -> DataFrame:
    """Per (fy, sector): joined rows and rows without a provider_id after the register join."""
    keys = ["sector", "org_name_raw"]
    counts = providers.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_match"),
        F.count_if(F.col("provider_id").isNull()).alias("n_null_id"),
    )
    j = _weighted(fact.select("fy", *keys), counts, keys)
    return j.groupBy("fy", "sector").agg(
        F.sum("w").alias("fact_rows"),
        F.sum(F.when(F.col("hit"), F.col("n_null_id")).otherwise(F.lit(1))).cast("long").alias("unmatched_rows"),
    )


def strict_code_coverage(fact: DataFrame, codes: DataFrame) -> DataFrame:
    """Per (fy, sector): joined rows and rows with no code-list row on year,
    exact sheet, table number and code."""
    keys = ["fy", "WorkSheetName", "TableID", "SubCode"]
    j = _weighted(fact.select("sector", *keys), key_match_counts(codes, keys), keys)
    return j.groupBy("fy", "sector").agg(
        F.sum("w").alias("fact_rows"),
        F.count_if(~F.col("hit")).alias("unmatched_rows"),
    )


def weighted_code_coverage(fact: DataFrame, codes: DataFrame) -> DataFrame:
    """Per (fy, sector): rows and absolute amounts of fact rows whose code has no
    code-list row by normalised sheet, counted after fan-out.

    The fact is summed per raw sheet name and code first, so names are normalised
    and the code list is probed once per group instead of once per row.
    """
    keys = ["fy", "ws_key", "SubCode"]
    groups = fact.groupBy("fy", "sector", "WorkSheetName", "SubCode").agg(
        F.count(F.lit(1)).alias("rows"), _sum_dec(abs_amount()).alias("abs_amount"))
    j = _weighted(with_worksheet_key(groups), key_match_counts(with_worksheet_key(codes), keys), keys)
    a = F.col("abs_amount") * F.col("w")
    return (
        j.groupBy("fy", "sector")
        .agg(
            F.sum(F.col("rows") * F.col("w")).alias("fact_rows"),
            F.sum(F.when(~F.col("hit"), F.col("rows")).otherwise(F.lit(0))).alias("unmatched_rows"),
            _sum_dec(a).alias("abs_total_amount"),
            _sum_dec(F.when(~F.col("hit"), a)).alias("abs_unmatched_amount"),
        )
        .withColumn("share_unmatched_abs", _share("abs_unmatched_amount", "abs_total_amount"))
    )


def mapping_groups(fact: DataFrame, providers: DataFrame, codes: DataFrame) -> DataFrame:
    """Mapped and unmapped totals of the enriched fact per year, sector, sheet, table and code.

    Gives what grouping the output of :func:`enrich` would, without building it:
    fact rows are weighted by their register matches and summed, and each group
    is then multiplied by its code-list matches.
    """
    org = ["sector", "org_name_raw"]
    rows = _weighted(fact, key_match_counts(providers, org), org)
    groups = rows.groupBy("fy", "sector", "WorkSheetName", "TableID", "SubCode").agg(
        F.sum("w").alias("rows"), _sum_dec(abs_amount() * F.col("w")).alias("abs_amount"))
    return _with_mapping(groups, codes).select(
        "fy", "sector", "WorkSheetName", "TableID", "SubCode", "total_rows", "unmapped_rows", "abs_total", "abs_unmapped")


def _with_mapping(groups: DataFrame, codes: DataFrame) -> DataFrame:
    """Multiply the ``rows`` and ``abs_amount`` of each group by its code-list matches, all and those without a label."""
    keys = ["fy", "ws_key", "SubCode"]
    matches = key_match_counts(with_worksheet_key(codes), keys, "subcode_label")
    all_of, unmapped = F.coalesce("n_match", F.lit(1)), F.coalesce("n_null_label", F.lit(1))
    return with_worksheet_key(groups).join(matches, keys, "left").select(
        *groups.columns,
        (F.col("rows") * all_of).alias("total_rows"), (F.col("rows") * unmapped).alias("unmapped_rows"),
        (F.col("abs_amount") * all_of).alias("abs_total"), (F.col("abs_amount") * unmapped).alias("abs_unmapped"))


def unmapped_totals(groups: DataFrame) -> DataFrame:
    """:func:`unmapped_summary` from :func:`mapping_groups`."""
    return groups.groupBy("fy", "sector").agg(
        F.sum("unmapped_rows").alias("unmapped_rows"), F.sum("total_rows").alias("total_rows"),
        _sum_dec(F.col("abs_total")).alias("abs_total"), _sum_dec(F.col("abs_unmapped")).alias("abs_unmapped"),
    ).withColumn("share_abs_unmapped", _share("abs_unmapped", "abs_total"))


DIAGNOSE_KEY_SETS = {
    "fy+SubCode": ["fy", "SubCode"],
    "fy+TableID+SubCode": ["fy", "TableID", "SubCode"],
    "fy+WorkSheetName+TableID+SubCode": ["fy", "WorkSheetName", "TableID", "SubCode"],
}


def diagnose_join_keys(fact: DataFrame, codes: DataFrame, key_sets: dict | None = None) -> DataFrame:
    """Code-list coverage of the fact under several candidate join keys.

    The fact is first counted by every key column at once, so each candidate
    join probes one row per distinct key instead of one per fact row; the
    shared pre-aggregation is computed once and reused by every branch.
    TableID is compared as text.
    """
    key_sets = key_sets or DIAGNOSE_KEY_SETS
    all_keys = ["fy", "sector", "WorkSheetName", "TableID", "SubCode"]
    f = (fact.withColumn("TableID", F.col("TableID").cast("string"))
         .groupBy(*all_keys).agg(F.count(F.lit(1)).alias("cnt")))
    c = codes.withColumn("TableID", F.col("TableID").cast("string"))
    parts = []
    for name, keys in key_sets.items():
        j = _weighted(f, key_match_counts(c, keys), keys)
        parts.append(
            j.groupBy("fy", "sector").agg(
                F.sum(F.col("cnt") * F.col("w")).alias("fact_rows"),
                F.sum(F.when(~F.col("hit"), F.col("cnt")).otherwise(F.lit(0))).alias("unmatched_rows"),
            ).select(F.lit(name).alias("key_set"), "fy", "sector", "fact_rows", "unmatched_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def code_dimension_key_check(codes: DataFrame) -> DataFrame:
    """Code-list keys (fy, ws_key, SubCode) with more than one row, with their raw sheet names.

    An empty result means a join on the normalised sheet keeps fact row counts.
    """
    return (
        with_worksheet_key(codes)
        .groupBy("fy", "ws_key", "SubCode")
        .agg(F.count(F.lit(1)).alias("n_rows"),
             F.array_sort(F.collect_set("WorkSheetName")).alias("sheet_names"))
        .filter(F.col("n_rows") > 1)
    )


def unregistered_organisations(fact: DataFrame, providers: DataFrame) -> DataFrame:
    """Organisation spellings of the fact that have no register row in their sector.

    Per (sector, org_name_raw) without a register match: rows, first and last
    year, and absolute amount, so curators can see what to add first. The fact
    is aggregated to one row per spelling before the anti join, so the join
    sees thousands of rows, not the fact.
    """
    keys = ["sector", "org_name_raw"]
    seed = fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("fy").alias("first_fy_seen"),
        F.max("fy").alias("last_fy_seen"),
        _sum_dec(abs_amount()).alias("abs_amount"),
    )
    return seed.join(providers.select(*keys), keys, "left_anti")


def spend_by_line_category(fact: DataFrame, lines: DataFrame) -> DataFrame:
    """Fact totals per year, sector and the categories of the form line catalogue.

    A fact row takes the categories of the catalogue lines with its table, codes
    and row number if those lines agree; without a line, or if they differ, its
    categories are NULL. Every fact row counts once.
    """
    key, categories = config.LINE_KEY, ["category_1", "category_2", "is_digital_data_it"]
    agreed = lines.groupBy(*key).agg(F.collect_set(F.struct(*categories)).alias("kinds")).filter(F.size("kinds") == 1).select(
        *key, *[F.col("kinds")[0][c].alias(c) for c in categories])
    groups = fact.groupBy("fy", "sector", *key).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("total"), F.sum(abs_amount()).alias("abs_total"))
    out = groups.join(agreed, key, "left").groupBy("fy", "sector", *categories).agg(
        F.sum("rows").alias("rows"), F.sum("total").cast("decimal(38,6)").alias("total_amount"),
        _sum_dec(F.col("abs_total")).alias("abs_amount"))
    everything = F.sum("abs_amount").over(Window.partitionBy("fy", "sector"))
    return out.withColumn("all_abs", everything).withColumn("share_abs", _share("abs_amount", "all_abs")).drop("all_abs")


def propose_code_labels(groups: DataFrame, codes: DataFrame) -> DataFrame:
    """A label for each unmapped (fy, ws_key, SubCode) of :func:`mapping_groups`, from the nearest listed year.

    Codes match without surrounding spaces. Of years equally near the earliest
    counts, of several labels in it the least. Codes without any label stay, with
    NULLs.
    """
    year = lambda c: F.regexp_extract(c, "^([0-9]{4})", 1).try_cast("int")
    code = F.regexp_replace("SubCode", "^ +| +$", "")
    unmapped = with_worksheet_key(groups.filter("unmapped_rows > 0")).groupBy("fy", "ws_key", "SubCode").agg(
        F.sum("unmapped_rows").alias("rows"), _sum_dec(F.col("abs_unmapped")).alias("abs_amount")).withColumn("code", code)
    labels = with_worksheet_key(codes).filter(F.col("subcode_label").isNotNull() & year("fy").isNotNull()).groupBy(
        "ws_key", code.alias("code"), F.col("fy").alias("label_fy")).agg(F.min("subcode_label").alias("label"))
    listed = labels.groupBy("ws_key", "code").agg(F.collect_list(F.struct("label_fy", "label")).alias("listed"))
    nearest = F.array_min(F.transform("listed", lambda x: F.struct(
        F.abs(year(x["label_fy"]) - year("fy")).alias("years"), x["label_fy"].alias("label_fy"), x["label"].alias("label"))))
    return unmapped.join(listed, ["ws_key", "code"], "left").withColumn("near", nearest).select(
        "fy", "ws_key", "SubCode", "rows", "abs_amount", "near.label_fy", F.col("near.label").alias("proposed_label"))


def mapping_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows and unmapped spend per year and sector in two versions of the enriched fact."""
    def totals(enriched: DataFrame, when: str) -> DataFrame:
        return unmapped_summary(enriched).select(
            "fy", "sector", F.col("total_rows").alias(f"rows_{when}"), F.col("unmapped_rows").alias(f"unmapped_{when}"),
            F.col("abs_unmapped").alias(f"abs_unmapped_{when}"))
    return totals(before, "before").join(totals(after, "after"), ["fy", "sector"])


def provider_benchmark(fact: DataFrame, providers: DataFrame, code_set: DataFrame,
                       sheet: str = config.OPEX_SHEET) -> DataFrame:
    """Providers ranked per year and sector by the share of a sheet's spend that goes to the codes of ``code_set``.

    A spelling counts for its provider if the register gives it exactly one id;
    others are left out. The fact is summed per spelling and code before the joins.
    """
    groups = fact.groupBy("fy", "sector", "WorkSheetName", "org_name_raw", "SubCode").agg(F.sum("amount").alias("amount"))
    groups = with_worksheet_key(groups).filter(F.col("ws_key") == norm(F.lit(sheet)))
    ids = providers.groupBy("sector", "org_name_raw").agg(
        F.min("provider_id").alias("provider_id"), F.max("provider_id").alias("other")).filter("provider_id = other").drop("other")
    themed = code_set.select("SubCode", F.lit(True).alias("themed"))
    out = groups.join(ids, ["sector", "org_name_raw"]).join(themed, "SubCode", "left").groupBy("fy", "sector", "provider_id").agg(
        _sum_dec(F.col("amount")).alias("opex_amount"), _sum_dec(F.when(F.col("themed"), F.col("amount"))).alias("it_amount"))
    place = F.rank().over(Window.partitionBy("fy", "sector").orderBy(F.desc_nulls_last("it_share")))
    return out.withColumn("it_share", _share("it_amount", "opex_amount")).withColumn(
        "it_rank", F.when(F.col("it_share").isNotNull(), place))


def minimal_keys(dim: DataFrame, columns: list[str]) -> list[list[str]]:
    """All smallest sets of ``columns`` in which no two rows of ``dim`` are equal, NULLs alike.

    Sets are tried by size, all of one size in one pass; those that hold a key already found are left out.
    """
    keys: list[list[str]] = []
    for size in range(1, len(columns) + 1):
        sets = [list(c) for c in combinations(columns, size) if not any(set(k) <= set(c) for k in keys)]
        if sets:
            rows, *distinct = dim.agg(F.count("*"), *[F.countDistinct(F.struct(*c)) for c in sets]).first()
            keys += [c for c, n in zip(sets, distinct) if n == rows]
    return keys


def find_join_keys(fact: DataFrame, lists: dict[str, DataFrame]) -> DataFrame:
    """Every minimal key by which a curated list joins the fact without multiplying rows, and the fact rows it matches.

    Only columns that both have by the same name count. NULL matches nothing.
    """
    total = fact.agg(F.count("*").alias("fact_rows"))
    schema = "list_name string, key_columns string, matched_rows long"
    found = fact.sparkSession.createDataFrame([], schema)
    for name, dim in lists.items():
        for key in minimal_keys(dim, sorted(set(dim.columns) & set(fact.columns))):
            groups = fact.groupBy(*key).agg(F.count("*").alias("rows")).join(dim.select(*key), key, "left_semi")
            found = found.union(groups.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("matched_rows")).select(
                F.lit(name), F.lit("+".join(key)), "matched_rows"))
    return found.join(F.broadcast(total)).select("list_name", "key_columns", "fact_rows", "matched_rows")

"""End-to-end jobs over a folder of landing tables.

Each job takes a SparkSession and the folder holding the landing tables
(``return_rows``, ``return_files``, ``sheet_list``, ``workbook_cells``,
``provider_register``, ``code_list``, ``line_catalog``, one Parquet dataset
each), composes the operators lazily and returns a DataFrame. Jobs that
publish or export something write below a fresh folder inside the session's
shared folder (``spark.checkpoint.dir``) and return what they wrote, read back.

Jobs that report on the fact build it from the landing tables in the same plan.
Reports on one year also take ``tables``, the folder in which ``publish_report_pack``
has published the fact, and then read only that year's part of it.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_spark import config
from ledger_spark.operators import coverage, evolution, layouts, matching, profiling, ranking, spans, templates, themes
from ledger_spark.functions.joins import duplicate_keys
from ledger_spark.session import run_dir, shared_dir, stored
from ledger_spark.sources import headers, landing, manifest, returns, sinks, submissions, workbooks
from ledger_spark.sources.tables import PROVIDER_REGISTER, Tables, more_parts
from ledger_spark.streaming import returns_stream

log = logging.getLogger(__name__)


def _fact(t: Tables, lineage: bool = False, tables: str | None = None) -> DataFrame:
    """The fact: the one published in the folder ``tables``, if given, else built from the landing tables."""
    if tables:
        return sinks.read_named(t.spark, tables, "fact")
    return returns.build_fact(t.return_files, t.sheet_list, t.workbook_cells, t.return_rows, lineage=lineage)


def _enriched(t: Tables) -> DataFrame:
    """The enriched fact, arranged for publishing: its rows are dealt to tasks before the joins make them wider."""
    return coverage.enrich(sinks.arrange(_fact(t)), t.provider_register, t.code_list)


def _mapping_groups(t: Tables) -> DataFrame:
    return coverage.mapping_groups(_fact(t), t.provider_register, t.code_list)


def _data_manifest(t: Tables) -> DataFrame:
    return manifest.workbook_manifest(t.return_files)


def _form_sheets(t: Tables) -> DataFrame:
    return manifest.template_form_sheets(manifest.template_manifest(t.return_files).select("file_id"), t.sheet_list)


def _publish_small(spark: SparkSession, df: DataFrame, name: str, csv: bool = True,
                   order_by=None) -> DataFrame:
    """Write a small result as Parquet (and headered CSV) and return it read back."""
    base = run_dir(spark, name)
    out = sinks.publish_table(df, f"{base}/table", partition_by=())
    if csv:
        sinks.export_csv(out, f"{base}/csv", order_by=order_by)
    return out


# Loading and enrichment -----------------------------------------------------

def load_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact from the data workbooks, publish it partitioned by year and
    sector, and write the load control totals beside it."""
    t = Tables(spark, data_dir)
    base = run_dir(spark, "fact")
    fact = sinks.publish_table(_fact(t), f"{base}/fact")
    sinks.export_csv(profiling.load_qc(fact), f"{base}/load_qc", order_by=["fy", "sector"])
    return fact


def enrich_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact enriched with provider identity and code labels."""
    t = Tables(spark, data_dir)
    return sinks.publish_table(_enriched(t), f"{run_dir(spark, 'enriched')}/enriched", arranged=True)


def publish_enriched_view(spark: SparkSession, data_dir: str, name: str = "fact_enriched",
                          tables: str | None = None) -> DataFrame:
    """Replace the named enriched table atomically and read it back.

    Later sessions read it with ``sinks.read_named`` from the folder ``tables``,
    by default ``tables`` in the shared folder.
    """
    t = Tables(spark, data_dir)
    return sinks.publish_named(_enriched(t), tables or f"{shared_dir(spark)}/tables", name, arranged=True)


def republish_enriched_returns(spark: SparkSession, data_dir: str, codes_before: DataFrame,
                               name: str = "fact_enriched", tables: str | None = None) -> DataFrame:
    """Publish the enriched fact with an earlier code list, then with the present one, and report what that maps.

    The fact is written once by year and sector, so neither version moves its rows again. The report
    reads both versions from the published table.
    """
    t = Tables(spark, data_dir)
    fact, tables = sinks.publish_table(_fact(t), f"{run_dir(spark, 'fact')}/fact"), tables or f"{shared_dir(spark)}/tables"
    before, after = (sinks.publish_named(coverage.enrich(fact, t.provider_register, codes), tables, name, arranged=True)
                     for codes in (codes_before, t.code_list))
    return coverage.mapping_change(before, after)


def publish_report_pack(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Publish the fact and its enriched form once and make the yearly control and coverage reports from them.

    Later sessions read both with ``sinks.read_named`` from the folder ``tables``, by default
    ``tables`` in the shared folder, as ``fact`` and ``fact_enriched``. Each report is written as CSV; the result has one
    row per report, year, sector and measure.
    """
    t, tables = Tables(spark, data_dir), tables or f"{shared_dir(spark)}/tables"
    providers, codes = t.provider_register, t.code_list
    fact = sinks.publish_named(_fact(t), tables, "fact")
    enriched = sinks.publish_named(coverage.enrich(fact, providers, codes), tables, "fact_enriched", arranged=True)
    reports = {
        "load_qc": profiling.load_qc(fact),
        "orgs_per_period": profiling.orgs_per_period(fact),
        "sector_trends": profiling.sector_trends(fact),
        "provider_coverage": coverage.provider_coverage(fact, providers),
        "strict_code_coverage": coverage.strict_code_coverage(fact, codes),
        "weighted_code_coverage": coverage.weighted_code_coverage(fact, codes),
        "unmapped_summary": coverage.unmapped_summary(enriched),
    }
    base, pack = run_dir(spark, "report_pack"), []
    for name, report in reports.items():
        written = sinks.publish_table(report, f"{base}/{name}", partition_by=())
        sinks.export_csv(written, f"{base}/{name}_csv", order_by=["fy", "sector"])
        measures = [c for c in written.columns if c not in ("fy", "sector")]
        pack.append(written.select("fy", "sector", *[F.col(c).cast("double").alias(c) for c in measures])
                    .unpivot(["fy", "sector"], measures, "measure", "value").select(F.lit(name).alias("report"), "*"))
    return reduce(DataFrame.unionByName, pack)


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the workbooks that single organisations sent in as fact rows.

    The fact is written partitioned by year and sector, with its control totals and
    the workbooks set aside, each with its reason, beside it.
    """
    fact, faulty = submissions.read_submissions(spark.read.parquet(f"{data_dir}/submitted_workbooks.parquet"))
    base = run_dir(spark, "submissions")
    sinks.publish_table(faulty, f"{base}/set_aside", partition_by=())
    out = sinks.publish_table(fact, f"{base}/fact")
    sinks.export_csv(profiling.load_qc(out), f"{base}/load_qc", order_by=["fy", "sector"])
    return out


def load_workbook_folder(spark: SparkSession, source: str, data_dir: str) -> DataFrame:
    """Land all workbooks below the folder ``source`` as tables in ``data_dir`` and build the fact from them.

    Afterwards every job runs on ``data_dir``, once the curated lists lie there too. Data
    workbooks that cannot be read, or lack an all-data sheet, a column or a proper name, give no rows; they are
    written as CSV to ``set_aside`` in ``data_dir``.
    """
    landed = landing.land_folder(spark, source, data_dir)
    t = Tables(spark, data_dir)
    books = stored(returns.data_sheet_manifest(t.return_files, t.sheet_list, t.workbook_cells), "manifest")
    reason = (F.when(~F.col("valid"), "the file name does not give sector and year").when(F.col("fault").isNotNull(), F.col("fault"))
              .when(~F.col("found"), "no all-data sheet")
              .when(F.size("missing") > 0, F.concat(F.lit("no column for "), F.array_join("missing", ", "))))
    books = books.join(landed.select("file_id", "fault"), "file_id").withColumn("reason", reason)
    sinks.export_csv(books.where("reason IS NOT NULL").select("file_name", "reason"), f"{data_dir}/set_aside", order_by=["file_name"])
    return sinks.publish_table(returns.rows_to_fact(t.return_rows, books.where("reason IS NULL")), f"{data_dir}/fact")


def load_workbook_releases(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Load the yearly workbooks as published; corrected versions replace their predecessors.

    A call with the ``tables`` folder of an earlier one updates that table; without it a new one
    is made. The versions set aside and the control totals are written beside it.
    """
    tables = tables or run_dir(spark, "releases")
    fact, faulty = submissions.load_releases(spark.read.parquet(f"{data_dir}/workbook_releases.parquet"), tables)
    sinks.publish_table(faulty, f"{tables}/set_aside", partition_by=())
    sinks.export_csv(profiling.load_qc(fact), f"{tables}/load_qc", order_by=["fy", "sector"])
    return fact.select("release_id", "row_idx", *returns.FACT_COLUMNS)


def find_restated_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior-year amounts that differ from what the year before reported."""
    return evolution.restated_amounts(load_workbook_releases(spark, data_dir), Tables(spark, data_dir).provider_register)


def refresh_provider_register(spark: SparkSession, data_dir: str, edited_csv: str) -> DataFrame:
    """Bring the hand-edited provider list, a headered CSV, up to date with the returns.

    The refreshed list is written as CSV for the next edit, names listed more
    than once as another CSV. Blank values other than sector and name are NULL.
    """
    names = ["sector", "org_name_raw"]
    listed = sinks.read_csv(spark, edited_csv, PROVIDER_REGISTER)
    listed = listed.select(*names, *[F.when(F.col(c).cast("string") != "", F.col(c)).alias(c)
                                     for c in listed.columns if c not in names])
    base = run_dir(spark, "provider_register")
    sinks.export_csv(duplicate_keys(listed, names), f"{base}/repeated", order_by=names)
    seen = ranking.provider_seed(_fact(Tables(spark, data_dir)))
    out = sinks.publish_table(ranking.refresh_register(seen, listed), f"{base}/table", partition_by=())
    sinks.export_csv(out, f"{base}/csv", order_by=names)
    return out


def provider_it_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers ranked per year and sector by the share of operating expenses spent on information technology."""
    t = Tables(spark, data_dir)
    it_codes = themes.theme_code_set(themes.search_codes(t.code_list, "it"))
    return coverage.provider_benchmark(_fact(t), t.provider_register, it_codes)


def decode_submitted_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of every sheet of the workbooks that single organisations sent in.

    Those that cannot be read in full give no cells and are listed in the shared folder with their reason.
    """
    books = spark.read.parquet(f"{data_dir}/submitted_workbooks.parquet")
    unpacked = workbooks.unpack_workbooks(books.select(F.col("book_id").alias("file_id"), "content"))
    _publish_small(spark, unpacked.faults(), "unreadable_workbooks", order_by=["file_id"])
    return workbooks.named_cells(unpacked).withColumnRenamed("file_id", "book_id")


def load_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.load_qc(_fact(Tables(spark, data_dir)))


def build_provider_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider seed list, written as CSV for hand curation."""
    seed = ranking.provider_seed(_fact(Tables(spark, data_dir)))
    return _publish_small(spark, seed, "provider_seed", order_by=["sector", "org_name_raw"])


# Coverage -------------------------------------------------------------------

def unmapped_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.unmapped_totals(_mapping_groups(Tables(spark, data_dir)))


def unmapped_by_organisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmapped rows and spend per year, sector and organisation spelling."""
    t = Tables(spark, data_dir)
    return coverage.unmapped_by_organisation(_fact(t), t.provider_register, t.code_list)


def top_unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.top_unmapped_codes(_mapping_groups(Tables(spark, data_dir)))


def double_counted_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far repeated rows inflate the totals of each year and sector."""
    t = Tables(spark, data_dir)
    more_parts(t.return_rows)
    return profiling.double_counted_amounts(_fact(t))


def spend_by_line_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per year, sector and the categories that people gave the form lines."""
    t = Tables(spark, data_dir)
    return coverage.spend_by_line_category(_fact(t), t.line_catalog)


def propose_code_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """A label for every unmapped code from the nearest year whose code list has one."""
    t = Tables(spark, data_dir)
    return coverage.propose_code_labels(_mapping_groups(t), t.code_list)


def provider_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return coverage.provider_coverage(_fact(t), t.provider_register)


def strict_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return coverage.strict_code_coverage(_fact(t), t.code_list)


def weighted_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return coverage.weighted_code_coverage(_fact(t), t.code_list)


def diagnose_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return coverage.diagnose_join_keys(_fact(t), t.code_list)


def find_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every smallest set of columns by which a curated list joins the fact without multiplying rows."""
    t = Tables(spark, data_dir)
    return coverage.find_join_keys(_fact(t), {n: getattr(t, n) for n in ("code_list", "provider_register", "line_catalog")})


def match_renumbered_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes that were only renumbered between two years' code lists."""
    t = Tables(spark, data_dir)
    return evolution.renumbered_codes(_fact(t), t.code_list)


def unregistered_organisations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organisation spellings in the returns that the provider register lacks."""
    t = Tables(spark, data_dir)
    return coverage.unregistered_organisations(_fact(t), t.provider_register)


def suggest_provider_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registered providers with the most similar name for each organisation spelling without a provider id."""
    t = Tables(spark, data_dir)
    spellings = _fact(t).groupBy("sector", "org_name_raw").agg(F.count("*").alias("rows"))
    return matching.suggest_providers(spellings, t.provider_register)


def provider_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings and sectors each registered provider is reported under."""
    t = Tables(spark, data_dir)
    return evolution.provider_name_variants(_fact(t), t.provider_register)


def provider_spend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registered provider's rows and amounts per year."""
    t = Tables(spark, data_dir)
    return evolution.provider_spend_by_year(_fact(t), t.provider_register)


def code_dimension_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.code_dimension_key_check(Tables(spark, data_dir).code_list)


# Fact profiles ----------------------------------------------------------------

def orgs_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.orgs_per_period(_fact(Tables(spark, data_dir)))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.dataset_overview(_fact(Tables(spark, data_dir)))


def overview_by_year_span(spark: SparkSession, data_dir: str, tables: str | None = None,
                          years: list[str] | None = None) -> DataFrame:
    """Exact overview figures for every span of years.

    A call with the ``tables`` folder of an earlier one and the ``years`` that are new or corrected reads
    only their rows and keeps the summaries of all others.
    """
    fact = _fact(Tables(spark, data_dir))
    if years:
        fact = fact.where(F.col("fy").isin(years))
    return spans.overview_by_span(*spans.summarise_years(fact, tables or run_dir(spark, "year_summaries")))


def overview_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overview as metric/value rows, exported as CSV."""
    rows = profiling.overview_metrics(profiling.dataset_overview(_fact(Tables(spark, data_dir))))
    return _publish_small(spark, rows, "overview_metrics")


def by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.by_year(_fact(Tables(spark, data_dir)))


def by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.by_sector(_fact(Tables(spark, data_dir)))


def top_worksheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.top_worksheets(_fact(Tables(spark, data_dir)))


def top_organisations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.top_organisations(_fact(Tables(spark, data_dir)))


def sector_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.sector_trends(_fact(Tables(spark, data_dir)))


def sector_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year change of each sector's total amount."""
    return profiling.sector_growth(_fact(Tables(spark, data_dir)))


def worksheet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.worksheet_summary(_fact(Tables(spark, data_dir)))


def amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.amount_stats(_fact(Tables(spark, data_dir)))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return profiling.fact_value_counts(_fact(t), t.code_list)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return profiling.null_profile({
        "fact": _fact(t), "code_list": t.code_list,
        "provider_register": t.provider_register, "line_catalog": t.line_catalog,
    })


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return profiling.table_profile({
        "fact": _fact(t), "return_files": t.return_files, "sheet_list": t.sheet_list,
        "workbook_cells": t.workbook_cells, "return_rows": t.return_rows, "code_list": t.code_list,
        "provider_register": t.provider_register, "line_catalog": t.line_catalog,
    })


def approx_orgs_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_orgs_per_period(_fact(Tables(spark, data_dir)))


def approx_dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_dataset_overview(_fact(Tables(spark, data_dir)))


# Ranking and sampling -----------------------------------------------------------

def top_lines(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Top lines of the latest year per sector, exported as CSV ordered by sector, rn."""
    lines = ranking.top_lines(_fact(Tables(spark, data_dir), tables=tables))
    return _publish_small(spark, lines, "top_lines", order_by=["sector", "rn"])


def line_seed_from_top_lines(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Blank line seed from the top lines, exported as CSV sorted by the line key."""
    seed = ranking.line_seed(ranking.top_lines(_fact(Tables(spark, data_dir), tables=tables)))
    return _publish_small(spark, seed, "line_seed", order_by=[F.asc_nulls_first(c) for c in config.LINE_KEY])


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.stratified_sample(_fact(Tables(spark, data_dir), lineage=True).drop("loaded_at"))


# Themes -------------------------------------------------------------------------

def search_codes_it(spark: SparkSession, data_dir: str) -> DataFrame:
    return themes.search_codes(Tables(spark, data_dir).code_list, "it")


def search_codes_consultancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return themes.search_codes(Tables(spark, data_dir).code_list, "consultancy")


def search_codes_intangibles_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return themes.search_codes(Tables(spark, data_dir).code_list, "intangibles_wide")


def discover_codes_it(spark: SparkSession, data_dir: str) -> DataFrame:
    return themes.discover_codes(Tables(spark, data_dir).code_list, "it")


def discover_codes_consultancy_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return themes.discover_codes(Tables(spark, data_dir).code_list, "consultancy_wide")


def discover_codes_intangibles(spark: SparkSession, data_dir: str) -> DataFrame:
    return themes.discover_codes(Tables(spark, data_dir).code_list, "intangibles")


def discover_codes_capex(spark: SparkSession, data_dir: str) -> DataFrame:
    return themes.discover_codes(Tables(spark, data_dir).code_list, "capex", k=20)


def discover_codes_opex(spark: SparkSession, data_dir: str) -> DataFrame:
    return themes.discover_codes(Tables(spark, data_dir).code_list, "opex")


def _snapshot(spark: SparkSession, data_dir: str, theme: str, tables: str | None) -> DataFrame:
    t = Tables(spark, data_dir)
    codes = t.code_list
    code_set = themes.theme_code_set(themes.discover_codes(codes, theme))
    return themes.theme_snapshot(_fact(t, tables=tables), codes, code_set)


def theme_snapshot_it(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    return _snapshot(spark, data_dir, "it", tables)


def theme_snapshot_consultancy_wide(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    return _snapshot(spark, data_dir, "consultancy_wide", tables)


def intangibles_snapshot(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return themes.worksheet_snapshot(_fact(t, tables=tables), t.code_list)


def _theme_spend(t: Tables, theme: str, fact: DataFrame | None = None) -> DataFrame:
    codes = t.code_list
    code_set = themes.theme_code_set(themes.search_codes(codes, theme))
    return themes.theme_spend(_fact(t) if fact is None else fact, codes, code_set)


def _intangibles_spend(t: Tables, fact: DataFrame | None = None) -> DataFrame:
    return themes.worksheet_spend(_fact(t) if fact is None else fact, t.code_list)


def theme_spend_it(spark: SparkSession, data_dir: str) -> DataFrame:
    return _theme_spend(Tables(spark, data_dir), "it")


def theme_spend_consultancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return _theme_spend(Tables(spark, data_dir), "consultancy")


def intangibles_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return _intangibles_spend(Tables(spark, data_dir))


def spend_by_year_it(spark: SparkSession, data_dir: str) -> DataFrame:
    return themes.spend_by_year(_theme_spend(Tables(spark, data_dir), "it"), "total_it_spend")


def spend_by_year_consultancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return themes.spend_by_year(_theme_spend(Tables(spark, data_dir), "consultancy"), "total_consultancy_spend")


def spend_by_year_intangibles(spark: SparkSession, data_dir: str) -> DataFrame:
    return themes.spend_by_year(_intangibles_spend(Tables(spark, data_dir)), "total_intangibles_value")


def spend_by_sector_it(spark: SparkSession, data_dir: str) -> DataFrame:
    return themes.spend_by_sector(_theme_spend(Tables(spark, data_dir), "it"))


def theme_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly IT, intangibles and consultancy totals; the summary and the three
    yearly tables are exported as CSV.

    One scan of the fact totals all themes, and the few yearly totals are stored
    once for all exports.
    """
    t = Tables(spark, data_dir)
    base = run_dir(spark, "theme_summary")
    code_sets = {name: themes.theme_code_set(themes.search_codes(t.code_list, name)) for name in ("it", "consultancy")}
    totals = sinks.publish_table(
        themes.yearly_theme_totals(_fact(t), t.code_list, code_sets, {"intangibles": config.INTANGIBLES_SHEET}),
        f"{base}/yearly", partition_by=())
    columns = {"it": "total_it_spend", "intangibles": "total_intangibles_value", "consultancy": "total_consultancy_spend"}
    yearly = {name: totals.where(F.col("theme") == name).select("fy", F.col("total_amount").alias(c), "record_count")
              for name, c in columns.items()}
    summary = themes.theme_summary(yearly["it"], yearly["intangibles"], yearly["consultancy"])
    for name, df in {**yearly, "summary": summary}.items():
        sinks.export_csv(df, f"{base}/{name}_csv", order_by=["fy"])
    return summary


# Dimension analytics ------------------------------------------------------------

def provider_sector_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return evolution.provider_sector_share(Tables(spark, data_dir).provider_register)


def provider_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return evolution.provider_span(Tables(spark, data_dir).provider_register)


def top_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    return evolution.top_providers(Tables(spark, data_dir).provider_register)


def provider_entry_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    return evolution.provider_entry_exit(Tables(spark, data_dir).provider_register)


def worksheet_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return evolution.worksheet_code_counts(Tables(spark, data_dir).code_list)


def codes_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return evolution.codes_per_year(Tables(spark, data_dir).code_list)


def line_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return evolution.line_profile(Tables(spark, data_dir).line_catalog)


def lines_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return evolution.lines_by_table(Tables(spark, data_dir).line_catalog)


def code_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return evolution.code_evolution(Tables(spark, data_dir).code_list)


def code_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    return evolution.code_stability(Tables(spark, data_dir).code_list)


def code_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes relabelled between consecutive listed years."""
    return evolution.code_label_changes(Tables(spark, data_dir).code_list)


def code_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return evolution.code_history(Tables(spark, data_dir).code_list)


def metadata_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row metadata summary; it and the per-code history are exported as CSV."""
    t = Tables(spark, data_dir)
    base = run_dir(spark, "metadata_summary")
    sinks.export_csv(evolution.code_history(t.code_list), f"{base}/code_history",
                     order_by=[F.desc("num_years"), "SubCode"])
    summary = evolution.metadata_summary(t.provider_register, t.code_list, t.line_catalog)
    out = sinks.publish_table(summary, f"{base}/summary", partition_by=())
    sinks.export_csv(out, f"{base}/summary_csv")
    return out


# Workbook inventories and template mining ---------------------------------------

def workbook_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data_manifest(Tables(spark, data_dir))


def template_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest.template_manifest(Tables(spark, data_dir).return_files)


def sheet_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return manifest.sheet_catalog(t.return_files, t.sheet_list)


def select_data_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return manifest.select_data_sheets(_data_manifest(t), t.sheet_list)


def template_form_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _form_sheets(Tables(spark, data_dir))


def best_mapping_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return manifest.best_mapping_sheet(_data_manifest(t), t.sheet_list)


def resolve_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header-to-column maps of all data and mapping sheets; sheets lacking a
    required column are logged."""
    t = Tables(spark, data_dir)
    m = _data_manifest(t)
    data_sheets = manifest.select_data_sheets(m, t.sheet_list).filter("found")
    map_sheets = manifest.best_mapping_sheet(m, t.sheet_list)
    cells = t.workbook_cells
    data_cols = headers.resolve_columns(cells, data_sheets, config.DATA_ALIASES)
    map_cols = headers.resolve_columns(cells, map_sheets, config.MAPPING_ALIASES)
    missing = headers.missing_columns(data_cols, data_sheets, config.DATA_REQUIRED).unionByName(
        headers.missing_columns(map_cols, map_sheets, config.MAPPING_REQUIRED))
    for r in missing.toLocalIterator():
        log.warning("sheet %s of workbook %s has no column for %s", r["sheet_index"], r["file_id"], r["target"])
    return data_cols.unionByName(map_cols)


def compare_sheet_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the columns of the yearly data and mapping sheets changed since the year before."""
    t = Tables(spark, data_dir)
    m = _data_manifest(t)
    kinds = {"data": (manifest.select_data_sheets(m, t.sheet_list).filter("found"), config.DATA_ALIASES),
             "mapping": (manifest.best_mapping_sheet(m, t.sheet_list), config.MAPPING_ALIASES)}
    cells, sheets, columns = t.workbook_cells, [], []
    for role, (chosen, aliases) in kinds.items():
        # A sector and year with several workbooks is shown by the first.
        chosen = chosen.select("file_id", "sheet_index").join(m.select("file_id", "sector", "fy"), "file_id").groupBy("sector", "fy").agg(
            F.min(F.struct("file_id", "sheet_index")).alias("s")).select("sector", F.lit(role).alias("role"), "fy", "s.*")
        place = ["file_id", "sheet_index", "col_idx"]
        targets = headers.resolve_columns(cells, chosen, aliases).groupBy(*place).agg(F.min("target").alias("target"))
        found = headers.header_cells(cells, chosen).dropDuplicates(place).withColumnRenamed("value", "header")
        sheets.append(chosen)
        columns.append(found.join(targets, place, "left").join(chosen, ["file_id", "sheet_index"]))
    # The comparison reads the few header cells several times.
    return layouts.compare_layouts(stored(reduce(DataFrame.unionByName, columns), "header_cells"),
                                   stored(reduce(DataFrame.unionByName, sheets), "compared_sheets"))


def sheet_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return templates.sheet_profile(t.workbook_cells, t.sheet_list)


def detect_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return templates.detect_header_rows(t.workbook_cells, _form_sheets(t))


def detect_code_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return templates.detect_code_columns(t.workbook_cells, _form_sheets(t))


def extract_code_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    anchors = templates.detect_code_columns(t.workbook_cells, _form_sheets(t))
    return templates.extract_code_labels(t.workbook_cells, anchors)


def sheet_table_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return templates.sheet_table_ids(t.workbook_cells, _form_sheets(t))


def build_code_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code dimension mined from the template forms, published partitioned by year."""
    t = Tables(spark, data_dir)
    tm = manifest.template_manifest(t.return_files)
    forms = _form_sheets(t)
    # Anchors, labels and table ids each read the form cells; they are
    # selected and de-duplicated once and stored in the shared folder.
    cells = stored(templates.unique_cells(templates.cells_of(t.workbook_cells, forms)), "form_cells")
    dim = templates.build_code_dimension(cells, forms, tm, check=False)
    # The emptiness check reads the written table, so the mining runs once.
    out = sinks.publish_table(dim, f"{run_dir(spark, 'code_dimension')}/table", partition_by=("fy",))
    if out.limit(1).count() == 0:
        raise ValueError("no account code found in the template workbooks")
    return out


def build_lines_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return templates.build_lines_by_year(t.workbook_cells, t.sheet_list,
                                         manifest.template_manifest(t.return_files))


def build_lines_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    m = _data_manifest(t)
    return templates.build_lines_latest(t.workbook_cells, manifest.best_mapping_sheet(m, t.sheet_list), m)


# Streaming -------------------------------------------------------------------------

def _streamed_fact(t: Tables, spark: SparkSession, data_dir: str, lineage: bool = False) -> DataFrame:
    # The pattern matches the table whether it is one file or a folder of part files.
    rows = returns_stream.return_rows_stream(spark, f"{data_dir}/return_rows.parque[t]")
    return returns_stream.fact_stream(rows, t.return_files, t.sheet_list, t.workbook_cells, lineage=lineage)


def incremental_return_load(spark: SparkSession, data_dir: str, progress: str | None = None) -> DataFrame:
    """Stream the return rows into a partitioned fact.

    A call with the ``progress`` folder of an earlier one takes only rows that
    arrived since; without it the load starts in a new folder.
    """
    base = progress or run_dir(spark, "incremental_fact")
    stream = _streamed_fact(Tables(spark, data_dir), spark, data_dir)
    returns_stream.append_fact(stream, f"{base}/fact", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/fact").select(*returns.FACT_COLUMNS)


def streaming_load_qc(spark: SparkSession, data_dir: str, progress: str | None = None) -> DataFrame:
    """Keep load control totals current while return rows stream in; ``progress`` as in the incremental load."""
    base = progress or run_dir(spark, "stream_load_qc")
    totals = returns_stream.stream_load_qc(_streamed_fact(Tables(spark, data_dir), spark, data_dir))
    returns_stream.keep_current(totals, f"{base}/out", f"{base}/checkpoint")
    return returns_stream.read_current(spark, f"{base}/out")


def streaming_unmapped_summary(spark: SparkSession, data_dir: str, progress: str | None = None) -> DataFrame:
    """Keep unmapped-spend totals current while return rows stream in; ``progress`` as in the incremental load."""
    t = Tables(spark, data_dir)
    base = progress or run_dir(spark, "stream_unmapped")
    totals = returns_stream.stream_unmapped_summary(_streamed_fact(t, spark, data_dir), t.provider_register, t.code_list)
    returns_stream.keep_current(totals, f"{base}/out", f"{base}/checkpoint")
    return returns_stream.read_current(spark, f"{base}/out")


def streaming_stratified_sample(spark: SparkSession, data_dir: str, progress: str | None = None) -> DataFrame:
    """Keep the random sample per year and sector current while return rows stream in; ``progress`` as in the incremental load."""
    base = progress or run_dir(spark, "stream_sample")
    stream = _streamed_fact(Tables(spark, data_dir), spark, data_dir, lineage=True).drop("loaded_at")
    returns_stream.keep_sample(stream, f"{base}/out", f"{base}/checkpoint")
    return returns_stream.read_current(spark, f"{base}/out").select(*returns.FACT_COLUMNS)

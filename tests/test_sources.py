"""File inventories, sheet choice, header resolution and the fact loader on small made-up tables."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from landing import DEFAULT_CELLS, DEFAULT_FILES, DEFAULT_SHEETS, HEADER, T0, header_cells, row, write_landing
from ledger_spark import config
from ledger_spark.plans import jobs
from ledger_spark.sources import headers, manifest, sinks
from ledger_spark.sources.tables import SCHEMAS, Tables


def test_malformed_globbed_name_fails(spark, tmp_path):
    files = DEFAULT_FILES + [(3, "/landing/returns/TAC_Other_2023-24.xlsx", "TAC_Other_2023-24.xlsx", 1, T0)]
    d = write_landing(spark, tmp_path, files=files)
    with pytest.raises(ValueError, match="TAC_Other_2023-24.xlsx"):
        jobs.workbook_manifest(spark, d)
    with pytest.raises(ValueError, match="TAC_Other"):
        jobs.load_qc(spark, d)


def test_empty_folder_fails(spark, tmp_path):
    files = [(9, "/landing/templates/x.xlsx", "x.xlsx", 1, T0)]
    d = write_landing(spark, tmp_path, files=files, sheets=[], cells=[])
    with pytest.raises(ValueError, match="no data workbook"):
        jobs.workbook_manifest(spark, d)


def test_glob_skips_lock_files_upper_case_and_subfolders(spark, tmp_path):
    files = DEFAULT_FILES + [
        (3, "/landing/returns/~$TAC_FTs_2022-23.xlsx", "~$TAC_FTs_2022-23.xlsx", 1, T0),
        (4, "/landing/returns/TAC_FTs_2020-21.XLSX", "TAC_FTs_2020-21.XLSX", 1, T0),
        (5, "/landing/returns/archive/TAC_Other_2020-21.xlsx", "TAC_Other_2020-21.xlsx", 1, T0),
    ]
    d = write_landing(spark, tmp_path, files=files)
    got = sorted(tuple(r) for r in jobs.workbook_manifest(spark, d).collect())
    assert got == [(1, "TAC_FTs_2022-23.xlsx", "FT", "2022-23"), (2, "TAC_Trusts_2023-24.xlsx", "Trust", "2023-24")]


def test_template_years_from_loose_names(spark):
    names = ["2020-21-a.xlsx", "202223-a.xlsx", "1920-a.xlsx", "2020-to-2021.xlsx", "notes.xlsx",
             "TAC forms 2223 v2.xlsx", "x 2020-2021.xlsx", "2020-to-2022.xlsx"]
    files = spark.createDataFrame(
        [(i, f"/landing/templates/{n}", n, 1, T0) for i, n in enumerate(names)],
        SCHEMAS["return_files"])
    got = {r["file_name"]: r["fy"] for r in manifest.template_manifest(files).collect()}
    assert got == {"2020-21-a.xlsx": "2020-21", "202223-a.xlsx": "2022-23", "1920-a.xlsx": "2019-20",
                   "2020-to-2021.xlsx": "2020-21", "notes.xlsx": "unknown",
                   "TAC forms 2223 v2.xlsx": "2022-23", "x 2020-2021.xlsx": "2020-21", "2020-to-2022.xlsx": "2020-22"}


def test_all_data_sheet_lowest_index_wins(spark, tmp_path):
    sheets = [(1, 0, "ALL_DATA", 0, 7), (1, 1, "All data", 0, 7), (1, 2, "Mapping schedule", 5, 5),
              (2, 0, "ALL DATA", 0, 7)]
    cells = header_cells(1, 0) + header_cells(1, 1) + header_cells(2, 0) + DEFAULT_CELLS[14:]
    d = write_landing(spark, tmp_path, sheets=sheets, cells=cells)
    got = {r["file_id"]: (r["sheet_index"], r["sheet_name"], r["found"]) for r in jobs.select_data_sheets(spark, d).collect()}
    assert got[1] == (0, "ALL_DATA", True)


def test_missing_all_data_sheet_fails_the_load(spark, tmp_path):
    sheets = [s for s in DEFAULT_SHEETS if s[0] != 2] + [(2, 0, "Summary", 0, 7)]
    d = write_landing(spark, tmp_path, sheets=sheets)
    found = {r["file_id"]: r["found"] for r in jobs.select_data_sheets(spark, d).collect()}
    assert found == {1: True, 2: False}
    with pytest.raises(ValueError, match="no all-data sheet"):
        jobs.load_qc(spark, d)


def test_missing_required_header_fails_the_load(spark, tmp_path):
    cells = header_cells(1, 1) + header_cells(2, 0, HEADER[:-1]) + DEFAULT_CELLS[14:]
    d = write_landing(spark, tmp_path, cells=cells)
    with pytest.raises(ValueError, match="amount"):
        jobs.load_qc(spark, d)


def test_best_mapping_sheet_scores_and_ties(spark, tmp_path):
    sheets = [(1, 0, "Codes", 1, 1), (1, 1, "Lookup", 1, 1), (1, 2, "All data", 0, 7), (2, 0, "ALL DATA", 0, 7)]
    d = write_landing(spark, tmp_path, sheets=sheets, cells=header_cells(1, 2) + header_cells(2, 0))
    assert [tuple(r) for r in jobs.best_mapping_sheet(spark, d).collect()] == [(1, 1, "Lookup", 1)]
    d2 = write_landing(spark, tmp_path / "b", sheets=sheets + [(1, 3, "Mapping schedule", 1, 1)],
                       cells=header_cells(1, 2) + header_cells(2, 0))
    assert [tuple(r) for r in jobs.best_mapping_sheet(spark, d2).collect()] == [(1, 3, "Mapping schedule", 2)]
    d3 = write_landing(spark, tmp_path / "c", sheets=[(1, 0, "Notes", 1, 1), (1, 1, "All data", 0, 7),
                                                      (2, 0, "ALL DATA", 0, 7)],
                       cells=header_cells(1, 1) + header_cells(2, 0))
    with pytest.raises(ValueError, match="mapping sheet"):
        jobs.best_mapping_sheet(spark, d3)


def test_alias_order_then_rightmost_header(spark):
    cells = spark.createDataFrame(
        [(1, 0, 0, 0, "Total", "text"), (1, 0, 0, 1, "Value number", "text"),
         (1, 0, 0, 2, "Org Name", "text"), (1, 0, 0, 3, "ORGNAME", "text"), (1, 0, 0, 4, "ignored", "number")],
        "file_id long, sheet_index int, row_idx int, col_idx int, value string, kind string")
    sheets = spark.createDataFrame([(1, 0)], "file_id long, sheet_index int")
    got = {r["target"]: (r["col_idx"], r["header"]) for r in headers.resolve_columns(cells, sheets, config.DATA_ALIASES).collect()}
    assert got == {"amount": (1, "Value number"), "org_name_raw": (3, "ORGNAME")}


def test_amount_text_parsing_keeps_every_row(spark, tmp_path):
    texts = ["12", "-3.5", "1e3", "1,234", "n/a", " 12 ", "(500)", "NaN", "12.5.1", "", None, "+7", "#REF!"]
    rows = [row(i, 1, "Org A", "TAC08 Op Exp", "EXP0001", t) for i, t in enumerate(texts)]
    d = write_landing(spark, tmp_path, rows=rows)
    fact = jobs.load_returns(spark, d)
    got = sorted((r["amount"] for r in fact.collect()), key=lambda v: (v is None, v))
    want = [Decimal("-3.5"), Decimal("7"), Decimal("12"), Decimal("12"), Decimal("1000")] + [None] * 8
    assert got == want
    assert fact.select("fy", "sector", "source_file", "schema_version").distinct().collect()[0].asDict() == {
        "fy": "2022-23", "sector": "FT", "source_file": "TAC_FTs_2022-23.xlsx", "schema_version": "2022-23"}


def test_repeated_rows_are_kept_and_text_is_untouched(spark, tmp_path):
    rows = [row(1, 2, " Org, B ", "TAC08 op  exp", " EXP0002", "5"), row(2, 2, " Org, B ", "TAC08 op  exp", " EXP0002", "5")]
    d = write_landing(spark, tmp_path, rows=rows)
    got = [tuple(r) for r in jobs.load_returns(spark, d).collect()]
    assert len(got) == 2 and got[0][:6] == (" Org, B ", "TAC08 op  exp", 1, "A01", 10, " EXP0002")


def test_sheet_catalog_has_error_row_for_unreadable_file(spark, tmp_path):
    files = DEFAULT_FILES + [(7, "/landing/returns/archive/bad.xlsx", "bad.xlsx", 1, T0)]
    d = write_landing(spark, tmp_path, files=files)
    got = {(r["file_id"], r["sheet_index"]): (r["sheet_count"], r["error"]) for r in jobs.sheet_catalog(spark, d).collect()}
    assert got[(7, None)] == (0, "unreadable")
    assert got[(1, 2)] == (3, None)


def test_csv_round_trip_keeps_spaces_commas_and_apostrophes(spark, tmp_path):
    # Made-up names for the test.
    data = [("FT", "St Mary’s, Northtown", " EXP0110", "a  "), ("Trust", "Plain", "EXP0001", None)]
    df = spark.createDataFrame(data, "sector string, org_name_raw string, code string, note string")
    sinks.export_csv(df, str(tmp_path / "out"))
    back = sinks.read_csv(spark, str(tmp_path / "out"), df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(data, key=str)


def test_csv_report_is_in_order_with_a_header(spark, tmp_path):
    df = spark.range(40).repartition(4).selectExpr("id", "concat(' ', id) as s")
    sinks.export_csv(df, str(tmp_path / "out"), order_by=["id"])
    lines = [x for p in sorted((tmp_path / "out").glob("part-*")) for x in p.read_text().splitlines() if x != "id,s"]
    assert lines == [f"{i}, {i}" for i in range(40)]


def test_every_missing_column_is_reported(spark, tmp_path, caplog):
    files = [(i, f"/landing/returns/TAC_Trusts_20{i}-{i + 1}.xlsx", f"TAC_Trusts_20{i}-{i + 1}.xlsx", 1, T0) for i in range(10, 16)]
    d = write_landing(spark, tmp_path, files=files, sheets=[(f[0], 0, "All data", 1, 1) for f in files],
                      cells=[(f[0], 0, 0, 0, "SubCode", "text") for f in files])
    jobs.resolve_columns(spark, d)
    assert len([r for r in caplog.records if "has no column for" in r.message]) > 20


def test_published_fact_prunes_year_partitions(spark, tmp_path):
    rows = [row(1, 1, "Org A", "S", "EXP0001", "1"), row(2, 2, "Org B", "S", "EXP0001", "2")]
    d = write_landing(spark, tmp_path, rows=rows)
    fact = jobs.load_returns(spark, d)
    plan = fact.filter("fy = '2023-24'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(fy" in plan and "2023-24" in plan
    assert [r["amount"] for r in fact.filter("fy = '2023-24'").collect()] == [Decimal("2")]


def test_published_table_is_replaced_and_survives_a_failed_write(spark, tmp_path):
    rows = [row(1, 1, "Org A", "S", "EXP0001", "1")]
    d = write_landing(spark, tmp_path, rows=rows)
    tables = str(tmp_path / "tables")
    first = jobs.publish_enriched_view(spark, d, tables=tables)
    assert first.count() == 1
    rows2 = rows + [row(2, 2, "Org B", "S", "EXP0001", "2")]
    d2 = write_landing(spark, tmp_path / "b", rows=rows2)
    jobs.publish_enriched_view(spark, d2, tables=tables)
    later = spark.newSession()
    assert sinks.read_named(later, tables, "fact_enriched").count() == 2
    failing = first.withColumn("amount", F.raise_error(F.lit("made up for the test")))
    with pytest.raises(Exception, match="made up for the test"):
        sinks.publish_named(failing, tables, "fact_enriched")
    assert sinks.read_named(later, tables, "fact_enriched").columns == first.columns
    assert sinks.read_named(later, tables, "fact_enriched").count() == 2


def test_timestamps_do_not_leak_into_the_fact(spark, tmp_path):
    rows = [row(1, 1, "Org A", "S", "EXP0001", "1", loaded_at=dt.datetime(2030, 1, 1))]
    d = write_landing(spark, tmp_path, rows=rows)
    assert jobs.load_returns(spark, d).columns == [
        "org_name_raw", "WorkSheetName", "TableID", "MainCode", "RowNumber", "SubCode",
        "amount", "fy", "sector", "source_file", "schema_version"]


def test_amount_parsing_handles_unicode_padding_and_near_numbers(spark):
    from ledger_spark.functions.text import parse_amount

    cases = {
        " 12 ": Decimal("12"), "\t12 ": Decimal("12"), " 1 ": Decimal("1"),
        "1e5": Decimal("100000"), "-1.5E-3": Decimal("-0.0015"), "+1": Decimal("1"),
        "1.": None, ".5": None, "1d": None, "Infinity": None, "1 2": None, "0x10": None,
        "1e": None, "--1": None, "١٢": None, "  ": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["a"] for r in df.select("t", parse_amount("t").alias("a")).collect()}
    assert got == cases


def test_sheet_rules_pick_the_first_match_per_file(spark):
    from ledger_spark.sources import manifest as mf

    sheets = spark.createDataFrame([
        (1, 0, "Cover"), (1, 2, "All Data"), (1, 1, "ALL_DATA"), (1, 1, "ALL_DATA"),
        (2, 0, "Data (all providers)"), (2, 1, "Pivot - All providers"),
        (3, 0, " tac08 Op Exp"), (3, 1, "TAC09"), (3, 2, "Notes"),
    ], "file_id long, sheet_index int, sheet_name string")
    first = {r["file_id"]: r["sheet_index"] for r in mf.pick_sheets(sheets, mf.norm_name_is("alldata")).collect()}
    assert first == {1: 1}
    both = {r["file_id"]: r["sheet_name"]
            for r in mf.pick_sheets(sheets, mf.name_contains_all(["all", "data"])).collect()}
    assert both == {1: "ALL_DATA", 2: "Data (all providers)"}
    named = [tuple(r) for r in mf.pick_sheets(sheets, mf.name_is("Pivot - All providers")).collect()]
    assert named == [(2, 1, "Pivot - All providers")]
    forms = sorted(r["sheet_index"] for r in mf.pick_sheets(sheets, mf.stripped_name_starts("tac"), first=False).collect())
    assert forms == [0, 1]


def test_edited_register_is_refreshed(spark, tmp_path):
    # Made-up names for the test, among them one with a line break, quotes and a trailing space.
    odd = 'Org "B",\nNorth '
    rows = [row(1, 1, "Org A", "S", "EXP0001", "1"), row(2, 1, odd, "S", "EXP0001", "1"),
            row(3, 1, odd, "S", "EXP0001", "1"), row(4, 1, None, "S", "EXP0001", "1"), row(5, 2, "Org C", "S", "EXP0001", "1")]
    d = write_landing(spark, tmp_path, rows=rows)
    edited = [("FT", odd, "2018-19", "2018-19", 9, "P1", "Org B"), ("FT", "Org Z", "2017-18", "2019-20", 5, "P9", None),
              ("Trust", "Org C", None, None, None, "P2", "C"), ("Trust", "Org C", None, None, None, "P3", "C")]
    sinks.export_csv(spark.createDataFrame(edited, SCHEMAS["provider_register"]), str(tmp_path / "edited"))
    got = {tuple(r) for r in jobs.refresh_provider_register(spark, d, str(tmp_path / "edited")).collect()}
    assert got == {
        ("FT", "Org A", "2022-23", "2022-23", 1, None, None, "new"), ("FT", odd, "2022-23", "2022-23", 2, "P1", "Org B", "kept"),
        ("FT", None, "2022-23", "2022-23", 1, None, None, "new"), ("FT", "Org Z", "2017-18", "2019-20", 0, "P9", None, "gone"),
        ("Trust", "Org C", "2023-24", "2023-24", 1, None, None, "repeated")}


def test_new_code_list_maps_more_rows(spark, tmp_path):
    codes = [("2022-23", "S", "EXP0001", "Rent", "a", 1), ("2023-24", "S", "EXP0001", "Rent", "b", 1)]
    rows = [row(1, 1, "Org A", "S", "EXP0001", "-3"), row(2, 2, "Org C", "S", "EXP0001", "5"), row(3, 2, "Org C", "S", "X", None)]
    d = write_landing(spark, tmp_path, rows=rows, codes=codes)
    before = spark.createDataFrame(codes[:1], SCHEMAS["code_list"])
    got = {tuple(r) for r in jobs.republish_enriched_returns(spark, d, before, tables=str(tmp_path / "tables")).collect()}
    assert got == {("2022-23", "FT", 1, 0, Decimal(0), 1, 0, Decimal(0)), ("2023-24", "Trust", 2, 2, Decimal(5), 2, 1, Decimal(0))}


def test_tables_are_read_in_small_pieces_unless_the_session_says_otherwise(spark):
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    try:
        spark.conf.unset(setting)
        Tables(spark, "folder")
        assert int(spark.conf.get(setting)) == 16 << 20
        spark.conf.set(setting, "64m")
        Tables(spark, "folder")
        assert spark.conf.get(setting) in ("64m", str(64 << 20), f"{64 << 20}b")
    finally:
        spark.conf.set(setting, before)


def test_large_tables_are_merged_in_more_parts(spark, tmp_path):
    size, parts = "spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    d = write_landing(spark, tmp_path, rows=[row(i, 1, "Org A", "S", "EXP0001", "5") for i in range(3)])
    before = spark.conf.get(size)
    try:
        spark.conf.set(size, 100)  # the small table is read in many pieces
        result = jobs.double_counted_amounts(spark, d)
        assert int(spark.conf.get(parts)) >= 2 * Tables(spark, d).return_rows.rdd.getNumPartitions() > 20
        assert [tuple(r)[2:4] for r in result.collect()] == [(3, 2)]
    finally:
        spark.conf.set(size, before)
        spark.conf.unset(parts)

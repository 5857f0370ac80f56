"""Operator edge cases on small made-up tables, each checked against a hand-computed answer."""

from decimal import Decimal

from landing import row, write_landing
from ledger_spark.operators import coverage, evolution, profiling, themes
from ledger_spark.plans import jobs
from ledger_spark.sources.returns import build_fact
from ledger_spark.sources.tables import SCHEMAS, Tables

CELLS = "file_id long, sheet_index int, row_idx int, col_idx int, value string, kind string"
SHEETS = "file_id long, sheet_index int"


def load_fact(spark, d):
    t = Tables(spark, d)
    return build_fact(t.return_files, t.sheet_list, t.workbook_cells, t.return_rows)


def _codes(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["code_list"])


def _mapping_cells(file_id, rows):
    cells = [(file_id, 0, 0, i, h, "text") for i, h in enumerate(["Table", "MainCode", "SubCode", "Row No", "Label"])]
    for r, vals in enumerate(rows, start=1):
        cells += [(file_id, 0, r, i, v, "text") for i, v in enumerate(vals) if v is not None]
    return cells


def _enrich_landing(spark, tmp_path):
    rows = [row(1, 1, "Org A", "TAC08 Op Exp", "EXP0001", "10"),
            row(2, 1, "Org A", "TAC08 Op Exp", "EXP0002", "-4"),
            row(3, 1, "Org Z", "TAC08 Op Exp", "EXP0003", "0"),
            row(4, 2, "Org B", "TAC08 Op Exp", "EXP0001", "0")]
    providers = [("FT", "Org A", "2022-23", "2022-23", 2, "P1", "Org A"),
                 ("FT", "Org A", "2022-23", "2022-23", 2, "P1", "Org A"),
                 ("Trust", "Org B", "2023-24", "2023-24", 1, None, "Org B")]
    codes = [("2022-23", "TAC08 Op Exp", "EXP0001", "IT services", "t.xlsx", 1),
             ("2022-23", "TAC08 OP EXP", "EXP0002", None, "t.xlsx", 1),
             ("2023-24", "TAC08 Op Exp", "EXP0001", "IT services", "t.xlsx", 1),
             ("2023-24", "TAC28 Disclosures", "EXP0001", "Memo line", "t.xlsx", 1)]
    return write_landing(spark, tmp_path, rows=rows, providers=providers, codes=codes)


def test_fan_out_null_labels_and_zero_totals(spark, tmp_path):
    d = _enrich_landing(spark, tmp_path)
    enriched = jobs.enrich_returns(spark, d)
    assert enriched.count() == 6  # Org A rows doubled by the repeated register key
    summary = {(r["fy"], r["sector"]): r.asDict() for r in jobs.unmapped_summary(spark, d).collect()}
    ft = summary[("2022-23", "FT")]
    assert (ft["unmapped_rows"], ft["total_rows"]) == (3, 5)
    assert ft["abs_total"] == Decimal("28") and ft["abs_unmapped"] == Decimal("8")
    assert summary[("2023-24", "Trust")]["share_abs_unmapped"] is None
    weighted = {(r["fy"], r["sector"]): r.asDict() for r in jobs.weighted_code_coverage(spark, d).collect()}
    assert weighted[("2022-23", "FT")]["unmatched_rows"] == 1  # the NULL label still matches here
    diag = {(r["key_set"], r["fy"]): r["fact_rows"] for r in jobs.diagnose_join_keys(spark, d).collect()}
    assert diag[("fy+SubCode", "2023-24")] == 2 and diag[("fy+WorkSheetName+TableID+SubCode", "2023-24")] == 1
    prov = {(r["fy"], r["sector"]): (r["fact_rows"], r["unmatched_rows"]) for r in jobs.provider_coverage(spark, d).collect()}
    assert prov == {("2022-23", "FT"): (5, 1), ("2023-24", "Trust"): (1, 1)}


def test_key_check_lists_sheet_spellings(spark, tmp_path):
    d = _enrich_landing(spark, tmp_path)
    codes = spark.read.parquet(f"{d}/code_list.parquet").union(
        _codes(spark, [("2022-23", "TAC08 op exp", "EXP0001", "x", "t.xlsx", 1)]))
    got = [tuple(r) for r in coverage.code_dimension_key_check(codes).collect()]
    assert got == [("2022-23", "tac08opexp", "EXP0001", 2, ["TAC08 Op Exp", "TAC08 op exp"])]


def test_load_qc_all_null_group_is_zero(spark, tmp_path):
    rows = [row(1, 1, "Org A", "S", "EXP0001", "n/a"), row(2, 2, "Org B", "S", "EXP0001", "3")]
    d = write_landing(spark, tmp_path, rows=rows)
    got = {r["fy"]: (r["amount_rows"], r["amount_sum"]) for r in jobs.load_qc(spark, d).collect()}
    assert got == {"2022-23": (0, Decimal("0")), "2023-24": (1, Decimal("3"))}


def test_one_null_in_a_hundred_is_a_warning(spark):
    df = spark.createDataFrame([(i if i else None,) for i in range(100)], "x int")
    got = profiling.null_profile({"t": df}).collect()[0]
    assert (got["null_count"], got["null_percentage"], got["status"]) == (1, 1.0, "warning")


def test_null_profile_of_chosen_columns_and_only_those_with_nulls(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, "b", None), (3, "c", "d")], "k int, x string, y string")
    picked = {r["column_name"] for r in profiling.null_profile({"t": df}, columns={"t": ["k", "x"]}).collect()}
    assert picked == {"k", "x"}
    with_nulls = {r["column_name"]: r["null_count"]
                  for r in profiling.null_profile({"t": df}, only_with_nulls=True).collect()}
    assert with_nulls == {"x": 1, "y": 1}
    assert profiling.table_preview(df, 2).count() == 2


def test_it_theme_matches_raw_substrings(spark):
    codes = _codes(spark, [("2023-24", "S", "C1", "Audit fees", "f", 1), ("2023-24", "S", "C2", "Other items", "f", 1),
                           ("2023-24", "S", "C3", "IT", "f", 1), ("2023-24", "S", "C4", None, "f", 1)])
    assert sorted(r["SubCode"] for r in themes.search_codes(codes, "it").collect()) == ["C1", "C2"]


def test_theme_summary_follows_intangible_years(spark):
    it = spark.createDataFrame([("2022-23", Decimal(5)), ("2023-24", Decimal(7))], "fy string, total_it_spend decimal(38,6)")
    intang = spark.createDataFrame([("2023-24", Decimal(2))], "fy string, total_intangibles_value decimal(38,6)")
    cons = spark.createDataFrame([], "fy string, total_consultancy_spend decimal(38,6)")
    got = [tuple(r) for r in themes.theme_summary(it, intang, cons).collect()]
    assert got == [("2023-24", Decimal(7), Decimal(2), Decimal(0))]
    millions = [tuple(r) for r in themes.theme_summary(it, intang, cons, scale=1_000_000).collect()]
    assert millions == [("2023-24", Decimal("0.000007"), Decimal("0.000002"), Decimal(0))]


def test_code_that_leaves_and_returns_is_new_again(spark):
    codes = _codes(spark, [("2021-22", "S", "A", "a", "f", 1), ("2021-22", "S", "B", "b", "f", 1),
                           ("2022-23", "S", "B", "b", "f", 1),
                           ("2023-24", "S", "A", "a", "f", 1), ("2023-24", "S", "B", "b", "f", 1)])
    got = {r["fy"]: (r["total_codes"], r["new_codes"], r["removed_codes"]) for r in evolution.code_evolution(codes).collect()}
    assert got == {"2021-22": (2, 2, 0), "2022-23": (1, 0, 1), "2023-24": (2, 1, 0)}
    prev = 0
    for fy in sorted(got):
        total, new, removed = got[fy]
        assert total == prev + new - removed
        prev = total


def test_history_takes_first_non_null_label(spark):
    codes = _codes(spark, [("2021-22", "S2", "A", None, "f", 1), ("2021-22", "S1", "A", None, "f", 1),
                           ("2022-23", "S1", "A", "Later", "f", 1), ("2023-24", "S1", "A", "Latest", "f", 1)])
    r = evolution.code_history(codes).collect()[0]
    assert (r["financial_years"], r["label"], r["primary_worksheet"], r["num_years"]) == (
        "2021-22, 2022-23, 2023-24", "Later", "S1", 3)


def test_entry_exit_aligns_on_year(spark):
    prov = spark.createDataFrame([("FT", "a", "2017-18", "2019-20", 1, "1", "a"),
                                  ("FT", "b", "2018-19", None, 1, "2", "b")], SCHEMAS["provider_register"])
    got = {r["fy"]: (r["entered"], r["exited"]) for r in evolution.provider_entry_exit(prov).collect()}
    assert got == {"2017-18": (1, 0), "2018-19": (1, 0), "2019-20": (0, 1)}


def test_table_profile_matches_schema_and_counts(spark):
    a = spark.createDataFrame([(1, "x"), (2, None)], "id bigint, name string")
    b = spark.createDataFrame([], "v decimal(28,6)")
    got = sorted(tuple(r) for r in profiling.table_profile({"a": a, "b": b}).collect())
    assert got == [("a", "id", 1, "bigint", 2, 2), ("a", "name", 2, "string", 2, 2), ("b", "v", 1, "decimal(28,6)", 0, 1)]


FACT_MIN = "fy string, sector string, org_name_raw string, amount decimal(28,6)"


def test_sector_growth_skips_gaps_and_guards_zero(spark):
    fact = spark.createDataFrame([
        ("2019-20", "FT", "A", Decimal("100")), ("2019-20", "FT", "B", Decimal("-20")),
        ("2021-22", "FT", "A", Decimal("40")),  # 2020-21 has no FT rows: compared with 2019-20
        ("2019-20", "Trust", "C", Decimal("0")),
        ("2020-21", "Trust", "C", Decimal("5")),  # previous total is 0: no percentage
        ("2021-22", "Trust", "C", None),  # all amounts NULL: total NULL
        ("2022-23", "Trust", "C", Decimal("7")),
    ], FACT_MIN)
    got = {(r["fy"], r["sector"]): (r["records"], r["prev_fy"], r["change_amount"], r["growth_pct"])
           for r in profiling.sector_growth(fact).collect()}
    assert got == {
        ("2019-20", "FT"): (2, None, None, None),
        ("2021-22", "FT"): (1, "2019-20", Decimal("-40"), -50.0),
        ("2019-20", "Trust"): (1, None, None, None),
        ("2020-21", "Trust"): (1, "2019-20", Decimal("5"), None),
        ("2021-22", "Trust"): (1, "2020-21", None, None),
        ("2022-23", "Trust"): (1, "2021-22", None, None),
    }


def test_provider_spend_by_year_counts_each_register_key_once(spark):
    fact = spark.createDataFrame([
        ("2022-23", "FT", "North Trust", Decimal("10")), ("2022-23", "FT", "North Trust", Decimal("-4")),
        ("2022-23", "FT", "NORTH TRUST ", None), ("2023-24", "FT", "North Trust", Decimal("1")),
        ("2022-23", "Trust", "North Trust", Decimal("100")),  # same spelling, other sector: not registered
        ("2022-23", "FT", "Unlisted", Decimal("9")),
    ], FACT_MIN)
    providers = spark.createDataFrame([
        ("FT", "North Trust", "P1"), ("FT", "North Trust", "P1"),  # a repeated register row
        ("FT", "NORTH TRUST ", "P1"), ("FT", "Nowhere", None),
    ], "sector string, org_name_raw string, provider_id string")
    got = {(r["provider_id"], r["fy"]): (r["rows"], r["total_amount"], r["abs_amount"], r["n_spellings"])
           for r in evolution.provider_spend_by_year(fact, providers).collect()}
    assert got == {
        ("P1", "2022-23"): (3, Decimal("6"), Decimal("14"), 2),
        ("P1", "2023-24"): (1, Decimal("1"), Decimal("1"), 1),
    }


def test_code_label_changes_ignore_padding_and_order(spark):
    codes = _codes(spark, [
        ("2019-20", "TAC08", "EXP0001", "Rent", None, None),
        ("2020-21", "TAC08", "EXP0001", "  Rent ", None, None),  # padding only: no change
        ("2021-22", "TAC08", "EXP0001", "Rates", None, None),
        ("2021-22", "TAC09", "EXP0001", "Rent", None, None),
        ("2023-24", "TAC08", "EXP0001", "Rent", None, None),  # compared with 2021-22, the previous listing
        ("2019-20", "TAC08", "EXP0002", None, None, None),
        ("2020-21", "TAC08", "EXP0002", "   ", None, None),  # blank and NULL labels are both empty
        ("2021-22", "TAC08", "EXP0002", "Memo", None, None),
    ])
    got = {(r["SubCode"], r["fy"]): (r["prev_fy"], r["labels"], r["prev_labels"])
           for r in evolution.code_label_changes(codes).collect()}
    assert got == {
        ("EXP0001", "2021-22"): ("2020-21", ["Rates", "Rent"], ["Rent"]),
        ("EXP0001", "2023-24"): ("2021-22", ["Rent"], ["Rates", "Rent"]),
        ("EXP0002", "2021-22"): ("2020-21", ["Memo"], []),
    }


FACT = ("org_name_raw string, WorkSheetName string, TableID int, MainCode string, RowNumber int, SubCode string, "
        "amount decimal(28,6), fy string, sector string")


def test_repeated_rows_inflate_totals(spark):
    from ledger_spark.operators.profiling import double_counted_amounts
    row = ("Org", "S", 1, "A", None, "X", Decimal("-5"), "2022-23", "FT")
    fact = spark.createDataFrame([row, row, row, (*row[:6], None, *row[7:]), (*row[:6], Decimal("7"), *row[7:])], FACT)
    assert [tuple(r) for r in double_counted_amounts(fact).collect()] == [("2022-23", "FT", 5, 2, -8, -10, 10)]


def test_categories_need_agreeing_lines(spark):
    fact = spark.createDataFrame([("Org", "S", 1, "A", 1, c, Decimal(a), "2022-23", "FT") for c, a in (("X", 3), ("X", -1), ("Y", 4), ("Z", 0))], FACT)
    lines = spark.createDataFrame([(1, "A", 1, "X", "IT", None, "Y"), (1, "A", 1, "X", "IT", None, "Y"), (1, "A", 1, "Y", "IT", None, "Y"),
                                   (1, "A", 1, "Y", None, None, "N")],
                                  "TableID int, MainCode string, RowNumber int, SubCode string, category_1 string, category_2 string, is_digital_data_it string")
    out = {r["category_1"]: tuple(r)[5:] for r in coverage.spend_by_line_category(fact, lines).collect()}
    assert out == {"IT": (2, 2, 4, 0.5), None: (2, 4, 4, 0.5)}


def test_labels_come_from_the_nearest_year(spark):
    groups = spark.createDataFrame([("2021-22", "FT", "Sheet 1", 1, " X", 3, 2, Decimal(9), Decimal(5)), ("2021-22", "FT", "Sheet 1", 2, "Q", 1, 1, Decimal(1), Decimal(1))],
                                   "fy string, sector string, WorkSheetName string, TableID int, SubCode string, total_rows long, "
                                   "unmapped_rows long, abs_total decimal(38,6), abs_unmapped decimal(38,6)")
    codes = spark.createDataFrame([("2022-23", "sheet1", "X ", "late"), ("2020-21", "SHEET 1", "X", "b"), ("2020-21", "sheet1", "X", "a"), ("none", "sheet1", "X", "no")],
                                  "fy string, WorkSheetName string, SubCode string, subcode_label string")
    out = {r["SubCode"]: tuple(r)[3:] for r in coverage.propose_code_labels(groups, codes).collect()}
    assert out == {" X": (2, 5, "2020-21", "a"), "Q": (1, 1, None, None)}


def test_a_converted_provider_counts_its_spelling_once(spark):
    from ledger_spark.operators.evolution import provider_name_variants, provider_spend_by_year
    fact = spark.createDataFrame([("Org", "S", 1, "A", 1, "X", Decimal(1), "2022-23", s) for s in ("FT", "Trust")], FACT)
    register = spark.createDataFrame([(s, "Org", "P1") for s in ("FT", "Trust")], "sector string, org_name_raw string, provider_id string")
    assert provider_name_variants(fact, register).first()["n_spellings"] == 1
    assert provider_spend_by_year(fact, register).first()["n_spellings"] == 1

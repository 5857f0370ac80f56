"""A folder of workbook files becomes landing tables. Organisations and amounts are made up for the test."""

from collections import Counter
from decimal import Decimal

from ledger_spark.plans import jobs
from ledger_spark.sources.tables import SCHEMAS, Tables
from test_workbooks import _book, _damaged

HEADER = ["Total", "OrgName", "WorkSheetName", "Table ID", "MainCode", "Row Number", "SubCode"]


def test_folder_of_workbooks(spark, tmp_path):
    line = ["Org A ", "TAC08 Op Exp", 3, "A01", 4, "EXP0001"]
    good = _book({"Notes": [["x", "y"]], "All_data": [HEADER, [1.5, *line], [None] * 7, ["n/a", *line]], "ALL DATA": [HEADER, [9, *line]]})
    source, out = tmp_path / "in coming", str(tmp_path / "landed")
    files = {"returns/TAC_FTs_2021-22.xlsx": good, "returns/TAC_Trusts_2022-23.xlsx": good, "returns/archive/TAC_FTs_2021-22.xlsx": good,
             "returns/TAC_FTs_2022-23.xlsx": _damaged(good)["cut off"], "returns/TAC_FTs_2020-21.xlsx": _book({"All data": [HEADER[:-1], [1]]}),
             "returns/TAC_FTs_2021-22 (1).xlsx": good, "returns/readme.txt": b"text",
             "templates/form 202223.xlsx": _book({"TAC08": [["Table ID", 8], ["Rent", "EXP0001"]]})}
    for name, content in files.items():
        (source / name).parent.mkdir(parents=True, exist_ok=True)
        (source / name).write_bytes(content)

    fact = jobs.load_workbook_folder(spark, str(source), out)
    rows = Counter((r.fy, r.sector, r.SubCode, r.TableID, r.RowNumber, r.amount) for r in fact.collect())
    assert rows == Counter((fy, sector, "EXP0001", 3, 4, amount) for fy, sector in (("2021-22", "FT"), ("2022-23", "Trust"))
                           for amount in (Decimal("1.5"), None))
    aside = {r.file_name: r.reason for r in spark.read.csv(f"{out}/set_aside", header=True).collect()}
    assert sorted(aside) == ["TAC_FTs_2020-21.xlsx", "TAC_FTs_2021-22 (1).xlsx", "TAC_FTs_2022-23.xlsx"]
    assert aside["TAC_FTs_2020-21.xlsx"] == "no column for SubCode"

    t = Tables(spark, out)
    for name in ("return_files", "sheet_list", "workbook_cells", "return_rows"):
        assert getattr(t, name).schema.simpleString() == SCHEMAS[name].simpleString()
    assert t.return_files.count() == 7
    assert t.return_rows.select("line_no").distinct().count() == t.return_rows.count() == 9
    assert {tuple(r)[1:] for r in t.sheet_list.join(t.return_files.where("path = '/landing/returns/TAC_FTs_2021-22.xlsx'"), "file_id", "left_semi").collect()} == {
        (0, "Notes", 1, 2), (1, "All_data", 4, 7), (2, "ALL DATA", 2, 7)}
    assert jobs.template_manifest(spark, out).first().fy == "2022-23"
    assert jobs.sheet_table_ids(spark, out).count() == 1

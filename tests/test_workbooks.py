"""Workbook decoding on a small workbook written by the test.

The workbook content (sheet names, labels, codes) is made up for the test.
"""

import io
import xml.etree.ElementTree as ET
import zipfile
from decimal import Decimal

from pyspark.sql import functions as F

from ledger_spark.sources import sinks, submissions
from ledger_spark.sources.sinks import read_parts
from ledger_spark.sources.submissions import data_rows, load_releases, read_submissions
from ledger_spark.sources.workbooks import _read_part, _row_cells, _spread, column_index, named_cells, unpack_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _workbook() -> bytes:
    sheet1 = (f'<worksheet xmlns="{MAIN}"><sheetData>'
              '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="inlineStr"><is><t>Code</t></is></c></row>'
              '<row r="3"><c r="A3" t="s"><v>1</v></c><c t="n"><v>12.5</v></c><c><v>7</v></c></row>'
              '<row><c r="B4" t="b"><v>1</v></c><c r="C4" t="e"><v>#REF!</v></c>'
              '<c r="D4" t="str"><f>A1&amp;"x"</f><v>Rentx</v></c><c r="E4" t="e"><f>SUM()</f></c>'
              '<c r="F4" t="s"><v>2</v></c></row>'
              '<row r="30"><c r="AA30" t="inlineStr"><is><r><t>rich </t></r><r><t>text</t></r></is></c></row>'
              '</sheetData></worksheet>')
    sheet2 = f'<worksheet xmlns="{MAIN}"><sheetData/></worksheet>'
    shared = (f'<sst xmlns="{MAIN}"><si><t>Rent</t></si><si><r><t>Rates </t></r><r><t>and levies</t></r></si>'
              '<si><t xml:space="preserve"> EXP0100 </t></si></sst>')
    wb = (f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets><sheet name="TAC08 Op Exp" sheetId="1" r:id="rId7"/>'
          '<sheet name="Empty" sheetId="2" r:id="rId8"/></sheets></workbook>')
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId8" Target="worksheets/b.xml"/><Relationship Id="rId7" Target="/xl/worksheets/a.xml"/>'
            '</Relationships>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", wb)
        zf.writestr("xl/_rels/workbook.xml.rels", rels)
        zf.writestr("xl/sharedStrings.xml", shared)
        zf.writestr("xl/worksheets/a.xml", sheet1)
        zf.writestr("xl/worksheets/b.xml", sheet2)
    return buf.getvalue()


WANT = {
    (0, 0, "Rent", "text"), (0, 2, "Code", "text"),
    (2, 0, "Rates and levies", "text"), (2, 1, "12.5", "number"), (2, 2, "7", "number"),
    (3, 1, "TRUE", "bool"), (3, 2, "#REF!", "error"), (3, 3, "Rentx", "text"), (3, 4, "=SUM()", "error"),
    (3, 5, " EXP0100 ", "text"), (29, 26, "rich text", "text"),
}


def test_column_letters():
    assert [column_index(x) for x in ("A", "Z", "AA", "AZ", "BA")] == [0, 25, 26, 51, 52]


def test_cells(spark):
    df = spark.createDataFrame([(1, _workbook()), (2, b"garbage"), (3, None)], "file_id long, content binary")
    books = unpack_workbooks(df)
    got = named_cells(books).collect()
    assert {(r["row_idx"], r["col_idx"], r["value"], r["kind"]) for r in got} == WANT
    assert {(r["file_id"], r["sheet_index"], r["sheet_name"]) for r in got} == {(1, 0, "TAC08 Op Exp")}
    assert books.sheets().count() == 2 and sorted(r["file_id"] for r in books.faults().collect()) == [2, 3]


def test_small_workbooks_are_decoded_where_they_are_opened(spark):
    """No sheet or shared string of theirs is stored to be read and joined again; a faulty one leaves no cells."""
    broken = _with_part(_workbook(), "xl/worksheets/b.xml", "<worksheet><sheetData>")
    books = unpack_workbooks(spark.createDataFrame([(1, _workbook()), (2, broken)], "file_id long, content binary"))
    kinds = {(r["file_id"], r["kind"]) for r in books.table.select("file_id", "kind").collect()}
    assert kinds == {(1, "sheet"), (1, "cells"), (2, "sheet"), (2, "fault")}
    assert {(r["row_idx"], r["col_idx"], r["value"], r["kind"]) for r in books.cells().collect()} == WANT


def test_plain_rows_read_as_the_xml_parser_reads_them():
    rows = ('<row r="2" spans="1:3"><c r="A2" s="4" t="s"><v>7</v></c><c r="C2"><f>1+1</f><v>2</v></c><c r="D2"/></row>',
            '<row/><row r="5"/><row><c r="B6" t="b"><v>0</v></c><c r="C6" t="e"><f t="shared" si="0"/><v>#N/A</v></c></row >',
            '<row r="9"><c r="A9"><v>1</v></c><c><v>2</v></c><c r="AB9" t="str"><v>a &amp; b</v></c><c r="AC9"><v/></c></row>',
            '<row><c r="A10" t="inlineStr"><is><t>x</t></is></c><c r="B10"><f>A1</f></c></row>',
            '<row r="12"><!-- <c r="A12"><v>1</v></c> --><c r="B12"><v>3</v></c></row>')
    for some in (*rows, "".join(rows[:4]), "".join(rows)):
        xml = f'<rows xmlns="{MAIN}">{some}</rows>'.encode()
        assert _read_part(xml, 1) == list(_row_cells(ET.fromstring(xml), 1)) != []


def test_large_sheet_is_read_by_many_tasks(spark):
    """Rows keep their numbers across parts, whether the sheet gives them or not."""
    n = 60_000
    book = _book({"All data": [[i, f"text &lt;/row> {i}"] for i in range(n)]})
    rows = "".join(f'<x:row r="{2 * i + 1}"><x:c><x:v>{i}</x:v></x:c></x:row><x:row/>' for i in range(n))
    prefixed = _with_part(book, "xl/worksheets/0.xml", f'<x:worksheet xmlns:x="{MAIN}"><x:sheetData>{rows}</x:sheetData></x:worksheet>')
    books = unpack_workbooks(spark.createDataFrame([(1, book), (2, prefixed)], "file_id long, content binary"))
    cells = books.cells()
    assert cells.where("file_id = 1 AND col_idx = 0 AND value = cast(row_idx AS string)").count() == n
    assert cells.where("file_id = 1 AND value = concat('text </row> ', row_idx)").count() == n
    assert cells.where("file_id = 2 AND row_idx = 2 * value").count() == n
    assert cells.select(F.spark_partition_id()).distinct().count() > 1


def test_tasks_follow_bytes_not_rows(spark):
    small = spark.createDataFrame([(i, b"x" * 10) for i in range(400)], "file_id long, xml binary")
    large = spark.createDataFrame([(i, b"x" * 3000) for i in range(8)] + [(9, None)], "file_id long, xml binary")
    assert _spread(small, "xml", 2000).rdd.getNumPartitions() == 2
    assert _spread(large, "xml", 6000).rdd.getNumPartitions() == 4 and _spread(large, "xml", 6000).count() == 9
    assert _spread(small.limit(0), "xml", 2000).rdd.getNumPartitions() == 1


def _with_part(book: bytes, name: str, xml: str) -> bytes:
    """The same workbook with other content for one part."""
    buf = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(book)) as old, zipfile.ZipFile(buf, "w") as new:
        for part in old.namelist():
            new.writestr(part, xml if part == name else old.read(part))
    return buf.getvalue()


def _damaged(book: bytes) -> dict[str, bytes]:
    """Copies of a workbook with one fault each, made for the test."""
    compressed = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(book)) as old, zipfile.ZipFile(compressed, "w", zipfile.ZIP_DEFLATED) as new:
        for part in old.namelist():
            new.writestr(part, old.read(part))
        sheet = old.read("xl/worksheets/0.xml").decode()
    content = bytearray(compressed.getvalue())
    at = content.index(b"xl/worksheets/0.xml") + 60
    content[at:at + 20] = bytes(20)
    locked = bytearray(book)  # the flag of password-protected parts, in both places that hold it
    for mark, offset in ((b"PK\x03\x04", 6), (b"PK\x01\x02", 8)):
        start = 0
        while (start := locked.find(mark, start)) >= 0:
            locked[start + offset] |= 1
            start += 4
    return {"damaged data": bytes(content), "password": bytes(locked), "cut off": book[:len(book) // 2],
            "sheet breaks off": _with_part(book, "xl/worksheets/0.xml", sheet[:len(sheet) // 2])}


def test_damaged_workbooks_are_set_aside(spark):
    header = ["Total", "OrgName", "WorkSheetName", "Table ID", "MainCode", "Row Number", "SubCode"]
    good = _book({"All data": [header] + [[i, "Org A", "TAC08", 1, "A01", 2, "EXP"] for i in range(400)]})
    faulty = _damaged(good)
    books = [(i, "TAC_FTs_2022-23.xlsx", x) for i, x in enumerate([good, *faulty.values()])]
    fact, aside = read_submissions(spark.createDataFrame(books, "book_id long, file_name string, content binary"))
    assert {r["book_id"]: r["count"] for r in fact.groupBy("book_id").count().collect()} == {0: 400}
    reasons = {r["book_id"]: r["reason"] for r in aside.collect()}
    assert sorted(reasons) == [1, 2, 3, 4] and all(reasons.values())


def _book(sheets: dict) -> bytes:
    """A workbook of the given sheets; each is a list of rows, numbers become number cells and None no cell."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        names = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="r{i}"/>' for i, n in enumerate(sheets))
        links = "".join(f'<Relationship Id="r{i}" Target="worksheets/{i}.xml"/>' for i in range(len(sheets)))
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{names}</sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{links}</Relationships>')
        for i, rows in enumerate(sheets.values()):
            cells = lambda row: "".join("<c/>" if v is None else f"<c><v>{v}</v></c>" if not isinstance(v, str)
                                        else f'<c t="inlineStr"><is><t>{v}</t></is></c>' for v in row)
            body = "".join(f"<row>{cells(row)}</row>" for row in rows)
            zf.writestr(f"xl/worksheets/{i}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>')
    return buf.getvalue()


def test_submitted_workbooks_become_fact_rows_or_are_set_aside(spark):
    # Made-up organisations and amounts.
    header = ["Total", "OrgName", "WorkSheetName", "Table ID", "MainCode", "Row Number", "SubCode"]
    line = ["Org A ", "TAC08 Op Exp", 3.9, "A01", "n/a", "EXP0001"]
    good = _book({"Notes": [["x"]], "All_data": [
        header, [1234.0000005, *line], [1234.0000005, *line], [None] * 7, ["1,234", *line], [" 12 ", "Org B"]]})
    name = "TAC_FTs_2022-23.xlsx"
    books = [(1, name, good), (2, "tac_FTs_2022-23.xlsx", good), (3, name, b"<html>"), (4, name, None),
             (5, name, _book({"Notes": [header]})), (6, name, _book({"ALL DATA": [header[:-1]], "All data": [header]})),
             (7, name, _book({"ALL DATA": [], "All data": [header, [1, *line]]}))]
    fact, aside = read_submissions(spark.createDataFrame(books, "book_id long, file_name string, content binary"))
    rows = sorted(tuple(r) for r in fact.select("book_id", "row_idx", "org_name_raw", "TableID", "RowNumber", "amount", "fy", "sector").collect())
    half_up = Decimal("1234.000001")
    assert rows == [(1, 1, "Org A ", 3, None, half_up, "2022-23", "FT"), (1, 2, "Org A ", 3, None, half_up, "2022-23", "FT"),
                    (1, 4, "Org A ", 3, None, None, "2022-23", "FT"), (1, 5, "Org B", None, None, Decimal(12), "2022-23", "FT")]
    reasons = {r["book_id"]: r["reason"] for r in aside.collect()}
    assert sorted(reasons) == [2, 3, 4, 5, 6, 7]
    assert all(reasons[i].startswith("not a readable workbook") for i in (3, 4)) and reasons[5] == "no all-data sheet"
    assert reasons[6] == "no column for SubCode" and reasons[7].startswith("no column for org_name_raw, ")


def test_tasks_that_put_rows_together_follow_the_number_of_cells(spark, monkeypatch):
    # Made-up cells: rows 1 to 200 with a repeated cell, a table number that is text, a row without a column of the fact and an empty sheet.
    cells = [(1, 0, row, column, value, kind) for row in range(1, 201)
             for column, value, kind in ((0, f"Org {row}", "text"), (0, "A", "text"), (1, "7" if row % 2 else "n/a", "number" if row % 2 else "text"))]
    cells = spark.createDataFrame(cells + [(1, 0, 201, 9, "x", "text"), (2, 0, 0, 0, "OrgName", "text")],
                                  "file_id long, sheet_index int, row_idx int, col_idx int, value string, kind string")
    columns = spark.createDataFrame([(1, 0, "org_name_raw", 0, "Org"), (1, 0, "TableID", 1, "Table"), (2, 0, "org_name_raw", 0, "Org")],
                                    "file_id long, sheet_index int, target string, col_idx int, header string")
    want = {(1, row, f"Org {row}", 7 if row % 2 else None, None) for row in range(1, 201)}
    for most, tasks in ((100, 7), (1000, 1)):
        monkeypatch.setattr(submissions, "CELLS_PER_TASK", most)
        rows = data_rows(cells, columns)
        assert rows.rdd.getNumPartitions() == tasks
        found = [(r.file_id, r.row_idx, r.org_name_raw, r.TableID, r.SubCode) for r in rows.collect()]
        assert len(found) == 200 and set(found) == want
    assert data_rows(cells.limit(0), columns).count() == 0


def test_replaced_parts_are_written_without_sorting_rows_by_part(spark, tmp_path, monkeypatch):
    used, open_files = [], sinks._open_files
    monkeypatch.setattr(sinks, "_open_files", lambda session: used.append(session) or open_files(session))
    rows = spark.createDataFrame([(i, f"202{i % 3}-2{i % 3 + 1}", "FT") for i in range(30)], "amount int, fy string, sector string")
    table = sinks.replace_parts(rows, str(tmp_path), "rows", rows)
    assert used == [spark] and sorted(map(tuple, table.collect())) == sorted(map(tuple, rows.collect()))


def test_corrected_workbooks_replace_their_predecessors(spark, tmp_path):
    """Loading all versions at once or one by one ends in the same table, and only changed parts are written."""
    header = ["Total", "OrgName", "WorkSheetName", "Table ID", "MainCode", "Row Number", "SubCode"]

    def book(*amounts):  # made-up organisations and amounts
        return _book({"All data": [header] + [[x, f"Org {i}", "TAC08", 1, "A", 2, "E"] for i, x in enumerate(amounts)]})

    a, b, c = (f"TAC_{x}.xlsx" for x in ("FTs_2021-22", "FTs_2022-23", "Trusts_2022-23"))
    good = book(7, 8)
    versions = [(3, "1/" + a, a, 1, book(1, 2)), (9, "1/" + a, a, 1, book(1, 2, 3)), (1, "1/" + b, b, 1, book(5)), (2, "2/" + b, b, 2, good),
                (5, "1/" + b, b, 5, _damaged(book(4))["damaged data"]), (6, "2/" + b, b, 6, book(7)), (7, "1/" + c, c, 7, b"<html>"),
                (8, "2/" + b, b, 4, good)]
    releases = spark.createDataFrame(versions, "release_id long, path string, file_name string, released_at long, content binary").withColumn(
        "released_at", F.timestamp_seconds("released_at")).cache()
    want = [(1, 5, "2022-23"), (6, 7, "2022-23"), (9, 1, "2021-22"), (9, 2, "2021-22"), (9, 3, "2021-22")]

    def rows(table):
        return sorted((r["release_id"], int(r["amount"]), r["fy"]) for r in table.collect())

    table, aside = load_releases(releases, str(tmp_path / "once"))
    assert rows(table) == want and sorted(r["release_id"] for r in aside.collect()) == [5, 7]
    folder, files = str(tmp_path / "steps"), set()
    for wanted in ("released_at < timestamp_seconds(3)", "release_id = 5", "release_id = 6", "release_id = 8"):
        before = files
        table, _ = load_releases(releases.where(wanted), folder)
        files = set(table.inputFiles())
    assert rows(table) == want and files == before
    kept = [f for f in files if "2021-22" in f]
    load_releases(releases.where("release_id = 6").withColumn("released_at", F.timestamp_seconds(F.lit(99))), folder)
    table = read_parts(spark, folder, "published_returns", table.schema)
    assert rows(table) == want and set(kept) < set(table.inputFiles()) != files

"""Decoding of binary workbooks (Office Open XML spreadsheets) into positioned cells.

Input is a DataFrame with one row per workbook, ``file_id`` and ``content`` (the
file bytes), such as ``spark.read.format("binaryFile")`` joined to the file
inventory. A workbook is an archive and cannot be split, so it is decoded in two steps:

1. :func:`unpack_workbooks` streams each archive once into a table in the shared
   folder. A workbook of a few megabytes becomes its sheet names and finished cells. A
   larger one becomes sheet names, shared strings, and the sheets' XML cut between rows into
   parts of about a megabyte. Damage is found here, because every sheet is read to its end.
2. :meth:`Unpacked.cells` reads the finished cells. It deals the parts to tasks, reads their
   cells and joins the shared strings, so one large sheet keeps all cores busy.

``kind`` of a cell is 'text', 'number', 'bool' or 'error'; numbers keep the text as
stored, booleans read TRUE or FALSE, and a formula without a stored result reads as
'=' plus the formula. Blank cells are left out.
"""

from __future__ import annotations

import io
import re
import xml.etree.ElementTree as ET
import zipfile
import zlib
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, chain
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_spark.session import run_dir

PART_BYTES = 1 << 20
#: Bytes of sheets, and of packed workbooks, that one task reads. A workbook whose sheets fit in one task is not cut into parts.
TASK_BYTES = 4 * PART_BYTES
PACKED_TASK_BYTES = PART_BYTES
CELLS_AT_ONCE = 20_000
#: Rows of the unpacked table: a sheet's name, finished cells of a sheet, a shared string, a part of a sheet, or a fault and its reason.
UNPACKED = ("file_id long, kind string, sheet_index int, position int, text string, xml binary, "
            "sheet_name string, cells array<struct<row_idx: int, col_idx: int, value: string, kind: string>>")
CELLS = "file_id long, sheet_index int, sheet_name string, row_idx int, col_idx int, value string, kind string, shared int"
DAMAGE = (zipfile.BadZipFile, zlib.error, EOFError, OSError, RuntimeError, NotImplementedError)
KINDS = {"s": "text", "inlineStr": "text", "str": "text", "b": "bool", "e": "error"}
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")
_ROW = re.compile(rb"<(?:[\w.-]+:)?row(?:\s[^>]*)?>")
_ROW_END = re.compile(rb"</(?:[\w.-]+:)?row\s*>")
_ROW_NUMBER = re.compile(rb"""\sr\s*=\s*["'](\d+)""")
#: The start of a row, and a cell that has a position and at most a formula and a plain stored value.
_ROW_START = re.compile(r"(<row(?:\s[^>]*|/)?>)")
_PLAIN_CELL = re.compile(r'''<c r="([A-Z]+)[0-9]+"(?: s="[0-9]+")?(?: t="(n|s|str|b|e)")?'''
                         r"(?:/>|>(?:<f[^>]*/>|<f[^>]*>[^<]*</f>)?<v>([^<&\r]*)</v></c>)")
_NAMESPACE = re.compile(rb"""xmlns(?::[\w.-]+)?\s*=\s*(?:"[^"]*"|'[^']*')""")
_LINK = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


@dataclass(frozen=True)
class Unpacked:
    """Workbooks unpacked to the shared folder."""

    table: DataFrame

    def sheets(self) -> DataFrame:
        """Every sheet of every readable workbook (file_id, sheet_index, sheet_name), empty and hidden ones included."""
        return self.table.where("kind = 'sheet'").select("file_id", "sheet_index", F.col("text").alias("sheet_name"))

    def faults(self) -> DataFrame:
        """Workbooks that cannot be read in full (file_id, fault)."""
        return self.table.where("kind = 'fault'").groupBy("file_id").agg(F.min("text").alias("fault"))

    def cells(self, chosen: DataFrame | None = None) -> DataFrame:
        """Cells of all sheets of workbooks without a fault, or of the ``chosen`` sheets (file_id, sheet_index)."""
        return self.named_cells(chosen).drop("sheet_name")

    def named_cells(self, chosen: DataFrame | None = None) -> DataFrame:
        """The same cells with their sheet's name."""
        columns = ["file_id", "sheet_index", "sheet_name", "row_idx", "col_idx", "value", "kind"]
        whole = self.table.where("kind = 'cells'").select("file_id", "sheet_index", "sheet_name", "cells")
        parts = (self.table.where("kind = 'part'").select("file_id", "sheet_index", "sheet_name", "position", "xml")
                 .join(self.faults(), "file_id", "left_anti"))
        if chosen is not None:
            chosen = chosen.select("file_id", "sheet_index").distinct()
            whole, parts = (df.join(chosen, ["file_id", "sheet_index"], "left_semi") for df in (whole, parts))
        strings = self.table.where("kind = 'string'").select("file_id", F.col("position").alias("shared"), "text")
        found = _spread(parts, "xml", TASK_BYTES).mapInArrow(_part_cells, CELLS).join(strings, ["file_id", "shared"], "left")
        found = found.withColumn("value", F.coalesce("value", "text")).where("value != ''").select(columns)
        return whole.select("file_id", "sheet_index", "sheet_name", F.inline("cells")).union(found)


def unpack_workbooks(binaries: DataFrame) -> Unpacked:
    """Unpack every workbook of ``binaries`` (file_id, content) once; a faulty one does not stop the others."""
    path = run_dir(binaries.sparkSession, "unpacked")
    _spread(binaries.select("file_id", "content"), "content", PACKED_TASK_BYTES).mapInArrow(_unpack, UNPACKED).write.partitionBy("kind").parquet(path)
    return Unpacked(binaries.sparkSession.read.schema(UNPACKED).parquet(path))


def _spread(df: DataFrame, column: str, task_bytes: int) -> DataFrame:
    """Deal rows to as many tasks as the bytes in ``column`` need, however many or few rows hold them."""
    rows, size = df.agg(F.count(column), F.sum(F.length(column))).first()
    return df.repartition(max(1, min(rows, -(-(size or 0) // task_bytes))))


def named_cells(books: Unpacked) -> DataFrame:
    """Positioned cells of every workbook, with their sheet's name."""
    return books.named_cells()


@lru_cache(maxsize=20_000)
def column_index(letters: str) -> int:
    """'A' -> 0, 'Z' -> 25, 'AA' -> 26."""
    n = 0
    for letter in letters:
        n = n * 26 + ord(letter) - 64
    return n - 1


@lru_cache(maxsize=1000)
def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _text_of(item: ET.Element) -> str:
    """All text runs below an item, joined (plain or formatted in runs)."""
    return "".join(t.text or "" for t in item.iter() if _local(t.tag) == "t")


def _unpack(batches):
    """Unpacked rows of each workbook, passed on whenever a few megabytes have gathered."""
    cell = pa.struct([("row_idx", pa.int32()), ("col_idx", pa.int32()), ("value", pa.string()), ("kind", pa.string())])
    schema = pa.schema([("file_id", pa.int64()), ("kind", pa.string()), ("sheet_index", pa.int32()), ("position", pa.int32()),
                        ("text", pa.string()), ("xml", pa.binary()), ("sheet_name", pa.string()), ("cells", pa.list_(cell))])

    def batch_of(rows):
        *columns, cells = zip(*rows)
        ends = [0, *accumulate(len(c or ()) for c in cells)]
        fields = list(zip(*chain.from_iterable(c or () for c in cells))) or [()] * len(cell)
        cells = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(fields, cell)], fields=list(cell))
        return pa.RecordBatch.from_arrays(
            [*(pa.array(c, f.type) for c, f in zip(columns, schema)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), cells)],
            schema=schema)

    for batch in batches:
        for file_id, content in zip(batch["file_id"].to_pylist(), batch["content"]):
            held, size = [], 0
            for row in _workbook_rows(content.as_py()):
                held.append((file_id, *row))
                size += 100 + len(row[3] or "") + len(row[4] or b"") + sum(len(cell[2]) for cell in row[6] or ())
                if size > 4 * PART_BYTES:
                    yield batch_of(held)
                    held, size = [], 0
            if held:
                yield batch_of(held)


def _workbook_rows(content: bytes | None):
    """(kind, sheet_index, position, text, xml, sheet_name, cells) of everything in one workbook."""
    shared, strings, finished = "xl/sharedStrings.xml", [], []
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        links = {r.get("Id"): r.get("Target") for r in ET.fromstring(archive.read("xl/_rels/workbook.xml.rels"))}
        named = [(e.get("name"), links.get(e.get(_LINK)) or "")
                 for e in ET.fromstring(archive.read("xl/workbook.xml")).iter() if _local(e.tag) == "sheet"]
        named = [(name, target[1:] if target.startswith("/") else f"xl/{target}") for name, target in named]
        sizes = {part.filename: part.file_size for part in archive.infolist()}
        small = sum(sizes.get(path, 0) for path in (shared, *(path for _, path in named))) <= TASK_BYTES
        if shared in sizes:
            for position, text in enumerate(_shared_strings(archive, shared)):
                if small:
                    strings.append(text)
                else:
                    yield "string", None, position, text, None, None, None
    except (*DAMAGE, KeyError, ET.ParseError, ValueError) as error:
        yield "fault", None, None, f"not a readable workbook: {error}", None, None, None
        return
    sound = True
    for index, (name, path) in enumerate(named):
        yield "sheet", index, None, name, None, None, None
        try:
            for row, xml in _sheet_parts(archive, path):
                if not small:
                    yield "part", index, row, None, xml, name, None
                else:
                    finished += (("cells", index, None, None, None, name, some)
                                 for some in _in_pieces(_with_strings(_read_part(xml, row), strings)))
        except (*DAMAGE, KeyError, ET.ParseError, expat.ExpatError, ValueError) as error:
            sound = False
            yield "fault", None, None, f"sheet {name!r} is damaged or breaks off: {error}", None, None, None
    if sound:
        yield from finished


def _in_pieces(cells: list):
    """The cells in halves while their text is long, as one shared string may stand in many cells."""
    if len(cells) > 1 and sum(len(cell[2]) for cell in cells) > 4 * PART_BYTES:
        yield from _in_pieces(cells[:len(cells) // 2])
        yield from _in_pieces(cells[len(cells) // 2:])
    elif cells:
        yield cells


def _with_strings(cells: list, strings: list[str]) -> list:
    """(row_idx, col_idx, value, kind) of the cells that have a text."""
    n = len(strings)
    found = [(row, column, value if shared is None else strings[shared] if 0 <= shared < n else None, kind)
             for row, column, value, kind, shared in cells]
    return [cell for cell in found if cell[2]]


def _shared_strings(archive: zipfile.ZipFile, path: str):
    if archive.getinfo(path).file_size <= PART_BYTES:
        yield from (_text_of(item) for item in ET.fromstring(archive.read(path)) if _local(item.tag) == "si")
        return
    depth = 0
    with archive.open(path) as stream:
        for event, item in ET.iterparse(stream, events=("start", "end")):
            depth += 1 if event == "start" else -1
            if event == "end" and depth == 1 and _local(item.tag) == "si":
                yield _text_of(item)
                item.clear()


def _sheet_parts(archive: zipfile.ZipFile, path: str):
    """A sheet's rows in parts, each with the number of the row before it. Raises if the XML is faulty anywhere."""
    check, rest, head, row = expat.ParserCreate(), b"", None, 0
    with archive.open(path) as stream:
        while piece := stream.read(PART_BYTES):
            check.Parse(piece, False)
            rest += piece
            if head is None:
                if not (first := _ROW.search(rest)):
                    continue
                head = b"<rows " + b" ".join(dict.fromkeys(_NAMESPACE.findall(rest[:first.start()]))) + b">"
                rest = rest[first.start():]
            end = _last_row_end(rest)
            if end:
                yield row, head + rest[:end] + b"</rows>"
                row = _last_row_number(rest[:end], row)
                rest = rest[end:]
    check.Parse(b"", True)


def _last_row_end(xml: bytes) -> int:
    """Where the last whole row ends; 0 if there is none."""
    at = len(xml)
    while (at := xml.rfind(b"</", 0, at)) >= 0:
        if end := _ROW_END.match(xml, at):
            return end.end()
    return 0


def _last_row_number(xml: bytes, before: int) -> int:
    """Number of the last row; rows without a number follow the one before."""
    tags = _ROW.findall(xml)
    for unnumbered, tag in enumerate(reversed(tags)):
        if found := _ROW_NUMBER.search(tag):
            return int(found[1]) + unnumbered
    return before + len(tags)


def _part_cells(batches):
    columns = [f.split()[0] for f in CELLS.split(", ")]
    kinds = [pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.string(), pa.string(), pa.int32()]

    def batch_of(cells):
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*cells), kinds)], columns)

    for batch in batches:
        held = []
        for *sheet, position, xml in zip(*(batch[c] for c in ("file_id", "sheet_index", "sheet_name", "position", "xml"))):
            sheet = [part.as_py() for part in sheet]
            held += [(*sheet, *cell) for cell in _read_part(xml.as_py(), position.as_py())]
            if len(held) > CELLS_AT_ONCE:
                yield batch_of(held)
                held = []
        if held:
            yield batch_of(held)


def _read_part(xml: bytes, row: int) -> list:
    """Cells of a part of a sheet, as :func:`_row_cells` gives them; only rows with other than plain cells need the XML parser."""
    text = xml.decode()
    if "<!" in text or "<?" in text or ":row" in text:
        return list(_row_cells(ET.fromstring(xml), row))
    head, *rows = _ROW_START.split(text.removesuffix("</rows>"))
    cells = []
    for tag, inside in zip(rows[::2], rows[1::2]):
        number = _ROW_NUMBER.search(tag.encode())
        row = int(number[1]) if number else row + 1
        plain = _PLAIN_CELL.findall(inside)
        if len(plain) == inside.count("<c") and ":c" not in inside:
            cells += [(row - 1, column_index(letters), None, "text", int(value)) if kind == "s" else
                      (row - 1, column_index(letters), value if kind != "b" else "TRUE" if value.strip() == "1" else "FALSE",
                       KINDS.get(kind, "number"), None)
                      for letters, kind, value in plain if value]
        else:
            cells += _row_cells(ET.fromstring(f"{head}{tag}{inside}</rows>"), row - 1)
    return cells


def _row_cells(rows: ET.Element, row: int):
    """(row_idx, col_idx, value, kind, shared) of each cell; those without a reference follow the one before."""
    for item in rows:
        row = int(item.get("r") or row + 1)
        column = -1
        for cell in item:
            place = _REF.match(cell.get("r") or "")
            column = column_index(place[1]) if place else column + 1
            value, kind, shared = _cell_value(cell)
            if value or shared is not None:
                yield row - 1, column, value, kind, shared


def _cell_value(cell: ET.Element) -> tuple[str | None, str, int | None]:
    """A cell's value and kind, or the number of its shared string."""
    stored = formula = inline = None
    for part in cell:
        name = _local(part.tag)
        if name == "v":
            stored = part.text
        elif name == "f":
            formula = part.text or ""
        elif name == "is":
            inline = part
    kind = KINDS.get(cell.get("t", "n"), "number")
    if cell.get("t") == "s" and stored is not None:
        return None, kind, int(stored)
    if cell.get("t") == "inlineStr":
        return (None if inline is None else _text_of(inline)), kind, None
    if stored is None and formula is not None:
        return "=" + formula, "error" if kind == "error" else "text", None
    if kind == "bool" and stored is not None:
        return ("TRUE" if stored.strip() == "1" else "FALSE"), kind, None
    return stored, kind, None

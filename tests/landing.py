"""Small landing tables built by the tests, written as Parquet to a temporary folder.

All organisations, codes, labels and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from ledger_spark.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 1, 1)

DEFAULT_FILES = [
    (1, "/landing/returns/TAC_FTs_2022-23.xlsx", "TAC_FTs_2022-23.xlsx", 10, T0),
    (2, "/landing/returns/TAC_Trusts_2023-24.xlsx", "TAC_Trusts_2023-24.xlsx", 10, T0),
]
DEFAULT_SHEETS = [
    (1, 0, "Contents", 3, 2), (1, 1, "All data", 0, 7), (1, 2, "Mapping schedule", 5, 5),
    (2, 0, "ALL DATA", 0, 7),
]
HEADER = ["Organisation Name", "WorkSheetName", "Table ID", "MainCode", "Row Number", "SubCode", "Value Number"]


def header_cells(file_id: int, sheet_index: int, names=HEADER):
    return [(file_id, sheet_index, 0, i, n, "text") for i, n in enumerate(names)]


DEFAULT_CELLS = header_cells(1, 1) + header_cells(2, 0) + [
    (1, 2, 0, 0, "TableID", "text"), (1, 2, 0, 1, "MainCode", "text"), (1, 2, 0, 2, "SubCode", "text"),
    (1, 2, 0, 3, "RowNumber", "text"), (1, 2, 0, 4, "Description", "text"),
    (1, 2, 1, 0, "1", "number"), (1, 2, 1, 1, "A01", "text"), (1, 2, 1, 2, "EXP0001", "text"),
    (1, 2, 1, 3, "10", "number"), (1, 2, 1, 4, "Rent", "text"),
]


def row(line_no, file_id, org, sheet, code, amount, table_id=1, main="A01", row_number=10,
        sheet_index=None, loaded_at=T0):
    if sheet_index is None:
        sheet_index = 1 if file_id == 1 else 0
    return (line_no, file_id, sheet_index, org, sheet, table_id, main, row_number, code, amount, loaded_at)


def write_landing(spark, root, files=None, sheets=None, cells=None, rows=None, providers=None,
                  codes=None, lines=None) -> str:
    tables = {
        "return_files": DEFAULT_FILES if files is None else files,
        "sheet_list": DEFAULT_SHEETS if sheets is None else sheets,
        "workbook_cells": DEFAULT_CELLS if cells is None else cells,
        "return_rows": rows or [],
        "provider_register": providers or [],
        "code_list": codes or [],
        "line_catalog": lines or [],
    }
    for name, data in tables.items():
        spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{root}/{name}.parquet")
    return str(root)
